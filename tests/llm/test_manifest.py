"""The Merkle manifest against a plain walk over made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from edustats.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_proofs(rows):
    """(group, key, leaf, seen) -> (subroot, root, proof, folded root) for each row."""
    groups = {}
    for r in sorted(rows, key=lambda r: ((r[0] is not None, r[0] or ""), (r[1] is not None, r[1] or 0), *r[2:])):
        groups.setdefault(r[0], []).append(r)

    def levels(nodes):
        out = [nodes]
        while len(out[-1]) > 1:
            out.append([digest(*out[-1][i:i + 3]) for i in range(0, len(out[-1]), 3)])
        return out
    own = {g: levels([r[2] for r in members]) for g, members in groups.items()}
    top = levels([tree[-1][0] for tree in own.values()])
    for n, (group, members) in enumerate(groups.items()):
        for place, row in enumerate(members):
            seen, siblings = row[3], []
            for tree, i in ((own[group], place), (top, n)):
                for level in tree[:-1]:
                    run, at = level[i // 3 * 3:i // 3 * 3 + 3], i % 3
                    siblings += run[:at] + run[at + 1:]
                    seen = digest(*run[:at], seen, *run[at + 1:])
                    i //= 3
            yield row[:3] + (own[group][-1][0], top[-1][0], digest(*siblings), seen, seen == top[-1][0])


def made_up(sizes):
    return [(group, key, digest(f"{group}{key}"), digest(f"{group}{key}" + "!" * (key % 4 == 1)))
            for group, size in sizes.items() for key in range(size)]


SOURCES = made_up({"a": 40, None: 10, "é": 3, "b": 1, "": 4})
ODD = [("a", None, digest("x"), digest("x")), ("a", 1, digest("y"), digest("z")), ("a", 1, digest("y"), digest("z"))]


@pytest.mark.parametrize("rows, upper", [(SOURCES, 100_000), (SOURCES, 5), (made_up({"a": 1}), 5), (ODD, 5)],
                         ids=["sources", "few upper nodes", "one row", "odd rows"])
def test_proofs_equal_a_plain_walk(spark, monkeypatch, rows, upper):
    monkeypatch.setattr(manifest, "BROADCAST_NODES", upper)
    hashes = spark.createDataFrame(rows, "source string, key long, leaf string, seen string")
    found = manifest.proofs(hashes, "source", "key").drop("seen").collect()
    assert sorted(map(repr, (tuple(r) for r in found))) == sorted(map(repr, plain_proofs(rows)))


def test_no_rows_have_no_proofs(spark):
    hashes = spark.createDataFrame([], "source string, key long, leaf string, seen string")
    assert manifest.proofs(hashes, "source", "key").collect() == []


def test_rows_are_hashed_with_the_lengths_of_their_values(spark):
    row = spark.createDataFrame([(7, None, "é", "")], "a long, b string, c string, d string")
    assert row.select(manifest.row_hash(*map(F.col, "abcd"))).first()[0] == digest("1:7-2:é0:")


def test_a_changed_text_is_refuted(spark, tmp_path):
    docs = [(i, f"line\nof {i}" if i % 3 else None, "en", "web" if i % 2 else None, 9) for i in range(12)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long") \
        .withColumn("hash", F.lit(1)).write.parquet(f"{tmp_path}/documents.parquet")
    for row in manifest.dataset_manifest(spark, str(tmp_path)).collect():
        tampered = docs[row.doc_id][1] is not None and spark.sql(f"select crc32('{row.doc_id}') % 2").first()[0] == 0
        assert row.verified != tampered
