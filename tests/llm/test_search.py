"""Ranked search against scores computed for every document; texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from edustats.llm import search

SCHEMA = "doc_id long, text string, score string, rank int"


def plain_ranking(docs, queries, top):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(key, Counter(words(text))) for key, text, *_ in docs]
    total, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    for name, text in queries:
        scores = []
        for key, c in counts:
            factor = 75 + 25 * c.total() * total // length if length else 0
            score = sum(search.term_weight(total, sum(t in other for _, other in counts)) * (10**9 * c[t] // (1000 * c[t] + 12 * factor))
                        for t in words(text) if t in c)
            if score > 0:
                scores.append((-score, key is not None, key))
        yield from ((name, i + 1, key, -score) for i, (score, _, key) in enumerate(sorted(scores)[:top]))


def found(spark, docs, queries, top):
    docs = spark.createDataFrame(docs, SCHEMA)
    queries = spark.createDataFrame(queries, "item long, text string, rank long")
    return sorted(map(tuple, search.search(docs, queries, top).collect()))


@pytest.mark.parametrize("coordinates", [1024, 4])
def test_ranking_is_exact(spark, monkeypatch, coordinates):
    monkeypatch.setattr(search, "COORDINATES", coordinates)
    dice = random.Random(5)
    docs = [(i, " ".join(f"W{int(dice.paretovariate(0.5)) % 300}" for _ in range(dice.choice([3, 40, 900]))), "x", 1) for i in range(700)]
    queries = [(i, " ".join(f"w{int(dice.paretovariate(0.5)) % 300}" for _ in range(12)), 1) for i in range(25)]
    assert found(spark, docs, queries, 7) == sorted(plain_ranking(docs, [q[:2] for q in queries], 7))


def test_odd_rows(spark):
    docs = [(1, None, "x", 1), (2, "", "x", 1), (3, "Ñandú-42 zebra", "x", 1), (None, "zebra", None, None), (5, "zebra", "x", 1),
            (4, "zebra", "x", 1), (6, "!?", "x", 1), (7, "long " * 5000, "x", 1)]
    queries = [(1, "ZEBRA zebra", 1), (1, "ZEBRA zebra", 1), (2, None, 1), (3, "Ñandú", 1), (4, "ñandú", 1), (5, "long", 1)]
    rows = found(spark, [d for d in docs if d[0]], queries, 3)
    assert rows == sorted(plain_ranking([d for d in docs if d[0]], [(q[0], q[1]) for q in queries[1:]], 3))
    assert [r[2] for r in found(spark, docs, queries[:1], 3)] == [None, 3, 4]  # equal scores


def test_empty_tables(spark):
    assert found(spark, [], [(1, "zebra", 1)], 3) == []
    assert found(spark, [(1, "zebra", "x", 1)], [], 3) == []


def test_queries_are_read_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_QUERIES", 2)
    docs = [(i, f"common w{i % 5}", "x", 1) for i in range(20)]
    queries = [(i, f"w{i} common", 1) for i in range(5)]
    assert found(spark, docs, queries, 4) == sorted(plain_ranking(docs, [q[:2] for q in queries], 4))
