"""Removing repeated passages against a plain look-up of every string; texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from edustats.llm import passages


def plain_result(docs, length=100):
    seen = set()
    for key, text in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0)):
        text = (text or "").encode()
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if text[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(text[i:i + length])
        spans = sum(g > before for g, before in zip(gone, b"\0" + gone))
        yield key, bytes(c for c, g in zip(text, gone) if not g), len(text), sum(gone), spans


def result(spark, docs):
    rows = passages.without_repeated_passages(spark.createDataFrame(
        [(*d, 1, "x") for d in docs], "doc_id long, text string, row long, kept string"))
    return {r.doc_id: (r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows.collect()}


@pytest.mark.parametrize("step", [1 << 20, 700])
def test_equal_to_a_plain_look_up(spark, monkeypatch, step):
    monkeypatch.setattr(passages, "STEP", step)
    dice = random.Random(3)
    parts = ["".join(dice.choices("abc é\n", k=dice.choice([30, 99, 100, 101, 260]))) for _ in range(30)]
    docs = [(i, "".join(dice.choices(parts, k=dice.choice([1, 2, 8])))) for i in range(150)]
    docs += [(1000 + n, unit * (n * 60 // len(unit))) for n, unit in enumerate(["a", "ab", "abcdefg", "x" * 90 + "y"] * 3)]
    docs += [(None, parts[0] * 2), (2000, None), (2001, ""), (2002, "short"), (2003, "-" * 5000), (2004, parts[4] * 400)]
    assert result(spark, docs) == {r[0]: r for r in plain_result(docs)}


def test_a_row_that_repeats_is_one_document(spark):
    text = " ".join(map(str, range(100)))
    assert result(spark, [(1, text), (1, text)])[1] == (1, text.encode(), len(text), 0, 0)


def test_an_empty_table(spark):
    assert result(spark, []) == {}


def test_long_ties_are_settled_by_the_middle():
    """Strings equal at both ends but not between them are different."""
    texts = [b"h" * 8 + bytes([65 + n % 3]) * 84 + b"t" * 8 for n in range(9)]
    text = np.frombuffer(b"".join(texts), np.uint8)
    assert passages._first_equal(text, np.arange(9) * 100, 100).tolist() == [False] * 3 + [True] * 6
