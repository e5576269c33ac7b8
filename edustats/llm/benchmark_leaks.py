"""Documents that contain benchmark items: greedy string tiling.

Runs of a few words shared with an item are the seeds. A document that holds
enough of them is tiled: the longest run of words common to document and item
is marked in both, then the next longest of what is unmarked, found by
comparing rolling hashes of one length. The share of the item that ends up
covered does not depend on the order of its parts, so reordered passages
count in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import _parse_datatype_string

from edustats.llm.tables import read_table
from edustats.llm.words import pieces, shingles, word_hashes

BLOCK_CHARS = 20_000_000  # benchmark text held in memory at a time


def _common(one: np.ndarray, two: np.ndarray, length: int) -> tuple[int, int] | None:
    """Where a run of ``length`` unmarked words begins that both have."""
    a, b = shingles(one, length), shingles(two, length)
    free_a = np.flatnonzero(np.convolve(one == 0, np.ones(length, int), "valid") == 0)
    free_b = np.flatnonzero(np.convolve(two == 0, np.ones(length, int), "valid") == 0)
    _, at_a, at_b = np.intersect1d(a[free_a], b[free_b], return_indices=True)
    if not len(at_a):
        return None
    k = int(np.argmin(free_b[at_b]))
    return int(free_a[at_a[k]]), int(free_b[at_b[k]])


def tiled_words(doc: np.ndarray, item: np.ndarray, shortest: int) -> int:
    """Words of ``item`` covered by tiles of ``shortest`` words or more.

    Words are non-zero numbers. Each word of either side is in one tile at most.
    """
    doc, item, longest = doc.copy(), item.copy(), min(len(doc), len(item))
    covered = 0
    while longest >= shortest:
        low, high, found = shortest, longest, None
        while low <= high:  # a common run of some length has common runs of all smaller ones
            length = (low + high) // 2
            at = _common(doc, item, length)
            if at:
                found, low = (*at, length), length + 1
            else:
                high = length - 1
        if not found:
            break
        a, b, longest = found
        doc[a:a + longest] = 0
        item[b:b + longest] = 0
        covered += longest
    return covered


class Items:
    """Benchmark items with an index of their seeds."""

    def __init__(self, ids: list, texts: list[str], seed: int):
        words, begins = word_hashes(pa.array(texts, pa.string()))
        words = words | np.uint64(1)
        self.ids, self.seed = ids, seed
        self.words = [words[b:e] for b, e in zip(begins[:-1], begins[1:], strict=True)]
        seeds = [shingles(w, min(seed, len(w))) if len(w) >= seed else w[:0] for w in self.words]
        item = np.repeat(np.arange(len(ids)), [len(s) for s in seeds])
        place = np.concatenate([np.arange(len(s)) for s in seeds] or [np.zeros(0, int)])
        every = np.concatenate([*seeds, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.seeds, self.item, self.place = every[order], item[order], place[order]

    def found_in(self, doc: np.ndarray, hits: np.ndarray, share: float) -> Iterator[tuple[int, float]]:
        """Items of which ``doc`` covers ``share`` or more. ``hits``: where its seeds begin."""
        runs = np.unique(shingles(doc, self.seed)[hits])
        low, high = np.searchsorted(self.seeds, runs, "left"), np.searchsorted(self.seeds, runs, "right")
        at = np.concatenate([np.arange(a, b) for a, b in zip(low, high, strict=True)])
        near = np.unique((hits[:, None] + np.arange(self.seed)).ravel())
        gap = np.flatnonzero(np.diff(near) > 1) + 1
        near = np.insert(doc[near], gap, np.uint64(0))  # only what seeds cover can be in a tile
        for k in np.unique(self.item[at]):
            reach = np.zeros(len(self.words[k]), bool)
            reach[(self.place[at[self.item[at] == k]][:, None] + np.arange(self.seed)).ravel()] = True
            if reach.sum() >= share * len(reach):
                part = tiled_words(near, self.words[k], self.seed) / len(reach)
                if part >= share:
                    yield int(k), part


def _blocks(benchmark: DataFrame, text: str) -> Iterator[tuple[list, list[str]]]:
    """The items in blocks of about BLOCK_CHARS characters, whatever their number."""
    items = benchmark.select("item_id", F.lower(f"`{text}`").alias("text")).where("text is not null").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = total // BLOCK_CHARS + 1
    for k in range(count):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == k).collect()
        yield [r.item_id for r in rows], [r.text for r in rows]


def _finder(shared: Broadcast[Items], kind: str, share: float) -> Callable[[Column], Column]:
    """A column function: text to the broadcast items found in it."""
    fields = f"array<struct<item_id: {kind}, coverage: double>>"
    arrow = to_arrow_type(_parse_datatype_string(fields))

    @arrow_udf(fields)
    def found(documents: pa.Array) -> pa.Array:
        items, out = shared.value, []
        for _, some in pieces(documents):
            words, begins = word_hashes(some)
            words = words | np.uint64(1)
            runs = shingles(words, items.seed)
            at = np.searchsorted(items.seeds, runs)
            hits = np.flatnonzero(np.append(items.seeds, np.uint64(0))[at] == runs)
            upto = np.searchsorted(hits, begins)
            for k in range(len(some)):
                own = hits[upto[k]:upto[k + 1]]
                own = own[own <= begins[k + 1] - items.seed] - begins[k]
                doc = words[begins[k]:begins[k + 1]]
                out.append([{"item_id": items.ids[i], "coverage": part}
                            for i, part in items.found_in(doc, own, share)] if len(own) else [])
        return pa.array(out, arrow)
    return found


def leaks(docs: DataFrame, benchmark: DataFrame, seed: int = 5, share: float = 0.8,
          text: str = "text") -> Iterator[Column]:
    """For each block of items a column of the items found in a document:
    an array of ``item_id, coverage``."""
    kind = benchmark.schema["item_id"].dataType.simpleString()
    for ids, texts in _blocks(benchmark, "text"):
        shared = docs.sparkSession.sparkContext.broadcast(Items(ids, texts, seed))
        yield _finder(shared, kind, share)(F.lower(f"`{text}`"))  # accented letters too


def leaked_items(docs: DataFrame, benchmark: DataFrame, seed: int = 5, share: float = 0.8,
                 text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, item_id, coverage`` of every document that holds ``share`` or more
    of a benchmark item's words in common runs of ``seed`` words or more.

    Null and short texts hold nothing; items under ``seed`` words are too
    short to tell and are never found. Repeated documents repeat their rows.
    """
    parts = [docs.select(F.col(f"`{key}`").alias(key), F.inline(found))
             for found in leaks(docs, benchmark, seed, share, text)]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def decontaminated(docs: DataFrame, benchmark: DataFrame, seed: int = 5, share: float = 0.8,
                   text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    for found in leaks(docs, benchmark, seed, share, text):
        docs = docs.where(F.size(found) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item of which it holds most."""
    return leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
