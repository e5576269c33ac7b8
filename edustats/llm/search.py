"""Ranked search: the documents that score highest for each text of a query table.

A term adds more to a document's score the rarer it is in the corpus, the more
often it stands in the document, and the shorter the document is. What a term
can add in one document, apart from its rarity, is its impact there. Terms are
hashed to the coordinates of a short sketch, and each coordinate keeps the
largest impact among its terms. One matrix product of many sketches with the
rarities of all queries' terms then bounds every score from above. Documents
are scored exactly in descending order of their bounds, until no bound reaches
the score of the last document that a query would return. The result is exact.
"""

from __future__ import annotations

from bisect import insort
from collections import Counter
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from edustats.llm.tables import read_table, store

COORDINATES = 1024  # of a sketch
SKETCHES = 512  # bounded by one matrix product
BLOCK_QUERIES, BLOCK_CHARS = 4096, 4_000_000  # queries held in memory; more are searched in further passes
ROUNDING = 1.001  # more than the rounding errors of a bound in single precision

# Letters A-Z become small; other ASCII characters than letters and digits separate terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """How rare a term is that ``holding`` of all ``documents`` hold."""
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


def length_factor(length: int, documents: int, all_terms: int) -> int:
    """Grows with a document's number of terms; 100 for one of average length."""
    return 75 + 25 * length * documents // all_terms


def impact(times, factor):
    """What a term adds to a document's score for each unit of its weight."""
    return 1_000_000_000 * times // (1000 * times + 12 * factor)


def _counted(docs: DataFrame, vocabulary) -> tuple[int, int, Counter]:
    """Documents with terms, all their terms, and the documents holding each
    term of the broadcast ``vocabulary``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, holding, documents, length = vocabulary.value, Counter(), 0, 0
        for batch in batches:
            for text in batch.column("text"):
                words = terms(text.as_py())
                documents, length = documents + bool(words), length + len(words)
                holding.update(numbers[w] for w in set(words) if w in numbers)
        holding.update({-1: documents, -2: length})
        yield pa.RecordBatch.from_pydict({"term": pa.array(holding.keys(), pa.int32()), "n": pa.array(holding.values(), pa.int64())})

    rows = docs.select("text").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    holding = Counter({r.term: r.n for r in rows})
    return holding.pop(-1, 0), holding.pop(-2, 0), holding


class Ranking:
    """The best documents of each query among those seen so far."""

    def __init__(self, queries: list[dict[int, int]], coordinate: list[int], top: int):
        """``queries`` have the weight of each of their terms, times its repeats."""
        self.queries, self.coordinate, self.top = queries, np.array(coordinate, int), top
        self.best: list[list[tuple]] = [[] for _ in queries]
        self.least = np.ones(len(queries))  # a score needed to enter
        self.weights = np.zeros((COORDINATES, len(queries)), np.float32)
        for i, query in enumerate(queries):
            for term, weight in query.items():
                self.weights[coordinate[term], i] += weight

    def add(self, keys: list, impacts: list[dict[int, int]]) -> None:
        """Rank further documents, given the impacts of their terms."""
        row = np.repeat(np.arange(len(keys)), [len(i) for i in impacts])
        term = np.fromiter((t for i in impacts for t in i), int, len(row))
        value = np.fromiter((v for i in impacts for v in i.values()), np.float32, len(row))
        rising = np.argsort(value, kind="stable")
        sketches = np.zeros((len(keys), COORDINATES), np.float32)
        sketches[row[rising], self.coordinate[term[rising]]] = value[rising]  # the largest is written last
        bounds = (sketches @ self.weights).T * ROUNDING
        for i in np.flatnonzero((bounds >= self.least[:, None]).any(1)):
            best, query = self.best[i], self.queries[i]
            for d in np.argsort(-bounds[i], kind="stable"):
                if bounds[i, d] < self.least[i]:
                    break
                found = impacts[d]
                score = sum(weight * found[t] for t, weight in query.items() if t in found)
                if score >= self.least[i]:
                    insort(best, (-score, keys[d] is not None, keys[d]))
                    if len(best) >= self.top:
                        del best[self.top:]
                        self.least[i] = -best[-1][0]


def _search_block(docs: DataFrame, queries: list[tuple], top: int) -> DataFrame:
    """Each task's best documents for each of some queries: ``query, key, score``."""
    context, kind = docs.sparkSession.sparkContext, to_arrow_type(docs.schema["key"].dataType)
    counts = [Counter(terms(text)) for _, text in queries]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
    vocabulary = context.broadcast(numbers)
    documents, length, holding = _counted(docs, vocabulary)
    weighted = context.broadcast([{numbers[t]: n * term_weight(documents, holding[numbers[t]]) for t, n in c.items()} for c in counts])
    coordinate = context.broadcast([crc32(term) % COORDINATES for term in numbers])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking, known = Ranking(weighted.value, coordinate.value, top), vocabulary.value
        for batch in batches:
            for start in range(0, batch.num_rows, SKETCHES):
                piece, impacts = batch.slice(start, SKETCHES), []
                for text in piece.column("text"):
                    words = terms(text.as_py())
                    factor = length_factor(len(words), documents, length) if words else 0
                    impacts.append({known[w]: impact(n, factor) for w, n in Counter(words).items() if w in known})
                ranking.add(piece.column("key").to_pylist(), impacts)
        rows = [(i, key, -score) for i, best in enumerate(ranking.best) for score, _, key in best]
        query, key, score = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(key, kind), pa.array(score, pa.int64())],
                                         ["query", "key", "score"])

    return docs.mapInArrow(rank, f"query int, key {docs.schema['key'].dataType.simpleString()}, score long")


def _blocks(rows: Iterator) -> Iterator[list[tuple]]:
    block, chars = [], 0
    for row in rows:
        block.append(tuple(row))
        chars += len(row[1] or "")
        if len(block) >= BLOCK_QUERIES or chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def search(docs: DataFrame, queries: DataFrame, top: int = 20, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The ``top`` documents of each query, highest score first: ``query_id, rank,
    doc_id`` (named by ``key``), ``score``.

    ``queries`` has an id and a text as its first columns; rows equal in both are
    one query, and rows that share an id only are ranked together as the
    same id. Terms that a query repeats count each time. Documents without any
    of its terms are not returned; equal scores go by ascending key, null first.
    Texts that are null or have no terms match nothing.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    ids, texts = queries.columns[:2]
    queries = queries.select(F.col(f"`{ids}`").alias("query_id"), F.col(f"`{texts}`").alias("text")).distinct()
    kind = queries.schema["query_id"].dataType.simpleString()
    found = None
    for block in _blocks(queries.toLocalIterator()):
        names = spark.createDataFrame([(i, q[0]) for i, q in enumerate(block)], f"query int, query_id {kind}")
        part = store(_search_block(docs, block, top).join(F.broadcast(names), "query").drop("query"), "found-documents")
        found = part if found is None else found.union(part)
    if found is None:
        found = docs.select("key", F.lit(0).cast("long").alias("score"), F.lit(None).cast(kind).alias("query_id")).where("false")
    return found.withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, key)")) \
        .where(F.col("rank") <= top).select("query_id", "rank", F.col("key").alias(key), "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that score highest for each benchmark item."""
    found = search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark").select("item_id", "text"))
    return found.withColumnRenamed("query_id", "item_id")
