"""Document quality: histogram gradient-boosted trees over document statistics.

The trees are fitted on the statistics of a bounded sample of labelled
documents, binned once. All of them have the same depth and are kept as flat
arrays, so a batch of documents goes down a tree one level at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from edustats.llm.tables import read_table, remainder
from edustats.llm.words import pieces, text_bytes, word_bounds, word_hashes

SAMPLE_ROWS = 20_000  # labelled documents that the trees are fitted on, at most

# Classes of bytes: lower, upper, digit, space, line break, sentence marks,
# other symbols, beyond ASCII.
_CLASS = np.full(256, 6, np.uint8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 0, 1, 2, 7
_CLASS[[32, 9, 11, 12, 13]], _CLASS[10], _CLASS[[ord(c) for c in ".,;:'\"?-()"]] = 3, 4, 5


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text; null and blank texts give zeros."""
    rows = []
    for _, some in pieces(texts):
        raw, bounds = text_bytes(some)
        starts, ends = word_bounds(raw, bounds)
        words, begins = word_hashes(some)
        kinds, sizes = _CLASS[raw], ends - starts
        twice = np.append((raw[1:] == raw[:-1]) & (kinds[1:] >= 5) & (kinds[1:] < 7), False)
        for k in range(len(some)):
            b, e, own = bounds[k], bounds[k + 1], words[begins[k]:begins[k + 1]]
            if not len(own):
                rows.append(np.zeros(17))
                continue
            size, part = sizes[begins[k]:begins[k + 1]], np.bincount(kinds[b:e], minlength=8) / (e - b)
            pairs = max(1, len(own) - 1)
            rows.append(np.array([
                *part, np.log1p(len(own)), size.mean(), size.std(), (size == 1).mean(),
                len(np.unique(own)) / len(own), (own[1:] == own[:-1]).sum() / pairs,
                len(np.unique(own[1:] + own[:-1] * np.uint64(3))) / pairs,
                twice[b:e].mean(), np.log1p((kinds[b:e] == 4).sum())]))
    return np.array(rows).reshape(len(texts), 17)


class Trees(NamedTuple):
    """Complete binary trees of one depth: inner nodes level by level, then leaves."""

    base: float
    feature: np.ndarray  # tree x inner node
    limit: np.ndarray  # go right if the feature is above this
    leaf: np.ndarray  # tree x leaf

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf, strict=True):
            node = np.zeros(len(rows), int)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (rows[every, feature[node]] > limit[node])
            total += leaf[node - len(feature)] if len(node) else 0
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
              bins: int = 64, ridge: float = 5.0) -> Trees:
    """Boost trees on the logistic loss; splits are searched in histograms."""
    inner, width = 2 ** depth - 1, rows.shape[1]
    rate_of_ones = (labels.sum() + 1) / (len(labels) + 2)
    model = Trees(float(np.log(rate_of_ones / (1 - rate_of_ones))), np.zeros((trees, inner), int),
                  np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if not len(rows):
        return model
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(cuts[f], rows[:, f]) for f in range(width)])
    total = np.full(len(rows), model.base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), int)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            at = (node - first) * bins + binned
            g, h = (np.stack([np.bincount(a, w, count * bins) for a in at]).reshape(width, count, bins).cumsum(2)
                    for w in (slope, bend))
            gain = g ** 2 / (h + ridge) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + ridge)
            gain = gain[..., :-1].transpose(1, 0, 2).reshape(count, -1)
            best = gain.argmax(1)
            feature, cut = best // (bins - 1), best % (bins - 1)
            model.feature[t, first:first + count] = feature
            model.limit[t, first:first + count] = cuts[feature, cut]
            node = 2 * node + 1 + (binned[feature[node - first], np.arange(len(rows))] > cut[node - first])
        g, h = (np.bincount(node - inner, w, inner + 1) for w in (slope, bend))
        model.leaf[t] = rate * g / (h + ridge)
        total += model.leaf[t, node - inner]
    return model


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Trees for ``labels`` (``doc_id, label``), fitted on at most ``sample_rows``
    documents picked by a hash of their id. A document's repeated labels are
    averaged; null ids and labels are left out."""
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id") \
        .agg((F.avg("label") >= 0.5).cast("double").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    @arrow_udf("array<double>")
    def row(texts: pa.Array) -> pa.Array:
        return pa.array(list(statistics(texts)), pa.list_(pa.float64()))

    found = docs.join(F.broadcast(known), "doc_id").select("label", row(F.col("text")).alias("row")).toArrow()
    rows = found["row"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(found), -1) \
        if len(found) else np.zeros((0, 17))
    order = np.lexsort(rows.T)  # sums, and so the trees, do not depend on the order of rows
    return fit_trees(rows[order], found["label"].to_numpy()[order])


def quality_score(model: Trees, text: Column) -> Column:
    """Probability that a text is good; null and empty texts are scored as empty."""
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(statistics(texts)))
    return score(text)


def scored(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``held_out, score, predicted``.

    ``labels``: ``doc_id, quality``. Documents whose id falls in fold 2 of 4
    are held out: their labels are never learned from.
    """
    seen = labels.where(remainder(F.col("doc_id"), 4) != 2).select("doc_id", F.col("quality").alias("label"))
    model = train(docs.select("doc_id", "text"), seen)
    return docs.withColumn("held_out", F.coalesce(remainder(F.col("doc_id"), 4) == 2, F.lit(False))) \
        .withColumn("score", quality_score(model, F.col("text"))) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scored(docs, read_table(spark, folder, "labels")).select("doc_id", "held_out", "score", "predicted")
