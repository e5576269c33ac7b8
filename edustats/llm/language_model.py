"""Scoring texts with a two-word language model held in an Elias-Fano trie.

The probability of a word w after a word v mixes how often w followed v with
how often w occurs at all:

    P(w | v) = (count(v w) + k(v) P(w)) / (count(v) + k(v)).

The logarithm is a sum of a part that needs the counts of w and of the pair,
and one that needs the count of v alone. So words can be dealt to tasks with
everything that precedes them: each task counts its words, builds a trie of
them and of the words before them, and scores their occurrences in all texts.
No task or machine holds the model as a whole, whatever the corpus.

Frequent words would make some tasks larger than others. All words are counted
first. Only a bounded number can be above a fixed share of the corpus; the
counts of those go to all tasks, and their occurrences are spread. The same
holds for pairs: those that are frequent in some part of the corpus are counted
in all of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edustats.llm.elias_fano import EliasFano, search
from edustats.llm.tables import read_table, remainder, store
from edustats.llm.words import mix, pieces, word_hashes

FREQUENT = 20_000  # words above one in so many tokens are frequent, pairs above half of that
PRIOR = 20  # k(v) of words that are not frequent: how many pairs P(w) counts for
TASK_CHARS = 24_000_000  # text whose tokens one task scores
LEAST_TASKS = 48
END = np.uint64(0x5851F42D4C957F2D)  # the token after the last word
STEP = 1 / 2048  # stored logarithms are rounded to this


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of some texts, half the hash of the one before each, and where
    texts begin. Before the first word stands an end."""
    words, begins = word_hashes(texts)
    own = np.insert(words, begins[1:], END)  # ends also stand between texts
    begins = begins + np.arange(len(begins))
    before = np.concatenate(([END], own[:-1]))[:len(own)]
    return own, (before >> np.uint64(32)).astype(np.uint32), begins


def _pair(own: np.ndarray, before: np.ndarray) -> np.ndarray:
    return mix(own + before.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class Corpus(NamedTuple):
    """What every task knows of the training texts."""

    tokens: int
    words: int  # different ones
    frequent: np.ndarray  # sorted hashes of frequent words and pairs
    counts: np.ndarray

    def count(self, items: np.ndarray) -> np.ndarray:
        """Counts of frequent words or pairs, 0 for others."""
        return lookup(self.frequent, self.counts, items)

    def share(self, counts: np.ndarray) -> np.ndarray:
        """P(w) for words with some counts."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.words + 1))

    def weight(self, half: np.ndarray) -> np.ndarray:
        """k(v) by half the hash of v: a frequent word's count, a constant for
        others."""
        return np.maximum(lookup((self.frequent >> np.uint64(32)).astype(np.uint32), self.counts, half),
                          PRIOR)


def lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values of some sorted keys, 0 for others."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class Trie:
    """The words of one task, under each the words before it, and for both the
    rounded logarithms of P(w) and of count(v w) + k(v) P(w).

    Three flat levels: the words and where their children begin are coded by
    Elias-Fano, the children are sorted hashes next to their values.
    """

    def __init__(self, own: np.ndarray, before: np.ndarray, corpus: Corpus):
        order = np.lexsort((before, own))
        own, before = own[order], before[order]
        new_word = np.append(True, own[1:] != own[:-1])[:len(own)]
        new_pair = np.flatnonzero(new_word | np.append(True, before[1:] != before[:-1])[:len(own)])
        starts = np.flatnonzero(new_word)
        words, counts = own[starts], np.diff(np.append(starts, len(own)))
        known = corpus.count(words)
        self.counts = np.where(known > 0, known, counts)
        self.words, self.children = EliasFano(words), EliasFano(np.append(np.searchsorted(new_pair, starts), len(new_pair)))
        own, self.before = own[new_pair], before[new_pair]
        counts, known = np.diff(np.append(new_pair, len(before))), corpus.count(_pair(own, self.before))
        prior = corpus.weight(self.before) * np.repeat(corpus.share(self.counts), np.diff(np.append(
            np.searchsorted(new_pair, starts), len(new_pair))))
        self.values = np.rint(np.log10(np.maximum(counts, known) + prior) / STEP).astype(np.int32)

    def scores(self, own: np.ndarray, before: np.ndarray, corpus: Corpus) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the words, and log10 (count(v w) + k(v) P(w)), for tokens
        sorted by word."""
        new = np.append(True, own[1:] != own[:-1])[:len(own)]
        words, back = own[new], np.cumsum(new) - 1
        at = np.minimum(self.words.successor(words), max(0, self.words.size - 1))
        known = self.words.get(at) == words if self.words.size else np.zeros(len(words), bool)
        counts = corpus.count(words)  # of frequent words, which this trie may lack
        counts[known] = self.counts[at[known]]
        value = np.rint(np.log10(corpus.share(counts)) / STEP)[back] * STEP + np.log10(corpus.weight(before))
        start, end = np.zeros(len(words), int), np.zeros(len(words), int)
        start[known], end[known] = (self.children.get(at[known] + k).astype(int) for k in (0, 1))
        start, end = start[back], end[back]
        found = search(self.before, before, start, end)
        hit = np.flatnonzero(found < end)
        hit = hit[self.before[found[hit]] == before[hit]]
        value[hit] = self.values[found[hit]] * STEP
        return counts[back], value


def _survey(docs: DataFrame) -> Corpus:
    """Count the words of ``text`` where ``train`` is true."""
    spark = docs.sparkSession

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, some in pieces(batch["text"]):
                own, before, _ = tokens(some)
                for is_word, items in ((True, own), (False, _pair(own, before))):
                    items, counts = np.unique(items, return_counts=True)
                    if not is_word:
                        some_pairs = counts * 4 * FREQUENT >= len(own)
                        items, counts = items[some_pairs], counts[some_pairs]
                    yield pa.record_batch({"item": items.view(np.int64), "n": counts, "is_word": np.full(len(items), is_word)})

    items = docs.where("train").select("text").mapInArrow(parts, "item long, n long, is_word boolean") \
        .groupBy("item", "is_word").agg(F.sum("n").alias("n"))
    items = store(items, "vocabulary")
    total, words = items.where("is_word").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Each piece left out less than one in 4 * FREQUENT of its tokens, so this misses no frequent pair.
    likely = items.where(~F.col("is_word") & (F.col("n") * 4 * FREQUENT >= total)).select("item").toArrow()
    likely = spark.sparkContext.broadcast(np.sort(likely["item"].to_numpy().view(np.uint64)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = likely.value
        for batch in batches:
            for _, some in pieces(batch["text"]) if len(pairs) else ():
                own, before, _ = tokens(some)
                own = _pair(own, before)
                at = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)
                counts = np.bincount(at[pairs[at] == own], minlength=len(pairs))
                there = np.flatnonzero(counts)
                yield pa.record_batch({"item": pairs[there].view(np.int64), "n": counts[there]})

    pairs = docs.where("train").select("text").mapInArrow(counted, "item long, n long").groupBy("item").agg(F.sum("n").alias("n"))
    often = items.where(F.col("is_word") & (F.col("n") * FREQUENT >= total)).select("item", "n") \
        .union(pairs.where(F.col("n") * 2 * FREQUENT >= total)).toArrow()
    found = often["item"].to_numpy().view(np.uint64)
    order = np.argsort(found)
    return Corpus(total, words, found[order], often["n"].to_numpy()[order])


def scored(docs: DataFrame, text: str = "text", key: str = "doc_id", train: str = "train") -> DataFrame:
    """One row per document: ``key, n_tokens, n_known, train_tokens,
    base_score, score``.

    The tokens of a text are its words and an end. Texts with a true ``train``
    are learned from, all are scored. ``score`` is the log10 probability of
    the text under the model; ``base_score`` adds log10 ((c + 0.5) / (N + 0.5
    (V + 1))) for each token, c its training count, N all tokens and V the
    different ones. ``n_known`` tokens have c > 0. Null texts are empty: only
    the end is scored. Repeated rows are separate documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(f"`{key}`").alias(key), F.col(f"`{text}`").alias("text"),
                       F.coalesce(F.col(f"`{train}`"), F.lit(False)).alias("train"))
    corpus = spark.sparkContext.broadcast(_survey(docs))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(LEAST_TASKS, -(-size // TASK_CHARS))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each piece's tokens by task: different words, how often each stands
        there, and for every token the word before it and its document."""
        piece = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, some in pieces(batch["text"]):
                for begin in range(0, len(some), 1 << 15):
                    part = some.slice(begin, 1 << 15)
                    keys, train = (batch[c].slice(first + begin, len(part)) for c in (key, "train"))
                    yield _dealt(piece, part, keys, train, corpus.value, tasks)
                    piece += 1

    kind = docs.schema[key].dataType.simpleString()
    dealt = docs.mapInArrow(deal, f"piece long, task int, keys array<{kind}>, sizes array<int>, learned int, "
                                  "words array<long>, times array<int>, before array<int>, doc array<short>")
    sums = "sizes array<int>, doc array<short>, unknown array<int>, base array<double>, score array<float>"
    parts = dealt.groupBy("task").applyInArrow(lambda table: _scored_task(table, corpus.value),
                                               f"piece long, keys array<{kind}>, {sums}")
    found = parts.groupBy("piece").applyInArrow(
        _summed, f"key {kind}, n_tokens long, n_known long, base double, score double")
    known = corpus.value
    size = float(np.log10(known.tokens + 0.5 * (known.words + 1)))
    return found.select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(known.tokens).cast("long").alias("train_tokens"),
                        (F.col("base") - F.col("n_tokens") * size).alias("base_score"), "score")


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def _dealt(piece: int, texts: pa.Array, keys: pa.Array, train: pa.Array, corpus: Corpus, tasks: int) -> pa.RecordBatch:
    """The tokens of some texts by task, a row for each task that has any. A task
    has all of a word, unless it is frequent; then it has all of a pair, unless
    that is frequent. Texts to learn from are numbered first, ``learned`` counts
    them; the first row has the keys and sizes of all texts."""
    train = train.to_numpy(zero_copy_only=False).astype(bool)
    order = pa.array(np.argsort(~train, kind="stable"))
    own, before, begins = tokens(texts.take(order))
    doc = np.repeat(np.arange(len(texts), dtype=np.int16), np.diff(begins))
    task = own % np.uint64(tasks)
    often = np.flatnonzero(corpus.count(own))
    pair = _pair(own[often], before[often])
    task[often] = np.where(corpus.count(pair) > 0, mix(pair + doc[often].astype(np.uint64) + np.uint64(piece)), pair) % np.uint64(tasks)
    by_word = np.argsort(own)
    by_word = by_word[np.argsort(task[by_word].astype(np.uint16 if tasks < 1 << 16 else np.uint32), kind="stable")]
    own, task = own[by_word], task[by_word]
    new_task = np.append(True, task[1:] != task[:-1])
    new = np.flatnonzero(new_task | np.append(True, own[1:] != own[:-1]))
    at = np.append(np.flatnonzero(new_task), len(task))
    word_at, rows = np.searchsorted(new, at), len(at) - 1
    return pa.record_batch({
        "piece": np.full(rows, piece), "task": task[at[:-1]].astype(np.int32),
        "keys": pa.array([keys.take(order).to_pylist()] + [None] * (rows - 1), pa.list_(keys.type)),
        "sizes": pa.array([np.diff(begins)] + [None] * (rows - 1), pa.list_(pa.int32())),
        "learned": np.full(rows, train.sum(), np.int32),
        "words": _lists(own[new].view(np.int64), word_at),
        "times": _lists(np.diff(np.append(new, len(own))).astype(np.int32), word_at),
        "before": _lists(before[by_word].view(np.int32), at), "doc": _lists(doc[by_word], at)})


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _scored_task(table: pa.Table, corpus: Corpus) -> pa.Table:
    """Build the trie of one task from its training texts, and add up what its
    tokens give each document that has any of them. A row for each piece."""
    own = np.repeat(_flat(table, "words").view(np.uint64), _flat(table, "times"))
    before, doc = _flat(table, "before").view(np.uint32), _flat(table, "doc").astype(np.int64)
    row = np.repeat(np.arange(len(table)), table["doc"].combine_chunks().value_lengths())
    train, doc = doc < table["learned"].to_numpy()[row], doc + (row << 15)
    order = np.argsort(own, kind="stable")
    own, before, doc, train = own[order], before[order], doc[order], train[order]
    trie = Trie(own[train], before[train], corpus)
    counts, value = trie.scores(own, before, corpus)
    value -= np.log10(counts + corpus.weight((own >> np.uint64(32)).astype(np.uint32)))  # as the word before the next
    there, doc = np.unique(doc, return_inverse=True)
    begins = np.searchsorted(there, np.arange(len(table) + 1) << 15)
    return pa.table({
        "piece": table["piece"].combine_chunks(), "keys": table["keys"].combine_chunks(), "sizes": table["sizes"].combine_chunks(),
        "doc": _lists((there & (1 << 15) - 1).astype(np.int16), begins),
        "unknown": _lists(np.bincount(doc, counts == 0).astype(np.int32), begins),
        "base": _lists(np.bincount(doc, np.log10(counts + 0.5)), begins),
        "score": _lists(np.bincount(doc, value).astype(np.float32), begins)})


def _summed(table: pa.Table) -> pa.Table:
    """The documents of one piece, with what all tasks gave them."""
    keys, sizes = (next(x for x in table[name] if x.is_valid).values for name in ("keys", "sizes"))
    doc, sizes = _flat(table, "doc"), sizes.to_numpy().astype(np.int64)
    unknown, base, score = (np.bincount(doc, _flat(table, name), len(keys)) for name in ("unknown", "base", "score"))
    return pa.table({"key": keys, "n_tokens": sizes, "n_known": sizes - unknown.astype(np.int64), "base": base, "score": score})


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(remainder(F.col("doc_id"), 5) == 1, F.lit(False))
    found = scored(docs.withColumn("train", F.coalesce(remainder(F.col("doc_id"), 5) != 1, F.lit(False))))
    return found.withColumn("held_out", held_out) \
        .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
