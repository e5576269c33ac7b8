"""Language of texts, word by word: a linear-chain conditional random field.

A word speaks for a language by its beginning and end, the character groups in
it and, if it is a frequent word, by itself; learned transitions say how likely
the next word is in the same language. The forward-backward pass gives each
word's probabilities, also in texts that switch between languages, and their
mean is the language of the text.

All words of a batch form one chain that starts anew at each text. It is cut
into about as many pieces as a piece has words, and all pieces advance one
word at a time together.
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

SAMPLE_ROWS = 2_000  # labelled documents that the field is fitted on, at most
GROUP_BITS = 16  # character groups are hashed to so many bits, words as well
BATCH_BYTES = 1 << 21

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Features of the words of some texts."""

    groups: np.ndarray  # hashed group of three bytes that ends at each byte of a word, and after it
    first: np.ndarray  # where each word's groups begin
    lexicon: np.ndarray  # hash of each word
    begins: np.ndarray  # where each text's words begin, and the end


def features(texts: pa.Array) -> Words:
    """Words with at least one letter; the rest say nothing of a language."""
    raw, bounds = text_bytes(texts)
    starts, ends = word_bounds(raw, bounds)
    hashes, _ = word_hashes(texts)
    letters = np.concatenate(([0], np.cumsum(_LETTER[raw])))
    some = letters[ends] > letters[starts]
    starts, ends, hashes = starts[some], ends[some], hashes[some]
    size = ends - starts + 1
    first = np.concatenate(([0], np.cumsum(size)))
    # Each word with a blank after it: groups at its edges are its affixes.
    at = np.arange(first[-1]) + np.repeat(starts - first[:-1], size)
    data = np.append(_LOWER[raw], np.uint32(0))[at]
    data[first[1:] - 1] = 0
    before = np.concatenate((np.zeros(2, np.uint32), data))
    one, two = before[1:-1], before[:-2].copy()
    two[first[:-1]] = 1  # the first group of a word is its first byte alone
    mixed = (data + one * np.uint32(257) + two * np.uint32(66049)) * np.uint32(2654435761)
    return Words((mixed >> np.uint32(32 - GROUP_BITS)).astype(np.int64), first[:-1],
                 (hashes >> np.uint64(64 - GROUP_BITS)).astype(np.int64), np.searchsorted(starts, bounds))


class Field(NamedTuple):
    """Weights: character group x language, word x language, language before x after."""

    languages: list[str]
    groups: np.ndarray
    lexicon: np.ndarray
    moves: np.ndarray

    def evidence(self, words: Words) -> np.ndarray:
        """Word x language scores, as factors whose largest is 1."""
        score = np.add.reduceat(self.groups[words.groups], words.first, axis=0) + self.lexicon[words.lexicon] \
            if len(words.first) else np.zeros((0, len(self.languages)), np.float32)
        return np.exp(score - score.max(axis=1, keepdims=True))

    def marginals(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probabilities, and the expected moves between neighbours."""
        count, kinds = len(words.first), len(self.languages)
        if not count:
            return np.zeros((0, kinds)), np.zeros((kinds, kinds))
        length = int(np.ceil(np.sqrt(count)))
        chains = -(-count // length)
        shown = np.ones((chains * length, kinds))
        shown[:count] = self.evidence(words)
        fresh = np.zeros(chains * length, bool)
        fresh[np.minimum(words.begins[:-1], count - 1)[np.diff(words.begins) > 0]] = True
        shown, fresh = shown.reshape(chains, length, kinds), fresh.reshape(chains, length)
        moves = np.exp(self.moves)
        forward = _passes(shown, fresh, moves)
        # Backward, the chain starts anew before each text's first word.
        ahead = np.roll(fresh.ravel(), -1).reshape(chains, length)
        backward = _passes(shown[::-1, ::-1], ahead[::-1, ::-1], moves.T)[::-1, ::-1]
        both = forward * backward / shown
        both = (both / both.sum(2, keepdims=True)).reshape(-1, kinds)[:count]
        left = forward.reshape(-1, kinds)[:count][:-1]
        right = backward.reshape(-1, kinds)[:count][1:]
        inside = ~fresh.ravel()[1:count]
        left, right = left[inside], right[inside]
        scale = ((left @ moves) * right).sum(1, keepdims=True)
        return both, (left / np.maximum(scale, 1e-300)).T @ right * moves


def _passes(shown: np.ndarray, fresh: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Forward probabilities of a chain cut into rows, each scaled to sum 1."""
    chains, length, kinds = shown.shape
    # What a row makes of each language that the word before it may have.
    state = np.broadcast_to(np.eye(kinds), (chains, kinds, kinds)).copy()
    for k in range(length):
        state = (state.reshape(-1, kinds) @ moves).reshape(chains, kinds, kinds)
        state[fresh[:, k]] = 1.0
        state *= shown[:, None, k]
        state /= state.sum((1, 2), keepdims=True)
    before = np.empty((chains, kinds))
    now = np.ones(kinds)
    for c in range(chains):
        before[c] = now
        now = now @ state[c]
        now /= now.sum()
    out = np.empty_like(shown)
    for k in range(length):
        before = before @ moves
        before[fresh[:, k]] = 1.0
        before *= shown[:, k]
        before /= before.sum(1, keepdims=True)
        out[:, k] = before
    return out


def fit(texts: list[str], labels: list[str], rounds: int = 6, rate: float = 0.5, decay: float = 1e-4) -> Field:
    """Fit a field to texts in one language each, by scaled gradient steps on
    the likelihood of all words' languages."""
    languages = sorted(set(labels))
    kinds = len(languages)
    field = Field(languages, np.zeros((1 << GROUP_BITS, kinds), np.float32),
                  np.zeros((1 << GROUP_BITS, kinds), np.float32), np.zeros((kinds, kinds)))
    squares = [np.full(w.shape, 1e-2) for w in field[1:]]
    if kinds < 2:
        return field
    label = np.array([languages.index(x) for x in labels])
    batches = [(features(some), label[k:k + len(some)]) for k, some in pieces(pa.array(texts, pa.string()), BATCH_BYTES // 16)]
    for _ in range(rounds):
        for words, own in batches:
            if not len(words.first):
                continue
            chance, moved = field.marginals(words)
            state = np.repeat(own, np.diff(words.begins))
            error = -chance
            error[np.arange(len(state)), state] += 1
            each = np.repeat(np.arange(len(state)), np.diff(np.append(words.first, len(words.groups))))
            stays = np.bincount(own, np.maximum(np.diff(words.begins) - 1, 0), kinds)
            slopes = [np.stack([np.bincount(words.groups, error[each, k], 1 << GROUP_BITS) for k in range(kinds)], 1),
                      np.stack([np.bincount(words.lexicon, error[:, k], 1 << GROUP_BITS) for k in range(kinds)], 1),
                      np.diag(stays) - moved]
            for weight, slope, square in zip(field[1:], slopes, squares, strict=True):
                slope = slope / len(state) - decay * weight
                square += slope ** 2
                weight += (rate * slope / np.sqrt(square)).astype(weight.dtype)
        np.clip(field.moves, -4, 4, out=field.moves)  # one-language texts never show a switch
    return field


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Field:
    """Fit a field on at most ``sample_rows`` of ``doc_id, text, lang``, picked by
    a hash of the id. Rows with a null in any of them are left out."""
    picked = docs.where("doc_id is not null and lang is not null and text is not null").select("doc_id", "lang") \
        .distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "lang").limit(sample_rows)
    rows = docs.join(F.broadcast(picked), ["doc_id", "lang"]).select("lang", "text").collect()
    rows = sorted((r.lang, r.text) for r in rows if r.text)
    rows = [rows[k] for k in np.random.default_rng(0).permutation(len(rows))]
    return fit([t for _, t in rows], [x for x, _ in rows])


def language(field: Field, text: Column) -> Column:
    """A struct of a text's language and its mean probability over the words.
    Texts without a letter are ``und`` with score 0."""
    @arrow_udf("struct<lang: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for _, some in pieces(texts, BATCH_BYTES):
            words = features(some)
            chance, _ = field.marginals(words)
            total = np.concatenate((np.zeros((1, max(1, len(field.languages)))), np.cumsum(chance, 0))) \
                if field.languages else np.zeros((1, 1))
            for begin, end in zip(words.begins[:-1], words.begins[1:], strict=True):
                if begin == end or not field.languages:
                    names.append("und")
                    scores.append(0.0)
                else:
                    mean = (total[end] - total[begin]) / (end - begin)
                    names.append(field.languages[int(mean.argmax())])
                    scores.append(float(min(1.0, mean.max())))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])
    return identify(F.when(text.rlike(r"\p{L}"), text))  # signs and digits outside ASCII are no letters


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    field = train(docs.where(remainder(F.col("doc_id"), 4) != 2))
    return docs.select("doc_id", F.coalesce(remainder(F.col("doc_id"), 4) == 2, F.lit(False)).alias("held_out"),
                       language(field, F.col("text")).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
