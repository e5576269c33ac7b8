"""Scores of texts against plain counts, whatever the number of tasks."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from edustats.llm import language_model

# Made-up texts over a few words, some of them null or blank.
_rng = random.Random(5)
TEXTS = [" ".join(_rng.choices("The tea pot of an old man is Here".split(), k=_rng.randrange(40))) for _ in range(60)] + [None, " \n"]


def _words(text):
    return [*(text or "").lower().split(), None]


@pytest.mark.parametrize("tasks", [3, 500])
def test_scores_equal_plain_counts(spark, monkeypatch, tasks):
    monkeypatch.setattr(language_model, "LEAST_TASKS", tasks)
    monkeypatch.setattr(language_model, "FREQUENT", 10)
    rows = [(n, text, n % 5 != 1) for n, text in enumerate(TEXTS)]
    found = {r.doc_id: r for r in language_model.scored(spark.createDataFrame(rows, "doc_id long, text string, train boolean")).collect()}
    single = Counter(w for _, text, train in rows if train for w in _words(text))
    pairs = Counter(p for _, text, train in rows if train for p in zip([None, *_words(text)], _words(text)))
    total = sum(single.values())
    share = {w: (single[w] + 0.5) / (total + 0.5 * (len(single) + 1)) for _, text, _ in rows for w in _words(text)}
    often = {w: n if n * 10 >= total else 0 for w, n in single.items()}
    assert len(found) == len(rows)
    for n, text, _ in rows:
        words, weight = _words(text), lambda w: max(often.get(w, 0), language_model.PRIOR)
        base = sum(math.log10(share[w]) for w in words)
        score = sum(math.log10((pairs[v, w] + weight(v) * share[w]) / (single[v] + weight(v))) for v, w in zip([None, *words], words))
        assert (found[n].n_tokens, found[n].train_tokens) == (len(words), total)
        assert found[n].n_known == sum(single[w] > 0 for w in words)
        assert found[n].base_score == pytest.approx(base, rel=1e-9)
        assert found[n].score == pytest.approx(score, abs=0.002 * len(words))


def test_tasks_return_no_more_values_than_they_have_tokens():
    none = np.zeros(0, np.uint64)
    corpus = language_model.Corpus(1000, 100, none, none.astype(np.int64))
    texts = pa.array(TEXTS)
    for tasks in (7, 10_000):
        dealt = pa.Table.from_batches([language_model._dealt(0, texts, pa.array(range(len(TEXTS))), pa.array([True] * len(TEXTS)), corpus, tasks)])
        values = [len(language_model._scored_task(dealt.slice(k, 1), corpus)["doc"][0]) for k in range(len(dealt))]
        assert len(dealt) <= 10 and all(values) and sum(values) <= sum(len(_words(t)) for t in TEXTS)
