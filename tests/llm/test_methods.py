"""The methods behind the corpus operators, against plain versions of them."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from edustats.llm import benchmark_leaks, language_model, languages, near_duplicates, pages, personal_data, quality, vectors
from edustats.llm.elias_fano import EliasFano
from edustats.llm.words import shingles, word_hashes


def test_words_are_split_and_lowered_like_bytes():
    texts = ["Hello  world", None, "", "a\x0bB\r\nÉ é", "x" * 1_500_000 + " hello", " \t"]
    hashes, begins = word_hashes(pa.array(texts))
    names: dict[int, bytes] = {}
    for text, begin, end in zip(texts, begins[:-1], begins[1:], strict=True):
        words = (text or "").encode().lower().split()
        assert len(words) == end - begin
        for word, code in zip(words, hashes[begin:end].tolist(), strict=True):
            assert names.setdefault(code, word) == word
    assert len(set(names.values())) == len(names)


def test_elias_fano_round_trip_and_successor():
    rng = np.random.default_rng(1)
    for values in ([], [0], [5, 5, 5], rng.integers(0, 1 << 63, 3000), rng.integers(0, 4000, 3000)):
        values = np.sort(np.array(values, np.uint64))
        coded = EliasFano(values)
        assert (coded.get(np.arange(len(values))) == values).all()
        wanted = np.concatenate((values, values + np.uint64(1), np.array([0, 1 << 63], np.uint64)))
        assert (coded.successor(wanted) == np.searchsorted(values, wanted)).all()


@pytest.mark.parametrize("percent", [80, 85])
def test_linked_sets_always_share_a_cell(percent):
    rng = np.random.default_rng(2)
    for size in [*range(5, 60, 3), 200, 1000]:
        for _ in range(20):
            one = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
            out = rng.integers(0, size * (100 - percent) // 100 + 1)
            new = rng.integers(0, size * (100 - percent) // 100 + 1)
            two = np.unique(np.concatenate((rng.permutation(one)[out:], rng.integers(0, 1 << 63, new, dtype=np.uint64))))
            shared = len(np.intersect1d(one, two))
            if shared < size and 100 * shared >= percent * (len(one) + len(two) - shared):
                keys = (near_duplicates.cell_keys(x, percent) for x in (one, two))
                assert len(np.intersect1d(*keys))


@pytest.mark.parametrize("percent", [80, 85])
def test_only_linked_sets_share_as_many_cells_as_they_must(percent):
    rng = np.random.default_rng(4)

    def enough(one, two):
        """Whether both sets find in some band as many common keys as a linked set has."""
        return any(len(np.intersect1d(a, b)) >= max(m, n) for (a, m) in near_duplicates.sketches(one, percent)
                   for (b, n) in near_duplicates.sketches(two, percent))
    for size in [*range(7, 60), *range(200, 1000, 37)]:
        pool = rng.permutation(np.unique(rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64) * np.uint64(2)))
        one = np.sort(pool[:size])
        most = size * (100 - percent) // 100  # members that a linked part of the set lacks
        swapped = size * (100 - percent) // (100 + percent)  # members that a linked set of the same size has instead
        assert enough(one, np.sort(pool[most:size]))
        assert enough(one, np.sort(pool[swapped:size + swapped]))
        if size >= 200:  # half of the members in common, as when two texts quote the same passage
            assert not enough(one, np.sort(pool[size // 2:size // 2 + size]))


def test_packed_join_keys_take_eight_bytes_each():
    texts = pa.array([" ".join(f"w{n * k}" for n in range(200)) for k in range(1, 40)] + [None, "", "two words"])
    sets = list(near_duplicates.shingle_sets(texts, 5))
    keys = np.concatenate([near_duplicates.cell_keys(members, 80) for members in sets])
    batches = list(near_duplicates.packed_keys(texts, 5, 80))
    assert sum(len(packed) for batch in batches for packed in batch["packed"].to_pylist()) == 8 * len(keys)
    places = [(part << 26) + (int(number) >> 38) for batch in batches
              for part, packed in zip(batch["range"].to_pylist(), batch["packed"].to_pylist(), strict=True)
              for number in np.frombuffer(packed, np.uint64)]
    assert sorted(places) == sorted((keys & np.uint64((1 << 36) - 1)).tolist())


def test_intersections_of_frequent_and_rare_items():
    rng = np.random.default_rng(3)
    sets = [np.unique(np.concatenate((np.arange(20), rng.integers(20, 300, 30)))) for _ in range(90)]
    left = rng.random(90) < 0.4
    found = near_duplicates.intersections(np.concatenate(sets), np.repeat(np.arange(90), [len(s) for s in sets]), left)
    one, two = np.flatnonzero(left), np.flatnonzero(~left)
    assert (found == [[len(np.intersect1d(sets[a], sets[b])) for b in two] for a in one]).all()


def test_fixed_spans_equal_plain_patterns():
    kinds = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([ \-]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]")

    def accepted(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return (kind == 0 or kind == 1 and all(int(p) <= 255 for p in text.split("."))
                or kind == 2 and 14 <= len(digits) <= 19 and personal_data.luhn(digits) or kind == 3 and 10 <= len(digits) <= 15)
    rng = random.Random(4)
    parts = ["a.b@c.de", "@", ".", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-0199", "-", " ", "é", "9" * 15, "x"]
    for _ in range(3000):  # made-up personal data in random surroundings
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(9)))
        plain = sorted((m.start(), k, m.end()) for k, p in enumerate(kinds) for m in re.finditer(p, text) if accepted(k, m[0]))
        assert sorted(personal_data.fixed_spans(text)) == plain, text


def test_pairs_count_as_much_in_a_large_corpus():
    none = np.zeros(0, np.uint64)
    corpus = language_model.Corpus(10**10, 10**6, none, none.astype(np.int64))
    own, before = np.full(1000, 1 << 40, np.uint64), np.full(1000, 7, np.uint32)
    _, value = language_model.Trie(own, before, corpus).scores(own[:1], before[:1], corpus)
    assert 10 ** value[0] / (1000 + corpus.weight(before[:1])[0]) > 0.95


def test_tiles_cover_reordered_items():
    item = np.arange(1, 31, dtype=np.uint64)
    doc = np.concatenate((np.arange(100, 140), item[15:], [7000], item[:15], item[3:9])).astype(np.uint64)
    assert benchmark_leaks.tiled_words(doc, item, 5) == 30
    assert benchmark_leaks.tiled_words(doc[:40], item, 5) == 0
    assert benchmark_leaks.tiled_words(item[::-1].copy(), item, 5) == 0
    assert len(shingles(item, 31)) == 0


def test_vector_links_equal_full_precision():
    rng = np.random.default_rng(5)
    centre = rng.normal(size=(20, 32))
    rows = centre[rng.integers(0, 20, 600)] + rng.normal(size=(600, 32)) * rng.choice([0.05, 0.23, 0.3], (600, 1))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    i, j = vectors.linked(rows[:300], rows[300:], 0.95)
    found = np.zeros((300, 300), bool)
    found[i, j] = True
    full = rows[:300] @ rows[300:].T
    assert (found == (full >= 0.95))[np.abs(full - 0.95) > 1e-12].all() and 0 < found.sum() < found.size


def test_trees_learn_and_ignore_empty_input():
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(2000, 3))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 1] > 0)).astype(float)
    model = quality.fit_trees(rows[:1000], labels[:1000])
    assert ((model.score(rows[1000:]) > 0.5) == labels[1000:]).mean() > 0.95
    assert quality.fit_trees(rows[:0], labels[:0]).score(rows).tolist() == [0.5] * 2000
    assert quality.statistics(pa.array([None, "", " \n"])).tolist() == [[0.0] * 17] * 3


def test_words_of_mixed_texts_get_their_own_language():
    # Made-up words of two invented languages.
    rng = random.Random(7)
    word = {"x": lambda: "".join(rng.choice(["ka", "ku", "ki"]) for _ in range(3)),
            "y": lambda: "".join(rng.choice(["sol", "fen", "mir"]) for _ in range(2))}
    labels = ["x", "y"] * 60
    field = languages.fit([" ".join(word[k]() for _ in range(30)) for k in labels], labels)
    mixed = languages.features(pa.array([" ".join([word["x"]() for _ in range(8)] + [word["y"]() for _ in range(8)]), "1 2", None]))
    chance, _ = field.marginals(mixed)
    assert chance.argmax(1).tolist() == [0] * 8 + [1] * 8
    assert np.allclose(chance.sum(1), 1)
    assert mixed.begins.tolist() == [0, 16, 16, 16]


def test_main_text_of_unseen_layouts():
    model = pages.train(pages.labelled_pages())

    def text(html):
        page = pages.parse(html)
        return [t for (k, t), p in ((b, model.probability([page])[b[0]]) for b in page.blocks) if p >= 0.5]
    assert text('<header class="site"><h1>Site</h1></header><main><h1>A &amp; B</h1><p>one<b>two</b>\n three<p>four'
                '<div class="user-comments"><div>me too</div></div></main><footer>f</footer>') == ["A & B", "onetwo three", "four"]
    assert text('<nav><a href="x>y">menu</a></nav><article><script>"<p>"</script><p>x</article>') == ["x"]
    assert text("") == [] and text("<" * 50 + "<!-- open") == text("<" * 50)


def test_texts_without_letters_have_no_language(spark):
    # Made-up texts; signs outside ASCII are no letters.
    field = languages.fit(["the cat and the dog", "der Hund und die Katze"] * 20, ["en", "de"] * 20)
    texts = ["\u20ac 123 \u2014 \u2026", "\u2022 5 \u00b0", "\U0001f642", "", None, "the dog", "\u00e9t\u00e9"]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string") \
        .select("id", languages.language(field, F.col("text")).lang.alias("lang")).orderBy("id").collect()
    assert [r.lang == "und" for r in found] == [True] * 5 + [False] * 2
