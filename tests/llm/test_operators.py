"""The corpus operators on a few odd rows: nulls, blanks, repeated rows and keys,
a very long text, extra columns, and no rows at all."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from edustats.llm import benchmark_leaks, language_model, languages, lines, mixing, near_duplicates, pages, personal_data, quality, vectors

LONG = " ".join(f"w{n % 5000}x{n // 7}" for n in range(60_000))
FIRST = " ".join(f"word{n}" for n in range(60))
# Made-up documents.
ROWS = [(1, FIRST, "en", "a"), (2, FIRST + " more", "en", "a"), (2, FIRST + " more", "en", "a"), (3, None, None, None),
        (4, "", "en", "b"), (None, "short text", None, "b"), (5, LONG, "de", "b"), (6, "  \n ", "de", None),
        (7, "A line that is long enough to be looked at, 1.\nown", "de", "c"),
        (8, "A line that is long enough to be looked at, 2.\nother", "de", "c")]


@pytest.fixture(params=["rows", "empty"])
def docs(request, spark):
    frame = spark.createDataFrame(ROWS if request.param == "rows" else [], "doc_id long, text string, lang string, source string")
    return frame.selectExpr("*", "'x' as n", "1 as set_id", "2 as line", "3 as size")


def test_near_duplicates_and_lines(docs):
    found = near_duplicates.near_duplicates(docs).collect()
    size = docs.count()
    assert len(found) == size
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    cut = lines.without_repeated_lines(docs)
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert cut.count() == size
    if size:
        groups = {r.doc_id: r.component_id for r in found}
        assert groups == {1: 1, 2: 1, 3: 3, 4: 4, None: None, 5: 5, 6: 6, 7: 7, 8: 8}
        assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "4", "5", "6", "7", "8", "None"]
        assert texts[8] == "other" and texts[7] == ROWS[8][1] and texts[3] is None and texts[5] == LONG


def test_only_keys_of_different_sets_count_as_repeated(spark):
    # Made-up texts: exact copies share all keys, and only a changed text makes them count.
    one = " ".join(f"w{n}" for n in range(100))
    copies = spark.createDataFrame([(one,), (one,), (None,)], "text string")
    assert near_duplicates.repeated_places(copies, 5, 80).count() == 0
    both = copies.union(spark.createDataFrame([(one + " more",)], "text string"))
    places = near_duplicates.repeated_places(both, 5, 80)
    assert places.count() > 10
    few = near_duplicates.membership(places)
    assert len(few) < 10_000
    assert near_duplicates._has(few, np.array([r.place for r in places.collect()], np.uint64)).all()


def test_a_filter_of_few_ids_takes_little_memory(spark):
    ids = spark.range(5000).selectExpr("xxhash64(id) as place").cache()
    tracemalloc.start()
    few = near_duplicates.membership(ids)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert near_duplicates._has(few, np.array([r.place for r in ids.collect()], np.int64).view(np.uint64)).all()
    assert len(few) < 100_000 and peak < 8_000_000
    assert not near_duplicates.membership(ids.limit(0)).any()


def test_groups_of_a_family_of_copies_equal_a_plain_comparison(spark):
    # Made-up texts: copies of copies, each with some words replaced.
    rng = random.Random(8)
    texts = [[f"w{n}" for n in range(150)]]
    for _ in range(150):
        copy = list(rng.choice(texts))
        for at in rng.sample(range(150), rng.randrange(1, 7)):
            copy[at] = f"x{rng.randrange(10_000)}"
        texts.append(copy)
    sets = [{tuple(t[k:k + 5]) for k in range(146)} for t in texts]
    least = list(range(len(sets)))
    links = [(a, b) for a in least for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert [found[k] for k in range(len(sets))] == least and 3 < len(set(least)) < 140


def test_lines_one_edit_apart_equal_a_plain_comparison(spark):
    # Made-up lines: each a few random edits away from another.
    rng = random.Random(9)
    texts = {"abcdefghij" * 4}
    while len(texts) < 120:
        line = rng.choice(sorted(texts))
        for _ in range(rng.randrange(1, 3)):
            at = rng.randrange(len(line))
            line = line[:at] + rng.choice(["", "z", line[at] + "y"]) + line[at + 1:]
        texts.add(line)
    texts = sorted(texts)

    def one_edit(a, b):
        a, b = sorted((a, b), key=len)
        k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
        return a[k + (len(a) == len(b)):] == b[k + 1:]
    plain = {(a, b) for a in range(len(texts)) for b in range(a) if one_edit(texts[a], texts[b])}
    frame = spark.createDataFrame(list(enumerate(texts)), "line_id long, line string")
    found = {(max(r.a, r.b), min(r.a, r.b)) for r in lines.near_lines(frame.union(frame), 1).collect()}
    assert found == plain and plain


def test_common_ends_are_cut(spark):
    rows = [("", "", "", ""), ("same", "same", "", ""), ("aa", "aaa", "", "a"), ("", "x", "", "x"), ("xaby", "xcy", "ab", "c"),
            ("é🙂bcd", "é🙂bd", "c", ""), ("abc", "xyz", "abc", "xyz"), (None, "x", None, None)]
    frame = spark.createDataFrame(rows, "one string, two string, rest_one string, rest_two string")
    for r in lines.without_common_ends(frame, "one", "two").where("one is not null").collect():
        assert (r.one, r.two) == (r.rest_one, r.rest_two)


def test_lines_with_one_changed_word_are_near_copies(spark):
    # Made-up lines of many lengths, each with a copy in which one stretch is replaced.
    rng = random.Random(10)
    rows = []
    for size in [*range(20, 130), 300, 1000, 5000]:
        line = "".join(rng.choice("abcdefghijklm") for _ in range(size))
        old, new = size // 20, rng.randrange(size // 20 + 1)
        at = rng.randrange(size - old)
        new = "z" * (new if size - old + new >= 20 * old else old)
        rows += [(2 * len(rows), line), (2 * len(rows) + 1, line[:at] + new + line[at + old:])]
    found = {(r.a, r.b) for r in lines.near_lines(spark.createDataFrame(rows, "line_id long, line string"), 1, in_one_half=True).collect()}
    assert {(min(p), max(p)) for p in found} == {(a[0], b[0]) for a, b in zip(rows[::2], rows[1::2], strict=True)}
    text = "The committee will meet again on the first Monday of September to discuss the new budget for all of its schools, roads and parks."
    docs = spark.createDataFrame([(1, text), (2, text.replace("Monday", "Friday") + "\nown")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.without_repeated_lines(docs).collect()} == {1: text, 2: "own"}


@pytest.mark.parametrize("crowd", [3, 1000])
def test_lines_with_an_earlier_near_copy(spark, monkeypatch, crowd):
    # Made-up variants of two notices, some of them far from all others, in random places.
    monkeypatch.setattr(lines, "CROWD", crowd)
    rng = random.Random(11)
    notices = ["This page was last changed by the office on a day in %s of that year.", "Please send all questions to the desk in %s before noon."]
    some = [notices[k % 2] % "".join(rng.choice("abc") for _ in range(rng.choice([2, 2, 2, 9]))) for k in range(60)]
    some = list(dict.fromkeys(some))
    frame = spark.createDataFrame(list(enumerate(some)), "line_id long, line string").cache()
    first = frame.selectExpr("line_id", "struct((line_id * 7) % 61 as place) as first")
    later = {max(p, key=lambda n: n * 7 % 61) for p in lines.near_lines(frame, 2, in_one_half=True).collect()}
    assert 9 < len(later) < len(some)
    assert {r.line_id for r in lines.later_copies(frame, first, 2).collect()} == later


def test_large_sets_are_compared_in_ranges_of_shingles():
    # Made-up sets of 20,000 shingles; every second one has nine tenths in common with the one before it.
    rng = np.random.default_rng(13)
    sets = [rng.integers(-2**63, 2**63, 20_000) for _ in range(100)]
    for k in range(1, 100, 2):
        sets[k][:18_000] = sets[k - 1][:18_000]
    table = pa.table({"hub": [5] * 100, "set_id": range(100), "left": [True] * 100, "right": [k % 4 < 2 for k in range(100)],
                      "n": [20_000] * 100, "items": pa.array(sets, pa.list_(pa.int64()))})
    tracemalloc.start()
    found = near_duplicates.links_around_hubs(table, 80).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [{"a": k + 1, "b": k, "hub": 5} for k in range(0, 100, 4)]
    assert peak < 6 * table.nbytes


def test_lines_with_one_passage_in_common_are_not_paired(spark, monkeypatch):
    # Made-up lines that end in the same long passage; every tenth begins almost like the one before it.
    rng = random.Random(12)
    passage = "".join(rng.choice("abcdefghijklm ") for _ in range(300))
    some = []
    for k in range(200):
        begin = "".join(rng.choice("nopqrstuvwxyzé") for _ in range(60))
        some.append((some[-1][:20] + "A" + some[-1][23:60] if k % 10 == 9 else begin) + passage)
    # The second is a copy of the first, the third one of the second only.
    some[1] = "A" * 12 + some[0][12:]
    some[2] = "A" * 12 + "B" * 12 + some[0][24:]
    frame = spark.createDataFrame(list(enumerate(some)), "line_id long, line string").cache()
    paired, near = [], lines._near
    monkeypatch.setattr(lines, "_near", lambda pairs, *rest: paired.append(pairs.count()) or near(pairs, *rest))
    monkeypatch.setattr(lines, "BLOCK_LINES", 70)
    found = lines.later_copies(frame, frame.selectExpr("line_id", "struct(line_id as place) as first"), 2).collect()
    assert sorted(r.line_id for r in found) == [1, 2, *range(9, 200, 10)]
    assert sum(paired) < 5 * len(some)


def test_short_lines_of_many_documents_are_removed(spark):
    # Made-up documents with notices, short lines and brackets.
    rows = [(k, f"own{k}\nAll rights reserved.\nRead more\n}}\n" + ("Rare\nRare" if k < 5 else "")) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in lines.without_repeated_lines(docs).collect()}
    assert found[0] == rows[0][1] and found[1] == "own1\n}\nRare\nRare" and found[59] == "own59\n}\n"
    few = {r.doc_id: r.text for r in lines.without_repeated_lines(docs.where("doc_id < 9")).collect()}
    assert few[8] == "own8\nRead more\n}\n"


def test_scores_of_texts(docs, spark):
    labels = spark.createDataFrame([(1, 1), (1, 1), (4, 0), (None, 0), (5, None)], "doc_id long, quality int")
    size = docs.count()
    scores = [r.score for r in quality.scored(docs, labels).collect()]
    assert len(scores) == size and all(0 <= s <= 1 for s in scores)
    found = docs.select("doc_id", languages.language(languages.train(docs), docs.text).alias("l")).collect()
    assert all(r.l.lang == "und" for r in found if r.doc_id in (3, 4, 6))
    scored = {r.doc_id: r for r in language_model.scored(docs.selectExpr("*", "doc_id <> 1 as train")).collect()}
    if size:
        assert scored[3].n_tokens == 1 and scored[5].n_tokens == 60_001 and scored[1].n_known == 61
        assert all(r.score < 0 for r in scored.values())


def test_frequent_pairs_are_counted_where_they_are_rare(spark):
    # Made-up texts: a pair that is dense in one part and thin in the other.
    thin = "a b " + " ".join(f"w{n}" for n in range(200_000)) + " a b"
    parts = [spark.createDataFrame([(text, True)], "text string, train boolean") for text in (thin, "a b " * 50)]
    corpus = language_model._survey(parts[0].union(parts[1]))
    own, before, _ = language_model.tokens(pa.array(["a b"]))
    assert corpus.count(language_model._pair(own, before))[1] == 52


def test_mix_leaks_and_personal_data(docs, spark):
    size = docs.count()
    mix = mixing.mixed(docs).collect()
    assert len(mix) == size and all(r.taken <= 2 * r["size"] for r in mix)
    for source_size, target in {(r.source_size, r.target) for r in mix}:
        taken = sum(r.taken for r in mix if (r.source_size, r.target) == (source_size, target))
        assert source_size == 0 or abs(taken - target) <= 1
    items = spark.createDataFrame([(9, " ".join(FIRST.split()[20:50])), (9, None), (10, "too short")], "item_id long, text string")
    assert sorted({r.doc_id for r in benchmark_leaks.leaked_items(docs, items).collect()}) == ([1, 2] if size else [])
    assert benchmark_leaks.decontaminated(docs, items.limit(0)).count() == size
    assert personal_data.personal_data(docs).count() == size


def test_rows_of_the_mix_hold_the_targets(spark):
    # Made-up documents; two rows are equal.
    rows = [(k, " ".join(f"w{k}" for _ in range(3 + k % 7)), "abc"[k % 3 if k < 60 else 1]) for k in range(150)]
    docs = spark.createDataFrame([*rows, rows[0], rows[0]], "doc_id long, text string, source string")
    targets = {r.source: r.target for r in mixing.mixed(docs).join(docs.select("doc_id", "source").distinct(), "doc_id").collect()}
    words = dict.fromkeys(targets, 0)
    served = mixing.mixed_documents(docs).collect()
    for r in served:
        assert len(r.text.split()) == r.words_taken
        words[r.source] += r.words_taken
    assert all(abs(words[s] - targets[s]) <= 1 for s in targets)
    assert sum(r.doc_id == 0 for r in served) == 6 and len({r.mix_order for r in served if r.doc_id == 0}) == 6


def test_leaks_in_capitals_with_accents(spark):
    text = "été où près ça là déjà naïf forêt âme île"
    docs = spark.createDataFrame([(1, text.upper()), (2, "rien de tout cela ici non plus")], "doc_id long, text string")
    items = spark.createDataFrame([(9, text)], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.coverage) for r in benchmark_leaks.leaked_items(docs, items).collect()] == [(1, 9, 1.0)]


def test_vectors_and_pages(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.01]), (2, [2.0, 0.01]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]),
            (6, [0.0, 3.0]), (7, [1.0]), (None, [1.0, None])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = sorted((str(r.vec_id), r.n_links, r.component_id) for r in vectors.near_vectors(frame).collect())
    assert found == [("1", 2, 1), ("2", 2, 1), ("2", 2, 1), ("3", 0, 3), ("4", 0, 4), ("5", 0, 5), ("6", 0, 6), ("7", 0, 7), ("None", 0, None)]
    assert vectors.near_vectors(frame.limit(0)).count() == 0
    html = spark.createDataFrame([(None,), ("",), ("<article><p>x</p></article>",)], "html string")
    assert [r[0] for r in html.select(pages.main_text(html.html)).collect()] == ["", "", "x"]
