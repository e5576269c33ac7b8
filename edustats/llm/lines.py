"""Removing lines that repeat across documents: a segment-partition edit join.

Lines are near copies when a few character edits turn one into the other. Cut
into one segment more than the edits allowed, a line must contain a segment of
every near copy unchanged, at a place that shifts by the edits at most. So the
segments of each line are indexed under its length, and each line probes the
few substrings that can match an index of its own or a slightly smaller
length. Candidates are cut to where they differ and checked with the thresholded
edit distance, which fills only a band of the distance matrix. All of it is built-in column functions.

Longer lines may differ by more edits, one for every 20 characters, when these
stand in one half of the line, as those of a changed word do. Such lines have
the same characters at the beginning or at the end, for almost half their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edustats.llm.tables import read_table, store

EDIT_CHARS = 20  # characters of a line for each edit
PROBE, SEGMENT, END = 1, 2, 3  # roles of a key: the first finds other lines, the others are also found
CROWD = 64  # lines that may share a key before the earliest are tried first
LEADERS = 3  # how many are tried
BLOCK_LINES = 512  # lines of a crowded key on either side of one comparison
BROADCAST_ROWS = 1_000_000  # keys of 8 bytes; more are joined by a shuffle


def _bounded(stored: DataFrame) -> DataFrame:
    """A stored table of single numbers, marked for broadcast if it is small."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def probe_shifts(edits: int, segment: int, shorter: int) -> range:
    """Places, relative to a segment's own, at which a line can hold segment
    number ``segment`` of a near copy that is ``shorter`` characters shorter."""
    low = max(-segment, shorter - (edits - segment))
    return range(low, min(segment, shorter + (edits - segment)) + 1)


def _hash_of(code: Column, begin: Column, size: Column, *kind: Column) -> Column:
    """A hash of some characters, counted from 0, and of what they are."""
    return F.xxhash64(*kind, F.substr(code, (4 * begin + 1).cast("int"), (4 * size).cast("int")))


def _segment(code: Column, length: Column, edits: int, segment: int, shift: int = 0) -> Column:
    """A hash of one segment's place and of the characters found there."""
    parts = edits + 1
    begin = F.floor(length * segment / parts)
    size = F.floor(length * (segment + 1) / parts) - begin
    return _hash_of(code, begin + shift, size, length, F.lit(segment))


def segment_keys(code: Column, length: Column, edits: int) -> tuple[list[Column], list[Column]]:
    """Keys under which a line is indexed, and further ones that it probes."""
    index = [_segment(code, length, edits, k) for k in range(edits + 1)]
    probe = [_segment(code, length - shorter, edits, k, shift)
             for shorter in range(edits + 1) for k in range(edits + 1)
             for shift in probe_shifts(edits, k, shorter) if shorter or shift]
    return index, probe


def end_keys(code: Column, length: Column) -> list[Column]:
    """Keys of a line's beginning and end. Lines that differ in one place only, by
    a character in ``EDIT_CHARS`` at most, share one.

    The ends are a little shorter than half the line, with lengths in steps of
    an eighth or more; a line has those of its own length and of the shortest
    such copy.
    """
    keys = []
    for size in (length, length - F.floor(length / EDIT_CHARS)):
        half = F.greatest(F.lit(4), F.floor((size - F.floor(size / EDIT_CHARS)) / 2)).cast("int")
        half = (half - half % F.pow(F.lit(2), F.floor(F.log2(half)) - 2).cast("int")).cast("int")
        keys += [_hash_of(code, F.lit(0), half, F.lit("begin"), half), _hash_of(code, length - half, half, F.lit("end"), half)]
    return keys


def line_keys(lines: DataFrame, edits: int, in_one_half: bool) -> DataFrame:
    """``line_id, key, role`` of every key of every line."""
    # Four bytes a character, so that a segment is reached without reading what is before it;
    # exploded, so that this is done once for all keys.
    coded = lines.select("line_id", F.explode(F.array(F.encode("line", "UTF-32"))).alias("code")) \
        .withColumn("length", (F.octet_length("code") / 4).cast("int"))
    index, probe = segment_keys(F.col("code"), F.col("length"), edits)
    ends = end_keys(F.col("code"), F.col("length")) if in_one_half else []
    # Each key is a column before they become rows: one expression for all would be too long to be compiled.
    names = [f"key{n}" for n in range(len(ends + index + probe))]
    keys = coded.select("line_id", *(key.alias(name) for name, key in zip(names, ends + index + probe))) \
        .select("line_id", F.posexplode(F.array(*names)).alias("n", "key"))
    return keys.select("line_id", "key",
                       F.when(F.col("n") < len(ends), END).when(F.col("n") < len(ends + index), SEGMENT).otherwise(PROBE).alias("role"))


def _shared_keys(lines: DataFrame, edits: int, in_one_half: bool) -> DataFrame:
    """The rows of :func:`line_keys` whose key several lines have."""
    keys = line_keys(lines, edits, in_one_half)
    shared = keys.groupBy("key").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high")).where("low < high").select("key")
    return store(keys.join(_bounded(store(shared, "segments")), "key").distinct(), "found-segments")


def _texts(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """``line_id, line`` of some lines, once each."""
    wanted = _bounded(store(ids.select("line_id").distinct(), "wanted-lines"))
    return store(lines.join(wanted, "line_id").dropDuplicates(["line_id"]).select("line_id", "line"), "line-texts")


def common_start(one: Column, two: Column) -> Column:
    """How many characters two strings share at their beginning."""
    size = F.least(F.char_length(one), F.char_length(two))

    def longer(found: Column, power: Column) -> Column:
        step = F.pow(F.lit(2), power).cast("int")
        same = (found + step <= size) & (F.substr(one, found + 1, step) == F.substr(two, found + 1, step))
        return F.when(same, found + step).otherwise(found)

    powers = F.sequence(F.floor(F.log2(size)).cast("int"), F.lit(0), F.lit(-1))
    return F.when(size > 0, F.aggregate(powers, F.lit(0), longer)).otherwise(0)


def without_common_ends(pairs: DataFrame, one: str, two: str) -> DataFrame:
    """``pairs`` with the columns ``one`` and ``two`` cut to where they differ.

    Their edit distance stays as it was. Both are cut at the beginning and
    reversed, twice.
    """
    for _ in range(2):
        pairs = pairs.withColumn("_common", common_start(F.col(one), F.col(two)))
        pairs = pairs.withColumns({side: F.reverse(F.substr(F.col(side), F.col("_common") + 1)) for side in (one, two)})
    return pairs.drop("_common")


def _near(pairs: DataFrame, texts: DataFrame, edits: int, in_one_half: bool) -> DataFrame:
    """The pairs ``a, b`` of ids, with ``same_end``, that are near copies."""
    one, two = (texts.select(F.col("line_id").alias(side), F.col("line").alias(f"line_{side}")) for side in "ab")
    more = F.floor(F.least(F.char_length("line_a"), F.char_length("line_b")) / EDIT_CHARS).cast("int")
    limit = F.when(F.col("same_end"), more).otherwise(F.least(more, F.lit(edits))) if in_one_half else F.lit(edits)
    both = pairs.join(one, "a").join(two, "b").withColumn("limit", limit)
    near = F.call_function("levenshtein", F.col("line_a"), F.col("line_b"), F.col("limit")) >= 0
    # Exploded, so that the filter doesn't repeat the steps before it.
    return without_common_ends(both, "line_a", "line_b").select("a", "b", F.explode(F.array(near)).alias("near")) \
        .where("near").select("a", "b")


def near_lines(lines: DataFrame, edits: int, in_one_half: bool = False) -> DataFrame:
    """Pairs ``a, b`` of ids of different lines at most ``edits`` edits apart.

    With ``in_one_half`` also those that have the same beginning or end, for almost
    half of their length (see :func:`end_keys`); no pair then has more edits than
    one for every ``EDIT_CHARS`` characters of the shorter line. ``lines`` has
    ``line_id, line`` and may repeat them.
    """
    found = _shared_keys(lines, edits, in_one_half)
    one, two = found.alias("x"), found.where(F.col("role") != PROBE).alias("y")
    pairs = store(one.join(two, F.expr("x.key = y.key and x.line_id <> y.line_id"))
                  .groupBy(F.least("x.line_id", "y.line_id").alias("a"), F.greatest("x.line_id", "y.line_id").alias("b"))
                  .agg(F.bool_or(F.col("y.role") == END).alias("same_end")), "line-pairs")
    return _near(pairs, _texts(lines, pairs.select(F.explode(F.array("a", "b")).alias("line_id"))), edits, in_one_half)


def later_copies(lines: DataFrame, first: DataFrame, edits: int) -> DataFrame:
    """``line_id`` of lines with a near copy that stands earlier, by the places
    ``first`` of ``line_id``. Near copies are those of :func:`near_lines`.

    One earlier copy is enough. So lines of a crowded key, such as the variants of
    a notice, are first compared with the earliest of them alone, then what is left
    with the earliest left. Lines that this does not settle are compared with all
    earlier ones: of a crowded key by :func:`_copies_in_crowds`, else pair by pair.
    """
    found = _shared_keys(lines, edits, True)
    texts = _texts(lines, found)
    found = store(found.join(first.select("line_id", "first"), "line_id"), "placed-segments")
    crowded = store(found.groupBy("key").agg(F.count("*").alias("lines")).where(F.col("lines") > CROWD), "crowded-keys")
    settled = []
    left = found.join(crowded.select("key"), "key")
    crowds = crowded.count()
    for _ in range(LEADERS if crowds else 0):
        leaders = left.groupBy("key").agg(F.min(F.struct("first", "line_id")).alias("leader"))
        left = store(left.join(leaders, "key").where("line_id <> leader.line_id"), "after-leaders")
        pairs = left.groupBy(F.col("leader.line_id").alias("a"), F.col("line_id").alias("b")) \
            .agg(F.bool_or(F.col("role") == END).alias("same_end"))
        settled.append(store(_near(pairs, texts, edits, True).select(F.col("b").alias("line_id")).distinct(), "settled-lines"))
        left = left.drop("leader").join(settled[-1], "line_id", "left_anti")
    if crowds:
        # Leaders are open as well: a copy of theirs may be one that an earlier leader has settled.
        left = _without(found.join(crowded.select("key"), "key"), settled)
        settled.append(store(_copies_in_crowds(left, found, crowded, texts, edits), "settled-lines"))
        found = found.join(crowded, "key", "left_anti")
    open_lines = _without(found, settled)
    pairs = open_lines.alias("x").join(found.alias("y"), F.expr(f"x.key = y.key and x.first > y.first and (x.role <> {PROBE} or y.role <> {PROBE})")) \
        .groupBy(F.col("y.line_id").alias("a"), F.col("x.line_id").alias("b")).agg(F.bool_or(F.col("y.role") == END).alias("same_end"))
    later = _near(pairs, texts, edits, True).select(F.col("b").alias("line_id"))
    for ids in settled:
        later = later.union(ids)
    return later.distinct()


def _without(found: DataFrame, settled: list[DataFrame]) -> DataFrame:
    for ids in settled:
        found = found.join(ids, "line_id", "left_anti")
    return found


def _copies_in_crowds(left: DataFrame, found: DataFrame, crowded: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """``line_id`` of the lines ``left`` that have an earlier near copy under the same crowded key.

    Lines with one long passage in common can all differ elsewhere, and only their
    distances tell. So none of their pairs is listed: a line looks for a copy in
    blocks of the others, up to the first that it finds. What a line shares with
    the earliest one of its key is measured once, and cut off in each comparison.
    """
    keys = left.select("key").distinct()
    crowd = found.join(crowded, "key").join(keys, "key")
    earliest = crowd.groupBy("key").agg(F.min_by("line_id", "first").alias("model")) \
        .join(texts.select(F.col("line_id").alias("model"), F.col("line").alias("model_line")), "model").drop("model")
    crowd = crowd.join(texts, "line_id").join(earliest, "key") \
        .withColumns({"size": F.char_length("line"), "start": common_start(F.col("line"), F.col("model_line")),
                      "end": common_start(F.reverse("line"), F.reverse("model_line")),
                      "blocks": F.ceil(F.col("lines") / BLOCK_LINES).cast("int")}) \
        .withColumn("block", F.pmod(F.xxhash64("line_id"), F.col("blocks")).cast("int")).drop("model_line", "lines")
    crowd = store(crowd, "crowds")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    one = crowd.join(left.select("line_id").distinct(), "line_id", "left_semi").withColumnRenamed("block", "i").withColumn("j", every)
    two = crowd.withColumnRenamed("block", "j").withColumn("i", every)
    start = "least(x.start, y.start)"
    end = f"least(x.end, y.end, x.size - {start}, y.size - {start})"
    rest_x, rest_y = (f"substr({side}.line, {start} + 1, {side}.size - {start} - {end})" for side in "xy")
    more = f"cast(floor(least(x.size, y.size) / {EDIT_CHARS}) as int)"
    limit = f"if(y.role = {END}, {more}, least({more}, {edits}))"
    near = F.expr(f"""x.key = y.key and x.i = y.i and x.j = y.j and x.first > y.first and (x.role <> {PROBE} or y.role <> {PROBE})
        and abs(x.size - y.size) <= {limit} and levenshtein({rest_x}, {rest_y}, {limit}) >= 0""")
    return one.alias("x").join(two.alias("y"), near, "left_semi").select("line_id").distinct()


def repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 20, common: int = 50,
                   text: str = "text", key: str = "doc_id") -> DataFrame:
    """The lines to remove: ``key, row_id, line_no, line_id``, lines from 0.

    A line of ``min_chars`` characters or more, without the spaces around it,
    stays where it stands first, by the order of keys; later copies go, and so
    does every line that has an earlier near copy: one within ``edits``
    edits, or with more in one half only (see :func:`near_lines`). Shorter
    lines go only as exact copies, and only if they have a letter and stand in
    ``common`` documents or more: rarer ones are part of the text around them.
    Rows equal in key and text count as one document. A null key comes first.
    """
    lines = docs.select(F.col(f"`{key}`").alias(key), F.xxhash64(f"`{key}`", f"`{text}`").alias("row_id"),
                        F.posexplode(F.split(F.col(f"`{text}`"), "\n")).alias("line_no", "line")) \
        .withColumn("line", F.trim("line")).where(F.char_length("line") > 0) \
        .withColumn("line_id", F.xxhash64("line"))
    place = F.struct(key, "row_id", "line_no").alias("place")
    every = lines.select("line_id", place)
    short = lines.where((F.char_length("line") < min_chars) & F.col("line").rlike(r"\p{L}")) \
        .groupBy("line_id", "row_id").agg(F.min(place).alias("place")) \
        .groupBy("line_id").agg(F.min("place").alias("stays"), F.count("*").alias("documents")) \
        .where(F.col("documents") >= common).select("line_id", "stays")
    lines = lines.where(F.char_length("line") >= min_chars)
    places = lines.select("line_id", place)
    first = store(places.groupBy("line_id").agg(F.min("place").alias("first"), F.count("*").alias("times")), "lines")
    later = later_copies(lines.select("line_id", "line"), first, edits).withColumn("later", F.lit(True))
    spoiled = store(first.join(later, "line_id", "left").where("later or times > 1")
                    .select("line_id", F.when(~F.coalesce("later", F.lit(False)), F.col("first")).alias("stays"))
                    .unionByName(short), "repeats")
    return every.join(spoiled, "line_id").where("stays is null or place <> stays").select("place.*", "line_id")


def without_repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 20, common: int = 50,
                           text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with repeated lines cut out of the texts, and ``lines_removed``.

    See :func:`repeated_lines` for which lines go. All rows and columns stay, but
    one named ``lines_removed`` is replaced; a text may become empty, and a null text stays null.
    """
    bits = repeated_lines(docs, edits, min_chars, common, text, key) \
        .groupBy("row_id", F.floor(F.col("line_no") / 63).alias("block")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(line_no % 63 as int))")).alias("bits")) \
        .groupBy("row_id").agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("gone"),
                               F.sum(F.bit_count("bits")).alias("lines_removed"))
    rows, removed = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), F.coalesce("lines_removed", F.lit(0)).cast("long")
    marked = docs.select(rows, F.xxhash64(f"`{key}`", f"`{text}`").alias("row_id"), F.col(f"`{text}`").alias("text"))
    kept = F.expr("""array_join(filter(split(text, '\\n'), (line, i) ->
        getbit(coalesce(gone[cast(floor(i / 63) as bigint)], 0L), i % 63) = 0), '\\n')""")
    cut = marked.join(bits, "row_id", "left").withColumn("text", F.when(F.col("lines_removed") > 0, kept).otherwise(F.col("text")))
    return cut.select(*(F.col("text").alias(c) if c == text else F.col(f"document.`{c}`") for c in docs.columns if c != "lines_removed"),
                      removed.alias("lines_removed"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand in an earlier one."""
    return without_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
