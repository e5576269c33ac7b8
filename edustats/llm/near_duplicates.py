"""Documents whose sets of word shingles overlap: a parity-sketch join.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold. Every shingle is XORed into one cell of a sketch, so each
shingle that only one of two documents has changes at most one cell: the
number of differing cells never exceeds the size of the symmetric difference.
For documents of one size band the threshold bounds that difference by D, and
a sketch of more than D cells must agree in at least one. Equal cells
therefore find every linked pair, and exact set sizes decide.

Distinct sets are compared, not documents, so exact copies cost nothing. Sets
that share cells with the same central set, its hub, are compared in blocks:
first with the hub, then those it has no link with. What this connects needs
no further pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from edustats.llm.graph import components, smallest_reachable
from edustats.llm.tables import read_table, store
from edustats.llm.words import pieces, shingles, word_hashes

BITMAP_BITS = 28  # a membership filter takes at most 2**28 bits, 32 MB, whatever the input
SPARSE = 64  # bits of a filter for each one that is set, if it has fewer than its most
RANGE_BITS, PLACE_BITS = 10, 26  # join keys are first counted by their last 36 bits, in 1,024 ranges
TAG_BITS = 64 - PLACE_BITS  # bits that tell sets apart in that count
TEXT_BYTES = 1 << 20  # bytes of texts cut into shingles at a time; bounds what a Python worker holds besides the sets
BLOCK_SETS = 1024  # sets on either side of one comparison
BLOCK_ITEMS = 1 << 19  # shingles counted at a time
_BLOCK_BITS = 15  # bits in one of Spark's bitmap values


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, sorted. A shorter text is one shingle, a
    text without words has none."""
    for _, some in pieces(texts, TEXT_BYTES):
        words, begins = word_hashes(some)
        runs = shingles(words, size)
        for begin, end in zip(begins[:-1], begins[1:], strict=True):
            if end - begin >= size:
                found = np.sort(runs[begin:end - size + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            else:
                yield shingles(words[begin:end], end - begin)


def set_id(members: np.ndarray) -> int:
    """One number from 0 to 2**63 - 1 per distinct set."""
    return (int(members.sum()) * 0x9E3779B97F4A7C15 + len(members)) % (1 << 64) >> 1


@cache
def size_band(percent: int, band: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The largest set size of a band, the shingle that begins each cell of its
    sketches, and a number for each cell.

    Bands grow by half. With D the most members in which a linked pair can
    differ whose smaller set lies in the band, sketches have D + 1 cells and
    a few spare ones; none if D is 0, when only equal sets can be linked.
    """
    low = 1
    for _ in range(band):
        low = max(low + 1, low * 3 // 2)
    last = max(low, low * 3 // 2 - 1)
    differ = last * (100 - percent) // percent
    cells = differ + 4 + differ // 12 if differ else 0
    begins = [(k << 64) // cells for k in range(cells)]
    places = np.arange(1, cells + 1, dtype=np.uint64) + np.uint64(band << 40)
    return last, np.array(begins, np.uint64), places * np.uint64(0xD1342543DE82EF95)


def sketches(members: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int]]:
    """Join keys of a set: its sketch cells, for every band where it can meet a
    linked set. Equal keys mean the same band, cell and content.

    The size of a set bounds in how many members a linked one can differ, and so
    in how many cells they agree at least. Empty cells say nothing and are left
    out, unless a set has so many that it may agree in no others; two such sets
    can still meet in those. With the keys comes how many of them any linked set
    of the band has at least.
    """
    least = -(-len(members) * percent // 100)  # members of the smallest set it can be linked with
    sums = np.concatenate((np.zeros(1, np.uint64), np.bitwise_xor.accumulate(members)))
    band, last = 0, 0
    while last < len(members):
        last, begins, places = size_band(percent, band)
        band += 1
        if last < least or not len(begins):
            continue
        ends = np.append(np.searchsorted(members, begins), len(members))
        cells = sums[ends[1:]] ^ sums[ends[:-1]]
        full = cells != 0
        # Only in its own band, the last one, can a set be linked with a larger one.
        other = last if last < len(members) else len(members) * 100 // percent
        differ = (len(members) + other) * (100 - percent) // (100 + percent)
        keys, common = cells ^ places, np.count_nonzero(full) - differ
        yield (keys[full], common) if common > 0 else (keys, 1)


def cell_keys(members: np.ndarray, percent: int) -> np.ndarray:
    """The join keys of a set in all bands."""
    return np.concatenate([members[:0], *(keys for keys, _ in sketches(members, percent))])


def _lists(parts: list[np.ndarray], kind) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    flat = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(kind)))


def _per_set(make: Callable[[np.ndarray, int], np.ndarray], size: int, kind, sql: str) -> Callable[[Column], Column]:
    """A column function: text to (set_id, n, items), items as ``make`` gives."""
    @arrow_udf(f"struct<set_id: bigint, n: bigint, items: array<{sql}>>")
    def described(texts: pa.Array) -> pa.Array:
        ids, counts, items = [], [], []
        for members in shingle_sets(texts, size):
            ids.append(set_id(members))
            counts.append(len(members))
            items.append(make(members, ids[-1]))
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(counts, pa.int64()), _lists(items, kind)],
            ["set_id", "n", "items"])
    return described


def packed_keys(texts: pa.Array, size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The join keys of texts in ranges: ``range, packed``, one number per key.

    The upper bits of a number are the key's place in its range, the others tell
    its set. Eight bytes a key are all that the count of :func:`repeated_places` needs.
    """
    for _, some in pieces(texts, 4 * TEXT_BYTES):
        keys, tags = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for members in shingle_sets(some, size):
            keys.append(cell_keys(members, percent))
            tags.append(np.full(len(keys[-1]), set_id(members) & (1 << TAG_BITS) - 1, np.uint64))
        keys, tags = np.concatenate(keys), np.concatenate(tags)
        parts = (keys >> np.uint64(PLACE_BITS) & np.uint64((1 << RANGE_BITS) - 1)).astype(np.uint16)
        order = np.argsort(parts, kind="stable")
        packed = (keys << np.uint64(TAG_BITS) | tags)[order]
        counts = np.bincount(parts, minlength=1 << RANGE_BITS)
        found = np.flatnonzero(counts)
        ends = np.cumsum([0, *counts[found] * 8], dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int32()),
             pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(ends), pa.py_buffer(packed)])],
            ["range", "packed"])


def repeated_places(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``place``: the last 36 bits of every join key that several sets have, and of
    few others. ``texts`` has one column."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from packed_keys(batch.column(0), size, percent)

    def several(table: pa.Table) -> pa.Table:
        packed = np.sort(np.frombuffer(b"".join(table["packed"].to_pylist()), np.uint64))
        place = packed >> np.uint64(TAG_BITS)
        again = np.unique(place[1:][(place[1:] == place[:-1]) & (packed[1:] != packed[:-1])]).astype(np.int64)
        return pa.table({"place": again + (table["range"][0].as_py() << PLACE_BITS)})
    return texts.mapInArrow(pack, "range int, packed binary").groupBy("range").applyInArrow(several, "place long")


def membership(ids: DataFrame) -> np.ndarray:
    """A bitmap that has the bit of every id in the only column.

    Its size is bounded, and smaller for few ids. The ids are counted first, so
    that no more than the bitmap itself is collected.
    """
    ids = store(ids, "filter-ids")
    bits, most = 1 << BITMAP_BITS, SPARSE * ids.count()
    while bits > 8 and bits // 2 >= most:
        bits //= 2
    place = F.pmod(F.col(ids.columns[0]), F.lit(bits))
    blocks = ids.select(place.alias("p")).groupBy(F.floor(F.col("p") / (1 << _BLOCK_BITS)).alias("block")) \
        .agg(F.bitmap_construct_agg(F.col("p") % (1 << _BLOCK_BITS)).alias("bits"))
    bitmap = np.zeros((max(1, bits >> _BLOCK_BITS), 1 << _BLOCK_BITS - 3), np.uint8)
    for row in blocks.toLocalIterator():
        bitmap[row.block] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()[:bits // 8]


def _has(bitmap: np.ndarray, ids: np.ndarray) -> np.ndarray:
    place = ids & np.uint64(8 * len(bitmap) - 1)
    return bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """One row per document: ``key, row_id, n_shingles, group_id, component_id``.

    Documents are linked when ``percent`` per cent or more of the distinct
    runs of ``size`` words that either has are common to both.
    ``component_id`` is the smallest key that a document reaches over links,
    itself included; ``group_id`` numbers the same groups, ``row_id`` is a hash
    of key and text. Null and blank texts have no shingles and no links;
    their component is their own key. Repeated rows stay repeated, and a null
    key gives way to any other in its component.
    """
    spark, text = docs.sparkSession, F.col(f"`{text}`")

    known = spark.sparkContext.broadcast(membership(repeated_places(docs.select(text), size, percent)))

    def repeated_keys(members: np.ndarray, _: int) -> np.ndarray:
        found = [members[:0]]
        for own, least in sketches(members, percent):
            own = own[_has(known.value, own)]
            if len(own) >= least:  # else no other set has enough of them to be linked
                found.append(own)
        return np.concatenate(found)

    cells = docs.select(_per_set(repeated_keys, size, np.int64, "bigint")(text).alias("s")) \
        .select("s.set_id", "s.n", F.explode("s.items").alias("key")).distinct()
    cells = store(cells, "cells")
    several = cells.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")) \
        .where("low < high").select("key")
    cells = store(cells.join(several, "key"), "shared-cells")
    needed = spark.sparkContext.broadcast(membership(cells.select("set_id").distinct()))

    def compared(members: np.ndarray, own: int) -> np.ndarray:
        return members if _has(needed.value, np.array([own], np.uint64))[0] else members[:0]

    sets = docs.select(F.col(f"`{key}`").alias(key), F.xxhash64(f"`{key}`", text).alias("row_id"),
                       _per_set(compared, size, np.int64, "bigint")(text).alias("s")).select(key, "row_id", "s.*")
    sets = store(sets, "shingle-sets")
    members = sets.where(F.size("items") > 0).select("set_id", "n", "items").dropDuplicates(["set_id"])
    members = store(members, "members")
    groups = store(_linked(cells, members, percent), "linked")

    least = sets.where("n > 0").groupBy("set_id").agg(F.min(key).alias("low")).join(groups, "set_id", "left") \
        .withColumn("group_id", F.coalesce("component", "set_id"))
    low = least.groupBy("group_id").agg(F.min("low").alias("component_id"))
    least = least.join(low, "group_id").select("set_id", "group_id", "component_id")
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col(key))
    return sets.drop("items").join(least, "set_id", "left") \
        .select(key, "row_id", F.col("n").alias("n_shingles"), "group_id", own.alias("component_id"))


def _linked(cells: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """``set_id, component`` of every set linked with another one.

    ``cells``: key, set_id and n for keys of several sets; ``members``:
    set_id, n and items of those sets.
    """
    # A set's hub is, of all sets that it shares a cell with, the one whose
    # cells most sets have. Copies of one text so have the same hub.
    sizes = cells.groupBy("key").agg(F.count("*").alias("many"))
    central = cells.join(sizes, "key").groupBy("set_id").agg(F.sum("many").alias("weight"))
    ranked = store(cells.join(central, "set_id").select("key", "set_id", "n", F.struct("weight", "set_id").alias("rank")), "ranked")
    hubs = ranked.groupBy("key").agg(F.max("rank").alias("top"))
    hubs = store(ranked.join(hubs, "key").groupBy("set_id").agg(F.max("top").alias("top"))
                 .select("set_id", F.col("top.set_id").alias("hub")), "hubs")
    hubs = store(hubs.union(hubs.select("hub", "hub")).distinct(), "around-hubs")

    direct = store(_compared(hubs, F.col("set_id") == F.col("hub"), members, percent), "direct")
    joined = direct.select(F.explode(F.array("a", "b")).alias("set_id"), "hub").distinct().withColumn("direct", F.lit(True))
    others = hubs.join(joined, ["set_id", "hub"], "left")
    inside = store(_compared(others, F.col("direct").isNull(), members, percent), "inside")
    groups = store(components(direct.union(inside).select("a", "b")), "groups")

    # Sets of different groups can still share a cell without having the same
    # hub. Around the central set of each such cell, those that are new there
    # are compared with all others.
    placed = store(ranked.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
                   .select("key", "set_id", "rank", F.coalesce("component", "set_id").alias("component")), "placed")
    mixed = placed.groupBy("key").agg(F.min("component").alias("first"), F.max("component").alias("last"), F.max("rank").alias("top")) \
        .where("first < last").select("key", F.col("top.set_id").alias("hub"))
    left = placed.join(mixed, "key").select("set_id", "hub").distinct() \
        .join(hubs.withColumn("known", F.lit(True)), ["set_id", "hub"], "left")
    more = _compared(store(left, "mixed"), F.col("known").isNull(), members, percent)
    return components(groups.union(more.select("a", "b"))).withColumnRenamed("node", "set_id")


def _compared(around: DataFrame, left: Column, members: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b, hub`` between the sets for which ``left`` is true and all sets
    of the same hub; enough of them to connect what all links connect.

    Small hubs share a task. The sets of a large one are dealt into blocks, and
    a task compares one block of either side. Only ids are dealt; the shingles
    of ``members`` join them last, once for a set that stands on both sides.
    """
    around = around.withColumn("left", left)
    sizes = store(around.groupBy("hub").agg(F.count("*").alias("all"), F.count_if("left").alias("some"))
                  .where("some > 0 and all > 1"), "hub-sizes")
    tasks = (sizes.agg(F.sum("all")).first()[0] or 0) // BLOCK_SETS + 1
    blocks = sizes.select("hub", F.ceil(F.col("all") / BLOCK_SETS).cast("int").alias("j_max"),
                          F.ceil(F.col("some") / BLOCK_SETS).cast("int").alias("i_max")) \
        .withColumn("task", F.when(F.col("j_max") > 1, F.col("hub")).otherwise(F.pmod(F.xxhash64("hub"), F.lit(tasks))))
    rows = around.join(blocks, "hub").withColumn("deal", F.xxhash64("set_id"))

    def side(some: DataFrame, count: str, other: str, own: str, across: str, is_left: bool) -> DataFrame:
        return some.select("hub", "task", "set_id", F.lit(is_left).alias("left"), F.expr(f"cast(pmod(deal, {count}) as int)").alias(own),
                           F.explode(F.expr(f"sequence(0, {other} - 1)")).alias(across))
    dealt = side(rows, "j_max", "i_max", "j", "i", False) \
        .unionByName(side(rows.where("left"), "i_max", "j_max", "i", "j", True)) \
        .groupBy("hub", "task", "i", "j", "set_id").agg(F.bool_or("left").alias("left"), F.bool_or(~F.col("left")).alias("right")) \
        .join(members, "set_id")

    def compare(table: pa.Table) -> pa.Table:
        return links_around_hubs(table, percent)
    return dealt.groupBy("task", "i", "j").applyInArrow(compare, "a long, b long, hub long")


def links_around_hubs(table: pa.Table, percent: int) -> pa.Table:
    """The links ``a, b, hub`` between the left and the right sets of each hub.

    The shingles of large sets are counted in ranges, so that besides the table
    only ``BLOCK_ITEMS`` of them or so are held at a time.
    """
    if len(table["hub"].unique()) > 1:
        table = table.sort_by("hub")
    hub, ids, n = (table[c].to_numpy() for c in ("hub", "set_id", "n"))
    is_left, is_right = (table[c].to_numpy().astype(bool) for c in ("left", "right"))
    items = table["items"].combine_chunks()
    flat, sizes = items.flatten().to_numpy(), items.value_lengths().to_numpy()
    ends = np.cumsum(sizes)
    cuts = np.flatnonzero(np.append(True, hub[1:] != hub[:-1]))
    found = []
    for begin, end in zip(cuts, np.append(cuts[1:], len(hub)), strict=True):
        one, two = (np.flatnonzero(side[begin:end]) for side in (is_left, is_right))
        if not len(one) or not len(two):
            continue
        part, last = flat[ends[begin] - sizes[begin]:ends[end - 1]], ends[begin:end] - ends[begin] + sizes[begin]
        shared = np.zeros((len(one), len(two)), np.int64)
        ranges = len(part) // BLOCK_ITEMS + 1
        for k in range(ranges):
            low, high = (k << 64) // ranges - (1 << 63), (k + 1 << 64) // ranges - (1 << 63) - 1
            at = np.flatnonzero((part >= low) & (part <= high)) if ranges > 1 else np.arange(len(part))
            some, owner = part[at], np.searchsorted(last, at, "right")
            sides = [(some[side[begin:end][owner]], (np.cumsum(side[begin:end]) - 1)[owner[side[begin:end][owner]]])
                     for side in (is_left, is_right)]
            shared += intersections(np.concatenate([items for items, _ in sides]),
                                    np.concatenate([sides[0][1], sides[1][1] + len(one)]),
                                    np.arange(len(one) + len(two)) < len(one))
        total = n[begin:end][one, None] + n[begin:end][two]
        x, y = np.nonzero((100 * shared >= percent * (total - shared)) & (ids[begin:end][one, None] != ids[begin:end][two]))
        names, where = np.unique(ids[begin:end], return_inverse=True)
        low = smallest_reachable(where[one[x]], where[two[y]], len(names))
        some = np.flatnonzero(low != np.arange(len(names)))
        found.append((names[some], names[low[some]], np.full(len(some), hub[begin])))
    a, b, h = (np.concatenate([f[k] for f in found] or [ids[:0]]) for k in range(3))
    return pa.table({"a": a, "b": b, "hub": h})


def intersections(items: np.ndarray, owner: np.ndarray, left: np.ndarray) -> np.ndarray:
    """How many items each left set shares with each other one.

    ``owner`` numbers the set of every item, ``left`` says which sets are left.
    Items of many sets are counted by products of 0-1 matrices, the rest by
    going through the sets that have them.
    """
    order = np.argsort(items, kind="stable")
    items, owner = items[order], owner[order]
    item = np.cumsum(np.append(True, items[1:] != items[:-1])[:len(items)]) - 1
    often = np.bincount(item, minlength=1) >= 32
    row = np.where(left, np.cumsum(left), np.cumsum(~left)) - 1
    size = (int(left.sum()), int((~left).sum()))
    shared = np.zeros(size[0] * size[1], np.int64)
    rare, sets = item[~often[item]], owner[~often[item]]
    for apart in range(1, 32):
        same = np.flatnonzero(rare[apart:] == rare[:-apart])
        if not len(same):
            break
        x, y = sets[same], sets[same + apart]
        x, y = x[left[x] != left[y]], y[left[x] != left[y]]
        shared += np.bincount(np.where(left[x], row[x] * size[1] + row[y], row[y] * size[1] + row[x]), minlength=len(shared))
    shared = shared.reshape(size)
    place, keep = np.cumsum(often) - 1, often[item]
    item, owner = place[item[keep]], owner[keep]
    for begin in range(0, int(often.sum()), 2048):
        at = slice(*np.searchsorted(item, (begin, begin + 2048)))
        one, two = (np.zeros((count, 2048), np.float32) for count in size)
        for matrix, mine in ((one, left[owner[at]]), (two, ~left[owner[at]])):
            matrix[row[owner[at]][mine], item[at][mine] - begin] = 1
        shared += (one @ two.T).astype(np.int64)
    return shared


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, text: str = "text",
                            key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the
    smallest key. All documents without words stay."""
    groups = near_duplicates(docs, size, percent, text, key)
    stay = groups.where("n_shingles > 0").groupBy("group_id") \
        .agg(F.min(F.struct(F.col(key).isNull(), key, "row_id")).alias("best")).select(F.col("best.row_id").alias("_row"))
    docs = docs.withColumn("_row", F.xxhash64(f"`{key}`", f"`{text}`"))
    blank = F.regexp_count(F.coalesce(F.col(f"`{text}`"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]")) == 0
    return docs.where(~blank).join(stay, "_row").dropDuplicates(["_row"]).unionByName(docs.where(blank)).drop("_row")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: 4-word shingles, 85 % in common."""
    return near_duplicates(read_table(spark, folder, "documents"), size=4, percent=85) \
        .select("doc_id", "n_shingles", "component_id")

