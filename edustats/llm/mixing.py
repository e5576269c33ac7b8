"""Mixing sources to target weights: weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated when its
target is above its size. A document's virtual finish time is the number of
words its source has served by its end, divided by the source's target. Served
in the order of these times, the queues together have used up the budget at
time 1, when each has served exactly its target; the documents in service then
are cut there.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edustats.llm.tables import read_table, store

BUCKET_BITS = 16  # shuffled documents are summed in so many ranges a source


def word_count(text: Column) -> Column:
    """Words of a text, split at spaces and the characters 09 to 0D; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], budget: Fraction, repeats: int) -> DataFrame:
    """``source, source_size, target`` for ``source, size`` rows.

    The sources, by code point and null last, take the ``weights`` in turn and
    share ``budget`` times the total size by them. No target is above
    ``repeats`` times its source; what would be is shared among the others
    again, until none is. Sums are exact, so reruns agree.
    """
    sources = store(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    ranges = sources.repartitionByRange(F.col("source").asc_nulls_last()).sortWithinPartitions(F.col("source").asc_nulls_last()) \
        .select("source", "source_size", F.monotonically_increasing_id().alias("at"))
    ranges = store(ranges, "sources").withColumn("part", F.shiftright("at", 33))
    before, parts = 0, []
    for row in ranges.groupBy("part").count().orderBy("part").collect():  # one row per partition
        parts.append((row.part, before))
        before += row["count"]
    starts = sizes.sparkSession.createDataFrame(parts or [(0, 0)], "part long, before long")
    turn = (F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)) % len(weights)
    sources = ranges.join(F.broadcast(starts), "part") \
        .select("source", "source_size", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("long").alias("weight"))
    sources = store(sources, "weights")

    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = Fraction(0)  # words for each unit of weight
    while True:
        full = F.col("source_size") * repeats * level.denominator <= F.col("weight").cast("decimal(38,0)") * level.numerator
        row = sources.agg(F.sum(F.when(full, F.col("source_size"))), F.sum(F.when(~full, F.col("weight")))).first()
        rest = budget * total - repeats * (row[0] or 0)
        after = rest / row[1] if row[1] else level
        if after == level:
            break
        level = after
    share = F.col("weight") * F.lit(float(level))
    return sources.select("source", "source_size", F.least(share, F.col("source_size") * F.lit(float(repeats))).alias("target"))


def _served(docs: DataFrame, weights: tuple[int, ...], budget: Fraction, repeats: int,
            text: str, key: str, source: str) -> DataFrame:
    """``key, row_id, size, source_size, target, upto, rounds`` of each document.
    ``rounds`` has the virtual finish time and the words served, ``finish,
    taken``, of every round of its source's queue."""
    sizes = docs.select(F.col(f"`{key}`").alias(key), F.col(f"`{source}`").alias("source"),
                        F.xxhash64(f"`{key}`", f"`{source}`", f"`{text}`").alias("row_id"),
                        word_count(F.col(f"`{text}`")).alias("size"))
    sizes = store(sizes.withColumn("bucket", F.shiftrightunsigned("row_id", 64 - BUCKET_BITS)), "sizes")
    targets = source_targets(sizes, weights, budget, repeats)

    ranges = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("words")) \
        .withColumn("before", F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words"))
    same = Window.partitionBy("source", "bucket").orderBy("row_id").rowsBetween(Window.unboundedPreceding, 0)
    queued = sizes.withColumn("upto", F.sum("size").over(same)).alias("d") \
        .join(ranges.alias("r"), F.expr("d.source <=> r.source and d.bucket = r.bucket")) \
        .join(targets.alias("t"), F.expr("d.source <=> t.source")) \
        .withColumn("upto", F.expr("upto + before"))
    # What the source has served of a document by time 1, in each of its rounds.
    rounds = [F.struct(
        F.try_divide(F.col("upto") + F.col("source_size") * k, F.col("target")).alias("finish"),
        F.greatest(F.lit(0), F.least("size", F.round("target").cast("long") - F.col("source_size") * k
                                     - F.col("upto") + F.col("size"))).cast("long").alias("taken")) for k in range(repeats)]
    return queued.select(key, "row_id", "size", "source_size", "target", "upto", F.array(*rounds).alias("rounds"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), budget: Fraction = Fraction(3, 2), repeats: int = 2,
          text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """One row per document in the order of the mix, without its text:
    ``key, row_id, size, source_size, target, taken, finish``.

    ``taken`` is the number of its words that the mix has, up to ``repeats``
    times its ``size``; ``finish`` is its first virtual finish time, null for
    documents without words, of which nothing is taken. A null source is a
    source of its own. Rows equal in key, source and text are served one
    after the other. The order is a function of the rows alone.
    """
    taken = sum(F.col("rounds")[k]["taken"] for k in range(repeats))
    return _served(docs, weights, budget, repeats, text, key, source) \
        .select(key, "row_id", "size", "source_size", "target", taken.cast("long").alias("taken"),
                F.when(F.col("size") > 0, F.expr("upto / target")).alias("finish")).orderBy("finish", "row_id")


def first_words(text: Column, count: Column) -> Column:
    """A text up to the end of its word number ``count``."""
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), count.cast("int")), "")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), budget: Fraction = Fraction(3, 2),
                    repeats: int = 2, text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """The mix itself: a row for each time that a document is served, with
    ``words_taken`` and ``mix_order``, its virtual finish time in that round.

    A document in service at time 1 is cut after ``words_taken`` words, so the
    words of a source's rows are its target.
    """
    rounds = F.filter("rounds", lambda r: r["taken"] > 0)
    mix = _served(docs, weights, budget, repeats, text, key, source) \
        .select(F.col("row_id").alias("_row"), "size", rounds.alias("rounds")).where(F.size("rounds") > 0) \
        .groupBy("_row").agg(F.first("size").alias("_size"), F.sort_array(F.collect_list("rounds")).alias("_copies"))
    # Equal rows share a row_id; each takes the rounds of one of them.
    copy = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    served = docs.withColumn("_row", F.xxhash64(f"`{key}`", f"`{source}`", f"`{text}`")).join(mix, "_row") \
        .withColumn("_copy", copy).withColumn("_round", F.explode(F.get("_copies", F.col("_copy") - 1)))
    taken = F.col("_round.taken")
    cut = F.when(taken < F.col("_size"), first_words(F.col(f"`{text}`"), taken)).otherwise(F.col(f"`{text}`"))
    return served.withColumn(text, cut).select(*(F.col(f"`{c}`") for c in docs.columns), taken.alias("words_taken"),
                                               F.col("_round.finish").alias("mix_order"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix with weights 3, 1, 2."""
    return mixed(read_table(spark, folder, "documents")) \
        .select("doc_id", "size", "source_size", "target", "taken", "finish")
