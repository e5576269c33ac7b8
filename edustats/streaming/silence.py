"""Alerts to schools that have stopped sending rows, while submissions arrive.

A school is active in spells: stretches of a census year's collection in which
it never paused for more than 30 days. Spells are all that is kept. New rows,
late ones too, begin, lengthen or join spells, so the order of arrival does not
matter. A silence lies between two spells, or after the last one once the
newest row of the whole stream is more than 30 days ahead of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edustats.streaming.submissions import run_stream, stored_batches

PAUSE = "interval 720 hours"  # the longest that is no silence
SPELLS = "school_id long, year int, first timestamp_ntz, last timestamp_ntz"
OF_SCHOOL = "partition by school_id, year order by first"


def spells(rows: DataFrame) -> DataFrame:
    """The spells of submissions, as ``school_id, year, first, last``. Rows without a
    school are kept as one spell, which tells how far the stream has come."""
    known = F.when(F.col("school_id").isNotNull(), F.col("year")).alias("year")
    day = F.when(F.col("school_id").isNotNull(), F.to_date("submitted_at"))
    return joined(rows.groupBy("school_id", known, day).agg(F.min("submitted_at").alias("first"), F.max("submitted_at").alias("last"))
                  .select("school_id", "year", "first", "last"))


def joined(parts: DataFrame) -> DataFrame:
    """Spells without pauses between them made one."""
    before = parts.withColumn("before", F.expr(f"max(last) over ({OF_SCHOOL} rows between unbounded preceding and 1 preceding)"))
    begins = f"if(school_id is not null and first > before + {PAUSE}, 1, 0)"
    return before.withColumn("spell", F.expr(f"sum({begins}) over ({OF_SCHOOL} rows unbounded preceding)")) \
        .groupBy("school_id", "year", "spell").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("spell")


def silences(active: DataFrame) -> DataFrame:
    """``school_id, year, silent_since, resumed_at`` of every silence between or after spells."""
    newest = active.agg(F.max("last").alias("newest"))  # one row
    gaps = active.where("school_id is not null").withColumn("resumed_at", F.expr(f"lead(first) over ({OF_SCHOOL})"))
    return gaps.join(F.broadcast(newest), F.expr(f"resumed_at is not null or newest > last + {PAUSE}")) \
        .select("school_id", "year", F.col("last").alias("silent_since"), "resumed_at")


def start_silence_alerts(spark: SparkSession, submissions: DataFrame, store: str, checkpoint: str, available_now: bool = False):
    """Keep the spells under ``store`` current and log what each batch changes.

    ``<store>/alerts`` gets one row with ``event`` 'raised' for each new silence, and
    later 'resumed' or, if a late row refutes the silence, 'withdrawn'. Both
    tables are written under the batch's id, after the state before it, so that a
    batch repeated after a failure writes the same rows again.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        before = _state(spark, store, F.col("batch") < batch_id)
        joined(before.unionByName(spells(batch))).write.mode("overwrite").parquet(f"{store}/spells/batch={batch_id}")
        after = _state(spark, store, F.col("batch") <= batch_id)
        key = ["school_id", "year", "silent_since"]
        old, new = (silences(s).select(*key, F.struct("resumed_at").alias(side)) for s, side in ((before, "old"), (after, "new")))
        event = F.when(F.col("new").isNull(), "withdrawn").when(F.col("old").isNull(), "raised").otherwise("resumed")
        old.join(new, key, "full").where("not (old <=> new)") \
            .select(*key, F.col("new.resumed_at").alias("resumed_at"), event.alias("event")) \
            .write.mode("overwrite").parquet(f"{store}/alerts/batch={batch_id}")
    return run_stream(submissions.writeStream.foreachBatch(update), checkpoint, available_now)


def _state(spark: SparkSession, store: str, wanted) -> DataFrame:
    stored = stored_batches(spark, f"{store}/spells", SPELLS).where(wanted)
    last = stored.agg(F.max("batch")).first()[0]
    return stored.where(F.col("batch") == F.lit(last)).drop("batch")


def read_silences(spark: SparkSession, store: str) -> DataFrame:
    """Every silence as of the last batch."""
    return silences(_state(spark, store, F.lit(True)))


def read_alerts(spark: SparkSession, store: str) -> DataFrame:
    """The log of alerts: ``school_id, year, silent_since, resumed_at, event, batch``."""
    return stored_batches(spark, f"{store}/alerts", "school_id long, year int, silent_since timestamp_ntz, "
                                                    "resumed_at timestamp_ntz, event string")
