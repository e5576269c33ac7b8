"""Latest-version merge of enrolment submissions.

A submission is identified by (student_id, year, class); a later
``submitted_at`` replaces an earlier one. Ties on ``submitted_at`` go to the
first row in ascending order of gender, status, dob, school_type, school_id
and class_name, nulls last. The merge is an aggregate (a minimum over an
ordering struct), so Spark combines it map-side: merging in any order or any
split into batches gives the same table, and merging its output again
changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edustats.sources import schemas

KEY = ("student_id", "year", "class")
TIE_BREAK = ("gender", "status", "dob", "school_type", "school_id", "class_name")
COLUMNS = ("student_id", "year", "class", "class_name", "gender", "dob", "status",
           "school_type", "school_id", "submitted_at")

MICROS_PER_DAY = 86_400_000_000


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ, computed from
    its calendar fields so that no session time zone is involved."""
    seconds = F.date_part(F.lit("SECOND"), ts) * 1_000_000
    return (F.unix_date(F.to_date(ts)).cast("long") * MICROS_PER_DAY
            + F.hour(ts).cast("long") * 3_600_000_000
            + F.minute(ts).cast("long") * 60_000_000
            + seconds.cast("long"))


def _order_struct() -> Column:
    """Struct whose minimum is the row to keep: newest first, then tie-breaks
    ascending with nulls last (a null flag before each value)."""
    fields = [(-ntz_micros(F.col("submitted_at"))).alias("_newest")]
    for name in TIE_BREAK:
        fields.append(F.col(name).isNull().alias(f"_{name}_null"))
        fields.append(F.col(name).alias(f"_{name}"))
    fields.append(F.col("submitted_at").alias("_submitted_at"))
    return F.struct(*fields)


def _first_version(submissions: DataFrame, *keys: str) -> DataFrame:
    """The row that comes first in merge order for each combination of ``keys``."""
    best = submissions.groupBy(*keys).agg(F.min(_order_struct()).alias("_best"))
    return best.select(*[c if c in keys else F.col(f"_best._{c}").alias(c) for c in COLUMNS])


def merge_latest(submissions: DataFrame) -> DataFrame:
    """One row per (student_id, year, class) - null class a value of its own -
    holding the latest submitted version, values as stored."""
    return _first_version(submissions, *KEY)


def versions(submissions: DataFrame) -> DataFrame:
    """Every version of every enrolment: one row per key and ``submitted_at``."""
    return _first_version(submissions, *KEY, "submitted_at")


def daily_versions(submissions: DataFrame) -> DataFrame:
    """The latest version of every enrolment on each ``day`` that brought one."""
    day = F.to_date("submitted_at")
    return _first_version(submissions.withColumn("day", day), *KEY, "day").withColumn("day", day)


def as_of(submissions: DataFrame, instant) -> DataFrame:
    """The merged table as it stood at ``instant``: submissions after it have no effect."""
    t = F.lit(instant).cast("timestamp_ntz") if not isinstance(instant, Column) else instant
    return merge_latest(submissions.where(F.col("submitted_at") <= t))


def upsert(rows: DataFrame, table: str, load: str | int | None = None) -> None:
    """Upsert submissions into the merged table at ``table``.

    The rows are merged to their latest versions and stored as a load of
    their own; reading the table (:func:`read_merged`) merges all loads, so a
    newer version replaces the stored one and an older one changes nothing.
    Loading the same rows twice therefore gives the same table. A caller that
    names its ``load`` replaces that load when it repeats it; the name must
    belong to these rows alone.
    """
    load = uuid.uuid4().hex if load is None else load
    merge_latest(rows).write.mode("overwrite").parquet(f"{table}/batch={load}")


def _folded(spark: SparkSession, table: str) -> list[str]:
    """Names of the loads that a compaction has replaced."""
    try:
        rows = spark.read.schema("batch string").parquet(f"{table}/_folded").distinct().collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [r.batch for r in rows]


def _stored(spark: SparkSession, table: str) -> DataFrame:
    schema = T.StructType([*schemas.ENROLMENTS.fields, T.StructField("batch", T.StringType())])
    stored, folded = spark.read.schema(schema).parquet(table), _folded(spark, table)
    return stored.where(~F.col("batch").isin(folded)) if folded else stored


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The merged table: the latest version per (student_id, year, class)."""
    return merge_latest(_stored(spark, table).select(*COLUMNS))


def compact(spark: SparkSession, table: str) -> None:
    """Fold all loads of the merged table into one, which readers use instead.

    The new load is complete before the others are marked as replaced, and
    merging a row twice changes nothing, so a stop in between loses and
    doubles no row. Files of replaced loads are no longer read; removing them
    is left to whoever owns the storage.
    """
    loads = _stored(spark, table).select("batch").distinct().collect()  # one row per load
    upsert(_stored(spark, table).select(*COLUMNS), table)
    spark.createDataFrame([(r.batch,) for r in loads], "batch string") \
        .coalesce(1).write.mode("append").parquet(f"{table}/_folded")
