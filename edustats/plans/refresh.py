"""Incremental refresh of a stored census return.

The store is a folder with the return cells (``cells``, partitioned by year
and sheet) and a refresh log (``refresh_log``, one row per successful refresh
with the newest arrival it had seen in each fact table). A refresh rebuilds,
in full, only the years with an enrolment or assignment row that arrived
later (every year present, when the store is new) and replaces exactly those
years' cells; the log row is appended after the cells are written, so a
refresh interrupted before logging is simply redone.

Assignments without arrival times (``submitted_at``) count in the rebuilt
years but cannot cause a rebuild.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edustats.plans.cells import counts_from_profiles, place_cells, stored_profiles
from edustats.sources.census import Census
from edustats.sources.sinks import read_cells, write_cells

LOG_SCHEMA = T.StructType([
    T.StructField("enrolments_through", T.TimestampNTZType()),
    T.StructField("assignments_through", T.TimestampNTZType()),
    T.StructField("refreshed_years", T.ArrayType(T.IntegerType())),
])


def _seen(spark: SparkSession, store: str) -> tuple:
    """The newest enrolment and assignment that earlier refreshes have seen."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{store}/refresh_log")
    except AnalysisException as missing:  # a new store has no log yet
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, None
    return tuple(log.agg(F.max("enrolments_through"), F.max("assignments_through")).first())


def _arrived(rows: DataFrame, since) -> DataFrame:
    if since is None:
        return rows.select("year")
    return rows.where(F.col("submitted_at") > F.lit(since).cast("timestamp_ntz")).select("year")


def touched_years(census: Census, enrolments_since=None, assignments_since=None) -> DataFrame:
    """Years with rows that arrived after these instants (all years if None)."""
    years = _arrived(census.enrolments, enrolments_since)
    if enrolments_since is None or "submitted_at" in census.assignments.columns:
        years = years.union(_arrived(census.assignments, assignments_since))
    return years.distinct()


def _newest(rows: DataFrame):
    return rows.agg(F.max("submitted_at")).first()[0] if "submitted_at" in rows.columns else None


def refresh_return(spark: SparkSession, census: Census, store: str, since=None) -> DataFrame:
    """Bring the stored return up to date; returns the stored cells.

    ``since`` overrides the instants of the last logged refresh.
    """
    seen = _seen(spark, store) if since is None else (since, since)
    # Taken first: rows that arrive during the refresh are left to the next one.
    through = _newest(census.enrolments), _newest(census.assignments)
    # The touched years: a handful of values, each replaced whole.
    years = sorted(r.year for r in touched_years(census, *seen).collect())
    scoped = replace(census, enrolments=census.enrolments.where(F.col("year").isin(years)),
                     assignments=census.assignments.where(F.col("year").isin(years)))
    # One read of each fact table, however many years are rebuilt.
    cells = place_cells(counts_from_profiles(*stored_profiles(scoped)), census.layout)
    write_cells(cells, f"{store}/cells", years)
    spark.createDataFrame([(*through, years)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/refresh_log")
    return read_cells(spark, f"{store}/cells")
