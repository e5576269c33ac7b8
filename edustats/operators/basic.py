"""Filters, counts and reshaping steps shared by the reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def for_year(df: DataFrame, year: int | None) -> DataFrame:
    """Rows of one census year (all rows when ``year`` is None).

    The predicate reaches the Parquet scan (and prunes ``year=`` partitions
    of tables written partitioned by year).
    """
    return df if year is None else df.where(F.col("year") == F.lit(year))


def count_by(df: DataFrame, *keys: str | Column, name: str = "n") -> DataFrame:
    """Row count per key combination; null keys form their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_by_sex(df: DataFrame, *keys: str | Column, gender: str = "gender") -> DataFrame:
    """Male and female row counts per key; other genders count in neither."""
    return df.groupBy(*keys).agg(
        F.count_if(F.col(gender) == "M").alias("male"),
        F.count_if(F.col(gender) == "F").alias("female"),
    )


def accumulate(df: DataFrame, *keys: str, value: str = "n") -> DataFrame:
    """Add together the values of rows that share ``keys``."""
    return df.groupBy(*keys).agg(F.sum(value).cast("long").alias(value))


def positive(df: DataFrame, value: str = "n") -> DataFrame:
    """Drop zero (and null) counts."""
    return df.where(F.col(value) > 0)


def unpivot_sex(df: DataFrame, ids: Iterable[str], value: str = "n") -> DataFrame:
    """Turn ``male``/``female`` columns into rows with ``sex`` 'M'/'F'."""
    ids = list(ids)
    return df.select(*ids, F.col("male").alias("M"), F.col("female").alias("F")).unpivot(
        ids, ["M", "F"], "sex", value)


def crosstab(df: DataFrame, rows: list[str], column: str, labels: dict[str, str],
             value: str = "n") -> DataFrame:
    """Lay ``value`` out with one column per label of ``column``; 0 where absent.

    ``labels`` maps each label value to its output column name. The label set
    is fixed, so the pivot needs no extra pass to discover its values.
    """
    wide = df.groupBy(*rows).pivot(column, list(labels)).agg(F.sum(value))
    return wide.select(*rows, *[F.coalesce(F.col(f"`{lab}`"), F.lit(0)).cast("long").alias(name)
                               for lab, name in labels.items()])
