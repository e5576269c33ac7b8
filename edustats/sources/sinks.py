"""Writers for census tables, return cells, quarantine splits and CSV exports.

Every writer is idempotent: rerunning it after a failure leaves the same
table. Partitioned outputs use dynamic partition overwrite, so a write
replaces exactly the partitions it produces and leaves the others alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edustats.sources import schemas
from edustats.sources.census import table_path

# Tables written partitioned by census year, with the key their files are
# clustered on inside each year.
YEAR_PARTITIONED = {"enrolments": "student_id", "assignments": "staff_id"}


def _overwrite(df: DataFrame, partition_by: tuple[str, ...] = ()):
    w = df.write.mode("overwrite").option("partitionOverwriteMode",
                                          "dynamic" if partition_by else "static")
    return w.partitionBy(*partition_by) if partition_by else w


def write_census(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write census tables as ``<out_dir>/<table>.parquet``, enrolments and
    assignments partitioned by year; a rerun replaces each table whole."""
    for name, df in tables.items():
        parts = ()
        if name in YEAR_PARTITIONED:
            # Rebalancing gives tasks that each write few years, and splits a
            # year, school or student that would make one task too large;
            # sorting clusters each file by key so row-group statistics let
            # key lookups skip data.
            df = df.hint("rebalance", "year").sortWithinPartitions("year", YEAR_PARTITIONED[name])
            parts = ("year",)
        # A table is replaced whole: static overwrite of its folder.
        df.write.mode("overwrite").option("partitionOverwriteMode", "static") \
            .partitionBy(*parts).parquet(table_path(out_dir, name))


def write_cells(cells: DataFrame, path: str, years: list[int] | None = None) -> None:
    """Store return cells partitioned by year and sheet.

    With ``years`` each listed year's folder is replaced whole (every sheet
    of it, including sheets that no longer have cells); other years are left
    alone. Without it, the (year, sheet) partitions present in ``cells`` are
    replaced.
    """
    cells = cells.select("year", "sheet", "row", "col", "value")
    if years is None:
        _overwrite(cells, ("year", "sheet")).parquet(path)
        return
    for year in sorted(set(years)):
        cells.where(F.col("year") == year).drop("year").write.mode("overwrite") \
            .option("partitionOverwriteMode", "static").partitionBy("sheet") \
            .parquet(f"{path}/year={year}")


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Stored return cells with the declared cell types."""
    return spark.read.schema(schemas.CELLS).parquet(path).select(*schemas.CELLS.fieldNames())


def write_years(df: DataFrame, path: str, years: list[int]) -> None:
    """Store rows by year; each listed year is replaced whole, also by nothing."""
    for year in sorted(set(years)):
        df.where(F.col("year") == year).drop("year").write.mode("overwrite").parquet(f"{path}/year={year}")


def write_checked(checked: DataFrame, path: str) -> None:
    """Split validated rows in one pass: ``passed=true`` holds the clean table,
    ``passed=false`` the quarantine table with its reasons."""
    out = checked.withColumn("passed", F.col("reason").isNull())
    out.write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .partitionBy("passed").parquet(path)


def _read_checked(spark: SparkSession, path: str, rows: T.StructType, passed: bool) -> DataFrame:
    stored = T.StructType([*rows.fields, T.StructField("reason", T.StringType()),
                           T.StructField("passed", T.BooleanType())])
    return spark.read.schema(stored).parquet(path).where(F.col("passed") == passed).drop("passed")


def read_quarantine(spark: SparkSession, path: str, rows: T.StructType = schemas.ENROLMENTS) -> DataFrame:
    """The failing rows of a checked table with columns ``rows``, and why."""
    return _read_checked(spark, path, rows, False)


def read_clean(spark: SparkSession, path: str, rows: T.StructType = schemas.ENROLMENTS) -> DataFrame:
    """The rows that passed."""
    return _read_checked(spark, path, rows, True).drop("reason")


# Folder names of an exported return: <path>/return_year=Y/return_sheet=S/*.csv
EXPORT_YEAR, EXPORT_SHEET = "return_year", "return_sheet"


def export_csv(cells: DataFrame, path: str, year: int) -> None:
    """Write a year's return cells as CSV with a header (year, sheet, row, col,
    value), one folder per year and sheet. Exporting the year again replaces
    all of its folders, and no other year's."""
    out = cells.select("year", "sheet", "row", "col", "value", F.col("sheet").alias(EXPORT_SHEET))
    out.where(F.col("year") == year).write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .partitionBy(EXPORT_SHEET).option("header", True).csv(f"{path}/{EXPORT_YEAR}={year}")


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported return back with the cell types."""
    df = spark.read.schema(schemas.CELLS).option("header", True).option("enforceSchema", False) \
        .csv(path)
    return df.select(*schemas.CELLS.fieldNames())
