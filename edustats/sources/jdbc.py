"""Reading the census relations from a relational database over JDBC.

Large tables are read in parallel slices: the range of a numeric key is
split into ``num_partitions`` strides, each read by its own task with its
own ``WHERE`` clause. Filters and column selections on the returned
DataFrames are pushed into the database queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edustats.sources import schemas
from edustats.sources.census import Census

# Numeric key each table is sliced on.
SLICE_COLUMNS = {
    "enrolments": "student_id",
    "assignments": "staff_id",
    "staff": "staff_id",
    "schools": "school_id",
}


def slice_bounds(lo: int, hi: int, num_partitions: int) -> tuple[int, int, int]:
    """(lowerBound, upperBound, numPartitions) covering keys lo..hi inclusive."""
    parts = max(1, min(num_partitions, hi - lo + 1))
    return lo, hi + 1, parts


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict,
                    num_partitions: int = 8, table: str | None = None) -> DataFrame:
    """One census relation with its declared types.

    Tables with a slice column are read in ``num_partitions`` parallel key
    ranges found from the key's minimum and maximum; others in one query.
    """
    declared = schemas.CENSUS_TABLES[name]
    source = table or name
    column = SLICE_COLUMNS.get(name)
    if column and num_partitions > 1:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {source}) b",
            properties=properties).first()
        if bounds is not None and bounds[0] is not None:
            lo, hi, parts = slice_bounds(int(bounds[0]), int(bounds[1]), num_partitions)
            df = spark.read.jdbc(url, source, column=column, lowerBound=lo, upperBound=hi,
                                 numPartitions=parts, properties=properties)
        else:
            df = spark.read.jdbc(url, source, properties=properties)
    else:
        df = spark.read.jdbc(url, source, properties=properties)
    by_name = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_name[f.name.lower()]).cast(f.dataType).alias(f.name)
                       for f in declared.fields])


def load_census_jdbc(spark: SparkSession, url: str, properties: dict,
                     num_partitions: int = 8, layout: DataFrame | None = None,
                     tables: dict[str, str] | None = None) -> Census:
    """The census read from a database; ``tables`` maps census names to
    database table names when they differ. The questionnaire layout, which
    usually lives with the return template rather than in the database, can
    be passed in."""
    tables = tables or {}
    read = {name: read_jdbc_table(spark, url, name, properties, num_partitions, tables.get(name))
            for name in ("enrolments", "assignments", "staff", "schools", "class_levels")}
    if layout is None:
        layout = read_jdbc_table(spark, url, "layout", properties, 1, tables.get("layout"))
    return Census(layout=layout, **read)
