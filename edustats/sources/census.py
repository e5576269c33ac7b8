"""Reading the census tables with declared types.

A census folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files, optionally partitioned by year).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edustats.functions.codes import ENROLMENT_CODES, STAFF_CODES, trimmed, with_normalized

from edustats.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table does not have the declared column types."""


@dataclass(frozen=True)
class Census:
    """The six census relations of one census folder (lazy DataFrames)."""

    enrolments: DataFrame
    assignments: DataFrame
    staff: DataFrame
    schools: DataFrame
    class_levels: DataFrame
    layout: DataFrame


def table_path(census_dir: str, name: str) -> str:
    return f"{census_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is stored with its type."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"{field.name}: missing")
        elif stored[field.name] != field.dataType:
            problems.append(f"{field.name}: stored {stored[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


# Tables already validated in this Spark application: (application id, path).
_validated: set[tuple[str, str]] = set()


def read_table(spark: SparkSession, census_dir: str, name: str,
               validate: bool = True) -> DataFrame:
    """Read one census table with its declared schema.

    With ``validate`` the stored schema (Parquet footers only, no data) is
    compared with the declared one the first time the application reads the
    path, so a type mismatch fails the job.
    """
    declared = (schemas.CENSUS_TABLES | schemas.SUBMISSION_TABLES)[name]
    path = table_path(census_dir, name)
    key = (spark.sparkContext.applicationId, path)
    if validate and key not in _validated:
        check_schema(spark.read.parquet(path).schema, declared, name)
        _validated.add(key)
    return spark.read.schema(declared).parquet(path)


def read_census(spark: SparkSession, census_dir: str, validate: bool = True) -> Census:
    """All six census tables of ``census_dir``, lazily read with declared types."""
    return Census(**{name: read_table(spark, census_dir, name, validate)
                     for name in schemas.CENSUS_TABLES})


def typed_tables(census: Census) -> dict[str, DataFrame]:
    """The census as it is stored after loading: codes normalised, nothing dropped.

    Enrolment gender and status and staff gender and teaching_qual are
    trimmed and upper-cased (empty becomes null); enrolment class_name is
    trimmed. Every other value is kept as read.
    """
    enrolments = with_normalized(census.enrolments, ENROLMENT_CODES) \
        .withColumn("class_name", trimmed("class_name"))
    return {
        "enrolments": enrolments,
        "assignments": census.assignments,
        "staff": with_normalized(census.staff, STAFF_CODES),
        "schools": census.schools,
        "class_levels": census.class_levels,
        "layout": census.layout,
    }
