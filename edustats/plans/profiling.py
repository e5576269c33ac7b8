"""Data profiling of the raw census: code variants, conflicts, duplicates,
student histories, staff loads and the class-to-level lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edustats.functions.codes import normalize_code
from edustats.functions.levels import STUDENT_LEVELS, isced_level, scheme_case

c = F.col


def level_lookup(enrolments: DataFrame, assignments: DataFrame) -> DataFrame:
    """Every non-null class code in use, with its level under all five schemes."""
    classes = enrolments.select("class").union(assignments.select("class")) \
        .where(c("class").isNotNull()).distinct()
    return classes.select(
        "class",
        isced_level("class", "student").alias("student_level"),
        isced_level("class", "teacher").alias("teacher_level"),
        isced_level("class", "broad").alias("broad_level"),
        isced_level("class", "entrant").alias("entrant_level"),
        isced_level("class", "stage").alias("stage"))


def class_name_conflicts(enrolments: DataFrame) -> DataFrame:
    """(class, class_name) row counts of classes recorded under more than one
    name (exact comparison, null one value)."""
    pairs = enrolments.where(c("class").isNotNull()).groupBy("class", "class_name") \
        .agg(F.count(F.lit(1)).alias("n"))
    # Window over the grouped pairs: a handful of names per class.
    names = F.count(F.lit(1)).over(Window.partitionBy("class"))
    return pairs.withColumn("names", names).where(c("names") > 1).drop("names")


def students_in_two_levels(enrolments: DataFrame) -> DataFrame:
    """Students enrolled at two or more student levels in one year, with their
    row count and sorted levels.

    The set of levels of a student is kept as a bit mask (one bit per level of
    the scheme), a fixed-width value that aggregates map-side in a hash
    aggregate; the level names are expanded only for the students reported.
    """
    bit = scheme_case("class", "student", [1 << k for k in range(len(STUDENT_LEVELS))])
    per = enrolments.groupBy("year", "student_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.bit_or(bit).alias("mask"))
    many = per.where(F.bit_count("mask") >= 2)
    levels = F.array_compact(F.array(*[
        F.when(F.col("mask").bitwiseAND(1 << k) != 0, F.lit(label))
        for k, label in enumerate(STUDENT_LEVELS)]))
    return many.select("year", "student_id", "n_rows", F.array_sort(levels).alias("levels"))


# Whole rows that one task groups: nearly all are distinct, so they all stay in its memory.
ROWS_PER_TASK = 500_000


def row_copies(df: DataFrame) -> DataFrame:
    """The distinct rows of ``df`` and their number of ``copies``.

    Rows are dealt first, so that no task groups those of a whole file split,
    and more rows make more tasks, not larger ones.
    """
    tasks = df.count() // ROWS_PER_TASK + 1
    return df.repartition(tasks, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def _duplicates(df: DataFrame, name: str) -> DataFrame:
    return row_copies(df).agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("n_rows"),
                              F.count(F.lit(1)).alias("n_distinct")).select(
        F.lit(name).alias("table_name"), "n_rows", "n_distinct",
        (c("n_rows") - c("n_distinct")).alias("n_extra"))


def duplicate_rows_report(enrolments: DataFrame, assignments: DataFrame) -> DataFrame:
    """Rows, distinct rows and extra copies of the enrolment and assignment tables."""
    return _duplicates(enrolments, "enrolments") \
        .unionByName(_duplicates(assignments, "assignments"))


def school_type_conflicts(enrolments: DataFrame, schools: DataFrame) -> DataFrame:
    """Enrolment rows whose school type differs from their school's (a null
    on one side only counts as different), per school, year and both types."""
    per = enrolments.where(c("school_id").isNotNull()).groupBy(
        "school_id", "year", c("school_type").alias("enrolment_type")) \
        .agg(F.count(F.lit(1)).alias("n"))
    sc = schools.select("school_id", "school_type")
    j = per.join(sc, "school_id")
    return j.where(~c("enrolment_type").eqNullSafe(c("school_type"))) \
        .select("school_id", "year", "enrolment_type", "school_type", "n")


def staff_load(assignments: DataFrame, staff: DataFrame) -> DataFrame:
    """Per staff member and year: assignment rows, distinct classes and
    schools, and whether the staff record exists."""
    load = assignments.groupBy("staff_id", "year").agg(
        F.count(F.lit(1)).alias("n_assignments"),
        F.count_distinct("class").alias("n_classes"),
        F.count_distinct("school_id").alias("n_schools"))
    known = staff.select("staff_id", F.lit(True).alias("in_staff")).distinct()
    return load.join(known, "staff_id", "left") \
        .withColumn("in_staff", F.coalesce("in_staff", F.lit(False)))


def student_histories(enrolments: DataFrame) -> DataFrame:
    """One record per student: rows, first and last year, and its sorted
    distinct (year, class) path (rows without a class are not on the path)."""
    step = F.when(c("class").isNotNull(), F.struct("year", "class"))
    return enrolments.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"), F.array_sort(F.collect_set(step)).alias("path"))


# Code columns profiled, per table.
PROFILED_CODES = {"enrolments": ("gender", "status"), "staff": ("gender", "teaching_qual")}


def code_value_profile(enrolments: DataFrame, staff: DataFrame) -> DataFrame:
    """Each stored variant of the code columns, what it normalises to, and its rows.

    Each table is read once: its code columns are unpivoted into
    (column_name, raw_value) pairs and counted together.
    """
    parts = []
    for table, df in (("enrolments", enrolments), ("staff", staff)):
        columns = list(PROFILED_CODES[table])
        long = df.select(*columns).unpivot([], columns, "column_name", "raw_value")
        parts.append(long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(table).alias("table_name"), "column_name", "raw_value",
                             normalize_code("raw_value").alias("normalized"), "n"))
    return parts[0].unionByName(parts[1])
