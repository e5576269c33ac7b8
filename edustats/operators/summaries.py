"""Stored summaries of a school's year that can be added together later.

A summary holds a sketch of the distinct students and the number of rows of
each age. Summaries of any schools, years and loads can be united, in any
order, so new submissions and new questions need no second look at old rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edustats.functions.age import census_age

SKETCH_BITS = 14  # 2^14 registers: a standard error of 0.8 %
STORED = "school_id long, year int, students binary, ages array<struct<age: int, n: long>>"


def summarise(enrolments: DataFrame) -> DataFrame:
    """A summary for each school and year: ``school_id, year, students, ages``."""
    by_age = enrolments.groupBy("school_id", "year", census_age("dob", "year").alias("age")).agg(
        F.hll_sketch_agg("student_id", SKETCH_BITS).alias("students"), F.count("*").alias("n"))
    known = F.when(F.col("age").isNotNull(), F.struct("age", "n"))
    return by_age.groupBy("school_id", "year").agg(F.hll_union_agg("students").alias("students"), F.collect_list(known).alias("ages"))


def add_load(enrolments: DataFrame, path: str, load: str | None = None) -> None:
    """Store the summaries of a load beside those of earlier ones. A caller that
    names its ``load`` replaces that load when it repeats it."""
    summarise(enrolments).write.mode("overwrite").parquet(f"{path}/load={load or uuid.uuid4().hex}")


def district_spans(spark: SparkSession, path: str, schools: DataFrame) -> DataFrame:
    """``district, from_year, to_year, n_students_est, median_age`` for every span of
    stored years in which the district has rows, from the summaries alone."""
    stored = spark.read.schema(STORED).parquet(path).join(schools.select("school_id", "district"), "school_id", "left")
    years = sorted(r.year for r in stored.select("year").distinct().collect())  # a handful
    spans = F.array(*(F.struct(F.lit(a).alias("from_year"), F.lit(b).alias("to_year")) for a in years for b in years if a <= b)) \
        if years else F.array().cast("array<struct<from_year: int, to_year: int>>")
    inside = F.explode(F.filter(spans, lambda s: F.col("year").between(s.from_year, s.to_year))).alias("span")
    key = ["district", "span.from_year", "span.to_year"]

    students = stored.groupBy("district", "year").agg(F.hll_union_agg("students").alias("students")) \
        .select("*", inside).groupBy(*key).agg(F.hll_sketch_estimate(F.hll_union_agg("students")).cast("double").alias("n_students_est"))
    ages = stored.select("district", "year", F.inline("ages")).groupBy("district", "year", "age").agg(F.sum("n").alias("n")) \
        .select("*", inside).groupBy(*key, "age").agg(F.sum("n").alias("n"))
    of_span = "partition by district, from_year, to_year"
    middle = ages.withColumns({"up_to": F.expr(f"sum(n) over ({of_span} order by age)"), "all": F.expr(f"sum(n) over ({of_span})")}) \
        .where("2 * up_to >= all").groupBy("district", "from_year", "to_year").agg(F.min("age").alias("median_age"))
    return students.unionByName(middle, allowMissingColumns=True).groupBy("district", "from_year", "to_year") \
        .agg(F.max("n_students_est").alias("n_students_est"), F.max("median_age").alias("median_age"))
