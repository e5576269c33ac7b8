"""Report variants that reproduce join multiplicities, for reconciliation.

Returns produced by attaching age or level to enrolment rows through a join
of the enrolment table to itself on student count a row once per matching
row of the same student. These variants reproduce those totals, so such
returns can be reconciled, without ever producing the row pairs: each side
is first aggregated per student and category (a size bounded by the number
of categories, not by the number of rows a student has), the two aggregates
are joined on student, and the product of their counts is summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edustats.functions.age import A3_BANDS, A8_BANDS, census_age
from edustats.functions.levels import isced_level
from edustats.operators.basic import for_year
from edustats.plans.adhoc import class_level_names
from edustats.plans.facts import enrolment_facts, enrolment_profile
from edustats.plans.sheets import A2

c = F.col


def _product(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
             sums: dict[str, str] | None = None) -> DataFrame:
    """Join per-student aggregates and sum count products per ``keys``."""
    joined = left.join(right, "student_id", how)
    sums = sums or {"n": "ln"}
    return joined.groupBy(*keys).agg(*[
        F.sum(c(lcol) * F.coalesce(c("rn"), F.lit(0))).cast("long").alias(out)
        for out, lcol in sums.items()])


def class_name_multiplicity(enrolments: DataFrame) -> DataFrame:
    """Per class: the number of distinct class names it occurs with in all
    years, compared exactly as stored, a null name counting as one value.

    At most one row per class code (a DECIMAL(4,2) domain), so it is
    broadcast.
    """
    k = enrolments.where(c("class").isNotNull()).groupBy("class").agg(
        (F.count_distinct("class_name")
         + F.max(c("class_name").isNull().cast("int"))).alias("k"))
    return F.broadcast(k)


def a2_students_by_sector_fanout(enrolments: DataFrame, year: int) -> DataFrame:
    """Sheet A2 where each row counts once per distinct name of its class."""
    prof = enrolment_profile(for_year(enrolments, year))
    weighted = prof.join(class_name_multiplicity(enrolments), "class") \
        .withColumn("rows", c("rows") * c("k"))
    return A2.counts(weighted).drop("year")


def a3_students_by_age_fanout(enrolments: DataFrame, year: int) -> DataFrame:
    """Sheet A3 where each row pairs with every row of its student in the year
    (itself included), taking the age band from the paired row."""
    f = enrolment_facts(for_year(enrolments, year), ("level",))
    left = f.where(c("gender").isNotNull() & c("level").isNotNull()) \
        .groupBy("student_id", "level", "sex").agg(F.count(F.lit(1)).alias("ln"))
    right = f.where(c("age").isNotNull()) \
        .groupBy("student_id", A3_BANDS.band("age").alias("age_band")) \
        .agg(F.count(F.lit(1)).alias("rn"))
    return _product(left, right, ["level", "age_band", "sex"]) \
        .select("level", "age_band", "sex", "n")


def _student_levels(f: DataFrame, column: str) -> DataFrame:
    """Distinct (student, level) pairs of a year, levels under ``column``."""
    return f.where(c(column).isNotNull()).select("student_id", c(column).alias("level")).distinct()


def a7_repeaters_fanout(enrolments: DataFrame, year: int) -> DataFrame:
    """Sheet A7 counting a repeater under every broad level its student has in the year."""
    f = enrolment_facts(for_year(enrolments, year), ("broad_level",))
    left = f.where((c("status") == "R") & c("gender").isNotNull()) \
        .groupBy("student_id", "class", "sex").agg(F.count(F.lit(1)).alias("ln"))
    joined = left.join(_student_levels(f, "broad_level"), "student_id")
    own_class = F.when(c("level") != "ISCED 3", c("class")).alias("class")
    out = joined.groupBy("level", own_class, "sex") \
        .agg(F.sum("ln").cast("long").alias("n"))
    return out.select("level", "class", "sex", "n")


def a8_new_entrants_fanout(enrolments: DataFrame, year: int) -> DataFrame:
    """Sheet A8 counting each entrant row once per (entrant level of its
    student in the year, row of its student in any year), the age band taken
    from that row's birth date at 1 January of the year."""
    this_year = enrolment_facts(for_year(enrolments, year), ("entrant_level",))
    left = this_year.where((c("status") == "N") & c("gender").isNotNull()) \
        .groupBy("student_id", "sex").agg(F.count(F.lit(1)).alias("ln"))
    levels = _student_levels(this_year, "entrant_level")
    ages = enrolments.join(left.select("student_id"), "student_id", "left_semi").groupBy(
        "student_id", A8_BANDS.band(census_age("dob", F.lit(year))).alias("age_band")) \
        .agg(F.count(F.lit(1)).alias("rn"))
    lv = left.join(levels, "student_id")
    return _product(lv, ages, ["level", "age_band", "sex"]).select("level", "age_band", "sex", "n")


def class_age_by_sex_fanout(enrolments: DataFrame, class_levels: DataFrame,
                            year: int) -> DataFrame:
    """Class and age counts where each row pairs with every row of its
    student in any year, the age taken from the paired row at 1 January of
    the year. Sorted by class, class name and age."""
    f = enrolment_facts(for_year(enrolments, year), ())
    left = f.join(class_level_names(class_levels).withColumnRenamed("class_name", "cl_name"),
                  "class").groupBy("student_id", "class", "cl_name").agg(
        F.count_if(c("gender") == "M").alias("lm"), F.count_if(c("gender") == "F").alias("lf"))
    ages = enrolments.join(left.select("student_id"), "student_id", "left_semi") \
        .groupBy("student_id", census_age("dob", F.lit(year)).alias("age")) \
        .agg(F.count(F.lit(1)).alias("rn"))
    out = _product(left, ages, ["class", "cl_name", "age"], sums={"male": "lm", "female": "lf"})
    return out.select(isced_level("class", "stage").alias("level"), "class",
                      c("cl_name").alias("class_name"), "age", "male", "female") \
        .orderBy("class", "class_name", "age")


def stage_by_sex_fanout(enrolments: DataFrame, year: int) -> DataFrame:
    """Stage counts where each row counts under every stage (null included)
    its student holds in the year."""
    f = enrolment_facts(for_year(enrolments, year), ("stage",))
    left = f.groupBy("student_id").agg(
        F.count_if(c("gender") == "M").alias("lm"), F.count_if(c("gender") == "F").alias("lf"))
    stages = f.select("student_id", c("stage").alias("level")).distinct()
    out = left.join(stages, "student_id").groupBy("level").agg(
        F.sum("lm").cast("long").alias("male"), F.sum("lf").cast("long").alias("female"))
    return out


def entrants_by_class_fanout(enrolments: DataFrame, year: int) -> DataFrame:
    """Entrant counts per class where each entrant row counts once per row of
    its student, in any year, with a known birth date. Sorted by class."""
    f = enrolment_facts(for_year(enrolments, year), ())
    left = f.where(c("status") == "N").groupBy("student_id", "class") \
        .agg(F.count(F.lit(1)).alias("ln"))
    known = enrolments.where(c("dob").isNotNull()) \
        .join(left.select("student_id"), "student_id", "left_semi").groupBy("student_id") \
        .agg(F.count(F.lit(1)).alias("rn"))
    return _product(left, known, ["class"], how="left").orderBy("class")
