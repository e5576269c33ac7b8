"""Ad-hoc census queries keyed by named school stage.

These keep raw codes and null groups and reject nothing: school type as
stored, gender normalised but not folded (U stays U), null stage a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edustats.functions.age import census_age
from edustats.functions.codes import ENROLMENT_CODES, with_normalized
from edustats.functions.levels import isced_level
from edustats.operators.basic import count_by, count_by_sex, for_year
from edustats.plans.facts import assignment_profile, normalized_staff, qualified


def _enrolments(enrolments: DataFrame, year: int) -> DataFrame:
    return with_normalized(for_year(enrolments, year), ENROLMENT_CODES) \
        .withColumn("level", isced_level("class", "stage"))


def class_level_names(class_levels: DataFrame) -> DataFrame:
    """The class dimension (class, class_name), broadcast.

    It has one row per class code, and class codes are DECIMAL(4,2), so it
    can never exceed 19,999 rows whatever the census size.
    """
    return F.broadcast(class_levels.select("class", "class_name"))


def stage_by_school_type(enrolments: DataFrame, year: int) -> DataFrame:
    """Enrolments with a class by stage, raw school type and gender; sorted by stage."""
    e = _enrolments(enrolments, year).where(F.col("class").isNotNull())
    return count_by(e, "level", "school_type", "gender").orderBy("level")


def class_age_by_sex(enrolments: DataFrame, class_levels: DataFrame, year: int) -> DataFrame:
    """Male and female enrolments per class, class name (from the class
    dimension) and census age; rows whose class is not in the dimension drop
    out. Sorted by class, class name and age."""
    e = _enrolments(enrolments, year).withColumn("age", census_age("dob", "year"))
    counts = count_by_sex(e, "class", "age")
    out = counts.join(class_level_names(class_levels), "class").groupBy(
        "class", "class_name", "age").agg(F.sum("male").cast("long").alias("male"),
                                          F.sum("female").cast("long").alias("female"))
    return out.select(isced_level("class", "stage").alias("level"), "class", "class_name",
                      "age", "male", "female").orderBy("class", "class_name", "age")


def repeaters_by_class(enrolments: DataFrame, year: int) -> DataFrame:
    """Male and female repeaters per class as stored (null class a group)."""
    e = _enrolments(enrolments, year).where(F.col("status") == "R")
    return count_by_sex(e, "class")


def stage_by_sex(enrolments: DataFrame, year: int) -> DataFrame:
    """Male and female enrolments per stage of the row's own class, any status."""
    return count_by_sex(_enrolments(enrolments, year), "level")


def entrants_by_class(enrolments: DataFrame, year: int) -> DataFrame:
    """New entrants with a known birth date per class; sorted by class."""
    e = _enrolments(enrolments, year).where(F.col("status") == "N")
    return e.groupBy("class").agg(F.count("dob").alias("n")).orderBy("class")


def teachers_by_stage(assignments: DataFrame, staff: DataFrame, schools: DataFrame,
                      year: int) -> DataFrame:
    """Assignments by stage, staff gender and school type; unmatched staff
    and schools stay as nulls and still count."""
    a = assignment_profile(for_year(assignments, year))
    st = normalized_staff(staff).select("staff_id", "gender")
    by_school = a.join(st, "staff_id", "left").groupBy("school_id", "stage", "gender") \
        .agg(F.sum("rows").alias("rows"))
    sc = schools.select("school_id", "school_type")
    out = by_school.join(sc, "school_id", "left").groupBy("stage", "gender", "school_type") \
        .agg(F.sum("rows").cast("long").alias("n"))
    return out.select(F.col("stage").alias("level"), "gender", "school_type", "n")


def qualified_by_stage(assignments: DataFrame, staff: DataFrame, year: int,
                       detail: bool = False) -> DataFrame:
    """Assignments of qualified staff by stage and gender.

    With ``detail`` the staff's qualification level, normalised teaching
    qualification and qualification name (as stored) are added as keys.
    """
    a = assignment_profile(for_year(assignments, year))
    extra = ["qual_level", "teaching_qual", "qual_name"] if detail else []
    st = qualified(normalized_staff(staff)).select("staff_id", "gender", *extra)
    out = a.join(st, "staff_id").groupBy("stage", "gender", *extra) \
        .agg(F.sum("rows").cast("long").alias("n"))
    return out.select(F.col("stage").alias("level"), "gender", *extra, "n")
