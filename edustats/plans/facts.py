"""Enrolment and teaching-assignment facts with derived report columns.

Derived columns are plain expressions over the row itself - no self-joins.
The sheets do not read the fact rows directly: they read a *profile*, the
fact table pre-aggregated to the handful of attributes the sheets use
(year, class, class name, codes, sector, census age). One scan and one
map-side combined shuffle produce it; its size is bounded by the code
domains rather than by the number of rows, and every sheet built from the
same profile reuses that one exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edustats.functions.age import census_age
from edustats.functions.codes import (ENROLMENT_CODES, STAFF_CODES, normalize_code,
                                      report_sex, sector, trimmed, with_normalized)
from edustats.functions.levels import isced_level


# Level columns of the enrolment facts and the scheme each one uses.
LEVEL_COLUMNS = {"level": "student", "stage": "stage", "broad_level": "broad",
                 "entrant_level": "entrant"}


def enrolment_facts(enrolments: DataFrame, levels: tuple[str, ...] | None = None) -> DataFrame:
    """Enrolment rows with normalised codes and report columns added.

    Added: the level columns named in ``levels`` (all of ``LEVEL_COLUMNS`` by
    default: ``level`` on the student scheme, ``stage``, ``broad_level``,
    ``entrant_level``), ``sector``, ``sex`` (report rule) and ``age`` (census
    age at 1 January of the row's own year).
    """
    e = with_normalized(enrolments, ENROLMENT_CODES)
    return with_levels(e.withColumns({
        "sector": sector("school_type"),
        "age": census_age("dob", "year"),
    }), levels)


def with_levels(df: DataFrame, levels: tuple[str, ...] | None = None) -> DataFrame:
    """Add the level columns named in ``levels`` (all by default), computed
    from ``class``, and the report ``sex``."""
    names = LEVEL_COLUMNS if levels is None else {n: LEVEL_COLUMNS[n] for n in levels}
    return df.withColumns({**{n: isced_level("class", scheme) for n, scheme in names.items()},
                           "sex": report_sex("gender")})


def enrolment_rows(enrolments: DataFrame, levels: tuple[str, ...] | None = None) -> DataFrame:
    """Enrolment facts shaped like a profile (trimmed class_name, ``rows`` = 1).

    A single sheet reads these directly: its one aggregate is combined
    map-side anyway, so the extra profile shuffle would only add a stage.
    """
    return enrolment_facts(enrolments, levels).withColumns({
        "class_name": trimmed("class_name"), "rows": F.lit(1).cast("long")})


def enrolment_profile(enrolments: DataFrame, *by: str, rows: Column | None = None) -> DataFrame:
    """Enrolment row counts ``rows`` per (year, class, trimmed class_name,
    normalised gender and status, sector, census age), with level columns.

    ``by`` names further columns to count by; ``rows`` is another aggregate to
    take instead of the number of rows.
    """
    e = with_normalized(enrolments, ENROLMENT_CODES)
    prof = e.groupBy(
        "year", "class", trimmed("class_name").alias("class_name"), "gender", "status",
        sector("school_type").alias("sector"), census_age("dob", "year").alias("age"), *by,
    ).agg((F.count(F.lit(1)) if rows is None else rows).alias("rows"))
    return with_levels(prof)


def assignment_profile(assignments: DataFrame) -> DataFrame:
    """Assignment row counts ``rows`` per (year, staff_id, school_id, class),
    with the teacher ``level`` and ``stage`` of the class.

    Counting before the staff and school joins means those joins see one row
    per key combination, and a school or teacher holding a large share of the
    rows is combined map-side instead of becoming one oversized task.
    """
    prof = assignments.groupBy("year", "staff_id", "school_id", "class") \
        .agg(F.count(F.lit(1)).alias("rows"))
    return prof.withColumns({
        "level": isced_level("class", "teacher"),
        "stage": isced_level("class", "stage"),
    })


def teacher_profile(profile: DataFrame, staff: DataFrame,
                    schools: DataFrame | None) -> DataFrame:
    """Assignment row counts per (year, teacher level, stage, normalised staff
    gender and teaching qualification, school type, district), unmatched staff
    or schools giving nulls (``schools`` None skips the school join).

    Joins run on the pre-aggregated assignment profile, first to staff by
    staff_id and then - after re-aggregating to school level - to schools, so
    each join handles one row per key combination, not per assignment.
    """
    st = normalized_staff(staff).select("staff_id", "gender", "teaching_qual")
    joined = profile.join(st, "staff_id", "left")
    if schools is None:
        return joined.groupBy("year", "level", "stage", "gender", "teaching_qual").agg(
            F.lit(None).cast("int").alias("school_type"),
            F.lit(None).cast("string").alias("district"),
            F.sum("rows").cast("long").alias("rows"))
    by_school = joined.groupBy(
        "year", "school_id", "level", "stage", "gender", "teaching_qual") \
        .agg(F.sum("rows").alias("rows"))
    sc = schools.select("school_id", "school_type", "district")
    return by_school.join(sc, "school_id", "left").groupBy(
        "year", "level", "stage", "gender", "teaching_qual", "school_type", "district") \
        .agg(F.sum("rows").cast("long").alias("rows"))


def normalized_staff(staff: DataFrame) -> DataFrame:
    """Staff with gender and teaching qualification trimmed and upper-cased."""
    return with_normalized(staff, STAFF_CODES)


def qualified(staff: DataFrame) -> DataFrame:
    """Staff whose normalised teaching qualification is 'Y'."""
    return staff.where(normalize_code("teaching_qual") == "Y")


def enrich_enrolments(enrolments: DataFrame) -> DataFrame:
    """The derived enrolment fact table: every row, none dropped.

    Columns: student_id, year, class, school_id, normalised gender and
    status, level, stage, sector, sex and census age.
    """
    f = enrolment_facts(enrolments)
    return f.select("student_id", "year", "class", "school_id", "gender", "status",
                    "level", "stage", "sector", "sex", "age")
