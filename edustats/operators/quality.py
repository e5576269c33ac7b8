"""Row validation for quarantine tables, and exact-duplicate removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edustats.functions.codes import normalize_code

c = F.col

# Accepted normalised codes.
GENDER_CODES = ("M", "F", "U")
STATUS_CODES = ("N", "R", "C")
# Earliest plausible birth date.
EARLIEST_DOB = "1901-01-01"


def known_classes(class_levels: DataFrame) -> DataFrame:
    """Class codes of the grade ladder with a marker column, broadcast.

    The ladder has one row per class code (a DECIMAL(4,2) domain), so the
    broadcast is bounded whatever the census size.
    """
    return F.broadcast(class_levels.select("class").distinct()
                       .withColumn("_known_class", F.lit(True)))


def check_enrolments(enrolments: DataFrame, class_levels: DataFrame) -> DataFrame:
    """Every enrolment row (values as stored) with ``reason``: the first failed
    check ('bad_class', 'bad_gender', 'bad_status', 'bad_dob'), null if it passes."""
    j = enrolments.join(known_classes(class_levels), "class", "left")
    g, s, dob = normalize_code("gender"), normalize_code("status"), c("dob")
    reason = (F.when(c("_known_class").isNull(), "bad_class")
              .when(g.isNull() | ~g.isin(*GENDER_CODES), "bad_gender")
              .when(s.isNull() | ~s.isin(*STATUS_CODES), "bad_status")
              .when(dob.isNull() | (F.to_date(dob) > F.make_date(c("year"), F.lit(1), F.lit(1)))
                    | (dob < F.lit(EARLIEST_DOB).cast("timestamp_ntz")), "bad_dob"))
    return j.select(*enrolments.columns, reason.alias("reason"))


def quarantine_enrolments(enrolments: DataFrame, class_levels: DataFrame) -> DataFrame:
    """Failing enrolment rows: student_id, year, class, submitted_at and reason."""
    return check_enrolments(enrolments, class_levels).where(c("reason").isNotNull()) \
        .select("student_id", "year", "class", "submitted_at", "reason")


def check_assignments(assignments: DataFrame, staff: DataFrame, schools: DataFrame,
                      class_levels: DataFrame) -> DataFrame:
    """Every assignment row with ``reason``: 'unknown_staff', 'unknown_school',
    'bad_class' (first failing), null if it passes.

    Staff and schools are dimensions with unique keys; adaptive execution
    broadcasts them when small and splits skewed join partitions otherwise.
    """
    st = staff.select("staff_id", F.lit(True).alias("_known_staff")).distinct()
    sc = schools.select("school_id", F.lit(True).alias("_known_school")).distinct()
    j = assignments.join(st, "staff_id", "left").join(sc, "school_id", "left") \
        .join(known_classes(class_levels), "class", "left")
    reason = (F.when(c("_known_staff").isNull(), "unknown_staff")
              .when(c("_known_school").isNull(), "unknown_school")
              .when(c("_known_class").isNull(), "bad_class"))
    return j.select(*assignments.columns, reason.alias("reason"))


def quarantine_assignments(assignments: DataFrame, staff: DataFrame, schools: DataFrame,
                           class_levels: DataFrame) -> DataFrame:
    """Failing assignment rows, values as stored, with their reason."""
    return check_assignments(assignments, staff, schools, class_levels) \
        .where(c("reason").isNotNull()) \
        .select("staff_id", "school_id", "class", "year", "reason")


def dedupe(df: DataFrame) -> DataFrame:
    """One copy of each distinct row (null equal to null, values as stored).

    Exact copies are combined map-side before the shuffle.
    """
    return df.dropDuplicates()
