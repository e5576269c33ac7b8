"""Repairing enrolment rows, auditing corrections, and returns built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edustats.functions.codes import normalize_code, trimmed
from edustats.operators.merge import KEY, ntz_micros, versions
from edustats.plans.cells import all_years_return

# Birth dates before this one are placeholders.
FIRST_BIRTH_DATE = "1901-01-01"
# Fields whose corrections are logged.
AUDITED = ("class_name", "gender", "dob", "status", "school_type", "school_id")


def _usable_dob() -> Column:
    born = F.to_date("dob")
    return F.coalesce(born.between(F.lit(FIRST_BIRTH_DATE).cast("date"), F.make_date("year", F.lit(1), F.lit(1))),
                      F.lit(False))


def repair_enrolments(enrolments: DataFrame) -> DataFrame:
    """Every row, with gaps in sex and birth date filled from the student's other rows.

    A missing gender, and a birth date that is missing, a placeholder or after
    1 January of the row's year, are taken from the student's latest submitted
    row that has one; ties go to the smallest value. What no row can fill is
    null. ``gender_filled`` and ``dob_filled`` mark the filled values.

    Only rows with a gap are joined; the others pass without a shuffle.
    """
    rows = enrolments.withColumns({"gender": normalize_code("gender"), "_dob_ok": _usable_dob()})
    gap = F.col("gender").isNull() | ~F.col("_dob_ok")
    newest = -ntz_micros(F.col("submitted_at"))
    donors = rows.groupBy("student_id").agg(
        F.min(F.when(F.col("gender").isNotNull(), F.struct(newest.alias("at"), "gender"))).alias("_g"),
        F.min(F.when(F.col("_dob_ok"), F.struct(newest.alias("at"), "dob"))).alias("_d"))
    whole = rows.where(~gap).select(*enrolments.columns, F.lit(False).alias("gender_filled"),
                                    F.lit(False).alias("dob_filled"))
    no_gender = F.col("gender").isNull()
    filled = rows.where(gap).join(donors, "student_id").withColumns({
        "gender_filled": no_gender & F.col("_g").isNotNull(),
        "dob_filled": ~F.col("_dob_ok") & F.col("_d").isNotNull(),
        "gender": F.coalesce("gender", "_g.gender"),
        "dob": F.when(F.col("_dob_ok"), F.col("dob")).otherwise(F.col("_d.dob")),
    })
    return whole.unionByName(filled.select(*whole.columns))


def submission_corrections(enrolments: DataFrame) -> DataFrame:
    """One row per field that a re-submitted enrolment changed, with both values as text.

    Each version of an enrolment is compared with the one before it; outer
    white space, and case in gender and status, are no change.
    """
    text = {
        "class_name": F.nullif(trimmed("class_name"), F.lit("")),
        "gender": normalize_code("gender"),
        "dob": F.substring(F.col("dob").cast("string"), 1, 19),  # without fractions of a second
        "status": normalize_code("status"),
        "school_type": F.col("school_type").cast("string"),
        "school_id": F.col("school_id").cast("string"),
    }
    values = versions(enrolments).select(*KEY, "submitted_at", F.struct(*[text[f].alias(f) for f in AUDITED]).alias("new"))
    by_key = F.expr("lag(new) over (partition by student_id, year, class order by submitted_at)")
    pairs = values.withColumn("old", by_key).where("old is not null")
    changes = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"old.{f}").alias("old_value"),
                                 F.col(f"new.{f}").alias("new_value")) for f in AUDITED])
    return pairs.select(*KEY, "submitted_at", F.inline(changes)).where("not (old_value <=> new_value)")


def return_revisions(provisional, latest) -> DataFrame:
    """Cells whose value differs between the returns of two censuses, with both
    values (0 where a return lacks the cell) and the change."""
    key = ("year", "sheet", "row", "col")
    none = F.lit(0).cast("long")
    before = all_years_return(provisional).select(*key, F.col("value").alias("provisional"), none.alias("latest"))
    now = all_years_return(latest).select(*key, none.alias("provisional"), F.col("value").alias("latest"))
    both = before.unionByName(now).groupBy(*key).agg(F.sum("provisional").alias("provisional"), F.sum("latest").alias("latest"))
    return both.withColumn("change", F.col("latest") - F.col("provisional")).where("change <> 0")
