"""Questionnaire return cells, counts that cannot be placed, and rejected rows.

A return cell is ``(year, sheet, row, col, value)``. Rows come from fixed
positions per sheet (male row, then a female offset); columns come from the
caller's ``layout`` table (sheet, label, col) for the level-, grade- and
label-keyed sheets, and from arithmetic for A7 and A8. Counts whose label has
no layout column are reported by :func:`unplaced_cells` instead.

The whole return reads each fact table once: enrolments become one profile,
assignments one teacher profile, and every sheet is an expansion of those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edustats.functions.codes import strict_sector, strict_sex
from edustats.operators.basic import accumulate, for_year, positive
from edustats.plans.facts import assignment_profile, enrolment_profile, teacher_profile
from edustats.session import ensure_checkpoint_dir
from edustats.plans.sheets import ENROLMENT_SHEETS, TEACHER_SHEETS, place_profile


def profiles(census, year: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The enrolment profile and the teacher profile every sheet is built from."""
    e = enrolment_profile(for_year(census.enrolments, year))
    t = teacher_profile(assignment_profile(for_year(census.assignments, year)),
                        census.staff, census.schools)
    return e, t


def counts_from_profiles(e: DataFrame, t: DataFrame) -> DataFrame:
    """All sheet counts as ``(year, sheet, label, row, fixed_col, n)``.

    ``label`` is the level, grade or label that picks the layout column;
    ``fixed_col`` is set for A7 and A8, whose columns are computed.
    """
    return place_profile(e, ENROLMENT_SHEETS).unionByName(place_profile(t, TEACHER_SHEETS))


def sheet_counts(census, year: int | None = None) -> DataFrame:
    """All sheet counts of ``year`` (every year when None); see :func:`counts_from_profiles`."""
    return counts_from_profiles(*profiles(census, year))


def layout_columns(layout: DataFrame) -> DataFrame:
    """Distinct (sheet, label, col) of the layout, broadcast to every task.

    The layout is the fixed questionnaire header table (a few dozen rows), so
    broadcasting it is safe at any census size.
    """
    return F.broadcast(layout.select("sheet", "label", "col").distinct())


def place_cells(counts: DataFrame, layout: DataFrame) -> DataFrame:
    """Resolve columns and add together counts that land in one cell."""
    lay = layout_columns(layout)
    # One pass: computed columns win; otherwise the layout's; unmatched labels drop.
    placed = counts.join(lay, ["sheet", "label"], "left").select(
        "year", "sheet", "row", F.coalesce("fixed_col", "col").alias("col"), "n") \
        .where(F.col("col").isNotNull())
    cells = accumulate(placed, "year", "sheet", "row", "col")
    return cells.select("year", "sheet", "row", "col", F.col("n").alias("value"))


def full_return(census, year: int) -> DataFrame:
    """The whole return for one year as placed cells ``year, sheet, row, col, value``."""
    return place_cells(sheet_counts(census, year), census.layout)


def all_years_return(census) -> DataFrame:
    """Return cells for every census year present, in one pass over the tables.

    Each year's cells count only that year's rows, with ages taken at
    1 January of that year, exactly as :func:`full_return` for the year.
    """
    return place_cells(sheet_counts(census, None), census.layout)


def unplaced_cells(census, year: int | None) -> DataFrame:
    """Counts whose level, grade or label has no layout column for their sheet.

    One row per (year, sheet, label, row) with the summed value; A7 and A8
    compute their columns and are never unplaced.
    """
    return unplaced_from_counts(sheet_counts(census, year), census.layout)


def unplaced_from_counts(counts: DataFrame, layout: DataFrame) -> DataFrame:
    """Unplaced counts from already computed sheet counts."""
    counts = counts.where(F.col("fixed_col").isNull())
    lay = layout_columns(layout).select("sheet", "label")
    missing = counts.join(lay, ["sheet", "label"], "left_anti")
    return missing.groupBy("year", "sheet", "label", "row") \
        .agg(F.sum("n").cast("long").alias("value"))


# ------------------------------------------------------------ rejects
# (sheet, reason) pairs counted from enrolments, in report order.
_ENROLMENT_REASONS = (
    ("A2", "null_sex"), ("A2", "unmapped_level"),
    ("A3", "null_sex"), ("A3", "unmapped_level"), ("A3", "null_age"),
    ("A7", "null_sex"), ("A8", "null_sex"),
)
_TEACHER_REASONS = (
    ("A10", "unmapped_level"), ("A10", "unknown_sector"),
    ("A12", "null_sex"), ("A12", "unmapped_level"),
)


def _enrolment_conditions():
    g, lv, age = F.col("gender"), F.col("level"), F.col("age")
    repeater = (F.col("status") == "R") & F.col("broad_level").isNotNull()
    entrant = (F.col("status") == "N") & F.col("entrant_level").isNotNull()
    return {
        ("A2", "null_sex"): g.isNull(),
        ("A2", "unmapped_level"): g.isNotNull() & lv.isNull(),
        ("A3", "null_sex"): g.isNull(),
        ("A3", "unmapped_level"): g.isNotNull() & lv.isNull(),
        ("A3", "null_age"): g.isNotNull() & lv.isNotNull() & age.isNull(),
        ("A7", "null_sex"): repeater & g.isNull(),
        ("A8", "null_sex"): entrant & g.isNull(),
    }


def _teacher_conditions():
    g, lv = F.col("gender"), F.col("level")
    known = strict_sex("gender").isNotNull()
    qualified = F.col("teaching_qual") == "Y"
    return {
        ("A10", "unmapped_level"): known & lv.isNull(),
        ("A10", "unknown_sector"): known & lv.isNotNull() & strict_sector("school_type").isNull(),
        ("A12", "null_sex"): qualified & g.isNull(),
        ("A12", "unmapped_level"): qualified & g.isNotNull() & lv.isNull(),
    }


def _reasons(profile: DataFrame, conditions: dict, order) -> DataFrame:
    # Every reason is a conditional sum over the profile: one tiny aggregate.
    wide = profile.groupBy("year").agg(*[
        F.sum(F.when(conditions[k], F.col("rows")).otherwise(0)).cast("long")
        .alias(f"{k[0]}|{k[1]}") for k in order])
    long = wide.unpivot(["year"], [f"{s}|{r}" for s, r in order], "key", "n")
    parts = F.split("key", r"\|")
    return long.select("year", parts.getItem(0).alias("sheet"),
                       parts.getItem(1).alias("reason"), "n")


def rejected_by_year(census, year: int | None = None) -> DataFrame:
    """Rows each sheet could not place, per (year, sheet, reason); only n > 0.

    Each row takes the first reason that applies; rows a sheet's own filters
    drop (wrong status, level outside the sheet) are not rejects.
    """
    return rejected_from_profiles(*profiles(census, year))


def rejected_from_profiles(e: DataFrame, t: DataFrame) -> DataFrame:
    """Rejected-row counts from the enrolment and teacher profiles."""
    out = _reasons(e, _enrolment_conditions(), _ENROLMENT_REASONS).unionByName(
        _reasons(t, _teacher_conditions(), _TEACHER_REASONS))
    return positive(out)


def rejected_rows(census, year: int) -> DataFrame:
    """Rejected rows of one year: ``sheet, reason, n``."""
    return rejected_by_year(census, year).drop("year")


def stored_profiles(census, year: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The enrolment and teacher profiles, checkpointed after one read of each table."""
    ensure_checkpoint_dir(census.enrolments.sparkSession)
    e, t = (p.checkpoint() for p in profiles(census, year))
    return e, t


def write_return(census, year: int | None, out: str) -> None:
    """Write a return for ``year`` (every year present when None): cells
    partitioned by year and sheet, each written year replaced whole, plus
    unplaced counts and rejected-row counts.

    The two profiles are checkpointed once to the shared checkpoint folder -
    they are small, bounded by the code domains - so the three outputs are
    derived from one read of the fact tables, and a lost executor re-reads
    the checkpoint instead of the census.
    """
    from edustats.sources.sinks import write_cells, write_years
    e, t = stored_profiles(census, year)
    counts = counts_from_profiles(e, t)
    if year is not None:
        years = [year]
    else:
        # The census years present: a handful of values read from the small profiles.
        years = [r.year for r in e.select("year").union(t.select("year")).distinct().collect()]
    write_cells(place_cells(counts, census.layout), f"{out}/cells", years)
    for name, df in (("unplaced", unplaced_from_counts(counts, census.layout)),
                     ("rejected", rejected_from_profiles(e, t))):
        write_years(df, f"{out}/{name}", years)
