"""Job entry points: one function per census job, taking ``(spark, census_dir)``.

``census_dir`` holds one Parquet dataset per table (``enrolments.parquet``,
``assignments.parquet``, ``staff.parquet``, ``schools.parquet``,
``class_levels.parquet``, ``layout.parquet``). Each job reads what it needs
with declared types and returns a lazy DataFrame (jobs that write return
what they wrote, read back). Jobs that write take ``out_dir``; without it
they write under ``spark.checkpoint.dir``.

The questionnaire sheets default to census year 2014 and the ad-hoc stage
queries to 2015; pass ``year`` for any other.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edustats.functions.codes import normalize_code
from edustats.operators import merge, quality, summaries
from edustats.plans import (adhoc, approx, cells, corrections, daily, disclosure, estimates, facts, indicators,
                            movements, plausibility, profiling, refresh, sheets)
from edustats.plans import fanout as fanout_plans
from edustats.session import ensure_checkpoint_dir, new_work_path
from edustats.sources import census as src
from edustats.sources import sinks, workbook
from edustats.streaming import silence
from edustats.streaming import submissions as stream

SHEET_YEAR = 2014
ADHOC_YEAR = 2015
# Instant at which census_as_of restates the merged table by default.
AS_OF_INSTANT = "2016-01-01 00:00:00"


def _t(spark: SparkSession, census_dir: str, *names: str) -> list[DataFrame]:
    return [src.read_table(spark, census_dir, n) for n in names]


def _census(spark: SparkSession, census_dir: str) -> src.Census:
    return src.read_census(spark, census_dir)


def _submitted_census(spark: SparkSession, census_dir: str) -> src.Census:
    """The census with assignments as they arrived, times of arrival included."""
    (a,) = _t(spark, census_dir, "assignment_submissions")
    return replace(_census(spark, census_dir), assignments=a)


# ------------------------------------------------------------------ sheets
def a2_students_by_sector(spark: SparkSession, census_dir: str,
                          year=SHEET_YEAR, fanout=False) -> DataFrame:
    """Sheet A2: students of one year by ISCED level, sector and sex.

    ``fanout=True`` gives the reconciliation variant (each row counted once
    per distinct name of its class)."""
    (e,) = _t(spark, census_dir, "enrolments")
    if fanout:
        return fanout_plans.a2_students_by_sector_fanout(e, year)
    return sheets.a2_students_by_sector(e, year)


def a3_students_by_age(spark: SparkSession, census_dir: str,
                       year=SHEET_YEAR, fanout=False) -> DataFrame:
    """Sheet A3: students of one year by ISCED level, age band and sex
    (``fanout=True``: age side joined by student within the year)."""
    (e,) = _t(spark, census_dir, "enrolments")
    if fanout:
        return fanout_plans.a3_students_by_age_fanout(e, year)
    return sheets.a3_students_by_age(e, year)


def a3_crosstab(spark: SparkSession, census_dir: str, year=SHEET_YEAR) -> DataFrame:
    """Sheet A3 laid out with ISCED levels as columns."""
    (e,) = _t(spark, census_dir, "enrolments")
    return sheets.a3_crosstab(e, year)


def agewise_enrolment(spark: SparkSession, census_dir: str,
                      year=SHEET_YEAR, status=None) -> DataFrame:
    """Male and female enrolments per class, class name and age text
    (optionally only rows of one normalised ``status``, such as 'N')."""
    (e,) = _t(spark, census_dir, "enrolments")
    if status is not None:
        e = e.where(normalize_code("status") == status)
    return sheets.agewise_enrolment(e, year)


def a5_primary_by_age_grade(spark: SparkSession, census_dir: str, year=SHEET_YEAR) -> DataFrame:
    """Sheet A5: primary pupils by grade, age band and sex."""
    (e,) = _t(spark, census_dir, "enrolments")
    return sheets.a5_primary_by_age_grade(e, year)


def a6_lower_secondary_by_age_grade(spark: SparkSession, census_dir: str,
                                    year=SHEET_YEAR) -> DataFrame:
    """Sheet A6: pupils from class 7 up by renumbered grade, age band and sex."""
    (e,) = _t(spark, census_dir, "enrolments")
    return sheets.a6_lower_secondary_by_age_grade(e, year)


def a7_repeaters(spark: SparkSession, census_dir: str, year=SHEET_YEAR, fanout=False) -> DataFrame:
    """Sheet A7: repeaters by broad level, class and sex (``fanout=True``:
    counted under every broad level of the student in the year)."""
    (e,) = _t(spark, census_dir, "enrolments")
    if fanout:
        return fanout_plans.a7_repeaters_fanout(e, year)
    return sheets.a7_repeaters(e, year)


def a8_new_entrants(spark: SparkSession, census_dir: str,
                    year=SHEET_YEAR, fanout=False) -> DataFrame:
    """Sheet A8: new entrants by level, age band and sex (``fanout=True``:
    level by student in the year, age over all the student's rows)."""
    (e,) = _t(spark, census_dir, "enrolments")
    if fanout:
        return fanout_plans.a8_new_entrants_fanout(e, year)
    return sheets.a8_new_entrants(e, year)


def a10_teachers_by_sector(spark: SparkSession, census_dir: str, year=SHEET_YEAR) -> DataFrame:
    """Sheet A10: teaching assignments by level label, sector and sex."""
    a, st, sc = _t(spark, census_dir, "assignments", "staff", "schools")
    return sheets.a10_teachers_by_sector(a, st, sc, year)


def a12_qualified_teachers(spark: SparkSession, census_dir: str, year=SHEET_YEAR) -> DataFrame:
    """Sheet A12: qualified teachers' assignments by level label and sex."""
    a, st = _t(spark, census_dir, "assignments", "staff")
    return sheets.a12_qualified_teachers(a, st, year)


def rejected_rows(spark: SparkSession, census_dir: str, year=SHEET_YEAR) -> DataFrame:
    """Rows each sheet of the year's return could not place, per reason."""
    return cells.rejected_rows(_census(spark, census_dir), year)


# ------------------------------------------------------------------ return
def full_return(spark: SparkSession, census_dir: str, year=SHEET_YEAR, layout=None) -> DataFrame:
    """All eight sheets of one year as placed questionnaire cells; ``layout``
    (sheet, label, col) replaces the census folder's layout table."""
    c = _census(spark, census_dir)
    return cells.full_return(replace(c, layout=layout) if layout is not None else c, year)


def all_years_return(spark: SparkSession, census_dir: str) -> DataFrame:
    """Return cells for every census year present."""
    return cells.all_years_return(_census(spark, census_dir))


def unplaced_cells(spark: SparkSession, census_dir: str, year=SHEET_YEAR) -> DataFrame:
    """Counts of the year's return whose label has no layout column."""
    return cells.unplaced_cells(_census(spark, census_dir), year)


def write_full_return(spark: SparkSession, census_dir: str,
                      out_dir=None, year=SHEET_YEAR) -> DataFrame:
    """Write one year's return: cells partitioned by year and sheet (replacing
    that year's partitions), unplaced counts and rejected-row counts."""
    out = out_dir or new_work_path(spark, "return")
    cells.write_return(_census(spark, census_dir), year, out)
    return sinks.read_cells(spark, f"{out}/cells").where(F.col("year") == year)


def write_all_years_return(spark: SparkSession, census_dir: str, out_dir=None) -> DataFrame:
    """Write the return of every census year present (each year replaced
    whole), with unplaced and rejected counts; returns the cells read back."""
    out = out_dir or new_work_path(spark, "return-all-years")
    cells.write_return(_census(spark, census_dir), None, out)
    return sinks.read_cells(spark, f"{out}/cells")


def export_return_csv(spark: SparkSession, census_dir: str,
                      out_dir=None, year=SHEET_YEAR) -> DataFrame:
    """Export one year's return cells as CSV, one folder per year and sheet;
    returns the exported files read back."""
    out = out_dir or new_work_path(spark, "return-csv")
    sinks.export_csv(cells.full_return(_census(spark, census_dir), year), out, year)
    return sinks.read_exported_csv(spark, out).where(F.col("year") == year)


def incremental_return_refresh(spark: SparkSession, census_dir: str, out_dir=None) -> DataFrame:
    """Refresh a stored return from empty, then again with all rows; only
    years with newly submitted enrolments or assignments are rebuilt. Returns
    the stored cells."""
    store = out_dir or new_work_path(spark, "return-store")
    c = _submitted_census(spark, census_dir)
    refresh.refresh_return(spark, c, store)
    return refresh.refresh_return(spark, c, store)


def _years(*tables: DataFrame) -> list[int]:
    """The census years in any of the tables: a handful."""
    return sorted({r.year for t in tables for r in t.select("year").distinct().collect()})


def _official_enrolments(spark: SparkSession, submissions: DataFrame) -> DataFrame:
    """Latest versions with gaps filled; the merged rows are stored, as they are read twice."""
    merged = new_work_path(spark, "official-enrolments")
    merge.merge_latest(submissions).write.parquet(merged)
    return corrections.repair_enrolments(spark.read.schema(src.schemas.ENROLMENTS).parquet(merged))


def official_return(spark: SparkSession, census_dir: str, out_dir=None) -> DataFrame:
    """Write the return of every year from raw submissions: the latest version
    of each enrolment, gaps in sex and birth date filled, repeated assignments
    counted once. Returns the cells; unplaced and rejected counts lie beside them."""
    out = out_dir or new_work_path(spark, "official-return")
    c = _census(spark, census_dir)
    enrolments = _official_enrolments(spark, c.enrolments)
    cells.write_return(replace(c, enrolments=enrolments, assignments=c.assignments.distinct()), None, out)
    return sinks.read_cells(spark, f"{out}/cells")


def return_workbooks(spark: SparkSession, census_dir: str, out_dir=None) -> DataFrame:
    """Write the official return of every year as a filled questionnaire workbook,
    ``return-<year>.xlsx``; returns the numbers read back from the files."""
    out = out_dir or new_work_path(spark, "workbooks")
    c = _census(spark, census_dir)
    workbook.write_workbooks(official_return(spark, census_dir), c.layout, out, _years(c.enrolments, c.assignments))
    return workbook.read_workbooks(spark, out)


def return_by_day(spark: SparkSession, census_dir: str) -> DataFrame:
    """Every figure of the return on each day of the collection that changed it."""
    return daily.return_by_day(_submitted_census(spark, census_dir))


def return_revisions(spark: SparkSession, census_dir: str, instant=AS_OF_INSTANT) -> DataFrame:
    """Every figure of the return that changed between ``instant`` and now."""
    c = _submitted_census(spark, census_dir)
    closed = F.col("submitted_at") <= F.lit(instant).cast("timestamp_ntz")
    return corrections.return_revisions(
        replace(c, enrolments=merge.as_of(c.enrolments, instant), assignments=c.assignments.where(closed)),
        replace(c, enrolments=merge.merge_latest(c.enrolments)))


def grade_sheets_from_agewise(spark: SparkSession, census_dir: str, out_dir=None) -> DataFrame:
    """Write the cells of sheets A5 and A6 of every year from the count forms
    that schools fill in themselves; counts whose grade has no layout column
    go to ``unplaced`` beside them. Returns the cells."""
    out = out_dir or new_work_path(spark, "agewise-return")
    lines, layout = _t(spark, census_dir, "agewise_returns", "layout")
    ensure_checkpoint_dir(spark)
    counts = sheets.agewise_counts(lines).checkpoint()
    years = [r.year for r in counts.select("year").distinct().collect()]  # a handful
    sinks.write_cells(cells.place_cells(counts, layout), f"{out}/cells", years)
    sinks.write_years(cells.unplaced_from_counts(counts, layout), f"{out}/unplaced", years)
    return sinks.read_cells(spark, f"{out}/cells")


# ------------------------------------------------------------------ ad hoc
def stage_by_school_type(spark: SparkSession, census_dir: str, year=ADHOC_YEAR) -> DataFrame:
    """Enrolments by stage, raw school type and gender."""
    (e,) = _t(spark, census_dir, "enrolments")
    return adhoc.stage_by_school_type(e, year)


def class_age_by_sex(spark: SparkSession, census_dir: str,
                     year=ADHOC_YEAR, fanout=False) -> DataFrame:
    """Male and female enrolments per class, class name and age
    (``fanout=True``: age joined over all years of the student)."""
    e, cl = _t(spark, census_dir, "enrolments", "class_levels")
    if fanout:
        return fanout_plans.class_age_by_sex_fanout(e, cl, year)
    return adhoc.class_age_by_sex(e, cl, year)


def repeaters_by_class(spark: SparkSession, census_dir: str, year=ADHOC_YEAR) -> DataFrame:
    """Male and female repeaters per class."""
    (e,) = _t(spark, census_dir, "enrolments")
    return adhoc.repeaters_by_class(e, year)


def stage_by_sex(spark: SparkSession, census_dir: str, year=ADHOC_YEAR, fanout=False) -> DataFrame:
    """Male and female enrolments per stage (``fanout=True``: under every
    stage of the student in the year)."""
    (e,) = _t(spark, census_dir, "enrolments")
    if fanout:
        return fanout_plans.stage_by_sex_fanout(e, year)
    return adhoc.stage_by_sex(e, year)


def entrants_by_class(spark: SparkSession, census_dir: str,
                      year=ADHOC_YEAR, fanout=False) -> DataFrame:
    """New entrants of known age per class (``fanout=True``: birth dates
    joined over all years of the student)."""
    (e,) = _t(spark, census_dir, "enrolments")
    if fanout:
        return fanout_plans.entrants_by_class_fanout(e, year)
    return adhoc.entrants_by_class(e, year)


def teachers_by_stage(spark: SparkSession, census_dir: str, year=ADHOC_YEAR) -> DataFrame:
    """Assignments by stage, staff gender and school type."""
    a, st, sc = _t(spark, census_dir, "assignments", "staff", "schools")
    return adhoc.teachers_by_stage(a, st, sc, year)


def qualified_by_stage(spark: SparkSession, census_dir: str, year=ADHOC_YEAR) -> DataFrame:
    """Qualified staff's assignments by stage and gender."""
    a, st = _t(spark, census_dir, "assignments", "staff")
    return adhoc.qualified_by_stage(a, st, year)


def qualified_by_stage_detail(spark: SparkSession, census_dir: str, year=ADHOC_YEAR) -> DataFrame:
    """Qualified assignments by stage, gender and qualification detail."""
    a, st = _t(spark, census_dir, "assignments", "staff")
    return adhoc.qualified_by_stage(a, st, year, detail=True)


# ------------------------------------------------------------------ fan-out
def a2_students_by_sector_fanout(spark: SparkSession, census_dir: str,
                                 year=SHEET_YEAR) -> DataFrame:
    """Sheet A2 counting each row once per distinct name of its class."""
    (e,) = _t(spark, census_dir, "enrolments")
    return fanout_plans.a2_students_by_sector_fanout(e, year)


def a3_students_by_age_fanout(spark: SparkSession, census_dir: str, year=SHEET_YEAR) -> DataFrame:
    """Sheet A3 with the same-year student self-join multiplicity."""
    (e,) = _t(spark, census_dir, "enrolments")
    return fanout_plans.a3_students_by_age_fanout(e, year)


def a7_repeaters_fanout(spark: SparkSession, census_dir: str, year=SHEET_YEAR) -> DataFrame:
    """Sheet A7 counting repeaters under every level of their student."""
    (e,) = _t(spark, census_dir, "enrolments")
    return fanout_plans.a7_repeaters_fanout(e, year)


def a8_new_entrants_fanout(spark: SparkSession, census_dir: str, year=SHEET_YEAR) -> DataFrame:
    """Sheet A8 with level-by-student and all-years age join multiplicities."""
    (e,) = _t(spark, census_dir, "enrolments")
    return fanout_plans.a8_new_entrants_fanout(e, year)


def class_age_by_sex_fanout(spark: SparkSession, census_dir: str, year=ADHOC_YEAR) -> DataFrame:
    """Class and age counts with the all-years age join multiplicity."""
    e, cl = _t(spark, census_dir, "enrolments", "class_levels")
    return fanout_plans.class_age_by_sex_fanout(e, cl, year)


def stage_by_sex_fanout(spark: SparkSession, census_dir: str, year=ADHOC_YEAR) -> DataFrame:
    """Stage counts with the level-by-student join multiplicity."""
    (e,) = _t(spark, census_dir, "enrolments")
    return fanout_plans.stage_by_sex_fanout(e, year)


def entrants_by_class_fanout(spark: SparkSession, census_dir: str, year=ADHOC_YEAR) -> DataFrame:
    """Entrant counts per class with the all-years age join multiplicity."""
    (e,) = _t(spark, census_dir, "enrolments")
    return fanout_plans.entrants_by_class_fanout(e, year)


# ------------------------------------------------------------------ indicators
def enrolment_trend(spark: SparkSession, census_dir: str) -> DataFrame:
    """Students by year, ISCED level and sex across all years."""
    (e,) = _t(spark, census_dir, "enrolments")
    return indicators.enrolment_trend(e)


def school_enrolment_totals(spark: SparkSession, census_dir: str) -> DataFrame:
    """Rows, distinct students and sexes per school and year."""
    (e,) = _t(spark, census_dir, "enrolments")
    return indicators.school_enrolment_totals(e)


def student_headcount_by_level(spark: SparkSession, census_dir: str) -> DataFrame:
    """Distinct students per year and ISCED level."""
    (e,) = _t(spark, census_dir, "enrolments")
    return indicators.student_headcount_by_level(e)


def teacher_headcount_by_level(spark: SparkSession, census_dir: str, year=SHEET_YEAR) -> DataFrame:
    """Distinct teachers and assignments per teacher level and sector."""
    a, sc = _t(spark, census_dir, "assignments", "schools")
    return indicators.teacher_headcount_by_level(a, sc, year)


def repetition_rate_by_level(spark: SparkSession, census_dir: str, year=SHEET_YEAR) -> DataFrame:
    """Share of repeaters by broad level and sex."""
    (e,) = _t(spark, census_dir, "enrolments")
    return indicators.repetition_rate_by_level(e, year)


def gender_parity_by_level(spark: SparkSession, census_dir: str, year=SHEET_YEAR) -> DataFrame:
    """Gender parity index per ISCED level."""
    (e,) = _t(spark, census_dir, "enrolments")
    return indicators.gender_parity_by_level(e, year)


def pupil_teacher_ratio(spark: SparkSession, census_dir: str, year=SHEET_YEAR) -> DataFrame:
    """Students per teacher by ISCED level."""
    e, a = _t(spark, census_dir, "enrolments", "assignments")
    return indicators.pupil_teacher_ratio(e, a, year)


def percent_qualified_teachers(spark: SparkSession, census_dir: str, year=SHEET_YEAR) -> DataFrame:
    """Share of qualified teachers per teacher level."""
    a, st = _t(spark, census_dir, "assignments", "staff")
    return indicators.percent_qualified_teachers(a, st, year)


def student_flow(spark: SparkSession, census_dir: str) -> DataFrame:
    """Promoted, repeated, demoted, left or unknown students by year and class."""
    (e,) = _t(spark, census_dir, "enrolments")
    return indicators.student_flow(e)


def flow_rates(spark: SparkSession, census_dir: str) -> DataFrame:
    """Promotion, repetition and dropout rates per year and class."""
    (e,) = _t(spark, census_dir, "enrolments")
    return indicators.flow_rates(e)


def female_teacher_share(spark: SparkSession, census_dir: str, year=SHEET_YEAR) -> DataFrame:
    """Distinct male and female teachers per teacher level and the female share."""
    a, st = _t(spark, census_dir, "assignments", "staff")
    return indicators.female_teacher_share(a, st, year)


def late_submissions(spark: SparkSession, census_dir: str,
                     months=indicators.ON_TIME_MONTHS) -> DataFrame:
    """Rows submitted late (after the first months of the census year) per year and school."""
    (e,) = _t(spark, census_dir, "enrolments")
    return indicators.late_submissions(e, months)


def teachers_by_district(spark: SparkSession, census_dir: str, year=SHEET_YEAR) -> DataFrame:
    """Distinct teachers and assignments per district and teacher level."""
    a, sc = _t(spark, census_dir, "assignments", "schools")
    return indicators.teachers_by_district(a, sc, year)


def enrolment_by_district(spark: SparkSession, census_dir: str, year=SHEET_YEAR) -> DataFrame:
    """Students by district, ISCED level and sex."""
    e, sc = _t(spark, census_dir, "enrolments", "schools")
    return indicators.enrolment_by_district(e, sc, year)


def census_cube(spark: SparkSession, census_dir: str) -> DataFrame:
    """Rows and distinct students per year, level, sector, sex and district, with all subtotals."""
    e, sc = _t(spark, census_dir, "enrolments", "schools")
    return indicators.census_cube(e, sc)


def cohort_survival(spark: SparkSession, census_dir: str) -> DataFrame:
    """How many of each year's entrants to class 1 reached each primary grade."""
    (e,) = _t(spark, census_dir, "enrolments")
    return movements.cohort_survival(e)


def enrolment_projection(spark: SparkSession, census_dir: str, years=5) -> DataFrame:
    """Projected students per class for the years after the last census year."""
    (e,) = _t(spark, census_dir, "enrolments")
    return movements.enrolment_projection(e, years)


def safe_school_figures(spark: SparkSession, census_dir: str) -> DataFrame:
    """Pupils per school and level with totals, small counts hidden so that they
    can't be worked out from the rest."""
    e, sc = _t(spark, census_dir, "enrolments", "schools")
    return disclosure.safe_school_figures(merge.merge_latest(e), sc)


def complete_age_sex_table(spark: SparkSession, census_dir: str) -> DataFrame:
    """Students by year, level, sex and age band, unknown ones spread over the known groups."""
    (e,) = _t(spark, census_dir, "enrolments")
    return estimates.complete_age_sex_table(_official_enrolments(spark, e))


def district_span_headcounts(spark: SparkSession, census_dir: str, out_dir=None, load=None) -> DataFrame:
    """Add the enrolments to the stored summaries at ``out_dir``; returns distinct
    students and median age per district and span of years from the summaries."""
    out = out_dir or new_work_path(spark, "summaries")
    e, sc = _t(spark, census_dir, "enrolments", "schools")
    summaries.add_load(e, out, load)
    return summaries.district_spans(spark, out, sc)


def teacher_turnover(spark: SparkSession, census_dir: str) -> DataFrame:
    """Teachers who stayed, moved, left or joined from year to year, by gender."""
    a, st = _t(spark, census_dir, "assignments", "staff")
    return movements.teacher_turnover(a, st)


def student_headcount_approx(spark: SparkSession, census_dir: str) -> DataFrame:
    """Estimated distinct students per year and ISCED level."""
    (e,) = _t(spark, census_dir, "enrolments")
    return approx.student_headcount_approx(e)


def median_age_approx(spark: SparkSession, census_dir: str) -> DataFrame:
    """Approximate median census age per year and ISCED level."""
    (e,) = _t(spark, census_dir, "enrolments")
    return approx.median_age_approx(e)


# ------------------------------------------------------------------ profiling
def level_lookup(spark: SparkSession, census_dir: str) -> DataFrame:
    """Every class code in use with its level under each scheme."""
    e, a = _t(spark, census_dir, "enrolments", "assignments")
    return profiling.level_lookup(e, a)


def enrich_enrolments(spark: SparkSession, census_dir: str) -> DataFrame:
    """Enrolments with normalised codes, levels, sector, sex and age."""
    (e,) = _t(spark, census_dir, "enrolments")
    return facts.enrich_enrolments(e)


def write_enriched_enrolments(spark: SparkSession, census_dir: str, out_dir=None) -> DataFrame:
    """Write the enriched enrolment table partitioned by year; returns it read back."""
    out = out_dir or new_work_path(spark, "enriched")
    derived = enrich_enrolments(spark, census_dir)
    derived.write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .partitionBy("year").parquet(out)
    return spark.read.schema(derived.schema).parquet(out).select(*derived.columns)


def class_name_conflicts(spark: SparkSession, census_dir: str) -> DataFrame:
    """Class codes recorded under more than one class name."""
    (e,) = _t(spark, census_dir, "enrolments")
    return profiling.class_name_conflicts(e)


def students_in_two_levels(spark: SparkSession, census_dir: str) -> DataFrame:
    """Students at two or more ISCED levels in one year."""
    (e,) = _t(spark, census_dir, "enrolments")
    return profiling.students_in_two_levels(e)


def school_count_check(spark: SparkSession, census_dir: str) -> DataFrame:
    """Classes of a school whose number of pupils does not fit its other years."""
    (e,) = _t(spark, census_dir, "enrolments")
    return plausibility.school_count_check(merge.merge_latest(e), _years(e))


def duplicate_rows_report(spark: SparkSession, census_dir: str) -> DataFrame:
    """Exact repeated rows in the enrolment and assignment tables."""
    e, a = _t(spark, census_dir, "enrolments", "assignments")
    return profiling.duplicate_rows_report(e, a)


def school_type_conflicts(spark: SparkSession, census_dir: str) -> DataFrame:
    """Enrolment rows whose school type disagrees with their school's."""
    e, sc = _t(spark, census_dir, "enrolments", "schools")
    return profiling.school_type_conflicts(e, sc)


def staff_load(spark: SparkSession, census_dir: str) -> DataFrame:
    """Assignments, classes and schools per staff member and year."""
    a, st = _t(spark, census_dir, "assignments", "staff")
    return profiling.staff_load(a, st)


def student_histories(spark: SparkSession, census_dir: str) -> DataFrame:
    """One record per student with its years and class path."""
    (e,) = _t(spark, census_dir, "enrolments")
    return profiling.student_histories(e)


def code_value_profile(spark: SparkSession, census_dir: str) -> DataFrame:
    """Stored variants of the code columns and their normalised values."""
    e, st = _t(spark, census_dir, "enrolments", "staff")
    return profiling.code_value_profile(e, st)


# ------------------------------------------------------------------ loading and quality
def load_census(spark: SparkSession, census_dir: str, out_dir=None) -> DataFrame:
    """Read the raw tables with declared types, normalise codes and write the
    typed census (enrolments and assignments partitioned by year); returns
    the written enrolments."""
    out = out_dir or new_work_path(spark, "census")
    sinks.write_census(src.typed_tables(_census(spark, census_dir)), out)
    return src.read_table(spark, out, "enrolments", validate=False) \
        .select(*src.schemas.ENROLMENTS.fieldNames())


def quarantine_enrolments(spark: SparkSession, census_dir: str, out_dir=None) -> DataFrame:
    """Validate enrolments; write clean and quarantined rows; return the failing rows."""
    out = out_dir or new_work_path(spark, "enrolment-checks")
    e, cl = _t(spark, census_dir, "enrolments", "class_levels")
    sinks.write_checked(quality.check_enrolments(e, cl), out)
    return sinks.read_quarantine(spark, out) \
        .select("student_id", "year", "class", "submitted_at", "reason")


def quarantine_assignments(spark: SparkSession, census_dir: str, out_dir=None) -> DataFrame:
    """Validate assignments; write clean and quarantined rows; return the failing rows."""
    out = out_dir or new_work_path(spark, "assignment-checks")
    a, st, sc, cl = _t(spark, census_dir, "assignments", "staff", "schools", "class_levels")
    sinks.write_checked(quality.check_assignments(a, st, sc, cl), out)
    return sinks.read_quarantine(spark, out, src.schemas.ASSIGNMENTS) \
        .select("staff_id", "school_id", "class", "year", "reason")


def repair_enrolments(spark: SparkSession, census_dir: str) -> DataFrame:
    """Enrolments with gaps in sex and birth date filled from the student's other rows."""
    (e,) = _t(spark, census_dir, "enrolments")
    return corrections.repair_enrolments(e)


def submission_corrections(spark: SparkSession, census_dir: str) -> DataFrame:
    """What re-submitted enrolments changed, field by field."""
    (e,) = _t(spark, census_dir, "enrolments")
    return corrections.submission_corrections(e)


def dedupe_enrolments(spark: SparkSession, census_dir: str, out_dir=None) -> DataFrame:
    """Write the enrolments with exact repeated rows removed; returns it read back."""
    out = out_dir or new_work_path(spark, "enrolments-dedup")
    (e,) = _t(spark, census_dir, "enrolments")
    quality.dedupe(e).write.mode("overwrite").parquet(out)
    return spark.read.schema(src.schemas.ENROLMENTS).parquet(out)


def merge_enrolment_submissions(spark: SparkSession, census_dir: str,
                                out_dir=None, load=None) -> DataFrame:
    """Upsert the submissions into the merged enrolment table at ``out_dir``
    (latest version per student, year and class); returns the merged table.
    Every call is a load of its own unless it names its ``load``. The table format is shared with the streaming
    upsert, so batch loads and streams can feed one table."""
    out = out_dir or new_work_path(spark, "enrolments-merged")
    (e,) = _t(spark, census_dir, "enrolments")
    merge.upsert(e, out, load)
    return merge.read_merged(spark, out)


def census_as_of(spark: SparkSession, census_dir: str, instant=AS_OF_INSTANT) -> DataFrame:
    """The merged enrolment table as it stood at ``instant``."""
    (e,) = _t(spark, census_dir, "enrolments")
    return merge.as_of(e, instant)


# ------------------------------------------------------------------ streaming
def _stream_paths(spark, out_dir, name):
    base = out_dir or new_work_path(spark, name)
    return f"{base}/table", f"{base}/_checkpoint"


def stream_a2_counts(spark: SparkSession, census_dir: str, out_dir=None) -> DataFrame:
    """Stream enrolment submissions into live A2 counts for every year."""
    table, ckpt = _stream_paths(spark, out_dir, "stream-a2")
    q = stream.start_a2_counts(stream.read_census_stream(spark, census_dir),
                               table, ckpt, available_now=True)
    q.awaitTermination()
    return stream.read_a2_counts(spark, table)


def stream_merge_submissions(spark: SparkSession, census_dir: str, out_dir=None) -> DataFrame:
    """Stream enrolment submissions into the merged enrolment table."""
    table, ckpt = _stream_paths(spark, out_dir, "stream-merge")
    q = stream.start_merge_submissions(
        stream.read_census_stream(spark, census_dir), table, ckpt,
        available_now=True)
    q.awaitTermination()
    return stream.read_merged(spark, table)


def stream_return_refresh(spark: SparkSession, census_dir: str, out_dir=None) -> DataFrame:
    """Stream enrolment submissions into a stored return, rebuilding the
    years each batch touches; returns the stored cells."""
    base = out_dir or new_work_path(spark, "stream-return")
    q = stream.start_return_refresh(spark, stream.read_census_stream(spark, census_dir), census_dir,
                                    f"{base}/store", f"{base}/_checkpoint", available_now=True)
    q.awaitTermination()
    return sinks.read_cells(spark, f"{base}/store/cells")


def stream_submission_progress(spark: SparkSession, census_dir: str, out_dir=None) -> DataFrame:
    """Stream enrolment submissions into per-school collection progress."""
    table, ckpt = _stream_paths(spark, out_dir, "stream-progress")
    q = stream.start_progress(stream.read_census_stream(spark, census_dir),
                              table, ckpt, available_now=True)
    q.awaitTermination()
    return stream.read_progress(spark, table)


def stream_silent_schools(spark: SparkSession, census_dir: str, out_dir=None) -> DataFrame:
    """Stream enrolment submissions into alerts to schools silent for over 30
    days; returns all silences."""
    store, ckpt = _stream_paths(spark, out_dir, "stream-silence")
    q = silence.start_silence_alerts(spark, stream.read_census_stream(spark, census_dir), store, ckpt, available_now=True)
    q.awaitTermination()
    return silence.read_silences(spark, store)
