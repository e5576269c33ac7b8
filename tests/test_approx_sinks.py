"""Approximate aggregates against exact brute force; writers and refresh."""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from oracle_check import normalize
from pyspark.sql import functions as F

from edustats import jobs
from edustats.operators.merge import as_of
from edustats.plans import cells, refresh
from edustats.sources import sinks
from edustats.sources.census import SchemaMismatch, read_census, read_table


def _set(df):
    return sorted(normalize(df.collect()), key=repr)


def test_load_census_round_trip(spark, data_dir, tmp_path):
    out = str(tmp_path / "census")
    loaded = jobs.load_census(spark, f"{data_dir}/odd", out_dir=out)
    raw = read_census(spark, f"{data_dir}/odd")
    assert loaded.count() == raw.enrolments.count()
    typed = read_census(spark, out)
    for name in ("enrolments", "assignments", "staff", "schools", "class_levels", "layout"):
        assert getattr(typed, name).count() == getattr(raw, name).count(), name
    assert typed.staff.where(F.col("teaching_qual") == " Y").count() == 0
    # A rerun replaces the tables whole.
    jobs.load_census(spark, f"{data_dir}/odd", out_dir=out)
    assert read_census(spark, out).enrolments.count() == raw.enrolments.count()


def test_type_mismatch_fails(spark, data_dir, tmp_path):
    table = pq.read_table(f"{data_dir}/sf0.001/enrolments.parquet")
    widened = table.set_column(1, "year", table.column("year").cast(pa.int64()))
    pq.write_table(widened, str(tmp_path / "enrolments.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "enrolments")


def test_export_replaces_only_its_year(spark, data_dir, tmp_path):
    out = str(tmp_path / "csv")
    census_dir = f"{data_dir}/sf0.001"
    first = _set(jobs.export_return_csv(spark, census_dir, out_dir=out, year=2014))
    jobs.export_return_csv(spark, census_dir, out_dir=out, year=2015)
    again = _set(jobs.export_return_csv(spark, census_dir, out_dir=out, year=2014))
    assert first == again == _set(jobs.full_return(spark, census_dir, year=2014))
    assert _set(sinks.read_exported_csv(spark, out).where(F.col("year") == 2015)) == \
        _set(jobs.full_return(spark, census_dir, year=2015))


def test_incremental_refresh(spark, data_dir, tmp_path):
    census = read_census(spark, f"{data_dir}/sf0.001")
    store = str(tmp_path / "store")
    cutoff = "2015-06-01 00:00:00"
    early = census.enrolments.where(F.col("submitted_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    from dataclasses import replace
    refresh.refresh_return(spark, replace(census, enrolments=early), store)
    final = refresh.refresh_return(spark, census, store)
    assert _set(final) == _set(cells.all_years_return(census))
    log = spark.read.parquet(f"{store}/refresh_log").orderBy("enrolments_through").collect()
    assert len(log) == 2 and len(log[1].refreshed_years) < len(log[0].refreshed_years)
    unchanged = refresh.refresh_return(spark, census, store)
    assert _set(unchanged) == _set(final)


def test_late_assignments_alone_cause_a_refresh(spark, data_dir, tmp_path):
    from dataclasses import replace
    folder, store = f"{data_dir}/sf0.001", str(tmp_path / "store")
    census = replace(read_census(spark, folder), assignments=read_table(spark, folder, "assignment_submissions"))
    early = F.col("submitted_at") < F.lit("2018-01-01 00:00:00").cast("timestamp_ntz")
    refresh.refresh_return(spark, replace(census, assignments=census.assignments.where(early)), store)
    final = refresh.refresh_return(spark, census, store)
    late = {r.year for r in census.assignments.where(~early).select("year").distinct().collect()}
    log = spark.read.parquet(f"{store}/refresh_log").orderBy("assignments_through").collect()
    assert late and set(log[1].refreshed_years) == late
    assert _set(final) == _set(cells.all_years_return(census))


def test_census_as_of_restates_past(spark, data_dir):
    e = read_table(spark, f"{data_dir}/sf0.001", "enrolments")
    t = "2014-06-01 00:00:00"
    restated = as_of(e, t)
    assert restated.where(F.col("submitted_at") > F.lit(t).cast("timestamp_ntz")).count() == 0


def test_placed_plus_rejected_equals_year_rows(spark, data_dir):
    for copy in ("sf0.01", "odd"):
        census = read_census(spark, f"{data_dir}/{copy}")
        total = census.enrolments.where(F.col("year") == 2014).count()
        rejected = {r.sheet: r.n for r in cells.rejected_rows(census, 2014)
                    .groupBy("sheet").agg(F.sum("n").alias("n")).collect()}
        for sheet, job in (("A2", jobs.a2_students_by_sector), ("A3", jobs.a3_students_by_age)):
            placed = job(spark, f"{data_dir}/{copy}").agg(F.sum("n")).first()[0]
            assert placed + rejected[sheet] == total, (copy, sheet)


def test_cells_are_unique(spark, data_dir):
    c = jobs.all_years_return(spark, f"{data_dir}/odd")
    assert c.count() == c.select("year", "sheet", "row", "col").distinct().count()


def test_teacher_subtotal_law(spark, data_dir):
    rows = jobs.a12_qualified_teachers(spark, f"{data_dir}/odd").collect()
    by = {(r.label, r.sex): r.n for r in rows}
    for sex in ("M", "F"):
        lhs = by.get(("ISCED 2", sex), 0) + by.get(("ISCED 3", sex), 0)
        rhs = by.get(("ISCED 24+34", sex), 0) + by.get(("ISCED 25+35", sex), 0)
        assert lhs == rhs


def test_write_full_return_outputs(spark, data_dir, tmp_path):
    out = str(tmp_path / "return")
    census_dir = f"{data_dir}/odd"
    written = jobs.write_full_return(spark, census_dir, out_dir=out)
    assert _set(written) == _set(jobs.full_return(spark, census_dir))
    unplaced = spark.read.parquet(f"{out}/unplaced").select("year", "sheet", "label", "row", "value")
    assert _set(unplaced) == _set(jobs.unplaced_cells(spark, census_dir))
    rejected = spark.read.parquet(f"{out}/rejected").select("sheet", "reason", "n")
    assert _set(rejected) == _set(jobs.rejected_rows(spark, census_dir))


def test_written_year_is_replaced_whole(spark, data_dir, tmp_path):
    census = read_census(spark, f"{data_dir}/sf0.001")
    path = str(tmp_path / "cells")
    all_cells = cells.all_years_return(census)
    sinks.write_cells(all_cells, path, [2014, 2015])
    # Rewrite 2014 without its A7 cells: the A7 partition of 2014 must go,
    # 2015 must stay as it was.
    sinks.write_cells(all_cells.where("year = 2014 AND sheet <> 'A7'"), path, [2014])
    stored = sinks.read_cells(spark, path)
    assert stored.where("year = 2014 AND sheet = 'A7'").count() == 0
    assert _set(stored.where("year = 2015")) == _set(all_cells.where("year = 2015"))
    assert _set(stored.where("year = 2014")) == _set(all_cells.where("year = 2014 AND sheet <> 'A7'"))


def test_writing_jobs_return_what_they_wrote(spark, data_dir, tmp_path):
    census_dir = f"{data_dir}/odd"
    written = jobs.write_all_years_return(spark, census_dir, out_dir=str(tmp_path / "all"))
    assert _set(written) == _set(jobs.all_years_return(spark, census_dir))
    enriched = jobs.write_enriched_enrolments(spark, census_dir, out_dir=str(tmp_path / "enriched"))
    assert enriched.columns == jobs.enrich_enrolments(spark, census_dir).columns
    assert _set(enriched) == _set(jobs.enrich_enrolments(spark, census_dir))


def test_command_line_runner(spark, data_dir, tmp_path):
    from edustats.__main__ import job_names, main
    assert "full_return" in job_names() and "_census" not in job_names()
    out = str(tmp_path / "a7")
    main(["a7_repeaters", f"{data_dir}/sf0.001", "--year", "2014", "--out", out])
    assert _set(spark.read.parquet(out)) == _set(jobs.a7_repeaters(spark, f"{data_dir}/sf0.001"))


def test_quarantine_split_is_complete(spark, data_dir, tmp_path):
    out = str(tmp_path / "checks")
    census_dir = f"{data_dir}/odd"
    failing = jobs.quarantine_enrolments(spark, census_dir, out_dir=out)
    clean = sinks.read_clean(spark, out)
    raw = read_table(spark, census_dir, "enrolments")
    assert failing.count() + clean.count() == raw.count()
    assert clean.columns == raw.columns
