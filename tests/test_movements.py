"""Returns from raw submissions, revisions, and projections."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from edustats import jobs
from edustats.operators.merge import merge_latest
from edustats.plans import cells, corrections
from edustats.sources.census import read_census, read_table


def _cells(df) -> dict:
    return {(r.year, r.sheet, r.row, r.col): r.value for r in df.collect()}


def test_official_return_ignores_copies(spark, data_dir, tmp_path):
    census = read_census(spark, f"{data_dir}/odd")
    repaired = corrections.repair_enrolments(merge_latest(census.enrolments))
    expected = _cells(cells.all_years_return(replace(census, enrolments=repaired,
                                                     assignments=census.assignments.distinct())))
    assert _cells(jobs.official_return(spark, f"{data_dir}/odd", str(tmp_path / "one"))) == expected
    doubled = str(tmp_path / "doubled")
    for name in ("staff", "schools", "class_levels", "layout"):
        getattr(census, name).write.parquet(f"{doubled}/{name}.parquet")
    for name in ("enrolments", "assignments"):
        rows = getattr(census, name)
        rows.union(rows).write.parquet(f"{doubled}/{name}.parquet")
    assert _cells(jobs.official_return(spark, doubled, str(tmp_path / "two"))) == expected


def test_revisions_lead_from_one_return_to_the_other(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    census = replace(read_census(spark, folder), assignments=read_table(spark, folder, "assignment_submissions"))
    closed = F.col("submitted_at") <= F.lit("2016-01-01 00:00:00").cast("timestamp_ntz")
    before = _cells(cells.all_years_return(replace(census, enrolments=merge_latest(census.enrolments.where(closed)),
                                                   assignments=census.assignments.where(closed))))
    now = _cells(cells.all_years_return(replace(census, enrolments=merge_latest(census.enrolments))))
    changed = {k: (before.get(k, 0), now.get(k, 0)) for k in before.keys() | now.keys() if before.get(k, 0) != now.get(k, 0)}
    got = {(r.year, r.sheet, r.row, r.col): (r.provisional, r.latest) for r in jobs.return_revisions(spark, folder).collect()}
    assert changed and got == changed
    assert jobs.return_revisions(spark, folder, "2100-01-01 00:00:00").isEmpty()


@pytest.mark.parametrize("copy", ["sf0.001", "odd"])
def test_projection_equals_plain_python(spark, data_dir, copy):
    rows = read_table(spark, f"{data_dir}/{copy}", "enrolments").select("student_id", "year", "class").collect()
    last = max(r.year for r in rows)
    top = defaultdict(dict)
    for r in rows:
        if r["class"] is not None and r.year >= last - 1:
            top[r.student_id][r.year] = max(r["class"], top[r.student_id].get(r.year, r["class"]))
    pairs = Counter((t.get(last - 1), t.get(last)) for t in top.values())
    leaving = Counter()
    now = Counter()
    for (i, j), n in pairs.items():
        leaving[i] += n
        now[j] += n
    now.pop(None, None)
    expected = {}
    for year in range(last + 1, last + 6):
        after = Counter()
        for (i, j), n in pairs.items():
            if j is not None:
                after[j] += n if i is None else now[i] * n / leaving[i]
        now = after
        expected |= {(year, j): x for j, x in now.items() if x > 0}
    got = {(r.year, r["class"]): r.n_students for r in jobs.enrolment_projection(spark, f"{data_dir}/{copy}").collect()}
    assert got == pytest.approx(expected)
