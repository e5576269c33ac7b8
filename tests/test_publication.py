"""Workbooks, hidden counts, completed tables, daily figures and stored summaries;
small tables are made up for the tests."""

from __future__ import annotations

import itertools
import random
import zipfile
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from edustats import jobs
from edustats.functions.age import census_age
from edustats.functions.levels import isced_level
from edustats.operators import merge, summaries
from edustats.plans import cells, disclosure, estimates
from edustats.sources import workbook
from edustats.sources.census import read_census, read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


# ---------------------------------------------------------------- workbooks
def test_workbooks_hold_the_official_return(spark, data_dir, tmp_path):
    census = f"{data_dir}/odd"
    found = jobs.return_workbooks(spark, census, f"file:{tmp_path}")
    assert rows(found) == rows(jobs.official_return(spark, census))
    years = {r.year for r in read_table(spark, census, "enrolments").select("year").distinct().collect()}
    assert sorted(p.name for p in tmp_path.iterdir()) == [f"return-{y}.xlsx" for y in sorted(years)]


def test_a_workbook_is_replaced_whole_and_has_its_headings(spark, tmp_path):
    layout = spark.createDataFrame([("A2", " <ISCED> 1&2", 28), ("A2", "other", 28), ("A3", "x", 702)], "sheet string, label string, col int")
    schema = "year int, sheet string, row int, col int, value long"
    for value in (5, 7):
        written = spark.createDataFrame([(2014, "A2", 17, 28, value), (2014, "A12", 18, 1, value)][:value - 4], schema)
        workbook.write_workbooks(written, layout, str(tmp_path), [2014, 2015])
        assert rows(workbook.read_workbooks(spark, str(tmp_path))) == rows(written)
    with zipfile.ZipFile(tmp_path / "return-2015.xlsx") as empty:
        assert empty.testzip() is None
        assert empty.read("xl/workbook.xml").decode().count("<sheet ") == len(workbook.SHEETS)
        page = empty.read("xl/worksheets/sheet1.xml").decode()
        assert 'r="AB15"' in page and 'r="AB16"' in page and "> &lt;ISCED&gt; 1&amp;2<" in page
        assert 'r="ZZ16"' in empty.read("xl/worksheets/sheet2.xml").decode()


def test_a_failed_write_changes_no_workbook(spark, tmp_path, monkeypatch):
    writer = workbook.WorkbookWriter(str(tmp_path))
    cell = spark.createDataFrame([(2014, "A2", 17, 28, 5, None)], "year int, sheet string, row int, col int, value long, label string").first()
    writer.commit([writer.write(iter([cell]))])
    before = (tmp_path / "return-2014.xlsx").read_bytes()

    def broken():
        yield cell
        raise OSError("no more rows")
    with pytest.raises(OSError):
        writer.write(broken())
    unfinished = writer.write(iter([cell]))
    assert len(list(tmp_path.iterdir())) == 2
    writer.abort([unfinished, None])
    assert [p.read_bytes() for p in tmp_path.iterdir()] == [before]


# ---------------------------------------------------------------- hidden counts
def safe_by_trial(table, hidden, place, most=2):
    """Whether other whole numbers in the hidden places, changing ``place``, keep all totals right."""
    hidden = sorted(hidden)
    schools, levels = {s for s, _ in table}, {c for _, c in table}
    for change in itertools.product(range(-most, most + 1), repeat=len(hidden)):
        other = table | {p: table[p] + d for p, d in zip(hidden, change)}
        if other[place] != table[place] and min(other.values()) >= 0 \
                and all(sum(other.get((s, c), 0) for c in levels - {"ALL"}) == other.get((s, "ALL"), 0) for s in schools) \
                and all(sum(other.get((s, c), 0) for s in schools - {"ALL"}) == other.get(("ALL", c), 0) for c in levels):
            return True
    return False


def test_hidden_counts_cannot_be_worked_out(spark):
    dice = random.Random(4)
    enrolments = []
    for year in range(12):
        for school, cls in itertools.product(range(dice.choice([1, 2])), [1, 7][:dice.choice([1, 2])]):
            enrolments += [(year, school, cls)] * dice.choice([0, 1, 3, 6, 9])
    frame = spark.createDataFrame(enrolments, "year int, school_id long, cls int").withColumn("class", F.col("cls").cast("decimal(4,2)"))
    found = disclosure.safe_school_figures(frame, spark.createDataFrame([(0, "D01"), (1, "D01")], "school_id long, district string"))
    tables, hidden = defaultdict(Counter), defaultdict(set)
    levels = {1: "ISCED 1", 7: "ISCED 24"}
    for year, school, cls in enrolments:
        for place in itertools.product((str(school), "ALL"), (levels[cls], "ALL")):
            tables[year][place] += 1
    published = {}
    for r in found.collect():
        published[r.year, r.school, r.level] = r.n
        if r.n is None:
            hidden[r.year].add((r.school, r.level))
    assert published.keys() == {(y, *p) for y, t in tables.items() for p in t}
    assert any(hidden.values())
    for year, table in tables.items():
        small = {p for p, n in table.items() if n < 5}
        assert small <= hidden[year]
        assert all(published[year, *p] == n for p, n in table.items() if p not in hidden[year])
        assert all(safe_by_trial(table, hidden[year], p, 1) for p in small)
        for place in hidden[year] - small:
            assert not all(safe_by_trial(table, hidden[year] - {place}, p) for p in small)


def test_no_further_count_of_many_schools_could_be_published(spark, data_dir):
    """On real tables: every small count's line lies on a closed path of hidden
    ones, and no longer does for all once any other hidden count is published."""
    tables = defaultdict(set)
    small = defaultdict(set)
    census = f"{data_dir}/sf0.001"
    per_school = merge.merge_latest(read_table(spark, census, "enrolments"))
    counts = Counter()
    districts = {r.school_id: r.district for r in read_table(spark, census, "schools").collect()}
    for r in per_school.select("year", "school_id", isced_level("class", "student").alias("level")).where("level is not null").collect():
        school = None if r.school_id is None else str(r.school_id)
        for place in itertools.product((school, "ALL"), (r.level, "ALL")):
            counts[(r.year, districts.get(r.school_id)), place] += 1
    for r in jobs.safe_school_figures(spark, census).collect():
        n = counts.pop(((r.year, r.district), (r.school, r.level)))
        assert r.n is None or r.n == n
        if r.n is None:
            tables[r.year, r.district].add((r.school, r.level))
        if n < 5:
            assert r.n is None
            small[r.year, r.district].add((r.school, r.level))
    assert not counts

    def safe(lines, wanted):
        for line in wanted:
            reached, before = {("column", line[1])}, None
            while reached != before:
                before = set(reached)
                for s, c in lines - {line}:
                    if {("row", s), ("column", c)} & reached:
                        reached |= {("row", s), ("column", c)}
            if ("row", line[0]) not in reached:
                return False
        return True
    for table in sorted(tables, key=repr)[::9]:
        lines, wanted = tables[table], small[table]
        assert safe(lines, wanted)
        assert not any(safe(lines - {line}, wanted) for line in lines - wanted)


# ---------------------------------------------------------------- completed tables
def test_estimates_agree_with_themselves(spark, data_dir):
    census = f"{data_dir}/odd"
    found = jobs.complete_age_sex_table(spark, census).toPandas()
    merged = merge.merge_latest(read_table(spark, census, "enrolments"))
    assert round(found.n_est.sum(), 6) == merged.where(isced_level("class", "student").isNotNull()).count()
    assert (found.n_est >= found.n_known - 1e-9).all()


def test_shares_follow_the_final_estimates():
    known, unknown = np.array([10, 30, 5]), np.array([8, 6, 9])
    fits = np.array([[1, 1, 0], [0, 1, 1], [1, 1, 1]])
    found = estimates.shared_out(known, unknown, fits)
    assert np.allclose(found, known + sum(u * f * found / (f * found).sum() for u, f in zip(unknown, fits)), atol=1e-9)
    assert abs(found.sum() - 68) < 1e-9
    assert estimates.shared_out(known, unknown[:0], fits[:0]).tolist() == known.tolist()


def test_rows_that_fit_no_group_stay_together(spark):
    schema = "year int, class decimal(4,2), gender string, dob timestamp_ntz"
    enrolments = spark.createDataFrame([], schema).unionByName(spark.sql(
        "select 2014 year, cast(1 as decimal(4,2)) class, g gender, cast(d as timestamp_ntz) dob from values "
        "('M', '2007-01-01'), ('M', null), ('F', null), ('F', null), (null, '2001-01-01'), (null, null) as t(g, d)"))
    assert rows(estimates.complete_age_sex_table(enrolments)) == sorted([
        (2014, "ISCED 1", "M", "7", 1, 3.0), (2014, "ISCED 1", "F", None, 0, 2.0), (2014, "ISCED 1", None, "12", 0, 1.0)], key=repr)


# ---------------------------------------------------------------- daily figures
def test_daily_figures_equal_the_return_of_the_day(spark, data_dir):
    census = f"{data_dir}/sf0.001"
    changes = jobs.return_by_day(spark, census).toPandas()
    assert not changes.duplicated(["year", "sheet", "row", "col", "day"]).any()
    submitted = replace(read_census(spark, census), assignments=read_table(spark, census, "assignment_submissions"))
    for day in ("2010-02-09", "2013-07-15", "2016-12-31", "2030-01-01"):
        until = F.to_date("submitted_at") <= F.lit(day).cast("date")
        then = cells.all_years_return(replace(submitted, enrolments=merge.merge_latest(submitted.enrolments.where(until)),
                                              assignments=submitted.assignments.where(until)))
        last = changes[changes.day.astype(str) <= day].sort_values("day").groupby(["year", "sheet", "row", "col"]).value.last()
        assert sorted((*k, v) for k, v in last.items() if v) == sorted(map(tuple, then.collect()))


# ---------------------------------------------------------------- stored summaries
def test_spans_are_answered_from_summaries_of_any_loads(spark, data_dir, tmp_path):
    census = f"{data_dir}/odd"
    enrolments, schools = read_table(spark, census, "enrolments"), read_table(spark, census, "schools")
    for part in range(3):
        summaries.add_load(enrolments.where(F.pmod(F.xxhash64("student_id", "year"), F.lit(3)) == part), str(tmp_path), f"part{part}")
    summaries.add_load(enrolments.where("false"), str(tmp_path), "nothing")
    split = summaries.district_spans(spark, str(tmp_path), schools)
    at_once = {tuple(r)[:3]: r for r in jobs.district_span_headcounts(spark, census).collect()}
    all_rows = enrolments.join(schools, "school_id", "left").select("district", "year", "student_id", census_age("dob", "year").alias("age")).toPandas()
    found = {(r.district, r.from_year, r.to_year): r for r in split.collect()}
    assert {k: r.median_age for k, r in found.items()} == {k: r.median_age for k, r in at_once.items()}
    for (district, low, high), r in found.items():
        of = all_rows[(all_rows.district.isna() if district is None else all_rows.district == district) & all_rows.year.between(low, high)]
        students, ages = of.student_id.nunique(), sorted(of.age.dropna())
        assert abs(r.n_students_est - students) <= 0.05 * students
        assert r.median_age == (ages[(len(ages) + 1) // 2 - 1] if ages else None)
    assert len(found) == len({(d, a, b) for d, y in all_rows[["district", "year"]].drop_duplicates().itertuples(index=False)
                              for a in range(2010, y + 1) for b in range(y, 2017)})
