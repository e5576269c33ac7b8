"""A small hand-made census (students, staff and schools invented for the
test) with the expected sheet counts worked out by hand, including rows
that must be rejected: other and null genders, unknown birth dates,
unmapped classes, a class 13+ grade, unmatched staff and schools."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from edustats.plans import cells, fanout, sheets
from edustats.sources import schemas
from edustats.sources.census import Census


def _d(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


T0 = _d("2014-02-01 09:00:00")

ENROLMENTS = [
    # student, year, class, class_name, gender, dob, status, school_type
    (1, 2014, D("1"), "Class 1", "M", _d("2008-01-01"), "N", 1),
    (1, 2013, D("0.3"), "K3", "M", _d("2008-01-01"), "C", 1),
    (2, 2014, D("1"), "Class 1", "F", _d("2009-01-01"), "N", 2),
    (3, 2014, D("6"), "Class 6", "F", _d("2001-06-15"), "R", 1),
    (3, 2014, D("7"), "Class 7", "F", _d("2001-06-15"), "N", 1),
    (4, 2014, D("8.1"), "TVET 1", "M", _d("1998-06-15"), "R", 2),
    (5, 2014, D("10.2"), "TVET 4", "M", _d("1987-06-15"), "R", 3),
    (6, 2014, D("10.1"), "TVET 3", "M", _d("1980-06-15"), "C", 2),
    (7, 2014, D("0.1"), "K1", " u", _d("2013-01-01"), "n", None),
    (8, 2014, D("2"), "Class 2", None, _d("2006-06-15"), "C", 1),
    (9, 2014, D("3"), "Class 3", "m ", None, "N", 1),
    (10, 2014, D("14"), "Class 14", "F", _d("1995-06-15"), "C", 1),
    (11, 2014, D("8"), "Class 8", "M", _d("1993-06-15"), "N", 1),
]

STAFF = [(1, "M", "Y"), (2, "F", " y"), (3, "F", "N"), (4, "U", "Y")]
SCHOOLS = [(1, 1), (2, 2), (3, 3)]
ASSIGNMENTS = [(1, 1, D("7"), 2014), (1, 1, D("9"), 2014), (2, 1, D("1"), 2014),
               (2, 2, D("8.15"), 2014), (3, 2, D("10.1"), 2014), (4, 1, D("2"), 2014),
               (99, 1, D("3"), 2014), (3, 3, D("4"), 2014), (1, 1, D("5"), 2013)]


@pytest.fixture(scope="module")
def census(spark):
    enrol = spark.createDataFrame(
        [(*r, 500 + r[0], T0) for r in ENROLMENTS], schemas.ENROLMENTS)
    staff = spark.createDataFrame([(*r, None, None) for r in STAFF], schemas.STAFF)
    schools = spark.createDataFrame([(*r, f"School {r[0]}", "D01") for r in SCHOOLS], schemas.SCHOOLS)
    assignments = spark.createDataFrame(ASSIGNMENTS, schemas.ASSIGNMENTS)
    class_levels = enrol.select("class", "class_name").distinct()
    labels = {"A2": ["ISCED 02", "ISCED 1", "ISCED 24", "ISCED 25", "ISCED 34", "ISCED 35"],
              "A5": [f"Grade {i}" for i in range(1, 7)],
              "A10": ["ISCED 02", "ISCED 1", "ISCED 2", "ISCED 3", "ISCED 24+34", "ISCED 25+35"]}
    labels["A3"], labels["A6"], labels["A12"] = labels["A2"], labels["A5"], labels["A10"]
    layout = spark.createDataFrame(
        [(s, lab, 17 + 3 * i) for s, labs in labels.items() for i, lab in enumerate(labs)],
        schemas.LAYOUT)
    return Census(enrol, assignments, staff, schools, class_levels, layout)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a2(census):
    assert rows(sheets.a2_students_by_sector(census.enrolments, 2014)) == sorted([
        ("ISCED 02", "Private", "F", 1), ("ISCED 1", "Public", "M", 2), ("ISCED 1", "Public", "F", 1),
        ("ISCED 1", "Private", "F", 1), ("ISCED 24", "Public", "M", 1), ("ISCED 24", "Public", "F", 1),
        ("ISCED 25", "Private", "M", 1), ("ISCED 35", "Private", "M", 2)])


def test_a3(census):
    assert rows(sheets.a3_students_by_age(census.enrolments, 2014)) == sorted([
        ("ISCED 02", "<2", "F", 1), ("ISCED 1", "4", "F", 1), ("ISCED 1", "6", "M", 1),
        ("ISCED 1", "12", "F", 1), ("ISCED 24", "12", "F", 1), ("ISCED 24", "20", "M", 1),
        ("ISCED 25", "15", "M", 1), ("ISCED 35", "25-29", "M", 1), ("ISCED 35", ">29", "M", 1)])


def test_a5_a6(census):
    assert rows(sheets.a5_primary_by_age_grade(census.enrolments, 2014)) == sorted([
        ("Grade 1", "4", "F", 1), ("Grade 1", "6", "M", 1), ("Grade 3", "unknown", "M", 1),
        ("Grade 6", "12", "F", 1)])
    assert rows(sheets.a6_lower_secondary_by_age_grade(census.enrolments, 2014)) == sorted([
        ("Grade 1", "12", "F", 1), ("Grade 2", "20", "M", 1), ("Grade 8", "18", "F", 1)])


def test_a7_a8(census):
    got = {tuple(r) for r in sheets.a7_repeaters(census.enrolments, 2014).collect()}
    assert got == {("ISCED 1", D("6.00"), "F", 1), ("ISCED 3", None, "M", 1)}
    assert rows(sheets.a8_new_entrants(census.enrolments, 2014)) == sorted([
        ("PRIMARY", "4", "F", 1), ("PRIMARY", "6", "M", 1), ("PRIMARY", "unknown", "M", 1),
        ("LOWER SECONDARY", "12", "F", 1), ("LOWER SECONDARY", ">18", "M", 1)])


def test_a10_a12(census):
    assert rows(sheets.a10_teachers_by_sector(census.assignments, census.staff, census.schools,
                                              2014)) == sorted([
        ("ISCED 1", "PUBLIC", "F", 1), ("ISCED 2", "PUBLIC", "M", 1), ("ISCED 3", "PUBLIC", "M", 1),
        ("ISCED 24+34", "PUBLIC", "M", 2), ("ISCED 2", "PRIVATE", "F", 1),
        ("ISCED 3", "PRIVATE", "F", 1), ("ISCED 25+35", "PRIVATE", "F", 2)])
    assert rows(sheets.a12_qualified_teachers(census.assignments, census.staff, 2014)) == sorted([
        ("ISCED 1", "F", 2), ("ISCED 2", "M", 1), ("ISCED 3", "M", 1), ("ISCED 24+34", "M", 2),
        ("ISCED 2", "F", 1), ("ISCED 25+35", "F", 1)])


def test_rejects(census):
    assert rows(cells.rejected_rows(census, 2014)) == sorted([
        ("A2", "null_sex", 1), ("A2", "unmapped_level", 1), ("A3", "null_sex", 1),
        ("A3", "unmapped_level", 1), ("A3", "null_age", 1), ("A10", "unknown_sector", 1)])


def test_fanout(census):
    a3 = dict(((r.level, r.age_band, r.sex), r.n)
              for r in fanout.a3_students_by_age_fanout(census.enrolments, 2014).collect())
    assert a3[("ISCED 1", "12", "F")] == 2 and a3[("ISCED 24", "12", "F")] == 2
    a7 = {(r.level, r["class"], r.sex): r.n
          for r in fanout.a7_repeaters_fanout(census.enrolments, 2014).collect()}
    assert a7[("ISCED 2", D("6.00"), "F")] == 1
    a8 = dict(((r.level, r.age_band, r.sex), r.n)
              for r in fanout.a8_new_entrants_fanout(census.enrolments, 2014).collect())
    assert a8[("PRIMARY", "6", "M")] == 2
    assert a8[("LOWER SECONDARY", "12", "F")] == 2
    assert a8[("PRIMARY", "12", "F")] == 2


def test_cells_positions(census):
    got = {(r.sheet, r.row, r.col): r.value for r in cells.full_return(census, 2014).collect()}
    # A2: ISCED 1 is the second label (col 20); public males row 17.
    assert got[("A2", 17, 20)] == 2
    # A7: class 6 female repeater: row 18, column 14 + 18 = 32; ISCED 3 male: column 68.
    assert got[("A7", 18, 32)] == 1 and got[("A7", 17, 68)] == 1
    # A8: lower-secondary female aged 12: row 14 + 12 + 20 = 46, column 23.
    assert got[("A8", 46, 23)] == 1
    # A6 Grade 8 has no layout column, so it is unplaced rather than placed.
    unplaced = {(r.sheet, r.label) for r in cells.unplaced_cells(census, 2014).collect()}
    assert ("A6", "Grade 8") in unplaced
    assert len(got) == len(set(got))


def test_grade_sheets_equal_layout_of_agewise_table(spark, data_dir):
    from edustats.sources.census import read_census
    census = read_census(spark, f"{data_dir}/odd")
    agewise = sheets.agewise_enrolment(census.enrolments, 2014).withColumn("year", F.lit(2014))
    direct = cells.full_return(census, 2014).where("sheet in ('A5', 'A6')")
    assert rows(cells.place_cells(sheets.agewise_counts(agewise), census.layout)) == rows(direct)


def test_parent_level(spark):
    from edustats.functions.levels import parent_level
    df = spark.createDataFrame([("ISCED 24",), ("ISCED 35",), ("ISCED 1",)], "level string")
    assert [r[0] for r in df.select(parent_level("level")).collect()] == ["ISCED 2", "ISCED 3", "ISCED 1"]


def test_job_options(spark, data_dir):
    from edustats import jobs
    census = f"{data_dir}/sf0.001"
    assert rows(jobs.a8_new_entrants(spark, census, fanout=True)) == \
        rows(jobs.a8_new_entrants_fanout(spark, census))
    entrants = jobs.agewise_enrolment(spark, census, status="N").agg({"male": "sum", "female": "sum"}).first()
    everyone = jobs.agewise_enrolment(spark, census).agg({"male": "sum", "female": "sum"}).first()
    assert sum(entrants) < sum(everyone)
    only_a2 = spark.read.parquet(f"{census}/layout.parquet").where("sheet = 'A2'")
    sheets_used = {r.sheet for r in jobs.full_return(spark, census, layout=only_a2).collect()}
    assert sheets_used == {"A2", "A7", "A8"}
