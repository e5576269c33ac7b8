"""Boundaries of the level schemes, census age and age bands."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from edustats.functions.age import A3_BANDS, A5_BANDS, A6_BANDS, A8_BANDS, census_age
from edustats.functions.codes import normalize_code, report_sex
from edustats.functions.levels import isced_level

# class -> (student, teacher, broad, entrant, stage)
LEVELS = {
    "0.10": ("ISCED 02", "ISCED 02", None, None, "PRESCHOOL"),
    "-1.00": ("ISCED 02", "ISCED 02", None, None, "PRESCHOOL"),
    "1.00": ("ISCED 1", "ISCED 1", "ISCED 1", "PRIMARY", "PRIMARY"),
    "6.00": ("ISCED 1", "ISCED 1", "ISCED 1", "PRIMARY", "PRIMARY"),
    "6.50": (None, None, None, None, None),
    "7.00": ("ISCED 24", "ISCED 24", "ISCED 2", "LOWER SECONDARY", "LOWER SECONDARY"),
    "8.00": ("ISCED 24", "ISCED 24", "ISCED 2", "LOWER SECONDARY", "LOWER SECONDARY"),
    "8.10": ("ISCED 25", "ISCED 25", None, None, None),
    "8.15": (None, "ISCED 25", None, None, None),
    "8.20": ("ISCED 25", "ISCED 25", None, None, None),
    "8.50": (None, None, None, None, None),
    "9.00": ("ISCED 34", "ISCED 34", "ISCED 3", None, "UPPER SECONDARY"),
    "10.10": ("ISCED 35", "ISCED 35", "ISCED 3", None, "UPPER SECONDARY"),
    "10.15": ("ISCED 34", "ISCED 35", "ISCED 3", None, "UPPER SECONDARY"),
    "10.20": ("ISCED 35", "ISCED 35", "ISCED 3", None, "UPPER SECONDARY"),
    "13.00": ("ISCED 34", "ISCED 34", "ISCED 3", None, "UPPER SECONDARY"),
    "14.00": (None, None, None, None, None),
}


def test_level_schemes(spark):
    df = spark.createDataFrame([(D(k),) for k in LEVELS] + [(None,)], "class decimal(4,2)")
    out = df.select("class", *[isced_level("class", s).alias(s)
                               for s in ("student", "teacher", "broad", "entrant", "stage")])
    got = {str(r["class"]) if r["class"] is not None else None: tuple(r)[1:] for r in out.collect()}
    for code, expected in LEVELS.items():
        assert got[code] == expected, code
    assert got[None] == (None,) * 5


@pytest.mark.parametrize("dob,age", [
    ("2008-01-01 00:00:00", 6), ("2009-01-01 00:00:00", 4), ("2013-01-01 00:00:00", 0),
    ("2014-06-01 00:00:00", 0), ("2015-06-01 00:00:00", -1), ("2012-12-31 18:30:00", 1),
    ("2012-12-31 18:00:00", 1), ("2012-12-31 19:00:00", 0), ("1900-01-01 00:00:00", 113),
])
def test_census_age(spark, dob, age):
    df = spark.createDataFrame([(dt.datetime.fromisoformat(dob), 2014)],
                               "dob timestamp_ntz, year int")
    assert df.select(census_age("dob", "year")).first()[0] == age


def test_census_age_null(spark):
    df = spark.createDataFrame([(None, 2014)], "dob timestamp_ntz, year int")
    assert df.select(census_age("dob", "year")).first()[0] is None


@pytest.mark.parametrize("bands,cases", [
    (A3_BANDS, {-3: "<2", 1: "<2", 2: "2", 24: "24", 25: "25-29", 29: "25-29", 30: ">29", None: None}),
    (A5_BANDS, {3: "<4", 4: "4", 24: "24", 25: ">24", None: "unknown"}),
    (A6_BANDS, {9: "<10", 10: "10", 24: "24", 25: ">24", None: "unknown"}),
    (A8_BANDS, {3: "<4", 4: "4", 18: "18", 19: ">18", 2: "<4", None: "unknown"}),
])
def test_age_bands(spark, bands, cases):
    df = spark.createDataFrame([(a,) for a in cases], "age int")
    got = {r.age: r.band for r in df.select("age", bands.band("age").alias("band")).collect()}
    assert got == cases


def test_codes(spark):
    df = spark.createDataFrame([(" m",), ("F ",), ("u",), ("",), ("  ",), (None,)], "g string")
    out = [tuple(r) for r in df.select(normalize_code("g").alias("n"),
                                       report_sex(normalize_code("g"))).collect()]
    assert out == [("M", "M"), ("F", "F"), ("U", "F"), (None, None), (None, None), (None, None)]


def test_no_python_udfs_in_plans(spark, data_dir):
    from edustats import jobs
    for name in ("full_return", "a3_students_by_age_fanout", "student_flow", "merge_enrolment_submissions"):
        plan = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_full_return_scans_each_fact_table_once(spark, data_dir):
    from edustats import jobs
    df = jobs.full_return(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    scans = [line for line in plan if "FileScan" in line]
    assert sum("enrolments.parquet" in line for line in scans) == 1
    assert sum("assignments.parquet" in line for line in scans) == 1


def test_jdbc_slices_cover_key_range():
    from edustats.sources.jdbc import slice_bounds
    assert slice_bounds(10, 19, 4) == (10, 20, 4)
    assert slice_bounds(5, 5, 8) == (5, 6, 1)
