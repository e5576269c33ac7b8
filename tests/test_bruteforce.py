"""Column expressions against plain-Python versions over generated rows,
and independence from the session time zone and partitioning."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from oracle_check import normalize

from edustats import jobs
from edustats.functions.age import census_age
from edustats.functions.levels import isced_level


def python_age(dob: dt.datetime, year: int) -> int:
    days = (dt.date(year, 1, 1) - dob.date()).days
    hours = 24 * days - dob.hour
    return int(hours / 8766) if hours >= 0 else -int(-hours / 8766)


def python_student_level(c: Decimal):
    if c < 1:
        return "ISCED 02"
    if 1 <= c <= 6:
        return "ISCED 1"
    if 7 <= c <= 8:
        return "ISCED 24"
    if c in (Decimal("8.1"), Decimal("8.2")):
        return "ISCED 25"
    if c in (Decimal("10.1"), Decimal("10.2")):
        return "ISCED 35"
    if 9 <= c <= 13:
        return "ISCED 34"
    return None


def test_census_age_matches_python(spark):
    # Made-up birth instants and census years.
    rng = random.Random(11)
    rows = []
    for _ in range(3000):
        dob = dt.datetime(1890, 1, 1) + dt.timedelta(minutes=rng.randrange(0, 170 * 365 * 24 * 60))
        rows.append((dob, rng.randrange(1995, 2031)))
    df = spark.createDataFrame(rows, "dob timestamp_ntz, year int")
    got = [r[0] for r in df.select(census_age("dob", "year")).collect()]
    assert got == [python_age(d, y) for d, y in rows]


def test_student_level_matches_python(spark):
    codes = [Decimal(i) / 100 for i in range(-200, 1600, 5)] + [Decimal("8.10"), Decimal("10.20")]
    df = spark.createDataFrame([(c,) for c in codes], "class decimal(4,2)")
    got = [r[0] for r in df.select(isced_level("class", "student")).collect()]
    assert got == [python_student_level(c) for c in codes]


def test_results_do_not_depend_on_time_zone_or_partitions(spark, data_dir):
    census = f"{data_dir}/odd"
    names = ("a3_students_by_age", "merge_enrolment_submissions", "full_return", "student_flow")
    before = {n: sorted(normalize(getattr(jobs, n)(spark, census).collect()), key=repr) for n in names}
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        for n in names:
            after = sorted(normalize(getattr(jobs, n)(spark, census).collect()), key=repr)
            assert after == before[n], n
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)


def test_results_do_not_depend_on_join_strategy(spark, data_dir):
    """Sort-merge joins with skewed partitions split must agree with the
    broadcast joins adaptive execution picks for small dimensions."""
    census = f"{data_dir}/odd"
    names = ("a10_teachers_by_sector", "teachers_by_stage", "quarantine_assignments",
             "enrolment_by_district", "a8_new_entrants_fanout", "school_type_conflicts")
    before = {n: sorted(normalize(getattr(jobs, n)(spark, census).collect()), key=repr) for n in names}
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for n in names:
            after = sorted(normalize(getattr(jobs, n)(spark, census).collect()), key=repr)
            assert after == before[n], n
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
