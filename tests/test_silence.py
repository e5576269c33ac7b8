"""Alerts to silent schools while files of made-up submissions arrive in any order."""

from __future__ import annotations

import datetime as dt

from edustats.sources import schemas
from edustats.streaming import silence
from edustats.streaming.submissions import read_submissions


def day(n):
    return dt.datetime(2014, 1, 1) + dt.timedelta(days=n)


def test_alerts_are_raised_corrected_and_withdrawn(spark, tmp_path):
    def arrive(name, *sent):
        schema = "school_id long, year int, submitted_at timestamp_ntz"
        frame = spark.createDataFrame([(s, 2014, day(n)) for s, n in sent], schema)
        missing = [f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in schemas.ENROLMENTS if f.name not in frame.columns]
        frame.selectExpr("*", *missing).select(*schemas.ENROLMENTS.fieldNames()).coalesce(1).write.parquet(f"{tmp_path}/in/{name}")
        stream = read_submissions(spark, f"{tmp_path}/in/*", "*.parquet")
        query = silence.start_silence_alerts(spark, stream, f"{tmp_path}/store", f"{tmp_path}/progress", available_now=True)
        query.awaitTermination()  # each call restarts the stream
        log = silence.read_alerts(spark, f"{tmp_path}/store").orderBy("batch", "silent_since").collect()
        return [(r.event, r.school_id, (r.silent_since - day(0)).days, r.resumed_at and (r.resumed_at - day(0)).days) for r in log]

    assert arrive("a", (1, 0), (1, 20), (1, 50), (2, 45)) == []
    seen = arrive("b", (None, 81))  # the stream has moved on; no row of school 1 or 2
    assert seen == [("raised", 2, 45, None), ("raised", 1, 50, None)]
    seen = arrive("c", (1, 95), (2, 80))
    assert seen[2:] == [("resumed", 2, 45, 80), ("resumed", 1, 50, 95)]
    seen = arrive("d", (1, 70), (1, 70))  # a late row refutes the silence
    assert seen[4:] == [("withdrawn", 1, 50, None)]
    assert [tuple(r) for r in silence.read_silences(spark, f"{tmp_path}/store").collect()] == [(2, 2014, day(45), day(80))]
