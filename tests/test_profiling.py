"""Counting repeated rows in tasks of bounded size."""

from __future__ import annotations

from edustats.plans import profiling


def test_more_rows_are_grouped_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(profiling, "ROWS_PER_TASK", 10)
    rows = [(k % 90, None if k % 2 else "x") for k in range(100)] + [(None, None)] * 3
    df = spark.createDataFrame(rows, "a int, b string")
    groups = profiling.row_copies(df)
    assert groups.rdd.getNumPartitions() == 11
    assert {(r.a, r.b): r.copies for r in groups.collect()} == {row: rows.count(row) for row in rows}
    report = profiling.duplicate_rows_report(df, df.limit(0)).collect()
    assert [tuple(r) for r in report] == [("enrolments", 103, 91, 12), ("assignments", 0, 0, 0)]
