"""The reusable DataFrame steps on small hand-made rows (including nulls);
all rows are made up for the tests."""

from __future__ import annotations

from edustats.operators.basic import (accumulate, count_by, count_by_sex, crosstab, for_year,
                                      positive, unpivot_sex)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_counts_keep_null_groups(spark):
    df = spark.createDataFrame([("a", "M"), ("a", "F"), ("a", "U"), (None, "M"), (None, None)],
                               "k string, gender string")
    assert _rows(count_by(df, "k")) == _rows(spark.createDataFrame([("a", 3), (None, 2)], "k string, n long"))
    assert _rows(count_by_sex(df, "k")) == sorted([("a", 1, 1), (None, 1, 0)], key=repr)


def test_year_filter_and_positive(spark):
    df = spark.createDataFrame([(2014, 0), (2014, 3), (2015, 5), (2014, None)], "year int, n long")
    assert _rows(positive(for_year(df, 2014))) == [(2014, 3)]
    assert for_year(df, None).count() == 4


def test_accumulate_and_unpivot(spark):
    df = spark.createDataFrame([("G1", 2, 0), ("G1", 1, 4)], "grade string, male long, female long")
    long = unpivot_sex(df, ["grade"])
    assert _rows(accumulate(long, "grade", "sex")) == [("G1", "F", 4), ("G1", "M", 3)]


def test_crosstab_fills_missing_levels_with_zero(spark):
    df = spark.createDataFrame([("<2", "F", "ISCED 02", 2), ("3", "M", "ISCED 1", 5)],
                               "age_band string, sex string, level string, n long")
    wide = crosstab(df, ["age_band", "sex"], "level", {"ISCED 02": "isced_02", "ISCED 1": "isced_1",
                                                       "ISCED 24": "isced_24"})
    assert wide.columns == ["age_band", "sex", "isced_02", "isced_1", "isced_24"]
    assert _rows(wide) == sorted([("<2", "F", 2, 0, 0), ("3", "M", 0, 5, 0)], key=repr)
