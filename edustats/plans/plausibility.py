"""School returns that look wrong beside the school's other years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edustats.session import ensure_checkpoint_dir

SUSPECT_SCORE = 5


def school_count_check(enrolments: DataFrame, years: list[int]) -> DataFrame:
    """``year, school_id, class, n, expected, score, suspect`` for every class that a
    school had in any of ``years``, from merged enrolments.

    A count is expected to be the median of the same class in the school's other
    years, so that a wrong one does not vouch for itself. Differences are taken
    between square roots, which vary alike for small and large classes, and
    compared with what is usual for the class in that year all over the country.
    """
    by_year = enrolments.where("school_id is not null and class is not null") \
        .groupBy("school_id", "class", "year").agg(F.count("*").alias("n")) \
        .groupBy("school_id", "class").agg(F.map_from_entries(F.collect_list(F.struct("year", "n"))).alias("counts"))
    all_years = F.array(*map(F.lit, sorted(years)))
    others = F.expr("array_sort(transform(filter(all_years, y -> y <> year), y -> coalesce(counts[y], 0L)))")
    rows = by_year.withColumn("all_years", all_years).withColumn("year", F.explode("all_years")) \
        .withColumns({"n": F.expr("coalesce(counts[year], 0L)"), "others": others}) \
        .withColumn("expected", F.expr("(get(others, (size(others) - 1) div 2) + get(others, size(others) div 2)) / 2D"))
    rows = rows.select("year", "school_id", "class", "n", "expected", (2 * (F.sqrt("n") - F.sqrt("expected"))).alias("change"))
    ensure_checkpoint_dir(enrolments.sparkSession)
    rows = rows.checkpoint()
    # One value for each year and class code, so both tables are small.
    usual = F.broadcast(rows.groupBy("year", "class").agg(F.percentile("change", F.lit(0.5)).alias("usual")))
    apart = rows.join(usual, ["year", "class"]).withColumn("apart", F.col("change") - F.col("usual"))
    spread = F.broadcast(apart.groupBy("year", "class").agg(F.percentile(F.abs("apart"), F.lit(0.5)).alias("spread")))
    score = F.col("apart") / F.greatest("spread", F.lit(1.0))
    return apart.join(spread, ["year", "class"]).select("year", "school_id", "class", "n", "expected",
                                                       F.when(F.col("expected").isNotNull(), score).alias("score")) \
        .withColumn("suspect", F.abs("score") > SUSPECT_SCORE)
