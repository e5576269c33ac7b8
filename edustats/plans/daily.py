"""How the return grew and was corrected, day by day, over the collection.

Each version of an enrolment counts from the day it arrived until the day a
newer one replaced it. So it adds one at its start and takes one away at its
end, and the sums of these changes, added up over the days, give every day's
return after a single pass over the submissions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edustats.operators.merge import KEY, daily_versions
from edustats.plans.cells import counts_from_profiles, place_cells
from edustats.plans.facts import assignment_profile, enrolment_profile, teacher_profile


def _dated(df: DataFrame) -> DataFrame:
    """The day as part of the year, so that sheets count each day on its own."""
    return df.withColumn("year", F.struct("year", "day")).drop("day")


def return_by_day(census) -> DataFrame:
    """``year, sheet, row, col, day, value``: each cell's new value on every day
    that changed it; 0 if the day's return no longer has the cell.

    ``census`` has enrolments and assignments with their times of arrival.
    Enrolments count in their latest version of the day, assignments each time.
    """
    replaced = F.expr(f"lead(day) over (partition by {', '.join(KEY)} order by day)")
    versions = daily_versions(census.enrolments).withColumn("replaced", replaced)
    changes = F.array(F.struct(F.col("day"), F.lit(1).alias("change")), F.struct(F.col("replaced").alias("day"), F.lit(-1).alias("change")))
    enrolments = versions.withColumn("at", F.explode(changes)).drop("day") \
        .select("*", "at.day", "at.change").where("day is not null")
    students = enrolment_profile(enrolments, "day", rows=F.sum("change")).where("rows <> 0")
    arrived = census.assignments.withColumn("day", F.to_date("submitted_at"))
    teachers = teacher_profile(assignment_profile(_dated(arrived)), census.staff, census.schools)
    cells = place_cells(counts_from_profiles(_dated(students), teachers), census.layout).where("value <> 0")
    return cells.select("year.year", "sheet", "row", "col", "year.day", "value") \
        .withColumn("value", F.expr("sum(value) over (partition by year, sheet, row, col order by day)"))
