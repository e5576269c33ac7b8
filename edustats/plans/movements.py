"""How students and teachers move over the years: survival, projection, turnover."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edustats.functions.codes import normalize_code
from edustats.plans.facts import normalized_staff
from edustats.session import ensure_checkpoint_dir

PRIMARY_GRADES = 6


def cohort_survival(enrolments: DataFrame) -> DataFrame:
    """Of the pupils who entered class 1 in a year, how many reached each primary grade.

    A pupil belongs to the first year with a class 1 row of status N and has
    reached a grade if any row since then has that class or a higher one.
    Grades that the cohort cannot have reached by the last census year are
    left out.
    """
    entered = (F.col("class") == 1) & (normalize_code("status") == "N")
    per_year = enrolments.groupBy("student_id", "year").agg(
        F.max("class").alias("top"), F.min(F.when(entered, F.col("year"))).alias("entered"))
    entry = F.min("entered").over(Window.partitionBy("student_id"))
    pupils = per_year.withColumn("entry_year", entry).where("year >= entry_year") \
        .groupBy("student_id", "entry_year").agg(F.max("top").alias("top"))
    grades = range(1, PRIMARY_GRADES + 1)
    reached = F.array(*[F.struct(F.lit(g).alias("grade"), F.count_if(F.col("top") >= g).alias("n_reached")) for g in grades])
    cohorts = pupils.groupBy("entry_year").agg(F.count("*").alias("n_entrants"), reached.alias("reached"))
    last_year = enrolments.agg(F.max("year")).scalar()
    return cohorts.select("entry_year", "n_entrants", F.inline("reached")) \
        .where(F.col("entry_year") + F.col("grade") - 1 <= last_year) \
        .select("entry_year", "grade", "n_entrants", "n_reached",
                (F.col("n_reached") / F.col("n_entrants")).alias("survival_rate"))


def enrolment_projection(enrolments: DataFrame, years: int = 5) -> DataFrame:
    """Students per class for the ``years`` after the last census year.

    Each year's students move between classes in the shares seen between the
    last two census years, and as many join each class from outside as did in
    the last. A student counts in the greatest class of a year. The table of
    movements has a row per pair of class codes at most and is checkpointed;
    the projection works on it alone.
    """
    ensure_checkpoint_dir(enrolments.sparkSession)
    last = enrolments.agg(F.max("year")).first()[0]
    if last is None:
        return enrolments.select("year", "class", F.lit(0.0).alias("n_students"))
    students = enrolments.where(F.col("year").isin(last - 1, last)).groupBy("student_id").agg(
        F.max(F.when(F.col("year") == last - 1, F.col("class"))).alias("before"),
        F.max(F.when(F.col("year") == last, F.col("class"))).alias("class"))
    moves = students.groupBy("before", "class").agg(F.count("*").alias("n")).checkpoint()
    joined = moves.where("before is null and class is not null").select("class", F.col("n").cast("double").alias("x"))
    leaving = moves.where("before is not null").withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("before"))).where("class is not null")
    now = moves.where("class is not null").groupBy("class").agg(F.sum("n").cast("double").alias("x"))
    projected = []
    for year in range(last + 1, last + years + 1):
        moved = leaving.join(now.withColumnRenamed("class", "before"), "before") \
            .select("class", (F.col("x") * F.col("share")).alias("x"))
        now = moved.union(joined).groupBy("class").agg(F.sum("x").alias("x")).checkpoint()
        projected.append(now.select(F.lit(year).alias("year"), "class", F.col("x").alias("n_students")))
    return reduce(DataFrame.union, projected).where("n_students > 0")


def teacher_turnover(assignments: DataFrame, staff: DataFrame) -> DataFrame:
    """Teachers per year, gender and what became of them by the next year.

    ``stayed`` at one of their schools, ``moved`` to others, ``left``, or
    ``joined`` in the next year. Only years whose next year is in the table.
    """
    at_school = assignments.select("staff_id", "school_id", "year").distinct()
    same_school = F.lead("year").over(Window.partitionBy("staff_id", "school_id").orderBy("year")) == F.col("year") + 1
    per_year = at_school.withColumn("stays", F.coalesce(same_school & F.col("school_id").isNotNull(), F.lit(False))) \
        .groupBy("staff_id", "year").agg(F.max("stays").alias("stays"))
    by_staff = Window.partitionBy("staff_id").orderBy("year")
    there_next = F.coalesce(F.lead("year").over(by_staff) == F.col("year") + 1, F.lit(False))
    there_before = F.coalesce(F.lag("year").over(by_staff) == F.col("year") - 1, F.lit(False))
    became = F.when(F.col("stays"), "stayed").when(F.col("next"), "moved").otherwise("left")
    outcomes = per_year.withColumns({"next": there_next, "before": there_before}).select("staff_id", F.inline(F.array(
        F.struct("year", became.alias("outcome")),
        F.struct((F.col("year") - 1).alias("year"), F.when(~F.col("before"), "joined").alias("outcome"))))) \
        .where("outcome is not null")
    years = assignments.select("year").distinct()
    followed = years.join(years.select((F.col("year") - 1).alias("year")), "year", "left_semi")
    people = normalized_staff(staff).select("staff_id", "gender")
    return outcomes.join(followed, "year", "left_semi").join(people, "staff_id", "left") \
        .groupBy("year", "gender", "outcome").agg(F.count("*").alias("n_staff"))
