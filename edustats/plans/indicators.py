"""Education indicators derived from the census: trends, headcounts, rates.

Distinct counts (students, teachers) go through Spark's distinct-aggregate
plan: rows are first combined per (group, id) map-side, so a group holding
a large share of the rows is never collected in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edustats.functions.codes import normalize_code, strict_sector
from edustats.functions.levels import isced_level
from edustats.operators.basic import for_year
from edustats.plans.facts import assignment_profile, enrolment_facts, normalized_staff
from edustats.plans.sheets import A2

c = F.col


def enrolment_trend(enrolments: DataFrame) -> DataFrame:
    """Students by census year, ISCED level and sex across all years (the A2
    rules, summed over sector)."""
    f = enrolment_facts(enrolments, ("level",)).where(A2.keep())
    return f.groupBy("year", "level", "sex").agg(F.count(F.lit(1)).alias("n"))


def school_enrolment_totals(enrolments: DataFrame) -> DataFrame:
    """Per school and year: rows, distinct students, male and female rows."""
    g = normalize_code("gender")
    return enrolments.groupBy("school_id", "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("student_id").alias("n_students"),
        F.count_if(g == "M").alias("male"),
        F.count_if(g == "F").alias("female"))


def student_headcount_by_level(enrolments: DataFrame) -> DataFrame:
    """Distinct students and rows per census year and student level."""
    f = enrolments.select("year", "student_id", isced_level("class", "student").alias("level")) \
        .where(c("level").isNotNull())
    return f.groupBy("year", "level").agg(F.count_distinct("student_id").alias("n_students"),
                                          F.count(F.lit(1)).alias("n_rows"))


def _teacher_rows(assignments: DataFrame, year: int | None) -> DataFrame:
    """Assignments pre-aggregated per (year, staff, school, class) with a teacher level."""
    return assignment_profile(for_year(assignments, year)).where(c("level").isNotNull())


def _teachers_per_school(assignments: DataFrame, year: int | None) -> DataFrame:
    """Assignment rows per (school, level, staff): the grain of the school joins."""
    return _teacher_rows(assignments, year).groupBy("school_id", "level", "staff_id") \
        .agg(F.sum("rows").alias("rows"))


def teacher_headcount_by_level(assignments: DataFrame, schools: DataFrame, year: int) -> DataFrame:
    """Distinct teachers and assignment rows per teacher level and sector
    (null sector for other or unmatched schools)."""
    a = _teachers_per_school(assignments, year)
    sc = schools.select("school_id", strict_sector("school_type").alias("sector"))
    j = a.join(sc, "school_id", "left")
    return j.groupBy("level", "sector").agg(F.count_distinct("staff_id").alias("n_teachers"),
                                            F.sum("rows").cast("long").alias("n_assignments"))


def teachers_by_district(assignments: DataFrame, schools: DataFrame, year: int) -> DataFrame:
    """Distinct teachers and assignment rows per district and teacher level;
    a teacher at schools in two districts counts in each."""
    a = _teachers_per_school(assignments, year)
    sc = schools.select("school_id", "district")
    j = a.join(sc, "school_id", "left")
    return j.groupBy("district", "level").agg(F.count_distinct("staff_id").alias("n_teachers"),
                                              F.sum("rows").cast("long").alias("n_assignments"))


def repetition_rate_by_level(enrolments: DataFrame, year: int) -> DataFrame:
    """Share of repeaters among rows with a known gender, by broad level and sex."""
    f = enrolment_facts(for_year(enrolments, year), ("broad_level",)).where(
        c("gender").isNotNull() & c("broad_level").isNotNull())
    out = f.groupBy(c("broad_level").alias("level"), "sex").agg(
        F.count(F.lit(1)).alias("enrolled"), F.count_if(c("status") == "R").alias("repeaters"))
    return out.withColumn("rate", c("repeaters") / c("enrolled"))


def gender_parity_by_level(enrolments: DataFrame, year: int) -> DataFrame:
    """Gender parity index (female over male enrolment) per student level."""
    f = enrolment_facts(for_year(enrolments, year), ("level",)).where(c("level").isNotNull())
    out = f.groupBy("level").agg(F.count_if(c("gender") == "M").alias("male"),
                                 F.count_if(c("gender") == "F").alias("female"))
    return out.withColumn("gpi", F.when(c("male") > 0, c("female") / c("male")))


def pupil_teacher_ratio(enrolments: DataFrame, assignments: DataFrame, year: int) -> DataFrame:
    """Enrolment rows per distinct teacher, per ISCED level (student level on
    one side, teacher level on the other; a missing side counts 0)."""
    students = enrolments.where(c("year") == year).select(
        isced_level("class", "student").alias("level")).where(c("level").isNotNull()) \
        .groupBy("level").agg(F.count(F.lit(1)).alias("students"))
    teachers = _teacher_rows(assignments, year).groupBy("level") \
        .agg(F.count_distinct("staff_id").alias("teachers"))
    j = students.join(teachers, "level", "full")
    return j.select("level", F.coalesce("students", F.lit(0)).alias("students"),
                    F.coalesce("teachers", F.lit(0)).alias("teachers")) \
        .withColumn("ratio", F.when(c("teachers") > 0, c("students") / c("teachers")))


def percent_qualified_teachers(assignments: DataFrame, staff: DataFrame, year: int) -> DataFrame:
    """Per teacher level: distinct teachers, distinct qualified teachers and the share."""
    a = _teacher_rows(assignments, year).select("level", "staff_id").distinct()
    st = normalized_staff(staff).select("staff_id", "teaching_qual")
    j = a.join(st, "staff_id", "left")
    out = j.groupBy("level").agg(
        F.count_distinct("staff_id").alias("teachers"),
        F.count_distinct(F.when(c("teaching_qual") == "Y", c("staff_id"))).alias("qualified"))
    return out.withColumn("share", c("qualified") / c("teachers"))


def enrolment_by_district(enrolments: DataFrame, schools: DataFrame, year: int) -> DataFrame:
    """Students by district, level and sex (the A2 rules); rows without a
    matching school form the null district.

    Enrolments are counted per school first, so the join to schools sees one
    row per (school, level, sex) and a very large school is no hot join key.
    """
    f = enrolment_facts(for_year(enrolments, year), ("level",)).where(A2.keep())
    per_school = f.groupBy("school_id", "level", "sex").agg(F.count(F.lit(1)).alias("n"))
    sc = schools.select("school_id", "district")
    j = per_school.join(sc, "school_id", "left")
    return j.groupBy("district", "level", "sex").agg(F.sum("n").cast("long").alias("n"))


def student_flow(enrolments: DataFrame) -> DataFrame:
    """Year-to-year outcome of each student from its greatest class in year Y:
    promoted, repeated, demoted (by its greatest class in Y+1), 'unknown' if
    its Y+1 rows all lack a class, 'left' if it has none. Only years Y for
    which Y+1 occurs.

    Rows are first reduced to one per (student, year); the next year of the
    same student is then read with ``lead`` over those few rows per student.
    """
    per = enrolments.groupBy("student_id", "year").agg(F.max("class").alias("top"))
    by_student = Window.partitionBy("student_id").orderBy("year")
    nxt = per.select("student_id", "year", "top",
                     F.lead("year").over(by_student).alias("next_year"),
                     F.lead("top").over(by_student).alias("next_top"))
    years = enrolments.select((c("year") - 1).alias("year")).distinct()
    frm = nxt.where(c("top").isNotNull()).join(years, "year", "left_semi")
    present = c("next_year") == c("year") + 1
    outcome = (F.when(~present | c("next_year").isNull(), "left")
               .when(c("next_top").isNull(), "unknown")
               .when(c("next_top") == c("top"), "repeated")
               .when(c("next_top") > c("top"), "promoted")
               .otherwise("demoted"))
    return frm.groupBy("year", c("top").alias("from_class"), outcome.alias("outcome")) \
        .agg(F.count(F.lit(1)).alias("n_students"))


# Outcomes of the year-to-year flow, in report order.
FLOW_OUTCOMES = ("promoted", "repeated", "demoted", "left", "unknown")


def flow_rates(enrolments: DataFrame) -> DataFrame:
    """Promotion, repetition and dropout rates per year and class.

    From :func:`student_flow`: each outcome's students divided by the
    students of (year, from_class); a student who left is a dropout.
    """
    flow = student_flow(enrolments)
    wide = flow.groupBy("year", "from_class").pivot("outcome", list(FLOW_OUTCOMES)) \
        .agg(F.sum("n_students"))
    counts = [F.coalesce(c(o), F.lit(0)).cast("long").alias(o) for o in FLOW_OUTCOMES]
    out = wide.select("year", "from_class", *counts)
    total = sum((c(o) for o in FLOW_OUTCOMES), F.lit(0))
    return out.select("year", "from_class", total.alias("n_students"), *FLOW_OUTCOMES,
                      (c("promoted") / total).alias("promotion_rate"),
                      (c("repeated") / total).alias("repetition_rate"),
                      (c("left") / total).alias("dropout_rate"))


def female_teacher_share(assignments: DataFrame, staff: DataFrame, year: int) -> DataFrame:
    """Distinct male and female teachers per teacher level and the female share.

    Teachers are staff with an assignment of the year at that level whose
    normalised gender is M or F; a teacher at two levels counts at each.
    """
    a = _teacher_rows(assignments, year).select("level", "staff_id").distinct()
    st = normalized_staff(staff).select("staff_id", "gender").where(c("gender").isin("M", "F"))
    out = a.join(st, "staff_id").groupBy("level").agg(
        F.count_distinct(F.when(c("gender") == "M", c("staff_id"))).alias("male"),
        F.count_distinct(F.when(c("gender") == "F", c("staff_id"))).alias("female"))
    return out.withColumn("female_share", c("female") / (c("male") + c("female")))


# Months after 1 January of the census year within which a row is on time.
ON_TIME_MONTHS = 3


def late_submissions(enrolments: DataFrame, months: int = ON_TIME_MONTHS) -> DataFrame:
    """Per census year and school: rows, rows submitted ``months`` months or
    more after 1 January of the year (late), their share and the last arrival."""
    opened = F.make_date(c("year"), F.lit(1), F.lit(1))
    deadline = F.add_months(opened, months).cast("timestamp_ntz")
    out = enrolments.groupBy("year", "school_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(c("submitted_at") >= deadline).alias("n_late"),
        F.max("submitted_at").alias("last_submitted_at"))
    return out.withColumn("late_share", c("n_late") / c("n_rows")) \
        .select("year", "school_id", "n_rows", "n_late", "late_share", "last_submitted_at")


CUBE = ("level", "sector", "sex", "district")


def _subtotals(rows: DataFrame, students: Column) -> DataFrame:
    """``n_rows`` and ``n_students`` per year and choice of cube columns to tell apart."""
    choices = [[name for i, name in enumerate(CUBE) if chosen >> i & 1] for chosen in range(1 << len(CUBE))]
    total = rows.groupingSets([["year", *names] for names in choices], "year", *CUBE).agg(
        *[F.grouping(name).alias(f"all_{name}") for name in CUBE],
        F.sum("n_rows").alias("n_rows"), students.alias("n_students"))
    return total.withColumns({name: F.when(F.col(f"all_{name}") == 1, "ALL").otherwise(F.col(name)) for name in CUBE})


def census_cube(enrolments: DataFrame, schools: DataFrame) -> DataFrame:
    """Rows and distinct students per year for every combination of level,
    sector, sex and district, with all subtotals ('ALL').

    Most students have one combination a year, so they add up like rows; only
    those with several are counted distinctly in each subtotal.
    """
    e = enrolment_facts(enrolments, ("level",)).where("gender is not null and level is not null")
    per_student = e.join(schools.select("school_id", "district"), "school_id", "left") \
        .groupBy("year", "student_id", *CUBE).agg(F.count("*").alias("n_rows")) \
        .withColumn("several", F.count("*").over(Window.partitionBy("year", "student_id")) > 1)
    one = per_student.where("not several").groupBy("year", *CUBE) \
        .agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_students"))
    several = per_student.where("several")
    both = _subtotals(one, F.sum("n_students")).unionByName(_subtotals(several, F.count_distinct("student_id")))
    # A null district and a total are told apart by the flag until the end.
    return both.groupBy("year", *CUBE).agg(F.sum("n_rows").alias("n_rows"), F.sum("n_students").alias("n_students"))
