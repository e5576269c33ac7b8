"""Declared schemas of the census tables.

Every reader applies these instead of inferring types, so a file whose
column types differ fails loudly rather than silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

CLASS_TYPE = T.DecimalType(4, 2)

ENROLMENTS = T.StructType([
    T.StructField("student_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("class", CLASS_TYPE),
    T.StructField("class_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("dob", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("school_type", T.IntegerType()),
    T.StructField("school_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
])

ASSIGNMENTS = T.StructType([
    T.StructField("staff_id", T.LongType()),
    T.StructField("school_id", T.LongType()),
    T.StructField("class", CLASS_TYPE),
    T.StructField("year", T.IntegerType()),
])

STAFF = T.StructType([
    T.StructField("staff_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("teaching_qual", T.StringType()),
    T.StructField("qual_level", T.StringType()),
    T.StructField("qual_name", T.StringType()),
])

SCHOOLS = T.StructType([
    T.StructField("school_id", T.LongType()),
    T.StructField("school_type", T.IntegerType()),
    T.StructField("school_name", T.StringType()),
    T.StructField("district", T.StringType()),
])

CLASS_LEVELS = T.StructType([
    T.StructField("class", CLASS_TYPE),
    T.StructField("class_name", T.StringType()),
])

LAYOUT = T.StructType([
    T.StructField("sheet", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("col", T.IntegerType()),
])

# Assignments with their time of arrival.
ASSIGNMENT_SUBMISSIONS = T.StructType([
    *ASSIGNMENTS.fields,
    T.StructField("submitted_at", T.TimestampNTZType()),
])

# Count forms that schools fill in themselves: one line per class and age.
AGEWISE_RETURNS = T.StructType([
    T.StructField("school_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("class", CLASS_TYPE),
    T.StructField("class_name", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("male", T.IntegerType()),
    T.StructField("female", T.IntegerType()),
])

CENSUS_TABLES = {
    "enrolments": ENROLMENTS,
    "assignments": ASSIGNMENTS,
    "staff": STAFF,
    "schools": SCHOOLS,
    "class_levels": CLASS_LEVELS,
    "layout": LAYOUT,
}

# Tables that only some jobs read.
SUBMISSION_TABLES = {
    "assignment_submissions": ASSIGNMENT_SUBMISSIONS,
    "agewise_returns": AGEWISE_RETURNS,
}

# Return cells: one placed value per questionnaire cell.
CELLS = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("value", T.LongType()),
])
