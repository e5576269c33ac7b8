"""Normalising the single-letter codes and deriving report categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Code columns that are compared as trimmed upper-case letters.
ENROLMENT_CODES = ("gender", "status")
STAFF_CODES = ("gender", "teaching_qual")


def trimmed(c: Column | str) -> Column:
    """Text without the white space around it, line breaks and tabs included."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(" \t\n\r\f\v"))


def normalize_code(c: Column | str) -> Column:
    """Trim white space and upper-case; an empty result becomes null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.upper(trimmed(c)), F.lit(""))


def with_normalized(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Replace each code column by its normalised value (idempotent)."""
    return df.withColumns({c: normalize_code(c) for c in columns})


def report_sex(gender: Column | str) -> Column:
    """'M' for gender M; any other non-null gender is reported as 'F'."""
    g = F.col(gender) if isinstance(gender, str) else gender
    return F.when(g == "M", F.lit("M")).when(g.isNotNull(), F.lit("F"))


def strict_sex(gender: Column | str) -> Column:
    """'M' or 'F' as recorded; any other value is null."""
    g = F.col(gender) if isinstance(gender, str) else gender
    return F.when(g.isin("M", "F"), g)


def sector(school_type: Column | str) -> Column:
    """'Public' for school type 1; every other type, null included, is 'Private'."""
    t = F.col(school_type) if isinstance(school_type, str) else school_type
    return F.when(t == 1, F.lit("Public")).otherwise(F.lit("Private"))


def strict_sector(school_type: Column | str) -> Column:
    """'PUBLIC' for type 1, 'PRIVATE' for type 2, otherwise null."""
    t = F.col(school_type) if isinstance(school_type, str) else school_type
    return F.when(t == 1, F.lit("PUBLIC")).when(t == 2, F.lit("PRIVATE"))
