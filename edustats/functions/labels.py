"""Grade labels of the age-by-grade sheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grade_label(class_name: Column | str) -> Column:
    """'Class 3' -> 'Grade 3' (every 'Class' in the name becomes 'Grade')."""
    n = F.col(class_name) if isinstance(class_name, str) else class_name
    return F.replace(n, F.lit("Class"), F.lit("Grade"))


def rebased_grade(cls: Column | str, offset: int = 6) -> Column:
    """'Grade ' and the integer part of the class minus ``offset`` (class 7 -> 'Grade 1')."""
    c = F.col(cls) if isinstance(cls, str) else cls
    return F.concat(F.lit("Grade "), (c.cast("int") - offset).cast("string"))
