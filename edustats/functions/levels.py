"""ISCED level schemes: ordered rules mapping a class code to a level.

A class code is a DECIMAL(4,2): below 1 kindergarten, 1-14 regular classes,
8.1/8.2 and 10.1/10.2 vocational tracks. Each scheme is data - an ordered
list of rules where the first matching rule wins - compiled to one
``CASE WHEN`` expression, so another grade structure is just another list.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Gives ``label`` to classes below ``under``, within [low, high], or in ``codes``."""

    label: str
    under: Decimal | None = None
    low: Decimal | None = None
    high: Decimal | None = None
    codes: tuple[Decimal, ...] = ()

    def matches(self, cls: Column) -> Column:
        if self.under is not None:
            return cls < F.lit(self.under)
        if self.codes:
            return cls.isin(*[F.lit(c) for c in self.codes])
        return cls.between(F.lit(self.low), F.lit(self.high))


def below(label: str, bound: str) -> Rule:
    return Rule(label, under=Decimal(bound))


def span(label: str, low: str, high: str) -> Rule:
    return Rule(label, low=Decimal(low), high=Decimal(high))


def exactly(label: str, *codes: str) -> Rule:
    return Rule(label, codes=tuple(Decimal(c) for c in codes))


# Student sheets: vocational tracks are matched by their exact codes, so a
# code strictly between 10.1 and 10.2 falls through to ISCED 34.
STUDENT = (
    below("ISCED 02", "1"),
    span("ISCED 1", "1", "6"),
    span("ISCED 24", "7", "8"),
    exactly("ISCED 25", "8.1", "8.2"),
    exactly("ISCED 35", "10.1", "10.2"),
    span("ISCED 34", "9", "13"),
)

# Teacher sheets: vocational tracks are matched by range.
TEACHER = (
    below("ISCED 02", "1"),
    span("ISCED 1", "1", "6"),
    span("ISCED 24", "7", "8"),
    span("ISCED 25", "8.1", "8.2"),
    span("ISCED 35", "10.1", "10.2"),
    span("ISCED 34", "9", "13"),
)

# Repeaters sheet: primary, lower and upper secondary.
BROAD = (
    span("ISCED 1", "1", "6"),
    span("ISCED 2", "7", "8"),
    span("ISCED 3", "9", "13"),
)

# New-entrants sheet: only primary and lower secondary.
ENTRANT = (
    span("PRIMARY", "1", "6"),
    span("LOWER SECONDARY", "7", "8"),
)

# Named school stages of the ad-hoc queries.
STAGE = (
    below("PRESCHOOL", "1"),
    span("PRIMARY", "1", "6"),
    span("LOWER SECONDARY", "7", "8"),
    span("UPPER SECONDARY", "9", "13"),
)

SCHEMES = {
    "student": STUDENT,
    "teacher": TEACHER,
    "broad": BROAD,
    "entrant": ENTRANT,
    "stage": STAGE,
}

# Secondary teacher levels are also counted under overlapping subtotals.
ROLLUP_LABELS = {
    "ISCED 24": ("ISCED 24+34", "ISCED 2"),
    "ISCED 34": ("ISCED 24+34", "ISCED 3"),
    "ISCED 25": ("ISCED 25+35", "ISCED 2"),
    "ISCED 35": ("ISCED 25+35", "ISCED 3"),
}

STUDENT_LEVELS = tuple(rule.label for rule in STUDENT)


def scheme_case(cls: Column | str, scheme: str | tuple[Rule, ...], values: list) -> Column:
    """``values[k]`` for the first rule ``k`` of ``scheme`` matching ``cls``, else null."""
    c = F.col(cls) if isinstance(cls, str) else cls
    rules = SCHEMES[scheme] if isinstance(scheme, str) else scheme
    expr = None
    for rule, value in zip(rules, values, strict=True):
        expr = (F.when(rule.matches(c), F.lit(value)) if expr is None
                else expr.when(rule.matches(c), F.lit(value)))
    return expr


def isced_level(cls: Column | str, scheme: str | tuple[Rule, ...] = "student") -> Column:
    """The level of class code ``cls`` under ``scheme``; null when no rule matches."""
    rules = SCHEMES[scheme] if isinstance(scheme, str) else scheme
    return scheme_case(cls, rules, [rule.label for rule in rules])


def rollup_labels(level: Column | str) -> Column:
    """Array of labels a teacher level is counted under (itself if not secondary)."""
    lv = F.col(level) if isinstance(level, str) else level
    expr = None
    for name, labels in ROLLUP_LABELS.items():
        arr = F.array(*[F.lit(x) for x in labels])
        expr = F.when(lv == name, arr) if expr is None else expr.when(lv == name, arr)
    return expr.otherwise(F.array(lv))


def parent_level(level: Column | str) -> Column:
    """'ISCED 24' -> 'ISCED 2': the first seven characters of a level."""
    lv = F.col(level) if isinstance(level, str) else level
    return F.substring(lv, 1, 7)
