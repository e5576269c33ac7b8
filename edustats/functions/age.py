"""Census age and age bands.

The census age is not a calendar age: it is the number of hour boundaries
from the birth instant to 1 January of the census year, divided by 8766
hours (365.25 days) and truncated toward zero. A birth date in the future
gives a negative age, which lands in the lowest band.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from edustats.functions.codes import trimmed

HOURS_PER_YEAR = 8766


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def census_age(dob: Column | str, year: Column | str | int) -> Column:
    """Age in whole census years at 1 January of ``year``; null if ``dob`` is null."""
    d = _col(dob)
    y = F.lit(year) if isinstance(year, int) else _col(year)
    days = F.datediff(F.make_date(y, F.lit(1), F.lit(1)), F.to_date(d))
    hours = F.lit(24).cast("long") * days - F.hour(d)
    # Integer division truncating toward zero.
    return ((hours - hours % HOURS_PER_YEAR) / HOURS_PER_YEAR).cast("int")


def age_text(age: Column | str) -> Column:
    """The age as decimal digits (with a minus sign if negative), or 'N/A'."""
    a = _col(age)
    return F.coalesce(a.cast("string"), F.lit("N/A"))


@dataclass(frozen=True)
class Banding:
    """Age bands of one questionnaire sheet.

    Ages below ``first`` share ``under``; each age from ``first`` to ``last``
    is its own band labelled by its digits; older ages fall into ``over``
    bands, each ``(label, inclusive upper age or None for open)``; a null age
    gets ``unknown`` (None leaves it null).
    """

    under: str
    first: int
    last: int
    over: tuple[tuple[str, int | None], ...]
    unknown: str | None = None

    def band(self, age: Column | str) -> Column:
        a = _col(age)
        unknown = F.lit(self.unknown) if self.unknown else F.lit(None).cast("string")
        expr = F.when(a.isNull(), unknown)
        expr = expr.when(a < self.first, F.lit(self.under))
        expr = expr.when(a <= self.last, a.cast("string"))
        for label, upper in self.over:
            if upper is None:
                expr = expr.otherwise(F.lit(label))
            else:
                expr = expr.when(a <= upper, F.lit(label))
        return expr

    def labels(self) -> list[str]:
        singles = [str(a) for a in range(self.first, self.last + 1)]
        extra = [self.unknown] if self.unknown else []
        return [self.under, *singles, *[label for label, _ in self.over], *extra]


# Sheet A3: all students by level and age.
A3_BANDS = Banding("<2", 2, 24, (("25-29", 29), (">29", None)))
# Sheet A5: primary grades.
A5_BANDS = Banding("<4", 4, 24, ((">24", None),), "unknown")
# Sheet A6: grades from class 7 up.
A6_BANDS = Banding("<10", 10, 24, ((">24", None),), "unknown")
# Sheet A8: new entrants.
A8_BANDS = Banding("<4", 4, 18, ((">18", None),), "unknown")


def parse_age(text: Column | str) -> Column:
    """Age text to integer: one to four digits, perhaps after a minus sign;
    anything else ('N/A', '12+', an empty text) is an unknown age, null."""
    digits = F.regexp_extract(trimmed(text), "^-?[0-9]{1,4}$", 0)
    return digits.try_cast("int")
