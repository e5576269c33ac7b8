"""School figures for publication, with small counts hidden for good.

Hiding a small count alone is not enough: the totals beside it would give it
away. So further counts are hidden, as few as will do.

A table's rows (schools and their total) and columns (levels and their total)
are the points of a graph, and each hidden count is a line between its row and
its column. Along a closed path of such lines, ones can be added and taken
away in turn with all totals unchanged, and every hidden count is 1 or more.
A count is therefore safe exactly if its line lies on a closed path.

What hiding does depends only on which columns a school has, and which of them
are small. Schools alike in that are counted together, so the search handles a
few patterns, however many schools a district has.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edustats.functions.levels import isced_level

LEAST_COUNT = 5  # smaller ones are never published
TOTAL = "ALL"


def _joined(columns: int, rows: Iterator[int]) -> int:
    """All columns that can be reached from ``columns`` over rows; sets are bit masks."""
    rows, before = list(rows), 0
    while columns != before:
        before = columns
        for row in rows:
            if row & columns:
                columns |= row
    return columns


def _bits(mask: int) -> Iterator[int]:
    while mask:
        yield mask & -mask
        mask &= mask - 1


def all_safe(hidden: Counter) -> bool:
    """Whether each small count lies on a closed path. ``hidden`` has the number
    of rows for each pair of columns hidden and columns small."""
    rows = Counter()
    for (columns, _), n in hidden.items():
        rows[columns] += n
    for (columns, small), n in hidden.items():
        if not n or not small:
            continue
        if columns & (columns - 1) == 0:
            return False  # nothing else is hidden in the row
        if rows[columns] > 1:
            continue  # a row with the same columns closes the path
        others = [r for r, m in rows.items() if m and r != columns]
        if any(not _joined(columns & ~one, others) & one for one in _bits(small)):
            return False
    return True


def hide(patterns: dict[tuple[bool, int, int], int], order: list[int]) -> dict[tuple[bool, int, int], Counter]:
    """Columns to hide for the rows of each pattern: how many rows hide which.

    A pattern says whether the row is the total row, which columns it has, and
    which of them are small. It starts with all columns hidden; they are
    published one after the other, in the given order, those of the total row
    first, as long as every small count stays safe. No single one of the columns
    that stay hidden could be published.
    """
    result = {p: Counter({p[1]: n}) for p, n in patterns.items()}
    hidden = Counter()
    for (_, columns, small), n in patterns.items():
        hidden[columns, small] += n

    def moved(columns: int, one: int, small: int, n: int) -> Counter:
        after = hidden.copy()
        after[columns, small] -= n
        after[columns & ~one, small] += n
        return after

    changed = True
    while changed:
        changed = False
        for pattern in sorted(patterns, reverse=True):
            small = pattern[2]
            for one in order:
                for columns, n in list(result[pattern].items()):
                    if not columns & one or small & one:
                        continue
                    # Two rows left are as good as any number of them.
                    most = next((m for m in (n, n - 1, n - 2) if m > 0 and all_safe(moved(columns, one, small, m))), 0)
                    if most:
                        hidden = moved(columns, one, small, most)
                        result[pattern][columns] -= most
                        result[pattern][columns & ~one] += most
                        changed = True
                result[pattern] = +result[pattern]
    return result


def _hidden_patterns(levels: int):
    order = [1 << levels, *(1 << i for i in range(levels))]  # totals are published first

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        patterns = {(bool(t), int(c), int(s)): int(n) for t, c, s, n in zip(group.is_total, group.columns_, group.small, group.n)}
        rows = []
        for (total, columns, small), found in hide(patterns, order).items():
            last = 0
            for hidden, n in sorted(found.items()):
                rows.append((group.year[0], group.district[0], total, columns, small, last + 1, last + n, hidden))
                last += n
        return pd.DataFrame(rows, columns=["year", "district", "is_total", "columns_", "small", "first", "last", "hidden"])
    return solve


def safe_school_figures(enrolments: DataFrame, schools: DataFrame) -> DataFrame:
    """``year, district, school, level, n``: pupils per school and level of merged
    enrolments, with totals named 'ALL'; ``n`` is null where it is hidden.

    Every count below 5 is hidden, and as many others as are needed so that it
    can't be worked out from the rest of its district's table. Counts of 0 have
    no row.
    """
    per_school = enrolments.select("year", "school_id", isced_level("class", "student").alias("level")) \
        .where("level is not null").groupBy("year", "school_id", "level").agg(F.count("*").alias("n"))
    placed = per_school.join(schools.select("school_id", "district"), "school_id", "left") \
        .withColumn("school", F.col("school_id").cast("string"))
    names = [r.level for r in per_school.select("level").distinct().orderBy("level").collect()]  # those of the scheme
    if not names:
        return placed.select("year", "district", "school", "level", "n")

    def count(level: str | None) -> Column:
        chosen = F.col("n") if level is None else F.when(F.col("level") == level, F.col("n"))
        return F.coalesce(F.sum(chosen), F.lit(0))
    keys = ["year", "district"]
    counts = F.array(*(count(level) for level in [*names, None])).alias("counts")
    rows = placed.groupBy(*keys, "school").agg(counts).withColumn("is_total", F.lit(False)).unionByName(
        placed.groupBy(*keys).agg(counts).withColumns({"school": F.lit(TOTAL), "is_total": F.lit(True)}))

    def mask(test: str) -> Column:
        return F.expr(f"aggregate(transform(counts, (n, i) -> if({test}, shiftleft(1, i), 0)), 0, (a, b) -> a | b)")
    pattern = ["is_total", "columns_", "small"]
    rows = rows.withColumns({"columns_": mask("n > 0"), "small": mask(f"n > 0 and n < {LEAST_COUNT}")})
    solved = rows.groupBy(*keys, *pattern).agg(F.count("*").alias("n")).groupBy(*keys).applyInPandas(
        _hidden_patterns(len(names)), "year int, district string, is_total boolean, columns_ int, small int, "
                                      "first long, last long, hidden int")
    ranked = rows.withColumn("place", F.expr(f"row_number() over (partition by {', '.join(keys + pattern)} order by school)"))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in keys + pattern]
    chosen = ranked.alias("r").join(solved.alias("s"), [*same, F.expr("place between first and last")]) \
        .select("r.year", "r.district", "school", "hidden", F.posexplode("counts").alias("i", "n")).where("n > 0")
    labels = F.array(*map(F.lit, [*names, TOTAL]))
    return chosen.select("year", "district", "school", F.get(labels, F.col("i")).alias("level"),
                         F.when(F.expr("hidden & shiftleft(1, i) = 0"), F.col("n")).alias("n"))
