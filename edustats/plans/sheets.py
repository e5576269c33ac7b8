"""The eight questionnaire sheets as tidy count tables.

Each sheet is a :class:`Sheet` spec over a profile (see
:mod:`edustats.plans.facts`): which profile rows it counts, the tidy key
columns, the label that selects its questionnaire column, and the row (and,
for A7/A8, the column) where the count is placed. The same spec yields the
tidy table and the return cells, and all sheets of a return are produced in
one pass over the profile. By default each input row counts once, repeated
rows each time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edustats.functions.age import (A3_BANDS, A5_BANDS, A6_BANDS, A8_BANDS, age_text,
                                    parse_age)
from edustats.functions.codes import strict_sector, strict_sex, trimmed
from edustats.functions.labels import grade_label, rebased_grade
from edustats.functions.levels import ROLLUP_LABELS, rollup_labels
from edustats.operators.basic import accumulate, crosstab, for_year, unpivot_sex
from edustats.plans.facts import assignment_profile, enrolment_rows, teacher_profile

c = F.col

# Profile columns the sheets' row filters read.
KEEP_COLUMNS = ("gender", "level", "age", "class_name", "class", "status", "broad_level",
                "entrant_level", "school_type", "teaching_qual")


@dataclass(frozen=True)
class BandRows:
    """Male row of each age band: ``under`` for the lowest band, ``single_base``
    plus the age for single ages, and ``others`` for the named bands. Each
    sheet adds its female offset on top."""

    under_label: str
    under: int
    single_base: int
    others: dict = field(default_factory=dict)

    def row(self, band: Column) -> Column:
        expr = F.when(band == self.under_label, F.lit(self.under))
        for label, row in self.others.items():
            expr = expr.when(band == label, F.lit(row))
        return expr.otherwise(F.lit(self.single_base) + band.try_cast("int"))


# Questionnaire rows of the age bands (male rows; 1-based).
A3_ROWS = BandRows("<2", 17, 16, {"25-29": 41, ">29": 42})
A5_ROWS = BandRows("<4", 17, 14, {">24": 39, "unknown": 40})
A6_ROWS = BandRows("<10", 17, 8, {">24": 33, "unknown": 34})
A8_ROWS = BandRows("<4", 17, 14, {">18": 33, "unknown": 34})
# Questionnaire columns of the new-entrant levels.
A8_COLUMNS = {"PRIMARY": 17, "LOWER SECONDARY": 23}


def _female(offset: int) -> Callable[[dict], Column]:
    return lambda k: F.when(k["sex"] == "M", F.lit(0)).otherwise(F.lit(offset))


def _sector_row(k: dict) -> Column:
    return F.when(k["sector"].isin("Public", "PUBLIC"), F.lit(17)).otherwise(F.lit(18))


@dataclass(frozen=True)
class Sheet:
    """How one questionnaire sheet counts profile rows and places them.

    ``keep`` selects profile rows; ``keys`` are the tidy output columns as
    expressions over the profile; ``label`` names the key that picks the
    layout column; ``row`` and ``col`` compute the cell from the key values
    (``col`` None means the layout decides). ``rollup`` counts each row under
    every label of :func:`rollup_labels` instead of its own. ``levels`` names
    the enrolment level columns the sheet reads.
    """

    name: str
    keep: Callable[[], Column]
    keys: Callable[[], dict]
    label: str
    row: Callable[[dict], Column]
    col: Callable[[dict], Column] | None = None
    rollup: bool = False
    levels: tuple[str, ...] = ()

    def counts(self, profile: DataFrame) -> DataFrame:
        """Tidy counts ``year, *keys, n`` (only n > 0)."""
        keys = self.keys()
        p = profile.where(self.keep()).select(
            "year", *[e.alias(k) for k, e in keys.items()], "rows")
        if self.rollup:
            p = p.withColumn(self.label, F.explode(rollup_labels(self.label)))
        out = p.groupBy("year", *keys).agg(F.sum("rows").cast("long").alias("n"))
        return out.where(c("n") > 0)

    def placements(self, prefix: str) -> tuple[dict, Column]:
        """The sheet's key columns (named ``prefix`` + key) and the array of
        ``(sheet, label, row, fixed_col)`` a profile row lands in, built on
        those columns; the array is null when the sheet does not count the row."""
        keys = {f"{prefix}{k}": e for k, e in self.keys().items()}
        k = {name[len(prefix):]: c(name) for name in keys}
        row = self.row(k).cast("int")
        fixed = (self.col(k) if self.col else F.lit(None)).cast("int")

        def cell(label: Column) -> Column:
            return F.struct(F.lit(self.name).alias("sheet"), label.alias("label"),
                            row.alias("row"), fixed.alias("fixed_col"))

        own = F.array(cell(k[self.label]))
        if not self.rollup:
            return keys, F.when(self.keep(), own)
        level = k[self.label]
        cases = None
        for name, labels in ROLLUP_LABELS.items():
            arr = F.array(*[cell(F.lit(x)) for x in labels])
            cases = F.when(level == name, arr) if cases is None else cases.when(level == name, arr)
        return keys, F.when(self.keep(), cases.otherwise(own))


def place_profile(profile: DataFrame, sheets: tuple[Sheet, ...]) -> DataFrame:
    """Counts of several sheets as ``year, sheet, label, row, fixed_col, n``.

    Each profile row is expanded into the cells it lands in on every sheet,
    so all sheets come from one pass over the profile (one scan of the facts).
    """
    keys, arrays = {}, []
    for i, sheet in enumerate(sheets):
        k, arr = sheet.placements(f"_s{i}_")
        keys.update(k)
        arrays.append(arr)
    with_keys = profile.select("year", "rows", *[e.alias(n) for n, e in keys.items()],
                               *[c(x) for x in KEEP_COLUMNS if x in profile.columns])
    # One array of cells per sheet, null when the sheet skips the row.
    cells = F.flatten(F.filter(F.array(*arrays), lambda a: a.isNotNull()))
    exploded = with_keys.select("year", F.explode(cells).alias("cell"), "rows")
    out = exploded.groupBy("year", "cell.sheet", "cell.label", "cell.row", "cell.fixed_col") \
        .agg(F.sum("rows").cast("long").alias("n"))
    return out


def _a7_col(k: dict) -> Column:
    base = F.lit(14) + (k["class"] * 3).cast("int")
    return F.when(k["level"] == "ISCED 3", F.lit(68)) \
        .when(k["level"] == "ISCED 2", base + 9).otherwise(base)


def _a8_col(k: dict) -> Column:
    expr = None
    for level, col in A8_COLUMNS.items():
        expr = F.when(k["level"] == level, F.lit(col)) if expr is None \
            else expr.when(k["level"] == level, F.lit(col))
    return expr


A2 = Sheet(
    "A2",
    levels=("level",),
    keep=lambda: c("gender").isNotNull() & c("level").isNotNull(),
    keys=lambda: {"level": c("level"), "sector": c("sector"), "sex": c("sex")},
    label="level",
    row=lambda k: _sector_row(k) + _female(4)(k),
)

A3 = Sheet(
    "A3",
    levels=("level",),
    keep=lambda: c("gender").isNotNull() & c("level").isNotNull() & c("age").isNotNull(),
    keys=lambda: {"level": c("level"), "age_band": A3_BANDS.band("age"), "sex": c("sex")},
    label="level",
    row=lambda k: A3_ROWS.row(k["age_band"]) + _female(29)(k),
)

A5 = Sheet(
    "A5",
    keep=lambda: c("class_name").contains("Class ") & (c("class") <= 6)
    & c("gender").isin("M", "F"),
    keys=lambda: {"grade": grade_label("class_name"), "age_band": A5_BANDS.band("age"),
                  "sex": c("gender")},
    label="grade",
    row=lambda k: A5_ROWS.row(k["age_band"]) + _female(26)(k),
)

A6 = Sheet(
    "A6",
    keep=lambda: c("class_name").contains("Class ") & (c("class") >= 7)
    & c("gender").isin("M", "F"),
    keys=lambda: {"grade": rebased_grade("class"), "age_band": A6_BANDS.band("age"),
                  "sex": c("gender")},
    label="grade",
    row=lambda k: A6_ROWS.row(k["age_band"]) + _female(20)(k),
)

A7 = Sheet(
    "A7",
    levels=("broad_level",),
    keep=lambda: (c("status") == "R") & c("broad_level").isNotNull() & c("gender").isNotNull(),
    keys=lambda: {"level": c("broad_level"),
                  "class": F.when(c("broad_level") != "ISCED 3", c("class")),
                  "sex": c("sex")},
    label="level",
    row=lambda k: F.lit(17) + _female(1)(k),
    col=_a7_col,
)

A8 = Sheet(
    "A8",
    levels=("entrant_level",),
    keep=lambda: (c("status") == "N") & c("entrant_level").isNotNull() & c("gender").isNotNull(),
    keys=lambda: {"level": c("entrant_level"), "age_band": A8_BANDS.band("age"), "sex": c("sex")},
    label="level",
    row=lambda k: A8_ROWS.row(k["age_band"]) + _female(20)(k),
    col=_a8_col,
)

A10 = Sheet(
    "A10",
    keep=lambda: strict_sex("gender").isNotNull() & c("level").isNotNull()
    & strict_sector("school_type").isNotNull(),
    keys=lambda: {"label": c("level"), "sector": strict_sector("school_type"),
                  "sex": strict_sex("gender")},
    label="label",
    row=lambda k: _sector_row(k) + _female(4)(k),
    rollup=True,
)

A12 = Sheet(
    "A12",
    keep=lambda: (c("teaching_qual") == "Y") & c("gender").isNotNull() & c("level").isNotNull(),
    keys=lambda: {"label": c("level"),
                  "sex": F.when(c("gender") == "M", "M").otherwise("F")},
    label="label",
    row=lambda k: F.lit(17) + _female(1)(k),
    rollup=True,
)

ENROLMENT_SHEETS = (A2, A3, A5, A6, A7, A8)
TEACHER_SHEETS = (A10, A12)


def _enrol(enrolments: DataFrame, year: int | None, sheet: Sheet | None = None) -> DataFrame:
    return enrolment_rows(for_year(enrolments, year), sheet.levels if sheet else None)


def _teach(assignments: DataFrame, staff: DataFrame, schools: DataFrame | None,
           year: int | None) -> DataFrame:
    return teacher_profile(assignment_profile(for_year(assignments, year)), staff, schools)


def a2_students_by_sector(enrolments: DataFrame, year: int) -> DataFrame:
    """Sheet A2: students by ISCED level, sector ('Public'/'Private') and sex.

    Rows with null gender, then rows with no level, are left out (the
    rejected-rows report counts them). Columns ``level, sector, sex, n``.
    """
    return A2.counts(_enrol(enrolments, year, A2)).drop("year")


def a3_students_by_age(enrolments: DataFrame, year: int) -> DataFrame:
    """Sheet A3: students by level, age band and sex (null gender, no level,
    null age left out). Columns ``level, age_band, sex, n``."""
    return A3.counts(_enrol(enrolments, year, A3)).drop("year")


def a5_primary_by_age_grade(enrolments: DataFrame, year: int) -> DataFrame:
    """Sheet A5: regular classes up to 6 by grade, age band and sex.

    The same counts as laying out the age-wise table: rows whose trimmed
    class name contains 'Class ', M and F only. Columns ``grade, age_band, sex, n``.
    """
    return A5.counts(_enrol(enrolments, year, A5)).drop("year")


def a6_lower_secondary_by_age_grade(enrolments: DataFrame, year: int) -> DataFrame:
    """Sheet A6: regular classes from 7 up (no upper limit), renumbered so
    class 7 is 'Grade 1'. Columns ``grade, age_band, sex, n``."""
    return A6.counts(_enrol(enrolments, year, A6)).drop("year")


def a7_repeaters(enrolments: DataFrame, year: int) -> DataFrame:
    """Sheet A7: repeaters by broad level, class and sex; ISCED 3 is one total
    with null class. Columns ``level, class, sex, n``."""
    return A7.counts(_enrol(enrolments, year, A7)).drop("year")


def a8_new_entrants(enrolments: DataFrame, year: int) -> DataFrame:
    """Sheet A8: new entrants to primary or lower secondary by age band and
    sex. Columns ``level, age_band, sex, n``."""
    return A8.counts(_enrol(enrolments, year, A8)).drop("year")


def a10_teachers_by_sector(assignments: DataFrame, staff: DataFrame, schools: DataFrame,
                           year: int) -> DataFrame:
    """Sheet A10: teaching assignments (not people) by level label, sector and
    sex. Secondary levels also count under overlapping subtotals; only staff
    recorded as M or F count; no teacher level or no sector is left out.
    Columns ``label, sector, sex, n``."""
    return A10.counts(_teach(assignments, staff, schools, year)).drop("year")


def a12_qualified_teachers(assignments: DataFrame, staff: DataFrame, year: int) -> DataFrame:
    """Sheet A12: assignments of qualified teachers by level label and sex,
    with the same overlapping subtotals. Columns ``label, sex, n``."""
    return A12.counts(_teach(assignments, staff, None, year)).drop("year")


# Output column of the A3 cross-tab for each student level.
A3_CROSSTAB_COLUMNS = {
    "ISCED 02": "isced_02",
    "ISCED 1": "isced_1",
    "ISCED 24": "isced_24",
    "ISCED 25": "isced_25",
    "ISCED 34": "isced_34",
    "ISCED 35": "isced_35",
}


def a3_crosstab(enrolments: DataFrame, year: int) -> DataFrame:
    """Sheet A3 as laid out on the questionnaire: (age band, sex) rows, levels as columns."""
    return crosstab(a3_students_by_age(enrolments, year), ["age_band", "sex"], "level",
                    A3_CROSSTAB_COLUMNS)


def agewise_enrolment(enrolments: DataFrame, year: int) -> DataFrame:
    """Male and female counts per class, trimmed class name and age text of one year.

    Every row of the year forms a group (null class, name or age included,
    null age written 'N/A'); genders other than M and F count in neither.
    """
    p = _enrol(enrolments, year, A5).withColumn("age", age_text("age"))
    return p.groupBy("class", "class_name", "age").agg(
        F.sum(F.when(c("gender") == "M", c("rows")).otherwise(0)).cast("long").alias("male"),
        F.sum(F.when(c("gender") == "F", c("rows")).otherwise(0)).cast("long").alias("female"))


def agewise_counts(agewise: DataFrame) -> DataFrame:
    """Counts of sheets A5 and A6 from ready-made age-wise lines (year, class,
    class_name, age, male, female), as ``year, sheet, label, row, fixed_col, n``.

    Every line counts, repeated ones each time; a null count is none.
    """
    named = agewise.withColumn("class_name", trimmed("class_name")).where(c("class_name").contains("Class "))
    per_line = []
    for sheet, own, grade, bands in ((A5, c("class") <= 6, grade_label("class_name"), A5_BANDS),
                                     (A6, c("class") >= 7, rebased_grade("class"), A6_BANDS)):
        key = {"age_band": bands.band("age"), "sex": c("sex")}
        per_line.append((own, F.struct(F.lit(sheet.name).alias("sheet"), grade.alias("label"),
                                       sheet.row(key).cast("int").alias("row"))))
    (is_a5, a5), (is_a6, a6) = per_line
    lines = unpivot_sex(named.withColumn("age", parse_age("age")), ["year", "class", "class_name", "age"])
    placed = lines.select("year", F.when(is_a5, a5).when(is_a6, a6).alias("cell"), "n").where("cell is not null")
    return accumulate(placed.select("year", "cell.*", F.lit(None).cast("int").alias("fixed_col"), "n"),
                      "year", "sheet", "label", "row", "fixed_col").where("n <> 0")
