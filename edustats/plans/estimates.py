"""Complete tables of students by age and sex, with nobody left as unknown."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edustats.functions.age import A3_BANDS, census_age
from edustats.functions.codes import normalize_code, report_sex
from edustats.functions.levels import isced_level

CHANGE = 1e-12  # of an estimate, relative to all rows, at which it counts as settled
ATTRIBUTES = ["sex", "age_band"]


def shared_out(known: np.ndarray, unknown: np.ndarray, fits: np.ndarray) -> np.ndarray:
    """Estimates that agree with themselves: each group's known count plus its part
    of every unknown one, shared among the groups it fits in proportion to the
    estimates. ``fits`` has a row for each unknown count and a column for each group.

    Every round of proportional fitting brings the estimates closer to the only
    ones with that property.
    """
    estimate = known.astype(float)
    while True:
        weights = fits * estimate
        new = known + (unknown / weights.sum(1)) @ weights
        if np.abs(new - estimate).max() <= CHANGE * new.sum():
            return new
        estimate = new


def _complete(counts: pd.DataFrame) -> pd.DataFrame:
    """The finished table of one year and level; at most as many rows as there are
    sexes and age bands."""
    whole = counts[ATTRIBUTES].notna().all(axis=1)
    groups, rest = counts[whole], counts[~whole]
    fits = np.ones((len(rest), len(groups)))
    for name in ATTRIBUTES:
        value = rest[name].to_numpy()[:, None]
        fits *= pd.isna(value) | (value == groups[name].to_numpy())
    alone = ~fits.any(axis=1)
    estimate = shared_out(groups.n.to_numpy(), rest.n.to_numpy()[~alone], fits[~alone]) if len(groups) else []
    return pd.concat([groups.assign(n_known=groups.n, n_est=estimate),
                      rest[alone].assign(n_known=0, n_est=rest.n[alone].astype(float))]).drop(columns="n")


def complete_age_sex_table(enrolments: DataFrame) -> DataFrame:
    """``year, level, sex, age_band, n_known, n_est``: students of every level by sex
    and age band, rows that lack either being spread over the groups they may
    belong to. Rows that fit no known group stay together, with nulls for what
    is not known of them."""
    counts = enrolments.select("year", isced_level("class", "student").alias("level"),
                               report_sex(normalize_code("gender")).alias("sex"),
                               A3_BANDS.band(census_age("dob", "year")).alias("age_band")) \
        .where("level is not null").groupBy("year", "level", *ATTRIBUTES).agg(F.count("*").alias("n"))
    return counts.groupBy("year", "level").applyInPandas(
        _complete, "year int, level string, sex string, age_band string, n_known long, n_est double")
