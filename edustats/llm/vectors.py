"""Vectors that point almost the same way: int8 products with error bounds.

Vectors are scaled to unit length and rounded to 8-bit integers. The length of
what rounding takes off bounds the error of every product of two of them, so
one integer product decides most pairs for certain; only pairs whose bounds
contain the threshold are computed in full precision. The vectors are dealt
into blocks, and each task compares two blocks.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edustats.llm.graph import components, smallest_reachable
from edustats.llm.tables import read_table, store

BLOCK_ROWS = 4096
LEAST_BLOCKS = 12  # so that small tables also use several tasks


def quantised(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as small integers, the step of each, and the length of its
    rounding error. The integers are held as floats, whose products of them
    are exact up to 1000 dimensions."""
    step = np.abs(rows).max(axis=1, keepdims=True) / 127
    whole = np.rint(rows / step)
    return whole.astype(np.float32), step.ravel(), np.linalg.norm(rows - whole * step, axis=1)


def linked(one: np.ndarray, two: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all pairs of unit vectors with a product of ``threshold`` or more.

    With x = q + e, the product x.y differs from q.r by e.y + q.f, which is at
    most |e| + |q| |f| for unit vectors, and |q| is at most 1 + |e|.
    """
    (a, step_a, lost_a), (b, step_b, lost_b) = quantised(one), quantised(two)
    i, j = [], []
    for begin in range(0, len(a), 512):
        part = slice(begin, begin + 512)
        about = (a[part] @ b.T) * step_a[part, None] * step_b
        error = lost_a[part, None] + (1 + lost_a[part, None]) * lost_b + 1e-9
        sure = about - error >= threshold
        x, y = np.nonzero((about + error >= threshold) & ~sure)
        for k in range(0, len(x), 1 << 16):
            at = slice(k, k + (1 << 16))
            sure[x[at], y[at]] = np.einsum("nd,nd->n", one[begin + x[at]], two[y[at]]) >= threshold
        x, y = np.nonzero(sure)
        i.append(x + begin)
        j.append(y)
    return np.concatenate(i), np.concatenate(j)


def near_vectors(vectors: DataFrame, threshold: float = 0.95, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """One row per vector: ``key, n_links, component_id, kept``.

    Two vectors are linked when their cosine is ``threshold`` or more.
    ``component_id`` is the smallest key reachable over links, and the vector
    with that key is kept. Vectors that are null, empty or zero, or hold a
    null, infinite or undefined number have no links; nor do vectors of
    different lengths with each other. Equal vectors are compared once for
    all their rows, so repeated rows are linked, and only the row count
    decides how many.
    """
    items = vectors.select(F.col(f"`{key}`").alias(key), F.col(f"`{vector}`").cast("array<double>").alias("v"))
    usable = F.expr("size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
                    " and exists(v, x -> x <> 0)")
    items = items.withColumn("form", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("v")))
    items = store(items, "vectors")
    forms = items.where("form is not null").groupBy("form") \
        .agg(F.count("*").alias("times"), F.min(key).alias("low"), F.first("v").alias("v"))
    forms = store(forms, "forms")
    blocks = max(LEAST_BLOCKS, ceil(forms.count() / BLOCK_ROWS))
    block = F.pmod(F.xxhash64("form"), F.lit(blocks)).cast("int")
    # Each block meets every other one, and itself, in one task.
    dealt = forms.withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
        .select("form", "times", "v", "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, same in rows.groupby(rows.v.map(len)):
            first = (same.own == same.a).to_numpy()
            v = np.stack(same.v.to_numpy()).astype(float)
            v /= np.abs(v).max(axis=1, keepdims=True)
            v /= np.linalg.norm(v, axis=1, keepdims=True)
            ids, times = same.form.to_numpy(), same.times.to_numpy()
            one = np.flatnonzero(first)
            two = one if first.all() and same.a.iloc[0] == same.b.iloc[0] else np.flatnonzero(~first)
            if not len(one) or not len(two):
                continue
            i, j = linked(v[one], v[two], threshold)
            i, j = one[i], two[j]
            links = np.bincount(i, times[j], len(ids))
            if one is not two:
                links += np.bincount(j, times[i], len(ids))
            least = smallest_reachable(i, j, len(ids))
            some = np.flatnonzero(links)
            found.append(pd.DataFrame({"form": ids[some], "links": links[some].astype("int64"), "to": ids[least[some]]}))
        return pd.concat(found) if found else pd.DataFrame({"form": [], "links": [], "to": []}).astype("int64")

    tiles = store(dealt.groupBy("a", "b").applyInPandas(compare, "form long, links long, to long"), "tiles")
    groups = components(tiles.select("form", "to"))
    counts = tiles.groupBy("form").agg(F.sum("links").alias("links"))
    forms = forms.drop("v").join(counts, "form", "left") \
        .join(groups.withColumnRenamed("node", "form"), "form", "left") \
        .withColumn("component", F.coalesce("component", "form"))
    lows = forms.groupBy("component").agg(F.min("low").alias("component_id"))
    forms = forms.join(lows, "component").select("form", "component_id", (F.coalesce("links", "times") - 1).alias("links"))
    return items.drop("v").join(forms, "form", "left").select(
        key, F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", key).alias("component_id")) \
        .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near copies and its group."""
    return near_vectors(read_table(spark, folder, "embeddings"))
