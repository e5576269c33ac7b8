"""Helpers for graphs of linked rows: inside a task, and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edustats.llm.tables import store


def smallest_reachable(left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """For nodes 0..count-1 and links ``left[i] - right[i]``: the smallest
    node that each can reach."""
    label = np.arange(count)
    while len(left):
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    return label


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id.

    ``links`` has two columns of ids; direction, repeats, self-links and nulls
    do not matter. Returns ``node, component`` for ids with at least one link
    to another id. Alternates two steps until nothing changes: connect a
    node's larger neighbours to its smallest one, then its smaller neighbours.
    The links stay distributed, and every round is written to shared storage.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")) \
        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct()
    edges = store(edges, "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")) \
            .select("u", F.least("u", "m").alias("m"))
        larger = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .distinct()
        larger = store(larger, "links")
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(low, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = store(smaller.union(low.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
