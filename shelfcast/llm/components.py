"""Connected components of links between integers, in one task or over a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import materialize, remove_made


def link_groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each of ``n`` indices over the links a[i]-b[i]."""
    root = np.arange(n)
    while True:
        smaller = root.copy()
        np.minimum.at(smaller, a, root[b])
        np.minimum.at(smaller, b, root[a])
        smaller = smaller[smaller]
        if (smaller == root).all():
            return root
        root = smaller


def _star(links: DataFrame, keep_smaller: bool) -> DataFrame:
    """Move each node's links to the smallest node it knows.

    The large star moves links to greater neighbours, the small star those to
    smaller ones. Both keep what is connected to what.
    """
    if keep_smaller:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        smallest = around.groupBy("a").agg(F.min("b").alias("m"))
    else:
        around = links.union(links.select("b", "a"))
        smallest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        around = around.where("b > a")
    moved = around.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if keep_smaller:
        moved = moved.union(smallest.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of links (a, b).

    Alternates large and small stars until nothing moves; the links then form
    one star around the smallest node of each component. Each round's links are
    written to the shared work folder, which cuts the lineage, and those of the
    round before are removed. Hot nodes are spread by Spark's skewed joins.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = materialize(links.where("a <> b"), "links")
    before = None
    while (seen := state(now)) != before:
        before = seen
        following = materialize(_star(_star(now, keep_smaller=False), keep_smaller=True), "links")
        remove_made(now)
        now = following
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
