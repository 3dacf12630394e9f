"""Exact interpolated quantiles that never gather a group's values in one task.

Spark's ``percentile`` merges a value -> count map per group in one task, so
its memory follows the number of distinct values: fine for small integer
demand, not for continuous prices or forecasts over a whole chain. This
operator returns the same numbers (the linear interpolation between the
values at 0-based ranks ``floor((n - 1) q)`` and the next) by selection:

1. Each group starts as one range from its least to its greatest value.
2. Rows inside a range are counted in at most ``cells`` equal-width cells, with
   partial aggregation. A range of few rows gets a cell per value instead.
3. The cells that hold a wanted rank are the next, narrower ranges, until each
   is a single value.

Every pass divides the width by ``cells``, so two or three passes are usual. No
task holds more than ``cells`` rows of a range, however many values it has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import materialize

DEFAULT_CELLS = 10_000
LARGEST = 1.7e308


def _cell(cells: int):
    """The cell of ``_v`` in ``_range``: grows with the value, and differs between both ends of the range."""
    v, lo, hi, largest = F.col("_v"), F.col("_range.lo"), F.col("_range.hi"), F.lit(LARGEST)
    from_lo = F.least(v, largest) / 2 - F.greatest(lo, -largest) / 2
    width = F.least(hi, largest) / 2 - F.greatest(lo, -largest) / 2
    own_cell = (F.abs(v) > largest) | (width == 0) | (F.col("_range.n") <= cells)
    return F.when(own_cell, v).otherwise(F.rint(from_lo / width * (cells - 1)))


def quantile_array(df: DataFrame, value: str, qs, by=(), cells: int = DEFAULT_CELLS) -> DataFrame:
    """One row per group with at least one value: ``by`` columns and ``_q``, the quantiles in order.

    Nulls and NaN are no values. ``df`` is read once per pass.
    """
    by = list(by)
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    rank = [(F.col("n") - 1) * F.lit(float(q)) for q in qs]
    ranks = F.array_distinct(F.array(*[f(r).cast("long") for r in rank for f in (F.floor, F.ceil)]))
    ranges = vals.groupBy(*by).agg(F.count("*").alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi")).where(
        "n > 0").select(*by, F.col("n").alias("total"), "n", "lo", "hi", F.lit(0).cast("long").alias("below"), ranks.alias("ranks"))
    found = []
    while True:
        ranges = materialize(ranges, "quantile_ranges")
        found.append(ranges.where("lo = hi"))
        wide = ranges.where("lo < hi")
        if wide.isEmpty():
            break
        # A group has at most two ranges per quantile, so they travel as one array.
        wide = wide.groupBy(*by).agg(F.collect_list(F.struct("total", "n", "lo", "hi", "below", "ranks")).alias("_ranges"))
        if by:
            keys = [vals[c].eqNullSafe(wide[c]) for c in by]
            inside = vals.join(wide, keys).select(*[vals[c] for c in by], "_v", "_ranges")
        else:
            inside = vals.withColumn("_ranges", wide.scalar())
        inside = inside.select(*by, "_v", F.explode(F.filter(
            "_ranges", lambda r: F.col("_v").between(r["lo"], r["hi"]))).alias("_range"))
        counts = inside.groupBy(*by, "_range", _cell(cells).alias("_cell")).agg(
            F.count("*").alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi"))
        earlier = Window.partitionBy(*by, "_range").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("below", F.col("_range.below") + F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        ranges = counts.select(*by, "_range.total", "n", "lo", "hi", "below", F.filter(
            "_range.ranks", lambda r: (r >= F.col("below")) & (r < F.col("below") + F.col("n"))).alias("ranks")).where(
            F.size("ranks") > 0)
    at_rank = reduce(DataFrame.unionByName, found).select(*by, F.col("total").alias("n"), "lo", F.explode("ranks").alias("rank"))
    values = at_rank.groupBy(*by, "n").agg(F.map_from_entries(F.collect_list(F.struct("rank", "lo"))).alias("_at"))
    out = []
    for r in rank:
        low, high = F.col("_at")[F.floor(r).cast("long")], F.col("_at")[F.ceil(r).cast("long")]
        out.append(F.when(low == high, low).otherwise(low + (r - F.floor(r)) * (high - low)))
    return values.select(*by, F.array(*out).alias("_q"))
