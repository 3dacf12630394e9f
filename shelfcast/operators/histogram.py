"""Equal-width histograms with every bin listed, optionally per group.

Bins span [min, max] of the values (widened by 0.5 each way when min = max);
bins are closed on the left and the last bin is also closed on the right.
The work is two aggregations: a range per group (one row per group) and a
count per (group, bin) with partial aggregation, so no value list is ever
gathered in one place. Empty bins come from a generated bin list, not data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.quantiles import quantile_array
from shelfcast.session import materialize


def _value(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def histogram(df: DataFrame, value: Column | str, bins: int, by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Counts of non-null ``value`` in ``bins`` equal-width bins per group.

    Returns ``*by, bin, lower, upper, n`` with one row per bin 0..bins-1 of
    every group that has values.
    """
    by = list(by)
    vals = df.select(*by, _value(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    grouped = vals.groupBy(*by) if by else vals.groupBy()
    rng = grouped.agg(F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    same = F.col("_min") == F.col("_max")
    rng = rng.select(
        *by,
        F.when(same, F.col("_min") - F.lit(0.5)).otherwise(F.col("_min")).alias("_lo"),
        F.when(same, F.col("_max") + F.lit(0.5)).otherwise(F.col("_max")).alias("_hi"),
    )
    if by:
        # One range row per group, written so that Spark knows its size.
        binned = vals.join(materialize(rng, "histogram_ranges"), by)
        lo, hi = F.col("_lo"), F.col("_hi")
    else:
        # A global range is a pair of scalar subqueries, evaluated once.
        binned = vals
        lo, hi = rng.select("_lo").scalar(), rng.select("_hi").scalar()
    nb = F.lit(float(bins))

    def edge(i: Column, lo: Column, hi: Column) -> Column:
        # i-th edge, the last one exactly the upper bound.
        step = (hi - lo) / nb
        return F.when(i >= F.lit(bins), hi).otherwise(i.cast("double") * step + lo)

    raw = F.floor((F.col("_v") - lo) * (nb / (hi - lo))).cast("int")
    raw = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    b = F.col("_b")
    # Correct floating-point rounding against the reported edges.
    fixed = (
        F.when(F.col("_v") < edge(b, lo, hi), b - F.lit(1))
        .when((F.col("_v") >= edge(b + F.lit(1), lo, hi)) & (b < F.lit(bins - 1)), b + F.lit(1))
        .otherwise(b)
    )
    counts = (
        binned.withColumn("_b", raw)
        .select(*by, fixed.alias("bin"))
        .groupBy(*by, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = rng.select(*by, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    glo, ghi = F.col("_lo"), F.col("_hi")
    return grid.join(counts, [*by, "bin"], "left").select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin"), glo, ghi).alias("lower"),
        edge(F.col("bin") + F.lit(1), glo, ghi).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def exact_quantiles(df: DataFrame, value: str, qs: tuple[float, ...], names: tuple[str, ...],
                    by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Exact interpolated quantiles per group, one column per quantile; null where there are no values."""
    by = list(by)
    found = quantile_array(df, value, qs, by=by)
    groups = df.select(*by).distinct() if by else df.sparkSession.range(1).select()
    out = groups.join(found, [groups[c].eqNullSafe(found[c]) for c in by], "left") if by else groups.join(found, how="left")
    return out.select(*[groups[c] for c in by], *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_quantiles(df: DataFrame, value: str, qs: tuple[float, ...], names: tuple[str, ...],
                     by: tuple[str, ...] | list[str] = (), accuracy: int = 10000) -> DataFrame:
    """Quantiles from a fixed-size sketch: returned values' ranks are within n / accuracy."""
    by = list(by)
    grouped = df.groupBy(*by) if by else df.groupBy()
    arr = F.percentile_approx(F.col(value).cast("double"), [float(q) for q in qs], accuracy)
    out = grouped.agg(arr.alias("_q"))
    return out.select(*by, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])
