"""Forecast accuracy measures over any table with actual ``y`` and forecast ``yhat``.

All measures are aggregations grouped by the caller's keys (model, month),
computed with partial aggregation; quantile bins use exact quantiles found by
bracketed selection, so no group's forecasts are gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import config as C
from shelfcast.operators.context import by_month_map
from shelfcast.operators.histogram import histogram
from shelfcast.operators.profiling import demand_pattern
from shelfcast.session import materialize
from shelfcast.operators.quantiles import quantile_array


def _res():
    return F.col("y") - F.col("yhat")


def accuracy(df: DataFrame, by=("model", C.MONTH)) -> DataFrame:
    """Rows, RMSE and bias (mean of y - yhat; positive means under-forecast) per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col("yhat") - F.col("y"), 2))).alias("rmse"),
        F.avg(_res()).alias("bias"),
    )


def rmse(df: DataFrame, by=("model", C.MONTH)) -> DataFrame:
    return accuracy(df, by).select(*by, "n", "rmse")


def bias(df: DataFrame, by=("model", C.MONTH)) -> DataFrame:
    return accuracy(df, by).select(*by, "n", "bias")


def residual_sigma(df: DataFrame, by=("model", C.MONTH)) -> DataFrame:
    """Population standard deviation of residuals per group."""
    return df.groupBy(*by).agg(F.stddev_pop(_res()).alias("sigma"))


def residual_histogram(df: DataFrame, bins: int = 80, by=("model",)) -> DataFrame:
    return histogram(df.withColumn("_res", _res()), "_res", bins, by=by)


def rmse_by_demand_class(latest: DataFrame, monthly: DataFrame) -> DataFrame:
    """Per model, month and demand class: forecasts, their error, and the error of last month's demand.

    A pair's class is that of its months before the forecast month. Its history
    joins each forecast as one map of months, from which the class and both
    demands are read.
    """
    history = by_month_map(monthly, list(C.PAIR), [C.TARGET], "_history")
    rows = latest.where(F.col("yhat").isNotNull()).join(history, list(C.PAIR), "left")
    demand = lambda month: F.coalesce(F.try_element_at("_history", month)[C.TARGET], F.lit(0.0))
    sold = F.filter(F.map_entries("_history"), lambda e: (e["key"] < F.col(C.MONTH)) & (e["value"][C.TARGET] > 0))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    rows = rows.select(
        "model", C.MONTH, "yhat", demand(F.col(C.MONTH)).alias("y"), demand(F.col(C.MONTH) - 1).alias("lag1"),
        F.array_min(F.transform(sold, lambda e: e["key"])).alias("first"),
        F.transform(sold, lambda e: e["value"][C.TARGET]).alias("sizes"))
    # Null without a selling month.
    mean = total(F.col("sizes")) / F.nullif(F.size("sizes"), F.lit(0))
    rows = rows.withColumn("mean", mean)
    spread = total(F.transform("sizes", lambda x: F.pow(x - F.col("mean"), F.lit(2)))) / F.nullif(F.size("sizes"), F.lit(0))
    interval = (F.col(C.MONTH) - F.col("first")) / F.nullif(F.size("sizes"), F.lit(0))
    error = lambda c: F.sqrt(F.avg(F.pow(F.col("y") - F.col(c), F.lit(2))))
    return rows.groupBy("model", C.MONTH, demand_pattern(interval, spread / F.pow("mean", F.lit(2))).alias("demand_class")).agg(
        F.count("*").alias("n"), error("yhat").alias("rmse"), error("lag1").alias("rmse_lag1"))


def rollup_by_group(rows: DataFrame, categories: DataFrame, cities: DataFrame) -> DataFrame:
    """Rows, forecast and actual units per category and city, per category, per city and in total.

    A row of an unknown category or city counts in a null group of its level, so
    each level adds up to the total.
    """
    # Units are summed per pair's groups first, so the levels are built from few rows.
    by_item = rows.join(categories, C.ITEM, "left").join(cities, C.SHOP, "left").groupBy("category_id", "city").agg(
        F.count("*").alias("n"), F.sum("yhat").alias("forecast"), F.sum("y").alias("actual"))
    level = F.element_at(F.array(*map(F.lit, ("category_city", "category", "city", "total"))), (F.grouping_id() + 1).cast("int"))
    return by_item.cube("category_id", "city").agg(
        level.alias("level"), F.sum("n").alias("n"), F.sum("forecast").alias("forecast"), F.sum("actual").alias("actual")
    ).select("level", "category_id", "city", "n", "forecast", "actual").where("n > 0")


def decile_calibration(df: DataFrame, by=("model", C.MONTH), bins: int = 10) -> DataFrame:
    """Mean actual against mean forecast in value bins of the forecast.

    Edges are the distinct interpolated 0, 1/bins, ..., 1 quantiles of yhat per
    group. Bin k holds (edge k, edge k+1], the first bin also its lower edge,
    so ties share a bin and there may be fewer bins than asked; a constant
    forecast is one bin. Rows with a null y or yhat are dropped first.
    """
    by = list(by)
    rows = df.where(F.col("y").isNotNull() & F.col("yhat").isNotNull())
    qs = [i / bins for i in range(bins + 1)]
    edges = quantile_array(rows, "yhat", qs, by=by).select(*by, F.array_distinct("_q").alias("_e"))
    # Inner edges decide the bin: the count of inner edges strictly below yhat.
    edges = edges.select(
        *by, "_e",
        F.when(F.size("_e") > F.lit(2), F.slice("_e", 2, F.size("_e") - F.lit(2)))
        .otherwise(F.array().cast("array<double>")).alias("_inner"),
    )
    edges = materialize(edges, "decile_edges")
    binned = rows.join(edges, by).select(
        *by, "y", "yhat",
        F.size(F.filter("_inner", lambda e: e < F.col("yhat"))).alias("bin"),
    )
    stats = binned.groupBy(*by, "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("y_mean"), F.avg("yhat").alias("yhat_mean"))
    nbins = F.greatest(F.size("_e") - F.lit(1), F.lit(1))
    grid = edges.select(*by, "_e", F.explode(F.sequence(F.lit(0), nbins - F.lit(1))).alias("bin"))
    last = F.size("_e") - F.lit(1)
    return grid.join(stats, [*by, "bin"], "left").select(
        *by, F.col("bin").cast("int"),
        F.element_at("_e", F.col("bin") + F.lit(1)).alias("lower"),
        F.element_at("_e", F.least(F.col("bin") + F.lit(2), last + F.lit(1))).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "y_mean", "yhat_mean",
    )


def tail_report(df: DataFrame, by=("model", C.MONTH), thresholds=C.TAIL_THRESHOLDS) -> DataFrame:
    """How forecasts track peaks: per threshold, rows with y >= thr, mean y and mean yhat.

    The thresholds are evaluated as conditional aggregates in one pass and
    unpivoted afterwards; the sets overlap and an empty set has null means.
    """
    rows = df.where(F.col("y").isNotNull() & F.col("yhat").isNotNull())
    aggs = []
    for i, thr in enumerate(thresholds):
        hit = F.col("y") >= F.lit(float(thr))
        aggs += [
            F.count_if(hit).alias(f"_n{i}"),
            F.avg(F.when(hit, F.col("y"))).alias(f"_y{i}"),
            F.avg(F.when(hit, F.col("yhat"))).alias(f"_p{i}"),
        ]
    wide = rows.groupBy(*by).agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(float(thr)).alias("thr"), F.col(f"_n{i}").alias("n"),
                 F.col(f"_y{i}").alias("mean_y"), F.col(f"_p{i}").alias("mean_yhat"))
        for i, thr in enumerate(thresholds)
    ])
    return wide.select(*by, F.inline(entries))


def unpivot_forecasts(df: DataFrame, forecast_cols: dict[str, str], keys=(C.SHOP, C.ITEM),
                      label: str = "forecast") -> DataFrame:
    """Wide forecast columns to long rows ``(*keys, label, y, yhat)``."""
    entries = F.array(*[F.struct(F.lit(name).alias(label), F.col(f"`{col}`").cast("double").alias("yhat"))
                        for name, col in forecast_cols.items()])
    return df.select(*keys, "y", F.inline(entries))
