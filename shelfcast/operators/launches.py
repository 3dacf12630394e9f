"""Forecasts for items without any history, from how earlier items of their category started."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import config as C


def forecast_new_items(monthly: DataFrame, pairs: DataFrame, categories: DataFrame) -> DataFrame:
    """First-month forecast of every pair in ``pairs`` whose item has no row in ``monthly``.

    A launch is an item first sold after month 0; those of month 0 may be older.
    The forecast is the mean demand in the pair's shop in the first month of the
    launches of the item's category, 0 for a launch that this shop did not sell.
    Without a category, or without launches in it, all launches are averaged.
    ``n_launches`` is their number; without any, it and the forecast are 0.
    """
    seen = monthly.groupBy(C.ITEM).agg(F.min(C.MONTH).alias(C.MONTH))
    launches = seen.where(F.col(C.MONTH) > 0).join(categories, C.ITEM, "left")
    first_month = monthly.join(launches, [C.ITEM, C.MONTH])
    # The group null holds all launches, uncategorised ones included.
    groups = F.explode(F.array_distinct(F.array(F.col("category_id"), F.lit(None)))).alias("_group")
    counts = launches.select(groups).groupBy("_group").agg(F.count("*").alias("n_launches"))
    sold = first_month.select(groups, C.SHOP, C.TARGET).groupBy("_group", C.SHOP).agg(F.sum(C.TARGET).alias("_sold"))
    new = pairs.join(seen, C.ITEM, "left_anti").join(categories, C.ITEM, "left")
    known = counts.where("_group is not null").select(F.col("_group").alias("category_id"), F.col("_group").alias("_known"))
    grouped = new.join(known, "category_id", "left")
    same = F.col("_known").eqNullSafe(F.col("_group"))
    return grouped.join(counts, same, "left").drop("_group").join(
        sold.withColumnRenamed(C.SHOP, "_shop"), same & (F.col(C.SHOP) == F.col("_shop")), "left").select(
        C.SHOP, C.ITEM, "category_id", F.coalesce("n_launches", F.lit(0)).cast("long").alias("n_launches"),
        F.coalesce(F.col("_sold") / F.col("n_launches"), F.lit(0.0)).alias("forecast"))
