"""Previous-month context statistics: chain-wide, per item and per shop.

Each statistic describes exactly one month m and is keyed to m + 1, the month
whose features may use it. They are computed over every observed monthly row,
requested or not, before anything is restricted to the forecast requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import config as C


def _next_month():
    return (F.col(C.MONTH) + F.lit(1)).cast("int").alias(C.MONTH)


def global_context(monthly: DataFrame) -> DataFrame:
    """Per month: mean and sum of clipped demand and the number of observed pairs, keyed m + 1."""
    return monthly.groupBy(C.MONTH).agg(
        F.avg(C.TARGET).alias("global_mean"),
        F.sum(C.TARGET).alias("global_sum"),
        F.count(F.lit(1)).alias("global_pairs"),
    ).select(_next_month(), "global_mean", "global_sum", "global_pairs")


def item_context(monthly: DataFrame) -> DataFrame:
    """Per (month, item): mean demand, shops with a row and mean of monthly mean prices, keyed m + 1.

    ``monthly`` is unique on (month, shop, item), so counting rows counts
    distinct shops without a distinct aggregate.
    """
    return monthly.groupBy(C.MONTH, C.ITEM).agg(
        F.avg(C.TARGET).alias("item_mean"),
        F.count(F.lit(1)).alias("item_shops"),
        F.avg(C.PRICE_MEAN).alias("item_price_mean"),
    ).select(_next_month(), C.ITEM, "item_mean", "item_shops", "item_price_mean")


def shop_context(monthly: DataFrame) -> DataFrame:
    """Per (month, shop): mean demand and items with a row, keyed m + 1."""
    return monthly.groupBy(C.MONTH, C.SHOP).agg(
        F.avg(C.TARGET).alias("shop_mean"),
        F.count(F.lit(1)).alias("shop_items"),
    ).select(_next_month(), C.SHOP, "shop_mean", "shop_items")


def group_context(monthly: DataFrame, id_col: str, groups: DataFrame, group_col: str, name: str) -> DataFrame:
    """Per (month, group of ids): mean demand and row count, keyed m + 1.

    ``groups`` gives each id its group; rows of ids without one are left out.
    Rows are summed per id first, so a hot id joins its group as one row a month.
    """
    by_id = monthly.groupBy(C.MONTH, id_col).agg(F.sum(C.TARGET).alias("_sum"), F.count("*").alias("_n"))
    return by_id.join(groups, id_col).groupBy(C.MONTH, group_col).agg(
        (F.sum("_sum") / F.sum("_n")).alias(f"{name}_mean"), F.sum("_n").alias(f"{name}_pairs"),
    ).select(_next_month(), group_col, f"{name}_mean", f"{name}_pairs")


def by_month_map(df: DataFrame, keys: list[str], value_cols: list[str], name: str) -> DataFrame:
    """Fold rows keyed (month, *keys) into one row per key with a month -> values map.

    A map holds at most one entry per month of history, so its size is bounded
    by the history length, not by the data volume.
    """
    entry = F.struct(F.col(C.MONTH), F.struct(*[F.col(c) for c in value_cols]))
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    return grouped.agg(F.map_from_entries(F.collect_list(entry)).alias(name))
