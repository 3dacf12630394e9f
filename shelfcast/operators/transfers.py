"""Moves of stock between shops, from those with a surplus of an item to those that lack it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import config as C


def stock_transfers(gaps: DataFrame) -> DataFrame:
    """Units of each item to move from one shop to another: ``item_id``, ``from_shop``, ``to_shop``, ``units``.

    ``gaps`` has one row per pair with ``gap``, the stock above (or, negative,
    below) its target. A shop gives the whole units of its surplus and asks for
    what it lacks, rounded up. Givers and takers of an item queue by units, most
    first, ties by the smaller shop, and are served in that order.

    Both queues are laid along one line of units. A giver and a taker meet where
    their stretches overlap, so each item gives fewer moves than it has shops,
    and no shop is compared with all others.
    """
    gives = F.col("gap") > 0
    units = F.when(gives, F.floor("gap")).otherwise(F.ceil(-F.col("gap"))).cast("long")
    shops = gaps.select(C.SHOP, C.ITEM, gives.alias("_gives"), units.alias("_units")).where("_units > 0").repartition(C.ITEM)
    queue = Window.partitionBy(C.ITEM, "_gives").orderBy(F.desc("_units"), C.SHOP).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    of_item = Window.partitionBy(C.ITEM)
    total = lambda side: F.coalesce(F.sum(F.when(side, F.col("_units"))).over(of_item), F.lit(0))
    placed = shops.withColumn("_start", F.sum("_units").over(queue) - F.col("_units")).withColumn(
        "_end", F.least(total(F.col("_gives")), total(~F.col("_gives"))))
    along = Window.partitionBy(C.ITEM).orderBy("_start", "_gives")
    current = lambda side: F.last(F.when(side, F.col(C.SHOP)), ignorenulls=True).over(along.rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    until = F.least(F.coalesce(F.lead("_start").over(along), F.col("_end")), F.col("_end"))
    return placed.select(C.ITEM, current(F.col("_gives")).alias("from_shop"), current(~F.col("_gives")).alias("to_shop"),
                         (until - F.col("_start")).alias("units")).where("units > 0")
