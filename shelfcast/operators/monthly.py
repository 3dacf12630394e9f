"""Monthly roll-ups of daily sales.

The roll-up is the first shuffle of every job: Spark aggregates partially in
the scan stage (map-side combine), so only one partial row per (month, shop,
item) and input partition crosses the network. A hot item sold in every shop
is spread over its (month, shop) groups and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import config as C
from shelfcast.functions.numeric import clip, parse_decimal
from shelfcast.operators.cleaning import clean_sales

GROUP = (C.MONTH, C.SHOP, C.ITEM)


def monthly_demand(clean: DataFrame, with_counts: bool = False) -> DataFrame:
    """Per (month, shop, item) with clean rows: clipped unit sum and plain mean price.

    Units are summed first and clipped after, so returns net out; a month that
    nets to zero or less is still an observed row, with demand 0.
    """
    aggs = [
        F.sum("item_cnt_day").alias("_units"),
        F.avg("item_price").alias(C.PRICE_MEAN),
    ]
    if with_counts:
        aggs.append(F.count(F.lit(1)).alias("n_rows"))
    out = clean.groupBy(*GROUP).agg(*aggs)
    cols = [*GROUP, clip("_units", C.CLIP_LO, C.CLIP_HI).alias(C.TARGET), C.PRICE_MEAN]
    if with_counts:
        cols.append("n_rows")
    return out.select(*cols)


def monthly_from_raw(sales: DataFrame, with_counts: bool = False) -> DataFrame:
    """Clean raw daily sales, then roll them up to monthly demand."""
    return monthly_demand(clean_sales(sales), with_counts=with_counts)


def monthly_raw(sales: DataFrame) -> DataFrame:
    """Profiling roll-up with no range filter.

    Rows need only their three keys. Missing units count as 0 and missing
    prices are skipped; ``item_cnt_month`` is the raw sum and
    ``item_cnt_month_clip`` that sum clipped to [0, 20].
    """
    keyed = sales.where(
        F.col(C.MONTH).isNotNull() & F.col(C.SHOP).isNotNull() & F.col(C.ITEM).isNotNull()
    )
    out = keyed.groupBy(*GROUP).agg(
        F.sum(F.coalesce(parse_decimal("item_cnt_day"), F.lit(0.0))).alias(C.TARGET),
        F.avg(parse_decimal("item_price")).alias(C.PRICE_MEAN),
    )
    return out.select(
        *GROUP, C.TARGET,
        clip(C.TARGET, C.CLIP_LO, C.CLIP_HI).alias("item_cnt_month_clip"),
        C.PRICE_MEAN,
    )


def forecast_horizon(monthly: DataFrame) -> DataFrame:
    """One row: the last labelled month ``max_block`` and ``test_block = max_block + 1``.

    Raises a clear error when the input has no rows (nothing to forecast from).
    The aggregate is a global max with partial aggregation, so only one value
    per partition reaches the final task.
    """
    out = monthly.agg(F.max(C.MONTH).alias("max_block"))
    out = out.select(
        F.col("max_block").cast("int").alias("max_block"),
        (F.col("max_block") + F.lit(1)).cast("int").alias("test_block"),
    )
    return out


def horizon_values(monthly: DataFrame) -> tuple[int, int]:
    """The horizon as Python integers (one aggregated row reaches the driver)."""
    row = forecast_horizon(monthly).first()
    if row is None or row["max_block"] is None:
        raise ValueError("No clean daily sales rows: cannot find the last labelled month.")
    return int(row["max_block"]), int(row["test_block"])
