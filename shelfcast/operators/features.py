"""Leak-free series features of the dense panel.

Every feature of month t reads only months before t. Because the panel is
dense (one row per pair and month), "n rows back" is "n months back", so all
series features are window expressions over one window specification,
partitioned by pair and ordered by month. Spark evaluates them in a single
Window operator per task, and unused ones are pruned by the optimizer.
Months before 0 count as zero demand, and rolling means always divide by the
full window length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import config as C
from shelfcast.functions.dates import calendar_month, calendar_year, month_cos, month_sin

def _series():
    """The series window: one partition per pair, ordered by month."""
    return Window.partitionBy(*C.PAIR).orderBy(C.MONTH)


def _past():
    return _series().rowsBetween(Window.unboundedPreceding, -1)


def _last(n: int):
    return _series().rowsBetween(-n, -1)


def _y() -> Column:
    return F.col(C.TARGET)


def _sold() -> Column:
    return F.when(_y() > F.lit(0.0), F.lit(1))


def calendar_columns(t: str = C.MONTH) -> dict[str, Column]:
    month = calendar_month(t)
    return {
        "month": month,
        "year": calendar_year(t),
        "month_sin": month_sin(month),
        "month_cos": month_cos(month),
    }


def lag_columns(lags=C.LAGS) -> dict[str, Column]:
    """``cnt_lag_n``: demand n months earlier, 0 before the series starts."""
    return {f"cnt_lag_{n}": F.lag(_y(), n, 0.0).over(_series()).cast("double") for n in lags}


def window_sum(n: int) -> Column:
    return F.coalesce(F.sum(_y()).over(_last(n)), F.lit(0.0))


def window_selling_months(n: int) -> Column:
    return F.count(_sold()).over(_last(n)).cast("int")


def rolling_columns(n: int) -> dict[str, Column]:
    """Sum, mean, population deviation, max and selling-month count over months t-n..t-1."""
    s = window_sum(n)
    sq = F.coalesce(F.sum(_y() * _y()).over(_last(n)), F.lit(0.0))
    mean = s / F.lit(float(n))
    var = sq / F.lit(float(n)) - mean * mean
    return {
        f"sum_{n}": s,
        f"mean_{n}": mean,
        f"std_{n}": F.sqrt(F.greatest(var, F.lit(0.0))),
        f"max_{n}": F.coalesce(F.max(_y()).over(_last(n)), F.lit(0.0)),
        f"nz_{n}": window_selling_months(n),
    }


def any_sale_flag(n: int) -> Column:
    """1 if any of the previous n months sold, else 0."""
    return F.least(window_selling_months(n), F.lit(1)).cast("int")


def recency_column(never: int = C.NEVER_SOLD_RECENCY) -> Column:
    """Months since the latest earlier month with a sale; ``never`` if none, capped there."""
    last_sale = F.max(F.when(_y() > F.lit(0.0), F.col(C.MONTH))).over(_past())
    return F.least(F.coalesce(F.col(C.MONTH) - last_sale, F.lit(never)), F.lit(never)).cast("int")


def cumulative_columns() -> dict[str, Column]:
    sold_before = F.count(_sold()).over(_past()).cast("int")
    units_before = F.coalesce(F.sum(_y()).over(_past()), F.lit(0.0))
    return {
        "sold_cum_lag1": sold_before,
        "never_sold_before": (sold_before == F.lit(0)).cast("int"),
        "log_sales_cum_lag1": F.log1p(units_before),
    }


def log_price(price: Column, cap: Column) -> Column:
    """ln(1 + price clipped to [0, cap]); a null price stays null."""
    bounded = F.when(price < F.lit(0.0), F.lit(0.0)).when(price > cap, cap).otherwise(price)
    return F.log1p(bounded)


def last_known_log_price(cap: Column) -> Column:
    """Backward as-of lookup: the latest observed log price strictly before month t."""
    obs = F.when(F.col(C.PRICE_MEAN).isNotNull(), log_price(F.col(C.PRICE_MEAN), cap))
    return F.last(obs, ignorenulls=True).over(_past())


def price_columns(cap: Column) -> dict[str, Column]:
    """Filled last log price, item mean log price of last month, their gap and a missing flag.

    Needs ``item_price_mean`` from the context (0 when the item had no rows).
    """
    raw_last = last_known_log_price(cap)
    item_lp = log_price(F.coalesce(F.col("item_price_mean"), F.lit(0.0)), cap)
    filled = F.coalesce(raw_last, item_lp)
    return {
        "log_price_last": filled,
        "item_log_price_mean": item_lp,
        "price_gap_item": filled - item_lp,
        "price_missing_last": raw_last.isNull().cast("int"),
    }


def cap_log_prices(features: DataFrame, cap: float) -> DataFrame:
    """Features whose prices were not capped, as ``cap`` would have made them.

    Logarithms keep the order of prices, so capping them afterwards is the same.
    """
    top = F.lit(math.log1p(cap))
    capped = features.withColumns({c: F.least(c, top) for c in ("log_price_last", "item_log_price_mean")})
    return capped.withColumn("price_gap_item", F.col("log_price_last") - F.col("item_log_price_mean"))


def intermittency_columns(any_count: bool = False) -> dict[str, Column]:
    """Selling rate, mean size of selling months and mean interval over six months.

    ``any_count`` replaces the count of selling months by a 0/1 any-sale flag,
    which reproduces feature tables built with that convention.
    """
    nz = (any_sale_flag(6) if any_count else window_selling_months(6)).cast("double")
    s = window_sum(6)
    return {
        "rate_6": nz / F.lit(6.0),
        "mean_nonzero_6": s / (nz + F.lit(C.EPS)),
        "interval_6": F.lit(6.0) / (nz + F.lit(C.EPS)),
    }


def activity_columns() -> dict[str, Column]:
    return {
        "active_1": (F.lag(_y(), 1, 0.0).over(_series()) > F.lit(0.0)).cast("int"),
        "dead_6": (window_selling_months(6) == F.lit(0)).cast("int"),
    }


def trend_columns() -> dict[str, Column]:
    l1 = F.lag(_y(), 1, 0.0).over(_series())
    l3 = F.lag(_y(), 3, 0.0).over(_series())
    l12 = F.lag(_y(), 12, 0.0).over(_series())
    return {
        "trend_1_3": l1 - l3,
        "trend_1_12": l1 - l12,
        "ratio_1_12": l1 / (l12 + F.lit(C.EPS)),
    }


def feature_columns(cap: Column, any_count: bool = False) -> dict[str, Column]:
    """All 47 model features as named columns (the panel must carry context statistics)."""
    cols: dict[str, Column] = {
        C.MONTH: F.col(C.MONTH),
        **calendar_columns(),
        C.SHOP: F.col(C.SHOP),
        C.ITEM: F.col(C.ITEM),
        **{c: F.col(c) for c in ("global_mean", "global_sum", "global_pairs",
                                 "item_mean", "item_shops", "shop_mean", "shop_items")},
        **price_columns(cap),
        **lag_columns(),
        **rolling_columns(3),
        **rolling_columns(6),
        **intermittency_columns(any_count),
        **activity_columns(),
        "recency": recency_column(),
        **trend_columns(),
        **cumulative_columns(),
    }
    if any_count:
        cols["nz_6"] = any_sale_flag(6)
    return {name: cols[name] for name in C.FEATURE_COLS}


def with_features(panel: DataFrame, cap: Column, any_count: bool = False) -> DataFrame:
    """The 47 features in model order (keys among them) and the label ``item_cnt_month``."""
    feats = feature_columns(cap, any_count)
    return panel.select(*[c.alias(n) for n, c in feats.items()], F.col(C.TARGET))
