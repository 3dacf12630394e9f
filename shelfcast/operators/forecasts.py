"""Stored forecasts: resolving restatements and pairing forecasts with actual demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import config as C
from shelfcast.functions.numeric import clip, nan_to_null

FORECAST_KEY = ("model", C.MONTH, C.SHOP, C.ITEM)


def normalise_model(c: str = "model"):
    """Model labels are compared trimmed and lower-cased."""
    return F.lower(F.trim(F.col(c)))


def latest_model_forecasts(forecasts: DataFrame) -> DataFrame:
    """One current forecast per (model, month, shop, item).

    The valid row of a restated key is the one with the latest ``created_at``,
    ties broken by the larger ``forecast_id``. This is a plain aggregation
    (max of a struct ordered by those two fields), so Spark combines it
    partially before the shuffle, with no sort of whole groups.
    """
    latest = forecasts.groupBy(normalise_model().alias("model"), C.MONTH, C.SHOP, C.ITEM).agg(
        F.max(F.struct("created_at", "forecast_id", "p_sale", "units_if_sale", "yhat")).alias("_r")
    )
    return latest.select(
        "model", C.MONTH, C.SHOP, C.ITEM,
        F.col("_r.forecast_id").alias("forecast_id"),
        F.col("_r.p_sale").alias("p_sale"),
        F.col("_r.units_if_sale").alias("units_if_sale"),
        nan_to_null("_r.yhat").alias("yhat"),
        F.col("_r.created_at").alias("created_at"),
    )


def actuals(monthly: DataFrame) -> DataFrame:
    """Actual clipped demand keyed by (month, shop, item)."""
    return monthly.select(C.MONTH, C.SHOP, C.ITEM, F.col(C.TARGET).alias("y"))


def scored_rows(latest: DataFrame, monthly: DataFrame, with_lag1: bool = False) -> DataFrame:
    """Current forecasts with a usable ``yhat`` and the actual demand ``y`` (0 without sales).

    With ``with_lag1`` the pair's demand of the previous month is added as
    ``lag1`` (0 without sales), the naive last-month forecast.
    """
    rows = latest.where(F.col("yhat").isNotNull()).join(actuals(monthly), [C.MONTH, C.SHOP, C.ITEM], "left")
    rows = rows.withColumn("y", F.coalesce(F.col("y"), F.lit(0.0)))
    if with_lag1:
        prev = monthly.select(
            (F.col(C.MONTH) + F.lit(1)).cast("int").alias(C.MONTH), C.SHOP, C.ITEM, F.col(C.TARGET).alias("lag1"))
        rows = rows.join(prev, [C.MONTH, C.SHOP, C.ITEM], "left").withColumn(
            "lag1", F.coalesce(F.col("lag1"), F.lit(0.0)))
    return rows


def pairs_scored_by_all(latest: DataFrame, month: int, models: tuple[str, ...]) -> DataFrame:
    """Pairs of a month forecast (with usable yhat) by every listed model, one column per model.

    A pivot on a fixed, listed set of models: one aggregation per pair.
    """
    rows = latest.where((F.col(C.MONTH) == F.lit(month)) & F.col("yhat").isNotNull()
                        & F.col("model").isin(*models))
    wide = rows.groupBy(*C.PAIR).pivot("model", list(models)).agg(F.first("yhat"))
    cond = None
    for m in models:
        c = F.col(f"`{m}`").isNotNull()
        cond = c if cond is None else cond & c
    return wide.where(cond)


def forecast_for_requests(requests: DataFrame, scores: DataFrame, value: str = "yhat",
                          out: str = C.TARGET) -> DataFrame:
    """Every request with its pair's score clipped to [0, 20]; 0 when there is none.

    ``scores`` must be unique per (shop_id, item_id). Requests are never
    dropped: a malformed key or an unscored pair forecasts 0.
    """
    s = scores.select(*C.PAIR, F.col(value).alias("_score"))
    joined = requests.join(s, list(C.PAIR), "left")
    return joined.select(
        F.col("ID"),
        clip(F.coalesce(nan_to_null("_score"), F.lit(0.0)), C.CLIP_LO, C.CLIP_HI).alias(out),
    )
