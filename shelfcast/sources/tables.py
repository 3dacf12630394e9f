"""Readers of the workload's input tables.

Parquet inputs are read with only the columns a job needs: Catalyst prunes the
scan to them and pushes filters into it. CSV inputs (the delivery format of
daily sales and requests) are read as text with trimmed header names, so the
same parsing and cleaning apply to both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DAILY_SALES = "daily_sales"
REQUESTS = "forecast_requests"
MODEL_FORECASTS = "model_forecasts"


#: What the columns of the input tables hold.
MEANINGS = {
    DAILY_SALES: {
        "date": "Day of the sale as delivered text, normally dd.mm.yyyy",
        "date_block_num": "Month of the sale, counted from 0 for January 2016",
        "shop_id": "Shop that sold the item",
        "item_id": "Item sold",
        "item_price": "Price of one unit as delivered decimal text",
        "item_cnt_day": "Units sold as delivered decimal text; negative for returned units",
        "loaded_at": "Time at which the record was loaded",
    },
    REQUESTS: {
        "ID": "Number of the request, under which its forecast is delivered",
        "shop_id": "Shop to forecast for; null if the request is malformed",
        "item_id": "Item to forecast; null if the request is malformed",
    },
    MODEL_FORECASTS: {
        "forecast_id": "Number of the issued forecast",
        "model": "Model that made the forecast, in varying spelling",
        "date_block_num": "Month that is forecast",
        "shop_id": "Shop that is forecast",
        "item_id": "Item that is forecast",
        "p_sale": "Probability that the pair sells in the month; null for one-stage models",
        "units_if_sale": "Units expected if the pair sells; null for one-stage models",
        "yhat": "Forecast units of the month",
        "created_at": "Time at which the forecast was issued; of several for a key the latest holds",
    },
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_described(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table whose columns carry their meaning as the comment of the schema's metadata."""
    table = read_table(spark, data_dir, name)
    return table.select(*[F.col(f"`{c}`").alias(c, metadata={"comment": MEANINGS.get(name, {}).get(c, c)})
                          for c in table.columns])


def read_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw daily sale records: date, month index, ids, price and units as text, load time."""
    return read_table(spark, data_dir, DAILY_SALES)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast requests: ``ID, shop_id, item_id``; a pair may repeat, a key may be null."""
    return read_table(spark, data_dir, REQUESTS)


def read_model_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored forecasts of earlier model runs, restatements included."""
    return read_table(spark, data_dir, MODEL_FORECASTS)


def read_item_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item_id`` and ``category_id`` of items with a known category, each item once."""
    rows = read_table(spark, data_dir, "item_categories").where("category_id is not null")
    return rows.groupBy("item_id").agg(F.min("category_id").alias("category_id"))


def read_shop_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """``shop_id`` and ``city`` of shops with a known city, trimmed and lower-cased, each shop once."""
    city = F.lower(F.trim("city"))
    rows = read_table(spark, data_dir, "shop_cities").select("shop_id", city.alias("city")).where("city <> ''")
    return rows.groupBy("shop_id").agg(F.min("city").alias("city"))


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip white space around column names (delivered headers carry it)."""
    return df.toDF(*[c.strip() for c in df.columns])


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read comma-separated text with a header, every column as a string, names trimmed."""
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return trim_headers(df)


def parse_id(name: str) -> Column:
    """An id from text such as ``17`` or ``17.0``; text that is no number becomes null.

    Only ids written with a fraction go through a double, which is exact up to 2^53.
    """
    text = F.trim(name)
    return F.coalesce(text.try_cast("bigint"), text.try_cast("double").try_cast("bigint")).alias(name)


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Daily sales delivered as CSV, typed like the Parquet table (price and units stay text)."""
    df = read_csv_text(spark, path)
    return df.select(
        F.col("date"),
        F.trim("date_block_num").try_cast("double").try_cast("int").alias("date_block_num"),
        parse_id("shop_id"),
        parse_id("item_id"),
        F.col("item_price"),
        F.col("item_cnt_day"),
        *([F.col("loaded_at").try_cast("timestamp").alias("loaded_at")] if "loaded_at" in df.columns else []),
    )


def read_requests_csv(spark: SparkSession, path: str) -> DataFrame:
    """Forecast requests delivered as CSV; malformed ids become null, rows are kept."""
    df = read_csv_text(spark, path)
    return df.select(
        *[parse_id(c) for c in ("ID", "shop_id", "item_id")]
    )
