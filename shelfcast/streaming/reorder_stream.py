"""Streaming watch over the running month: when an item's sales overtake its forecast.

Daily sale files are read as a Structured Streaming source. Spark keeps the
units of every pair and day as checkpointed state, so a restart counts nothing
twice and a late row corrects its own day. Each micro-batch writes the totals
that it changed; the newest total of a day is the valid one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast import config as C
from shelfcast.functions.dates import parse_sale_date
from shelfcast.operators.cleaning import clean_sales
from shelfcast.operators.forecasts import latest_model_forecasts
from shelfcast.queries.sql_common import CLOSED_MONTH, LATEST_CLOSED, SALE_DATE_SQL
from shelfcast.session import job_dir, materialize
from shelfcast.sources.tables import read_table, table_path
from shelfcast.streaming.monthly_stream import FILES_PER_BATCH, read_sales_stream

DAY_TOTALS = "shop_id long, item_id long, day date, units double, batch long"
#: First day of the month after the history.
WATCHED_MONTH = date(2018, 11, 1)


def start_day_totals(spark: SparkSession, source: str, out: str, month: date, files_per_batch: int = FILES_PER_BATCH,
                     schema=None):
    """Start the totals of every pair and day of ``month`` from Parquet files at ``source`` into ``out``.

    Returns the running query, which processes everything available and stops;
    started again, it goes on where it stopped. The state holds one number for
    each pair and day with sales, whatever the number of rows.
    """
    spark.createDataFrame([], DAY_TOTALS).drop("batch").write.mode("ignore").parquet(f"{out}/days/batch=-1")
    sales = clean_sales(read_sales_stream(spark, source, files_per_batch, schema))
    totals = sales.withColumn("day", parse_sale_date("date")).where(F.trunc("day", "month") == F.lit(month)).groupBy(
        *C.PAIR, "day").agg(F.sum("item_cnt_day").alias("units"))

    def write_changed(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/days/batch={batch_id}")

    return (totals.writeStream.outputMode("update").option("checkpointLocation", f"{out}/checkpoint")
            .foreachBatch(write_changed).trigger(availableNow=True).start())


def read_day_totals(spark: SparkSession, out: str) -> DataFrame:
    """Units of each pair and day as the stream has counted them so far."""
    return spark.read.schema(DAY_TOTALS).parquet(f"{out}/days").groupBy(*C.PAIR, "day").agg(
        F.max_by("units", "batch").alias("units"))


def reorder_alerts(forecasts: DataFrame, days: DataFrame) -> DataFrame:
    """Per forecast item: ``forecast``, ``units`` sold so far and ``overtaken_on``, the day that passed the forecast.

    Only sales of forecast pairs count. The day is null while the forecast
    holds, and stays if returns lower the sum later on.
    """
    by_day = days.join(forecasts, list(C.PAIR), "left_semi").groupBy(C.ITEM, "day").agg(F.sum("units").alias("units"))
    so_far = F.sum("units").over(Window.partitionBy(C.ITEM).orderBy("day"))
    items = forecasts.groupBy(C.ITEM).agg(F.sum("yhat").alias("forecast"))
    above = F.round("so_far", 6) > F.round("forecast", 6)
    return items.join(by_day.withColumn("so_far", so_far), C.ITEM, "left").groupBy(C.ITEM).agg(
        F.first("forecast").alias("forecast"), F.coalesce(F.sum("units"), F.lit(0.0)).alias("units"),
        F.min(F.when(above, F.col("day"))).alias("overtaken_on"))


def reorder_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the running month's sales that no earlier call has read, and write which items to reorder since when."""
    source = table_path(data_dir, "month_34_sales")
    out = job_dir(spark, "reorder_watch", [source], DAY_TOTALS, grows=True)
    start_day_totals(spark, source, out, WATCHED_MONTH).awaitTermination()
    forecasts = latest_model_forecasts(read_table(spark, data_dir, "month_34_forecasts")).where(
        "model = 'hurdle_gbt' and yhat is not null")
    return materialize(reorder_alerts(forecasts, read_day_totals(spark, out)), "reorder_alerts")


REORDER_ALERT_STREAM_SQL = f"""WITH {CLOSED_MONTH}, {LATEST_CLOSED},
f AS (SELECT shop_id, item_id, yhat FROM latest_34 WHERE model = 'hurdle_gbt' AND yhat IS NOT NULL),
items AS (SELECT item_id, sum(yhat) AS forecast FROM f GROUP BY 1),
sold AS (SELECT item_id, {SALE_DATE_SQL} AS day, item_cnt_day FROM clean_34 SEMI JOIN f USING (shop_id, item_id)),
days AS (SELECT item_id, day, sum(item_cnt_day) AS units FROM sold
         WHERE day BETWEEN DATE '2018-11-01' AND DATE '2018-11-30' GROUP BY 1, 2),
running AS (SELECT *, sum(units) OVER (PARTITION BY item_id ORDER BY day) AS so_far FROM days)
SELECT i.item_id, forecast, coalesce(sum(units), 0.0) AS units,
       min(day) FILTER (WHERE round(so_far, 6) > round(forecast, 6)) AS overtaken_on
FROM items i LEFT JOIN running r USING (item_id) GROUP BY 1, 2"""
