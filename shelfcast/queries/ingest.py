"""Ingestion queries: validate and store raw inputs, and keep monthly demand up to date.

Each ``*_SQL`` constant states in DuckDB SQL what the query of the same name
returns; the tests compare both.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import config as C
from shelfcast.operators import incremental as inc
from shelfcast.functions.dates import parse_sale_date
from shelfcast.functions.numeric import parse_decimal
from shelfcast.operators.cleaning import KEPT, rejection_rule
from shelfcast.queries import common
from shelfcast.queries.sql_common import CLEAN_SALES, MONTHLY, SALE_DATE_SQL
from shelfcast.session import job_dir, run_dir
from shelfcast.sources.tables import table_path

CLEAN_COLUMNS = ("sale_date", C.MONTH, C.SHOP, C.ITEM, "item_price", "item_cnt_day", "loaded_at")
RAW_COLUMNS = ("date", C.MONTH, C.SHOP, C.ITEM, "item_price", "item_cnt_day", "loaded_at")


def store_daily_sales(sales: DataFrame, path: str) -> None:
    """Type and validate raw daily sales in one pass and write them by outcome.

    ``status=clean`` holds typed clean rows; ``status=quarantine`` holds the
    raw row with the first failing rule as ``reason``. Writing both from one
    projection costs a single scan; overwriting makes a rerun give the same
    tables.
    """
    price, units = parse_decimal("item_price"), parse_decimal("item_cnt_day")
    typed = sales.select(
        *[F.col(c).alias(f"raw_{c}") for c in ("date", "item_price", "item_cnt_day")],
        C.MONTH, C.SHOP, C.ITEM, "loaded_at",
        price.alias("item_price"), units.alias("item_cnt_day"),
    )
    rule = rejection_rule()
    out = typed.select(
        "*",
        parse_sale_date("raw_date").alias("sale_date"),
        rule.alias("reason"),
        F.when(rule == F.lit(KEPT), F.lit("clean")).otherwise(F.lit("quarantine")).alias("status"),
    )
    out.write.mode("overwrite").partitionBy("status").parquet(path)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/status=clean").select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    q = spark.read.parquet(f"{path}/status=quarantine")
    return q.select(F.col("raw_date").alias("date"), C.MONTH, C.SHOP, C.ITEM,
                    F.col("raw_item_price").alias("item_price"), F.col("raw_item_cnt_day").alias("item_cnt_day"),
                    "loaded_at", "reason")


def ingest_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clean daily sales (quarantine written beside them), read back from storage."""
    path = run_dir(spark, "daily_sales")
    store_daily_sales(common.sales(spark, data_dir), path)
    return read_clean(spark, path)


INGEST_DAILY_SALES_SQL = f"""WITH {CLEAN_SALES}
SELECT {SALE_DATE_SQL} AS sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day, loaded_at
FROM clean"""


def validate_requests(requests: DataFrame) -> DataFrame:
    """Every request with flags for a malformed key and for repeating an earlier request's pair.

    The first request of a pair is found by aggregation (min ID per pair,
    combined partially) and joined back, so a much-repeated pair is never
    gathered into one sorted window.
    """
    keyed = requests.where(F.col(C.SHOP).isNotNull() & F.col(C.ITEM).isNotNull())
    first = keyed.groupBy(*C.PAIR).agg(F.min("ID").alias("_first"))
    joined = requests.join(first, list(C.PAIR), "left")
    malformed = F.col(C.SHOP).isNull() | F.col(C.ITEM).isNull()
    return joined.select(
        "ID", C.SHOP, C.ITEM, malformed.alias("malformed"),
        (~malformed & (F.col("ID") > F.col("_first"))).alias("repeated_pair"),
    )


def ingest_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated requests, all kept, written as a table and read back."""
    path = run_dir(spark, "requests")
    validate_requests(common.requests(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


INGEST_FORECAST_REQUESTS_SQL = """SELECT ID, shop_id, item_id, (shop_id IS NULL OR item_id IS NULL) AS malformed,
       coalesce(shop_id IS NOT NULL AND item_id IS NOT NULL
                AND ID > min(ID) OVER (PARTITION BY shop_id, item_id), false) AS repeated_pair
FROM forecast_requests"""


def upsert_monthly_demand(spark: SparkSession, data_dir: str, runs: int = 4) -> DataFrame:
    """Merge the sales loaded since the last call into the stored monthly demand, and return the stored table.

    The first call finds no store and takes the whole table, in ``runs`` runs
    of about equal size by load time; the last run takes everything left.
    """
    sales = common.sales(spark, data_dir)
    store = job_dir(spark, "monthly_store", [table_path(data_dir, "daily_sales")], inc.COMMIT_SCHEMA, grows=True)
    if inc.last_commit(spark, store):
        inc.merge_new_sales(spark, sales, store)
        return inc.stored_monthly_demand(spark, store)
    secs = F.col("loaded_at").cast("double")
    qs = [i / runs for i in range(1, runs)]
    cuts = sales.agg(F.percentile_approx(secs, qs, 10000).alias("c")).first()["c"] or []
    for cut in sorted(set(cuts)):
        inc.merge_new_sales(spark, sales, store, up_to=datetime.fromtimestamp(cut, tz=timezone.utc))
    inc.merge_new_sales(spark, sales, store)
    return inc.stored_monthly_demand(spark, store)


UPSERT_MONTHLY_DEMAND_SQL = f"""WITH {MONTHLY}
SELECT date_block_num, shop_id, item_id, item_cnt_month, price_mean, n_rows FROM monthly"""
