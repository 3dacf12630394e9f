"""Profiling and demand-analytics queries over the raw daily sales.

Each ``*_SQL`` constant states in DuckDB SQL what the query of the same name
returns; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import profiling as prof
from shelfcast.queries import common
from shelfcast.queries.sql_common import RAW_MONTHLY, SALE_DATE_SQL, TYPED_SALES, histogram_sql, parse_decimal_sql
from shelfcast.sources.tables import DAILY_SALES, MODEL_FORECASTS, REQUESTS, read_described


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the raw sales: type name, non-null count and the table's row count."""
    return prof.table_summary(common.sales(spark, data_dir))


TABLE_SUMMARY_SQL = """SELECT * FROM (VALUES
  ('date', 'string', (SELECT count(date) FROM daily_sales)),
  ('date_block_num', 'int', (SELECT count(date_block_num) FROM daily_sales)),
  ('shop_id', 'bigint', (SELECT count(shop_id) FROM daily_sales)),
  ('item_id', 'bigint', (SELECT count(item_id) FROM daily_sales)),
  ('item_price', 'string', (SELECT count(item_price) FROM daily_sales)),
  ('item_cnt_day', 'string', (SELECT count(item_cnt_day) FROM daily_sales)),
  ('loaded_at', 'timestamp', (SELECT count(loaded_at) FROM daily_sales))
) t("column", data_type, non_null), (SELECT count(*) AS n_rows FROM daily_sales)"""


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, share of nulls and meaning of every column of the sales, the requests and the stored forecasts."""
    sales, requests, forecasts = (
        prof.data_dictionary(read_described(spark, data_dir, name), name) for name in (DAILY_SALES, REQUESTS, MODEL_FORECASTS))
    return sales.union(requests).union(forecasts)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent missing per raw sales column (blank text is missing), highest first."""
    return prof.null_profile(common.sales(spark, data_dir))


def _blank(c: str) -> str:
    return f"count(*) FILTER (WHERE {c} IS NULL OR trim({c}) = '')"


NULL_PROFILE_SQL = f"""SELECT "column", 100.0 * m / n AS pct_missing FROM (
  SELECT unnest(['date', 'date_block_num', 'shop_id', 'item_id', 'item_price', 'item_cnt_day', 'loaded_at']) AS "column",
         unnest([{_blank('date')}, count(*) FILTER (WHERE date_block_num IS NULL),
                 count(*) FILTER (WHERE shop_id IS NULL), count(*) FILTER (WHERE item_id IS NULL),
                 {_blank('item_price')}, {_blank('item_cnt_day')},
                 count(*) FILTER (WHERE loaded_at IS NULL)]) AS m,
         count(*) AS n
  FROM daily_sales)"""


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and missing count of the five numeric sales columns after parsing."""
    return prof.numeric_profile(common.sales(spark, data_dir))


NUMERIC_PROFILE_SQL = f"""WITH {TYPED_SALES}
SELECT 'date_block_num' AS "column", min(date_block_num)::DOUBLE AS min, max(date_block_num)::DOUBLE AS max,
       count(*) FILTER (WHERE date_block_num IS NULL) AS n_missing FROM typed
UNION ALL SELECT 'shop_id', min(shop_id)::DOUBLE, max(shop_id)::DOUBLE, count(*) FILTER (WHERE shop_id IS NULL) FROM typed
UNION ALL SELECT 'item_id', min(item_id)::DOUBLE, max(item_id)::DOUBLE, count(*) FILTER (WHERE item_id IS NULL) FROM typed
UNION ALL SELECT 'item_price', min(item_price), max(item_price), count(*) FILTER (WHERE item_price IS NULL) FROM typed
UNION ALL SELECT 'item_cnt_day', min(item_cnt_day), max(item_cnt_day), count(*) FILTER (WHERE item_cnt_day IS NULL)
FROM typed"""


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram of parsable prices in 100 bins."""
    return prof.price_histogram(common.sales(spark, data_dir))


PRICE_HISTOGRAM_SQL = "WITH " + histogram_sql(
    f"vals AS (SELECT {parse_decimal_sql('item_price')} AS v FROM daily_sales)", 100)


def capped_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price histogram after capping prices at their own 0.99 quantile."""
    return prof.capped_price_histogram(common.sales(spark, data_dir))


CAPPED_PRICE_HISTOGRAM_SQL = "WITH " + histogram_sql(
    f"""p AS (SELECT {parse_decimal_sql('item_price')} AS v FROM daily_sales),
cap AS (SELECT quantile_cont(v, 0.99) AS c FROM p WHERE v IS NOT NULL),
vals AS (SELECT least(v, (SELECT c FROM cap)) AS v FROM p WHERE v IS NOT NULL)""", 100)


def daily_units_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of parsable daily units clipped to -5..20 in 80 bins."""
    return prof.daily_units_histogram(common.sales(spark, data_dir))


DAILY_UNITS_HISTOGRAM_SQL = "WITH " + histogram_sql(
    f"""u AS (SELECT {parse_decimal_sql('item_cnt_day')} AS v FROM daily_sales),
vals AS (SELECT CASE WHEN v < -5 THEN -5.0 WHEN v > 20 THEN 20.0 ELSE v END AS v FROM u)""", 80)


def return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with parsable units, returns among them, and the return share."""
    return prof.return_rate(common.sales(spark, data_dir))


RETURN_RATE_SQL = f"""WITH {TYPED_SALES}
SELECT count(item_cnt_day) AS rows_with_units, count(*) FILTER (WHERE item_cnt_day < 0) AS returns,
       (count(*) FILTER (WHERE item_cnt_day < 0))::DOUBLE / count(item_cnt_day) AS return_rate
FROM typed"""


def time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date range of real sale dates, month-index range and number of distinct months."""
    return prof.time_coverage(common.sales(spark, data_dir))


TIME_COVERAGE_SQL = f"""SELECT min({SALE_DATE_SQL}) AS first_date, max({SALE_DATE_SQL}) AS last_date,
       min(date_block_num) AS first_block, max(date_block_num) AS last_block,
       count(DISTINCT date_block_num) AS n_blocks
FROM daily_sales"""


def rows_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per month index, dirty and repeated rows included."""
    return prof.rows_per_month(common.sales(spark, data_dir))


ROWS_PER_MONTH_SQL = """SELECT date_block_num, count(*) AS rows FROM daily_sales
WHERE date_block_num IS NOT NULL GROUP BY 1"""


def parse_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text with its parsed calendar date (null if invalid) and row count."""
    return prof.sale_date_parses(common.sales(spark, data_dir))


PARSE_SALE_DATES_SQL = f"""SELECT date, {SALE_DATE_SQL} AS sale_date, count(*) AS rows
FROM daily_sales WHERE date IS NOT NULL GROUP BY date"""


def monthly_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfiltered roll-up per month, shop and item with raw and clipped units and mean price."""
    return common.raw_monthly(spark, data_dir)


MONTHLY_RAW_SQL = f"""WITH {RAW_MONTHLY}
SELECT date_block_num, shop_id, item_id, y AS item_cnt_month, yc AS item_cnt_month_clip, price_mean
FROM raw_monthly"""


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: total clipped units and number of observed pairs."""
    return prof.monthly_activity(common.raw_monthly(spark, data_dir))


MONTHLY_ACTIVITY_SQL = f"""WITH {RAW_MONTHLY}
SELECT date_block_num, sum(yc) AS units, count(*) AS pairs FROM raw_monthly GROUP BY 1"""


def zero_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed monthly rows, those with zero clipped demand, and their share."""
    return prof.zero_share(common.raw_monthly(spark, data_dir))


ZERO_SHARE_SQL = f"""WITH {RAW_MONTHLY}
SELECT count(*) AS rows, count(*) FILTER (WHERE yc = 0) AS zero_rows,
       (count(*) FILTER (WHERE yc = 0))::DOUBLE / count(*) AS zero_share FROM raw_monthly"""


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pairs in sales history, in requests, and in both."""
    return prof.pair_counts(common.sales(spark, data_dir), common.requests(spark, data_dir))


PAIR_COUNTS_SQL = """WITH h AS (SELECT DISTINCT shop_id, item_id FROM daily_sales
                             WHERE date_block_num IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL),
r AS (SELECT DISTINCT shop_id, item_id FROM forecast_requests WHERE shop_id IS NOT NULL AND item_id IS NOT NULL)
SELECT (SELECT count(*) FROM h) AS history_pairs, (SELECT count(*) FROM r) AS requested_pairs,
       (SELECT count(*) FROM r JOIN h USING (shop_id, item_id)) AS requested_with_history"""


def approx_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct history and requested pairs."""
    return prof.approx_pair_counts(common.sales(spark, data_dir), common.requests(spark, data_dir))


def seasonality_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year by calendar-month totals and means of clipped monthly demand, empty cells 0."""
    return prof.seasonality_matrix(common.raw_monthly(spark, data_dir))


SEASONALITY_MATRIX_SQL = f"""WITH {RAW_MONTHLY},
cells AS (SELECT (date_block_num // 12)::INT AS year, (date_block_num % 12)::INT AS month,
                 sum(yc) AS s, avg(yc) AS m FROM raw_monthly GROUP BY 1, 2),
grid AS (SELECT y::INT AS year, mo::INT AS month
         FROM range((SELECT min(year) FROM cells), (SELECT max(year) FROM cells) + 1) a(y),
              range(0, 12) b(mo))
SELECT g.year, g.month, coalesce(c.s, 0.0) AS sum_yc, coalesce(c.m, 0.0) AS mean_yc
FROM grid g LEFT JOIN cells c USING (year, month)"""

_MONTHS_WITH_SALES = f"""{RAW_MONTHLY},
k AS (SELECT shop_id, item_id, count(*) FILTER (WHERE yc > 0) AS k FROM raw_monthly GROUP BY 1, 2)"""


def months_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles over observed pairs of their number of selling months."""
    return prof.months_with_sales(common.raw_monthly(spark, data_dir))


MONTHS_WITH_SALES_SQL = f"""WITH {_MONTHS_WITH_SALES}
SELECT quantile_cont(k, 0.5) AS q50, quantile_cont(k, 0.75) AS q75, quantile_cont(k, 0.9) AS q90,
       quantile_cont(k, 0.95) AS q95, quantile_cont(k, 0.99) AS q99 FROM k"""


def months_with_sales_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """40-bin histogram over observed pairs of their number of selling months."""
    return prof.months_with_sales_histogram(common.raw_monthly(spark, data_dir))


MONTHS_WITH_SALES_HISTOGRAM_SQL = "WITH " + histogram_sql(
    f"{_MONTHS_WITH_SALES},\nvals AS (SELECT k::DOUBLE AS v FROM k)", 40)


def pair_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per observed pair: its last selling month and months from the last observed month back to it."""
    return prof.pair_recency(common.raw_monthly(spark, data_dir))


PAIR_RECENCY_SQL = f"""WITH {RAW_MONTHLY},
p AS (SELECT shop_id, item_id, max(CASE WHEN yc > 0 THEN date_block_num END)::INT AS last_sale
      FROM raw_monthly GROUP BY 1, 2)
SELECT shop_id, item_id, last_sale,
       coalesce((SELECT max(date_block_num) FROM raw_monthly) - last_sale,
                (SELECT max(date_block_num) FROM raw_monthly) + 1)::INT AS recency
FROM p"""


def recency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed pairs by months since their last sale, 0 to 24 or more."""
    return prof.recency_histogram(common.raw_monthly(spark, data_dir))


RECENCY_HISTOGRAM_SQL = f"""WITH r AS ({PAIR_RECENCY_SQL})
SELECT g.recency::INT AS recency, count(r.recency) AS n
FROM (SELECT unnest(range(0, 25)) AS recency) g LEFT JOIN r ON g.recency = least(r.recency, 24) GROUP BY 1"""


def monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: median and upper quantiles of unclipped monthly pair demand."""
    return prof.monthly_quantiles(common.raw_monthly(spark, data_dir))


MONTHLY_QUANTILES_SQL = f"""WITH {RAW_MONTHLY}
SELECT date_block_num, quantile_cont(y, 0.5) AS q50, quantile_cont(y, 0.9) AS q90, quantile_cont(y, 0.99) AS q99
FROM raw_monthly GROUP BY 1"""


def approx_monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: sketch-based median and upper quantiles of unclipped monthly pair demand."""
    from shelfcast.operators.histogram import approx_quantiles
    from shelfcast import config as C
    return approx_quantiles(common.raw_monthly(spark, data_dir), C.TARGET, (0.5, 0.9, 0.99),
                            ("q50", "q90", "q99"), by=[C.MONTH])


def clipped_demand_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin histogram of clipped monthly demand of observed pairs."""
    return prof.clipped_demand_histogram(common.raw_monthly(spark, data_dir))


CLIPPED_DEMAND_HISTOGRAM_SQL = "WITH " + histogram_sql(f"{RAW_MONTHLY},\nvals AS (SELECT yc AS v FROM raw_monthly)", 50)


def observed_lag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint counts of clipped demand against the pair's previous observed month, zoomed to 0..5."""
    return prof.observed_lag_pairs(common.raw_monthly(spark, data_dir))


OBSERVED_LAG_PAIRS_SQL = f"""WITH {RAW_MONTHLY},
l AS (SELECT yc, lag(yc) OVER (PARTITION BY shop_id, item_id ORDER BY date_block_num) AS prev FROM raw_monthly)
SELECT least(greatest(prev, 0.0), 5.0) AS prev_clip, least(greatest(yc, 0.0), 5.0) AS yc_clip, count(*) AS n
FROM l WHERE prev IS NOT NULL GROUP BY 1, 2"""


def forecast_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, mean and max of each stored forecast score per model, restatements included."""
    from pyspark.sql import functions as F
    f = common.model_forecasts(spark, data_dir).withColumn("model", F.lower(F.trim("model")))
    return prof.score_summary(f, ("p_sale", "units_if_sale", "yhat"), by=("model",))


FORECAST_SCORE_SUMMARY_SQL = """WITH f AS (SELECT lower(trim(model)) AS model, p_sale, units_if_sale, yhat FROM model_forecasts),
l AS (SELECT model, 'p_sale' AS score, p_sale AS v FROM f UNION ALL
      SELECT model, 'units_if_sale', units_if_sale FROM f UNION ALL
      SELECT model, 'yhat', yhat FROM f)
SELECT model, score, min(v) AS min, avg(v) AS mean, max(v) AS max FROM l
WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY 1, 2"""
