"""Queries of the preparation stage: typing, cleaning, monthly roll-up, panel and features.

Each ``*_SQL`` constant states in DuckDB SQL what the query of the same name
returns over the raw tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import config as C
from shelfcast.functions.dates import calendar_month, calendar_year, month_cos, month_sin
from shelfcast.functions.numeric import clip
from shelfcast.operators import cleaning, features, launches, panel as P, profiling
from shelfcast.operators import context as ctx
from shelfcast.operators.monthly import forecast_horizon as horizon_of, horizon_values
from shelfcast.queries import common
from shelfcast.queries.sql_common import CLEAN_SALES, ITEM_AND_SHOP_GROUPS, MONTHLY, PAIRS, PANEL, TYPED_SALES
from shelfcast.session import materialize, run_dir
from shelfcast.sources.manifest import write_manifest
from shelfcast.sources.tables import read_item_categories, read_shop_cities

PANEL_KEYS = [C.SHOP, C.ITEM, C.MONTH]


def coerce_sales_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily sale row with price and units parsed; unparsable text becomes null."""
    s = common.sales(spark, data_dir)
    return cleaning.coerce_numeric(s).select(
        "date", C.MONTH, C.SHOP, C.ITEM, "item_price", "item_cnt_day", "loaded_at")


COERCE_SALES_NUMERIC_SQL = f"""WITH {TYPED_SALES}
SELECT date, date_block_num, shop_id, item_id, item_price, item_cnt_day, loaded_at FROM typed"""


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily rows: keys present, price and units parsable and in range; repeats kept."""
    return cleaning.clean_sales(common.sales(spark, data_dir)).select(
        "date", C.MONTH, C.SHOP, C.ITEM, "item_price", "item_cnt_day")


CLEAN_SALES_SQL = f"""WITH {CLEAN_SALES}
SELECT date, date_block_num, shop_id, item_id, item_price, item_cnt_day FROM clean"""


def sales_rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per first failing cleaning rule, ``kept`` for clean rows."""
    return cleaning.rejection_counts(common.sales(spark, data_dir))


SALES_REJECTION_COUNTS_SQL = f"""WITH {TYPED_SALES}
SELECT CASE
    WHEN date_block_num IS NULL OR shop_id IS NULL OR item_id IS NULL THEN 'missing_key'
    WHEN item_price IS NULL THEN 'missing_price'
    WHEN item_cnt_day IS NULL THEN 'missing_units'
    WHEN NOT (item_price >= 0 AND item_price < 100000) THEN 'price_out_of_range'
    WHEN NOT (item_cnt_day > -1000 AND item_cnt_day < 1000) THEN 'units_out_of_range'
    ELSE 'kept' END AS rule,
  count(*) AS rows
FROM typed GROUP BY 1"""


def forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last labelled month and the month to forecast; an empty history is an error.

    Also records them with the feature order in a manifest under the work folder.
    """
    m = common.clean(spark, data_dir)
    h = horizon_of(m).select(
        F.when(F.col("max_block").isNull(),
               F.raise_error(F.lit("No clean daily sales rows: cannot find the last labelled month.")))
        .otherwise(F.col("max_block")).cast("int").alias("max_block"),
        "test_block",
    )
    row = h.first()
    write_manifest(spark, run_dir(spark, "manifest"), list(C.FEATURE_COLS), row["max_block"], row["test_block"])
    return spark.createDataFrame([(row["max_block"], row["test_block"])], "max_block int, test_block int")


FORECAST_HORIZON_SQL = f"""WITH {MONTHLY}
SELECT max(date_block_num)::INT AS max_block, (max(date_block_num) + 1)::INT AS test_block FROM monthly"""


def distinct_request_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requested pairs (both ids present) and how many requests name each."""
    return P.request_pair_counts(common.requests(spark, data_dir))


DISTINCT_REQUEST_PAIRS_SQL = """SELECT shop_id, item_id, count(*) AS n_requests FROM forecast_requests
WHERE shop_id IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2"""


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped monthly units and plain mean price per (month, shop, item) with clean rows."""
    return common.monthly(spark, data_dir)


MONTHLY_DEMAND_SQL = f"""WITH {MONTHLY}
SELECT date_block_num, shop_id, item_id, item_cnt_month, price_mean FROM monthly"""


def price_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0.999 interpolated quantile of requested pairs' monthly mean prices (0 if none)."""
    m = common.monthly(spark, data_dir)
    return P.price_cap(m, P.requested_pairs(common.requests(spark, data_dir)))


PRICE_CAP_SQL = f"""WITH {PANEL}
SELECT coalesce(quantile_cont(price_mean, 0.999), 0.0)::DOUBLE AS cap FROM panel WHERE price_mean IS NOT NULL"""


def approx_price_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price cap from a fixed-memory quantile sketch, for very large panels."""
    m = common.monthly(spark, data_dir)
    return P.approx_price_cap(m, P.requested_pairs(common.requests(spark, data_dir)))


def global_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain-wide demand statistics of each month, keyed to the next month."""
    return ctx.global_context(common.monthly(spark, data_dir))


GLOBAL_CONTEXT_SQL = f"""WITH {MONTHLY}
SELECT (date_block_num + 1)::INT AS date_block_num, avg(item_cnt_month) AS global_mean,
       sum(item_cnt_month) AS global_sum, count(*) AS global_pairs
FROM monthly GROUP BY date_block_num"""


def item_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item demand and price statistics of each month, keyed to the next month."""
    return ctx.item_context(common.monthly(spark, data_dir))


ITEM_CONTEXT_SQL = f"""WITH {MONTHLY}
SELECT (date_block_num + 1)::INT AS date_block_num, item_id, avg(item_cnt_month) AS item_mean,
       count(DISTINCT shop_id) AS item_shops, avg(price_mean) AS item_price_mean
FROM monthly GROUP BY date_block_num, item_id"""


def shop_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-shop demand statistics of each month, keyed to the next month."""
    return ctx.shop_context(common.monthly(spark, data_dir))


SHOP_CONTEXT_SQL = f"""WITH {MONTHLY}
SELECT (date_block_num + 1)::INT AS date_block_num, shop_id, avg(item_cnt_month) AS shop_mean,
       count(DISTINCT item_id) AS shop_items
FROM monthly GROUP BY date_block_num, shop_id"""


def dense_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested pair for every month 0..forecast month."""
    m = common.clean(spark, data_dir)
    pairs = P.requested_pairs(common.requests(spark, data_dir))
    return P.dense_grid(pairs, P.test_block_of(m))


DENSE_GRID_SQL = f"""WITH {PANEL}
SELECT shop_id, item_id, date_block_num FROM panel"""


def zero_filled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense panel: demand 0 and price null where the pair has no clean rows that month."""
    return common.panel(spark, data_dir)


ZERO_FILLED_PANEL_SQL = f"""WITH {PANEL}
SELECT shop_id, item_id, date_block_num, item_cnt_month, price_mean FROM panel"""


def panel_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row with last month's global, item and shop statistics (0 when absent)."""
    p = common.panel(spark, data_dir, with_context=True)
    return p.select(*PANEL_KEYS, *P.CONTEXT_STATS)


PANEL_CONTEXT_FEATURES_SQL = f"""WITH {PANEL},
g AS (SELECT date_block_num + 1 AS t, avg(item_cnt_month) AS global_mean, sum(item_cnt_month) AS global_sum,
             count(*)::DOUBLE AS global_pairs FROM monthly GROUP BY 1),
i AS (SELECT date_block_num + 1 AS t, item_id, avg(item_cnt_month) AS item_mean,
             count(DISTINCT shop_id)::DOUBLE AS item_shops, avg(price_mean) AS item_price_mean
      FROM monthly GROUP BY 1, 2),
s AS (SELECT date_block_num + 1 AS t, shop_id, avg(item_cnt_month) AS shop_mean,
             count(DISTINCT item_id)::DOUBLE AS shop_items FROM monthly GROUP BY 1, 2)
SELECT p.shop_id, p.item_id, p.date_block_num,
       coalesce(g.global_mean, 0.0) AS global_mean, coalesce(g.global_sum, 0.0) AS global_sum,
       coalesce(g.global_pairs, 0.0) AS global_pairs,
       coalesce(i.item_mean, 0.0) AS item_mean, coalesce(i.item_shops, 0.0) AS item_shops,
       coalesce(i.item_price_mean, 0.0) AS item_price_mean,
       coalesce(s.shop_mean, 0.0) AS shop_mean, coalesce(s.shop_items, 0.0) AS shop_items
FROM panel p
LEFT JOIN g ON g.t = p.date_block_num
LEFT JOIN i ON i.t = p.date_block_num AND i.item_id = p.item_id
LEFT JOIN s ON s.t = p.date_block_num AND s.shop_id = p.shop_id"""


def category_city_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row with last month's demand of the item's category and the shop's city, also for new items."""
    return P.group_context_panel(
        common.monthly(spark, data_dir), P.requested_pairs(common.requests(spark, data_dir)),
        read_item_categories(spark, data_dir), read_shop_cities(spark, data_dir))


CATEGORY_CITY_CONTEXT_SQL = f"""WITH {PANEL},
{ITEM_AND_SHOP_GROUPS},
c AS (SELECT m.date_block_num + 1 AS t, category_id, avg(item_cnt_month) AS category_mean, count(*) AS category_pairs
      FROM monthly m JOIN categories USING (item_id) GROUP BY 1, 2),
s AS (SELECT m.date_block_num + 1 AS t, city, avg(item_cnt_month) AS city_mean, count(*) AS city_pairs
      FROM monthly m JOIN cities USING (shop_id) GROUP BY 1, 2)
SELECT p.shop_id, p.item_id, p.date_block_num,
       coalesce(category_mean, 0.0) AS category_mean, coalesce(category_pairs, 0) AS category_pairs,
       coalesce(city_mean, 0.0) AS city_mean, coalesce(city_pairs, 0) AS city_pairs
FROM panel p
LEFT JOIN categories ic ON ic.item_id = p.item_id LEFT JOIN cities sc ON sc.shop_id = p.shop_id
LEFT JOIN c ON c.t = p.date_block_num AND c.category_id = ic.category_id
LEFT JOIN s ON s.t = p.date_block_num AND s.city = sc.city"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar month, year index and cyclic month encodings of months 0..forecast month."""
    m = common.clean(spark, data_dir)
    months = m.agg(F.max(C.MONTH).alias("_mx")).select(
        F.explode(F.sequence(F.lit(0), F.col("_mx") + F.lit(1))).alias(C.MONTH))
    month = calendar_month(C.MONTH)
    return months.select(
        F.col(C.MONTH).cast("int"), month.alias("month"), calendar_year(C.MONTH).alias("year"),
        month_sin(month).alias("month_sin"), month_cos(month).alias("month_cos"),
    )


CALENDAR_FEATURES_SQL = f"""WITH {MONTHLY},
months AS (SELECT unnest(range(0, (SELECT max(date_block_num) FROM monthly) + 2))::INT AS t)
SELECT t AS date_block_num, (t % 12)::INT AS month, (t // 12)::INT AS year,
       sin(2 * pi() * (t % 12) / 12) AS month_sin, cos(2 * pi() * (t % 12) / 12) AS month_cos
FROM months"""


def _series(spark: SparkSession, data_dir: str, cols: dict) -> DataFrame:
    p = common.panel(spark, data_dir)
    return p.select(*PANEL_KEYS, *[c.alias(n) for n, c in cols.items()])


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand of the same pair 1..6 and 12 months earlier (0 before month 0)."""
    return _series(spark, data_dir, features.lag_columns())


def _lags_sql(select: str) -> str:
    lags = ",\n       ".join(
        f"coalesce(lag(item_cnt_month, {n}) OVER w, 0.0) AS l{n}" for n in range(1, 13))
    return f"""WITH {PANEL},
lagged AS (
  SELECT shop_id, item_id, date_block_num, item_cnt_month, price_mean,
       {lags}
  FROM panel WINDOW w AS (PARTITION BY shop_id, item_id ORDER BY date_block_num))
{select}"""


LAG_FEATURES_SQL = _lags_sql("""SELECT shop_id, item_id, date_block_num, l1 AS cnt_lag_1, l2 AS cnt_lag_2,
       l3 AS cnt_lag_3, l4 AS cnt_lag_4, l5 AS cnt_lag_5, l6 AS cnt_lag_6, l12 AS cnt_lag_12 FROM lagged""")


def rolling_3_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, mean, deviation, max and selling-month count over the previous three months."""
    return _series(spark, data_dir, features.rolling_columns(3))


ROLLING_3_FEATURES_SQL = _lags_sql("""SELECT shop_id, item_id, date_block_num,
       l1 + l2 + l3 AS sum_3, (l1 + l2 + l3) / 3.0 AS mean_3,
       sqrt(greatest((l1*l1 + l2*l2 + l3*l3) / 3.0 - ((l1 + l2 + l3) / 3.0) * ((l1 + l2 + l3) / 3.0), 0.0)) AS std_3,
       greatest(l1, l2, l3) AS max_3,
       ((l1 > 0)::INT + (l2 > 0)::INT + (l3 > 0)::INT)::INT AS nz_3
FROM lagged""")


def rolling_6_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling statistics over six months, with the count and the any-sale flag of selling months."""
    cols = features.rolling_columns(6)
    cols["nz_6_any"] = features.any_sale_flag(6)
    return _series(spark, data_dir, cols)


ROLLING_6_FEATURES_SQL = _lags_sql("""SELECT shop_id, item_id, date_block_num,
       l1 + l2 + l3 + l4 + l5 + l6 AS sum_6, (l1 + l2 + l3 + l4 + l5 + l6) / 6.0 AS mean_6,
       sqrt(greatest((l1*l1 + l2*l2 + l3*l3 + l4*l4 + l5*l5 + l6*l6) / 6.0
            - ((l1 + l2 + l3 + l4 + l5 + l6) / 6.0) * ((l1 + l2 + l3 + l4 + l5 + l6) / 6.0), 0.0)) AS std_6,
       greatest(l1, l2, l3, l4, l5, l6) AS max_6,
       ((l1 > 0)::INT + (l2 > 0)::INT + (l3 > 0)::INT + (l4 > 0)::INT + (l5 > 0)::INT + (l6 > 0)::INT)::INT AS nz_6,
       (CASE WHEN l1 > 0 OR l2 > 0 OR l3 > 0 OR l4 > 0 OR l5 > 0 OR l6 > 0 THEN 1 ELSE 0 END)::INT AS nz_6_any
FROM lagged""")


def sale_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months since the pair last sold before month t, 99 if never, capped at 99."""
    return _series(spark, data_dir, {"recency": features.recency_column()})


SALE_RECENCY_SQL = f"""WITH {PANEL}
SELECT shop_id, item_id, date_block_num,
       least(coalesce(date_block_num - max(CASE WHEN item_cnt_month > 0 THEN date_block_num END)
             OVER (PARTITION BY shop_id, item_id ORDER BY date_block_num
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 99), 99)::INT AS recency
FROM panel"""


def cumulative_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier selling months, whether there were none, and log of 1 + earlier units."""
    return _series(spark, data_dir, features.cumulative_columns()).select(
        *PANEL_KEYS, "sold_cum_lag1", "never_sold_before", "log_sales_cum_lag1")


CUMULATIVE_ACTIVITY_SQL = f"""WITH {PANEL},
c AS (
  SELECT shop_id, item_id, date_block_num,
         coalesce(count(CASE WHEN item_cnt_month > 0 THEN 1 END) OVER w, 0)::INT AS sold_cum_lag1,
         coalesce(sum(item_cnt_month) OVER w, 0.0) AS units
  FROM panel
  WINDOW w AS (PARTITION BY shop_id, item_id ORDER BY date_block_num
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT shop_id, item_id, date_block_num, sold_cum_lag1, (sold_cum_lag1 = 0)::INT AS never_sold_before,
       ln(1 + units) AS log_sales_cum_lag1
FROM c"""


def last_known_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest observed log price of the pair strictly before each month (null if none)."""
    p, cap = common.panel_and_cap(spark, data_dir)
    return p.select(*PANEL_KEYS, features.last_known_log_price(cap).alias("log_price_last"))


_CAPPED_PANEL = f"""{PANEL},
cap AS (SELECT coalesce(quantile_cont(price_mean, 0.999), 0.0) AS cap FROM panel WHERE price_mean IS NOT NULL),
lp AS (
  SELECT p.*, CASE WHEN price_mean IS NOT NULL
                   THEN ln(1 + least(greatest(price_mean, 0.0), (SELECT cap FROM cap))) END AS log_price_obs
  FROM panel p),
last_price AS (
  SELECT *, last(log_price_obs IGNORE NULLS) OVER (
              PARTITION BY shop_id, item_id ORDER BY date_block_num
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS raw_last
  FROM lp)"""

LAST_KNOWN_PRICE_SQL = f"""WITH {_CAPPED_PANEL}
SELECT shop_id, item_id, date_block_num, raw_last AS log_price_last FROM last_price"""


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled last log price, last month's item mean log price, their gap and a missing flag."""
    p, cap = common.panel_and_cap(spark, data_dir)
    cols = features.price_columns(cap)
    return p.select(*PANEL_KEYS, *[c.alias(n) for n, c in cols.items()])


PRICE_FEATURES_SQL = f"""WITH {_CAPPED_PANEL},
i AS (SELECT date_block_num + 1 AS t, item_id, avg(price_mean) AS item_price_mean FROM monthly GROUP BY 1, 2),
f AS (
  SELECT l.shop_id, l.item_id, l.date_block_num, l.raw_last,
         ln(1 + least(greatest(coalesce(i.item_price_mean, 0.0), 0.0), (SELECT cap FROM cap))) AS ilp
  FROM last_price l LEFT JOIN i ON i.t = l.date_block_num AND i.item_id = l.item_id)
SELECT shop_id, item_id, date_block_num, coalesce(raw_last, ilp) AS log_price_last, ilp AS item_log_price_mean,
       coalesce(raw_last, ilp) - ilp AS price_gap_item, (raw_last IS NULL)::INT AS price_missing_last
FROM f"""


def intermittency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selling rate, mean size of selling months and mean interval over six months."""
    return _series(spark, data_dir, features.intermittency_columns())


INTERMITTENCY_FEATURES_SQL = _lags_sql("""SELECT shop_id, item_id, date_block_num,
       nz / 6.0 AS rate_6, s / (nz + 0.000001) AS mean_nonzero_6, 6.0 / (nz + 0.000001) AS interval_6
FROM (SELECT *, l1 + l2 + l3 + l4 + l5 + l6 AS s,
             ((l1 > 0)::INT + (l2 > 0)::INT + (l3 > 0)::INT + (l4 > 0)::INT + (l5 > 0)::INT + (l6 > 0)::INT)::DOUBLE AS nz
      FROM lagged)""")


def activity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the pair sold last month and whether it sold in none of the last six."""
    return _series(spark, data_dir, features.activity_columns())


ACTIVITY_FLAGS_SQL = _lags_sql("""SELECT shop_id, item_id, date_block_num, (l1 > 0)::INT AS active_1,
       (NOT (l1 > 0 OR l2 > 0 OR l3 > 0 OR l4 > 0 OR l5 > 0 OR l6 > 0))::INT AS dead_6
FROM lagged""")


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short and yearly trends of demand and the guarded ratio of last month to a year earlier."""
    return _series(spark, data_dir, features.trend_columns())


TREND_FEATURES_SQL = _lags_sql("""SELECT shop_id, item_id, date_block_num, l1 - l3 AS trend_1_3,
       l1 - l12 AS trend_1_12, l1 / (l12 + 0.000001) AS ratio_1_12
FROM lagged""")


def hurdle_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training targets of labelled panel rows: demand, sale flag and the magnitude-set flag."""
    m = common.monthly(spark, data_dir)
    pairs = P.requested_pairs(common.requests(spark, data_dir))
    p = P.build_panel(m, pairs)
    max_block = m.agg(F.max(C.MONTH)).scalar()
    y = F.col(C.TARGET)
    return p.where(F.col(C.MONTH) <= max_block).select(
        *PANEL_KEYS, y.alias("y"), (y > F.lit(0.0)).cast("double").alias("sold"),
        (y > F.lit(0.0)).alias("in_magnitude_set"))


HURDLE_TARGETS_SQL = f"""WITH {PANEL}
SELECT shop_id, item_id, date_block_num, item_cnt_month AS y, (item_cnt_month > 0)::DOUBLE AS sold,
       item_cnt_month > 0 AS in_magnitude_set
FROM panel WHERE date_block_num <= (SELECT max_block FROM horizon)"""


def temporal_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, selling rows and demand of the train, validation and test months.

    The panel is written once, partitioned by split into separate folders;
    the counts are read back with partition pruning per split.
    """
    m = common.monthly(spark, data_dir)
    pairs = P.requested_pairs(common.requests(spark, data_dir))
    p = P.build_panel(m, pairs)
    max_block = m.agg(F.max(C.MONTH)).scalar()
    out = run_dir(spark, "splits")
    p.select(*PANEL_KEYS, C.TARGET, P.temporal_split(p, max_block).alias("split")) \
        .write.mode("overwrite").partitionBy("split").parquet(out)
    written = spark.read.parquet(out)
    y = F.col(C.TARGET)
    return written.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y > F.lit(0.0)).alias("positive"),
        F.sum(F.when(F.col("split") == F.lit("test"), F.lit(0.0)).otherwise(y)).alias("y_sum"),
    )


TEMPORAL_SPLIT_COUNTS_SQL = f"""WITH {PANEL},
sp AS (SELECT *, CASE WHEN date_block_num < (SELECT max_block FROM horizon) THEN 'train'
                      WHEN date_block_num = (SELECT max_block FROM horizon) THEN 'valid' ELSE 'test' END AS split
       FROM panel)
SELECT split, count(*) AS rows, count(*) FILTER (WHERE item_cnt_month > 0) AS positive,
       sum(CASE WHEN split = 'test' THEN 0.0 ELSE item_cnt_month END) AS y_sum
FROM sp GROUP BY split"""


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last month's demand as the forecast of every validation and test panel row."""
    m = common.monthly(spark, data_dir)
    pairs = P.requested_pairs(common.requests(spark, data_dir))
    return P.demand_at(m, pairs, list(horizon_values(m))).select(*PANEL_KEYS, "y", F.col("lag1").alias("yhat"))


NAIVE_FORECAST_SQL = _lags_sql("""SELECT shop_id, item_id, date_block_num, item_cnt_month AS y,
       least(greatest(l1, 0.0), 20.0) AS yhat
FROM lagged WHERE date_block_num >= (SELECT max_block FROM horizon)""")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 47 features in model order for every panel row, with the label and split.

    ``y`` is the label on train and validation rows and null on test rows;
    ``shop_id`` and ``item_id`` (features 6 and 7) key the test rows.
    """
    m = common.monthly(spark, data_dir)
    pairs = P.requested_pairs(common.requests(spark, data_dir))
    p = P.build_panel(m, pairs, with_context=True)
    cap = P.price_cap(m, pairs).scalar()
    max_block = m.agg(F.max(C.MONTH)).scalar()
    f = features.with_features(p, cap)
    split = P.temporal_split(f, max_block)
    return f.select(
        *C.FEATURE_COLS,
        F.when(split == F.lit("test"), F.lit(None).cast("double")).otherwise(F.col(C.TARGET)).alias("y"),
        split.alias("split"),
    )


# Month-33 demand of each request's pair as its month-34 forecast, for the naive submission.
NAIVE_FORECAST_SUBMISSION_SQL = f"""WITH {MONTHLY}
SELECT r.ID, coalesce(m.item_cnt_month, 0.0) AS item_cnt_month
FROM forecast_requests r
LEFT JOIN monthly m ON m.shop_id = r.shop_id AND m.item_id = r.item_id
  AND m.date_block_num = (SELECT max(date_block_num) FROM monthly)"""


def demand_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested pair as smooth, erratic, intermittent or lumpy."""
    m = common.monthly(spark, data_dir)
    return profiling.demand_class(m, P.requested_pairs(common.requests(spark, data_dir)), m.agg(F.max(C.MONTH)).scalar())


DEMAND_CLASS_SQL = f"""WITH {PANEL},
s AS (SELECT p.shop_id, p.item_id, min(m.date_block_num) AS first_month, count(m.item_id) AS k,
             (stddev_pop(m.item_cnt_month) / avg(m.item_cnt_month)) ** 2 AS cv2
      FROM pairs p LEFT JOIN monthly m ON m.shop_id = p.shop_id AND m.item_id = p.item_id AND m.item_cnt_month > 0
      GROUP BY 1, 2),
i AS (SELECT *, CASE WHEN k > 0 THEN ((SELECT max_block FROM horizon) - first_month + 1) / k END AS interval FROM s)
SELECT shop_id, item_id, interval, cv2,
       CASE WHEN k = 0 THEN 'no_sales'
            WHEN round(interval, 6) < 1.32 THEN CASE WHEN round(cv2, 6) < 0.49 THEN 'smooth' ELSE 'erratic' END
            WHEN round(cv2, 6) < 0.49 THEN 'intermittent' ELSE 'lumpy' END AS demand_class
FROM i"""


def forecast_new_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts for requested items that were never sold, from earlier launches; written as a table."""
    return materialize(launches.forecast_new_items(
        common.monthly(spark, data_dir), P.requested_pairs(common.requests(spark, data_dir)),
        read_item_categories(spark, data_dir)), "new_item_forecasts")


FORECAST_NEW_ITEMS_SQL = f"""WITH {MONTHLY}, {PAIRS}, {ITEM_AND_SHOP_GROUPS},
firsts AS (SELECT item_id, min(date_block_num) AS first FROM monthly GROUP BY 1),
launches AS (SELECT f.item_id, first, category_id FROM firsts f LEFT JOIN categories c USING (item_id) WHERE first > 0),
new AS (SELECT p.shop_id, p.item_id, category_id,
               category_id IN (SELECT category_id FROM launches WHERE category_id IS NOT NULL) AS own
        FROM pairs p ANTI JOIN firsts f USING (item_id) LEFT JOIN categories c USING (item_id))
SELECT n.shop_id, n.item_id, n.category_id, count(l.item_id) AS n_launches,
       coalesce(sum(coalesce(m.item_cnt_month, 0.0)) / count(l.item_id), 0.0) AS forecast
FROM new n LEFT JOIN launches l ON l.category_id = n.category_id OR n.own IS NOT TRUE
LEFT JOIN monthly m ON m.item_id = l.item_id AND m.date_block_num = l.first AND m.shop_id = n.shop_id
GROUP BY 1, 2, 3"""
