"""Queries that score stored model forecasts against actual monthly demand.

Each ``*_SQL`` constant states in DuckDB SQL what the query of the same name
returns; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import config as C
from shelfcast.operators import evaluation as ev
from shelfcast.operators.forecasts import (
    forecast_for_requests, latest_model_forecasts as resolve_latest, pairs_scored_by_all, scored_rows,
)
from shelfcast.operators.monthly import monthly_from_raw
from shelfcast.operators.recalibration import recalibrate
from shelfcast.queries import common
from shelfcast.queries.sql_common import (
    CLOSED_MONTH, ITEM_AND_SHOP_GROUPS, LATEST_CLOSED, LATEST_FORECASTS, SCORED, histogram_sql)
from shelfcast.session import materialize, run_dir
from shelfcast.sources.outputs import write_forecast_csv
from shelfcast.sources.tables import read_item_categories, read_shop_cities, read_table

HURDLE = "hurdle_gbt"
BASELINE = "baseline_gbt"


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_latest(common.model_forecasts(spark, data_dir))


def _scored(spark: SparkSession, data_dir: str, monthly: DataFrame | None = None,
            with_lag1: bool = False) -> DataFrame:
    monthly = common.monthly(spark, data_dir) if monthly is None else monthly
    return scored_rows(_latest(spark, data_dir), monthly, with_lag1=with_lag1)


def _last_month(monthly: DataFrame):
    """The last labelled month, as a scalar subquery column."""
    return monthly.agg(F.max(C.MONTH)).scalar()


def latest_model_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current forecast per (model, month, shop, item), written as a table and read back."""
    out = run_dir(spark, "current_forecasts")
    _latest(spark, data_dir).write.mode("overwrite").partitionBy("model").parquet(out)
    return spark.read.parquet(out).select(
        "model", C.MONTH, C.SHOP, C.ITEM, "forecast_id", "p_sale", "units_if_sale", "yhat", "created_at")


LATEST_MODEL_FORECASTS_SQL = f"""WITH {LATEST_FORECASTS}
SELECT model, date_block_num, shop_id, item_id, forecast_id, p_sale, units_if_sale, yhat, created_at FROM latest_n"""


def map_forecasts_to_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored month-33 hurdle forecasts mapped to every request, 0 where there is none.

    The month is the last one forecast. The forecast file is written with a
    header, ordered by ID, and read back.
    """
    latest = _latest(spark, data_dir)
    month = common.model_forecasts(spark, data_dir).agg(F.max(C.MONTH)).scalar()
    scores = latest.where((F.col("model") == F.lit(HURDLE)) & (F.col(C.MONTH) == month)).select(*C.PAIR, "yhat")
    sub = forecast_for_requests(common.requests(spark, data_dir), scores)
    return write_forecast_csv(spark, sub, run_dir(spark, "stored_forecast_file"))


MAP_FORECASTS_TO_REQUESTS_SQL = f"""WITH {LATEST_FORECASTS},
s AS (SELECT shop_id, item_id, yhat FROM latest_n
      WHERE model = 'hurdle_gbt' AND date_block_num = (SELECT max(date_block_num) FROM model_forecasts))
SELECT r.ID, CASE WHEN s.yhat IS NULL THEN 0.0 WHEN s.yhat < 0 THEN 0.0 WHEN s.yhat > 20 THEN 20.0
                  ELSE s.yhat END AS item_cnt_month
FROM forecast_requests r LEFT JOIN s ON s.shop_id = r.shop_id AND s.item_id = r.item_id"""


def forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of each stored model per month, zero-demand rows included."""
    return ev.rmse(_scored(spark, data_dir))


FORECAST_RMSE_SQL = f"""WITH {SCORED}
SELECT model, date_block_num, count(*) AS n, sqrt(avg((yhat - y) * (yhat - y))) AS rmse FROM scored GROUP BY 1, 2"""


def residual_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual (actual minus forecast) per model and month."""
    return ev.bias(_scored(spark, data_dir))


RESIDUAL_BIAS_SQL = f"""WITH {SCORED}
SELECT model, date_block_num, count(*) AS n, avg(y - yhat) AS bias FROM scored GROUP BY 1, 2"""


def residual_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population standard deviation of residuals per model and month."""
    return ev.residual_sigma(_scored(spark, data_dir))


RESIDUAL_SIGMA_SQL = f"""WITH {SCORED}
SELECT model, date_block_num, stddev_pop(y - yhat) AS sigma FROM scored GROUP BY 1, 2"""


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """80-bin residual histogram per model over the last labelled month."""
    m = common.monthly(spark, data_dir)
    rows = _scored(spark, data_dir, m).where(F.col(C.MONTH) == _last_month(m))
    return ev.residual_histogram(rows, 80, by=("model",))


RESIDUAL_HISTOGRAM_SQL = "WITH " + histogram_sql(
    f"""{SCORED},
vals AS (SELECT model, y - yhat AS v FROM scored WHERE date_block_num = (SELECT max(date_block_num) FROM monthly))""",
    80, by=("model",))


def decile_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean actual against mean forecast in value bins (deciles) of the forecast, per model and month."""
    return ev.decile_calibration(materialize(_scored(spark, data_dir), "scored_forecasts"))


DECILE_CALIBRATION_SQL = f"""WITH {SCORED},
e AS (SELECT model, date_block_num,
             list_distinct(quantile_cont(yhat, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])) AS ed
      FROM scored GROUP BY 1, 2),
e2 AS (SELECT model, date_block_num, list_sort(ed) AS ed FROM e),
b AS (SELECT s.model, s.date_block_num, s.y, s.yhat,
             len(list_filter(e2.ed[2:len(e2.ed) - 1], lambda x: x < s.yhat)) AS bin
      FROM scored s JOIN e2 USING (model, date_block_num)),
st AS (SELECT model, date_block_num, bin, count(*) AS n, avg(y) AS y_mean, avg(yhat) AS yhat_mean FROM b GROUP BY 1, 2, 3),
g AS (SELECT model, date_block_num, ed, unnest(range(0, greatest(len(ed) - 1, 1))) AS bin FROM e2)
SELECT g.model, g.date_block_num, g.bin::INT AS bin, g.ed[g.bin + 1] AS lower,
       g.ed[least(g.bin + 2, len(g.ed))] AS upper, coalesce(st.n, 0)::BIGINT AS n, st.y_mean, st.yhat_mean
FROM g LEFT JOIN st USING (model, date_block_num, bin)"""


def tail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean actual and mean forecast above demand thresholds 0, 5, 10, 15 per model and month."""
    return ev.tail_report(_scored(spark, data_dir))


TAIL_REPORT_SQL = f"""WITH {SCORED},
t AS (SELECT unnest([0.0, 5.0, 10.0, 15.0]) AS thr),
mm AS (SELECT DISTINCT model, date_block_num FROM scored)
SELECT mm.model, mm.date_block_num, t.thr,
       (SELECT count(*) FROM scored s WHERE s.model = mm.model AND s.date_block_num = mm.date_block_num AND s.y >= t.thr) AS n,
       (SELECT avg(y) FROM scored s WHERE s.model = mm.model AND s.date_block_num = mm.date_block_num AND s.y >= t.thr) AS mean_y,
       (SELECT avg(yhat) FROM scored s WHERE s.model = mm.model AND s.date_block_num = mm.date_block_num AND s.y >= t.thr) AS mean_yhat
FROM mm, t"""


def _both_models_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-month pairs forecast by both stored models, with actual y and last month's y."""
    monthly = common.monthly(spark, data_dir)
    month = _last_month(monthly)
    wide = pairs_scored_by_all(_latest(spark, data_dir), month, (HURDLE, BASELINE))
    cur = monthly.where(F.col(C.MONTH) == month).select(*C.PAIR, F.col(C.TARGET).alias("y"))
    prev = monthly.where(F.col(C.MONTH) == month - F.lit(1)).select(*C.PAIR, F.col(C.TARGET).alias("lag1"))
    return (wide.join(cur, list(C.PAIR), "left").join(prev, list(C.PAIR), "left")
            .withColumns({"y": F.coalesce("y", F.lit(0.0)), "lag1": F.coalesce("lag1", F.lit(0.0))}))


def _compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (pair, forecast, y, yhat) of both stored models and last-month demand on the same pairs."""
    return materialize(ev.unpivot_forecasts(_both_models_last_month(spark, data_dir),
                                            {HURDLE: HURDLE, BASELINE: BASELINE, "lag1": "lag1"}), "compared_forecasts")


def compare_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean actual against mean forecast by deciles of each forecast, all on the same last-month pairs."""
    return ev.decile_calibration(_compared(spark, data_dir), by=("forecast",)).withColumnRenamed("yhat_mean", "forecast_mean")


def compare_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each forecast tracks peaks: means above demand thresholds, all on the same last-month pairs."""
    return ev.tail_report(_compared(spark, data_dir), by=("forecast",)).withColumnRenamed("mean_yhat", "mean_forecast")


def compare_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and bias of both stored models and last-month demand on the same last-month pairs."""
    wide = _both_models_last_month(spark, data_dir)
    long = ev.unpivot_forecasts(wide, {HURDLE: HURDLE, BASELINE: BASELINE, "lag1": "lag1"})
    return ev.accuracy(long, by=("forecast",))


_BOTH_MODELS = f"""{SCORED},
both_m AS (
  SELECT h.shop_id, h.item_id, h.yhat AS hurdle, b.yhat AS baseline, h.y, h.lag1
  FROM scored h JOIN scored b ON h.shop_id = b.shop_id AND h.item_id = b.item_id
   AND h.date_block_num = b.date_block_num
  WHERE h.model = 'hurdle_gbt' AND b.model = 'baseline_gbt'
    AND h.date_block_num = (SELECT max(date_block_num) FROM monthly))"""

COMPARE_FORECASTS_SQL = f"""WITH {_BOTH_MODELS},
l AS (SELECT 'hurdle_gbt' AS forecast, y, hurdle AS yhat FROM both_m UNION ALL
      SELECT 'baseline_gbt', y, baseline FROM both_m UNION ALL
      SELECT 'lag1', y, lag1 FROM both_m)
SELECT forecast, count(*) AS n, sqrt(avg((yhat - y) * (yhat - y))) AS rmse, avg(y - yhat) AS bias FROM l GROUP BY 1"""


_COMPARED = f"""{_BOTH_MODELS},
l AS (SELECT 'hurdle_gbt' AS forecast, y, hurdle AS yhat FROM both_m UNION ALL
      SELECT 'baseline_gbt', y, baseline FROM both_m UNION ALL
      SELECT 'lag1', y, lag1 FROM both_m)"""

COMPARE_PEAK_DEMAND_SQL = f"""WITH {_COMPARED},
t AS (SELECT unnest([0.0, 5.0, 10.0, 15.0]) AS thr)
SELECT forecast, thr, count(*) FILTER (WHERE y >= thr) AS n, avg(y) FILTER (WHERE y >= thr) AS mean_y,
       avg(yhat) FILTER (WHERE y >= thr) AS mean_forecast
FROM l, t GROUP BY 1, 2"""

COMPARE_CALIBRATION_SQL = f"""WITH {_COMPARED},
e AS (SELECT forecast, list_sort(list_distinct(quantile_cont(
             yhat, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS ed FROM l GROUP BY 1),
b AS (SELECT forecast, y, yhat, len(list_filter(ed[2:len(ed) - 1], lambda x: x < yhat)) AS bin FROM l JOIN e USING (forecast)),
st AS (SELECT forecast, bin, count(*) AS n, avg(y) AS y_mean, avg(yhat) AS forecast_mean FROM b GROUP BY 1, 2),
g AS (SELECT forecast, ed, unnest(range(0, greatest(len(ed) - 1, 1))) AS bin FROM e)
SELECT g.forecast, g.bin::INT AS bin, g.ed[g.bin + 1] AS lower, g.ed[least(g.bin + 2, len(g.ed))] AS upper,
       coalesce(st.n, 0)::BIGINT AS n, st.y_mean, st.forecast_mean
FROM g LEFT JOIN st USING (forecast, bin)"""


def evaluate_stored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole evaluation job: accuracy of each stored model per month, and of last-month demand.

    The ``lag1`` rows forecast last month's demand on the union of pairs any
    model scored that month. The evaluation table is written and read back.
    """
    scored = _scored(spark, data_dir, with_lag1=True)
    per_model = ev.accuracy(scored)
    union_pairs = scored.select(C.MONTH, C.SHOP, C.ITEM, "y", "lag1").distinct()
    naive = ev.accuracy(union_pairs.select(F.lit("lag1").alias("model"), C.MONTH, "y", F.col("lag1").alias("yhat")))
    out = run_dir(spark, "evaluation")
    per_model.unionByName(naive).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


EVALUATE_STORED_FORECASTS_SQL = f"""WITH {SCORED},
u AS (SELECT DISTINCT date_block_num, shop_id, item_id, y, lag1 FROM scored)
SELECT model, date_block_num, count(*) AS n, sqrt(avg((yhat - y) * (yhat - y))) AS rmse, avg(y - yhat) AS bias
FROM scored GROUP BY 1, 2
UNION ALL
SELECT 'lag1', date_block_num, count(*), sqrt(avg((lag1 - y) * (lag1 - y))), avg(y - lag1) FROM u GROUP BY 2"""


def rmse_by_demand_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each stored model per month and demand class, beside that of last month's demand."""
    return ev.rmse_by_demand_class(_latest(spark, data_dir), common.monthly(spark, data_dir))


RMSE_BY_DEMAND_CLASS_SQL = f"""WITH {SCORED},
sold AS (SELECT s.model, s.date_block_num, s.shop_id, s.item_id, any_value(s.yhat) AS yhat, any_value(s.y) AS y,
                any_value(s.lag1) AS lag1, count(m.item_id) AS k, min(m.date_block_num) AS first_month,
                var_pop(m.item_cnt_month) / avg(m.item_cnt_month) ** 2 AS cv2
         FROM scored s
         LEFT JOIN monthly m ON m.shop_id = s.shop_id AND m.item_id = s.item_id AND m.item_cnt_month > 0
                            AND m.date_block_num < s.date_block_num
         GROUP BY 1, 2, 3, 4),
classed AS (SELECT *, CASE WHEN k = 0 THEN 'no_sales'
                           WHEN round((date_block_num - first_month) / k, 6) < 1.32
                             THEN CASE WHEN round(cv2, 6) < 0.49 THEN 'smooth' ELSE 'erratic' END
                           WHEN round(cv2, 6) < 0.49 THEN 'intermittent' ELSE 'lumpy' END AS demand_class
            FROM sold)
SELECT model, date_block_num, demand_class, count(*) AS n, sqrt(avg((y - yhat) ** 2)) AS rmse,
       sqrt(avg((y - lag1) ** 2)) AS rmse_lag1
FROM classed GROUP BY 1, 2, 3"""


def forecast_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and actual units of the month after the history, per category and city, with subtotals."""
    stored = resolve_latest(read_table(spark, data_dir, "month_34_forecasts")).where(F.col("model") == HURDLE)
    rows = scored_rows(stored, monthly_from_raw(read_table(spark, data_dir, "month_34_sales")))
    return ev.rollup_by_group(rows, read_item_categories(spark, data_dir), read_shop_cities(spark, data_dir))


FORECAST_ROLLUP_SQL = f"""WITH {CLOSED_MONTH}, {LATEST_CLOSED}, {ITEM_AND_SHOP_GROUPS},
s AS (SELECT category_id, city, yhat, coalesce(item_cnt_month, 0.0) AS y
      FROM latest_34 l
      LEFT JOIN monthly_34 m ON m.date_block_num = l.date_block_num AND m.shop_id = l.shop_id AND m.item_id = l.item_id
      LEFT JOIN categories ic ON ic.item_id = l.item_id LEFT JOIN cities sc ON sc.shop_id = l.shop_id
      WHERE model = 'hurdle_gbt' AND yhat IS NOT NULL)
SELECT CASE grouping_id(category_id, city) WHEN 0 THEN 'category_city' WHEN 1 THEN 'category' WHEN 2 THEN 'city'
            ELSE 'total' END AS level,
       category_id, city, count(*) AS n, sum(yhat) AS forecast, sum(y) AS actual
FROM s GROUP BY CUBE (category_id, city) HAVING count(*) > 0"""


def recalibrate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored forecasts of the month after the history, corrected by how earlier ones compared with demand."""
    scored = materialize(_scored(spark, data_dir).select("model", "yhat", "y"), "scored_forecasts")
    coming = resolve_latest(read_table(spark, data_dir, "month_34_forecasts")).where("yhat is not null")
    return recalibrate(scored, coming.select("model", *C.PAIR, "yhat"))
