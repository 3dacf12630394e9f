"""Replenishment queries: cost stored forecasts and last-month demand as order policies.

The policies run on the last labelled month. ``model`` orders from the
stored hurdle forecast and ``lag1`` from the pair's demand of the month
before, which is also the stock on hand. Each ``*_SQL`` constant states in
DuckDB SQL what the query of the same name returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import config as C
from shelfcast.functions.numeric import clip
from shelfcast.operators import replenishment as R
from shelfcast.operators.cleaning import clean_sales
from shelfcast.operators.forecasts import latest_model_forecasts, scored_rows
from shelfcast.operators.transfers import stock_transfers
from shelfcast.queries import common
from shelfcast.queries.evaluation import BASELINE, HURDLE, _both_models_last_month, _last_month, _latest
from shelfcast.queries.sql_common import LATEST_CLOSED, SCORED, histogram_sql
from shelfcast.session import materialize
from shelfcast.sources.tables import read_table


def _model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-month pairs with a stored hurdle forecast: y, the model forecast and lag1."""
    monthly = common.monthly(spark, data_dir)
    month = _last_month(monthly)
    scores = _latest(spark, data_dir).where(
        (F.col("model") == F.lit(HURDLE)) & (F.col(C.MONTH) == month) & F.col("yhat").isNotNull()
    ).select(*C.PAIR, "yhat")
    cur = monthly.where(F.col(C.MONTH) == month).select(*C.PAIR, F.col(C.TARGET).alias("y"))
    prev = monthly.where(F.col(C.MONTH) == month - F.lit(1)).select(*C.PAIR, F.col(C.TARGET).alias("lag1"))
    rows = scores.join(cur, list(C.PAIR), "left").join(prev, list(C.PAIR), "left")
    rows = rows.withColumns({"y": F.coalesce("y", F.lit(0.0)), "lag1": F.coalesce("lag1", F.lit(0.0))})
    return R.policy_rows(rows, {"model": "yhat", "lag1": "lag1"})


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.stock_outcomes(R.order_plan(_model_rows(spark, data_dir)))


def safety_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy: residual deviation and safety stock at service level 0.95."""
    return R.safety_stock(_model_rows(spark, data_dir))


def order_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy and pair: stock on hand, order-up-to target and order quantity."""
    return R.order_plan(_model_rows(spark, data_dir)).select(
        "policy", C.SHOP, C.ITEM, "on_hand", "target", "order_qty")


def stock_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy and pair: sales, ending stock, lost units and costs of the period."""
    return _outcomes(spark, data_dir).select(
        "policy", C.SHOP, C.ITEM, "y", "available", "sales", "end_inv", "lost", "holding_cost", "stockout_cost")


def policy_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy: fill rate, service level, lost units, ending stock and costs."""
    return R.policy_kpis(_outcomes(spark, data_dir))


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin histograms of ending stock and lost units per policy."""
    return R.outcome_distribution(_outcomes(spark, data_dir))


def stockout_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cost of both policies across a grid of stockout costs per unit."""
    return R.stockout_sensitivity(_outcomes(spark, data_dir))


def compare_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both stored models and last-month demand as policies on the pairs both models forecast."""
    wide = _both_models_last_month(spark, data_dir)
    rows = R.policy_rows(wide, {HURDLE: HURDLE, BASELINE: BASELINE, "lag1": "lag1"})
    kpis = R.policy_kpis(R.stock_outcomes(R.order_plan(rows)))
    return kpis.select("policy", "total_cost", "fill_rate", "service_level")


def _policy_sql(rows_cte: str, select: str) -> str:
    return f"""WITH {rows_cte},
sig AS (SELECT policy, stddev_pop(y - forecast) AS sigma FROM rows GROUP BY 1),
plan AS (
  SELECT r.*, s.sigma, 1.6449 * s.sigma AS safety_stock,
         CASE WHEN r.forecast + 1.6449 * s.sigma < 0 THEN 0.0
              WHEN r.forecast + 1.6449 * s.sigma > 20 THEN 20.0
              ELSE r.forecast + 1.6449 * s.sigma END AS target
  FROM rows r JOIN sig s USING (policy)),
o AS (SELECT *, greatest(on_hand, target) AS available, least(greatest(on_hand, target), y) AS sales FROM plan),
o2 AS (SELECT *, available - sales AS end_inv, y - sales AS lost FROM o)
{select}"""


_MODEL_ROWS = f"""{SCORED},
rows AS (SELECT 'model' AS policy, shop_id, item_id, y, yhat AS forecast, lag1 AS on_hand FROM scored
         WHERE model = 'hurdle_gbt' AND date_block_num = (SELECT max(date_block_num) FROM monthly)
         UNION ALL
         SELECT 'lag1', shop_id, item_id, y, lag1, lag1 FROM scored
         WHERE model = 'hurdle_gbt' AND date_block_num = (SELECT max(date_block_num) FROM monthly))"""

SAFETY_STOCK_SQL = _policy_sql(_MODEL_ROWS, "SELECT policy, sigma, 1.6449 * sigma AS safety_stock FROM sig")

ORDER_PLAN_SQL = _policy_sql(_MODEL_ROWS, """SELECT policy, shop_id, item_id, on_hand, target,
       greatest(0.0, target - on_hand) AS order_qty FROM plan""")

STOCK_OUTCOMES_SQL = _policy_sql(_MODEL_ROWS, """SELECT policy, shop_id, item_id, y, available, sales, end_inv, lost,
       end_inv AS holding_cost, 4.0 * lost AS stockout_cost FROM o2""")

POLICY_KPIS_SQL = _policy_sql(_MODEL_ROWS, """SELECT policy, sum(sales) / (sum(y) + 1e-9) AS fill_rate,
       avg((lost = 0)::DOUBLE) AS service_level, sum(lost) AS lost_units, sum(end_inv) AS ending_inventory,
       sum(end_inv) + 4.0 * sum(lost) AS total_cost, sum(end_inv) AS holding_cost, 4.0 * sum(lost) AS stockout_cost
FROM o2 GROUP BY policy""")

STOCKOUT_SENSITIVITY_SQL = _policy_sql(_MODEL_ROWS, """,
agg AS (SELECT sum(end_inv) FILTER (WHERE policy = 'model') AS em, sum(lost) FILTER (WHERE policy = 'model') AS lm,
               sum(end_inv) FILTER (WHERE policy = 'lag1') AS en, sum(lost) FILTER (WHERE policy = 'lag1') AS ln
        FROM o2),
g AS (SELECT unnest([0.0, 1.0, 2.0, 4.0, 6.0, 8.0, 10.0, 15.0, 20.0, 30.0, 40.0, 50.0]) AS c)
SELECT c AS stockout_cost_per_unit, em + c * lm AS total_cost_model, en + c * ln AS total_cost_lag1,
       (em + c * lm) - (en + c * ln) AS delta_model_minus_lag1 FROM g, agg""")

OUTCOME_DISTRIBUTION_SQL = "WITH " + histogram_sql(
    _policy_sql(_MODEL_ROWS, "").replace("WITH ", "", 1).rstrip()
    + ",\nvals AS (SELECT policy, 'end_inv' AS measure, end_inv AS v FROM o2 UNION ALL "
      "SELECT policy, 'lost', lost FROM o2)", 50, by=("policy", "measure"))

COMPARE_POLICIES_SQL = _policy_sql(
    f"""{SCORED},
both_m AS (
  SELECT h.shop_id, h.item_id, h.yhat AS hurdle, b.yhat AS baseline, h.y, h.lag1
  FROM scored h JOIN scored b ON h.shop_id = b.shop_id AND h.item_id = b.item_id
   AND h.date_block_num = b.date_block_num
  WHERE h.model = 'hurdle_gbt' AND b.model = 'baseline_gbt'
    AND h.date_block_num = (SELECT max(date_block_num) FROM monthly)),
rows AS (SELECT 'hurdle_gbt' AS policy, shop_id, item_id, y, hurdle AS forecast, lag1 AS on_hand FROM both_m
         UNION ALL SELECT 'baseline_gbt', shop_id, item_id, y, baseline, lag1 FROM both_m
         UNION ALL SELECT 'lag1', shop_id, item_id, y, lag1, lag1 FROM both_m)""",
    """SELECT policy, sum(end_inv) + 4.0 * sum(lost) AS total_cost, sum(sales) / (sum(y) + 1e-9) AS fill_rate,
       avg((lost = 0)::DOUBLE) AS service_level FROM o2 GROUP BY policy""")


def plan_priority_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock targets of the month after the history, with more safety stock for the items that earn most."""
    history, coming = (latest_model_forecasts(read_table(spark, data_dir, name)).where(
        (F.col("model") == HURDLE) & F.col("yhat").isNotNull()) for name in ("model_forecasts", "month_34_forecasts"))
    sales = materialize(clean_sales(common.sales(spark, data_dir)).groupBy(C.MONTH, C.SHOP, C.ITEM).agg(
        F.sum("item_cnt_day").alias("units"), F.sum(F.col("item_price") * F.col("item_cnt_day")).alias("revenue")), "monthly_revenue")
    demand = sales.select(C.MONTH, C.SHOP, C.ITEM, clip("units", C.CLIP_LO, C.CLIP_HI).alias(C.TARGET))
    earned = sales.where(F.col(C.MONTH) > _last_month(sales) - 12).groupBy(C.ITEM).agg(F.sum("revenue").alias("revenue"))
    return materialize(R.priority_targets(scored_rows(history, demand), coming, R.priority_items(earned)), "stock_targets")


PLAN_PRIORITY_STOCK_SQL = f"""WITH {SCORED}, {LATEST_CLOSED},
earned AS (SELECT item_id, sum(item_price * item_cnt_day) AS revenue FROM clean
           WHERE date_block_num > (SELECT max(date_block_num) FROM clean) - 12 GROUP BY 1),
ranked AS (SELECT item_id, sum(revenue) OVER () AS total,
                  coalesce(sum(revenue) OVER (ORDER BY revenue DESC, item_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
           FROM earned WHERE revenue > 0),
sigma AS (SELECT item_id, stddev_pop(y - yhat) AS sigma FROM scored WHERE model = 'hurdle_gbt' GROUP BY 1),
t AS (SELECT l.shop_id, l.item_id, yhat, r.item_id IS NOT NULL AS priority,
             coalesce(sigma, 0.0) * CASE WHEN r.item_id IS NULL THEN 1.6449 ELSE 2.3263 END AS safety_stock
      FROM latest_34 l LEFT JOIN sigma s ON s.item_id = l.item_id
      LEFT JOIN ranked r ON r.item_id = l.item_id AND before < 0.8 * total
      WHERE model = 'hurdle_gbt' AND yhat IS NOT NULL)
SELECT shop_id, item_id, priority, safety_stock, least(greatest(yhat + safety_stock, 0.0), 20.0) AS target FROM t"""


def policy_cost_by_service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cost and fill rate of both policies at service levels from 0.90 to 0.99."""
    return R.cost_by_service_level(_model_rows(spark, data_dir))


POLICY_COST_BY_SERVICE_LEVEL_SQL = f"""WITH {_MODEL_ROWS},
sig AS (SELECT policy, stddev_pop(y - forecast) AS sigma FROM rows GROUP BY 1),
levels(target_service_level, z) AS (VALUES (0.90, 1.2816), (0.95, 1.6449), (0.97, 1.8808), (0.99, 2.3263)),
o AS (SELECT policy, target_service_level, y,
             greatest(on_hand, least(greatest(forecast + z * sigma, 0.0), 20.0)) AS available
      FROM rows JOIN sig USING (policy) CROSS JOIN levels)
SELECT policy, target_service_level::DOUBLE AS target_service_level,
       sum(available - least(available, y)) + 4.0 * sum(y - least(available, y)) AS total_cost,
       sum(least(available, y)) / (sum(y) + 1e-9) AS fill_rate
FROM o GROUP BY 1, 2"""


def plan_stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units to move between shops before the next month's order, written as a table.

    The stock target is the stored forecast of the month after the history with
    the usual safety stock; last month's demand stands for the stock on hand.
    """
    history, coming = (latest_model_forecasts(read_table(spark, data_dir, name)).where(
        (F.col("model") == HURDLE) & F.col("yhat").isNotNull()) for name in ("model_forecasts", "month_34_forecasts"))
    monthly = common.monthly(spark, data_dir)
    last = monthly.where(F.col(C.MONTH) == _last_month(monthly))
    seen = scored_rows(history.where(F.col(C.MONTH) == _last_month(monthly)), last)
    safety = seen.agg(F.coalesce(F.stddev_pop(F.col("y") - F.col("yhat")), F.lit(0.0)) * C.z_for_service_level(C.SERVICE_LEVEL))
    target = clip(F.col("yhat") + safety.scalar(), C.CLIP_LO, C.CLIP_HI)
    gap = F.round(F.coalesce(F.col(C.TARGET), F.lit(0.0)) - target, 6)
    gaps = coming.select(*C.PAIR, "yhat").join(last.select(*C.PAIR, C.TARGET), list(C.PAIR), "left").select(*C.PAIR, gap.alias("gap"))
    return materialize(stock_transfers(gaps), "stock_transfers")


PLAN_STOCK_TRANSFERS_SQL = f"""WITH {SCORED}, {LATEST_CLOSED},
sig AS (SELECT coalesce(stddev_pop(y - yhat), 0.0) AS sigma FROM scored
        WHERE model = 'hurdle_gbt' AND date_block_num = (SELECT max(date_block_num) FROM monthly)),
gaps AS (SELECT l.shop_id, l.item_id,
                round(coalesce(item_cnt_month, 0.0) - least(greatest(yhat + 1.6449 * sigma, 0.0), 20.0), 6) AS gap
         FROM latest_34 l CROSS JOIN sig
         LEFT JOIN monthly m ON m.shop_id = l.shop_id AND m.item_id = l.item_id
                            AND m.date_block_num = (SELECT max(date_block_num) FROM monthly)
         WHERE model = 'hurdle_gbt' AND yhat IS NOT NULL),
whole AS (SELECT *, CASE WHEN gap > 0 THEN floor(gap) ELSE ceil(-gap) END::BIGINT AS u FROM gaps),
queue AS (SELECT *, sum(u) OVER (PARTITION BY item_id, gap > 0 ORDER BY u DESC, shop_id ROWS UNBOUNDED PRECEDING) AS upto
          FROM whole WHERE u > 0)
SELECT g.item_id, g.shop_id AS from_shop, t.shop_id AS to_shop,
       (least(g.upto, t.upto) - greatest(g.upto - g.u, t.upto - t.u))::BIGINT AS units
FROM queue g JOIN queue t ON g.item_id = t.item_id AND g.gap > 0 AND t.gap < 0
WHERE least(g.upto, t.upto) > greatest(g.upto - g.u, t.upto - t.u)"""
