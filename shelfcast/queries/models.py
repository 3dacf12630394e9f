"""Queries of the modelling stage: encodings, both hurdle stages, the benchmark and forecasts.

All share one folder per input under the work folder. What one of them has
prepared or trained there, the others load; changed input files or training
settings lead to another folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import config as C
from shelfcast.operators import backtest, replenishment
from shelfcast.operators import model as M
from shelfcast.operators.forecasts import forecast_for_requests, latest_model_forecasts, scored_rows
from shelfcast.operators.monthly import horizon_values, monthly_from_raw
from shelfcast.operators.panel import demand_at, requested_pairs
from shelfcast.plans import stages
from shelfcast.queries import common
from shelfcast.session import ensure_checkpoint_dir, job_dir, materialize, run_dir
from shelfcast.sources.outputs import write_forecast_csv
from shelfcast.sources.tables import read_table, table_path

KEYS = [C.SHOP, C.ITEM]

#: Part of the folder name of stored features and models: raise it when a feature's formula or the training changes.
FORMULAS = 3


def _root(spark: SparkSession, data_dir: str) -> str:
    inputs = [table_path(data_dir, name) for name in ("daily_sales", "forecast_requests")]
    return job_dir(spark, "forecast", inputs, (FORMULAS, C.FEATURE_COLS, C.OCCURRENCE_PARAMS, C.MAGNITUDE_PARAMS))


def _prepared(spark: SparkSession, data_dir: str) -> str:
    root = _root(spark, data_dir)
    stages.ensure_prepared(spark, common.sales(spark, data_dir), common.requests(spark, data_dir), root)
    ensure_checkpoint_dir(spark)
    return root


def _trained(spark: SparkSession, data_dir: str) -> str:
    root = _root(spark, data_dir)
    stages.ensure_trained(spark, common.sales(spark, data_dir), common.requests(spark, data_dir), root)
    return root


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole preparation job; returns the written feature sets with their split label."""
    root = _prepared(spark, data_dir)
    return spark.read.parquet(stages.Layout(root).features)


def encode_categorical_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical encodings of every panel row, fitted on training months only.

    ``shop_id_enc`` and ``item_id_enc`` are smoothed training means of demand
    (the training mean for ids unseen in training); ``month_idx`` and
    ``year_idx`` are nominal indices (an extra index for unseen values).
    """
    root = _prepared(spark, data_dir)
    cols = list(C.FEATURE_COLS)
    train = stages.read_split(spark, root, "train", cols)
    every = spark.read.parquet(stages.Layout(root).features)
    enc = M.fit_id_encoding(train, "y")
    from pyspark.ml import Pipeline
    indexers = Pipeline(stages=M.feature_stages(cols)[:-1]).fit(train)
    out = indexers.transform(enc.apply(every))
    return out.select(*KEYS, C.MONTH, "split", "shop_id_enc", "item_id_enc",
                      F.col("month_idx").cast("int"), F.col("year_idx").cast("int"))


def fit_occurrence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of a sale for every validation-month panel row from the occurrence stage."""
    root = _trained(spark, data_dir)
    occurrence = stages.load_fitted(spark, root, "occurrence")
    return occurrence.transform(stages.read_split(spark, root, "valid")).select(*KEYS, "p_sale")


def fit_magnitude_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected units for every validation-month panel row with a sale, from the magnitude stage."""
    root = _trained(spark, data_dir)
    magnitude = stages.load_fitted(spark, root, "magnitude")
    sold = stages.read_split(spark, root, "valid").where("y > 0")
    return magnitude.transform(sold).select(*KEYS, F.col("prediction").alias("units_if_sale"))


def select_boosting_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation loss after each boosting round of both stages, with the kept round marked."""
    return spark.read.parquet(stages.Layout(_trained(spark, data_dir)).rounds)


def train_hurdle_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole training job: fit, select rounds, save the model bundle; one summary row per stage."""
    return spark.read.parquet(stages.Layout(_trained(spark, data_dir)).summary)


def hurdle_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both stages' scores and the clipped expected demand of every forecast-month panel row."""
    return stages.score_test(spark, _trained(spark, data_dir)).select(*KEYS, "p_sale", "units_if_sale", "yhat")


def fit_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark regressor on seven simple features; clipped forecasts of validation rows."""
    root = _prepared(spark, data_dir)
    va = stages.read_split(spark, root, "valid")
    base = M.fit_baseline(stages.read_split(spark, root, "train"), va)
    pred = base.transform(va)
    return pred.select(*KEYS, M.clip(F.col("prediction"), C.CLIP_LO, C.CLIP_HI).alias("yhat"))


def forecast_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole inference job: load the saved model (trained first if there is none) and write the forecast file."""
    return stages.infer(spark, common.requests(spark, data_dir), _trained(spark, data_dir))


def forecast_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare, train and infer; a call after a stop goes on after the last completed job."""
    root = _root(spark, data_dir)
    return stages.forecast_end_to_end(spark, common.sales(spark, data_dir), common.requests(spark, data_dir), root)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's share of the loss reduction in both stages of the trained model, in the order of the manifest."""
    bundle, *fitted = stages.load_bundle(spark, _trained(spark, data_dir))
    cols = bundle["feature_cols"]
    return spark.createDataFrame(
        [(stage.name, position, feature, share) for stage in fitted
         for position, (feature, share) in enumerate(zip(cols, M.feature_importance(stage, cols)), 1)],
        "stage string, position int, feature string, importance double")


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the hurdle model on each of the last six labelled months, trained anew on the months before it."""
    ensure_checkpoint_dir(spark)
    forecasts = backtest.rolling_origin_forecasts(
        common.monthly(spark, data_dir), requested_pairs(common.requests(spark, data_dir)))
    return materialize(backtest.backtest_errors(forecasts), "backtest")


def _scored_splits(spark: SparkSession, root: str, *splits: str) -> list[DataFrame]:
    """The trained model's forecast of every pair in the month of each split, with its demand there and the month before."""
    _, occurrence, magnitude = stages.load_bundle(spark, root)
    return [M.hurdle_predict(occurrence, magnitude, stages.read_split(spark, root, split), keys=(*KEYS, "y", "cnt_lag_1"))
            for split in splits]


def _scored_split(spark: SparkSession, root: str, split: str) -> DataFrame:
    return _scored_splits(spark, root, split)[0]


def plan_next_month_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every requested item each shop orders for the next month.

    The stock to start with is the forecast and a safety stock from the same
    model's error in the last labelled month; last month's demand stands for the
    stock on hand.
    """
    root = _trained(spark, data_dir)
    seen, coming = _scored_splits(spark, root, "valid", "test")
    seen = seen.select(F.lit("hurdle").alias("policy"), "y", F.col("yhat").alias("forecast"))
    sigma = materialize(seen.groupBy("policy").agg(F.stddev_pop(F.col("y") - F.col("forecast")).alias("sigma")), "forecast_error")
    coming = coming.select(
        F.lit("hurdle").alias("policy"), *KEYS, F.col("yhat").alias("forecast"), F.col("cnt_lag_1").alias("on_hand"))
    plan = replenishment.order_plan(coming, sigma=sigma)
    return materialize(plan.select(*KEYS, "forecast", "safety_stock", "on_hand", "target", "order_qty"), "orders")


def review_closed_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored, new and last-month forecasts of the month after the history, against its sales delivered since.

    The new forecast comes from the trained model, whose training never reads the later delivery.
    """
    root = _trained(spark, data_dir)
    new = _scored_split(spark, root, "test").select(*KEYS, F.col("yhat").alias("new"), F.col("cnt_lag_1").alias("lag1"))
    month = stages.load_record(spark, root)["test_block"]
    closed = monthly_from_raw(read_table(spark, data_dir, "month_34_sales")).where(F.col(C.MONTH) == month)
    stored = latest_model_forecasts(read_table(spark, data_dir, "month_34_forecasts")).where(F.col(C.MONTH) == month)
    rows = scored_rows(stored, closed).join(new, KEYS)
    rmse = lambda c: F.sqrt(F.avg(F.pow(F.col("y") - F.col(c), F.lit(2))))
    return materialize(rows.groupBy("model").agg(
        F.count("*").alias("n"), rmse("yhat").alias("rmse"), F.avg(F.col("y") - F.col("yhat")).alias("bias"),
        rmse("new").alias("rmse_new"), rmse("lag1").alias("rmse_lag1")), "month_review")


def naive_forecast_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's pair demand in the last labelled month as its forecast, written as a file."""
    m = common.monthly(spark, data_dir)
    requests = common.requests(spark, data_dir)
    _, month = horizon_values(m)
    sub = forecast_for_requests(requests, demand_at(m, requested_pairs(requests), [month]), "lag1")
    return write_forecast_csv(spark, sub, run_dir(spark, "naive_forecast_file"))
