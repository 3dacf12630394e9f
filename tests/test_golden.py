"""Golden values on small hand-built tables covering the easy-to-get-wrong cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shelfcast import config as C
from shelfcast.operators import evaluation as ev
from shelfcast.operators import features as feats
from shelfcast.operators.monthly import monthly_from_raw
from shelfcast.operators.panel import build_panel, price_cap, requested_pairs
from shelfcast.sources.tables import read_requests_csv, read_sales_csv

# Made-up delivery with dirty rows; the spaces in the header are deliberate.
SALES_CSV = """date, date_block_num ,shop_id,item_id, item_price,item_cnt_day
02.01.2013,0,1,10,100,2
15.01.2013,0,1,10,200,1
20.01.2013,0,2,10,120,25
31.02.2013,1,1,11,50,1
03.03.2013,2,1,10,110,5
09.04.2013,3,1,10,90,-1
05.05.2013,4,1,10,130,4
06.05.2013,4,1,11,0,2
07.05.2013,4,1,10,-1,1
08.05.2013,4,1,10,100000,1
09.05.2013,4,1,10,100,1000
10.05.2013,4,1,10,100,-1000
11.05.2013,4,1,10,abc,1
12.05.2013,4,,10,100,1
13.05.2013,4,1,10,100,
"""

# A never-sold pair, a repeated pair and a malformed key.
REQUESTS_CSV = """ID,shop_id,item_id
0,1,10
1,1,11
2,2,12
3,1,10
4,x,10
"""


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("csv")
    (d / "sales.csv").write_text(SALES_CSV)
    (d / "requests.csv").write_text(REQUESTS_CSV)
    sales = read_sales_csv(spark, str(d / "sales.csv"))
    requests = read_requests_csv(spark, str(d / "requests.csv"))
    return sales, requests


def test_monthly_roll_up(delivered):
    sales, _ = delivered
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in monthly_from_raw(sales).collect()}
    assert got == {
        (0, 1, 10): (3.0, 150.0),
        (0, 2, 10): (20.0, 120.0),
        (1, 1, 11): (1.0, 50.0),
        (2, 1, 10): (5.0, 110.0),
        (3, 1, 10): (0.0, 90.0),
        (4, 1, 10): (4.0, 130.0),
        (4, 1, 11): (2.0, 0.0),
    }


def test_requests_keep_malformed_rows(delivered):
    _, requests = delivered
    rows = sorted(requests.collect(), key=lambda r: r["ID"])
    assert len(rows) == 5 and rows[4]["shop_id"] is None


@pytest.fixture(scope="module")
def feature_rows(spark, delivered):
    sales, requests = delivered
    monthly = monthly_from_raw(sales)
    pairs = requested_pairs(requests)
    panel = build_panel(monthly, pairs, with_context=True)
    cap = price_cap(monthly, pairs).first()["cap"]
    table = feats.with_features(panel, F.lit(cap)).withColumn(
        "nz_6_any", F.lit(None).cast("int"))
    any_table = feats.with_features(panel, F.lit(cap), any_count=True).select(
        C.SHOP, C.ITEM, C.MONTH, F.col("nz_6").alias("nz_6_any"))
    rows = table.drop("nz_6_any").join(any_table, [C.SHOP, C.ITEM, C.MONTH]).collect()
    return cap, {(r[C.SHOP], r[C.ITEM], r[C.MONTH]): r for r in rows}


def test_panel_shape_and_cap(feature_rows):
    cap, rows = feature_rows
    assert len(rows) == 18
    assert cap == pytest.approx(149.9)


EXPECTED_1_10 = {
    C.TARGET: [3, 0, 5, 0, 4, 0],
    "cnt_lag_1": [0, 3, 0, 5, 0, 4],
    "sum_3": [0, 3, 3, 8, 5, 9],
    "std_3": [0, 1.414214, 1.414214, 2.054805, 2.357023, 2.160247],
    "nz_3": [0, 1, 1, 2, 1, 2],
    "sum_6": [0, 3, 3, 8, 8, 12],
    "nz_6": [0, 1, 1, 2, 2, 3],
    "nz_6_any": [0, 1, 1, 1, 1, 1],
    "recency": [99, 1, 2, 1, 2, 1],
    "sold_cum_lag1": [0, 1, 1, 2, 2, 3],
    "global_mean": [0, 11.5, 1, 5, 0, 3],
    "global_pairs": [0, 2, 1, 1, 1, 2],
    "item_mean": [0, 11.5, 0, 5, 0, 4],
    "item_shops": [0, 2, 0, 1, 1, 1],
    "shop_mean": [0, 3, 1, 5, 0, 3],
    "item_log_price_mean": [0, 4.912655, 0, 4.709530, 4.510860, 4.875197],
    "log_price_last": [0, 5.016617, 5.016617, 4.709530, 4.510860, 4.875197],
    "price_missing_last": [1, 0, 0, 0, 0, 0],
}


@pytest.mark.parametrize("column", sorted(EXPECTED_1_10))
def test_series_features_of_pair(feature_rows, column):
    _, rows = feature_rows
    got = [rows[(1, 10, t)][column] for t in range(6)]
    assert got == pytest.approx(EXPECTED_1_10[column], abs=1e-5)


def test_never_sold_pair(feature_rows):
    _, rows = feature_rows
    for t in range(6):
        assert rows[(2, 12, t)]["recency"] == 99
        assert rows[(2, 12, t)]["price_missing_last"] == 1


def test_features_have_no_nulls(feature_rows):
    _, rows = feature_rows
    for r in rows.values():
        assert all(r[c] is not None for c in C.FEATURE_COLS)


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(
        [(1, 1, 0.0, 0.5, 3.0), (1, 2, 2.0, 1.0, 0.0), (1, 3, 5.0, 4.0, 5.0), (1, 4, 20.0, 12.0, 10.0)],
        "shop_id bigint, item_id bigint, y double, yhat double, lag1 double")


def test_accuracy_measures(scored):
    long = ev.unpivot_forecasts(scored, {"model": "yhat", "lag1": "lag1"})
    acc = {r["forecast"]: r for r in ev.accuracy(long, by=("forecast",)).collect()}
    sig = {r["forecast"]: r["sigma"] for r in ev.residual_sigma(long, by=("forecast",)).collect()}
    assert acc["model"]["rmse"] == pytest.approx(4.069705, abs=1e-6)
    assert acc["model"]["bias"] == pytest.approx(2.375)
    assert sig["model"] == pytest.approx(3.304826, abs=1e-6)
    assert acc["lag1"]["rmse"] == pytest.approx(5.315073, abs=1e-6)
    assert acc["lag1"]["bias"] == pytest.approx(2.25)
    assert sig["lag1"] == pytest.approx(4.815340, abs=1e-6)


def test_tail_report_with_empty_threshold(scored):
    rows = scored.withColumn("model", F.lit("m")).withColumn(C.MONTH, F.lit(33))
    got = {r["thr"]: (r["n"], r["mean_y"], r["mean_yhat"])
           for r in ev.tail_report(rows, thresholds=(0, 5, 10, 15, 25)).collect()}
    assert got[0.0] == (4, 6.75, 4.375)
    assert got[5.0] == (2, 12.5, 8.0)
    assert got[10.0] == (1, 20.0, 12.0)
    assert got[15.0] == (1, 20.0, 12.0)
    assert got[25.0] == (0, None, None)


def test_deciles_with_ties(spark):
    vals = [0, 0, 0, 0, 0, 0, 1, 2, 3, 4]
    df = spark.createDataFrame([("m", 33, float(v), float(v)) for v in vals],
                               "model string, date_block_num int, y double, yhat double")
    bins = sorted(ev.decile_calibration(df).collect(), key=lambda r: r["bin"])
    assert [r["n"] for r in bins] == [6, 1, 1, 1, 1]
    assert [r["lower"] for r in bins] == pytest.approx([0, 0.4, 1.3, 2.2, 3.1])
    assert bins[-1]["upper"] == pytest.approx(4.0)


def test_constant_forecast_is_one_bin(spark):
    df = spark.createDataFrame([("m", 1, float(i), 2.0) for i in range(5)],
                               "model string, date_block_num int, y double, yhat double")
    bins = ev.decile_calibration(df).collect()
    assert len(bins) == 1 and bins[0]["n"] == 5 and bins[0]["lower"] == bins[0]["upper"] == 2.0


def test_histogram_constant_values_widen(spark):
    from shelfcast.operators.histogram import histogram
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = sorted(histogram(df, "v", 4).collect(), key=lambda r: r["bin"])
    assert [r["n"] for r in rows] == [0, 0, 2, 0]
    assert rows[0]["lower"] == 2.5 and rows[-1]["upper"] == 3.5


def test_histogram_last_bin_closed(spark):
    from shelfcast.operators.histogram import histogram
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (10.0,)], "v double")
    rows = sorted(histogram(df, "v", 5).collect(), key=lambda r: r["bin"])
    assert [r["n"] for r in rows] == [2, 1, 0, 0, 1]
    assert not any(math.isnan(r["upper"]) for r in rows)
