"""Jobs that plan and review with a trained model, and the backtest, against direct computations."""

from __future__ import annotations

import numpy as np
import pytest

import oracle
from shelfcast.config import BoostingParams
from shelfcast.operators import evaluation, launches, profiling, recalibration, transfers
from shelfcast.queries import models

FAST = BoostingParams(max_rounds=4)


def scored(spark, root, split):
    rows = models._scored_split(spark, root, split).toPandas()
    return rows.set_index(["shop_id", "item_id"]).sort_index()


def test_data_dictionary_counts_nulls_and_keeps_meanings(spark):
    table = spark.createDataFrame([(1, None), (None, ""), (None, "x"), (4, "nan")], "id long, `odd name` string")
    table = table.withMetadata("id", {"comment": "Number of the row"})
    assert [tuple(r) for r in profiling.data_dictionary(table, "t").collect()] == [
        ("t", "id", 1, "bigint", 50.0, "Number of the row"), ("t", "odd name", 2, "string", 25.0, "odd name")]
    assert [r["null_percent"] for r in profiling.data_dictionary(table.limit(0), "t").collect()] == [None, None]


def test_rollup_keeps_unknown_groups_apart_from_subtotals(spark):
    rows = spark.createDataFrame([(1, 1, 2.0, 1.0), (1, 2, 3.0, 5.0), (2, 3, 4.0, 0.0)], "shop_id long, item_id long, yhat double, y double")
    got = evaluation.rollup_by_group(rows, spark.createDataFrame([(1, 10), (3, 10)], "item_id long, category_id long"),
                                     spark.createDataFrame([(1, "norda")], "shop_id long, city string"))
    assert {tuple(r) for r in got.collect()} == {
        ("category_city", 10, "norda", 1, 2.0, 1.0), ("category_city", None, "norda", 1, 3.0, 5.0), ("category_city", 10, None, 1, 4.0, 0.0),
        ("category", 10, None, 2, 6.0, 1.0), ("category", None, None, 1, 3.0, 5.0),
        ("city", None, "norda", 2, 5.0, 6.0), ("city", None, None, 1, 4.0, 0.0), ("total", None, None, 3, 9.0, 6.0)}


def test_demand_class_of_each_scored_month_by_hand(spark):
    monthly = spark.createDataFrame([(m, 1, 1, y) for m, y in ((0, 2.0), (1, 2.0), (2, 0.0), (5, 8.0), (6, 4.0))],
                                    "date_block_num int, shop_id long, item_id long, item_cnt_month double")
    # Before month 2 the pair sold 2 and 2 in 2 months; before month 6 also 8, three sales in 6 months, cv2 0.5.
    latest = spark.createDataFrame([("a", m, 1, i, f) for m, i, f in ((0, 1, 1.0), (2, 1, 3.0), (5, 1, 5.0), (6, 1, 7.0), (6, 2, None))],
                                   "model string, date_block_num int, shop_id long, item_id long, yhat double")
    got = {r["date_block_num"]: tuple(r)[2:] for r in evaluation.rmse_by_demand_class(latest, monthly).collect()}
    assert got == {0: ("no_sales", 1, 1.0, 2.0), 2: ("smooth", 1, 3.0, 2.0), 5: ("intermittent", 1, 3.0, 8.0), 6: ("lumpy", 1, 3.0, 4.0)}


def test_transfers_serve_the_largest_first(spark):
    # Item 1: shops 5 and 2 give 4 each (2 first), 9 gives 1; shop 7 lacks 6, shop 3 lacks 2, shop 4 lacks 2.
    gaps = [(5, 1, 4.9), (2, 1, 4.0), (9, 1, 1.2), (7, 1, -5.1), (4, 1, -2.0), (3, 1, -1.5), (6, 1, 0.9), (8, 1, 0.0),
            (1, 2, 3.0), (2, 2, None), (1, 3, -2.0), (1, 4, 2.0), (2, 4, -0.000001)]
    got = transfers.stock_transfers(spark.createDataFrame(gaps, "shop_id long, item_id long, gap double")).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 7, 4), (1, 5, 3, 2), (1, 5, 7, 2), (1, 9, 4, 1), (4, 1, 2, 1)]


def test_new_items_follow_earlier_launches_by_hand(spark):
    # Item 1 was sold from the start. Items 2 and 3 of category 7 and item 4 without one are launches.
    monthly = spark.createDataFrame([(0, 1, 1, 9.0), (3, 1, 2, 4.0), (3, 2, 2, 2.0), (4, 1, 2, 20.0), (5, 1, 3, 1.0), (6, 2, 4, 3.0)],
                                    "date_block_num int, shop_id long, item_id long, item_cnt_month double")
    categories = spark.createDataFrame([(1, 8), (2, 7), (3, 7), (10, 7), (11, 8)], "item_id long, category_id long")
    pairs = spark.createDataFrame([(s, i) for s in (1, 2, 3) for i in (1, 10, 11, 12)], "shop_id long, item_id long")
    got = {(r["shop_id"], r["item_id"]): tuple(r)[2:] for r in launches.forecast_new_items(monthly, pairs, categories).collect()}
    assert got == {
        (1, 10): (7, 2, 2.5), (2, 10): (7, 2, 1.0), (3, 10): (7, 2, 0.0),
        **{(s, i): (c, 3, pytest.approx(f)) for i, c in ((11, 8), (12, None)) for s, f in ((1, 5 / 3), (2, 5 / 3), (3, 0.0))}}
    none = launches.forecast_new_items(monthly.limit(0), pairs, categories).collect()
    assert len(none) == 12 and all((r["n_launches"], r["forecast"]) == (0, 0.0) for r in none)


def pooled(points):
    """Non-decreasing least-squares fit of (x, y) by pooling neighbours: the x in order and their values."""
    blocks = []
    for x in sorted({x for x, _ in points}):
        own = [y for other, y in points if other == x]
        blocks.append([[x], sum(own), len(own)])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            xs, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + xs, blocks[-1][1] + total, blocks[-1][2] + n]
    return [x for xs, _, _ in blocks for x in xs], [total / n for xs, total, n in blocks for _ in xs]


def test_recalibration_matches_pooled_neighbours(spark):
    rng = np.random.default_rng(3)
    seen = {m: [(round(float(x), 1), float(rng.poisson(bias * x))) for x in rng.uniform(0, 9, 300)] for m, bias in (("a", 0.5), ("b", 1.6))}
    coming = [(m, i, float(x)) for m in ("a", "b", "new") for i, x in enumerate(rng.uniform(-1, 11, 80))]
    got = recalibration.recalibrate(
        spark.createDataFrame([(m, *p) for m, part in seen.items() for p in part], "model string, yhat double, y double"),
        spark.createDataFrame(coming, "model string, item_id long, yhat double")).collect()
    assert len(got) == len(coming)
    for r in got:
        if r["model"] == "new":
            assert r["calibrated"] is None
        else:
            assert r["calibrated"] == pytest.approx(np.interp(r["yhat"], *pooled(seen[r["model"]])))
