"""Physical plans: built-in expressions only, one series window, no panel-sized shuffle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import features as feats
from shelfcast.operators.monthly import monthly_from_raw
from shelfcast.operators.panel import build_panel, requested_pairs
from shelfcast.sources.tables import read_daily_sales, read_requests


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _feature_table(spark, data_dir):
    monthly = monthly_from_raw(read_daily_sales(spark, data_dir))
    panel = build_panel(monthly, requested_pairs(read_requests(spark, data_dir)), 34, with_context=True)
    return feats.with_features(panel, F.lit(1000.0))


def test_no_python_udf(spark, small_dir):
    plan = _plan(_feature_table(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_one_window_for_all_series_features(spark, small_dir):
    plan = _plan(_feature_table(spark, small_dir))
    assert plan.count("Window [") == 1


def _main_chain(plan) -> list[str]:
    """Node names from the root down the first child until the panel rows are generated."""
    names = []
    node = plan
    while True:
        names.append(node.nodeName())
        if node.nodeName().startswith("Generate") or node.children().isEmpty():
            return names
        node = node.children().head()


@pytest.mark.parametrize("broadcast_limit", ["10485760", "-1"])
def test_window_runs_on_the_pair_join_partitioning(spark, small_dir, broadcast_limit):
    """The exploded panel reaches the window without an exchange of its own.

    With broadcasts disabled (as when item, shop and history tables are
    large) the pair-level joins shuffle, and the panel still is not.
    """
    df = _feature_table(spark, small_dir)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    try:
        chain = _main_chain(df._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")
    below_window = chain[[i for i, n in enumerate(chain) if n.startswith("Window")][0]:]
    assert below_window[-1].startswith("Generate")
    assert not any("Exchange" in n for n in below_window)


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    from shelfcast.operators.cleaning import clean_sales
    df = clean_sales(read_daily_sales(spark, small_dir)).select("date_block_num", "shop_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date_block_num), IsNotNull(shop_id), IsNotNull(item_id)" in plan
    assert "loaded_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
