"""Laws the panel, features and forecasts must obey whatever the data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfcast import config as C
from shelfcast.operators import features as feats
from shelfcast.operators.monthly import monthly_from_raw
from shelfcast.operators.panel import build_panel, requested_pairs
from shelfcast.queries import common
from shelfcast.queries.models import naive_forecast_submission
from shelfcast.sources.tables import read_daily_sales, read_requests

KEYS = [C.SHOP, C.ITEM, C.MONTH]


def test_panel_is_pairs_times_months(spark, small_dir):
    monthly = common.monthly(spark, small_dir)
    pairs = requested_pairs(common.requests(spark, small_dir))
    panel = build_panel(monthly, pairs)
    months = monthly.agg(F.max(C.MONTH)).first()[0] + 2
    assert panel.count() == pairs.count() * months
    assert panel.select(*KEYS).distinct().count() == panel.count()


def _features(spark, sales, requests, cap):
    monthly = monthly_from_raw(sales)
    panel = build_panel(monthly, requested_pairs(requests), 34, with_context=True)
    return feats.with_features(panel, F.lit(cap))


def test_features_never_read_the_future(spark, small_dir):
    """With the price cap pinned, changing month t's sales changes no feature at or before t."""
    sales = read_daily_sales(spark, small_dir)
    requests = read_requests(spark, small_dir)
    t = 20
    # Made-up change: every sale of month t and later sells 7 more units.
    altered = sales.withColumn(
        "item_cnt_day",
        F.when(F.col(C.MONTH) >= t, (F.col("item_cnt_day").try_cast("double") + F.lit(7.0)).cast("string"))
        .otherwise(F.col("item_cnt_day")))
    base = _features(spark, sales, requests, 5000.0).where(F.col(C.MONTH) <= t)
    changed = _features(spark, altered, requests, 5000.0).where(F.col(C.MONTH) <= t)
    cols = [c for c in C.FEATURE_COLS]
    assert base.select(*cols).exceptAll(changed.select(*cols)).count() == 0
    # ... while the label of month t itself does change.
    assert base.select(C.TARGET).exceptAll(changed.select(C.TARGET)).count() > 0


def test_features_do_not_depend_on_partitioning(spark, small_dir):
    sales = read_daily_sales(spark, small_dir)
    requests = read_requests(spark, small_dir)
    a = _features(spark, sales, requests, 5000.0)
    b = _features(spark, sales.repartition(7).sortWithinPartitions(F.rand(3)), requests.repartition(3), 5000.0)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_one_forecast_per_request_within_bounds(spark, small_dir):
    out = naive_forecast_submission(spark, small_dir)
    reqs = read_requests(spark, small_dir)
    assert out.count() == reqs.count()
    assert out.select("ID").distinct().count() == reqs.count()
    bad = out.where((F.col(C.TARGET) < 0) | (F.col(C.TARGET) > 20) | F.col(C.TARGET).isNull())
    assert bad.count() == 0


def test_equal_pairs_get_equal_forecasts(spark, odd_dir):
    out = naive_forecast_submission(spark, odd_dir)
    reqs = read_requests(spark, odd_dir).where(F.col(C.SHOP).isNotNull() & F.col(C.ITEM).isNotNull())
    per_pair = reqs.join(out, "ID").groupBy(C.SHOP, C.ITEM).agg(F.countDistinct(C.TARGET).alias("k"))
    assert per_pair.where(F.col("k") > 1).count() == 0


@pytest.mark.parametrize("level,z", [(0.90, 1.2816), (0.95, 1.6449), (0.97, 1.8808), (0.99, 2.3263), (0.8, 1.6449)])
def test_service_level_table(level, z):
    assert C.z_for_service_level(level) == z
