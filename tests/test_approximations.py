"""Approximate statistics stay within their stated error of the exact ones."""

from __future__ import annotations

import numpy as np
import pytest

import oracle
from shelfcast.queries import preparation, profiling
from shelfcast.queries.sql_common import MONTHLY, PAIRS, RAW_MONTHLY


def rank_error(values, estimate, q):
    """Distance between the rank of quantile ``q`` and the nearest rank of ``estimate``, as a share of all values."""
    values = np.sort(np.asarray(values, float))
    assert estimate in values
    low, high = np.searchsorted(values, estimate, "left"), np.searchsorted(values, estimate, "right") - 1
    rank = q * (len(values) - 1)
    return max(low - rank, rank - high, 0) / len(values)


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_price_cap(spark, data_dir):
    prices = oracle.duck(data_dir, f"""WITH {MONTHLY}, {PAIRS}
        SELECT price_mean FROM monthly SEMI JOIN pairs USING (shop_id, item_id)""")["price_mean"]
    cap = preparation.approx_price_cap(spark, data_dir).first()["cap"]
    # The means are summed in another order than in the SQL, so their last digits may differ.
    nearest = min(prices, key=lambda p: abs(p - cap))
    assert cap == pytest.approx(nearest, rel=1e-9)
    assert rank_error(prices, nearest, 0.999) <= 0.001 + 1 / len(prices)


def test_monthly_quantiles(spark, data_dir):
    demand = oracle.duck(data_dir, f"WITH {RAW_MONTHLY} SELECT date_block_num, y FROM raw_monthly").groupby("date_block_num")["y"]
    got = profiling.approx_monthly_quantiles(spark, data_dir).collect()
    assert {r["date_block_num"] for r in got} == set(demand.groups)
    for r in got:
        values = demand.get_group(r["date_block_num"])
        for q in (50, 90, 99):
            assert rank_error(values, r[f"q{q}"], q / 100) <= 0.01 + 1 / len(values)


def test_pair_counts(spark, data_dir):
    exact = oracle.duck(data_dir, f"""WITH {PAIRS}
        SELECT (SELECT count(*) FROM (SELECT DISTINCT shop_id, item_id FROM daily_sales
                WHERE date_block_num IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL)) AS history_pairs,
               (SELECT count(*) FROM pairs) AS requested_pairs""").iloc[0]
    got = profiling.approx_pair_counts(spark, data_dir).first()
    for name in ("history_pairs", "requested_pairs"):
        assert got[name] == pytest.approx(exact[name], rel=0.05)
