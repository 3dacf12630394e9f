"""Incremental, streaming and resumable jobs give the batch result exactly once."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import oracle
from shelfcast.operators import incremental as inc
from shelfcast.queries.ingest import (
    UPSERT_MONTHLY_DEMAND_SQL, read_quarantine, store_daily_sales, upsert_monthly_demand)
from shelfcast.sources.tables import read_daily_sales
from shelfcast.streaming import reorder_stream
from shelfcast.streaming.monthly_stream import monthly_demand_stream, read_stream_result, start_monthly_stream


def _batch_result(data_dir):
    return oracle.duck(data_dir, UPSERT_MONTHLY_DEMAND_SQL)


def _cuts(spark, sales, n):
    secs = sales.agg(F.percentile_approx(F.col("loaded_at").cast("double"), [i / n for i in range(1, n)])).first()[0]
    return [datetime.fromtimestamp(s, tz=timezone.utc) for s in sorted(set(secs))]


@pytest.mark.parametrize("runs", [2, 5])
def test_upsert_is_independent_of_run_split(spark, small_dir, scratch_dir, runs):
    sales = read_daily_sales(spark, small_dir)
    store = f"{scratch_dir}/store"
    for cut in _cuts(spark, sales, runs):
        inc.merge_new_sales(spark, sales, store, up_to=cut)
    inc.merge_new_sales(spark, sales, store)
    got = inc.stored_monthly_demand(spark, store).toPandas()
    assert oracle.compare(got, _batch_result(small_dir)) == []


def test_load_times_a_microsecond_apart_count_once(spark, scratch_dir):
    # Made up for the test: five sales of one item, loaded within four microseconds, two at the same time.
    start = datetime(2018, 1, 2, 3, 4, 5, 999_997, tzinfo=timezone.utc)
    sales = spark.createDataFrame(
        [("01.01.2018", 24, 1, 2, "10.0", str(float(units)), start + timedelta(microseconds=late))
         for units, late in ((1, 0), (2, 1), (3, 1), (1, 2), (4, 4))],
        "date string, date_block_num int, shop_id long, item_id long, item_price string, item_cnt_day string, loaded_at timestamp")
    for cuts in ([0, 1, 2, 3], [1], [2, 2], []):
        store = f"{scratch_dir}/{len(cuts)}{sum(cuts)}"
        merged = [inc.merge_new_sales(spark, sales, store, up_to=start + timedelta(microseconds=late)) for late in cuts]
        merged.append(inc.merge_new_sales(spark, sales, store))
        row = inc.stored_monthly_demand(spark, store).first()
        assert sum(merged) == row["n_rows"] == 5 and row["item_cnt_month"] == 11.0
        assert inc.merge_new_sales(spark, sales, store) == 0


def test_failed_run_rerun_counts_rows_once(spark, small_dir, scratch_dir, monkeypatch):
    sales = read_daily_sales(spark, small_dir)
    store = f"{scratch_dir}/store"
    cut = _cuts(spark, sales, 2)[0]
    inc.merge_new_sales(spark, sales, store, up_to=cut)

    real_commit = inc.commit

    def crash(*args, **kwargs):
        raise RuntimeError("made-up failure before the commit")

    monkeypatch.setattr(inc, "commit", crash)
    with pytest.raises(RuntimeError):
        inc.merge_new_sales(spark, sales, store)
    monkeypatch.setattr(inc, "commit", real_commit)
    inc.merge_new_sales(spark, sales, store)
    # A further run finds nothing new.
    assert inc.merge_new_sales(spark, sales, store) == 0
    got = inc.stored_monthly_demand(spark, store).toPandas()
    assert oracle.compare(got, _batch_result(small_dir)) == []


def _split_source(small_dir: str, staging: str, parts: int) -> list[str]:
    """Copy the daily sales into ``parts`` files, in their stored (load-time) order."""
    table = pq.read_table(f"{small_dir}/daily_sales.parquet")
    step = -(-table.num_rows // parts)
    os.makedirs(staging, exist_ok=True)
    names = []
    for i in range(parts):
        name = f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), f"{staging}/{name}")
        names.append(name)
    return names


def test_stream_restart_counts_every_row_once(spark, small_dir, scratch_dir):
    source, staging = f"{scratch_dir}/source", f"{scratch_dir}/staging"
    staged = _split_source(small_dir, staging, 4)
    os.makedirs(source)
    schema = read_daily_sales(spark, small_dir).schema
    out = f"{scratch_dir}/stream"
    # First run sees two files, is stopped, then restarts when two more arrive.
    for name in staged[:2]:
        os.rename(f"{staging}/{name}", f"{source}/{name}")
    start_monthly_stream(spark, source, out, files_per_batch=1, schema=schema).awaitTermination()
    for name in staged[2:]:
        os.rename(f"{staging}/{name}", f"{source}/{name}")
    start_monthly_stream(spark, source, out, files_per_batch=1, schema=schema).awaitTermination()
    # A restart with nothing new changes nothing.
    start_monthly_stream(spark, source, out, files_per_batch=1, schema=schema).awaitTermination()
    got = read_stream_result(spark, out).toPandas()
    assert oracle.compare(got, _batch_result(small_dir)) == []


def test_called_again_jobs_go_on_from_their_stored_tables(spark, small_dir, scratch_dir, monkeypatch):
    # Two deliveries of the table, the second put beside the first between the calls.
    staged = _split_source(small_dir, f"{scratch_dir}/staging", 2)
    source = f"{scratch_dir}/data/daily_sales.parquet"
    os.makedirs(source)
    os.rename(f"{scratch_dir}/staging/{staged[0]}", f"{source}/{staged[0]}")
    jobs = (upsert_monthly_demand, monthly_demand_stream)
    first = [job(spark, f"{scratch_dir}/data").agg(F.sum("n_rows")).first()[0] for job in jobs]
    os.rename(f"{scratch_dir}/staging/{staged[1]}", f"{source}/{staged[1]}")
    merged, merge = [], inc.merge_state
    monkeypatch.setattr(inc, "merge_state", lambda spark, store, run, delta, mark: merged.append(
        delta.agg(F.sum(F.col("n_rows") + F.col("n_open"))).first()[0]) or merge(spark, store, run, delta, mark))
    want = _batch_result(small_dir)
    for job, before in zip(jobs, first):
        merged.clear()
        assert oracle.compare(job(spark, f"{scratch_dir}/data").toPandas(), want) == []
        # Only rows of the second delivery, and those that share the last load time, were read.
        assert len(merged) == 1 and 0 < merged[0] < before * 1.2
        job(spark, f"{scratch_dir}/data")
        assert len(merged) == 1


def test_quarantine_reasons_cover_rejected_rows(spark, odd_dir, scratch_dir):
    path = f"{scratch_dir}/ingest"
    sales = read_daily_sales(spark, odd_dir)
    store_daily_sales(sales, path)
    q = read_quarantine(spark, path)
    clean = spark.read.parquet(f"{path}/status=clean")
    assert q.count() + clean.count() == sales.count()
    reasons = {r["reason"] for r in q.select("reason").distinct().collect()}
    assert reasons <= {"missing_key", "missing_price", "missing_units", "price_out_of_range", "units_out_of_range"}
    assert "kept" not in reasons and len(reasons) >= 4


def test_rows_that_share_the_committed_load_time_are_not_lost(spark, scratch_dir):
    # Made up for the test: one load time, delivered in two parts.
    row = lambda n, hour: ("05.01.2017", 12, 1, 2, "10.0", f"{n}.0", datetime(2017, 1, 6, hour))
    schema = "date string, date_block_num int, shop_id long, item_id long, item_price string, item_cnt_day string, loaded_at timestamp"
    first = [row(1, 5), row(2, 6)]
    store = f"{scratch_dir}/store"
    assert inc.merge_new_sales(spark, spark.createDataFrame(first, schema), store) == 2
    assert inc.merge_new_sales(spark, spark.createDataFrame([*first, row(3, 6)], schema), store) == 1
    assert inc.merge_new_sales(spark, spark.createDataFrame([*first, row(3, 6), row(4, 7)], schema), store) == 1
    got = inc.stored_monthly_demand(spark, store).first()
    assert (got["item_cnt_month"], got["price_mean"], got["n_rows"]) == (10.0, 10.0, 4)


def test_reorder_watch_corrects_earlier_days_and_restarts(spark, scratch_dir):
    # Made up for the test: deliveries of one month, the second with a late row of the 2nd and a return.
    deliveries = [
        [("02.11.2018", 1, 7, "3"), ("5.11.2018", 1, 7, "4"), ("05.11.2018", 2, 8, "1"), ("05.12.2018", 1, 7, "90")],
        [("02.11.2018", 1, 7, "3"), ("09.11.2018", 1, 7, "-8"), ("03.11.2018", 9, 7, "50"), ("31.11.2018", 1, 7, "50")]]
    source, out = f"{scratch_dir}/sales", f"{scratch_dir}/watch"
    forecasts = spark.createDataFrame([(1, 7, 3.5), (2, 7, 2.0), (2, 8, 1.0), (1, 9, 0.5)], "shop_id long, item_id long, yhat double")
    results = []
    for rows in [*deliveries, []]:
        spark.createDataFrame([(d, 34, s, i, "10.0", u) for d, s, i, u in rows],
                              "date string, date_block_num int, shop_id long, item_id long, item_price string, item_cnt_day string"
                              ).coalesce(1).write.mode("append").parquet(source)
        reorder_stream.start_day_totals(spark, source, out, reorder_stream.WATCHED_MONTH).awaitTermination()
        alerts = reorder_stream.reorder_alerts(forecasts, reorder_stream.read_day_totals(spark, out)).collect()
        results.append({r["item_id"]: (r["forecast"], r["units"], r["overtaken_on"] and r["overtaken_on"].day) for r in alerts})
    assert results[0] == {7: (5.5, 7.0, 5), 8: (1.0, 1.0, None), 9: (0.5, 0.0, None)}
    assert results[1] == results[2] == {7: (5.5, 2.0, 2), 8: (1.0, 1.0, None), 9: (0.5, 0.0, None)}
