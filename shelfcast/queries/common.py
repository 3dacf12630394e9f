"""Shared inputs of the queries: cleaned sales, monthly demand and the requested panel.

Each query is a function of ``(spark, data_dir)`` that reads the workload's
tables from ``data_dir`` and returns a DataFrame. Most write tables to the
work folder while they build it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.cleaning import clean_sales
from shelfcast.operators.monthly import monthly_from_raw, monthly_raw
from shelfcast.operators.panel import build_panel, price_cap, requested_pairs
from shelfcast.session import materialize
from shelfcast.sources.tables import read_daily_sales, read_model_forecasts, read_requests


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_daily_sales(spark, data_dir)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, data_dir)


def model_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_model_forecasts(spark, data_dir)


def monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean monthly demand of all pairs, requested or not, materialised once.

    Queries read it in several branches (history maps, context statistics,
    scalar subqueries for the horizon and the price cap) whose column-pruned
    plans differ, so without materialising it each branch would rescan and
    re-clean the raw daily sales. It is written as a Parquet table under the
    work folder, which cuts lineage back to the raw scan and lets each branch
    read only its columns.
    """
    return materialize(monthly_from_raw(sales(spark, data_dir)), "monthly_demand")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily sales; enough to find the months, without a roll-up or a shuffle of rows."""
    return clean_sales(sales(spark, data_dir))


def raw_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfiltered profiling roll-up."""
    return monthly_raw(sales(spark, data_dir))


def panel(spark: SparkSession, data_dir: str, with_context: bool = False) -> DataFrame:
    """Zero-filled panel of requested pairs for months 0..forecast month."""
    m = monthly(spark, data_dir)
    return build_panel(m, requested_pairs(requests(spark, data_dir)), with_context=with_context)


def panel_and_cap(spark: SparkSession, data_dir: str):
    """The panel with context statistics and the price cap as a scalar column."""
    m = monthly(spark, data_dir)
    pairs = requested_pairs(requests(spark, data_dir))
    return build_panel(m, pairs, with_context=True), price_cap(m, pairs).scalar()
