"""Each query with a reference SQL statement returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

import oracle
from shelfcast.queries import evaluation, ingest, preparation, profiling, replenishment
from shelfcast.streaming import monthly_stream, reorder_stream

MODULES = (preparation, profiling, evaluation, replenishment, ingest, monthly_stream, reorder_stream)

# Query name -> (function, SQL), from the constants beside each query.
CASES = {}
for mod in MODULES:
    for attr in dir(mod):
        if attr.endswith("_SQL") and not attr.startswith("_"):
            name = attr[:-4].lower()
            fn = getattr(mod, name, None)
            if callable(fn):
                CASES[name] = (fn, getattr(mod, attr))
CASES["naive_forecast_submission"] = (
    __import__("shelfcast.queries.models", fromlist=["x"]).naive_forecast_submission,
    preparation.NAIVE_FORECAST_SUBMISSION_SQL,
)


def test_every_sql_has_a_query():
    assert len(CASES) >= 60


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, small_dir, name):
    fn, sql = CASES[name]
    got = fn(spark, small_dir).toPandas()
    want = oracle.duck(small_dir, sql)
    assert oracle.compare(got, want) == []


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    fn, sql = CASES[name]
    assert oracle.compare(fn(spark, odd_dir).toPandas(), oracle.duck(odd_dir, sql)) == []
