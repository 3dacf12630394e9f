"""Exact quantiles by selection equal Spark's exact percentile, however few cells a pass may use."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.quantiles import quantile_array

QS = [0.0, 0.1, 0.25, 0.5, 0.9, 0.999, 1.0]


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(7)
    rows = []
    # Made-up groups: continuous values, heavy ties, one value, a constant group and a null key.
    rows += [("cont", rng.gauss(100, 30)) for _ in range(3000)]
    rows += [("ties", float(rng.randint(0, 5))) for _ in range(2500)]
    rows += [("one", 4.25)]
    rows += [("const", 7.0) for _ in range(400)]
    rows += [(None, rng.random()) for _ in range(300)]
    rows += [("cont", None) for _ in range(20)]
    return spark.createDataFrame(rows, "g string, v double")


@pytest.mark.parametrize("cells", [8, 100_000])
def test_matches_exact_percentile(spark, values, cells):
    got = {r["g"]: r["_q"] for r in quantile_array(values, "v", QS, by=["g"], cells=cells).collect()}
    want = {r["g"]: r["p"] for r in values.groupBy("g").agg(
        F.percentile("v", F.array(*[F.lit(q) for q in QS])).alias("p")).collect()}
    assert got.keys() == want.keys()
    for g in want:
        assert got[g] == pytest.approx(want[g], rel=1e-12, abs=1e-12), g


def test_ungrouped(spark, values):
    got = quantile_array(values, "v", [0.5, 0.999], cells=50).first()["_q"]
    want = values.agg(F.percentile("v", F.array(F.lit(0.5), F.lit(0.999)))).first()[0]
    assert got == pytest.approx(want, rel=1e-12)


def test_extreme_values_end_the_search(spark):
    inf = float("inf")
    rows = [(v,) for v in [-inf, -inf, -1e308, 0.0, 5e-324, 1e-300, 1.0, 1.75e308, inf, float("nan"), None] for _ in range(5)]
    got = quantile_array(spark.createDataFrame(rows, "v double"), "v", [0.0, 0.5, 1.0], cells=4).first()["_q"]
    assert got == [-inf, 5e-324, inf]
    assert quantile_array(spark.createDataFrame([], "v double"), "v", [0.5]).count() == 0


def test_no_pass_counts_more_cells_than_allowed(spark, monkeypatch):
    from shelfcast.operators import quantiles

    passes = []
    monkeypatch.setattr(quantiles, "_cell", lambda cells, cell=quantiles._cell: passes.append(cell(cells)) or passes[-1])
    values = spark.range(5000).select(F.sqrt("id").alias("_v"))
    quantile_array(values, "_v", [0.5], cells=16)
    whole = F.struct(F.lit(0.0).alias("lo"), F.sqrt(F.lit(4999.0)).alias("hi"), F.lit(5000).alias("n"))
    assert len(passes) > 2 and values.withColumn("_range", whole).select(passes[0]).distinct().count() <= 16
