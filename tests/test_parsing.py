"""Decimal parsing accepts exactly the decimal grammar, whatever text arrives."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.functions.numeric import DECIMAL_CHARS, DECIMAL_TEXT, parse_decimal

# Awkward texts: forms Spark's cast accepts but decimal text excludes, padding,
# separators, overflow and empty input.
AWKWARD = ["1d", "1F", "0x1p3", "NaN", "-Infinity", "inf", "1e999", " 2.0 ", "1.e3", "+.5", ".", "e5", "1e",
           "1,0", "1 299,00", "1.0.0", "--1", "+-1", "", "   ", "abc", "n/a", "1e3", "-1.0", "00012", "1E+03"]


def _expected(text: str | None) -> float | None:
    if text is None:
        return None
    t = text.strip()
    return float(t) if re.match(DECIMAL_TEXT, t) else None


def _parsed(spark, texts: list[str | None]) -> list[float | None]:
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(parse_decimal("t")).collect()]


def test_awkward_texts(spark):
    texts = AWKWARD + [None]
    assert _parsed(spark, texts) == [_expected(t) for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=DECIMAL_CHARS + " xdN", max_size=8), min_size=1, max_size=40))
def test_generated_texts(spark, texts):
    assert _parsed(spark, texts) == [_expected(t) for t in texts]


def test_parse_is_null_safe(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(parse_decimal(F.col("t"))).first()[0] is None


def test_large_ids_survive_csv(spark, scratch_dir):
    from shelfcast.sources.tables import read_requests_csv
    large = 2 ** 53 + 1
    with open(f"{scratch_dir}/requests.csv", "w") as f:
        f.write(f"ID, shop_id ,item_id\n1,{large},5.0\n2, 7 ,junk\n")
    rows = sorted(tuple(r) for r in read_requests_csv(spark, f"{scratch_dir}/requests.csv").collect())
    assert rows == [(1, large, 5), (2, 7, None)]
