"""Typing and validation of raw daily sale records.

Every function here is a narrow transformation (no shuffle): it runs in the
scan stage, right above the Parquet reader, so at any scale cleaning costs one
pass over the data and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import config as C
from shelfcast.functions.numeric import parse_decimal

KEY_COLS = (C.MONTH, C.SHOP, C.ITEM)

# Cleaning rules in the order they are checked; a row gets the first that fails.
RULES = ("missing_key", "missing_price", "missing_units", "price_out_of_range", "units_out_of_range")
KEPT = "kept"


def coerce_numeric(sales: DataFrame, cols=("item_price", "item_cnt_day")) -> DataFrame:
    """Parse the price and units text of every row; unparsable text becomes null."""
    return sales.withColumns({c: parse_decimal(c) for c in cols})


def _keys_present() -> Column:
    return F.col(C.MONTH).isNotNull() & F.col(C.SHOP).isNotNull() & F.col(C.ITEM).isNotNull()


def price_in_range(c: Column | str = "item_price") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return (c >= F.lit(C.PRICE_MIN)) & (c < F.lit(C.PRICE_MAX))


def units_in_range(c: Column | str = "item_cnt_day") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    if -C.UNITS_MIN == C.UNITS_MAX:
        # One evaluation of the (parsed) value instead of two.
        return F.abs(c) < F.lit(C.UNITS_MAX)
    return (c > F.lit(C.UNITS_MIN)) & (c < F.lit(C.UNITS_MAX))


def rejection_rule(price: str = "item_price", units: str = "item_cnt_day") -> Column:
    """Name of the first cleaning rule a typed row fails, or ``kept``."""
    p, u = F.col(price), F.col(units)
    return (
        F.when(~_keys_present(), F.lit("missing_key"))
        .when(p.isNull(), F.lit("missing_price"))
        .when(u.isNull(), F.lit("missing_units"))
        .when(~price_in_range(p), F.lit("price_out_of_range"))
        .when(~units_in_range(u), F.lit("units_out_of_range"))
        .otherwise(F.lit(KEPT))
    )


def is_clean() -> Column:
    """True for a typed row that passes every cleaning rule.

    The range checks are false for a missing price or units, so they cover
    the missing-value rules too (each conjunct re-evaluates the parse).
    """
    return _keys_present() & price_in_range() & units_in_range()


def clean_sales(sales: DataFrame) -> DataFrame:
    """Typed rows that have keys, a parsable price and units, and values in range.

    Returns (negative units) and price 0 stay; repeated rows all stay, because
    nothing marks a repeat as wrong. The raw date text is kept even when it
    does not parse: the month index is authoritative.
    """
    typed = coerce_numeric(sales)
    return typed.where(is_clean()).select(
        "date", C.MONTH, C.SHOP, C.ITEM, "item_price", "item_cnt_day",
        *(["loaded_at"] if "loaded_at" in sales.columns else []),
    )


def rejection_counts(sales: DataFrame) -> DataFrame:
    """Rows per first failing rule (``kept`` for clean rows); counts sum to the table size."""
    typed = coerce_numeric(sales)
    return typed.groupBy(rejection_rule().alias("rule")).agg(F.count(F.lit(1)).alias("rows"))
