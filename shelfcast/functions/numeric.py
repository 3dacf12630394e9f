"""Column expressions for parsing delivered text into numbers and bounding values.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text after trimming: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. Anything else is not a number.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The only characters decimal text may hold.
DECIMAL_CHARS = "0123456789+-.eE"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Parse trimmed decimal text (``DECIMAL_TEXT``) to double; anything else gives null.

    Spark's string-to-double cast also accepts ``NaN``, ``Infinity``, hex
    floats and suffixes such as ``1d``, all of which need a character outside
    ``DECIMAL_CHARS``. So text made only of those characters that the cast
    accepts is exactly the decimal grammar, and the gate is a character
    translation instead of a regular expression: cleaning filters evaluate
    the parse once per conjunct, on every row of the largest table.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(F.translate(text, DECIMAL_CHARS, "") == F.lit(""), text.try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """Turn a NaN double into null, keeping other values."""
    col = _col(c)
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def clip(c: Column | str, lo: float | None, hi: float | None) -> Column:
    """Clamp to [lo, hi]; null stays null (``least``/``greatest`` would not keep it)."""
    col = _col(c)
    out = col
    if lo is not None:
        out = F.when(col < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(col > F.lit(hi), F.lit(hi)).otherwise(out)
    return out
