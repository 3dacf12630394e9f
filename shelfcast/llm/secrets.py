"""Credentials in texts: known forms by pattern, unknown ones by the entropy of their characters.

Everything is built from Spark's own functions. Arrays of pieces carry a text's
matches; ``\\G`` ties each match to the end of the one before, so a text is
searched once, however long it is.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A name that announces a secret, then its value.
ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
VALUE = r"[A-Za-z0-9+/_.=-]+"
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_KEY = r"[0-9a-f]{32,}"
MIN_VALUE_CHARS = 8

#: A run of characters that keys are written in, taken whole.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
WINDOW_CHARS = 20


class CharacterClass(NamedTuple):
    """Strings that match ``pattern`` are suspect if a window has at least ``min_entropy`` bits a character."""
    pattern: str
    min_entropy: float


CLASSES = (
    CharacterClass(r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
    CharacterClass(r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/_=-]+$", 3.8),
    # Of random keys of 20 letters and digits, 99% reach 3.4 bits. Paths and names seldom have such a run.
    CharacterClass(r"^(?=.*[0-9])(?=.*[A-Za-z0-9]{20})(?:[A-Z0-9+/_=-]+|[a-z0-9+/_=-]+)$", 3.4),
    CharacterClass(r"^(?=.*[0-9])(?:[A-Z0-9+/_=-]+|[a-z0-9+/_=-]+)$", 3.8),
)

#: Strings that look random but are no secrets: UUIDs, and words or numbers joined by dashes, underscores or slashes.
ALLOWED = (
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"^/?(?:[A-Za-z]+|[0-9]+)(?:[/_=-]+(?:[A-Za-z]+|[0-9]+))+/?$",
)

KINDS = ("assign", "access", "hex", "entropy")
NO_SPANS = "array<struct<start: int, kind: int, end: int>>"
REDACTED = "[REDACTED]"


def _pieces(text: Column, pattern: str, value: str = "") -> Column:
    """A text cut into pieces of ``gap``, ``lead`` (matches ``pattern``) and ``value``; the last has only a gap."""
    cut = F.lit(rf"(?s)\G(.*?)(?:({pattern})({value})|\z)")
    return F.arrays_zip(*[F.regexp_extract_all(text, cut, F.lit(group)).alias(name)
                          for group, name in ((1, "gap"), (2, "lead"), (3, "value"))])


def _running_sum(values: Column) -> Column:
    """Sums of an array up to each element. Blocks keep the work near proportional to its length."""
    block = 256
    total = lambda a: F.aggregate(a, F.lit(0), lambda s, v: s + v)
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / block).cast("int")),
                         lambda b: F.slice(values, b * block + 1, block))
    before = lambda sums: F.transform(sums, lambda _, i: total(F.slice(sums, F.lit(1), i)))
    within = lambda part, start: F.transform(part, lambda _, i: start + total(F.slice(part, F.lit(1), i + 1)))
    return F.when(F.size(values) > 0, F.flatten(F.zip_with(blocks, before(F.transform(blocks, total)), within))
                  ).otherwise(F.array().cast("array<int>"))


def _spans(text: Column, kind: int, pattern: str, value: str, found: Column, is_secret) -> Column:
    """Spans of the pieces that ``is_secret`` accepts, in texts that ``found`` holds for."""
    pieces = _pieces(text, pattern, value)
    ends = _running_sum(F.transform(pieces, lambda p: F.length(p["gap"]) + F.length(p["lead"]) + F.length(p["value"])))
    spans = F.zip_with(pieces, ends, lambda p, end: F.when(
        (F.length(p["lead"]) > 0) & is_secret(p),
        F.struct((end - F.length(p["lead"]) - F.length(p["value"])).alias("start"), F.lit(kind).alias("kind"),
                 end.alias("end"))))
    return F.when(found, F.filter(spans, lambda s: s.isNotNull())).otherwise(F.array().cast(NO_SPANS))


def highest_entropy(string: Column, window: int = WINDOW_CHARS) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window`` successive ASCII characters.

    The window moves on by taking the leaving character out of the counts and
    the entering one in; the entropy follows from the change of two counts.
    """
    chars = F.transform(F.split(string, ""), F.ascii)
    term = lambda n: F.when(n > 0, n * F.log2(n)).otherwise(0.0)
    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("terms"), F.lit(0.0).alias("best"),
                     F.lit(0).alias("at"))

    def move(state: Column, entering: Column, chars: Column) -> Column:
        full = state["at"] >= window
        leaving = F.when(full, F.get(chars, state["at"] - window)).otherwise(-1)
        gone = F.when(full, F.get(state["counts"], leaving)).otherwise(0)
        there = F.get(state["counts"], entering) - (leaving == entering).cast("int")
        terms = state["terms"] - term(gone) + term(gone - 1) + term(there + 1) - term(there)
        counts = F.transform(state["counts"], lambda n, c: n + (c == entering).cast("int") - (c == leaving).cast("int"))
        entropy = F.when(state["at"] + 1 >= window, F.log2(F.lit(float(window))) - terms / window).otherwise(0.0)
        return F.struct(counts.alias("counts"), terms.alias("terms"),
                        F.greatest(state["best"], entropy).alias("best"), (state["at"] + 1).alias("at"))

    return F.aggregate(chars, start, lambda s, c: move(s, c, chars), lambda s: s["best"])


def is_random_string(string: Column, classes: Sequence[CharacterClass] = CLASSES,
                     allowed: Sequence[str] = ALLOWED) -> Column:
    """Whether a candidate reaches the entropy of its character class and no allow-list pattern fits it."""
    needed = F.lit(None).cast("double")
    for of_class in reversed(classes):
        needed = F.when(string.rlike(of_class.pattern), of_class.min_entropy).otherwise(needed)
    suppressed = F.lit(False)
    for pattern in allowed:
        suppressed = suppressed | string.rlike(pattern)
    return F.when(needed.isNull() | suppressed, False).otherwise(highest_entropy(string) >= needed)


def _long_value(piece: Column) -> Column:
    return F.length(piece["value"]) >= MIN_VALUE_CHARS


def find_secrets(docs: DataFrame, text_col: str = "text", classes: Sequence[CharacterClass] = CLASSES,
                 allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Every row of ``docs`` with an array column ``secrets`` of ``start``, ``kind`` and ``end``.

    Positions are code points, ends exclusive; ``kind`` is a place in KINDS. The
    array is sorted by start, then kind. Spans of different kinds may overlap.
    The allow-list suppresses only what entropy finds. The column replaces one
    of that name; all other columns stay. Null and empty texts have no secrets.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    secrets = F.concat(
        _spans(text, 0, ASSIGNMENT, VALUE, text.rlike(ASSIGNMENT + VALUE), _long_value),
        _spans(text, 1, ACCESS_KEY, "", text.rlike(ACCESS_KEY), lambda p: F.lit(True)),
        _spans(text, 2, HEX_KEY, "", text.rlike(HEX_KEY), lambda p: F.lit(True)),
        _spans(text, 3, CANDIDATE, "", text.rlike(CANDIDATE), lambda p: is_random_string(p["lead"], classes, allowed)))
    return docs.withColumn("secrets", F.array_sort(secrets))


def spans_text(secrets: Column, kinds: int = len(KINDS)) -> Column:
    """Spans of the first ``kinds`` kinds as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.filter(secrets, lambda s: s["kind"] < kinds), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact_secrets(docs: DataFrame, text_col: str = "text", classes: Sequence[CharacterClass] = CLASSES,
                   allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``docs`` with each secret in ``text_col`` replaced by REDACTED; names that announce one stay.

    Texts without secrets, null texts and all other columns stay as they are.
    """
    def replaced(text: Column, pattern: str, value: str, is_secret, put) -> Column:
        return F.when(text.rlike(pattern + value), F.array_join(F.transform(
            _pieces(text, pattern, value), lambda p: F.concat(p["gap"], F.when(
                (F.length(p["lead"]) > 0) & is_secret(p), put(p)).otherwise(F.concat(p["lead"], p["value"])))), "")
        ).otherwise(text)

    whole = lambda p: F.lit(REDACTED)
    steps = ((ASSIGNMENT, VALUE, _long_value, lambda p: F.concat(p["lead"], F.lit(REDACTED))),
             (ACCESS_KEY, "", lambda p: F.lit(True), whole), (HEX_KEY, "", lambda p: F.lit(True), whole),
             (CANDIDATE, "", lambda p: is_random_string(p["lead"], classes, allowed), whole))
    for step in steps:
        docs = docs.withColumn(text_col, replaced(F.col(text_col), *step))
    return docs
