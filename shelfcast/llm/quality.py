"""Quality rules for documents, with verdicts on whole hosts.

A document fails its own rules when it is too short or mostly repeats itself.
The failures of each host then give its failure rate. Rates of hosts with few
documents are unreliable, so they are shrunk towards the rate of all hosts with
a beta prior fitted to the hosts themselves. A host whose shrunk rate is above
the limit is rejected with all its documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.session import materialize

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MAX_HOST_FAILURE_RATE = 0.9

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Number of words inside three-word windows that occur at least twice."""
    n = len(words)
    if n < 4:
        return 0
    first_seen: dict[bytes, int] = {}
    ids = np.fromiter(map(first_seen.setdefault, words, range(n)), np.int64, n)
    # Ids are below n, so a pair fits 64 bits; ranking the pairs makes room for the third word.
    _, pairs = np.unique(ids[:-2] * n + ids[1:-1], return_inverse=True)
    _, window, count = np.unique(pairs * n + ids[2:], return_inverse=True, return_counts=True)
    repeated = count[window] > 1
    covered = np.zeros(n, bool)
    for offset in range(3):
        covered[offset:n - 2 + offset] |= repeated
    return int(covered.sum())


def measure_text(text: bytes) -> tuple[int, int, int, int, int]:
    """The five measures of one UTF-8 text, in the order of MEASURES."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    # Code points are the bytes that do not continue a character.
    word_chars = len(text.translate(None, WHITE_SPACE).decode())
    return (len(words), word_chars, len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def text_measures(text: Column) -> Column:
    """Struct of the measures of a text; null texts count as empty."""
    @F.arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def measure(texts: pa.Array) -> pa.Array:
        rows = [measure_text(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
        columns = np.array(rows, np.int64).reshape(-1, len(MEASURES)).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(MEASURES))

    # Else Spark would move a filter on the measures below them and measure every text twice.
    return measure.asNondeterministic()(text)


def fails_own_rules(measures: Column, min_words: int = MIN_WORDS,
                    max_repeated_share: float = MAX_REPEATED_SHARE) -> Column:
    """Whether a document's own measures reject it."""
    n_words, repeated = measures["n_words"], measures["n_repeat_words"]
    return (n_words < min_words) | (100 * repeated > 100 * max_repeated_share * n_words)


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Beta prior of the hosts' failure rates, by moments.

    ``hosts`` has ``n_docs`` and ``n_failed``. The spread of the rates beyond
    what chance gives within hosts sets the weight of the prior. With one host,
    or no such spread, the prior weighs as much as all documents together.
    """
    total = hosts.agg(F.count("*").alias("hosts"), F.sum("n_docs").alias("docs"),
                      F.sum("n_failed").alias("failed"),
                      F.sum(F.col("n_docs").cast("double") * F.col("n_docs")).alias("squares"),
                      F.sum(F.col("n_failed").cast("double") * F.col("n_failed") / F.col("n_docs")).alias("spread")
                      ).first()
    if not total["docs"]:
        return 1.0, 1.0
    docs, mean = total["docs"], total["failed"] / total["docs"]
    chance = mean * (1 - mean)
    free = total["hosts"] - 1
    room = docs - total["squares"] / docs - free
    correlation = 0.0
    if chance > 0 and room > 0:
        between = total["spread"] - docs * mean * mean
        correlation = (between - free * chance) / (chance * room)
    weight = min(docs, 1 / correlation - 1) if correlation > 0 else docs
    weight = max(weight, 1e-6)
    return max(mean * weight, 1e-9), max((1 - mean) * weight, 1e-9)


def judge_documents(docs: DataFrame, host_col: str = "source", text_col: str = "text",
                    min_words: int = MIN_WORDS, max_repeated_share: float = MAX_REPEATED_SHARE,
                    max_host_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Every row of ``docs`` with its measures and verdicts in one struct column ``quality``.

    ``quality`` holds the measures of MEASURES, ``base_failed`` (by the row's own
    text), ``host_failure_rate`` (shrunk; null for a row without a host) and
    ``kept``. It replaces a column of that name; all other columns stay.

    A null text counts as empty, and so fails. Rows without a host are judged by
    their own text only. Repeated rows count each time. An empty table gives an
    empty result. Texts are measured twice, once for the hosts and once for the
    result, so no text is shuffled or written.
    """
    def measured(df: DataFrame) -> DataFrame:
        return df.withColumn("quality", text_measures(F.col(text_col))).withColumn(
            "quality", F.col("quality").withField(
                "base_failed", fails_own_rules(F.col("quality"), min_words, max_repeated_share)))

    hosts = materialize(
        measured(docs.select(host_col, text_col)).where(F.col(host_col).isNotNull())
        .groupBy(F.col(host_col).alias("judged_host"))
        .agg(F.count("*").alias("n_docs"), F.sum(F.col("quality.base_failed").cast("long")).alias("n_failed")),
        "host_failures")
    a, b = beta_prior(hosts)
    rates = hosts.select("judged_host", ((F.col("n_failed") + a) / (F.col("n_docs") + a + b)).alias("judged_rate"))
    # The row stays in one column, so that none of its names can clash with those of the rates.
    rows = measured(docs).select(F.struct("*").alias("row")).join(
        rates, F.col("row").getField(host_col) == F.col("judged_host"), "left")
    measures, rate = F.col("row.quality"), F.col("judged_rate")
    kept = ~measures["base_failed"] & (rate.isNull() | (rate <= max_host_failure_rate))
    return rows.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c != "quality"],
                       measures.withField("host_failure_rate", rate).withField("kept", kept).alias("quality"))
