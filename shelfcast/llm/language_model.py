"""Texts scored by prediction by partial matching, beside a model of word frequencies.

The model is a trie of byte contexts. A byte is predicted from the longest
context seen in training. If it never followed that context, the model escapes
to the next shorter one, where bytes that followed the longer one are excluded.

The trie is kept as tables of packed bytes, so Spark builds it however large it
gets. Documents are scored in blocks of bounded size: each block gets only the
words and byte sequences that occur in it, with what the corpus knows of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.session import materialize

#: Bytes of context; with the byte they predict they must fit 64 bits.
CONTEXT_BYTES = 4
BLOCK_BYTES = 16 << 20
BYTES_AT_ONCE = 1 << 20

WORD, SEQUENCE = 0, 1
KEYS = pa.schema([("block", pa.int64()), ("kind", pa.int8()), ("key", pa.int64()), ("n", pa.int64())])
SCORES = ("id long, held_out boolean, n_tokens long, n_known long, word_score double, score double")


def word_keys(text: bytes) -> np.ndarray:
    """Hashed words of a lower-case text, then that of its end."""
    words = text.split()
    words.append(b"")
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def sequence_keys(texts: list[bytes], context: int = CONTEXT_BYTES) -> np.ndarray:
    """Each byte of the texts packed with the bytes before it; zeros stand before a text."""
    joined = np.frombuffer(b"".join(bytes(context) + t for t in texts), np.uint8).astype(np.int64)
    keys = joined[context:].copy()
    for back in range(1, context + 1):
        keys |= joined[context - back:-back] << 8 * back
    kept = np.ones(len(keys), bool)
    ends = np.cumsum([len(t) + context for t in texts])[:-1]
    for k in range(context):
        kept[ends - context + k] = False
    return keys[kept]


def _in_parts(texts: list[bytes]):
    """Index ranges of texts with about BYTES_AT_ONCE bytes each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BYTES_AT_ONCE or i == len(texts) - 1:
            yield start, i + 1
            start, size = i + 1, 0


def _block_keys(table: pa.Table) -> pa.Table:
    """Distinct words and byte sequences of one block, and how often its training texts have them."""
    texts = [(t or b"").lower() for t in table["text"].cast(pa.binary()).to_pylist()]
    training = ~np.array(table["held_out"].to_pylist(), bool)
    found: dict[int, list] = {WORD: [], SEQUENCE: []}
    for start, end in _in_parts(texts):
        part = texts[start:end]
        words = [word_keys(t) for t in part]
        for kind, keys, sizes in ((WORD, np.concatenate(words), [len(w) for w in words]),
                                  (SEQUENCE, sequence_keys(part), [len(t) for t in part])):
            keys, place = np.unique(keys, return_inverse=True)
            found[kind].append((keys, np.bincount(place, np.repeat(training[start:end], sizes), len(keys))))
    columns = {"kind": [], "key": [], "n": []}
    for kind, parts in found.items():
        keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        columns["kind"].append(np.full(len(keys), kind, np.int8))
        columns["key"].append(keys)
        columns["n"].append(np.bincount(place, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64))
    columns = {name: np.concatenate(parts) for name, parts in columns.items()}
    block = np.full(len(columns["key"]), table["block"][0].as_py(), np.int64)
    return pa.table({"block": block} | columns, KEYS)


def _score_block(texts: pa.Table, known: pa.Table) -> pa.Table:
    """Scores of one block's texts from the values of the words and byte sequences that occur in it."""
    values = {}
    for kind in (WORD, SEQUENCE):
        own = known["kind"].to_numpy() == kind
        keys = known["key"].to_numpy()[own]
        order = np.argsort(keys)
        values[kind] = keys[order], known["value"].to_numpy()[own][order]
    look_up = lambda kind, keys: values[kind][1][np.searchsorted(values[kind][0], keys)]
    raw = [(t or b"").lower() for t in texts["text"].cast(pa.binary()).to_pylist()]
    rows = []
    for start, end in _in_parts(raw):
        part = raw[start:end]
        logs = np.concatenate([[0.0], np.cumsum(look_up(SEQUENCE, sequence_keys(part)))])
        limits = np.cumsum([0] + [len(t) for t in part])
        for text, score in zip(part, logs[limits[1:]] - logs[limits[:-1]]):
            words = look_up(WORD, word_keys(text))
            rows.append((len(words), int((words > 0).sum()), float(words.sum()), float(score)))
    n_tokens, n_known, word_score, score = map(list, zip(*rows)) if rows else ([], [], [], [])
    return pa.table({"id": texts["id"], "held_out": texts["held_out"], "n_tokens": pa.array(n_tokens, pa.int64()),
                     "n_known": pa.array(n_known, pa.int64()), "word_score": pa.array(word_score, pa.float64()),
                     "score": pa.array(score, pa.float64())})


def _last_bytes(key: Column, n: int) -> Column:
    return key.bitwiseAND(F.lit((1 << 8 * n) - 1))


def sequence_log_probability(sequences: DataFrame, context: int = CONTEXT_BYTES) -> DataFrame:
    """``key`` and ``value``, the log10 probability of each sequence's last byte after the others.

    ``sequences`` has each packed ``key`` once, with ``n``, its count in training.
    Escapes count as often as different bytes followed the context.
    """
    scored = sequences.select("key")
    longer = None
    tables = {}
    for order in range(context, -1, -1):
        # Every occurrence of a longer sequence is one of its shorter endings too.
        counts = materialize((sequences.where("n > 0") if longer is None else longer).groupBy(
            _last_bytes(F.col("key"), order + 1).alias("key")).agg(F.sum("n").alias("n")), "sequence_counts")
        contexts = counts.groupBy(F.shiftright("key", 8).alias("context")).agg(
            F.sum("n").alias("total"), F.count("*").alias("different"))
        tables[order], longer = (counts, contexts), counts
    for order in range(context, -1, -1):
        counts, contexts = tables[order]
        if order:
            # What the next shorter context has left once the bytes known here are excluded.
            shorter_counts, shorter = tables[order - 1]
            excluded = counts.select(F.shiftright("key", 8).alias("context"), _last_bytes(F.col("key"), order).alias("ending")).join(
                shorter_counts.select(F.col("key").alias("ending"), F.col("n").alias("n_shorter")), "ending").groupBy("context").agg(
                F.sum("n_shorter").alias("excluded"))
            after = contexts.join(excluded, "context").withColumn(
                "ending", _last_bytes(F.col("context"), order - 1)).join(
                shorter.select(F.col("context").alias("ending"), F.col("total").alias("t"), F.col("different").alias("d")), "ending")
            contexts = after.select("context", "total", "different",
                                    (F.col("d") - F.col("different")).alias("escapes_left"),
                                    (F.col("t") - F.col("excluded") + F.col("d") - F.col("different")).alias("left"))
        else:
            contexts = contexts.withColumn("escapes_left", F.lit(0)).withColumn("left", F.lit(0))
        names = {c: f"{c}_{order}" for c in ("total", "different", "escapes_left", "left")}
        scored = scored.withColumn("at", _last_bytes(F.col("key"), order + 1)).withColumn(
            "before", F.shiftright("at", 8)).join(
            counts.select(F.col("key").alias("at"), F.col("n").alias(f"n_{order}")), "at", "left").join(
            contexts.withColumnsRenamed(names | {"context": "before"}), "before", "left").drop("at", "before")
    # From the shortest context up: the value there depends on whether a longer one was left by an escape.
    def value(order: int, escaped: bool) -> Column:
        if order < 0:
            return -F.log10(256 - F.coalesce("different_0", F.lit(0)))
        if escaped:
            options, escapes = F.col(f"left_{order + 1}"), F.col(f"escapes_left_{order + 1}")
        else:
            options, escapes = F.col(f"total_{order}") + F.col(f"different_{order}"), F.col(f"different_{order}")
        shorter = value(order - 1, True)
        known = F.when(F.col(f"n_{order}").isNotNull(), F.log10(F.col(f"n_{order}") / options)).otherwise(
            shorter + F.when(escapes > 0, F.log10(escapes / options)).otherwise(0.0))
        return known if escaped else F.when(F.col(f"total_{order}").isNull(), value(order - 1, False)).otherwise(known)

    return scored.select("key", value(context, False).alias("value"))


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Both models learn from the rows where ``held_out`` is false, and score all.
    ``base_score`` is the log10 probability of the words and the end of the text
    by their frequencies, with one added to each count. ``score`` is that of the
    text's bytes by partial matching. A-Z count as a-z.

    Null texts count as empty: one token, the end, and a ``score`` of 0. Repeated
    rows count each time. Ids must be integers; rows without one are scored too.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0]
    blocks = max(1, -(-size // BLOCK_BYTES))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.col(text_col).alias("text")).withColumn(
        "block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    keys = materialize(texts.groupBy("block").applyInArrow(_block_keys, "block long, kind byte, key long, n long"), "block_keys")
    totals = materialize(keys.groupBy("kind", "key").agg(F.sum("n").alias("n")), "corpus_keys")
    tokens, different = totals.where((F.col("kind") == WORD) & (F.col("n") > 0)).agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words = totals.where(F.col("kind") == WORD).select("kind", "key", F.log10(F.col("n") + 1.0).alias("value"))
    sequences = sequence_log_probability(totals.where(F.col("kind") == SEQUENCE).select("key", "n"))
    values = materialize(words.union(sequences.select(F.lit(SEQUENCE).cast("byte").alias("kind"), "key", "value")), "values")
    known = keys.select("block", "kind", "key").join(values, ["kind", "key"])
    scored = texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_score_block, SCORES)
    return scored.select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("word_score") - F.col("n_tokens") * F.log10(F.lit(float(tokens + different + 1)))).alias("base_score"), "score")
