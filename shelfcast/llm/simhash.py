"""SimHash fingerprints of texts and the groups of near duplicates they form.

Fingerprints link when they differ in at most ``radius`` bits. Two such
fingerprints differ in at most ``radius`` of their eight bytes, so they agree on
the other bytes: masking out every choice of ``radius`` bytes gives keys under
which each linked pair meets. The fingerprints under one key differ only in the
masked bytes, which bounds their number, and are compared bit-sliced.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components, link_groups
from shelfcast.session import materialize, shuffle_partitions

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Shingle hashes whose bits are counted at once, and 64-lane cells compared at once.
HASHES_AT_ONCE = 1 << 16
CELLS_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one UTF-8 text: each bit is that of the majority of its shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) \
        if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), ">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[start:start + HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(shingle_words: int = SHINGLE_WORDS):
    """Column function from text to its fingerprint, a long. Null texts count as empty: zero."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist()],
                        pa.int64())
    return of


def close_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of fingerprints (uint64) that differ in at most ``radius`` bits, both ways round.

    The fingerprints are stored as bit planes: plane b holds bit b of 64 of them
    in each word. Against one fingerprint, a plane shows in one operation which
    of 64 others differ in that bit. Counters, also held as planes, take up the
    differences by carry-save addition. They start so that passing the radius
    carries out of the top, and a cell whose 64 lanes all have is abandoned.
    """
    n = len(prints)
    varying = int(np.bitwise_or.reduce(prints ^ prints[0]))
    bits = [b for b in range(64) if varying >> b & 1]
    words = -(-n // 64)
    width = radius.bit_length()
    start = (1 << width) - radius - 1
    own = [(prints >> np.uint64(b)) & np.uint64(1) for b in bits]
    lanes = np.zeros((len(bits), words * 64), np.uint8)
    for plane, values in zip(lanes, own):
        plane[:n] = values
    planes = np.packbits(lanes, axis=1, bitorder="little").view("<u8")
    unused = np.zeros(words * 64, np.uint8)
    unused[n:] = 1
    unused = np.packbits(unused, bitorder="little").view("<u8")
    found_a, found_b = [], []
    step = max(1, CELLS_AT_ONCE // words)
    for low in range(0, n, step):
        query = np.repeat(np.arange(low, min(low + step, n)), words)
        word = np.tile(np.arange(words), min(low + step, n) - low)
        beyond = unused[word].copy()
        counters = [np.full(len(word), ALL if start >> k & 1 else 0, np.uint64) for k in range(width)]
        for plane, values in zip(planes, own):
            carry = plane[word] ^ (ALL * values[query])
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            beyond |= carry
            alive = beyond != ALL
            if not alive.all():
                query, word, beyond = query[alive], word[alive], beyond[alive]
                counters = [c[alive] for c in counters]
        near = np.unpackbits((~beyond).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        cell, lane = np.nonzero(near)
        found_a.append(query[cell])
        found_b.append(word[cell] * 64 + lane)
    return np.concatenate(found_a), np.concatenate(found_b)


def links_within(radius: int):
    """Column function from the distinct fingerprints under one key to links that connect the close ones.

    Each fingerprint is linked to the smallest of its group only, so a dense
    group gives as many links as members, not one for each pair.
    """
    @F.arrow_udf("array<struct<a: long, b: long>>")
    def of(groups: pa.Array) -> pa.Array:
        result = []
        for members in groups.to_pylist():
            prints = np.array(sorted(members), np.int64)
            root = link_groups(len(prints), *close_pairs(prints.view(np.uint64), radius))
            moved = np.flatnonzero(root != np.arange(len(prints)))
            result.append([{"a": int(prints[i]), "b": int(prints[root[i]])} for i in moved])
        return pa.array(result, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))
    return of


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all fingerprints of column ``print`` within ``radius`` bits.

    ``prints`` holds each fingerprint once. At most 256 to the power ``radius``
    fingerprints share a key.
    """
    masks = [~sum(0xFF << 8 * byte for byte in chosen) & 0xFFFFFFFFFFFFFFFF
             for chosen in combinations(range(8), radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("rest"))
                     for i, m in enumerate(signed)])
    # A fingerprint becomes a row for each mask, so the few bytes are dealt to all cores first.
    dealt = prints.select("print").repartition(shuffle_partitions(prints.sparkSession))
    return (
        dealt.select("print", F.explode(keys).alias("key"))
        .groupBy("key.mask", "key.rest").agg(F.collect_list("print").alias("members"))
        .where(F.size("members") > 1)
        .select(F.explode(links_within(radius)("members")).alias("link"))
        .select("link.a", "link.b").distinct()
    )


def _grouped_prints(prints: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint with the smallest id that has it, and ``root``, which all of its group share."""
    firsts = prints.groupBy("print").agg(F.min("id").alias("first_id"))
    groups = connected_components(fingerprint_links(firsts.select("print"), radius))
    return firsts.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("root"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Per row of ``docs``: its id, ``fingerprint`` (long) and ``component_id``.

    A component holds all rows reachable over links; its id is the smallest id
    in it. Texts that are null, empty or without words have fingerprint zero and
    link like any other. Rows that repeat an id are returned each time. Rows
    without an id take part; a component of such rows alone has a null id.
    """
    prints = materialize(docs.select(F.col(id_col).alias("id"),
                                     fingerprints(shingle_words)(F.col(text_col)).alias("print")), "fingerprints")
    labelled = _grouped_prints(prints, radius)
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = materialize(labelled.join(smallest, "root").select("print", "component_id"), "components")
    return prints.join(components, "print").select(
        F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest id.

    Each row is judged by its own text, also if other rows share its id. Rows
    without an id stay only if no row of their group has one, and then one does.
    """
    marked = docs.select(F.col(id_col).alias("id"), fingerprints(shingle_words)(F.col(text_col)).alias("print"),
                         F.xxhash64(text_col).alias("text_hash"), F.struct("*").alias("doc"))
    groups = _grouped_prints(materialize(marked.select("id", "print"), "fingerprints"), radius)
    kept = groups.groupBy("root").agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "print")).alias("kept")).select(
        F.col("kept.first_id").alias("kept_id"), F.col("kept.print").alias("kept_print"))
    stay = marked.join(kept, (F.col("print") == F.col("kept_print")) & F.col("id").eqNullSafe(F.col("kept_id")), "left_semi")
    return stay.groupBy("print").agg(F.min_by("doc", "text_hash").alias("doc")).select("doc.*")
