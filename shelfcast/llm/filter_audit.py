"""How filters overlap: what each removes, after which others, and what it costs in good documents.

Each filter gets posting lists: the sorted positions of the documents that fail
it, one list for each part of the corpus and range of ids. The size of the
union of any set of lists says how many documents those filters remove
together, and differences of such sizes say what one more filter removes. Sizes
add up over the ranges, so no list is longer than a range and no part is
gathered in one task. All orders of the filters follow from the summed sizes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.session import materialize, shuffle_partitions

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKS = b"#$%&*|"


def gallop(postings: list[int], start: int, bound: int) -> int:
    """Index of the first posting from ``start`` on that is at least ``bound``, by steps that double."""
    step, end = 1, len(postings)
    while start + step < end and postings[start + step] < bound:
        start, step = start + step, step * 2
    return bisect_left(postings, bound, start, min(end, start + step + 1))


def union_size(lists: list[list[int]]) -> int:
    """Number of distinct values in sorted lists without repeats, by a k-way merge.

    The list with the smallest head is passed over up to the next list's head in
    one gallop, so long runs of one filter cost little.
    """
    heads = [(postings[0], k, 0) for k, postings in enumerate(lists) if postings]
    total = 0
    while len(heads) > 1:
        heads.sort()
        (value, k, at), following = heads[0], heads[1][0]
        # An equal head is counted when the other list passes it.
        to = at + 1 if value == following else gallop(lists[k], at, following)
        total += to - at - (value == following)
        heads[0:1] = [(lists[k][to], k, to)] if to < len(lists[k]) else []
    return total + sum(len(lists[k]) - at for _, k, at in heads)


def union_sizes(lists: list[list[int]]) -> list[int]:
    """The union's size for every set of lists; bit i of a set's index stands for list i."""
    return [union_size([postings for i, postings in enumerate(lists) if chosen >> i & 1])
            for chosen in range(1 << len(lists))]


def _range_sizes(groups: list[str], n_filters: int):
    """Arrow batches, each a range of ids, to the union sizes of every part in them."""
    schema = pa.schema([("part", pa.string()), ("rows", pa.int64()),
                        *[(name, pa.list_(pa.int64())) for name in ("all", *groups)]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, parts = pd.factorize(batch.column("part").to_pandas())
            failed = batch.column("failed").to_numpy()
            members = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in groups}
            out = []
            for code, part in enumerate(parts):
                rows = np.flatnonzero(codes == code)
                row = {"part": part, "rows": len(rows)}
                for name in ("all", *groups):
                    chosen = rows if name == "all" else rows[members[name][rows]]
                    row[name] = union_sizes([chosen[failed[chosen] >> i & 1 == 1].tolist() for i in range(n_filters)])
                out.append(row)
            yield pa.RecordBatch.from_pylist(out, schema=schema)
    return run


def audit_filters(docs: DataFrame, failures: dict[str, Column], part: Column, doc_id: Column,
                  groups: dict[str, Column] | None = None) -> DataFrame:
    """Effect of every filter at every step of every order of the filters, for each part.

    ``failures`` names the filters, with the condition under which a row fails
    each; a null condition does not fail. ``groups`` names further sets of rows
    whose losses are counted. The result has one row per ``part``,
    ``filter_order`` (names joined) and ``step`` (from 1), also where all counts
    are 0: ``kept`` after the step, ``removed`` by it, ``redundant`` (fails the
    step's filter but is gone already), ``unique_fails`` (fails no other filter),
    ``<group>_lost`` for each group, and ``shapley``, what the filter removes
    summed over all orders. An order's rows grow with the factorial of the number
    of filters, so keep to few.

    Every row counts by itself, with repeated and null ids too. A null part is
    the empty string. An empty table gives an empty result. Columns of ``docs``
    may have any names.
    """
    names, groups = list(failures), groups or {}
    bits = [F.when(F.coalesce(failed, F.lit(False)), F.lit(1 << i)).otherwise(0) for i, failed in enumerate(failures.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    rows = docs.select(
        F.coalesce(part.cast("string"), F.lit("")).alias("part"), doc_id.alias("id"), failed.alias("failed"),
        *[F.coalesce(member, F.lit(False)).alias(name) for name, member in groups.items()])
    ranges = rows.repartitionByRange(shuffle_partitions(docs.sparkSession), "part", "id").sortWithinPartitions("part", "id")
    sizes = ranges.drop("id").mapInArrow(
        _range_sizes(list(groups), len(names)),
        "part string, rows long, " + ", ".join(f"`{name}` array<long>" for name in ("all", *groups)))
    summed = sizes.groupBy("part").agg(
        F.sum("rows").alias("rows"),
        *[F.array(*[F.sum(F.col(name)[chosen]) for chosen in range(1 << len(names))]).alias(name)
          for name in ("all", *groups)])
    return summed.mapInPandas(
        _all_orders(names, list(groups)),
        "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
        + "".join(f"`{name}_lost` long, " for name in groups) + "shapley long")


def _all_orders(names: list[str], groups: list[str]):
    """Union sizes of each part to one row for every order and step."""
    k, every = len(names), (1 << len(names)) - 1

    def steps(part) -> Iterator[tuple]:
        union = part["all"]
        shapley = [sum(factorial(bin(before).count("1")) * factorial(k - 1 - bin(before).count("1"))
                       * (union[before | 1 << i] - union[before]) for before in range(every + 1) if not before >> i & 1)
                   for i in range(k)]
        for order in permutations(range(k)):
            before = 0
            for step, i in enumerate(order, 1):
                after = before | 1 << i
                removed = union[after] - union[before]
                yield (part["part"], "".join(names[j] for j in order), step, part["rows"] - union[after], removed,
                       union[1 << i] - removed, union[every] - union[every ^ 1 << i],
                       *[part[name][after] - part[name][before] for name in groups], shapley[i])
                before = after

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in parts:
            for part in batch.to_dict("records"):
                yield pd.DataFrame(list(steps(part)), columns=[
                    "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                    *[f"{name}_lost" for name in groups], "shapley"])
    return run


def text_statistics(text: Column) -> Column:
    """Struct of a text's words, distinct words, capitals (A-Z), code points and special marks; null counts as empty."""
    fields = ("words", "distinct_words", "capitals", "characters", "marks")

    @F.arrow_udf(", ".join(f"{name} long" for name in fields))
    def count(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts.cast(pa.binary()):
            t = value.as_py() or b""
            words = t.split()
            rows.append((len(words), len(set(words)), len(t) - len(t.translate(None, CAPITALS)),
                         len(t.decode()), len(t) - len(t.translate(None, MARKS))))
        columns = np.array(rows, np.int64).reshape(-1, len(fields)).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(fields))

    return count.asNondeterministic()(text)


def text_digest(text: Column) -> Column:
    """SHA-256 of a text as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def with_repeats(rows: DataFrame, id_col: str = "doc_id", digest_col: str = "digest") -> DataFrame:
    """``rows`` with a boolean ``repeats``: whether a row with a smaller id has the same digest.

    The smallest id of each digest is found first and joined back by id and
    digest, so that no hot key arises, however often a text repeats. Rows without
    an id repeat nothing.
    """
    first = materialize(rows.groupBy(digest_col).agg(F.min(id_col).alias(id_col)).where(F.col(id_col).isNotNull()),
                        "first_texts").withColumn("is_first", F.lit(True))
    return rows.join(first, [id_col, digest_col], "left").withColumn(
        "repeats", F.col(id_col).isNotNull() & F.col("is_first").isNull()).drop("is_first")
