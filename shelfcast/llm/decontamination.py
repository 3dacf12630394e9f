"""Passages of a benchmark found word for word in training documents.

Every shard of documents gets a suffix array: the start positions of its word
sequences, sorted by the words that follow. Every suffix of the benchmark is
looked up in it by binary search. What matches for the whole window marks the
words of the document, the benchmark items, and the longest match around it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import materialize, remove_made

WINDOW_WORDS = 10
#: Text of a benchmark that is sent to every executor at once.
PART_BYTES = 64 << 20

#: Lower-cases A-Z and turns ASCII characters other than letters and digits into spaces.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                   for c in range(256))

RESULT = ("n_words long, n_hit long, item_ids array<string>, "
          "matches array<struct<item_id: string, item_word: long, word: long, n_words: long>>")


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class BenchmarkSuffixes:
    """All windows of the benchmark's items as sortable keys of word numbers.

    Word numbers start at 1; 0 stands for any other word and for the end of a text.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], window: int = WINDOW_WORDS):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.item_ids, numbers, spans = [], [], []
        for item_id, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            if ids:
                size = min(window, len(ids))
                spans += [(len(self.item_ids), start, len(numbers) + start, size)
                          for start in range(len(ids) - size + 1)]
                numbers += [*ids, 0]
                self.item_ids.append(item_id)
        self.numbers = np.array(numbers + [0] * window, np.int64)
        # Equal windows are looked up once; places lists where in the benchmark each occurs.
        by_words: dict[tuple, list] = {}
        for item, start, at, size in spans:
            by_words.setdefault(tuple(numbers[at:at + size]), []).append((item, start, at))
        self.sizes = np.array([len(k) for k in by_words], np.int64)
        self.places = list(by_words.values())
        low = np.zeros((len(by_words), window), ">u4")
        high = np.full((len(by_words), window), 0xFFFFFFFF, ">u4")
        for row, key in enumerate(by_words):
            low[row, :len(key)] = high[row, :len(key)] = key
        self.low, self.high = (x.view(f"S{4 * window}").reshape(-1) for x in (low, high))

    def search(self, texts: list[bytes]) -> list[dict]:
        """What occurs in each of one shard's texts."""
        words = [words_of(t) for t in texts]
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = np.concatenate([[0], ends[:-1]])
        numbers = np.zeros(int(ends[-1]) + self.window, np.int64)
        known = self.vocabulary.get
        for start, own in zip(starts, words):
            numbers[start:start + len(own)] = np.fromiter((known(w, 0) for w in own), np.int64, len(own))
        result = [{"n_words": len(w), "n_hit": 0, "item_ids": [], "matches": []} for w in words]
        if not len(self.places):
            return result
        suffixes, places = self._suffix_array(numbers)
        first = np.searchsorted(suffixes, self.low, "left")
        last = np.searchsorted(suffixes, self.high, "right")
        found = np.flatnonzero(last > first)
        if not len(found):
            return result
        count = last[found] - first[found]
        window = np.repeat(found, count)
        at = places[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    + np.repeat(first[found], count)]
        change = np.zeros(len(numbers) + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + self.sizes[window], -1)
        hit = np.cumsum(change) > 0
        order = np.lexsort((-self.sizes[window], at))
        at, window = at[order], window[order]
        text = np.searchsorted(ends, at, "right")
        for own in np.split(np.arange(len(at)), np.flatnonzero(np.diff(text)) + 1):
            doc = int(text[own[0]])
            row, start = result[doc], int(starts[doc])
            row["n_hit"] = int(hit[start:int(ends[doc])].sum())
            items = {item for w in np.unique(window[own]) for item, _, _ in self.places[w]}
            row["item_ids"] = sorted({str(self.item_ids[i]) for i in items if self.item_ids[i] is not None})
            row["matches"] = self._longest(numbers, start, at[own], window[own])
        return result

    def _suffix_array(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted suffix keys of a shard and their positions.

        Only suffixes that open with enough benchmark words can match, so the others are left out.
        """
        gaps = np.flatnonzero(numbers == 0)
        position = np.flatnonzero(numbers)
        run = gaps[np.searchsorted(gaps, position)] - position
        position = position[run >= self.sizes.min()]
        keys = numbers.astype(">u4")
        width = 4 * self.window
        windows = np.ndarray(len(numbers) - self.window + 1, f"V{width}", keys, strides=(4,))
        suffixes = windows[position].view(f"S{width}")
        order = np.argsort(suffixes, kind="stable")
        return suffixes[order], position[order]

    def _longest(self, numbers: np.ndarray, start: int, at: np.ndarray, window: np.ndarray) -> list[dict]:
        """The longest verbatim matches that cover one text's hits, from left to right."""
        matches, covered = [], -1
        for here, w in zip(at.tolist(), window.tolist()):
            size = int(self.sizes[w])
            if here + size <= covered:
                continue
            best = (0, 0, 0)
            for item, item_word, place in self.places[w]:
                n = size
                while numbers[here + n] and numbers[here + n] == self.numbers[place + n]:
                    n += 1
                best = max(best, (n, -item, -item_word))
            covered = here + best[0]
            matches.append({"item_id": None if self.item_ids[-best[1]] is None else str(self.item_ids[-best[1]]),
                            "item_word": -best[2], "word": here - start, "n_words": best[0]})
        return matches


def benchmark_parts(benchmark: DataFrame, part_bytes: int = PART_BYTES) -> list[DataFrame]:
    """Split a benchmark (``item_id``, ``text``) by hash into parts of at most ``part_bytes`` of text.

    A single item above that size is an error.
    """
    sized = benchmark.select(F.octet_length("text").alias("size"), F.xxhash64("item_id", "text").alias("hash"))
    total, largest = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    if largest > part_bytes:
        raise ValueError(f"A benchmark item has {largest} bytes of text, more than the {part_bytes} that are searched at once.")
    n = -(-total // part_bytes) or 1
    while n > 1 and sized.groupBy(F.pmod("hash", F.lit(n))).agg(F.sum("size").alias("s")).agg(F.max("s")).first()[0] > part_bytes:
        n += -(-n // 4)
    return [benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k) for k in range(n)]


def _searcher(part: DataFrame, window: int) -> tuple[Broadcast, Callable[[Column], Column]]:
    """Column function from text to what it shares with one part of the benchmark, and the index it uses."""
    items = sorted(((i, t.encode()) for i, t in part.collect()), key=lambda r: (r[0] is None, r))
    shared = part.sparkSession.sparkContext.broadcast(BenchmarkSuffixes(items, window))

    @F.arrow_udf(RESULT)
    def search(texts: pa.Array) -> pa.Array:
        found = shared.value.search([t or b"" for t in texts.cast(pa.binary()).to_pylist()]) if len(texts) else []
        match = pa.struct([("item_id", pa.string()), ("item_word", pa.int64()), ("word", pa.int64()),
                           ("n_words", pa.int64())])
        return pa.array(found, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                                          ("item_ids", pa.list_(pa.string())), ("matches", pa.list_(match))]))

    return shared, search.asNondeterministic()


def _merged(found: DataFrame) -> DataFrame:
    """One ``leaks`` for each ``row`` from those of all parts.

    The matches of a part cover exactly the words that it hits, so the words
    hit by all parts are those under the union of their matches.
    """
    earlier = Window.partitionBy("row").orderBy("word", F.desc("n_words"), "item_id", "item_word").rowsBetween(
        Window.unboundedPreceding, -1)
    end = F.col("word") + F.col("n_words")
    matches = found.select("row", F.inline("leaks.matches")).withColumn(
        "covered", F.coalesce(F.max(end).over(earlier), F.lit(0))).where(end > F.col("covered"))
    by_place = F.array_sort(F.collect_list(F.struct("word", F.struct("item_id", "item_word", "word", "n_words").alias("match"))))
    spans = matches.groupBy("row").agg(
        F.sum(end - F.greatest("word", "covered")).alias("n_hit"), by_place["match"].alias("matches"))
    rows = found.groupBy("row").agg(
        F.max("leaks.n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("leaks.item_ids")))).alias("item_ids"))
    none = F.array().cast("array<struct<item_id: string, item_word: bigint, word: bigint, n_words: bigint>>")
    return rows.join(spans, "row", "left").select("row", F.struct(
        "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), "item_ids",
        F.coalesce("matches", none).alias("matches")).alias("leaks"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                            benchmark_text_col: str = "text", window: int = WINDOW_WORDS,
                            part_bytes: int = PART_BYTES) -> DataFrame:
    """Every row of ``docs`` with a struct column ``leaks``: what it shares with the benchmark.

    ``leaks`` has ``n_words``; ``n_hit``, the words inside any occurrence of a
    window of ``window`` consecutive item words (a shorter item is one window);
    ``item_ids`` of the items with an occurring window, sorted as strings; and
    ``matches``, long verbatim matches that cover these words from left to right,
    with their word positions in item and document. It replaces a column of that
    name; all other columns stay.

    Null texts have no words. Items without words match nothing; an item without
    an id counts for hits but not in ``item_ids``. Repeated rows of either table
    change nothing else.

    The benchmark is sent to the executors in parts of at most ``part_bytes`` of
    text. With one part, documents are not shuffled. With more, the documents are
    written once, searched for each part in turn, and joined with what was found.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"),
                             F.coalesce(benchmark_text_col, F.lit("")).alias("text")).distinct()
    parts = benchmark_parts(items, part_bytes)
    if len(parts) == 1:
        return docs.withColumn("leaks", _searcher(parts[0], window)[1](F.col(text_col)))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "leaks"]
    numbered = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*kept).alias("doc")), "documents_by_row")
    found = []
    for k, part in enumerate(parts):
        shared, search = _searcher(part, window)
        leaks = numbered.select("row", search(F.col("doc")[text_col]).alias("leaks"))
        # The first part gives the number of words of every document.
        found.append(materialize(leaks if k == 0 else leaks.where("leaks.n_hit > 0"), "benchmark_part"))
        shared.destroy()
    merged = materialize(_merged(reduce(DataFrame.union, found)), "benchmark_leaks")
    for part in found:
        remove_made(part)
    return numbered.join(merged, "row").select("doc.*", "leaks")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                        benchmark_text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` that share no window with the benchmark, with their columns."""
    found = find_benchmark_passages(docs, benchmark, text_col, item_col, benchmark_text_col, window)
    return found.where("leaks.n_hit = 0").select(*[F.col(f"`{c}`") for c in docs.columns if c != "leaks"])
