"""Phrases whose words belong together, mined with an FM-index per shard of the corpus.

The texts of a language are cut into shards. Each gets an FM-index over word
numbers: the Burrows-Wheeler transform (BWT), which lists the word before every
suffix in the order of the suffixes. The suffixes are sorted by their first
LONGEST words only, as no longer phrase is looked up. The occurrences of a phrase
are then one interval of this order. A phrase is extended to the left through the
BWT, which leads to the interval of the longer phrase; this lies inside the
interval of its own first words, of which it is an extension to the right. So all
phrases of a shard are listed with their counts, length by length, without
another look at the text. Counts are summed over the shards.

Most phrases are rare, and so is every longer one that holds them. Before their
texts are compared, the phrases of all shards are therefore counted in hashed
tables of fixed size, length by length, and extended only where their cell is
frequent. A cell never counts too little, so no frequent phrase is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import materialize, remove_made, shuffle_partitions

LONGEST = 4
MIN_COUNT = 30
#: A phrase is part of a longer one that holds at least this share (in percent) of its occurrences.
MAX_SHARE_INSIDE = 80
TOP = 2000
SHARD_WORDS = 1 << 18
#: Cells of a table of hashed phrases. Its bits for frequent cells, 8 MB, go to every task.
PHRASE_CELLS = 1 << 26
BITMAP_BITS = 1 << 15

BREAK = b"\xff"
#: Lower-cases A-Z, turns tabs into spaces, and marks the ends of pieces with a byte that no text has.
PIECE_BYTES = bytes(c + 32 if 65 <= c <= 90 else 255 if 10 <= c <= 13 or c in b".,;:!?" else 32 if c == 9 else c
                    for c in range(256))


def words_and_breaks(text: bytes) -> list[bytes]:
    """The lower-cased words of a text, with BREAK between pieces and at the end."""
    return (text.translate(PIECE_BYTES) + BREAK).replace(BREAK, b" \xff ").split()


class PhraseIndex:
    """FM-index of one shard: its vocabulary and the word number before each sorted suffix. Number 0 is a break."""

    def __init__(self, vocabulary: list[bytes], bwt: np.ndarray):
        self.vocabulary, self.bwt = vocabulary, bwt

    @staticmethod
    def of_words(words: list[bytes]) -> "PhraseIndex":
        number = {BREAK: 0}
        text = np.fromiter(map(number.setdefault, words, count(1)), np.int64, len(words))
        # Numbers were given by position, so close the gaps.
        used = np.fromiter(number.values(), np.int64, len(number))
        text = np.searchsorted(used, text)
        rank, reach = text, 1
        while reach < LONGEST:
            key = rank * (int(rank.max()) + 1) + np.roll(rank, -reach)
            rank, reach = np.unique(key, return_inverse=True)[1], 2 * reach
        order = np.argsort(rank, kind="stable")
        return PhraseIndex(list(number), text[order - 1].astype(np.int32))

    def phrases(self, lang: str, frequent: list[np.ndarray], longest: int) -> Iterator[tuple[np.ndarray, ...]]:
        """For each length: the first words, the rest as numbers of the length before, the counts and the hashed cells.

        ``frequent`` has the bits of frequent cells, first for words and pairs and
        then for each further length. Phrases of other cells, and longer ones that
        hold them, are left out.
        """
        n = len(self.bwt)
        order = np.argsort(self.bwt, kind="stable")
        lead = np.empty(n, np.int64)
        lead[order] = np.arange(n)  # from a suffix to the one that starts a word earlier
        seed = xxhash.xxh32_intdigest(lang)
        words = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in self.vocabulary), np.uint64, len(self.vocabulary))
        # The phrase at the start of each suffix, at first its first word. A break starts none.
        inside = self.bwt[order].astype(np.int64) - 1
        first, rest, counts, hashes = np.arange(1, len(words)), None, np.bincount(self.bwt, minlength=len(words))[1:], words[1:]
        for length in range(1, longest + 1):
            if length > 1:
                rows = np.flatnonzero((inside >= 0) & (self.bwt > 0))
                # The longer phrase extends two: the rest to the left, and what stands before its last word to the right.
                rows = rows[inside[lead[rows]] >= 0]
                found, at, counts = np.unique(inside[rows] * len(words) + self.bwt[rows], return_inverse=True, return_counts=True)
                rest, first = np.divmod(found, len(words))
                hashes = (words[first] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[rest]) * np.uint64(0xD6E8FEB86659FD93)
                inside = np.full(n, -1)
                inside[lead[rows]] = at
            cells = (hashes >> np.uint64(65 - PHRASE_CELLS.bit_length())).astype(np.int64)
            if max(length, 2) - 2 < len(frequent):
                kept = frequent[max(length, 2) - 2][cells >> 3] >> (cells & 7).astype(np.uint8) & 1 == 1
                # The last number stands for none, which is where -1 points.
                inside = np.append(np.where(kept, np.cumsum(kept) - 1, -1), -1)[inside]
                first, counts, hashes, cells = first[kept], counts[kept], hashes[kept], cells[kept]
                rest = None if rest is None else rest[kept]
            yield first, rest, counts, cells


INDEX_SCHEMA = pa.schema([("lang", pa.string()), ("vocabulary", pa.list_(pa.binary())), ("bwt", pa.binary())])


def build_indexes(texts: DataFrame, shard_words: int) -> DataFrame:
    """FM-indexes of texts (lang, text), each over about ``shard_words`` words of one language."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}

        def index(lang: str) -> pa.RecordBatch:
            built = PhraseIndex.of_words(held.pop(lang))
            return pa.RecordBatch.from_pylist(
                [{"lang": lang, "vocabulary": built.vocabulary, "bwt": built.bwt.tobytes()}], schema=INDEX_SCHEMA)

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                held.setdefault(lang, []).extend(words_and_breaks(text.as_py() or b""))
                if sum(map(len, held.values())) >= shard_words:
                    yield index(max(held, key=lambda name: len(held[name])))
        while held:
            yield index(next(iter(held)))

    return texts.mapInArrow(build, "lang string, vocabulary array<binary>, bwt binary")


def _indexes_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, PhraseIndex]]:
    for batch in batches:
        for row in range(batch.num_rows):
            lang, vocabulary, bwt = (batch.column(name)[row] for name in ("lang", "vocabulary", "bwt"))
            yield lang.as_py(), PhraseIndex(vocabulary.as_py(), np.frombuffer(bwt.as_buffer(), np.int32))


def frequent_cells(indexes: DataFrame, min_count: int) -> list[np.ndarray]:
    """Bits of the hashed cells that are counted ``min_count`` times or more over all shards.

    First those of words and pairs, then for each further length but the last,
    whose phrases are few by then.
    """
    frequent: list[np.ndarray] = []
    for length in range(2, LONGEST):
        sent = indexes.sparkSession.sparkContext.broadcast(frequent)

        def cells_of(batches: Iterator[pa.RecordBatch], length=length, sent=sent) -> Iterator[pa.RecordBatch]:
            for lang, index in _indexes_in(batches):
                for words, (_, _, counts, cells) in enumerate(index.phrases(lang, sent.value, length), 1):
                    if words == length or length == 2:
                        yield pa.record_batch([pa.array(cells.astype(np.int32)), pa.array(counts)], names=["cell", "n"])

        cells = indexes.mapInArrow(cells_of, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
        bitmaps = cells.where(F.col("n") >= min_count).groupBy((F.col("cell") / BITMAP_BITS).cast("int").alias("part")).agg(
            F.bitmap_construct_agg(F.col("cell") % BITMAP_BITS).alias("bits"))
        bits = np.zeros((PHRASE_CELLS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
        for row in bitmaps.collect():
            bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
        frequent.append(bits.reshape(-1))
    return frequent


def phrase_counts(indexes: DataFrame, min_count: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``a`` for every phrase that occurs ``min_count`` times, and the word totals.

    The total of a language has ``words`` 0.
    """
    sent = indexes.sparkSession.sparkContext.broadcast(frequent_cells(indexes, min_count))

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, index in _indexes_in(batches):
            out, texts = [(b"", 0, np.count_nonzero(index.bwt))], []
            for length, (first, rest, counts, _) in enumerate(index.phrases(lang, sent.value, LONGEST), 1):
                texts = [index.vocabulary[w] if rest is None else index.vocabulary[w] + b" " + texts[r]
                         for w, r in zip(first, first if rest is None else rest)]
                out += zip(texts, [length] * len(texts), counts.tolist())
            phrases, lengths, counts = zip(*out)
            yield pa.record_batch([pa.array([lang] * len(out), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                                   pa.array(lengths, pa.int32()), pa.array(counts, pa.int64())],
                                  names=["lang", "phrase", "words", "a"])

    counts = indexes.mapInArrow(count_phrases, "lang string, phrase string, words int, a long")
    return counts.groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a")).where((F.col("a") >= min_count) | (F.col("words") == 0))


def _words(from_word: Column, n: Column) -> Column:
    return F.array_join(F.slice("parts", from_word, n), " ")


def score_phrases(counts: DataFrame) -> DataFrame:
    """Frequent phrases of two words or more with the counts ``l`` and ``r`` of their weakest cut, and their ``score``.

    The score of a cut is floor(2000000 a / (l + r)), in exact arithmetic. Of
    equal scores the cut after fewer words counts.
    """
    parts = counts.where("words >= 1").select("lang", F.col("phrase").alias("part"), F.col("a").alias("part_count"))
    cuts = counts.where("words >= 2").withColumn("parts", F.split("phrase", " ")).select(
        "lang", "phrase", "words", "a", "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    sides = cuts.select("lang", "phrase", "words", "a", "k", F.inline(F.array(
        F.struct(F.lit(True).alias("is_left"), _words(F.lit(1), F.col("k")).alias("part")),
        F.struct(F.lit(False).alias("is_left"), _words(F.col("k") + 1, F.col("words") - F.col("k")).alias("part")))))
    both = sides.join(parts, ["lang", "part"]).groupBy("lang", "phrase", "words", "a", "k").agg(
        F.max(F.when(F.col("is_left"), F.col("part_count"))).alias("l"),
        F.max(F.when(~F.col("is_left"), F.col("part_count"))).alias("r"))
    score = F.expr("(cast(a as decimal(19,0)) * 2000000) div (cast(l as decimal(19,0)) + r)").cast("long")
    weakest = both.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def largest_around(counts: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``around``: the largest count of a longer frequent phrase that holds the phrase."""
    longer = counts.where("words >= 3").withColumn("parts", F.split("phrase", " "))
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("words") - n + 1), lambda start: _words(start, n))))
    return longer.select("lang", F.explode(spans).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))


def find_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                 top: int = TOP, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most, with their counts.

    Texts are lower-cased (A-Z) and cut into pieces at line ends and ``.,;:!?``;
    phrases are 2 to LONGEST words in a row within a piece that occur
    ``min_count`` times or more. Those which mostly occur inside a longer such
    phrase are left out. Columns: ``lang``, ``rank`` from 1, ``phrase``, its count
    ``a``, the counts ``l`` and ``r`` of the two parts at its weakest cut, the
    words ``n`` of the language, and ``score``. Ties go to the more frequent
    phrase, then by the bytes of the text.

    A null text counts as empty, a null language as ``und``. Repeated rows count
    each time. Without a frequent phrase the result is empty.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    indexes = materialize(build_indexes(texts, shard_words), "phrase_indexes")
    counts = materialize(phrase_counts(indexes, min_count), "phrase_counts")
    remove_made(indexes)
    inside = F.coalesce(100 * F.col("around") >= MAX_SHARE_INSIDE * F.col("a"), F.lit(False))
    scored = score_phrases(counts).join(largest_around(counts), ["lang", "phrase"], "left").where(~inside)
    # A language's best are among the best of each of its shares, so no task sorts all phrases of one language.
    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    share = F.pmod(F.xxhash64("phrase"), F.lit(shuffle_partitions(docs.sparkSession)))
    best = scored.withColumn("share", share).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
