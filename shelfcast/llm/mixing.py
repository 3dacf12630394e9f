"""A training mix of sources by target weights.

Each source's documents are shuffled into a stream of words and cut into blocks
of equal size. Slots of the mix take the blocks in turn: van der Corput points,
which spread evenly however many are drawn, are mapped through the sources'
cumulative shares, and a source's n-th slot takes its n-th block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import materialize, shuffle_partitions

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 1 << 16
#: Documents of a source that are put in order together; the streams of larger sources are joined from such bins.
DOCS_IN_ORDER = 10_000
#: Slots that one row is spread out to.
SLOTS_AT_ONCE = 1 << 14
SPACE = r"\x20\x09-\x0D"

#: How many numbers from ``begin`` to before ``end`` are smaller than ``point`` once their bits are reversed. Such a
#: number has the same lowest k bits as the point, and then a 0 where the point has a 1, for one k: it leaves the
#: same rest as these k bits when divided by 2^(k+1).
SLOTS_BEFORE = """aggregate(sequence(0, bits - 1), 0L, (n, k) -> n + if(getbit(point, k) = 0, 0L,
    (end - 1 - point % shiftleft(1L, k) + shiftleft(2L, k)) div shiftleft(2L, k)
    - (begin - 1 - point % shiftleft(1L, k) + shiftleft(2L, k)) div shiftleft(2L, k)))"""


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: ``rank``, ``source``, ``source_size``, ``n_docs``, ``target``.

    Sources take ``weights`` in turn, by code point, null last, and share the
    words of all sources by weight. None gets more than ``max_repeats`` times
    its size; the excess goes to the others by weight. One row per source, so
    the windows over the whole table stay small.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    everything = Window.partitionBy(F.lit(1))
    ranked = sources.withColumn("rank", F.row_number().over(by_name)).withColumn(
        "weight", F.element_at(cycle, (F.col("rank") - 1) % len(weights) + 1)).withColumn(
        "most", F.col("source_size") * float(max_repeats))
    # In this order a source is cut off only if those before it are.
    by_room = Window.partitionBy(F.lit(1)).orderBy(F.col("most") / F.col("weight"), "rank")
    upto = by_room.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - (F.sum("most").over(upto) - F.col("most"))
    cut = F.col("most") * F.sum("weight").over(rest) <= left * F.col("weight")
    judged = ranked.withColumn("cut", cut)
    spare = F.sum("source_size").over(everything) - F.sum(F.when(F.col("cut"), F.col("most")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("cut"), 0.0).otherwise(F.col("weight"))).over(everything)
    return judged.select("rank", "source", "source_size", "n_docs", F.when(F.col("cut"), F.col("most")).otherwise(
        F.least("most", spare * F.col("weight") / open_weight)).alias("target"))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The order in which the mix takes blocks: ``slot``, ``rank`` (of the source) and ``block`` (0, 1, ...).

    The van der Corput points of 2^m slots are the numbers below 2^m with their
    bits reversed. Sources own successive ranges of these numbers, as long as
    their number of blocks, so each gets exactly its blocks. Numbers beyond the
    last range leave their slot out. A source may own most slots, so its range
    is dealt out in parts, and the slots before a slot are counted, not sorted.
    """
    blocks = F.ceil(F.round("target") / block_words).cast("long")
    owned = targets.withColumn("blocks", blocks).where("blocks > 0").withColumn(
        "end", F.sum("blocks").over(Window.orderBy("rank"))).withColumn(
        "bits", F.length(F.bin(F.max("end").over(Window.partitionBy(F.lit(1)))))).withColumn(
        "begin", F.col("end") - F.col("blocks"))
    parts = owned.select("rank", "bits", "begin", "end", F.explode(
        F.sequence("begin", F.col("end") - 1, F.lit(SLOTS_AT_ONCE).cast("long"))).alias("first")).repartition(
        shuffle_partitions(targets.sparkSession), "rank", "first")
    points = parts.withColumn("point", F.explode(
        F.sequence("first", F.least(F.col("first") + SLOTS_AT_ONCE, F.col("end")) - 1)))
    return points.select(
        F.conv(F.reverse(F.lpad(F.bin("point"), F.col("bits"), F.lit("0"))), 2, 10).cast("long").alias("slot"),
        "rank", F.expr(SLOTS_BEFORE).alias("block"))


def _in_stream(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Each document with ``start``, the words of its source's shuffled stream before it.

    A source may hold most documents, so none is ordered as a whole: bins of the
    shuffled order are summed first, and each document adds the bins before its own.
    """
    n_docs = targets.agg(F.coalesce(F.sum("n_docs"), F.lit(0))).first()[0]
    bins = -(-n_docs // DOCS_IN_ORDER) or 1
    shuffled = F.xxhash64("id", "size")
    placed = sized.join(targets, F.col("own_source").eqNullSafe(F.col("source"))).withColumn("shuffled", shuffled).withColumn(
        "bin", F.floor((F.col("shuffled") / 2.0 ** 64 + 0.5) * bins).cast("long"))
    before = placed.groupBy("rank", "bin").agg(F.sum("size").alias("words")).select(
        F.col("rank").alias("r"), F.col("bin").alias("b"),
        (F.sum("words").over(Window.partitionBy("rank").orderBy("bin")) - F.col("words")).alias("before"))
    in_bin = Window.partitionBy("rank", "bin").orderBy("shuffled", "id", "size", "text_hash").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return placed.withColumn("start", F.sum("size").over(in_bin) - F.col("size")).join(
        before, (F.col("rank") == F.col("r")) & (F.col("bin") == F.col("b"))).withColumn(
        "start", F.col("start") + F.col("before"))


def _words(text: Column, first: Column, n: Column) -> Column:
    """``n`` words of a text after the ``first`` ones, with the white space that follows each."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(f"[^{SPACE}]+[{SPACE}]*"), F.lit(0)),
                                (first + 1).cast("int"), n.cast("int")), "")


def _mixed(docs: DataFrame, id_col: str, source_col: str, text_col: str, weights: Sequence[float], max_repeats: int,
           block_words: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs``, numbered and with their source's target, and the pieces of text that the mix takes."""
    numbered = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("own_source"),
        word_count(F.col(text_col)).alias("size"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text")), "texts")
    sized = numbered.drop("text")
    targets = materialize(source_targets(sized.withColumnRenamed("own_source", "source"), weights, max_repeats), "targets")
    placed = materialize(_in_stream(sized, targets).select(
        "row", "id", "source", "rank", "size", "source_size", "target", "start"), "stream")
    # The stream runs round and round until the target is reached.
    rounds = F.sequence(F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1)
    turns = placed.where("size > 0 and round(target) > 0").withColumn("turn", F.explode(rounds)).withColumn(
        "begin", F.col("start") + F.col("turn") * F.col("source_size")).withColumn(
        "end", F.least(F.col("begin") + F.col("size"), F.round("target").cast("long"))).where("begin < end")
    pieces = turns.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))))
    opening = F.col("block") * block_words
    first = F.greatest("begin", opening)
    ranges = pieces.join(schedule(targets, block_words), ["rank", "block"]).select(
        "slot", (first - opening).alias("place"), "row", "id", "source", "size", (first - F.col("begin")).alias("first_word"),
        (F.least("end", opening + block_words) - first).alias("n_words"))
    whole = F.col("n_words") == F.col("size")
    return placed, ranges.join(numbered.select("row", "text"), "row").withColumn(
        "text", F.when(whole, F.col("text")).otherwise(_words(F.col("text"), F.col("first_word"), F.col("n_words"))))


def mix_texts(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
              weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS,
              block_words: int = BLOCK_WORDS) -> DataFrame:
    """The training mix: pieces of text, in the order of ``slot`` and ``place``.

    ``place`` is the number of words before the piece in its slot. The piece
    holds ``n_words`` words of the document after its ``first_word`` first ones;
    documents are cut only where a block or the target ends. Which documents are
    taken, and how often, is described at ``mix_sources``.
    """
    return _mixed(docs, id_col, source_col, text_col, weights, max_repeats, block_words)[1].select(
        "slot", "place", F.col("id").alias(id_col), F.col("source").alias(source_col), "first_word", "n_words",
        F.col("text").alias(text_col))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per row of ``docs``: its id, ``source``, ``size``, ``source_size``, ``target``, ``taken`` and ``slots``.

    ``target`` is the words to take from the row's source, ``taken`` those the
    mix takes from the row, repeats counted, and ``slots`` the slots that take
    them, in order. A source larger than its target gives part of its documents,
    a smaller one repeats them; no row is taken more than ``max_repeats`` times.

    Null and empty texts have size 0 and are never taken. Rows without a source
    form a source of their own. Repeated rows count each time. The order depends
    on ids and texts only, so reruns agree. The counts are those of the mixed texts.
    """
    placed, pieces = _mixed(docs, id_col, source_col, text_col, weights, max_repeats, block_words)
    taken = pieces.groupBy("row").agg(F.sum(word_count(F.col("text"))).alias("words"),
                                      F.array_sort(F.collect_set("slot")).alias("slots"))
    return placed.join(taken, "row", "left").select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target",
        F.coalesce("words", F.lit(0)).cast("long").alias("taken"), F.coalesce("slots", F.array().cast("array<bigint>")).alias("slots"))
