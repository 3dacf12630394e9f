"""Incremental maintenance of the stored monthly demand table.

Each run merges daily sales loaded since the last committed load time. The
table keeps additive state per (month, shop, item): the unit sum, the price
sum and the row count, from which demand (clipped after summing everything
ever merged) and the mean price follow. More rows may arrive later with the
committed load time itself, so the state of rows at that time is kept apart:
the next run reads those rows again and replaces it. A run rewrites only the months its
new rows touch, into a folder of its own, and commits by writing a small
record last:

    <store>/data/run=<k>/date_block_num=<m>/   months written by run k
    <store>/commits/run=<k>/                    one row: the state of the table after run k

A commit names the run that last wrote each month, so the newest one says all
that readers and the next run need. A run that fails before its commit leaves
nothing visible, and rerunning it rewrites the same folder, so a rerun never
counts rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import config as C
from shelfcast.functions.numeric import clip
from shelfcast.operators.cleaning import clean_sales
from shelfcast.session import materialize, remove_made

KEYS = (C.MONTH, C.SHOP, C.ITEM)
#: Committed load time in microseconds, rows loaded at just that time, and the run that last wrote each month.
COMMIT_SCHEMA = "run int, watermark long, n_open long, written map<int, int>"


def last_commit(spark: SparkSession, store: str):
    """The newest commit record, or None for a store without one."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    folder = path(f"{store}/commits")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return None
    runs = sorted((int(run.getPath().getName().removeprefix("run=")) for run in files.listStatus(folder)), reverse=True)
    run = next((run for run in runs if files.exists(path(f"{store}/commits/run={run}/_SUCCESS"))), None)
    return None if run is None else spark.read.schema(COMMIT_SCHEMA).parquet(f"{store}/commits/run={run}").first()


def is_committed(spark: SparkSession, store: str, run: int) -> bool:
    """Whether a run is part of the table; runs are committed in the order of their numbers."""
    last = last_commit(spark, store)
    return last is not None and last["run"] >= run


def month_path(store: str, run: int, month: int) -> str:
    return f"{store}/data/run={run}/{C.MONTH}={month}"


#: Sums over rows loaded before the committed time, and over those loaded at it.
SETTLED = ("units_sum", "price_sum", "n_rows")
OPEN = ("units_open", "price_open", "n_open")


def additive_state(clean: DataFrame, watermark=None) -> DataFrame:
    """Per (month, shop, item): unit sum, price sum and row count, apart for rows loaded at ``watermark`` (microseconds) if given."""
    at_mark = F.lit(False) if watermark is None else F.unix_micros("loaded_at") == watermark
    values = (F.col("item_cnt_day"), F.col("item_price"), F.lit(1))
    return clean.groupBy(*KEYS).agg(
        *[F.sum(F.when(at_mark, 0).otherwise(v)).alias(name) for name, v in zip(SETTLED, values)],
        *[F.sum(F.when(at_mark, v).otherwise(0)).alias(name) for name, v in zip(OPEN, values)],
    )


def read_state(spark: SparkSession, store: str, months: list[int] | None = None) -> DataFrame | None:
    """The committed additive state, optionally only some months (folder pruning)."""
    last = last_commit(spark, store)
    latest = {} if last is None else dict(last["written"])
    if months is not None:
        latest = {m: r for m, r in latest.items() if m in set(months)}
    if not latest:
        return None
    parts = []
    for run in sorted(set(latest.values())):
        paths = [month_path(store, run, m) for m, r in sorted(latest.items()) if r == run]
        parts.append(spark.read.option("basePath", f"{store}/data/run={run}").parquet(*paths))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col(C.MONTH).cast("int"), C.SHOP, C.ITEM, *SETTLED, *OPEN)


def merge_new_sales(spark: SparkSession, sales: DataFrame, store: str, up_to=None) -> int:
    """Merge rows loaded since the last watermark (and at or before ``up_to``); return rows merged for the first time.

    ``sales`` must still hold the rows loaded at the last watermark, since they
    are read again. The months touched by the new rows are a short list (one
    entry per month of history), the only thing collected besides row counts.
    """
    last = last_commit(spark, store)
    run, mark, again = (1, None, 0) if last is None else (last["run"] + 1, last["watermark"], last["n_open"])
    new = sales
    if mark is not None:
        new = new.where(F.col("loaded_at") >= F.timestamp_micros(F.lit(mark)))
    if up_to is not None:
        new = new.where(F.col("loaded_at") <= F.lit(up_to))
    top = new.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    delta = materialize(additive_state(clean_sales(new), top), "new_sales")
    rows = delta.agg(F.sum(F.col("n_rows") + F.col("n_open"))).first()[0] or 0
    if rows > again:
        merge_state(spark, store, run, delta, top)
    remove_made(delta)
    return max(rows - again, 0)


def merge_state(spark: SparkSession, store: str, run: int, delta: DataFrame, watermark) -> list[int]:
    """Add the sums in ``delta`` to the months they touch, commit them as ``run``, and return those months."""
    touched = delta.agg(F.collect_set(C.MONTH).alias("months"), F.sum("n_open").alias("n_open")).first()
    months = sorted(touched["months"])
    if months:
        current = read_state(spark, store, months)
        both = delta if current is None else delta.unionByName(current.select(*KEYS, *SETTLED), allowMissingColumns=True)
        merged = both.groupBy(*KEYS).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*SETTLED, *OPEN)])
        merged.write.mode("overwrite").partitionBy(C.MONTH).parquet(f"{store}/data/run={run}")
    last = last_commit(spark, store)
    written = {**({} if last is None else last["written"]), **dict.fromkeys(months, run)}
    commit(spark, store, run, watermark, touched["n_open"] or 0, written)
    return months


def commit(spark: SparkSession, store: str, run: int, watermark: int | None, n_open: int, written: dict[int, int]) -> None:
    """Make a run visible: write its one-row commit record (the last step of a run)."""
    spark.createDataFrame([(run, watermark, n_open, written)], COMMIT_SCHEMA).coalesce(1) \
        .write.mode("overwrite").parquet(f"{store}/commits/run={run}")


def monthly_from_state(state: DataFrame) -> DataFrame:
    """Demand and mean price per key from the additive state."""
    return state.select(
        *KEYS,
        clip(F.col("units_sum") + F.col("units_open"), C.CLIP_LO, C.CLIP_HI).alias(C.TARGET),
        ((F.col("price_sum") + F.col("price_open")) / (F.col("n_rows") + F.col("n_open"))).alias(C.PRICE_MEAN),
        (F.col("n_rows") + F.col("n_open")).cast("bigint").alias("n_rows"),
    )


def stored_monthly_demand(spark: SparkSession, store: str) -> DataFrame:
    state = read_state(spark, store)
    if state is None:
        return spark.createDataFrame([], f"{C.MONTH} int, {C.SHOP} bigint, {C.ITEM} bigint, "
                                         f"{C.TARGET} double, {C.PRICE_MEAN} double, n_rows bigint")
    return monthly_from_state(state)
