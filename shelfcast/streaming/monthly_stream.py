"""Streaming roll-up of daily sales into monthly demand.

Daily sale files are read as a Structured Streaming source. Each micro-batch
sums its clean rows by (month, shop, item) and adds the sums to a result table
that holds one row per key; only the months it touches are rewritten. A row
loaded months after its sale so still updates its own month, and no state
grows beside the table. The table records the batches it holds, so a batch
replayed after a failure is not added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.cleaning import clean_sales
from shelfcast.operators import incremental as inc
from shelfcast.queries.sql_common import MONTHLY
from shelfcast.session import job_dir, materialize, remove_folder, remove_made
from shelfcast.sources.tables import table_path

#: Files a micro-batch takes at most, so that a backlog is not one batch.
FILES_PER_BATCH = 1000


def _as_pattern(source: str) -> str:
    """A single table file as a one-file glob pattern (the file source lists patterns, not files)."""
    if source.endswith(".parquet"):
        head, name = source.rsplit("/", 1)
        return f"{head}/{{{name}}}"
    return source


def read_sales_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH, schema=None) -> DataFrame:
    """Daily sale files at ``source`` as a stream; their schema is read from them unless it is given."""
    if schema is None:
        schema = spark.read.parquet(source).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(_as_pattern(source))


def start_monthly_stream(spark: SparkSession, source: str, out: str, files_per_batch: int = FILES_PER_BATCH,
                         schema=None):
    """Start the streaming roll-up from Parquet files at ``source`` into ``out``.

    Returns the running query. ``out/checkpoint`` holds its progress and
    ``out/table`` the result. It processes everything available and stops;
    started again, it goes on where it stopped.
    """
    stream = read_sales_stream(spark, source, files_per_batch, schema)
    store, written = f"{out}/table", {}

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if inc.is_committed(session, store, batch_id):
            return
        sums = materialize(inc.additive_state(clean_sales(batch)), "new_sales")
        for month in inc.merge_state(session, store, batch_id, sums, None):
            if month in written:  # this run's earlier version of the month
                remove_folder(session, written[month])
            written[month] = inc.month_path(store, batch_id, month)
        remove_made(sums)

    return (stream.writeStream.option("checkpointLocation", f"{out}/checkpoint")
            .foreachBatch(add_batch).trigger(availableNow=True).start())


def read_stream_result(spark: SparkSession, out: str) -> DataFrame:
    """Monthly demand as the stream has written it so far."""
    return inc.stored_monthly_demand(spark, f"{out}/table")


def monthly_demand_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the daily sales that no earlier call has read through the roll-up, and return the result table."""
    source = table_path(data_dir, "daily_sales")
    out = job_dir(spark, "monthly_stream", [source], inc.COMMIT_SCHEMA, grows=True)
    start_monthly_stream(spark, source, out).awaitTermination()
    return read_stream_result(spark, out)


MONTHLY_DEMAND_STREAM_SQL = f"""WITH {MONTHLY}
SELECT date_block_num, shop_id, item_id, item_cnt_month, price_mean, n_rows FROM monthly"""
