"""Session helpers: a local session for development and the shared work folder.

Jobs that write tables, checkpoints or models put them under one work folder.
On a cluster that folder must be shared storage, so it comes from the session:
``spark.shelfcast.work.dir`` if set, else ``spark.checkpoint.dir``. Only a local
session without either setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORK_DIR_CONF = "spark.shelfcast.work.dir"


def local_session(cores: int = 8, app: str = "shelfcast", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a local session with settings suited to this library."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Pair-level shuffles are small in bytes but each row becomes one row
        # per month after them; a small minimum keeps the cores busy locally.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, which a cluster sizes for its data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Root folder for the tables, checkpoints and models a job writes.

    Reads ``spark.shelfcast.work.dir``, then ``spark.checkpoint.dir``. A local
    session with neither gets a new temporary folder, recorded in the session
    so that later calls agree. A cluster session with neither is an error:
    a machine-local folder would not survive the loss of an executor.
    """
    conf = spark.conf
    root = conf.get(WORK_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        root = ckpt.rstrip("/") + "/shelfcast"
    elif _is_local(spark):
        root = tempfile.mkdtemp(prefix="shelfcast-")
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    else:
        raise RuntimeError(
            "Set spark.checkpoint.dir (or spark.shelfcast.work.dir) to a shared folder: "
            "jobs write tables and checkpoints there."
        )
    conf.set(WORK_DIR_CONF, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, keeping any folder the cluster names."""
    if spark.sparkContext.getCheckpointDir():
        return
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    spark.sparkContext.setCheckpointDir(ckpt or work_dir(spark) + "/checkpoints")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one run of a named job."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str, tables: list[str], settings: object = None, grows: bool = False) -> str:
    """The folder of a named job over the files of ``tables``, where a later call finds what an earlier one wrote.

    Changed files (by path, size or time) or other ``settings`` give another
    folder. With ``grows`` the oldest file alone stands for the tables: files
    may be added, while a table written anew starts afresh. Two calls of one
    job over the same files must not run at the same time.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(tables)
    of = F.struct("modificationTime", "path", "length")
    mark = F.min(of) if grows else F.struct(F.count("*"), F.bit_xor(F.xxhash64(of)))
    seen = files.agg(mark.cast("string")).first()[0]
    return f"{work_dir(spark)}/{name}/{hashlib.sha256(repr((seen, settings)).encode()).hexdigest()[:16]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder under the work folder and read it back.

    Used for an intermediate that several branches of one job read: the
    branches then share one computation, the lineage is cut (the folder is
    on shared storage, so losing an executor loses nothing), and unlike a
    checkpoint each branch reads only its columns and pushes its filters.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table.made_in = path
    return table


def remove_made(table: DataFrame) -> None:
    """Remove the files of a table that ``materialize`` returned, once nothing reads it any more."""
    path = table.__dict__.pop("made_in", None)
    if path:
        remove_folder(table.sparkSession, path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
