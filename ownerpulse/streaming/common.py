"""Shared pieces of the streaming jobs: sources, locations and the idempotent store merge."""

from __future__ import annotations

import hashlib
import posixpath

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql import types as T

from ownerpulse.sources.sinks import output_root
from ownerpulse.sources.tables import table_path


NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"  # folder name that Spark gives to null


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders and files in a folder; none if it doesn't exist."""
    fs, hpath = _fs_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def table_stream(
    spark: SparkSession, tables_dir: str, name: str, schema: T.StructType, max_bytes_per_trigger: str | None = None
) -> DataFrame:
    """Read a table as a stream of parquet files with its declared schema.

    A table stored as a folder streams the files arriving in it; a single
    file is read through its parent folder with a name filter.  A micro-batch
    takes all that has arrived, or about ``max_bytes_per_trigger`` of it.
    """
    path = table_path(tables_dir, name)
    fs, hpath = _fs_path(spark, path)
    reader = spark.readStream.schema(schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
    return reader.parquet(path)


def stream_home(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Folder holding one streaming job's checkpoint and tables for one input folder.

    Keyed by the input folder so two inputs never share a checkpoint.
    """
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    base = spark.conf.get("spark.sql.streaming.checkpointLocation", None) or output_root(spark) + "/streams"
    return f"{base.rstrip('/')}/{job}/{tag}"


def batch_keys(batch: DataFrame, column: str) -> list:
    """Distinct values of a low-cardinality column (dates) of one micro-batch, null included."""
    return [r[0] for r in batch.select(column).distinct().collect()]


def read_partitions(spark: SparkSession, path: str, partition: str, values: list) -> DataFrame | None:
    """Read only the ``partition=value`` folders of a stored table that exist, or None.

    One listing of the table root replaces discovery of every partition, so
    the cost follows the batch, not the table's history.
    """
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    present = {st.getPath().getName() for st in fs.listStatus(hpath)}
    folders = [f"{partition}={NULL_PARTITION if v is None else v}" for v in values]
    paths = [f"{path}/{folder}" for folder in folders if folder in present]
    if not paths:
        return None
    return spark.read.option("basePath", path).parquet(*paths)


def one_per_key(rows: DataFrame, key: str, partition: str) -> DataFrame:
    """One of the copies of each row, ready to be stored by ``partition``.

    Rows are range-partitioned on (day, id): a busy day spreads over several tasks
    while each task writes files for only a few days.  Copies share both, so
    they meet in the same task and need no shuffle of their own.  Without a given
    number, Spark sets the number of tasks by the size of the batch.
    """
    return rows.repartitionByRange(partition, key).dropDuplicates([partition, key])


def merge_new_rows(
    batch: DataFrame,
    store_path: str,
    key: str,
    partition: str,
    recount: Callable[[DataFrame], None] | None = None,
) -> list:
    """Append the batch's rows whose ``key`` is not stored yet; return the batch's partition values.

    ``recount`` receives the rows now stored in those partitions (earlier rows
    plus the appended ones) to refresh aggregates.  Rows with the same key are
    copies, so one is kept.  Re-running the same batch after a
    failure appends nothing twice.  New rows that ``recount`` reads again are cached for the
    length of the merge only; a lost copy is recomputed from the same batch files.
    """
    spark = batch.sparkSession
    parts = batch_keys(batch, partition)
    if not parts:
        return []
    old = read_partitions(spark, store_path, partition, parts)
    if old is not None:
        old = old.select(*batch.columns)
        batch = batch.join(old.select(key), key, "left_anti")
    rows = one_per_key(batch, key, partition)
    if recount is None:
        rows.write.mode("append").partitionBy(partition).parquet(store_path)
        return parts
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows.write.mode("append").partitionBy(partition).parquet(store_path)
        # ``old`` was listed before the append, so the union holds each row once.
        recount(rows if old is None else old.unionByName(rows))
    finally:
        rows.unpersist()
    return parts


def overwrite_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replace only the partitions present in ``df`` (one task per partition value)."""
    (
        df.repartition(partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


class StreamJob:
    """A streaming job: a micro-batch writer, its checkpoint, and a reader of its result table.

    ``catch_up`` processes everything available and returns the result;
    ``start`` runs continuously with a processing-time trigger.  Both use the
    same checkpoint, so a job can be caught up, stopped and started again.
    """

    def __init__(self, writer: DataStreamWriter, checkpoint: str, result: Callable[[], DataFrame]):
        self.writer = writer.option("checkpointLocation", checkpoint)
        self.checkpoint = checkpoint
        self.result = result

    def catch_up(self) -> DataFrame:
        query = self.writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return self.result()

    def start(self, processing_time: str = "1 minute") -> StreamingQuery:
        return self.writer.trigger(processingTime=processing_time).start()
