"""Where and how jobs store their results.

Results go under one output root taken from the session: the setting
``spark.ownerpulse.output.dir`` when given, else ``<spark.sql.warehouse.dir>/ownerpulse``.
On a cluster both name shared storage.  Writes replace the earlier copy, so a
rerun after a stop gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OUTPUT_SETTING = "spark.ownerpulse.output.dir"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_SETTING, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ownerpulse"
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """A headed CSV folder; small results are written as one part file."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """One JSON object per row, in one part file."""
    df.coalesce(1).write.mode("overwrite").json(path)


def as_values(df: DataFrame) -> DataFrame:
    """A small report (counts, checks, metrics) as values of its own.

    It stays readable when a later run replaces the files it was read from.
    """
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def store_report(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a small report as the table ``name`` under the output root and return its rows as values."""
    path = output_path(spark, name)
    write_parquet(df, path)
    return as_values(spark.read.parquet(path))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the session's checkpoint folder; when none is set, create one under the output root."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(output_root(spark) + "/_checkpoints")
