"""Store clean copies of the raw tables, the records set aside, and a log of every case.

A run writes a folder of its own: ``<table>.parquet`` holds the clean records in
``part=clean`` and those that break a rule, with their findings, in ``part=quarantined``.
The folder counts once its manifest, written last, is complete.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerpulse.operators import cleaning
from ownerpulse.sources.loading import current_copies
from ownerpulse.sources.sinks import output_path, write_parquet
from ownerpulse.sources.tables import Tables, table_path


def _target(spark: SparkSession, target_dir: str | None) -> str:
    return (target_dir or output_path(spark, "clean")).rstrip("/")


def _stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def clean_raw_tables(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Clean the tables and return the log: a row per record and issue, with what was done about it."""
    t = Tables(spark, tables_dir)
    checked = {
        "owners": cleaning.owners(t.owners),
        "app_events": cleaning.app_events(t.app_events, t.owners),
        "touches": cleaning.touches(t.touches),
        "purchases": cleaning.purchases(t.purchases, t.touches),
        "service_terms": cleaning.service_terms(t.service_terms),
    }
    folder = f"{_target(spark, target_dir)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    part = F.when(F.exists("findings", lambda f: f["action"] == "quarantined"), "quarantined").otherwise("clean")
    logs = []
    for name, rows in checked.items():
        write_parquet(rows.withColumn("part", part), table_path(folder, name), partition_by=["part"])
        found = _stored(spark, folder, name).select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).cast("bigint").alias("row_id"), F.inline("findings"))
        logs.append(found)
    write_parquet(reduce(DataFrame.union, logs), f"{folder}/log")
    log = spark.read.parquet(f"{folder}/log")
    write_parquet(log.groupBy("table_name", "issue", "action").count().coalesce(1), f"{folder}/_manifest")
    return log


def clean_table(spark: SparkSession, name: str, target_dir: str | None = None) -> DataFrame:
    """The latest clean copy of a table."""
    return _stored(spark, current_copies(spark, _target(spark, target_dir)), name).where("part = 'clean'").drop("part", "findings")


def quarantined(spark: SparkSession, name: str, target_dir: str | None = None) -> DataFrame:
    """Whole records that the latest run set aside, with their findings."""
    return _stored(spark, current_copies(spark, _target(spark, target_dir)), name).where("part = 'quarantined'").drop("part")
