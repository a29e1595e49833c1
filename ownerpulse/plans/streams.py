"""Streaming jobs, run over whatever is available in the table folder, returning their final tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ownerpulse.streaming import events, touches


def event_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.ingest_events(spark, tables_dir)


def streaming_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.daily_activity(spark, tables_dir)


def streaming_touch_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return touches.touch_delivery(spark, tables_dir)


def incremental_owner_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.incremental_milestones(spark, tables_dir)
