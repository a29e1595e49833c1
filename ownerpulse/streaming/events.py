"""Streaming jobs over the app event log.

* ``ingest_events``: a restartable, duplicate-free event table.
* ``daily_activity``: events and active owners per (event date, event name).
* ``incremental_milestones``: per-owner milestone flags kept current.

Each micro-batch is merged idempotently, so the stream can stop and restart
at any point (or replay a batch) without losing or double-counting events.
Late events (event time long before ingestion) are kept; they only cause an
older date partition to be refreshed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerpulse.operators import funnel
from ownerpulse.sources.schemas import APP_EVENTS
from ownerpulse.sources.sinks import write_parquet
from ownerpulse.sources.tables import Tables
from ownerpulse.streaming.common import (
    child_names,
    merge_new_rows,
    overwrite_partitions,
    path_exists,
    StreamJob,
    stream_home,
    table_stream,
)

FULL_EVERY = 16  # versions of the milestone table from one that holds all owners to the next
EVENT_COLUMNS = [f.name for f in APP_EVENTS.fields]


def _with_date(batch: DataFrame) -> DataFrame:
    return batch.withColumn("event_date", F.to_date("event_ts"))


def ingest_events(spark: SparkSession, tables_dir: str, max_bytes_per_trigger: str | None = None) -> DataFrame:
    """Stream app events into a table with one row per event id; return that table."""
    return ingest_events_job(spark, tables_dir, max_bytes_per_trigger).catch_up()


def ingest_events_job(spark: SparkSession, tables_dir: str, max_bytes_per_trigger: str | None = None) -> StreamJob:
    """The event ingest stream, to catch up or to run continuously."""
    home = stream_home(spark, "event_stream_ingest", tables_dir)
    store = f"{home}/events"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_new_rows(_with_date(batch), store, "event_id", "event_date")

    stream = table_stream(spark, tables_dir, "app_events", APP_EVENTS, max_bytes_per_trigger)
    return StreamJob(
        stream.writeStream.foreachBatch(merge),
        f"{home}/checkpoint",
        lambda: spark.read.parquet(store).select(*EVENT_COLUMNS),
    )


def _daily_activity(events: DataFrame) -> DataFrame:
    """Counts per (day, event name) over stored events, which hold each event id once.

    Counting rows is therefore exact for events, leaving one distinct count
    (owners), which Spark plans without expanding rows.
    """
    return events.groupBy("event_date", "event_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_distinct("owner_id").cast("bigint").alias("active_owners"),
    )


def daily_activity(spark: SparkSession, tables_dir: str, max_bytes_per_trigger: str | None = None) -> DataFrame:
    """Daily distinct events and active owners per event name, maintained from the stream.

    Each batch stores its new events, then recounts only the dates it touched
    from the stored events and replaces those date partitions.
    """
    return daily_activity_job(spark, tables_dir, max_bytes_per_trigger).catch_up()


def daily_activity_job(spark: SparkSession, tables_dir: str, max_bytes_per_trigger: str | None = None) -> StreamJob:
    """The daily activity stream, to catch up or to run continuously."""
    home = stream_home(spark, "streaming_daily_activity", tables_dir)
    store, result = f"{home}/events", f"{home}/daily_activity"

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = _with_date(batch).select("event_id", "owner_id", "event_name", "event_date")
        merge_new_rows(
            rows, store, "event_id", "event_date",
            recount=lambda current: overwrite_partitions(_daily_activity(current), result, "event_date"),
        )

    stream = table_stream(spark, tables_dir, "app_events", APP_EVENTS, max_bytes_per_trigger)
    return StreamJob(
        stream.writeStream.foreachBatch(merge),
        f"{home}/checkpoint",
        lambda: spark.read.parquet(result).select("event_date", "event_name", "events", "active_owners"),
    )


def incremental_milestones(spark: SparkSession, tables_dir: str, max_bytes_per_trigger: str | None = None) -> DataFrame:
    """Owner milestone flags kept current from the event stream (see ``incremental_milestones_job``)."""
    return incremental_milestones_job(spark, tables_dir, max_bytes_per_trigger).catch_up()


def incremental_milestones_job(spark: SparkSession, tables_dir: str, max_bytes_per_trigger: str | None = None) -> StreamJob:
    """The milestone stream, to catch up or to run continuously.

    Milestones are stored in versions, one per batch.  A version holds the flags of
    owners that the batch changed; every ``FULL_EVERY``-th holds those of all owners, so
    a read needs the last full version and the few after it.  Days of owners who
    aren't registered yet wait in the version until they are.  A version counts
    once its waiting days are written, which is last; a batch that was stopped
    midway is merged again from the version before it.  Superseded versions stay
    until someone deletes them.

    Flags from touches, purchases and terms are those of the tables at the time of reading.
    """
    home = stream_home(spark, "incremental_owner_milestones", tables_dir)
    store = f"{home}/milestones"
    tables = Tables(spark, tables_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        days = funnel.event_days(batch, funnel.MILESTONE_EVENTS)
        if batch_id > 0:
            days = days.unionByName(spark.read.parquet(_version(store, batch_id - 1, "waiting"))).distinct()
        owners = tables.owners
        flags = funnel.milestones_of_days(owners, days)
        if batch_id % FULL_EVERY == 0 and batch_id > 0:
            flags = _merged_flags([*_stored_flags(spark, store, batch_id - 1), flags])
        write_parquet(flags, _version(store, batch_id, "flags"))
        write_parquet(days.join(owners.select("owner_id"), "owner_id", "left_anti"), _version(store, batch_id, "waiting"))

    def result() -> DataFrame:
        latest = _latest_version(spark, store)
        if latest is None:
            stored, waiting = [], funnel.event_days(spark.createDataFrame([], APP_EVENTS), funnel.MILESTONE_EVENTS)
        else:
            stored, waiting = _stored_flags(spark, store, latest), spark.read.parquet(_version(store, latest, "waiting"))
        flags = _merged_flags([*stored, funnel.milestones_of_days(tables.owners, waiting)])
        return funnel.combine_milestones(tables.owners, [flags, *funnel.account_milestones(tables.touches, tables.purchases, tables.service_terms)])

    stream = table_stream(spark, tables_dir, "app_events", APP_EVENTS, max_bytes_per_trigger)
    return StreamJob(stream.writeStream.foreachBatch(merge), f"{home}/checkpoint", result)


def _version(store: str, number: int, part: str) -> str:
    return f"{store}/{number:09d}/{part}"


def _latest_version(spark: SparkSession, store: str) -> int | None:
    """The last version whose waiting days are complete."""
    numbers = sorted((int(name) for name in child_names(spark, store)), reverse=True)
    return next((n for n in numbers if path_exists(spark, f"{_version(store, n, 'waiting')}/_SUCCESS")), None)


def _stored_flags(spark: SparkSession, store: str, latest: int) -> list[DataFrame]:
    """Flags of the last full version up to ``latest`` and of those after it."""
    first = latest - latest % FULL_EVERY
    return [spark.read.parquet(*[_version(store, n, "flags") for n in range(first, latest + 1)])]


def _merged_flags(parts: list[DataFrame]) -> DataFrame:
    """One row per owner; a flag once set stays set."""
    rows = reduce(DataFrame.unionByName, parts)
    return rows.groupBy("owner_id").agg(*[F.max(c).alias(c) for c in rows.columns if c != "owner_id"])
