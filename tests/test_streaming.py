"""Streaming jobs: stop and restart with more files, replays across files, equality with batch results."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from ownerpulse.operators.sql import check_sql
from ownerpulse.plans import growth, streams
from ownerpulse.sources.schemas import RAW_TABLES
from ownerpulse.streaming import events
from ownerpulse.streaming.common import one_per_key
from tests.oracle import assert_frames_match, duckdb_result


def _split_table(src_dir: str, dst_dir: str, name: str, parts: int) -> list[str]:
    """Write the table as ``parts`` ingestion-ordered files; return their paths (not yet all visible)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    staged = []
    for i in range(parts):
        path = os.path.join(dst_dir, f"_staged_{name}_{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        staged.append(path)
    return staged


def _publish(staged: list[str], dst_dir: str, name: str) -> None:
    for path in staged:
        os.rename(path, os.path.join(dst_dir, f"{name}.parquet", os.path.basename(path)[len("_staged_"):]))


@pytest.fixture()
def growing_tables(sf01, scratch_dir):
    """A table folder whose event and touch logs arrive in three files each."""
    for name in RAW_TABLES:
        if name not in ("app_events", "touches"):
            os.symlink(os.path.join(sf01, f"{name}.parquet"), os.path.join(scratch_dir, f"{name}.parquet"))
    staged = {n: _split_table(sf01, scratch_dir, n, 3) for n in ("app_events", "touches")}
    return scratch_dir, staged


CASES = {
    "event_stream_ingest": (streams.event_stream_ingest, ["event_id"], "app_events"),
    "streaming_daily_activity": (streams.streaming_daily_activity, ["event_date", "event_name"], "app_events"),
    "streaming_touch_delivery": (streams.streaming_touch_delivery, ["touch_date", "channel"], "touches"),
    "incremental_owner_milestones": (streams.incremental_owner_milestones, ["owner_id"], "app_events"),
}


@pytest.mark.parametrize("full_every", [2, 16])
def test_milestones_with_late_owners_and_a_stop_in_mid_merge(spark, data_root, scratch_dir, monkeypatch, full_every):
    """Half of the owners are registered only after their events; one batch stops after its flags were written."""
    source = os.path.join(data_root, "sf0.001")
    monkeypatch.setattr(events, "FULL_EVERY", full_every)
    for name in RAW_TABLES:
        if name not in ("app_events", "owners"):
            os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(scratch_dir, f"{name}.parquet"))
    owners, path = pq.read_table(os.path.join(source, "owners.parquet")), os.path.join(scratch_dir, "owners.parquet")
    pq.write_table(owners.slice(0, owners.num_rows // 2), path)
    write = events.write_parquet

    def stop_once(df, target):
        if target.endswith("000000002/waiting"):
            monkeypatch.setattr(events, "write_parquet", write)
            raise OSError("stopped in mid-merge")
        write(df, target)

    monkeypatch.setattr(events, "write_parquet", stop_once)
    for number, staged in enumerate(_split_table(source, scratch_dir, "app_events", 5)):
        if number == 4:
            pq.write_table(owners, path)
        _publish([staged], scratch_dir, "app_events")
        if number == 2:
            with pytest.raises(Exception, match="mid-merge"):
                streams.incremental_owner_milestones(spark, scratch_dir)
        found = streams.incremental_owner_milestones(spark, scratch_dir)
    expected = growth.owner_milestones(spark, source)
    assert found.count() == expected.count() and found.exceptAll(expected).count() == 0
    assert found.inputFiles() and sum("/flags/" in f for f in set(found.inputFiles())) <= 8 * full_every


def test_rerun_without_new_files_changes_nothing(spark, sf01, growing_tables):
    folder, staged = growing_tables
    _publish(staged["app_events"], folder, "app_events")
    a = streams.event_stream_ingest(spark, folder).count()
    b = streams.event_stream_ingest(spark, folder).count()
    assert a == b == duckdb_result(sf01, "SELECT COUNT(DISTINCT event_id) AS n FROM app_events").n[0]


def test_continuous_run_then_stop(spark, sf01, growing_tables):
    from ownerpulse.streaming import touches

    folder, staged = growing_tables
    _publish(staged["touches"], folder, "touches")
    job = touches.touch_delivery_job(spark, folder)
    query = job.start(processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    expected = duckdb_result(sf01, check_sql("streaming_touch_delivery"))
    assert_frames_match(job.result().toPandas(), expected, key=["touch_date", "channel"])


def test_copies_are_dropped_in_the_shuffle_that_sorts_rows_for_storage(spark):
    rows = spark.createDataFrame([(i % 40, f"day {i % 4}", "x" * (i % 40)) for i in range(100)], "id long, day string, text string")
    kept = one_per_key(rows, "id", "day")
    assert sorted(kept.collect()) == sorted(rows.distinct().collect())
    assert kept._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1
