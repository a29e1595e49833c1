"""Outreach plans, feature drift, CSV exports and published tables."""

from __future__ import annotations

import glob
import math
import os
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ownerpulse.operators import activity, outreach
from ownerpulse.operators.features import CATEGORICAL, NUMERIC
from ownerpulse.operators.propensity import SCORE
from ownerpulse.operators.targeting import CHANNEL_COSTS
from ownerpulse.plans import modeling, publishing
from ownerpulse.plans import outreach as jobs
from ownerpulse.sources import csv_exports, loading
from ownerpulse.sources.tables import Tables


def test_sessions_across_midnight_and_at_the_limit(spark):
    times = ["2025-05-01 23:20:00", "2025-05-01 23:50:00", "2025-05-02 00:20:00", "2025-05-02 00:50:01", "2025-05-02 00:50:01"]
    rows = [(i, 1, datetime.fromisoformat(t), "order_create" if i == 2 else "app_login") for i, t in enumerate(times)]
    events = spark.createDataFrame([*rows, rows[0]], "event_id bigint, owner_id bigint, event_ts timestamp_ntz, event_name string")
    got = sorted(tuple(r) for r in activity.app_sessions(events).collect())
    at = [datetime.fromisoformat(t) for t in times]
    assert got == [(1, at[0], at[2], 3, 1), (1, at[3], at[3], 2, 0)]


def test_costly_channels_need_rank_and_margin(spark):
    scores = [(i, 0.9 - i / 100, "K1", "call_center") for i in range(11)] + [(11, 0.2, "K2", "push")]
    routed = spark.createDataFrame(scores, f"owner_id bigint, {SCORE} double, recommended_product_id string, recommended_channel string")
    offers = spark.createDataFrame([("K1", Decimal("10.00"), Decimal("2.70")), ("K2", Decimal("5.00"), Decimal("1.00"))], "product_id string, list_price decimal(18,2), unit_cost decimal(18,2)")
    suppressed = spark.createDataFrame([(5,)], "owner_id bigint")
    plan = {r.owner_id: r for r in outreach.outreach_plan(routed, suppressed, offers).collect()}
    assert sorted(plan) == [i for i in range(12) if i != 5]
    # 12 owners, so two are in the top tenth; only the first one's margin (0.9 * 7.30) covers a call at 6.50
    assert [i for i, r in plan.items() if r.planned_channel == "call_center"] == [0]
    assert plan[1].planned_channel == "app_card" and plan[11].planned_channel == "push"
    assert all(r.planned_cost == Decimal(CHANNEL_COSTS[r.planned_channel]) for r in plan.values())


def test_plan_covers_all_owners_who_are_not_suppressed(spark, sf01):
    planned = {r.owner_id for r in jobs.outreach_plan(spark, sf01).select("owner_id").collect()}
    suppressed = {r.owner_id for r in jobs.contact_suppression_list(spark, sf01).collect()}
    assert planned == {r.owner_id for r in modeling.model_features(spark, sf01).select("owner_id").collect()} - suppressed


def test_suppressed_owners_are_never_broadcast(spark, sf01):
    """Their number grows with the owners, so they don't pass through the driver, however few they are."""
    suppressed = jobs.contact_suppression_list(spark, sf01)
    routed = suppressed.select("owner_id", F.lit(0.5).alias(SCORE), F.lit("K101").alias("recommended_product_id"), F.lit("push").alias("recommended_channel"))
    plan = outreach.outreach_plan(routed, suppressed, Tables(spark, sf01).offer_catalog)
    assert suppressed.count() > 0 and plan.collect() == []
    joins = [line for line in plan._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
    by_owner = [line for line in joins if "[owner_id#" in line]
    assert len(by_owner) >= 3 and not [line for line in by_owner if "Broadcast" in line]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_drift_matches_numpy(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = {r.feature: r for r in jobs.model_feature_drift(spark, tables_dir).collect()}
    owners = Tables(spark, tables_dir).owners.select("owner_id", "register_date")
    rows = modeling.model_features(spark, tables_dir).join(owners, "owner_id").collect()
    old = [r for r in rows if r.register_date.isoformat() < "2025-12-01"]
    new = [r for r in rows if r.register_date.isoformat() >= "2025-12-01"]
    assert set(got) == {*CATEGORICAL, *NUMERIC}
    for name in got:
        known = sorted(r[name] for r in old if r[name] is not None)
        edges = np.unique([known[math.ceil(k * len(known) / 10 - 1e-9) - 1] for k in range(1, 10)]) if name in NUMERIC else None

        def bin_of(value):
            return value if value is None or edges is None else int((edges < value).sum())

        p, q = ([bin_of(r[name]) for r in side] for side in (old, new))
        shares = [(p.count(b) / len(p) or 0.0001, q.count(b) / len(q) or 0.0001) for b in {*p, *q}]
        assert (got[name].baseline_rows, got[name].current_rows) == (len(old), len(new))
        assert got[name].psi == pytest.approx(sum((b - a) * math.log(b / a) for a, b in shares), abs=1e-9), name


SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("note", T.StringType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("at", T.TimestampNTZType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)
# Made-up cells that are easily damaged on the way through a CSV file.
ROWS = [
    (1, None, Decimal("0.10"), datetime(2025, 1, 2, 3, 4, 5, 678901), ["a", 'b"c']),
    (2, "", None, None, []),
    (3, ' two  "quoted", \\ and \r\n a new line ', Decimal("-12.00"), datetime(2025, 1, 2), None),
    (3, "é世\U0001f600\\", Decimal("1.00"), None, [None, ""]),
]


def _export(spark, folder, rows=ROWS, **cells):
    df = spark.createDataFrame(rows, SCHEMA)
    text = df.select("tags", *[F.col(c).cast("string") for c in ("price", "note", "id", "at")]).withColumn("tags", F.to_json("tags"))
    text.withColumns({k: F.lit(v) for k, v in cells.items()}).write.options(**csv_exports.CSV_FORMAT).csv(os.path.join(folder, "things.csv"))


def test_exports_keep_every_cell(spark, scratch_dir):
    _export(spark, scratch_dir)
    got = csv_exports.read_exports(spark, scratch_dir, {"things": SCHEMA})["things"]
    assert got.schema == SCHEMA
    assert sorted(map(repr, (tuple(r) for r in got.collect()))) == sorted(map(repr, ROWS))


@pytest.mark.parametrize("cell", [{"id": "1.5"}, {"price": "1.005"}, {"at": "yesterday"}, {"tags": "[1"}, {"id": ""}])
def test_bad_cell_fails(spark, scratch_dir, cell):
    _export(spark, scratch_dir, **cell)
    with pytest.raises(Exception, match="not a"):
        csv_exports.read_exports(spark, scratch_dir, {"things": SCHEMA})["things"].collect()


def test_missing_column_or_file_fails(spark, scratch_dir):
    _export(spark, scratch_dir)
    more = T.StructType([*SCHEMA.fields, T.StructField("colour", T.StringType())])
    with pytest.raises(loading.SchemaMismatch, match="things.colour: missing column; others: missing"):
        csv_exports.read_exports(spark, scratch_dir, {"things": more, "others": SCHEMA})


def test_published_files_are_in_report_order(spark, data_root):
    rows = publishing.publish_result_tables(spark, os.path.join(data_root, "sf0.001")).collect()
    arms = [r.row_key for r in sorted(rows, key=lambda r: r.position) if r.table_name == "experiment"]
    assert arms == ["holdout", "control", "treatment"]
    folder = publishing.output_path(spark, "published/channel_funnel")
    (file,) = glob.glob(os.path.join(folder.removeprefix("file:"), "*.csv"))
    with open(file) as f:
        header, *lines = f.read().splitlines()
    revenue = [float(line.split(",")[header.split(",").index("gross_revenue")]) for line in lines]
    assert revenue == sorted(revenue, reverse=True)
    assert [line.split(",")[0] for line in lines] == [r.row_key for r in sorted(rows, key=lambda r: r.position) if r.table_name == "channel_funnel"]


def test_exports_without_broken_lines_are_split(spark, scratch_dir):
    """One large file is read by several tasks, its header once, and an empty table has figures too."""
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType())])
    rows = spark.range(20_000).select("id", F.concat(F.lit('say "hi", '), F.col("id")).alias("note")).coalesce(1)
    rows.write.options(**csv_exports.CSV_FORMAT).csv(os.path.join(scratch_dir, "big.csv"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        split = csv_exports.read_exports(spark, scratch_dir, {"big": schema}, unbroken=["big"])["big"]
        whole = csv_exports.read_exports(spark, scratch_dir, {"big": schema})["big"]
        assert split.rdd.getNumPartitions() == whole.rdd.getNumPartitions() > 1
        assert split.exceptAll(rows).isEmpty() and split.count() == 20_000
        figures = loading.store_copies(spark, {"big": split, "none": split.where("id < 0")}, os.path.join(scratch_dir, "copies"), {"n": F.count(F.lit(1)), "top": F.max("id")})
        assert sorted(map(tuple, figures.collect())) == [("big", 20_000, 19_999), ("none", 0, None)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("note", ["a\nb", 'say "hi"\n\n"and", go', "a\rb", "\r\n"])
def test_one_broken_line_in_an_export_is_kept(spark, scratch_dir, note):
    """Made-up notes: one cell with a line break among many without."""
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType())])
    rows = spark.range(500).select("id", F.when(F.col("id") == 321, F.lit(note)).otherwise(F.lit('plain, "quoted"')).alias("note"))
    rows.coalesce(1).write.options(**csv_exports.CSV_FORMAT).csv(os.path.join(scratch_dir, "notes.csv"))
    got = csv_exports.read_exports(spark, scratch_dir, {"notes": schema})["notes"]
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, rows.collect()))
