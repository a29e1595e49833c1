"""Loading with declared schemas, the headline summary, and the end-to-end runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ownerpulse.plans import batch, commerce, experiments, growth, quality
from ownerpulse.sources import loading
from ownerpulse.sources.schemas import RAW_TABLES
from ownerpulse.sources.sinks import output_path
from ownerpulse.sources.tables import Tables, table_path


def _copy_tables(spark, src, dst, skip=(), retype=None):
    for name in RAW_TABLES:
        if name in skip:
            continue
        df = spark.read.parquet(table_path(src, name))
        if retype and retype[0] == name:
            df = df.withColumn(retype[1], F.col(retype[1]).cast("string"))
        df.write.mode("overwrite").parquet(table_path(dst, name))


def test_load_counts_and_rerun(spark, data_root, scratch_dir):
    src = os.path.join(data_root, "sf0.001")
    target = os.path.join(scratch_dir, "copies")
    first = {r.table_name: r.row_count for r in loading.load_raw_tables(spark, src, target).collect()}
    raw = {n: Tables(spark, src).read(n).count() for n in RAW_TABLES}
    assert first == raw
    again = {r.table_name: r.row_count for r in loading.load_raw_tables(spark, src, target).collect()}
    assert again == first
    stored = Tables(spark, loading.current_copies(spark, target)).app_events
    assert stored.schema == RAW_TABLES["app_events"]
    assert stored.exceptAll(Tables(spark, src).app_events).count() == 0


@pytest.mark.parametrize("case", ["missing_table", "mistyped_column"])
def test_bad_input_fails_before_writing(spark, data_root, scratch_dir, case):
    src = os.path.join(data_root, "sf0.001")
    bad = os.path.join(scratch_dir, "bad")
    if case == "missing_table":
        _copy_tables(spark, src, bad, skip=("dealer_leads",))
    else:
        _copy_tables(spark, src, bad, retype=("purchases", "gross_revenue"))
    target = os.path.join(scratch_dir, "copies")
    with pytest.raises(loading.SchemaMismatch):
        loading.load_raw_tables(spark, bad, target)
    assert not os.path.exists(target)


def test_bad_part_file_leaves_the_earlier_copies(spark, data_root, scratch_dir):
    src, target = os.path.join(data_root, "sf0.001"), os.path.join(scratch_dir, "copies")
    loading.load_raw_tables(spark, src, target)
    before = loading.current_copies(spark, target)
    bad = os.path.join(scratch_dir, "bad")
    _copy_tables(spark, src, bad)
    Tables(spark, src).purchases.drop("unit_cost").write.mode("append").parquet(table_path(bad, "purchases"))
    with pytest.raises(loading.SchemaMismatch, match="purchases.unit_cost"):
        loading.load_raw_tables(spark, bad, target)
    assert loading.current_copies(spark, target) == before
    assert Tables(spark, before).purchases.count() == Tables(spark, src).purchases.count()


def test_widening_is_accepted():
    from pyspark.sql import types as T

    assert loading.fits(T.IntegerType(), T.LongType())
    assert not loading.fits(T.LongType(), T.IntegerType())
    assert loading.fits(T.DecimalType(10, 2), T.DecimalType(18, 2))
    assert not loading.fits(T.DecimalType(18, 4), T.DecimalType(18, 2))
    assert not loading.fits(T.StringType(), T.DateType())


def test_headline_matches_parts(spark, sf01):
    h = batch.headline_kpis(spark, sf01).collect()[0]
    assert h.north_star_rate == growth.north_star_rate(spark, sf01).collect()[0][0]
    funnel = {r.stage: r for r in growth.lifecycle_funnel(spark, sf01).collect()}
    assert h.paid_order_share == funnel["07_paid_order"].rate_of_registered
    cats = {r.revenue_rank: r for r in commerce.category_revenue(spark, sf01).collect()}
    assert (h.top_category, h.top_category_revenue) == (cats[1].product_category, cats[1].gross_revenue)
    ch = sorted(commerce.channel_funnel(spark, sf01).collect(), key=lambda r: (-r.gross_revenue, r.channel))[0]
    assert (h.top_channel, h.top_channel_roi) == (ch.channel, ch.roi)
    sig = experiments.experiment_significance(spark, sf01).collect()[0]
    assert h.p_value == sig.p_value and h.absolute_lift == sig.absolute_lift
    checks = quality.quality_checks(spark, sf01).collect()
    assert h.checks_not_passing == sum(1 for r in checks if r.check_status != "pass")


def test_headline_without_some_tables(spark, data_root, scratch_dir):
    src = os.path.join(data_root, "sf0.001")
    for name in ("owners", "app_events", "touches", "purchases"):
        os.symlink(table_path(src, name), table_path(scratch_dir, name))
    partial, whole = batch.headline_kpis(spark, scratch_dir).first(), batch.headline_kpis(spark, src).first()
    assert (partial.north_star_rate, partial.top_channel_roi) == (whole.north_star_rate, whole.top_channel_roi)
    assert partial.paid_order_share is partial.top_category is partial.p_value is partial.checks_not_passing is None
    assert None not in whole


def test_headline_of_a_run_equals_the_job(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    batch.run_growth_analysis(spark, tables)
    stored = spark.read.json(output_path(spark, "results/headline_kpis")).first().asDict()
    assert stored == {k: v if isinstance(v, (str, int, float)) else float(v) for k, v in batch.headline_kpis(spark, tables).first().asDict().items()}


def test_run_all_writes_everything(spark, data_root):
    out = {r.result: r.rows for r in batch.run_all(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert out["lifecycle"] == 8 and out["headline_kpis"] == 1 and out["data_quality_checks"] == 7
    assert out["propensity_model_metrics"] == 1 and 0 < out["high_value_audience"] <= 500


def test_earlier_results_stay_readable_after_a_later_run(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    jobs = [batch.run_growth_analysis, loading.load_raw_tables, quality.data_quality_report]
    earlier = [job(spark, tables) for job in jobs]
    for job in jobs:
        job(spark, tables)
    assert all(df.count() > 0 for df in earlier)
