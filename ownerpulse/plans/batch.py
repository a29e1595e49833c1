"""End-to-end batch runs: load and check the raw tables, analyse, train and export.

Results are written under the session's output root (see
``ownerpulse.sources.sinks``); each run replaces the previous results.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerpulse.operators import summary
from ownerpulse.operators.experiments import experiment_significance
from ownerpulse.operators.revenue import ranked_categories
from ownerpulse.plans import commerce, experiments, growth, modeling, quality
from ownerpulse.sources.loading import current_copies, load_raw_tables
from ownerpulse.sources.sinks import as_values, output_path, write_json, write_parquet

# The result tables of a growth analysis run, by the job that computes them.
RESULT_TABLES = {
    "lifecycle": growth.lifecycle_funnel,
    "retention": growth.cohort_retention,
    "product_revenue": commerce.product_revenue,
    "channel_funnel": commerce.channel_funnel,
    "experiment": experiments.experiment_summary,
    "attribution": commerce.attribution_summary,
    "operations": quality.operations_scorecard,
}


def _known(job: Callable[[SparkSession, str], DataFrame], spark: SparkSession, tables_dir: str) -> DataFrame | None:
    """The job's result, or None when a table that it reads isn't there."""
    try:
        return job(spark, tables_dir)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of north star, funnel, revenue, channel, experiment and data quality.

    Figures whose tables are missing are null.
    """
    jobs = [
        growth.north_star_rate,
        growth.lifecycle_funnel,
        commerce.category_revenue,
        commerce.channel_funnel,
        experiments.experiment_significance,
        quality.quality_checks,
    ]
    return summary.headline_kpis(*[_known(job, spark, tables_dir) for job in jobs])


def _manifest(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    parts = [
        spark.read.parquet(path).agg(F.lit(name).alias("result"), F.count(F.lit(1)).cast("bigint").alias("rows"))
        for name, path in rows
    ]
    return reduce(DataFrame.unionByName, parts)


def write_growth_results(spark: SparkSession, tables_dir: str, checks: DataFrame) -> list[tuple[str, str]]:
    """Compute each result once; the headline figures are taken from what was stored."""
    jobs = RESULT_TABLES | {"operations": partial(quality.operations_scorecard, checks=checks)}
    paths = {name: output_path(spark, f"results/{name}") for name in jobs}
    for name, job in jobs.items():
        write_parquet(job(spark, tables_dir), paths[name])
    stored = {name: spark.read.parquet(path) for name, path in paths.items()}
    headline = summary.headline_kpis(
        growth.north_star_rate(spark, tables_dir),
        stored["lifecycle"],
        ranked_categories(stored["product_revenue"]),
        stored["channel_funnel"],
        experiment_significance(stored["experiment"]),
        checks,
    )
    path = output_path(spark, "results/headline_kpis")
    write_json(headline, path)
    return [*paths.items(), ("headline_kpis", path)]


def run_growth_analysis(spark: SparkSession, tables_dir: str, checks: DataFrame | None = None) -> DataFrame:
    """Run every analysis over ``tables_dir``, write the seven result tables and the headline figures.

    Returns (result, rows) for what was written.  ``checks`` may hold the quality checks when they are known already.
    """
    checks = as_values(quality.quality_checks(spark, tables_dir)) if checks is None else checks
    written = write_growth_results(spark, tables_dir, checks)
    return as_values(
        _manifest(spark, [(n, p) for n, p in written if n != "headline_kpis"]).unionByName(
            spark.read.json(dict(written)["headline_kpis"]).agg(
                F.lit("headline_kpis").alias("result"), F.count(F.lit(1)).cast("bigint").alias("rows")
            )
        )
    )


def run_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load and check the raw tables, analyse the stored copies, train the model and export the audience.

    Returns (result, rows) for every stored output.
    """
    loaded = load_raw_tables(spark, tables_dir)
    copies = current_copies(spark)
    checks = quality.data_quality_report(spark, copies)
    analysis = run_growth_analysis(spark, copies, checks)
    mf = modeling.persisted_features(spark, copies)
    try:
        metrics = modeling.store_model_metrics(spark, mf)
        audience = modeling.store_audience(spark, mf)
    finally:
        mf.unpersist()
    extra = [
        loaded.agg(F.lit("raw_tables").alias("result"), F.sum("row_count").cast("bigint").alias("rows")),
        checks.agg(F.lit("data_quality_checks").alias("result"), F.count(F.lit(1)).cast("bigint").alias("rows")),
        metrics.agg(F.lit("propensity_model_metrics").alias("result"), F.count(F.lit(1)).cast("bigint").alias("rows")),
        audience.agg(F.lit("high_value_audience").alias("result"), F.count(F.lit(1)).cast("bigint").alias("rows")),
    ]
    return reduce(DataFrame.unionByName, [analysis, *extra])
