"""Revenue, channel funnel and attribution jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ownerpulse.operators import attribution, revenue
from ownerpulse.sources.tables import Tables


def product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return revenue.product_revenue(t.purchases, t.offer_catalog)


def category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return revenue.category_revenue(t.purchases, t.offer_catalog)


def channel_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return revenue.channel_funnel(t.touches, t.app_events, t.purchases)


def conversion_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return attribution.conversion_paths(t.purchases, t.touches)


def _credits(spark: SparkSession, tables_dir: str, model: str) -> DataFrame:
    return attribution.attribution_credits(conversion_paths(spark, tables_dir), model)


def attribution_first_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _credits(spark, tables_dir, "first_touch")


def attribution_last_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _credits(spark, tables_dir, "last_touch")


def attribution_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _credits(spark, tables_dir, "linear")


def attribution_position_based(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _credits(spark, tables_dir, "position_based")


def attribution_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return attribution.attribution_summary(t.purchases, t.touches)


def attribution_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.attribution_matrix(attribution_summary(spark, tables_dir))
