"""Propensity modelling jobs: features, label, encoding, split, fit, evaluation and audience."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerpulse.operators import evaluation, features, propensity
from ownerpulse.sources.sinks import as_values, output_path, write_csv, write_json
from ownerpulse.sources.tables import Tables

# The stand-in score used to evaluate ranking metrics without a fit.
STAND_IN_SCORE = "product_affinity_score"


def touch_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.touch_features(Tables(spark, tables_dir).touches)


def conversion_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return features.conversion_label(t.variant_assignments, t.purchases)


def model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return features.model_features(
        t.owners, t.owner_vehicles, t.owner_features, t.touches, t.variant_assignments, t.purchases
    )


def persisted_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The modelling table kept in memory, in few partitions; callers unpersist it.

    Spark doesn't merge small partitions of a table that it keeps, and each pass over the table would visit all of them.
    """
    table = model_features(spark, tables_dir)
    parts = propensity.few_parts(spark, Tables(spark, tables_dir).owners.count(), len(table.columns))
    return table.repartition(parts, "owner_id").persist(StorageLevel.MEMORY_AND_DISK)


def with_features(spark: SparkSession, tables_dir: str, use: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``use`` of the modelling table, which stays in memory while figures are fitted on it.

    The result is lazy; what it reads of the table after that is computed anew.
    """
    table = persisted_features(spark, tables_dir)
    try:
        return use(table)
    finally:
        table.unpersist()


def impute_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_features(spark, tables_dir, features.impute_features)


def one_hot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_features(spark, tables_dir, features.one_hot_features)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_features(spark, tables_dir, features.stratified_split)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_features(spark, tables_dir, lambda table: features.standardize_features(features.with_split(table)))


def propensity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_features(spark, tables_dir, lambda table: propensity.propensity_scores(features.with_split(table)))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.roc_auc(model_features(spark, tables_dir), STAND_IN_SCORE, features.LABEL, "owner_id")


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.approx_roc_auc(model_features(spark, tables_dir), STAND_IN_SCORE, features.LABEL)


def decile_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.decile_lift(model_features(spark, tables_dir), STAND_IN_SCORE, features.LABEL, "owner_id")


def recommend_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    mf = model_features(spark, tables_dir)
    return mf.select("owner_id", propensity.recommend_product(mf).alias("recommended_product_id"))


def recommend_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    mf = model_features(spark, tables_dir)
    product = propensity.recommend_product(mf)
    return mf.select(
        "owner_id",
        product.alias("recommended_product_id"),
        propensity.recommend_channel(product, F.col(STAND_IN_SCORE)).alias("recommended_channel"),
    )


def reason_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_features(spark, tables_dir).select("owner_id", propensity.reason_code().alias("reason_code"))


def approx_feature_medians(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate medians of the numeric features (rank error at most n / accuracy)."""
    values = features.numeric_long(model_features(spark, tables_dir))
    return values.groupBy("feature").agg(
        F.count(F.lit(1)).cast("bigint").alias("non_null"),
        F.percentile_approx("value", 0.5, accuracy).cast("double").alias("median_approx"),
    )


def store_model_metrics(spark: SparkSession, mf: DataFrame) -> DataFrame:
    """Fit on the stratified 70% split of ``mf`` and write the metrics as one JSON object."""
    metrics = propensity.train_metrics(features.with_split(mf))
    path = output_path(spark, "propensity_model_metrics")
    write_json(metrics, path)
    return as_values(spark.read.schema(metrics.schema).json(path))


def store_audience(spark: SparkSession, mf: DataFrame, top_n: int = 500) -> DataFrame:
    """Refit on all rows of ``mf``, route them and write the top ``top_n`` as a headed CSV file."""
    top = propensity.audience(mf, top_n)
    path = output_path(spark, "high_value_audience")
    write_csv(top, path)
    return as_values(spark.read.schema(top.schema).option("header", True).csv(path))


def train_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the stratified 70% split, write the metrics as one JSON object, return them."""
    return with_features(spark, tables_dir, lambda table: store_model_metrics(spark, table))


def export_audience(spark: SparkSession, tables_dir: str, top_n: int = 500) -> DataFrame:
    """Refit on all owners, route them and write the top ``top_n`` as a headed CSV file."""
    return with_features(spark, tables_dir, lambda table: store_audience(spark, table, top_n))
