"""Class-balanced logistic propensity model, its test metrics and the routed audience.

The fit is MLlib's LogisticRegression on pre-standardised features.  With
class weights n / (2 n_class) the weights sum to n, so ``regParam = 1 / n``
gives the objective 0.5 |w|^2 + C * sum(weight * logloss) with C = 1 (the
intercept is not penalised).  Only fitted figures reach the driver.

Encoded features are expressions over an owner's row, and rows for training are
marked, not set apart: fitting and scoring read one table and join nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerpulse.operators import evaluation
from ownerpulse.operators.features import IS_TEST, LABEL, NUMERIC, category_levels, encoded_vector, standardized_columns

MODEL_NAME = "owner_purchase_propensity_logistic_regression"
SCORE = "predicted_conversion_score"

# Product ids used by the routing rules.
RENEWAL_PLAN = "K101"
MAINTENANCE_CREDITS = "K105"
CHARGING = "K106"
SMART_DRIVE = "K107"
BENEFIT_BUNDLE = "K108"

_PART_BYTES = 256 << 20  # of feature values in one partition of the training rows


def few_parts(spark: SparkSession, rows: int, columns: int) -> int:
    """One partition per core, or more when these would grow large.

    A fit passes over its rows about 70 times, and every partition answers to the driver each time.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows * columns * 8 // _PART_BYTES))


def in_few_parts(training: DataFrame, rows: int, columns: int) -> DataFrame:
    return training.coalesce(few_parts(training.sparkSession, rows, columns))


def scored(features: DataFrame, in_training: Column | None = None, max_iter: int = 1000) -> DataFrame:
    """``features`` with the score of a model fitted where ``in_training`` holds (everywhere by default).

    ``features`` is read several times; callers should persist it.
    """
    in_training = F.lit(True) if in_training is None else in_training
    columns = standardized_columns(features, in_training)
    encoded = features.withColumn("_encoded", encoded_vector(columns))
    training = encoded.where(in_training)
    counts = {r[LABEL]: r["count"] for r in training.groupBy(LABEL).count().collect()}
    n = sum(counts.values())
    weight = F.lit(0.0)
    for cls, n_cls in counts.items():
        weight = F.when(F.col(LABEL) == cls, F.lit(n / (2.0 * n_cls))).otherwise(weight)
    rows = training.select("_encoded", F.col(LABEL).cast("double").alias("_label"), weight.alias("_weight"))
    model = LogisticRegression(
        featuresCol="_encoded",
        labelCol="_label",
        weightCol="_weight",
        probabilityCol="_probability",
        rawPredictionCol="",
        predictionCol="",
        regParam=1.0 / max(n, 1),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=1e-9,
    ).fit(in_few_parts(rows, n, len(columns)))
    return model.transform(encoded).select(*features.columns, vector_to_array("_probability")[1].alias(SCORE))


def propensity_scores(split: DataFrame) -> DataFrame:
    """(owner_id, is_test, score): fitted on the training rows of ``split``, for all rows."""
    return scored(split, F.col(IS_TEST) == 0).select("owner_id", IS_TEST, SCORE)


def train_metrics(split: DataFrame) -> DataFrame:
    """One row of model figures: sizes, target rate, and test AUC and decile lift.

    ``split`` (features with ``is_test``) is read several times; callers should persist it.
    """
    in_training = F.col(IS_TEST) == 0
    test = scored(split, in_training).where(~in_training).select("owner_id", LABEL, SCORE).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        a = evaluation.roc_auc(test, SCORE, LABEL, "owner_id").first()
        lf = evaluation.decile_lift(test, SCORE, LABEL, "owner_id").first()
    finally:
        test.unpersist()
    s = split.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(in_training).alias("train_rows"),
        F.count_if(~in_training).alias("test_rows"),
        F.avg(F.col(LABEL).cast("double")).alias("target_rate"),
    ).first()
    row = split.sparkSession.createDataFrame(
        [
            (
                MODEL_NAME, s.rows, len(NUMERIC) + sum(map(len, category_levels(split).values())), s.train_rows, s.test_rows, s.target_rate, a.roc_auc,
                lf.overall_test_conversion_rate, lf.top_decile_conversion_rate,
                lf.bottom_decile_conversion_rate, lf.top_decile_lift,
            )
        ],
        "model_name string, rows bigint, feature_count int, train_rows bigint, test_rows bigint, "
        "target_rate double, roc_auc double, overall_test_conversion_rate double, "
        "top_decile_conversion_rate double, bottom_decile_conversion_rate double, top_decile_lift double",
    )
    return row.withColumn("generated_at", F.current_timestamp())


def recommend_product(df: DataFrame) -> F.Column:
    """First matching rule: renewal due, service due, energy owner, driver assist, else the bundle."""
    ev = F.col("energy_type").isin("EV", "PHEV")
    return (
        F.when(F.col("renewal_due_days") <= 60, F.lit(RENEWAL_PLAN))
        .when(F.col("service_due_days") <= 45, F.lit(MAINTENANCE_CREDITS))
        .when(ev, F.lit(CHARGING))
        .when(F.col("has_advanced_driver_assist") == 1, F.lit(SMART_DRIVE))
        .otherwise(F.lit(BENEFIT_BUNDLE))
    )


def recommend_channel(product: F.Column, score: F.Column) -> F.Column:
    """Maintenance goes to a dealer lead at 0.45+, else an app card; a renewal plan at 0.55+ to a call; others push at 0.40+."""
    return (
        F.when(product == MAINTENANCE_CREDITS, F.when(score >= 0.45, "dealer_lead").otherwise("app_card"))
        .when((product == RENEWAL_PLAN) & (score >= 0.55), F.lit("call_center"))
        .when(score >= 0.40, F.lit("push"))
        .otherwise(F.lit("app_card"))
    )


def reason_code() -> F.Column:
    """The targeting reason: renewal, service, energy cross-sell, dormant reactivation, else general."""
    return (
        F.when(F.col("renewal_due_days") <= 60, F.lit("renewal_due_high_intent"))
        .when(F.col("service_due_days") <= 45, F.lit("service_due_window"))
        .when(F.col("energy_type").isin("EV", "PHEV"), F.lit("energy_owner_cross_sell"))
        .when(F.col("lifecycle_stage") == "dormant", F.lit("dormant_reactivation"))
        .otherwise(F.lit("high_affinity_general"))
    )


AUDIENCE_PROFILE = [
    "lifecycle_stage",
    "vehicle_age_bucket",
    "energy_type",
    "renewal_due_days",
    "service_due_days",
    "product_affinity_score",
]


def routed(features: DataFrame) -> DataFrame:
    """All rows of ``features`` with the score of a fit on all rows, and the product, channel and reason that follow.

    ``features`` is read several times; callers should persist it.
    """
    return (
        scored(features)
        .withColumn("recommended_product_id", recommend_product(features))
        .withColumn("recommended_channel", recommend_channel(F.col("recommended_product_id"), F.col(SCORE)))
        .withColumn("reason_code", reason_code())
    )


def audience(features: DataFrame, top_n: int = 500) -> DataFrame:
    """The ``top_n`` routed rows by score (ties by owner id); the score is rounded only after routing.

    ``orderBy().limit()`` runs as a distributed top-k.
    """
    top = routed(features).orderBy(F.desc(SCORE), F.asc("owner_id")).limit(top_n)
    return top.select(
        "owner_id",
        F.round(SCORE, 4).alias(SCORE),
        "recommended_product_id",
        "recommended_channel",
        "reason_code",
        *AUDIENCE_PROFILE,
    )
