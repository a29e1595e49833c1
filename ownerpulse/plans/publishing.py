"""Publish the result tables of a growth analysis as headed CSV files in report order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerpulse.plans.batch import RESULT_TABLES
from ownerpulse.sources.sinks import as_values, output_path, write_csv

#: Key columns of each result table, and what its rows are sorted by before them.
REPORT_ORDER = {
    "lifecycle": (["stage"], []),
    "retention": (["cohort_month", "activity_window"], []),
    "product_revenue": (["product_category", "product_name", "purchase_channel"], ["gross_revenue DESC"]),
    "channel_funnel": (["channel"], ["gross_revenue DESC"]),
    "experiment": (["variant"], ["array_position(array('treatment', 'control', 'holdout'), variant) DESC"]),
    "attribution": (["attribution_model", "channel"], ["attribution_model ASC", "attributed_revenue DESC"]),
    "operations": (["domain", "metric", "segment"], []),
}


def publish_result_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each result table as one headed CSV file and return (table_name, position, row_key) of its rows.

    The tables are reports of a few rows per product, channel or month.
    """
    published = []
    for name, (keys, first) in REPORT_ORDER.items():
        position = F.expr(f"row_number() OVER (PARTITION BY '{name}' ORDER BY {', '.join([*first, *keys])})")
        rows = as_values(RESULT_TABLES[name](spark, tables_dir).withColumn("position", position))
        write_csv(rows.coalesce(1).sortWithinPartitions("position").drop("position"), output_path(spark, f"published/{name}"))
        key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
        published.append(rows.select(F.lit(name).alias("table_name"), "position", key.alias("row_key")))
    return reduce(DataFrame.unionByName, published)
