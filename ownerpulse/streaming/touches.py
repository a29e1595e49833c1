"""Streaming job over the touch log: daily touches, deliveries, owners and cost per channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerpulse.functions.columns import count_where, money_sum
from ownerpulse.sources.schemas import TOUCHES
from ownerpulse.streaming.common import StreamJob, merge_new_rows, overwrite_partitions, stream_home, table_stream


def _daily_delivery(touches: DataFrame) -> DataFrame:
    return touches.groupBy("touch_date", "channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("touches"),
        count_where(F.col("touch_status") == "delivered").alias("delivered"),
        F.count_distinct("owner_id").cast("bigint").alias("touched_owners"),
        F.coalesce(money_sum("touch_cost"), F.lit(0).cast("decimal(20,2)")).alias("touch_cost"),
    )


def touch_delivery(spark: SparkSession, tables_dir: str, max_bytes_per_trigger: str | None = None) -> DataFrame:
    """Per (touch date, channel): distinct touches, deliveries, owners and exact cost, kept from the stream."""
    return touch_delivery_job(spark, tables_dir, max_bytes_per_trigger).catch_up()


def touch_delivery_job(spark: SparkSession, tables_dir: str, max_bytes_per_trigger: str | None = None) -> StreamJob:
    """The touch delivery stream, to catch up or to run continuously."""
    home = stream_home(spark, "streaming_touch_delivery", tables_dir)
    store, result = f"{home}/touches", f"{home}/daily_delivery"

    def merge(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("touch_date", F.to_date("touch_ts"))
        merge_new_rows(
            dated, store, "touch_id", "touch_date",
            recount=lambda current: overwrite_partitions(_daily_delivery(current), result, "touch_date"),
        )

    stream = table_stream(spark, tables_dir, "touches", TOUCHES, max_bytes_per_trigger)
    return StreamJob(
        stream.writeStream.foreachBatch(merge),
        f"{home}/checkpoint",
        lambda: spark.read.parquet(result).select(
            "touch_date", "channel", "touches", "delivered", "touched_owners", "touch_cost"
        ),
    )
