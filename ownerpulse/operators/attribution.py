"""Conversion paths and multi-touch attribution of paid revenue.

A path is, for each paid purchase, every distinct delivered touch of the same
owner dated on or before the purchase date, ordered by (touch_ts, touch_id).
Because the date bound is monotone in that order, a path is always a prefix
of the owner's touch sequence: the touch of rank r is on the path of a
purchase exactly when r <= the purchase's path length.  So:

* ranks are computed once per touch, not once per (purchase, touch) pair;
* path lengths come from cumulative counts over distinct dates;
* the summary never materialises (purchase, touch) pairs; it works from
  per-(purchase, channel) counts, bounded by the number of channels.

Windows partition by (owner, day) or run over an owner's distinct dates, so a
very active owner does not put all of their touches into one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MODELS = ["first_touch", "last_touch", "linear", "position_based"]

PATH_BLOCK = 10_000  # ranks of one owner's touches that meet purchases in one task

_W = T.DecimalType(22, 18)  # exact-enough credit weight
_CREDIT = T.DecimalType(38, 12)


def delivered_touches(touches: DataFrame, persist: bool = False) -> DataFrame:
    """Distinct delivered touches with their calendar date.

    With ``persist`` the frame is kept (memory, spilling to disk) so the
    several passes of one job read the touch log and de-duplicate it once.
    """
    t = (
        touches.where(F.col("touch_status") == "delivered")
        .select("touch_id", "owner_id", "channel", "touch_ts")
        .dropDuplicates(["touch_id"])
        .withColumn("touch_date", F.to_date("touch_ts"))
    )
    return t.persist(StorageLevel.MEMORY_AND_DISK) if persist else t


def ranked_touches(touches: DataFrame, delivered: DataFrame | None = None) -> DataFrame:
    """Delivered touches with ``rn_first``, their rank within the owner by (touch_ts, touch_id)."""
    t = delivered if delivered is not None else delivered_touches(touches)
    per_day = t.groupBy("owner_id", "touch_date").agg(F.count(F.lit(1)).alias("day_touches"))
    earlier = Window.partitionBy("owner_id").orderBy("touch_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_day = per_day.withColumn("before", F.coalesce(F.sum("day_touches").over(earlier), F.lit(0)))
    within = Window.partitionBy("owner_id", "touch_date").orderBy("touch_ts", "touch_id")
    return (
        t.withColumn("day_rank", F.row_number().over(within))
        .join(per_day.select("owner_id", "touch_date", "before").hint("merge"), ["owner_id", "touch_date"])
        .select(
            "owner_id",
            "touch_id",
            "channel",
            "touch_ts",
            "touch_date",
            (F.col("before") + F.col("day_rank")).cast("int").alias("rn_first"),
        )
    )


def _paid(purchases: DataFrame) -> DataFrame:
    return purchases.where(F.col("purchase_status") == "paid").select(
        "purchase_id", "owner_id", "gross_revenue", F.to_date("purchase_ts").alias("purchase_date")
    )


def channel_counts_at_purchase_dates(
    purchases: DataFrame, touches: DataFrame, delivered: DataFrame | None = None, paid: DataFrame | None = None
) -> DataFrame:
    """(owner_id, purchase_date, channel, k): delivered touches of the channel dated on or before.

    Cumulative sums run per (owner, channel) over distinct dates only.
    """
    t = delivered if delivered is not None else delivered_touches(touches)
    paid = paid if paid is not None else _paid(purchases)
    per_day = t.groupBy("owner_id", "touch_date", "channel").agg(F.count(F.lit(1)).alias("cnt"))
    marks = paid.select("owner_id", "purchase_date").distinct()
    owner_channels = per_day.select("owner_id", "channel").distinct()
    mark_rows = marks.join(owner_channels.hint("merge"), "owner_id").select(
        "owner_id",
        F.col("purchase_date").alias("d"),
        "channel",
        F.lit(0).cast("bigint").alias("cnt"),
        F.lit(True).alias("is_mark"),
    )
    rows = per_day.select(
        "owner_id", F.col("touch_date").alias("d"), "channel", "cnt", F.lit(False).alias("is_mark")
    ).unionByName(mark_rows)
    upto = Window.partitionBy("owner_id", "channel").orderBy("d").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        rows.withColumn("k", F.sum("cnt").over(upto))
        .where(F.col("is_mark") & (F.col("k") > 0))
        .select("owner_id", F.col("d").alias("purchase_date"), "channel", F.col("k").cast("bigint"))
    )


def purchase_path_lengths(
    purchases: DataFrame, touches: DataFrame, counts: DataFrame | None = None, paid: DataFrame | None = None
) -> DataFrame:
    """Paid purchases that have a path, with ``touch_count``, its length."""
    paid = paid if paid is not None else _paid(purchases)
    counts = counts if counts is not None else channel_counts_at_purchase_dates(purchases, touches, paid=paid)
    n = counts.groupBy("owner_id", "purchase_date").agg(F.sum("k").cast("int").alias("touch_count"))
    return paid.join(n.hint("merge"), ["owner_id", "purchase_date"])


def conversion_paths(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """One row per (paid purchase, path touch) with positions from each end.

    Purchases meet touches by owner and block of ranks, so the long paths of a
    very active owner are built by several tasks.
    """
    delivered = delivered_touches(touches, persist=True)
    paid = _paid(purchases)
    counts = channel_counts_at_purchase_dates(purchases, touches, delivered, paid)
    lengths = purchase_path_lengths(purchases, touches, counts, paid)
    block = F.floor((F.col("rn_first") - 1) / PATH_BLOCK)
    ranked = ranked_touches(touches, delivered).withColumn("_block", block)
    last_block = F.floor((F.col("touch_count") - 1) / PATH_BLOCK)
    lengths = lengths.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("bigint"), last_block)))
    return lengths.join(ranked, ["owner_id", "_block"]).where(F.col("rn_first") <= F.col("touch_count")).select(
        "purchase_id",
        "owner_id",
        "gross_revenue",
        "touch_id",
        "channel",
        "touch_ts",
        "rn_first",
        (F.col("touch_count") - F.col("rn_first") + 1).cast("int").alias("rn_last"),
        "touch_count",
    )


def _weight(model: str) -> F.Column:
    n, r_first, r_last = F.col("touch_count"), F.col("rn_first"), F.col("rn_last")
    if model == "first_touch":
        return F.when(r_first == 1, 1.0).otherwise(0.0)
    if model == "last_touch":
        return F.when(r_last == 1, 1.0).otherwise(0.0)
    if model == "linear":
        return F.lit(1.0) / n
    if model == "position_based":
        return (
            F.when(n == 1, 1.0)
            .when(n == 2, 0.5)
            .when((r_first == 1) | (r_last == 1), 0.4)
            .otherwise(F.lit(0.2) / (n - 2))
        )
    raise ValueError(f"unknown attribution model {model!r}")


def attribution_credits(paths: DataFrame, model: str) -> DataFrame:
    """Credit rows of one model: weight, revenue x weight, and the weight as order credit."""
    w = _weight(model)
    return paths.select(
        F.lit(model).alias("attribution_model"),
        "channel",
        "purchase_id",
        "touch_id",
        w.cast("double").alias("weight"),
        (F.col("gross_revenue").cast("double") * w).cast("double").alias("revenue_credit"),
        w.cast("double").alias("order_credit"),
    )


def _purchase_channel_weights(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """Per (paid purchase with a path, channel): path rows of the channel and each model's weight sum."""
    delivered = delivered_touches(touches, persist=True)
    paid = _paid(purchases)
    counts = channel_counts_at_purchase_dates(purchases, touches, delivered, paid)
    lengths = purchase_path_lengths(purchases, touches, counts, paid)
    ranked = ranked_touches(touches, delivered).select("owner_id", "rn_first", "channel")
    first = ranked.where(F.col("rn_first") == 1).select("owner_id", F.col("channel").alias("first_channel"))
    last = ranked.select(
        "owner_id", F.col("rn_first").alias("touch_count"), F.col("channel").alias("last_channel")
    )
    per_purchase = lengths.join(first.hint("merge"), "owner_id").join(last.hint("merge"), ["owner_id", "touch_count"])
    rows = per_purchase.join(counts.hint("merge"), ["owner_id", "purchase_date"])
    n = F.col("touch_count")
    k = F.col("k")
    is_first = (F.col("channel") == F.col("first_channel")).cast("int")
    is_last = (F.col("channel") == F.col("last_channel")).cast("int")

    def frac(num, den):
        return F.try_divide(num.cast(T.DecimalType(20, 0)), den.cast(T.DecimalType(20, 0))).cast(_W)

    position = (
        F.when(n == 1, F.lit(1).cast(_W))
        .when(n == 2, (F.lit(0.5).cast(_W) * (is_first + is_last)).cast(_W))
        .otherwise(
            (F.lit(0.4).cast(_W) * (is_first + is_last)).cast(_W)
            + frac(k - is_first - is_last, F.lit(5) * (n - 2))
        )
    )
    return rows.select(
        "purchase_id",
        "channel",
        "gross_revenue",
        k.alias("path_rows"),
        is_first.cast(_W).alias("w_first_touch"),
        is_last.cast(_W).alias("w_last_touch"),
        frac(k, n).alias("w_linear"),
        position.cast(_W).alias("w_position_based"),
    )


def attribution_summary(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """Attributed revenue, orders and mean credit per (model, channel), to 2 places.

    Equals aggregating the four models' credit rows (zero-weight rows included
    in the mean); groups whose rounded revenue is not positive are dropped.
    """
    w = _purchase_channel_weights(purchases, touches)
    per_channel = w.groupBy("channel").agg(
        F.sum("path_rows").alias("path_rows"),
        *[
            F.sum((F.col("gross_revenue") * F.col(f"w_{m}")).cast(_CREDIT)).alias(f"rev_{m}")
            for m in MODELS
        ],
        *[F.sum(F.col(f"w_{m}")).alias(f"ord_{m}") for m in MODELS],
    )
    stacked = per_channel.select(
        "channel",
        "path_rows",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("attribution_model"),
                        F.col(f"rev_{m}").cast(_CREDIT).alias("rev"),
                        F.col(f"ord_{m}").cast(_CREDIT).alias("ord"),
                    )
                    for m in MODELS
                ]
            )
        ),
    )
    out = stacked.select(
        "attribution_model",
        "channel",
        F.round("rev", 2).cast("double").alias("attributed_revenue"),
        F.round("ord", 2).cast("double").alias("attributed_orders"),
        F.round(F.try_divide(F.col("rev"), F.col("path_rows").cast(T.DecimalType(20, 0))), 2)
        .cast("double")
        .alias("avg_revenue_credit"),
    )
    return out.where(F.col("attributed_revenue") > 0)


def attribution_matrix(summary: DataFrame) -> DataFrame:
    """Channel by model revenue, 0 where the summary has no row, with a row total."""
    wide = summary.groupBy("channel").pivot("attribution_model", MODELS).agg(F.first("attributed_revenue"))
    cells = [F.coalesce(F.col(m), F.lit(0.0)).cast("double").alias(m) for m in MODELS]
    wide = wide.select("channel", *cells)
    total = sum((F.col(m) for m in MODELS[1:]), F.col(MODELS[0]))
    return wide.withColumn("row_total", total.cast("double"))
