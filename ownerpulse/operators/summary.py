"""One-row executive summary assembled from other results.

Each input contributes a one-row frame carrying its own columns (nulls
elsewhere); the frames are stacked and collapsed with ``first(ignorenulls)``,
so a missing input leaves nulls in its columns instead of failing, and no
cartesian join is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADLINE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("north_star_rate", T.DoubleType()),
    ("paid_order_share", T.DoubleType()),
    ("top_category", T.StringType()),
    ("top_category_revenue", T.DecimalType(20, 2)),
    ("top_channel", T.StringType()),
    ("top_channel_roi", T.DoubleType()),
    ("control_rate", T.DoubleType()),
    ("treatment_rate", T.DoubleType()),
    ("absolute_lift", T.DoubleType()),
    ("relative_lift", T.DoubleType()),
    ("p_value", T.DoubleType()),
    ("checks_not_passing", T.LongType()),
]


def _part(df: DataFrame, **cols) -> DataFrame:
    return df.select(
        *[
            (cols[name] if name in cols else F.lit(None)).cast(dtype).alias(name)
            for name, dtype in HEADLINE_COLUMNS
        ]
    )


def headline_kpis(
    north_star: DataFrame | None = None,
    funnel: DataFrame | None = None,
    categories: DataFrame | None = None,
    channels: DataFrame | None = None,
    significance: DataFrame | None = None,
    checks: DataFrame | None = None,
) -> DataFrame:
    """One row of headline figures; the columns of an input that is None or has no rows are null."""
    top_channel = F.min_by(F.struct("channel", "roi"), F.struct((-F.col("gross_revenue")).alias("r"), F.col("channel")))
    not_passing = F.when(F.count(F.lit(1)) > 0, F.count_if(F.col("check_status") != "pass"))
    parts = {
        "north_star": (north_star, {"north_star_rate": "north_star_rate"}),
        "funnel": (funnel and funnel.where("stage = '07_paid_order'"), {"paid_order_share": "rate_of_registered"}),
        "categories": (categories and categories.where("revenue_rank = 1"), {"top_category": "product_category", "top_category_revenue": "gross_revenue"}),
        "channels": (channels and channels.agg(top_channel.alias("top")), {"top_channel": "top.channel", "top_channel_roi": "top.roi"}),
        "significance": (significance, {c: c for c in ("control_rate", "treatment_rate", "absolute_lift", "relative_lift", "p_value")}),
        "checks": (checks and checks.agg(not_passing.alias("n")), {"checks_not_passing": "n"}),
    }
    known = [_part(df, **{name: F.col(c) for name, c in columns.items()}) for df, columns in parts.values() if df is not None]
    if not known:
        raise ValueError("no input at all")
    stacked = reduce(DataFrame.unionByName, known)
    return stacked.agg(*[F.first(name, ignorenulls=True).alias(name) for name, _ in HEADLINE_COLUMNS])
