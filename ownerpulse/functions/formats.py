"""Presentation formats for result tables: percents, points, money and stage labels.

All are Column expressions; a null value prints as an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ownerpulse.functions.columns import col


def _blank_if_null(x: Column, text: Column) -> Column:
    return F.when(x.isNull(), F.lit("")).otherwise(text)


def pct(x: Column | str, places: int = 1) -> Column:
    """A rate as a percent: 0.6413 -> '64.1%'."""
    c = col(x)
    return _blank_if_null(c, F.format_string(f"%.{places}f%%", c.cast("double") * 100))


def points(x: Column | str, places: int = 2) -> Column:
    """A rate difference in percentage points with its sign: 0.0833 -> '+8.33 pp'."""
    c = col(x)
    return _blank_if_null(c, F.format_string(f"%+.{places}f pp", c.cast("double") * 100))


def money(x: Column | str, places: int = 2) -> Column:
    """An amount with thousands separators: 199891.33 -> '199,891.33'."""
    c = col(x)
    return _blank_if_null(c, F.format_number(c.cast("decimal(38,2)"), places))


def stage_label(stage: Column | str) -> Column:
    """A funnel stage code as words: '07_paid_order' -> 'paid order'."""
    return F.regexp_replace(F.regexp_replace(col(stage), r"^[0-9]+_", ""), "_", " ")
