"""Running totals within groups that may be of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BITS = 12  # a window sees at most 2**12 rows


def _sum(values: str):
    return F.sum(values)


def _plus(a, b):
    return a + b


def _xor(a, b):
    return a.bitwiseXOR(b)


def preceding(rows: DataFrame, group: list[str], place: str, values: list[str], xor: bool = False) -> DataFrame:
    """Add ``<value>_before`` for each of ``values``: its total over the rows of the group at smaller places.

    ``group`` holds no nulls, and no two rows of a group have the same place (a
    whole number).  Places are cut into digits: totals of blocks of places are
    summed up first, then those within each block, so that no group has to pass
    through one task.  With ``xor``, values are combined by exclusive or.
    """
    least, most = rows.agg(F.min(place), F.max(place)).first()
    return _preceding(rows, group, place, values, xor, least or 0, most or 0)


def _preceding(rows: DataFrame, group: list[str], place: str, values: list[str], xor: bool, least: int, most: int) -> DataFrame:
    total, combined = (F.bit_xor, _xor) if xor else (_sum, _plus)
    if most - least < 1 << _BITS:
        before = Window.partitionBy(*group).orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumns({f"{v}_before": F.coalesce(total(v).over(before), F.lit(0)) for v in values})
    block = f"{place}_"
    blocked = rows.withColumn(block, F.shiftright(place, _BITS))
    blocks = blocked.groupBy(*group, block).agg(*[total(v).alias(v) for v in values])
    above = _preceding(blocks, group, block, values, xor, least >> _BITS, most >> _BITS)
    above = above.select(*group, block, *[F.col(f"{v}_before").alias(f"{v}_above") for v in values])
    inside = _preceding(blocked, [*group, block], place, values, xor, 0, 0)
    return (
        inside.join(above, [*group, block])
        .withColumns({f"{v}_before": combined(F.col(f"{v}_before"), F.col(f"{v}_above")) for v in values})
        .select(*rows.columns, *[f"{v}_before" for v in values])
    )
