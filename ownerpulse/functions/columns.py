"""Column expressions used across the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c



def exact_ratio(num: Column | str, den: Column | str, places: int, in_scale: int = 0) -> Column:
    """``num / den`` rounded half up to ``places`` decimals, as a double.

    The division is done in decimal arithmetic (18 fractional digits), so the
    rounding does not depend on binary floating point.  ``in_scale`` is the
    number of decimals of the inputs (0 for counts, 2 for money).  A zero or
    null denominator gives null.
    """
    dec = T.DecimalType(20, in_scale)
    q = F.try_divide(col(num).cast(dec), col(den).cast(dec))
    return F.round(q, places).cast("double")



def money_sum(x: Column | str) -> Column:
    """Exact sum of a money column, typed ``decimal(20,2)``."""
    return F.sum(col(x)).cast(T.DecimalType(20, 2))


def clamp(x: Column | str, lo: float, hi: float) -> Column:
    """Clamp to ``[lo, hi]``; a null stays null (``greatest`` alone would skip it)."""
    c = col(x)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def flag(cond: Column) -> Column:
    """1 when ``cond`` holds, else 0 (null counts as not holding)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def ever(cond: Column) -> Column:
    """Aggregate: 1 if ``cond`` held on any row of the group, else 0."""
    return F.max(flag(cond))


def count_where(cond: Column) -> Column:
    """Aggregate: number of rows where ``cond`` holds, as a bigint."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def stable_unit(salt: str, key: Column | str) -> Column:
    """A stable pseudo-random number in [0, 1) for ``key``.

    It is the integer of the first 8 hex digits of md5(salt + ':' + key) over
    2^32, so it does not depend on partitioning or on reruns.
    """
    text = F.concat(F.lit(salt + ":"), col(key).cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(float(2**32))


def two_sided_normal_p(z: Column | str) -> Column:
    """Two-sided normal tail 2 * (1 - Phi(|z|)) = erfc(|z| / sqrt 2).

    Uses the JVM's erfc from commons-math (bundled with Spark) for full double
    precision, also far in the tail.
    """
    arg = F.abs(col(z)) / F.lit(math.sqrt(2.0))
    erfc = F.call_function(
        "java_method",
        F.lit("org.apache.commons.math3.special.Erf"),
        F.lit("erfc"),
        F.coalesce(arg.cast("double"), F.lit(0.0)),
    ).cast("double")
    return F.when(col(z).isNull(), F.lit(None).cast("double")).otherwise(erfc)
