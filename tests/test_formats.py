"""Presentation formats."""

from __future__ import annotations

from ownerpulse.functions import formats


def test_formats(spark):
    df = spark.createDataFrame(
        [(0.6413, 0.0833, 199891.33, "07_paid_order"), (None, -0.012, None, "01_registered_users")],
        "r double, d double, m double, s string",
    )
    rows = df.select(
        formats.pct("r").alias("p"), formats.points("d").alias("pp"), formats.money("m").alias("m"),
        formats.stage_label("s").alias("s"),
    ).collect()
    assert tuple(rows[0]) == ("64.1%", "+8.33 pp", "199,891.33", "paid order")
    assert tuple(rows[1]) == ("", "-1.20 pp", "", "registered users")
