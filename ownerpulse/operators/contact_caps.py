"""Replay past contacts under consent, unsubscribes and frequency caps."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownerpulse.functions.columns import money_sum

_DAY = 86_400_000_000  # microseconds


class Cap(NamedTuple):
    """At most ``touches`` allowed contacts within ``days`` times 24 hours."""

    touches: int
    days: int


ALL_CONTACTS = Cap(3, 14)
HIGH_PRESSURE = Cap(2, 30)


class _Recent:
    """The latest allowed contacts of one owner, as many as a cap lets through."""

    def __init__(self, cap: Cap):
        self.cap, self.times = cap, deque(maxlen=cap.touches)

    def is_full(self, now: int) -> bool:
        return len(self.times) == self.cap.touches and (not self.times or self.times[0] >= now - self.cap.days * _DAY)


def _replayed(batches: Iterator[pa.RecordBatch], every: Cap, pressing: Cap) -> Iterator[pa.RecordBatch]:
    """Decide on contacts that come sorted by owner and time; only one owner's latest contacts are held."""
    owner = recent = pressed = None
    for batch in batches:
        times = batch["touch_ts"].cast(pa.timestamp("us")).cast(pa.int64())
        decisions = []
        for of, now, high, decision in zip(batch["owner_id"].to_pylist(), times.to_pylist(), batch["high"].to_pylist(), batch["decision"].to_pylist()):
            if recent is None or of != owner:
                owner, recent, pressed = of, _Recent(every), _Recent(pressing)
            if decision is None:
                if high and pressed.is_full(now):
                    decision = "over_contacted"
                elif recent.is_full(now):
                    decision = "too_frequent"
                else:
                    decision = "allowed"
                    recent.times.append(now)
                    if high:
                        pressed.times.append(now)
            decisions.append(decision)
        yield pa.RecordBatch.from_arrays([batch["touch_id"], batch["owner_id"], pa.array(decisions, pa.string())], ["touch_id", "owner_id", "decision"])


def contact_cap_replay(
    touches: DataFrame, owners: DataFrame, app_events: DataFrame, purchases: DataFrame, every: Cap = ALL_CONTACTS, pressing: Cap = HIGH_PRESSURE
) -> DataFrame:
    """What the contact rules would have decided on each past touch, and the paid revenue credited to it.

    Only touches that the replay allows count towards the caps, so a decision depends on
    those before it.  Rows are therefore sorted by owner and time and read as a stream: a
    task holds a few times per owner, however many touches the owner has.  Touches without a
    time have no place in the order and are left out.
    """
    out = owners.where("marketing_consent = 'opt_out'").select("owner_id", F.lit(True).alias("opted_out")).distinct()
    left = app_events.where("event_name = 'push_unsubscribe'").groupBy("owner_id").agg(F.min("event_ts").alias("left_at"))
    decision = F.when(F.col("opted_out"), "opted_out").when(F.col("left_at") < F.col("touch_ts"), "unsubscribed")
    rows = (
        touches.where("touch_ts is not null")
        .select("touch_id", "owner_id", "touch_ts", (F.col("is_high_pressure_contact") == 1).alias("high"))
        .dropDuplicates(["touch_id"])
        .join(out, "owner_id", "left")
        .join(left, "owner_id", "left")
        .select("touch_id", "owner_id", "touch_ts", "high", decision.alias("decision"))
    )
    ordered = rows.repartition("owner_id").sortWithinPartitions("owner_id", "touch_ts", "touch_id")
    decided = ordered.mapInArrow(lambda batches: _replayed(batches, every, pressing), "touch_id long, owner_id long, decision string")
    paid = purchases.where("purchase_status = 'paid' and attributed_touch_id is not null")
    revenue = paid.groupBy(F.col("attributed_touch_id").alias("touch_id")).agg(money_sum("gross_revenue").alias("paid_revenue"))
    return decided.join(revenue, "touch_id", "left").withColumn("paid_revenue", F.coalesce("paid_revenue", F.lit(0)).cast("decimal(20,2)"))
