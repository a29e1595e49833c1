"""Clean copies, quarantined records and the log account for every raw record."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ownerpulse.operators import cleaning
from ownerpulse.sources import clean_copies
from ownerpulse.sources.tables import Tables

KEYS = {"owners": "owner_id", "app_events": "event_id", "touches": "touch_id", "purchases": "purchase_id", "service_terms": "term_id"}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_every_record_is_kept_once_or_set_aside(spark, request, folder, scratch_dir):
    tables_dir = request.getfixturevalue(folder)
    log = {tuple(r)[:4] for r in clean_copies.clean_raw_tables(spark, tables_dir, scratch_dir).collect()}
    for name, key in KEYS.items():
        raw = Tables(spark, tables_dir).read(name)
        clean, aside = clean_copies.clean_table(spark, name, scratch_dir), clean_copies.quarantined(spark, name, scratch_dir)
        kept, held = ([r[0] for r in df.select(key).collect()] for df in (clean, aside))
        assert clean.columns == raw.columns and aside.columns == [*raw.columns, "findings"]
        assert len(kept + held) == len(set(kept + held)) and set(kept + held) == {r[0] for r in raw.select(key).collect()}
        assert set(held) == {row_id for table, row_id, _, action in log if table == name and action == "quarantined"}
        changed = clean.drop("city_tier").exceptAll(raw.drop("city_tier")) if name == "owners" else clean.exceptAll(raw)
        assert changed.isEmpty()


def test_city_tiers_are_read_in_any_spelling(spark):
    tiers = {"T1": "T1", "tier 2": "T2", " t 3 ": "T3", "Tier4": "T4", "T5": None, "": None, "1": None, None: None}
    found = cleaning.owners(spark.createDataFrame([(i, t, t) for i, t in enumerate(tiers)], "owner_id long, raw string, city_tier string")).collect()
    assert {r.raw: r.city_tier for r in found} == tiers
    assert {r.raw for r in found if not r.findings} == {"T1", None}
    assert all(r.findings[0].clean_value == tiers[r.raw] for r in found if r.findings)


def test_one_purchase_may_have_several_issues(spark):
    touches = spark.sql("select 1L touch_id, timestamp_ntz'2025-05-02 08:00:00' touch_ts")
    purchases = spark.sql("""select * from values (1L, 1L, timestamp_ntz'2025-05-01 09:00:00', -1.0, 1.0), (2L, 9L, timestamp_ntz'2025-05-01 09:00:00', 1.0, 1.0),
        (3L, null, timestamp_ntz'2025-05-01 09:00:00', 1.0, -1.0), (4L, 1L, timestamp_ntz'2025-05-02 07:00:00', 0.0, null) as t(purchase_id, attributed_touch_id, purchase_ts, gross_revenue, unit_cost)""")
    found = cleaning.purchases(purchases, touches).select("purchase_id", F.col("findings.issue")).collect()
    assert dict(map(tuple, found)) == {1: ["before_touch", "negative_money"], 2: ["missing_touch"], 3: ["negative_money"], 4: []}
