"""Table access: declared schemas, SQL over views, literal catalogues, brute-force denylist scan."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd

from ownerpulse.operators import quality
from ownerpulse.plans import experiments
from ownerpulse.sources import schemas
from ownerpulse.sources.tables import Tables, catalogue, register_views, run_sql


def test_declared_schemas_match_the_files(spark, sf01):
    t = Tables(spark, sf01)
    for name, schema in schemas.RAW_TABLES.items():
        found = spark.read.parquet(f"{sf01}/{name}.parquet").schema
        assert [(f.name, f.dataType) for f in found.fields] == [(f.name, f.dataType) for f in schema.fields], name
        assert t.read(name).schema == schema


def test_sql_over_views(spark, sf01):
    register_views(spark, sf01, ["owners"])
    n = spark.sql("SELECT COUNT(*) AS n FROM owners").collect()[0].n
    assert n == Tables(spark, sf01).owners.count()
    paid = run_sql(spark, sf01, "SELECT COUNT(*) AS n FROM purchases WHERE purchase_status = 'paid'").collect()[0].n
    assert paid == Tables(spark, sf01).purchases.where("purchase_status = 'paid'").count()


def test_catalogue_from_rows(spark):
    rows = [("K999", "cat", "name", Decimal("1.00"), Decimal("0.50"), 0, False, "stage")]
    df = catalogue(spark, rows, schemas.OFFER_CATALOG)
    assert df.schema == schemas.OFFER_CATALOG and df.count() == 1


def test_denylist_scan_matches_brute_force(spark, odd):
    t = Tables(spark, odd)
    tables = {name: t.read(name) for name in schemas.RAW_TABLES}
    terms = ["password", "secret", "api_key", "T1"]
    got = {r.check_name: r.failed_rows for r in quality.dq_denylist_scan(tables, terms).collect()}
    for name, df in tables.items():
        pdf = df.toPandas()

        def cell_hit(v):
            if v is None or (isinstance(v, float) and pd.isna(v)):
                return False
            if hasattr(v, "__iter__") and not isinstance(v, (str, bytes)):
                return any(cell_hit(x) for x in v)
            return any(term in str(v) for term in terms)

        expected = int(sum(any(cell_hit(v) for v in row) for row in pdf.itertuples(index=False)))
        assert got[f"denylist:{name}"] == expected, name


def test_significance_matches_python_on_real_counts(spark, sf01):
    import math

    s = {r.variant: r for r in experiments.experiment_summary(spark, sf01).collect()}
    r = experiments.experiment_significance(spark, sf01).collect()[0]
    nc, xc = s["control"].assigned_users, s["control"].paid_order_30d_users
    nt, xt = s["treatment"].assigned_users, s["treatment"].paid_order_30d_users
    pc, pt = xc / nc, xt / nt
    p = (xc + xt) / (nc + nt)
    z = (pt - pc) / math.sqrt(p * (1 - p) * (1 / nc + 1 / nt))
    assert abs(r.p_value - math.erfc(abs(z) / math.sqrt(2))) < 1e-12
    half = 1.96 * math.sqrt(pc * (1 - pc) / nc + pt * (1 - pt) / nt)
    assert abs(r.ci_low - (pt - pc - half)) < 1e-12 and abs(r.ci_high - (pt - pc + half)) < 1e-12
