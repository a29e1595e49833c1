"""Physical plans: no cartesian products, no Python UDFs, filters reach the scan."""

from __future__ import annotations

import pytest

from ownerpulse.plans import commerce, enrich, experiments, growth, modeling, quality

JOBS = {
    "owner_milestones": growth.owner_milestones,
    "cohort_retention": growth.cohort_retention,
    "north_star_rate": growth.north_star_rate,
    "channel_funnel": commerce.channel_funnel,
    "conversion_paths": commerce.conversion_paths,
    "attribution_summary": commerce.attribution_summary,
    "experiment_user_metrics": experiments.experiment_user_metrics,
    "experiment_guardrails": experiments.experiment_guardrails,
    "dq_event_after_registration": quality.dq_event_after_registration,
    "dq_foreign_keys": quality.dq_foreign_keys,
    "operations_scorecard": quality.operations_scorecard,
    "model_features": modeling.model_features,
    "contact_outcomes": enrich.contact_outcomes,
    "channel_plan": enrich.channel_plan,
    "sequence_events": enrich.sequence_events,
    "roc_auc": modeling.roc_auc,
    "churn_reactivation": growth.churn_reactivation,
    "reactivation_by_last_touch": growth.reactivation_by_last_touch,
}

# Jobs whose final step is a window or limit over a bounded handful of rows.
SMALL_SINGLE_PARTITION = {"sequence_events", "roc_auc"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", list(JOBS))
def test_plan_shape(spark, sf01, name):
    plan = _plan(JOBS[name](spark, sf01))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan
    if name not in SMALL_SINGLE_PARTITION:
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                # Only global aggregates may gather, and only their partial results.
                assert "partial_" in lines[i + 1], "\n".join(lines[i : i + 3])


@pytest.mark.parametrize("name", ["owner_milestones", "cohort_retention", "north_star_rate"])
def test_event_name_filter_is_pushed_to_the_scan(spark, sf01, name):
    plan = _plan(JOBS[name](spark, sf01))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "event_name" in line]
    assert scans and all("PushedFilters: [" in s and "In(event_name" in s for s in scans), scans
    assert all("props" not in s.split("ReadSchema")[-1] for s in scans)
