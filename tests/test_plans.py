"""Physical plans: no nested-loop or Cartesian joins, no Python UDFs, filters pushed to the scan."""

from __future__ import annotations

import pytest

from townstamp.plans import queries as q

QUERIES = [
    "observed_combos",
    "resolve_cascade",
    "listings_per_place",
    "place_status_counts",
    "audit_wrong_splits",
    "collision_candidates",
    "spillover_candidates",
    "unresolved_breakdown",
    "approx_price_quantiles_per_place",
    "sample_listings_per_gap",
    "snapshot_diff",
]

BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_nested_loops_or_python(spark, sf0001, name):
    plan = _plan(getattr(q, name)(spark, sf0001))
    for bad in BAD:
        assert bad not in plan, (name, bad)


def test_scope_filter_reaches_the_scan(spark, sf0001):
    p = q.pipeline(spark, sf0001, keep_current=True)
    plan = _plan(p.stamped_in_scope)
    assert "PushedFilters: [IsNotNull(propertytype), EqualTo(propertytype,Residential)" in plan
    assert "BroadcastHashJoin" in plan
