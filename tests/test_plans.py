"""Plan shape: no Python UDFs or pairwise products, filters reach the scan."""

from __future__ import annotations

import pytest

from collision_analytics import jobs

NO_PAIRWISE = ("CartesianProduct", "BroadcastNestedLoopJoin")
NO_PYTHON = ("BatchEvalPython", "ArrowEvalPython")

PLANNED = [
    "crash_summary", "top_speeding_makes", "ethnicity_by_body_style", "alcohol_crash_zips",
    "insured_severe_crashes", "top_offence_states", "speeding_charges_by_make", "column_profile",
    "licence_registration_state_mismatch", "numeric_text_audit", "orphan_records",
    "approx_heavy_vins", "unit_version_conflicts", "motorcyclist_helmet_outcomes",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_udf_or_cartesian_product(spark, tables_small, name):
    plan = _plan(getattr(jobs, name)(spark, tables_small))
    for op in NO_PAIRWISE + NO_PYTHON:
        assert op not in plan, (name, op)


def test_filters_and_columns_reach_the_parquet_scan(spark, tables_small):
    plan = _plan(jobs.male_fatality_crashes(spark, tables_small))
    assert "PushedFilters: [" in plan and "EqualTo(PRSN_GNDR_ID,MALE)" in plan
    assert "ReadSchema: struct<CRASH_ID:bigint,PRSN_GNDR_ID:string,DEATH_CNT:string>" in plan


def test_pair_counts_join_reduced_sides(spark, tables_small):
    plan = jobs.top_speeding_makes(spark, tables_small)._jdf.queryExecution().optimizedPlan().toString()
    # Every side is aggregated per crash before the joins.
    assert plan.count("Aggregate [CRASH_ID") >= 3
