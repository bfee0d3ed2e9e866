"""Joins of whole tables deal rows out by key, however small the compressed files look."""

from __future__ import annotations

import pytest

from collision_analytics import jobs

JOINED_BY_KEY = [
    "charge_outcome_by_injury", "charges_without_person", "units_without_person_by_type",
    "persons_without_unit", "crash_summary", "orphan_records", "alcohol_driver_zips",
]


@pytest.mark.parametrize("name", JOINED_BY_KEY)
def test_no_table_is_sent_whole_to_the_driver(spark, tables_small, name):
    plan = getattr(jobs, name)(spark, tables_small)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert "BroadcastExchange" not in plan
