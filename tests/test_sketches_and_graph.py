"""Approximate answers within their bounds, the sample's rate, and VIN-linked groups
against a brute-force union-find."""

from __future__ import annotations

import math

import duckdb
import pytest

from collision_analytics import jobs


def _units(tables_dir):
    return f"read_parquet('{tables_dir}/units.parquet')"


def test_approx_distinct_crashes_within_3_percent(spark, tables_mid):
    est = jobs.approx_distinct_crashes(spark, tables_mid).collect()[0].CRASH_CNT_EST
    exact = duckdb.sql(f"SELECT count(DISTINCT CRASH_ID) FROM {_units(tables_mid)}").fetchall()[0][0]
    assert abs(est - exact) <= 0.03 * exact


def test_approx_distinct_vins_per_make_within_5_percent(spark, tables_mid):
    est = dict(jobs.approx_distinct_vins_per_make(spark, tables_mid).collect())
    exact = dict(duckdb.sql(f"SELECT VEH_MAKE_ID, count(DISTINCT VIN) FROM {_units(tables_mid)} GROUP BY 1").fetchall())
    assert est.keys() == exact.keys()
    for make, n in exact.items():
        assert abs(est[make] - n) <= 0.05 * n, make


def test_approx_quartiles_rank_within_1_percent(spark, tables_mid):
    got = {r.PRSN_INJRY_SEV_ID: r for r in jobs.approx_age_quartiles_by_severity(spark, tables_mid).collect()}
    ages = duckdb.sql(
        f"""SELECT PRSN_INJRY_SEV_ID, list(a ORDER BY a) FROM (
              SELECT PRSN_INJRY_SEV_ID, TRY_CAST(regexp_extract(PRSN_AGE, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER) AS a
              FROM read_parquet('{tables_mid}/persons.parquet')) WHERE a BETWEEN 0 AND 120 GROUP BY 1"""
    ).fetchall()
    assert set(got) == {k for k, _ in ages}
    for sev, values in ages:
        n = len(values)
        row = got[sev]
        assert row.N_ROWS == n
        for p, v in ((0.25, row.AGE_Q1), (0.5, row.AGE_MEDIAN), (0.75, row.AGE_Q3)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, a in enumerate(values) if a == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_heavy_vins_cover_every_vin_over_one_percent(spark, tables_mid):
    got = dict(jobs.approx_heavy_vins(spark, tables_mid).collect())
    n = duckdb.sql(f"SELECT count(*) FROM {_units(tables_mid)}").fetchall()[0][0]
    counts = dict(duckdb.sql(f"SELECT VIN, count(*) FROM {_units(tables_mid)} WHERE VIN IS NOT NULL GROUP BY 1").fetchall())
    for vin, c in counts.items():
        if c >= 0.01 * n:
            assert vin in got
    for vin, est in got.items():
        assert counts[vin] >= 0.005 * n
        assert abs(est - counts[vin]) <= 0.001 * n


def test_sample_rate_per_body_style(spark, tables_mid):
    sample = jobs.stratified_unit_sample(spark, tables_mid)
    got = dict(sample.groupBy("VEH_BODY_STYL_ID").count().collect())
    strata = dict(duckdb.sql(f"SELECT VEH_BODY_STYL_ID, count(*) FROM {_units(tables_mid)} GROUP BY 1").fetchall())
    for style, n in strata.items():
        k = got.get(style, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2, style
    assert len(sample.columns) == 37


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for crash, vin in pairs:
        parent.setdefault(crash, crash)
    for crash, vin in pairs:
        if vin is None:
            continue
        if vin in first:
            a, b = find(crash), find(first[vin])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[vin] = crash
    members = {}
    for c in parent:
        members.setdefault(find(c), []).append(c)
    return {m: (min(ms), len(ms)) for ms in members.values() for m in ms}


@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_vin_groups_match_union_find(spark, request, which):
    tables = request.getfixturevalue(which)
    pairs = duckdb.sql(f"SELECT CRASH_ID, VIN FROM {_units(tables)} WHERE CRASH_ID IS NOT NULL").fetchall()
    got = {r.CRASH_ID: (r.GROUP_ID, r.GROUP_SIZE) for r in jobs.vin_linked_crash_groups(spark, tables).collect()}
    assert got == _union_find(pairs)
