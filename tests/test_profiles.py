"""Semantics of grouped profiles on small hand-made tables (all rows invented for the tests)."""

from __future__ import annotations

from collision_analytics.plans import profiles as P
from tests.helpers import typed


def test_rollup_keeps_null_groups_apart_from_subtotal_markers(spark):
    units = typed(spark, "units", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_LIC_STATE_ID": "TX", "VEH_BODY_STYL_ID": None, "TOT_INJRY_CNT": "2"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_LIC_STATE_ID": "TX", "VEH_BODY_STYL_ID": "VAN", "TOT_INJRY_CNT": "NA"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "VEH_LIC_STATE_ID": None, "VEH_BODY_STYL_ID": "VAN", "TOT_INJRY_CNT": "1"},
    ])
    got = sorted(map(tuple, P.injury_rollup_state_body(units).collect()), key=repr)
    assert got == sorted([
        (2, "TX", None, 2, 1), (2, "TX", "VAN", None, 1), (2, None, "VAN", 1, 1),
        (1, "TX", None, 2, 2), (1, None, None, 1, 1),
        (0, None, None, 3, 3),
    ], key=repr)


def test_severity_class_is_the_worst_known_injury_or_unknown(spark):
    persons = typed(spark, "persons", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_INJRY_SEV_ID": "POSSIBLE INJURY"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 2, "PRSN_INJRY_SEV_ID": "KILLED"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_INJRY_SEV_ID": "NA"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 2, "PRSN_INJRY_SEV_ID": None},
        {"CRASH_ID": 3, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_INJRY_SEV_ID": "NOT INJURED"},
        {"CRASH_ID": 3, "UNIT_NBR": 1, "PRSN_NBR": 2, "PRSN_INJRY_SEV_ID": "killed"},
        {"CRASH_ID": None, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_INJRY_SEV_ID": "KILLED"},
    ])
    got = dict(P.crash_severity_classes(persons).collect())
    assert got == {"KILLED": 1, "UNKNOWN": 1, "NOT INJURED": 1}


def test_damage_level_takes_the_higher_area_and_null_when_neither_is_known(spark):
    units = typed(spark, "units", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_DMAG_SCL_1_ID": "DAMAGED 2", "VEH_DMAG_SCL_2_ID": "DAMAGED 7 HIGHEST"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_DMAG_SCL_1_ID": "NO DAMAGE", "VEH_DMAG_SCL_2_ID": "NA"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "VEH_DMAG_SCL_1_ID": "INVALID VALUE", "VEH_DMAG_SCL_2_ID": None},
        {"CRASH_ID": 2, "UNIT_NBR": 2, "VEH_DMAG_SCL_1_ID": "damaged 5", "VEH_DMAG_SCL_2_ID": "DAMAGED 1 MINIMUM"},
    ])
    assert dict(P.damage_level_distribution(units).collect()) == {7: 1, 0: 1, None: 1, 1: 1}


def test_contributing_factors_count_a_unit_once_per_factor(spark):
    units = typed(spark, "units", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "CONTRIB_FACTR_1_ID": "SPEEDING", "CONTRIB_FACTR_2_ID": "SPEEDING"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "CONTRIB_FACTR_1_ID": "NA", "CONTRIB_FACTR_P1_ID": "SPEEDING"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "CONTRIB_FACTR_1_ID": "FATIGUED", "CONTRIB_FACTR_2_ID": None},
        {"CRASH_ID": 3, "UNIT_NBR": 1, "CONTRIB_FACTR_1_ID": "DISTRACTION"},
    ])
    got = sorted(map(tuple, P.contributing_factor_ranking(units).collect()))
    assert got == [("DISTRACTION", 1, 2), ("FATIGUED", 1, 2), ("SPEEDING", 2, 1)]
