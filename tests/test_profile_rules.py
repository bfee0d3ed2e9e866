"""Which rows each profile counts: NULL ids, NA, repeats and case variants (all rows invented for the tests)."""

from __future__ import annotations

import pytest

from collision_analytics.plans import profiles as P
from tests.helpers import raw, typed

UNITS = [
    {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "VAN", "VEH_HNR_FL": "Y", "TOT_INJRY_CNT": " 2", "DEATH_CNT": "1"},
    {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "VAN", "VEH_HNR_FL": "Y", "TOT_INJRY_CNT": " 2", "DEATH_CNT": "1"},
    {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_BODY_STYL_ID": "NA", "VEH_HNR_FL": "y", "TOT_INJRY_CNT": "1.5", "DEATH_CNT": "0"},
    {"CRASH_ID": 2, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": None, "VEH_HNR_FL": "NA", "TOT_INJRY_CNT": "NA", "DEATH_CNT": None},
    {"CRASH_ID": None, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": None, "VEH_HNR_FL": "Y", "TOT_INJRY_CNT": "4", "DEATH_CNT": "+3"},
]
PERSONS = [
    {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_AGE": "19", "PRSN_INJRY_SEV_ID": "KILLED",
     "PRSN_DEATH_TIME": " 7:05 ", "DRVR_LIC_TYPE_ID": "CLASS", "DRVR_LIC_STATE_ID": "TX", "PRSN_BAC_TEST_RSLT": "0.08"},
    {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_AGE": "10", "PRSN_INJRY_SEV_ID": "killed",
     "PRSN_DEATH_TIME": "07:60", "DRVR_LIC_TYPE_ID": "CLASS", "DRVR_LIC_STATE_ID": "TX", "PRSN_BAC_TEST_RSLT": " .2"},
    {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_AGE": "120", "PRSN_INJRY_SEV_ID": "POSSIBLE INJURY",
     "PRSN_DEATH_TIME": "24:00", "DRVR_LIC_TYPE_ID": None, "PRSN_BAC_TEST_RSLT": "0.079"},
    {"CRASH_ID": None, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_AGE": "121", "PRSN_DEATH_TIME": "23:59",
     "DRVR_LIC_TYPE_ID": None, "PRSN_BAC_TEST_RSLT": "NA"},
]
CHARGES = [
    {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "Speeding, no license", "CITATION_NBR": "A"},
    {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "Speeding, no license", "CITATION_NBR": "A"},
    {"CRASH_ID": None, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "UNSAFE SPEED", "CITATION_NBR": "A"},
    {"CRASH_ID": 2, "UNIT_NBR": 9, "PRSN_NBR": 1, "CHARGE": " NA\t", "CITATION_NBR": "NA"},
    {"CRASH_ID": 3, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "RAN RED LIGHT", "CITATION_NBR": "a"},
]
DAMAGES = [{"CRASH_ID": 2, "DAMAGED_PROPERTY": None}, {"CRASH_ID": 8, "DAMAGED_PROPERTY": "FENCE"}]

EXPECTED = {
    "crash_summary": (["units", "persons", "charges", "damages"], [(1, 3, 2, 2, 0, 4, 2), (2, 1, 1, 1, 1, None, None)]),
    "units_per_crash_histogram": (["units"], [(1, 1), (2, 1)]),
    "fatal_crashes_by_body_style": (["units"], [("VAN", 1, 2), (None, 0, 3)]),
    "hit_and_run_by_body_style": (["units"], [("VAN", 2, 1), (None, 1, 0)]),
    "age_band_injury_rates": (["persons"], [(10, 2, 0, 1, 0.5), (120, 1, 1, 0, 0.0)]),
    "over_limit_bac_by_state": (["persons"], [("TX", 2, 0.2)]),
    "licence_type_charge_rates": (["persons", "charges"], [("CLASS", 2, 2, 1.0), (None, 2, 0, 0.0)]),
    "multi_charge_citations": (["charges"], [("A", 3, 2, 2)]),
    "charge_outcome_by_injury": (["charges", "persons"], [
        ("OTHER", "UNKNOWN", 1, 1.0), ("SPEEDING", "KILLED", 2, 2 / 3), ("SPEEDING", "UNKNOWN", 1, 1 / 3),
        ("UNKNOWN", "POSSIBLE INJURY", 1, 1.0),
    ]),
}
TABLES = {"units": UNITS, "persons": PERSONS, "charges": CHARGES, "damages": DAMAGES}


@pytest.mark.parametrize("name", EXPECTED)
def test_profile_counts_the_right_rows(spark, name):
    tables, expected = EXPECTED[name]
    found = getattr(P, name)(*[typed(spark, table, TABLES[table]) for table in tables])
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_death_hours_read_clock_times_only(spark):
    assert sorted(map(tuple, P.death_hour_distribution(raw(spark, "persons", PERSONS)).collect())) == [(7, 1), (23, 1)]
