"""Semantics of the report's analyses on small hand-made tables.

All rows here are invented for the tests; they exercise NULL keys, ties,
placeholder labels, repeated rows and text that differs only in case.
"""

from __future__ import annotations

from collision_analytics.plans import analyses as A
from tests.helpers import typed


def test_male_fatality_counts_null_crash_once_and_is_case_sensitive(spark):
    persons = typed(spark, "persons", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": "1"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": "1"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": " 2 "},
        {"CRASH_ID": None, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": "1"},
        {"CRASH_ID": None, "UNIT_NBR": 2, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": "1"},
        {"CRASH_ID": 3, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "Male", "DEATH_CNT": "1"},
        {"CRASH_ID": 4, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": "NA"},
        {"CRASH_ID": 5, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": "1.0"},
    ])
    assert A.male_fatality_crashes(persons).collect()[0].CRASH_CNT == 3


def test_charged_motorcycle_ignores_unit_and_null_ids(spark):
    units = typed(spark, "units", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "MOTORCYCLE"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "POLICE MOTORCYCLE"},
        {"CRASH_ID": None, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "MOTORCYCLE"},
        {"CRASH_ID": 3, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "MOTORCYCLE"},
    ])
    charges = typed(spark, "charges", [
        {"CRASH_ID": 1, "UNIT_NBR": 9, "PRSN_NBR": 1, "CHARGE": None},
        {"CRASH_ID": 1, "UNIT_NBR": 9, "PRSN_NBR": 1, "CHARGE": None},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "X"},
        {"CRASH_ID": None, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "X"},
    ])
    assert A.charged_motorcycle_crashes(units, charges).collect()[0].CRASH_CNT == 1
    assert A.two_wheeler_charged_crashes(units, charges).collect()[0].CRASH_CNT == 2


def test_top_female_state_breaks_ties_by_smallest_state_with_null_last(spark):
    rows = [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "FEMALE", "DRVR_LIC_STATE_ID": None},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "FEMALE", "DRVR_LIC_STATE_ID": None},
        {"CRASH_ID": 3, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "FEMALE", "DRVR_LIC_STATE_ID": "TX"},
        {"CRASH_ID": 4, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "FEMALE", "DRVR_LIC_STATE_ID": "TX"},
        {"CRASH_ID": 5, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "FEMALE", "DRVR_LIC_STATE_ID": "OK"},
        {"CRASH_ID": None, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "FEMALE", "DRVR_LIC_STATE_ID": "OK"},
        {"CRASH_ID": 6, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "female", "DRVR_LIC_STATE_ID": "AK"},
    ]
    out = A.top_female_licence_state(typed(spark, "persons", rows)).collect()
    assert [tuple(r) for r in out] == [("TX", 2)]
    nobody = typed(spark, "persons", [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE"}])
    assert A.top_female_licence_state(nobody).collect() == []


def test_injury_rank_band_shares_ranks_and_puts_null_sums_last(spark):
    counts = {"A": ["9"], "B": ["7"], "C": ["7"], "D": ["5"], "E": ["NA"], "NA": ["99"], None: ["99"]}
    rows = [
        {"CRASH_ID": i, "UNIT_NBR": 1, "VEH_MAKE_ID": make, "TOT_INJRY_CNT": v}
        for i, (make, vals) in enumerate(counts.items())
        for v in vals
    ]
    units = typed(spark, "units", rows)
    got = sorted(tuple(r) for r in A.injury_ranked_makes(units, lo=2, hi=5).collect())
    assert got == [("B", 7, 2), ("C", 7, 2), ("D", 5, 4), ("E", None, 5)]


def test_ethnicity_extremes_keep_ties_and_drop_placeholders(spark):
    units = typed(spark, "units", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "VAN"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_BODY_STYL_ID": "OTHER  (EXPLAIN IN NARRATIVE)"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "VAN"},
    ])
    persons = typed(spark, "persons", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_ETHNICITY_ID": "WHITE"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 1, "PRSN_ETHNICITY_ID": "ASIAN"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_ETHNICITY_ID": "WHITE"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 2, "PRSN_ETHNICITY_ID": "UNKNOWN"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 3, "PRSN_ETHNICITY_ID": "BLACK"},
    ])
    least = sorted(tuple(r) for r in A.ethnicity_by_body_style(persons, units).collect())
    most = sorted(tuple(r) for r in A.top_ethnicity_by_body_style(persons, units).collect())
    assert least == [("VAN", "ASIAN", 1), ("VAN", "BLACK", 1)]
    assert most == [("VAN", "WHITE", 2)]


def test_insured_severe_treats_none_text_as_damage_and_null_property_as_absent(spark):
    base = {"VEH_DMAG_SCL_1_ID": "DAMAGED 6", "FIN_RESP_TYPE_ID": "LIABILITY INSURANCE POLICY"}
    units = typed(spark, "units", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, **base},
        {"CRASH_ID": 2, "UNIT_NBR": 1, **base},
        {"CRASH_ID": 3, "UNIT_NBR": 1, **base},
        {"CRASH_ID": None, "UNIT_NBR": 1, **base},
        {"CRASH_ID": 4, "UNIT_NBR": 1, "VEH_DMAG_SCL_2_ID": "DAMAGED 7 HIGHEST", "FIN_RESP_TYPE_ID": "NA"},
        {"CRASH_ID": 5, "UNIT_NBR": 1, "VEH_DMAG_SCL_2_ID": "DAMAGED 5",
         "FIN_RESP_TYPE_ID": "PROOF OF LIABILITY INSURANCE"},
    ])
    damages = typed(spark, "damages", [
        {"CRASH_ID": 2, "DAMAGED_PROPERTY": "NONE"},
        {"CRASH_ID": 3, "DAMAGED_PROPERTY": "FENCE"},
        {"CRASH_ID": 3, "DAMAGED_PROPERTY": None},
        {"CRASH_ID": None, "DAMAGED_PROPERTY": None},
    ])
    # crashes 1 (no damages), 3 (a NULL property), 5 (no damages) and the NULL crash id
    assert A.insured_severe_crashes(units, damages).collect()[0].CRASH_CNT == 4


def test_top_lists_break_ties_by_key_and_null_in_list_matches_nothing(spark):
    units = typed(spark, "units", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_COLOR_ID": None, "VEH_LIC_STATE_ID": "TX", "VEH_MAKE_ID": "M1"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_COLOR_ID": None, "VEH_LIC_STATE_ID": "TX", "VEH_MAKE_ID": "M2"},
        {"CRASH_ID": 1, "UNIT_NBR": 3, "VEH_COLOR_ID": "BLK", "VEH_LIC_STATE_ID": "TX", "VEH_MAKE_ID": "M3"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "VEH_COLOR_ID": "WHI", "VEH_LIC_STATE_ID": None, "VEH_MAKE_ID": "M4"},
    ])
    charges = typed(spark, "charges", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "Speeding"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "UNSAFE SPEED"},
    ])
    persons = typed(spark, "persons", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "DRVR_LIC_TYPE_ID": "DRIVER LICENSE"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 1, "DRVR_LIC_TYPE_ID": "COMMERCIAL DRIVER LIC."},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 1, "DRVR_LIC_TYPE_ID": "DRIVER LICENSE"},
    ])
    colours = [tuple(r) for r in A.top_colours(units, k=2).collect()]
    assert colours == [(None, 2), ("BLK", 1)]
    # Colour list is {NULL, BLK}: only the BLK unit of crash 1 qualifies, with 1 charge x 2 persons.
    got = [tuple(r) for r in A.top_speeding_makes(units, charges, persons, colour_k=2).collect()]
    assert got == [("M3", 2)]


def test_alcohol_zips_pair_by_crash_or_by_own_vehicle(spark):
    units = typed(spark, "units", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "PASSENGER CAR, 4-DOOR", "CONTRIB_FACTR_2_ID": "Had Been Drinking; ALCOHOL"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_BODY_STYL_ID": "POLICE CAR/TRUCK", "CONTRIB_FACTR_1_ID": "UNDER INFLUENCE - ALCOHOL"},
        {"CRASH_ID": 1, "UNIT_NBR": 3, "VEH_BODY_STYL_ID": "PICKUP", "CONTRIB_FACTR_1_ID": "UNDER INFLUENCE - ALCOHOL"},
    ])
    persons = typed(spark, "persons", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "DRVR_ZIP": "07001"},
        {"CRASH_ID": 1, "UNIT_NBR": 3, "PRSN_NBR": 1, "DRVR_ZIP": "NA"},
        {"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 1, "DRVR_ZIP": None},
    ])
    by_crash = sorted(tuple(r) for r in A.alcohol_crash_zips(persons, units).collect())
    assert by_crash == [("07001", 2, 1), ("NA", 2, 1)]
    own = sorted(tuple(r) for r in A.alcohol_driver_zips(persons, units).collect())
    assert own == [("07001", 1, 1)]
