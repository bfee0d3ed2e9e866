"""Analyses that weigh evidence, on small hand-made tables (all rows invented for the tests)."""

from __future__ import annotations

import numpy as np
import pytest

from collision_analytics.plans import  profiles
from tests.helpers import raw, typed


def test_repeated_units_and_odd_blanks_change_no_charge_count(spark):
    unit = [{"CRASH_ID": k, "UNIT_NBR": 1, "VIN": "V"} for k in (1, 2, 2)]
    charges = typed(spark, "charges", [{"CRASH_ID": k, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": " NA"} for k in (1, 2)])
    assert [tuple(r) for r in profiles.repeat_charged_vins(typed(spark, "units", unit), charges).collect()] == [("V", 2, 2)]
    assert [r.OFFENCE_GROUP for r in profiles.charge_outcome_by_injury(charges, typed(spark, "persons", [])).collect()] == ["UNKNOWN"]
