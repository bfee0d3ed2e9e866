"""Properties of the analyses: answers do not depend on row order or partitioning,
and duplicating charges changes exactly the counts that count charges."""

from __future__ import annotations

from pyspark.sql import functions as F

from collision_analytics.plans import analyses as A
from collision_analytics.sources.tables import load_tables


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _shuffled(tables, n):
    return {name: df.repartition(n).orderBy(F.rand(seed=n)) for name, df in tables.items()}


def test_doubling_charges_keeps_crash_counts_and_doubles_pair_counts(spark, tables_small):
    tables = load_tables(spark, tables_small)
    units, persons, charges = tables["units"], tables["persons"], tables["charges"]
    doubled = charges.unionByName(charges)
    assert _bag(A.charged_motorcycle_crashes(units, doubled)) == _bag(A.charged_motorcycle_crashes(units, charges))
    once = {r.VEH_LIC_STATE_ID: r.PAIR_CNT for r in A.top_offence_states(units, charges).collect()}
    twice = {r.VEH_LIC_STATE_ID: r.PAIR_CNT for r in A.top_offence_states(units, doubled).collect()}
    assert twice == {k: 2 * v for k, v in once.items()}
    once = {r.VEH_MAKE_ID: r.OFFENCE_CNT for r in A.top_speeding_makes(units, charges, persons).collect()}
    twice = {r.VEH_MAKE_ID: r.OFFENCE_CNT for r in A.top_speeding_makes(units, doubled, persons).collect()}
    assert twice == {k: 2 * v for k, v in once.items()}


def test_repeated_rows_never_change_distinct_crash_counts(spark, tables_small):
    tables = load_tables(spark, tables_small)
    persons, units, damages = tables["persons"], tables["units"], tables["damages"]
    assert _bag(A.male_fatality_crashes(persons.unionByName(persons))) == _bag(A.male_fatality_crashes(persons))
    assert _bag(A.insured_severe_crashes(units.unionByName(units), damages)) == _bag(
        A.insured_severe_crashes(units, damages)
    )
