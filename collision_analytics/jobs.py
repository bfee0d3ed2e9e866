"""One entry point per query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the six extracts as ``<name>.parquet``.  Each job
loads what it reads, types it by the declared layouts and returns the
lazy answer; jobs that write files (the report, the deduplicated copies,
streaming sinks) keep them in a fresh folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collision_analytics import workspace
from collision_analytics.plans import analyses as A
from collision_analytics.plans import approximate as X
from collision_analytics.plans import comparisons as C
from collision_analytics.plans import crash_kinds as K
from collision_analytics.plans import belt_effect, certainty, circumstances, death_odds, deliveries, release, unit_history
from collision_analytics.plans import profiles as P
from collision_analytics.plans import quality as Q
from collision_analytics.plans import report as R
from collision_analytics.plans import risk_model as M
from collision_analytics.plans import vehicles as V
from collision_analytics.sources import tables as T
from collision_analytics.sources.csv import csv_round_trip as csv_round_trip_of


def _typed(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    loaded = T.load_tables(spark, tables_dir, names)
    return [loaded[n] for n in names]


# --- loaders --------------------------------------------------------------------------------


def load_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type a raw persons extract by its declared layout: every row kept, columns bound by name
    and output in declared order."""
    return T.load_persons(T.read_extract(spark, T.table_path(tables_dir, "persons")))


def load_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type a raw units extract by its declared layout: every row kept, columns bound by name
    and output in declared order."""
    return T.load_units(T.read_extract(spark, T.table_path(tables_dir, "units")))


def load_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type a raw charges extract by its declared layout: every row kept, columns bound by name
    and output in declared order."""
    return T.load_charges(T.read_extract(spark, T.table_path(tables_dir, "charges")))


def load_damages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type a raw damages extract by its declared layout: every row kept, columns bound by name
    and output in declared order."""
    return T.load_damages(T.read_extract(spark, T.table_path(tables_dir, "damages")))


def load_restrictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type a raw restrictions extract by its declared layout: every row kept, columns bound by
    name and output in declared order."""
    return T.load_restrictions(T.read_extract(spark, T.table_path(tables_dir, "restrictions")))


def load_endorsements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type a raw endorsements extract by its declared layout: every row kept, columns bound by
    name and output in declared order."""
    return T.load_endorsements(T.read_extract(spark, T.table_path(tables_dir, "endorsements")))


# --- the report and its eight analyses --------------------------------------------------------


def crash_analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the six tables, answer the eight analyses and write the CSV report."""
    tables = T.load_tables(spark, tables_dir)
    out = workspace.run_dir(spark, "crash_analysis_report")
    return R.run_report_job(tables, out)


def male_fatality_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct crashes with a person of ``gender`` whose death count is above 0."""
    (persons,) = _typed(spark, tables_dir, "persons")
    return A.male_fatality_crashes(persons)


def charged_motorcycle_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct crashes with a unit of one of ``body_styles`` and any charge in the same crash."""
    units, charges = _typed(spark, tables_dir, "units", "charges")
    return A.charged_motorcycle_crashes(units, charges)


def top_female_licence_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence state with the most ``gender`` person rows (non-NULL crash id)."""
    (persons,) = _typed(spark, tables_dir, "persons")
    return A.top_female_licence_state(persons)


def injury_ranked_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Makes (not NULL or NA) ranked ``lo`` to ``hi`` by summed total injuries."""
    (units,) = _typed(spark, tables_dir, "units")
    return A.injury_ranked_makes(units)


def ethnicity_by_body_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per body style, the ethnicities with the fewest (``least``) or most person-unit pairs."""
    persons, units = _typed(spark, tables_dir, "persons", "units")
    return A.ethnicity_by_body_style(persons, units)


def alcohol_crash_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver ZIPs ranked ``lo`` to ``hi`` by person-unit pairs with an alcohol-related car."""
    persons, units = _typed(spark, tables_dir, "persons", "units")
    return A.alcohol_crash_zips(persons, units)


def insured_severe_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct crashes (NULL as one) with an insured unit damaged at level 5 or worse whose
    crash has no damages row, or has one with no property named."""
    units, damages = _typed(spark, tables_dir, "units", "damages")
    return A.insured_severe_crashes(units, damages)


def top_colours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` most common unit colours (NULL and NA are colours)."""
    (units,) = _typed(spark, tables_dir, "units")
    return A.top_colours(units)


def top_offence_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` registration states with the most unit-charge pairs in the same crash."""
    units, charges = _typed(spark, tables_dir, "units", "charges")
    return A.top_offence_states(units, charges)


def top_speeding_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` makes with the most (unit, speeding charge, licensed person) triples of the
    same crash, among units of a top colour registered in a top offence state."""
    units, charges, persons = _typed(spark, tables_dir, "units", "charges", "persons")
    return A.top_speeding_makes(units, charges, persons)


# --- variants of the report's analyses ------------------------------------------------------


def top_ethnicity_by_body_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per body style, the ethnicities with the most person-unit pairs."""
    persons, units = _typed(spark, tables_dir, "persons", "units")
    return A.top_ethnicity_by_body_style(persons, units)


def two_wheeler_charged_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct crashes with a motorcycle or police motorcycle and any charge in the crash."""
    units, charges = _typed(spark, tables_dir, "units", "charges")
    return A.two_wheeler_charged_crashes(units, charges)


def injury_and_death_ranked_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Makes ranked ``lo`` to ``hi`` by summed injuries plus summed deaths."""
    (units,) = _typed(spark, tables_dir, "units")
    return A.injury_and_death_ranked_makes(units)


def alcohol_driver_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver ZIPs ranked 1 to 5 by persons whose own unit is an alcohol-related car."""
    persons, units = _typed(spark, tables_dir, "persons", "units")
    return A.alcohol_driver_zips(persons, units)


def speeding_charges_by_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speeding charges per make of the charged, licensed person's own vehicle."""
    charges, persons, units = _typed(spark, tables_dir, "charges", "persons", "units")
    return A.speeding_charges_by_make(charges, persons, units)


def female_crashes_by_licence_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per licence state, the distinct crashes with at least one ``gender`` person."""
    (persons,) = _typed(spark, tables_dir, "persons")
    return A.female_crashes_by_licence_state(persons)


# --- data quality -----------------------------------------------------------------------------


def _raw(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    loaded = T.read_raw_tables(spark, tables_dir, names)
    return [loaded[n] for n in names]


def numeric_text_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table, numeric column and stored text value: rows whose text is not a number."""
    persons, units = _raw(spark, tables_dir, "persons", "units")
    return Q.numeric_text_audit(persons, units)


def units_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write loadable units (typed) and quarantined rows to two tables; return the quarantine."""
    (units,) = _raw(spark, tables_dir, "units")
    _, quarantine = Q.write_units_split(units, workspace.run_dir(spark, "units_quarantine"))
    return spark.read.parquet(quarantine)


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write units as headed CSV and read it back by header name with the declared types."""
    (units,) = _raw(spark, tables_dir, "units")
    path = f"{workspace.run_dir(spark, 'csv_round_trip')}/units.csv"
    return csv_round_trip_of(units, path, T.load_units)


def duplicate_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table: rows, distinct rows (NULL equal to NULL) and repeated rows."""
    return Q.duplicate_row_audit(T.read_raw_tables(spark, tables_dir))


def deduplicate_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each table with exact repeats removed; report rows read and written."""
    out = workspace.run_dir(spark, "deduplicate_tables")
    return Q.write_deduplicated(T.read_raw_tables(spark, tables_dir), out)


def orphan_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dependent table: rows and distinct crashes whose crash has no unit, and rows with a NULL crash id."""
    return Q.orphan_records(T.read_raw_tables(spark, tables_dir))


def charges_without_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges rows whose crash, unit and person numbers match no persons row."""
    charges, persons = _raw(spark, tables_dir, "charges", "persons")
    return Q.charges_without_person(charges, persons)


def persons_without_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crash, unit and person numbers of persons rows whose unit has no units row."""
    persons, units = _raw(spark, tables_dir, "persons", "units")
    return Q.persons_without_unit(persons, units)


def units_without_person_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit type: units, units with no persons row, and their share."""
    units, persons = _typed(spark, tables_dir, "units", "persons")
    return Q.units_without_person_by_type(units, persons)


def unit_version_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crash-unit numbers carrying two or more different units rows."""
    (units,) = _raw(spark, tables_dir, "units")
    return Q.unit_version_conflicts(units)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and column: rows, NULLs, NA texts, values with edge blanks and distinct values."""
    return Q.column_profile(T.read_raw_tables(spark, tables_dir))


# --- profiles -----------------------------------------------------------------------------------


def crash_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per crash that has a unit: counts of its rows in each table, summed injuries and
    deaths of its units."""
    units, persons, charges, damages = _typed(spark, tables_dir, "units", "persons", "charges", "damages")
    return P.crash_summary(units, persons, charges, damages)


def crash_severity_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes per worst injury severity of any of their persons (UNKNOWN when none)."""
    (persons,) = _typed(spark, tables_dir, "persons")
    return P.crash_severity_classes(persons)


def units_per_crash_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes by their number of distinct unit numbers."""
    (units,) = _typed(spark, tables_dir, "units")
    return P.units_per_crash_histogram(units)


def fatal_crashes_by_body_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per body style of units reporting deaths: distinct crashes and summed deaths."""
    (units,) = _typed(spark, tables_dir, "units")
    return P.fatal_crashes_by_body_style(units)


def charge_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges grouped by text folded for case and white space, with raw variant counts."""
    (charges,) = _typed(spark, tables_dir, "charges")
    return P.charge_text_variants(charges)


def damaged_property_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damage items and distinct crashes per property description folded for case and blanks."""
    (damages,) = _typed(spark, tables_dir, "damages")
    return P.damaged_property_counts(damages)


def restraint_injury_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restraint use: persons, injured persons and killed persons."""
    (persons,) = _typed(spark, tables_dir, "persons")
    return P.restraint_injury_outcomes(persons)


def motorcyclist_helmet_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per helmet use: persons paired with their own motorcycle unit, and those killed."""
    persons, units = _typed(spark, tables_dir, "persons", "units")
    return P.motorcyclist_helmet_outcomes(persons, units)


def age_band_injury_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ten-year age band (ages 0 to 120): persons, injured, killed and death rate."""
    (persons,) = _typed(spark, tables_dir, "persons")
    return P.age_band_injury_rates(persons)


def over_limit_bac_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per licence state: persons with a blood alcohol result at or above ``limit``."""
    (persons,) = _typed(spark, tables_dir, "persons")
    return P.over_limit_bac_by_state(persons)


def contributing_factor_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factors ranked by the units naming them in any of the three factor columns."""
    (units,) = _typed(spark, tables_dir, "units")
    return P.contributing_factor_ranking(units)


def licence_registration_state_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person-own-vehicle pairs per (licence state, registration state) where they differ."""
    persons, units = _typed(spark, tables_dir, "persons", "units")
    return P.licence_registration_state_mismatch(persons, units)


def commercial_driver_endorsements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endorsement value: distinct units whose driver holds a commercial licence."""
    persons, endorsements = _typed(spark, tables_dir, "persons", "endorsements")
    return P.commercial_driver_endorsements(persons, endorsements)


def restricted_drivers_charged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per licence restriction: charged units holding it and the charges against them."""
    restrictions, charges = _typed(spark, tables_dir, "restrictions", "charges")
    return P.restricted_drivers_charged(restrictions, charges)


def hit_and_run_by_body_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per body style: hit-and-run units and their distinct crashes."""
    (units,) = _typed(spark, tables_dir, "units")
    return P.hit_and_run_by_body_style(units)


def damage_level_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per highest damage level over both damage areas (NULL when neither has one)."""
    (units,) = _typed(spark, tables_dir, "units")
    return P.damage_level_distribution(units)


def death_hour_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons per hour of death read from ``H:MM`` / ``HH:MM`` clock text."""
    (persons,) = _raw(spark, tables_dir, "persons")
    return P.death_hour_distribution(persons)


def insurance_share_by_body_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per body style: units, units with liability insurance and their share."""
    (units,) = _typed(spark, tables_dir, "units")
    return P.insurance_share_by_body_style(units)


def injury_rollup_state_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed injuries and units by registration state and body style, with state subtotals
    (LEVEL 1) and a grand total (LEVEL 0)."""
    (units,) = _typed(spark, tables_dir, "units")
    return P.injury_rollup_state_body(units)


def driver_zip_crash_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver ZIP: distinct crashes and person rows (non-NULL crash id)."""
    (persons,) = _typed(spark, tables_dir, "persons")
    return P.driver_zip_crash_counts(persons)


def multi_charge_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citation numbers covering two or more charges, with distinct charge texts and persons."""
    (charges,) = _typed(spark, tables_dir, "charges")
    return P.multi_charge_citations(charges)


def drug_positive_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drug category of persons with a positive drug result: persons and crashes."""
    (persons,) = _typed(spark, tables_dir, "persons")
    return P.drug_positive_categories(persons)


def make_body_style_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per make: unit counts in the four commonest passenger body styles and all others."""
    (units,) = _typed(spark, tables_dir, "units")
    return P.make_body_style_matrix(units)


def ejection_fatality_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ejection status: persons, killed persons and death rate."""
    (persons,) = _typed(spark, tables_dir, "persons")
    return P.ejection_fatality_rates(persons)


def licence_type_charge_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per licence type: persons, persons with any charge, and their share."""
    persons, charges = _typed(spark, tables_dir, "persons", "charges")
    return P.licence_type_charge_rates(persons, charges)


# --- vehicles -----------------------------------------------------------------------------------


def vin_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct non-NULL VIN: its units rows and whether its format and check digit hold."""
    (units,) = _typed(spark, tables_dir, "units")
    return V.vin_validity(units)


def vin_quality_by_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per make: units without a VIN, with a malformed VIN or a failing check digit, and their share."""
    (units,) = _typed(spark, tables_dir, "units")
    return V.vin_quality_by_make(units)


def vin_crash_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VINs seen in two or more distinct crashes, with their first and last crash ids."""
    (units,) = _typed(spark, tables_dir, "units")
    return V.vin_crash_history(units)


def vin_linked_crash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crash with the smallest crash id and the size of its VIN-linked group."""
    workspace.shared_dir(spark)
    (units,) = _typed(spark, tables_dir, "units")
    return V.vin_linked_crash_groups(units)


# --- approximate answers ------------------------------------------------------------------------


def approx_distinct_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-NULL crash ids (HyperLogLog++, relative std. dev. ``rsd``)."""
    (units,) = _typed(spark, tables_dir, "units")
    return X.approx_distinct_crashes(units)


def approx_distinct_vins_per_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per make, estimated distinct non-NULL VINs (0 when the make has none)."""
    (units,) = _typed(spark, tables_dir, "units")
    return X.approx_distinct_vins_per_make(units)


def approx_age_quartiles_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per injury severity: ages 0-120 counted, with approximate quartiles and median."""
    (persons,) = _typed(spark, tables_dir, "persons")
    return X.approx_age_quartiles_by_severity(persons)


def approx_heavy_vins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VINs on at least ``share`` of all units rows, with their row counts."""
    (units,) = _typed(spark, tables_dir, "units")
    return X.approx_heavy_vins(units)


def stratified_unit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row kept independently with probability ``fraction``."""
    (units,) = _raw(spark, tables_dir, "units")
    return X.stratified_unit_sample(units)


# --- model --------------------------------------------------------------------------------------


def fatal_unit_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the unit death-risk model on most crashes and score every unit."""
    workspace.shared_dir(spark)
    units, persons = _typed(spark, tables_dir, "units", "persons")
    return M.fatal_unit_risk_model(units, persons)


# --- further views --------------------------------------------------------------------------------


def charge_outcome_by_injury(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges per offence group and worst injury of the crash."""
    charges, persons = _typed(spark, tables_dir, "charges", "persons")
    return P.charge_outcome_by_injury(charges, persons)


def repeat_charged_vins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles (VIN) whose own unit drew charges in two or more distinct crashes."""
    units, charges = _typed(spark, tables_dir, "units", "charges")
    return P.repeat_charged_vins(units, charges)


def severe_crash_owner_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registration state, the owner ZIPs with the most crashes involving an injury or
    death on a unit of that state and ZIP, ranked within the state (ties share a rank)."""
    (units,) = _typed(spark, tables_dir, "units")
    return P.severe_crash_owner_zips(units)


def licence_class_injury_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver-licence class: persons, injured and killed persons and their rates."""
    (persons,) = _typed(spark, tables_dir, "persons")
    return P.licence_class_injury_rates(persons)


# --- comparisons ----------------------------------------------------------------------------------


def collision_partner_harm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For two-unit crashes: harm in each body style by the style it collided with."""
    (units,) = _raw(spark, tables_dir, "units")
    return C.collision_partner_harm(units)


def expected_injuries_by_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each make's injuries beside those expected from its mix of body styles and model years."""
    (units,) = _typed(spark, tables_dir, "units")
    return C.expected_injuries_by_make(units)


def factor_charge_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contributing factors and charges that go together on a unit more often than by chance."""
    units, charges = _typed(spark, tables_dir, "units", "charges")
    return C.factor_charge_associations(units, charges)


def adjusted_death_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each attribute raises the odds of death in the crashes of the death study."""
    units = T.read_extract(spark, T.table_path(tables_dir, "study_units"))
    persons = T.read_extract(spark, T.table_path(tables_dir, "study_persons"))
    return death_odds.adjusted_death_odds(units, persons)


def fair_model_injury_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle models ranked by injuries per unit, so that those with few units don't lead by chance."""
    (units,) = _raw(spark, tables_dir, "units")
    return certainty.fair_model_injury_ranks(units)


def death_rate_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Death rates by ejection, restraint, helmet and airbag, with how sure each of them is."""
    (persons,) = _raw(spark, tables_dir, "persons")
    return certainty.death_rate_ranges(persons)


def circumstance_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of three or more factors, damages and charges that come together on one unit."""
    units, charges = _raw(spark, tables_dir, "units", "charges")
    return circumstances.circumstance_sets(units, charges)


def crash_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All crashes sorted into a few typical kinds."""
    units, persons = _raw(spark, tables_dir, "units", "persons")
    return K.crash_kinds(units, persons)


def unbelted_injury_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Injuries of unbelted persons beside those of belted ones in like circumstances."""
    units = T.read_extract(spark, T.table_path(tables_dir, "study_units"))
    persons = T.read_extract(spark, T.table_path(tables_dir, "study_persons"))
    return belt_effect.unbelted_injury_effect(units, persons)


# --- maintenance ----------------------------------------------------------------------------------


def apply_unit_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the units table brought up to date with later deliveries, and return it."""
    (units,) = _raw(spark, tables_dir, "units")
    delivered = T.read_extract(spark, T.table_path(tables_dir, "unit_deliveries"))
    return deliveries.write_updated_units(
        units, delivered, workspace.run_dir(spark, "apply_unit_deliveries")
    )


def persons_public_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a copy of persons fit for publication, and return it."""
    (persons,) = _raw(spark, tables_dir, "persons")
    released, _ = release.write_release(persons, workspace.run_dir(spark, "persons_public_release"))
    return released


def unit_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every version of the units table with the deliveries between which it held, and return it."""
    (units,) = _raw(spark, tables_dir, "units")
    delivered = T.read_extract(spark, T.table_path(tables_dir, "unit_deliveries"))
    last = delivered.agg(F.max("DELIVERY_NBR")).first()[0] or 0
    history = unit_history.unit_version_history(units, delivered)
    return unit_history.write_history(history, workspace.run_dir(spark, "unit_version_history"), last)
