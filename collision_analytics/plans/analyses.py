"""The eight questions of the crash report, and their close variants.

Every function takes typed tables (see ``sources.tables``) and returns a
lazy DataFrame.  Literals and cut-offs are keyword arguments whose defaults
are the report's values.

Counts over "every person with every unit of the same crash" are counted
without forming the pairs: each side is reduced to a count per crash and
grouping value and the reduced sides are joined (``grouped_pair_count``),
which keeps pile-up crashes from becoming skewed join keys.

Each analysis has reference SQL beside it, written in its plain join form
for DuckDB over the raw extracts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collision_analytics.functions.text import contains_any_case
from collision_analytics.operators.counting import distinct_count, grouped_pair_count
from collision_analytics.operators.joins import having_match, in_top_values, shuffled
from collision_analytics.operators.ranking import (
    count_desc_then_key,
    extreme_per_group,
    rank_band,
    top_k,
)
from collision_analytics.plans.sql_text import num, quoted_list

# Ethnicity labels that stand for "not known" and are never a candidate group.
ETHNICITY_PLACEHOLDERS = ("UNKNOWN", "OTHER", "NA")
# Body-style labels that stand for "not known"; styles containing OTHER are dropped too.
BODY_STYLE_PLACEHOLDERS = ("UNKNOWN", "NA", "NOT REPORTED")
# Body styles counted as cars in the alcohol analyses.
CAR_BODY_STYLES = ("PASSENGER CAR, 4-DOOR", "PASSENGER CAR, 2-DOOR", "POLICE CAR/TRUCK")
# Two-wheeled motor vehicles.
TWO_WHEELER_BODY_STYLES = ("MOTORCYCLE", "POLICE MOTORCYCLE")
# Damage severities that count as severe.
SEVERE_DAMAGE = ("DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST")
# Financial-responsibility types that mean the unit carries liability insurance.
LIABILITY_INSURANCE = ("PROOF OF LIABILITY INSURANCE", "LIABILITY INSURANCE POLICY")
# Licence types of licensed drivers.
LICENSED_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")


# --- 1. Crashes in which a male died -------------------------------------------------


def male_fatality_crashes(persons: DataFrame, gender: str = "MALE") -> DataFrame:
    """Distinct crashes with a person of ``gender`` whose death count is above 0.

    A NULL crash id counts as one more crash when a kept row has it.
    """
    kept = persons.where((F.col("DEATH_CNT") > 0) & (F.col("PRSN_GNDR_ID") == gender))
    return distinct_count(kept, "CRASH_ID", "CRASH_CNT")


MALE_FATALITY_CRASHES_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS CRASH_CNT
FROM (SELECT DISTINCT CRASH_ID FROM persons
      WHERE {num('DEATH_CNT')} > 0 AND PRSN_GNDR_ID = 'MALE') t
"""


# --- 2. Crashes with a motorcycle and a charge ------------------------------------------


def charged_motorcycle_crashes(
    units: DataFrame, charges: DataFrame, body_styles: Sequence[str] = ("MOTORCYCLE",)
) -> DataFrame:
    """Distinct crashes with a unit of one of ``body_styles`` and any charge in the same crash.

    Both sides are cut to distinct crash ids before the semi join, so a crash
    with many units or charges is one row on each side.
    """
    crashes = (
        units.where(F.col("VEH_BODY_STYL_ID").isin(list(body_styles)) & F.col("CRASH_ID").isNotNull())
        .select("CRASH_ID")
        .distinct()
    )
    return having_match(crashes, charges, ["CRASH_ID"]).agg(F.count(F.lit(1)).alias("CRASH_CNT"))


def two_wheeler_charged_crashes(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Distinct crashes with a motorcycle or police motorcycle and any charge in the crash."""
    return charged_motorcycle_crashes(units, charges, TWO_WHEELER_BODY_STYLES)


CHARGED_MOTORCYCLE_CRASHES_SQL = """
SELECT CAST(count(DISTINCT u.CRASH_ID) AS BIGINT) AS CRASH_CNT
FROM units u JOIN charges c ON u.CRASH_ID = c.CRASH_ID
WHERE u.VEH_BODY_STYL_ID = 'MOTORCYCLE'
"""

TWO_WHEELER_CHARGED_CRASHES_SQL = """
SELECT CAST(count(DISTINCT u.CRASH_ID) AS BIGINT) AS CRASH_CNT
FROM units u JOIN charges c ON u.CRASH_ID = c.CRASH_ID
WHERE u.VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
"""


# --- 3. Licence state with the most female person rows ------------------------------------


def top_female_licence_state(persons: DataFrame, gender: str = "FEMALE") -> DataFrame:
    """The licence state with the most ``gender`` person rows (non-NULL crash id).

    Ties go to the smallest state, NULL last; no row when nobody qualifies.
    """
    counts = (
        persons.where(F.col("PRSN_GNDR_ID") == gender)
        .groupBy("DRVR_LIC_STATE_ID")
        .agg(F.count("CRASH_ID").alias("PERSON_CNT"))
    )
    return top_k(counts, count_desc_then_key("PERSON_CNT", "DRVR_LIC_STATE_ID"), 1)


TOP_FEMALE_LICENCE_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, CAST(count(CRASH_ID) AS BIGINT) AS PERSON_CNT
FROM persons WHERE PRSN_GNDR_ID = 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID
ORDER BY PERSON_CNT DESC, DRVR_LIC_STATE_ID ASC NULLS LAST
LIMIT 1
"""


# --- 4. Makes ranked 5th to 15th by injuries ------------------------------------------------


def _ranked_makes(units: DataFrame, measure, name: str, lo: int, hi: int) -> DataFrame:
    per_make = (
        units.where(F.col("VEH_MAKE_ID") != "NA")
        .groupBy("VEH_MAKE_ID")
        .agg(measure.alias(name))
    )
    return rank_band(per_make, name, lo, hi).select("VEH_MAKE_ID", name, "RANK")


def injury_ranked_makes(units: DataFrame, lo: int = 5, hi: int = 15) -> DataFrame:
    """Makes (not NULL or NA) ranked ``lo`` to ``hi`` by summed total injuries."""
    return _ranked_makes(
        units, F.sum("TOT_INJRY_CNT").cast("bigint"), "INJURY_CNT", lo, hi
    )


def injury_and_death_ranked_makes(units: DataFrame, lo: int = 5, hi: int = 15) -> DataFrame:
    """Makes ranked ``lo`` to ``hi`` by summed injuries plus summed deaths."""
    injuries = F.sum("TOT_INJRY_CNT").cast("bigint")
    deaths = F.sum("DEATH_CNT").cast("bigint")
    harm = F.when(
        injuries.isNotNull() | deaths.isNotNull(),
        F.coalesce(injuries, F.lit(0)) + F.coalesce(deaths, F.lit(0)),
    )
    return _ranked_makes(units, harm, "HARM_CNT", lo, hi)


INJURY_RANKED_MAKES_SQL = f"""
SELECT VEH_MAKE_ID, INJURY_CNT, RANK FROM (
  SELECT VEH_MAKE_ID, CAST(sum({num('TOT_INJRY_CNT')}) AS BIGINT) AS INJURY_CNT,
         CAST(rank() OVER (ORDER BY sum({num('TOT_INJRY_CNT')}) DESC NULLS LAST) AS INTEGER) AS RANK
  FROM units WHERE VEH_MAKE_ID <> 'NA' GROUP BY VEH_MAKE_ID) t
WHERE RANK BETWEEN 5 AND 15
"""

INJURY_AND_DEATH_RANKED_MAKES_SQL = f"""
WITH m AS (
  SELECT VEH_MAKE_ID, sum({num('TOT_INJRY_CNT')}) AS i, sum({num('DEATH_CNT')}) AS d
  FROM units WHERE VEH_MAKE_ID <> 'NA' GROUP BY VEH_MAKE_ID),
h AS (
  SELECT VEH_MAKE_ID,
         CAST(CASE WHEN i IS NULL AND d IS NULL THEN NULL ELSE coalesce(i, 0) + coalesce(d, 0) END AS BIGINT) AS HARM_CNT
  FROM m)
SELECT VEH_MAKE_ID, HARM_CNT, RANK FROM (
  SELECT VEH_MAKE_ID, HARM_CNT, CAST(rank() OVER (ORDER BY HARM_CNT DESC NULLS LAST) AS INTEGER) AS RANK FROM h) t
WHERE RANK BETWEEN 5 AND 15
"""


# --- 5. Least (or most) frequent ethnicity per body style ------------------------------------


def _ethnicity_pairs(persons: DataFrame, units: DataFrame) -> DataFrame:
    people = persons.where(
        ~F.col("PRSN_ETHNICITY_ID").isin(list(ETHNICITY_PLACEHOLDERS))
    ).select("CRASH_ID", "PRSN_ETHNICITY_ID")
    vehicles = units.where(
        ~F.col("VEH_BODY_STYL_ID").isin(list(BODY_STYLE_PLACEHOLDERS))
        & ~F.col("VEH_BODY_STYL_ID").contains("OTHER")
    ).select("CRASH_ID", "VEH_BODY_STYL_ID")
    return grouped_pair_count(
        [(vehicles, ["VEH_BODY_STYL_ID"]), (people, ["PRSN_ETHNICITY_ID"])],
        ["CRASH_ID"],
        "PAIR_CNT",
    )


def ethnicity_by_body_style(
    persons: DataFrame, units: DataFrame, least: bool = True
) -> DataFrame:
    """Per body style, the ethnicities with the fewest (``least``) or most person-unit pairs.

    Persons and units pair when they share a crash.  Only combinations with
    at least one pair are candidates; ties are all kept.
    """
    pairs = _ethnicity_pairs(persons, units)
    return extreme_per_group(pairs, ["VEH_BODY_STYL_ID"], "PAIR_CNT", smallest=least).select(
        "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "PAIR_CNT"
    )


def top_ethnicity_by_body_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per body style, the ethnicities with the most person-unit pairs."""
    return ethnicity_by_body_style(persons, units, least=False)


_ETHNICITY_PAIRS_SQL = f"""
WITH pairs AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS PAIR_CNT
  FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID
  WHERE p.PRSN_ETHNICITY_ID NOT IN ({quoted_list(ETHNICITY_PLACEHOLDERS)})
    AND u.VEH_BODY_STYL_ID NOT IN ({quoted_list(BODY_STYLE_PLACEHOLDERS)})
    AND NOT contains(u.VEH_BODY_STYL_ID, 'OTHER')
  GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID)
"""

ETHNICITY_BY_BODY_STYLE_SQL = _ETHNICITY_PAIRS_SQL + """
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, CAST(PAIR_CNT AS BIGINT) AS PAIR_CNT FROM (
  SELECT *, min(PAIR_CNT) OVER (PARTITION BY VEH_BODY_STYL_ID) AS m FROM pairs) t
WHERE PAIR_CNT = m
"""

TOP_ETHNICITY_BY_BODY_STYLE_SQL = _ETHNICITY_PAIRS_SQL + """
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, CAST(PAIR_CNT AS BIGINT) AS PAIR_CNT FROM (
  SELECT *, max(PAIR_CNT) OVER (PARTITION BY VEH_BODY_STYL_ID) AS m FROM pairs) t
WHERE PAIR_CNT = m
"""


# --- 6. Driver ZIPs in alcohol-related car crashes ------------------------------------------


def _alcohol_cars(units: DataFrame) -> DataFrame:
    return units.where(
        F.col("VEH_BODY_STYL_ID").isin(list(CAR_BODY_STYLES))
        & (
            contains_any_case("CONTRIB_FACTR_1_ID", "alcohol")
            | contains_any_case("CONTRIB_FACTR_2_ID", "alcohol")
        )
    )


def alcohol_crash_zips(
    persons: DataFrame,
    units: DataFrame,
    lo: int = 1,
    hi: int = 5,
    join_keys: Sequence[str] = ("CRASH_ID",),
) -> DataFrame:
    """Driver ZIPs ranked ``lo`` to ``hi`` by person-unit pairs with an alcohol-related car.

    Pairs are formed on ``join_keys``: the crash alone by default, or the
    crash and unit number to pair each person with their own vehicle.
    """
    keys = list(join_keys)
    people = persons.where(F.col("DRVR_ZIP").isNotNull()).select(*keys, "DRVR_ZIP")
    cars = _alcohol_cars(units).select(*keys)
    pairs = grouped_pair_count([(people, ["DRVR_ZIP"]), (cars, [])], keys, "PAIR_CNT")
    return rank_band(pairs, "PAIR_CNT", lo, hi).select("DRVR_ZIP", "PAIR_CNT", "RANK")


def alcohol_driver_zips(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Driver ZIPs ranked 1 to 5 by persons whose own unit is an alcohol-related car."""
    return alcohol_crash_zips(persons, units, join_keys=("CRASH_ID", "UNIT_NBR"))


_ALCOHOL_FILTER_SQL = f"""
p.DRVR_ZIP IS NOT NULL
AND u.VEH_BODY_STYL_ID IN ({quoted_list(CAR_BODY_STYLES)})
AND (contains(lower(u.CONTRIB_FACTR_1_ID), 'alcohol') OR contains(lower(u.CONTRIB_FACTR_2_ID), 'alcohol'))
"""

ALCOHOL_CRASH_ZIPS_SQL = f"""
SELECT DRVR_ZIP, PAIR_CNT, RANK FROM (
  SELECT p.DRVR_ZIP, CAST(count(*) AS BIGINT) AS PAIR_CNT,
         CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS RANK
  FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID
  WHERE {_ALCOHOL_FILTER_SQL}
  GROUP BY p.DRVR_ZIP) t
WHERE RANK BETWEEN 1 AND 5
"""

ALCOHOL_DRIVER_ZIPS_SQL = f"""
SELECT DRVR_ZIP, PAIR_CNT, RANK FROM (
  SELECT p.DRVR_ZIP, CAST(count(*) AS BIGINT) AS PAIR_CNT,
         CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS RANK
  FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  WHERE {_ALCOHOL_FILTER_SQL}
  GROUP BY p.DRVR_ZIP) t
WHERE RANK BETWEEN 1 AND 5
"""


# --- 7. Insured, badly damaged units with no recorded property damage ------------------------


def insured_severe_crashes(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Distinct crashes (NULL as one) with an insured unit damaged at level 5 or worse
    whose crash has no damages row, or has one with no property named.

    Units are reduced to their distinct crash ids and damages to one flag
    per crash before the join, so neither side repeats a crash.
    """
    severe = units.where(
        (
            F.col("VEH_DMAG_SCL_1_ID").isin(list(SEVERE_DAMAGE))
            | F.col("VEH_DMAG_SCL_2_ID").isin(list(SEVERE_DAMAGE))
        )
        & F.col("FIN_RESP_TYPE_ID").isin(list(LIABILITY_INSURANCE))
    ).select("CRASH_ID").distinct()
    flags = (
        damages.where(F.col("CRASH_ID").isNotNull())
        .groupBy("CRASH_ID")
        .agg(F.bool_or(F.col("DAMAGED_PROPERTY").isNull()).alias("_has_blank"))
    )
    kept = severe.join(shuffled(flags), ["CRASH_ID"], "left").where(
        F.coalesce(F.col("_has_blank"), F.lit(True))
    )
    return kept.agg(F.count(F.lit(1)).alias("CRASH_CNT"))


INSURED_SEVERE_CRASHES_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS CRASH_CNT FROM (
  SELECT DISTINCT u.CRASH_ID FROM units u LEFT JOIN damages d ON u.CRASH_ID = d.CRASH_ID
  WHERE d.DAMAGED_PROPERTY IS NULL
    AND (u.VEH_DMAG_SCL_1_ID IN ({quoted_list(SEVERE_DAMAGE)}) OR u.VEH_DMAG_SCL_2_ID IN ({quoted_list(SEVERE_DAMAGE)}))
    AND u.FIN_RESP_TYPE_ID IN ({quoted_list(LIABILITY_INSURANCE)})) t
"""


# --- 8. Top speeding makes within the top colours and offence states --------------------------


def top_colours(units: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common unit colours (NULL and NA are colours)."""
    counts = units.groupBy("VEH_COLOR_ID").agg(F.count(F.lit(1)).alias("UNIT_CNT"))
    return top_k(counts, count_desc_then_key("UNIT_CNT", "VEH_COLOR_ID"), k)


def top_offence_states(units: DataFrame, charges: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` registration states with the most unit-charge pairs in the same crash."""
    pairs = grouped_pair_count(
        [(units.select("CRASH_ID", "VEH_LIC_STATE_ID"), ["VEH_LIC_STATE_ID"]),
         (charges.select("CRASH_ID"), [])],
        ["CRASH_ID"],
        "PAIR_CNT",
    )
    return top_k(pairs, count_desc_then_key("PAIR_CNT", "VEH_LIC_STATE_ID"), k)


def top_speeding_makes(
    units: DataFrame,
    charges: DataFrame,
    persons: DataFrame,
    k: int = 5,
    colour_k: int = 10,
    state_k: int = 25,
    offence_word: str = "speed",
    licence_types: Sequence[str] = LICENSED_TYPES,
) -> DataFrame:
    """The ``k`` makes with the most (unit, speeding charge, licensed person) triples
    of the same crash, among units of a top colour registered in a top offence state.

    The two top lists are bounded by their limits and broadcast into
    semi joins, so the whole answer is one lazy plan.
    """
    vehicles = units.select("CRASH_ID", "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID")
    vehicles = in_top_values(vehicles, "VEH_COLOR_ID", top_colours(units, colour_k))
    vehicles = in_top_values(
        vehicles, "VEH_LIC_STATE_ID", top_offence_states(units, charges, state_k)
    )
    speeding = charges.where(contains_any_case("CHARGE", offence_word)).select("CRASH_ID")
    licensed = persons.where(F.col("DRVR_LIC_TYPE_ID").isin(list(licence_types))).select(
        "CRASH_ID"
    )
    triples = grouped_pair_count(
        [(vehicles.select("CRASH_ID", "VEH_MAKE_ID"), ["VEH_MAKE_ID"]),
         (speeding, []),
         (licensed, [])],
        ["CRASH_ID"],
        "OFFENCE_CNT",
    )
    return top_k(triples, count_desc_then_key("OFFENCE_CNT", "VEH_MAKE_ID"), k)


TOP_COLOURS_SQL = """
SELECT VEH_COLOR_ID, CAST(count(*) AS BIGINT) AS UNIT_CNT FROM units
GROUP BY VEH_COLOR_ID ORDER BY UNIT_CNT DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10
"""

TOP_OFFENCE_STATES_SQL = """
SELECT u.VEH_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS PAIR_CNT
FROM units u JOIN charges c ON u.CRASH_ID = c.CRASH_ID
GROUP BY u.VEH_LIC_STATE_ID ORDER BY PAIR_CNT DESC, u.VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 25
"""

TOP_SPEEDING_MAKES_SQL = f"""
WITH tc AS ({TOP_COLOURS_SQL}), ts AS ({TOP_OFFENCE_STATES_SQL})
SELECT u.VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS OFFENCE_CNT
FROM units u JOIN charges c ON u.CRASH_ID = c.CRASH_ID JOIN persons p ON u.CRASH_ID = p.CRASH_ID
WHERE contains(lower(c.CHARGE), 'speed')
  AND p.DRVR_LIC_TYPE_ID IN ({quoted_list(LICENSED_TYPES)})
  AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM tc)
  AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM ts)
GROUP BY u.VEH_MAKE_ID ORDER BY OFFENCE_CNT DESC, u.VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""


# --- Variants that pair each person or charge with their own vehicle --------------------------


def speeding_charges_by_make(
    charges: DataFrame,
    persons: DataFrame,
    units: DataFrame,
    offence_word: str = "speed",
    licence_types: Sequence[str] = LICENSED_TYPES,
) -> DataFrame:
    """Speeding charges per make of the charged, licensed person's own vehicle.

    Charges match persons on crash, unit and person number and units on
    crash and unit number; every matched combination counts once.
    """
    person_keys = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]
    unit_keys = ["CRASH_ID", "UNIT_NBR"]
    speeding = (
        charges.where(contains_any_case("CHARGE", offence_word) & F.col("CRASH_ID").isNotNull())
        .groupBy(*person_keys)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    licensed = (
        persons.where(F.col("DRVR_LIC_TYPE_ID").isin(list(licence_types)) & F.col("CRASH_ID").isNotNull())
        .groupBy(*person_keys)
        .agg(F.count(F.lit(1)).alias("_p"))
    )
    per_unit = (
        speeding.join(shuffled(licensed), person_keys, "inner")
        .groupBy(*unit_keys)
        .agg(F.sum(F.col("_c") * F.col("_p")).alias("_cp"))
    )
    vehicles = (
        units.where(F.col("CRASH_ID").isNotNull())
        .groupBy(*unit_keys, "VEH_MAKE_ID")
        .agg(F.count(F.lit(1)).alias("_u"))
    )
    return (
        per_unit.join(shuffled(vehicles), unit_keys, "inner")
        .groupBy("VEH_MAKE_ID")
        .agg(F.sum(F.col("_cp") * F.col("_u")).cast("bigint").alias("CHARGE_CNT"))
    )


SPEEDING_CHARGES_BY_MAKE_SQL = f"""
SELECT u.VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS CHARGE_CNT
FROM charges c
JOIN persons p ON c.CRASH_ID = p.CRASH_ID AND c.UNIT_NBR = p.UNIT_NBR AND c.PRSN_NBR = p.PRSN_NBR
JOIN units u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
WHERE contains(lower(c.CHARGE), 'speed') AND p.DRVR_LIC_TYPE_ID IN ({quoted_list(LICENSED_TYPES)})
GROUP BY u.VEH_MAKE_ID
"""


def female_crashes_by_licence_state(persons: DataFrame, gender: str = "FEMALE") -> DataFrame:
    """Per licence state, the distinct crashes with at least one ``gender`` person."""
    return (
        persons.where((F.col("PRSN_GNDR_ID") == gender) & F.col("CRASH_ID").isNotNull())
        .select("DRVR_LIC_STATE_ID", "CRASH_ID")
        .distinct()
        .groupBy("DRVR_LIC_STATE_ID")
        .agg(F.count(F.lit(1)).alias("CRASH_CNT"))
    )


FEMALE_CRASHES_BY_LICENCE_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS CRASH_CNT
FROM persons WHERE PRSN_GNDR_ID = 'FEMALE' AND CRASH_ID IS NOT NULL
GROUP BY DRVR_LIC_STATE_ID
"""
