"""Grouped counts, rates and rollups over typed crash tables.

Every join here is on crash keys and every table is first reduced to one
row per key (and grouping value) before it is joined, so a crash with
many units, persons or charges adds rows, not pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collision_analytics.functions.clock import clock_hour
from collision_analytics.functions.text import normalized_text
from collision_analytics.operators.counting import grouped_pair_count
from collision_analytics.operators.joins import having_match, shuffled
from collision_analytics.plans.analyses import LIABILITY_INSURANCE, TWO_WHEELER_BODY_STYLES
from collision_analytics.plans.sql_text import dec, num, quoted_list

# Injury severities that count as injured (not killed, not uninjured).
INJURED_SEVERITIES = ("POSSIBLE INJURY", "NON-INCAPACITATING INJURY", "INCAPACITATING INJURY")
# Injury severities from worst to least severe.
SEVERITY_ORDER = (
    "KILLED",
    "INCAPACITATING INJURY",
    "NON-INCAPACITATING INJURY",
    "POSSIBLE INJURY",
    "NOT INJURED",
)
# Damage severity texts and their levels.
DAMAGE_LEVELS = {
    "NO DAMAGE": 0,
    "DAMAGED 1 MINIMUM": 1,
    "DAMAGED 2": 2,
    "DAMAGED 3": 3,
    "DAMAGED 4": 4,
    "DAMAGED 5": 5,
    "DAMAGED 6": 6,
    "DAMAGED 7 HIGHEST": 7,
}
# The four commonest passenger body styles, as pivot columns.
BODY_STYLE_COLUMNS = {
    "CAR_4DOOR_CNT": "PASSENGER CAR, 4-DOOR",
    "SUV_CNT": "SPORT UTILITY VEHICLE",
    "PICKUP_CNT": "PICKUP",
    "CAR_2DOOR_CNT": "PASSENGER CAR, 2-DOOR",
}
COMMERCIAL_LICENCE = "COMMERCIAL DRIVER LIC."
# Restriction values that mean "no restriction".
NO_RESTRICTION = ("NONE", "NA", "UNKNOWN")
BAC_LIMIT = 0.08


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _rows() -> Column:
    return F.count(F.lit(1))


def _is_injured() -> Column:
    return F.col("PRSN_INJRY_SEV_ID").isin(list(INJURED_SEVERITIES))


def _is_killed() -> Column:
    return F.col("PRSN_INJRY_SEV_ID") == "KILLED"


# --- per crash -------------------------------------------------------------------------------


def crash_summary(
    units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame
) -> DataFrame:
    """One row per crash that has a unit: counts of its rows in each table,
    summed injuries and deaths of its units.

    Each table is aggregated per crash first; the per-crash aggregates are
    joined on the crash id, sharing one hash partitioning.
    """
    base = (
        units.where(F.col("CRASH_ID").isNotNull())
        .groupBy("CRASH_ID")
        .agg(
            _rows().alias("UNIT_CNT"),
            F.sum("TOT_INJRY_CNT").cast("bigint").alias("INJURY_CNT"),
            F.sum("DEATH_CNT").cast("bigint").alias("DEATH_CNT"),
        )
    )
    out = base
    for df, name in ((persons, "PERSON_CNT"), (charges, "CHARGE_CNT"), (damages, "DAMAGE_CNT")):
        per_crash = df.where(F.col("CRASH_ID").isNotNull()).groupBy("CRASH_ID").agg(_rows().alias(name))
        out = out.join(shuffled(per_crash), ["CRASH_ID"], "left")
    return out.select(
        "CRASH_ID",
        "UNIT_CNT",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("PERSON_CNT", "CHARGE_CNT", "DAMAGE_CNT")],
        "INJURY_CNT",
        "DEATH_CNT",
    )


CRASH_SUMMARY_SQL = f"""
WITH u AS (SELECT CRASH_ID, count(*) AS UNIT_CNT, sum({num('TOT_INJRY_CNT')}) AS INJURY_CNT,
                  sum({num('DEATH_CNT')}) AS DEATH_CNT FROM units WHERE CRASH_ID IS NOT NULL GROUP BY CRASH_ID),
p AS (SELECT CRASH_ID, count(*) AS n FROM persons GROUP BY CRASH_ID),
c AS (SELECT CRASH_ID, count(*) AS n FROM charges GROUP BY CRASH_ID),
d AS (SELECT CRASH_ID, count(*) AS n FROM damages GROUP BY CRASH_ID)
SELECT u.CRASH_ID, CAST(u.UNIT_CNT AS BIGINT) AS UNIT_CNT, CAST(coalesce(p.n, 0) AS BIGINT) AS PERSON_CNT,
       CAST(coalesce(c.n, 0) AS BIGINT) AS CHARGE_CNT, CAST(coalesce(d.n, 0) AS BIGINT) AS DAMAGE_CNT,
       CAST(u.INJURY_CNT AS BIGINT) AS INJURY_CNT, CAST(u.DEATH_CNT AS BIGINT) AS DEATH_CNT
FROM u LEFT JOIN p ON u.CRASH_ID = p.CRASH_ID LEFT JOIN c ON u.CRASH_ID = c.CRASH_ID
LEFT JOIN d ON u.CRASH_ID = d.CRASH_ID
"""


def crash_severity_classes(persons: DataFrame) -> DataFrame:
    """Crashes per worst injury severity of any of their persons (UNKNOWN when none)."""
    level = F.lit(None).cast("int")
    for i, sev in reversed(list(enumerate(SEVERITY_ORDER))):
        level = F.when(F.col("PRSN_INJRY_SEV_ID") == sev, F.lit(i)).otherwise(level)
    worst = (
        persons.where(F.col("CRASH_ID").isNotNull())
        .groupBy("CRASH_ID")
        .agg(F.min(level).alias("_level"))
    )
    names = F.array(*[F.lit(s) for s in SEVERITY_ORDER])
    cls = F.coalesce(F.get(names, F.col("_level")), F.lit("UNKNOWN"))
    return worst.groupBy(cls.alias("SEVERITY_CLASS")).agg(_rows().alias("CRASH_CNT"))


CRASH_SEVERITY_CLASSES_SQL = f"""
SELECT coalesce(['KILLED', 'INCAPACITATING INJURY', 'NON-INCAPACITATING INJURY', 'POSSIBLE INJURY', 'NOT INJURED'][lvl + 1], 'UNKNOWN') AS SEVERITY_CLASS,
       CAST(count(*) AS BIGINT) AS CRASH_CNT
FROM (SELECT CRASH_ID, min(CASE PRSN_INJRY_SEV_ID WHEN 'KILLED' THEN 0 WHEN 'INCAPACITATING INJURY' THEN 1
        WHEN 'NON-INCAPACITATING INJURY' THEN 2 WHEN 'POSSIBLE INJURY' THEN 3 WHEN 'NOT INJURED' THEN 4 END) AS lvl
      FROM persons WHERE CRASH_ID IS NOT NULL GROUP BY CRASH_ID) t
GROUP BY 1
"""


def units_per_crash_histogram(units: DataFrame) -> DataFrame:
    """Crashes by their number of distinct unit numbers."""
    per_crash = (
        units.where(F.col("CRASH_ID").isNotNull())
        .select("CRASH_ID", "UNIT_NBR")
        .distinct()
        .groupBy("CRASH_ID")
        .agg(_rows().alias("UNIT_CNT"))
    )
    return per_crash.groupBy("UNIT_CNT").agg(_rows().alias("CRASH_CNT"))


UNITS_PER_CRASH_HISTOGRAM_SQL = """
SELECT UNIT_CNT, CAST(count(*) AS BIGINT) AS CRASH_CNT
FROM (SELECT CRASH_ID, CAST(count(DISTINCT UNIT_NBR) AS BIGINT) AS UNIT_CNT FROM units
      WHERE CRASH_ID IS NOT NULL GROUP BY CRASH_ID) t
GROUP BY UNIT_CNT
"""


# --- per body style, make or state of units ----------------------------------------------------


def fatal_crashes_by_body_style(units: DataFrame) -> DataFrame:
    """Per body style of units reporting deaths: distinct crashes and summed deaths."""
    return (
        units.where(F.col("DEATH_CNT") > 0)
        .groupBy("VEH_BODY_STYL_ID")
        .agg(
            F.count_distinct("CRASH_ID").alias("CRASH_CNT"),
            F.sum("DEATH_CNT").cast("bigint").alias("DEATH_SUM"),
        )
    )


FATAL_CRASHES_BY_BODY_STYLE_SQL = f"""
SELECT VEH_BODY_STYL_ID, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS CRASH_CNT,
       CAST(sum({num('DEATH_CNT')}) AS BIGINT) AS DEATH_SUM
FROM units WHERE {num('DEATH_CNT')} > 0 GROUP BY VEH_BODY_STYL_ID
"""


def hit_and_run_by_body_style(units: DataFrame) -> DataFrame:
    """Per body style: hit-and-run units and their distinct crashes."""
    return (
        units.where(F.col("VEH_HNR_FL") == "Y")
        .groupBy("VEH_BODY_STYL_ID")
        .agg(_rows().alias("UNIT_CNT"), F.count_distinct("CRASH_ID").alias("CRASH_CNT"))
    )


HIT_AND_RUN_BY_BODY_STYLE_SQL = """
SELECT VEH_BODY_STYL_ID, CAST(count(*) AS BIGINT) AS UNIT_CNT, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS CRASH_CNT
FROM units WHERE VEH_HNR_FL = 'Y' GROUP BY VEH_BODY_STYL_ID
"""


def insurance_share_by_body_style(units: DataFrame) -> DataFrame:
    """Per body style: units, units with liability insurance and their share."""
    insured = F.col("FIN_RESP_TYPE_ID").isin(list(LIABILITY_INSURANCE))
    return (
        units.groupBy("VEH_BODY_STYL_ID")
        .agg(_rows().alias("UNIT_CNT"), _count_if(insured).alias("INSURED_CNT"))
        .withColumn("INSURED_SHARE", F.col("INSURED_CNT") / F.col("UNIT_CNT"))
    )


INSURANCE_SHARE_BY_BODY_STYLE_SQL = f"""
SELECT VEH_BODY_STYL_ID, CAST(count(*) AS BIGINT) AS UNIT_CNT,
       CAST(count(*) FILTER (WHERE FIN_RESP_TYPE_ID IN ({quoted_list(LIABILITY_INSURANCE)})) AS BIGINT) AS INSURED_CNT,
       count(*) FILTER (WHERE FIN_RESP_TYPE_ID IN ({quoted_list(LIABILITY_INSURANCE)})) / count(*) AS INSURED_SHARE
FROM units GROUP BY VEH_BODY_STYL_ID
"""


def damage_level_distribution(units: DataFrame) -> DataFrame:
    """Units per highest damage level over both damage areas (NULL when neither has one)."""
    levels = F.create_map(*[x for k, v in DAMAGE_LEVELS.items() for x in (F.lit(k), F.lit(v))])
    lvl1 = F.try_element_at(levels, F.col("VEH_DMAG_SCL_1_ID"))
    lvl2 = F.try_element_at(levels, F.col("VEH_DMAG_SCL_2_ID"))
    return units.groupBy(F.greatest(lvl1, lvl2).cast("int").alias("DAMAGE_LEVEL")).agg(
        _rows().alias("UNIT_CNT")
    )


def _damage_level_sql(c: str) -> str:
    cases = " ".join(f"WHEN '{k}' THEN {v}" for k, v in DAMAGE_LEVELS.items())
    return f"CASE {c} {cases} END"


DAMAGE_LEVEL_DISTRIBUTION_SQL = f"""
SELECT CAST(greatest({_damage_level_sql('VEH_DMAG_SCL_1_ID')}, {_damage_level_sql('VEH_DMAG_SCL_2_ID')}) AS INTEGER) AS DAMAGE_LEVEL,
       CAST(count(*) AS BIGINT) AS UNIT_CNT
FROM units GROUP BY 1
"""


def contributing_factor_ranking(units: DataFrame) -> DataFrame:
    """Factors ranked by the units naming them in any of the three factor columns."""
    factors = F.array_distinct(
        F.filter(
            F.array("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID"),
            lambda f: f.isNotNull() & (f != "NA"),
        )
    )
    counts = (
        units.select(F.explode(factors).alias("FACTOR"))
        .groupBy("FACTOR")
        .agg(_rows().alias("UNIT_CNT"))
    )
    # One row per factor, a bounded code list, meets in one partition for the rank.
    return counts.withColumn("RANK", F.rank().over(Window.orderBy(F.col("UNIT_CNT").desc())))


CONTRIBUTING_FACTOR_RANKING_SQL = """
WITH f AS (
  SELECT FACTOR, CAST(count(*) AS BIGINT) AS UNIT_CNT FROM (
    SELECT DISTINCT rid, FACTOR FROM (
      SELECT row_number() OVER () AS rid, CONTRIB_FACTR_1_ID AS a, CONTRIB_FACTR_2_ID AS b, CONTRIB_FACTR_P1_ID AS c FROM units) r,
      LATERAL (SELECT unnest([a, b, c]) AS FACTOR) x
    WHERE FACTOR IS NOT NULL AND FACTOR <> 'NA') t
  GROUP BY FACTOR)
SELECT FACTOR, UNIT_CNT, CAST(rank() OVER (ORDER BY UNIT_CNT DESC) AS INTEGER) AS RANK FROM f
"""


def injury_rollup_state_body(units: DataFrame) -> DataFrame:
    """Summed injuries and units by registration state and body style, with state
    subtotals (LEVEL 1) and a grand total (LEVEL 0)."""
    gid = F.grouping_id("VEH_LIC_STATE_ID", "VEH_BODY_STYL_ID")
    return (
        units.rollup("VEH_LIC_STATE_ID", "VEH_BODY_STYL_ID")
        .agg(
            gid.alias("_gid"),
            F.sum("TOT_INJRY_CNT").cast("bigint").alias("INJURY_CNT"),
            _rows().alias("UNIT_CNT"),
        )
        .select(
            F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int").alias("LEVEL"),
            "VEH_LIC_STATE_ID",
            "VEH_BODY_STYL_ID",
            "INJURY_CNT",
            "UNIT_CNT",
        )
    )


INJURY_ROLLUP_STATE_BODY_SQL = f"""
SELECT CAST(CASE grouping(VEH_LIC_STATE_ID, VEH_BODY_STYL_ID) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS LEVEL,
       VEH_LIC_STATE_ID, VEH_BODY_STYL_ID,
       CAST(sum({num('TOT_INJRY_CNT')}) AS BIGINT) AS INJURY_CNT, CAST(count(*) AS BIGINT) AS UNIT_CNT
FROM units GROUP BY ROLLUP (VEH_LIC_STATE_ID, VEH_BODY_STYL_ID)
"""


def make_body_style_matrix(units: DataFrame) -> DataFrame:
    """Per make: unit counts in the four commonest passenger body styles and all others."""
    known = F.col("VEH_BODY_STYL_ID").isin(list(BODY_STYLE_COLUMNS.values()))
    return units.groupBy("VEH_MAKE_ID").agg(
        *[_count_if(F.col("VEH_BODY_STYL_ID") == v).alias(k) for k, v in BODY_STYLE_COLUMNS.items()],
        _count_if(~F.coalesce(known, F.lit(False))).alias("OTHER_CNT"),
    )


MAKE_BODY_STYLE_MATRIX_SQL = (
    "SELECT VEH_MAKE_ID, "
    + ", ".join(
        f"CAST(count(*) FILTER (WHERE VEH_BODY_STYL_ID = '{v}') AS BIGINT) AS {k}"
        for k, v in BODY_STYLE_COLUMNS.items()
    )
    + f", CAST(count(*) FILTER (WHERE VEH_BODY_STYL_ID IS NULL OR VEH_BODY_STYL_ID NOT IN ({quoted_list(list(BODY_STYLE_COLUMNS.values()))})) AS BIGINT) AS OTHER_CNT"
    + " FROM units GROUP BY VEH_MAKE_ID"
)


# --- persons -------------------------------------------------------------------------------------


def _outcomes_by(persons: DataFrame, column: str) -> DataFrame:
    return persons.groupBy(column).agg(
        _rows().alias("PERSON_CNT"),
        _count_if(_is_injured()).alias("INJURED_CNT"),
        _count_if(_is_killed()).alias("KILLED_CNT"),
    )


def restraint_injury_outcomes(persons: DataFrame) -> DataFrame:
    """Per restraint use: persons, injured persons and killed persons."""
    return _outcomes_by(persons, "PRSN_REST_ID")


RESTRAINT_INJURY_OUTCOMES_SQL = f"""
SELECT PRSN_REST_ID, CAST(count(*) AS BIGINT) AS PERSON_CNT,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID IN ({quoted_list(INJURED_SEVERITIES)})) AS BIGINT) AS INJURED_CNT,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS BIGINT) AS KILLED_CNT
FROM persons GROUP BY PRSN_REST_ID
"""


def age_band_injury_rates(persons: DataFrame) -> DataFrame:
    """Per ten-year age band (ages 0 to 120): persons, injured, killed and death rate."""
    band = (F.floor(F.col("PRSN_AGE") / 10) * 10).cast("int")
    return (
        persons.where(F.col("PRSN_AGE").between(0, 120))
        .groupBy(band.alias("AGE_BAND"))
        .agg(
            _rows().alias("PERSON_CNT"),
            _count_if(_is_injured()).alias("INJURED_CNT"),
            _count_if(_is_killed()).alias("KILLED_CNT"),
        )
        .withColumn("KILLED_RATE", F.col("KILLED_CNT") / F.col("PERSON_CNT"))
    )


AGE_BAND_INJURY_RATES_SQL = f"""
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS AGE_BAND, CAST(count(*) AS BIGINT) AS PERSON_CNT,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID IN ({quoted_list(INJURED_SEVERITIES)})) AS BIGINT) AS INJURED_CNT,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS BIGINT) AS KILLED_CNT,
       count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') / count(*) AS KILLED_RATE
FROM (SELECT *, {num('PRSN_AGE')} AS age FROM persons) p WHERE age BETWEEN 0 AND 120 GROUP BY 1
"""


def over_limit_bac_by_state(persons: DataFrame, limit: float = BAC_LIMIT) -> DataFrame:
    """Per licence state: persons with a blood alcohol result at or above ``limit``."""
    return (
        persons.where(F.col("PRSN_BAC_TEST_RSLT") >= limit)
        .groupBy("DRVR_LIC_STATE_ID")
        .agg(_rows().alias("PERSON_CNT"), F.max("PRSN_BAC_TEST_RSLT").alias("MAX_BAC"))
    )


OVER_LIMIT_BAC_BY_STATE_SQL = f"""
SELECT DRVR_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS PERSON_CNT, max(bac) AS MAX_BAC
FROM (SELECT *, {dec('PRSN_BAC_TEST_RSLT')} AS bac FROM persons) p WHERE bac >= 0.08
GROUP BY DRVR_LIC_STATE_ID
"""


def death_hour_distribution(persons: DataFrame, raw_time: str = "PRSN_DEATH_TIME") -> DataFrame:
    """Persons per hour of death read from ``H:MM`` / ``HH:MM`` clock text.

    Reads the raw text column: the typed load keeps only full timestamps.
    """
    hour = clock_hour(raw_time)
    return (
        persons.select(hour.alias("DEATH_HOUR"))
        .where(F.col("DEATH_HOUR").isNotNull())
        .groupBy("DEATH_HOUR")
        .agg(_rows().alias("DEATH_CNT"))
    )


DEATH_HOUR_DISTRIBUTION_SQL = """
SELECT h AS DEATH_HOUR, CAST(count(*) AS BIGINT) AS DEATH_CNT FROM (
  SELECT TRY_CAST(regexp_extract(PRSN_DEATH_TIME, '^[ \t]*([0-9]{1,2}):[0-5][0-9][ \t]*$', 1) AS INTEGER) AS h FROM persons) t
WHERE h BETWEEN 0 AND 23 GROUP BY h
"""


def driver_zip_crash_counts(persons: DataFrame) -> DataFrame:
    """Per driver ZIP: distinct crashes and person rows (non-NULL crash id)."""
    return (
        persons.where(F.col("CRASH_ID").isNotNull())
        .groupBy("DRVR_ZIP")
        .agg(F.count_distinct("CRASH_ID").alias("CRASH_CNT"), _rows().alias("PERSON_CNT"))
    )


DRIVER_ZIP_CRASH_COUNTS_SQL = """
SELECT DRVR_ZIP, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS CRASH_CNT, CAST(count(*) AS BIGINT) AS PERSON_CNT
FROM persons WHERE CRASH_ID IS NOT NULL GROUP BY DRVR_ZIP
"""


def drug_positive_categories(persons: DataFrame) -> DataFrame:
    """Per drug category of persons with a positive drug result: persons and crashes."""
    return (
        persons.where(F.col("PRSN_DRG_RSLT_ID") == "Positive")
        .groupBy("DRVR_DRG_CAT_1_ID")
        .agg(_rows().alias("PERSON_CNT"), F.count_distinct("CRASH_ID").alias("CRASH_CNT"))
    )


DRUG_POSITIVE_CATEGORIES_SQL = """
SELECT DRVR_DRG_CAT_1_ID, CAST(count(*) AS BIGINT) AS PERSON_CNT, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS CRASH_CNT
FROM persons WHERE PRSN_DRG_RSLT_ID = 'Positive' GROUP BY DRVR_DRG_CAT_1_ID
"""


def ejection_fatality_rates(persons: DataFrame) -> DataFrame:
    """Per ejection status: persons, killed persons and death rate."""
    return (
        persons.groupBy("PRSN_EJCT_ID")
        .agg(_rows().alias("PERSON_CNT"), _count_if(_is_killed()).alias("KILLED_CNT"))
        .withColumn("KILLED_RATE", F.col("KILLED_CNT") / F.col("PERSON_CNT"))
    )


EJECTION_FATALITY_RATES_SQL = """
SELECT PRSN_EJCT_ID, CAST(count(*) AS BIGINT) AS PERSON_CNT,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS BIGINT) AS KILLED_CNT,
       count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') / count(*) AS KILLED_RATE
FROM persons GROUP BY PRSN_EJCT_ID
"""


# --- persons with their own vehicles, licences and charges --------------------------------------


def motorcyclist_helmet_outcomes(
    persons: DataFrame, units: DataFrame, body_styles: Sequence[str] = TWO_WHEELER_BODY_STYLES
) -> DataFrame:
    """Per helmet use: persons paired with their own motorcycle unit, and those killed."""
    keys = ["CRASH_ID", "UNIT_NBR"]
    bikes = (
        units.where(F.col("VEH_BODY_STYL_ID").isin(list(body_styles)) & F.col("CRASH_ID").isNotNull())
        .groupBy(*keys)
        .agg(_rows().alias("_u"))
    )
    riders = (
        persons.where(F.col("CRASH_ID").isNotNull())
        .groupBy(*keys, "PRSN_HELMET_ID")
        .agg(_rows().alias("_p"), _count_if(_is_killed()).alias("_k"))
    )
    return (
        riders.join(shuffled(bikes), keys, "inner")
        .groupBy("PRSN_HELMET_ID")
        .agg(
            F.sum(F.col("_p") * F.col("_u")).cast("bigint").alias("PERSON_CNT"),
            F.sum(F.col("_k") * F.col("_u")).cast("bigint").alias("KILLED_CNT"),
        )
    )


MOTORCYCLIST_HELMET_OUTCOMES_SQL = f"""
SELECT p.PRSN_HELMET_ID, CAST(count(*) AS BIGINT) AS PERSON_CNT,
       CAST(count(*) FILTER (WHERE p.PRSN_INJRY_SEV_ID = 'KILLED') AS BIGINT) AS KILLED_CNT
FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE u.VEH_BODY_STYL_ID IN ({quoted_list(TWO_WHEELER_BODY_STYLES)})
GROUP BY p.PRSN_HELMET_ID
"""


def licence_registration_state_mismatch(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Person-own-vehicle pairs per (licence state, registration state) where they differ."""
    keys = ["CRASH_ID", "UNIT_NBR"]

    def known(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != "NA")

    people = persons.where(known("DRVR_LIC_STATE_ID")).select(*keys, "DRVR_LIC_STATE_ID")
    vehicles = units.where(known("VEH_LIC_STATE_ID")).select(*keys, "VEH_LIC_STATE_ID")
    pairs = grouped_pair_count(
        [(people, ["DRVR_LIC_STATE_ID"]), (vehicles, ["VEH_LIC_STATE_ID"])], keys, "PAIR_CNT"
    )
    return pairs.where(F.col("DRVR_LIC_STATE_ID") != F.col("VEH_LIC_STATE_ID"))


LICENCE_REGISTRATION_STATE_MISMATCH_SQL = """
SELECT p.DRVR_LIC_STATE_ID, u.VEH_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS PAIR_CNT
FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE p.DRVR_LIC_STATE_ID <> 'NA' AND u.VEH_LIC_STATE_ID <> 'NA' AND p.DRVR_LIC_STATE_ID <> u.VEH_LIC_STATE_ID
GROUP BY p.DRVR_LIC_STATE_ID, u.VEH_LIC_STATE_ID
"""


def commercial_driver_endorsements(persons: DataFrame, endorsements: DataFrame) -> DataFrame:
    """Per endorsement value: distinct units whose driver holds a commercial licence."""
    keys = ["CRASH_ID", "UNIT_NBR"]
    commercial = persons.where(F.col("DRVR_LIC_TYPE_ID") == COMMERCIAL_LICENCE)
    held = endorsements.where(F.col("CRASH_ID").isNotNull()).select(*keys, "DRVR_LIC_ENDORS_ID").distinct()
    return (
        having_match(held, commercial, keys)
        .groupBy("DRVR_LIC_ENDORS_ID")
        .agg(_rows().alias("UNIT_CNT"))
    )


COMMERCIAL_DRIVER_ENDORSEMENTS_SQL = """
SELECT e.DRVR_LIC_ENDORS_ID, CAST(count(DISTINCT (e.CRASH_ID, e.UNIT_NBR)) AS BIGINT) AS UNIT_CNT
FROM endorsements e
WHERE e.CRASH_ID IS NOT NULL AND EXISTS (
  SELECT 1 FROM persons p WHERE p.CRASH_ID = e.CRASH_ID AND p.UNIT_NBR = e.UNIT_NBR
    AND p.DRVR_LIC_TYPE_ID = 'COMMERCIAL DRIVER LIC.')
GROUP BY e.DRVR_LIC_ENDORS_ID
"""


def restricted_drivers_charged(restrictions: DataFrame, charges: DataFrame) -> DataFrame:
    """Per licence restriction: charged units holding it and the charges against them."""
    keys = ["CRASH_ID", "UNIT_NBR"]
    held = (
        restrictions.where(
            F.col("CRASH_ID").isNotNull() & ~F.col("DRVR_LIC_RESTRIC_ID").isin(list(NO_RESTRICTION))
        )
        .select(*keys, "DRVR_LIC_RESTRIC_ID")
        .distinct()
    )
    charged = charges.where(F.col("CRASH_ID").isNotNull()).groupBy(*keys).agg(_rows().alias("_c"))
    return (
        held.join(shuffled(charged), keys, "inner")
        .groupBy("DRVR_LIC_RESTRIC_ID")
        .agg(_rows().alias("CHARGED_UNIT_CNT"), F.sum("_c").cast("bigint").alias("CHARGE_CNT"))
    )


RESTRICTED_DRIVERS_CHARGED_SQL = f"""
WITH r AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_RESTRIC_ID FROM restrictions
           WHERE CRASH_ID IS NOT NULL AND DRVR_LIC_RESTRIC_ID NOT IN ({quoted_list(NO_RESTRICTION)})),
c AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS n FROM charges GROUP BY CRASH_ID, UNIT_NBR)
SELECT r.DRVR_LIC_RESTRIC_ID, CAST(count(*) AS BIGINT) AS CHARGED_UNIT_CNT, CAST(sum(c.n) AS BIGINT) AS CHARGE_CNT
FROM r JOIN c ON r.CRASH_ID = c.CRASH_ID AND r.UNIT_NBR = c.UNIT_NBR
GROUP BY r.DRVR_LIC_RESTRIC_ID
"""


def licence_type_charge_rates(persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Per licence type: persons, persons with any charge, and their share."""
    keys = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]
    charged_keys = (
        charges.where(F.col("CRASH_ID").isNotNull()).select(*keys).distinct()
        .withColumn("_charged", F.lit(True))
    )
    per_person = persons.groupBy(*keys, "DRVR_LIC_TYPE_ID").agg(_rows().alias("_n"))
    return (
        per_person.join(shuffled(charged_keys), keys, "left")
        .groupBy("DRVR_LIC_TYPE_ID")
        .agg(
            F.sum("_n").cast("bigint").alias("PERSON_CNT"),
            F.coalesce(F.sum(F.when(F.col("_charged"), F.col("_n"))), F.lit(0)).cast("bigint").alias("CHARGED_CNT"),
        )
        .withColumn("CHARGED_SHARE", F.col("CHARGED_CNT") / F.col("PERSON_CNT"))
    )


LICENCE_TYPE_CHARGE_RATES_SQL = """
SELECT DRVR_LIC_TYPE_ID, CAST(count(*) AS BIGINT) AS PERSON_CNT,
       CAST(count(*) FILTER (WHERE charged) AS BIGINT) AS CHARGED_CNT,
       count(*) FILTER (WHERE charged) / count(*) AS CHARGED_SHARE
FROM (SELECT p.DRVR_LIC_TYPE_ID, EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = p.CRASH_ID
        AND c.UNIT_NBR = p.UNIT_NBR AND c.PRSN_NBR = p.PRSN_NBR) AS charged FROM persons p) t
GROUP BY DRVR_LIC_TYPE_ID
"""


# --- charges and damages text -------------------------------------------------------------------


def multi_charge_citations(charges: DataFrame) -> DataFrame:
    """Citation numbers covering two or more charges, with distinct charge texts and persons."""
    person = F.struct("CRASH_ID", "UNIT_NBR", "PRSN_NBR")
    return (
        charges.where(F.col("CITATION_NBR").isNotNull() & (F.col("CITATION_NBR") != "NA"))
        .groupBy("CITATION_NBR")
        .agg(
            _rows().alias("CHARGE_CNT"),
            F.count_distinct("CHARGE").alias("DISTINCT_CHARGE_CNT"),
            F.count_distinct(person).alias("PERSON_CNT"),
        )
        .where(F.col("CHARGE_CNT") >= 2)
    )


MULTI_CHARGE_CITATIONS_SQL = """
SELECT CITATION_NBR, CAST(count(*) AS BIGINT) AS CHARGE_CNT, CAST(count(DISTINCT CHARGE) AS BIGINT) AS DISTINCT_CHARGE_CNT,
       CAST(count(DISTINCT {'c': CRASH_ID, 'u': UNIT_NBR, 'p': PRSN_NBR}) AS BIGINT) AS PERSON_CNT
FROM charges WHERE CITATION_NBR <> 'NA' GROUP BY CITATION_NBR HAVING count(*) >= 2
"""


def charge_text_variants(charges: DataFrame) -> DataFrame:
    """Charges grouped by text folded for case and white space, with raw variant counts.

    The NULL group (no text, or only white space) has no variants.
    """
    return (
        charges.groupBy(normalized_text("CHARGE").alias("CHARGE_NORM"))
        .agg(_rows().alias("CHARGE_CNT"), F.count_distinct("CHARGE").alias("_variants"))
        .select(
            "CHARGE_NORM",
            "CHARGE_CNT",
            F.when(F.col("CHARGE_NORM").isNull(), F.lit(0).cast("bigint"))
            .otherwise(F.col("_variants"))
            .alias("VARIANT_CNT"),
        )
    )


def damaged_property_counts(damages: DataFrame) -> DataFrame:
    """Damage items and distinct crashes per property description folded for case and blanks."""
    return (
        damages.groupBy(normalized_text("DAMAGED_PROPERTY").alias("PROPERTY_NORM"))
        .agg(_rows().alias("ITEM_CNT"), F.count_distinct("CRASH_ID").alias("CRASH_CNT"))
    )


_NORM_SQL = "nullif(upper(trim(regexp_replace({c}, '\\s+', ' ', 'g'))), '')"

CHARGE_TEXT_VARIANTS_SQL = f"""
SELECT {_NORM_SQL.format(c='CHARGE')} AS CHARGE_NORM, CAST(count(*) AS BIGINT) AS CHARGE_CNT,
       CAST(CASE WHEN {_NORM_SQL.format(c='CHARGE')} IS NULL THEN 0 ELSE count(DISTINCT CHARGE) END AS BIGINT) AS VARIANT_CNT
FROM charges GROUP BY 1
"""

DAMAGED_PROPERTY_COUNTS_SQL = f"""
SELECT {_NORM_SQL.format(c='DAMAGED_PROPERTY')} AS PROPERTY_NORM, CAST(count(*) AS BIGINT) AS ITEM_CNT,
       CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS CRASH_CNT
FROM damages GROUP BY 1
"""


# --- further views of the same records -----------------------------------------------------------

PLACEHOLDER_VIN = "1ZZZZ00000A000000"
INJURIES = ("KILLED", "INCAPACITATING INJURY", "NON-INCAPACITATING INJURY", "POSSIBLE INJURY", "NOT INJURED")
"""Injury severities, worst first."""
OFFENCES = {
    "SPEEDING": ("speed",),
    "INTOXICATION": ("intoxicat", "alcohol", "dwi"),
    "LICENCE": ("license",),
    "INSURANCE": ("insurance", "financial responsibility"),
}
"""Offence groups by what a charge's text contains; the first that fits counts."""


def charge_outcome_by_injury(charges: DataFrame, persons: DataFrame) -> DataFrame:
    """Charges per offence group and worst injury in the crash, and their share of the group.

    Persons reduce to one row per crash and charges to one per crash and
    offence group before the join, so a busy crash is a single row on both
    sides.  Charges without a crash id have no known injury and skip the join.
    """
    text = F.lower("CHARGE")
    group = F.when(F.coalesce(normalized_text("CHARGE"), F.lit("NA")) == "NA", "UNKNOWN")
    fits = F.lit(None).cast("string")
    for name, parts in reversed(OFFENCES.items()):
        found = F.lit(False)
        for part in parts:
            found = found | text.contains(part)
        fits = F.when(found, name).otherwise(fits)
    counted = charges.select("CRASH_ID", F.coalesce(fits, group, F.lit("OTHER")).alias("OFFENCE_GROUP"))
    counted = counted.groupBy("CRASH_ID", "OFFENCE_GROUP").agg(_rows().alias("_c"))
    rank = F.array_position(F.array(*map(F.lit, INJURIES)), F.col("PRSN_INJRY_SEV_ID"))
    worst = (
        persons.where(F.col("CRASH_ID").isNotNull() & F.col("PRSN_INJRY_SEV_ID").isin(*INJURIES))
        .groupBy("CRASH_ID")
        .agg(F.min(rank).cast("int").alias("_rank"))
    )
    known = counted.where(F.col("CRASH_ID").isNotNull()).join(shuffled(worst), "CRASH_ID", "left")
    unknown = counted.where(F.col("CRASH_ID").isNull()).withColumn("_rank", F.lit(None).cast("int"))
    injury = F.coalesce(F.get(F.array(*map(F.lit, INJURIES)), F.col("_rank") - 1), F.lit("UNKNOWN"))
    per_pair = (
        known.unionByName(unknown)
        .groupBy("OFFENCE_GROUP", injury.alias("WORST_INJURY"))
        .agg(F.sum("_c").cast("bigint").alias("CHARGE_CNT"))
    )
    total = F.sum("CHARGE_CNT").over(Window.partitionBy("OFFENCE_GROUP"))
    return per_pair.withColumn("CHARGE_SHARE", F.col("CHARGE_CNT") / total)


_OFFENCE_SQL = " ".join(
    f"WHEN {' OR '.join(f'contains(lower(CHARGE), {part!r})' for part in parts)} THEN '{name}'"
    for name, parts in OFFENCES.items()
)
CHARGE_OUTCOME_BY_INJURY_SQL = f"""
WITH worst AS (
  SELECT CRASH_ID, min(list_position({list(INJURIES)}, PRSN_INJRY_SEV_ID)) AS r FROM persons
  WHERE PRSN_INJRY_SEV_ID IN {INJURIES} GROUP BY CRASH_ID
), grouped AS (
  SELECT CASE {_OFFENCE_SQL}
           WHEN CHARGE IS NULL OR upper(trim(CHARGE, ' \t\r\n')) IN ('', 'NA') THEN 'UNKNOWN' ELSE 'OTHER' END AS g,
         coalesce({list(INJURIES)}[r], 'UNKNOWN') AS w
  FROM charges LEFT JOIN worst USING (CRASH_ID)
)
SELECT g AS OFFENCE_GROUP, w AS WORST_INJURY, CAST(count(*) AS BIGINT) AS CHARGE_CNT,
       count(*) / sum(count(*)) OVER (PARTITION BY g) AS CHARGE_SHARE
FROM grouped GROUP BY g, w
"""


def repeat_charged_vins(
    units: DataFrame, charges: DataFrame, placeholder: str = PLACEHOLDER_VIN
) -> DataFrame:
    """Vehicles (VIN) whose own unit drew charges in two or more distinct crashes.

    ``placeholder`` stands for unknown VINs and is no vehicle.

    Charges attach to the unit by crash and unit number.  Charges are first
    counted per unit, units reduced to one row per (crash, unit, VIN), so that repeated rows don't count their charges again, and
    the reduced sides joined, so neither a busy crash nor a VIN carried by
    many units becomes a skewed join key.
    """
    keys = ["CRASH_ID", "UNIT_NBR"]
    charged = charges.where(F.col("CRASH_ID").isNotNull()).groupBy(*keys).agg(_rows().alias("_c"))
    vehicles = (
        units.where(F.col("CRASH_ID").isNotNull() & (F.col("VIN") != placeholder))
        .select(*keys, "VIN")
        .distinct()
    )
    return (
        vehicles.join(shuffled(charged), keys)
        .groupBy("VIN")
        .agg(
            F.count_distinct("CRASH_ID").alias("CRASH_CNT"),
            F.sum("_c").cast("bigint").alias("CHARGE_CNT"),
        )
        .where(F.col("CRASH_CNT") >= 2)
    )


REPEAT_CHARGED_VINS_SQL = f"""
SELECT u.VIN, CAST(count(DISTINCT u.CRASH_ID) AS BIGINT) AS CRASH_CNT, CAST(count(*) AS BIGINT) AS CHARGE_CNT
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, VIN FROM units) u JOIN charges c ON u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR
WHERE u.VIN <> '{PLACEHOLDER_VIN}'
GROUP BY u.VIN HAVING count(DISTINCT u.CRASH_ID) >= 2
"""


def severe_crash_owner_zips(units: DataFrame, top: int = 3) -> DataFrame:
    """Per registration state, the owner ZIPs with the most crashes involving an injury or
    death on a unit of that state and ZIP, ranked within the state (ties share a rank).

    Units are reduced to distinct (state, ZIP, crash) before counting; the
    per-state ranking runs over one row per (state, ZIP) and keeps ranks up
    to ``top``, trimmed per partition before the rows of a state meet.
    """
    severe = (F.col("TOT_INJRY_CNT") > 0) | (F.col("DEATH_CNT") > 0)
    per_zip = (
        units.where(severe & F.col("CRASH_ID").isNotNull() & F.col("OWNR_ZIP").isNotNull()
                    & (F.col("OWNR_ZIP") != "NA"))
        .select("VEH_LIC_STATE_ID", "OWNR_ZIP", "CRASH_ID")
        .distinct()
        .groupBy("VEH_LIC_STATE_ID", "OWNR_ZIP")
        .agg(_rows().alias("CRASH_CNT"))
    )
    window = Window.partitionBy("VEH_LIC_STATE_ID").orderBy(F.col("CRASH_CNT").desc())
    return per_zip.withColumn("RANK", F.rank().over(window)).where(F.col("RANK") <= top)


SEVERE_CRASH_OWNER_ZIPS_SQL = f"""
SELECT * FROM (
  SELECT VEH_LIC_STATE_ID, OWNR_ZIP, CRASH_CNT,
         CAST(rank() OVER (PARTITION BY VEH_LIC_STATE_ID ORDER BY CRASH_CNT DESC) AS INTEGER) AS RANK
  FROM (SELECT VEH_LIC_STATE_ID, OWNR_ZIP, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS CRASH_CNT FROM units
        WHERE ({num('TOT_INJRY_CNT')} > 0 OR {num('DEATH_CNT')} > 0) AND CRASH_ID IS NOT NULL
          AND OWNR_ZIP IS NOT NULL AND OWNR_ZIP <> 'NA'
        GROUP BY VEH_LIC_STATE_ID, OWNR_ZIP) z) r
WHERE RANK <= 3
"""


def licence_class_injury_rates(persons: DataFrame) -> DataFrame:
    """Per driver-licence class: persons, injured and killed persons and their rates."""
    return (
        _outcomes_by(persons, "DRVR_LIC_CLS_ID")
        .withColumn("INJURED_RATE", F.col("INJURED_CNT") / F.col("PERSON_CNT"))
        .withColumn("KILLED_RATE", F.col("KILLED_CNT") / F.col("PERSON_CNT"))
    )


LICENCE_CLASS_INJURY_RATES_SQL = f"""
SELECT DRVR_LIC_CLS_ID, CAST(count(*) AS BIGINT) AS PERSON_CNT,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID IN ({quoted_list(INJURED_SEVERITIES)})) AS BIGINT) AS INJURED_CNT,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS BIGINT) AS KILLED_CNT,
       count(*) FILTER (WHERE PRSN_INJRY_SEV_ID IN ({quoted_list(INJURED_SEVERITIES)})) / count(*) AS INJURED_RATE,
       count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') / count(*) AS KILLED_RATE
FROM persons GROUP BY DRVR_LIC_CLS_ID
"""
