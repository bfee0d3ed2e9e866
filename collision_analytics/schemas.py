"""Declared layouts of the six crash tables.

Each layout lists the columns in their declared order with the type the
analyses expect.  Raw extracts carry every column except the keys as
text; ``sources.tables.typed_load`` turns them into these types.
"""

from __future__ import annotations

BIGINT = "bigint"
INT = "int"
STRING = "string"
DOUBLE = "double"
TIMESTAMP = "timestamp"

# Injury and death count columns shared by persons and units, in declared order.
COUNT_COLUMNS = (
    "INCAP_INJRY_CNT",
    "NONINCAP_INJRY_CNT",
    "POSS_INJRY_CNT",
    "NON_INJRY_CNT",
    "UNKN_INJRY_CNT",
    "TOT_INJRY_CNT",
    "DEATH_CNT",
)

PERSONS = (
    ("CRASH_ID", BIGINT),
    ("UNIT_NBR", INT),
    ("PRSN_NBR", INT),
    ("PRSN_TYPE_ID", STRING),
    ("PRSN_OCCPNT_POS_ID", STRING),
    ("PRSN_INJRY_SEV_ID", STRING),
    ("PRSN_AGE", INT),
    ("PRSN_ETHNICITY_ID", STRING),
    ("PRSN_GNDR_ID", STRING),
    ("PRSN_EJCT_ID", STRING),
    ("PRSN_REST_ID", STRING),
    ("PRSN_AIRBAG_ID", STRING),
    ("PRSN_HELMET_ID", STRING),
    ("PRSN_SOL_FL", STRING),
    ("PRSN_ALC_SPEC_TYPE_ID", STRING),
    ("PRSN_ALC_RSLT_ID", STRING),
    ("PRSN_BAC_TEST_RSLT", DOUBLE),
    ("PRSN_DRG_SPEC_TYPE_ID", STRING),
    ("PRSN_DRG_RSLT_ID", STRING),
    ("DRVR_DRG_CAT_1_ID", STRING),
    ("PRSN_DEATH_TIME", TIMESTAMP),
    *((name, INT) for name in COUNT_COLUMNS),
    ("DRVR_LIC_TYPE_ID", STRING),
    ("DRVR_LIC_STATE_ID", STRING),
    ("DRVR_LIC_CLS_ID", STRING),
    ("DRVR_ZIP", STRING),
)

UNITS = (
    ("CRASH_ID", BIGINT),
    ("UNIT_NBR", INT),
    ("UNIT_DESC_ID", STRING),
    ("VEH_PARKED_FL", STRING),
    ("VEH_HNR_FL", STRING),
    ("VEH_LIC_STATE_ID", STRING),
    ("VIN", STRING),
    ("VEH_MOD_YEAR", INT),
    ("VEH_COLOR_ID", STRING),
    ("VEH_MAKE_ID", STRING),
    ("VEH_MOD_ID", STRING),
    ("VEH_BODY_STYL_ID", STRING),
    ("EMER_RESPNDR_FL", STRING),
    ("OWNR_ZIP", STRING),
    ("FIN_RESP_PROOF_ID", STRING),
    ("FIN_RESP_TYPE_ID", STRING),
    ("VEH_DMAG_AREA_1_ID", STRING),
    ("VEH_DMAG_SCL_1_ID", STRING),
    ("FORCE_DIR_1_ID", STRING),
    ("VEH_DMAG_AREA_2_ID", STRING),
    ("VEH_DMAG_SCL_2_ID", STRING),
    ("FORCE_DIR_2_ID", STRING),
    ("VEH_INVENTORIED_FL", STRING),
    ("VEH_TRANSP_NAME", STRING),
    ("VEH_TRANSP_DEST", STRING),
    ("CONTRIB_FACTR_1_ID", STRING),
    ("CONTRIB_FACTR_2_ID", STRING),
    ("CONTRIB_FACTR_P1_ID", STRING),
    ("VEH_TRVL_DIR_ID", STRING),
    ("FIRST_HARM_EVT_INV_ID", STRING),
    *((name, INT) for name in COUNT_COLUMNS),
)

CHARGES = (
    ("CRASH_ID", BIGINT),
    ("UNIT_NBR", INT),
    ("PRSN_NBR", INT),
    ("CHARGE", STRING),
    ("CITATION_NBR", STRING),
)

DAMAGES = (
    ("CRASH_ID", BIGINT),
    ("DAMAGED_PROPERTY", STRING),
)

RESTRICTIONS = (
    ("CRASH_ID", BIGINT),
    ("UNIT_NBR", INT),
    ("DRVR_LIC_RESTRIC_ID", STRING),
)

ENDORSEMENTS = (
    ("CRASH_ID", BIGINT),
    ("UNIT_NBR", INT),
    ("DRVR_LIC_ENDORS_ID", STRING),
)

LAYOUTS = {
    "persons": PERSONS,
    "units": UNITS,
    "charges": CHARGES,
    "damages": DAMAGES,
    "restrictions": RESTRICTIONS,
    "endorsements": ENDORSEMENTS,
}

TABLE_NAMES = tuple(LAYOUTS)

# Integer keys: only CSV extracts hold them as text.
KEY_COLUMNS = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")
KEY_TYPES = {"CRASH_ID": BIGINT, "UNIT_NBR": INT, "PRSN_NBR": INT, "DELIVERY_NBR": BIGINT}

# Columns a units row is quarantined on when their text does not read as a number,
# in the order the quarantine reason names the first bad one.
UNITS_NUMERIC_TEXT = ("VEH_MOD_YEAR", *COUNT_COLUMNS)

# Columns of persons the layout types as numbers.
PERSONS_NUMERIC_TEXT = ("PRSN_AGE", *COUNT_COLUMNS, "PRSN_BAC_TEST_RSLT")

# Default timestamp pattern for PRSN_DEATH_TIME.
DEATH_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def column_names(table: str) -> list[str]:
    return [name for name, _ in LAYOUTS[table]]


def column_type(table: str, column: str) -> str:
    return dict(LAYOUTS[table])[column]
