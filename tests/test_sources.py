"""Typed loading, numeric text, the CSV round trip and the report's text format.

Values here are invented for the tests, including deliberately awkward
CSV fields (quotes, commas, line breaks, edge blanks).
"""

from __future__ import annotations

import json
import os

import pytest

from collision_analytics import jobs, schemas, workspace
from collision_analytics.functions.text import normalized_text, whole_number
from collision_analytics.sources.csv import read_csv_text, write_csv, write_single_csv
from collision_analytics.sources.tables import MissingColumnError, load_units, typed_load
from tests.helpers import raw


def test_whole_number_reads_sign_and_digits_between_blanks(spark):
    cases = {" 12 ": 12, "+5": 5, "-3": -3, "\t7\t": 7, "0012": 12, "1.5": None, "1.": None,
             "NA": None, "": None, "1e3": None, "1 2": None, "99999999999": None}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v string")
    got = dict(df.select("v", whole_number("v").alias("n")).collect())
    assert got == {**cases, None: None}


def test_typed_load_binds_by_name_and_keeps_text(spark):
    df = spark.createDataFrame(
        [("NA", " 3 ", 7, "NA")], "DAMAGED_PROPERTY string, x string, CRASH_ID bigint, y string"
    )
    out = typed_load(df, schemas.DAMAGES)
    assert out.columns == ["CRASH_ID", "DAMAGED_PROPERTY"]
    assert [tuple(r) for r in out.collect()] == [(7, "NA")]


def test_missing_declared_column_is_named(spark):
    df = spark.createDataFrame([(1,)], "CRASH_ID bigint")
    with pytest.raises(MissingColumnError, match="DAMAGED_PROPERTY"):
        typed_load(df, schemas.DAMAGES)


def test_death_time_needs_full_timestamp_text(spark):
    rows = [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_DEATH_TIME": t}
            for t in ("14:30", "2024-03-01 14:30:00", "NA")]
    got = [r.PRSN_DEATH_TIME for r in jobs.T.load_persons(raw(spark, "persons", rows)).orderBy("PRSN_DEATH_TIME").collect()]
    assert sum(t is None for t in got) == 2 and any(t is not None for t in got)


def test_csv_round_trip_keeps_every_value(spark):
    rows = [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_TRANSP_NAME": 'Joe\'s "Best", Towing', "OWNR_ZIP": "07001",
         "VEH_TRANSP_DEST": "line one\nline two", "VEH_MOD_ID": "  lead and trail  ", "TOT_INJRY_CNT": "2"},
        {"CRASH_ID": None, "UNIT_NBR": 2, "VIN": "back\\slash", "TOT_INJRY_CNT": "NA"},
    ]
    units = raw(spark, "units", rows)
    path = os.path.join(workspace.run_dir(spark, "test_csv"), "units.csv")
    # Columns written in another order bind by header name on the way back.
    write_csv(units.select(*reversed(units.columns)), path)
    back = load_units(read_csv_text(spark, path))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, load_units(units).collect()), key=repr)


def test_single_csv_report_file_and_overwrite(spark):
    df = spark.createDataFrame([(2, "b", 'x,"y"'), (1, "a", None)], "ANALYSIS_NO int, Analysis_Description string, Result string")
    path = os.path.join(workspace.run_dir(spark, "test_report"), "r.csv")
    for _ in range(2):
        write_single_csv(df, path, order_by=["ANALYSIS_NO"])
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(parts) == 1
    text = open(os.path.join(path, parts[0])).read()
    assert text == 'Analysis_Description,Result\na,\nb,"x,""y"""\n'


def test_report_job_writes_eight_rows_in_order(spark, tables_small):
    report = jobs.crash_analysis_report(spark, tables_small)
    rows = report.orderBy("ANALYSIS_NO").collect()
    assert [r.ANALYSIS_NO for r in rows] == list(range(1, 9))
    for no in (4, 5, 6, 8):
        assert isinstance(json.loads(rows[no - 1].Result), list)
    assert rows[0].Result.isdigit()


def test_normalized_text_folds_case_and_blanks(spark):
    df = spark.createDataFrame([("  sign\t post ",), ("SIGN POST",), ("   ",), (None,), ("straße",)], "v string")
    got = [r[0] for r in df.select(normalized_text("v")).collect()]
    assert got == ["SIGN POST", "SIGN POST", None, None, "STRASSE"]


def test_csv_round_trip_of_odd_units_equals_typed_load(spark, tables_odd):
    back = jobs.csv_round_trip(spark, tables_odd).collect()
    direct = jobs.load_units(spark, tables_odd).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(map(tuple, direct), key=repr)


def test_writers_replace_only_their_own_folders(spark):
    from collision_analytics.sources.owned import ForeignOutputError

    base = workspace.run_dir(spark, "test_owned")
    foreign = os.path.join(base, "foreign.csv")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "keep.txt"), "w") as fh:
        fh.write("not ours")
    df = spark.createDataFrame([(1, "a", "x")], "ANALYSIS_NO int, Analysis_Description string, Result string")
    with pytest.raises(ForeignOutputError):
        write_single_csv(df, foreign, order_by=["ANALYSIS_NO"])
    assert os.path.exists(os.path.join(foreign, "keep.txt"))
    ours = os.path.join(base, "ours.csv")
    write_single_csv(df, ours, order_by=["ANALYSIS_NO"])
    write_single_csv(df, ours, order_by=["ANALYSIS_NO"])
    assert [r.Result for r in read_csv_text(spark, ours).collect()] == ["x"]


def test_csv_rows_shorter_or_longer_than_the_header(spark):
    from collision_analytics.sources.tables import load_damages, read_extract

    folder = workspace.run_dir(spark, "test_csv_edges")
    os.makedirs(f"{folder}/damages.csv")
    # Invented extract: a short row, a long row, a quoted comma and an NA crash id.
    with open(f"{folder}/damages.csv/part-0.csv", "w") as fh:
        fh.write('DAMAGED_PROPERTY,CRASH_ID\n"SIGN, ""STOP""",01\nFENCE\nPOLE,3,extra\nNONE,NA\n')
    rows = sorted(map(tuple, load_damages(read_extract(spark, f"{folder}/damages.csv")).collect()), key=repr)
    assert rows == sorted([(1, 'SIGN, "STOP"'), (None, "FENCE"), (3, "POLE"), (None, "NONE")], key=repr)
    os.makedirs(f"{folder}/empty.csv")
    with open(f"{folder}/empty.csv/part-0.csv", "w") as fh:
        fh.write("CRASH_ID,DAMAGED_PROPERTY\n")
    assert load_damages(read_extract(spark, f"{folder}/empty.csv")).count() == 0
