"""Streaming jobs: results after every arrival equal the batch answer over what has
arrived, and a restarted job resumes without losing or repeating rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from collision_analytics import streaming as S
from collision_analytics import workspace
from collision_analytics.plans import analyses as A
from collision_analytics.sources.tables import load_tables, read_raw_tables
from tests.conftest import as_multiset


def test_male_fatality_count_resumes_after_stop(spark, tables_odd):
    run = workspace.run_dir(spark, "test_stream_male")
    src, out, ck = f"{run}/in", f"{run}/out", f"{run}/ck"
    persons = spark.read.parquet(f"{tables_odd}/persons.parquet")
    bucket = F.pmod(F.xxhash64(*persons.columns), F.lit(4))
    for i in range(2):
        persons.where(bucket == i).write.parquet(f"{src}/b{i}")
    first = S.male_fatality_crash_count(spark, f"{src}/*", out, ck).collect()
    for i in range(2, 4):
        persons.where(bucket == i).write.parquet(f"{src}/b{i}")
    final = S.male_fatality_crash_count(spark, f"{src}/*", out, ck).collect()
    whole = A.male_fatality_crashes(load_tables(spark, tables_odd, ["persons"])["persons"]).collect()
    assert final == whole
    assert first[0].CRASH_CNT <= final[0].CRASH_CNT


def test_charges_ingest_keeps_each_distinct_row_once(spark, tables_odd):
    run = workspace.run_dir(spark, "test_stream_charges")
    charges = spark.read.parquet(f"{tables_odd}/charges.parquet")
    # The same rows arrive twice, in two different files.
    charges.write.parquet(f"{run}/in/a")
    charges.write.parquet(f"{run}/in/b")
    got = S.charges_ingest(spark, f"{run}/in/*", f"{run}/out", f"{run}/ck").collect()
    assert as_multiset(got) == as_multiset(charges.distinct().collect())


def test_charges_ingest_resumes_without_repeating_rows(spark, tables_odd):
    run = workspace.run_dir(spark, "test_stream_charges_restart")
    charges = spark.read.parquet(f"{tables_odd}/charges.parquet")
    half = F.pmod(F.xxhash64(*charges.columns), F.lit(2))
    charges.where(half == 0).write.parquet(f"{run}/in/a")
    first = S.charges_ingest(spark, f"{run}/in/*", f"{run}/out", f"{run}/ck").count()
    # The second arrival repeats every row of the first and adds the rest.
    charges.write.parquet(f"{run}/in/b")
    final = S.charges_ingest(spark, f"{run}/in/*", f"{run}/out", f"{run}/ck").collect()
    assert first == charges.where(half == 0).distinct().count()
    assert as_multiset(final) == as_multiset(charges.distinct().collect())
