"""CSV files keep a size that one task can read."""

from __future__ import annotations

from collision_analytics.sources import csv


def test_a_large_partition_becomes_several_headed_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10)
    # Made up for the test: values with a line break, which keep a file from being split on reading.
    rows = spark.range(25).selectExpr("cast(id as string) AS A", "concat('x\n', id) AS B").coalesce(1)
    csv.write_csv(rows, f"{tmp_path}/rows.csv")
    assert len(list((tmp_path / "rows.csv").glob("*.csv"))) == 3
    assert sorted(csv.read_csv_text(spark, f"{tmp_path}/rows.csv").collect()) == sorted(rows.collect())
