"""Outputs can be written again after a stop, and folders of others are never replaced."""

from __future__ import annotations

import pytest

from collision_analytics.sources.csv import read_csv_text
from collision_analytics.sources.owned import ForeignOutputError, replace_output


def test_a_stopped_write_can_be_repeated(spark, tmp_path):
    path, rows = f"{tmp_path}/out", spark.range(3)
    replace_output(spark, path, rows.write.mode("overwrite").parquet)

    def stopped(target):
        rows.limit(1).write.mode("overwrite").parquet(target)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        replace_output(spark, path, stopped)
    replace_output(spark, path, rows.write.mode("overwrite").parquet)
    assert spark.read.parquet(path).count() == 3


def test_a_foreign_folder_is_refused(spark, tmp_path):
    path = f"{tmp_path}/foreign"
    spark.range(1).write.parquet(path)
    with pytest.raises(ForeignOutputError):
        replace_output(spark, path, spark.range(2).write.mode("overwrite").parquet)
    assert spark.read.parquet(path).count() == 1


def test_files_with_other_column_orders_are_refused(spark, tmp_path):
    (tmp_path / "1.csv").write_text("A,B\n1,2\n3,4\n")
    (tmp_path / "2.csv").write_text("B,A\n5,6\n")
    with pytest.raises(Exception, match="header"):
        read_csv_text(spark, str(tmp_path)).collect()
