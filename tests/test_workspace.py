"""Job folders live under the session's shared checkpoint folder, one fresh folder per run."""

from __future__ import annotations

from collision_analytics import workspace


def test_run_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    base = workspace.shared_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first = workspace.run_dir(spark, "some_job")
    second = workspace.run_dir(spark, "some_job")
    assert first != second
    assert first.startswith(base) and second.startswith(base)
    assert spark.sparkContext.getCheckpointDir()
