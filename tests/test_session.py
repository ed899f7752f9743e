"""The shared working folder comes from the session, and fresh folders are never reused."""

from __future__ import annotations

from chainscope.session import fresh_dir, shared_dir


def test_shared_dir_is_the_sessions_checkpoint_dir(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert shared_dir(spark) == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_fresh_dirs_are_distinct_and_under_the_shared_dir(spark):
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))
