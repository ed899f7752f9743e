"""Cutting lineage so that iterative jobs and lost executors never recompute long plans.

Reliable checkpoints are written to the shared folder named by `spark.checkpoint.dir`, so a
lost executor loses nothing; local checkpoints are never used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chainscope.session import fresh_dir, shared_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint in the shared folder and return it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_reread(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet to a fresh shared folder and read it back (a stable table)."""
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
