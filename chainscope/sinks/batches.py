"""Tables kept as one folder for each delivered batch.

A batch is written to `root/batch_id=<n>` by Spark's commit protocol, whose `_SUCCESS` marker appears only when
the batch is complete. Delivering a batch again changes nothing, and what an interrupted write has
left is replaced. Readers take complete batches only, and combine them by an aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chainscope.sources.files import committed_folders, write_committed


def write_batch(df: DataFrame, root: str, batch_id: int) -> bool:
    """Add a batch to the table; False if it was there already."""
    target = f"{root.rstrip('/')}/batch_id={batch_id}"
    if write_committed(df.sparkSession, target):
        return False
    df.write.mode("overwrite").parquet(target)
    return True


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of all complete batches, with their `batch_id`."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    complete = committed_folders(spark, f"{root.rstrip('/')}/batch_id=*")
    if not complete:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", root).parquet(*complete)
