"""File facts through the cluster's file system: sizes without reading contents, existence.

Sizes come from Spark's `binaryFile` source with only the `length` column selected, so file
contents are pruned and never read. Existence checks use the Hadoop FileSystem of the session,
which serves every URI scheme the cluster is configured for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def source_file_size(spark: SparkSession, path: str) -> DataFrame:
    """One row: `file_bytes`, the total byte length of a file or of all files in a folder."""
    files = spark.read.format("binaryFile").load(path).select("length")
    return files.agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("file_bytes"))


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def write_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into `path` committed (its `_SUCCESS` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching `pattern` into which a Spark write committed."""
    fs, p = _hadoop_path(spark, f"{pattern}/_SUCCESS")
    return sorted(found.getPath().getParent().toString() for found in fs.globStatus(p) or [])
