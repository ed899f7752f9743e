"""Session settings and the shared working folder.

Jobs that cut lineage or write intermediate tables put them under the folder the cluster names
in `spark.checkpoint.dir`; it must be storage every executor can reach. Only a local session
without that setting (a test, a laptop) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Batch jobs run without the web UI; pass {"spark.ui.enabled": "true"} in `extra` to have it.
    "spark.ui.enabled": "false",
    # Runtime re-planning: coalesce small shuffle partitions, split skewed join partitions and
    # turn a join into a broadcast join only after measuring the side's real size.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Partition sizes that fit a task's memory at any input size: scans split files into
    # 256 MB pieces, and AQE merges or splits shuffle partitions around 256 MB, so the
    # starting shuffle partition count only needs to be generous (it is coalesced down).
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Exact arithmetic: decimal overflow and bad casts raise instead of giving NULL.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # State of streaming jobs lives in RocksDB so it can outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "chainscope",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the analyses are written for.

    On a cluster, give `shuffle_partitions` about two to four times the total executor cores
    (AQE coalesces what is not needed) and name a shared `spark.checkpoint.dir` in `extra`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Root of the shared working folder: `spark.checkpoint.dir`, or a local temporary folder.

    A cluster session must name the folder; only a local session may fall back to its own.
    The checkpoint folder of the SparkContext is pointed at the same place so that
    `DataFrame.checkpoint()` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        # The setting itself cannot be changed once the session runs; the context remembers this.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chainscope-"))
        root = spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared working folder."""
    return f"{shared_dir(spark)}/chainscope/{label}-{uuid.uuid4().hex[:12]}"


def object_store_settings(endpoint: str, access_key: str, secret_key: str, path_style: bool = True,
                          ssl: bool = True) -> dict[str, str]:
    """Session settings for an S3-compatible object store read through `s3a://` URIs.

    Pass the result as `extra` to `build_session`; credentials come from the caller, never
    from the environment. TLS stays on unless the store is known to run without it.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
    }
