"""A run folder: a job's named results together under `root/<stamp>/<name>`.

The stamp is the run's start time as `dd-mm-YYYY_HH-MM-SS` (no colon, which Hadoop paths do
not allow). Each result is one JSON document written by Spark's commit protocol: its `_SUCCESS`
marker appears only when the result is complete, which is how a restarted run tells complete
results from missing or half-written ones.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from chainscope.sinks.json_result import count_json_rows, write_json_result
from chainscope.sources.files import write_committed

STAMP_FORMAT = "%d-%m-%Y_%H-%M-%S"
# Results written at the same time by one run.
WRITERS = 4


@dataclass(frozen=True)
class NamedResult:
    """Rows to publish: written sorted by `order`, each row as the array of `columns`."""
    frame: DataFrame
    order: str
    columns: Sequence[str]


def run_stamp(run_time: datetime.datetime) -> str:
    return run_time.strftime(STAMP_FORMAT)


def result_path(root: str, run_time: datetime.datetime, name: str) -> str:
    return f"{root.rstrip('/')}/{run_stamp(run_time)}/{name}"


def write_result(spark: SparkSession, root: str, run_time: datetime.datetime, name: str, result: NamedResult) -> None:
    """Write one result, replacing whatever an earlier attempt left at its path."""
    write_json_result(result.frame, result_path(root, run_time, name), result.order, result.columns, mode="overwrite")


def write_run_folder(spark: SparkSession, root: str, run_time: datetime.datetime,
                     results: Mapping[str, NamedResult], only_missing: bool = False) -> DataFrame:
    """Write the results under the stamped folder and describe what the folder holds.

    With `only_missing`, results whose earlier write committed are left as they are and only
    missing or half-written ones are (re)written. The results are independent jobs, submitted
    concurrently so small ones share the cluster instead of queueing. Returns
    `relative_path` and `row_count`.
    """
    todo = [(name, result) for name, result in results.items()
            if not (only_missing and write_committed(spark, result_path(root, run_time, name)))]
    if todo:
        with ThreadPoolExecutor(max_workers=min(WRITERS, len(todo))) as pool:
            for done in [pool.submit(write_result, spark, root, run_time, n, r) for n, r in todo]:
                done.result()
    return describe_run_folder(spark, root, run_time, list(results))


def describe_run_folder(spark: SparkSession, root: str, run_time: datetime.datetime,
                        names: Sequence[str]) -> DataFrame:
    """One row per named result: `relative_path` (<stamp>/<name>) and its `row_count`."""
    stamp = run_stamp(run_time)
    parts = [count_json_rows(spark, result_path(root, run_time, n))
             .select(F.lit(f"{stamp}/{n}").alias("relative_path"), "row_count") for n in names]
    described = parts[0]
    for p in parts[1:]:
        described = described.unionByName(p)
    return described
