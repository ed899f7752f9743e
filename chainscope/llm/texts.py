"""Running a function over whole texts in Arrow batches, with all other columns left alone."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


#: What the last tasks of this worker kept for the next ones, by name.
_kept: dict[str, object] = {}


def kept(name: str, make: Callable[[], object]) -> object:
    """An object that tasks of one worker hand on to each other, such as a dictionary that took long to
    fill. A worker keeps one at a time."""
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]


def forget_kept(but: str = "") -> None:
    """Free what earlier tasks of other operators kept in this worker."""
    for name in _kept.keys() - {but}:
        del _kept[name]


#: Rows of whole texts that Spark hands to a task at a time.
BATCH_ROWS = 1_000


def limit_batches(spark: SparkSession) -> None:
    """Have the session's Arrow batches hold `BATCH_ROWS` rows at most; a lower limit stays.

    An executor and its Python worker both hold a batch, the worker also the one before it. With 10,000
    whole texts in each, batches take more memory than all else that a worker needs.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


#: Characters of text after which a task hands on its results.
PART = 4_000_000


def map_text_blocks(df: DataFrame, text: str, outputs: str, make: Callable[[], Callable[[list[str | None]], Iterable[tuple]]],
                    keeps: str = "") -> DataFrame:
    """`df` without its `text` column and with the `outputs` (a DDL list of columns) computed from
    each text.

    `make` runs once per task and returns the function that gives the output values of each of a
    list of texts. A list ends once it has `PART` characters, so memory depends on the longest
    text and not on the rows of a batch. The columns of `df` other than `text` pass through as
    Arrow arrays, NULLs and 64-bit integers included. `keeps` names what `make` takes from `kept`.
    """
    others = [field for field in df.schema.fields if field.name != text]
    added = StructType.fromDDL(outputs).fields
    types = [to_arrow_type(field.dataType) for field in added]
    names = [field.name for field in others + added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_kept(keeps)
        compute = make()
        for batch in batches:
            start, texts, size = 0, [], 0
            for row, value in enumerate(batch.column(text), 1):
                texts.append(value.as_py())
                size += len(texts[-1] or "")
                if size >= PART or row == batch.num_rows:
                    done = batch.slice(start, row - start)
                    arrays = [pa.array(column, kind) for column, kind in zip(zip(*compute(texts)), types)]
                    yield pa.RecordBatch.from_arrays([done.column(f.name) for f in others] + arrays, names=names)
                    start, texts, size = row, [], 0

    return df.mapInArrow(run, StructType(others + added))


def map_texts(df: DataFrame, text: str, outputs: str, make: Callable[[], Callable[[str | None], tuple]],
              keeps: str = "") -> DataFrame:
    """As `map_text_blocks`, with a function that takes one text."""
    def make_blocks() -> Callable:
        compute = make()
        return lambda texts: map(compute, texts)

    return map_text_blocks(df, text, outputs, make_blocks, keeps)


def fold(doc_id: Column, folds: int) -> Column:
    """Fold 0 .. folds-1 of a document, from the CRC-32 of its id as text; NULL for a NULL id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
