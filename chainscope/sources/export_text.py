"""Reading the comma-separated text exports by column position.

The exporter writes one line per row, fields in column order joined by commas, with a header
line of the column names that may repeat where files were concatenated. Reading follows the
exporter's rules, not CSV's: every line equal to the header is dropped, fields split on every
comma (quotes mean nothing), extra trailing fields are ignored, an empty field is ''.

Typed parsing never fails the job. Each line is checked once; lines whose numbers do not parse
or that have too few fields go to a quarantine with the first failing field, and the typed rows
and the quarantine are written together in one pass over the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from chainscope import schemas
from chainscope.functions.amounts import parse_plain_decimal, parse_plain_long, parse_wei
from chainscope.functions.time import parse_utc_timestamp
from chainscope.sources.files import path_exists

TYPED = "typed"
QUARANTINE = "quarantine"
# Partition column separating typed rows from quarantined lines; no export has a column of this name.
OUTCOME = "ingest_outcome"


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of an export file or folder, one row per line, column `line`."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def drop_header_lines(lines: DataFrame, header: str) -> DataFrame:
    """Every line not equal, character for character, to `header`; repeats stay repeated."""
    return lines.where(F.col("line") != F.lit(header))


def split_fields(line: str | Column = "line") -> Column:
    """The fields of a line: split on every comma, keeping empty and trailing fields."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, ",", -1)


def project_by_position(lines: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """The texts at the given zero-based positions, unchanged; a missing position gives NULL."""
    fields = split_fields()
    return lines.select(*[F.get(fields, i).alias(name) for name, i in positions.items()])


# Positions of the transaction fields the monthly, contract, scam and gas analyses read.
ANALYSIS_POSITIONS = {"to_address": 6, "value": 7, "gas": 8, "gas_price": 9, "block_timestamp": 11}


def _parse(raw: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.LongType):
        return parse_plain_long(raw)
    if isinstance(data_type, T.DecimalType):
        return parse_plain_decimal(raw)
    if isinstance(data_type, T.BooleanType):
        return F.when(raw == "true", F.lit(True)).when(raw == "false", F.lit(False))
    if isinstance(data_type, T.TimestampType):
        return parse_utc_timestamp(raw)
    return raw


def check_lines(lines: DataFrame, target: T.StructType, min_fields: int,
                empty_is_null: Iterable[str] = (), wei_fields: Iterable[str] = ()) -> DataFrame:
    """Each line parsed into `target`'s columns, plus `reason`: NULL for a good line, else
    'fields' (too few) or the name of the first field that does not parse.

    Fields in `empty_is_null` become NULL when empty; fields in `wei_fields` follow the wei
    rule (spaces trimmed, optional '+'). Text fields are kept exactly as written.
    """
    empty_is_null, wei_fields = set(empty_is_null), set(wei_fields)
    fields = split_fields()
    parsed, failures = [], []
    for i, f in enumerate(target.fields):
        raw = F.get(fields, i)
        if f.name in wei_fields:
            value = parse_wei(raw)
        else:
            value = _parse(raw, f.dataType)
        if f.name in empty_is_null and not isinstance(f.dataType, T.StringType):
            value = F.when(raw != "", value)
            bad = (raw != "") & value.isNull()
        elif isinstance(f.dataType, T.StringType):
            bad = F.lit(False)
        else:
            bad = value.isNull()
        parsed.append(value.cast(f.dataType).alias(f.name))
        failures.append(F.when(bad, F.lit(f.name)))
    reason = F.when(F.size(fields) < min_fields, F.lit("fields")).otherwise(F.coalesce(*failures))
    return lines.select("line", *parsed, reason.alias("reason"))


def read_by_position(lines: DataFrame, header: str, fields: list[tuple[str, int, T.DataType]],
                     wei_fields: Iterable[str] = ()) -> DataFrame:
    """The chosen fields of every non-header line, typed. A value that does not parse, or that a short
    line lacks, is NULL, so every line stays a row and counts."""
    wei_fields = set(wei_fields)
    split = split_fields()
    values = []
    for name, position, data_type in fields:
        raw = F.get(split, position)
        value = parse_wei(raw) if name in wei_fields else _parse(raw, data_type)
        values.append(value.cast(data_type).alias(name))
    return drop_header_lines(lines, header).select(*values)


# Fields each report job reads from the exports, by position.
TRANSACTION_FIELDS = [("to_address", 6, T.StringType()), ("value", 7, schemas.WEI), ("gas", 8, T.LongType()),
                      ("gas_price", 9, schemas.WEI), ("block_timestamp", 11, T.LongType())]
BLOCK_FIELDS = [("sha3_uncles", 4, T.StringType()), ("logs_bloom", 5, T.StringType()),
                ("transactions_root", 6, T.StringType()), ("state_root", 7, T.StringType()),
                ("receipts_root", 8, T.StringType()), ("miner", 9, T.StringType()), ("size", 12, T.LongType())]
CONTRACT_FIELDS = [("address", 0, T.StringType())]
SCAM_FIELDS = [("scam_id", 0, T.LongType()), ("address", 6, T.StringType())]


def read_transaction_fields(lines: DataFrame) -> DataFrame:
    return read_by_position(lines, schemas.header_line(schemas.TRANSACTIONS), TRANSACTION_FIELDS, ["value"])


def read_block_fields(lines: DataFrame) -> DataFrame:
    return read_by_position(lines, schemas.header_line(schemas.BLOCKS), BLOCK_FIELDS)


def read_contract_fields(lines: DataFrame) -> DataFrame:
    return read_by_position(lines, schemas.header_line(schemas.CONTRACTS), CONTRACT_FIELDS)


def read_scam_fields(lines: DataFrame) -> DataFrame:
    return read_by_position(lines, schemas.header_line(schemas.SCAM_LISTINGS), SCAM_FIELDS)


#: Each table's file in a folder of text exports.
EXPORT_FILES = {"ledger_txs": "transactions.csv", "ledger_blocks": "blocks.csv", "ledger_contracts": "contracts.csv",
                "scam_listings": "scams.csv"}


def read_export_table(spark: SparkSession, text_dir: str, name: str) -> DataFrame:
    """A table straight from its text export, with the columns and types of the Parquet table, so
    that every analysis takes either. Fields that a short line lacks are NULL."""
    schema = schemas.TABLES[name]
    lines = read_export_lines(spark, f"{text_dir.rstrip('/')}/{EXPORT_FILES[name]}")
    return read_by_position(lines, schemas.header_line(schema), [(f.name, i, f.dataType) for i, f in enumerate(schema)])


def ingest_export(lines: DataFrame, header: str, target: T.StructType, min_fields: int, out_dir: str,
                  empty_is_null: Iterable[str] = (), wei_fields: Iterable[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Drop headers, parse by position, and write typed rows and quarantined lines in one pass
    under `out_dir/ingest_outcome=typed` and `out_dir/ingest_outcome=quarantine`. Returns both,
    read back."""
    checked = check_lines(drop_header_lines(lines, header), target, min_fields, empty_is_null, wei_fields)
    outcome = F.when(F.col("reason").isNull(), F.lit(TYPED)).otherwise(F.lit(QUARANTINE))
    # Only quarantined rows keep their source line; typed rows would otherwise store it twice.
    checked.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))) \
        .withColumn(OUTCOME, outcome).write.partitionBy(OUTCOME).parquet(out_dir)
    spark = lines.sparkSession
    typed_dir = f"{out_dir}/{OUTCOME}={TYPED}"
    # Text with only headers or only bad lines leaves no typed file.
    typed = spark.read.schema(target).parquet(typed_dir) if path_exists(spark, typed_dir) \
        else spark.createDataFrame([], target)
    quarantine_dir = f"{out_dir}/{OUTCOME}={QUARANTINE}"
    if path_exists(spark, quarantine_dir):
        quarantine = spark.read.parquet(quarantine_dir).select("line", "reason")
    else:
        quarantine = spark.createDataFrame([], "line string, reason string")
    return typed, quarantine


def ingest_transactions(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Transactions text to the typed table: exact wei value and gas price, plain integers."""
    return ingest_export(lines, schemas.header_line(schemas.TRANSACTIONS), schemas.TYPED_TRANSACTIONS,
                         12, out_dir, wei_fields=["value"])


def ingest_blocks(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Blocks text to the typed table; total difficulty exactly, beyond 64 bits."""
    return ingest_export(lines, schemas.header_line(schemas.BLOCKS), schemas.BLOCKS, 18, out_dir)


def ingest_contracts(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Contracts text to the typed table; an empty flag, number or time is NULL."""
    return ingest_export(lines, schemas.header_line(schemas.CONTRACTS), schemas.CONTRACTS, 5, out_dir,
                         empty_is_null=["is_erc20", "is_erc721", "block_number", "block_timestamp"])


def ingest_scam_listings(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Scam listings text to the typed table; text fields exactly as written."""
    return ingest_export(lines, schemas.header_line(schemas.SCAM_LISTINGS), schemas.SCAM_LISTINGS, 9, out_dir)
