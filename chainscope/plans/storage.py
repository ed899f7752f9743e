"""Storage overhead of the block hex fields, their audit, and the export's byte size.

The payload of a hex field is 4 bits per character after the first two characters, which are
dropped whether or not they are `0x`. All five fields are measured in one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from chainscope import schemas
from chainscope.functions.text import export_line, hex_payload_bits
from chainscope.operators.matching import attach_scalar
from chainscope.plans.miners import distinct_blocks

HEX_FIELDS = list(schemas.HEX_FIELDS)


def block_hex_overhead(blocks: DataFrame) -> DataFrame:
    """Total payload bits of each hex field over all block rows; all-NULL fields give no row."""
    totals = blocks.agg(*[F.sum(hex_payload_bits(c)).alias(c) for c in HEX_FIELDS])
    return totals.unpivot([], HEX_FIELDS, "field", "bits").where(F.col("bits").isNotNull())


BLOCK_HEX_OVERHEAD_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS field, CAST(sum(greatest(length({c}) - 2, 0) * 4) AS BIGINT) AS bits "
    f"FROM ledger_blocks HAVING count({c}) > 0" for c in HEX_FIELDS)


def hex_payload_bits_per_block(blocks: DataFrame) -> DataFrame:
    """Payload bits of each hex field for each distinct block number (NULL stays NULL)."""
    b = distinct_blocks(blocks, *HEX_FIELDS)
    return b.select("number", *[hex_payload_bits(c).alias(c) for c in HEX_FIELDS])


HEX_PAYLOAD_BITS_SQL = "SELECT number, " + ", ".join(
    f"CAST(CASE WHEN {c} IS NOT NULL THEN greatest(length({c}) - 2, 0) * 4 END AS BIGINT) AS {c}" for c in HEX_FIELDS) + \
    " FROM (SELECT DISTINCT ON (number) * FROM ledger_blocks)"

_HEX_BODY = r"^(0x)?[0-9a-fA-F]*\z"


def hex_field_audit(blocks: DataFrame) -> DataFrame:
    """Malformed values per hex field: NULL, empty, bare `0x`, missing prefix, non-hex digits.

    One aggregate over the blocks computes all thirty counts; the one-row result is reshaped
    into five rows.
    """
    measures = []
    for c in HEX_FIELDS:
        col = F.col(c)
        measures += [
            F.count(F.lit(1)).alias(f"{c}__rows"),
            F.count_if(col.isNull()).alias(f"{c}__null_values"),
            F.count_if(col == "").alias(f"{c}__empty_values"),
            F.count_if(col == "0x").alias(f"{c}__bare_prefix"),
            F.count_if((col != "") & ~col.startswith("0x")).alias(f"{c}__missing_prefix"),
            F.count_if(col.isNotNull() & ~col.rlike(_HEX_BODY)).alias(f"{c}__non_hex"),
        ]
    kinds = ["rows", "null_values", "empty_values", "bare_prefix", "missing_prefix", "non_hex"]
    row = blocks.agg(*measures)
    structs = [F.struct(F.lit(c).alias("field"), *[F.col(f"{c}__{k}").alias(k) for k in kinds])
               for c in HEX_FIELDS]
    return row.select(F.inline(F.array(*structs)))


HEX_FIELD_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS field, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_values, "
    f"count(*) FILTER (WHERE {c} = '') AS empty_values, count(*) FILTER (WHERE {c} = '0x') AS bare_prefix, "
    f"count(*) FILTER (WHERE {c} <> '' AND NOT starts_with({c}, '0x')) AS missing_prefix, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '(0x)?[0-9a-fA-F]*')) AS non_hex "
    f"FROM ledger_blocks" for c in HEX_FIELDS)


def export_text_bytes(txs: DataFrame) -> DataFrame:
    """Byte size of the transactions export text (header line plus one line per row, each
    ending in a newline), computed from the table without writing it."""
    header_bytes = len(schemas.header_line(schemas.TRANSACTIONS).encode("ascii")) + 1
    return txs.agg((F.coalesce(F.sum(F.octet_length(export_line(schemas.TRANSACTIONS)) + 1), F.lit(0))
                    + F.lit(header_bytes)).cast("bigint").alias("file_bytes"))


def storage_savings(overhead: DataFrame, file_bytes: DataFrame) -> DataFrame:
    """Overhead bytes of the hex payloads against a file's size; always one row.

    `overhead` has the rows of `block_hex_overhead`; `file_bytes` is a one-row table.
    """
    total = overhead.agg((F.sum("bits") / F.lit(8.0)).alias("overhead_bytes"))
    return attach_scalar(total, file_bytes).select(
        "overhead_bytes", "file_bytes",
        (F.col("file_bytes").cast("double") - F.col("overhead_bytes")).alias("remaining_bytes"))


STORAGE_SAVINGS_SQL = f"""
WITH o AS (SELECT sum(bits) / 8.0 AS overhead_bytes FROM ({BLOCK_HEX_OVERHEAD_SQL})),
     f AS (SELECT CAST(sum(length(concat_ws(',', coalesce(hash, ''), coalesce(CAST(nonce AS VARCHAR), ''),
                coalesce(block_hash, ''), coalesce(CAST(block_number AS VARCHAR), ''),
                coalesce(CAST(transaction_index AS VARCHAR), ''), coalesce(from_address, ''),
                coalesce(to_address, ''), coalesce(value, ''), coalesce(CAST(gas AS VARCHAR), ''),
                coalesce(CAST(gas_price AS VARCHAR), ''), coalesce(input, ''),
                coalesce(CAST(block_timestamp AS VARCHAR), ''))) + 1)
                + {len(schemas.header_line(schemas.TRANSACTIONS)) + 1} AS BIGINT) AS file_bytes FROM ledger_txs)
SELECT CAST(o.overhead_bytes AS DOUBLE) AS overhead_bytes, f.file_bytes,
       f.file_bytes - CAST(o.overhead_bytes AS DOUBLE) AS remaining_bytes FROM o, f
"""
