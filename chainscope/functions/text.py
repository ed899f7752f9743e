"""Text functions: fixed-point rendering, hex payload size, address forms, export lines."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T

from chainscope.functions.time import utc_timestamp_text

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
ADDRESS_PATTERN = r"^0x[0-9a-fA-F]{40}\z"
TX_HASH_PATTERN = r"^0x[0-9a-f]{64}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_two_decimals(x) -> Column:
    """A double as digits, a point and two digits, without thousands separators.

    `format_number` rounds the double's exact binary value half-even (0.125 -> 0.12,
    2.675 -> 2.67), as Python's `format(x, '.2f')` does.
    """
    return F.regexp_replace(F.format_number(_col(x), 2), ",", "")


def hex_payload_bits(hex_text) -> Column:
    """4 bits per character after dropping the first two, never below 0; NULL stays NULL."""
    c = _col(hex_text)
    return F.when(c.isNotNull(), (F.greatest(F.length(c) - 2, F.lit(0)) * 4).cast("bigint"))


def ascii_lower(text) -> Column:
    """Lower-case only the ASCII letters A-Z, leaving every other character as it is."""
    return F.translate(_col(text), ASCII_UPPER, ASCII_LOWER)


def is_present(text) -> Column:
    """Neither NULL nor empty text."""
    c = _col(text)
    return c.isNotNull() & (c != "")


def export_field(c, data_type: T.DataType) -> Column:
    """One field of an export line: NULL as empty, integers base 10, booleans true/false,
    timestamps `yyyy-MM-dd HH:mm:ss` in UTC."""
    col = _col(c)
    if isinstance(data_type, T.TimestampType):
        text = utc_timestamp_text(col)
    elif isinstance(data_type, T.BooleanType):
        text = F.when(col, F.lit("true")).when(~col, F.lit("false"))
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def export_line(schema: T.StructType) -> Column:
    """A row as the export writes it: fields in column order joined by commas."""
    return F.concat_ws(",", *[export_field(f.name, f.dataType) for f in schema.fields])
