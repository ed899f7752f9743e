"""Column functions: months from Unix seconds, exact wei amounts, hex payload size, text forms.

All are compositions of built-in Spark SQL expressions, so they stay inside generated code.
"""

from chainscope.functions.amounts import (
    bytes_to_gigabytes, exact_decimal, parse_plain_decimal, parse_plain_long, parse_wei, ratio,
    wei_text_is_valid, wei_to_ether,
)
from chainscope.functions.text import (
    ascii_lower, export_line, format_two_decimals, hex_payload_bits, is_present,
)
from chainscope.functions.time import (
    epoch_to_month, label_to_month_start, local_datetime, month_label, month_start, utc_date,
)

__all__ = [
    "ascii_lower", "bytes_to_gigabytes", "epoch_to_month", "exact_decimal", "export_line",
    "format_two_decimals", "hex_payload_bits", "is_present", "label_to_month_start",
    "local_datetime", "month_label", "month_start", "parse_plain_decimal", "parse_plain_long",
    "parse_wei", "ratio", "utc_date", "wei_text_is_valid", "wei_to_ether",
]
