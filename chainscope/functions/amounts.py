"""Exact amounts: wei texts to decimal(38,0), unit conversions and ratios.

Amounts in wei pass 64 bits, so they are kept as `decimal(38,0)` and summed exactly (ANSI mode
raises on overflow). Conversions to doubles happen once, after summing.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from chainscope.schemas import WEI

# A wei text is valid when, trimmed of spaces, it is base-10 digits with an optional leading
# '+', and its integer fits in 38 digits (leading zeros allowed).
WEI_TEXT_PATTERN = r"^\+?0*[0-9]{1,38}\z"
PLAIN_INTEGER_PATTERN = r"^[0-9]+\z"
WEI_PER_ETHER_EXPONENT = 18
BYTES_PER_GIGABYTE = 1e9


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wei_text_is_valid(text) -> Column:
    """True when the text is an exact integer amount; false for NULL and malformed text."""
    return F.coalesce(F.trim(_col(text)).rlike(WEI_TEXT_PATTERN), F.lit(False))


def parse_wei(text) -> Column:
    """The exact wei amount of a valid text, NULL otherwise."""
    digits = F.regexp_replace(F.trim(_col(text)), r"^\+", "")
    return F.when(wei_text_is_valid(text), digits.cast(WEI))


def parse_plain_long(text) -> Column:
    """A bigint from plain base-10 digits; NULL for anything else or beyond 64 bits."""
    c = _col(text)
    return F.when(c.rlike(PLAIN_INTEGER_PATTERN), c.try_cast("bigint"))


def parse_plain_decimal(text) -> Column:
    """An exact decimal(38,0) from plain base-10 digits (up to 38 significant); NULL otherwise."""
    c = _col(text)
    return F.when(c.rlike(r"^0*[0-9]{1,38}\z"), c.cast(WEI))


def exact_decimal(c) -> Column:
    """Widen an integer column to decimal(38,0) so sums never overflow 64 bits."""
    return _col(c).cast(WEI)


def wei_to_ether(wei) -> Column:
    """Wei to Ether as the double nearest the exact quotient (never rounds small totals to 0).

    The exact decimal text with an exponent is parsed by Java's correctly rounded parser.
    """
    return F.concat(_col(wei).cast("string"), F.lit(f"e-{WEI_PER_ETHER_EXPONENT}")).cast("double")


def bytes_to_gigabytes(n) -> Column:
    return _col(n).cast("double") / F.lit(BYTES_PER_GIGABYTE)


def ratio(numerator, denominator) -> Column:
    """Exact numerator over a count, as a double; divide after summing. NULL when the
    denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
