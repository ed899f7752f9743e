"""Calendar months of Unix-second timestamps, independent of the session time zone.

Grouping uses the first day of the month as a `DateType` (an integer inside Spark), and the
`MM/yyyy` label is formatted only after aggregation, on one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

UTC = "UTC"
MONTH_FORMAT = "MM/yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(seconds) -> Column:
    """The UTC calendar day of a Unix-second timestamp, as a date."""
    return F.date_from_unix_date(F.floor(_col(seconds) / 86400).cast("int"))


def local_datetime(seconds, zone: str = UTC) -> Column:
    """Wall-clock time in `zone` of a Unix-second timestamp, as TIMESTAMP_NTZ."""
    utc_wall = F.timestamp_add("SECOND", _col(seconds), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    if zone == UTC:
        return utc_wall
    return F.convert_timezone(F.lit(UTC), F.lit(zone), utc_wall)


def month_start(seconds, zone: str = UTC) -> Column:
    """First day of the calendar month, in `zone`, of a Unix-second timestamp."""
    if zone == UTC:
        return F.trunc(utc_date(seconds), "month")
    return F.trunc(local_datetime(seconds, zone).cast("date"), "month")


def month_label(start) -> Column:
    """`MM/yyyy` text of a date. A date formats to its own day in any session zone."""
    return F.date_format(_col(start), MONTH_FORMAT)


def epoch_to_month(seconds, zone: str = UTC) -> Column:
    """`MM/yyyy` label of the calendar month of a Unix-second timestamp in `zone`."""
    return month_label(month_start(seconds, zone))


def label_to_month_start(label) -> Column:
    """The first day of a month given as `MM/yyyy`."""
    return F.to_date(_col(label), MONTH_FORMAT)


def utc_timestamp_text(ts) -> Column:
    """`yyyy-MM-dd HH:mm:ss` text of a timestamp in UTC, whatever the session zone."""
    secs = F.unix_seconds(_col(ts))
    day = F.floor(secs / 86400)
    sod = secs - day * 86400
    return F.concat(
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"), F.lit(" "),
        F.lpad(F.floor(sod / 3600).cast("string"), 2, "0"), F.lit(":"),
        F.lpad(F.floor(sod % 3600 / 60).cast("string"), 2, "0"), F.lit(":"),
        F.lpad((sod % 60).cast("string"), 2, "0"),
    )


def parse_utc_timestamp(text) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` text written in UTC to a timestamp; bad text gives NULL."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
