"""The date rule for raw complaint dates.

After surrounding white space is removed, a value parses when it is one of

* ``yyyy-MM-dd``,
* ``yyyy-MM-ddTHH:mm:ss`` followed by a UTC offset such as ``-05:00``,
* ``MM/dd/yyyy``,

and names a real calendar day.  Its *day* is the calendar day as written.  Its
*instant* is midnight UTC for the two bare-date forms and the written instant
for the offset form.  Everything else (empty, ``N/A``, ``2025-13-45``) is
unparseable and yields NULL.  All expressions here are independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.strings import _col, strip_ws

ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_OFFSET = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$"
US_DAY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
OFFSET_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"

_MICROS_PER_DAY = 86_400_000_000


def _offset_instant(s: Column) -> Column:
    return F.try_to_timestamp(s, F.lit(OFFSET_FORMAT))


def parse_day(c: Column | str) -> Column:
    """The calendar day a raw value names, or NULL when it does not parse."""
    s = strip_ws(c)
    iso = F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd")
    us = F.try_to_date(
        F.concat(F.substring(s, 7, 4), F.lit("-"), F.substring(s, 1, 2), F.lit("-"), F.substring(s, 4, 2)),
        "yyyy-MM-dd",
    )
    return (
        F.when(s.rlike(ISO_DAY), iso)
        .when(s.rlike(ISO_OFFSET) & _offset_instant(s).isNotNull(), iso)
        .when(s.rlike(US_DAY), us)
    )


def parse_instant(c: Column | str) -> Column:
    """The instant a raw value names (midnight UTC for bare days), or NULL."""
    s = strip_ws(c)
    day = parse_day(c)
    midnight = F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86_400))
    return F.when(s.rlike(ISO_OFFSET), F.when(day.isNotNull(), _offset_instant(s))).otherwise(midnight)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")
