"""Column expressions shared by the jobs (all JVM-side built-ins, no UDFs)."""

from riskloom.functions.dates import month_start, parse_day, parse_instant, utc_date
from riskloom.functions.keys import hashed_key
from riskloom.functions.numeric import ratio_pct, round_half_away
from riskloom.functions.strings import blank_to_null, is_blank, strip_ws, trim_spaces

__all__ = [
    "blank_to_null",
    "hashed_key",
    "is_blank",
    "month_start",
    "parse_day",
    "parse_instant",
    "ratio_pct",
    "round_half_away",
    "strip_ws",
    "trim_spaces",
    "utc_date",
]
