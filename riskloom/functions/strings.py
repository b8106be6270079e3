"""String cleaning expressions.

Two kinds of trimming are used on purpose.  ``trim_spaces`` removes only the
space character U+0020, as SQL ``trim`` does; staging uses it, so a tab or a
no-break space is kept.  ``strip_ws`` removes every Unicode white-space
character (the set Python's ``str.strip`` removes, including the information
separators U+001C-U+001F); IDs and narratives use it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Every Unicode white-space character and the information separators.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove all surrounding Unicode white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def trim_spaces(c: Column | str) -> Column:
    """Remove surrounding U+0020 spaces only; NULL stays NULL."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces, then turn the empty string into NULL."""
    return F.nullif(trim_spaces(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when NULL or empty after trimming U+0020 spaces."""
    col = _col(c)
    return col.isNull() | (F.trim(col) == F.lit(""))
