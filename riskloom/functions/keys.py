"""Surrogate keys: lowercase hex MD5 of the lower-cased natural key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.strings import _col


def hashed_key(*parts: Column | str, sep: str = "|") -> Column:
    """``md5(lower(p1 || sep || coalesce(p2, '') ...))``; NULL when the first part is NULL.

    A one-part key is ``md5(lower(p1))``.  Later parts treat NULL as the empty
    string, so ``(Card, NULL)`` and ``(Card, '')`` share a key.
    """
    cols = [_col(p) for p in parts]
    pieces = [cols[0]]
    for c in cols[1:]:
        pieces.extend([F.lit(sep), F.coalesce(c, F.lit(""))])
    text = pieces[0] if len(pieces) == 1 else F.concat(*pieces)
    return F.when(cols[0].isNotNull(), F.md5(F.lower(text)))
