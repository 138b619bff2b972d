"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 hex of the columns' text joined by '-', NULL written as ''.

    The text of a time column is its exact ISO form (seconds, plus a fraction
    only when present), so the key depends on the values alone and is the
    same in every table, run and machine.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in cols]
    return F.md5(F.concat_ws("-", *parts))
