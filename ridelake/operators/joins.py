"""Joins against small dimensions, with a checked size before broadcasting."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# A dimension is broadcast only when it has at most this many rows and this
# many bytes of data; larger ones fall back to a shuffle join, which AQE may
# still turn into a broadcast (or split, if a key is skewed) at run time.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 128 * 1024 * 1024

# Bytes per value of fixed-width types.
FIXED_WIDTHS = {"boolean": 1, "tinyint": 1, "smallint": 2, "int": 4, "bigint": 8, "float": 4,
                "double": 8, "date": 4, "timestamp": 8, "timestamp_ntz": 8}


def _value_bytes(name: str, type_name: str):
    """Bytes of one value: fixed width, or the exact length of text and binary."""
    c = F.col(f"`{name}`")
    if type_name in FIXED_WIDTHS:
        return F.lit(FIXED_WIDTHS[type_name])
    if type_name.startswith("decimal"):
        return F.lit(16)
    if type_name in ("string", "binary"):
        return F.coalesce(F.octet_length(c), F.lit(0))
    return F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0))


def bounded_broadcast(dim: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT,
                      byte_limit: int = BROADCAST_BYTE_LIMIT,
                      name: str = "dimension") -> DataFrame:
    """Mark ``dim`` for broadcast after proving it is small.

    One small job counts at most ``row_limit + 1`` rows and sums their bytes
    (fixed widths, exact lengths of text); only when both stay within the
    limits is the dimension broadcast.  The check stays cheap whatever the
    dimension's real size, because it stops after ``row_limit + 1`` rows.
    """
    row_bytes = None
    for field_name, type_name in dim.dtypes:
        b = _value_bytes(field_name, type_name)
        row_bytes = b if row_bytes is None else row_bytes + b
    measured = dim.limit(row_limit + 1).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(row_bytes if row_bytes is not None else F.lit(0)), F.lit(0))
         .alias("bytes")).first()
    if measured["rows"] <= row_limit and measured["bytes"] <= byte_limit:
        return F.broadcast(dim)
    log.warning("%s has %s rows and %s bytes (limits %d, %d); joining without broadcast",
                name, measured["rows"], measured["bytes"], row_limit, byte_limit)
    return dim


def attach_role(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                columns: dict[str, str], how: str = "inner") -> DataFrame:
    """Join one role of a dimension (e.g. pickup zone) and rename its columns.

    ``columns`` maps dimension column -> output name.  ``dim`` should already
    be marked for broadcast by :func:`bounded_broadcast`; the dimension key
    must be unique so that no fact row is repeated.
    """
    role = dim.select(F.col(dim_key).alias("__role_key"),
                      *[F.col(src).alias(dst) for src, dst in columns.items()])
    joined = facts.join(role, facts[fact_key] == role["__role_key"], how)
    return joined.drop("__role_key")
