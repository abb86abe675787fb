"""Repeatable pseudo-random draws as column expressions.

``u01(seed, k1, k2, ...)`` is the first 8 hex digits of the MD5 digest of
``"seed:k1:k2"`` (decimal text joined by ':'), read as an unsigned 32-bit
integer and divided by 2**32.  It depends only on the keys, never on
partitioning or row order, so a split or a starting factor is the same on any
cluster and can be recomputed in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _as_text(value) -> Column:
    if isinstance(value, Column):
        return value.cast("string")
    if isinstance(value, str):
        return F.col(value).cast("string")
    return F.lit(str(value))


def u01(seed, *keys) -> Column:
    """Uniform [0, 1) value hashed from a seed and key columns (names, columns or literals)."""
    text = F.concat_ws(":", F.lit(str(seed)), *[_as_text(k) for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def u01_sql(seed, *keys: str) -> str:
    """The same draw as DuckDB SQL text, for reference queries."""
    parts = " || ':' || ".join([f"'{seed}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"(('0x' || substr(md5({parts}), 1, 8))::BIGINT / 4294967296.0)"
