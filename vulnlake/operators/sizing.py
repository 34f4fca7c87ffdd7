"""Broadcast hints behind a size check.

Reference lists (OS rules, the CWE and CAPEC catalogues) are small and fixed
in practice; joins against them carry a broadcast hint only when a count of
the list confirms it, and fall back to a plain join (shuffle, with adaptive
execution free to choose) when it does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (never counts past max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def hinted(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df
