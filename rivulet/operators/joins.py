"""Join helpers: size-checked broadcast, null-safe keys, interval crops."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a sheet may have to be shipped whole to every task.
SHEET_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = SHEET_BROADCAST_ROWS) -> DataFrame:
    """Mark a rule sheet for broadcast after checking it has at most ``max_rows`` rows.

    The check is a bounded count (it stops reading after ``max_rows + 1`` rows).  A larger sheet is
    returned unmarked and the planner falls back to a shuffled join; adaptive execution may still
    broadcast it once the real size is known.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    """Join condition where NULL matches NULL on every key pair."""
    return reduce(lambda a, b: a & b, [left[lc].eqNullSafe(right[rc]) for lc, rc in pairs])
