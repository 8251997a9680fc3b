"""Join helpers: broadcast only sides whose size has been checked."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast explicitly.
# Larger sides are joined by shuffle, where adaptive execution may still
# convert to a broadcast from runtime statistics and splits skewed keys.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The check scans at most ``max_rows + 1`` rows, so it stays cheap for the
    small vocabulary slices and concept sets it guards.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal columns ``on``, where NULL equals NULL; the columns of ``left`` stay."""
    names = {c: f"_right_{c}" for c in on}
    right = right.withColumnsRenamed(names)
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(names[c])) for c in on])
    return left.join(right, same, how).drop(*names.values())
