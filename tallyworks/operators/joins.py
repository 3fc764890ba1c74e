"""Joins of a large table to a smaller one whose size is not known in advance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64_000_000
# Size of a row with a few numeric columns. Callers measure rows that contain text or vectors.
NARROW_ROW_BYTES = 64


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a table aggregated by the join key.

    The lookup is already partitioned by that key, so Spark would run its final aggregation in the
    join stage, where adaptive query execution can neither see its size nor split a hot key.
    Rebalancing gives it its own stage, so it is broadcast if small and hot keys are split otherwise.

    Unless ``spark.sql.adaptive.forceOptimizeSkewedJoin`` is set, Spark does not split hot keys if
    the next step groups by the join key again, so do such grouping before the join.
    """
    return df.join(
        lookup.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def fits_in_memory(n_rows: int, row_bytes: float = NARROW_ROW_BYTES) -> bool:
    """Return whether ``n_rows`` rows averaging ``row_bytes`` fit easily in one task's memory."""
    return n_rows <= MAX_BROADCAST_ROWS and n_rows * row_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(
    df: DataFrame, n_rows: int, row_bytes: float = NARROW_ROW_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``df`` fits in memory. ``n_rows`` is a measured upper bound."""
    return broadcast(df) if fits_in_memory(n_rows, row_bytes) else df
