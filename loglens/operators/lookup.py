"""Joining the large request table with small lookup lists.

Scanner addresses, monitor agents and audited endpoints are lists of a
handful of rows that do not grow with the logs. They are broadcast only
after their row count is checked against a bound; a list beyond the bound
falls back to a shuffled join, so a mistaken or grown list can never be
shipped whole to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup list (rows) that is broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``small`` with a broadcast hint when it has at most ``max_rows`` rows,
    else unchanged (Spark then plans a shuffle join, with AQE free to
    re-plan at run time). The check reads at most ``max_rows + 1`` rows."""
    rows = small.limit(max_rows + 1).count()
    return F.broadcast(small) if rows <= max_rows else small


def distinct_values(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Distinct non-NULL values of one column, renamed, for a lookup join."""
    return df.select(F.col(column).alias(alias)).where(F.col(alias).isNotNull()).distinct()
