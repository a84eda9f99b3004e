"""Size checks that guard broadcasts.

A side is broadcast only after its row count is measured and found under a limit;
above the limit the join is left to Spark's shuffle join, which adaptive execution
can split when keys are skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a small side (word lists, type tables) may have to be broadcast.
# At about 100 bytes a row this keeps the broadcast near 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows (counts at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def bounded_counts(*dfs: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> list[int]:
    """Row counts of several small tables in one job; a count above ``max_rows`` is capped
    at ``max_rows + 1`` (enough to know the table is not small)."""
    if not dfs:
        return []
    tagged = None
    for i, df in enumerate(dfs):
        part = df.limit(max_rows + 1).select(F.lit(i).alias("table"))
        tagged = part if tagged is None else tagged.unionByName(part)
    found = {r["table"]: r["n"] for r in tagged.groupBy("table").agg(F.count("*").alias("n")).collect()}
    return [found.get(i, 0) for i in range(len(dfs))]


def broadcast_when(df: DataFrame, small: bool) -> DataFrame:
    """Mark ``df`` for broadcast when a size check already proved it small.

    Used for tables derived from a checked table by filters, projections or
    aggregation, which can only be smaller than their source.
    """
    return F.broadcast(df) if small else df
