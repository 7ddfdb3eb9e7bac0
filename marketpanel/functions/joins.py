"""Join helpers: broadcast a side only after checking that it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSION_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap on a large
    input; beyond the bound the join is left to the planner (sort-merge, with
    AQE splitting skewed partitions). Used for the run table, where one run (the
    initial backfill) can own most of the feed and a shuffle join on ``run_id``
    would put all of it in one task.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
