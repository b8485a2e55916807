"""Joins whose strategy depends on a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reference tables up to this many rows are shipped to every task instead of shuffled.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The check reads at most ``max_rows + 1`` rows. Above the bound the join stays a shuffle
    join, where adaptive execution can still split skewed keys.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


def broadcast_if_source_bounded(
    derived: DataFrame, source: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """``derived`` marked for broadcast when ``source`` - the table it is computed from by
    projection, filtering, de-duplication or aggregation, so with at least as many rows -
    has at most ``max_rows`` rows. Counting the source needs no shuffle, unlike counting a
    de-duplicated or aggregated result."""
    if source.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(derived)
    return derived
