"""Joins that stay even when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group is large if it holds more than one in this many rows; so there are fewer groups than this.
LARGE_ONE_IN = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per ``key`` and the number of
    its rows in column ``size``.

    Rows of large groups meet a broadcast copy of those groups, at most ``LARGE_ONE_IN`` rows
    whatever the input; all others are shuffled by key. Both inputs are read twice, so they
    should be stored tables. Null keys match nothing.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = groups.where(F.col(size) * LARGE_ONE_IN > total)
    usual = groups.where(F.col(size) * LARGE_ONE_IN <= total)
    rest = rows.join(F.broadcast(large.select(key)), key, "left_anti")
    return rest.join(usual, key).unionByName(rows.join(F.broadcast(large), key))
