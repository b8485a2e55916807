"""Bloom filters, to find the few rows that a join is about before it shuffles them.

A filter is held in cells of 64 bits, so that Spark can merge what its tasks have marked.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits for each key, and the most that a filter has: 16 MB.
BITS_PER_KEY = 16
MAX_BITS = 2**27


def filter_bits(keys: DataFrame) -> int:
    """The size of a filter for the rows of ``keys``, a stored table."""
    return min(MAX_BITS, 1 << (max(keys.count(), 64) * BITS_PER_KEY - 1).bit_length())


def marked_cells(keys: DataFrame, place: Column) -> DataFrame:
    """``(cell, marks)`` of a filter with the bits ``place`` set."""
    marked = keys.select(place.alias("place")).selectExpr("shiftright(place, 6) AS cell", "shiftleft(1L, CAST(place % 64 AS INT)) AS mark")
    return marked.groupBy("cell").agg(F.bit_or("mark").alias("marks"))


def filter_array(cells: DataFrame, bits: int) -> np.ndarray:
    """All cells of a filter for use in Python tasks; ``cells`` has those with marks."""
    found = cells.select("cell", "marks").toArrow()
    out = np.zeros(max(bits // 64, 1), np.int64)
    out[found["cell"].to_numpy()] = found["marks"].to_numpy()
    return out


def is_marked(cells: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the bits ``places`` of a filter are set."""
    return (cells[places // 64] >> (places % 64) & 1).astype(bool)


def may_be_among(value: Column, keys: DataFrame, key: str) -> Column:
    """Whether ``value`` is perhaps in column ``key`` of ``keys``, a stored table of the same type.

    True for every value that is there, null included, and for about one in sixteen others. From some
    ten million keys on, more and more others pass, so a join has to follow.
    """
    bits = filter_bits(keys)
    marked = marked_cells(keys, F.pmod(F.xxhash64(key), F.lit(bits)))
    every = keys.sparkSession.range(bits // 64).selectExpr("id AS cell", "0L AS marks")
    cells = marked.union(every).groupBy("cell").agg(F.bit_or("marks").alias("marks"))
    row = cells.agg(F.sort_array(F.collect_list(F.struct("cell", "marks"))).alias("cells"))
    asked = F.pmod(F.xxhash64(value), F.lit(bits))
    cell = F.get(row.select("cells.marks").scalar(), F.shiftright(asked, 6).cast("int"))
    return F.getbit(cell, F.pmod(asked, F.lit(64)).cast("int")) == 1


def without(rows: DataFrame, dropped: DataFrame, value: Column, key: str, same: Column) -> DataFrame:
    """``rows`` but for those that are the ``same`` as one of ``dropped``, a stored table.

    Only rows whose ``value`` may be in column ``key`` of ``dropped`` are shuffled for the comparison.
    """
    asked = may_be_among(value, dropped, key)
    return rows.where(~asked).union(rows.where(asked).join(dropped, same, "left_anti"))
