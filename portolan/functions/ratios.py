"""Guarded arithmetic for association scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def jaccard_ratio(shared: Column, left: Column, right: Column) -> Column:
    """``shared / (left + right - shared)``: the Jaccard index from two set sizes and their
    intersection size, by inclusion-exclusion."""
    return ratio_or_infinity(shared, left + right - shared)


def ratio_or_infinity(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, +Infinity when the denominator is 0.

    Counts inflated by repeated input can make a union size 0; ANSI division would raise.
    """
    return F.when(denominator == 0, F.lit(float("inf"))).otherwise(
        numerator.cast("double") / denominator.cast("double")
    )
