"""Relational division: groups that contain every value of a given set."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bits that a signed 64-bit mask holds besides its sign.
MASK_BITS = 63


def covers_all(value: Column, values: list) -> Column:
    """Aggregate expression: true when the group holds every one of ``values``.

    A group's state is one bit per value, in as many 64-bit masks as the set needs. ``bit_or``
    combines them before the shuffle, and also works on streams.
    """
    values = sorted(set(values))

    def covers(part: list) -> Column:
        bits = reduce(lambda other, i: F.when(value == F.lit(part[i]), F.lit(1 << i)).otherwise(other), range(len(part)), F.lit(0))
        return F.coalesce(F.bit_or(bits.cast("long")), F.lit(0)) == F.lit((1 << len(part)) - 1)

    parts = [values[i : i + MASK_BITS] for i in range(0, len(values), MASK_BITS)]
    return reduce(Column.__and__, map(covers, parts), F.lit(True))
