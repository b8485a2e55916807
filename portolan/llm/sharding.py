"""Shards of nearly equal size that never split a group of equal texts.

Groups are ordered by a fingerprint of their text, so every shard is a random mix of the corpus.
The smallest capacity with which the ordered groups fit the shards is found by binary search;
each candidate is checked by filling shard after shard as far as it goes, and the shards are cut
where the check of the smallest one cuts. A group larger than the capacity has a shard alone.

The search runs on sums over fingerprint ranges. It starts with coarse ranges, splits those that hold
far more than most until large groups stand alone, and then only those in which a cut can fall, until
these are single groups. So the result is exact, and the calling process holds some ten thousand sums
however many groups there are.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.llm.storage import stored

SHARDS = 24
#: Ranges at first are 2 ** FIRST_SHIFT fingerprints wide; each step splits them by 2 ** STEP.
FIRST_SHIFT = 50
STEP = 7
#: A range is large if it holds more than one part in this many of what a shard holds on average.
LARGE_PART = 128
#: Parts of a shard that are numbered side by side.
SLOT_PARTS = 1024


class Range(NamedTuple):
    """Groups whose fingerprints have all but the last ``shift`` bits in common."""

    first: int
    size: int
    single: bool
    shift: int


class Ranges:
    """Fingerprint ranges in order."""

    def __init__(self, rows: list[Range]):
        self.rows = sorted(rows)
        self.ends = [0, *accumulate(r.size for r in self.rows)]

    def fill(self, capacity: int, shards: int) -> tuple[list[int], bool]:
        """Where each shard ends if no range is split, and whether all ranges fit."""
        at, cuts = 0, []
        for _ in range(shards):
            reach = bisect_right(self.ends, self.ends[at] + capacity) - 1
            if reach == at < len(self.rows) and self.rows[at].single:
                reach += 1
            at = reach
            cuts.append(at)
        return cuts, at == len(self.rows)

    def pour(self, capacity: int, shards: int) -> tuple[list[int], bool]:
        """The same if ranges of several groups could be split anywhere; the ranges that are cut."""
        at, cuts, total = 0, [], self.ends[-1]
        for _ in range(shards):
            reach = min(at + capacity, total)
            k = bisect_right(self.ends, reach) - 1
            if k < len(self.rows) and self.rows[k].single:
                reach = self.ends[k] if self.ends[k] > at else self.ends[k + 1]
            at = reach
            cuts.append(min(bisect_right(self.ends, at) - 1, len(self.rows)))
        return cuts, at == total

    def smallest(self, check, shards: int) -> int:
        low, high = 0, self.ends[-1]
        while low < high:
            middle = (low + high) // 2
            if check(middle, shards)[1]:
                high = middle
            else:
                low = middle + 1
        return low

    def open_ranges(self, shards: int) -> set[int]:
        """Ranges of several groups that are large, or else those in which a cut of the best partition can fall."""
        large = {k for k, r in enumerate(self.rows) if not r.single and r.size * shards * LARGE_PART > self.ends[-1]}
        if large:
            return large
        least, most = self.smallest(self.pour, shards), self.smallest(self.fill, shards)
        windows = zip(self.fill(least, shards)[0], self.pour(most, shards)[0], strict=True)
        return {k for a, b in windows for k in range(a, min(b + 1, len(self.rows))) if not self.rows[k].single}


def cut_keys(groups: DataFrame, shards: int) -> list[int]:
    """The fingerprints at which new shards begin. ``groups`` has ``key`` and ``size``."""

    def sums(rows: DataFrame, shift: int) -> list[Range]:
        part = F.shiftright("key", shift)
        found = rows.groupBy(part.alias("part")).agg(F.min("key"), F.sum("size"), F.count("*")).collect()
        return [Range(first, size, n == 1, shift) for _, first, size, n in found]

    ranges = Ranges(sums(groups, FIRST_SHIFT))
    while split := ranges.open_ranges(shards):
        rows = [r for k, r in enumerate(ranges.rows) if k not in split]
        for shift in {ranges.rows[k].shift for k in split}:
            parts = [ranges.rows[k].first >> shift for k in split if ranges.rows[k].shift == shift]
            rows += sums(groups.where(F.shiftright("key", shift).isin(parts)), max(shift - STEP, 0))
        ranges = Ranges(rows)
    cuts, _ = ranges.fill(ranges.smallest(ranges.fill, shards), shards)
    return [ranges.rows[k].first for k in cuts if k < len(ranges.rows)]


def assign_shards(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs``.

    ``size`` is the text's UTF-8 length plus 8 bytes; null counts as empty. Equal texts, repeated
    rows included, share a shard. ``slot`` numbers a shard's rows from 0 without gaps.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(content) + 8).cast("long").alias("size"),
            F.crc32(content.cast("binary")).alias("text_crc32"),
            F.xxhash64(content).alias("key"),
        ),
        "shard-rows",
    )
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("size")), "shard-groups")
    starts = cut_keys(groups, shards)
    shard = reduce(Column.__add__, ((F.col("key") >= k).cast("int") for k in starts), F.lit(0))
    part = F.pmod(F.xxhash64("doc_id", "key"), F.lit(SLOT_PARTS)).cast("int")
    placed = rows.withColumn("shard", shard).withColumn("part", part)
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return (
        placed.withColumn("within", within)
        .join(F.broadcast(offsets), ["shard", "part"])  # at most shards * SLOT_PARTS rows
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("within") - 1).alias("slot"))
    )


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = assign_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
