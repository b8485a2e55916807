"""Lines that many documents share, dropped everywhere but in one document.

Two Bloom filters find the lines worth a closer look: one holds the lines seen once, the other those
seen again while the first held them. Each task fills both for its own texts, and their merger marks
as seen again what two tasks have seen once. Only lines in the second filter are shuffled, as digests:
there they are counted exactly, and the document that keeps each is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.filters import filter_array, is_marked, may_be_among
from portolan.llm.skew import join_groups
from portolan.llm.storage import stored

MIN_CHARS = 40
MIN_DOCUMENTS = 5
#: A filter has a bit for each eight bytes of text, and this many at most: 128 MB go to each executor.
MAX_FILTER_BITS = 2**30
BLANKS = b" \t\n\v\f\r"


def line_digests(text: str | None, min_chars: int) -> list[bytes | None]:
    """For each line the SHA-256 of its key, None where the key is shorter than ``min_chars``.

    The key is the line without blanks at its ends and with A to Z in lower case.
    """
    keys = [line.strip(BLANKS).lower() for line in (text or "").encode().split(b"\n")]
    return [sha256(k).digest() if len(k) >= min_chars and len(k.decode()) >= min_chars else None for k in keys]


def places(digests: list[bytes], filter_bits: int) -> np.ndarray:
    """The two bits of a filter that stand for each digest."""
    values = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)[:, :2]
    return (values % np.uint64(filter_bits)).astype(np.int64)


def seen_again(docs: DataFrame, text: str, min_chars: int, filter_bits: int) -> np.ndarray:
    """The filter of lines seen again, in cells of 64 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [d for t in batch[0].to_pylist() for d in {*line_digests(t, min_chars)} - {None}]
            place, times = np.unique(places(found, filter_bits), return_counts=True)
            cell, starts = np.unique(place // 64, return_index=True)
            bit = np.left_shift(1, place % 64)
            once, again = (np.bitwise_or.reduceat(b, starts) if len(b) else b for b in (bit, np.where(times > 1, bit, 0)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (cell, once, again)], ["cell", "once", "again"])

    def merge(seen: Column, new: Column) -> Column:
        again = seen.again.bitwiseOR(new.again).bitwiseOR(seen.once.bitwiseAND(new.once))
        return F.struct(seen.once.bitwiseOR(new.once).alias("once"), again.alias("again"))

    nothing = F.struct(F.lit(0).cast("long").alias("once"), F.lit(0).cast("long").alias("again"))
    cells = docs.select(text).mapInArrow(run, "cell long, once long, again long").groupBy("cell")
    merged = cells.agg(F.aggregate(F.collect_list(F.struct("once", "again")), nothing, merge).alias("seen"))
    return filter_array(merged.select("cell", F.col("seen.again").alias("marks")).where("marks != 0"), filter_bits)


def shared_lines(docs: DataFrame, doc_id: str, text: str, min_chars: int, min_documents: int) -> DataFrame:
    """``(doc_id, digests)``: for each document that loses lines, the digests of their keys."""
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    filter_bits = min(MAX_FILTER_BITS, max(1 << 16, 1 << (total // 8).bit_length()))
    marks = spark.sparkContext.broadcast(seen_again(docs, text, min_chars, filter_bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_row, found = [], []
            for i, t in enumerate(batch[1].to_pylist()):
                own = sorted({*line_digests(t, min_chars)} - {None})
                of_row += [i] * len(own)
                found += own
            hit = np.flatnonzero(is_marked(marks.value, places(found, filter_bits)).all(1))
            ids = batch[0].take(pa.array(np.array(of_row, np.int64)[hit]))
            yield pa.RecordBatch.from_arrays([ids, pa.array([found[k] for k in hit], pa.binary())], ["doc_id", "digest"])

    id_type = f"doc_id {docs.schema[doc_id].dataType.simpleString()}"
    suspects = stored(docs.select(doc_id, text).mapInArrow(run, f"{id_type}, digest binary"), "suspected-lines")
    counted = suspects.groupBy("digest").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
    repeated = stored(counted.where(F.col("documents") >= min_documents), "repeated-lines")
    found = join_groups(suspects, repeated, "digest", "documents")
    return found.where(~F.col("doc_id").eqNullSafe(F.col("keeper"))).groupBy("doc_id").agg(F.collect_set("digest").alias("digests"))


def drop_shared_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)`` for every row of ``docs``, without the lines that others share.

    Lines are compared without blanks at their ends and without regard to the case of A to Z. A line of
    ``min_chars`` characters or more that at least ``min_documents`` rows hold stays only in the one
    with the largest id, there as often as it occurs. Null counts as an empty text, which is one empty
    line. Rows with the same id keep a line together; a row without an id keeps one only if no holder
    has an id. An empty table gives an empty result; other columns are ignored. Beyond some hundred
    million long lines, more and more of them pass the filter and are counted; the result is the same.
    """
    id_type = f"doc_id {docs.schema[doc_id].dataType.simpleString()}"
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    shared = stored(shared_lines(rows, "doc_id", "text", min_chars, min_documents), "dropped-lines")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for t, dropped in zip(batch["text"].to_pylist(), batch["digests"].to_pylist(), strict=True):
                lines = kept = t.split("\n")
                if dropped:
                    dropped = set(dropped)
                    kept = [line for line, d in zip(lines, line_digests(t, min_chars), strict=True) if d not in dropped]
                texts.append("\n".join(kept))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            columns = [batch["doc_id"], pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_lines", "n_dropped"])

    loses = may_be_among(F.col("doc_id"), shared, "doc_id")  # the texts of all others stay where they are
    same = F.col("doc_id").eqNullSafe(F.col("_id"))
    # What documents lose grows with them, so it is never broadcast.
    changed = rows.where(loses).hint("merge").join(shared.withColumnRenamed("doc_id", "_id"), same, "left").drop("_id")
    unchanged = rows.where(~loses).withColumn("digests", F.lit(None).cast("array<binary>"))
    return changed.unionByName(unchanged).mapInArrow(run, f"{id_type}, text string, n_lines long, n_dropped long")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of lines, of lines dropped because others share them, and a digest of the rest."""
    cleaned = drop_shared_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
