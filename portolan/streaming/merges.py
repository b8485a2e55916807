"""Merging new input into stored result tables (upserts), idempotent per input slice.

A store is a folder of versioned Parquet tables::

    <store>/counts/v=<n>/   the result table after n merges
    <store>/merged/v=<n>/   the ids of the slices merged so far (written last: commit marker)

A merge reads the newest committed version, skips a slice id already merged, adds the
slice's counts (NULL keys match NULL keys, as in a group-by), and writes version n+1. A
merge interrupted before its commit marker is simply redone by the next merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.plans.traffic import daily_station_counts
from portolan.session import shared_folder
from portolan.sources.text_lines import VECTOR_FILES, parse_vector_lines, vector_lines
from portolan.streaming.versions import read_if_stored

VERSION = "v"


def _latest_version(spark: SparkSession, store: str) -> int | None:
    merged = read_if_stored(spark, f"{store}/merged", f"slice_id string, {VERSION} int")
    return merged.agg(F.max(VERSION)).first()[0]


def _merged_ids(spark: SparkSession, store: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{store}/merged/{VERSION}={version}")


def read_store(spark: SparkSession, store: str) -> DataFrame | None:
    """The newest committed result table of a store, or None when nothing was merged."""
    version = _latest_version(spark, store)
    if version is None:
        return None
    return spark.read.parquet(f"{store}/counts/{VERSION}={version}")


def _merge(spark: SparkSession, store: str, slice_id: str, delta, keys: list[str], value: str) -> DataFrame:
    version = _latest_version(spark, store)
    if version is not None:
        merged = _merged_ids(spark, store, version)
        if merged.where(F.col("slice_id") == slice_id).limit(1).count() > 0:
            return read_store(spark, store)
        current = spark.read.parquet(f"{store}/counts/{VERSION}={version}")
        combined = current.unionByName(delta()).groupBy(*keys).agg(F.sum(value).alias(value))
        ledger = merged.unionByName(spark.createDataFrame([(slice_id,)], "slice_id string"))
        nxt = version + 1
    else:
        combined = delta()
        ledger = spark.createDataFrame([(slice_id,)], "slice_id string")
        nxt = 1
    combined.write.mode("overwrite").parquet(f"{store}/counts/{VERSION}={nxt}")
    ledger.write.mode("overwrite").parquet(f"{store}/merged/{VERSION}={nxt}")
    return spark.read.parquet(f"{store}/counts/{VERSION}={nxt}")


def merge_daily_station_counts(store: str, slice_log: DataFrame, slice_id: str) -> DataFrame:
    """Add a slice of the typed log to the stored (day, station) counts: existing keys grow
    by the slice's counts and new keys are inserted. A slice id merged before is skipped.
    Returns the stored table after the merge."""
    spark = slice_log.sparkSession
    return _merge(spark, store, slice_id, lambda: daily_station_counts(slice_log), ["day", "station"], "report_count")


def merge_term_doc_frequency(store: str, file_lines: DataFrame, file_id: str) -> DataFrame:
    """Add one vector file to the stored term document frequencies.

    Documents may appear in several files, so the store also keeps, per merged file, the
    (document, term) pairs that file added and its document ids; a new file counts only
    pairs no earlier file had. Documents seen before are found first on the document ids
    (one row per document); only their pairs are checked against the stored pairs, which
    are read through a semi-join on those documents - broadcast by adaptive execution when
    few - instead of shuffling every stored pair. Merging a file twice changes nothing.
    Returns ``(term_id, n_t)`` after the merge.
    """
    spark = file_lines.sparkSession
    version = _latest_version(spark, store)
    if version is not None and _merged_ids(spark, store, version).where(F.col("slice_id") == file_id).limit(1).count():
        return read_store(spark, store)
    pairs = parse_vector_lines(file_lines).where(F.col("doc_id").isNotNull() & F.col("term_id").isNotNull())
    fresh = pairs.select("doc_id", "term_id").distinct()
    # A merge that stopped halfway leaves pairs that were never counted, so only merged files are looked at.
    merged = [] if version is None else [r.slice_id for r in _merged_ids(spark, store, version).collect()]
    counted = F.col("file_id").cast("string").isin(merged)
    seen_docs = read_if_stored(spark, f"{store}/docs", "doc_id string, file_id string").where(counted).select("doc_id")
    seen_pairs = read_if_stored(spark, f"{store}/pairs", "doc_id string, term_id string, file_id string").where(counted)
    again = fresh.select("doc_id").distinct().join(seen_docs, "doc_id", "left_semi")
    known = seen_pairs.select("doc_id", "term_id").join(again, "doc_id", "left_semi")
    fresh = fresh.join(known, ["doc_id", "term_id"], "left_anti")
    fresh.write.mode("overwrite").parquet(f"{store}/pairs/file_id={file_id}")
    added = spark.read.parquet(f"{store}/pairs/file_id={file_id}")
    parse_vector_lines(file_lines).select("doc_id").where(F.col("doc_id").isNotNull()).distinct().write.mode(
        "overwrite"
    ).parquet(f"{store}/docs/file_id={file_id}")

    def delta() -> DataFrame:
        return added.groupBy("term_id").agg(F.count(F.lit(1)).alias("n_t"))

    return _merge(spark, store, file_id, delta, ["term_id"], "n_t")


def merge_term_doc_frequency_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the five vector files of the stored collection one by one, in publication order,
    into a fresh store under the checkpoint folder; returns the final frequencies."""
    store = shared_folder(spark, "term-doc-frequency")
    lines = vector_lines(spark, tables_dir)
    result = None
    for name in VECTOR_FILES:
        result = merge_term_doc_frequency(store, lines.where(F.col("file") == name), name)
    return result


