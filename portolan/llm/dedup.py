"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. New texts are reduced to one row per
digest and anti-joined with it by a sort-merge join, for which the index is not shuffled; what
it lacked is appended. So each text stays known, whatever happens to the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.filters import without
from portolan.llm.skew import join_groups
from portolan.llm.storage import stored
from portolan.session import shared_folder

#: Buckets of an index; choose it so that one bucket of the final index fits a task.
INDEX_BUCKETS = 64


def open_index(spark: SparkSession, table: str, path: str, buckets: int = INDEX_BUCKETS) -> None:
    """Register the index that lies in ``path`` as ``table``; an empty folder is an empty index.

    An existing index must be opened with the number of buckets that it was made with.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT, delivery STRING) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )


def append_new(spark: SparkSession, table: str, texts: DataFrame, delivery: str) -> None:
    """Append the rows of ``texts`` (``digest``, ``keep_id``; one per digest) that the index lacks, as part of ``delivery``."""
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Num Buckets'").first()["data_type"])
    known = spark.table(table).select("digest")
    new = texts.select("digest", "keep_id", F.lit(delivery).alias("delivery")).repartition(buckets, "digest").hint("merge").join(known, "digest", "left_anti")
    new.sortWithinPartitions("digest").write.insertInto(table)


def text_digest(text: str) -> Column:
    """SHA-256 of the unchanged text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def deduplicate(docs: DataFrame, table: str, delivery: str = "", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add the texts of ``docs`` to the index ``table`` and tell for each row which one stays.

    Returns ``doc_id``, ``digest`` (SHA-256 of the unchanged text; null counts as empty),
    ``keep_id``, ``group_size`` (rows of ``docs`` with this text) and ``kept``. Of equal texts the
    one already in the index stays, or else the one with the largest id; of rows that repeat both
    id and text, one. Null ids stay only where a text has no other. ``delivery`` names the batch of
    documents: the same batch again, as after a failed job, has the same result, while in a batch of
    another name nothing stays that the index knows, not even the same rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), text_digest(text).alias("digest")), "text-digests")
    groups = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(groups, "text-groups")
    append_new(spark, table, groups, delivery)
    verdicts = stored(groups.drop("keep_id").hint("merge").join(spark.table(table), "digest"), "text-verdicts")
    found = join_groups(rows, verdicts, "digest", "group_size")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("delivery") == delivery)
    found = stored(found.withColumn("kept", kept).drop("delivery"), "row-verdicts")

    # Rows that repeat id and text are alike here, so they are counted and written out again.
    several = F.col("kept") & (F.col("group_size") > 1)
    alike = found.where(several).groupBy(*found.columns).agg(F.count("*").alias("n"))
    alike = alike.withColumn("n", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).withColumn("kept", F.col("n") == 1)
    return found.where(~several).unionByName(alike.drop("n"))


def deduplicate_afresh(docs: DataFrame) -> DataFrame:
    """``deduplicate`` against a new, empty index in the shared checkpoint folder."""
    spark, table = docs.sparkSession, f"digest_index_{uuid.uuid4().hex[:12]}"
    open_index(spark, table, shared_folder(spark, "digest-index"))
    found = deduplicate(docs, table)
    spark.sql(f"DROP TABLE {table}")  # the name only: the files stay, and the result doesn't need them
    return found


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which document with the same text stays."""
    found = deduplicate_afresh(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each text, with all its columns.

    Dropped rows are known by id and text, so another text under the same id stays. Of rows that
    repeat both, any one stays.
    """
    repeated = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("_repeated")
    dropped = deduplicate_afresh(docs).where("NOT kept").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), repeated)
    dropped = stored(dropped, "dropped-copies")
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (text_digest("text") == F.col("_digest"))
    single = without(docs, dropped, F.col("doc_id"), "_id", same)
    again = dropped.where("_repeated")
    if again.isEmpty():
        return single
    copies = docs.join(again, same, "left_semi").withColumn("_digest", text_digest("text"))
    return single.union(copies.dropDuplicates(["doc_id", "_digest"]).drop("_digest"))
