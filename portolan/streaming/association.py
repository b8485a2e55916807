"""Category-term Jaccard scores kept current while vector lines stream in.

The assignments are static; vector lines arrive as files. The terms of each micro-batch's
documents are stored with it. Of a document that arrives again only terms that no earlier
batch had count, so it adds nothing twice. Earlier terms are read for such documents alone.
Each micro-batch turns only its new pairs into count deltas: documents per
term, and documents per (category, term) through a join with the static assignments. The
counts are stored as one version per batch id, each computed from the previous version,
so replaying a batch after a restart rewrites the same version. The scores are then
recomputed from the counts, whose size is bounded by categories x vocabulary, not by the
number of documents, and replace the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from portolan.functions.ratios import jaccard_ratio
from portolan.operators.joins import broadcast_if_bounded, broadcast_if_source_bounded
from portolan.plans.association import document_frequency, document_sets
from portolan.sources.text_lines import parse_vector_lines
from portolan.streaming.versions import earlier_versions, previous_version, write_version


def new_terms(arrived: DataFrame, earlier: DataFrame) -> DataFrame:
    """``(doc_id, terms)`` of ``arrived`` without the terms that the document has in ``earlier``."""
    again = earlier.select("doc_id").join(arrived.select("doc_id"), "doc_id", "left_semi").distinct().checkpoint(eager=True)
    known = earlier.join(broadcast_if_bounded(again), "doc_id").groupBy("doc_id").agg(F.flatten(F.collect_list("terms")).alias("known"))
    rows = arrived.join(broadcast_if_source_bounded(known, again), "doc_id", "left")
    return rows.select("doc_id", F.when(F.col("known").isNull(), F.col("terms")).otherwise(F.array_except("terms", "known")).alias("terms"))


def start_category_term_jaccard_stream(
    vector_line_stream: DataFrame,
    doc_category: DataFrame,
    result_path: str,
    counts_path: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the streaming query. ``vector_line_stream`` has ``file`` and ``line`` columns;
    ``doc_category`` holds the static (doc_id, category) assignments."""
    spark = vector_line_stream.sparkSession
    cats = document_sets(doc_category, "category", "categories").checkpoint(eager=True)
    n_c = document_frequency(cats, "categories", "category", "n_c").checkpoint(eager=True)
    pairs = (
        parse_vector_lines(vector_line_stream)
        .where(F.col("doc_id").isNotNull() & F.col("term_id").isNotNull())
    )
    terms_path, n_t_path, n_ct_path = (f"{counts_path}/{name}" for name in ("terms", "n_t", "n_ct"))

    def merge_batch(arrived_pairs: DataFrame, batch_id: int) -> None:
        arrived = write_version(document_sets(arrived_pairs, "term_id", "terms"), terms_path, batch_id)
        sets = new_terms(arrived, earlier_versions(spark, terms_path, batch_id, "doc_id string, terms array<string>"))
        d_t = document_frequency(sets, "terms", "term_id", "n_t")
        d_ct = (
            cats.join(sets, "doc_id")
            .select(F.explode("categories").alias("category"), "terms")
            .select("category", F.explode("terms").alias("term_id"))
            .groupBy("category", "term_id")
            .agg(F.count(F.lit(1)).alias("n_ct"))
        )
        n_t = (
            previous_version(spark, n_t_path, batch_id, "term_id string, n_t long")
            .unionByName(d_t)
            .groupBy("term_id")
            .agg(F.sum("n_t").alias("n_t"))
        )
        n_ct = (
            previous_version(spark, n_ct_path, batch_id, "category string, term_id string, n_ct long")
            .unionByName(d_ct)
            .groupBy("category", "term_id")
            .agg(F.sum("n_ct").alias("n_ct"))
        )
        stored_t = write_version(n_t, n_t_path, batch_id)
        stored_ct = write_version(n_ct, n_ct_path, batch_id)
        scores = stored_ct.join(n_c, "category").join(stored_t, "term_id").select(
            "category", "term_id", jaccard_ratio(F.col("n_ct"), F.col("n_c"), F.col("n_t")).alias("jaccard")
        )
        scores.write.mode("overwrite").parquet(result_path)

    writer = pairs.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(merge_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_vector_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Vector lines arriving as Parquet files with ``file`` and ``line`` columns."""
    reader = spark.readStream.schema("file string, line string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)
