"""Checks on a categorised collection's inputs: coverage, repeats and per-file loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.functions.ratios import jaccard_ratio
from portolan.functions.tokens import token_at
from portolan.operators.joins import broadcast_if_source_bounded
from portolan.plans.association import document_frequency, document_sets, term_doc_frequency
from portolan.sources.text_lines import (
    TEXT_RELATIONS_CTE_SQL,
    doc_categories,
    doc_terms,
    term_dictionary,
    tokenized,
    vector_line_terms,
    vector_lines,
)


def category_sets(doc_category: DataFrame) -> DataFrame:
    """``(doc_id, categories)``: each document's sorted distinct categories."""
    sets = document_sets(doc_category, "category", "categories")
    return sets.select("doc_id", F.array_sort("categories").alias("categories"))


def categories_per_document_histogram(doc_category: DataFrame) -> DataFrame:
    """How many documents carry m distinct categories, for each m present."""
    per_doc = doc_category.groupBy("doc_id").agg(F.count_distinct("category").cast("int").alias("categories"))
    return per_doc.groupBy("categories").agg(F.count(F.lit(1)).alias("documents"))


def category_pair_jaccard(doc_category: DataFrame) -> DataFrame:
    """For every pair of categories sharing a document (``category_a < category_b``), the
    shared documents and the Jaccard index of their document sets.

    Documents are first grouped by their category set; pairs are generated once per distinct
    set and weighted by its number of documents. The work then grows with the number of
    distinct category combinations, not with documents times pairs per document.
    """
    per_doc = category_sets(doc_category)
    sets = per_doc.groupBy("categories").agg(F.count(F.lit(1)).alias("docs"))
    firsts = sets.select(F.posexplode("categories").alias("i", "category_a"), "categories", "docs")
    pairs = firsts.select(
        "category_a",
        F.explode(F.slice("categories", F.col("i") + 2, F.size("categories"))).alias("category_b"),
        "docs",
    )
    shared = pairs.groupBy("category_a", "category_b").agg(F.sum("docs").alias("shared"))
    n_c = document_frequency(per_doc, "categories", "category", "n")
    na = n_c.select(F.col("category").alias("category_a"), F.col("n").alias("n_a"))
    nb = n_c.select(F.col("category").alias("category_b"), F.col("n").alias("n_b"))
    return (
        shared.join(na, "category_a")
        .join(nb, "category_b")
        .select(
            "category_a",
            "category_b",
            F.col("shared").cast("long").alias("shared"),
            jaccard_ratio(F.col("shared"), F.col("n_a"), F.col("n_b")).alias("jaccard"),
        )
    )


def document_length_by_category(doc_category: DataFrame, doc_term: DataFrame) -> DataFrame:
    """Per category: its documents having at least one vector entry, and their mean number of
    distinct term ids."""
    lengths = document_sets(doc_term, "term_id", "terms").select("doc_id", F.size("terms").alias("length"))
    cats = document_sets(doc_category, "category", "categories")
    per_category = cats.join(lengths, "doc_id").select(F.explode("categories").alias("category"), "length")
    return per_category.groupBy("category").agg(F.count(F.lit(1)).alias("documents"), F.avg("length").alias("avg_terms"))


def unknown_vector_terms(doc_term: DataFrame, term_dict: DataFrame) -> DataFrame:
    """Term ids used in vectors without a dictionary pair, with their document frequency."""
    ids = term_dict.select("term_id")
    known = broadcast_if_source_bounded(ids.distinct(), ids)
    return term_doc_frequency(doc_term).join(known, "term_id", "left_anti")


def orphan_documents(doc_category: DataFrame, vector_docs: DataFrame) -> DataFrame:
    """Documents on exactly one side: ``'no_vector'`` (assigned, no vector line) or
    ``'no_category'`` (vector line, no assignment). One aggregation over the union of both
    id lists marks each document's sides."""
    sides = doc_category.select("doc_id", F.lit(1).alias("side")).unionByName(
        vector_docs.select("doc_id", F.lit(2).alias("side"))
    )
    marked = sides.groupBy("doc_id").agg(F.bit_or("side").alias("mask"))
    return marked.where(F.col("mask") != 3).select(
        "doc_id", F.when(F.col("mask") == 1, "no_vector").otherwise("no_category").alias("side")
    )


def duplicate_assignment_report(doc_category: DataFrame) -> DataFrame:
    """Assignments (category, doc id) written on two or more lines."""
    return (
        doc_category.groupBy("category", "doc_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def shared_stems(term_dict: DataFrame) -> DataFrame:
    """Stems paired with two or more distinct term ids, with the sorted ids."""
    return (
        term_dict.groupBy("stem")
        .agg(F.array_sort(F.collect_set("term_id")).alias("term_ids"))
        .select("stem", "term_ids", F.size("term_ids").alias("n"))
        .where(F.col("n") >= 2)
    )


def vector_file_summary(lines: DataFrame) -> DataFrame:
    """Per vector file: lines, blank lines, id-only lines, distinct documents and entries."""
    t = tokenized(lines, "file")
    n = F.size("t")
    return t.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(n == 0, 1)).alias("blank_lines"),
        F.count(F.when(n == 1, 1)).alias("id_only_lines"),
        F.count_distinct(token_at("t", 0)).alias("documents"),
        F.coalesce(F.sum(F.when(n > 0, n - 1)), F.lit(0)).cast("long").alias("entries"),
    )


CATEGORIES_PER_DOCUMENT_HISTOGRAM_SQL = TEXT_RELATIONS_CTE_SQL + """
SELECT categories, count(*) AS documents FROM (
  SELECT doc_id, CAST(count(DISTINCT category) AS INTEGER) AS categories FROM doc_category GROUP BY doc_id
) GROUP BY categories
"""

CATEGORY_PAIR_JACCARD_SQL = TEXT_RELATIONS_CTE_SQL + """,
dc AS (SELECT DISTINCT doc_id, category FROM doc_category),
n AS (SELECT category, count(*) AS n FROM dc GROUP BY category),
shared AS (SELECT a.category AS category_a, b.category AS category_b, count(*) AS shared
           FROM dc a JOIN dc b ON a.doc_id = b.doc_id AND a.category < b.category GROUP BY 1, 2)
SELECT category_a, category_b, shared, shared::DOUBLE / (na.n + nb.n - shared) AS jaccard
FROM shared JOIN n na ON na.category = category_a JOIN n nb ON nb.category = category_b
"""

DOCUMENT_LENGTH_BY_CATEGORY_SQL = TEXT_RELATIONS_CTE_SQL + """,
lengths AS (SELECT doc_id, count(DISTINCT term_id) AS length FROM doc_term GROUP BY doc_id),
dc AS (SELECT DISTINCT doc_id, category FROM doc_category)
SELECT category, count(*) AS documents, avg(length) AS avg_terms FROM dc JOIN lengths USING (doc_id) GROUP BY category
"""

UNKNOWN_VECTOR_TERMS_SQL = TEXT_RELATIONS_CTE_SQL + """
SELECT term_id, count(DISTINCT doc_id) AS n_t FROM doc_term
WHERE term_id NOT IN (SELECT term_id FROM term_dict) GROUP BY term_id
"""

ORPHAN_DOCUMENTS_SQL = TEXT_RELATIONS_CTE_SQL + """,
a AS (SELECT DISTINCT doc_id FROM doc_category),
v AS (SELECT DISTINCT t[1] AS doc_id FROM vec_tokens WHERE len(t) >= 1)
SELECT doc_id, 'no_vector' AS side FROM a WHERE doc_id NOT IN (SELECT doc_id FROM v)
UNION ALL
SELECT doc_id, 'no_category' FROM v WHERE doc_id NOT IN (SELECT doc_id FROM a)
"""

DUPLICATE_ASSIGNMENT_REPORT_SQL = TEXT_RELATIONS_CTE_SQL + """
SELECT category, doc_id, count(*) AS copies FROM doc_category GROUP BY category, doc_id HAVING count(*) >= 2
"""

SHARED_STEMS_SQL = TEXT_RELATIONS_CTE_SQL + """
SELECT stem, term_ids, CAST(len(term_ids) AS INTEGER) AS n FROM (
  SELECT stem, list_sort(list_distinct(list(term_id))) AS term_ids FROM term_dict GROUP BY stem
) WHERE len(term_ids) >= 2
"""

VECTOR_FILE_SUMMARY_SQL = TEXT_RELATIONS_CTE_SQL + """
SELECT file, count(*) AS lines, count(*) FILTER (WHERE len(t) = 0) AS blank_lines,
       count(*) FILTER (WHERE len(t) = 1) AS id_only_lines,
       count(DISTINCT CASE WHEN len(t) > 0 THEN t[1] END) AS documents,
       CAST(coalesce(sum(CASE WHEN len(t) > 0 THEN len(t) - 1 END), 0) AS BIGINT) AS entries
FROM vec_tokens GROUP BY file
"""


def vector_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doc ids of non-blank vector lines, entries or not."""
    return vector_line_terms(vector_lines(spark, tables_dir)).select("doc_id")


def categories_per_document_histogram_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories_per_document_histogram(doc_categories(spark, tables_dir))


def category_pair_jaccard_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_pair_jaccard(doc_categories(spark, tables_dir))


def document_length_by_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_length_by_category(doc_categories(spark, tables_dir), doc_terms(spark, tables_dir))


def unknown_vector_terms_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_vector_terms(doc_terms(spark, tables_dir), term_dictionary(spark, tables_dir))


def orphan_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_documents(doc_categories(spark, tables_dir), vector_documents(spark, tables_dir))


def duplicate_assignment_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_assignment_report(doc_categories(spark, tables_dir))


def shared_stems_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_stems(term_dictionary(spark, tables_dir))


def vector_file_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vector_file_summary(vector_lines(spark, tables_dir))


