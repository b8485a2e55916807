"""Loading the text inputs of a categorised collection into relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan.session import shared_folder
from portolan.sources.sinks import write_table
from portolan.sources.text_lines import (
    TEXT_RELATIONS_CTE_SQL,
    category_lines,
    doc_terms,
    split_category_lines,
    term_dictionary,
)


def load_category_assignments(lines: DataFrame, malformed_path: str | None = None) -> tuple[DataFrame, int]:
    """``(assignments, malformed_count)``. One-token lines are set aside: written to
    ``malformed_path`` when given (replacing earlier output) and counted; blank lines are
    skipped. The count is one small job over the lines' first tokens."""
    kept, malformed = split_category_lines(lines)
    if malformed_path is not None:
        write_table(malformed, malformed_path)
        count = lines.sparkSession.read.parquet(malformed_path).count()
    else:
        count = malformed.count()
    return kept, count


def load_category_assignments_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored assignments; malformed lines are set aside under the checkpoint folder."""
    aside = shared_folder(spark, "malformed-assignments")
    kept, _ = load_category_assignments(category_lines(spark, tables_dir), aside)
    return kept


def load_term_vectors_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return doc_terms(spark, tables_dir)


def load_term_dictionary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return term_dictionary(spark, tables_dir)


LOAD_CATEGORY_ASSIGNMENTS_SQL = TEXT_RELATIONS_CTE_SQL + "SELECT doc_id, category FROM doc_category"
LOAD_TERM_VECTORS_SQL = TEXT_RELATIONS_CTE_SQL + "SELECT doc_id, term_id FROM doc_term"
LOAD_TERM_DICTIONARY_SQL = TEXT_RELATIONS_CTE_SQL + "SELECT term_id, stem FROM term_dict"
