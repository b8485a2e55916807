"""Loaders for the three line-oriented text inputs of a categorised collection.

* Category assignments: ``CATEGORY DOC_ID [ignored ...]``.
* Term vectors (several files): ``DOC_ID TERM:WEIGHT TERM:WEIGHT ...``.
* Term dictionary: ``STEM TERM_ID [ignored ...]``.

Tokens are maximal runs of non-white-space, so padding and tabs never shift fields. Ids stay
text: ``007`` is not ``7`` and category codes are case-sensitive. Parsing is one ``select``
over the lines, so it is pipelined into the scan and generated code.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.functions.tokens import entry_term_id, line_tokens, token_at, token_tail

CATEGORY_TABLE = "topic_lines"
VECTOR_TABLE = "vector_lines"
DICTIONARY_TABLE = "stem_lines"
TRAINING_VECTOR_FILE = "vectors_train.dat"
# The vector files of one collection, in the order they are published.
VECTOR_FILES = [
    "vectors_train.dat",
    "vectors_test_pt0.dat",
    "vectors_test_pt1.dat",
    "vectors_test_pt2.dat",
    "vectors_test_pt3.dat",
]


class MalformedLinesError(ValueError):
    """Raised when lines that cannot be parsed are found and ``on_error='fail'``."""


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One ``line`` row per line of one or more text files (an implicit union of the files).

    ``paths`` is a list, or one string that may join several paths with commas as Hadoop's
    text input does. A file name column ``file`` is added so that per-file checks remain
    possible.
    """
    paths = [p for p in paths.split(",") if p] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file"), F.col("value").alias("line")
    )


def _line_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def category_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _line_table(spark, tables_dir, CATEGORY_TABLE)


def vector_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _line_table(spark, tables_dir, VECTOR_TABLE)


def dictionary_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _line_table(spark, tables_dir, DICTIONARY_TABLE)


def tokenized(lines: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns plus ``t``, each line's tokens, computed once per line.

    Filters on ``t`` would otherwise be pushed below the projection that computes it, with
    the tokenising expression copied into each of them (and into the scan stage, before any
    spreading of the lines). A one-row generator is a boundary they cannot cross.
    """
    return lines.select(*keep, F.inline(F.array(F.struct(line_tokens("line").alias("t")))))


def _two_token_pairs(lines: DataFrame, first: str, second: str) -> DataFrame:
    """Non-blank lines as ``(first, second, n_tokens)`` from their first two tokens."""
    toks = tokenized(lines)
    return toks.where(F.size("t") > 0).select(
        token_at("t", 0).alias(first), token_at("t", 1).alias(second), F.size("t").alias("n_tokens")
    )


def split_category_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(assignments, malformed)``: ``(doc_id, category)`` rows of the kept lines, and the
    one-token lines set aside. Blank lines are skipped."""
    pairs = _two_token_pairs(lines, "category", "doc_id")
    kept = pairs.where(F.col("n_tokens") >= 2).select("doc_id", "category")
    malformed = pairs.where(F.col("n_tokens") == 1).select(F.col("category").alias("line_token"))
    return kept, malformed


def parse_category_lines(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """``(doc_id, category)`` per assignment line; repeated lines give repeated rows.

    One-token lines are malformed: ``on_error='drop'`` leaves them out, ``'fail'`` raises
    :class:`MalformedLinesError` (this runs a bounded check job).
    """
    kept, malformed = split_category_lines(lines)
    if on_error == "fail" and malformed.limit(1).count() > 0:
        raise MalformedLinesError("category lines with a single token")
    if on_error not in ("drop", "fail"):
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    return kept


def vector_line_terms(lines: DataFrame) -> DataFrame:
    """Per non-blank vector line: ``(file, doc_id, term_ids)``, the term ids of its entries in
    line order (weights dropped, repeats kept). Lines with only an id have an empty array."""
    toks = tokenized(lines, "file").where(F.size("t") > 0)
    return toks.select(
        "file",
        token_at("t", 0).alias("doc_id"),
        F.transform(token_tail("t"), lambda e: entry_term_id(e)).alias("term_ids"),
    )


def parse_vector_lines(lines: DataFrame) -> DataFrame:
    """``(doc_id, term_id)`` per vector entry of all files; weights are never read, so a
    ``0`` weight still counts. Repeated lines and entries give repeated rows."""
    # explode_outer and a NULL filter instead of explode: the filters Spark infers for an
    # inner explode would recompute the term ids below this projection.
    entries = vector_line_terms(lines).select("doc_id", F.explode_outer("term_ids").alias("term_id"))
    return entries.where(F.col("term_id").isNotNull())


def parse_dictionary_lines(lines: DataFrame) -> DataFrame:
    """``(term_id, stem)`` per dictionary line with at least two tokens; the weight is ignored."""
    pairs = _two_token_pairs(lines, "stem", "term_id")
    return pairs.where(F.col("n_tokens") >= 2).select("term_id", "stem")


def doc_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_category_lines(category_lines(spark, tables_dir))


def doc_terms(spark: SparkSession, tables_dir: str, files: list[str] | None = None) -> DataFrame:
    lines = vector_lines(spark, tables_dir)
    if files is not None:
        lines = lines.where(F.col("file").isin(files))
    return parse_vector_lines(lines)


def term_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_dictionary_lines(dictionary_lines(spark, tables_dir))


# The parsed relations in SQL over the stored line tables, for checking the Spark plans.
TEXT_RELATIONS_CTE_SQL = r"""WITH cat_tokens AS (SELECT regexp_extract_all(line, '\S+') AS t FROM topic_lines),
doc_category AS (SELECT t[2] AS doc_id, t[1] AS category FROM cat_tokens WHERE len(t) >= 2),
vec_tokens AS (SELECT file, regexp_extract_all(line, '\S+') AS t FROM vector_lines),
doc_entry AS (SELECT file, t[1] AS doc_id, unnest(t[2:]) AS e FROM vec_tokens WHERE len(t) >= 2),
doc_term AS (SELECT doc_id, split_part(e, ':', 1) AS term_id FROM doc_entry),
dict_tokens AS (SELECT regexp_extract_all(line, '\S+') AS t FROM stem_lines),
term_dict AS (SELECT t[2] AS term_id, t[1] AS stem FROM dict_tokens WHERE len(t) >= 2)
"""
