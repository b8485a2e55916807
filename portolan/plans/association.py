"""Association between document categories and the terms (or word stems) of the documents.

For a category c and a term t, with C(c) the documents assigned to c and T(t) the documents
whose vectors contain t, the score is the Jaccard index ``|C ∩ T| / |C ∪ T|``, computed by
inclusion-exclusion from three counts: ``n_c = |C|``, ``n_t = |T|`` and ``n_ct = |C ∩ T|``.
``n_c`` and ``n_t`` come from the whole inputs, so documents lacking vectors or categories
still count. Only pairs that share a document are scored.

Plan shape. Assignments and vector entries are each grouped once into one row per document
holding its distinct categories, or its distinct terms. Partial aggregation builds these sets
inside each task, so the shuffle carries one row per document and task rather than one per
entry, and a document's set is bounded by its own length. Both set tables are partitioned
by document, so joining them needs no further exchange; exploding the joined row yields the
document's categories x terms, which are counted by (category, term) with partial
aggregation in the same stage. The per-category and per-term totals come from the same set
tables (Spark reuses their exchanges) and are attached to the aggregated pairs, where
adaptive execution broadcasts the small category totals at run time.

``duplicates='keep'`` reproduces the legacy counting, where repeated lines and
entries inflate ``n_c`` and ``n_ct`` (scores can exceed 1, be negative or infinite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.functions.ratios import jaccard_ratio
from portolan.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_source_bounded
from portolan.operators.ranking import top_k, top_k_per_group
from portolan.sources.text_lines import (
    TEXT_RELATIONS_CTE_SQL,
    TRAINING_VECTOR_FILE,
    doc_categories,
    doc_terms,
    term_dictionary,
)

# ---------------------------------------------------------------------------------------
# Building blocks.
# ---------------------------------------------------------------------------------------


def document_sets(pairs: DataFrame, feature: str, name: str) -> DataFrame:
    """``(doc_id, name)``: each document's distinct ``feature`` values as an array, one row
    per document, hash-partitioned by ``doc_id``."""
    return (
        pairs.where(F.col("doc_id").isNotNull() & F.col(feature).isNotNull())
        .groupBy("doc_id")
        .agg(F.collect_set(feature).alias(name))
    )


def document_frequency(sets: DataFrame, name: str, feature: str, count_name: str) -> DataFrame:
    """Number of documents per feature value, from per-document sets."""
    return sets.select(F.explode(name).alias(feature)).groupBy(feature).agg(F.count(F.lit(1)).alias(count_name))


def dictionary_pairs(term_dict: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Distinct ``(term_id, stem)`` pairs of the dictionary, broadcast when the number of
    dictionary rows - an upper bound on the distinct pairs, counted without a shuffle - is
    within ``max_rows`` (the dictionary is a fixed-size reference table)."""
    pairs = term_dict.select("term_id", "stem")
    return broadcast_if_source_bounded(pairs.distinct(), pairs, max_rows)


def stem_entries(doc_term: DataFrame, term_dict: DataFrame) -> DataFrame:
    """``(doc_id, stem)`` per vector entry whose term id the dictionary knows; ids it lacks
    are dropped. The dictionary side is broadcast, so the entries are not shuffled by term
    (whose frequencies are steeply skewed)."""
    return doc_term.join(dictionary_pairs(term_dict), "term_id").select("doc_id", "stem")


def document_stems(doc_term: DataFrame, term_dict: DataFrame) -> DataFrame:
    """Distinct ``(doc_id, stem)``: two ids sharing a stem count once per document."""
    sets = document_sets(stem_entries(doc_term, term_dict), "stem", "stems")
    return sets.select("doc_id", F.explode("stems").alias("stem"))


def co_occurrence(cat_sets: DataFrame, feature_sets: DataFrame, name: str, feature: str, count_name: str) -> DataFrame:
    """``(category, feature, count)``: documents carrying both, from per-document sets."""
    joined = cat_sets.join(feature_sets, "doc_id")
    pairs = joined.select(F.explode("categories").alias("category"), name).select(
        "category", F.explode(name).alias(feature)
    )
    return pairs.groupBy("category", feature).agg(F.count(F.lit(1)).alias(count_name))


def feature_jaccard_counts(doc_category: DataFrame, doc_feature: DataFrame, feature: str) -> DataFrame:
    """``(category, feature, n_c, n_f, n_cf, jaccard)`` over distinct documents, from
    long-form ``(doc_id, category)`` and ``(doc_id, feature)`` rows (repeats allowed)."""
    cats = document_sets(doc_category, "category", "categories")
    feats = document_sets(doc_feature, feature, "features")
    n_c = document_frequency(cats, "categories", "category", "n_c")
    n_f = document_frequency(feats, "features", feature, "n_f")
    n_cf = co_occurrence(cats, feats, "features", feature, "n_cf")
    scored = n_cf.join(n_c, "category").join(n_f, feature)
    return scored.select(
        "category", feature, "n_c", "n_f", "n_cf", jaccard_ratio(F.col("n_cf"), F.col("n_c"), F.col("n_f")).alias("jaccard")
    )


def category_term_counts(doc_category: DataFrame, doc_term: DataFrame) -> DataFrame:
    """``(category, term_id, n_c, n_t, n_ct, jaccard)`` with set semantics."""
    return feature_jaccard_counts(doc_category, doc_term, "term_id").withColumnsRenamed(
        {"n_f": "n_t", "n_cf": "n_ct"}
    )


def category_term_jaccard(doc_category: DataFrame, doc_term: DataFrame, duplicates: str = "drop") -> DataFrame:
    """``(category, term_id, jaccard)`` for every category and term sharing a document.

    ``duplicates='drop'`` gives the set Jaccard index (0 < jaccard <= 1, repeats change
    nothing); ``'keep'`` gives the legacy counting (see :func:`keep_duplicates_jaccard`).
    """
    if duplicates == "keep":
        return keep_duplicates_jaccard(doc_category, doc_term)
    if duplicates != "drop":
        raise ValueError(f"duplicates must be 'drop' or 'keep', not {duplicates!r}")
    return category_term_counts(doc_category, doc_term).select("category", "term_id", "jaccard")


def category_stem_jaccard(
    doc_category: DataFrame, doc_term: DataFrame, term_dict: DataFrame, duplicates: str = "drop"
) -> DataFrame:
    """``(category, stem, jaccard)``: as :func:`category_term_jaccard` after replacing term ids
    by dictionary stems, so that the documents of a stem are those having any of its ids."""
    if duplicates == "keep":
        return keep_duplicates_stem_jaccard(doc_category, doc_term, term_dict)
    if duplicates != "drop":
        raise ValueError(f"duplicates must be 'drop' or 'keep', not {duplicates!r}")
    stems = stem_entries(doc_term, term_dict)
    return feature_jaccard_counts(doc_category, stems, "stem").select("category", "stem", "jaccard")


def _line_counts(doc_category: DataFrame) -> DataFrame:
    """``(doc_id, category, a)``: assignment lines per pair. Repeats are combined per task
    before the shuffle, so a document written on very many lines does not load one task."""
    return doc_category.groupBy("doc_id", "category").agg(F.count(F.lit(1)).alias("a"))


def _line_entry_pairs(doc_category: DataFrame, doc_term: DataFrame) -> DataFrame:
    """``(category, term_id, n_ct)``: pairs of an assignment line and a vector entry of the same document.

    Entries pass by the categories of their document one at a time, so a task holds those and the
    counts by category and term, but no entries.
    """
    cats = _line_counts(doc_category).groupBy("doc_id").agg(F.collect_list(F.struct("category", "a")).alias("categories"))
    pairs = doc_term.join(cats.hint("shuffle_hash"), "doc_id").select("term_id", F.inline("categories"))
    return pairs.groupBy("category", "term_id").agg(F.sum("a").alias("n_ct"))


def keep_duplicates_jaccard(doc_category: DataFrame, doc_term: DataFrame) -> DataFrame:
    """The legacy score: ``n_c`` counts assignment lines, ``n_t`` distinct
    documents, and ``n_ct`` every (assignment line, vector entry) pair of a document.
    +Infinity for a zero union."""
    n_c = doc_category.groupBy("category").agg(F.count(F.lit(1)).alias("n_c"))
    scored = _line_entry_pairs(doc_category, doc_term).join(n_c, "category").join(term_doc_frequency(doc_term), "term_id")
    return scored.select("category", "term_id", jaccard_ratio(F.col("n_ct"), F.col("n_c"), F.col("n_t")).alias("jaccard"))


def keep_duplicates_stem_jaccard(doc_category: DataFrame, doc_term: DataFrame, term_dict: DataFrame) -> DataFrame:
    """Dictionary form of the legacy counting: a stem row is a pair (vector entry of t in
    d, dictionary line pairing t with s), all repeats counted; ``n_s`` counts stem rows and
    ``n_cs`` pairs (assignment line of c for d, stem row of d with s). Both are sums over the
    terms of s, so terms are counted first and only their counts meet the dictionary."""
    lines_per_pair = term_dict.groupBy("term_id", "stem").agg(F.count(F.lit(1)).alias("m"))
    dl = broadcast_if_source_bounded(lines_per_pair, term_dict)
    n_c = doc_category.groupBy("category").agg(F.count(F.lit(1)).alias("n_c"))
    entries = doc_term.groupBy("term_id").agg(F.count(F.lit(1)).alias("b"))
    n_s = entries.join(dl, "term_id").groupBy("stem").agg(F.sum(F.col("b") * F.col("m")).alias("n_s"))
    n_cs = _line_entry_pairs(doc_category, doc_term).join(dl, "term_id").groupBy("category", "stem").agg(F.sum(F.col("n_ct") * F.col("m")).alias("n_cs"))
    scored = n_cs.join(n_c, "category").join(n_s, "stem")
    return scored.select("category", "stem", jaccard_ratio(F.col("n_cs"), F.col("n_c"), F.col("n_s")).alias("jaccard"))


# ---------------------------------------------------------------------------------------
# Counts.
# ---------------------------------------------------------------------------------------


def category_doc_counts(doc_category: DataFrame) -> DataFrame:
    """Per category: distinct documents ``n_c`` and raw assignment lines."""
    return doc_category.groupBy("category").agg(
        F.count_distinct("doc_id").alias("n_c"), F.count(F.lit(1)).alias("assignment_lines")
    )


def term_doc_frequency(doc_term: DataFrame) -> DataFrame:
    """Per term id: ``n_t``, the distinct documents whose vectors contain it."""
    return document_frequency(document_sets(doc_term, "term_id", "terms"), "terms", "term_id", "n_t")


def stem_doc_frequency(doc_term: DataFrame, term_dict: DataFrame) -> DataFrame:
    """Per stem: ``n_s``, the distinct documents having any term id of the stem."""
    sets = document_sets(stem_entries(doc_term, term_dict), "stem", "stems")
    return document_frequency(sets, "stems", "stem", "n_s")


def category_term_cooccurrence(doc_category: DataFrame, doc_term: DataFrame) -> DataFrame:
    """Per (category, term): ``n_ct``, the distinct documents carrying both."""
    cats = document_sets(doc_category, "category", "categories")
    terms = document_sets(doc_term, "term_id", "terms")
    return co_occurrence(cats, terms, "terms", "term_id", "n_ct")


# ---------------------------------------------------------------------------------------
# Rankings over the scores.
# ---------------------------------------------------------------------------------------


def top_terms_per_category(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-scored terms of each category, ties by term id (code-point order)."""
    ranked = top_k_per_group(scores, ["category"], [F.desc("jaccard"), F.asc("term_id")], k)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "term_id", "jaccard")


def top_category_per_term(scores: DataFrame) -> DataFrame:
    """Per term, the category with the highest score, ties by category ascending.

    The minimum of ``(-jaccard, category)`` is an ordinary aggregate, so it is combined per
    task before the shuffle instead of sorting every term's scores.
    """
    best = scores.groupBy("term_id").agg(F.min(F.struct((-F.col("jaccard")).alias("neg"), "category")).alias("b"))
    return best.select("term_id", F.col("b.category").alias("category"), (-F.col("b.neg")).alias("jaccard"))


def top_terms_by_document_frequency(doc_term: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` terms in the most documents with their rank, ties by term id."""
    best = top_k(term_doc_frequency(doc_term), [F.desc("n_t"), F.asc("term_id")], k)
    # The limit leaves at most k rows in one partition; ranking them there is local.
    ranked = best.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("n_t"), F.asc("term_id"))),
    )
    return ranked.select(F.col("rank").cast("int").alias("rank"), "term_id", "n_t")


# ---------------------------------------------------------------------------------------
# Check SQL.
# ---------------------------------------------------------------------------------------

_SET_COUNTS_SQL = TEXT_RELATIONS_CTE_SQL + """,
dc AS (SELECT DISTINCT doc_id, category FROM doc_category),
dt AS (SELECT DISTINCT doc_id, term_id FROM doc_term),
n_c AS (SELECT category, count(*) AS n_c FROM dc GROUP BY category),
n_t AS (SELECT term_id, count(*) AS n_t FROM dt GROUP BY term_id),
n_ct AS (SELECT category, term_id, count(*) AS n_ct FROM dc JOIN dt USING (doc_id) GROUP BY category, term_id),
scored AS (SELECT category, term_id, n_c, n_t, n_ct, n_ct::DOUBLE / (n_c + n_t - n_ct) AS jaccard
           FROM n_ct JOIN n_c USING (category) JOIN n_t USING (term_id))
"""

CATEGORY_TERM_JACCARD_SQL = _SET_COUNTS_SQL + "SELECT category, term_id, jaccard FROM scored"

CATEGORY_TERM_JACCARD_WITH_COUNTS_SQL = _SET_COUNTS_SQL + "SELECT category, term_id, n_c, n_t, n_ct, jaccard FROM scored"

CATEGORY_TERM_COOCCURRENCE_SQL = _SET_COUNTS_SQL + "SELECT category, term_id, n_ct FROM n_ct"

TERM_DOC_FREQUENCY_SQL = _SET_COUNTS_SQL + "SELECT term_id, n_t FROM n_t"

TOP_TERMS_PER_CATEGORY_SQL = _SET_COUNTS_SQL + """
SELECT category, CAST(rank AS INTEGER) AS rank, term_id, jaccard FROM (
  SELECT category, term_id, jaccard,
         row_number() OVER (PARTITION BY category ORDER BY jaccard DESC, term_id ASC) AS rank FROM scored
) WHERE rank <= 10
"""

TOP_CATEGORY_PER_TERM_SQL = _SET_COUNTS_SQL + """
SELECT term_id, category, jaccard FROM (
  SELECT term_id, category, jaccard,
         row_number() OVER (PARTITION BY term_id ORDER BY jaccard DESC, category ASC) AS r FROM scored
) WHERE r = 1
"""

TOP_TERMS_BY_DOCUMENT_FREQUENCY_SQL = _SET_COUNTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n_t DESC, term_id ASC) AS INTEGER) AS rank, term_id, n_t
FROM n_t ORDER BY n_t DESC, term_id ASC LIMIT 100
"""

CATEGORY_DOC_COUNTS_SQL = TEXT_RELATIONS_CTE_SQL + """
SELECT category, count(DISTINCT doc_id) AS n_c, count(*) AS assignment_lines FROM doc_category GROUP BY category
"""

CATEGORY_TERM_JACCARD_TRAIN_ONLY_SQL = TEXT_RELATIONS_CTE_SQL + """,
dc AS (SELECT DISTINCT doc_id, category FROM doc_category),
dt AS (SELECT DISTINCT doc_id, split_part(e, ':', 1) AS term_id FROM doc_entry WHERE file = 'vectors_train.dat'),
n_c AS (SELECT category, count(*) AS n_c FROM dc GROUP BY category),
n_t AS (SELECT term_id, count(*) AS n_t FROM dt GROUP BY term_id),
n_ct AS (SELECT category, term_id, count(*) AS n_ct FROM dc JOIN dt USING (doc_id) GROUP BY category, term_id)
SELECT category, term_id, n_ct::DOUBLE / (n_c + n_t - n_ct) AS jaccard
FROM n_ct JOIN n_c USING (category) JOIN n_t USING (term_id)
"""

_STEM_SET_COUNTS_SQL = TEXT_RELATIONS_CTE_SQL + """,
dc AS (SELECT DISTINCT doc_id, category FROM doc_category),
ds AS (SELECT DISTINCT doc_id, stem FROM doc_term JOIN term_dict USING (term_id)),
n_c AS (SELECT category, count(*) AS n_c FROM dc GROUP BY category),
n_s AS (SELECT stem, count(*) AS n_s FROM ds GROUP BY stem),
n_cs AS (SELECT category, stem, count(*) AS n_cs FROM dc JOIN ds USING (doc_id) GROUP BY category, stem)
"""

CATEGORY_STEM_JACCARD_SQL = _STEM_SET_COUNTS_SQL + """
SELECT category, stem, n_cs::DOUBLE / (n_c + n_s - n_cs) AS jaccard
FROM n_cs JOIN n_c USING (category) JOIN n_s USING (stem)
"""

DOC_STEMS_SQL = _STEM_SET_COUNTS_SQL + "SELECT doc_id, stem FROM ds"

STEM_DOC_FREQUENCY_SQL = _STEM_SET_COUNTS_SQL + "SELECT stem, n_s FROM n_s"

CATEGORY_TERM_JACCARD_KEEP_DUPLICATES_SQL = TEXT_RELATIONS_CTE_SQL + """,
n_c AS (SELECT category, count(*) AS n_c FROM doc_category GROUP BY category),
n_t AS (SELECT term_id, count(DISTINCT doc_id) AS n_t FROM doc_term GROUP BY term_id),
n_ct AS (SELECT category, term_id, count(*) AS n_ct FROM doc_category JOIN doc_term USING (doc_id) GROUP BY category, term_id)
SELECT category, term_id,
       CASE WHEN n_c + n_t - n_ct = 0 THEN 'Infinity'::DOUBLE ELSE n_ct::DOUBLE / (n_c + n_t - n_ct) END AS jaccard
FROM n_ct JOIN n_c USING (category) JOIN n_t USING (term_id)
"""

CATEGORY_STEM_JACCARD_KEEP_DUPLICATES_SQL = TEXT_RELATIONS_CTE_SQL + """,
stem_rows AS (SELECT doc_id, stem FROM doc_term JOIN term_dict USING (term_id)),
n_c AS (SELECT category, count(*) AS n_c FROM doc_category GROUP BY category),
n_s AS (SELECT stem, count(*) AS n_s FROM stem_rows GROUP BY stem),
n_cs AS (SELECT category, stem, count(*) AS n_cs FROM doc_category JOIN stem_rows USING (doc_id) GROUP BY category, stem)
SELECT category, stem,
       CASE WHEN n_c + n_s - n_cs = 0 THEN 'Infinity'::DOUBLE ELSE n_cs::DOUBLE / (n_c + n_s - n_cs) END AS jaccard
FROM n_cs JOIN n_c USING (category) JOIN n_s USING (stem)
"""

# ---------------------------------------------------------------------------------------
# Entry points over a folder of stored tables.
# ---------------------------------------------------------------------------------------


def category_term_jaccard_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_term_jaccard(doc_categories(spark, tables_dir), doc_terms(spark, tables_dir))


def category_term_jaccard_keep_duplicates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_term_jaccard(doc_categories(spark, tables_dir), doc_terms(spark, tables_dir), duplicates="keep")


def category_term_jaccard_train_only_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_term_jaccard(
        doc_categories(spark, tables_dir), doc_terms(spark, tables_dir, files=[TRAINING_VECTOR_FILE])
    )


def category_term_jaccard_with_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_term_counts(doc_categories(spark, tables_dir), doc_terms(spark, tables_dir))


def category_stem_jaccard_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_stem_jaccard(
        doc_categories(spark, tables_dir), doc_terms(spark, tables_dir), term_dictionary(spark, tables_dir)
    )


def category_stem_jaccard_keep_duplicates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_stem_jaccard(
        doc_categories(spark, tables_dir),
        doc_terms(spark, tables_dir),
        term_dictionary(spark, tables_dir),
        duplicates="keep",
    )


def doc_stems_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_stems(doc_terms(spark, tables_dir), term_dictionary(spark, tables_dir))


def category_doc_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_doc_counts(doc_categories(spark, tables_dir))


def term_doc_frequency_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return term_doc_frequency(doc_terms(spark, tables_dir))


def stem_doc_frequency_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stem_doc_frequency(doc_terms(spark, tables_dir), term_dictionary(spark, tables_dir))


def category_term_cooccurrence_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_term_cooccurrence(doc_categories(spark, tables_dir), doc_terms(spark, tables_dir))


def top_terms_per_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_terms_per_category(category_term_jaccard_from_tables(spark, tables_dir))


def top_category_per_term_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_category_per_term(category_term_jaccard_from_tables(spark, tables_dir))


def top_terms_by_document_frequency_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_terms_by_document_frequency(doc_terms(spark, tables_dir))
