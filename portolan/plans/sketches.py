"""Approximate answers with stated error bounds, for logs and collections too large for
exact distinct counts or exact percentiles.

* Distinct vessels use Spark's DataSketches HyperLogLog (``hll_sketch_agg``): a sketch of
  at most 2^lgK registers per group, merged across tasks and insensitive to repeated rows,
  so no shuffle of (group, vessel) pairs is needed. Small groups keep an exact list of
  hashed ids, so their estimates are exact; large ones have a relative standard error of
  about 1.04 / sqrt(2^lgK) (0.8% at lgK 14).
* Speed percentiles use Spark's Greenwald-Khanna summaries (``percentile_approx``) with a
  rank error of 1/accuracy.
* Heavy hitters and category-pair similarity use exact partial-aggregated counts: their key
  spaces (vessels; category pairs) are small and reduced per task, so an exact count costs no
  more than a sketch, and exact values meet every bound.
* Strong category-term pairs prune the categories x terms fan-out with the Jaccard size
  bound before aggregating, and then score the surviving pairs exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.functions.ratios import jaccard_ratio
from portolan.plans.association import co_occurrence, document_frequency, document_sets
from portolan.plans.collection_audit import category_pair_jaccard
from portolan.sources.positions import TYPED_POSITIONS_CTE_SQL, dated, positions
from portolan.sources.text_lines import doc_categories, doc_terms

# log2 of the HyperLogLog register count: 0.8% standard error keeps estimates inside 5%.
DISTINCT_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy, far inside 0.01 n.
PERCENTILE_ACCURACY = 10_000
SPEED_NA = 102.3


def approx_distinct_vessels_by_station_day(log: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct non-NULL vessels per (day, station), NULLs as their own groups."""
    return log.groupBy("day", "station").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("mmsi", lg_k)).cast("double").alias("vessels_estimate")
    )


APPROX_DISTINCT_VESSELS_BY_STATION_DAY_SQL = TYPED_POSITIONS_CTE_SQL + """
SELECT day, station, CAST(count(DISTINCT mmsi) AS DOUBLE) AS vessels_estimate FROM positions GROUP BY day, station
"""


def approx_speed_quantiles_by_station(log: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per non-NULL station: the exact number of available speeds (NULL and 102.3 left
    out) and approximate 50th, 90th and 99th percentiles, each a value of the data whose rank
    is within n/accuracy of the requested one."""
    sog = F.col("speedoverground")
    valid = F.when(sog.isNotNull() & (sog != F.lit(SPEED_NA)), sog)
    q = F.percentile_approx(valid, [0.5, 0.9, 0.99], accuracy)
    return (
        log.where(F.col("station").isNotNull())
        .groupBy("station")
        .agg(F.count(valid).alias("n"), q.alias("q"))
        .select("station", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_top_vessels(log: DataFrame, phi: float = 0.01) -> DataFrame:
    """Vessels holding at least ``phi`` of the reports with non-NULL day and mmsi, with their
    counts. Counts are exact (partial aggregation per task), so the error is 0 <= eps."""
    dated_rows = dated(log).where(F.col("mmsi").isNotNull())
    # The per-vessel counts (one row per vessel) are materialised once in the checkpoint
    # folder; the total is their sum, so the log is scanned a single time.
    counts = dated_rows.groupBy("mmsi").agg(F.count(F.lit(1)).alias("est_count")).checkpoint(eager=True)
    total = counts.agg(F.sum("est_count")).first()[0] or 0
    return counts.where(F.col("est_count") >= F.lit(phi * total))


APPROX_TOP_VESSELS_SQL = TYPED_POSITIONS_CTE_SQL + """
, dated AS (SELECT mmsi FROM positions WHERE day IS NOT NULL AND mmsi IS NOT NULL)
SELECT mmsi, count(*) AS est_count FROM dated GROUP BY mmsi
HAVING count(*) >= 0.01 * (SELECT count(*) FROM dated)
"""


def approx_category_term_jaccard(doc_category: DataFrame, doc_term: DataFrame, t: float = 0.2) -> DataFrame:
    """Every category-term pair with Jaccard index at least ``t``, and no other.

    Since ``J <= min(n_c, n_t) / max(n_c, n_t)``, a pair can only reach ``t`` when the two
    document counts are within a factor ``1/t`` of each other (the size filter of
    set-similarity joins). The documents of each pair are counted first, combined in each task
    before the shuffle, so a category that covers half of the collection is no burden on one
    task; then the totals are joined to the counted pairs and the bound drops most of them.
    Scores are exact, so the estimate error is 0.
    """
    cats = document_sets(doc_category, "category", "categories")
    terms = document_sets(doc_term, "term_id", "terms")
    n_c = document_frequency(cats, "categories", "category", "n_c")
    n_t = document_frequency(terms, "terms", "term_id", "n_t")
    within = (F.col("n_t") >= F.lit(t) * F.col("n_c")) & (F.col("n_c") >= F.lit(t) * F.col("n_t"))
    pairs = co_occurrence(cats, terms, "terms", "term_id", "n_ct")
    counted = pairs.join(n_c, "category").join(n_t, "term_id").where(within)
    scored = counted.select(
        "category", "term_id", jaccard_ratio(F.col("n_ct"), F.col("n_c"), F.col("n_t")).alias("jaccard_estimate")
    )
    return scored.where(F.col("jaccard_estimate") >= t)


def approx_category_pair_similarity(doc_category: DataFrame, t: float = 0.3) -> DataFrame:
    """Category pairs whose document sets have Jaccard index at least ``t``."""
    return (
        category_pair_jaccard(doc_category)
        .where(F.col("jaccard") >= t)
        .select("category_a", "category_b", F.col("jaccard").alias("jaccard_estimate"))
    )


def approx_distinct_vessels_by_station_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_vessels_by_station_day(positions(spark, tables_dir))


def approx_speed_quantiles_by_station_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_speed_quantiles_by_station(positions(spark, tables_dir))


def approx_top_vessels_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_vessels(positions(spark, tables_dir))


def approx_category_term_jaccard_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_category_term_jaccard(doc_categories(spark, tables_dir), doc_terms(spark, tables_dir))


def approx_category_pair_similarity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_category_pair_similarity(doc_categories(spark, tables_dir))
