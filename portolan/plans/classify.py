"""Category models over term vectors: naive Bayes, a one-versus-rest linear scorer, and
k-means clusters of category term profiles.

Models are computed with joins and aggregations. To score documents, tasks hold them in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.functions.tokens import TOKEN_PATTERN, line_tokens, token_tail
from portolan.llm.storage import stored
from portolan.operators.joins import broadcast_if_bounded
from portolan.plans.association import category_term_counts, document_sets
from portolan.sources.text_lines import (
    TEXT_RELATIONS_CTE_SQL,
    TRAINING_VECTOR_FILE,
    doc_categories,
    doc_terms,
    vector_line_terms,
    vector_lines,
)

def document_splits(lines: DataFrame, doc_category: DataFrame, training_file: str = TRAINING_VECTOR_FILE) -> DataFrame:
    """Per vector document: its distinct term ids over all lines, whether it has a line in the
    training file and in any other file, and its distinct categories (NULL when none)."""
    # One row per entry (NULL for an id-only line, which still marks its document): the
    # per-document state is then a set of distinct terms, whatever the number of lines.
    entries = vector_line_terms(lines).select("doc_id", "file", F.explode_outer("term_ids").alias("term_id"))
    docs = entries.groupBy("doc_id").agg(
        F.collect_set("term_id").alias("terms"),
        F.max(F.col("file") == training_file).alias("in_training"),
        F.max(F.col("file") != training_file).alias("in_test"),
    )
    cats = document_sets(doc_category, "category", "categories")
    return docs.join(cats, "doc_id", "left")


# Key of a model row that counts for every category; contains a space, so never a category.
ALL_DOCUMENTS = " all documents"


#: Numbers of a model that a task holds at a time, and documents that it scores at a time.
MODEL_CELLS = 10_000_000
SCORED_TOGETHER = 32


def category_sums(docs: DataFrame, model: DataFrame, categories: list[str]) -> DataFrame:
    """``docs`` with ``sums`` in place of its terms: for each category the sum of ``x * w`` over them.

    ``docs`` has one row per ``doc_id`` with arrays ``terms`` and, unless every ``x`` is 1, ``weights``.
    ``model`` has ``(category, term_id, w)``, and a row of :data:`ALL_DOCUMENTS` for each term. Documents are
    scored where they are. Only a model of more than ``MODEL_CELLS`` is taken in several blocks of categories,
    whose sums are then put together by document.
    """
    spark = docs.sparkSession
    others = [c for c in docs.columns if c not in ("terms", "weights")]
    schema = f"{', '.join(f'{c} {docs.schema[c].dataType.simpleString()}' for c in others)}, sums array<double>"
    width = max(MODEL_CELLS // max(model.where(F.col("category") == ALL_DOCUMENTS).count(), 1), 1)

    def scored(block: list[str]) -> DataFrame:
        codes = spark.createDataFrame(list(enumerate(block)), "code int, category string")
        rows = model.join(F.broadcast(codes), "category").select("code", "term_id", "w").toArrow().combine_chunks()
        terms = pc.unique(rows["term_id"])
        # The last row is for terms that the model does not know.
        table = np.zeros((len(terms) + 1, len(block)))
        table[pc.index_in(rows["term_id"], value_set=terms).to_numpy(), rows["code"].to_numpy()] = rows["w"].to_numpy()
        held = spark.sparkContext.broadcast((terms, table))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            terms, table = held.value
            for batch in batches:
                found = pc.fill_null(pc.index_in(batch["terms"].flatten(), value_set=terms), len(terms)).to_numpy()
                ends = np.cumsum(np.append(0, pc.list_value_length(batch["terms"]).to_numpy()))
                x = batch["weights"].flatten().to_numpy() if "weights" in batch.schema.names else None
                sums = np.zeros((len(batch), len(block)))
                for i in range(0, len(batch), SCORED_TOGETHER):
                    part = ends[i : i + SCORED_TOGETHER + 1]
                    products = table[found[part[0] : part[-1]]]
                    if x is not None:
                        products *= x[part[0] : part[-1], None]
                    filled = np.flatnonzero(np.diff(part))
                    if len(filled):
                        sums[i + filled] = np.add.reduceat(products, part[filled] - part[0])
                offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(block)
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), pa.ListArray.from_arrays(offsets, sums.ravel())], [*others, "sums"])

        return docs.mapInArrow(run, schema)

    blocks = [scored(categories[i : i + width]) for i in range(0, len(categories), width)]
    if len(blocks) == 1:
        return blocks[0]
    rows = blocks[0].withColumn("block", F.lit(0))
    for i, block in enumerate(blocks[1:], 1):
        rows = rows.union(block.withColumn("block", F.lit(i)))
    together = F.sort_array(F.collect_list(F.struct("block", "sums")))
    return rows.groupBy(*others).agg(F.flatten(F.transform(together, lambda b: b.sums)).alias("sums"))


def names_in_order(constants: DataFrame) -> list[str]:
    """The categories as :func:`with_categories` orders them, and :data:`ALL_DOCUMENTS` at the end."""
    return [*constants.agg(F.sort_array(F.collect_list("category"))).first()[0], ALL_DOCUMENTS]


def with_categories(docs: DataFrame, constants: DataFrame) -> DataFrame:
    """``docs`` with all rows of ``constants`` (one per category) as array ``model``, in order of category."""
    others = [c for c in constants.columns if c != "category"]
    model = constants.agg(F.sort_array(F.collect_list(F.struct("category", *others))))
    return docs.withColumn("model", model.scalar())


def category_naive_bayes(lines: DataFrame, doc_category: DataFrame, training_file: str = TRAINING_VECTOR_FILE) -> DataFrame:
    """Multinomial naive Bayes over term presence, trained on the training file's categorised
    documents, predicting the most likely category of each test-only document.

    With ``N`` training documents, ``N_c`` of them in c, ``n_ct`` of those containing t,
    ``L_c = sum_t n_ct`` and ``V`` the training vocabulary::

        score(d, c) = ln(N_c / N) + sum_{t in d, t in V} ln((n_ct + 1) / (L_c + |V|))
                    = A_c - m_d * B_c + sum_{t in d ∩ V} ln(n_ct + 1)

    with ``A_c = ln(N_c/N)``, ``B_c = ln(L_c + |V|)`` and ``m_d = |d ∩ V|``. Only categories with
    ``n_ct > 0`` add to the last sum, so the model is sparse. Ties go to the lower code; without
    training documents category and score are NULL.
    """
    # Read by several small model jobs and by the scoring: stored once instead of
    # re-shuffling every vector line for each use.
    docs = stored(document_splits(lines, doc_category, training_file), "categorised-documents")
    train = docs.where(F.col("in_training") & F.col("categories").isNotNull())
    test = docs.where(~F.col("in_training") & F.col("in_test")).select("doc_id", "terms")

    train_pairs = train.select(F.explode("categories").alias("category"), "terms")
    n_ct = train_pairs.select("category", F.explode("terms").alias("term_id")).groupBy("category", "term_id")
    n_ct = n_ct.agg(F.count(F.lit(1)).alias("n_ct")).checkpoint(eager=True)
    vocabulary = n_ct.select(F.lit(ALL_DOCUMENTS).alias("category"), "term_id", F.lit(1.0).alias("w")).distinct()
    model = n_ct.select("category", "term_id", F.ln(F.col("n_ct") + 1).alias("w")).unionByName(vocabulary)
    n_docs, v = train.count(), vocabulary.count()

    # With an empty training vocabulary every m_d is 0 and the length term drops out.
    length = F.greatest(F.coalesce("l_c", F.lit(0)) + v, F.lit(1))
    constants = (
        train_pairs.groupBy("category").agg(F.count(F.lit(1)).alias("n_c"))
        .join(n_ct.groupBy("category").agg(F.sum("n_ct").alias("l_c")), "category", "left")
        .select("category", F.ln(F.col("n_c") / F.lit(float(max(n_docs, 1)))).alias("a"), F.ln(length).alias("b"))
    )
    scored = with_categories(category_sums(test, model, names_in_order(constants)), constants)

    def score(c: Column, place: Column) -> Column:
        value = c["a"] - F.element_at("sums", -1) * c["b"] + F.get("sums", place)
        return F.struct(value.alias("score"), (-place).alias("order"), c["category"].alias("category"))

    best = F.array_max(F.transform("model", score))
    return scored.select("doc_id", best.alias("best")).select("doc_id", "best.category", "best.score")


CATEGORY_NAIVE_BAYES_SQL = TEXT_RELATIONS_CTE_SQL + """,
docs AS (
  SELECT doc_id, bool_or(file = 'vectors_train.dat') AS in_training, bool_or(file <> 'vectors_train.dat') AS in_test
  FROM (SELECT file, t[1] AS doc_id FROM vec_tokens WHERE len(t) >= 1) GROUP BY doc_id
),
dt AS (SELECT DISTINCT doc_id, split_part(e, ':', 1) AS term_id FROM doc_entry),
dc AS (SELECT DISTINCT doc_id, category FROM doc_category),
train AS (SELECT doc_id FROM docs WHERE in_training AND doc_id IN (SELECT doc_id FROM dc)),
test AS (SELECT doc_id FROM docs WHERE NOT in_training AND in_test),
vocab AS (SELECT DISTINCT term_id FROM dt WHERE doc_id IN (SELECT doc_id FROM train)),
n AS (SELECT count(*) AS n FROM train),
v AS (SELECT count(*) AS v FROM vocab),
n_c AS (SELECT category, count(*) AS n_c FROM dc WHERE doc_id IN (SELECT doc_id FROM train) GROUP BY category),
n_ct AS (SELECT category, term_id, count(*) AS n_ct FROM dc JOIN dt USING (doc_id)
         WHERE doc_id IN (SELECT doc_id FROM train) GROUP BY category, term_id),
l_c AS (SELECT category, sum(n_ct) AS l_c FROM n_ct GROUP BY category),
test_terms AS (SELECT doc_id, term_id FROM dt WHERE doc_id IN (SELECT doc_id FROM test) AND term_id IN (SELECT term_id FROM vocab)),
scores AS (
  SELECT t.doc_id, c.category,
         ln(c.n_c / n.n) + coalesce((
           SELECT sum(ln((coalesce(x.n_ct, 0) + 1) / (coalesce(l.l_c, 0) + v.v)))
           FROM test_terms tt LEFT JOIN n_ct x ON x.term_id = tt.term_id AND x.category = c.category
           WHERE tt.doc_id = t.doc_id), 0) AS score
  FROM test t, n_c c LEFT JOIN l_c l USING (category), n, v
)
SELECT doc_id, category, score FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, category ASC) AS r FROM scores
) WHERE r = 1
"""


def category_naive_bayes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_naive_bayes(vector_lines(spark, tables_dir), doc_categories(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# One-versus-rest linear classifiers.
# ---------------------------------------------------------------------------------------


def document_lines(lines: DataFrame, training_file: str) -> DataFrame:
    """``(doc_id, lines, in_training, in_test)`` per vector document.

    Only documents with several lines are brought together; all others stay where they are.
    """
    named = lines.select("file", "line", F.inline(F.array(F.struct(F.regexp_extract("line", TOKEN_PATTERN, 0).alias("doc_id"))))).where(F.col("doc_id") != "")
    in_training = F.col("file") == training_file
    repeated = broadcast_if_bounded(named.groupBy("doc_id").count().where(F.col("count") > 1).select("doc_id").checkpoint())
    single = named.join(repeated, "doc_id", "left_anti").select("doc_id", F.array("line").alias("lines"), in_training.alias("in_training"), (~in_training).alias("in_test"))
    several = named.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.collect_set("line").alias("lines"), F.max(in_training).alias("in_training"), F.max(~in_training).alias("in_test")
    )
    return single.unionByName(several)


def weighted_document_vectors(lines: DataFrame, doc_category: DataFrame, training_file: str) -> DataFrame:
    """Per vector document: its ``terms`` and their ``weights``, and as in :func:`document_splits` where it
    has lines and its categories.

    The weight of a term repeated in a document's lines is the largest one written. Entries without a
    readable weight count as 0. Documents meet their categories as lines, which are smaller than their entries.
    """
    docs = document_lines(lines, training_file).join(document_sets(doc_category, "category", "categories"), "doc_id", "left")
    own = ["doc_id", "in_training", "in_test", "categories"]

    def entry(e: Column) -> Column:
        return F.struct(F.substring_index(e, ":", 1).alias("term"), F.coalesce(F.get(F.split(e, ":", 2), 1).try_cast("double"), F.lit(0.0)).alias("x"))

    entries = F.sort_array(F.flatten(F.transform("lines", lambda line: F.transform(token_tail(line_tokens(line)), entry))))
    # As in tokenized(), each step is computed once.
    docs = docs.select(*own, F.inline(F.array(F.struct(entries.alias("v")))))
    largest = F.filter("v", lambda e, i: ~F.get("v", i + 1)["term"].eqNullSafe(e["term"]))
    docs = docs.select(*own, F.inline(F.array(F.struct(largest.alias("v")))))
    return docs.select(*own, F.col("v.term").alias("terms"), F.col("v.x").alias("weights"))


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole)


def category_linear_classifier(lines: DataFrame, doc_category: DataFrame, training_file: str = TRAINING_VECTOR_FILE) -> DataFrame:
    """Train one linear classifier per category on the training file's weighted term vectors
    and report precision and recall on the test-only documents.

    The classifier of category c is the centroid difference (Rocchio) ``w_c = P_c - Q_c``,
    where ``P_c`` is the mean weight vector of the training documents in c and ``Q_c`` that
    of the others; a document is predicted in c when ``w_c . x > theta_c``. In closed form::

        w_c . x = (1/N_c + 1/(N - N_c)) * sum_t x_t S_ct - G(x) / (N - N_c),  G(x) = sum_t x_t S_t

    with ``S_ct`` the summed weights of t in c's training documents and ``S_t`` over all of
    them. ``theta_c`` lies half way between the mean scores of the two training groups, each
    document being left out of the mean of its own group when it is scored: otherwise small
    categories would have too high a threshold. Only predicted and true categories of a document
    are emitted for counting. Without training documents nothing is predicted.
    """
    docs = weighted_document_vectors(lines, doc_category, training_file)
    train_docs = stored(docs.where(F.col("in_training") & F.col("categories").isNotNull()), "training-documents")
    # Without their categories, which join their predictions later, these documents are not moved.
    test_docs = docs.where(~F.col("in_training") & F.col("in_test")).select("doc_id", "terms", "weights")

    # Per-category and overall weight sums in one aggregation: every training entry also
    # counts for ALL_DOCUMENTS. The result (categories x vocabulary) is materialised once.
    train_x = train_docs.select("categories", F.explode(F.arrays_zip("terms", "weights")).alias("e")).select("categories", F.col("e.terms").alias("term_id"), F.col("e.weights").alias("x"))
    sums = (
        train_x.select(F.explode(F.array_union("categories", F.array(F.lit(ALL_DOCUMENTS)))).alias("category"), "term_id", "x")
        .groupBy("category", "term_id")
        .agg(F.sum("x").alias("w"), F.sum(F.col("x") * F.col("x")).alias("squares"))
        .checkpoint(eager=True)
    )
    whole = sums.where(F.col("category") == ALL_DOCUMENTS).select("term_id", F.col("w").alias("all_w"))
    products = sums.join(whole, "term_id").groupBy("category").agg(
        F.sum(F.col("w") * F.col("w")).alias("cc"), F.sum(F.col("w") * F.col("all_w")).alias("ct"), F.sum("squares").alias("own")
    ).checkpoint(eager=True)
    total = products.where(F.col("category") == ALL_DOCUMENTS).first()
    tt, all_own = (total.cc, total.own) if total else (0.0, 0.0)

    n_c, cc, ct, own = F.col("n_c"), *(F.coalesce(c, F.lit(0.0)) for c in ("cc", "ct", "own"))
    rest = F.greatest(F.lit(train_docs.count()) - n_c, F.lit(1))

    def mean_product(square: Column, own: Column, n: Column) -> Column:
        """Mean over a group's documents of their product with the mean of the group's others."""
        return F.when(n > 1, (square - own) / (n * (n - 1))).otherwise(square)

    # The products of either group with the other one's mean cancel out half way.
    theta = (mean_product(cc, own, n_c) - mean_product(tt - 2 * ct + cc, all_own - own, rest)) / 2
    constants = (
        train_docs.select(F.explode("categories").alias("category")).groupBy("category").agg(F.count(F.lit(1)).alias("n_c"))
        .join(products, "category", "left")
        .select("category", (1 / n_c + 1 / rest).alias("alpha"), (1 / rest).alias("beta"), theta.alias("theta"))
    )
    constants = constants.checkpoint()
    scored = with_categories(category_sums(test_docs, sums.select("category", "term_id", "w"), names_in_order(constants)), constants)
    above = F.transform("model", lambda c, i: c["alpha"] * F.get("sums", i) - c["beta"] * F.element_at("sums", -1) > c["theta"])
    judged = scored.select("doc_id", above.alias("above")).join(document_sets(doc_category, "category", "categories"), "doc_id", "left")
    predicted = F.filter("model", lambda c, i: F.get("above", i))["category"]
    truth = F.coalesce(F.col("categories"), F.array().cast("array<string>"))
    outcome = with_categories(judged, constants).select(predicted.alias("pred"), truth.alias("truth"))
    events = outcome.select(
        F.explode(
            F.concat(
                F.transform(F.array_intersect("pred", "truth"), lambda c: F.struct(c.alias("category"), F.lit("tp").alias("kind"))),
                F.transform(F.array_except("pred", "truth"), lambda c: F.struct(c.alias("category"), F.lit("fp").alias("kind"))),
                F.transform(F.array_except("truth", "pred"), lambda c: F.struct(c.alias("category"), F.lit("fn").alias("kind"))),
            )
        ).alias("e")
    )
    counts = events.groupBy(F.col("e.category").alias("category")).agg(
        F.count_if(F.col("e.kind") == "tp").alias("true_positives"),
        F.count_if(F.col("e.kind") == "fp").alias("false_positives"),
        F.count_if(F.col("e.kind") == "fn").alias("false_negatives"),
    )
    return counts.select(
        "category",
        (F.col("true_positives") + F.col("false_negatives")).alias("support"),
        (F.col("true_positives") + F.col("false_positives")).alias("predicted"),
        "true_positives",
        _share(F.col("true_positives"), F.col("true_positives") + F.col("false_positives")).alias("precision"),
        _share(F.col("true_positives"), F.col("true_positives") + F.col("false_negatives")).alias("recall"),
    )


def category_linear_classifier_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_linear_classifier(vector_lines(spark, tables_dir), doc_categories(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# Clusters of categories by term profile.
# ---------------------------------------------------------------------------------------


def category_profiles(doc_category: DataFrame, doc_term: DataFrame) -> DataFrame:
    """``(category, term_id, p)``: the share of the category's documents containing the term,
    scaled so that each category's profile has unit length."""
    counts = category_term_counts(doc_category, doc_term)
    raw = counts.select("category", "term_id", (F.col("n_ct") / F.col("n_c")).alias("p"))
    norms = raw.groupBy("category").agg(F.sqrt(F.sum(F.col("p") * F.col("p"))).alias("norm"))
    return raw.join(norms, "category").select("category", "term_id", (F.col("p") / F.col("norm")).alias("p"))


def category_term_clusters(
    doc_category: DataFrame, doc_term: DataFrame, k: int = 8
) -> DataFrame:
    """Spherical k-means of categories by their unit-length term profiles (cosine similarity).

    The k categories with the most documents (ties by code) seed the centroids. Each round
    joins profiles and centroids on term to get every (category, cluster) similarity -
    work bounded by categories x clusters x vocabulary, not by documents - assigns each
    category to its most similar cluster (ties to the lower cluster), and recomputes the
    centroids as normalised mean profiles. Profiles and centroids are checkpointed, so each
    round's lineage is short. Stops when no assignment changes. Returns
    ``(category, cluster, similarity, cluster_size)`` with clusters numbered from 0.
    """
    profiles = category_profiles(doc_category, doc_term).checkpoint(eager=True)
    sizes = doc_category.groupBy("category").agg(F.count_distinct("doc_id").alias("docs"))
    seeds = [r["category"] for r in sizes.orderBy(F.desc("docs"), F.asc("category")).limit(k).collect()]
    spark = doc_category.sparkSession
    seed_df = spark.createDataFrame(list(enumerate(seeds)), "cluster int, category string")
    centroids = profiles.join(seed_df, "category").select("cluster", "term_id", F.col("p").alias("m")).checkpoint(eager=True)
    assignment = None
    while True:
        sims = (
            profiles.join(centroids, "term_id")
            .groupBy("category", "cluster")
            .agg(F.sum(F.col("p") * F.col("m")).alias("similarity"))
        )
        best = sims.groupBy("category").agg(
            F.max(F.struct("similarity", (-F.col("cluster")).alias("neg"))).alias("b")
        ).select("category", (-F.col("b.neg")).cast("int").alias("cluster"), F.col("b.similarity").alias("similarity"))
        # Categories sharing no term with any centroid join the first cluster.
        labels = profiles.select("category").distinct().join(best, "category", "left").select(
            "category", F.coalesce("cluster", F.lit(0)).alias("cluster"), F.coalesce("similarity", F.lit(0.0)).alias("similarity")
        ).checkpoint(eager=True)
        if assignment is not None:
            before = assignment.select("category", F.col("cluster").alias("previous"))
            moved = labels.join(before, "category").where(F.col("cluster") != F.col("previous")).limit(1).count()
            if moved == 0:
                assignment = labels
                break
        assignment = labels
        sums = profiles.join(assignment.select("category", "cluster"), "category").groupBy("cluster", "term_id").agg(
            F.sum("p").alias("s")
        )
        norms = sums.groupBy("cluster").agg(F.sqrt(F.sum(F.col("s") * F.col("s"))).alias("norm"))
        centroids = sums.join(norms, "cluster").select("cluster", "term_id", (F.col("s") / F.col("norm")).alias("m")).checkpoint(
            eager=True
        )
    cluster_sizes = assignment.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return assignment.join(cluster_sizes, "cluster").select("category", "cluster", "similarity", "cluster_size")


def category_term_clusters_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_term_clusters(doc_categories(spark, tables_dir), doc_terms(spark, tables_dir))
