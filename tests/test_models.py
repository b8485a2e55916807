"""Category models and graph components on small made-up collections and logs."""

import math

import pytest
from pyspark.sql import functions as F

from portolan.operators.components import connected_components
from portolan.plans import classify, feed_quality, vessel_days
from portolan.sources.positions import RAW_LOG_SCHEMA, with_day
from portolan.sources.text_lines import parse_category_lines, parse_vector_lines

# A made-up collection: category A documents use terms 1 and 2, category B terms 3 and 4.
TRAIN = [("vectors_train.dat", f"{d}  {t}") for d, t in [
    ("1", "1:0.7 2:0.7"), ("2", "1:0.9 2:0.4"), ("3", "3:0.7 4:0.7"), ("4", "3:0.5 4:0.8"), ("5", "1:0.6 2:0.8"),
]]
TEST = [("vectors_test_pt0.dat", f"{d}  {t}") for d, t in [("10", "1:0.8 2:0.6"), ("11", "4:1.0"), ("12", "2:0.3 1:0.9")]]
CATEGORIES = ["A 1 1", "A 2 1", "B 3 1", "B 4 1", "A 5 1", "A 10 1", "B 11 1", "A 12 1"]


@pytest.fixture(scope="module")
def collection(spark):
    lines = spark.createDataFrame(TRAIN + TEST, "file string, line string")
    cats = parse_category_lines(spark.createDataFrame([(c,) for c in CATEGORIES], "line string"))
    return lines, cats


def test_naive_bayes_separable(collection):
    lines, cats = collection
    got = {r.doc_id: r.category for r in classify.category_naive_bayes(lines, cats).collect()}
    assert got == {"10": "A", "11": "B", "12": "A"}


def test_naive_bayes_scores_by_hand(collection):
    lines, cats = collection
    got = {r.doc_id: r.score for r in classify.category_naive_bayes(lines, cats).collect()}
    # 3 of 5 documents are in A, each with terms 1 and 2; the vocabulary has 4 terms.
    assert got["10"] == pytest.approx(math.log(3 / 5) + 2 * math.log((3 + 1) / (6 + 4)))
    # 2 of 5 are in B, each with terms 3 and 4.
    assert got["11"] == pytest.approx(math.log(2 / 5) + math.log((2 + 1) / (4 + 4)))


def test_models_without_training_documents(collection):
    lines, cats = collection
    test_only = lines.where("file != 'vectors_train.dat'")
    assert {tuple(r) for r in classify.category_naive_bayes(test_only, cats).collect()} == {(d, None, None) for d in ("10", "11", "12")}
    rows = {r.category: (r.support, r.predicted) for r in classify.category_linear_classifier(test_only, cats).collect()}
    assert rows == {"A": (2, 0), "B": (1, 0)}


def test_linear_classifier_separable(collection):
    lines, cats = collection
    got = {r.category: (r.support, r.predicted, r.true_positives, r.precision, r.recall) for r in classify.category_linear_classifier(lines, cats).collect()}
    assert got == {"A": (2, 2, 2, 1.0, 1.0), "B": (1, 1, 1, 1.0, 1.0)}


def test_clusters_split_term_profiles(spark, collection):
    lines, cats = collection
    more = parse_category_lines(spark.createDataFrame([("C 1 1",), ("C 2 1",), ("D 3 1",)], "line string"))
    clusters = classify.category_term_clusters(cats.unionByName(more), parse_vector_lines(lines), k=2)
    got = {r.category: r.cluster for r in clusters.collect()}
    assert got["A"] == got["C"] and got["B"] == got["D"] and got["A"] != got["B"]


def test_components(spark):
    vertices = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 5, 6]], "id int")
    edges = spark.createDataFrame([(2, 1), (3, 2), (5, 4)], "src int, dst int")
    got = dict(connected_components(vertices, edges).collect())
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6}


# Made-up reports: stations 1 and 2 share vessel 7 on one day; station 3 shares with 2 only
# through an undated report, which does not link them.
REPORTS = [
    ("2024-01-01 00:00:00", 1, 7, 0.0, 0.0, 1.0, 1.0, 1, 0),
    ("2024-01-01 01:00:00", 2, 7, 0.0, 0.0, 1.0, 1.0, 1, 0),
    ("garbage", 3, 8, 0.0, 0.0, 1.0, 1.0, 1, 0),
    ("garbage", 2, 8, 0.0, 0.0, 1.0, 1.0, 1, 0),
    ("2024-01-01 00:00:00", 3, None, 181.0, 91.0, 102.3, 360.0, 511, 15),
    ("2024-01-01 00:00:00", 3, None, 181.0, 91.0, 102.3, 360.0, 511, 15),
    ("2024-01-02 00:00:00", 4, 123456780, 200.0, 0.0, 1.0, 1.0, 1, 0),
    ("2024-01-02 00:00:00", None, 123456789, 10.0, 0.0, 1.0, 1.0, 1, 99),
]


@pytest.fixture(scope="module")
def reports(spark):
    return spark.createDataFrame(REPORTS, RAW_LOG_SCHEMA)


def test_station_components(reports):
    got = {r.station: (r.component, r.size) for r in vessel_days.station_coverage_components(with_day(reports)).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 3: (3, 1), 4: (4, 1)}


def test_quarantine_reasons(reports):
    reasons = [r.reason for r in feed_quality.tag_invalid_reports(with_day(reports)).collect()]
    # Vessel id 7 is not nine digits; longitude 200 is out of range.
    assert reasons == ["bad_mmsi", "bad_mmsi", "no_day", "no_day", "bad_mmsi", "bad_mmsi", "out_of_range", "no_station"]


def test_sentinels(reports):
    got = {r.station: r for r in feed_quality.sentinel_value_report(with_day(reports)).collect()}
    assert (got[3].rows, got[3].undated, got[3].no_mmsi, got[3].heading_na, got[3].speed_na, got[3].position_na) == (3, 1, 2, 2, 2, 2)
    assert got[None].missing_any == 1


def test_dedup_lists_stations(reports):
    got = feed_quality.dedup_position_reports(reports)
    assert got.agg(F.sum("copies")).first()[0] == len(REPORTS)
    stations = {(r.timestamp, r.mmsi): (list(r.stations), r.copies) for r in got.collect()}
    assert stations[("garbage", 8)] == ([2, 3], 2)
    assert stations[("2024-01-01 00:00:00", None)] == ([3], 2)
    assert stations[("2024-01-02 00:00:00", 123456789)] == ([], 1)


def test_documents_are_scored_where_they_are_and_in_blocks_alike(spark, monkeypatch):
    docs = spark.createDataFrame(
        [("d1", ["t1", "t2"], [0.5, 2.0]), ("d2", [], []), ("d3", ["unknown", "t2"], [9.0, 1.0])],
        "doc_id string, terms array<string>, weights array<double>",
    )
    rows = [("A", "t1", 2.0), ("B", "t2", 3.0), (classify.ALL_DOCUMENTS, "t1", 1.0), (classify.ALL_DOCUMENTS, "t2", 1.0)]
    model, names = spark.createDataFrame(rows, "category string, term_id string, w double"), ["A", "B", classify.ALL_DOCUMENTS]
    expected = {"d1": [1.0, 6.0, 2.5], "d2": [0.0, 0.0, 0.0], "d3": [0.0, 3.0, 1.0]}
    scored = classify.category_sums(docs, model, names)
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
    assert {r.doc_id: r.sums for r in scored.collect()} == expected
    monkeypatch.setattr(classify, "MODEL_CELLS", 4)
    assert {r.doc_id: r.sums for r in classify.category_sums(docs, model, names).collect()} == expected


def test_weighted_vectors_hold_each_document_once(spark):
    rows = [("train", "1  a:0.5 b:odd"), ("test", "1 a:0.9 c:0.1"), ("test", " 2 "), ("test", " "), ("test", "3 a:0.2 a:0.1")]
    cats = spark.createDataFrame([("1", "X"), ("9", "X")], "doc_id string, category string")
    got = classify.weighted_document_vectors(spark.createDataFrame(rows, "file string, line string"), cats, "train").collect()
    vectors = {r.doc_id: (dict(zip(r.terms, r.weights, strict=True)), r.in_training, r.in_test, r.categories) for r in got}
    assert len(got) == 3 and vectors == {
        "1": ({"a": 0.9, "b": 0.0, "c": 0.1}, True, True, ["X"]), "2": ({}, False, True, None), "3": ({"a": 0.2}, False, True, None),
    }


def test_documents_of_one_line_are_weighted_where_they_are(spark):
    """Made-up lines: only document 2, which has two, is brought together."""
    rows = [("train", "1 a:0.5"), ("test", "2 a:0.9 c:0.1"), ("train", "2 a:1"), ("test", "3 b:1 b:2 b:0.5 :1 d")]
    cats = spark.createDataFrame([("1", "X")], "doc_id string, category string")
    docs = classify.weighted_document_vectors(spark.createDataFrame(rows, "file string, line string"), cats, "train")
    vectors = docs.where(~F.col("in_training")).select("doc_id", "terms", "weights")
    plan = vectors._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftOuter" not in plan and plan.count("Aggregate") == 1
    assert [(r.doc_id, r.terms, r.weights) for r in vectors.collect()] == [("3", ["", "b", "d"], [1.0, 2.0, 0.0])]
