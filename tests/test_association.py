"""Category-term Jaccard on hand-made assignments, vectors and dictionary lines."""

import pytest

from portolan.plans import association, collection_audit
from portolan.sources.text_lines import parse_category_lines, parse_dictionary_lines, parse_vector_lines

CATEGORY_LINES = ["A 1 1", "A 2 1", "B 2 1", "B 3 1", "B 9 1"]
VECTOR_LINES = [
    ("f1", "1  10:0.5 20:0.0"),
    ("f1", "2  10:0.7 30:0.3"),
    ("f2", "3\t30:1.0"),
    ("f2", "4  10:0.2 40:0.8"),
    ("f2", "5"),
]
DICTIONARY_LINES = ["ship 10 1.1", "port 20 2.2", "oil 40 3.3"]


def lines(spark, values, with_file=False):
    if with_file:
        return spark.createDataFrame(values, "file string, line string")
    return spark.createDataFrame([(v,) for v in values], "line string")


@pytest.fixture(scope="module")
def rels(spark):
    dc = parse_category_lines(lines(spark, CATEGORY_LINES))
    dt = parse_vector_lines(lines(spark, VECTOR_LINES, with_file=True))
    td = parse_dictionary_lines(lines(spark, DICTIONARY_LINES))
    return dc, dt, td


def as_dict(df):
    return {(r[0], r[1]): r[2] for r in df.collect()}


def test_term_jaccard(rels):
    dc, dt, _ = rels
    got = as_dict(association.category_term_jaccard(dc, dt))
    assert got == {
        ("A", "10"): pytest.approx(2 / 3),
        ("A", "20"): pytest.approx(1 / 2),
        ("A", "30"): pytest.approx(1 / 3),
        ("B", "10"): pytest.approx(1 / 5),
        ("B", "30"): pytest.approx(2 / 3),
    }


def test_stem_jaccard_drops_unknown_terms(rels):
    dc, dt, td = rels
    got = as_dict(association.category_stem_jaccard(dc, dt, td))
    assert got == {("A", "ship"): pytest.approx(2 / 3), ("A", "port"): pytest.approx(1 / 2), ("B", "ship"): pytest.approx(1 / 5)}


def test_counts_behind_scores(rels):
    dc, dt, _ = rels
    got = {(r.category, r.term_id): (r.n_c, r.n_t, r.n_ct) for r in association.category_term_counts(dc, dt).collect()}
    assert got[("A", "10")] == (2, 3, 2)
    assert got[("B", "30")] == (3, 2, 2)


@pytest.mark.parametrize(
    "cats, vec, keep",
    [
        (["A 1 1"], "1 10:1 10:1", float("inf")),
        (["A 1 1"], "1 10:1 10:1 10:1", -3.0),
        (["A 1 1", "A 1 1"], "1 10:1", 2.0),
    ],
)
def test_repeats(spark, cats, vec, keep):
    dc = parse_category_lines(lines(spark, cats))
    dt = parse_vector_lines(lines(spark, [("f", vec)], with_file=True))
    assert as_dict(association.category_term_jaccard(dc, dt)) == {("A", "10"): 1.0}
    assert as_dict(association.category_term_jaccard(dc, dt, duplicates="keep")) == {("A", "10"): keep}


def test_repeats_change_nothing(spark, rels):
    dc, dt, _ = rels
    doubled = association.category_term_jaccard(dc.unionByName(dc), dt.unionByName(dt))
    assert as_dict(doubled) == as_dict(association.category_term_jaccard(dc, dt))


def test_irregular_category_lines(spark):
    dc = parse_category_lines(lines(spark, ["  A\t1 1  ", "", "   ", "C 007 1"]))
    assert sorted(tuple(r) for r in dc.collect()) == [("007", "C"), ("1", "A")]
    with pytest.raises(ValueError):
        parse_category_lines(lines(spark, ["A 1 1", "B"]), on_error="fail").collect()


def test_top_rankings(rels):
    dc, dt, _ = rels
    scores = association.category_term_jaccard(dc, dt)
    top = [tuple(r) for r in association.top_terms_per_category(scores, k=2).orderBy("category", "rank").collect()]
    assert top == [("A", 1, "10", pytest.approx(2 / 3)), ("A", 2, "20", 0.5), ("B", 1, "30", pytest.approx(2 / 3)), ("B", 2, "10", 0.2)]
    best = {r.term_id: r.category for r in association.top_category_per_term(scores).collect()}
    assert best == {"10": "A", "20": "A", "30": "B"}


def test_collection_audits(spark, rels):
    dc, dt, td = rels
    vector_docs = parse_vector_lines(lines(spark, VECTOR_LINES, with_file=True)).select("doc_id").unionByName(
        spark.createDataFrame([("5",)], "doc_id string")
    )
    orphans = {r.doc_id: r.side for r in collection_audit.orphan_documents(dc, vector_docs).collect()}
    assert orphans == {"9": "no_vector", "4": "no_category", "5": "no_category"}
    unknown = {r.term_id: r.n_t for r in collection_audit.unknown_vector_terms(dt, td).collect()}
    assert unknown == {"30": 2}
    pairs = [tuple(r) for r in collection_audit.category_pair_jaccard(dc).collect()]
    assert pairs == [("A", "B", 1, pytest.approx(1 / 4))]


def test_repeats_are_counted_without_holding_entries(spark):
    """Made-up lines: repeated assignments, entries and dictionary lines multiply; entries are never grouped by document."""
    dc = parse_category_lines(lines(spark, ["A 1 1", "A 1 1", "B 1 1", "A 2 1"]))
    dt = parse_vector_lines(lines(spark, [("f", "1 10:1 10:1 20:1"), ("f", "1 10:1"), ("f", "3 20:1")], with_file=True))
    td = parse_dictionary_lines(lines(spark, ["ship 10 1", "ship 10 1", "ship 20 1", "port 20 1"]))
    scores = association.category_stem_jaccard(dc, dt, td, duplicates="keep")
    plan = scores._jdf.queryExecution().optimizedPlan().toString()
    assert not [x for x in plan.splitlines() if "Aggregate [doc_id" in x and ("term_id" in x or "stem" in x)]
    # ship: 3 entries of 10 with two dictionary lines each, 2 of 20 with one; of document 1 these are 7 rows.
    assert as_dict(scores) == {
        ("A", "ship"): 14 / (3 + 8 - 14), ("B", "ship"): 7 / (1 + 8 - 7), ("A", "port"): 2 / (3 + 2 - 2), ("B", "port"): 1 / (1 + 2 - 1),
    }
