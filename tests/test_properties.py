"""Properties of the association scores on generated collections, against brute force."""

from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from portolan.plans import association
from portolan.sources.text_lines import parse_category_lines, parse_dictionary_lines, parse_vector_lines

CATEGORIES = ["A", "B", "C", "a"]
DOCS = ["1", "2", "3", "01", "10"]
TERMS = ["5", "6", "7", "007"]

collections = st.tuples(
    st.lists(st.tuples(st.sampled_from(CATEGORIES), st.sampled_from(DOCS)), min_size=1, max_size=10),
    st.lists(st.tuples(st.sampled_from(DOCS), st.lists(st.sampled_from(TERMS), max_size=4)), min_size=1, max_size=8),
)


def brute_force(assignments, vectors):
    docs_of_cat, docs_of_term = defaultdict(set), defaultdict(set)
    for c, d in assignments:
        docs_of_cat[c].add(d)
    for d, terms in vectors:
        for t in terms:
            docs_of_term[t].add(d)
    out = {}
    for c, cd in docs_of_cat.items():
        for t, td in docs_of_term.items():
            if cd & td:
                out[(c, t)] = len(cd & td) / len(cd | td)
    return out


def frames(spark, assignments, vectors, copies=1, partitions=1):
    cat_lines = [f"{c} {d} 1" for c, d in assignments] * copies
    vec_lines = [("f", " ".join([d] + [f"{t}:0.5" for t in terms])) for d, terms in vectors] * copies
    dc = parse_category_lines(spark.createDataFrame([(x,) for x in cat_lines], "line string").repartition(partitions))
    dt = parse_vector_lines(spark.createDataFrame(vec_lines, "file string, line string").repartition(partitions))
    return dc, dt


def scores(df):
    return {(r[0], r[1]): r[2] for r in df.collect()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(collection=collections)
def test_scores_match_brute_force(spark, collection):
    assignments, vectors = collection
    expected = brute_force(assignments, vectors)
    dc, dt = frames(spark, assignments, vectors)
    got = scores(association.category_term_jaccard(dc, dt))
    assert got.keys() == expected.keys()
    for k, j in expected.items():
        assert got[k] == pytest.approx(j) and 0 < got[k] <= 1
    # Repeated input and a different partitioning change nothing.
    dc3, dt3 = frames(spark, assignments, vectors, copies=3, partitions=3)
    assert scores(association.category_term_jaccard(dc3, dt3)) == got


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(collection=collections)
def test_stems_equal_terms_under_one_to_one_dictionary(spark, collection):
    assignments, vectors = collection
    dc, dt = frames(spark, assignments, vectors)
    dictionary = parse_dictionary_lines(spark.createDataFrame([(f"w{t} {t} 1.0",) for t in TERMS], "line string"))
    by_term = {(c, f"w{t}"): j for (c, t), j in scores(association.category_term_jaccard(dc, dt)).items()}
    assert scores(association.category_stem_jaccard(dc, dt, dictionary)) == by_term
