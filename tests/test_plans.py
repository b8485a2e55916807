"""Physical plan shape of the main analyses: what must hold for them to scale."""

import contextlib
import io
import os

import pytest

from portolan.plans import association, classify, collection_audit, sketches, traffic, vessel_days
from portolan.sources.positions import positions

from .conftest import data_root

NO_GO = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df) -> str:
    """The formatted physical plan, after running the query so the adaptive plan is final."""
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize(
    "query",
    [
        traffic.daily_station_counts_from_tables,
        traffic.most_tracked_vessel_from_tables,
        traffic.top_vessels_per_day_from_tables,
        traffic.daily_station_rollup_from_tables,
        vessel_days.avg_speed_at_both_stations_from_tables,
        vessel_days.station_pair_overlap_from_tables,
        association.category_term_jaccard_from_tables,
        association.category_stem_jaccard_from_tables,
        association.category_term_jaccard_keep_duplicates_from_tables,
        collection_audit.category_pair_jaccard_from_tables,
        classify.category_naive_bayes_from_tables,
        sketches.approx_top_vessels_from_tables,
        sketches.approx_category_term_jaccard_from_tables,
    ],
)
def test_no_python_rows_or_cross_products(spark, tables, query):
    plan = plan_of(query(spark, tables))
    for node in NO_GO:
        assert node not in plan, node


def test_top_k_is_take_ordered(spark, tables):
    assert "TakeOrderedAndProject" in plan_of(traffic.top_statuses(positions(spark, tables)))
    assert "TakeOrderedAndProject" in plan_of(traffic.most_tracked_vessel(positions(spark, tables)))


def test_group_limit_before_window(spark, tables):
    assert "WindowGroupLimit" in plan_of(traffic.top_vessels_per_station_from_tables(spark, tables))


def test_station_filter_reaches_the_scan(spark, tables):
    df = vessel_days.vessel_days_at_both_stations_from_tables(spark, tables)
    plan = plan_of(df)
    assert "PushedFilters: [In(station, [10003,8006])]" in plan or "In(station" in plan


def test_columns_pruned(spark, tables):
    plan = plan_of(traffic.top_statuses(positions(spark, tables)))
    assert "ReadSchema: struct<status:int>" in plan


def test_mean_speed_needs_no_join(spark, tables):
    plan = plan_of(vessel_days.avg_speed_at_both_stations_from_tables(spark, tables))
    assert "Join" not in plan


def test_expensive_expressions_computed_once(spark, tables):
    from portolan.sources.text_lines import doc_terms

    def physical(df) -> str:
        """The physical plan before running, which lists each expression where evaluated."""
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        return out.getvalue()

    assert physical(doc_terms(spark, tables)).count("regexp_extract_all(") == 1
    assert physical(traffic.vessel_daily_summary_from_tables(spark, tables)).upper().count("RLIKE") == 1
