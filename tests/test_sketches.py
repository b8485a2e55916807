"""Approximate answers stay within their stated bounds of the exact ones."""

import os

from pyspark.sql import functions as F

from portolan.plans import collection_audit, sketches, traffic
from portolan.plans.association import category_term_jaccard
from portolan.sources.positions import positions
from portolan.sources.text_lines import doc_categories, doc_terms

from .conftest import data_root


def test_distinct_vessels_within_five_percent(spark):
    log = positions(spark, os.path.join(data_root(), "sf0.1"))
    exact = traffic.daily_distinct_vessels_by_station(log)
    est = sketches.approx_distinct_vessels_by_station_day(log)
    joined = exact.join(est, [exact.day.eqNullSafe(est.day), exact.station.eqNullSafe(est.station)], "full")
    bad = joined.where(
        F.col("vessels").isNull() | F.col("vessels_estimate").isNull()
        | (F.abs(F.col("vessels_estimate") - F.col("vessels")) > 0.05 * F.col("vessels"))
    )
    assert bad.count() == 0


def test_speed_quantile_ranks(spark):
    log = positions(spark, os.path.join(data_root(), "sf0.01"))
    q = {r.station: r for r in sketches.approx_speed_quantiles_by_station(log).collect()}
    speeds = log.where(F.col("station").isNotNull() & (F.col("speedoverground") != 102.3)).select("station", "speedoverground")
    by_station = {}
    for s, v in speeds.collect():
        by_station.setdefault(s, []).append(v)
    for s, values in by_station.items():
        values.sort()
        n = len(values)
        assert q[s].n == n
        for p, got in ((0.5, q[s].p50), (0.9, q[s].p90), (0.99, q[s].p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters(spark):
    log = positions(spark, os.path.join(data_root(), "sf0.01"))
    dated = log.where(F.col("day").isNotNull() & F.col("mmsi").isNotNull())
    n = dated.count()
    exact = dict(dated.groupBy("mmsi").count().collect())
    got = dict(sketches.approx_top_vessels(log).collect())
    assert {m for m, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[m] >= 0.009 * n and abs(exact[m] - c) <= 0.001 * n for m, c in got.items())


def test_thresholded_similarities(spark):
    tables = os.path.join(data_root(), "sf0.01")
    dc, dt = doc_categories(spark, tables), doc_terms(spark, tables)
    exact = {(r[0], r[1]): r[2] for r in category_term_jaccard(dc, dt).collect()}
    got = {(r[0], r[1]): r[2] for r in sketches.approx_category_term_jaccard(dc, dt).collect()}
    assert {k for k, j in exact.items() if j >= 0.2} == set(got)
    pairs = {(r[0], r[1]): r[3] for r in collection_audit.category_pair_jaccard(dc).collect()}
    listed = {(r[0], r[1]) for r in sketches.approx_category_pair_similarity(dc, t=0.05).collect()}
    assert listed == {k for k, j in pairs.items() if j >= 0.05}
