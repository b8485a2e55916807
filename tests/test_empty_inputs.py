"""Empty inputs give empty answers (or the single NULL row of a one-row answer), never errors."""

from portolan.plans import association, collection_audit, sketches, traffic, vessel_days
from portolan.sources.positions import RAW_LOG_SCHEMA, with_day
from portolan.sources.text_lines import parse_category_lines, parse_dictionary_lines, parse_vector_lines


def test_empty_log(spark):
    log = with_day(spark.createDataFrame([], RAW_LOG_SCHEMA))
    for f in (
        traffic.daily_station_counts,
        traffic.most_tracked_vessel,
        traffic.top_statuses,
        traffic.top_vessels_per_day,
        traffic.exact_speed_median_by_station,
        vessel_days.vessel_days_at_stations,
        vessel_days.station_pair_overlap,
        sketches.approx_distinct_vessels_by_station_day,
    ):
        assert f(log).count() == 0, f.__name__
    assert vessel_days.avg_speed_at_stations(log).collect()[0][0] is None
    assert [tuple(r) for r in vessel_days.avg_speed_at_station_set(log).collect()] == [(None, 0)]
    rollup = traffic.daily_station_rollup(log).collect()
    assert [(r.level, r.report_count) for r in rollup] == [("total", 0)]


def test_empty_collection(spark):
    cats = parse_category_lines(spark.createDataFrame([("",), ("   ",)], "line string"))
    vecs = parse_vector_lines(spark.createDataFrame([("f", "7"), ("f", " ")], "file string, line string"))
    words = parse_dictionary_lines(spark.createDataFrame([], "line string"))
    assert association.category_term_jaccard(cats, vecs).count() == 0
    assert association.category_term_jaccard(cats, vecs, duplicates="keep").count() == 0
    assert association.category_stem_jaccard(cats, vecs, words).count() == 0
    assert association.top_terms_by_document_frequency(vecs).count() == 0
    assert collection_audit.category_pair_jaccard(cats).count() == 0
