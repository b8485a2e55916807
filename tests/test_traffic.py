"""The five traffic questions on a hand-made log with NULLs, ties, sentinels and bad dates."""

import math

import pytest

from portolan.plans import traffic, vessel_days
from portolan.sources.positions import RAW_LOG_SCHEMA, with_day

# Made-up position reports for the test.
LOG = [
    ("2024-01-01T00:10:00Z", 8006, 1, 24.0, 37.0, 10.0, 10.0, 350, 0),
    ("2024-01-01T01:10:00Z", 10003, 1, 24.1, 37.1, 12.0, 90.0, 100, 0),
    ("2024-01-01T23:30:00-05:00", 2001, 1, 24.2, 37.2, 20.0, 100.0, 511, 0),
    ("2024-01-01 03:00:00", 8006, 2, 25.0, 38.0, 5.0, 45.0, 45, 5),
    ("2024-01-01 04:00:00", 8006, 2, 25.0, 38.0, None, 45.0, None, 5),
    ("2024-01-02", 10003, 2, 25.1, 38.1, 7.0, 200.0, 180, 1),
    ("2024-01-01T05:00:00Z", 18006, 3, 26.0, 39.0, 9.0, 0.0, 10, 15),
    ("2024-01-01T06:00:00Z", 10003, 3, 26.0, 39.0, 9.0, 0.0, None, None),
    ("garbage", 8006, 3, 26.0, 39.0, 30.0, 0.0, 20, None),
    ("garbage", 10003, 3, 26.0, 39.0, 30.0, 0.0, 30, None),
]


@pytest.fixture(scope="module")
def log(spark):
    return with_day(spark.createDataFrame(LOG, RAW_LOG_SCHEMA))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_daily_station_counts(log):
    got = {(str(d), s): n for d, s, n in traffic.daily_station_counts(log).collect()}
    assert got == {
        ("2024-01-01", 8006): 3,
        ("2024-01-01", 10003): 2,
        ("2024-01-01", 2001): 1,
        ("2024-01-01", 18006): 1,
        ("2024-01-02", 10003): 1,
        ("None", 8006): 1,
        ("None", 10003): 1,
    }
    assert sum(got.values()) == len(LOG)


def test_most_tracked_vessel_breaks_ties_by_id(log):
    # Vessels 1 and 2 both have three dated reports; vessel 3 has two.
    assert rows(traffic.most_tracked_vessel(log)) == [(1, 3)]


def test_avg_speed_counts_every_station_of_the_day(log):
    # Vessel 1 on 1 January: 10, 12 and the report from station 2001 (20).
    assert traffic.most_tracked_vessel(log, k=3).count() == 3
    (avg,) = vessel_days.avg_speed_at_stations(log).first()
    assert avg == pytest.approx(14.0)
    assert rows(vessel_days.vessel_days_at_stations(log)) == sorted([(1, LOG_DAY), (3, None)], key=repr)


LOG_DAY = __import__("datetime").date(2024, 1, 1)


def test_avg_speed_is_null_when_nothing_qualifies(log):
    (avg,) = vessel_days.avg_speed_at_stations(log, stations=(2001, 18006)).first()
    assert avg is None
    avg, days = vessel_days.avg_speed_at_station_set(log, stations=(2001, 18006)).first()
    assert avg is None and days == 0


def test_heading_deviation_is_plain_difference(log):
    got = dict(traffic.heading_deviation_by_station(log).collect())
    assert got == {8006: pytest.approx(120.0), 10003: pytest.approx(20.0), 2001: pytest.approx(411.0), 18006: pytest.approx(10.0)}


def test_heading_deviation_valid_only_wraps(log):
    got = {s: (n, m) for s, n, m in traffic.heading_deviation_valid_only(log).collect()}
    # 350 against 10 is 20 degrees; 511 is left out.
    assert got[8006][0] == 3 and got[8006][1] == pytest.approx((20 + 0 + 20) / 3)
    assert got[2001] == (0, None)


def test_top_statuses_null_counts_zero(log):
    assert rows(traffic.top_statuses(log)) == sorted([(0, 3), (5, 2), (1, 1)], key=repr)
    everything = dict(traffic.top_statuses(log, k=10).collect())
    assert everything[None] == 0


def test_exact_median_even_count(log):
    got = {s: (n, m) for s, n, m in traffic.exact_speed_median_by_station(log).collect()}
    assert got[8006] == (3, 10.0)
    assert got[10003][0] == 4 and math.isclose(got[10003][1], (9.0 + 12.0) / 2)


def test_rollup_levels_sum_to_rows(log):
    got = traffic.daily_station_rollup(log).collect()
    for level in ("day_station", "day", "total"):
        assert sum(r.report_count for r in got if r.level == level) == len(LOG)


def test_station_sets_and_pairs(log):
    sets = {(r.mmsi, str(r.day)): (list(r.stations), r.station_count) for r in vessel_days.vessel_day_station_sets(log).collect()}
    assert sets[(1, "2024-01-01")] == ([2001, 8006, 10003], 3)
    assert sets[(3, "None")] == ([8006, 10003], 2)
    pairs = {(a, b): n for a, b, n in vessel_days.station_pair_overlap(log).collect()}
    assert pairs == {(2001, 8006): 1, (2001, 10003): 1, (8006, 10003): 1, (10003, 18006): 1}


def test_reports_of_covered_days_give_the_same_mean(log):
    from pyspark.sql import functions as F

    days = vessel_days.vessel_days_at_stations(log)
    rows = vessel_days.reports_of_vessel_days(log, days)
    assert rows.count() == 3
    assert rows.agg(F.avg("speedoverground")).first()[0] == pytest.approx(14.0)
