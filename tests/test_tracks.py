"""Track lengths against a brute-force computation in plain Python."""

import math
import os
from collections import defaultdict

import pytest

from portolan.plans.tracks import EARTH_RADIUS_NM, vessel_daily_track_length
from portolan.sources.positions import RAW_LOG_SCHEMA, raw_positions

from .conftest import data_root


def brute_force(rows):
    """Distance per (mmsi, day) from rows of (mmsi, day, instant, lat, lon)."""
    fixes = defaultdict(lambda: defaultdict(list))
    for mmsi, day, at, lat, lon in rows:
        fixes[(mmsi, day)][at].append((lat, lon))
    out = {}
    for key, by_time in fixes.items():
        points = [(sum(p[0] for p in ps) / len(ps), sum(p[1] for p in ps) / len(ps)) for _, ps in sorted(by_time.items())]
        dist = 0.0
        for (a1, o1), (a2, o2) in zip(points, points[1:]):
            p1, p2 = math.radians(a1), math.radians(a2)
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(o2) - math.radians(o1)) / 2) ** 2
            dist += 2 * EARTH_RADIUS_NM * math.asin(min(1.0, math.sqrt(h)))
        out[key] = (len(points), dist)
    return out


def test_hand_track(spark):
    # Made-up fixes: one degree of latitude north is 60 nautical miles; copies and a
    # not-available fix do not add distance, and a late report is put back in time order.
    reports = [
        ("2024-01-01 00:00:00", 1, 5, 20.0, 35.0, 1.0, 1.0, 1, 0),
        ("2024-01-01 02:00:00", 1, 5, 20.0, 37.0, 1.0, 1.0, 1, 0),
        ("2024-01-01 01:00:00", 2, 5, 20.0, 36.0, 1.0, 1.0, 1, 0),
        ("2024-01-01T01:00:00Z", 3, 5, 20.0, 36.0, 1.0, 1.0, 1, 0),
        ("2024-01-01 03:00:00", 1, 5, 181.0, 91.0, 1.0, 1.0, 1, 0),
        ("garbage", 1, 5, 25.0, 40.0, 1.0, 1.0, 1, 0),
    ]
    got = vessel_daily_track_length(spark.createDataFrame(reports, RAW_LOG_SCHEMA)).collect()
    assert len(got) == 1 and got[0].fixes == 3
    assert got[0].distance_nm == pytest.approx(2 * math.pi * EARTH_RADIUS_NM / 180, rel=1e-9)


def test_matches_brute_force(spark):
    raw = raw_positions(spark, os.path.join(data_root(), "sf0.01"))
    from pyspark.sql import functions as F

    from portolan.functions.dates import event_time, written_day

    fixes = raw.select(
        "mmsi", written_day("timestamp").alias("day"), F.date_trunc("second", event_time(F.col("timestamp"))).alias("at"),
        "latitude", "longitude",
    ).where(
        F.col("mmsi").isNotNull() & F.col("day").isNotNull() & F.col("at").isNotNull()
        & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
        & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    )
    expected = brute_force([tuple(r) for r in fixes.collect()])
    got = {(r.mmsi, r.day): (r.fixes, r.distance_nm) for r in vessel_daily_track_length(raw).collect()}
    assert got.keys() == expected.keys()
    for k, (n, d) in expected.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(d, rel=1e-9, abs=1e-9)


def test_implausible_jumps(spark):
    from portolan.plans.tracks import implausible_position_jumps

    # Made-up fixes: 30 nautical miles in one hour is fine, then 60 more in one minute is not.
    reports = [
        ("2024-01-01 00:00:00", 1, 5, 20.0, 35.0, 1.0, 1.0, 1, 0),
        ("2024-01-01 01:00:00", 1, 5, 20.0, 35.5, 1.0, 1.0, 1, 0),
        ("2024-01-01 01:01:00", 1, 5, 20.0, 36.5, 1.0, 1.0, 1, 0),
    ]
    got = implausible_position_jumps(spark.createDataFrame(reports, RAW_LOG_SCHEMA)).collect()
    assert len(got) == 1 and str(got[0].at) == "2024-01-01 01:01:00"
    assert got[0].implied_knots == pytest.approx(got[0].leg_nm * 60)
