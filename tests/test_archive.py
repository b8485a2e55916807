"""Compressed tracks against a plain recursive version of their definition, on the stored tracks."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from portolan.plans import archive
from tests.test_voyages import COLUMNS, km, plain_tracks


def plain_needed(track: list) -> set:
    """Times of the fixes to keep; ``track`` has ``(time, (longitude, latitude))`` in order."""
    kept, stretches = {track[0][0], track[-1][0]}, [(0, len(track) - 1)]
    while stretches:
        a, b = stretches.pop()
        (t, p), (u, q) = track[a], track[b]
        expected = lambda s: tuple(v + (w - v) * ((s - t) / (u - t)) for v, w in zip(p, q, strict=True))
        away = [(km(track[i][1], expected(track[i][0])), -i) for i in range(a + 1, b)]
        if away and max(away)[0] > 0.1:
            i = -max(away)[1]
            kept.add(track[i][0])
            stretches += [(a, i), (i, b)]
    return kept


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_track_compression(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    reports = spark.read.parquet(f"{folder}/track_reports.parquet")
    tracks = plain_tracks([tuple(r) for r in reports.select(*COLUMNS).collect()])
    found = defaultdict(dict)
    for r in archive.track_compression_from_tables(spark, folder).collect():
        assert r.event_time not in found[r.mmsi]
        found[r.mmsi][r.event_time] = (r.longitude, r.latitude)
    assert found.keys() == tracks.keys()
    for mmsi, track in tracks.items():
        needed = plain_needed(track)
        assert found[mmsi] == {t: p for t, p in track if t in needed}
    assert sum(map(len, found.values())) < sum(map(len, tracks.values()))


def test_short_and_empty_tracks(spark, tmp_path):
    schema = "mmsi long, event_time long, longitude double, latitude double, note string"
    rows = [(1, 5, 2.0, 3.0, "a"), (1, 5, 2.0, 3.0, "b"), (2, 1, 0.0, 0.0, None), (2, 9, 0.0, 0.0, None), (None, 1, 0.0, 0.0, None)]
    # vessel 3 lies still, with one position 0.2 km off twice: the earlier one is kept, then the later
    rows += [(3, 600 * i, 0.0, 0.0018 if i in (3, 6) else 0.0, None) for i in range(10)]
    found = archive.run_track_compression(spark.createDataFrame(rows, schema), str(tmp_path))
    times = defaultdict(list)
    for r in found.orderBy("mmsi", "event_time").collect():
        times[r.mmsi].append(r.event_time)
    assert times == {1: [5], 2: [1, 9], 3: [600 * i for i in (0, 2, 3, 4, 5, 6, 7, 9)]}
    assert archive.run_track_compression(spark.createDataFrame([], schema), str(tmp_path)).count() == 0
