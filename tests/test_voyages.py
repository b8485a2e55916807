"""Voyages, density and encounters against plain versions of their definitions, on the stored tracks."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest

from portolan.plans import voyages

COLUMNS = ["mmsi", "event_time", "longitude", "latitude"]


def km(a, b) -> float:
    (x1, y1), (x2, y2) = ((math.radians(v) for v in p) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def plain_tracks(rows: list[tuple]) -> dict:
    at: dict = {}
    for mmsi, time, x, y in rows:
        if None not in (mmsi, time, x, y) and abs(x) <= 180 and abs(y) <= 90:
            at[mmsi, time] = min(at.get((mmsi, time), (x, y)), (x, y))
    tracks = defaultdict(list)
    for (mmsi, time), point in sorted(at.items()):
        tracks[mmsi].append((time, point))
    fast = lambda a, b: km(a[1], b[1]) * 3600 > 111.12 * (b[0] - a[0])
    return {
        m: [f for i, f in enumerate(t) if not (0 < i < len(t) - 1 and fast(t[i - 1], f) and fast(f, t[i + 1]))]
        for m, t in tracks.items()
    }


def plain_voyages(tracks: dict, ports: dict) -> dict:
    out = {}
    for mmsi, track in tracks.items():
        def port(i):
            away, found = min((km(track[i][1], p), k) for k, p in ports.items())
            return found if away <= 2 else None

        runs = [(k, list(g)) for k, g in groupby(range(len(track)), port) if k is not None]
        calls = [(k, g[0], g[-1]) for k, g in runs if track[g[-1]][0] - track[g[0]][0] >= 1800]
        for (a, _, last), (b, first, _) in pairwise(calls):
            sailed = sum(km(track[i][1], track[i + 1][1]) for i in range(last, first))
            out[mmsi, track[last][0]] = (a, b, track[first][0], sailed)
    return out


def plain_minutes(tracks: dict):
    for mmsi, track in tracks.items():
        for (t, p), (u, q) in pairwise(track):
            for at in range(-(-t // 60) * 60, u if u - t <= 3600 else 0, 60):
                yield mmsi, at, tuple(a + (b - a) * ((at - t) / (u - t)) for a, b in zip(p, q, strict=True))


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def stored(request, spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/track_reports.parquet").select(*COLUMNS).collect()]
    ports = {r.port_id: (r.longitude, r.latitude) for r in spark.read.parquet(f"{folder}/ports.parquet").collect()}
    return folder, rows, plain_tracks(rows), ports


def test_port_voyages(spark, stored, tmp_path):
    folder, rows, tracks, ports = stored
    expected = plain_voyages(tracks, ports)
    for _ in range(2):  # the second run replaces the first
        found = voyages.port_voyages_from_tables(spark, folder).collect()
        assert len(found) == len(expected) > 20
        for r in found:
            assert expected[r.mmsi, r.departed_at] == (r.from_port, r.to_port, r.arrived_at, pytest.approx(r.distance_km))
    reports, places = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("track_reports", "ports"))
    voyages.run_port_voyages(reports, places, str(tmp_path))
    aside = Counter(r.reason for r in spark.read.parquet(f"{tmp_path}/set_aside").collect())
    usable = {(m, t) for m, t, x, y in rows if None not in (m, t, x, y) and abs(x) <= 180 and abs(y) <= 90}
    assert aside["too fast"] == len(usable) - sum(map(len, tracks.values())) > 0
    assert aside["no vessel"] == sum(m is None for m, *_ in rows) and aside["no position"] > 0


def test_ship_density(spark, stored):
    folder, _, tracks, _ = stored
    minutes, vessels = Counter(), defaultdict(set)
    for mmsi, _, point in plain_minutes(tracks):
        cell = tuple(math.floor(64 * round(v, 6)) for v in point)
        minutes[cell] += 1
        vessels[cell].add(mmsi)
    found = {(r.cell_x, r.cell_y): (r.vessel_minutes, r.vessels) for r in voyages.ship_density_map_from_tables(spark, folder).collect()}
    assert found == {c: (n, len(vessels[c])) for c, n in minutes.items()}


def plain_encounters(tracks: dict, ports: dict) -> dict:
    at_sea = defaultdict(list)
    for mmsi, at, point in plain_minutes(tracks):
        at_sea[at].append((mmsi, point))
    close = defaultdict(dict)
    for at, here in at_sea.items():
        here.sort(key=lambda v: v[1][1])
        for i, (a, p) in enumerate(here):
            for b, q in here[i + 1 :]:
                if q[1] - p[1] > 0.005:
                    break
                if km(p, q) <= 0.5 and min(km(x, port) for x in (p, q) for port in ports.values()) > 5:
                    close[min(a, b), max(a, b)][at] = km(p, q)
    out = {}
    for (a, b), found in close.items():
        for _, run in groupby(enumerate(sorted(found)), lambda x: x[1] - 60 * x[0]):
            times = [at for _, at in run]
            out[a, b, times[0]] = (len(times), 1000 * min(found[at] for at in times))
    return out


def assert_encounters(found, expected):
    assert len(found) == len(expected) > 0
    for r in found:
        assert expected[r.mmsi_a, r.mmsi_b, r.started_at] == (r.minutes, pytest.approx(r.min_distance_m, rel=1e-6, abs=1e-3))


def test_close_encounters(spark, stored):
    folder, _, tracks, ports = stored
    assert_encounters(voyages.close_encounters_at_sea_from_tables(spark, folder).collect(), plain_encounters(tracks, ports))


def test_encounters_across_cells_and_the_date_line(spark):
    """Made-up tracks of pairs that sail side by side, some of them over the 180th meridian and near the pole."""
    starts = [(179.99, 10.0), (-179.999, -45.0), (0.0, 0.0), (20.0, 89.9), (33.3, 33.3)]
    rows = []
    for i, (x, y) in enumerate(starts):
        for vessel in (0, 1):
            for k in range(20):
                east = (x + 0.002 * k + 180) % 360 - 180
                rows.append((10 * i + vessel, 120 * k + 30 * vessel, east, y + 0.003 * vessel))
    fixes = spark.createDataFrame(rows, "mmsi long, event_time long, longitude double, latitude double")
    ports = spark.createDataFrame([(1, 90.0, 0.0)], "port_id long, longitude double, latitude double")
    found = voyages.close_encounters(fixes, ports).collect()
    assert {r.mmsi_a for r in found} == {10 * i for i in range(len(starts))}
    assert not voyages.close_encounters(fixes.limit(0), ports).collect()
