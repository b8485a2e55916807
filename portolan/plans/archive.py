"""Vessel tracks for the archive: only the fixes that are needed to tell where a vessel was at any time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from portolan.functions.sphere import EARTH_RADIUS_KM
from portolan.plans.voyages import clean_fixes
from portolan.session import job_folder
from portolan.sources.sinks import write_table

#: How far an interpolated position may lie from the fix that was left out.
MAX_ERROR_KM = 0.1


def distances(lon1: np.ndarray, lat1: np.ndarray, lon2: np.ndarray, lat2: np.ndarray) -> np.ndarray:
    """Great-circle distances in kilometres of points given in degrees."""
    x1, y1, x2, y2 = (np.radians(v) for v in (lon1, lat1, lon2, lat2))
    half = np.sin((y2 - y1) / 2) ** 2 + np.cos(y1) * np.cos(y2) * np.sin((x2 - x1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(np.sqrt(half), 1))


def needed_fixes(time: np.ndarray, lon: np.ndarray, lat: np.ndarray, max_km: float = MAX_ERROR_KM) -> np.ndarray:
    """Whether each fix of a track, in order of time, has to be kept.

    The first and the last fix are. Between two neighbouring kept fixes, the fix furthest from the position
    interpolated over time is kept as well (the earliest of several) if it is more than ``max_km`` away.
    All stretches of the track are split at once, until none has such a fix.
    """
    kept = np.zeros(len(time), bool)
    kept[[0, -1]] = True
    left = np.arange(1, len(time) - 1)
    while len(left):
        ends = np.flatnonzero(kept)
        stretch = np.searchsorted(ends, left)
        a, b = ends[stretch - 1], ends[stretch]
        share = (time[left] - time[a]) / (time[b] - time[a])
        away = distances(lon[left], lat[left], *(v[a] + (v[b] - v[a]) * share for v in (lon, lat)))
        first = np.flatnonzero(np.diff(stretch, prepend=0))
        furthest = np.repeat(np.maximum.reduceat(away, first), np.diff(np.append(first, len(left))))
        wide = furthest > max_km
        found = np.flatnonzero(wide & (away == furthest))
        kept[left[found[np.unique(stretch[found], return_index=True)[1]]]] = True
        left = left[wide & ~kept[left]]
    return kept


def compressed_tracks(fixes: DataFrame, max_km: float = MAX_ERROR_KM) -> DataFrame:
    """The rows of ``fixes`` (``mmsi, event_time, longitude, latitude``) from which the others can be interpolated.

    A task holds a vessel's whole track. ``fixes`` has at most one fix for each vessel and second.
    """

    def thinned(track: pd.DataFrame) -> pd.DataFrame:
        track = track.sort_values("event_time")
        return track[needed_fixes(*(track[c].to_numpy() for c in ("event_time", "longitude", "latitude")), max_km)]

    return fixes.groupBy("mmsi").applyInPandas(thinned, fixes.schema)


def run_track_compression(reports: DataFrame, folder: str) -> DataFrame:
    """Write the needed fixes of all vessels as the table ``kept_fixes`` under ``folder``, and return it.

    Reports without a vessel, a time or a position and bad fixes are left out first. The table replaces that
    of an earlier run.
    """
    kept = compressed_tracks(clean_fixes(reports))
    write_table(kept, f"{folder}/kept_fixes")
    return reports.sparkSession.read.schema(kept.schema).parquet(f"{folder}/kept_fixes")


def track_compression_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    reports = spark.read.parquet(f"{tables_dir}/track_reports.parquet")
    return run_track_compression(reports, job_folder(spark, "track-compression", tables_dir))
