"""Vessel tracks: how far each vessel sailed per day, from its ordered position reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.functions.dates import event_time, written_day
from portolan.functions.sphere import great_circle
from portolan.sources.positions import raw_positions

# Mean Earth radius in nautical miles, for great-circle distances.
EARTH_RADIUS_NM = 3440.065


def haversine_nm(lat1: F.Column, lon1: F.Column, lat2: F.Column, lon2: F.Column) -> F.Column:
    """Great-circle distance in nautical miles between two points given in degrees."""
    return great_circle(lon1, lat1, lon2, lat2, EARTH_RADIUS_NM)


def vessel_fixes(raw: DataFrame) -> DataFrame:
    """``(mmsi, day, at, lat, lon)``: one fix per vessel and second of report time.

    A fix is a report with a readable time of day, a non-NULL vessel id, a dated day and an
    available position (latitude in [-90, 90], longitude in [-180, 180]; the not-available
    codes 91 and 181 and the bogus 0,0 fix are left out). Reports of the same vessel at the
    same second become one fix at their mean position, so copies heard by several stations
    and resends collapse (combined per task) before any ordering, and a vessel-day holds at
    most one row per second.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    # Day and report time come out of a one-row generator, so the filters below cannot copy
    # their parsing expressions into the scan; the position filters still reach it.
    times = F.struct(
        written_day("timestamp").alias("day"), F.date_trunc("second", event_time(F.col("timestamp"))).alias("at")
    )
    return (
        raw.select("mmsi", lat, lon, F.inline(F.array(times)))
        .where(
            F.col("mmsi").isNotNull()
            & F.col("day").isNotNull()
            & F.col("at").isNotNull()
            & lat.between(-90, 90)
            & lon.between(-180, 180)
            & ~((lat == 0) & (lon == 0))
        )
        .groupBy("mmsi", "day", "at")
        .agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"))
    )


def vessel_legs(raw: DataFrame) -> DataFrame:
    """``(mmsi, day, prev_at, at, leg_nm)``: each fix with the great-circle distance from the
    vessel's previous fix of the same day (NULL for the day's first fix)."""
    w = Window.partitionBy("mmsi", "day").orderBy("at")
    return vessel_fixes(raw).select(
        "mmsi",
        "day",
        F.lag("at").over(w).alias("prev_at"),
        "at",
        haversine_nm(F.lag("lat").over(w), F.lag("lon").over(w), F.col("lat"), F.col("lon")).alias("leg_nm"),
    )


def vessel_daily_track_length(raw: DataFrame) -> DataFrame:
    """Per dated vessel-day: the number of distinct fixes (see :func:`vessel_fixes`) and the
    distance sailed, in nautical miles, along them in event-time order."""
    return vessel_legs(raw).groupBy("mmsi", "day").agg(
        F.count(F.lit(1)).alias("fixes"), F.coalesce(F.sum("leg_nm"), F.lit(0.0)).alias("distance_nm")
    )


# Faster than any merchant or fishing vessel sails; a leg implying more is a bad fix or spoofing.
MAX_PLAUSIBLE_KNOTS = 60.0


def implausible_position_jumps(raw: DataFrame, max_knots: float = MAX_PLAUSIBLE_KNOTS) -> DataFrame:
    """Legs between consecutive fixes of a vessel-day whose implied speed (distance over
    elapsed time) exceeds ``max_knots``: ``(mmsi, day, prev_at, at, leg_nm, implied_knots)``.
    Fixes are at least a second apart, so the implied speed is always defined."""
    legs = vessel_legs(raw).where(F.col("prev_at").isNotNull())
    hours = (F.col("at").cast("long") - F.col("prev_at").cast("long")) / 3600.0
    return legs.select("mmsi", "day", "prev_at", "at", "leg_nm", (F.col("leg_nm") / hours).alias("implied_knots")).where(
        F.col("implied_knots") > max_knots
    )


def vessel_daily_track_length_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vessel_daily_track_length(raw_positions(spark, tables_dir))


def implausible_position_jumps_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return implausible_position_jumps(raw_positions(spark, tables_dir))
