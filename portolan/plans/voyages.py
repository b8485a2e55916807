"""What vessels do between reports: port calls, voyages, traffic density and close encounters.

All start from the same cleaned fixes. A vessel has at most one fix a second, so its track is sorted in
one task; everything that brings vessels together is dealt out by cells of space.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from portolan.functions.sphere import cell_of, great_circle, in_cells_within
from portolan.operators.joins import broadcast_if_source_bounded
from portolan.session import job_folder
from portolan.sources.sinks import write_table

#: No vessel sails 60 knots, in km/h.
MAX_KMH = 111.12
PORT_KM = 2.0
MIN_CALL_SECONDS = 1800
#: A position is interpolated each minute unless the next fix is further away than this.
MINUTE = 60
MAX_GAP_SECONDS = 3600
CELLS_PER_DEGREE = 64
ENCOUNTER_KM = 0.5
OPEN_SEA_KM = 5.0
#: Edges of the cells in which points meet; larger ones hold more points, smaller ones more copies.
PORT_CELL_KM = 16.0
ENCOUNTER_CELL_KM = 4.0


def track() -> WindowSpec:
    """A vessel's fixes in order."""
    return Window.partitionBy("mmsi").orderBy("event_time")


def unusable(longitude: str = "longitude", latitude: str = "latitude") -> Column:
    """Why a report gives no fix; NULL if it does."""
    here = F.col(longitude).between(-180, 180) & F.col(latitude).between(-90, 90)
    return (
        F.when(F.col("mmsi").isNull(), "no vessel")
        .when(F.col("event_time").isNull(), "no time")
        .when(~F.coalesce(here, F.lit(False)), "no position")
    )


def distance_to(shift: int) -> Column:
    """Kilometres from a vessel's fix to the one so many places further on."""
    other = F.lead(F.struct("longitude", "latitude"), shift).over(track())
    return great_circle(F.col("longitude"), F.col("latitude"), other["longitude"], other["latitude"])


def marked_fixes(reports: DataFrame, max_kmh: float = MAX_KMH) -> DataFrame:
    """``(mmsi, event_time, longitude, latitude, bad)``: one fix for each vessel and second.

    Of several positions the smallest by longitude, then latitude counts. A fix is bad if it can be
    reached neither from the fix before nor towards the next at ``max_kmh``.
    """
    usable = reports.where(unusable().isNull())
    at = usable.groupBy("mmsi", "event_time").agg(F.min(F.struct("longitude", "latitude")).alias("at"))
    fixes = at.select("mmsi", "event_time", "at.longitude", "at.latitude")

    def too_fast(shift: int) -> Column:
        seconds = F.abs(F.lead("event_time", shift).over(track()) - F.col("event_time"))
        return F.coalesce(distance_to(shift) * 3600 > max_kmh * seconds, F.lit(False))

    return fixes.withColumn("bad", too_fast(-1) & too_fast(1))


def clean_fixes(reports: DataFrame) -> DataFrame:
    """The fixes of :func:`marked_fixes` that are not bad."""
    return marked_fixes(reports).where("NOT bad").drop("bad")


def with_port(points: DataFrame, ports: DataFrame, km: float) -> DataFrame:
    """``points`` with ``port_id``, the nearest port within ``km`` (the smallest id of several), else NULL."""
    near = in_cells_within(ports.select("port_id", "longitude", "latitude"), "longitude", "latitude", km, PORT_CELL_KM)
    near = near.groupBy("cell").agg(F.collect_list(F.struct("port_id", "longitude", "latitude")).alias("_ports"))
    near = broadcast_if_source_bounded(near, ports)

    def distance(port: Column) -> Column:
        away = great_circle(F.col("longitude"), F.col("latitude"), port["longitude"], port["latitude"])
        return F.struct(away.alias("km"), port["port_id"].alias("port_id"))

    nearest = F.array_min(F.transform("_ports", distance))
    placed = points.withColumn("cell", cell_of(F.col("longitude"), F.col("latitude"), PORT_CELL_KM)).join(near, "cell", "left")
    return placed.withColumn("_near", nearest).withColumn("port_id", F.when(F.col("_near.km") <= km, F.col("_near.port_id"))).drop("cell", "_ports", "_near")


def port_calls(fixes: DataFrame, ports: DataFrame, km: float = PORT_KM, min_seconds: int = MIN_CALL_SECONDS) -> DataFrame:
    """``(mmsi, port_id, first_at, last_at, fixes, km_before, km_after)``: stays of a vessel within ``km`` of a port.

    A call is an unbroken run of fixes at the port over at least ``min_seconds``. ``km_before`` and
    ``km_after`` are what the vessel had sailed in all at its first and last fix.
    """
    sailed = with_port(fixes, ports, km).withColumn("leg", F.coalesce(distance_to(-1), F.lit(0.0)))
    sailed = sailed.withColumn("sailed", F.sum("leg").over(track())).withColumn("before", F.lag("port_id").over(track()))
    begins = (~F.col("port_id").eqNullSafe(F.col("before"))).cast("int")
    runs = sailed.withColumn("run", F.sum(begins).over(track())).where("port_id IS NOT NULL")
    calls = runs.groupBy("mmsi", "port_id", "run").agg(
        F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at"), F.count("*").alias("fixes"),
        F.min("sailed").alias("km_before"), F.max("sailed").alias("km_after"),
    )
    return calls.where(F.col("last_at") - F.col("first_at") >= min_seconds).drop("run")


def voyages(calls: DataFrame) -> DataFrame:
    """``(mmsi, departed_at, from_port, to_port, arrived_at, distance_km)``: one row from each call to the next."""
    following = F.lead(F.struct("port_id", "first_at", "km_before")).over(Window.partitionBy("mmsi").orderBy("first_at"))
    return calls.withColumn("next", following).where("next IS NOT NULL").select(
        "mmsi", F.col("last_at").alias("departed_at"), F.col("port_id").alias("from_port"),
        F.col("next.port_id").alias("to_port"), F.col("next.first_at").alias("arrived_at"),
        (F.col("next.km_before") - F.col("km_after")).alias("distance_km"),
    )


def run_port_voyages(reports: DataFrame, ports: DataFrame, folder: str) -> DataFrame:
    """Write the tables ``fixes``, ``set_aside``, ``port_calls`` and ``voyages`` under ``folder``; return the last.

    ``set_aside`` has the reports without a usable position and the bad fixes, each with a ``reason``.
    Every table replaces the one of an earlier run.
    """
    spark = reports.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    marked = written(marked_fixes(reports), "fixes")
    columns = ["mmsi", "event_time", "longitude", "latitude"]
    left_out = reports.select(*columns, unusable().alias("reason")).where("reason IS NOT NULL")
    written(left_out.unionByName(marked.where("bad").select(*columns, F.lit("too fast").alias("reason"))), "set_aside")
    calls = written(port_calls(marked.where("NOT bad").drop("bad"), ports), "port_calls")
    return written(voyages(calls), "voyages")


def minute_positions(fixes: DataFrame) -> DataFrame:
    """``(mmsi, at, longitude, latitude)``: where each vessel was at every full minute.

    Positions lie on the way from a fix to the next, if that follows within an hour.
    """
    legs = fixes.withColumn("next", F.lead(F.struct("event_time", "longitude", "latitude")).over(track()))
    first = F.ceil(F.col("event_time") / MINUTE) * MINUTE
    last = F.col("next.event_time") - 1
    legs = legs.where((F.col("next.event_time") - F.col("event_time") <= MAX_GAP_SECONDS) & (first <= last))
    rows = legs.select("*", F.explode(F.sequence(first, last, F.lit(MINUTE).cast("long"))).alias("at"))
    share = (F.col("at") - F.col("event_time")) / (F.col("next.event_time") - F.col("event_time"))
    on_way = [(F.col(c) + (F.col(f"next.{c}") - F.col(c)) * share).alias(c) for c in ("longitude", "latitude")]
    return rows.select("mmsi", "at", *on_way)


def ship_density(fixes: DataFrame) -> DataFrame:
    """``(cell_x, cell_y, vessel_minutes, vessels)`` of each cell, 1/64 degree wide and high, that vessels were in."""
    cells = [F.floor(CELLS_PER_DEGREE * F.round(c, 6)).cast("int").alias(n) for c, n in (("longitude", "cell_x"), ("latitude", "cell_y"))]
    # Counted per vessel first, so that a busy port's cell does not gather in one task.
    own = minute_positions(fixes).groupBy(*cells, "mmsi").agg(F.count("*").alias("minutes"))
    return own.groupBy("cell_x", "cell_y").agg(F.sum("minutes").alias("vessel_minutes"), F.count("*").alias("vessels"))


def close_encounters(fixes: DataFrame, ports: DataFrame, km: float = ENCOUNTER_KM, open_sea_km: float = OPEN_SEA_KM) -> DataFrame:
    """``(mmsi_a, mmsi_b, started_at, minutes, min_distance_m)``: unbroken minutes in which two vessels were close.

    Close means at most ``km`` apart, both more than ``open_sea_km`` from every port.
    """
    at_sea = with_port(minute_positions(fixes), ports, open_sea_km).where("port_id IS NULL").drop("port_id")
    a, b = (at_sea.toDF(f"mmsi_{v}", "at", f"lon_{v}", f"lat_{v}") for v in "ab")
    a = in_cells_within(a, "lon_a", "lat_a", km, ENCOUNTER_CELL_KM)
    b = b.withColumn("cell", cell_of(F.col("lon_b"), F.col("lat_b"), ENCOUNTER_CELL_KM))
    away = great_circle(*(F.col(c) for c in ("lon_a", "lat_a", "lon_b", "lat_b")))
    pairs = a.join(b, ["at", "cell"]).where("mmsi_a < mmsi_b").select("mmsi_a", "mmsi_b", "at", away.alias("away")).where(F.col("away") <= km)
    order = F.row_number().over(Window.partitionBy("mmsi_a", "mmsi_b").orderBy("at"))
    runs = pairs.withColumn("run", F.col("at") - order * MINUTE)
    return runs.groupBy("mmsi_a", "mmsi_b", "run").agg(
        F.min("at").alias("started_at"), F.count("*").alias("minutes"), (F.min("away") * 1000).alias("min_distance_m")
    ).drop("run")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def port_voyages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_folder(spark, "port-voyages", tables_dir)
    return run_port_voyages(_table(spark, tables_dir, "track_reports"), _table(spark, tables_dir, "ports"), folder)


def ship_density_map_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ship_density(clean_fixes(_table(spark, tables_dir, "track_reports")))


def close_encounters_at_sea_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    fixes = clean_fixes(_table(spark, tables_dir, "track_reports"))
    return close_encounters(fixes, _table(spark, tables_dir, "ports"))
