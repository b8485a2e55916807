"""Vessel-day questions: which stations heard a vessel on a day, and what follows from it.

A vessel-day is ``(mmsi, day)``. Station sets are small (bounded by the number of receiving
stations), so collecting them per vessel-day keeps each aggregation state small even for
the busiest vessel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators.components import connected_components
from portolan.operators.coverage import covers_all
from portolan.session import shared_folder
from portolan.sources.positions import TYPED_POSITIONS_CTE_SQL, dated, positions
from portolan.sources.sinks import answer_as_csv

BOTH_STATIONS = (8006, 10003)
THREE_STATIONS = (8006, 10003, 2001)


def vessel_days_at_stations(log: DataFrame, stations=BOTH_STATIONS) -> DataFrame:
    """``(mmsi, day)`` groups with at least one report from every station of ``stations``.

    Station matching is integer equality, so 18006 never matches 8006; the ``isin`` filter
    is pushed into the Parquet scan. NULL mmsi or day form their own groups.
    """
    stations = sorted(set(stations))
    return (
        log.where(F.col("station").isin(stations))
        .groupBy("mmsi", "day")
        .agg(covers_all(F.col("station"), stations).alias("covered"))
        .where("covered")
        .select("mmsi", "day")
    )


VESSEL_DAYS_AT_BOTH_STATIONS_SQL = TYPED_POSITIONS_CTE_SQL + """
SELECT mmsi, day FROM positions WHERE station IN (8006, 10003)
GROUP BY mmsi, day HAVING count(DISTINCT station) = 2
"""


def reports_of_vessel_days(log: DataFrame, days: DataFrame) -> DataFrame:
    """The log's rows whose (mmsi, day) is one of ``days`` (a semi-join: each row at most
    once, NULL keys never match). Adaptive execution broadcasts ``days`` when it is small
    and splits a busy vessel-day's partition when it has to shuffle the log."""
    return log.join(days.select("mmsi", "day").distinct(), ["mmsi", "day"], "left_semi")


def _speed_over_covered_days(log: DataFrame, stations) -> DataFrame:
    """Per dated vessel-day: whether every station reported it, and the sum and count of its
    non-NULL speeds over all its rows (from any station).

    This replaces "find the vessel-days, then join them back to the log" by one aggregation:
    the log is shuffled once, already combined per task, instead of being shuffled whole by
    (mmsi, day), which would put all of a busy vessel's reports of a day into one task.
    """
    stations = sorted(set(stations))
    sog = F.col("speedoverground")
    return (
        dated(log)
        .where(F.col("mmsi").isNotNull())
        .groupBy("mmsi", "day")
        .agg(
            covers_all(F.col("station"), stations).alias("covered"),
            F.sum(sog).alias("sog_sum"),
            F.count(sog).alias("sog_n"),
        )
        .where("covered")
    )


def avg_speed_at_stations(log: DataFrame, stations=BOTH_STATIONS) -> DataFrame:
    """One row: the mean speed over every report, from any station, of the vessel-days that
    all of ``stations`` reported; each report weighted once, NULL speeds skipped, 102.3
    averaged as a value. NULL when no vessel-day qualifies."""
    days = _speed_over_covered_days(log, stations)
    return days.agg((F.sum("sog_sum") / F.sum("sog_n")).alias("avg_sog"))


AVG_SPEED_AT_BOTH_STATIONS_SQL = TYPED_POSITIONS_CTE_SQL + """
, days AS (
  SELECT mmsi, day FROM positions WHERE station IN (8006, 10003) AND mmsi IS NOT NULL AND day IS NOT NULL
  GROUP BY mmsi, day HAVING count(DISTINCT station) = 2
)
SELECT avg(p.speedoverground) AS avg_sog FROM positions p JOIN days d ON p.mmsi = d.mmsi AND p.day = d.day
"""


def avg_speed_at_station_set(log: DataFrame, stations=THREE_STATIONS) -> DataFrame:
    """As :func:`avg_speed_at_stations` for any set, with the number of qualifying days."""
    days = _speed_over_covered_days(log, stations)
    return days.agg(
        (F.sum("sog_sum") / F.sum("sog_n")).alias("avg_sog"),
        F.count(F.lit(1)).alias("qualifying_days"),
    )


AVG_SPEED_AT_STATION_SET_SQL = TYPED_POSITIONS_CTE_SQL + """
, days AS (
  SELECT mmsi, day FROM positions WHERE station IN (8006, 10003, 2001) AND mmsi IS NOT NULL AND day IS NOT NULL
  GROUP BY mmsi, day HAVING count(DISTINCT station) = 3
)
SELECT (SELECT avg(p.speedoverground) FROM positions p JOIN days d ON p.mmsi = d.mmsi AND p.day = d.day) AS avg_sog,
       (SELECT count(*) FROM days) AS qualifying_days
"""


def vessel_day_station_sets(log: DataFrame) -> DataFrame:
    """Per (mmsi, day), NULLs as groups: the sorted distinct non-NULL stations and their
    number (empty when all are NULL)."""
    return (
        log.groupBy("mmsi", "day")
        .agg(F.array_sort(F.collect_set("station")).alias("stations"))
        .select("mmsi", "day", "stations", F.size("stations").alias("station_count"))
    )


VESSEL_DAY_STATION_SETS_SQL = TYPED_POSITIONS_CTE_SQL + """
SELECT mmsi, day, stations, CAST(len(stations) AS INTEGER) AS station_count FROM (
  SELECT mmsi, day,
         coalesce(list_sort(list_distinct(list(station) FILTER (WHERE station IS NOT NULL))),
                  CAST([] AS INTEGER[])) AS stations
  FROM positions GROUP BY mmsi, day
)
"""


def _dated_station_sets(log: DataFrame) -> DataFrame:
    return vessel_day_station_sets(dated(log).where(F.col("mmsi").isNotNull()))


def station_pair_overlap(log: DataFrame) -> DataFrame:
    """For each pair of stations ``station_a < station_b``, the vessel-days both reported.

    Pairs are generated inside each vessel-day's station set, which is bounded by the number
    of stations, and counted with partial aggregation.
    """
    sets = _dated_station_sets(log).select("stations")
    a = sets.select(F.posexplode("stations").alias("i", "station_a"), "stations")
    pairs = a.select(
        "station_a", F.explode(F.slice("stations", F.col("i") + 2, F.size("stations"))).alias("station_b")
    )
    return pairs.groupBy("station_a", "station_b").agg(F.count(F.lit(1)).alias("vessel_days"))


STATION_PAIR_OVERLAP_SQL = TYPED_POSITIONS_CTE_SQL + """
, vs AS (SELECT DISTINCT mmsi, day, station FROM positions
         WHERE mmsi IS NOT NULL AND day IS NOT NULL AND station IS NOT NULL)
SELECT a.station AS station_a, b.station AS station_b, count(*) AS vessel_days
FROM vs a JOIN vs b ON a.mmsi = b.mmsi AND a.day = b.day AND a.station < b.station
GROUP BY a.station, b.station
"""


def stations_per_vessel_day_histogram(log: DataFrame) -> DataFrame:
    """How many dated vessel-days were heard by m distinct stations, for each m present."""
    per_day = (
        dated(log)
        .where(F.col("mmsi").isNotNull())
        .groupBy("mmsi", "day")
        .agg(F.count_distinct("station").cast("int").alias("stations"))
    )
    return per_day.groupBy("stations").agg(F.count(F.lit(1)).alias("vessel_days"))


STATIONS_PER_VESSEL_DAY_HISTOGRAM_SQL = TYPED_POSITIONS_CTE_SQL + """
SELECT stations, count(*) AS vessel_days FROM (
  SELECT mmsi, day, CAST(count(DISTINCT station) AS INTEGER) AS stations FROM positions
  WHERE mmsi IS NOT NULL AND day IS NOT NULL GROUP BY mmsi, day
) GROUP BY stations
"""


def daily_multi_station_share(log: DataFrame) -> DataFrame:
    """Per day: dated vessel-days, those heard by two or more distinct stations, and their
    share - how much of the traffic has receiver redundancy."""
    per_day = (
        dated(log)
        .where(F.col("mmsi").isNotNull())
        .groupBy("mmsi", "day")
        .agg(F.count_distinct("station").alias("m"))
    )
    return per_day.groupBy("day").agg(
        F.count(F.lit(1)).alias("vessel_days"),
        F.count_if(F.col("m") >= 2).alias("multi_station"),
    ).select("day", "vessel_days", "multi_station", (F.col("multi_station") / F.col("vessel_days")).alias("share"))


DAILY_MULTI_STATION_SHARE_SQL = TYPED_POSITIONS_CTE_SQL + """
SELECT day, count(*) AS vessel_days, count(*) FILTER (WHERE m >= 2) AS multi_station,
       count(*) FILTER (WHERE m >= 2) / count(*) AS share
FROM (SELECT mmsi, day, count(DISTINCT station) AS m FROM positions
      WHERE mmsi IS NOT NULL AND day IS NOT NULL GROUP BY mmsi, day)
GROUP BY day
"""


def station_coverage_components(log: DataFrame, min_shared: int = 1) -> DataFrame:
    """Coverage clusters: stations linked when at least ``min_shared`` dated vessel-days were
    reported by both, closed transitively. Every non-NULL station of the log gets a row with
    its component (the smallest station id in it) and the component's size."""
    stations = log.where(F.col("station").isNotNull()).select(F.col("station").alias("id")).distinct()
    links = (
        station_pair_overlap(log)
        .where(F.col("vessel_days") >= min_shared)
        .select(F.col("station_a").alias("src"), F.col("station_b").alias("dst"))
    )
    labels = connected_components(stations, links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("station"), F.col("component").cast("int").alias("component"), "size"
    )


def vessel_days_at_both_stations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vessel_days_at_stations(positions(spark, tables_dir))


def avg_speed_at_both_stations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_as_csv(avg_speed_at_stations(positions(spark, tables_dir)), shared_folder(spark, "avg-speed"))


def avg_speed_at_station_set_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_speed_at_station_set(positions(spark, tables_dir))


def vessel_day_station_sets_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vessel_day_station_sets(positions(spark, tables_dir))


def station_pair_overlap_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_pair_overlap(positions(spark, tables_dir))


def stations_per_vessel_day_histogram_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations_per_vessel_day_histogram(positions(spark, tables_dir))


def station_coverage_components_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_coverage_components(positions(spark, tables_dir))


def daily_multi_station_share_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_multi_station_share(positions(spark, tables_dir))
