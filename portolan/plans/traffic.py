"""Traffic questions over the position log.

Each function takes the typed log (``day`` plus the eight measure columns, see
:mod:`portolan.sources.positions`) and returns a small aggregate. All of them are a single
scan with partial (map-side) aggregation, so a hot station or vessel is combined inside each
task before the shuffle, and only the referenced columns are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators.ranking import top_k, top_k_per_group
from portolan.session import shared_folder
from portolan.sources.positions import TYPED_POSITIONS_CTE_SQL, dated, positions
from portolan.sources.sinks import answer_as_csv

# ---------------------------------------------------------------------------------------
# The five questions of the vessel program.
# ---------------------------------------------------------------------------------------


def daily_station_counts(log: DataFrame) -> DataFrame:
    """Reports per (day, station). NULL day or station form their own groups, so the counts
    sum to the number of rows."""
    return log.groupBy("day", "station").agg(F.count(F.lit(1)).alias("report_count"))


DAILY_STATION_COUNTS_SQL = TYPED_POSITIONS_CTE_SQL + """
SELECT day, station, count(*) AS report_count FROM positions GROUP BY day, station
"""


def most_tracked_vessel(log: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` vessels with the most dated reports; undated reports do not count, repeats do.
    Ties go to the lower mmsi, NULL mmsi last."""
    counts = log.groupBy("mmsi").agg(F.count("day").alias("positions_count"))
    return top_k(counts, [F.desc("positions_count"), F.asc_nulls_last("mmsi")], k)


MOST_TRACKED_VESSEL_SQL = TYPED_POSITIONS_CTE_SQL + """
SELECT mmsi, count(day) AS positions_count FROM positions GROUP BY mmsi
ORDER BY positions_count DESC, mmsi ASC NULLS LAST LIMIT 1
"""


def heading_deviation_by_station(log: DataFrame) -> DataFrame:
    """Mean of ``abs(heading - courseoverground)`` per station over rows having both.

    This is the plain difference of the legacy report: no wrap-around (350
    against 10 gives 340) and the not-available codes 511 and 360.0 are averaged as values.
    :func:`heading_deviation_valid_only` is the navigational reading.
    """
    deviation = F.abs(F.col("heading") - F.col("courseoverground"))
    return log.groupBy("station").agg(F.avg(deviation).alias("average_abs_head_minus_cog"))


HEADING_DEVIATION_BY_STATION_SQL = TYPED_POSITIONS_CTE_SQL + """
SELECT station, avg(abs(heading - courseoverground)) AS average_abs_head_minus_cog
FROM positions GROUP BY station
"""


def top_statuses(log: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent status codes. The NULL status forms a group with count 0 (it is
    counted by value); ties go to the lower code, NULL last."""
    counts = log.groupBy("status").agg(F.count("status").alias("status_count"))
    return top_k(counts, [F.desc("status_count"), F.asc_nulls_last("status")], k)


TOP_STATUSES_SQL = TYPED_POSITIONS_CTE_SQL + """
SELECT status, count(status) AS status_count FROM positions GROUP BY status
ORDER BY status_count DESC, status ASC NULLS LAST LIMIT 3
"""

# ---------------------------------------------------------------------------------------
# Further traffic views.
# ---------------------------------------------------------------------------------------


def daily_distinct_vessels_by_station(log: DataFrame) -> DataFrame:
    """Distinct non-NULL vessels and reports per (day, station)."""
    return log.groupBy("day", "station").agg(
        F.count_distinct("mmsi").alias("vessels"), F.count(F.lit(1)).alias("reports")
    )


DAILY_DISTINCT_VESSELS_BY_STATION_SQL = TYPED_POSITIONS_CTE_SQL + """
SELECT day, station, count(DISTINCT mmsi) AS vessels, count(*) AS reports
FROM positions GROUP BY day, station
"""


def daily_active_vessels(log: DataFrame) -> DataFrame:
    """Per dated day: distinct vessels heard by any station, and reports."""
    return (
        dated(log)
        .groupBy("day")
        .agg(F.count_distinct("mmsi").alias("vessels"), F.count(F.lit(1)).alias("reports"))
    )


DAILY_ACTIVE_VESSELS_SQL = TYPED_POSITIONS_CTE_SQL + """
SELECT day, count(DISTINCT mmsi) AS vessels, count(*) AS reports
FROM positions WHERE day IS NOT NULL GROUP BY day
"""


def top_vessels_per_day(log: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most reported vessels of each day, ties by mmsi ascending."""
    counts = (
        dated(log)
        .where(F.col("mmsi").isNotNull())
        .groupBy("day", "mmsi")
        .agg(F.count(F.lit(1)).alias("reports"))
    )
    ranked = top_k_per_group(counts, ["day"], [F.desc("reports"), F.asc("mmsi")], k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "mmsi", "reports")


TOP_VESSELS_PER_DAY_SQL = TYPED_POSITIONS_CTE_SQL + """
SELECT day, CAST(rank AS INTEGER) AS rank, mmsi, reports FROM (
  SELECT day, mmsi, reports,
         row_number() OVER (PARTITION BY day ORDER BY reports DESC, mmsi ASC) AS rank
  FROM (SELECT day, mmsi, count(*) AS reports FROM positions
        WHERE day IS NOT NULL AND mmsi IS NOT NULL GROUP BY day, mmsi)
) WHERE rank <= 5
"""


def top_vessels_per_station(log: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` vessels each station reported most often over the whole log."""
    counts = (
        log.where(F.col("station").isNotNull() & F.col("mmsi").isNotNull())
        .groupBy("station", "mmsi")
        .agg(F.count(F.lit(1)).alias("reports"))
    )
    ranked = top_k_per_group(counts, ["station"], [F.desc("reports"), F.asc("mmsi")], k)
    return ranked.select("station", F.col("rank").cast("int").alias("rank"), "mmsi", "reports")


TOP_VESSELS_PER_STATION_SQL = TYPED_POSITIONS_CTE_SQL + """
SELECT station, CAST(rank AS INTEGER) AS rank, mmsi, reports FROM (
  SELECT station, mmsi, reports,
         row_number() OVER (PARTITION BY station ORDER BY reports DESC, mmsi ASC) AS rank
  FROM (SELECT station, mmsi, count(*) AS reports FROM positions
        WHERE station IS NOT NULL AND mmsi IS NOT NULL GROUP BY station, mmsi)
) WHERE rank <= 3
"""


def status_counts_by_station(log: DataFrame) -> DataFrame:
    """Reports per (station, status), NULLs as their own groups."""
    return log.groupBy("station", "status").agg(F.count(F.lit(1)).alias("reports"))


STATUS_COUNTS_BY_STATION_SQL = TYPED_POSITIONS_CTE_SQL + """
SELECT station, status, count(*) AS reports FROM positions GROUP BY station, status
"""


def daily_station_rollup(log: DataFrame) -> DataFrame:
    """Counts per (day, station), subtotals per day and a grand total, tagged by ``level``.

    The subtotals re-aggregate the (day, station) counts rather than the log, so the log is
    scanned and shuffled once; the day and total levels read the small first result.
    """
    base = daily_station_counts(log)
    per_day = base.groupBy("day").agg(F.sum("report_count").alias("report_count"))
    total = base.agg(F.sum("report_count").alias("report_count"))
    return (
        base.select(F.lit("day_station").alias("level"), "day", "station", "report_count")
        .unionByName(
            per_day.select(
                F.lit("day").alias("level"), "day", F.lit(None).cast("int").alias("station"), "report_count"
            )
        )
        .unionByName(
            total.select(
                F.lit("total").alias("level"),
                F.lit(None).cast("date").alias("day"),
                F.lit(None).cast("int").alias("station"),
                F.coalesce("report_count", F.lit(0)).cast("long").alias("report_count"),
            )
        )
        .withColumn("report_count", F.col("report_count").cast("long"))
    )


DAILY_STATION_ROLLUP_SQL = TYPED_POSITIONS_CTE_SQL + """
SELECT 'day_station' AS level, day, station, count(*) AS report_count FROM positions GROUP BY day, station
UNION ALL
SELECT 'day', day, CAST(NULL AS INTEGER), count(*) FROM positions GROUP BY day
UNION ALL
SELECT 'total', CAST(NULL AS DATE), CAST(NULL AS INTEGER), count(*) FROM positions
"""


def vessel_daily_summary(log: DataFrame) -> DataFrame:
    """Per dated vessel-day: reports, distinct stations and speed statistics (102.3 included
    as a value, NULL speeds skipped)."""
    sog = F.col("speedoverground")
    return (
        dated(log)
        .where(F.col("mmsi").isNotNull())
        .groupBy("mmsi", "day")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count_distinct("station").alias("stations"),
            F.avg(sog).alias("avg_sog"),
            F.min(sog).alias("min_sog"),
            F.max(sog).alias("max_sog"),
        )
    )


VESSEL_DAILY_SUMMARY_SQL = TYPED_POSITIONS_CTE_SQL + """
SELECT mmsi, day, count(*) AS reports, count(DISTINCT station) AS stations,
       avg(speedoverground) AS avg_sog, min(speedoverground) AS min_sog,
       max(speedoverground) AS max_sog
FROM positions WHERE mmsi IS NOT NULL AND day IS NOT NULL GROUP BY mmsi, day
"""


def vessel_activity_span(log: DataFrame) -> DataFrame:
    """Per vessel: first and last written day, active days and dated reports."""
    return (
        dated(log)
        .where(F.col("mmsi").isNotNull())
        .groupBy("mmsi")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count_distinct("day").alias("active_days"),
            F.count(F.lit(1)).alias("reports"),
        )
    )


VESSEL_ACTIVITY_SPAN_SQL = TYPED_POSITIONS_CTE_SQL + """
SELECT mmsi, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS active_days,
       count(*) AS reports
FROM positions WHERE mmsi IS NOT NULL AND day IS NOT NULL GROUP BY mmsi
"""


def heading_deviation_valid_only(log: DataFrame) -> DataFrame:
    """Per station, the mean angle between heading and course over ground, wrapping around
    north (350 against 10 gives 20), over rows where both are available: heading 0..359 and
    course in [0, 360). Stations with no such row get ``used_rows`` 0 and a NULL mean."""
    h, c = F.col("heading"), F.col("courseoverground")
    used = h.between(0, 359) & (c >= 0) & (c < 360)
    d = F.abs(h - c)
    deviation = F.when(used, F.least(d, F.lit(360.0) - d))
    return (
        log.where(F.col("station").isNotNull())
        .groupBy("station")
        .agg(
            F.count(deviation).alias("used_rows"),
            F.avg(deviation).alias("mean_deviation"),
        )
    )


HEADING_DEVIATION_VALID_ONLY_SQL = TYPED_POSITIONS_CTE_SQL + """
SELECT station, count(dev) AS used_rows, avg(dev) AS mean_deviation FROM (
  SELECT station,
         CASE WHEN heading BETWEEN 0 AND 359 AND courseoverground >= 0 AND courseoverground < 360
              THEN least(abs(heading - courseoverground), 360.0 - abs(heading - courseoverground))
         END AS dev
  FROM positions WHERE station IS NOT NULL
) GROUP BY station
"""


def exact_speed_median_by_station(log: DataFrame) -> DataFrame:
    """Exact median speed per station over available speeds (NULL and 102.3 left out); the
    mean of the two middle values for an even count.

    Spark's exact ``percentile`` keeps a count per distinct value, so its state per station is
    bounded by the number of distinct speeds (one decimal, 0 to 102.2), not by the rows.
    """
    sog = F.col("speedoverground")
    valid = F.when(sog.isNotNull() & (sog != F.lit(102.3)), sog)
    return (
        log.where(F.col("station").isNotNull())
        .groupBy("station")
        .agg(F.count(valid).alias("n"), F.percentile(valid, F.lit(0.5)).alias("median_sog"))
    )


EXACT_SPEED_MEDIAN_BY_STATION_SQL = TYPED_POSITIONS_CTE_SQL + """
SELECT station, count(v) AS n, quantile_cont(v, 0.5) AS median_sog FROM (
  SELECT station, CASE WHEN speedoverground <> 102.3 THEN speedoverground END AS v
  FROM positions WHERE station IS NOT NULL
) GROUP BY station
"""

# ---------------------------------------------------------------------------------------
# Entry points over a folder of stored tables.
# ---------------------------------------------------------------------------------------


def daily_station_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_as_csv(daily_station_counts(positions(spark, tables_dir)), shared_folder(spark, "station-counts"))


def most_tracked_vessel_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_as_csv(most_tracked_vessel(positions(spark, tables_dir)), shared_folder(spark, "most-tracked-vessel"))


def heading_deviation_by_station_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_as_csv(heading_deviation_by_station(positions(spark, tables_dir)), shared_folder(spark, "heading-deviation"))


def top_statuses_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_as_csv(top_statuses(positions(spark, tables_dir)), shared_folder(spark, "top-statuses"))


def daily_distinct_vessels_by_station_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_distinct_vessels_by_station(positions(spark, tables_dir))


def daily_active_vessels_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_active_vessels(positions(spark, tables_dir))


def top_vessels_per_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_vessels_per_day(positions(spark, tables_dir))


def top_vessels_per_station_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_vessels_per_station(positions(spark, tables_dir))


def status_counts_by_station_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_counts_by_station(positions(spark, tables_dir))


def daily_station_rollup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_station_rollup(positions(spark, tables_dir))


def vessel_daily_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vessel_daily_summary(positions(spark, tables_dir))


def vessel_activity_span_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vessel_activity_span(positions(spark, tables_dir))


def heading_deviation_valid_only_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heading_deviation_valid_only(positions(spark, tables_dir))


def exact_speed_median_by_station_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_speed_median_by_station(positions(spark, tables_dir))
