"""Position feed quality: typed ingest, sentinel counts, validation and de-duplication.

AIS encodes "not available" with out-of-range codes: heading 511, speed 102.3 knots, course
360.0 degrees, longitude 181 and latitude 91. These plans report and separate them; the
traffic questions keep them as values, as the legacy report defines them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.functions.dates import written_day
from portolan.session import job_folder, shared_folder
from portolan.sources.positions import (
    MEASURE_COLUMNS,
    TYPED_COLUMNS,
    TYPED_LOG_SCHEMA,
    TYPED_POSITIONS_CTE_SQL,
    positions,
    raw_positions,
    with_day,
)
from portolan.sources.sinks import write_table

# Not-available codes of the AIS position report fields.
HEADING_NA = 511
SPEED_NA = 102.3
COURSE_NA = 360.0
LONGITUDE_NA = 181.0
LATITUDE_NA = 91.0
# Vessel ids (MMSI) are nine digits.
MMSI_MIN, MMSI_MAX = 100_000_000, 999_999_999


def ingest_position_log(raw: DataFrame, target: str, files_per_day: int | None = None) -> int:
    """Write the typed log to ``target`` as Parquet partitioned by ``day`` (NULL days in their
    own partition), replacing earlier output, and return the number of undated rows.

    By default every task writes its own rows of each day, with no shuffle. With
    ``files_per_day`` the rows are first redistributed by day and a hash of the whole row,
    so each day folder gets at most that many files however many tasks read the log; the
    hash is deterministic, so a retried task writes the same rows. The count is read from
    the written NULL-day partition, so the log is scanned once.
    """
    typed = with_day(raw)
    if files_per_day:
        spread = F.pmod(F.xxhash64(*[F.col(c) for c in raw.columns]), F.lit(files_per_day))
        typed = with_day(raw.withColumn("_spread", spread)).repartition("day", "_spread").drop("_spread")
    write_table(typed, target, partition_by=["day"])
    written = typed.sparkSession.read.schema(typed.schema).parquet(target)
    return written.where(F.col("day").isNull()).count()


def read_ingested_log(spark: SparkSession, target: str) -> DataFrame:
    """The typed log written by :func:`ingest_position_log`, in its declared column order."""
    return spark.read.schema(TYPED_LOG_SCHEMA).parquet(target).select(*TYPED_COLUMNS)


def sentinel_value_report(log: DataFrame) -> DataFrame:
    """Per station (NULL its own group): rows, and rows with each kind of missing or
    not-available value. ``missing_any`` counts rows with a NULL in any of the nine typed
    fields (an unparseable timestamp counts as a missing day)."""
    missing_any = F.lit(False)
    for c in TYPED_COLUMNS:
        missing_any = missing_any | F.col(c).isNull()
    return log.groupBy("station").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("day").isNull()).alias("undated"),
        F.count_if(F.col("mmsi").isNull()).alias("no_mmsi"),
        F.count_if(F.col("heading") == HEADING_NA).alias("heading_na"),
        F.count_if(F.col("speedoverground") == SPEED_NA).alias("speed_na"),
        F.count_if(F.col("courseoverground") == COURSE_NA).alias("course_na"),
        F.count_if((F.col("longitude") == LONGITUDE_NA) | (F.col("latitude") == LATITUDE_NA)).alias("position_na"),
        F.count_if(missing_any).alias("missing_any"),
    )


SENTINEL_VALUE_REPORT_SQL = TYPED_POSITIONS_CTE_SQL + """
SELECT station, count(*) AS rows, count(*) FILTER (WHERE day IS NULL) AS undated,
       count(*) FILTER (WHERE mmsi IS NULL) AS no_mmsi,
       count(*) FILTER (WHERE heading = 511) AS heading_na,
       count(*) FILTER (WHERE speedoverground = 102.3) AS speed_na,
       count(*) FILTER (WHERE courseoverground = 360.0) AS course_na,
       count(*) FILTER (WHERE longitude = 181.0 OR latitude = 91.0) AS position_na,
       count(*) FILTER (WHERE day IS NULL OR station IS NULL OR mmsi IS NULL OR longitude IS NULL
                        OR latitude IS NULL OR speedoverground IS NULL OR courseoverground IS NULL
                        OR heading IS NULL OR status IS NULL) AS missing_any
FROM positions GROUP BY station
"""


def _outside(c: str, low: float, high: float, na: float | None = None) -> F.Column:
    col = F.col(c)
    bad = col.isNotNull() & ((col < low) | (col > high))
    if na is not None:
        bad = bad & (col != na)
    return bad


def invalid_reason(log_columns=None) -> F.Column:
    """The first failing validation rule of a typed row, NULL for a valid row:
    ``no_day``, ``bad_mmsi``, ``no_station``, then ``out_of_range`` for a non-NULL value
    outside its field's range (not-available codes are in range). NULL measurements alone do
    not invalidate a row."""
    out_of_range = (
        _outside("longitude", -180, 180, LONGITUDE_NA)
        | _outside("latitude", -90, 90, LATITUDE_NA)
        | _outside("speedoverground", 0, SPEED_NA)
        | _outside("courseoverground", 0, COURSE_NA)
        | _outside("heading", 0, 359, HEADING_NA)
        | _outside("status", 0, 15)
    )
    mmsi = F.col("mmsi")
    return (
        F.when(F.col("day").isNull(), "no_day")
        .when(mmsi.isNull() | (mmsi < MMSI_MIN) | (mmsi > MMSI_MAX), "bad_mmsi")
        .when(F.col("station").isNull(), "no_station")
        .when(out_of_range, "out_of_range")
    )


def tag_invalid_reports(log: DataFrame) -> DataFrame:
    """The typed log with a ``reason`` column (NULL for valid rows), every row kept."""
    return log.select(*TYPED_COLUMNS, invalid_reason().alias("reason"))


QUARANTINE_INVALID_REPORTS_SQL = TYPED_POSITIONS_CTE_SQL + """
SELECT *, CASE
  WHEN day IS NULL THEN 'no_day'
  WHEN mmsi IS NULL OR mmsi < 100000000 OR mmsi > 999999999 THEN 'bad_mmsi'
  WHEN station IS NULL THEN 'no_station'
  WHEN (longitude IS NOT NULL AND (longitude < -180 OR longitude > 180) AND longitude <> 181.0)
    OR (latitude IS NOT NULL AND (latitude < -90 OR latitude > 90) AND latitude <> 91.0)
    OR (speedoverground IS NOT NULL AND (speedoverground < 0 OR speedoverground > 102.3))
    OR (courseoverground IS NOT NULL AND (courseoverground < 0 OR courseoverground > 360.0))
    OR (heading IS NOT NULL AND (heading < 0 OR heading > 359) AND heading <> 511)
    OR (status IS NOT NULL AND (status < 0 OR status > 15)) THEN 'out_of_range'
  END AS reason
FROM positions
"""


def quarantine_invalid_reports(log: DataFrame, clean_path: str, quarantine_path: str, counts_path: str) -> DataFrame:
    """Write valid rows to ``clean_path``, invalid rows with their reason to ``quarantine_path``,
    and the number of rows per reason to ``counts_path`` (all Parquet, replacing earlier output).
    Returns the counts."""
    tagged = tag_invalid_reports(log)
    write_table(tagged.where(F.col("reason").isNull()).drop("reason"), clean_path)
    write_table(tagged.where(F.col("reason").isNotNull()), quarantine_path, partition_by=["reason"])
    spark = log.sparkSession
    written = spark.read.schema(tagged.schema).parquet(quarantine_path)
    counts = written.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    write_table(counts, counts_path)
    return spark.read.schema(counts.schema).parquet(counts_path)


REPORT_FIELDS = [
    "timestamp",
    "mmsi",
    "longitude",
    "latitude",
    "speedoverground",
    "courseoverground",
    "heading",
    "status",
]


def dedup_position_reports(raw: DataFrame) -> DataFrame:
    """One row per distinct report: the same text timestamp, vessel and measurements, NULL
    equal to NULL, whichever station heard it. ``stations`` lists the sorted distinct
    non-NULL stations of its rows and ``copies`` their number, so copies sum to the input
    rows. A report is heard by few stations, so each collected set stays small."""
    grouped = raw.groupBy(*REPORT_FIELDS).agg(
        F.array_sort(F.collect_set("station")).alias("stations"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.select(
        "timestamp",
        written_day("timestamp").alias("day"),
        *REPORT_FIELDS[1:],
        "stations",
        "copies",
    )


DEDUP_POSITION_REPORTS_SQL = r"""
SELECT "timestamp",
       CASE WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
            THEN TRY_CAST(substr("timestamp", 1, 10) AS DATE) END AS day,
       mmsi, longitude, latitude, speedoverground, courseoverground, heading, status,
       coalesce(list_sort(list_distinct(list(station) FILTER (WHERE station IS NOT NULL))),
                CAST([] AS INTEGER[])) AS stations,
       count(*) AS copies
FROM ais_reports
GROUP BY "timestamp", mmsi, longitude, latitude, speedoverground, courseoverground, heading, status
"""


def write_dedup_reports(raw: DataFrame, target: str) -> None:
    """Write the de-duplicated reports to ``target`` as a Parquet table."""
    write_table(dedup_position_reports(raw), target)


def position_log_ingest_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the stored log under the checkpoint folder and return the written table. The number
    of rows without a day is written beside it, as the table ``undated``."""
    folder = job_folder(spark, "position-log", tables_dir)
    undated = ingest_position_log(raw_positions(spark, tables_dir), f"{folder}/log")
    write_table(spark.createDataFrame([(undated,)], "rows long"), f"{folder}/undated")
    return read_ingested_log(spark, f"{folder}/log")


POSITION_LOG_INGEST_SQL = TYPED_POSITIONS_CTE_SQL + "SELECT * FROM positions"


def sentinel_value_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentinel_value_report(positions(spark, tables_dir))


def quarantine_invalid_reports_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the stored log under the checkpoint folder and return every row with its
    reason, read back from the two written tables."""
    folder = job_folder(spark, "quarantine", tables_dir)
    clean, quarantine = f"{folder}/clean", f"{folder}/invalid"
    quarantine_invalid_reports(positions(spark, tables_dir), clean, quarantine, f"{folder}/counts")
    clean_rows = spark.read.schema(TYPED_LOG_SCHEMA).parquet(clean).select(*TYPED_COLUMNS, F.lit(None).cast("string").alias("reason"))
    tagged = T.StructType([*TYPED_LOG_SCHEMA, T.StructField("reason", T.StringType())])
    bad_rows = spark.read.schema(tagged).parquet(quarantine).select(*TYPED_COLUMNS, "reason")
    return clean_rows.unionByName(bad_rows)


def dedup_position_reports_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicate the stored log into a table under the checkpoint folder and return it."""
    target = shared_folder(spark, "dedup-reports")
    write_dedup_reports(raw_positions(spark, tables_dir), target)
    return spark.read.parquet(target)


__all__ = [
    "MEASURE_COLUMNS",
    "dedup_position_reports",
    "ingest_position_log",
    "quarantine_invalid_reports",
    "sentinel_value_report",
    "tag_invalid_reports",
]
