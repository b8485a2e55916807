"""The position report log.

The log has nine fields bound by position: ``timestamp, station, mmsi, longitude, latitude,
speedoverground, courseoverground, heading, status``. Raw logs arrive as headed CSV files;
the decoded log may also be stored as Parquet with the same nine columns. Either way every
row is kept and a bad field becomes NULL, and ``day`` is derived from the text of
``timestamp`` (see :func:`portolan.functions.written_day`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.functions.dates import written_day

# The raw log as received. timestamp stays text so that the written date can be cut from it.
RAW_LOG_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("station", T.IntegerType(), True),
        T.StructField("mmsi", T.LongType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("speedoverground", T.DoubleType(), True),
        T.StructField("courseoverground", T.DoubleType(), True),
        T.StructField("heading", T.IntegerType(), True),
        T.StructField("status", T.IntegerType(), True),
    ]
)

MEASURE_COLUMNS = [f.name for f in RAW_LOG_SCHEMA.fields[1:]]
TYPED_COLUMNS = ["day", *MEASURE_COLUMNS]
TYPED_LOG_SCHEMA = T.StructType([T.StructField("day", T.DateType()), *RAW_LOG_SCHEMA.fields[1:]])

POSITION_TABLE = "ais_reports"


def read_raw_log(spark: SparkSession, path: str | list[str], fmt: str = "csv") -> DataFrame:
    """Read a raw position log under the declared nine-field schema.

    ``fmt='csv'`` reads headed CSV permissively: a field that does not parse (``12.0`` in an
    integer column, a missing field) becomes NULL and the row stays. ``fmt='parquet'`` reads
    a decoded log and casts its columns to the declared types; a value that does not fit
    becomes NULL there too.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if fmt == "csv":
        return (
            spark.read.schema(RAW_LOG_SCHEMA)
            .option("header", "true")
            .option("mode", "PERMISSIVE")
            .csv(paths)
        )
    df = spark.read.parquet(*paths)
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in RAW_LOG_SCHEMA.fields])


def with_day(raw: DataFrame) -> DataFrame:
    """The typed log: ``day`` plus the eight measure columns (and any further columns of
    ``raw``), one row per raw row."""
    extra = [c for c in raw.columns if c not in RAW_LOG_SCHEMA.fieldNames()]
    return raw.select(written_day("timestamp").alias("day"), *MEASURE_COLUMNS, *extra)


def dated(log: DataFrame) -> DataFrame:
    """The rows of the typed log that have a report day.

    ``day`` is passed through a one-row generator before the filter, so the optimizer
    cannot copy the day expression (a pattern match and a date parse) into the pushed-down
    filter and evaluate it twice per row. The other columns pass through unchanged, so
    filters on them still reach the Parquet scan.
    """
    others = [c for c in log.columns if c != "day"]
    once = log.select(*others, F.inline(F.array(F.struct(F.col("day").alias("day")))))
    return once.where(F.col("day").isNotNull()).select(*log.columns)


def raw_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw log stored as the ``ais_reports`` table under ``tables_dir``."""
    return read_raw_log(spark, os.path.join(tables_dir, f"{POSITION_TABLE}.parquet"), "parquet")


def positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed log (``day`` derived) read from ``tables_dir``."""
    return with_day(raw_positions(spark, tables_dir))


# The typed log in SQL over the stored ais_reports table, for checking the Spark plans.
TYPED_POSITIONS_CTE_SQL = """WITH positions AS (
  SELECT CASE WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
              THEN TRY_CAST(substr("timestamp", 1, 10) AS DATE) END AS day,
         station, mmsi, longitude, latitude, speedoverground, courseoverground, heading, status
  FROM ais_reports
)
"""
