"""Per-batch versions of small state tables written from ``foreachBatch``.

Version ``b`` of a table is written to ``<path>/batch=<b>`` from the newest version older
than ``b``. A micro-batch replayed after a restart rewrites the same version from the same
input, so the tables never count a batch twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_COLUMN = "batch"


def read_if_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows where nothing has been stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def earlier_versions(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """Rows of all stored versions older than ``batch_id``, for tables that keep each batch's own rows."""
    return read_if_stored(spark, path, f"{schema}, {VERSION_COLUMN} long").where(F.col(VERSION_COLUMN) < batch_id).drop(VERSION_COLUMN)


def previous_version(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """Rows of the newest stored version older than ``batch_id`` (empty if none)."""
    older = read_if_stored(spark, path, f"{schema}, {VERSION_COLUMN} long").where(F.col(VERSION_COLUMN) < batch_id)
    latest = older.agg(F.max(VERSION_COLUMN)).first()[0]
    return older.where(F.col(VERSION_COLUMN) == F.lit(latest)).drop(VERSION_COLUMN)


def write_version(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write version ``batch_id`` and return it as stored."""
    target = f"{path}/{VERSION_COLUMN}={batch_id}"
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)
