"""The latest known position of every vessel, kept current while reports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from portolan.plans.voyages import unusable

TRACK_SCHEMA = "received_at long, event_time long, mmsi long, longitude double, latitude double, speedoverground double"


def read_track_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Track reports as a stream over the Parquet files arriving under ``source``."""
    reader = spark.readStream.schema(TRACK_SCHEMA)
    return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(source)


def latest_positions(reports: DataFrame) -> DataFrame:
    """``(mmsi, event_time, longitude, latitude)`` of each vessel's latest report with a usable position.

    Of several with that time the smallest by longitude, then latitude counts. For tables and streams.
    """
    newest_first = F.struct((-F.col("event_time")).alias("age"), "longitude", "latitude")
    latest = reports.where(unusable().isNull()).groupBy("mmsi").agg(F.min(newest_first).alias("at"))
    return latest.select("mmsi", (-F.col("at.age")).alias("event_time"), "at.longitude", "at.latitude")


def start_live_positions(reports: DataFrame, result_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep a Parquet table of :func:`latest_positions` current.

    The state has one row for each vessel and no time limit, so no report is too late to count. After
    each micro-batch the positions of the whole fleet replace the table. A batch that is run again
    after a stop writes the same table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    writer = latest_positions(reports).writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
