"""Streaming answers over the position log as it arrives.

The log is read with Spark's file stream source: every new Parquet (or CSV) file under the
source folder is a unit of arrival, and ``max_files_per_trigger`` bounds a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from portolan.functions.dates import event_time
from portolan.operators.coverage import covers_all
from portolan.operators.ranking import top_k
from portolan.plans.traffic import daily_station_counts
from portolan.plans.vessel_days import BOTH_STATIONS
from portolan.sources.positions import RAW_LOG_SCHEMA, with_day

VESSEL_DAY_SCHEMA = "mmsi long, day date"
WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, reports long"


def read_raw_log_stream(
    spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The log as written, as a stream over the files arriving under ``source``."""
    reader = spark.readStream.schema(RAW_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return reader.option("header", "true").option("mode", "PERMISSIVE").csv(source)
    return reader.parquet(source)


def read_log_stream(
    spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The typed log (``day`` derived) as a stream over the files arriving under ``source``."""
    return with_day(read_raw_log_stream(spark, source, fmt, max_files_per_trigger))


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_daily_station_counts(
    log_stream: DataFrame, result_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep a Parquet table of report counts per (day, station) current.

    The counts live in Spark's state store, so late rows are added to their own day whenever
    they arrive. After every micro-batch the complete counts (one row per day and station, a
    small table) replace the result table; rewriting the same batch after a restart gives
    the same table, so no row is counted twice or missed.
    """
    writer = (
        daily_station_counts(log_stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(result_path))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_top_statuses(
    log_stream: DataFrame, result_path: str, checkpoint: str, k: int = 3, available_now: bool = False
) -> StreamingQuery:
    """Keep the ``k`` most frequent status codes current: counts per status (the NULL status
    counting 0) are kept in the state store and the ranking of the complete counts replaces
    the result table after each micro-batch."""
    counts = log_stream.groupBy("status").agg(F.count("status").alias("status_count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        ranked = top_k(batch, [F.desc("status_count"), F.asc_nulls_last("status")], k)
        ranked.write.mode("overwrite").parquet(result_path)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def vessel_days_covered_stream(log_stream: DataFrame, stations=BOTH_STATIONS) -> DataFrame:
    """Stream of ``(mmsi, day, covered)``: whether every station of ``stations`` has reported the
    vessel-day so far, late rows included.

    Only rows of the given stations with non-NULL mmsi and day take part. The state store keeps
    one bit per station for each vessel-day, combined before the shuffle.
    """
    stations = sorted(set(stations))
    rows = log_stream.where(F.col("station").isin(stations) & F.col("mmsi").isNotNull() & F.col("day").isNotNull())
    return rows.groupBy("mmsi", "day").agg(covers_all(F.col("station"), stations).alias("covered"))


def start_vessel_days_at_stations(
    log_stream: DataFrame, output_path: str, checkpoint: str, stations=BOTH_STATIONS, available_now: bool = False
) -> StreamingQuery:
    """Append each qualifying vessel-day once to a Parquet table.

    Vessel-days that the table already holds are left out of an append, so neither later reports
    nor a micro-batch replayed after a restart write one again.
    """
    spark = log_stream.sparkSession
    spark.createDataFrame([], VESSEL_DAY_SCHEMA).write.mode("append").parquet(output_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        written = batch.sparkSession.read.schema(VESSEL_DAY_SCHEMA).parquet(output_path)
        covered = batch.where("covered").select("mmsi", "day")
        covered.join(written, ["mmsi", "day"], "left_anti").write.mode("append").parquet(output_path)

    writer = (
        vessel_days_covered_stream(log_stream, stations)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_windowed_report_counts(
    raw_stream: DataFrame,
    output_path: str,
    checkpoint: str,
    window_seconds: int = 3600,
    delay_seconds: int = 7200,
    available_now: bool = False,
) -> StreamingQuery:
    """Append the report count of each event-time window to a Parquet table once it is closed.

    The micro-batch that follows the watermark's (latest event time less ``delay_seconds``) reaching
    a window's end is the last to count reports for it; those that arrive later are dropped.
    Reports without a readable time are left out.
    """
    timed = raw_stream.select(event_time(F.col("timestamp")).alias("event_time")).where("event_time IS NOT NULL")
    window = F.window("event_time", f"{int(window_seconds)} seconds")
    writer = (
        timed.withWatermark("event_time", f"{int(delay_seconds)} seconds")
        .groupBy(window.alias("window"))
        .agg(F.count("*").alias("reports"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "reports")
        .writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def windowed_report_balance(raw: DataFrame, output_path: str, checkpoint: str) -> DataFrame:
    """Where the reports went that a stopped :func:`start_windowed_report_counts` has read.

    ``(kind, window_start, window_end, reports)`` with a row for each ``closed`` window, one for
    each window still ``open`` in the query's state, and one for all reports ``dropped_late``.
    ``raw`` is everything the stream has read; its reports with a readable time are the sum.
    """
    spark = raw.sparkSession
    closed = spark.read.schema(WINDOW_SCHEMA).parquet(output_path).select(F.lit("closed").alias("kind"), "*")
    state = spark.read.format("statestore").load(checkpoint)
    still_open = state.select(F.lit("open").alias("kind"), "key.window.start", "key.window.end", F.col("value.count"))
    windows = closed.union(still_open)
    readable = raw.select(F.count(event_time(F.col("timestamp"))).alias("readable"))
    counted = windows.agg(F.coalesce(F.sum("reports"), F.lit(0)).alias("counted"))
    none = F.lit(None).cast("timestamp")
    dropped = readable.join(F.broadcast(counted)).select(F.lit("dropped_late"), none, none, F.expr("readable - counted"))  # one row each
    return windows.union(dropped)
