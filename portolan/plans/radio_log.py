"""From the radio log as received to a table of position reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from portolan.session import job_folder
from portolan.sources.radio import examined_lines, position_reports
from portolan.sources.sinks import write_table


def decode_radio_log(lines: DataFrame, reports_path: str, unreadable_path: str) -> DataFrame:
    """Write the position reports in ``lines`` (``received_at``, ``station``, ``line``), and return them.

    Lines that can't be read are written with a ``reason`` to ``unreadable_path``. Readable sentences of
    other types are in neither table. Both tables replace those of an earlier run.
    """
    examined = examined_lines(lines.select("received_at", "station", "line"))
    reports = position_reports(examined)
    write_table(reports, reports_path)
    write_table(examined.where("reason IS NOT NULL").drop("payload"), unreadable_path)
    return lines.sparkSession.read.schema(reports.schema).parquet(reports_path)


def decode_radio_log_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_folder(spark, "radio-log", tables_dir)
    lines = spark.read.parquet(os.path.join(tables_dir, "radio_lines.parquet"))
    return decode_radio_log(lines, f"{folder}/reports", f"{folder}/unreadable")
