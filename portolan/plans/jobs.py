"""Whole programs: read the raw inputs, answer, and write every answer to its own folder.

Every write replaces earlier output at its path, so a rerun after a stop leaves exactly one
complete result per folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.plans import traffic, vessel_days
from portolan.plans.association import CATEGORY_STEM_JACCARD_SQL, CATEGORY_TERM_JACCARD_SQL
from portolan.plans.association import category_stem_jaccard, category_term_jaccard
from portolan.session import shared_folder
from portolan.sources.positions import POSITION_TABLE, TYPED_COLUMNS, TYPED_POSITIONS_CTE_SQL, read_raw_log, with_day
from portolan.sources.sinks import write_headerless_csv, write_single_value_csv, write_table, write_tuple_lines
from portolan.sources import text_lines as line_tables
from portolan.sources.text_lines import (
    parse_dictionary_lines,
    parse_vector_lines,
    read_text_lines,
    split_category_lines,
)


@dataclass(frozen=True)
class VesselReportFolders:
    """Output folder of each of the five answers."""

    daily_station_counts: str
    most_tracked_vessel: str
    avg_speed_at_both_stations: str
    heading_deviation_by_station: str
    top_statuses: str


_ANSWER_SCHEMAS = {
    "daily_station_counts": "day date, station int, value double",
    "most_tracked_vessel": "mmsi bigint, value double",
    "avg_speed_at_both_stations": "value double",
    "heading_deviation_by_station": "station int, value double",
    "top_statuses": "status int, value double",
}


def vessel_log_report(
    spark: SparkSession,
    log_path: str | list[str],
    folders: VesselReportFolders,
    staging: str | None = None,
    fmt: str = "csv",
) -> DataFrame:
    """Answer the five traffic questions over the raw log at ``log_path`` and write each as
    headerless CSV to its folder. Returns the answers, read back from the written folders,
    as ``(question, day, station, mmsi, status, value)`` with counts as doubles.

    A CSV log is first written once as typed Parquet to ``staging`` (a fresh folder under the
    checkpoint folder by default), so the five questions read only their own columns instead
    of parsing the text log five times.
    """
    raw = read_raw_log(spark, log_path, fmt)
    if fmt == "csv":
        staging = staging or shared_folder(spark, "typed-log")
        write_table(with_day(raw), staging)
        log = spark.read.parquet(staging).select(*TYPED_COLUMNS)
    else:
        log = with_day(raw)

    writes = [
        lambda: write_headerless_csv(traffic.daily_station_counts(log), folders.daily_station_counts),
        lambda: write_headerless_csv(traffic.most_tracked_vessel(log), folders.most_tracked_vessel),
        lambda: write_single_value_csv(vessel_days.avg_speed_at_stations(log), folders.avg_speed_at_both_stations),
        lambda: write_headerless_csv(traffic.heading_deviation_by_station(log), folders.heading_deviation_by_station),
        lambda: write_headerless_csv(traffic.top_statuses(log), folders.top_statuses),
    ]
    # The five answers are independent jobs: submitted together, Spark runs their tasks side
    # by side, so a small answer never waits for a large one to finish.
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(w) for w in writes]:
            done.result()
    return read_vessel_report(spark, folders)


def run_vessel_log_report(
    spark: SparkSession,
    log_path: str | list[str],
    daily_station_counts_out: str,
    most_tracked_vessel_out: str,
    avg_speed_out: str,
    heading_deviation_out: str,
    top_statuses_out: str,
    fmt: str = "csv",
) -> DataFrame:
    """Entry point of the vessel program: the log location and the five output folders."""
    folders = VesselReportFolders(
        daily_station_counts_out, most_tracked_vessel_out, avg_speed_out, heading_deviation_out, top_statuses_out
    )
    return vessel_log_report(spark, log_path, folders, fmt=fmt)


def read_vessel_report(spark: SparkSession, folders: VesselReportFolders) -> DataFrame:
    """The five written answers as one tagged table."""
    parts = []
    for question, schema in _ANSWER_SCHEMAS.items():
        df = spark.read.schema(schema).csv(getattr(folders, question))
        if question == "avg_speed_at_both_stations":
            # The answer is exactly one row; an empty line (no qualifying vessel-day) reads as none.
            df = df.agg(F.max("value").alias("value"))
        parts.append(
            df.select(
                F.lit(question).alias("question"),
                *[
                    (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)
                    for c, t in [("day", "date"), ("station", "int"), ("mmsi", "bigint"), ("status", "int")]
                ],
                F.col("value").cast("double").alias("value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def vessel_log_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the vessel program over the stored log, writing under the checkpoint folder."""
    base = shared_folder(spark, "vessel-report")
    folders = VesselReportFolders(*[f"{base}/{q}" for q in _ANSWER_SCHEMAS])
    return vessel_log_report(spark, f"{tables_dir}/{POSITION_TABLE}.parquet", folders, fmt="parquet")


SCORE_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("term_id", T.StringType()),
        T.StructField("jaccard", T.DoubleType()),
    ]
)


def _score_and_write(scores: DataFrame, output: str) -> DataFrame:
    """Materialise the scores once in the checkpoint folder, then write the tuple lines from
    that copy, so that the returned rows and the written lines come from one computation."""
    saved = scores.checkpoint(eager=True)
    write_tuple_lines(saved, output)
    return saved


@dataclass(frozen=True)
class TextJobResult:
    scores: DataFrame
    malformed_assignment_lines: int


def _run_text_job(scores: DataFrame, malformed: DataFrame, output: str) -> TextJobResult:
    """Score and write, counting the malformed assignment lines in a job submitted alongside."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        bad = pool.submit(malformed.count)
        saved = _score_and_write(scores, output)
        return TextJobResult(saved, bad.result())


def category_term_jaccard_job(
    category_lines: DataFrame, vector_lines: DataFrame, output: str, duplicates: str = "drop"
) -> TextJobResult:
    """The text program over line tables: parse assignments (one-token lines dropped and
    counted) and vectors (all files as one input), score every co-occurring category and
    term, and write ``(category,term_id,jaccard)`` lines to ``output``, replacing it."""
    kept, malformed = split_category_lines(category_lines)
    scores = category_term_jaccard(kept, parse_vector_lines(vector_lines), duplicates=duplicates)
    return _run_text_job(scores, malformed, output)


def category_stem_jaccard_job(
    category_lines: DataFrame,
    vector_lines: DataFrame,
    dictionary_lines: DataFrame,
    output: str,
    duplicates: str = "drop",
) -> TextJobResult:
    """The text program in its dictionary form: term ids replaced by stems before counting;
    writes ``(category,stem,jaccard)`` lines to ``output``, replacing it."""
    kept, malformed = split_category_lines(category_lines)
    scores = category_stem_jaccard(
        kept, parse_vector_lines(vector_lines), parse_dictionary_lines(dictionary_lines), duplicates=duplicates
    )
    return _run_text_job(scores, malformed, output)


def run_category_term_jaccard_files(
    spark: SparkSession, assignment_paths: str | list[str], vector_paths: str | list[str], output: str
) -> TextJobResult:
    """Entry point over text files: the assignment file(s), the vector files and the output
    folder."""
    return category_term_jaccard_job(
        read_text_lines(spark, assignment_paths), read_text_lines(spark, vector_paths), output
    )


def run_category_stem_jaccard_files(
    spark: SparkSession,
    assignment_paths: str | list[str],
    vector_paths: str | list[str],
    dictionary_paths: str | list[str],
    output: str,
) -> TextJobResult:
    return category_stem_jaccard_job(
        read_text_lines(spark, assignment_paths),
        read_text_lines(spark, vector_paths),
        read_text_lines(spark, dictionary_paths),
        output,
    )


def category_term_jaccard_job_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = shared_folder(spark, "category-term-jaccard")
    return category_term_jaccard_job(
        line_tables.category_lines(spark, tables_dir), line_tables.vector_lines(spark, tables_dir), out
    ).scores


def category_stem_jaccard_job_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = shared_folder(spark, "category-stem-jaccard")
    return category_stem_jaccard_job(
        line_tables.category_lines(spark, tables_dir),
        line_tables.vector_lines(spark, tables_dir),
        line_tables.dictionary_lines(spark, tables_dir),
        out,
    ).scores.withColumnRenamed("term_id", "stem")


VESSEL_LOG_REPORT_SQL = (
    TYPED_POSITIONS_CTE_SQL
    + """
SELECT 'daily_station_counts' AS question, day, station, CAST(NULL AS BIGINT) AS mmsi,
       CAST(NULL AS INTEGER) AS status, CAST(count(*) AS DOUBLE) AS value
FROM positions GROUP BY day, station
UNION ALL
SELECT * FROM (SELECT 'most_tracked_vessel', CAST(NULL AS DATE), CAST(NULL AS INTEGER), mmsi,
       CAST(NULL AS INTEGER), CAST(count(day) AS DOUBLE) FROM positions GROUP BY mmsi
       ORDER BY count(day) DESC, mmsi ASC NULLS LAST LIMIT 1)
UNION ALL
SELECT 'avg_speed_at_both_stations', NULL, NULL, NULL, NULL, (
  SELECT avg(p.speedoverground) FROM positions p JOIN (
    SELECT mmsi, day FROM positions WHERE station IN (8006, 10003) AND mmsi IS NOT NULL AND day IS NOT NULL
    GROUP BY mmsi, day HAVING count(DISTINCT station) = 2) d ON p.mmsi = d.mmsi AND p.day = d.day)
UNION ALL
SELECT 'heading_deviation_by_station', NULL, station, NULL, NULL, avg(abs(heading - courseoverground))
FROM positions GROUP BY station
UNION ALL
SELECT * FROM (SELECT 'top_statuses', CAST(NULL AS DATE), CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), status,
       CAST(count(status) AS DOUBLE) FROM positions GROUP BY status
       ORDER BY count(status) DESC, status ASC NULLS LAST LIMIT 3)
"""
)

# The jobs return exactly the scores of the plain queries.
CATEGORY_TERM_JACCARD_JOB_SQL = CATEGORY_TERM_JACCARD_SQL
CATEGORY_STEM_JACCARD_JOB_SQL = CATEGORY_STEM_JACCARD_SQL
