"""Feeds without valid, dated or any rows, and fields that do not fit; all rows are made up."""

from __future__ import annotations

from datetime import date

from portolan.plans.feed_quality import (
    ingest_position_log,
    position_log_ingest_from_tables,
    quarantine_invalid_reports,
    read_ingested_log,
)
from portolan.plans.traffic import top_statuses
from portolan.plans.vessel_days import avg_speed_at_stations
from portolan.session import job_folder
from portolan.sources.positions import RAW_LOG_SCHEMA, read_raw_log, with_day
from portolan.sources.sinks import answer_as_csv

VALID = ("2026-05-01 10:00:00", 8006, 123456789, 1.0, 2.0, 3.0, 4.0, 5, 0)
UNDATED = ("junk", *VALID[1:])


def log(spark, *rows):
    return spark.createDataFrame(rows, RAW_LOG_SCHEMA)


def test_log_without_invalid_reports(spark, tmp_path):
    counts = quarantine_invalid_reports(with_day(log(spark, VALID)), f"{tmp_path}/clean", f"{tmp_path}/bad", f"{tmp_path}/counts")
    assert counts.collect() == []


def test_counts_are_written_beside_the_tables(spark, tmp_path, odd):
    quarantine_invalid_reports(with_day(log(spark, VALID, UNDATED, UNDATED)), f"{tmp_path}/clean", f"{tmp_path}/bad", f"{tmp_path}/counts")
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/counts").collect()] == [("no_day", 2)]
    undated = position_log_ingest_from_tables(spark, odd).where("day IS NULL").count()
    assert spark.read.parquet(f"{job_folder(spark, 'position-log', odd)}/undated").first().rows == undated > 0


def test_ingest_keeps_the_type_of_the_day(spark, tmp_path):
    for name, rows, undated in (("none", [], 0), ("undated", [UNDATED], 1), ("both", [VALID, UNDATED], 1)):
        target = f"{tmp_path}/{name}"
        assert ingest_position_log(log(spark, *rows), target) == undated
        table = read_ingested_log(spark, target)
        assert table.count() == len(rows) and dict(table.dtypes)["day"] == "date"


def test_a_date_is_followed_by_nothing_a_space_or_a_t(spark):
    stamps = ["2026-05-01", "2026-05-01\n", "2026-05-01T10:00Z", "2026-05-011"]
    days = [r.day for r in with_day(log(spark, *((s, *VALID[1:]) for s in stamps))).collect()]
    assert days == [date(2026, 5, 1), None, date(2026, 5, 1), None]


def test_parquet_fields_that_do_not_fit_become_null(spark, tmp_path):
    path = f"{tmp_path}/decoded"  # no suffix tells the format
    log(spark, VALID).selectExpr("* EXCEPT (station)", "'12.x' AS station").write.parquet(path)
    row = read_raw_log(spark, path, "parquet").first()
    assert row.station is None and row.mmsi == 123456789


def test_answers_are_written_and_read_back(spark, tmp_path):
    rows = with_day(log(spark, VALID, VALID, (*VALID[:8], None)))
    found = answer_as_csv(top_statuses(rows), f"{tmp_path}/statuses")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, top_statuses(rows).collect()), key=str)
    assert spark.read.text(f"{tmp_path}/statuses").count() == 2
    assert answer_as_csv(avg_speed_at_stations(rows), f"{tmp_path}/speed").first()[0] is None
    assert [r.value for r in spark.read.text(f"{tmp_path}/speed").collect()] == [""]
