"""Column functions: the written report day and line tokenisation."""

from datetime import date

from pyspark.sql import functions as F

from portolan.functions import entry_term_id, line_tokens, token_at, token_tail, written_day
from portolan.functions.dates import event_time


def test_written_day(spark):
    rows = [
        ("2026-05-01 10:00:00", date(2026, 5, 1)),
        ("2026-05-01T23:30:00-05:00", date(2026, 5, 1)),  # offset never applied
        ("2026-05-01T01:10:00Z", date(2026, 5, 1)),
        ("2026-05-01 04:00:00.000", date(2026, 5, 1)),
        ("2026-05-02", date(2026, 5, 2)),
        ("2026-02-30 00:00:00", None),  # not a calendar date
        ("2026-05-01X", None),
        ("1779888783", None),
        ("01/05/2026 10:00:00", None),
        ("", None),
        ("garbage", None),
        (None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "ts string")
    got = [r[0] for r in df.select(written_day("ts")).collect()]
    assert got == [r[1] for r in rows]


def test_tokens_ignore_padding(spark):
    df = spark.createDataFrame([(" \tA  7\t1  ",), ("",), ("   ",), ("B",)], "line string")
    t = df.select(line_tokens("line").alias("t"))
    got = t.select(token_at("t", 0), token_at("t", 1), F.size(token_tail("t"))).collect()
    assert [tuple(r) for r in got] == [("A", "7", 2), (None, None, 0), (None, None, 0), ("B", None, 0)]


def test_entry_term_id(spark):
    df = spark.createDataFrame([("12:0.5",), ("12",), (":3",), ("7:",), ("1:2:3",)], "e string")
    assert [r[0] for r in df.select(entry_term_id("e")).collect()] == ["12", "12", "", "7", "1"]


def test_event_time_needs_a_whole_instant_and_ignores_the_session_zone(spark):
    noon = 1777636800  # 2026-05-01 12:00 UTC
    written = {
        "2026-05-01 12:00:00": noon, "2026-05-01T12:00:00Z": noon, "2026-05-01 12:00:00.000": noon,
        "2026-05-01T14:00:00+02:00": noon, "01/05/2026 12:00:00": noon, str(noon): noon,
        "2026-05-01": None, "12:30": None, "123456": None, "2026-05-01 12:00:00\n": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(t,) for t in written], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = dict(rows.select("t", event_time(F.col("t")).cast("long")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == written
