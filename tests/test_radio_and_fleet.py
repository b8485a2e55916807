"""Radio sentences encoded by hand, and the live fleet table under restarts."""

from __future__ import annotations

import os
import re
from collections import Counter
from functools import reduce

from pyspark.sql import Window
from pyspark.sql import functions as F

from portolan.plans.radio_log import decode_radio_log
from portolan.streaming.fleet import latest_positions, read_track_stream, start_live_positions

LINES = "received_at long, station int, line string"
FIELDS = [(8, 30), (38, 4), (50, 10), (61, 28), (89, 27), (116, 12), (128, 9)]


def sentence(kind: int, values: list[int], letters: int = 28) -> str:
    """A made-up sentence with ``values`` in the places of ``FIELDS``."""
    bits = list(f"{kind:06b}".ljust(6 * 28, "0"))
    for (start, width), value in zip(FIELDS, values, strict=True):
        bits[start : start + width] = f"{value % (1 << width):0{width}b}"
    codes = [int("".join(bits[i : i + 6]), 2) for i in range(0, 6 * letters, 6)]
    body = "AIVDM,1,1,,B," + "".join(chr(c + 48 if c < 40 else c + 56) for c in codes) + ",0"
    return f"!{body}*{reduce(lambda a, c: a ^ ord(c), body, 0):02x}"


def test_hand_made_sentences(spark, tmp_path):
    values = [987654321, 5, 1023, -123456789, -45678901, 3599, 511]
    good = sentence(3, values)
    garbled = good.replace(",B,", ",A,")
    two = "!AIVDM,2,1,3,B," + good.split(",")[5] + ",0*00"
    rows = [(1, 7, f" \t{good}\n"), (2, None, sentence(1, values, 23)), (3, 7, sentence(1, values, 22)), (4, 7, sentence(5, values))]
    rows += [(5, 7, garbled), (6, 7, two), (7, 7, ""), (8, 7, None), (9, 7, good[:20]), (10, 7, "näh ☃"), (11, 7, good.upper()), (1, 7, good)]
    for _ in range(2):  # a rerun replaces earlier output
        found = decode_radio_log(spark.createDataFrame(rows, LINES), f"{tmp_path}/r", f"{tmp_path}/u").collect()
    expected = (987654321, -123456789 / 600000, -45678901 / 600000, 102.3, 359.9, 511, 5)
    assert Counter(map(tuple, found)) == Counter([(1, 7, *expected)] * 2 + [(2, None, *expected)])
    aside = {r.received_at: r.reason for r in spark.read.parquet(f"{tmp_path}/u").collect()}
    assert aside.pop(11, "wrong checksum") in ("wrong checksum", "malformed")
    assert aside == {5: "wrong checksum", 6: "part of a longer message", 7: "blank", 8: "blank", 9: "malformed", 10: "malformed"}


def plain_report(line: str) -> tuple | None:
    found = re.fullmatch(r"!(AIVDM,1,1,[^,*]*,[^,*]*,([0-W`-w]*),[0-5])\*([0-9A-Fa-f]{2})", line.strip())
    if not found or reduce(lambda a, c: a ^ ord(c), found[1], 0) != int(found[3], 16) or len(found[2]) < 23:
        return None
    bits = "".join(f"{ord(c) - (48 if ord(c) < 96 else 56):06b}" for c in found[2])
    mmsi, status, speed, x, y, course, heading = (int(bits[a : a + n], 2) for a, n in FIELDS)
    x, y = x - (x >> 27 << 28), y - (y >> 26 << 27)
    return (mmsi, x / 600000, y / 600000, speed / 10, course / 10, heading, status) if int(bits[:6], 2) in (1, 2, 3) else None


def test_stored_radio_log(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/radio_lines.parquet")
    found = decode_radio_log(lines, f"{tmp_path}/r", f"{tmp_path}/u").collect()
    plain = [(r.received_at, r.station, *p) for r in lines.collect() if (p := plain_report(r.line or ""))]
    assert Counter(map(tuple, found)) == Counter(plain) and len(plain) > 1000


def test_live_positions_with_restarts(spark, odd, tmp_path):
    """The stream is stopped after each slice of the log and goes on from its checkpoint."""
    reports = spark.read.parquet(os.path.join(odd, "track_reports.parquet"))
    reports = reports.withColumn("slice", F.ntile(4).over(Window.orderBy("received_at"))).cache()
    for i in range(1, 5):
        reports.where(F.col("slice") == i).drop("slice").coalesce(3).write.mode("append").parquet(f"{tmp_path}/in")
        start_live_positions(read_track_stream(spark, f"{tmp_path}/in", i), f"{tmp_path}/out", f"{tmp_path}/c", True).awaitTermination()
        found = {r.mmsi: tuple(r)[1:] for r in spark.read.parquet(f"{tmp_path}/out").collect()}
        expected: dict = {}
        for r in reports.where(F.col("slice") <= i).collect():
            x, y = r.longitude, r.latitude
            if None not in (r.mmsi, r.event_time, x, y) and abs(x) <= 180 and abs(y) <= 90:
                expected[r.mmsi] = min(expected.get(r.mmsi, (0, 0, 0)), (-r.event_time, x, y))
        assert found == {m: (-t, x, y) for m, (t, x, y) in expected.items()}
    assert {r.mmsi: tuple(r)[1:] for r in latest_positions(reports).collect()} == found
