"""Position reports in raw radio sentences.

A sentence looks like ``!AIVDM,1,1,,A,PAYLOAD,0*1C``. Each character of the payload stands for six bits.
As base64 does the same with another alphabet, the payload is put into that and decoded to bytes.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters for the values 0 to 63: in payloads, and in base64.
PAYLOAD_LETTERS = "".join(map(chr, [*range(48, 88), *range(96, 120)]))
BASE64_LETTERS = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"

SENTENCE = r"\A\s*!(AIVDM,1,1,[^,*]*,[^,*]*,([0-W`-w]*),[0-5])\*([0-9A-Fa-f]{2})\s*\z"
PART = r"\A\s*!AIVDM,[2-9],[1-9],[^,*]*,[^,*]*,[0-W`-w]*,[0-5]\*[0-9A-Fa-f]{2}\s*\z"
#: A position report has 137 bits, so 23 characters; base64 takes them in fours.
REPORT_LETTERS = 23
READ_LETTERS = 24


def checksum(body: Column) -> Column:
    """The exclusive-or of all character codes."""
    return F.aggregate(F.split(body, ""), F.lit(0), lambda sum_, c: sum_.bitwiseXOR(F.ascii(c)))


def bits(payload_hex: Column, first: int, last: int, signed: bool = False) -> Column:
    """The number in bits ``first`` to ``last`` of a payload written in hexadecimal digits."""
    digits = F.substring(payload_hex, first // 4 + 1, last // 4 - first // 4 + 1)
    width = last - first + 1
    value = F.shiftright(F.conv(digits, 16, 10).cast("long"), 3 - last % 4).bitwiseAND(F.lit((1 << width) - 1))
    return F.when(value >= 1 << (width - 1), value - (1 << width)).otherwise(value) if signed else value


def examined_lines(lines: DataFrame) -> DataFrame:
    """``lines`` (with a column ``line``) with the ``payload`` of readable ones and the ``reason`` of others."""
    part = lambda i: F.regexp_extract("line", SENTENCE, i)
    fits = F.col("line").rlike(SENTENCE)
    sound = checksum(part(1)) == F.conv(part(3), 16, 10).cast("int")
    reason = (
        F.when(F.coalesce(F.col("line").rlike(r"\A\s*\z"), F.lit(True)), "blank")
        .when(F.col("line").rlike(PART), "part of a longer message")
        .when(~fits, "malformed")
        .when(~sound, "wrong checksum")
    )
    return lines.withColumn("reason", reason).withColumn("payload", F.when(F.col("reason").isNull(), part(2)))


def position_reports(examined: DataFrame) -> DataFrame:
    """The position reports (types 1 to 3) of :func:`examined_lines`, one for each readable line that has one.

    Codes for values that are not available stay as they are: speed 102.3, heading 511.
    """
    letters = F.rpad(F.translate(F.substring("payload", 1, READ_LETTERS), PAYLOAD_LETTERS, BASE64_LETTERS), READ_LETTERS, "A")
    long_enough = examined.where(F.length("payload") >= REPORT_LETTERS)
    rows = long_enough.select("received_at", "station", F.inline(F.array(F.struct(F.hex(F.unbase64(letters)).alias("h")))))
    h = F.col("h")
    return rows.where(bits(h, 0, 5).isin(1, 2, 3)).select(
        "received_at",
        "station",
        bits(h, 8, 37).alias("mmsi"),
        (bits(h, 61, 88, signed=True) / 600000).alias("longitude"),
        (bits(h, 89, 115, signed=True) / 600000).alias("latitude"),
        (bits(h, 50, 59) / 10).alias("speedoverground"),
        (bits(h, 116, 127) / 10).alias("courseoverground"),
        bits(h, 128, 136).cast("int").alias("heading"),
        bits(h, 38, 41).cast("int").alias("status"),
    )
