"""Loaders read real files; sinks overwrite and read back."""

import os

from pyspark.sql import functions as F

from portolan.plans.jobs import VesselReportFolders, run_category_term_jaccard_files, vessel_log_report
from portolan.sources.positions import read_raw_log, with_day
from portolan.sources.sinks import write_headerless_csv, write_tuple_lines

# A made-up position log with a bad integer field and an undated row.
CSV = """timestamp,station,mmsi,longitude,latitude,speedoverground,courseoverground,heading,status
2024-01-01T00:10:00Z,8006,1,24.0,37.0,10.0,10.0,350,0
2024-01-01T01:10:00Z,10003,1,24.1,37.1,12.0,90.0,100,0
2024-01-01T06:00:00Z,10003,3,26.0,39.0,9.0,0.0,12.0,
garbage,8006,3,26.0,39.0,30.0,0.0,20,
"""


def test_csv_log_keeps_bad_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "log.csv")
    with open(path, "w") as f:
        f.write(CSV)
    log = with_day(read_raw_log(spark, path))
    got = log.collect()
    assert len(got) == 4
    assert got[2].heading is None and got[3].day is None


def test_vessel_report_writes_five_folders(spark, scratch_dir):
    path = os.path.join(scratch_dir, "log2.csv")
    with open(path, "w") as f:
        f.write(CSV)
    base = os.path.join(scratch_dir, "report")
    folders = VesselReportFolders(*[os.path.join(base, q) for q in ("q1", "q2", "q3", "q4", "q5")])
    first = vessel_log_report(spark, path, folders, staging=os.path.join(base, "staging")).collect()
    again = vessel_log_report(spark, path, folders, staging=os.path.join(base, "staging"))
    assert sorted(map(repr, first)) == sorted(map(repr, again.collect()))
    speed = [r.value for r in again.collect() if r.question == "avg_speed_at_both_stations"]
    assert speed == [11.0]


def test_sinks_overwrite(spark, scratch_dir):
    out = os.path.join(scratch_dir, "csv")
    df = spark.createDataFrame([(1, 2.5)], "a int, b double")
    write_headerless_csv(df, out)
    write_headerless_csv(df, out)
    assert spark.read.schema("a int, b double").csv(out).collect() == df.collect()
    tuples = os.path.join(scratch_dir, "tuples")
    write_tuple_lines(spark.createDataFrame([("A", "10", 2 / 3)], "c string, t string, j double"), tuples)
    write_tuple_lines(spark.createDataFrame([("A", "10", 2 / 3)], "c string, t string, j double"), tuples)
    assert [r.value for r in spark.read.text(tuples).collect()] == ["(A,10,0.6666666666666666)"]


def test_text_job_from_files(spark, scratch_dir):
    cats = os.path.join(scratch_dir, "topics.txt")
    with open(cats, "w") as f:
        f.write("A 1 1\nA 2 1\nB 2 1\nB\n\nB 3 1\n")
    vecs = []
    for i, body in enumerate(["1  10:0.5 20:0.0\n2  10:0.7 30:0.3\n", "3 30:1.0\n4  10:0.2\n"]):
        p = os.path.join(scratch_dir, f"vectors_{i}.dat")
        with open(p, "w") as f:
            f.write(body)
        vecs.append(p)
    out = os.path.join(scratch_dir, "jaccard")
    joined = run_category_term_jaccard_files(spark, cats, ",".join(vecs), out + "-joined").scores
    result = run_category_term_jaccard_files(spark, cats, vecs, out)
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, result.scores.collect()))
    assert result.malformed_assignment_lines == 1
    written = sorted(r.value for r in spark.read.text(out).collect())
    assert written == sorted(
        f"({c},{t},{j})" for c, t, j in result.scores.select("category", "term_id", F.col("jaccard").cast("string")).collect()
    )
    assert len(written) == 5


def test_ingest_partitions_by_day(spark, scratch_dir):
    from portolan.plans.feed_quality import ingest_position_log, read_ingested_log

    path = os.path.join(scratch_dir, "log3.csv")
    with open(path, "w") as f:
        f.write(CSV)
    target = os.path.join(scratch_dir, "typed")
    raw = read_raw_log(spark, path)
    for files in (None, 2, 2):
        assert ingest_position_log(raw, target, files_per_day=files) == 1
    days = sorted(n for n in os.listdir(target) if n.startswith("day="))
    assert days == ["day=2024-01-01", "day=__HIVE_DEFAULT_PARTITION__"]
    assert read_ingested_log(spark, target).count() == 4


def test_command_line(spark, scratch_dir, capsys):
    from portolan.__main__ import main

    path = os.path.join(scratch_dir, "log4.csv")
    with open(path, "w") as f:
        f.write(CSV)
    outs = [os.path.join(scratch_dir, "cli", f"q{i}") for i in range(1, 6)]
    assert main(["vessel-report", path, *outs]) == 0
    assert spark.read.schema("value double").csv(outs[2]).collect()[0].value == 11.0
    assert main(["ingest", path, os.path.join(scratch_dir, "cli-typed")]) == 0
    assert "rows with no report day: 1" in capsys.readouterr().out
