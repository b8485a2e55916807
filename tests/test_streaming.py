"""Streaming queries: batch sizes and restarts do not change the final answer."""

import tempfile

import pytest

from portolan.plans import traffic, vessel_days
from portolan.sources.positions import RAW_LOG_SCHEMA, with_day
from portolan.streaming import positions as stream
from portolan.streaming.association import read_vector_line_stream, start_category_term_jaccard_stream
from portolan.streaming import merges
from portolan.streaming.merges import merge_daily_station_counts, merge_term_doc_frequency
from portolan.plans.association import category_term_jaccard
from portolan.sources.text_lines import parse_category_lines, parse_vector_lines

# Made-up reports, written as arriving files; the last file holds a late row of day 1.
BATCHES = [
    [("2024-01-01 00:10:00", 8006, 1, 1.0, 1.0, 10.0, 1.0, 1, 0), ("2024-01-01 00:20:00", 8006, 2, 1.0, 1.0, 4.0, 1.0, 1, 5)],
    [("2024-01-02 08:00:00", 10003, 2, 1.0, 1.0, 6.0, 1.0, 1, 5), (None, None, None, None, None, None, None, None, None)],
    [("2024-01-01 23:00:00", 10003, 1, 1.0, 1.0, 12.0, 1.0, 1, 0), ("2024-01-02 09:00:00", 8006, 2, 1.0, 1.0, 2.0, 1.0, 1, 1)],
]


def write_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RAW_LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/b{i:03d}")


def all_rows(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], RAW_LOG_SCHEMA)


def as_set(df):
    return sorted(map(repr, df.collect()))


def test_counts_survive_a_restart(spark):
    base = tempfile.mkdtemp()
    write_batches(spark, f"{base}/in", BATCHES[:2])
    q = stream.start_daily_station_counts(
        stream.read_log_stream(spark, f"{base}/in/*", max_files_per_trigger=1), f"{base}/out", f"{base}/ck", available_now=True
    )
    q.awaitTermination()
    write_more(spark, base)
    q = stream.start_daily_station_counts(
        stream.read_log_stream(spark, f"{base}/in/*", max_files_per_trigger=1), f"{base}/out", f"{base}/ck", available_now=True
    )
    q.awaitTermination()
    expected = traffic.daily_station_counts(with_day(all_rows(spark)))
    assert as_set(spark.read.parquet(f"{base}/out")) == as_set(expected)


def write_more(spark, base):
    spark.createDataFrame(BATCHES[2], RAW_LOG_SCHEMA).coalesce(1).write.parquet(f"{base}/in/b002")


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_vessel_days_emitted_once(spark, files_per_batch):
    base = tempfile.mkdtemp()
    write_batches(spark, f"{base}/in", BATCHES)
    q = stream.start_vessel_days_at_stations(
        stream.read_log_stream(spark, f"{base}/in/*", max_files_per_trigger=files_per_batch),
        f"{base}/out",
        f"{base}/ck",
        available_now=True,
    )
    q.awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(f"{base}/out").collect()]
    expected = [tuple(r) for r in vessel_days.vessel_days_at_stations(with_day(all_rows(spark))).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert len(got) == len(set(got)) == 2


def test_top_statuses_stream(spark):
    base = tempfile.mkdtemp()
    write_batches(spark, f"{base}/in", BATCHES)
    q = stream.start_top_statuses(
        stream.read_log_stream(spark, f"{base}/in/*", max_files_per_trigger=1), f"{base}/out", f"{base}/ck", available_now=True
    )
    q.awaitTermination()
    assert as_set(spark.read.parquet(f"{base}/out")) == as_set(traffic.top_statuses(with_day(all_rows(spark))))


def test_windowed_counts_drop_late_rows(spark):
    base = tempfile.mkdtemp()
    late = [("2024-01-01 23:30:00", 10003, 1, 1.0, 1.0, 12.0, 1.0, 1, 0)]
    write_batches(spark, f"{base}/in", [*BATCHES, late])
    log = stream.read_raw_log_stream(spark, f"{base}/in/*", max_files_per_trigger=1)
    stream.start_windowed_report_counts(log, f"{base}/out", f"{base}/ck", 3600, 3600, available_now=True).awaitTermination()
    windows = {(str(r.window_start), r.reports) for r in spark.read.parquet(f"{base}/out").collect()}
    assert ("2024-01-01 00:00:00", 2) in windows
    balance = stream.windowed_report_balance(all_rows(spark).unionByName(spark.createDataFrame(late, RAW_LOG_SCHEMA)), f"{base}/out", f"{base}/ck").collect()
    assert {(r.kind, str(r.window_start), r.reports) for r in balance} == {
        ("closed", "2024-01-01 00:00:00", 2),
        ("closed", "2024-01-01 23:00:00", 1),  # arrived in the batch that closes its window
        ("open", "2024-01-02 08:00:00", 1),
        ("open", "2024-01-02 09:00:00", 1),
        ("dropped_late", "None", 1),
    }


def test_vessel_day_over_more_stations_than_a_mask_holds(spark):
    base = tempfile.mkdtemp()
    rows = [("2024-01-01 00:00:00", s, v, 1.0, 1.0, 1.0, 1.0, 1, 0) for v in (1, 2) for s in range(70 - (v == 2))]
    write_batches(spark, f"{base}/in", [rows[:60], rows[60:]])
    log = stream.read_log_stream(spark, f"{base}/in/*", max_files_per_trigger=1)
    stream.start_vessel_days_at_stations(log, f"{base}/out", f"{base}/ck", range(70), available_now=True).awaitTermination()
    assert [r.mmsi for r in spark.read.parquet(f"{base}/out").collect()] == [1]
    batch = vessel_days.vessel_days_at_stations(with_day(spark.createDataFrame(rows, RAW_LOG_SCHEMA)), range(70))
    assert [r.mmsi for r in batch.collect()] == [1]


def test_jaccard_stream_equals_batch(spark):
    base = tempfile.mkdtemp()
    cats = parse_category_lines(spark.createDataFrame([("A 1 1",), ("A 2 1",), ("B 2 1",), ("B 3 1",)], "line string"))
    parts = [[("f1", "1 10:1 20:0")], [("f2", "2 10:1 30:1"), ("f2", "1 10:1")], [("f3", "3 30:1"), ("f3", "4 10:1")]]
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, "file string, line string").coalesce(1).write.parquet(f"{base}/in/p{i}")
    q = start_category_term_jaccard_stream(
        read_vector_line_stream(spark, f"{base}/in/*", max_files_per_trigger=1), cats, f"{base}/out", f"{base}/counts", f"{base}/ck", available_now=True
    )
    q.awaitTermination()
    lines = spark.createDataFrame([r for p in parts for r in p], "file string, line string")
    expected = category_term_jaccard(cats, parse_vector_lines(lines))
    assert as_set(spark.read.parquet(f"{base}/out").select("category", "term_id", "jaccard")) == as_set(expected)


def test_jaccard_stream_counts_terms_of_returning_documents_once_without_state(spark, tmp_path):
    cats = parse_category_lines(spark.createDataFrame([("A 1 1",), ("A 2 1",)], "line string"))
    lines = ["1 10:1 20:1", "1 10:1 30:1", "1 20:1 30:1 40:1", "2 10:1"]
    for i, line in enumerate(lines):
        spark.createDataFrame([("f", line)], "file string, line string").coalesce(1).write.parquet(f"{tmp_path}/in/p{i}")
    stream = read_vector_line_stream(spark, f"{tmp_path}/in/*", max_files_per_trigger=1)
    start_category_term_jaccard_stream(stream, cats, f"{tmp_path}/out", f"{tmp_path}/counts", f"{tmp_path}/ck", available_now=True).awaitTermination()
    scores = {r.term_id: r.jaccard for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert scores == {"10": 1.0, "20": 0.5, "30": 0.5, "40": 0.5}
    assert not (tmp_path / "ck" / "state").exists()


def test_merges_are_idempotent(spark):
    base = tempfile.mkdtemp()
    for i, rows in enumerate(BATCHES):
        merge_daily_station_counts(f"{base}/counts", with_day(spark.createDataFrame(rows, RAW_LOG_SCHEMA)), f"s{i}")
    final = merge_daily_station_counts(f"{base}/counts", with_day(spark.createDataFrame(BATCHES[0], RAW_LOG_SCHEMA)), "s0")
    assert as_set(final) == as_set(traffic.daily_station_counts(with_day(all_rows(spark))))
    files = {"a": [("a", "1 10:1 20:1"), ("a", "2 10:1")], "b": [("b", "1 10:1 30:1"), ("b", "3 10:1")]}
    for name in ["a", "b", "a"]:
        result = merge_term_doc_frequency(f"{base}/terms", spark.createDataFrame(files[name], "file string, line string"), name)
    assert dict(result.collect()) == {"10": 3, "20": 1, "30": 1}


def test_merge_that_stopped_halfway_is_not_counted_as_known(spark, tmp_path, monkeypatch):
    # Made-up vector lines; both files hold term 10 of document 1.
    first, second = (spark.createDataFrame([("f", line)], "file string, line string") for line in ("1  10:1.0 20:1.0", "1  10:1.0 30:1.0"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped, pytest.raises(RuntimeError, match="stopped"):
        stopped.setattr(merges, "_merge", stop)
        merge_term_doc_frequency(str(tmp_path), first, "a")
    assert dict(merge_term_doc_frequency(str(tmp_path), second, "b").collect()) == {"10": 1, "30": 1}
    assert dict(merge_term_doc_frequency(str(tmp_path), first, "a").collect()) == {"10": 1, "20": 1, "30": 1}


def test_vessel_days_not_emitted_again_after_restart(spark):
    base = tempfile.mkdtemp()
    write_batches(spark, f"{base}/in", BATCHES[:2])
    # Vessel 2 on 1 January is only heard by 8006 so far; vessel 1 needs the last file.
    extra = [("2024-01-01 05:00:00", 10003, 2, 1.0, 1.0, 3.0, 1.0, 1, 5)]
    spark.createDataFrame(extra, RAW_LOG_SCHEMA).coalesce(1).write.parquet(f"{base}/in/b001x")
    for _ in range(2):
        q = stream.start_vessel_days_at_stations(
            stream.read_log_stream(spark, f"{base}/in/*", max_files_per_trigger=1), f"{base}/out", f"{base}/ck", available_now=True
        )
        q.awaitTermination()
    write_more(spark, base)
    q = stream.start_vessel_days_at_stations(
        stream.read_log_stream(spark, f"{base}/in/*", max_files_per_trigger=1), f"{base}/out", f"{base}/ck", available_now=True
    )
    q.awaitTermination()
    got = sorted((r.mmsi, str(r.day)) for r in spark.read.parquet(f"{base}/out").collect())
    assert got == [(1, "2024-01-01"), (2, "2024-01-01"), (2, "2024-01-02")]


def test_jaccard_stream_resumes(spark):
    base = tempfile.mkdtemp()
    cats = parse_category_lines(spark.createDataFrame([("A 1 1",), ("A 2 1",), ("B 2 1",), ("B 3 1",)], "line string"))
    parts = [[("f1", "1 10:1 20:0")], [("f2", "2 10:1 30:1"), ("f2", "1 10:1")], [("f3", "3 30:1"), ("f3", "4 10:1")]]

    def run():
        q = start_category_term_jaccard_stream(
            read_vector_line_stream(spark, f"{base}/in/*", max_files_per_trigger=1), cats, f"{base}/out", f"{base}/counts", f"{base}/ck", available_now=True
        )
        q.awaitTermination()

    for i, rows in enumerate(parts[:2]):
        spark.createDataFrame(rows, "file string, line string").coalesce(1).write.parquet(f"{base}/in/p{i}")
    run()
    run()  # nothing new: the result must not change
    spark.createDataFrame(parts[2], "file string, line string").coalesce(1).write.parquet(f"{base}/in/p2")
    run()
    lines = spark.createDataFrame([r for p in parts for r in p], "file string, line string")
    expected = category_term_jaccard(cats, parse_vector_lines(lines))
    assert as_set(spark.read.parquet(f"{base}/out").select("category", "term_id", "jaccard")) == as_set(expected)
