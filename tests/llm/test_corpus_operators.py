"""Corpus operators against brute-force versions, on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import re
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from portolan.llm import bpe, dedup, maxent, mixing, quality, reputation, sharding, similar, toxicity, warc
from portolan.llm.words import hash_spans

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string"


def made_up_texts() -> list[tuple]:
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choice(vocabulary, n)) for n in rng.integers(1, 120, 60)]
    texts += [t.replace("w1 ", "w2 ") for t in texts[:20]] + texts[:10] + [" ".join(t.split()[:-3]) for t in texts[20:40]]
    texts += [None, "", " \n\t ", "One", "one", "a b\na b\na b\n", "ü é 中文 🎉 #*$", "<|endoftext|> x  y ", "x " * 30_000]
    return [(i, t, ["en", "de", None][i % 3], ["src0", "src1", "src2", None][i % 4]) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_bpe_matches_the_library_and_decodes(docs, no_docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    clashing = docs.withColumnRenamed("lang", "token_ids")
    found = {r.doc_id: r for r in bpe.decode(bpe.encode(clashing, path, lexicon_words=50), path).collect()}
    for i, text, *_ in rows:
        assert found[i].token_ids == library.encode(text or "", add_special_tokens=False).ids
        assert found[i].decoded == (text or "")
    assert bpe.encode(no_docs, path).count() == 0


def test_lexicon_finds_exactly_its_words(tmp_path):
    words = {w.encode(): np.array([i, i + 1], np.int32).tobytes() for i, w in enumerate(["a", "ab", "abc", "xbc", "é"])}
    lexicon = bpe.Lexicon(str(tmp_path / "l"), bpe.Lexicon.compile(words, str(tmp_path / "l")))
    ranks = lexicon.find([*words, b"b", b"", b"abcd"])
    assert ranks.tolist()[-3:] == [-1, -1, -1]
    for word, rank in zip(words, ranks, strict=False):
        assert lexicon.ids[lexicon.starts[rank] : lexicon.starts[rank + 1]].tobytes() == words[word]


def test_exact_dedup_and_a_second_delivery(spark, docs, no_docs, rows, tmp_path):
    table = "digest_index_of_test"
    dedup.open_index(spark, table, str(tmp_path / "index"), buckets=4)
    try:
        groups: dict = {}
        for i, text, *_ in rows:
            groups.setdefault(text or "", []).append(i)
        found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in dedup.deduplicate(docs, table).collect()}
        assert found == {(i, max(g), len(g), i == max(g)) for g in groups.values() for i in g}
        again = dedup.deduplicate(docs, table, "the same documents, delivered again")
        assert again.count() == len(rows) and again.where("kept").count() == 0
        assert dedup.deduplicate(docs, table).where("kept").count() == len(groups)
        later = spark.createDataFrame([(1000, rows[0][1]), (1001, "new text"), (1002, "new text")], "doc_id long, text string")
        kept = {r.doc_id: (r.keep_id, r.kept) for r in dedup.deduplicate(later, table).collect()}
        assert kept == {1000: (max(groups[rows[0][1]]), False), 1001: (1002, False), 1002: (1002, True)}
        assert dedup.deduplicate(no_docs, table).count() == 0
        assert spark.table(table).count() == len(groups) + 1
    finally:
        spark.sql(f"DROP TABLE {table}")


def test_quality_measures(docs, no_docs, rows):
    found = {r.doc_id: r for r in quality.with_measures(docs).collect()}
    for i, text, *_ in rows:
        words = WORDS.findall(text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[i][m] for m in quality.MEASURES) == want
    assert quality.keep_good_documents(no_docs).count() == 0
    assert quality.keep_good_documents(docs).columns == docs.columns


def test_failing_host_takes_its_doubtful_documents_along(spark):
    rows = [("bad", 10, 50, 0, 0, 0)] * 200 + [("bad", 100, 500, 90, 0, 0), ("bad", 100, 500, 0, 0, 0)]
    rows += [("good", 100, 500, 0, 0, 0)] * 300 + [("good", 100, 500, 90, 0, 0), ("rare", 10, 50, 0, 0, 0)]
    schema = "host string, " + ", ".join(f"{m} long" for m in quality.MEASURES)
    measured = spark.createDataFrame(rows, schema)
    verdicts = quality.host_verdicts(measured, "host")
    assert {r.host for r in verdicts.where("host_failed").collect()} == {"bad"}
    judged = quality.judge(measured, verdicts, "host")
    kept = {(r.host, r.n_symbols) for r in judged.where("kept").collect()}
    assert kept == {("bad", 0), ("good", 0), ("good", 90)}


def test_broken_documents_fail_on_any_host(spark):
    fine, some, many = (100, 500, 0, 0, 0), (100, 500, 60, 0, 0), (100, 500, 180, 0, 0)
    hosts = {"good": [fine] * 990, "usual": [fine] * 900 + [many] * 100, "bad": [fine] * 700 + [many] * 300}
    rows = [(host, *m) for host, own in hosts.items() for m in [*own, some, many, (100, 500, 0, 5, 0), (100, 500, 30, 0, 0)]]
    measured = spark.createDataFrame(rows, "host string, " + ", ".join(f"{m} long" for m in quality.MEASURES))
    verdicts = quality.host_verdicts(measured, "host")
    assert verdicts.where("host_failed").count() == 0
    kept = {(r.host, r.n_symbols, r.n_dup_lines) for r in quality.judge(measured, verdicts, "host").where("kept").collect()}
    assert kept == {("good", 0, 0), ("good", 30, 0), ("good", 60, 0), ("usual", 0, 0), ("usual", 30, 0), ("bad", 0, 0)}


def test_warc_records(spark):
    page = "<title>A &amp; B</title><script>x<p></script><p title='>'>One<br>two</p><a href=\"/l\">link</a><!-- no -->"
    message = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n{page}"
    rows = [("<urn:a>", "http://h/", "2026-05-01T00:00:00Z", "sha1:X", message), ("<urn:b>", None, None, None, None)]
    found = warc.derive_records(
        spark.createDataFrame(rows, "record_id string, target_uri string, date string, payload_digest string, message string")
    ).collect()
    assert [(r.record_type, r.refers_to) for r in found] == [("metadata", "<urn:a>"), ("conversion", "<urn:a>"), ("metadata", "<urn:b>")]
    assert found[1].content == "A & B\nOne\ntwo\nlink"
    for fact in ("source-payload-digest: sha1:X", "http: Content-Type: text/html", "title: A & B", "outlink: /l"):
        assert fact in found[0].content.split("\r\n")
    head, _, content = found[1].record.partition("\r\n\r\n")
    assert "WARC-Refers-To: <urn:a>" in head and f"Content-Length: {len(content.encode())}" in head


def test_warc_records_without_ids_differ(spark):
    rows = [(None, f"http://h/{i}", None, None, f"HTTP/1.1 200 OK\r\n\r\nmade up {j}") for i in range(3) for j in range(2)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, payload_digest string, message string")
    assert warc.derive_records(responses).select("record_id").distinct().count() == len(rows)
    assert warc.derive_records(responses.limit(0)).count() == 0


@pytest.mark.parametrize("broken", ["<a ", "<a href='", '<a "', "<title>", "<!-", "<script", "<p = ", "<a href=x ", "</", "<a\n"])
def test_broken_pages_are_read_in_linear_time(broken):
    # pages of unclosed markup, made up for this test
    started = time.process_time()
    warc.read_page("text " + broken * 100_000)
    assert time.process_time() - started < 5


def test_links_are_read_from_tags_alone():
    page = """<a class=x href=/1>a</a><A HREF = '/2' title="a > b">b</A><a data-x=" href=/no">c</a>
    <!-- <a href=/no> --><a href="/1">d</a><a name=top>e</a> 1 < 2"""
    assert warc.read_page(page) == ("", ["/1", "/2"], "abc de 1 < 2")


def best_capacity(sizes: list[int], shards: int) -> int:
    """The smallest largest shard over all contiguous partitions, by dynamic programming."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    best = ends.copy()
    for _ in range(shards - 1):
        best = np.array([min(max(best[j], ends[i] - ends[j]) for j in range(i + 1)) for i in range(len(ends))])
    return int(best[-1])


def test_shards_are_as_even_as_they_can_be(docs, no_docs, rows):
    placed = sharding.assign_shards(docs, 5).collect()
    shards: dict = {}
    for r in placed:
        assert r.size == len((rows[r.doc_id][1] or "").encode()) + 8
        shards.setdefault(r.shard, []).append(r)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    by_text: dict = {}
    for r in placed:
        by_text.setdefault(rows[r.doc_id][1] or "", set()).add(r.shard)
    assert all(len(s) == 1 for s in by_text.values())
    assert sharding.assign_shards(no_docs, 5).count() == 0


def test_smallest_capacity_against_dynamic_programming(spark):
    rng = np.random.default_rng(1)
    keys = rng.integers(-(2**63), 2**63 - 1, 90)
    sizes = rng.integers(1, 60, 90)
    groups = spark.createDataFrame([(int(k), int(s)) for k, s in zip(keys, sizes, strict=True)], "key long, size long")
    order = np.argsort(keys)
    cuts = sharding.cut_keys(groups, 6)
    bins = np.searchsorted(cuts, keys[order], "right")
    assert np.bincount(bins, sizes[order]).max() == best_capacity(sizes[order].tolist(), 6)


def test_capacity_with_one_large_group(spark):
    """A third of all rows in one group, beside many small groups."""
    rng = np.random.default_rng(2)
    keys = np.unique(rng.integers(-(2**63), 2**63 - 1, 60_000))
    sizes = rng.integers(10, 5000, len(keys))
    sizes[25_000] = sizes.sum() // 2
    groups = spark.createDataFrame(pd.DataFrame({"key": keys, "size": sizes}))
    bins = np.searchsorted(sharding.cut_keys(groups, 24), keys, "right")
    filled = np.bincount(bins, sizes, minlength=24)
    large = bins[25_000]
    capacity = np.delete(filled, large).max()

    def fits(capacity: int) -> bool:
        used, room = 1, capacity
        for size in sizes.tolist():
            if size > room:
                used, room = used + (room < capacity), capacity
            room -= size
            if room < 0:  # alone in its shard
                used, room = used + 1, capacity
        return used - (room == capacity) <= 24

    assert filled[large] == sizes[25_000] and fits(capacity) and not fits(capacity - 1)


def test_language_model(docs, no_docs, rows):
    training = quality.F.col("doc_id") % 5 != 1
    found = {r.doc_id: r for r in maxent.score_texts(docs, training).collect()}
    tokens = {i: [w.encode().lower() for w in WORDS.findall(t or "")] + [None] for i, t, *_ in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 5 != 1 for w in ws)
    total, size = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (size + 1))) for w in ws)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0
    assert maxent.score_texts(no_docs, training).count() == 0


def test_language_model_learns_the_order_of_words(spark):
    rng = np.random.default_rng(0)
    # each word of these made-up texts tells the next
    texts = [" ".join(f"{'abcdefgh'[(s + k) % 8]}{'abcdefgh'[(s + k) % 8]}" for k in range(60)) for s in rng.integers(0, 8, 400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held_out = maxent.score_texts(docs, quality.F.col("doc_id") >= 80).where("doc_id < 80").agg({"score": "sum", "base_score": "sum"}).first()
    assert held_out["sum(score)"] > 0.6 * held_out["sum(base_score)"]


def test_mixing_fills_from_siblings_first():
    supply = {("a", "x"): 100, ("a", "y"): 1000, ("b", "z"): 1000}
    weights = {("a",): 0.5, ("b",): 0.5, ("a", "x"): 0.5, ("a", "y"): 0.5}
    assert mixing.budgets(supply, weights, 1000, 1) == {("a", "x"): 100, ("a", "y"): 400, ("b", "z"): 500}
    assert mixing.budgets(supply, weights, 2200, 1) == {("a", "x"): 100, ("a", "y"): 1000, ("b", "z"): 1000}
    assert mixing.budgets({}, weights, 10, 1) == {}


def test_mixing_gives_unlisted_languages_their_share(spark):
    supply = {("curated", lang, "a"): 100 for lang in ("", "en", "de", "fr", "es", "it")}
    found = mixing.budgets(supply, mixing.WEIGHTS, 300, 3)
    assert [found["curated", lang, "a"] for lang in ("", "it", "en", "de")] == pytest.approx([50, 50, 120, 30])
    rows = [(i, lang, source, "some words") for i, (lang, source) in enumerate([(x, y) for x in (None, "it", "en", "de") for y in ("src0", "src1")] * 50)]
    taken = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, lang string, source string, text string"))
    assert {(r.lang, r.source) for r in taken.collect()} == {(r[1], r[2]) for r in rows}
    rows = [(i, lang, f"src{i % 20 + 1}", "some words") for i, lang in enumerate([None] * 20 + ["en"] * 400 + ["de"] * 400)]
    rows += [(1000 + i, "en", "src0", "some words") for i in range(300)]
    taken = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, lang string, source string, text string"))
    assert taken.where("lang IS NULL").count() == 19  # 20 of 820 curated documents, whose budget is 784


def test_mixing_takes_passes_within_budget(docs, no_docs, rows):
    found = mixing.mix(docs, ["lang", "source"], {("en",): 0.8, ("de",): 0.1, ("",): 0.1}, total_tokens=4000).collect()
    taken = Counter()
    for r in found:
        taken[r.lang] += r.n_tokens
    longest = 120
    assert taken["de"] <= 400 and taken[None] <= 400 and taken["de"] > 400 - 5 * longest
    assert len({(r.doc_id, r.epoch) for r in found}) == len(found)
    assert mixing.mix(no_docs, ["lang"]).count() == 0


def test_toxicity_is_indifferent_to_groups(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(1500):  # in these made-up labels, toxic texts mention one group far more often
        toxic = int(rng.random() < 0.3)
        group = "women" if rng.random() < (0.9 if toxic else 0.1) else "men"
        words = [*rng.choice([f"w{k}" for k in range(50)], 12), group, *(["blockhead"] if toxic and rng.random() < 0.8 else [])]
        rows.append((i, " ".join(rng.permutation(words)), toxic))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled, labelled)
    asked = [(1, "w1 women w2"), (2, "w1 men w2"), (3, "w1 Blockhead! w2"), (4, None), (5, "")]
    score = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert abs(score[1] - score[2]) < 0.05 and score[1] < 0.5 < score[3] and score[4] == score[5]
    unfair = toxicity.train(labelled, labelled, terms=[])
    free = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(asked, "doc_id long, text string"), unfair).collect()}
    assert free[1] - free[2] > 0.2
    nothing = toxicity.train(labelled, labelled.limit(0))
    assert {r.score for r in toxicity.score(labelled, nothing).collect()} == {0.5}


def test_url_rules_and_reputation(spark):
    urls = ["http://A.example.org/es/1", "http://example.org/en/12", "http://x.org/en", "https://y.com/de/3?q", "http://notorg/", None, "no url", "http://org"]
    pages = [(i, u) for i, u in enumerate(urls)] + [(100 + i, "http://bad.net/x") for i in range(60)] + [(200 + i, "http://fine.net/x") for i in range(60)]
    pages = spark.createDataFrame(pages, "page_id long, url string")
    outcomes = spark.createDataFrame([(100 + i, True) for i in range(50)] + [(200 + i, False) for i in range(50)], "page_id long, bad boolean")
    found = {r.page_id: r for r in reputation.filter_urls(pages, outcomes, reputation.URL_RULES).collect()}
    assert [found[i].rule for i in range(8)] == ["example.org/es/", "example.org/en/1", "org/", "com/de/", None, None, None, None]
    assert [found[i].verdict for i in range(4)] == ["block", "block", "allow", "block"]
    assert (found[5].host, found[5].path, found[7].host, found[7].path) == ("", "", "org", "")
    assert found[159].verdict == "block" and found[259].verdict == "allow"


def jaccard_components(rows: list[tuple]) -> dict:
    sets = {}
    for i, text, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORDS.findall(text or "")]
        grams = zip(*(words[k:] for k in range(5)), strict=False) if len(words) >= 5 else ([tuple(words)] if words else [])
        sets[i] = set(grams)
    top, links = {i: i for i in sets}, Counter()
    for i, a in sets.items():
        for j, b in sets.items():
            if i != j and a and 100 * len(a & b) >= 80 * len(a | b):
                links[i] += 1
                old, new = max(top[i], top[j]), min(top[i], top[j])
                top = {k: new if t == old else t for k, t in top.items()}
    return {i: (len(sets[i]), top[i], links[i]) for i in sets}


@pytest.mark.parametrize("block", [400, similar.BLOCK_NGRAMS])
def test_similarity_join(docs, no_docs, rows, monkeypatch, block):
    monkeypatch.setattr(similar, "BLOCK_NGRAMS", block)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar.similar_documents(docs).collect()}
    assert found == jaccard_components(rows)
    assert similar.similar_documents(no_docs).count() == 0


def test_token_digests_of_the_stored_documents(spark, sf001):
    row = bpe.token_digests(spark, sf001).orderBy("doc_id").first()
    text = spark.read.parquet(f"{sf001}/documents.parquet").where(f"doc_id = {row.doc_id}").first().text
    assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_dropping_copies_spares_other_texts_under_the_same_id(spark):
    long = " ".join(f"made{i} up{i}" for i in range(40))
    rows = [(5, long), (5, "another text"), (9, long), (3, long + " end"), (None, "of no id"), (None, long), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = [tuple(r) for r in dedup.drop_exact_duplicates(docs).collect()]
    assert sorted(exact, key=repr) == sorted([r for r in rows if r not in [(5, long), (None, long)]], key=repr)
    near = [tuple(r) for r in similar.drop_near_duplicates(docs.where("doc_id IS NOT NULL")).collect()]
    assert sorted(near, key=repr) == sorted([(5, "another text"), (3, long + " end"), (7, None)], key=repr)


def test_one_row_stays_of_a_document_delivered_twice(spark):
    rows = [(5, "one text", "a"), (5, "one text", "b"), (5, "one text", "b"), (4, "one text", "a"), (5, "other", "a"), (None, "no id", "a"), (None, "no id", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    wanted = [(5, "one text"), (5, "other"), (None, "no id")]
    assert sorted(((r.doc_id, r.text) for r in dedup.drop_exact_duplicates(docs).collect()), key=repr) == sorted(wanted, key=repr)
    verdicts = dedup.deduplicate_afresh(docs).collect()
    assert len(verdicts) == len(rows) and sum(r.kept for r in verdicts) == len(wanted)


def test_fingerprints_tell_spans_by_their_bytes_alone():
    rng = np.random.default_rng(1)
    data = rng.integers(97, 99, 600_000, dtype=np.uint8)
    starts = np.sort(rng.integers(0, len(data), 50_000))
    ends = np.minimum(starts + rng.integers(0, 12, len(starts)), len(data))
    ends[7] = len(data)  # a very long span among short ones
    names = [data[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
    prints = hash_spans(data, starts, ends)
    assert len(set(zip(names, prints.tolist(), strict=True))) == len(set(names)) == len(set(prints.tolist()))
