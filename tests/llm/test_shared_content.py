"""Shared lines, collocations and centroid clusters against plain versions of their definitions."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from portolan.llm.centroids import cluster_vectors
from portolan.llm.collocations import SCORE, collocations, longest_windows
from portolan.llm.filters import may_be_among
from portolan.llm.mixing import mix_documents
from portolan.llm.quality import keep_good_documents
from portolan.llm.shared_lines import drop_shared_lines
from portolan.llm.storage import stored

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
NOTICE = "All rights reserved, É included, by the owner of this page."
DOCS = "doc_id long, text string, lang string, digests string, n long"


def without_shared_lines(docs: list[tuple], least: int) -> Counter:
    holders = defaultdict(list)
    for doc_id, text in docs:
        for key in {line.strip(" \t\n\v\f\r").translate(LOWER) for line in (text or "").split("\n")}:
            if len(key) >= 40:
                holders[key].append(doc_id)
    out = Counter()
    for doc_id, text in docs:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            found = holders[line.strip(" \t\n\v\f\r").translate(LOWER)]
            if len(found) < least or doc_id == max((i for i in found if i is not None), default=None):
                kept.append(line)
        out[doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    return out


def test_shared_lines_stay_in_one_document(spark):
    docs = [(i, f"Page {i}\n  {NOTICE.upper() if i % 2 else NOTICE}\t\n{NOTICE}\nend") for i in range(7)]
    docs += [(20 + i, "x" * 39 + f"\n{'é' * 40}\n{'y' * 40 if i < 4 else ''}") for i in range(6)]
    docs += [(None, NOTICE), (6, docs[6][1]), (50, None), (51, ""), (52, "\n\n"), (53, "word " * 200_000 + "\n" + NOTICE[:-1])]
    table = spark.createDataFrame([(i, t, "en", "clash", 1) for i, t in docs], DOCS)
    got = Counter(map(tuple, drop_shared_lines(table).collect()))
    assert got == without_shared_lines(docs, 5)
    assert (6, docs[6][1], 4, 0) in got and (0, "Page 0\nend", 4, 2) in got
    assert drop_shared_lines(table.limit(0)).count() == 0


def plain_collocations(docs: list[tuple], least: int, top: int) -> set[tuple]:
    counts, total = Counter(), Counter()
    for lang, text in docs:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    long = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    inner = {(lang, w[i : i + k]) for (lang, w), a in long.items() for k in range(2, len(w)) for i in range(len(w) - k + 1) if a >= counts[lang, w[i : i + k]]}
    ranked = defaultdict(list)
    for (lang, w), a in long.items():
        if (lang, w) not in inner:
            parts = [(counts[lang, w[:k]], counts[lang, w[k:]]) for k in range(1, len(w))]
            score, k = min((1000 * a * total[lang] // (x * y), k) for k, (x, y) in enumerate(parts))
            ranked[lang].append((-score, -a, " ".join(w).encode(), *parts[k]))
    return {
        (lang, i + 1, phrase.decode(), -a, x, y, total[lang], -score)
        for lang, rows in ranked.items() for i, (score, a, phrase, x, y) in enumerate(sorted(rows)[:top])
    }


def test_collocations_match_plain_counts(spark):
    rng = np.random.default_rng(5)
    words = ["New", "york", "City", "hall", "the", "of", "Ärger", "a", "a", "rare"]
    docs = [("en" if i % 3 else None, " ".join(rng.choice(words, 40)) + ". new York city, hall\tof the\vend") for i in range(60)]
    docs += [("en", None), ("en", ""), ("fr", "..."), ("en", "a " * 30_000), ("en", docs[1][1]), ("en", docs[1][1])]
    table = spark.createDataFrame([(i, text, lang, "clash", 1) for i, (lang, text) in enumerate(docs)], DOCS)
    got = {tuple(r) for r in collocations(table, min_count=20, top=50).collect()}
    assert got == plain_collocations(docs, 20, 50)
    assert collocations(table.limit(0)).count() == 0


def test_windows_are_added_up_before_they_are_passed_on(spark):
    rows = [("en", "the new city hall is open. " + "".join(f"odd{i}x{k} " for k in range(50))) for i in range(300)]
    windows = longest_windows(spark.createDataFrame(rows, "lang string, text string").coalesce(1), 100).collect()
    assert len(windows) < 1000  # rare words count together, but for a few that the filter lets pass
    assert sum(w.n for w in windows) == 300 * 56
    assert ("en", "the", "new", "city", "hall", "is", 300) in windows


def test_phrase_scores_do_not_overflow(spark):
    a, n, left, right = 10**12, 10**13 + 1, 10**12 + 7, 3 * 10**12
    row = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long").selectExpr(f"{SCORE} AS score").first()
    assert row.score == 1000 * a * n // (left * right)


def plain_clusters(vectors: dict, clusters: int, rounds: int) -> dict:
    numbers = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    centroids = [numbers[i] for i in sorted(numbers, key=lambda i: sha256(f"3:{i}".encode()).hexdigest())[:clusters]]
    for at in range(rounds + 1):
        best = {i: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids)) for i, v in numbers.items()}
        for k in range(len(centroids) if at < rounds else 0):
            if own := [numbers[i] for i in numbers if best[i][1] == k]:
                centroids[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return {i: (k, d) for i, (d, k) in best.items()}


@pytest.mark.parametrize("n", [0, 3, 90])
def test_clusters_match_plain_lloyd(spark, n):
    rng = np.random.default_rng(n)
    vectors = {i: [float(x) for x in np.round(rng.normal(i % 4, 0.5, 20), 2)] for i in range(n)}
    if n > 10:
        vectors |= {i: vectors[0] for i in range(n, n + 20)}  # equal vectors, and ties
    odd = [None, [], [1.0] * 19, [None] + [1.0] * 19, [float("nan")] * 20, [1.0] * 19 + [float("-inf")]]
    rows = [(i, v, 1) for i, v in vectors.items()] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int")
    found, centroids = cluster_vectors(table, components=20, clusters=5, rounds=4)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == (plain_clusters(vectors, 5, 4) if n else {})
    assert len(centroids) == min(n, 5)


def test_filter_finds_all_keys_and_few_others(spark):
    keys = stored(spark.range(0, 50_000, 10), "filter-keys")
    found = {r.id for r in spark.range(50_000).where(may_be_among(F.col("id"), keys, "id")).collect()}
    assert found >= set(range(0, 50_000, 10)) and len(found) < 10_000


def test_stages_return_columns_with_clashing_names_unchanged(spark):
    """Made-up documents whose own columns have the names of measures and of the mix."""
    names = ["n_words", "kept", "failure_rate", "base_failed", "domain", "n_tokens", "epoch"]
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(60)), "en", f"src{i % 2}", *(f"{n}{i}" for n in names)) for i in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    for stage in (keep_good_documents, mix_documents):
        found = stage(docs)
        assert found.columns == docs.columns
        assert {tuple(r) for r in found.collect()} <= set(rows) and found.count() > 10
