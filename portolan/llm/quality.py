"""Host-level quality rules: documents are judged together with the host they come from.

Every document is measured by simple rules. Failures are counted per host, and each host's
failure rate is shrunk towards a beta prior fitted to all hosts, so that a host with few pages
is not condemned for one of them. The rate goes back to the documents: on a host that fails more
than others, the limits for symbols and repeated lines are tighter, and on a better one wider.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.llm.storage import stored
from portolan.llm.words import byte_slices, hash_spans, mix, text_bytes, word_spans

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Limits on an ordinary host; others have them multiplied by their leniency.
MAX_SYMBOL_SHARE = 0.1
MAX_DUP_LINES = 2
#: A host fails if even the lower bound of its shrunk failure rate lies above this.
MAX_HOST_FAILURE_RATE = 0.5
BOUND_DEVIATIONS = 2.0
#: However good its host, a document over this many times a limit is dropped.
MAX_LENIENCY = 2.0


def repeats(values: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more in their text, and which of them have occurred before."""
    order = np.lexsort((values, texts))
    same = (values[order][1:] == values[order][:-1]) & (texts[order][1:] == texts[order][:-1])
    later = np.zeros(len(values), bool)
    later[order[1:]] = same
    found = later.copy()
    found[order[:-1]] |= same
    return found, later


def measure_texts(texts: pa.Array) -> list[np.ndarray]:
    """``MEASURES`` of each text, in that order; null counts as empty."""
    data, offsets = text_bytes(texts)
    n = len(offsets) - 1
    starts, ends, bounds = word_spans(data, offsets)
    counts = np.diff(bounds)
    of_word = np.repeat(np.arange(n), counts)
    if not len(starts):
        return [np.zeros(n, np.int64)] * len(MEASURES)

    def total(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    chars = total(inside & ((data & 0xC0) != 0x80))  # a code point has one byte that continues no other

    # Windows of three words; a window needs all its words in one text.
    words = hash_spans(data, starts, ends)
    repeated = np.zeros(len(words), bool)
    if len(words) > 2:
        windows = mix(mix(words[:-2]) + words[1:-1]) + words[2:]
        whole = np.flatnonzero(of_word[:-2] == of_word[2:])
        found = whole[repeats(windows[whole], of_word[whole])[0]]
        for k in range(3):
            repeated[found + k] = True

    # Lines with a word, compared byte by byte through their fingerprints.
    breaks = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    breaks = breaks[breaks < len(data)]
    line_ends = np.append(breaks[1:], len(data))
    line_ends = line_ends - (data[line_ends - 1] == 10)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, breaks)
    breaks, line_ends = breaks[has_word], line_ends[has_word]
    of_line = np.searchsorted(offsets, breaks, "right") - 1
    again = repeats(hash_spans(data, breaks, line_ends), of_line)[1] if len(breaks) else np.zeros(0, bool)
    return [
        counts,
        chars,
        total(SYMBOLS[data]),
        np.bincount(of_line[again], minlength=n),
        np.bincount(of_word[repeated], minlength=n),
    ]


def with_measures(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) with the ``MEASURES`` of each whole text.

    Columns that already have the measures' names are replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in MEASURES]
    read = list(dict.fromkeys([*kept, text]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in byte_slices(whole, text):
                found = [pa.array(np.asarray(x, np.int64)) for x in measure_texts(batch[text])]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *found], [*kept, *MEASURES])

    schema = T.StructType([*(docs.schema[c] for c in kept), *(T.StructField(m, T.LongType()) for m in MEASURES)])
    return docs.select(*read).mapInArrow(run, schema)


def fails_base() -> Column:
    """Too short, or mostly made of repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def fails_any(leniency: Column | None = None) -> Column:
    """A base rule, too many symbols, or too many repeated lines, the last two by ``leniency`` (1 by default)."""
    leniency = F.lit(1.0) if leniency is None else leniency
    symbols = F.col("n_symbols") > MAX_SYMBOL_SHARE * leniency * F.col("word_chars")
    return fails_base() | symbols | (F.col("n_dup_lines") > MAX_DUP_LINES * leniency)


def host_verdicts(measured: DataFrame, host: str) -> DataFrame:
    """``(host, n_docs, failure_rate, host_failed, leniency)`` for each host.

    The beta prior has the mean and spread of all hosts' failure rates (method of moments,
    hosts weighted by their documents); with a single host, or with hosts that all fail alike,
    the prior is as strong as a host's documents are on average.

    The leniency is the usual failure rate over the host's own, of which the value within its bounds
    is taken that lies nearest to the usual one: it is 1 unless the host clearly differs. Where most
    documents fail, the largest rate that a host may have counts as usual.
    """
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n_docs"), F.count_if(fails_any()).alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_docs")
    moments = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        (F.sum(rate * rate * F.col("n_docs")) / F.sum("n_docs")).alias("square"),
        F.avg("n_docs").alias("typical"),
    )
    spread = F.greatest(F.col("square") - F.col("mean") ** 2, F.lit(0.0))
    strength = F.least(F.try_divide(F.col("mean") * (1 - F.col("mean")), spread) - 1, F.col("typical"))
    prior = moments.select("mean", F.greatest(F.coalesce(strength, "typical"), F.lit(1.0)).alias("strength"))
    weight = F.col("n_docs") + F.col("strength")
    shrunk = (F.col("n_failed") + F.col("mean") * F.col("strength")) / weight
    deviation = F.sqrt(F.col("failure_rate") * (1 - F.col("failure_rate")) / (weight + 1))
    lower, upper = (F.col("failure_rate") + x * BOUND_DEVIATIONS * deviation for x in (-1, 1))
    usual = F.least("mean", F.lit(MAX_HOST_FAILURE_RATE))
    leniency = F.coalesce(F.try_divide(usual, F.greatest(lower, F.least(upper, usual))), F.lit(1.0))
    return (
        hosts.join(F.broadcast(prior))  # one row
        .withColumn("failure_rate", shrunk)
        .withColumn("host_failed", lower > MAX_HOST_FAILURE_RATE)
        .withColumn("leniency", F.least(leniency, F.lit(MAX_LENIENCY)))
        .select("host", "n_docs", "failure_rate", "host_failed", "leniency")
    )


def judge(measured: DataFrame, verdicts: DataFrame, host: str) -> DataFrame:
    """Measured documents with ``base_failed``, their host's ``failure_rate`` and ``kept``.

    A null host is a host of its own. A document is kept unless it breaks a rule, by the limits
    that hold for its host. Columns that already have these names are replaced.
    """
    hosts = verdicts.select(F.col("host").alias("_host"), "failure_rate", F.col("leniency").alias("_leniency"))
    rows = measured.drop("failure_rate", "base_failed", "kept")
    return (
        rows.join(hosts, rows[host].eqNullSafe(hosts["_host"]), "left")
        .withColumn("base_failed", fails_base())
        .withColumn("kept", ~fails_any(F.col("_leniency")))
        .drop("_host", "_leniency")
    )


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and the verdict of every document, hosts being the documents' sources."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    measured = stored(with_measures(docs, keep=["doc_id", "source"]), "quality-measures")
    verdicts = stored(host_verdicts(measured, "source"), "host-verdicts")
    return judge(measured, verdicts, "source").select(
        "doc_id", *MEASURES, "base_failed", "kept", "source", "failure_rate"
    )


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that the quality rules keep, with all their columns.

    The texts are measured twice, for the hosts and for the documents, so that they are never
    stored in between. The hosts' verdicts are stored: by their size on disk Spark decides whether
    to broadcast them, and then no text is shuffled. Null and empty texts have too few words, rows that
    repeat are judged alike, and columns may have any names besides the text's and the host's.
    """
    own = docs.toDF(*(f"_own_{c}" for c in docs.columns))  # else a measure could have the name of a column
    text, host = "_own_text", f"_own_{host}"
    verdicts = stored(host_verdicts(with_measures(own, text, keep=[host]), host), "host-verdicts")
    return judge(with_measures(own, text), verdicts, host).where("kept").select(*own.columns).toDF(*docs.columns)
