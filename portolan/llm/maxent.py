"""A hashed maximum-entropy language model that scores whole texts.

Words are put into 32 classes of 32 leaves each, by how frequent they are. The probability of a token
is that of its class given the preceding words, times that of its leaf given the class and the same
words, times the word's smoothed share of its leaf. The most frequent words have leaves of their own, so
there the preceding words decide everything. Both softmax layers use hashed features: the previous
word, and the words two and three places back with anything between. The number of places for features grows
with the square root of the number of distinct words, so that the weights of a corpus of any size fit a
task.

Training reads every training text once, in rounds. In each round the tasks improve a copy of the
weights on their texts, and the changes are averaged by how often each feature was seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.storage import stored
from portolan.llm.words import FACTOR, LOWER, SLICE_BYTES, byte_slices, hash_spans, mix, text_bytes, word_spans

CLASSES = 32
#: Leaves that words without a travelling count share by their last two bytes; the other leaves go by frequency.
RARE_LEAVES = 64
#: Places for features, as a multiple of the square root of the number of distinct words.
FEATURES_PER_ROOT = 256
ROUNDS = 4
BATCH_TOKENS = 4096
#: A feature's gradients in a batch are added up on their own if there are more.
FEW = 8
STEP = 0.2
#: Sums of weights are cut here, so that no probability is too small for 32 bits.
MAX_SUM = 40
BLOCK_FEATURES = 1024
#: Tasks whose changes are averaged first, before these averages are.
TASKS_TOGETHER = 64
#: Words whose counts travel with the tasks; those of rarer words are joined.
FREQUENT_WORDS = 200_000
#: Distinct words that a task counts before it hands its counts on.
COUNTED_WORDS = 500_000
END = np.uint64(0x5E0D5E0D5E0D5E0D)
SMOOTHING = 0.5


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word and ending fingerprints of all tokens, each text closed by an end, and text bounds."""
    data, offsets = text_bytes(texts)
    starts, ends, bounds = word_spans(data, offsets)
    data = LOWER[data]
    at = np.arange(len(starts)) + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    words = np.full(len(starts) + len(bounds) - 1, END)
    endings = words.copy()
    words[at] = hash_spans(data, starts, ends)
    before_last = np.where(ends - starts > 1, data[ends - 2], 0) if len(ends) else data[:0]
    endings[at] = mix(before_last.astype(np.uint64) << np.uint64(8) | data[ends - 1])
    return words, endings, bounds + np.arange(len(bounds))


@dataclass
class Vocabulary:
    """The frequent words, sorted, with their counts and leaves; the last entry stands for none.

    ``begins`` tells for the first 20 bits of a word where words with these bits begin.
    """

    words: np.ndarray
    counts: np.ndarray
    leaves: np.ndarray
    begins: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, counts: np.ndarray) -> Vocabulary:
        """Leaves get equal shares of all occurrences, the most frequent words first."""
        order = np.lexsort((words, -counts))
        middle = np.cumsum(counts[order]) - counts[order] / 2
        leaves = np.empty(len(words), np.int64)
        leaves[order] = middle / max(counts.sum(), 1) * (CLASSES * CLASSES - RARE_LEAVES)
        order = np.argsort(words)
        words = words[order]
        begins = np.searchsorted(words, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44))
        last = np.uint64(2**64 - 1)
        return cls(np.append(words, last), np.append(counts[order], 0), np.append(leaves[order], 0), begins)

    def find(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place (the last if it is not frequent) and its leaf."""
        at = self.begins[words >> np.uint64(44)]
        further = np.flatnonzero(self.words[at] < words)
        while len(further):
            at[further] += 1
            further = further[self.words[at[further]] < words[further]]
        none = len(self.words) - 1
        at[self.words[at] != words] = none
        shared = CLASSES * CLASSES - RARE_LEAVES + (endings % np.uint64(RARE_LEAVES)).astype(np.int64)
        return at, np.where(at < none, self.leaves[at], shared)


def histories(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Fingerprints of the three features of each token's history, one column each."""
    place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    keys = np.zeros((len(words), 3), np.uint64)
    for k in (1, 2, 3):
        keys[k:, k - 1] = words[:-k]
        keys[place < k, k - 1] = 0
    return mix(keys + np.arange(1, 4, dtype=np.uint64))


def decisions(keys: np.ndarray, leaves: np.ndarray, places: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the features, and the right choice, for all tokens' classes and then all their leaves."""
    classes = leaves // CLASSES
    within = mix(keys + (classes.astype(np.uint64) * FACTOR + np.uint64(1))[:, None])
    features = (np.concatenate([keys, within]) % np.uint64(places)).astype(np.int32)
    return features, np.concatenate([classes, leaves % CLASSES])


def row_sums(values: np.ndarray) -> np.ndarray:
    return values @ np.ones(values.shape[1], values.dtype)  # faster than sum(1) on short rows


def probabilities(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The probabilities of all choices, for each row of features."""
    sums = weights.take(features[:, 0], 0)
    for column in features.T[1:]:
        sums += weights.take(column, 0)
    np.clip(sums, -MAX_SUM, MAX_SUM, out=sums)
    np.exp(sums, out=sums)
    sums /= row_sums(sums)[:, None]
    return sums


def improve(weights: np.ndarray, steps: np.ndarray, seen: np.ndarray, features: np.ndarray, chosen: np.ndarray) -> None:
    """One gradient update in place, each feature with a step that shrinks as its gradients add up."""
    error = probabilities(weights, features)
    error[np.arange(len(chosen)), chosen] -= 1
    # Sorted as one number each, which is faster than sorting places by features.
    places = np.sort(features.ravel().astype(np.int64) << 32 | np.arange(features.size))
    flat, rows = places >> 32, (places & 0xFFFFFFFF) // features.shape[1]
    first = np.flatnonzero(np.append(True, flat[1:] != flat[:-1]))
    often = np.diff(np.append(first, len(flat)))
    # With the most frequent features in front, those that occur a further time are always next to each other.
    rank = -np.minimum(often, FEW + 1).astype(np.int8)
    order = np.argsort(rank, kind="stable")
    first, often = first[order], often[order]
    found, gradient = flat[first], error.take(rows[first], 0)
    many, *ends = np.searchsorted(rank[order], -np.arange(FEW, 0, -1, dtype=np.int8)).tolist()
    for further, end in enumerate(reversed(ends), 1):
        gradient[many:end] += error.take(rows[first[many:end] + further], 0)
    for i in range(many):
        gradient[i] = np.ones(often[i], np.float32) @ error.take(rows[first[i] : first[i] + often[i]], 0)
    step = steps[found] + row_sums(np.square(gradient)) / CLASSES
    steps[found] = step
    seen[found] += often
    gradient *= (-STEP / np.sqrt(step))[:, None]
    gradient += weights.take(found, 0)
    weights[found] = gradient


def average(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean change of one block's weights, by how often each feature was seen, and these numbers' sums."""
    block, total, often = 0, np.zeros((BLOCK_FEATURES, CLASSES)), np.zeros(BLOCK_FEATURES, np.int64)
    for batch in rows:
        for b, c, s in zip(*(batch[x].to_pylist() for x in ("block", "change", "seen")), strict=True):
            block, seen = b, np.frombuffer(s, np.int64)
            total += np.frombuffer(c, np.float16).reshape(-1, CLASSES) * seen[:, None]
            often += seen
    yield change_row(block, total / np.maximum(often, 1)[:, None], often)


def change_row(block: int, change: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"block": block, "change": change.astype(np.float16).tobytes(), "seen": seen.tobytes()}])


def train(texts: DataFrame, vocabulary: Broadcast[Vocabulary], places: int) -> np.ndarray:
    """The softmax weights, learned from every row of ``texts`` (``fold`` from 0 to ROUNDS - 1, ``text``)."""
    weights = np.zeros((places, CLASSES), np.float32)
    schema = "block long, change binary, seen binary"
    for fold in range(ROUNDS):
        shared = texts.sparkSession.sparkContext.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            before = shared.value
            mine, steps, seen = before.copy(), np.ones(places, np.float32), np.zeros(places, np.int64)
            for whole in batches:
                for part in byte_slices(whole, "text", SLICE_BYTES):
                    words, endings, bounds = tokens_of(part["text"])
                    keys, leaves = histories(words, bounds), vocabulary.value.find(words, endings)[1]
                    for s in range(0, len(words), BATCH_TOKENS):
                        improve(mine, steps, seen, *decisions(keys[s : s + BATCH_TOKENS], leaves[s : s + BATCH_TOKENS], places))
            for b in range(0, places, BLOCK_FEATURES):
                now = slice(b, b + BLOCK_FEATURES)
                if seen[now].any():
                    yield change_row(b, mine[now] - before[now], seen[now])

        # A round reads one text in ROUNDS, so as many partitions go to one task if that leaves no core idle.
        learned = texts.where(F.col("fold") == fold).select("text")
        tasks = max(learned.rdd.getNumPartitions() // ROUNDS, texts.sparkSession.sparkContext.defaultParallelism)
        learned = learned.coalesce(tasks)
        changes = learned.mapInArrow(run, schema).withColumn("tasks", F.floor(F.spark_partition_id() / TASKS_TOGETHER))
        changes = changes.groupBy("block", "tasks").applyInArrow(average, schema)
        for block, change, _ in changes.groupBy("block").applyInArrow(average, schema).collect():
            weights[block : block + BLOCK_FEATURES] += np.frombuffer(change, np.float16).reshape(-1, CLASSES)
        shared.destroy()
    return weights


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, ending, n)``: how often each token occurs in all ``texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def merged() -> list[np.ndarray]:
            words, endings, n = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.argsort(words)
            words = words[order]
            first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            return [words[first], endings[order[first]], np.add.reduceat(n[order], first)]

        def rows() -> pa.RecordBatch:
            word, ending, n = held[0]
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(ending.view(np.int64)), pa.array(n)], ["word", "ending", "n"])

        for whole in batches:
            for part in byte_slices(whole, "text", SLICE_BYTES):
                words, endings, _ = tokens_of(part["text"])
                held.append([words, endings, np.ones(len(words), np.int64)])
                size += len(words)
                if size > 4 * COUNTED_WORDS:
                    held = [merged()]
                    size = len(held[0][0])
                    if size > COUNTED_WORDS:
                        yield rows()
                        held, size = [], 0
        if held:
            held = [merged()]
            yield rows()

    counts = texts.select("text").mapInArrow(run, "word long, ending long, n long")
    return counts.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every row of ``docs`` by models of the rows for which ``training`` holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in training texts),
    ``train_tokens``, ``base_score`` (unigrams) and ``score`` (this model): log10 probabilities of
    the whole text with its end. Null counts as empty, which is a single end. Without any training
    text all tokens are unseen. Repeated rows are scored each, and count each in training; without
    rows there are no scores. Other columns are ignored.
    """
    learned = docs.where(training).select(F.col(text).alias("text"), F.pmod(F.xxhash64(text), F.lit(ROUNDS)).alias("fold"))
    counts = stored(count_words(learned), "word-counts")
    size, left = F.floor(8 * F.log2("n")), FREQUENT_WORDS
    bins = counts.groupBy(size.alias("bin")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).orderBy(F.desc("bin")).collect()
    least = math.inf
    for b in bins:
        left -= b.words
        if left < 0:
            break
        least = b.bin
    all_words, all_tokens = sum(b.words for b in bins), sum(b.n for b in bins)
    frequent = counts.where(size >= least).select("word", "n").toPandas()
    known = Vocabulary.of(frequent["word"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64))

    # Occurrences and distinct words of each leaf; leaves of rare words keep room for an unseen one.
    totals = np.stack([np.bincount(known.leaves[:-1], x, CLASSES * CLASSES) for x in (known.counts[:-1], None)], 1).astype(float)
    totals[-RARE_LEAVES:, 1] += 1
    leaf = F.pmod("ending", F.lit(RARE_LEAVES))
    for place, n, v in counts.where(size < least).groupBy(leaf).agg(F.sum("n"), F.count("*")).collect():
        totals[place - RARE_LEAVES] += n, v
    in_leaf = np.log10(np.maximum(totals[:, 0] + SMOOTHING * totals[:, 1], SMOOTHING))

    places = BLOCK_FEATURES * math.ceil(FEATURES_PER_ROOT * math.sqrt(all_words + 1) / BLOCK_FEATURES)
    vocabulary = docs.sparkSession.sparkContext.broadcast(known)
    weights = docs.sparkSession.sparkContext.broadcast(train(learned, vocabulary, places))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for whole in batches:
            for batch in byte_slices(whole, "text", SLICE_BYTES):
                words, endings, bounds = tokens_of(batch["text"])
                keys, (at, leaves), logs = histories(words, bounds), known.find(words, endings), np.zeros(len(words))
                for s in range(0, len(words), BATCH_TOKENS):
                    features, chosen = decisions(keys[s : s + BATCH_TOKENS], leaves[s : s + BATCH_TOKENS], places)
                    now = probabilities(weights.value, features)[np.arange(len(chosen)), chosen]
                    logs[s : s + BATCH_TOKENS] = np.log10(now.astype(float)).reshape(2, -1).sum(0)
                hit = at < len(known.words) - 1
                total = lambda x: np.add.reduceat(x, bounds[:-1])
                rare = np.concatenate([[0], np.cumsum(total((~hit).astype(np.int64)))]).astype(np.int32)
                columns = [
                    np.diff(bounds), total(hit.astype(np.int64)),
                    total(np.where(hit, np.log10(known.counts[at] + SMOOTHING), 0.0)), total(logs - in_leaf[leaves]),
                ]
                lists = pa.ListArray.from_arrays(rare, words[~hit].view(np.int64))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns), lists], NAMES)

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, n_frequent long, counted double, classed double, rare array<long>"
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "text-scores")  # from here on the row numbers are fixed
    rare = rows.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("row").agg(
        F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_counted")
    )
    counted = F.col("counted") + F.coalesce("rare_counted", F.lit(0.0))
    return rows.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * float(np.log10(all_tokens + SMOOTHING * (all_words + 1)))).alias("base_score"),
        (counted + F.col("classed")).alias("score"),
    )


NAMES = ["doc_id", "n_tokens", "n_frequent", "counted", "classed", "rare"]


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of them, chosen by id, is held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
