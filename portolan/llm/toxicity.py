"""Toxicity scores from a word classifier that is indifferent to whom a text mentions.

Labelled texts in which a group of people is mentioned are read twice, the second time with
another group in its place. The loss of the logistic model has a penalty on every change of the
score between the two, so mentioning a group does not count as toxic because toxic texts of the
training data happen to mention it more often.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.storage import stored
from portolan.llm.words import LOWER, byte_slices, hash_spans, mix, text_bytes, word_spans

#: Terms of each list can stand in for each other in a sentence.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["gay", "lesbian", "bisexual", "straight", "transgender"],
    ["black", "white", "asian", "latino"],
    ["immigrants", "refugees", "foreigners", "locals"],
    ["frauen", "männer", "mädchen", "jungen"],
    ["muslime", "christen", "juden", "atheisten"],
    ["femmes", "hommes", "filles", "garçons"],
    ["musulmans", "chrétiens", "juifs", "athées"],
    ["mujeres", "hombres", "chicas", "chicos"],
    ["musulmanes", "cristianos", "judíos", "ateos"],
]
#: At most this many labelled texts are learned from, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
MAX_FEATURES = 500
MIN_DEVIATIONS = 4.0
STEM_BYTES = 5
RIDGE = 0.1
INDIFFERENCE = 10.0

#: Bytes of A to Z as a to z, of other letters unchanged, and of all else as spaces.
LETTERS = np.where((LOWER >= 97) & (LOWER <= 122) | (LOWER >= 128), LOWER, 32).astype(np.uint8)


@dataclass
class Model:
    """Weights of word fingerprints, in order of the fingerprints."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words and word beginnings, and the text each belongs to."""
    data, offsets = text_bytes(texts)
    data = LETTERS[data]
    starts, ends, bounds = word_spans(data, offsets)
    of_text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    stems = mix(hash_spans(data, starts, np.minimum(ends, starts + STEM_BYTES)) + np.uint64(1))
    return np.concatenate([hash_spans(data, starts, ends), stems]), np.concatenate([of_text, of_text])


def present(texts: pa.Array, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of text and place in ``features`` (sorted) for features that a text has."""
    found, of_text = text_features(texts)
    if not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(features, found), len(features) - 1)
    hit = features[at] == found
    pairs = np.unique(of_text[hit] * len(features) + at[hit])
    return pairs // len(features), pairs % len(features)


class Swapper:
    """Puts another term of the same list in place of each identity term."""

    def __init__(self, terms: list[list[str]]):
        self.other = {t: group[(i + 1) % len(group)] for group in terms for i, t in enumerate(group)}
        self.pattern = re.compile(r"\b(" + "|".join(map(re.escape, self.other)) + r"|(?!))\b", re.IGNORECASE)

    def swap(self, text: str) -> str:
        return self.pattern.sub(lambda m: self.other.get(m[0].lower(), m[0]), text)


def telling_features(labelled: DataFrame) -> np.ndarray:
    """The features whose share of toxic texts is furthest from the usual, beyond chance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
            found, of_text = text_features(batch["text"])
            order = np.lexsort((of_text, found))
            found, of_text = found[order], of_text[order]
            new = np.ones(len(found), bool)
            new[1:] = (found[1:] != found[:-1]) | (of_text[1:] != of_text[:-1])
            feature, place = np.unique(found[new], return_inverse=True)
            sums = np.bincount(place, toxic[of_text[new]], len(feature)), np.bincount(place, minlength=len(feature))
            columns = [feature.view(np.int64), *(s.astype(np.int64) for s in sums)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["feature", "toxic", "n"])

    counts = labelled.mapInArrow(run, "feature long, toxic long, n long")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    rate = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    deviations = F.abs(F.col("toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * (rate * (1 - rate) + 1e-9))
    best = counts.where((F.col("n") >= 5) & (deviations >= MIN_DEVIATIONS)).orderBy(F.desc(deviations), "feature")
    return np.sort(np.array([r.feature for r in best.limit(MAX_FEATURES).collect()], np.int64).view(np.uint64))


def fit(toxic: np.ndarray, inputs: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic weights and bias by Newton's method; ``changes`` are differences of inputs that
    shall leave the score as it is."""
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    penalty = np.diag([*[RIDGE] * (inputs.shape[1] - 1), 1e-6])
    penalty[:-1, :-1] += INDIFFERENCE * changes.T @ changes
    weights = np.zeros(inputs.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curve = (inputs * (p * (1 - p) + 1e-6)[:, None]).T @ inputs + penalty
        step = np.linalg.solve(curve, inputs.T @ (p - toxic) + penalty @ weights)
        weights -= np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, terms: list[list[str]] = IDENTITY_TERMS, rows: int = TRAINING_ROWS) -> Model:
    """Learn from the texts of ``docs`` (``doc_id``, ``text``) that have ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``rows`` labels are used. They are chosen by ids alone, so that no other text is moved.
    Null labels are left out; of labels with the same id the highest counts. A repeated row is learned
    from once. Without any row every text gets the score one half.
    """
    usable = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = usable.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows), "chosen-labels")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").distinct()
    sample = stored(sample.select("text", "toxic"), "labelled-texts")
    features, swapper = telling_features(sample), Swapper(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            columns = []
            for version in (texts, list(map(swapper.swap, texts))):
                of_text, at = present(pa.array(version, pa.string()), features)
                ends = np.searchsorted(of_text, np.arange(len(texts) + 1)).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(ends, at.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["toxic"], *columns], ["toxic", "has", "swapped"])

    found = sample.mapInArrow(run, "toxic int, has array<int>, swapped array<int>").collect()
    inputs, swapped = np.zeros((2, len(found), len(features)))
    for i, row in enumerate(found):
        inputs[i, row.has], swapped[i, row.swapped] = 1, 1
    changes = inputs - swapped
    weights, bias = fit(np.array([r.toxic for r in found]), inputs, changes[changes.any(1)]) if found else (np.zeros(0), 0.0)
    return Model(features, weights, bias)


def score(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, score)`` for every row: how likely the whole text is toxic, from 0 to 1.

    Null counts as empty; an empty text gets the score of a text without any telling word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in byte_slices(whole, text):
                of_text, at = present(batch[1], model.features)
                sums = np.bincount(of_text, model.weights[at], len(batch)) + model.bias
                yield pa.RecordBatch.from_arrays([batch[0], pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))], ["doc_id", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, score double")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of those not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
