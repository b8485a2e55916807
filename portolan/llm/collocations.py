"""Phrases whose words occur together more often than their parts would by chance.

Each word opens one window: itself and the four words after it, padded where its piece of text ends.
Only these longest windows are counted. A rollup over their columns sums them up to ever shorter
prefixes, and so gives the frequency of every phrase of one to five words.

Most windows are the only ones of their kind. So words and pairs of words are counted first, then three
words in a row whose pairs are frequent, all by their fingerprints. A window is padded from where it is too
rare for any frequent phrase. Each task adds up its windows before it passes them on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.llm.filters import filter_array, filter_bits, is_marked, marked_cells
from portolan.llm.storage import stored
from portolan.llm.words import FACTOR, LOWER, byte_slices, hash_spans, mix, text_bytes, word_spans

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
WORDS = [f"w{i}" for i in range(1, MAX_WORDS + 1)]
#: In whole numbers of 38 digits, as the products pass 64 bits.
SCORE = (
    "(CAST(1000 * a AS DECIMAL(38, 0)) * CAST(n AS DECIMAL(38, 0)))"
    " div (CAST(l AS DECIMAL(38, 0)) * CAST(r AS DECIMAL(38, 0)))"
)

#: Bytes that end a piece of text, and those that separate words.
ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
SEPARATES = ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))


#: Bits of a fingerprint, and those of them that tell fingerprints of one part from each other.
PRINT_BITS, KEY_BITS = 42, 32
#: Fingerprints, and windows, that a task adds up at a time.
HELD = 1 << 21


class Slice:
    """The words of some texts, in order."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = text_bytes(batch["text"])
        self.data = LOWER[data]
        self.starts, self.ends, bounds = word_spans(data, offsets, SEPARATES)
        languages = batch["lang"].dictionary_encode()
        self.languages = languages.dictionary
        #: For each word, the place of its language, and whether the next word is in the same piece.
        self.lang = np.repeat(languages.indices.to_numpy(), np.diff(bounds))
        ended = np.cumsum(ENDS_PIECE[data], dtype=np.int32)[self.starts]
        self.goes_on = np.zeros(len(self.lang), bool)
        self.goes_on[:-1] = ended[1:] == ended[:-1]
        last = bounds[1:] - 1
        self.goes_on[last[last >= 0]] = False
        names, offsets = text_bytes(self.languages)
        own = hash_spans(names, offsets[:-1], offsets[1:])
        self.words = hash_spans(self.data, self.starts, self.ends)
        if len(self.words):
            self.words ^= own[self.lang]

    def prints(self, at: np.ndarray, length: int) -> np.ndarray:
        """Fingerprints of so many words from each place ``at`` on, and their language."""
        value = self.words[at]
        for i in range(1, length):
            value = mix(value * FACTOR + self.words[at + i])
        return (value >> np.uint64(64 - PRINT_BITS)).view(np.int64)

    def text(self) -> pa.DictionaryArray:
        lengths = self.ends - self.starts
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        letters = self.data[~SEPARATES[self.data]]
        return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()


def frequent(texts: DataFrame, prints: Callable[[Slice], np.ndarray], min_count: int, purpose: str) -> tuple[Broadcast, int]:
    """A filter with the fingerprints that ``prints`` finds so often in the texts, and its size.

    Tasks add up what they find and pass it on in parts, one row for thousands of fingerprints.
    """

    def added_up(held: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(held), return_counts=True)
        parts, first = np.unique(found >> KEY_BITS, return_index=True)
        offsets = pa.py_buffer(np.append(first, len(found)).astype(np.int32) * 4)
        keys, counts = (pa.Array.from_buffers(pa.binary(), len(parts), [None, offsets, pa.py_buffer(x.astype(np.uint32))]) for x in (found, n))
        return pa.RecordBatch.from_arrays([pa.array(parts), keys, counts], ["part", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for part in byte_slices(batch, "text"):
                held.append(prints(Slice(part)))
                if sum(map(len, held)) >= HELD:
                    yield added_up(held)
                    held = []
        if held:
            yield added_up(held)

    def often(table: pa.Table) -> pa.Table:
        keys, counts = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint32) for c in ("keys", "counts"))
        order = np.argsort(keys)
        found, first = np.unique(keys[order], return_index=True)
        n = np.add.reduceat(counts[order].astype(np.int64), first)
        return pa.table({"print": found[n >= min_count].astype(np.int64) + (table["part"][0].as_py() << KEY_BITS)})

    rows = texts.mapInArrow(run, "part long, keys binary, counts binary")
    found = stored(rows.groupBy("part").applyInArrow(often, "print long"), purpose)
    bits = filter_bits(found)
    cells = filter_array(marked_cells(found, F.pmod("print", F.lit(bits))), bits)
    return texts.sparkSession.sparkContext.broadcast(cells), bits


def longest_windows(texts: DataFrame, min_count: int) -> DataFrame:
    """``(lang, w1, ..., w5, n)``: windows with their numbers; a window may have several rows.

    Rare words count as null.
    """

    def short(words: Slice) -> np.ndarray:
        return np.concatenate([words.prints(np.arange(len(words.words)), 1), words.prints(np.flatnonzero(words.goes_on), 2)])

    marks, bits = frequent(texts, short, min_count, "frequent-pairs")

    def pairs(words: Slice) -> np.ndarray:
        """For each word, and some more places, whether it begins a frequent pair."""
        at = np.flatnonzero(words.goes_on)
        leads = np.zeros(len(words.words) + MAX_WORDS, bool)
        leads[at] = is_marked(marks.value, words.prints(at, 2) % bits)
        return leads

    def triples(words: Slice) -> np.ndarray:
        leads = pairs(words)
        return words.prints(np.flatnonzero(leads[:-1] & leads[1:]), 3)

    more_marks, more_bits = frequent(texts, triples, min_count, "frequent-triples")

    def windows(words: Slice) -> tuple[pa.Table, pa.Array]:
        """Numbers of the windows, with words and languages as places in the slice's list; -1 is padding."""
        text, leads = words.text(), pairs(words)
        place = np.append(text.indices.to_numpy(), np.full(MAX_WORDS, -1, np.int32))
        every = np.arange(len(words.words))
        at = np.flatnonzero(leads[:-1] & leads[1:])
        longer = np.zeros(len(leads), bool)
        longer[at] = is_marked(more_marks.value, words.prints(at, 3) % more_bits)
        inside = is_marked(marks.value, words.prints(every, 1) % bits)
        columns = {"lang": words.lang + np.int32(len(text.dictionary))}
        for i, word in enumerate(WORDS):
            if i:
                inside = inside & (leads[every] if i == 1 else longer[every + i - 2])
            columns[word] = np.where(inside, place[every + i], np.int32(-1))
        counted = pa.table(columns).group_by(["lang", *WORDS], use_threads=False).aggregate([([], "count_all")])
        return counted.rename_columns(["lang", *WORDS, "n"]), pa.concat_arrays([text.dictionary, words.languages])

    def added_up(held: list[tuple[pa.Table, pa.Array]]) -> Iterator[pa.RecordBatch]:
        names = pa.concat_arrays([names for _, names in held]).dictionary_encode()
        place, before, tables = np.append(names.indices.to_numpy(), np.int32(-1)), 0, []
        for table, own in held:
            columns = {c: table[c].to_numpy() for c in ("lang", *WORDS)}
            tables.append(pa.table({c: place[np.where(x < 0, -1, x + before)] for c, x in columns.items()} | {"n": table["n"]}))
            before += len(own)
        total = pa.concat_tables(tables).group_by(["lang", *WORDS], use_threads=False).aggregate([("n", "sum")])
        columns = [names.dictionary.take(pa.array(x, mask=x < 0)) for x in (total[c].to_numpy() for c in ("lang", *WORDS))]
        yield from pa.table([*columns, total["n_sum"]], ["lang", *WORDS, "n"]).to_batches(1 << 16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for part in byte_slices(batch, "text"):
                held.append(windows(Slice(part)))
                if sum(len(table) for table, _ in held) >= HELD:
                    yield from added_up(held)
                    held = []
        if held:
            yield from added_up(held)

    return texts.mapInArrow(run, f"lang string, {', '.join(f'{w} string' for w in WORDS)}, n long")


def phrase_counts(texts: DataFrame, min_count: int) -> DataFrame:
    """``(lang, words, n)``: phrases of one to five words that occur so often, and for each language
    all its words with an empty ``words``."""
    windows = longest_windows(texts, min_count).groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
    sums = windows.rollup("lang", *WORDS).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    whole = F.expr(f"shiftleft(1, {MAX_WORDS} - size(words)) - 1 = left_out")  # else it ends in padding
    found = sums.select("lang", F.array_compact(F.array(*WORDS)).alias("words"), "n", "left_out").where(whole)
    return found.where((F.size("words") == 0) | (F.col("n") >= min_count)).drop("left_out")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase has two to five words within a piece of text, which ends at a line's end or at any of
    ``.,;:!?``; A to Z count as a to z. ``a`` is how often it occurs, at least ``min_count`` times, and
    ``n`` the number of words in its language. It is cut in two where that makes the score
    1000 * a * n / (l * r), rounded down, lowest; the parts occur ``l`` and ``r`` times. Phrases that
    occur only within one longer phrase are left out. Null texts count as empty, documents without a
    language have the language ``und``, repeated rows count again, and an empty table has no phrases.
    Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts = stored(phrase_counts(texts, min_count), "phrase-counts")
    totals = counts.where(F.size("words") == 0).select("lang", F.col("n").alias("n"))
    phrases = counts.where(F.size("words") > 0).select("lang", F.concat_ws(" ", "words").alias("phrase"), "words", F.col("n").alias("a"))
    long = phrases.where(F.size("words") > 1)

    def part(start: F.Column | int, length: F.Column) -> F.Column:
        return F.concat_ws(" ", F.slice("words", start, length))

    # What is inside a phrase of the same frequency is also inside one that is a single word longer.
    shorter = F.size("words") - 1
    inner = long.where(shorter > 1).select("lang", F.explode(F.array(part(1, shorter), part(2, shorter))).alias("phrase"), "a")
    own = long.join(inner, ["lang", "phrase", "a"], "left_anti")

    cuts = own.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), shorter)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words")).alias("rest"))
    firsts = phrases.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    rests = phrases.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    cuts = cuts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"]).join(totals, "lang")
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr(SCORE).alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 2000 phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
