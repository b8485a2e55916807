"""Byte-level BPE encoding and decoding with a compiled lexicon of frequent words.

Most running text consists of few words. The most frequent words of the corpus, with the token
ids each of them encodes to, are compiled into a minimal acyclic transducer: words share
prefixes and suffixes, and the sum of the outputs on a word's path is its place in a table of
token ids. The compiled file is sent to every executor once and memory-mapped there, so all
Python workers of a machine share its pages. Words that it lacks are merged by the tokenizer's
rules, so the ids never depend on what the lexicon holds.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.llm.words import byte_slices, spans

LEXICON_WORDS = 100_000
LEXICON_WORD_BYTES = 64
#: Words longer than this are merged one by one, in time that grows little faster than their length.
LONG_WORD = 128
#: Words a task remembers before it starts afresh.
REMEMBERED_WORDS = 200_000
#: Texts that are coded together.
SLICE_ROWS = 1000
NO_RANK = np.int32(2**31 - 1)

#: A space before a visible character always begins a new piece of the split pattern.
WORD_GAP = re.compile(r" (?=[^\s\0])")
#: A space that begins no word, or a NUL, which marks first words.
SPACE_RUN = r" (?:[\s\v\x{1c}-\x{1f}\x{85}\pZ]|\z)|^ |\x{0}"
#: The split pattern of the byte-level tokenizers that this module reads.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def cut(ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """The stretches of 32-bit ids between consecutive bounds."""
    data, bounds = ids.tobytes(), (bounds * 4).tolist()
    return [data[a:b] for a, b in pairwise(bounds)]


class Vocabulary:
    """Merge ranks, token bytes and special tokens of a byte-level BPE ``tokenizer.json``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("a byte-level BPE tokenizer is needed")
        letters, ids = byte_letters(), spec["model"]["vocab"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = [b""] * (1 + max([*ids.values(), *self.specials.values()]))
        for token, i in ids.items():
            self.token_bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.specials.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = np.array([ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int32)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([[ids[a], ids[b]] for a, b in merges], np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)
        self.slots, self.slot_ranks, self.probes = self._table((pairs[:, 0] << 32) | pairs[:, 1])

    @staticmethod
    def _table(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """An open-addressing hash table from pair to rank, filled in rounds."""
        slots, ranks = np.full(1 << 18, -1, np.int64), np.full(1 << 18, NO_RANK, np.int32)
        left, probes = np.arange(len(keys)), 0
        while len(left):
            at = Vocabulary._slot(keys[left], probes)
            free = np.flatnonzero(slots[at] < 0)
            _, first = np.unique(at[free], return_index=True)
            won = free[first]
            slots[at[won]], ranks[at[won]] = keys[left[won]], left[won]
            left, probes = np.delete(left, won), probes + 1
        return slots, ranks, probes

    @staticmethod
    def _slot(keys: np.ndarray, probe: int) -> np.ndarray:
        mixed = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)
        return (mixed.astype(np.int64) + probe) & ((1 << 18) - 1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of token ids; ``NO_RANK`` where they don't merge."""
        keys = ((left.astype(np.int64) << 32) | (right.astype(np.int64) & 0xFFFFFFFF)).ravel()
        at = self._slot(keys, 0)
        found = self.slots[at]
        out = np.where(found == keys, self.slot_ranks[at], NO_RANK)
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        for probe in range(1, self.probes):
            at = self._slot(keys[open_], probe)
            found = self.slots[at]
            hit = found == keys[open_]
            out[open_[hit]] = self.slot_ranks[at[hit]]
            open_ = open_[~hit & (found >= 0)]
        return out.reshape(left.shape)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as bytes: the lowest-ranked, leftmost pair merges first."""
        out: list = [None] * len(pieces)
        order = sorted(range(len(pieces)), key=lambda i: len(pieces[i]))
        start = 0
        while start < len(order):
            longest = max(8, 2 * len(pieces[order[start]]))
            if longest > 2 * LONG_WORD:
                out[order[start]] = self._merge_long(pieces[order[start]])
                start += 1
                continue
            group = []
            while start < len(order) and len(group) < 4096 and len(pieces[order[start]]) <= longest:
                group.append(order[start])
                start += 1
            for i, ids in zip(group, self._merge_group([pieces[i] for i in group]), strict=True):
                out[i] = ids
        return out

    def _merge_group(self, pieces: list[bytes]) -> list[bytes]:
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max()) + 1
        tokens = np.full((len(pieces), width), -1, np.int32)
        tokens[np.arange(width) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.ranks(tokens[:, :-1], tokens[:, 1:])
        places = np.arange(width)
        alive = np.arange(len(pieces))
        while True:
            at = ranks[alive].argmin(1)
            best = ranks[alive, at]
            merging = best < NO_RANK
            alive, at, best = alive[merging], at[merging], best[merging]
            if not len(alive):
                return cut(tokens[places < lengths[:, None]], np.cumsum([0, *lengths]))
            take = np.minimum(places + (places > at[:, None]), width - 1)
            row = np.take_along_axis(tokens[alive], take, 1)
            row[:, -1] = -1
            row[np.arange(len(row)), at] = self.merged[best]
            tokens[alive], lengths[alive] = row, lengths[alive] - 1
            changed = np.take_along_axis(ranks[alive], np.minimum(take[:, :-1], width - 2), 1)
            changed[:, -1] = NO_RANK
            lines = np.arange(len(row))
            changed[lines, at] = self.ranks(row[lines, at], row[lines, at + 1])
            before = np.flatnonzero(at > 0)
            changed[before, at[before] - 1] = self.ranks(row[before, at[before] - 1], row[before, at[before]])
            ranks[alive] = changed

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges with a queue of pairs and a linked list of tokens."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        first = self.ranks(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        queue = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(first) if r < NO_RANK]
        heapq.heapify(queue)
        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            near = [(x, y) for x, y in ((before[i], i), (i, after[i])) if x >= 0 and y < len(ids)]
            found = self.ranks(np.array([ids[x] for x, _ in near]), np.array([ids[y] for _, y in near]))
            for (x, y), r in zip(near, found.tolist(), strict=True):
                if r < NO_RANK:
                    heapq.heappush(queue, (r, x, ids[x], ids[y]))
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids, as bytes, of stretches of text that begin where a piece begins."""
        split = [(w,) if w[1:].isalpha() and w[0] == " " else PIECES.findall(w) for w in words]
        distinct = list(set(chain.from_iterable(split)))
        ids = dict(zip(distinct, self.merge([p.encode() for p in distinct]), strict=True))
        return [b"".join(map(ids.__getitem__, w)) for w in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included; bytes that are no text become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


class Lexicon:
    """A minimal acyclic transducer from words to token ids, in one flat file.

    ``edges`` holds ``state * 256 + byte`` in order, with a target state and an output for each;
    the outputs on a path sum up to the word's rank in byte order, which finds its ids.
    """

    def __init__(self, path: str, parts: dict[str, tuple[int, int]]):
        flat = np.memmap(path, np.int32, "r")
        for name, (start, end) in parts.items():
            setattr(self, name, flat[start:end].view(np.ndarray))

    @staticmethod
    def compile(words: dict[bytes, bytes], path: str) -> dict[str, tuple[int, int]]:
        """Write the automaton of ``words`` to ``path``; returns where its parts lie."""
        known: dict[tuple, int] = {}
        states: list[tuple] = []  # of each state: accepting, words below, edges

        def freeze(node: list) -> int:
            key = (node[0], tuple(node[1]))
            if key not in known:
                known[key] = len(states)
                states.append((node[0], node[0] + sum(states[t][1] for _, t in node[1]), node[1]))
            return known[key]

        ordered = sorted(words)
        path_nodes: list[list] = [[False, []]]  # the nodes of the last word that can still grow
        last = b""
        for word in [*ordered, None]:
            shared = 0 if word is None else len(os.path.commonprefix([last, word]))
            while len(path_nodes) > shared + 1:
                node = path_nodes.pop()
                path_nodes[-1][1].append((last[len(path_nodes) - 1], freeze(node)))
            if word is not None:
                path_nodes += [[False, []] for _ in word[shared:]]
                path_nodes[-1][0] = True
                last = word
        root = freeze(path_nodes[0])
        edges, targets, outputs = [], [], []
        for s, (accepting, _, out) in enumerate(states):
            below = int(accepting)
            for byte, target in out:
                edges.append(s * 256 + byte)
                targets.append(target)
                outputs.append(below)
                below += states[target][1]
        ids = [np.frombuffer(words[w], np.int32) for w in ordered]
        arrays = {
            "edges": edges, "targets": targets, "outputs": outputs, "accepting": [s[0] for s in states], "root": [root],
            "starts": np.cumsum([0, *map(len, ids)]), "ids": np.concatenate([*ids, []]),
        }
        ends = np.cumsum([len(a) for a in arrays.values()])
        np.concatenate([np.asarray(a, np.int32) for a in arrays.values()]).tofile(path)
        return {k: (int(e) - len(a), int(e)) for (k, a), e in zip(arrays.items(), ends, strict=True)}

    def find(self, words: list[bytes]) -> np.ndarray:
        """Each word's rank in the lexicon, or -1; all words walk the automaton side by side."""
        lengths = np.array([len(w) for w in words], np.int64)
        data, starts = np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths
        state, rank = np.full(len(words), self.root[0], np.int32), np.zeros(len(words), np.int32)
        walking = np.flatnonzero(lengths <= LEXICON_WORD_BYTES)
        rank[lengths > LEXICON_WORD_BYTES] = -1
        step = 0
        while len(walking):
            over = lengths[walking] == step
            rank[walking[over & (self.accepting[state[walking]] == 0)]] = -1
            walking = walking[~over]
            keys = state[walking] * 256 + data[starts[walking] + step]
            at = np.minimum(np.searchsorted(self.edges, keys), max(len(self.edges) - 1, 0))
            known = self.edges[at] == keys if len(self.edges) else np.zeros(len(keys), bool)
            rank[walking[~known]] = -1
            walking, at = walking[known], at[known]
            state[walking] = self.targets[at]
            rank[walking] += self.outputs[at]
            step += 1
        return rank


class Encoder:
    """Encodes texts inside a task, remembering the token ids of the words it has met.

    A word is kept without the space before it. One with no space before it is marked by a
    space, and a special token by two: no other word begins with a space.
    """

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.specials = {"  " + s: np.int32(i).tobytes() for s, i in vocabulary.specials.items()}
        self.known = dict(self.specials)
        self.special = re.compile("|".join([*map(re.escape, vocabulary.specials), r"(?!)"]))

    def _words(self, text: str) -> list[str]:
        out, start = [], 0
        for end, special in [*((m.start(), m[0]) for m in self.special.finditer(text)), (len(text), "")]:
            if start < end:
                first, *rest = WORD_GAP.split(text[start:end])
                out += [" " + first, *rest]
            if special:
                out.append("  " + special)
            start = end + len(special)
        return out

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; a null text has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        # In a plain text every space begins a word, so Arrow can split it; a NUL marks its first.
        plain = pc.invert(pc.match_substring_regex(texts, "|".join([SPACE_RUN, *map(re.escape, self.vocabulary.specials)])))
        split = pc.split_pattern(pc.binary_join_element_wise(*(pa.scalar(x, pa.large_string()) if x is not None else texts.filter(plain) for x in ("\0", None, ""))), " ")
        others = [self._words(t) for t in texts.filter(pc.invert(plain)).to_pylist()]
        words = pa.concat_arrays([split.flatten(), pa.array(chain.from_iterable(others), pa.large_string())]).dictionary_encode()
        distinct = [" " + w[1:] if w[:1] == "\0" else w for w in words.dictionary.to_pylist()]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = dict(self.specials)
        self._learn([w for w in distinct if w not in self.known])
        ids = [self.known[w] for w in distinct]

        codes = words.indices.to_numpy()
        sizes = np.array([len(x) // 4 for x in ids], np.int64)
        counts = np.concatenate([pc.list_value_length(split).to_numpy(), [len(w) for w in others]]).astype(np.int64)
        order = np.argsort(np.concatenate([np.flatnonzero(plain), np.flatnonzero(pc.invert(plain))]), kind="stable")
        codes = codes[spans((np.cumsum(counts) - counts)[order], counts[order])]
        tokens = np.frombuffer(b"".join(ids), np.int32)[spans((np.cumsum(sizes) - sizes)[codes], sizes[codes])]
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])[np.concatenate([[0], np.cumsum(counts[order])])]
        return pa.ListArray.from_arrays(ends.astype(np.int32), tokens)

    def _learn(self, new: list[str]) -> None:
        spaced = [w for w in new if w[:1] != " "]
        ranks = self.lexicon.find([w.encode() for w in spaced])
        starts, ids = self.lexicon.starts, memoryview(self.lexicon.ids).cast("B")
        found = ranks >= 0
        spans = zip((starts[ranks[found]] * 4).tolist(), (starts[ranks[found] + 1] * 4).tolist(), strict=True)
        self.known.update(zip(compress(spaced, found), (bytes(ids[a:b]) for a, b in spans), strict=True))
        missing = [*compress(spaced, ~found), *(w for w in new if w[:1] == " ")]
        merged = self.vocabulary.encode_words([w[1:] if w[:1] == " " else " " + w for w in missing])
        self.known.update(zip(missing, merged, strict=True))


def frequent_words(docs: DataFrame, text: str = "text", words: int = LEXICON_WORDS) -> list[str]:
    """The most frequent space-separated words of all texts, ties in order of the word."""
    split = docs.select(F.explode(F.split(F.coalesce(text, F.lit("")), " ")).alias("word"))
    usable = (F.octet_length("word") > 0) & (F.octet_length("word") <= LEXICON_WORD_BYTES)
    counts = split.groupBy("word").count().where(usable & (F.col("count") > 1))
    return [r.word for r in counts.orderBy(F.desc("count"), "word").limit(words).collect()]


def ship_lexicon(spark: SparkSession, vocabulary: Vocabulary, words: list[str]) -> tuple[str, dict]:
    """Compile ``words`` and send the file to every executor; returns its name and parts."""
    words = [w for w in words if not w[:1].isspace()]  # white space joins the space before it
    ids = vocabulary.encode_words([" " + w for w in words])
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), f"lexicon-{uuid.uuid4().hex}")
    parts = Lexicon.compile({w.encode(): i for w, i in zip(words, ids, strict=True)}, path)
    spark.sparkContext.addFile(path)
    return os.path.basename(path), parts


def encode(
    docs: DataFrame,
    tokenizer: str,
    text: str = "text",
    ids: str = "token_ids",
    keep: list[str] | None = None,
    lexicon_words: int = LEXICON_WORDS,
) -> DataFrame:
    """All rows of ``docs`` with the token ids of the whole text in column ``ids``.

    The columns ``keep`` stay, by default all.

    Null and empty texts have no tokens. A column already named ``ids`` is replaced. Strings
    of special tokens in a text become the special token. ``tokenizer`` is the path of a
    byte-level BPE ``tokenizer.json``, read by the calling process only.
    """
    vocabulary = Vocabulary(tokenizer)
    name, parts = ship_lexicon(docs.sparkSession, vocabulary, frequent_words(docs, text, lexicon_words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, Lexicon(SparkFiles.get(name), parts))
        for whole in batches:
            for batch in byte_slices(whole, text):
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), encoder.encode(batch[text])], [*kept, ids])

    kept = [c for c in (docs.columns if keep is None else keep) if c != ids]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(ids, T.ArrayType(T.IntegerType()))])
    return docs.select(*(F.col(f"`{c}`") for c in dict.fromkeys([*kept, text]))).mapInArrow(run, schema)


def decode(docs: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """All rows and columns of ``docs`` with the text of column ``ids`` in column ``text``.

    Special tokens appear as written. Null or empty ids give an empty text; an id that the
    tokenizer lacks is an error. A column already named ``text`` is replaced.
    """
    vocabulary = Vocabulary(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), SLICE_ROWS):
                batch = whole.slice(start, SLICE_ROWS)
                texts = [vocabulary.decode(x.values.to_numpy()) if x.is_valid else "" for x in batch[ids]]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(texts, pa.string())], [*kept, text])

    kept = [c for c in docs.columns if c != text]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(text, T.StringType())])
    return docs.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(run, schema)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; per document the token count and digests of both."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    coded = encode(docs, tokenizer, keep=["doc_id"])
    vocabulary = Vocabulary(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x.values.to_numpy().astype("<u4") for x in batch["token_ids"]]
            hashes = [hashlib.sha256(x).hexdigest() for x in ids]
            decoded = [hashlib.sha256(vocabulary.decode(x).encode()).hexdigest() for x in ids]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(map(len, ids), pa.int64()), *map(pa.array, (hashes, decoded))], NAMES)

    return coded.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


NAMES = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
