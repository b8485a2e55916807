"""Words of whole Arrow text columns as 64-bit fingerprints, computed with numpy.

A word is a run of bytes other than space and the ASCII controls tab to carriage return.
Texts are read straight from the Arrow buffer and hashed in slices of a quarter of a megabyte, so the
memory needed beside the texts does not depend on how long a single text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
#: Texts that a task works on at a time, whatever the size of the batches it gets.
SLICE_ROWS = 200
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 2**64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of all elements of the stretches that begin at ``starts``, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def byte_slices(batch: pa.RecordBatch, text: str, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in slices with at most so many bytes of text, or with a single row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        end = max(int(np.searchsorted(ends, before + most, "right")), start + 1)
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last-plus-one byte of each word, and for each text the number of words before it.

    ``between`` says for each of the 256 bytes whether it separates words.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge[[0, -1]] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each byte span; equal spans have equal fingerprints. ``starts`` ascend.

    A span's bytes are weighted with the powers of an odd number and added up, as the difference of two
    running sums. Dividing by the power at its start makes the result independent of its place.
    """
    out = np.empty(len(starts), np.uint64)
    if not len(starts):
        return out
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(starts[0], starts[-1] + 1, SLICE_BYTES)), len(starts)))
    tops = np.maximum.reduceat(ends, cuts[:-1])
    longest = int((tops - starts[cuts[:-1]]).max())
    powers, inverses = (np.multiply.accumulate(np.append(np.uint64(1), np.full(longest, f))) for f in (FACTOR, INVERSE))
    for a, b, top in zip(cuts[:-1], cuts[1:], tops, strict=True):
        zero = starts[a]
        sums = np.zeros(top - zero + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data[zero:top]] * powers[: top - zero], out=sums[1:])
        first = starts[a:b] - zero
        out[a:b] = (sums[ends[a:b] - zero] - sums[first]) * inverses[first]
    return mix(out + (ends - starts).astype(np.uint64))


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words, and for each text (plus one at the end) where its words begin.

    With ``lower`` the letters A to Z count as a to z.
    """
    data, offsets = text_bytes(texts)
    starts, ends, bounds = word_spans(data, offsets)
    return hash_spans(LOWER[data] if lower else data, starts, ends), bounds
