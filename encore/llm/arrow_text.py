"""Vectorised word and shingle hashing over Arrow string batches.

Hashes are computed for all texts of a slice at once: each word is a
polynomial over a random table of byte values (modulo 2**64) followed by a
mixing step, so equal words have equal hashes and different words collide
with a probability of about 2**-64. Slices bound the memory a task needs
whatever the size of an Arrow batch; only a single text larger than a slice
is held whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 500_000
# Upper bounds of the batches that Spark sends to tasks that read texts.
BATCH_BYTES, BATCH_ROWS = 8_000_000, 2_000

BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def in_small_batches(df: DataFrame) -> DataFrame:
    """Return ``df`` after lowering the session's Arrow batch size.

    Texts vary from a word to megabytes, and Spark's default batches would
    take more memory than the work on them.
    """
    conf = df.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch",
             min(BATCH_ROWS, int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) or BATCH_ROWS))
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scramble of 64-bit values; each seed gives another order."""
    x = values + np.uint64((int(seed) * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    size = 0

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > cls.size:
            cls.size = max(n, 2 * cls.size)
            cls.up, cls.down = _powers(_BASE, cls.size), _powers(_BASE_INVERSE, cls.size)
        return cls.up, cls.down


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string array into runs of rows of at most ``limit`` bytes.

    Yields (first row, bytes, offsets): ``offsets`` has one entry more than
    the run has rows and indexes ``bytes``. A NULL counts as an empty text.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash the white-space separated words of each text, A-Z lower-cased.

    Returns (hash per word, index of the first word per text plus the end).
    """
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lower = data | (((data >= 65) & (data <= 90)).view(np.uint8) << 5)
    word = (data != 32) & ((data < 9) | (data > 13))
    first = word.copy()
    first[1:] &= ~word[:-1]
    starts_of_texts = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[starts_of_texts] = word[starts_of_texts]
    last = word.copy()
    last[:-1] &= ~word[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    up, down = Powers.upto(len(data))
    sums = np.cumsum(BYTE_VALUES[lower] * up[:len(data)])
    sums_before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = mix((sums[ends] - sums_before) * down[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The distinct ``width``-word shingles of each text, as sorted hashes.

    A text with fewer words has its whole word sequence as one shingle, one
    without words an empty set.
    """
    words, firsts = hash_words(data, offsets)
    rolling = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolling = mix(rolling + words[k:len(words) - width + 1 + k], k + 1) if len(rolling) else rolling
    for a, b in zip(firsts[:-1], firsts[1:]):
        if b - a >= width:
            yield np.unique(rolling[a:b - width + 1])
        elif b > a:
            short = np.zeros(1, np.uint64)
            for k in range(a, b):
                short = mix(short + words[k:k + 1], b - a + 100)
            yield short
        else:
            yield np.zeros(0, np.uint64)
