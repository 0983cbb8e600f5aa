"""Packing tokenised documents into training sequences of fixed length.

Placement follows the sum-of-squares rule for online bin packing. An array
holds, for every fill level, how many partly filled sequences stand at it.
Each document goes to the level (or a new sequence) that makes the sum of the
squared counts smallest, which keeps all levels available for later sizes.

Every task packs the documents it reads, so there is no shuffle and the work
is spread as the input is. Only the last sequence of a task is padded.
"""

from __future__ import annotations

import string
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm.arrow_text import in_small_batches, text_slices

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Words whose tokens a task remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 300_000
_PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


# Byte-level vocabularies write each byte as one printable character: itself
# where it is printable Latin-1, else the next free character from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARACTERS = {byte: 256 + k for k, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}
_PUNCTUATION = string.punctuation
_PROBES = ["word", "Word,", "\u00c9t\u00e9.", "ungew\u00f6hnlich!!", "x$$$", "it'"]


class WordTokens(dict):
    """Token ids of words, remembered as little-endian 32-bit integers.

    Serves tokenizers that never join text across white space: the ids of a
    text are then those of its words in a row. A word of letters, with or
    without punctuation after it, goes straight to the merge table, provided
    that this gives the tokenizer's own ids on a few probes; other words take
    the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.end = np.array([end_id], "<u4").tobytes()
        self.direct = all(self._letters(x.rstrip(_PUNCTUATION)) + self._whole(x[len(x.rstrip(_PUNCTUATION)):])
                          == self._whole(x) for x in _PROBES)

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return array("I", [x.id for x in self.tokenizer.model.tokenize(word)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if self.direct and word.isalpha() and (word.isascii() or self._plain(word)):
            ids = self._letters(word)
        elif self.direct and (core := word.rstrip(_PUNCTUATION)) != word and core.isalpha() and self._plain(core):
            ids = self[core] + self[word[len(core):]]
        else:
            ids = self._whole(word)
        self[word] = ids
        return ids

    @staticmethod
    def _plain(word: str) -> bool:
        """Whether lower-casing letter by letter is all that normalising does.

        Not so for decomposed accents and for the capital sigma and dotted I.
        """
        return word.isascii() or (is_normalized("NFC", word) and "\u03a3" not in word and "\u0130" not in word)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, followed by the end id."""
        for text in texts:
            if len(self) > REMEMBERED_WORDS:
                self.clear()
            words = text.replace("\n", " ").split(" ")
            yield np.frombuffer(b"".join([*map(self.__getitem__, words), self.end]), "<u4")


class SequencePacker:
    """Places documents into sequences of ``capacity`` tokens."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next = capacity, first_sequence
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: dict[int, list[list]] = {}  # fill level: the sequences at it, each a list of pieces

    def add(self, doc_id, ids: np.ndarray) -> Iterator[tuple]:
        """Place one document; yields the pieces of sequences that are now full."""
        start = 0
        while len(ids) - start >= self.capacity:
            yield from self._close([(doc_id, start, ids[start:start + self.capacity], len(ids))])
            start += self.capacity
        size = len(ids) - start
        if not size:
            return
        # Change of the sum of squares if the piece starts at each fill level.
        after = self.counts[size:].copy()
        after[-1] = -1  # a full sequence leaves the array
        change = after - self.counts[:self.capacity - size + 1]
        change[0] = after[0] + 1 if size < self.capacity else 0
        change[1:][self.counts[1:self.capacity - size + 1] == 0] = np.iinfo(np.int64).max
        level = int(np.argmin(change))
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.counts[level] -= 1
        pieces.append((doc_id, start, ids[start:], len(ids)))
        if level + size == self.capacity:
            yield from self._close(pieces)
        else:
            self.open.setdefault(level + size, []).append(pieces)
            self.counts[level + size] += 1

    def finish(self) -> Iterator[tuple]:
        """Join the partly filled sequences, cutting documents where one is full."""
        held, size = [], 0
        for level in sorted(self.open, reverse=True):
            for doc_id, start, ids, total in (piece for pieces in self.open[level] for piece in pieces):
                while len(ids):
                    part = ids[:self.capacity - size]
                    held.append((doc_id, start, part, total))
                    start, ids, size = start + len(part), ids[len(part):], size + len(part)
                    if size == self.capacity:
                        yield from self._close(held)
                        held, size = [], 0
        if held:
            yield from self._close(held)

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, len(ids), ids.tobytes(), total, self.next, offset
            offset += len(ids)
        self.next += 1


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences of ``sequence_tokens``.

    Each document's ids end with ``end_id``; a NULL or empty text has that id
    only. Returns one row per piece: ``doc_id``, ``start`` (its document's ids
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (position there, without
    gaps). Every id lies in exactly one piece. Repeated rows are packed as
    often as they occur; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(shared.value, end_id)
        packer = SequencePacker(sequence_tokens, TaskContext.get().partitionId() << 36)
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                            ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

        def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*pieces), schema)], schema=schema)

        for batch in batches:
            for first, _, offsets in text_slices(batch.column(1)):
                rows = batch.slice(first, len(offsets) - 1)
                texts = [text or "" for text in rows.column(1).to_pylist()]
                ids = rows.column(0).cast(pa.int64()).to_pylist()
                pieces = [piece for doc_id, own in zip(ids, tokens.encode(texts)) for piece in packer.add(doc_id, own)]
                if pieces:
                    yield batch_of(pieces)
        pieces = list(packer.finish())
        if pieces:
            yield batch_of(pieces)

    return in_small_batches(docs).select(id_col, text_col).mapInArrow(pack, _PIECES)
