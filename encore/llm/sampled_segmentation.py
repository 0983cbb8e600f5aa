"""Sampled subword segmentations without replacement.

A text's segmentations form a lattice whose paths have probabilities. For
``samples`` distinct paths the search gives every path a Gumbel-perturbed log
probability and returns those with the largest, without listing them all: a
priority queue holds sets of paths, each with the largest perturbed value in
it. Opening a set draws its best path, step by step; the paths that leave this
one at each step are the sets that remain, and their values follow a Gumbel
distribution cut off at the value of the opened set. The next value after the
last sample gives each one's chance of being included.

A piece may hold spaces before a word or a run of spaces, but none reaches from
a word's characters to a space after them. So a text is split there into words
with the spaces before them, which are segmented independently. The texts of a
batch are worked on together: each distinct word's lattice is built once, and
every round draws one step of all their words at a time. Random numbers depend
on the row only.

Ids are read back as text by :func:`decode_ids`.
"""

from __future__ import annotations

import heapq
import random
from collections.abc import Iterator
from itertools import chain
from math import exp, expm1, inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.arrow_text import Powers, in_small_batches, mix

SAMPLES = 2
SPACE = "▁"
# Log weight of a character that is written as bytes.
SPELLED = -20.0
# Characters of texts that are segmented together; a longer text is alone.
CHARS_TOGETHER = 500_000


class Lattices(NamedTuple):
    """The segmentations of distinct words.

    A place is one character of a word; its steps are the pieces that start
    there, the longest first, and stand in a row.
    """

    begins: np.ndarray  # per word: its first place
    first: np.ndarray  # per place: its first step; and the number of steps
    ids: np.ndarray  # per step: a piece's id, or the vocabulary's size plus a character of several bytes
    then: np.ndarray  # per step: the place after it, -1 at the end of the word
    chance: np.ndarray  # per step: log probability among the steps from there
    others: np.ndarray  # per step: log probability of all other steps from there
    share: np.ndarray  # per step: its probability, but without bound for the last of a place


class Opened(NamedTuple):
    """A set of paths: those that follow ``near`` up to a step and leave it there."""

    text: int
    value: float  # the largest perturbed value in the set
    near: np.ndarray
    step: int
    before: float  # log probability of the steps that are shared
    barred: list[int]  # steps that the paths don't take there


def _uniform(keys: np.ndarray, stream: int) -> np.ndarray:
    """Random numbers between 0 and 1, without the ends, that depend on their keys only."""
    return ((mix(keys, stream) >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


def _gumbel(keys: np.ndarray, stream: int) -> np.ndarray:
    return -np.log(-np.log(_uniform(keys, stream)))


class PieceTree:
    """Prefix tree of a vocabulary, in arrays that many texts can follow at once.

    From node ``n`` a character of class ``c`` leads to node ``offset[n] + c``
    if that has ``n`` as its parent.
    """

    def __init__(self, pieces: dict[str, int]):
        self.classes = np.zeros(0x110000, np.int32)
        letters = sorted(set(chain.from_iterable(pieces)))
        self.classes[[ord(x) for x in letters]] = np.arange(1, len(letters) + 1)
        children: dict[str, set[str]] = {}
        for piece in pieces:
            for size in range(len(piece)):
                children.setdefault(piece[:size], set()).add(piece[size])
        room = 4 << len(pieces).bit_length()
        self.offset = np.zeros(room + len(letters) + 1, np.int32)
        self.parent, self.piece = np.full_like(self.offset, -1), np.full_like(self.offset, -1)
        nodes, used, draw = {"": 0}, {0}, random.Random(0)
        # Nodes with many children first, while there is room for them.
        for prefix in sorted(children, key=lambda x: (len(x), -len(children[x]), x)):
            steps = [(x, int(self.classes[ord(x)])) for x in children[prefix]]
            offset = draw.randrange(room)
            while any(offset + step in used for _, step in steps):
                offset = draw.randrange(room)
            self.offset[nodes[prefix]] = offset
            for letter, step in steps:
                node = nodes[prefix + letter] = offset + step
                used.add(node)
                self.parent[node] = nodes[prefix]
                self.piece[node] = pieces.get(prefix + letter, -1)


def _words(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Split texts into words with the spaces before them; spaces at a text's end are a word too.

    Returns all letters, where each word begins among them, its number among the
    distinct words, where these stand and their sizes, which fall, and each text's
    first word with the end. Words are compared by 64-bit hashes.
    """
    letters = np.frombuffer("".join(f" {text}" for text in texts if text).encode("utf-32-le"), np.uint32).copy()
    letters[letters == ord(" ")] = ord(SPACE)
    bounds = np.cumsum([0, *(len(text) + 1 if text else 0 for text in texts)])
    first = letters == ord(SPACE)
    first[1:] &= ~first[:-1]
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    begins = np.flatnonzero(first)
    sizes = np.diff(begins, append=len(letters))
    up, down = Powers.upto(len(letters) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(letters.astype(np.uint64)) * up[:len(letters)])))
    hashes = mix((sums[begins + sizes] - sums[begins]) * down[begins] + sizes.astype(np.uint64))
    _, known, codes = np.unique(hashes, return_index=True, return_inverse=True)
    order = np.argsort(-sizes[known], kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    known = known[order]
    return letters, begins, rank[codes], begins[known], sizes[known], np.searchsorted(begins, bounds)


class SegmentationSampler:
    """Draws segmentations of texts into the pieces of a vocabulary.

    A merge vocabulary has ranks instead of probabilities; a piece's weight
    follows Zipf's law on its rank. Characters outside the vocabulary are
    written as byte pieces.
    """

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = pieces.get_piece_size()
        self.bytes = np.zeros(256, np.int32)
        for k in filter(pieces.is_byte, range(self.size)):
            self.bytes[int(pieces.id_to_piece(k)[3:5], 16)] = k
        self.tree = PieceTree({pieces.id_to_piece(k): k for k in range(self.size)
                               if not (pieces.is_byte(k) or pieces.is_control(k) or pieces.is_unknown(k))})
        self.weights = -np.log(np.arange(self.size) + 10.0)
        self.weights[self.bytes] = SPELLED

    def lattices(self, letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Lattices:
        """The segmentations of words, which are parts of ``letters`` and given by falling size."""
        # Places stand by their distance from the word's end, then by word.
        longest = int(sizes[0]) if len(sizes) else 0
        many = np.searchsorted(-sizes, -np.arange(longest + 1), side="right")
        many[:1] = 0
        row = np.concatenate((np.cumsum(many) - many, [many.sum()]))
        left, word = np.repeat(np.arange(longest + 1), many), np.arange(many.sum())
        word -= row[left]
        letters = letters[(starts + sizes)[word] - left]
        classes = self.tree.classes[letters]

        place, node, found = np.arange(len(word)), np.zeros(len(word), np.int64), []
        spelled = np.ones(len(word), bool)
        while len(place):
            size = len(found)
            after = self.tree.offset[node] + classes[row[left - size] + word]
            known = self.tree.parent[after] == node
            place, node, left, word = place[known], after[known], left[known], word[known]
            piece = self.tree.piece[node]
            ends = np.flatnonzero(piece >= 0)
            then = np.where(left > size + 1, row[left - size - 1] + word, -1)
            if not found:
                spelled[place[ends]] = False
            found.append((place[ends], piece[ends], then[ends]))
            more = left > size + 1
            place, node, left, word = place[more], node[more], left[more], word[more]
        bare = np.flatnonzero(spelled)
        distance = np.searchsorted(row, bare, side="right") - 1
        after = np.where(distance > 1, bare - row[distance] + row[distance - 1], -1)
        letters = letters[bare].astype(np.int64)
        found.insert(0, (bare, np.where(letters < 128, self.bytes[letters % 128], letters + self.size), after))

        count = sum((np.bincount(x[0], minlength=len(spelled)) for x in found), np.zeros(len(spelled), np.int64))
        first = np.concatenate(([0], np.cumsum(count)))
        ids, then, free = np.empty(first[-1], np.int32), np.empty(first[-1], np.int32), first[:-1].copy()
        for place, piece, after in reversed(found):
            step = free[place]
            ids[step], then[step] = piece, after
            free[place] += 1
        chance = np.where(ids < self.size, self.weights[np.minimum(ids, self.size - 1)], SPELLED)
        total = np.zeros(len(spelled) + 1)  # the last one is for the end of a word
        for a, b in zip(row[1:-1].tolist(), row[2:].tolist()):
            steps = slice(first[a], first[b])
            chance[steps] += total[then[steps]]
            total[a:b] = np.logaddexp.reduceat(chance[steps], first[a:b] - first[a])
        chance -= np.repeat(total[:-1], count)
        share = np.exp(chance)
        # Summed anew for a likely step: a difference would lose small chances.
        likely = share > 0.5
        rest = np.add.reduceat(np.where(likely, 0.0, share), first[:-1]) if len(sizes) else share
        with np.errstate(divide="ignore"):
            others = np.log(np.where(likely, np.repeat(rest, count), 1.0 - share))
        share[first[1:] - 1] = inf
        return Lattices(row[sizes] + np.arange(len(sizes)), first, ids, then, chance, others, share)

    def _spell(self, ids: np.ndarray) -> np.ndarray:
        """Ids with the byte pieces of characters outside the vocabulary."""
        odd = np.flatnonzero(ids >= self.size)
        if not len(odd):
            return ids
        spelled = [chr(x).encode() for x in (ids[odd] - self.size).tolist()]
        many = np.ones(len(ids), np.int64)
        many[odd] = [len(x) for x in spelled]
        out = np.repeat(ids, many)
        out[out >= self.size] = self.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
        return out

    def sample(self, text: str, samples: int, seed: int) -> list[tuple[list[int], float, float]]:
        """The same as :meth:`sample_all` for one text."""
        return [(ids.tolist(), *chances) for ids, *chances in self.sample_all([text], samples, [seed])[0]]

    def sample_all(self, texts: list[str], samples: int, seeds: list[int]) -> list[list[tuple[np.ndarray, float, float]]]:
        """Up to ``samples`` distinct segmentations per text: ids, log probability, inclusion chance.

        In order of their perturbed values. A text with fewer segmentations
        returns all of them, each with inclusion chance 1.
        """
        letters, begins, codes, distinct, sizes, firsts = _words(texts)
        lattices = self.lattices(letters, distinct, sizes)
        words = [codes[a:b] for a, b in zip(firsts[:-1], firsts[1:])]
        starts = [begins[a:b] - begins[a:a + 1] for a, b in zip(firsts[:-1], firsts[1:])]
        keys = np.array([seed % 2**64 for seed in seeds], np.uint64)

        nothing = np.zeros(0, np.int64)
        found: list[list[tuple[np.ndarray, float, float]]] = [[] for _ in texts]
        queues: list[list[tuple[float, int, Opened]]] = [[] for _ in texts]
        opened = [Opened(k, value, nothing, 0, 0.0, []) for k, value in enumerate(_gumbel(keys, 0).tolist())]
        for turn in range(1, samples + 1):
            self._open(lattices, opened, words, starts, mix(keys, turn), samples + 1 - turn, found, queues)
            if turn < samples:
                opened = [heapq.heappop(queue)[2] for queue in queues if queue]
        limits = [-queue[0][0] if queue else -inf for queue in queues]
        return [[(self._spell(lattices.ids[path]), chance, -expm1(-exp(min(700.0, chance - limit))))
                 for path, chance, _ in own] for own, limit in zip(found, limits)]

    @staticmethod
    def _open(lattices: Lattices, opened: list[Opened], words: list[np.ndarray], starts: list[np.ndarray],
              keys: np.ndarray, needed: int, found: list[list], queues: list[list]) -> None:
        """Draw the best path of each set, and queue the ``needed`` best of the sets that remain."""
        heads, places, marks, runs = [], [], [], []
        for text, _, near, step, _, barred in opened:
            word, own, run = 0, words[text], 0
            if barred:
                word = int(np.count_nonzero(lattices.then[near[:step]] < 0))
                place = np.searchsorted(lattices.first, barred[0], side="right") - 1
                steps = np.array([k for k in range(*lattices.first[place:place + 2].tolist()) if k not in barred])
                bounds = np.cumsum(np.exp(lattices.chance[steps] - lattices.chance[steps].max()))
                at = np.searchsorted(bounds, _uniform(keys[text:text + 1], 2)[0] * bounds[-1], side="right")
                head = int(steps[min(at, len(steps) - 1)])
                rest = lattices.chance[steps[steps != head]]
                heads.append((head, float(np.logaddexp.reduce(rest)) if len(rest) else -inf))
                if lattices.then[head] >= 0:
                    places.append(lattices.then[head:head + 1])
                    marks.append(starts[text][word:word + 1].astype(np.uint64) + keys[text])
                    run = 1
                word += 1
            places.append(lattices.begins[own[word:]])
            marks.append(starts[text][word:].astype(np.uint64) + keys[text])
            runs.append(run + len(own) - word)
        if not opened:
            return
        drawn, count = _draw(lattices, np.concatenate(places), np.concatenate(marks))
        ends = np.concatenate(([0], np.cumsum(count)))[np.cumsum(runs)].tolist()
        chances, others = lattices.chance[drawn], lattices.others[drawn]
        begin, firsts = 0, iter(heads)
        for (text, value, near, step, before, barred), end in zip(opened, ends):
            path, chance, other = drawn[begin:end], chances[begin:end], others[begin:end]
            begin = end
            if barred:
                head, rest = next(firsts)
                path = np.concatenate((near[:step], [head], path))
                chance, other = np.concatenate(([lattices.chance[head]], chance)), np.concatenate(([rest], other))
            sums = np.cumsum(np.concatenate(([before], chance)))
            found[text].append((path, float(sums[-1]), value))
            # Each set gives one path, so only as many as are still needed can be opened.
            noise = _gumbel(np.arange(len(chance), dtype=np.uint64) + keys[text], 1)
            scores = sums[:-1] + other + noise
            best = np.argpartition(scores, -needed)[-needed:] if len(scores) > needed else np.arange(len(scores))
            for k in best.tolist():
                if scores[k] > -inf:
                    largest = -float(np.logaddexp(-value, -scores[k]))
                    left = Opened(text, largest, path, step + k, float(sums[k]),
                                  [*(barred if k == 0 else []), int(path[step + k])])
                    heapq.heappush(queues[text], (-largest, len(found[text]) << 40 | k, left))


def _draw(lattices: Lattices, places: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Draw steps from each place to the end of its word.

    Returns the steps, place by place, and their number for each.
    """
    count, run, made = np.zeros(len(places), np.int64), np.arange(len(places)), []
    while len(run):
        number = _uniform(keys + np.uint64(len(made)), 0)
        step = lattices.first[places]
        missed = np.flatnonzero(number >= lattices.share[step])
        number = number[missed]
        while len(missed):
            number -= lattices.share[step[missed]]
            step[missed] += 1
            more = number >= lattices.share[step[missed]]
            missed, number = missed[more], number[more]
        made.append((run, step))
        count[run] += 1
        places = lattices.then[step]
        more = places >= 0
        places, run, keys = places[more], run[more], keys[more]
    begins, drawn = np.cumsum(count) - count, np.empty(count.sum(), np.int64)
    for k, (run, step) in enumerate(made):
        drawn[begins[run] + k] = step
    return drawn, count


def sample_segmentations(texts: DataFrame, model_path: str, keys: list[str], text_col: str = "text",
                         samples: int = SAMPLES, seed: int = 1) -> DataFrame:
    """Sample distinct segmentations of every text.

    Returns ``keys`` and per row ``samples`` rows (fewer if the text has fewer
    segmentations): ``sample`` from 1, ``ids``, ``log_probability`` and
    ``inclusion``, the chance of being among the samples. The draw depends on
    ``keys``, the text and ``seed``, so repeated rows have equal samples. A
    NULL or empty text has one segmentation without ids. Other columns are
    ignored.
    """
    with open(model_path, "rb") as file:
        # With its class, which executors may not have.
        shared = texts.sparkSession.sparkContext.broadcast(cloudpickle.dumps(SegmentationSampler(file.read())))
    rows = in_small_batches(texts).select(*keys, F.xxhash64(*keys, text_col, F.lit(seed)).alias("_seed"),
                        F.coalesce(text_col, F.lit("")).alias("_text"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = cloudpickle.loads(shared.value)
        for whole in batches:
            sizes = np.cumsum(pc.utf8_length(whole["_text"]).to_numpy(zero_copy_only=False))
            first = 0
            while first < len(whole):
                limit = CHARS_TOGETHER + (sizes[first - 1] if first else 0)
                last = max(first + 1, int(np.searchsorted(sizes, limit, side="right")))
                batch = whole.slice(first, last - first)
                first = last
                found = sampler.sample_all(batch["_text"].to_pylist(), samples, batch["_seed"].to_pylist())
                ids, chances, inclusions = zip(*chain.from_iterable(found))
                ends = np.cumsum([0, *map(len, ids)])
                source = np.repeat(np.arange(len(found)), [len(own) for own in found])
                yield pa.RecordBatch.from_arrays([
                    *batch.select(keys).take(pa.array(source)).columns,
                    pa.array([n for own in found for n in range(1, len(own) + 1)], pa.int32()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32())),
                    pa.array(chances, pa.float64()), pa.array(inclusions, pa.float64()),
                ], names=[*keys, "sample", "ids", "log_probability", "inclusion"])

    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in texts.select(*keys).schema)
    return rows.mapInArrow(sample, f"{kinds}, sample int, ids array<int>, log_probability double, inclusion double")


def _bytes_of_ids(model: bytes) -> list[bytes]:
    """The bytes that each id of a vocabulary stands for; none for control pieces."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [b"" if pieces.is_control(k) else bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k)
            else " \u2047 ".encode() if pieces.is_unknown(k) else pieces.id_to_piece(k).replace(SPACE, " ").encode()
            for k in range(pieces.get_piece_size())]


def decode_ids(rows: DataFrame, model_path: str, ids_col: str = "ids", decoded_col: str = "decoded") -> DataFrame:
    """Append the text that each row's ids spell.

    The space that encoding puts before a text is taken off. Bytes that are no
    valid UTF-8 become U+FFFD; NULL gives NULL. The character U+2581 stands
    for a space in the vocabulary, so it reads back as one. All other columns
    pass through; an existing ``decoded_col`` is replaced.
    """
    with open(model_path, "rb") as file:
        shared = rows.sparkSession.sparkContext.broadcast(_bytes_of_ids(file.read()))
    rows = in_small_batches(rows).drop(decoded_col)
    place = rows.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = shared.value
        for batch in batches:
            texts = [None if ids is None else b"".join(map(spelled.__getitem__, ids)).decode("utf-8", "replace")
                     .removeprefix(" ") for ids in (x.values and x.values.to_numpy(zero_copy_only=False).tolist() for x in batch.column(place))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, decoded_col])

    return rows.mapInArrow(decode, rows.withColumn(decoded_col, F.lit(None).cast("string")).schema)
