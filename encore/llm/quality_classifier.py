"""A text quality classifier with learned subword embeddings.

Words, word pairs and character n-grams are hashed to buckets; every bucket
has a learned vector. A document is the average of the vectors of all its
features, followed by a softmax over the two classes. Vectors and output layer
are trained together by stochastic gradient descent in numpy.

Because the output layer is linear, the trained model reduces to one weight
per bucket, which is what the scoring tasks receive.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.arrow_text import hash_words, in_small_batches, mix, text_slices

BUCKET_BITS = 17
CHARACTER_NGRAMS = (3, 5)
# Labelled rows the model is fitted on; training time and memory depend on
# this bound, never on the corpus.
MAX_TRAINING_ROWS = 2000
DIMENSIONS, EPOCHS, LEARNING_RATE = 8, 4, 0.5


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket weights and offset of the logit of label 1."""

    weights: np.ndarray
    offset: float


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature buckets of all texts of a slice and the text each belongs to, by kind."""
    texts = len(offsets) - 1
    words, firsts = hash_words(data, offsets)
    owner = np.repeat(np.arange(texts, dtype=np.int32), np.diff(firsts))
    yield _bucket(words), owner
    if len(words) > 1:
        same = owner[1:] == owner[:-1]
        pairs = mix(words[:-1] + mix(words[1:], 1), 2)
        pairs[words[1:] == words[:-1]] = 0  # a word said twice, whichever word it is
        yield _bucket(pairs)[same], owner[1:][same]
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    owner = np.repeat(np.arange(texts, dtype=np.int32), np.diff(starts))
    scrambled = (points + np.uint32(7)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for n in CHARACTER_NGRAMS:
        size = len(points) - n + 1
        if size <= 0:
            continue
        rolling = scrambled[:size].copy()
        for k in range(1, n):
            rolling *= np.uint64(0xD1342543DE82EF95)
            rolling += scrambled[k:size + k]
        rolling ^= rolling >> np.uint64(29)
        rolling *= np.uint64(0xBF58476D1CE4E5B9)
        same = owner[n - 1:] == owner[:size]
        yield _bucket(rolling)[same], owner[:size][same]


def _counted_features(rows: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """Distinct buckets with their share of each text's features."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(0)):
                buckets, owners = map(np.concatenate, zip(*_features(data, offsets)))
                keys, n = np.unique(owners.astype(np.int64) << BUCKET_BITS | buckets, return_counts=True)
                cuts = np.searchsorted(keys, np.arange(1, len(offsets) - 1) << BUCKET_BITS)
                found = np.split((keys & (2**BUCKET_BITS - 1)).astype(np.int32), cuts)
                shares = [(own / max(1, own.sum())).astype(np.float32) for own in np.split(n, cuts)]
                yield pa.record_batch({"buckets": pa.array(found, pa.list_(pa.int32())),
                                       "shares": pa.array(shares, pa.list_(pa.float32())),
                                       "label": batch.column(1).slice(first, len(found)).cast(pa.int32())})

    return rows.select(text_col, label_col).mapInArrow(count, "buckets array<int>, shares array<float>, label int")


def _descend(examples: list[tuple[np.ndarray, np.ndarray, int]], seed: int) -> QualityModel:
    """Stochastic gradient descent over examples of (buckets, shares, label)."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (2**BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output, offset = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    labels = np.array([y for *_, y in examples])
    balance = len(labels) / (2 * np.maximum(1, np.bincount(labels, minlength=2)))
    step, steps = 0, EPOCHS * len(examples)
    for _ in range(EPOCHS):
        for k in rng.permutation(len(examples)):
            buckets, shares, label = examples[k]
            rate = LEARNING_RATE * (1 - step / steps) * min(3.0, balance[label])
            step += 1
            own = vectors[buckets]
            text = shares @ own
            logits = text @ output + offset
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            # Shares are tiny, so the vectors take a step that undoes the average.
            towards = output @ error
            vectors[buckets] = own - (rate / max(1e-9, shares @ shares) * 0.1) * np.outer(shares, towards)
            output -= rate * np.outer(text, error)
            offset -= rate * 0.1 * error
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(offset[1] - offset[0]))


def train_quality_model(labelled: DataFrame, text_col: str = "text", label_col: str = "quality",
                        max_rows: int = MAX_TRAINING_ROWS, seed: int = 1) -> QualityModel:
    """Fit the classifier on ``labelled`` texts with label 0 or 1.

    Of more than ``max_rows`` rows about that many take part, chosen by a hash
    of their text, so the choice doesn't depend on partitioning. Other labels
    are ignored. Without examples of both classes the model scores every text
    by the label share.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(text_col, label_col)
    share = max_rows / max(1, rows.select(label_col).count())
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64(text_col, F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000))
    found = _counted_features(rows, text_col, label_col).toArrow()
    if not found.num_rows:
        return QualityModel(np.zeros(2**BUCKET_BITS, np.float32), 0.0)
    examples = [(b.values.to_numpy(), s.values.to_numpy(), y.as_py())
                for b, s, y in zip(found["buckets"], found["shares"], found["label"]) if len(b)]
    ones = sum(y for *_, y in examples)
    if not 0 < ones < len(examples):
        return QualityModel(np.zeros(2**BUCKET_BITS, np.float32), np.log((ones + 1) / (len(examples) - ones + 1)))
    return _descend(sorted(examples, key=lambda x: (x[2], x[0].tobytes())), seed)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Append the probability of label 1, computed over every whole text.

    NULL and empty texts get the score of a text without features. All other
    columns pass through; an existing ``score_col`` is replaced.
    """
    docs = in_small_batches(docs).drop(score_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = []
            for _, data, offsets in text_slices(batch.column(place)):
                n = total = np.zeros(len(offsets) - 1)
                for buckets, owners in _features(data, offsets):
                    n = n + np.bincount(owners, minlength=len(n))
                    total = total + np.bincount(owners, weights=model.weights[buckets], minlength=len(n))
                scores.append(1 / (1 + np.exp(-(total / np.maximum(1, n) + model.offset))))
            scores = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, score_col])

    schema = docs.select("*", F.lit(0.0).alias(score_col)).schema
    return docs.mapInArrow(score, schema)
