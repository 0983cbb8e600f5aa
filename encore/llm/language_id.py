"""Language identification by logistic regression on character n-grams.

A text is described by the TF-IDF weights of its letter sequences of one to three
characters, hashed into buckets. Inverse document frequencies are counted over all
labelled texts. A multinomial logistic regression is fitted on a bounded number of
texts per language with the follow-the-regularised-leader rule and an elastic-net
penalty, which leaves most weights at zero. A part of those texts is kept out of it
and sets the temperature that makes its chances neither too bold nor too shy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.scratch import broadcast_if_small, materialise

# The model learns from about this many texts per language, chosen by a hash.
MAX_TEXTS_PER_LANGUAGE = 2_000
BUCKET_BITS = 17
LONGEST = 3
# Characters of a text that are looked at together, to bound a task's memory.
PIECE = 1_000_000

EPOCHS = 3
STEP, SMOOTHING, L1, L2 = 0.3, 1.0, 0.002, 0.01
# Shares of a text are tiny; this brings usual weights near 1.
SCALE = 30.0
# One in this many chosen texts sets the temperature.
CALIBRATION_SHARE = 5

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, a weight per bucket and language (IDF and temperature
    included), and an offset per language."""

    languages: list[str]
    weights: np.ndarray
    offsets: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _buckets(text: str) -> Iterator[np.ndarray]:
    """The buckets of all n-grams of a text, piece by piece; none without letters.

    Case doesn't count, and every character that isn't a letter counts as a space.
    """
    framed = f" {text} "
    for start in range(0, len(framed), PIECE):
        piece = framed[start:start + PIECE + LONGEST - 1].lower()
        points = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        letters = _letters()[points]
        if not letters.any():
            continue
        points[~letters] = 32
        rolling = np.zeros(len(points), np.uint64)
        for n in range(1, LONGEST + 1):
            size = min(PIECE, len(points) - n + 1)
            rolling = rolling[:len(points) - n + 1] * np.uint64(0x2545F4914F6CDD1D) + points[n - 1:] + np.uint64(n)
            mixed = (rolling[:size] ^ (rolling[:size] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            yield (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _texts(column: pa.Array) -> Iterator[str]:
    for value in column:
        yield value.as_py() or ""


def _document_frequencies(texts: DataFrame, text_col: str) -> np.ndarray:
    """In how many texts each bucket occurs; the last entry counts the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(2**BUCKET_BITS + 1, np.int64), np.zeros(2**BUCKET_BITS, bool)
        for batch in batches:
            for text in _texts(batch.column(0)):
                for buckets in _buckets(text):
                    seen[buckets] = True
                found = np.flatnonzero(seen)
                total[found] += 1
                seen[found] = False
            total[-1] += batch.num_rows
        found = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(found, pa.int32()), "n": pa.array(total[found])})

    rows = (texts.select(text_col).mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
            .toArrow())
    out = np.zeros(2**BUCKET_BITS + 1)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def _count_buckets(rows: DataFrame) -> list[tuple[np.ndarray, np.ndarray, str]]:
    """Distinct buckets, their shares of the text, and the language of each row."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, shares = [], []
            for text in _texts(batch.column(0)):
                counts = np.zeros(2**BUCKET_BITS, np.int32)
                for buckets in _buckets(text):
                    counts += np.bincount(buckets, minlength=len(counts)).astype(np.int32)
                found.append(np.flatnonzero(counts).astype(np.int32))
                shares.append((counts[found[-1]] / max(1, counts.sum())).astype(np.float32))
            yield pa.record_batch({"buckets": pa.array(found, pa.list_(pa.int32())),
                                   "shares": pa.array(shares, pa.list_(pa.float32())), "language": batch.column(1)})

    table = rows.mapInArrow(count, "buckets array<int>, shares array<float>, language string").toArrow()
    examples = [(b.values.to_numpy(), s.values.to_numpy(), language.as_py())
                for b, s, language in zip(table["buckets"], table["shares"], table["language"]) if len(b)]
    return sorted(examples, key=lambda x: (x[2], x[0].tobytes(), x[1].tobytes()))


def _chances(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], n_classes: int,
                       rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights per bucket and class, and an offset per class, on (buckets, values, class)."""
    # The offsets are the weights of one more bucket that every text has.
    leader = np.zeros((2**BUCKET_BITS + 1, n_classes))
    squares = np.zeros_like(leader)

    def weights(own: slice | np.ndarray) -> np.ndarray:
        pull = np.sign(leader[own]) * L1 - leader[own]
        return np.where(np.abs(leader[own]) <= L1, 0, pull / ((SMOOTHING + np.sqrt(squares[own])) / STEP + L2))

    for _ in range(EPOCHS):
        for k in rng.permutation(len(examples)):
            buckets, values, wanted = examples[k]
            own, values = np.append(buckets, 2**BUCKET_BITS), np.append(values, 1.0)
            now = weights(own)
            error = _chances(values @ now)
            error[wanted] -= 1
            slope = np.outer(values, error)
            grown = squares[own] + slope**2
            leader[own] += slope - (np.sqrt(grown) - np.sqrt(squares[own])) / STEP * now
            squares[own] = grown
    fitted = weights(slice(None))
    return fitted[:-1], fitted[-1]


def _temperature(logits: np.ndarray, wanted: np.ndarray) -> float:
    """The divisor of the logits that makes the wanted classes likeliest."""
    if not len(wanted):
        return 1.0
    candidates = np.geomspace(0.05, 20, 121)
    losses = [-np.log(_chances(logits / t)[np.arange(len(wanted)), wanted] + 1e-12).mean() for t in candidates]
    return float(candidates[int(np.argmin(losses))])


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         max_texts: int = MAX_TEXTS_PER_LANGUAGE, seed: int = 1) -> LanguageModel:
    """Fit the classifier on the rows with a language; the others are ignored.

    Each language is taken as equally likely. Repeated rows count as often as they
    occur. Texts without a letter teach nothing. Without any other text the model
    knows no language, and with one language it always names that one.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where(
        F.col("lang").isNotNull())
    frequencies = _document_frequencies(rows, "text")
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1
    shares = materialise(rows.groupBy("lang").agg((F.lit(max_texts) / F.count(F.lit(1))).alias("share")), "languages")
    draw = F.pmod(F.xxhash64(F.col("text"), F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    chosen = rows.join(broadcast_if_small(shares), "lang").where(draw < F.col("share")).select("text", "lang")
    examples = _count_buckets(chosen)
    languages = sorted({language for *_, language in examples})
    if not languages:
        return LanguageModel([], np.zeros((2**BUCKET_BITS, 0), np.float32), np.zeros(0))
    rng = np.random.default_rng(seed)
    known = [(b, SCALE * s * idf[b], languages.index(language)) for b, s, language in examples]
    order = rng.permutation(len(known))
    apart = [known[k] for k in order[::CALIBRATION_SHARE]] if len(known) >= 10 * CALIBRATION_SHARE else []
    fitted = [known[k] for i, k in enumerate(order) if not apart or i % CALIBRATION_SHARE]
    weights, offsets = _follow_the_leader(fitted, len(languages), rng)
    logits = np.array([v @ weights[b] + offsets for b, v, _ in apart])
    heat = _temperature(logits, np.array([y for *_, y in apart], int))
    return LanguageModel(languages, (SCALE * idf[:, None] * weights / heat).astype(np.float32), offsets / heat)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred",
                      score_col: str = "score") -> DataFrame:
    """Append the likeliest language of every whole text and its chance.

    A text that is NULL, empty or without a letter gets the language ``und`` and the
    score 0, as does every text if the model knows no language. Of equally likely
    languages the first in the alphabet is taken. All other columns pass through;
    existing result columns are replaced.
    """
    docs = docs.drop(lang_col, score_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        columns = np.ascontiguousarray(model.weights.T)
        for batch in batches:
            languages, scores = [], []
            for text in _texts(batch.column(place)):
                total, n = np.zeros(len(columns)), 0
                for buckets in _buckets(text):
                    total += [float(column[buckets].sum(dtype=np.float64)) for column in columns]
                    n += len(buckets)
                if not n or not len(columns):
                    languages.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                chances = _chances(total / n + model.offsets)
                best = int(np.argmax(chances))
                languages.append(model.languages[best])
                scores.append(float(chances[best]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, lang_col, score_col])

    schema = docs.select("*", F.lit("").alias(lang_col), F.lit(0.0).alias(score_col)).schema
    return docs.mapInArrow(score, schema)
