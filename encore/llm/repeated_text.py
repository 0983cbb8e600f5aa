"""Removal of long passages that occur more than once in a corpus.

A byte is repeated when it lies in a string of ``length`` bytes that also
starts somewhere else, in the same or another document. No single suffix array
could hold a large corpus, so the suffixes are first brought together where
they can match:

1. Every string of ``length`` bytes has an *anchor*, the k-gram with the
   smallest hash inside it. Equal strings have equal anchors at the same
   place. Consecutive starts with one anchor form a *run*.
2. Runs whose anchor occurs once have no repeats. Runs with equal bytes are
   repeated throughout, which settles exact copies by counting.
3. For anchors with several different runs, one run of each kind goes to a
   suffix array. The nearest suffixes in its order that start at a smaller
   position give each suffix its longest previous factor. Where that reaches
   ``length`` bytes, an earlier copy exists.

Anchors with more different runs than a suffix array should hold are settled
by counting the hashes of all their strings instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.arrow_text import BYTE_VALUES, Powers, in_small_batches, mix, text_slices
from encore.llm.scratch import broadcast_if_small, materialise, unused_name

REPEATED_BYTES = 200
GRAM_BYTES = 32
# Bytes of runs that one suffix array holds.
SUFFIX_ARRAY_BYTES = 1_500_000
# Different runs of one anchor up to which the anchor goes to a suffix array.
MAX_RUNS_SORTED = 5_000


def _document_key(id_col: str, text_col: str) -> Column:
    """A 128-bit key of a document's id and text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return F.unhex(F.md5(F.concat_ws("\n", F.col(id_col).cast("string"), text).cast("binary")))


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums from which the hash of any byte range follows."""
    up, down = Powers.upto(len(data) + 1)
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up[:len(data)]))), down


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """All runs of a slice: text index, anchor, digest of the bytes, first and last start."""
    if len(data) < length:
        return {k: np.zeros(0, np.int64) for k in ("text", "anchor", "digest", "start", "last")}
    sums, down = _sums(data)
    grams = mix((sums[GRAM_BYTES:] - sums[:-GRAM_BYTES]) * down[:len(data) - GRAM_BYTES + 1], 3)
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    anchors = (_sliding_minimum(ranked, length - GRAM_BYTES + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchors)]
    inside = np.flatnonzero(np.arange(len(anchors)) + length <= offsets[text + 1])
    own = anchors[inside]
    new = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1]))) if len(own) else np.zeros(0, np.int64)
    first, last = inside[new], inside[np.concatenate((new[1:], [len(own)])) - 1] if len(own) else inside[new]
    digest = mix((sums[last + length] - sums[first]) * down[first] + (last - first).astype(np.uint64), 4)
    begin = offsets[text[first]]
    return {"text": text[first], "anchor": grams[own[new]].view(np.int64), "digest": digest.view(np.int64),
            "start": first - begin, "last": last - begin}


def _all_runs(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(2)):
                found = _runs(data, offsets, length)
                rows = pa.array(found.pop("text") + first)
                yield pa.record_batch({"doc_id": batch.column(0).take(rows), "key": batch.column(1).take(rows), **found})

    return docs.select("doc_id", "key", "text").mapInArrow(
        find, "doc_id long, key binary, anchor long, digest long, start long, last long")


def _prefix_ranks(data: np.ndarray, length: int) -> list[tuple[int, np.ndarray]]:
    """Ranks of all suffixes by their first 1, 2, 4, 7, 14, ... and ``length`` bytes.

    Each entry is (bytes compared, rank per suffix); the last one gives the order
    of the suffix array.
    """
    padded = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.int64)
    joined, levels = np.zeros(len(data), np.int64), []
    for k in range(7):
        joined = joined << 8 | padded[k:len(data) + k]
        if k in (0, 1, 3):
            levels.append((k + 1, joined.astype(np.uint32)))
    ranks, known = np.unique(joined, return_inverse=True)[1].astype(np.int64), 7
    levels.append((known, ranks.astype(np.int32)))
    while known < length:
        step = min(known, length - known)
        after = np.concatenate((ranks[step:] + 1, np.zeros(min(step, len(ranks)), np.int64)))
        ranks = np.unique(ranks << 32 | after, return_inverse=True)[1].astype(np.int64)
        known += step
        levels.append((known, ranks.astype(np.int32)))
    return levels


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each value the index of the nearest smaller one before it, or -1.

    Minima of blocks of 1, 2, 4, ... values form a tree. Each search climbs until
    the block on its left holds a smaller value, then descends to the last one.
    """
    tree = [values]
    while len(tree[-1]) > 1:
        low = tree[-1]
        if len(low) % 2:
            low = tree[-1] = np.append(low, np.iinfo(low.dtype).max)
        tree.append(np.minimum(low[::2], low[1::2]))
    found = np.full(len(values), -1)
    who = at = np.arange(len(values))
    for level, low in enumerate(tree):
        hit = (at % 2 == 1) & (low[at - 1] < values[who])
        block, own = at[hit] - 1, values[who[hit]]
        for below in reversed(tree[:level]):
            block = 2 * block + (below[2 * block + 1] < own)
        found[who[hit]] = block
        who, at = who[~hit], at[~hit] // 2
    return found


def _common_bytes(a: np.ndarray, b: np.ndarray, levels: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share, up to the last level's."""
    length, end = levels[-1][0], len(levels[-1][1]) - 1
    shared = np.zeros(len(a), np.int64)
    for known, ranks in reversed(levels):
        same = ranks[np.minimum(a + shared, end)] == ranks[np.minimum(b + shared, end)]
        shared += known * (same & (shared < length))
    return np.minimum(shared, length)


def _previous_factors(order: np.ndarray, levels: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The longest previous factor of each suffix in ``order``, the suffix array.

    That is the longest beginning of the suffix that also starts at a smaller
    position. The suffixes nearest in order with a smaller position, before and
    after it, share the most with it. Returns the lengths and where the earlier
    copies start (-1 for none).
    """
    before = _previous_smaller(order)
    after = len(order) - 1 - _previous_smaller(order[::-1])[::-1]
    longest, source = np.zeros(len(order), np.int64), np.full(len(order), -1)
    for near in (before, after):
        has = np.flatnonzero((near >= 0) & (near < len(order)))
        shared = _common_bytes(order[has], order[near[has]], levels)
        longer = shared > longest[has]
        longest[has[longer]], source[has[longer]] = shared[longer], order[near[has[longer]]]
    return longest, source


def _repeated_starts(runs: list[bytes], length: int, keep_first: bool) -> list[np.ndarray]:
    """For each run the starts whose string occurs elsewhere in ``runs``.

    With ``keep_first`` only those with an earlier occurrence.
    """
    data = np.frombuffer(b"".join(runs), np.uint8)
    sizes = np.array([len(run) for run in runs])
    begins = np.concatenate(([0], np.cumsum(sizes)))
    levels = _prefix_ranks(data, length)
    starts = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(begins[:-1], begins[1:])])
    order = starts[np.lexsort((starts, levels[-1][1][starts]))]
    longest, source = _previous_factors(order, levels)
    repeated = np.zeros(len(data), bool)
    repeated[order[longest >= length]] = True
    if not keep_first:  # every first copy is the nearest earlier one of some other
        repeated[source[longest >= length]] = True
    return [np.flatnonzero(repeated[a:b]) for a, b in zip(begins[:-1], begins[1:])]


def _spans(starts: np.ndarray) -> list[dict[str, int]]:
    """Consecutive starts as (first, last) pairs."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > 1)
    return [{"first": int(a), "last": int(b)}
            for a, b in zip(starts[np.concatenate(([0], cut + 1))], starts[np.concatenate((cut, [len(starts) - 1]))])]


_SPAN_TYPE = "array<struct<first:long,last:long>>"
_ARROW_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def _sorted_repeats(runs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeated starts of runs (anchor, digest, bytes), by suffix arrays."""
    def settle(held: list[tuple]) -> pa.RecordBatch:
        found = _repeated_starts([run for *_, run in held], length, keep_first)
        return pa.record_batch({"anchor": pa.array([x[0] for x in held], pa.int64()),
                                "digest": pa.array([x[1] for x in held], pa.int64()),
                                "spans": pa.array([_spans(x) for x in found], _ARROW_SPANS)})

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= SUFFIX_ARRAY_BYTES and row[0] != held[-1][0]:
                    yield settle(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield settle(held)

    return (runs.repartition("anchor").sortWithinPartitions("anchor", "first").select("anchor", "digest", "bytes")
            .mapInArrow(sort, f"anchor long, digest long, spans {_SPAN_TYPE}"))


def _counted_repeats(runs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same as :func:`_sorted_repeats`, by counting string hashes."""
    at = F.explode(F.sequence(F.lit(1), F.length("bytes") - length + 1)).alias("at")
    strings = runs.select("anchor", "digest", "first", "bytes", at).select(
        "anchor", "digest", "first", (F.col("at") - 1).cast("long").alias("at"),
        F.md5(F.expr(f"substring(bytes, at, {length})")).alias("string"))
    seen = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("earliest")).where("n > 1")
    found = strings.join(seen, "string")
    if keep_first:
        found = found.where("first <> earliest")
    return found.groupBy("anchor", "digest").agg(
        F.collect_set(F.struct(F.col("at").alias("first"), F.col("at").alias("last"))).alias("spans"))


def find_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       length: int = REPEATED_BYTES, keep_first: bool = True) -> DataFrame:
    """Append ``repeated``: the byte spans of each text that occur elsewhere.

    A span (``start``, ``stop``) is a maximal run of UTF-8 bytes covered by
    strings of ``length`` bytes that start more than once in the corpus;
    overlapping occurrences count. With ``keep_first`` the first occurrence,
    by id and then by position, is left out, so one copy of each passage stays.

    NULL and short texts have no spans. Rows that repeat in id and text are
    copies of each other and share one result, the first one's. All columns
    pass through; an existing ``repeated`` is replaced.
    """
    docs = in_small_batches(docs).drop("repeated")
    document = unused_name(docs, "_key")
    docs = docs.withColumn(document, _document_key(id_col, text_col))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(document).alias("key"),
                        F.coalesce(text_col, F.lit("")).alias("text")).where(F.octet_length("text") >= length)
    runs = materialise(_all_runs(texts, length), "runs")
    shared = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    runs = materialise(runs.join(shared, "anchor", "left_semi")
                       .withColumn("place", F.struct("doc_id", "key", "start")).drop("doc_id"), "shared_runs")
    kinds = materialise(runs.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("place", "last")).alias("first")), "run_kinds")

    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    wanted = materialise(kinds.join(several, "anchor").select(
        "anchor", "digest", "kinds", F.col("first.place").alias("first"), F.col("first.last").alias("last"))
        .groupBy(F.col("first.key").alias("key")).agg(F.collect_list(
            F.struct("anchor", "digest", "kinds", "first", "last")).alias("run")), "wanted_runs")
    once = (texts.select("key", "text").join(broadcast_if_small(wanted.select("key")), "key", "left_semi")
            .dropDuplicates(["key"]).join(wanted, "key"))
    bytes_of_run = F.expr(f"substring(cast(text as binary), int(run.first.start) + 1, int(run.last - run.first.start) + {length})")
    cut = materialise(once.select("text", F.explode("run").alias("run")).select(
        "run.anchor", "run.digest", "run.kinds", "run.first", bytes_of_run.alias("bytes")), "run_bytes")
    partly = _sorted_repeats(cut.where(F.col("kinds") <= MAX_RUNS_SORTED), length, keep_first).unionByName(
        _counted_repeats(cut.where(F.col("kinds") > MAX_RUNS_SORTED), length, keep_first))

    settled = kinds.join(partly, ["anchor", "digest"], "left").where("n > 1 or size(spans) > 0").select(
        "anchor", "digest", "n", F.col("first.place").alias("first"), "spans")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.col("last") - F.col("place.start")).alias("last")))
    all_of_it = (F.col("n") > 1) & (F.col("place") != F.col("first")) if keep_first else F.col("n") > 1
    spans = F.transform(F.when(all_of_it, whole).otherwise(F.col("spans")), lambda x: F.struct(
        (F.col("place.start") + x["first"]).alias("start"), (F.col("place.start") + x["last"] + length).alias("stop")))
    found = (runs.join(settled, ["anchor", "digest"])
             .groupBy(F.col("place.key").alias(document))
             .agg(F.array_sort(F.flatten(F.collect_set(spans))).alias("repeated")))
    return docs.join(found, document, "left").drop(document).withColumn("repeated", _merged("repeated"))


def _merged(spans: str) -> Column:
    """Sorted spans with overlapping and adjacent ones joined; none for NULL."""
    kind = "array<struct<start:bigint,stop:bigint>>"
    return F.expr(f"""
        aggregate(coalesce({spans}, cast(array() as {kind})), cast(array() as {kind}), (done, x) ->
          if(size(done) > 0 and x.start <= element_at(done, -1).stop,
             concat(slice(done, 1, size(done) - 1), array(named_struct(
               'start', element_at(done, -1).start, 'stop', greatest(element_at(done, -1).stop, x.stop)))),
             concat(done, array(x))))""")


def without_spans(text: Column, spans: Column) -> Column:
    """The bytes of ``text`` outside ``spans`` (as :func:`find_repeated_text` gives them)."""
    data = F.coalesce(text, F.lit("")).cast("binary")
    gaps = F.zip_with(F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda x: x["stop"])),
                      F.concat(F.transform(spans, lambda x: x["start"]), F.array(F.octet_length(data).cast("long"))),
                      lambda a, b: F.hex(F.substring(data, a.cast("int") + 1, (b - a).cast("int"))))
    return F.when(F.size(spans) == 0, data).otherwise(F.unhex(F.array_join(gaps, "")))
