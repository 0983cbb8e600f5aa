"""Global and per-group ordering without funnelling rows into one task.

``row_number()`` over an unpartitioned window moves every row to a single
partition. :func:`global_row_number` instead range-partitions and sorts the
rows in parallel, writes that sorted result once to the shared checkpoint
folder (so file contents and order are fixed), counts rows per file, and adds
each file's starting offset to the row's index within its file.

:func:`bucketed_row_number` needs no written copy: rows are numbered within many small
buckets that follow the order, and each bucket starts where the ones before end.

:func:`latest_per_key` keeps the greatest row per key with an aggregate
(``max`` over a struct) rather than a window, so hot keys are reduced
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.util import as_column
from encore.session import scratch_path

# Largest offsets table (one row per written file) that is broadcast.
MAX_BROADCAST_FILES = 200_000


_LAST = 2**63 - 1


def ascending_nulls_last(cols) -> list[Column]:
    return [as_column(c).asc_nulls_last() for c in cols]


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      start: int = 1) -> DataFrame:
    """Number all rows ``start, start+1, ...`` in ``order``.

    The rows are range-partitioned and sorted in parallel and written once to
    a scratch folder under the shared checkpoint root. Each write task ``i``
    produces ``part-<i>`` files, so (file part number, chunk number, row index
    within the file) is the global order; a row's number is its row index plus
    the rows in all earlier files. The per-file offsets table has one row per
    file, a size known from the listing before it is broadcast.

    ``order`` should be total up to rows that are identical in every output
    column; such rows may take their numbers in any order, which leaves the
    result unchanged.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "numbering")
    df.orderBy(*order).write.parquet(path)
    written = spark.read.parquet(path)
    files = len(written.inputFiles())
    tagged = written.select("*", F.col("_metadata.file_name").alias("_file"),
                            F.col("_metadata.row_index").alias("_row"))
    part = F.regexp_extract("_file", r"^part-(\d+)", 1).cast("long")
    chunk = F.coalesce(F.regexp_extract("_file", r"-c(\d+)\.", 1).cast("long"), F.lit(0))
    sizes = tagged.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_file", "_rows", part.alias("_part"), chunk.alias("_chunk"))
    before = Window.orderBy("_part", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    if files <= MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    return (tagged.join(offsets, "_file")
            .withColumn(name, F.col("_offset") + F.col("_row") + F.lit(start))
            .drop("_file", "_row", "_offset"))


def bucketed_row_number(df: DataFrame, order: list[str], bucket: list[Column], name: str = "row_number",
                        start: int = 1) -> DataFrame:
    """Number all rows ``start, start+1, ...`` by the columns ``order``, NULLs last.

    ``bucket`` holds two whole numbers that never fall in that order, NULL counting as
    the greatest: a coarse one with few values, whose totals fit one task, and a fine
    one that splits it into buckets a task can sort. Both the numbers and the buckets'
    sizes are taken from one shuffle of ``df`` by bucket, so ``df`` is computed once.
    Rows that are equal in all columns of ``order`` should be equal altogether.
    """
    coarse, fine = (F.coalesce(c.cast("long"), F.lit(_LAST)) for c in bucket)
    within = Window.partitionBy("_coarse", "_fine").orderBy(*ascending_nulls_last(order))
    numbered = df.select("*", coarse.alias("_coarse"), fine.alias("_fine")).withColumn("_no", F.row_number().over(within))
    # A bucket's size is its last row number: asking for that keeps the shuffle the same.
    sizes = numbered.groupBy("_coarse", "_fine").agg(F.max("_no").alias("_size"))
    totals = sizes.groupBy("_coarse").agg(F.sum("_size").alias("_total"))
    earlier = Window.orderBy("_coarse").rowsBetween(Window.unboundedPreceding, -1)
    coarse_start = totals.select("_coarse", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_from"))
    inside = Window.partitionBy("_coarse").orderBy("_fine").rowsBetween(Window.unboundedPreceding, -1)
    fine_start = sizes.select("_coarse", "_fine", F.coalesce(F.sum("_size").over(inside), F.lit(0)).alias("_after"))
    starts = fine_start.join(coarse_start, "_coarse")
    return (numbered.join(starts, ["_coarse", "_fine"])
            .withColumn(name, F.col("_from") + F.col("_after") + F.col("_no") + F.lit(start - 1))
            .drop("_coarse", "_fine", "_no", "_from", "_after"))


def serial_key(df: DataFrame, order: list[Column], name: str = "id", start: int = 1) -> DataFrame:
    """Increasing integer keys from ``start`` in ``order`` (a reload passes the
    previous high-water mark plus one, so keys are never reused)."""
    return global_row_number(df, order, name=name, start=start)


def nulls_last_key(cols) -> Column:
    """A struct that sorts like ``cols`` ascending with NULLs last."""
    parts = []
    for i, c in enumerate(cols):
        col = as_column(c)
        parts += [col.isNull().alias(f"n{i}"), col.alias(f"v{i}")]
    return F.struct(*parts)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """For each key, the ``values`` of the row greatest in ``order``.

    NULL counts as greater than any value in every order column, so a row
    with a NULL time wins. Computed as an aggregate with partial (map-side)
    reduction, which a hot key cannot overload.
    """
    best = F.max(F.struct(nulls_last_key(order).alias("k"),
                          F.struct(*[F.col(v) for v in values]).alias("v"))).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best.v")[v].alias(v) for v in values])
