"""Previous-row and running-count operators that tolerate hot groups.

A window partitioned by user alone sends all rows of a very active user to
one task. These operators split each group into ordered buckets (for example
hours of event time) and run the window per (group, bucket). The bucket
boundaries are then stitched with a small per-bucket table: the last row of
the previous non-empty bucket, and the running total of earlier buckets. The
per-bucket tables hold one row per (group, bucket), far fewer than the data.

The bucket column must be monotone in the order: a row in a smaller bucket
always sorts before a row in a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.numbering import nulls_last_key

_MAX_BUCKET = 9_223_372_036_854_775_807


def _group_columns(partition_by: list[str]) -> tuple[list[Column], list[str]]:
    """Non-null stand-ins for the group columns (value or zero, plus a NULL flag),
    so joins on them are plain equi-joins that still treat NULLs as equal."""
    cols, names = [], []
    for i, c in enumerate(partition_by):
        cols.append(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_g{i}"))
        cols.append(F.col(c).isNull().alias(f"_gn{i}"))
        names += [f"_g{i}", f"_gn{i}"]
    return cols, names


def previous_in_order(df: DataFrame, partition_by: list[str], order_by: list[str],
                      carry: list[str], bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous
    row of the same group in ascending ``order_by`` (NULLs last); NULL on a
    group's first row."""
    gcols, gnames = _group_columns(partition_by)
    d = df.select("*", *gcols, F.coalesce(bucket, F.lit(_MAX_BUCKET)).alias("_bk"))
    w = Window.partitionBy(*gnames, "_bk").orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    d = d.select("*", F.row_number().over(w).alias("_pos"),
                 *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry])
    last = (d.groupBy(*gnames, "_bk")
            .agg(F.max_by(F.struct(*[F.col(c) for c in carry]), nulls_last_key(order_by)).alias("_last")))
    wb = Window.partitionBy(*gnames).orderBy("_bk")
    prev_bucket = last.select(*gnames, "_bk", F.lag("_last").over(wb).alias("_prev_last"))
    out = d.join(prev_bucket, gnames + ["_bk"], "left")
    return (out.select("*", *[F.when(F.col("_pos") == 1, F.col("_prev_last")[c])
                             .otherwise(F.col(f"_lag_{c}")).alias(prefix + c) for c in carry])
            .drop(*gnames, "_bk", "_pos", "_prev_last", *[f"_lag_{c}" for c in carry]))


def running_sum_in_order(df: DataFrame, partition_by: list[str], order_by: list[str],
                         value: str, bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the running sum of ``value`` per group in ascending
    ``order_by`` (NULLs last), this row included."""
    gcols, gnames = _group_columns(partition_by)
    d = df.select("*", *gcols, F.coalesce(bucket, F.lit(_MAX_BUCKET)).alias("_bk"))
    w = (Window.partitionBy(*gnames, "_bk").orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_within", F.sum(value).over(w))
    totals = d.groupBy(*gnames, "_bk").agg(F.sum(value).alias("_bucket_total"))
    wb = Window.partitionBy(*gnames).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*gnames, "_bk", F.coalesce(F.sum("_bucket_total").over(wb), F.lit(0)).alias("_before"))
    return (d.join(before, gnames + ["_bk"], "left")
            .withColumn(name, F.col("_before") + F.col("_within"))
            .drop(*gnames, "_bk", "_within", "_before"))
