"""Intermediate results that survive lost executors.

Written as Parquet under the session's shared checkpoint folder and read
again, which also cuts the lineage of loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import scratch_path


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and return it reread."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has such a column already."""
    while name in df.columns:
        name = f"_{name}"
    return name


# Rows up to which a table of a few numbers per row is sent to every executor.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join if it has at most ``rows`` rows.

    Larger tables are returned unmarked and take part in a shuffled join. The
    rows are counted first, so ``df`` should be cheap to read, such as a
    materialised table.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
