"""Readers for the typed input tables of a data folder.

A data folder holds one Parquet file or folder per table, named
``<table>.parquet``: the typed event log ``listen_events``, the typed
catalogue ``song_catalog``, raw log lines ``log_lines`` and raw catalogue
files ``song_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators.staging import stage_typed_events, stage_typed_songs


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def listen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listen_events")


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_catalog")


def staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed event log under the staging rules (18 staging columns)."""
    return stage_typed_events(listen_events(spark, data_dir))


def staged_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed catalogue under the staging rules (10 staging columns)."""
    return stage_typed_songs(song_catalog(spark, data_dir))
