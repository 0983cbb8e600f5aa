"""Published tables with atomic replacement.

A published table is a folder of immutable versions plus a commit log::

    <root>/<table>/_versions/<version>/   Parquet files of one complete load
    <root>/<table>/_commits/<seq>         markers: "<version>[+<version>...]~<serial>"

A load writes a new version folder first; only when that write has finished
is its marker moved into place, which fails if another load has taken the same
sequence number. Readers take the marker with the highest sequence number, so at any
moment a table shows either its complete previous contents or its complete new
contents. A load that stops part-way leaves a version folder without a marker,
which readers never see. ``serial`` carries a key counter across reloads
(see :func:`encore.operators.numbering.serial_key`). A marker that names several
versions shows their rows together, so that an append writes new rows only.

With a ``database``, every table also has a lasting name in the session's
catalogue, ``<database>.<table>``, which any session can read. The name is a view
of the current version; one catalogue call switches it, with its columns and
registered partitions.

All file-system calls go through Hadoop's ``FileSystem`` API, so the same code
works on local disk, HDFS and object stores.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_MARKER = re.compile(r"^\d{20}$")

# An append that would make a table of more versions than this merges them.
MAX_APPENDED = 50


class CommitConflict(RuntimeError):
    """Another load was published since this one read the table."""


@dataclass(frozen=True)
class Version:
    """One committed version of a published table."""

    sequence: int
    name: str
    serial_high: int
    paths: tuple[str, ...]

    @property
    def path(self) -> str:
        """The folder of a table that was loaded in one piece."""
        return self.paths[0]


class Warehouse:
    """A set of published tables under one root folder, named in ``database`` if given."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- file-system helpers -------------------------------------------------
    def _fs(self, path: str):
        p = self._Path(path)
        return p, p.getFileSystem(self._conf)

    def _list_names(self, folder: str) -> list[str]:
        p, fs = self._fs(folder)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _version(self, table: str, sequence: int, name: str, serial_high: int) -> Version:
        folder = f"{self.table_path(table)}/_versions"
        return Version(sequence, name, serial_high, tuple(f"{folder}/{part}" for part in name.split("+")))

    # -- reading -------------------------------------------------------------
    def current(self, table: str) -> Version | None:
        """The latest committed version of ``table``, or None."""
        commits = f"{self.table_path(table)}/_commits"
        latest = max(filter(_MARKER.match, self._list_names(commits)), default=None)
        if latest is None:
            return None
        marker, fs = self._fs(f"{commits}/{latest}")
        stream = fs.open(marker)
        try:
            name, serial = stream.readUTF().split("~")
        finally:
            stream.close()
        return self._version(table, int(latest), name, int(serial))

    def tables(self) -> list[str]:
        """Names of all tables under the root, in order."""
        return sorted(self._list_names(self.root))

    def exists(self, table: str) -> bool:
        return self.current(table) is not None

    def read(self, table: str, schema=None) -> DataFrame:
        """Read the current contents of ``table``."""
        version = self.current(table)
        if version is None:
            raise FileNotFoundError(f"table {table!r} has no committed version under {self.root}")
        reader = self.spark.read if len(version.paths) > 1 else self.spark.read.option("basePath", version.path)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*version.paths)

    # -- writing -------------------------------------------------------------
    def write_version(self, table: str, df: DataFrame, partition_by=None) -> str:
        """Write ``df`` as a new, not yet visible version; return its name."""
        name = uuid.uuid4().hex
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.table_path(table)}/_versions/{name}")
        return name

    def read_version(self, table: str, name: str) -> DataFrame:
        path = f"{self.table_path(table)}/_versions/{name}"
        return self.spark.read.option("basePath", path).parquet(path)

    def _place_marker(self, commits: str, sequence: int, text: str) -> bool:
        """Write a marker; False if another load has taken ``sequence``."""
        draft, fs = self._fs(f"{commits}/_draft-{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        stream.writeUTF(text)
        stream.close()
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        never_overwrite = self.spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        files = hadoop.FileContext.getFileContext(fs.getUri(), self._conf)
        try:
            files.rename(draft, self._Path(f"{commits}/{sequence:020d}"), never_overwrite)
        except Py4JJavaError as error:
            fs.delete(draft, False)
            if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
                return False
            raise
        return True

    def commit(self, table: str, name: str, serial_high: int = 0, after: int | None = None,
               partition_by=None, schema=None) -> Version:
        """Make version ``name`` the current contents of ``table`` atomically.

        With ``after``, the sequence number that the load started from (0: no
        version), it raises :class:`CommitConflict` if another load came first.
        """
        commits = f"{self.table_path(table)}/_commits"
        p, fs = self._fs(commits)
        fs.mkdirs(p)
        while True:
            latest = self.current(table)
            seq = latest.sequence if latest else 0
            if after is not None and seq != after:
                raise CommitConflict(f"{table}: version {seq} was published by another load; load it again")
            if self._place_marker(commits, seq + 1, f"{name}~{serial_high}"):
                version = self._version(table, seq + 1, name, serial_high)
                if self.database:
                    self._switch_name(table, version, partition_by, schema or self.read(table).schema)
                return version

    def _switch_name(self, table: str, version: Version, partition_by, schema) -> None:
        """Let ``<database>.<table>`` show ``version``.

        Each version is a catalogue table of its own behind the view. The one
        before the last is dropped from the catalogue, not from storage, so a
        query that has just looked up the view still finds its table.
        """
        def behind(sequence: int) -> str:
            return f"`{self.database}`.`{table}_v{sequence}`"

        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        partitions = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        location = version.path.replace("\\", "\\\\").replace("'", "\\'")
        now = behind(version.sequence)
        self.spark.sql(f"DROP TABLE IF EXISTS {now}")
        self.spark.sql(f"CREATE TABLE {now} ({columns}) USING parquet {partitions} LOCATION '{location}'")
        if partition_by:
            self.spark.sql(f"ALTER TABLE {now} RECOVER PARTITIONS")
        self.spark.sql(f"CREATE OR REPLACE VIEW `{self.database}`.`{table}` AS SELECT * FROM {now}")
        self.spark.sql(f"DROP TABLE IF EXISTS {behind(version.sequence - 2)}")

    def replace(self, table: str, df: DataFrame, partition_by=None, serial_high: int = 0) -> Version:
        """Replace the contents of ``table`` with ``df`` in one atomic switch."""
        name = self.write_version(table, df, partition_by)
        return self.commit(table, name, serial_high, partition_by=partition_by, schema=df.schema)

    def append(self, table: str, df: DataFrame, merge: Callable[[DataFrame], DataFrame] | None = None,
               serial_high: int | None = None) -> Version:
        """Add the rows of ``df`` to ``table`` in one atomic step, without writing
        the earlier ones again (but after many appends, when all rows are written
        together, passed through ``merge`` if given).

        Raises :class:`CommitConflict` if another load is published meanwhile.
        Appended tables have no catalogue name.
        """
        return self.append_version(table, self.write_version(table, df), merge, serial_high)

    def append_version(self, table: str, name: str, merge: Callable[[DataFrame], DataFrame] | None = None,
                       serial_high: int | None = None) -> Version:
        """As :meth:`append`, for rows that are written as version ``name`` already.

        ``<version>/<column>=<value>`` names one partition of a version.
        """
        current = self.current(table)
        if current and len(current.paths) >= MAX_APPENDED:
            rows = self.read(table).unionByName(self.read_version(table, name))
            name = self.write_version(table, merge(rows) if merge else rows)
        elif current:
            name = f"{current.name}+{name}"
        if serial_high is None:
            serial_high = current.serial_high if current else 0
        return self.commit(table, name, serial_high, after=current.sequence if current else 0)

    def create_if_missing(self, table: str, schema) -> bool:
        """Publish an empty table with ``schema`` unless ``table`` already has
        contents; existing tables are left alone. Returns True if created."""
        if self.exists(table):
            return False
        name = self.write_version(table, self.spark.createDataFrame([], schema))
        try:
            self.commit(table, name, after=0)
        except CommitConflict:  # another session has just created or loaded it
            return False
        return True

    def register_views(self, tables) -> None:
        """Expose the current version of each table as a temporary view."""
        for table in tables:
            if self.exists(table):
                self.read(table).createOrReplaceTempView(table)


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this process created earlier in the same run.

    Only for intermediate results a job wrote itself (never for a path that
    came from an argument, a setting or the data).
    """
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
