"""Reading source tables and storing warehouse tables safely.

Source tables are Parquet datasets named ``<source_dir>/<table>.parquet``.

``TableStore`` keeps each warehouse table as a folder of numbered segments.
A full refresh writes a new base segment; an append writes a new delta
segment.  Spark's file committer writes ``_SUCCESS`` only when a write job
commits, and readers take the newest committed base plus the committed deltas
after it.  So a failed refresh leaves the previous contents readable, and a rerun
replaces them.  Replaced copies stay until ``drop_replaced`` is called.

Tables that belong together are written under one release: readers see its
segments only once the release itself is stored, so all of them switch at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from larkspur.session import delete_folder


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


@dataclass(frozen=True)
class Segment:
    number: int
    kind: str  # "base" or "delta"
    path: str


class TableStore:
    """Versioned Parquet tables under one root folder (any Hadoop file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _release_path(self, release: str) -> str:
        return f"{self.root}/_releases/{release}"

    def _committed(self, path: str) -> bool:
        fs, marker = _fs(self.spark, f"{path}/_SUCCESS")
        return fs.exists(marker)

    def _segments(self, name: str) -> list[Segment]:
        fs, base = _fs(self.spark, self.table_path(name))
        if not fs.exists(base):
            return []
        found = []
        for status in fs.listStatus(base):
            if not status.isDirectory():
                continue
            seg_name = status.getPath().getName()
            if not seg_name.startswith("seg-"):
                continue
            try:
                _, number, kind = seg_name.split("-", 2)
                number_i = int(number)
            except ValueError:
                continue
            kind, _, release = kind.partition(".")
            if release and not self._committed(self._release_path(release)):
                continue
            if self._committed(status.getPath().toString()):
                found.append(Segment(number_i, kind, status.getPath().toString()))
        return sorted(found, key=lambda s: s.number)

    def _next_number(self, name: str) -> int:
        fs, base = _fs(self.spark, self.table_path(name))
        if not fs.exists(base):
            return 1
        numbers = [0]
        for status in fs.listStatus(base):
            parts = status.getPath().getName().split("-", 2)
            if len(parts) == 3 and parts[0] == "seg" and parts[1].isdigit():
                numbers.append(int(parts[1]))
        return max(numbers) + 1

    def live_segments(self, name: str) -> list[Segment]:
        segs = self._segments(name)
        bases = [i for i, s in enumerate(segs) if s.kind == "base"]
        return segs[bases[-1]:] if bases else segs

    def partition_folders(self, name: str) -> dict[str, str]:
        """The newest committed folder of each partition (``column=value``) of table ``name``."""
        found = {}
        for segment in self.live_segments(name):
            fs, path = _fs(self.spark, segment.path)
            for status in fs.listStatus(path):
                if status.isDirectory() and "=" in status.getPath().getName():
                    found[status.getPath().getName()] = status.getPath().toString()
        return found

    def exists(self, name: str) -> bool:
        return bool(self.live_segments(name))

    def write(
        self,
        df: DataFrame,
        name: str,
        mode: str = "replace",
        partition_by: list[str] | None = None,
        release: str | None = None,
    ) -> str:
        """Write ``df`` as a new segment and return its path; ``mode`` is
        ``replace`` or ``append``.  With a ``release``, readers see the segment
        only after ``publish_release``."""
        if mode not in ("replace", "append"):
            raise ValueError(f"unknown mode {mode!r}")
        kind = "base" if mode == "replace" else "delta"
        path = f"{self.table_path(name)}/seg-{self._next_number(name):09d}-{kind}{f'.{release}' if release else ''}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self._written.add(path)
        writer.parquet(path)
        return path

    def drop_replaced(self, name: str) -> list[str]:
        """Delete the copies of table ``name`` that a later one has replaced.

        Only what this object has written is deleted.  Returns the folders of older
        copies that remain, which are for the owner of the storage to delete.
        """
        fs, base = _fs(self.spark, self.table_path(name))
        live = {segment.path.rsplit("/", 1)[-1] for segment in self.live_segments(name)}
        remaining = []
        for status in fs.listStatus(base):
            folder = status.getPath().getName()
            if not folder.startswith("seg-") or folder in live:
                continue
            path = f"{self.table_path(name)}/{folder}"
            if path in self._written:
                delete_folder(self.spark, path)
            else:
                remaining.append(path)
        return remaining

    def publish_release(self, release: str, names: Sequence[str]) -> None:
        """Show readers all segments written under ``release``, at once."""
        manifest = self.spark.createDataFrame([(release, list(names))], "release string, tables array<string>")
        manifest.coalesce(1).write.parquet(self._release_path(release))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The committed contents of table ``name``."""
        segs = self.live_segments(name)
        if not segs:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no committed data under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*[s.path for s in segs])

    def count(self, name: str) -> int:
        return self.read(name).count() if self.exists(name) else 0


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types; extra columns dropped."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def recreate_table(store: TableStore, name: str, schema: T.StructType) -> str:
    """Replace table ``name`` with an empty table of ``schema``."""
    return store.write(store.spark.createDataFrame([], schema), name, "replace")


def full_refresh(
    df: DataFrame, store: TableStore, name: str, schema: T.StructType, release: str | None = None
) -> str:
    """Replace the contents of ``name`` with ``df`` conformed to ``schema``, at
    once or with ``release``; a rerun with the same input leaves the same table."""
    return store.write(_conform(df, schema), name, "replace", release=release)


def append_load(df: DataFrame, store: TableStore, name: str, schema: T.StructType) -> str:
    """Add the rows of ``df``, conformed to ``schema``, without truncating;
    a rerun adds them again."""
    return store.write(_conform(df, schema), name, "append")
