"""Tables dealt into buckets by a key, of which a merge rewrites only those that it changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.sources.tables import TableStore

BUCKET = "bucket"


class KeyBuckets:
    """Rows of table ``name`` in ``buckets`` folders by a hash of ``key``.

    A merge adds a segment that holds the changed buckets only; readers take each
    bucket from the newest committed segment that has it, so a merge that stops
    half way changes nothing.  The number of buckets stays fixed for a table.  Replaced
    buckets stay stored until the whole table has been replaced and
    ``TableStore.drop_replaced`` is called.
    """

    def __init__(self, store: TableStore, name: str, key: str, schema: T.StructType, buckets: int = 64):
        self.store, self.name, self.key, self.schema, self.buckets = store, name, key, schema, buckets

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(BUCKET, F.pmod(F.xxhash64(self.key), self.buckets).cast("int"))

    def _write(self, rows: DataFrame, mode: str, buckets: int) -> None:
        dealt = self._dealt(rows).repartition(buckets, BUCKET)
        self.store.write(dealt, self.name, mode, partition_by=[BUCKET])

    def replace(self, rows: DataFrame) -> None:
        """Store ``rows`` as the whole table."""
        self._write(rows, "replace", self.buckets)

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> list[int]:
        """Store ``combine`` of the present and the new rows; returns the rewritten buckets.

        ``combine`` must treat each key by itself, as it sees only buckets with new rows.
        """
        changed = sorted(r[BUCKET] for r in self._dealt(rows).select(BUCKET).distinct().collect())  # at most ``buckets``
        if changed:
            self._write(combine(self.read(changed).unionByName(rows)), "append", len(changed))
        return changed

    def read(self, only: list[int] | None = None) -> DataFrame:
        """The table's rows, or those of some buckets."""
        folders = self.store.partition_folders(self.name)
        wanted = [path for part, path in folders.items() if only is None or int(part.split("=")[1]) in only]
        spark = self.store.spark
        return spark.read.parquet(*wanted) if wanted else spark.createDataFrame([], self.schema)
