"""Stored tables on plain Parquet: folders of rows and one pointer to the live ones.

Every write puts its rows into a new folder, partitioned by at most one column, and then
moves the table's pointer: a small file that names the live folder of each partition. Rows
are never changed in place, so a failed write leaves the table as it was, and a change to
one month writes that month only. Pointers are numbered and created exclusively; if another
writer was faster, the change is made again from its result. Folders no longer named are left
to a retention job.

Upserts are keyed: per key the row last in ``order`` wins, and stored rows keep their ordering
columns, so an older delivery landing late never overwrites a newer one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRIES = 10
# Enough for some 50,000 keys a file; by default each file would carry 1 MB.
BLOOM_BYTES = 65536


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        context = self.spark.sparkContext
        p = context._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(context._jsc.hadoopConfiguration()), p

    def _names(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []

    def _pointer(self, name: str) -> tuple[int, dict | None]:
        """Number and content of the table's pointer; 0 and None without a table."""
        number = max((int(n[:-5]) for n in self._names(f"{self.root}/{name}/_current") if n.endswith(".json")), default=0)
        if not number:
            return 0, None
        fs, p = self._fs(f"{self.root}/{name}/_current/{number}.json")
        stream = fs.open(p)
        try:
            return number, json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def exists(self, name: str) -> bool:
        return self._pointer(name)[1] is not None

    def marks(self, name: str) -> dict:
        """What loads noted with the table, such as the date they go on from."""
        return (self._pointer(name)[1] or {}).get("marks", {})

    def partitions(self, name: str) -> list[str]:
        """Values of the table's partitions."""
        return sorted((self._pointer(name)[1] or {}).get("parts", {}))

    def read(self, name: str, schema: T.StructType | str | None = None, partitions: Iterable[str] | None = None) -> DataFrame:
        """The table's live rows, or those of some ``partitions``; an empty ``schema`` frame without a table."""
        pointer = self._pointer(name)[1]
        if pointer is None and schema is None:
            raise FileNotFoundError(f"{self.root}/{name}")
        return self._rows(name, pointer, partitions) if pointer else self.spark.createDataFrame([], schema)

    def _rows(self, name: str, pointer: dict, partitions: Iterable[str] | None) -> DataFrame:
        wanted = pointer["parts"] if partitions is None else set(map(str, partitions))
        folders = [f"{self.root}/{name}/{folder}" for value, folder in pointer["parts"].items() if value in wanted]
        schema = T.StructType.fromJson(pointer["schema"])
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _write_version(self, name: str, rows: DataFrame, partition: str | None, sort_by: list[str], dealt: bool) -> dict[str, str]:
        """Write ``rows`` into a new folder; returns the folder of each partition value."""
        version = uuid.uuid4().hex
        if partition:
            rows = rows.withColumn("_part", F.col(partition).cast("string"))
        if partition and not dealt:  # few files per partition, whatever the number of shuffle partitions
            rows = rows.hint("rebalance", "_part")
        if sort_by:  # rows of one key lie together, so a read of few keys skips most row groups
            rows = rows.sortWithinPartitions(*["_part"][: bool(partition)], *sort_by)
        writer = rows.write.partitionBy("_part") if partition else rows.write
        for key in sort_by[:1]:
            writer = writer.option(f"parquet.bloom.filter.enabled#{key}", "true").option("parquet.bloom.filter.max.bytes", BLOOM_BYTES)
        writer.parquet(f"{self.root}/{name}/{version}")
        if not partition:
            return {"": version}
        leafs = [leaf for leaf in self._names(f"{self.root}/{name}/{version}") if leaf.startswith("_part=")]
        return {unquote(leaf[6:]): f"{version}/{leaf}" for leaf in leafs}

    def merge(
        self,
        name: str,
        merged: Callable[[DataFrame | None], DataFrame],
        partition_by: list[str] | None = None,
        touched: Iterable[str] | None = None,
        marks: dict | None = None,
        sort_by: list[str] | None = None,
        dealt: bool = False,
    ) -> None:
        """Put ``merged(stored rows)`` in place of the ``touched`` partitions, or of the whole table.

        With ``dealt`` each partition's rows lie in few tasks already, and aren't moved again.
        """
        touched = None if touched is None or not partition_by else set(map(str, touched))
        for _ in range(TRIES):
            number, old = self._pointer(name)
            rows = merged(self._rows(name, old, touched) if old else None)
            new = self._write_version(name, rows, partition_by[0] if partition_by else None, sort_by or [], dealt)
            kept = {v: p for v, p in old["parts"].items() if v not in touched} if old and touched is not None else {}
            noted = {**(old or {}).get("marks", {}), **(marks or {})}
            text = json.dumps({"schema": rows.schema.jsonValue(), "parts": {**kept, **new}, "marks": noted})
            fs, p = self._fs(f"{self.root}/{name}/_current/{number + 1}.json")
            try:
                out = fs.create(p, False)
            except Py4JJavaError:
                if self._pointer(name)[0] == number:
                    raise
                continue
            out.write(bytearray(text.encode()))
            out.close()
            return
        raise RuntimeError(f"{name}: other writers were faster {TRIES} times")

    def overwrite(self, name: str, rows: DataFrame, partition_by: list[str] | None = None, marks: dict | None = None) -> None:
        """Replace the table wholly."""
        self.merge(name, lambda _: rows, partition_by, marks=marks)

    def replace_partitions(self, name: str, rows: DataFrame, partition_by: list[str], touched: Iterable[str] = ()) -> None:
        """Replace the partitions present in ``rows``, and empty the ``touched`` ones that it lacks."""
        self.merge(name, lambda _: rows, partition_by, touched)

    def upsert(self, name: str, batch: DataFrame, keys: list[str], order: list[str]) -> None:
        """Merge ``batch`` into an unpartitioned table: per key the row last in ``order`` wins."""
        self.merge(name, lambda stored: last_per_key(added(stored, batch), keys, order))

    def replace_from(self, name: str, batch: DataFrame, key: str, date_col: str, from_dates: DataFrame) -> None:
        """Delete each key's rows from its ``from_date`` on, then insert ``batch``; other keys keep every row."""
        gone = (F.col(key) == F.col("_key")) & (F.col(date_col) >= F.col("from_date"))
        starts = from_dates.select(F.col(key).alias("_key"), "from_date")
        self.merge(name, lambda stored: added(stored.join(starts, gone, "left_anti") if stored else None, batch))


def added(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Stored rows, if any, and those of ``batch``."""
    return batch if stored is None else stored.unionByName(batch.select(*stored.columns))


def last_per_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the maximum of ``order`` (all columns of the winning row)."""
    others = [c for c in rows.columns if c not in keys]
    winner = F.max(F.struct(*order, *[c for c in others if c not in order])).alias("w")
    return rows.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"w.{c}").alias(c) for c in others])
