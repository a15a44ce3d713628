"""Tables that a stream keeps up to date, micro-batch by micro-batch.

A table is a set of Parquet folders and a list that names the live ones.  A
micro-batch writes new folders first and then a new list, which appears in one
step, so readers see all of a batch or nothing.  A batch that runs again starts
from the list before it and so replaces what its first attempt did.

Folders and lists that are no longer needed are removed some batches later, if
this run made them; those of earlier runs stay.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession


class Versions:
    """The lists of live folders under ``root``, one for each micro-batch."""

    KEPT = 10  # batches for which readers may still use what was replaced

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self.root = spark, root.rstrip("/")
        self._made: list[tuple[int, str]] = []
        self._dead: list[tuple[int, str]] = []

    def _path(self, path: str):
        found = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self._spark._jsc.hadoopConfiguration()), found

    def _last(self, before: int | None) -> dict[str, Any]:
        files, folder = self._path(f"{self.root}/versions")
        names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        names = sorted(n for n in names if n.endswith(".json") and not n.startswith(".") and (before is None or int(n.split("-")[0]) < before))
        if not names:
            return {"live": [], "facts": {}}
        files, path = self._path(f"{self.root}/versions/{names[-1]}")
        stream = files.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def live(self, before: int | None = None) -> list[dict[str, Any]]:
        """Live folders as of the latest batch, or of the last one ``before`` a batch."""
        return self._last(before)["live"]

    def facts(self, before: int | None = None) -> dict[str, Any]:
        """What the batch noted beside its folders."""
        return self._last(before)["facts"]

    def write(self, rows: DataFrame, batch_id: int) -> str:
        """Write a new folder; it counts once it is published."""
        path = f"{self.root}/rows/{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(path)
        self._made.append((batch_id, path))
        return path

    def publish(self, batch_id: int, live: list[dict[str, Any]], facts: dict[str, Any] | None = None) -> None:
        name = f"{batch_id:012d}-{uuid.uuid4().hex[:12]}.json"
        files, hidden = self._path(f"{self.root}/versions/.{name}")
        stream = files.create(hidden)
        stream.write(bytearray(json.dumps({"live": live, "facts": facts or {}}).encode()))
        stream.close()
        if not files.rename(hidden, self._path(f"{self.root}/versions/{name}")[1]):
            raise OSError(f"cannot publish {name} under {self.root}")
        used = {f["path"] for f in live}
        self._dead += [(batch_id, path) for _, path in self._made if path not in used]
        self._made = [(b, path) for b, path in self._made if path in used]
        self._dead.append((batch_id + 1, f"{self.root}/versions/{name}"))
        for _, path in [d for d in self._dead if d[0] < batch_id - self.KEPT]:
            files.delete(self._path(path)[1], True)
        self._dead = [d for d in self._dead if d[0] >= batch_id - self.KEPT]


class MergedTable:
    """Rows that merge by key, such as sums, kept in levels of larger and larger folders.

    ``merge`` makes one row of all rows with equal ``keys``; it gives the
    columns of ``schema`` again, and merging in steps must give the same as
    merging at once.  When a level has ``fanout`` folders, they become one of
    the next level, sorted by key.  After n batches a read opens up to
    ``fanout`` folders for each of log(n) levels.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str], merge: Callable[[DataFrame], DataFrame], fanout: int = 8):
        self._spark, self._schema, self._keys, self._merge, self._fanout = spark, schema, keys, merge, fanout
        self.versions = Versions(spark, root)

    def _rows(self, live: list[dict[str, Any]]) -> DataFrame:
        if not live:
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(*[f["path"] for f in live])

    def add(self, rows: DataFrame, batch_id: int, facts: dict[str, Any] | None = None) -> None:
        """Merge a micro-batch's rows into the table."""
        live = self.versions.live(batch_id)
        live.append({"path": self.versions.write(self._merge(rows), batch_id), "level": 0})
        level = 0
        while len(full := [f for f in live if f["level"] == level]) >= self._fanout:
            merged = self._merge(self._rows(full)).repartitionByRange(*self._keys).sortWithinPartitions(*self._keys)
            path = self.versions.write(merged, batch_id)
            live = [f for f in live if f["level"] != level] + [{"path": path, "level": level + 1}]
            level += 1
        self.versions.publish(batch_id, live, facts)

    def parts(self) -> DataFrame:
        """All rows as of the latest micro-batch, not merged: a key may have several."""
        return self._rows(self.versions.live())

    def read(self, before: int | None = None) -> DataFrame:
        """One row for each key, as of the latest micro-batch or of the last one ``before`` a batch."""
        return self._merge(self._rows(self.versions.live(before)))
