"""Tables that change bucket by bucket, and all together or not at all.

Rows are dealt to buckets by a hash of their key. A change writes the new
content of the buckets it touches to new folders. The state, a small table
that names the current folder of every bucket, is written last. Until then
readers see the tables as they were, and a change that stops halfway can be
made again. One writer at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.streaming import tables as versions

STATE = "kind string, name string, bucket int, value string"


@dataclass
class State:
    """What the tables consist of: folders by table and bucket, schemas, last numbers given, changes made."""

    folders: dict[tuple[str, int], str] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    last: dict[str, int] = field(default_factory=dict)
    applied: set[str] = field(default_factory=set)

    def rows(self) -> list[tuple]:
        return ([("folder", name, bucket, value) for (name, bucket), value in self.folders.items()]
                + [("schema", name, None, value) for name, value in self.schemas.items()]
                + [("last", name, None, str(value)) for name, value in self.last.items()]
                + [("applied", name, None, None) for name in self.applied])

    @classmethod
    def of(cls, rows) -> State:
        state = cls()
        for kind, name, bucket, value in rows:
            if kind == "folder":
                state.folders[name, bucket] = value
            elif kind == "schema":
                state.schemas[name] = value
            elif kind == "last":
                state.last[name] = int(value)
            else:
                state.applied.add(name)
        return state


class BucketStore:
    """Tables below ``folder`` in ``buckets`` parts each; the number must stay the same for one folder."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int):
        self.spark, self.folder, self.buckets = spark, folder.rstrip("/"), buckets
        done = versions.complete_versions(spark, f"{self.folder}/state")
        rows = spark.read.schema(STATE).parquet(f"{self.folder}/state/v={done[-1]}").collect() if done else []
        self.state = State.of(rows)
        self._written: set[str] = set()
        self._replaced: list[str] = []

    def rows(self, name: str, buckets: set[int] | None = None, state: State | None = None) -> DataFrame | None:
        """The stored rows of a table, or of some of its buckets; None if it was never written.

        With a ``state`` that is being changed, the rows as they will be.
        """
        state = state or self.state
        if name not in state.schemas:
            return None
        paths = [f"{folder}/bucket={bucket}" for (table, bucket), folder in sorted(state.folders.items())
                 if table == name and (buckets is None or bucket in buckets)]
        if not paths:
            return self.spark.createDataFrame([], state.schemas[name])
        return self.spark.read.schema(state.schemas[name]).parquet(*paths)

    def bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame, key: str) -> set[int]:
        return {r[0] for r in rows.select(self.bucket(key)).distinct().collect()}

    def change(self) -> State:
        """A copy of the state, to be changed by ``replace`` and then committed."""
        return State.of(self.state.rows())

    def replace(self, change: State, name: str, key: str, rows: DataFrame, replaced: set[int],
                kept: DataFrame | None = None) -> DataFrame:
        """Write ``rows`` as the content of the ``replaced`` buckets of a table; return them as written.

        ``kept`` are further rows that were read from these buckets. They lie
        together already and are not moved.
        """
        folder = f"{self.folder}/{name}/{uuid.uuid4().hex}"
        dealt = rows.withColumn("bucket", self.bucket(key)).hint("rebalance", "bucket")
        if kept is not None:
            dealt = dealt.unionByName(kept.withColumn("bucket", self.bucket(key)))
        dealt.write.partitionBy("bucket").parquet(folder)
        change.schemas[name] = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
        for bucket in replaced:
            change.folders.pop((name, bucket), None)
        for child in versions.child_names(self.spark, folder):
            if child.startswith("bucket="):
                change.folders[name, int(child[7:])] = folder
        return self.spark.read.schema(change.schemas[name]).parquet(folder)

    def commit(self, change: State) -> None:
        """Make a change current.

        Folders that this store wrote itself are removed once two later
        changes no longer use them, so readers of the last state can finish.
        """
        rows = self.spark.createDataFrame(change.rows(), STATE)
        rows.coalesce(1).write.parquet(f"{self.folder}/state/v={versions.next_version(self.spark, f'{self.folder}/state')}")
        now = {f"{folder}/bucket={bucket}" for (_, bucket), folder in change.folders.items()}
        before = {f"{folder}/bucket={bucket}" for (_, bucket), folder in self.state.folders.items()}
        versions.remove(self.spark, [path for path in self._replaced if path in self._written])
        self._replaced = sorted(before - now)
        self._written |= now - before
        self.state = change
