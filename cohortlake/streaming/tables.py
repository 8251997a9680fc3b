"""Versioned result tables that streams upsert into, one version per micro-batch.

Without a transactional table format, an upsert writes the merged table as
a new version folder ``v=<batch id>``; a reader takes the newest complete
version. A re-executed batch after a failure reads the newest version
*before* its own and overwrites its own folder, so replays are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def complete_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Batch ids of the fully written versions, ascending."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    fs, root = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []


def next_version(spark: SparkSession, table_dir: str) -> int:
    """A version number above all present ones, half-written ones included."""
    return 1 + max((int(n[2:]) for n in child_names(spark, table_dir) if n.startswith("v=")), default=0)


def remove(spark: SparkSession, paths: list[str]) -> None:
    """Remove folders that the caller wrote itself."""
    for path in paths:
        fs, root = _fs(spark, path)
        fs.delete(root, True)


def read_before(spark: SparkSession, table_dir: str, batch_id: int, schema) -> DataFrame:
    """The newest complete version older than ``batch_id`` (empty if none)."""
    older = [v for v in complete_versions(spark, table_dir) if v < batch_id]
    if not older:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_dir}/v={older[-1]}")


def write_version(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_dir}/v={batch_id}")


class VersionWriter:
    """Writes table versions and retires the older ones it wrote itself.

    Only versions written by this writer (this run of the stream) are ever
    removed, and the newest ``keep`` stay, so a replayed batch still finds
    the version before it.
    """

    def __init__(self, spark: SparkSession, table_dir: str, keep: int = 2):
        self.spark, self.table_dir, self.keep = spark, table_dir, keep
        self.written: list[int] = []

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_version(df, self.table_dir, batch_id)
        if batch_id not in self.written:
            self.written.append(batch_id)
        while len(self.written) > self.keep:
            old = self.written.pop(0)
            fs, p = _fs(self.spark, f"{self.table_dir}/v={old}")
            fs.delete(p, True)


def read_latest(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    versions = complete_versions(spark, table_dir)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_dir}/v={versions[-1]}")
