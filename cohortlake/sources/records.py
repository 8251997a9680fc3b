"""Read comma-separated records that may span lines, in parallel.

A line break inside quotes belongs to its value, so a line may be a whole
record or a part of one, depending on all quotes before it. Files are still
read in blocks: a first scan counts the quotes of each block, which tells
whether the next block starts inside quotes. The second scan then cuts every
block into records by itself. Only records that cross from one block into
another are put together afterwards.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = "file string, opened long, block long, first boolean, closed boolean, record string"


def split_fields(record: str, sep: str = ",") -> list[str | None]:
    """The fields of one record; an empty field is None, two quotes are an empty text."""
    if '"' not in record:
        return [field or None for field in record.split(sep)]
    s = re.escape(sep)
    fields = re.finditer(f'(?:^|{s})(?:"([^"]*(?:""[^"]*)*)"([^{s}]*)|([^{s}]*))', record)
    return [m[3] or None if m[1] is None else m[1].replace('""', '"') + m[2] for m in fields]


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """The lines of each block in a batch; lines of one block lie together."""
    files, blocks = batch.column(1), batch.column(2).to_numpy()
    changed = np.flatnonzero(blocks[1:] != blocks[:-1]) + 1
    if len(batch) > 1:
        other = pc.not_equal(files.slice(1), files.slice(0, len(batch) - 1)).to_numpy(zero_copy_only=False)
        changed = np.union1d(changed, np.flatnonzero(other) + 1)
    cuts = [0, *changed.tolist(), len(batch)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield (files[a].as_py(), int(blocks[a])), batch.column(0).slice(a, b - a)


def _inside_after(lines: pa.Array, inside: bool) -> np.ndarray:
    """Whether each line ends inside quotes, given how the first one starts."""
    return (np.cumsum(pc.count_substring(lines, '"').to_numpy()) + inside) % 2 == 1


def _block_quotes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: whether it turns outside into inside, and whether a record ends in it for either start."""
    found: dict[tuple[str, int], list[bool]] = {}
    for batch in batches:
        for key, lines in _runs(batch):
            odd, ends_outside, ends_inside = found.get(key, [False, False, False])
            after = _inside_after(lines, odd)
            found[key] = [bool(after[-1]), ends_outside or not after.all(), ends_inside or bool(after.any())]
    rows = [(*key, *value) for key, value in found.items()]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5,
                                              [pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.bool_()])]
    yield pa.RecordBatch.from_arrays(columns, ["file", "block", "odd", "ends_outside", "ends_inside"])


def _openers(rows) -> dict[tuple[str, int], int]:
    """For each block that starts inside quotes, the block in which that record began."""
    files = defaultdict(list)
    for r in rows:
        files[r.file].append(r)
    openers = {}
    for file, blocks in files.items():
        inside, opened = False, 0
        for r in sorted(blocks, key=lambda r: r.block):
            if inside:
                openers[file, r.block] = opened
            if not inside or r.ends_inside:  # a record ended here, so the open one began here
                opened = r.block
            inside ^= r.odd
    return openers


def _cut(shared):
    """Whole records, and pieces of those that cross into another block."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        openers = shared.value
        key, open_lines, opened, inside, first = None, [], 0, False, False
        done: list[tuple] = []

        def finish(closed: bool) -> None:
            nonlocal open_lines, opened, first
            done.append((*key[:1], opened, key[1], first, closed, "\n".join(open_lines)))
            open_lines, opened, first = [], key[1], False

        def rows() -> pa.RecordBatch:
            types = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.string()]
            columns = [pa.array(c, t) for c, t in zip(zip(*done) if done else [[]] * 6, types)]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, ["file", "opened", "block", "first", "closed", "record"])

        for batch in batches:
            for now, lines in _runs(batch):
                if now != key:
                    if open_lines:
                        finish(closed=False)
                    key, inside = now, now in openers
                    opened, first = openers.get(now, now[1]), now[1] == 0
                after = _inside_after(lines, inside)
                for line, still in zip(lines.to_pylist(), after.tolist()):
                    open_lines.append(line)
                    if not still:
                        finish(closed=True)
                inside = bool(after[-1])
            yield rows()
        if open_lines:
            finish(closed=False)
        yield rows()
    return run


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(record, complete) of every record below ``path`` but each file's first, the header.

    complete is false for a record whose last quote is never closed. Line
    breaks are line feeds, with or without a carriage return before them.
    Empty lines between records are no records. A record must fit a task.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")))
    quotes = lines.mapInArrow(_block_quotes, "file string, block long, odd boolean, ends_outside boolean, ends_inside boolean")
    openers = _openers(quotes.collect())
    pieces = lines.mapInArrow(_cut(spark.sparkContext.broadcast(openers)), RECORD)
    # Only a block's last record and its first piece, if it starts inside quotes, can cross into another.
    crosses = ~F.col("closed") | (F.col("opened") != F.col("block"))
    joined = pieces.where(crosses).groupBy("file", "opened").agg(
        F.array_sort(F.collect_list(F.struct("block", "record", "closed", "first"))).alias("p"))
    whole = pieces.where(~crosses).select("first", "closed", "record").union(joined.select(
        F.element_at("p", 1)["first"], F.exists("p", lambda x: x["closed"]),
        F.array_join(F.transform("p", lambda x: x["record"]), "\n")))
    record = F.regexp_replace("record", "\r$", "")
    return whole.where(~F.col("first")).select(record.alias("record"), F.col("closed").alias("complete")).where("record <> ''")


def read_fields(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """``read_records`` with the fields of each record; see ``split_fields``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = [split_fields(record, sep) for record in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(fields, pa.list_(pa.string()))],
                                             ["record", "complete", "fields"])
    return read_records(spark, path).mapInArrow(run, "record string, complete boolean, fields array<string>")
