"""Drop lines that repeat across documents, keeping one copy of each.

A first scan marks the hashes of all lines in two Bloom filters: one for
hashes seen once, one for hashes seen again. Only lines found in the second
filter can repeat, so only their 128-bit keys are shuffled, to count the
documents that truly hold them and to choose which one keeps the line.

The repeated lines then go to the documents, not the documents to their lines:
each task gets all their keys, with the document that keeps each, and texts
are never shuffled. Only when there are too many of them to hold in memory does
each text move, once, to meet the list of lines it loses.

The filters have a fixed largest size. When a corpus outgrows it, more lines
pass as suspects and are counted exactly; the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.staging import stage, without

BLANKS = b" \t\n\x0b\x0c\r"
SEGMENTS = 1024
# Filter positions are drawn from this many bits and folded to fewer when the
# corpus has fewer lines: 64 MB at most.
MAX_BITS = 1 << 29
BITS_PER_LINE = 16
FLUSH = 1 << 20
# Repeated lines that every task holds at most: 24 bytes each, 48 MB in all.
HELD_LINES = 1 << 21


def line_keys(text: str, min_chars: int) -> list[bytes | None]:
    """The 128-bit key of each line, or None for lines of under ``min_chars``.

    A key is the line without blanks at its ends, A-Z lower-cased.
    """
    keys = []
    for line in text.encode().lower().split(b"\n"):
        line = line.strip(BLANKS)
        long_enough = len(line) >= min_chars and (
            len(line) >= 4 * min_chars or len(line.decode()) >= min_chars)
        keys.append(xxhash.xxh3_128_digest(line) if long_enough else None)
    return keys


def _positions(keys: bytes) -> np.ndarray:
    """Two filter positions for each 16-byte key."""
    return (np.frombuffer(keys, np.uint64) & np.uint64(MAX_BITS - 1)).astype(np.uint32)


def _filter_rows(seen: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Sorted positions hit once and again, by segment of the filter."""
    bits, counts = np.unique(np.concatenate(seen), return_counts=True)
    segment = bits % SEGMENTS
    order = np.argsort(segment, kind="stable")
    bits, counts, segment = bits[order], counts[order], segment[order]
    cuts = np.searchsorted(segment, np.arange(SEGMENTS + 1))
    rows = [(k, bits[a:b].tobytes(), bits[a:b][counts[a:b] > 1].tobytes())
            for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
    yield pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary()),
         pa.array([r[2] for r in rows], pa.binary())], ["segment", "once", "again"])


def _mark_lines(min_chars: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = [], 0
        for batch in batches:
            for text in batch.column(0):
                keys = {k for k in line_keys(text.as_py(), min_chars) if k}
                if keys:
                    seen.append(_positions(b"".join(keys)))
                    held += 2 * len(keys)
                if held >= FLUSH:
                    yield from _filter_rows(seen)
                    seen, held = [], 0
        if seen:
            yield from _filter_rows(seen)
    return run


def _merge_segments(bits: int):
    """Fold all rows of a segment into one bitmap of positions hit again."""
    span = bits // SEGMENTS

    def result(segment: int, again: np.ndarray) -> pa.RecordBatch:
        packed = np.packbits(again, bitorder="little").tobytes()
        return pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([packed], pa.binary())],
                                          ["segment", "bitmap"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            for segment, once, twice in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if segment != current:
                    if current is not None:
                        yield result(current, again)
                    current, seen, again = segment, np.zeros(span, bool), np.zeros(span, bool)
                at = (np.frombuffer(once, np.uint32) // SEGMENTS) % span
                folded, hits = np.unique(at, return_counts=True)
                again[folded[seen[folded] | (hits > 1)]] = True
                again[(np.frombuffer(twice, np.uint32) // SEGMENTS) % span] = True
                seen[folded] = True
        if current is not None:
            yield result(current, again)
    return run


def _repeat_filter(docs: DataFrame, min_chars: int) -> tuple[int, dict[int, bytes]]:
    """The bitmap of positions hit by two lines or more, by segment."""
    marks = stage(docs.select("text").mapInArrow(_mark_lines(min_chars), "segment int, once binary, again binary"),
                  "line-marks")
    lines = (marks.agg(F.sum(F.length("once"))).first()[0] or 0) // 8
    bits = min(MAX_BITS, 1 << max(20, (lines * BITS_PER_LINE).bit_length()))
    merged = (marks.repartition("segment").sortWithinPartitions("segment")
              .mapInArrow(_merge_segments(bits), "segment int, bitmap binary"))
    return bits, {row.segment: bytes(row.bitmap) for row in merged.collect()}


def _suspects(shared, min_chars: int):
    """Keys of a document's lines whose positions were all hit again."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, segments = shared.value
        table = np.zeros((SEGMENTS, bits // SEGMENTS // 8), np.uint8)
        for k, bitmap in segments.items():
            table[k] = np.frombuffer(bitmap, np.uint8)
        for batch in batches:
            ids, found = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys = list({k for k in line_keys(text.as_py(), min_chars) if k})
                if keys:
                    at = _positions(b"".join(keys))
                    offset = (at // SEGMENTS) % (bits // SEGMENTS)
                    hit = (table[at % SEGMENTS, offset >> 3] >> (offset & 7).astype(np.uint8)) & 1
                    for k in np.flatnonzero(hit.reshape(-1, 2).all(1)).tolist():
                        ids.append(doc)
                        found.append(keys[k])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["id", "key"])
    return run


def _sorted_lines(repeated: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the repeated lines in order, and the document that keeps each."""
    found = repeated.select("key", "keeper").toArrow()
    # Keys are all of 16 bytes, so it does no harm that numpy ignores zeros at the end.
    keys = np.concatenate([np.empty(0, "S16"), *(np.array(c.to_pylist(), "S16") for c in found["key"].chunks)])
    order = np.argsort(keys)
    return keys[order], found["keeper"].to_numpy()[order]


def _kept_elsewhere(repeated: tuple[np.ndarray, np.ndarray], keys: list[bytes | None], doc: int) -> set[bytes]:
    """Those of a document's lines that another document keeps."""
    known, keepers = repeated
    own = list({k for k in keys if k})
    if not own or not len(known):
        return set()
    wanted = np.array(own, "S16")
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return {own[k] for k in np.flatnonzero((known[at] == wanted) & (keepers[at] != doc)).tolist()}


def _strip_lines(min_chars: int, shared=None):
    """Remove repeated lines; count all lines and the removed ones.

    The lines to remove follow from the ``shared`` ones and the column id, or
    are listed in the column drop.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, removed = [], [], []
            for text, mark in zip(batch.column("text"), batch.column("id" if shared else "drop")):
                text, mark = text.as_py(), mark.as_py()
                total = gone = text.count("\n") + 1 if text else 1
                keys = line_keys(text, min_chars) if shared or mark else []
                drop = _kept_elsewhere(shared.value, keys, mark) if shared else set(mark or ())
                if drop:
                    text = "\n".join(x for x, k in zip(text.split("\n"), keys) if k not in drop)
                    gone = sum(k not in drop for k in keys)
                texts.append(text)
                totals.append(total)
                removed.append(total - gone)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()),
                 pa.array(removed, pa.int64())], ["row", "text", "n_lines", "n_dropped"])
    return run


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` without the lines that ``min_docs`` documents or more share.

    Lines are compared without blanks at their ends and without the case of
    A-Z; lines of under ``min_chars`` code points always stay. A shared line
    stays in the document with the largest id only. Adds n_lines (before
    dropping) and n_dropped; columns of these names in the input are replaced.

    A null text stays null and counts as one empty line. Rows with equal ids
    count as one document; so do all rows with a null id, which ranks lowest.
    A line repeated within one document stays or goes as a whole. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    own = F.coalesce(F.col(id_col), F.lit(-2**63)).cast("long")
    texts = docs.select(own.alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shared = spark.sparkContext.broadcast(_repeat_filter(texts, min_chars))
    held = stage(texts.mapInArrow(_suspects(shared, min_chars), "id long, key binary"), "line-suspects")
    repeated = stage(held.distinct().groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
                     .where(F.col("n") >= min_docs).select("key", "keeper"), "repeated-lines")
    keep = without(docs, "n_lines", "n_dropped")
    rest = [c for c in keep if c.lower() != text_col.lower()]
    rows = docs.select(own.alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.struct(*rest, F.col(text_col).isNull().alias("no_text")).alias("row"))
    row_type = rows.schema["row"].dataType.simpleString()
    result = f"row {row_type}, text string, n_lines long, n_dropped long"
    if repeated.count() <= HELD_LINES:
        lines = spark.sparkContext.broadcast(_sorted_lines(repeated))
        done = rows.mapInArrow(_strip_lines(min_chars, lines), result)
    else:
        drops = stage(held.join(repeated, "key").where("id <> keeper").groupBy("id")
                      .agg(F.collect_set("key").alias("drop")), "line-drops")
        done = rows.join(drops, "id", "left").select("row", "text", "drop").mapInArrow(_strip_lines(min_chars), result)
    text = F.when(~F.col("row.no_text"), F.col("text"))
    return done.select(*[text.alias(c) if c not in rest else F.col("row")[c].alias(c) for c in keep],
                       "n_lines", "n_dropped")
