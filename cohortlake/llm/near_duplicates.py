"""Near-duplicate documents by banded MinHash, odd sketches and an exact check.

1. Documents with the same shingle set are one class, represented by its
   smallest id; only representatives go on.
2. Bands of MinHash samples put similar representatives into common buckets.
3. An odd sketch folds a document's MinHash samples into a bitmap of parities.
   The bits in which two bitmaps differ estimate how many samples differ, so
   one XOR per candidate pair rules out nearly all dissimilar pairs.
4. Pairs that remain are confirmed on their full shingle sets.

A bucket of many copies does not yield all its pairs. First each member is
checked against the bucket's smallest id, which joins most copies into one
component. Members that are still apart are then compared with blocks of
sketches, and where a sketch is near, with the texts of that block. So every
two components that share a bucket are compared in full, no link between them
is lost, and what is written stays in proportion to the documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.components import connected_components
from cohortlake.llm.shingles import digest, mix, shingle_sets
from cohortlake.llm.staging import stage

# 32 bands of 4 samples miss a pair of similarity 0.8 once in 20 million times.
BANDS, ROWS = 32, 4
SKETCH_SAMPLES = 512
SKETCH_WORDS = 32
SKETCH_BITS = 64 * SKETCH_WORDS
BLOCK = 256
# Ids that are sent to the texts at most, about 60 bytes each in memory. With
# more of them, texts move to meet their ids.
SENT_IDS = 1 << 20

_rng = np.random.default_rng(7)
_SCALE = (_rng.integers(0, 2**32, SKETCH_SAMPLES, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)[:, None]
_SHIFT = _rng.integers(0, 2**32, SKETCH_SAMPLES, dtype=np.uint64).astype(np.uint32)[:, None]
_SALT = mix(np.arange(1, SKETCH_SAMPLES + 1, dtype=np.uint64))


def minhash(shingles: np.ndarray, samples: int) -> np.ndarray:
    """The smallest value of the set under each of so many random permutations."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(samples, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(least, (_SCALE[:samples] * short[None, at:at + 1024] + _SHIFT[:samples]).min(axis=1), out=least)
    return least


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps (rows of 64-bit words) of the samples of each document."""
    place = mix(samples.astype(np.uint64) ^ _SALT) & np.uint64(SKETCH_BITS - 1)
    bit = np.uint64(1) << (place & np.uint64(63))
    word = place >> np.uint64(6)
    return np.stack([np.bitwise_xor.reduce(np.where(word == k, bit, np.uint64(0)), axis=1)
                     for k in range(SKETCH_WORDS)], axis=1)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each document and band."""
    rows = samples.astype(np.uint64).reshape(len(samples), BANDS, ROWS)
    key = np.broadcast_to(_SALT[:BANDS], rows.shape[:2])
    for k in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return key


def most_differing_bits(similarity: float) -> int:
    """Sketch bits in which a pair of this similarity differs at the very most.

    Five standard deviations above the expected number.
    """
    apart = 1 - similarity
    differing = SKETCH_SAMPLES * apart + 5 * (SKETCH_SAMPLES * apart * similarity) ** 0.5
    return int(SKETCH_BITS / 2 * (1 - np.exp(-4 * differing / SKETCH_BITS)))


def _matching(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of ``docs`` with a stored table of ids, without a shuffle of texts if ids are few enough."""
    return docs.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, ids.columns[0], how)


def _signatures(width: int):
    """Set size, identity and bucket keys of each text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sizes, sets, samples = [], [], []
                for shingles in shingle_sets(part.column(1), width):
                    sizes.append(len(shingles))
                    sets.append(digest(shingles))
                    samples.append(minhash(shingles, BANDS * ROWS))
                keys = band_keys(np.array(samples, np.uint32)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                     pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * BANDS, keys.ravel())],
                    ["id", "n_shingles", "set_key", "bands"])
    return run


def _profiles(width: int):
    """Set size, odd sketch and bucket keys of each text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sets = list(shingle_sets(part.column(1), width))
                samples = np.array([minhash(s, SKETCH_SAMPLES) for s in sets])
                sketch, keys = odd_sketches(samples).view(np.int64), band_keys(samples[:, :BANDS * ROWS]).view(np.int64)
                ends = np.arange(len(part) + 1, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.ListArray.from_arrays(ends * SKETCH_WORDS, sketch.ravel()),
                     pa.ListArray.from_arrays(ends * BANDS, keys.ravel())],
                    ["id", "n_shingles", "sketch", "bands"])
    return run


def _confirm(width: int, percent: int):
    """Pairs of a pivot text and the member texts that follow it, if similar enough."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot_id = pivot = None
        for batch in batches:
            left, right = [], []
            sets = shingle_sets(batch.column(3), width)
            for a, b, shingles in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), sets):
                if b is None:
                    pivot_id, pivot = a, shingles
                    continue
                if pivot_id != a:
                    raise ValueError(f"the pivot text {a} is missing")
                common = len(np.intersect1d(pivot, shingles, assume_unique=True))
                if 100 * common >= percent * (len(pivot) + len(shingles) - common):
                    left.append(a)
                    right.append(b)
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])
    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose full sets are similar enough.

    Members of one pivot are dealt out in chunks, each with its own copy of
    the pivot's text, so a pivot with many members is many small tasks.
    """
    part = F.pmod(F.xxhash64("b"), F.ceil(F.col("n") / BLOCK)).cast("int")
    counts = pairs.groupBy("a").agg(F.count("*").alias("n"))
    dealt = stage(pairs.join(counts, "a").select("a", "b", part.alias("part")), "pairs")
    members = dealt.join(texts, dealt.b == texts.id).select("a", "part", "b", "text")
    pivots = dealt.select("a", "part").distinct().join(texts, F.col("a") == texts.id).select(
        "a", "part", F.lit(None).cast("long").alias("b"), "text")
    together = (pivots.union(members).repartition("a", "part")
                .sortWithinPartitions("a", "part", F.col("b").asc_nulls_first()))
    return stage(together.mapInArrow(_confirm(width, percent), "a long, b long"), "confirmed")


def _bits_apart(x: str, y: str) -> Column:
    differing = F.zip_with(f"{x}.sketch", f"{y}.sketch", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return F.aggregate(differing, F.lit(0), lambda total, bits: total + bits)


def _plausible(x: str, y: str, percent: int) -> Column:
    """Whether set sizes and sketches allow the pair to be similar enough."""
    a, b = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    return ((F.least(a, b) * 100 >= F.greatest(a, b) * percent)
            & (_bits_apart(x, y) <= most_differing_bits(percent / 100)))


def _near_blocks(percent: int):
    """Which text blocks hold a sketch near a visitor's, within one block of a bucket.

    The block's members come first, then its visitors. Two texts that share
    several buckets are compared in the first of them only.
    """
    limit = most_differing_bits(percent / 100)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, members, ready = None, [], None
        for batch in batches:
            found = set()
            # A few rows at a time: as Python numbers, sketches and keys take five times their room.
            parts = (batch.slice(at, BLOCK) for at in range(0, len(batch), BLOCK))
            rows = (row for few in parts for row in zip(*(c.to_pylist() for c in few.columns)))
            for key, part, visits, x, root, count, block, size, sketch, bands in rows:
                if place != (key, part):
                    place, members, ready = (key, part), [], None
                if not visits:
                    members.append((root, count, block, size, sketch, bands))
                    continue
                if not members:
                    continue
                ready = ready or [np.array(column) for column in zip(*members)]
                roots, counts, blocks, sizes, sketches, keys = ready
                larger = (counts > count) | ((counts == count) & (roots > root))
                fits = (larger & (np.minimum(sizes, size) * 100 >= np.maximum(sizes, size) * percent))
                at = np.flatnonzero(fits)
                first = (keys[at] == np.array(bands)).argmax(axis=1)
                at = at[keys[at, first] == key]
                bits = np.bitwise_count((sketches[at] ^ np.array(sketch)).view(np.uint64)).sum(axis=1)
                found.update((x, int(roots[k]), int(blocks[k])) for k in at[bits <= limit])
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "root", "block"])
    return run


def _link_to_block(width: int, percent: int):
    """One link from each visitor to a member of a text block, if there is any."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, members = None, []
        for batch in batches:
            left, right = [], []
            sets = shingle_sets(batch.column(4), width)
            for root, block, visits, x, shingles in zip(*(batch.column(k).to_pylist() for k in range(4)), sets):
                if place != (root, block):
                    place, members = (root, block), []
                if not visits:
                    members.append((x, shingles))
                    continue
                for other, known in members:
                    if 100 * min(len(known), len(shingles)) < percent * max(len(known), len(shingles)):
                        continue
                    common = len(np.intersect1d(known, shingles, assume_unique=True))
                    if 100 * common >= percent * (len(known) + len(shingles) - common):
                        left.append(x)
                        right.append(other)
                        break
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])
    return run


def _blocks(rows: Column) -> Column:
    """Blocks to deal ``rows`` out to: a power of two, so that blocks of different groups nest."""
    return F.pow(F.lit(2), F.ceil(F.log2(F.ceil(rows / BLOCK)))).cast("long")


def _links_between(buckets: DataFrame, profiles: DataFrame, texts: DataFrame, roots: DataFrame,
                   width: int, percent: int) -> DataFrame:
    """Links between components that share a bucket, at least one for each two that are linked.

    Members of the smaller component visit the larger one, whose texts are
    dealt out in blocks.
    """
    rooted = profiles.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    sizes = rooted.groupBy("root").agg(F.count("*").alias("n"))
    block = F.pmod(F.xxhash64("id"), _blocks(F.col("n")))
    # Larger components rank higher; equal ones by their root.
    placed = stage(rooted.join(sizes, "root").select(
        "id", "root", F.struct("n", "root").alias("rank"), block.alias("block"), "n_shingles", "sketch",
        "bands"), "placed")
    entries = buckets.select("key", "id").join(placed.select("id", "rank"), "id")
    mixed = (entries.groupBy("key").agg(F.count("*").alias("n"), F.max("rank").alias("top"), F.min("rank").alias("low"))
             .where("top <> low").select("key", "top", _blocks(F.col("n")).alias("parts")))
    inside = stage(entries.join(mixed, "key"), "mixed-buckets")
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    at = inside.select("key", part.alias("part"), F.lit(False).alias("visits"), "id").union(
        inside.where("rank <> top").select("key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)),
                                           F.lit(True), "id"))
    near = (at.join(placed, "id").select("key", "part", "visits", "id", "root", "rank.n",
                                         "block", "n_shingles", "sketch", "bands")
            .repartition("key", "part").sortWithinPartitions("key", "part", "visits")
            .mapInArrow(_near_blocks(percent), "id long, root long, block long"))
    visits = stage(near.distinct(), "visits")
    hosts = placed.join(visits.select("root", "block").distinct(), ["root", "block"], "left_semi")
    together = hosts.select("root", "block", F.lit(False).alias("visits"), "id").union(
        visits.select("root", "block", F.lit(True), "id"))
    return stage(together.join(texts, "id").select("root", "block", "visits", "id", "text")
                 .repartition("root", "block").sortWithinPartitions("root", "block", "visits")
                 .mapInArrow(_link_to_block(width, percent), "a long, b long"), "links-between")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate component of every document.

    Two documents are linked when their sets of ``width``-word shingles share
    at least ``percent`` of their union; A-Z count as a-z. Returns one row per
    input row: id_col, n_shingles, component_id (the smallest id reachable over
    links) and kept (whether the document is that smallest one).

    A text of fewer words than ``width`` has its whole word sequence as its one
    shingle. Null and empty texts have no shingles and are linked with nothing.
    Ids are expected to be unique; rows that share one share a component. A
    row with a null id is linked with nothing, has no component and is kept.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stage(texts.mapInArrow(
        _signatures(width), "id long, n_shingles long, set_key binary, bands array<long>"), "signatures")
    linkable = signed.where("n_shingles > 0 AND id IS NOT NULL")
    classes = linkable.groupBy("set_key").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    copies = (linkable.select("id", "set_key").join(classes.where("n > 1"), "set_key")
              .where("id <> first").select("id", "first"))
    copies = stage(copies.distinct(), "copies")
    single = linkable.join(copies.select("id"), "id", "left_anti")

    entries = single.select("id", F.explode("bands").alias("key"))
    shared = entries.groupBy("key").agg(F.min("id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    buckets = stage(entries.join(shared.select("key", "pivot"), "key"), "buckets")
    involved = stage(buckets.select("id").distinct(), "bucket-ids")
    texts = stage(_matching(texts, involved, "left_semi"), "bucket-texts")
    profiles = stage(texts.mapInArrow(_profiles(width), "id long, n_shingles long, sketch array<long>, bands array<long>"),
                     "profiles")

    stars = buckets.where("id <> pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    stars = (stars.join(profiles.alias("x"), F.col("a") == F.col("x.id"))
             .join(profiles.alias("y"), F.col("b") == F.col("y.id"))
             .where(_plausible("x", "y", percent)).select("a", "b"))
    links = _confirmed(stage(stars, "stars"), texts, width, percent)
    links = links.union(_links_between(buckets, profiles, texts, connected_components(links), width, percent))

    roots = connected_components(links.union(copies))
    own = F.col("id")
    return (signed.select("id", "n_shingles").join(roots.distinct(), "id", "left")
            .select(own.alias(id_col), "n_shingles", F.coalesce("root", own).alias("component_id"),
                    F.col("root").isNull().alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the smallest id.

    Documents without words stay. Rows that repeat a kept id stay too.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, width, percent)
    gone = stage(groups.where(~F.col("kept")).select(F.col(id_col)).distinct(), "gone-ids")
    return _matching(docs, gone, "left_anti").select(*docs.columns)
