"""Group spelling variants: words one edit apart, led by the most frequent.

Comparing all words with each other is out of the question, and so is
shuffling every possible edit of every word. Instead the vocabulary is marked
in Bloom filters, one for each word length, which are small enough to send
everywhere. Each word's edits are then generated and looked up where the word
is. The few that a filter knows are joined with the vocabulary, which removes
false positives and adds the other word's count.

A deletion in one word is an insertion in the other, and a replacement works
both ways, so each pair is generated once: from the longer word, or from the
one whose letter sorts first.

A filter block is one 64-bit number. Hashes are polynomials in the letters, so
the hash of an edit follows from the word's hash without building the edit.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.staging import stage

LETTERS = "A-Za-zÀ-ÿ"
COUNTED_WORDS = 200_000
# Filter bits for each word, and 64-bit blocks in all filters: 128 MB at most.
# Beyond about 45 million words more edits pass as suspects; the join stays exact.
BITS_PER_WORD = 24
MAX_BLOCKS = 1 << 24
SEGMENT = 1 << 16
MATRIX = 1 << 18
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def count_words(texts: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n) of all words of at least ``min_length`` letters found at least ``min_count`` times.

    A word is a maximal run of letters (A-Z, a-z and U+00C0 to U+00FF), with
    only A-Z lower-cased. Null texts have none.
    """
    word = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(word.findall((text.as_py() or b"").lower().decode()))
                if len(found) > COUNTED_WORDS:
                    yield _counts(found)
                    found.clear()
        yield _counts(found)

    parts = texts.select(F.col(text_col).cast("binary")).mapInArrow(run, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _counts(found: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                      ["word", "n"])


@dataclass(frozen=True)
class WordFilters:
    """Bloom filters by word length: first block and number of blocks of each, and all blocks."""

    ranges: dict[int, tuple[int, int]]
    blocks: np.ndarray | None = None

    def places(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Block and bits of each hash of a word of ``length`` letters."""
        first, size = self.ranges[length]
        h = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        h ^= h >> np.uint64(31)
        bits = np.zeros(h.shape, np.uint64)
        for k in range(5):
            bits |= np.uint64(1) << ((h >> np.uint64(6 * k)) & np.uint64(63))
        return ((h >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)) + np.uint64(first), bits

    def known(self, hashes: np.ndarray, length: int) -> np.ndarray:
        if length not in self.ranges:
            return np.zeros(hashes.shape, bool)
        block, bits = self.places(hashes, length)
        return (self.blocks[block] & bits) == bits


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of words of one length, and their letters as a matrix; large groups come in parts."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        step = max(1, MATRIX // int(length))
        for k in range(0, len(at), step):
            part = at[k:k + step]
            text = "".join(words[i] for i in part).encode("utf-32-le")
            yield part, np.frombuffer(text, np.uint32).reshape(len(part), length).astype(np.uint64)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(length - 1, BASE, np.uint64)), dtype=np.uint64)


def _mark(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = shared.value
        for batch in batches:
            found = [filters.places(letters @ _powers(letters.shape[1]), letters.shape[1])
                     for _, letters in _by_length(batch.column(0).to_pylist())]
            if not found:
                continue
            block, bits = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(block, kind="stable")
            block, bits = block[order], bits[order]
            segments, starts = np.unique(block // np.uint64(SEGMENT), return_index=True)
            ends = np.append(starts[1:], len(block))
            yield pa.RecordBatch.from_arrays(
                [pa.array(segments.astype(np.int32)), pa.array([block[a:b].tobytes() for a, b in zip(starts, ends)]),
                 pa.array([bits[a:b].tobytes() for a, b in zip(starts, ends)])], ["segment", "block", "bits"])
    return run


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, block, bits in zip(*(batch.column(k).to_pylist() for k in range(3))):
            blocks = merged.setdefault(segment, np.zeros(SEGMENT, np.uint64))
            np.bitwise_or.at(blocks, np.frombuffer(block, np.uint64) % np.uint64(SEGMENT), np.frombuffer(bits, np.uint64))
    for segment, blocks in merged.items():
        yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([blocks.tobytes()])],
                                         ["segment", "blocks"])


def build_filters(words: DataFrame) -> WordFilters:
    """Mark every word of the column ``word`` in the filter of its length."""
    sizes = words.groupBy(F.length("word").alias("length")).count().orderBy("length").collect()
    per_block = max(64 / BITS_PER_WORD, sum(r["count"] for r in sizes) / MAX_BLOCKS)
    ranges, first = {}, 0
    for r in sizes:
        size = int(r["count"] / per_block) + 1
        ranges[r["length"]] = (first, size)
        first += size
    shared = words.sparkSession.sparkContext.broadcast(WordFilters(ranges))
    marks = words.select("word").mapInArrow(_mark(shared), "segment int, block binary, bits binary")
    blocks = np.zeros((first // SEGMENT + 1, SEGMENT), np.uint64)
    for row in marks.repartition("segment").mapInArrow(_merge, "segment int, blocks binary").toLocalIterator():
        blocks[row.segment] = np.frombuffer(row.blocks, np.uint64)
    return WordFilters(ranges, blocks.reshape(-1))


def known_edits(words: list[str], filters: WordFilters, alphabet: list[str]) -> Iterator[tuple[int, str]]:
    """(position of a word, its edit) for deletions and for replacements by later letters that a filter knows."""
    for at, letters in _by_length(words):
        length = letters.shape[1]
        powers = _powers(length)
        sums = np.cumsum(letters * powers, axis=1, dtype=np.uint64)
        whole = sums[:, -1]
        if length > 1:
            before = sums - letters * powers
            shorter = before + (whole[:, None] - sums) * np.uint64(INVERSE)
            new = np.ones(letters.shape, bool)  # deleting any letter of a run gives the same word
            new[:, 1:] = letters[:, 1:] != letters[:, :-1]
            for i, k in zip(*np.nonzero(filters.known(shorter, length - 1) & new)):
                word = words[at[i]]
                yield at[i], word[:k] + word[k + 1:]
        for letter in alphabet:
            code = np.uint64(ord(letter))
            row, place = np.nonzero(letters < code)
            hit = filters.known(whole[row] + (code - letters[row, place]) * powers[place], length)
            for i, k in zip(row[hit], place[hit]):
                word = words[at[i]]
                yield at[i], word[:k] + letter + word[k + 1:]


def _probe(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters, alphabet = shared.value
        for batch in batches:
            found = list(known_edits(batch.column(0).to_pylist(), filters, alphabet))
            rows = pa.array([i for i, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array([e for _, e in found], pa.string())],
                ["word", "n", "near"])
    return run


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n): every two words of ``vocabulary`` (word, n) that are one edit apart, both ways."""
    alphabet = sorted(r[0] for r in vocabulary.select(F.explode(F.split("word", ""))).distinct().collect() if r[0])
    shared = vocabulary.sparkSession.sparkContext.broadcast((build_filters(vocabulary), alphabet))
    suspects = vocabulary.select("word", "n").mapInArrow(_probe(shared), "word string, n long, near string")
    pairs = suspects.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.array(F.struct("word", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) by following (word, form) links to their end; each pass doubles the distance."""
    roots = stage(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        moved = stage(roots.join(onward, "root", "left")
                      .select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("far")),
                      "spelling-roots")
        roots = moved.select("word", "root")
        if moved.where("far").isEmpty():
            return roots


def spelling_variants(texts: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2,
                      ratio: int = 10) -> DataFrame:
    """Every word of the texts (see ``count_words``) with the word it seems to be a variant of.

    Returns word, form, root, n, n_near and form_n. n_near counts the words one
    inserted, deleted or replaced letter away. form is the most frequent of
    them (of equally frequent ones the first in code-point order) if it is at
    least ``ratio`` times as frequent, else NULL; form_n is its count. root
    follows forms to the last. Repeated texts each count; null, empty and
    missing texts give no words.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in circles")
    vocabulary = stage(count_words(texts, text_col, min_length, min_count), "vocabulary")
    best = (near_words(vocabulary).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    leads = -F.col("best.less") >= ratio * F.col("n")
    judged = stage(vocabulary.join(best, "word", "left").select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, -F.col("best.less")).alias("form_n")), "spelling-forms")
    roots = follow_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
