"""Reject documents by quality rules and by how unusual their rule statistics are.

Fixed rules catch documents that are too short or mostly repeat themselves.
Other junk breaks no single limit but has an unusual mix of statistics. An
isolation forest finds it: random splits separate an unusual document from
good ones after few steps, so its average path through the trees is short. How
short is too short is read off labelled documents.

Splits fall anywhere in the range that labelled documents span, good or bad,
not just where the good ones lie. A statistic that is the same in all good
documents, such as a share of symbols of zero, can then still tell.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.staging import stage, without

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = list(b"#*$%&|<>")
BLANKS = list(b" \t\n\x0b\x0c\r")
CAPITALS = slice(ord("A"), ord("Z") + 1)
TREES, TREE_ROWS, LEVELS = 100, 256, 8


def repeated_words(codes: np.ndarray, distinct: int) -> int:
    """Words inside runs of three words that occur at least twice; ``codes`` numbers the words."""
    if len(codes) < 4:
        return 0
    if distinct >= 1 << 21:  # three codes no longer fit one number: number the pairs first
        pairs = np.unique(codes[:-1] * distinct + codes[1:], return_inverse=True)[1]
        runs = pairs[:-1] * distinct + codes[2:]
    else:
        runs = (codes[:-2] * distinct + codes[1:-1]) * distinct + codes[2:]
    _, place, counts = np.unique(runs, return_inverse=True, return_counts=True)
    again = counts[place] > 1
    covered = np.zeros(len(codes), bool)
    for k in range(3):
        covered[k:len(codes) - 2 + k] |= again
    return int(covered.sum())


def rule_statistics(text: bytes) -> tuple[list[int], list[float]]:
    """The counts named in COUNTS and the ratios that the forest compares, of a UTF-8 text.

    The ratios are word length, symbols per character, variety of words and
    capitals per character. Digits and repeated lines are no evidence: good
    documents have them too.
    """
    words = text.split()
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    used = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars = len(text) - int(used[128:192].sum()) - int(used[BLANKS].sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    counts = [len(words), chars, int(used[SYMBOLS].sum()), len(lines) - len(set(lines)),
              repeated_words(codes, len(numbers))]
    n, c = max(len(words), 1), max(chars, 1)
    return counts, [chars / n, counts[2] / c, np.log1p(len(numbers)) / np.log1p(n), int(used[CAPITALS].sum()) / c]


def _average_path(n: np.ndarray | int) -> np.ndarray:
    """Average path length of an unsuccessful search among ``n`` rows."""
    n = np.maximum(n, 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1.0)


@dataclass(frozen=True)
class RuleForest:
    """Random trees over rule statistics, level by level, and the score that rejects."""

    features: np.ndarray
    cuts: np.ndarray
    paths: np.ndarray
    limit: float = np.inf

    def score(self, ratios: np.ndarray) -> np.ndarray:
        """How unusual each row is: near 1 when few splits isolate it, below 0.5 for ordinary rows."""
        node = np.zeros((len(ratios), len(self.paths)), np.int64)
        rows, trees = np.arange(len(ratios))[:, None], np.arange(len(self.paths))
        for _ in range(LEVELS):
            node = 2 * node + 1 + (ratios[rows, self.features[trees, node]] >= self.cuts[trees, node])
        return 2 ** (-self.paths[trees, node - (2**LEVELS - 1)].mean(axis=1) / _average_path(TREE_ROWS))


def grow_forest(good: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int = 0) -> RuleForest:
    """Trees of random splits of the box from ``low`` to ``high``, each over its own draw of good rows."""
    rng = np.random.default_rng(seed)
    inner, leaves = 2**LEVELS - 1, 2**LEVELS
    features, cuts, paths = np.zeros((TREES, inner), int), np.full((TREES, inner), np.inf), np.zeros((TREES, leaves))
    for t in range(TREES):
        drawn = good[rng.choice(len(good), min(TREE_ROWS, len(good)), replace=False)]
        at = [(0, 0, 0, drawn, low, high)]  # node, its level, splits made so far, rows, box
        while at:
            node, level, splits, rows, low_, high_ = at.pop()
            wide = np.flatnonzero(high_ > low_)
            if level == LEVELS:
                paths[t, node - inner] = splits + _average_path(len(rows))
            elif len(rows) > 1 and len(wide):
                k = rng.choice(wide)
                cut = high_[k] - rng.random() * (high_[k] - low_[k])
                features[t, node], cuts[t, node] = k, cut
                below, above = high_.copy(), low_.copy()
                below[k] = above[k] = cut
                right = rows[:, k] >= cut
                at += [(2 * node + 1, level + 1, splits + 1, rows[~right], low_, below),
                       (2 * node + 2, level + 1, splits + 1, rows[right], above, high_)]
            else:  # isolated rows go left down to a leaf
                at.append((2 * node + 1, level + 1, splits, rows, low_, high_))
    return RuleForest(features, cuts, paths)


def calibrate(forest: RuleForest, ratios: np.ndarray, good: np.ndarray, worth: float) -> RuleForest:
    """``forest`` with the limit that loses least, a good document counting ``worth`` bad ones."""
    scores = forest.score(ratios)
    order = np.argsort(-scores, kind="stable")
    ranked = scores[order]
    gain = np.append(0, np.cumsum(np.where(good[order], -worth, 1.0)))
    gain[1:-1][ranked[1:] == ranked[:-1]] = -np.inf  # equal scores are rejected together
    best = int(np.argmax(gain))
    limit = np.inf if best == 0 else (ranked[best - 1] + ranked[best]) / 2 if best < len(ranked) else ranked[-1]
    return RuleForest(forest.features, forest.cuts, forest.paths, float(limit))


def passes_rules(counts: np.ndarray, min_words: int, max_repeated: int) -> np.ndarray:
    return (counts[:, 0] >= min_words) & (100 * counts[:, 4] <= max_repeated * counts[:, 0])


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [rule_statistics(t or b"") for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([c for c, _ in found], pa.list_(pa.int64())),
             pa.array([r for _, r in found], pa.list_(pa.float64()))], ["good", "counts", "ratios"])


def fit_on_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", rows: int = 4000, worth: float = 10.0, min_words: int = 50,
                  max_repeated: int = 50) -> RuleForest | None:
    """Grow and calibrate a forest on at most ``rows`` labelled documents.

    The documents are those with the smallest hashes of their id; only their
    statistics reach the driver. Documents that break the fixed rules are left
    out. Rejecting a good document (label 1) costs as much as keeping
    ``worth`` bad ones (label 0). None without good documents.
    """
    labelled = labels.where(F.col(label_col).isNotNull()).select(id_col, (F.col(label_col) == 1).alias("good__"))
    sample = stage(labelled.orderBy(F.xxhash64(id_col), id_col).limit(rows), "rule-sample")
    texts = docs.select(id_col, F.col(text_col).cast("binary").alias("text__")).join(F.broadcast(sample), id_col)
    found = texts.select("good__", "text__").mapInArrow(_measure, "good boolean, counts array<long>, ratios array<double>")
    found = sorted(map(tuple, found.collect()), key=lambda r: (r[2], r[0]))
    if not found:
        return None
    good, counts, ratios = (np.array(c) for c in zip(*found))
    usable = passes_rules(counts, min_words, max_repeated)
    ratios, good = ratios[usable], good[usable]
    if not good.any():
        return None
    return calibrate(grow_forest(ratios[good], ratios.min(axis=0), ratios.max(axis=0)), ratios, good, worth)


def _judge(shared, min_words: int, max_repeated: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = shared.value
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                found = [rule_statistics(t or b"") for t in batch.column(1).to_pylist()]
                counts, ratios = np.array([c for c, _ in found]), np.array([r for _, r in found])
                passed = passes_rules(counts, min_words, max_repeated)
                scores = forest.score(ratios) if forest else np.zeros(len(found))
                kept = passed & (scores < (forest.limit if forest else np.inf))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *map(pa.array, counts.T.copy()), pa.array(~passed), pa.array(scores), pa.array(kept)],
                    ["row", *COUNTS, "base_failed", "unusual", "kept"])
    return run


def judge_documents(docs: DataFrame, forest: RuleForest | None, text_col: str = "text", min_words: int = 50,
                    max_repeated: int = 50) -> DataFrame:
    """``docs`` without their text, with rule statistics and a verdict.

    Adds the counts n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier one) and
    n_repeat_words (words in runs of three that occur again); base_failed for
    texts of under ``min_words`` words or with more than ``max_repeated``
    percent repeated words; unusual, the forest's score; and kept. Columns of
    these names in the input are replaced. Null and empty texts have no words
    and fail. Repeated rows are judged alike; an empty table gives an empty
    result. Without a forest only the fixed rules count.
    """
    own = (*COUNTS, "base_failed", "unusual", "kept")
    keep = without(docs, text_col, *own)
    packed = docs.select(F.struct(F.lit(0).alias("_"), *keep).alias("row"), F.col(text_col).cast("binary").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(forest)
    row_type = packed.schema["row"].dataType.simpleString()
    done = packed.mapInArrow(_judge(shared, min_words, max_repeated), f"row {row_type}, "
                             + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, unusual double, kept boolean")
    return done.select(*[F.col("row")[c].alias(c) for c in keep], *own)
