"""Quality scores from compression with dictionaries of good and bad text.

Text compresses better with a zstandard dictionary built from text like it.
A document's score comes from the difference between its sizes under the two
dictionaries, relative to its length, and from how far it compresses at all:
text that repeats itself shrinks to almost nothing. A logistic curve fitted
on labelled documents that the dictionaries have not seen turns both into a
probability.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.staging import stage, without

# Texts are compressed piece by piece, so that the dictionary and not the
# text's own beginning explains each piece.
PIECE = 1024
DICTIONARY_BYTES = 64 * 1024
DICTIONARY_PIECES = 6000
LEVEL = 1
# Added to lengths so that very short texts get no extreme ratios.
SLACK = 300


@dataclass
class QualityModel:
    """Two dictionaries (bad, good) and the curve over their size difference."""

    dictionaries: tuple[bytes, bytes] | None
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [_compressor(d) for d in self.dictionaries or ()]

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_terms((features - self.centre) / self.spread) @ self.weights, -30, 30)))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


def _pieces(text: str) -> list[bytes]:
    raw = text.encode()
    return [raw[k:k + PIECE] for k in range(0, len(raw), PIECE)]


def _features(text: str, bad: zstandard.ZstdCompressor, good: zstandard.ZstdCompressor) -> tuple[float, float]:
    under_bad = under_good = length = 0
    for piece in _pieces(text):
        under_bad += len(bad.compress(piece))
        under_good += len(good.compress(piece))
        length += len(piece)
    return ((under_bad - under_good) / (length + SLACK),
            np.log((min(under_bad, under_good) + 20) / (length + 20)))


def _terms(x: np.ndarray) -> np.ndarray:
    return np.c_[np.ones(len(x)), x, x**2]


def _dictionary(texts: list[str]) -> bytes:
    pieces = [p for t in texts for p in _pieces(t)]
    random.Random(1).shuffle(pieces)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces[:DICTIONARY_PIECES]).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: use it as it is
        return b"".join(pieces)[:DICTIONARY_BYTES] or b" " * 8


def fit(texts: list[str], labels: list[int], totals: tuple[int, int] | None = None) -> QualityModel:
    """A model from labelled texts: two thirds build dictionaries, one third the curve.

    ``totals`` counts the documents of each label (bad, good) that the texts
    stand for, by default the texts themselves. The curve follows their ratio.
    """
    totals = np.bincount(labels, minlength=2) if totals is None else np.array(totals)
    share = float(totals[1] / totals.sum()) if labels else 0.5
    flat = QualityModel(None, np.zeros(2), np.ones(2), np.array([np.log((share + .01) / (1.01 - share)), 0, 0, 0, 0]))
    builds = [[t for k, (t, y) in enumerate(zip(texts, labels)) if y == label and k % 3] for label in (0, 1)]
    if not all(any(b) for b in builds):
        return flat
    model = QualityModel(tuple(map(_dictionary, builds)), flat.centre, flat.spread, flat.weights)
    bad, good = model.compressors()
    held = slice(0, None, 3)
    x = np.array([_features(t, bad, good) for t in texts[held]])
    y = np.array(labels[held], float)
    counts = (totals / np.maximum(1, np.bincount(labels[held], minlength=2)))[labels[held]]
    counts = counts / counts.mean()
    model.centre, model.spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    terms, w = _terms((x - model.centre) / model.spread), np.zeros(5)
    for _ in range(30):  # Newton steps of a lightly damped logistic regression
        p = 1 / (1 + np.exp(-np.clip(terms @ w, -30, 30)))
        slope = terms.T @ (terms * (counts * (p * (1 - p) + 1e-6))[:, None]) + 0.5 * np.eye(5)
        w = w + np.linalg.solve(slope, terms.T @ (counts * (y - p)) - 0.5 * w)
    model.weights = w
    return model


def fit_on_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", per_label: int = 2500) -> QualityModel:
    """A model from at most ``per_label`` labelled documents of each label.

    The documents are those with the smallest hashes of their id, so the
    sample, which the driver holds, does not depend on the order of rows. They
    count for all labelled documents, whose ratio of labels the scores follow.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).distinct()
    order = F.xxhash64("id")
    picked = [known.where((F.col("label") == k) & F.col("id").isNotNull()).orderBy(order, "id").limit(per_label)
              for k in (0, 1)]
    sample = stage(picked[0].union(picked[1]), "quality-sample")
    totals = dict(known.where(F.col("id").isNotNull()).groupBy("label").count().collect())
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .join(sample, "id").collect())
    rows.sort(key=lambda r: (hash(r.id * 2654435761 % 2**32), r.id, r.text))
    return fit([r.text for r in rows], [r.label for r in rows], (totals.get(0, 0), totals.get(1, 0)))


def _score_batches(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        compressors = model.compressors()
        for batch in batches:
            x = np.zeros((len(batch), 2))
            if compressors:
                for k, text in enumerate(batch.column(0)):
                    x[k] = _features(text.as_py() or "", *compressors)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(x))], [*batch.schema.names, "score"])
    return run


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with score, the probability (0 to 1) that a document is good.

    A score column in the input is replaced. Null texts count as empty; an
    empty text gets the curve's value for length 0. If the model saw no text
    of one label, every score is the share of good labels.
    """
    keep = without(docs, "score")
    rest = [c for c in keep if c.lower() != text_col.lower()]
    packed = docs.select(F.col(text_col).alias("text"), F.struct(F.lit(0).alias("_"), *rest).alias("row"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    row_type = packed.schema["row"].dataType.simpleString()
    scored = packed.mapInArrow(_score_batches(shared), f"text string, row {row_type}, score double")
    return scored.select(*[F.col("row")[c].alias(c) if c in rest else F.col("text").alias(c) for c in keep], "score")
