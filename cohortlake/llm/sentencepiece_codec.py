"""Encode and decode text with a SentencePiece model, run by the tokenizers library.

The model file is a protobuf message. It is read here field by field and
rebuilt as a tokenizers model: pieces with their scores (unigram) or merges
(BPE), the normaliser, the marker that stands for a space, and byte pieces
for characters without a piece of their own.

In most models no piece continues past a space marker. Text then splits
before each run of markers without changing the result. Each worker process
keeps one codec with the ids of recent words, so a common word is encoded
once; all new words of a batch are encoded together. In Spark's workers that
takes one thread: every core has a task already, and each further thread
would hold memory of its own.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers

from cohortlake.llm.staging import without

MARK = "▁"
# Kinds of pieces in the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
# Beyond so many cached words only those in use stay; words of more characters are never
# cached. With the words of one portion of text this takes about 30 MB.
CACHED_WORDS = 150_000
CACHED_LENGTH = 24
# Characters of text encoded at a time; a longer text is encoded alone.
CHARS_AT_ONCE = 1 << 20


def read_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield tag >> 3, data[at:at + size]
        at += size


class SentencePieceCodec:
    """Encoder and decoder for one model file's content."""

    def __init__(self, content: bytes):
        self.pieces: list[tuple[str, float, int]] = []
        trainer: dict = {}
        rules: dict = {}
        for number, value in read_fields(content):
            if number == 1:
                piece = dict(read_fields(value))
                self.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0],
                                    piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(read_fields(value))
            elif number == 3:
                rules = dict(read_fields(value))
        self.kind = trainer.get(3, UNIGRAM)
        self.byte_fallback = bool(trainer.get(35, 0))
        self.charsmap = rules.get(2, b"")
        self.prefix = bool(rules.get(3, 1))
        self.squeeze = bool(rules.get(4, 1))
        if self.kind not in (UNIGRAM, BPE) or trainer.get(24, 0) or not rules.get(5, 1):
            raise ValueError("only unigram and BPE models with space markers before words are supported")
        self.unknown = next((k for k, (_, _, kind) in enumerate(self.pieces) if kind == UNKNOWN), 0)
        tokenizer = Tokenizer(self._model())
        # Spelling unknown characters in byte pieces needs their text, which the fast variant leaves out.
        self.spells = self.kind == UNIGRAM and self.byte_fallback
        self.encode_words = tokenizer.encode_batch if self.spells else tokenizer.encode_batch_fast
        self.normalizer = normalizers.Precompiled(self.charsmap) if self.charsmap else None
        names = {p for p, _, kind in self.pieces if kind == NORMAL}
        self.splits = MARK in names and not any(MARK in p.lstrip(MARK) for p in names)
        self.word = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
        self.cache: dict[str, bytes] = {}
        self.bytes = [self._piece_bytes(p, kind) for p, _, kind in self.pieces]
        self.byte_ids = {self.bytes[k][0]: k for k, (_, _, kind) in enumerate(self.pieces) if kind == BYTE}

    def _model(self):
        if self.kind == UNIGRAM:
            # Text never matches control, unknown and byte pieces: their names here hold a blank,
            # which normalised text lacks. User-defined pieces win over any other split.
            best = max((s for _, s, kind in self.pieces if kind == NORMAL), default=0.0)
            return models.Unigram([
                (p, s) if kind == NORMAL else
                (p, len(p.encode()) * best - 0.1) if kind == USER_DEFINED else (f" {k}", 0.0)
                for k, (p, s, kind) in enumerate(self.pieces)], self.unknown, False)
        ids = {p: k for k, (p, _, _) in enumerate(self.pieces)}
        whole = {p: s for p, s, kind in self.pieces if kind in (NORMAL, USER_DEFINED)}
        merges = [(-score, ids[p[:k]], p[:k], p[k:]) for p, score in whole.items()
                  for k in range(1, len(p)) if p[:k] in whole and p[k:] in whole]
        return models.BPE(ids, [(a, b) for _, _, a, b in sorted(merges)], unk_token=self.pieces[self.unknown][0],
                          fuse_unk=True, byte_fallback=self.byte_fallback)

    def _piece_bytes(self, piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[3:5], 16)])
        if kind == UNKNOWN:
            return " ⁇ ".encode()
        return b"" if kind == CONTROL else piece.replace(MARK, " ").encode()

    def normalise(self, text: str) -> str:
        """The text as the model sees it, with markers for spaces."""
        if self.normalizer:
            text = self.normalizer.normalize_str(text)
        if self.squeeze:
            text = re.sub(" {2,}", " ", text.strip(" "))
        text = text.replace(" ", MARK)
        return MARK + text if self.prefix and text else text

    def _packed(self, encoding) -> bytes:
        """Ids of one encoded word as 32-bit numbers, unknown characters spelled in byte pieces."""
        ids = encoding.ids
        if self.spells and self.unknown in ids:
            ids = list(chain.from_iterable(
                [self.byte_ids[b] for b in token.encode()] if k == self.unknown else [k]
                for k, token in zip(ids, encoding.tokens)))
        return array("i", ids).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = self.word.findall if self.splits else lambda t: [t] if t else []
        words = [split(self.normalise(t)) for t in texts]
        distinct = set(chain.from_iterable(words))
        if len(self.cache) > CACHED_WORDS:  # words in use stay
            self.cache = {w: self.cache[w] for w in distinct.intersection(self.cache)}
        known = self.cache
        new = list(distinct.difference(known))
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            known.update(zip(part, map(self._packed, self.encode_words(part))))
        found = [np.frombuffer(b"".join(map(known.__getitem__, w)), np.int32) for w in words]
        for word in new:
            if len(word) > CACHED_LENGTH:
                del known[word]
        return found

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a token sequence; a byte that is no UTF-8 becomes U+FFFD."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode(errors="replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def _codec(content: bytes) -> SentencePieceCodec:
    """The codec of this worker process, shared by all its tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return SentencePieceCodec(content)


def _portions(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Starts and lengths of slices of at most CHARS_AT_ONCE bytes, or of one text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + CHARS_AT_ONCE, "right")))
        yield start, stop - start
        start = stop


def _code(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for at, count in _portions(batch.column(0)):
                part = batch.slice(at, count)
                texts = [t or "" for t in part.column(0).to_pylist()]
                ids = codec.encode(texts)
                same = [codec.decode(i.tolist()) == t for i, t in zip(ids, texts)]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(1), pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(same)],
                    ["row", "token_ids", "restored"])
    return run


def encode_documents(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with its text replaced by token_ids, n_tokens and restored.

    ``model`` is the content of a SentencePiece model file. restored tells
    whether decoding the ids gives back exactly the text; normalising models
    and texts that hold the marker character itself do not. Columns of these
    names in the input are replaced. Null and empty texts have no tokens.
    Repeated rows stay, each with its ids; an empty table gives an empty result.
    """
    keep = without(docs, text_col, "token_ids", "n_tokens", "restored")
    packed = docs.select(F.col(text_col).alias("text"), F.struct(F.lit(0).alias("_"), *keep).alias("row"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    row_type = packed.schema["row"].dataType.simpleString()
    coded = packed.mapInArrow(_code(shared), f"row {row_type}, token_ids array<int>, restored boolean")
    return coded.select(*[F.col("row")[c].alias(c) for c in keep], F.size("token_ids").cast("long").alias("n_tokens"),
                        "token_ids", "restored")
