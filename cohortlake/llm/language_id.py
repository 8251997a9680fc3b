"""Identify the language of web pages by fusing independent evidence.

Each page has three witnesses: how likely its text is under each language,
the language that its markup declares, and where it is hosted. How far a
declaration can be trusted is learnt from how often it agrees with texts.
Hosts get a prior from the votes of their other pages, smoothed towards their
domain, that towards its address suffix, and that towards all pages, so a
host with one page says little and a host with thousands says much.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.llm.staging import stage

SLOTS = 1 << 15
# Neighbouring letter triples are not independent: their joint evidence is
# scaled down as if only this share of them counted.
INDEPENDENT = 0.1
SMOOTHING = 5.0
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|title)\b.*?(?:</\1\s*>|\Z)|<[^>]*>", re.S | re.I)
DECLARED = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([a-zA-Z]+)", re.I)
HOST = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def letter_triples(text: str) -> np.ndarray:
    """Hashed slots of all triples of UTF-8 bytes of the lower-cased text."""
    raw = np.frombuffer(f" {' '.join(text.lower().split())} ".encode(), np.uint8).astype(np.uint32)
    return ((raw[:-2] * 961 + raw[1:-1] * 31 * 257 + raw[2:] * 66049) * np.uint32(2654435761)) >> np.uint32(17)


def fit_texts(samples: dict[str, list[str]]) -> tuple[list[str], np.ndarray]:
    """Languages in order and the log probability of every slot under each."""
    names = sorted(samples)
    if not names:
        return [], np.zeros((0, SLOTS))
    table = np.array([np.bincount(np.concatenate([letter_triples(t) for t in samples[n]] or [np.zeros(0, np.uint32)]),
                                  minlength=SLOTS) + 0.5 for n in names])
    return names, np.log(table / table.sum(axis=1, keepdims=True))


def fit_on_sample(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  per_language: int = 500) -> tuple[list[str], np.ndarray]:
    """Letter statistics from at most ``per_language`` documents of each language.

    The documents are those with the smallest hashes of their id. Documents
    without a language are left out.
    """
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    ids = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")).where("lang IS NOT NULL")
    chosen = stage(ids.withColumn("place", place).where(F.col("place") <= per_language).select("id"), "language-sample")
    samples: dict[str, list[str]] = {}
    for name, text in docs.join(chosen, F.col(id_col) == F.col("id"), "left_semi").where(
            F.col(lang_col).isNotNull()).select(lang_col, text_col).collect():
        samples.setdefault(name, []).append(text or "")
    return fit_texts(samples)


def _witnesses(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = shared.value
        for batch in batches:
            scores, declared = [], []
            for html in batch.column(1):
                html = html.as_py() or ""
                said = DECLARED.search(html)
                declared.append(said[1].lower() if said else None)
                slots = letter_triples(unescape(MARKUP.sub(" ", html)))
                scores.append((table[:, slots].sum(axis=1) * INDEPENDENT).tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.list_(pa.float64())), pa.array(declared, pa.string())],
                ["row", "likelihood", "declared"])
    return run


def _softmax(logs: list[Column]) -> list[Column]:
    most = F.greatest(*logs) if len(logs) > 1 else logs[0]
    total = sum((F.exp(x - most) for x in logs), F.lit(0.0))
    return [F.exp(x - most) / total for x in logs]


def identify_language(pages: DataFrame, texts: tuple[list[str], np.ndarray], url_col: str = "url",
                      html_col: str = "html", smoothing: float = SMOOTHING) -> DataFrame:
    """``pages`` without their html, with language, probability, text_language and declared.

    ``texts`` comes from fit_texts or fit_on_sample. Null and empty pages are
    judged by their host alone, pages without a readable address by text and
    declaration. Columns of these names in the input are replaced. Repeated
    rows each count as a page; an empty table gives an empty result. With one
    known language every page is in it; with none the new columns are NULL.
    """
    names, _ = texts
    own = ("language", "probability", "text_language", "declared")
    keep = [c for c in pages.columns if c.lower() not in {html_col.lower(), *own}]
    if not names:
        return pages.select(*keep, *[F.lit(None).cast("double" if c == "probability" else "string").alias(c) for c in own])
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), HOST, 1))
    packed = pages.select(F.struct(host.alias("host__"), *keep).alias("row"), F.col(html_col).alias("html"))
    row_type = packed.schema["row"].dataType.simpleString()
    shared = pages.sparkSession.sparkContext.broadcast(texts)
    n = range(len(names))
    seen = packed.mapInArrow(_witnesses(shared), f"row {row_type}, likelihood array<double>, declared string")
    seen = stage(seen.select("row", "declared", F.col("row.host__").alias("host"),
                             *[F.col("likelihood")[k].alias(f"t{k}") for k in n]), "language-evidence")
    votes = [v.alias(f"v{k}") for k, v in zip(n, _softmax([F.col(f"t{k}") for k in n]))]
    voted = seen.select("host", "declared", *votes)

    hosts = voted.groupBy("host").agg(*[F.sum(f"v{k}").alias(f"v{k}") for k in n])
    labels = F.split("host", r"\.")
    hosts = stage(hosts.withColumn("domain", F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), "."))
                  .withColumn("suffix", F.element_at(labels, -1)), "language-hosts")
    prior = hosts.agg(*[((F.coalesce(F.sum(f"v{k}"), F.lit(0.0)) + 1)
                         / (sum((F.coalesce(F.sum(f"v{j}"), F.lit(0.0)) for j in n), F.lit(0.0)) + len(names))
                         ).alias(f"p{k}") for k in n]).first()
    upper = [F.lit(prior[k]) for k in n]
    table = hosts
    for level in ("suffix", "domain"):
        sums = hosts.groupBy(level).agg(*[F.sum(f"v{k}").alias(f"s{k}") for k in n])
        mass = sum((F.col(f"s{k}") for k in n), F.lit(0.0)) + smoothing
        table = (table.join(sums, level)
                 .withColumns({f"{level}{k}": (F.col(f"s{k}") + smoothing * upper[k]) / mass for k in n})
                 .drop(*[f"s{k}" for k in n]))
        upper = [F.col(f"{level}{k}") for k in n]
    table = stage(table.select("host", *[F.col(f"v{k}").alias(f"h{k}") for k in n],
                               *[F.col(f"domain{k}").alias(f"d{k}") for k in n]), "language-priors")

    trust = voted.where("declared IS NOT NULL").groupBy("declared").agg(*[F.sum(f"v{k}").alias(f"c{k}") for k in n])
    totals = trust.agg(*[F.coalesce(F.sum(f"c{k}"), F.lit(0.0)) for k in n]).first()
    trust = stage(trust.select("declared", *[F.log((F.col(f"c{k}") + 0.5) / (totals[k] + 10)).alias(f"e{k}") for k in n]),
                  "language-trust")

    joined = seen.join(table, "host", "left").join(trust, "declared", "left").select("*", *votes)
    others = sum((F.col(f"h{k}") - F.col(f"v{k}") for k in n), F.lit(0.0))
    logs = [F.col(f"t{k}") + F.coalesce(f"e{k}", F.lit(0.0))
            + F.log((F.greatest(F.col(f"h{k}") - F.col(f"v{k}"), F.lit(0.0)) + smoothing * F.col(f"d{k}"))
                    / (F.greatest(others, F.lit(0.0)) + smoothing)) for k in n]
    judged = joined.select("row", "declared", F.array(*_softmax(logs)).alias("p"), F.array(*[f"t{k}" for k in n]).alias("t"))
    name = F.array(*[F.lit(x) for x in names])
    best = F.array_max("p")
    return judged.select(*[F.col("row")[c].alias(c) for c in keep],
                         name[(F.array_position("p", best) - 1).cast("int")].alias("language"), best.alias("probability"),
                         name[(F.array_position("t", F.array_max("t")) - 1).cast("int")].alias("text_language"), "declared")
