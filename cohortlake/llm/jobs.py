"""One job per corpus operator over a folder of tables.

Each function takes a session and the folder that holds ``<table>.parquet``
and returns the operator's result for the whole table, with texts reduced to
the columns that a report needs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm import (credentials, labelled_pages, language_id, line_dedup, main_text, mixing, near_duplicates,
                             neighbour_graph, quality, rule_forest, sentencepiece_codec, whitening)
from cohortlake.sources.tables import read_table

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
# Scores from here on count as good: rejecting a good document costs more
# than keeping a bad one.
GOOD_SCORE = 0.3


def sentencepiece_model(folder: str | None = None) -> bytes:
    """Content of the SentencePiece model in the tokenizer folder (TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL), "rb") as file:
        return file.read()


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that no classifier learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train_quality(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> quality.QualityModel:
    """The quality model learnt from the labelled documents that are not held out."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return quality.fit_on_sample(docs if docs is not None else read_table(spark, folder, "documents"), labels)


def sentencepiece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and whether decoding restores its text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return sentencepiece_codec.encode_documents(docs, sentencepiece_model())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with rotating source weights takes of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                           (F.col("size") * F.col("copies")).alias("taken"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document and the digest of the text that stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every document under shared two-word shingles."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicate_groups(docs, width=2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, from a model that leaves out a fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality.score_quality(docs, train_quality(spark, folder)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the plain kinds and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    plain = F.filter("spans", lambda s: s["kind"].isin(*credentials.STRONG))
    return credentials.find_secrets(docs).select(
        "doc_id", *[_count(kind).alias(f"n_{kind}") for kind in credentials.STRONG],
        F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    model = main_text.fit(labelled_pages.PAGES)
    return main_text.extract_main_text(pages, model).withColumn("n_chars", F.length("text").cast("long"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, from its text, declaration and host."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return language_id.identify_language(pages, language_id.fit_on_sample(read_table(spark, folder, "documents")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    table = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbour_graph.nearest_neighbours(table, lambda vec_id: vec_id % 100 == 0)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's place along the eight strongest components of all vectors, one row each."""
    table = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    done, model = whitening.whiten(table, k=8)
    explained = F.array(*[F.lit(float(e)) for e in model.explained] if model else []).cast("array<double>")
    place = done.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return place.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
                        "deviation", "whitened", explained[F.col("at")].alias("explained"),
                        F.lit(model.identity_error if model else 0.0).cast("double").alias("identity_error"))


def documents_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept, from a forest that leaves out a fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return rule_forest.judge_documents(docs, rule_forest.fit_on_sample(docs, labels))
