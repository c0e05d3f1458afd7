"""One function of (spark, data_dir) for each corpus job, over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import (embedding_dedup, embedding_whitening, html_extraction,
                          importance_sampling, jaccard_join, language_id, packing,
                          quality_classifier, quality_rules, secret_scan, source_mixing,
                          substring_dedup, token_counts)
from cartlake.llm.tables import is_held_out, read


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; four fifths of the rows may teach the model."""
    docs = read(spark, data_dir, "documents")
    model = language_id.fit(docs.where(~is_held_out(F.col("doc_id"))))
    return (language_id.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred",
                    "score"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; labels of four fifths of the rows teach the model."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = quality_classifier.fit(docs, labels.where(~is_held_out(F.col("doc_id"))))
    scored = quality_classifier.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def filter_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    ruled = quality_rules.apply_rules(read(spark, data_dir, "documents").select("doc_id", "text"))
    return ruled.select("doc_id", *quality_rules.MEASURES, "base_failed", "kept")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind, and where they are."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan(docs, keep_text=False)
    strong = F.filter("secrets", lambda s: s["kind"] < secret_scan.STRONG)
    counts = [secret_scan.count_kind(F.col("secrets"), kind).alias(f"n_{kind}")
              for kind in secret_scan.KINDS[:secret_scan.STRONG]]
    return found.select("doc_id", *counts,
                        F.sha2(secret_scan.span_text(strong), 256).alias("base_sha256"),
                        secret_scan.span_text(F.col("secrets")).alias("spans"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as often as its source's target weight asks, dealt over mixed blocks."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return source_mixing.mix(docs).drop("text")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of at most 2,048 tokens."""
    pieces = packing.pack(read(spark, data_dir, "documents"), packing.default_ranks_file())
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long")
                         .alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, and its length."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = html_extraction.extract(pages, html_extraction.fit(pages))
    return extracted.select("page_id", "url", "text",
                            F.char_length("text").cast("long").alias("n_chars"))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates of every embedding: number of links, component, and whether it stays."""
    return embedding_dedup.near_duplicates(read(spark, data_dir, "embeddings"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document's shingle set, and the component of similar documents it is in."""
    return jaccard_join.with_components(read(spark, data_dir, "documents"))


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once strings that occur earlier in the corpus are removed."""
    found = substring_dedup.remove_repeats(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's first four whitened components, a row each."""
    return embedding_whitening.whiten(read(spark, data_dir, "embeddings"))


def count_document_tokens(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    counted = token_counts.count_tokens(read(spark, data_dir, "documents"),
                                        token_counts.default_vocabulary_file())
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document resembles the benchmark texts, and the ranks of those drawn."""
    scored = importance_sampling.resample(read(spark, data_dir, "documents"),
                                          read(spark, data_dir, "benchmark"))
    return scored.select("doc_id", "n_features", "weight", "score", "rank")
