"""One ``(spark, data_dir) -> DataFrame`` entry point per corpus operator.

Each job applies its operator to the whole ``documents`` table and returns one
row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revspine.llm import decontamination, jaccard_join, language_id, language_model, personal_data, pieces, quality_classifier, quality_rules, repeated_passages, secrets, token_files
from revspine.session import new_output_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def joined_spans(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def span_report(found: DataFrame, column: str, kinds: dict[str, str]) -> DataFrame:
    """Counts per base kind, a digest of the base spans, and all spans, from an array of spans."""
    own = F.col(column)
    return found.select(
        "doc_id", *[F.size(F.filter(own, lambda x: x["kind"] == kind)).cast("long").alias(name)
                    for kind, name in kinds.items()],
        F.sha2(joined_spans(F.filter(own, lambda x: x["kind"].isin(*kinds))), 256).alias("base_sha256"),
        joined_spans(own).alias("spans"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per fixed pattern and all spans, random tokens included."""
    found = secrets.find_secrets(table(spark, data_dir, "documents"))
    return span_report(found, "secrets", {kind: f"n_{kind}" for kind in secrets.BASE_KINDS})


def scan_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items concerned, and whether it is contaminated."""
    windows = decontamination.item_windows(table(spark, data_dir, "benchmark"))
    found = table(spark, data_dir, "documents").select(
        "doc_id", decontamination.contamination("text", windows).alias("found"))
    return found.select(
        "doc_id", F.col("found.n_words").cast("long").alias("n_words"), F.col("found.n_hit").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"))


def filter_by_adaptive_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it stays within the thresholds of its language and source."""
    kept = quality_rules.apply_rules(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                       "kept")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the documents that name theirs."""
    documents, held_out = table(spark, data_dir, "documents"), fold(3) == 1
    model = language_id.learn_languages(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels of two thirds of them."""
    documents, held_out = table(spark, data_dir, "documents"), fold(3) == 1
    model = quality_classifier.learn_quality(documents, table(spark, data_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_classifier.quality("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def write_and_read_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's byte-level BPE ids to token files and report what the files hold per document.

    The vocabulary is ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``; id 2 ends each document.
    """
    path = new_output_dir(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), path,
                                  os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return token_files.token_checksums(spark, path)


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text.

    The model is ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = table(spark, data_dir, "documents").select("doc_id", pieces.encode("text", model).alias("found"))
    return found.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"), "found.ids", "found.exact")


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a hidden Markov model learned from nine tenths of them."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", (fold(10) == 0).alias("held_out"))
    return language_model.score_texts(documents)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per fixed shape and all spans, learned ones included."""
    found = personal_data.find_identifiers(table(spark, data_dir, "documents"))
    return span_report(found, "identifiers", {kind: f"n_{kind}" for kind in personal_data.BASE_KINDS})


def link_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles, directly or through others."""
    return jaccard_join.link_documents(table(spark, data_dir, "documents"), width=3, percent=90)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps when passages of 200 bytes that occur again anywhere are removed."""
    found = repeated_passages.remove_repeats(table(spark, data_dir, "documents"))
    n_bytes, n_kept = F.octet_length("text").cast("long"), F.octet_length("kept").cast("long")
    return found.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - n_kept).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
