"""Predefined queries. Each takes (spark, data_dir) and applies one operator to the whole `documents` table."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from solvelake.llm import corpus
from solvelake.llm.corpus import read_corpus_table, read_documents
from solvelake.llm.decontamination import mark_contamination
from solvelake.llm.exact_dedup import duplicate_groups
from solvelake.llm.near_dedup import near_duplicate_groups
from solvelake.llm.odd_sketch import SimilarityConfig
from solvelake.llm.pieces import encode_pieces
from solvelake.llm.pseudonyms import pseudonymise
from solvelake.llm.quality import QualityModel, fit_quality_model, score_quality
from solvelake.llm.repeated_bytes import remove_repeated_bytes
from solvelake.llm.repeated_sentences import remove_repeated_sentences
from solvelake.llm.token_files import read_token_files, write_token_files
from solvelake.llm.toxicity import fit_toxicity_model, score_toxicity
from solvelake.llm.training import is_held_out
from solvelake.llm.word_cache import get_tokenizer_path
from solvelake.runtime import new_staging_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PSEUDONYM_KEY_SETTING = "spark.solvelake.pseudonym.secret"
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.7, 0.3


def near_duplicates(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(percent)
    ).drop("row_key")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group after whitespace normalisation, and whether the document is kept."""
    return duplicate_groups(read_documents(spark, data_dir)).drop("row_key")


def repeated_bytes(spark: SparkSession, data_dir: str, window: int = 400) -> DataFrame:
    """Return per-document substring deduplication statistics and a digest of the remaining bytes."""
    n_bytes = length(corpus.text_bytes()).cast("long")
    return remove_repeated_bytes(read_documents(spark, data_dir), window).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the sentence spans that occur earlier in the corpus."""
    cleaned_df = remove_repeated_sentences(read_documents(spark, data_dir))
    return cleaned_df.select(
        "doc_id", col("clean_text").alias("text"), "n_removed", "removed_spans"
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return encode_pieces(
        read_documents(spark, data_dir), get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels outside the held-out fold."""
    scored_df = score_quality(
        read_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return _with_prediction(scored_df, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels outside the held-out fold."""
    model = fit_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir),
    )
    return _with_prediction(
        score_toxicity(read_documents(spark, data_dir), model), TOXICITY_THRESHOLD
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item ids."""
    marked_df = mark_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return marked_df.select(
        "doc_id", "contaminated", "item_ids", "coverage", "reparameterised"
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymised, using the secret key from the Spark config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can undo these pseudonyms.",
            stacklevel=2,
        )
    pseudonymised_df = pseudonymise(
        read_documents(spark, data_dir), (key or "public trial key").encode()
    )
    count = size("replacements").cast("long")
    return pseudonymised_df.select(
        "doc_id",
        col("clean_text").alias("text"),
        count.alias("n_replaced"),
        "replacements",
    )


def token_file_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's offset and checksum."""
    output_dir = new_staging_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path,
        end_id=2,
    )
    tokens_df = read_token_files(spark, output_dir, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


QUERIES = (
    near_duplicates,
    exact_duplicates,
    repeated_bytes,
    repeated_sentences,
    sentence_pieces,
    quality_scores,
    toxicity_scores,
    contamination,
    pseudonymised_texts,
    token_file_digests,
)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the line-level quality model on the corpus labels outside the held-out fold."""
    return fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir),
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def _with_prediction(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
