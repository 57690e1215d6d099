"""Turn raw documents into training tokens: filter by quality, deduplicate, decontaminate and encode.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables.
All but the last return a subset of their input rows with every column unchanged, regardless of its
name. Every stage processes full texts, reads only `doc_id` and `text`, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solvelake.llm.corpus import read_corpus_table, read_documents
from solvelake.llm.decontamination import drop_contaminated
from solvelake.llm.exact_dedup import drop_duplicates
from solvelake.llm.near_dedup import drop_near_duplicates
from solvelake.llm.pieces import encode_pieces
from solvelake.llm.quality import filter_by_quality
from solvelake.llm.queries import PIECE_MODEL, QUALITY_THRESHOLD, train_quality_model
from solvelake.llm.word_cache import get_tokenizer_path
from solvelake.runtime import ScratchSpace, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a line-level quality model trained on the corpus's labelled documents.

    Null and blank texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(
        docs, train_quality_model(spark, sf_dir), QUALITY_THRESHOLD
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the lowest id.

    Null texts are treated as empty, null ids sort last, and duplicate rows are reduced to one.
    """
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates, linked by 80% overlap of five-word shingles.

    Texts without words are all kept, null ids sort last, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with different values.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text. Null texts have no ids."""
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each result in the shared directory for the next stage."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (final_name, final_transform) = STAGES
    with ScratchSpace(spark, "corpus") as scratch:
        for name, transform in filter_stages:
            docs = scratch.stage(transform(spark, docs, sf_dir), name)
        return stage(final_transform(spark, docs, sf_dir), final_name)
