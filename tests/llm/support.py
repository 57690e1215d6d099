"""Helpers for building small test corpora. All prose is synthetic, generated from random syllables."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SYLLABLES = "ka lo mi ne su ra ti vo be du fa gi ho ju pe zé wü ña".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "x",
    "a\x00b",
    "漢字かな。🧮  é́",
    "tie",
    "tie",
]


def words(seed, count: int) -> list[str]:
    """Generate `count` synthetic words deterministically from `seed`."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(seed, num_sentences: int, per_line: int = 3) -> str:
    """Generate synthetic eight-word sentences, with `per_line` sentences on each line."""
    sentences = [
        " ".join(words((seed, i), 8)).capitalize() + "." for i in range(num_sentences)
    ]
    return "\n".join(
        " ".join(sentences[start : start + per_line])
        for start in range(0, num_sentences, per_line)
    )


def generate_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    tokens = words(seed, 30)
    variants = (
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        "%%% ".join(tokens),
        " ".join(tokens[:1] * 30),
    )
    return "\n".join([variants[seed % 4]] * (1 + seed % 2))


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a corpus DataFrame from (doc_id, text) pairs."""
    return create_df(spark, "doc_id bigint, text string", rows).repartition(
        num_partitions
    )


def add_conflicting_columns(docs_df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns with the given names, plus names that collide with the operators' internal columns."""
    conflicting_names = {
        *column_names,
        "row_key",
        "digest",
        "hash",
        "node",
        "bucket",
        "content",
        "label",
        "tokens",
        "count",
        "a.b",
    }
    return docs_df.select(
        "*", *(lit("clutter").alias(name) for name in sorted(conflicting_names))
    )


def index_by_doc_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by `doc_id`."""
    return {row.doc_id: row for row in df.collect()}
