"""Tests for the built-in corpus queries and the pipeline, using sample data and synthetic tables."""

import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import avg, lit

import corpus_pipeline
from solvelake.llm import queries, queries_sql
from solvelake.llm.__main__ import main
from solvelake.llm.corpus import SCHEMAS, read_corpus_table
from tests.llm.support import (
    documents,
    generate_corrupted_text,
    generate_prose,
    add_conflicting_columns,
)

PREDICTION_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
EXPECTED_SCHEMAS = {
    queries.near_duplicates: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.exact_duplicates: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.repeated_bytes: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.repeated_sentences: "doc_id:bigint,text:string,n_removed:bigint",
    queries.sentence_pieces: "doc_id:bigint,piece_ids:array<int>,n_pieces:bigint,round_trip:boolean",
    queries.quality_scores: PREDICTION_SCHEMA,
    queries.toxicity_scores: PREDICTION_SCHEMA,
    queries.contamination: "doc_id:bigint,contaminated:boolean,item_ids:array<bigint>",
    queries.pseudonymised_texts: "doc_id:bigint,text:string,n_replaced:bigint",
    queries.token_file_digests: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    corpus_pipeline.run: "doc_id:bigint,piece_ids:array<int>",
}


def write_corpus(spark, folder, **tables) -> str:
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def no_documents(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"))


@pytest.mark.filterwarnings("ignore:.*anyone can undo")
@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, no_documents, query
):
    result_df = query(spark, no_documents)
    assert result_df.schema.simpleString().startswith(
        f"struct<{EXPECTED_SCHEMAS[query]}"
    )
    assert result_df.collect() == []


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicates, queries.near_duplicates],
    ids=lambda query: query.__name__,
)
def test_queries_match_reference_sql(spark, samples, query):
    conn = duckdb.connect()
    conn.read_parquet(f"{samples}/sf0.01/documents.parquet").create_view("documents")
    expected = conn.sql(getattr(queries_sql, query.__name__.upper())).fetchall()
    assert Counter(map(tuple, query(spark, f"{samples}/sf0.01").collect())) == Counter(
        expected
    )


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_in_both_classes(spark, samples, query, label):
    scored_df = query(spark, f"{samples}/sf0.1").join(
        read_corpus_table(spark, f"{samples}/sf0.1", "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        scored_df.filter("held_out").groupBy(label).agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.95 and positive_rate_by_label[0] < 0.02


def test_contamination_matches_normalised_substring_search(spark, samples):
    def read_normalised_texts(table: str) -> dict:
        rows = read_corpus_table(spark, f"{samples}/sf0.01", table).collect()
        return {
            row[0]: " ".join(re.findall(r"[^\W_]+", (row.text or "").lower()))
            for row in rows
        }

    texts = read_normalised_texts("documents")
    items = read_normalised_texts("benchmark")
    expected = {
        doc_id: sorted(item_id for item_id, item in items.items() if item in text)
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            queries.contamination(spark, f"{samples}/sf0.01")
            .select("doc_id", "item_ids")
            .collect()
        )
        == expected
    )


def test_pipeline_stages_drop_expected_documents(spark, tmp_path):
    texts = {doc_id: generate_prose(doc_id, 30) for doc_id in range(40)} | {
        doc_id: generate_corrupted_text(doc_id) for doc_id in range(40, 60)
    }
    texts |= {60: None, 61: texts[1].replace(" ", "  "), 62: f"{texts[2]} More."}
    texts[63] = f"{generate_prose(63, 9)} {generate_prose('item', 3)}"
    rows = [
        (doc_id, text, None, "source", None)
        for doc_id, text in [*texts.items(), (3, texts[3])]
    ]
    labels = [(doc_id, int(doc_id < 40), 0) for doc_id in range(56)]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=rows,
        labels=labels,
        benchmark=[(1, generate_prose("item", 3))],
    )

    docs_df, dropped_ids_per_stage = (
        add_conflicting_columns(
            read_corpus_table(spark, corpus_dir, "documents"), "score", "kept"
        ),
        [],
    )
    for stage_name, stage_fn in corpus_pipeline.STAGES[:-1]:
        stage_fn(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/{stage_name}")
        output_df = spark.read.parquet(f"{corpus_dir}/{stage_name}")
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids_per_stage.append(
            sorted(
                row.doc_id
                for row in Counter(docs_df.collect()) - Counter(output_df.collect())
            )
        )
        docs_df = output_df
    assert dropped_ids_per_stage == [list(range(40, 61)), [3, 61], [62], [63]]
    encoded_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in encoded_rows if row.round_trip) == list(
        range(40)
    )


@pytest.mark.parametrize(
    "name, kept_ids",
    [
        ("quality", [None, 3, 3, 4, 5]),
        ("exact_dedup", [None, 1, 3, 5]),
        ("near_dedup", [None, 1, 2, 3, 5]),
        ("decontamination", [None, 1, 2, 3, 3, 4, 5]),
        ("sentencepiece", [None, 1, 2, 3, 3, 4, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, samples, name, kept_ids):
    duplicate_text = generate_prose("same", 9)
    stage_fn = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (None, generate_prose("no id", 9)),
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, duplicate_text),
        (5, generate_prose("long", 5000)),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows).withColumn("lang", lit(None).cast("string")),
        "kept",
        "score",
    )
    assert Counter(
        row.doc_id for row in stage_fn(spark, docs_df, f"{samples}/sf0.01").collect()
    ) == Counter(kept_ids)


def test_cli_writes_query_result(spark, tmp_path):
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[(doc_id, "same", None, None, None) for doc_id in (4, 2)],
    )
    main(["exact_duplicates", corpus_dir, f"{corpus_dir}/out"])
    assert dict(
        spark.read.parquet(f"{corpus_dir}/out").select("doc_id", "kept").collect()
    ) == {2: True, 4: False}
