"""Tests for line-level CRF marginals, the quality and toxicity classifiers, and training set sampling."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from solvelake.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    compute_marginals,
    score_quality,
)
from solvelake.llm.toxicity import fit_toxicity_model, score_toxicity
from solvelake.llm.training import is_held_out, sample_labelled_docs
from solvelake.runtime import ScratchSpace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_corrupted_text,
    generate_prose,
    add_conflicting_columns,
)

# Synthetic insults, mapped to misspellings that never appear in the training data.
INSULT_MISSPELLINGS = {
    "blockheadish": "blockheadsh",
    "wretchling": "wrettchling",
    "scoundrelous": "skoundrelous",
}


def generate_toxic_text(seed: int, insults) -> str:
    tokens = generate_prose(seed, 12).split(" ")
    rng = random.Random(seed)
    for _ in range(3):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(list(insults)))
    return " ".join(tokens)


def create_labels_df(spark, label_col: str, rows):
    return spark.createDataFrame(list(rows), f"doc_id long, {label_col} int")


@pytest.mark.parametrize("count", [1, 2, 5, 8])
def test_forward_backward_matches_enumeration(count):
    unary_scores, pairwise_scores = np.random.default_rng(count).normal(
        0, 3, (2, count)
    )
    pairwise_scores[::4] = 0
    paths = np.array(list(product((0, 1), repeat=count)))
    same_as_previous = paths == np.roll(paths, 1, axis=1)
    path_weights = np.exp(paths @ unary_scores + same_as_previous @ pairwise_scores)
    unary_marginals, pairwise_marginals = compute_marginals(
        unary_scores, pairwise_scores
    )
    assert unary_marginals == pytest.approx(path_weights @ paths / path_weights.sum())
    assert pairwise_marginals[1:] == pytest.approx(
        (path_weights @ same_as_previous / path_weights.sum())[1:]
    )


def test_quality_model_scores_unseen_mixed_and_edge_case_documents(spark):
    texts = [
        (
            generate_corrupted_text(doc_id // 3)
            if doc_id % 3 == 0
            else generate_prose(doc_id, 1 + doc_id % 11)
        )
        for doc_id in range(300)
    ]
    labels_df = create_labels_df(
        spark, "quality", ((doc_id, int(doc_id % 3 > 0)) for doc_id in range(200))
    )
    model = fit_quality_model(
        add_conflicting_columns(documents(spark, enumerate(texts)), "quality", "draw"),
        labels_df,
    )

    mixed_text = f"{generate_prose('top', 9)}\n\n{generate_corrupted_text(2)}\n{generate_corrupted_text(4)}\n{generate_prose('end', 9)}"
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 400),
        (500, mixed_text),
        (501, generate_prose("long", 60_000, 1)),
        (None, "tie"),
        (None, "tie"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*enumerate(texts), *edge_case_rows]), "score"
    )
    scored_by_id = index_by_doc_id(score_quality(docs_df, model))
    assert all(
        (scored_by_id[doc_id].score >= 0.7) == (doc_id % 3 > 0)
        for doc_id in range(200, 300)
    )
    assert all(0 <= row.score <= 1 for row in scored_by_id.values())
    assert [scored_by_id[doc_id].score for doc_id in range(400, 404)] == [0] * 4
    assert scored_by_id[None].score == pytest.approx(scored_by_id[407].score)
    assert (
        scored_by_id[501].score > 0.7 and len(scored_by_id[501].line_scores) == 60_000
    )

    assert [round(line_score) for line_score in scored_by_id[500].line_scores] == [
        1,
        1,
        1,
        0,
        0,
        1,
        1,
        1,
    ]
    line_lengths = [len(line.encode()) for line in mixed_text.splitlines() if line]
    assert scored_by_id[500].score == pytest.approx(
        np.average(scored_by_id[500].line_scores, weights=line_lengths)
    )
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert index_by_doc_id(filtered_df).keys() == {
        doc_id for doc_id, row in scored_by_id.items() if row.score >= 0.7
    }


def test_toxicity_model_scores_unseen_misspelled_and_edge_case_documents(spark):
    texts = [
        (
            generate_toxic_text(doc_id, INSULT_MISSPELLINGS)
            if doc_id % 5 == 0
            else generate_prose(doc_id, 12)
        )
        for doc_id in range(500)
    ]
    labels_df = create_labels_df(
        spark, "toxic", ((doc_id, int(doc_id % 5 == 0)) for doc_id in range(400))
    )
    model = fit_toxicity_model(
        add_conflicting_columns(documents(spark, enumerate(texts)), "toxic"), labels_df
    )

    misspelled_rows = [
        (doc_id, generate_toxic_text(doc_id, INSULT_MISSPELLINGS.values()).upper())
        for doc_id in range(600, 620)
    ]
    toxic_suffix_text = generate_prose("long", 6000) + " wretchling" * 4000
    rows = [
        *enumerate(texts),
        *misspelled_rows,
        *enumerate(EDGE_CASE_TEXTS, 700),
        (800, toxic_suffix_text),
        (None, "tie"),
        (None, "tie"),
    ]
    scored_rows = score_toxicity(
        add_conflicting_columns(documents(spark, rows), "score"), model
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.score >= 0.3} == {
        *range(0, 500, 5),
        *range(600, 620),
        800,
    }
    assert len({row.score for row in scored_rows if row.text == "tie"}) == 1


@pytest.mark.parametrize(
    "fit, score",
    [(fit_quality_model, score_quality), (fit_toxicity_model, score_toxicity)],
)
def test_fit_handles_empty_and_single_class_labels(spark, fit, score):
    docs_df = documents(
        spark, [(1, generate_prose(1, 5)), (2, generate_prose(2, 5)), (3, None)]
    )
    assert index_by_doc_id(
        score(docs_df, fit(docs_df, create_labels_df(spark, "mark", []), "mark"))
    )[1].score == pytest.approx(0.5)
    assert (
        index_by_doc_id(
            score(
                docs_df,
                fit(docs_df, create_labels_df(spark, "mark", [(1, 1), (3, 1)]), "mark"),
            )
        )[2].score
        > 0.7
    )


def test_sampling_respects_limits_and_skips_invalid_or_conflicting_labels(spark):
    rows = [
        *((doc_id, "x" * 10) for doc_id in range(100)),
        (5, "x" * 10),
        (None, "x"),
        (100, "x" * 5000),
    ]
    label_rows = [
        *((doc_id, doc_id % 2) for doc_id in range(3, 101)),
        (0, None),
        (1, 7),
        (2, 0),
        (2, 1),
        (5, 1),
        (None, 1),
    ]
    docs_df = documents(spark, rows)
    labels_df = create_labels_df(spark, "mark", label_rows)
    with ScratchSpace(spark, "test") as scratch:
        for max_docs, max_bytes, expected_count in [
            (1000, 10_000, 97),
            (20, 10**6, 20),
            (1000, 305, 30),
        ]:
            assert (
                sample_labelled_docs(
                    docs_df, labels_df, "mark", max_docs, max_bytes, scratch
                ).count()
                == expected_count
            )


def test_held_out_split_uses_crc32_of_doc_id(spark):
    split_df = documents(
        spark, [(doc_id, "") for doc_id in (None, *range(-5, 30))]
    ).select("doc_id", is_held_out())
    for doc_id, held_out in split_df.collect():
        assert held_out is (
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2
        )
