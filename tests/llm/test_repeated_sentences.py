"""Tests for repeated sentence span removal against a sequential reference and hand-written cases."""

import random

from solvelake.llm.repeated_sentences import SpanConfig, remove_repeated_sentences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_prose,
    add_conflicting_columns,
    words,
)


def test_removal_matches_sequential_reference(spark):
    rng = random.Random(2)
    sentence_pool = [generate_prose(seed, 1) + " " for seed in range(7)]
    corpus = {
        doc_id: rng.choices(sentence_pool, k=rng.randrange(14)) for doc_id in range(60)
    }
    rows = [
        (doc_id, "".join(sentences)) for doc_id, sentences in reversed(corpus.items())
    ]
    cleaned_by_id = index_by_doc_id(
        remove_repeated_sentences(
            documents(spark, rows), SpanConfig(3, min_chars=0, enough_chars=10**6)
        )
    )
    seen_spans = set()
    for doc_id, sentences in corpus.items():
        removed_indices = set()
        for start, span in enumerate(zip(sentences, sentences[1:], sentences[2:])):
            removed_indices.update(
                range(start, start + 3) if span in seen_spans else ()
            )
            seen_spans.add(span)
        assert cleaned_by_id[doc_id].clean_text == "".join(
            sentence
            for index, sentence in enumerate(sentences)
            if index not in removed_indices
        )
        assert cleaned_by_id[doc_id].n_removed == len(removed_indices)


def test_splits_sentences_on_punctuation_and_line_breaks():
    text = '\n One costs 1.50 each. "Two?" Three\n\nFour。五！ Six'
    assert SpanConfig(1, 0).spans(text)[2] == [
        "one costs 1.50 each.",
        '"two?"',
        "three",
        "four。",
        "五！",
        "six",
    ]


def test_handles_edge_case_rows_and_varying_span_lengths(spark):
    passage = generate_prose("passage", 4)
    run_on_text = generate_prose("run-on", 4, 4).replace(".", ",")
    long_text = generate_prose("long", 20_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((20, "No. Yes. No. Well."), (21, "No. Yes. No. Well.")),
        *((30, passage), (30, passage), (30, "Same id."), (None, passage)),
        (31, f"Own start. {passage.upper().replace(' ', '  ')} Own end."),
        *((40, run_on_text), (41, f"Kept.\n{run_on_text}")),
        (50, f"{long_text}\n{passage}"),
    ]
    cleaned_rows = remove_repeated_sentences(
        add_conflicting_columns(documents(spark, rows), "clean_text", "starts")
    ).collect()
    expected_changes = {
        None: "",
        31: "Own start. Own end.",
        41: "Kept.\n",
        50: f"{long_text}\n",
    }
    assert len(cleaned_rows) == len(rows)
    for row in cleaned_rows:
        assert row.clean_text == expected_changes.get(row.doc_id, row.text or "")
        assert sum(end - start for start, end in row.removed_spans) == len(
            row.text or ""
        ) - len(row.clean_text)


def test_removes_complete_sentences_from_passage_repeated_mid_sentence(spark):
    rng, rows, expected = random.Random(4), [], {}
    for i in range(200):
        tokens = words(("planted", i), rng.randint(51, 80))
        boundaries = [
            0,
            *sorted(rng.sample(range(1, len(tokens)), rng.randint(2, 6))),
            len(tokens),
        ]
        head, *complete_sentences, tail = (
            " ".join(tokens[start:end])
            for start, end in zip(boundaries, boundaries[1:])
        )
        passage = ". ".join([head, *complete_sentences, tail])
        rows += [(i, f"First {passage} here."), (1000 + i, f"Later {passage} again.")]
        expected[i] = (f"First {passage} here.", 0)
        expected[1000 + i] = (f"Later {head}. {tail} again.", len(complete_sentences))
    cleaned_by_id = index_by_doc_id(remove_repeated_sentences(documents(spark, rows)))
    assert {
        doc_id: (row.clean_text, row.n_removed) for doc_id, row in cleaned_by_id.items()
    } == expected


def test_removes_short_sentences_only_when_adjacent_context_matches(spark):
    before, after, other, another = (" ".join(words(seed, 20)) for seed in range(4))
    contexts = [(before, after), (before, other), (other, after), (another, another)]
    rows = [
        (doc_id, f"{doc_id} {left}. No. Yes. Well. {right} {doc_id}.")
        for doc_id, (left, right) in enumerate(contexts)
    ]
    cleaned_by_id = index_by_doc_id(remove_repeated_sentences(documents(spark, rows)))
    for doc_id, text in rows:
        assert cleaned_by_id[doc_id].clean_text == (
            text.replace("No. Yes. Well. ", "") if doc_id in (1, 2) else text
        )
