"""Tests for detecting verbatim and reparameterised benchmark items. All questions are synthetic."""

import pytest

from solvelake.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    mark_contamination,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_prose,
    add_conflicting_columns,
    words,
)
from tests.support import measured_work

QUESTION_TEMPLATE = "{0} walks {1} {2} to the old mill and {3} rides {4} {5} to the bridge. How much further does {6} go than {7}?"
QUESTION = QUESTION_TEMPLATE.format(
    "Mara", 3, "km", "Tobias", "12.5", "km", "Tobias", "Mara"
)
BENCHMARK_ITEMS = [
    *(
        (1, QUESTION),
        (1, QUESTION),
        (2, "why do ripe quinces smell sweet"),
        (3, "too short"),
        (4, None),
        (5, ""),
    ),
    *(
        (6, "Add 1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
        (7, generate_prose("item", 5)),
        (None, generate_prose("unnamed", 3)),
    ),
]
CONTAMINATED_DOCS = {
    20: (f"{generate_prose(1, 5)} {QUESTION} {generate_prose(2, 5)}", [1], False),
    21: (QUESTION.upper(), [1], False),
    22: (QUESTION.lower().replace(" ", " |\n"), [1], False),
    23: (
        QUESTION_TEMPLATE.format(
            "Émile", "seven", "miles", "Noor", "1,200", "miles", "Noor", "Émile"
        ),
        [1],
        True,
    ),
    24: (QUESTION.replace("rides", "slowly rides"), [1], False),
    25: (
        f"So, why do ripe quinces smell sweet? {generate_prose('item', 2)}",
        [2, 7],
        False,
    ),
    26: (f"{generate_prose('long', 20_000)} {QUESTION}", [1], False),
    27: (BENCHMARK_ITEMS[6][1], [6], False),
    28: (generate_prose("unnamed", 3), [], False),
    29: (f"{QUESTION} {generate_prose('item', 5)}".title(), [1, 7], False),
    30: (
        QUESTION_TEMPLATE.format(
            "Ann Lee", "twenty five", "feet", "Jo Park", 9, "feet", "Jo Park", "Ann Lee"
        ),
        [1],
        True,
    ),
}
CLEAN_DOCS = {
    **dict(enumerate(EDGE_CASE_TEXTS)),
    40: QUESTION_TEMPLATE.format("Ada", 3, "kg", "Ben", 3, "hours", "Cleo", "Dov"),
    41: "Add 9 8 7 6 5 4 3 2 1 20 30 40 50 60",
    42: "It is too short to say. Mara walks 3 km to the old mill and sleeps.",
    43: generate_prose("clean", 200),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return add_conflicting_columns(
        spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string"),
        "item",
        "doc_id",
    )


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        *((doc_id, case[0]) for doc_id, case in CONTAMINATED_DOCS.items()),
        *CLEAN_DOCS.items(),
    ]
    return add_conflicting_columns(
        documents(spark, rows), "coverage", "item_id", "template"
    )


def test_marks_only_contaminated_documents(docs, benchmark):
    marked_by_id = index_by_doc_id(mark_contamination(docs, benchmark))
    assert {
        doc_id: (row.contaminated, row.item_ids, row.reparameterised)
        for doc_id, row in marked_by_id.items()
    } == {
        **{doc_id: (True, *case[1:]) for doc_id, case in CONTAMINATED_DOCS.items()},
        **{doc_id: (False, [], False) for doc_id in CLEAN_DOCS},
    }
    assert (marked_by_id[23].coverage, marked_by_id[43].coverage) == (1, 0)


def test_shuffle_join_matches_broadcast_join(docs, benchmark, many_partitions):
    shuffle_df, broadcast_df = (
        find_benchmark_items(docs, benchmark, broadcast_bytes=threshold)
        for threshold in (0, 10**9)
    )
    assert set(shuffle_df.collect()) == set(broadcast_df.collect())


def test_rows_with_duplicate_ids_are_filtered_independently(spark, benchmark):
    docs_df = add_conflicting_columns(
        documents(
            spark,
            [(1, QUESTION), (1, "fine"), (1, "fine"), (None, QUESTION), (None, None)],
        )
    )
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert sorted(str(row.text) for row in clean_df.collect()) == [
        "None",
        "fine",
        "fine",
    ]
    assert drop_contaminated(docs_df, benchmark.limit(0)).count() == 5


def test_item_with_full_names_matches_document_with_first_names(spark):
    benchmark_df = spark.createDataFrame(
        [(1, CONTAMINATED_DOCS[30][0])], "item_id long, text string"
    )
    matches_df = find_benchmark_items(
        documents(spark, [(1, QUESTION), (2, CONTAMINATED_DOCS[30][0])]), benchmark_df
    )
    assert dict(matches_df.select("doc_id", "reparameterised").collect()) == {
        1: True,
        2: False,
    }


def test_common_phrase_shuffles_linearly_and_counts_towards_coverage(spark):
    common_phrase = "which of the following statements best describes the word".split()
    shuffle_totals = []
    for size in (50, 200):
        item_words = {
            item_id: [*common_phrase, *words(item_id, 11)] for item_id in range(size)
        }
        doc_words = {
            doc_id: [*common_phrase, *words(("page", doc_id), 11)]
            for doc_id in range(size)
        }
        doc_words |= {
            -1: item_words[1],
            -2: item_words[2][:13],
            -3: item_words[3][:12],
            -4: [*common_phrase, "gap", *item_words[4][-8:]],
        }
        benchmark_df = spark.createDataFrame(
            [(item_id, " ".join(tokens)) for item_id, tokens in item_words.items()],
            ["item_id", "text"],
        )
        docs_df = documents(
            spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in doc_words.items()]
        )
        with measured_work(spark) as metrics:
            matches_df = find_benchmark_items(docs_df, benchmark_df)
        assert sorted(row[:3] for row in matches_df.collect()) == [
            (-4, 4, 17 / 20),
            (-2, 2, 13 / 20),
            (-1, 1, 1),
        ]
        shuffle_totals.append(sum(map(sum, metrics.shuffled_per_task)))
    assert shuffle_totals[1] < 5 * shuffle_totals[0]


def test_detects_reparameterised_questions_with_many_values(spark):
    format_purchase_question = (
        "{} buys {} kg at ${} and {} kg at ${}. How much does {} pay?".format
    )
    format_mean_question = "What is the mean of the values {}?".format
    prefix = " ".join(words("lead", 13))
    # The first two items share all their informative n-grams, which alone are too few to confirm either match.
    items = [
        format_purchase_question("Tom", 3, 4, 5, 6, "Tom"),
        format_purchase_question("Eva", 10, 20, 30, 40, "Eva"),
    ]
    items += [
        format_mean_question("1 2 3 4 5 6 7 8 9 10"),
        f"{prefix} 1 2 3 4 5 6 7 8 9",
    ]
    texts = [
        f"{generate_prose(1, 2)} {format_purchase_question('Ann', 7, 2, 9, 8, 'Ann')} {generate_prose(2, 2)}",
        format_mean_question("11 12 13 14 15 16 17 18 19 20"),
        f"{prefix} 1 2 3 4 0 0 0 0 0",
        format_purchase_question("Ann", 7, 7, 7, 7, "Bob"),
        f"{format_mean_question('11 12 13 14')} See also 21 22 23 24 25 26 27 28 29 30",
    ]
    benchmark_df = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    matches = find_benchmark_items(
        documents(spark, list(enumerate(texts))), benchmark_df
    ).collect()
    expected = [
        (0, 0, 1, True),
        (0, 1, 1, True),
        (1, 2, 1, True),
        (2, 3, 17 / 22, False),
    ]
    assert sorted(row[:4] for row in matches) == expected


def test_detects_short_items_and_items_without_spaces(spark):
    format_chinese_question = "小明有{}个苹果，又买了{}个，现在一共有多少个？".format
    japanese_boilerplate = "次のうち正しいものはどれですか"
    thai_question = "แม่น้ำสายใดยาวที่สุดในโลก"
    items = [
        "Compute 48213 * 77191 - 90412",
        format_chinese_question(3, 5),
        f"水の沸点と気圧の関係について、{japanese_boilerplate}",
        thai_question,
        "too short",
    ]
    texts = [
        f"{generate_prose(1, 2)} COMPUTE 48213*77191-90412 {generate_prose(2, 2)}",
        f"请回答{format_chinese_question(3, 5)}谢谢",
        format_chinese_question(12, 7),
        f"Quiz{items[2]}と聞かれた",
        f"ถามว่า{thai_question}ครับ",
        "Compute 11111 * 22222 - 33333 is too short",
        f"猫の名前で{japanese_boilerplate}",
    ]
    benchmark_df = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    matches = find_benchmark_items(
        documents(spark, list(enumerate(texts))), benchmark_df
    ).collect()
    expected = [
        (0, 0, 1, False),
        (1, 1, 1, False),
        (2, 1, 1, True),
        (3, 2, 1, False),
        (4, 3, 1, False),
    ]
    assert sorted(row[:4] for row in matches) == expected
