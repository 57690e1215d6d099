"""Small input tables of edge cases: nulls, duplicates, ties, extreme values and malformed text.

All data here is synthetic, including the malformed JSON, CSV and HTML.
"""

from __future__ import annotations

import csv
import io
import json
from html import escape
from random import Random

from pyspark.sql.types import ArrayType, DataType, StructType

from solvelake.sources.payloads import PAYLOAD_SCHEMAS
from solvelake.sources.tables import (
    LANGUAGE_COLUMNS,
    DIFFICULTIES,
    SOLVED_COLUMNS,
    TAG_TIERS,
    USER_COLUMNS,
)
from tests.support import at

INT_MAX = 2**31 - 1
USERS = ["drill_bot"] * 6 + [
    "ada",
    "Ada",
    "ada ",
    "007",
    "null",
    "NA",
    "N/A",
    "username",
    "é😀",
    "\N{FULLWIDTH TILDE}",
]
NAMES = [
    *USERS,
    None,
    "",
    " ",
    "\N{NO-BREAK SPACE}ada\N{IDEOGRAPHIC SPACE}",
    "o'brien",
    "loner",
]
NUMERIC_STRINGS = [
    "0",
    "1",
    "2",
    "3",
    "7",
    "7",
    "10",
    "15",
    " 7 ",
    "+7",
    "007",
    "-1",
    str(INT_MAX),
    str(-INT_MAX - 1),
] * 3
NUMERIC_STRINGS += [
    None,
    "",
    "7.0",
    "1e1",
    "1,204",
    "-",
    "N/A",
    "NaN",
    "Infinity",
    "1d",
    "٧",
    str(INT_MAX + 1),
    "7\x01",
]
NUMERIC_STRINGS += [str(10**20), str(10**20 + 1)]
COUNTRIES = [
    "Vale",
    "Vale",
    "Vale",
    "vale",
    " Vale",
    None,
    "",
    "Not specified",
    "NA",
    'A, "B"',
    "岚",
    "😀",
    "x\r\ny",
]
LANGUAGES = [
    "Zeb++",
    "zeb++",
    "Morva",
    "Élvix",
    "Unknown",
    None,
    "",
    "null",
    "languageName",
    "#x",
]
TEXTS = [
    None,
    "",
    " pad ",
    "a,b",
    'say "hi"',
    '"',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\rlf\r\n",
    "😀" * 250,
    "None",
]
STATUSES = [
    "Accepted",
    "Accepted",
    "Accepted",
    "Wrong Answer",
    "Wrong Answer",
    "accepted",
    None,
]
TAGS = ["sequences", "counting", "memo-tables", "range-trees", "Sequences", None]
CALENDARS = [
    '{"9": 1, "10": 2, "-5": 0}',
    '{"1700000000":3}',
    " { } ",
    "",
    "{",
    "[]",
    '{"1": "2"}',
    '{"x": 1}',
]
CALENDARS += ['{"1": 2.5}', '{"1": null}', '{"1": 2} tail', "null"]
CALENDARS += ['{" 7 ": 1, "99999999999": 4}', '{"1": 1, "2": 9999999999}']
MALFORMED_BODIES = [
    None,
    "",
    "Too many requests",
    "[]",
    "{}",
    '{"data": null}',
    '{"data": []}',
    '{"data": "{}"}',
    "7",
]
MALFORMED_BODIES += [
    '{"data": {}} tail',
    '{"data": {}}, {}',
    "{'data': {}}",
    '[{"data": {}}]',
    '{"data": {"a": 1}',
]
GRAPHQL_ERROR_VALUES = [
    [],
    [{"message": "Slow down."}, {"message": "Again."}],
    [{}],
    [{"message": None}],
    "text",
    {},
    False,
]

_PAYLOAD_VALUES = {
    "difficulty": ["All", *DIFFICULTIES, *DIFFICULTIES, "EASY"],
    "submissionCalendar": CALENDARS,
    "languageName": [name for name in LANGUAGES if name is not None],
    "timestamp": [
        "1710036000",
        "1710036000",
        " 5 ",
        "-1",
        "1.5",
        "soon",
        "99999999999",
    ],
    "string": ["a", "a", "A", "", 'é"\n😀'],
    "int": [0, 1, 2, 5, -1, INT_MAX],
    "bigint": [0, 1710036000, 3_000_000_000],
    "double": [0, 1500, 1.1, 33.333333333333336, 1e-7],
    "boolean": [True, False],
}


def generate_tables(seed: int) -> dict[str, list]:
    """Generate all twelve input tables deterministically from `seed`."""
    rng = Random(seed)
    choice = rng.choice

    def add_duplicates(rows: list) -> list:
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 4) + rows[:1] * 20,
            len(rows) * 5 // 4 + 20,
        )

    return {
        "leaderboard_pages": [
            (
                n,
                choice([1, 4, 7]),
                choice([1, 2, 3]),
                at(choice([0, 5])),
                _random_leaderboard_page(rng),
            )
            for n in range(30)
        ],
        "api_responses": _random_responses(rng),
        "csv_files": _random_csv_files(rng),
        "ranked_users": [
            (
                n * n - 50,
                choice(NUMERIC_STRINGS),
                choice(NAMES),
                choice(TEXTS),
                choice(NUMERIC_STRINGS),
                choice(COUNTRIES),
                choice(NUMERIC_STRINGS),
                1,
            )
            for n in rng.sample(range(90), 60)
        ],
        "language_stats": add_duplicates(
            [
                (choice(NAMES[:-1]), choice(LANGUAGES), choice(NUMERIC_STRINGS))
                for _ in range(80)
            ]
            + [
                ("Username", "languageName", "problemsSolved"),
                ("username", "languageName", None),
            ]
            + [("stray", "Zeb", "1")]
        ),
        "solved_stats": add_duplicates(
            [
                (choice(NAMES[:-1]), *rng.choices(NUMERIC_STRINGS, k=6))
                for _ in range(50)
            ]
            + [SOLVED_COLUMNS, ("stray", *"000000")]
        ),
        "submissions": add_duplicates(
            [_random_submission(rng, n) for n in rng.sample(range(5000), 1200)]
        ),
        "problems": [_random_problem(rng, n) for n in range(130)],
        "user_profiles": [
            _random_profile(rng, name)
            for name in [*dict.fromkeys(USERS[:-2]), "idle", ""]
        ],
        "contest_results": add_duplicates(_random_contest_results(rng)),
        "discuss_topics": [_random_topic(rng, n) for n in range(40)],
        "discuss_comments": add_duplicates(_random_comments(rng)),
    }


def _random_list(rng: Random, make_element, max_length: int = 4) -> list | None:
    """Return either None or a short list that may contain nulls."""
    if rng.random() < 0.15:
        return None
    return [
        None if rng.random() < 0.1 else make_element()
        for _ in range(rng.randint(0, max_length))
    ]


def _random_leaderboard_page(rng: Random) -> str | None:
    choice = rng.choice

    def make_entry() -> str:
        rank = escape(
            choice(
                [
                    text
                    for text in NUMERIC_STRINGS
                    if text is not None and text.isprintable()
                ]
            )
        )
        name = escape(choice([*USERS, "", " ada", "newcomer"]))
        country = escape(choice(COUNTRIES) or "")
        parts = [
            choice(
                [
                    f'<div class="a w-[65px]"><div>{rank}</div></div>',
                    f'<p class="w-[65px]"><div><img src=m.png></div><div>&nbsp;<b>{rank}</b>\n</div> </p>',
                    f'<DIV CLASS="w-[65px]"><section><DIV>{rank}<div>0</div></DIV></section></DIV>',
                    f'<div class="w-[65px]"><div>{rank}</div><br></div>',
                ]
            ),
            choice(
                [
                    f'<div class="font-medium"><a href="/u/{name}/">A &amp; <i>B</i> &lt;3<!-- x --></a></div>',
                    f"<a href='/help'>?</a><a title='a>b' href='/u/x/u/{name}'> {name} </a>",
                    f'<a href="https://judge.example/u/{name}/?tab=1"></a><a href="/u/second/">2</a>',
                    '<a name="/u/none">1 < 2</a></span>',
                ]
            ),
            choice(
                [
                    f'<span class=dot></span><span title="{country}"></span>',
                    '<i title="x"></i>',
                    "<span title></span>",
                ]
            ),
            choice(
                [
                    '<div class="min-w-[80px]"><p><div class="x font-medium"> 1500 </div></p></div>',
                    '<div class="font-medium">a</div><div class="font-medium">1,600</div>',
                    '<span class="min-w-[80px]"><div class="font-medium">1700</div></span>',
                ]
            ),
            choice(
                [
                    '<div class="text-xsmall">9 contests</div><div class="a text-xs">1,234&nbsp;contests</div>',
                    '<b class="text-xs">Top 5: 3 Contests, 25contest</b>',
                    '<b class="text-xs">none</b><b class="text-xs">4 contests</b>',
                    "<svg><path d='M0 0'/></svg>",
                ]
            ),
        ]
        return f'<div class="{choice(["", "dark:"])}bg-fill-quaternary">{"".join(parts)}</div>'

    ignored_markup = "<script>x='<div class=\"bg-fill-quaternary\">'</script><!-- <div class=bg-fill-quaternary> -->"
    entries = "\n".join(make_entry() for _ in range(rng.randint(0, 8)))
    return (
        None
        if rng.random() < 0.1
        else f"<!DOCTYPE html><body>{ignored_markup}<a href=/u/me>me</a>{entries}<p>end"
    )


def _random_payload(rng: Random, field_name: str, data_type: DataType):
    """Generate a value of `data_type` in which any struct field may be missing or null."""
    if isinstance(data_type, StructType):
        fields = (field for field in data_type if rng.random() > 0.08)
        return {
            f.name: (
                None
                if rng.random() < 0.08
                else _random_payload(rng, f.name, f.dataType)
            )
            for f in fields
        }
    if isinstance(data_type, ArrayType):
        return [
            _random_payload(rng, field_name, data_type.elementType)
            for _ in range(rng.choice([0, 1, 3, 5, 7, 7]))
        ]
    return rng.choice(
        _PAYLOAD_VALUES.get(field_name) or _PAYLOAD_VALUES[data_type.simpleString()]
    )


def _random_responses(rng: Random) -> list[tuple]:
    rows = []
    for response_id in rng.sample(range(5000), 900):
        kind = rng.choice([*PAYLOAD_SCHEMAS, *["profile", "languages"] * 4, "weather"])
        envelope = {
            "data": _random_payload(
                rng, "data", PAYLOAD_SCHEMAS.get(kind, StructType())
            ),
            "extensions": {"cost": 1},
        }
        if rng.random() < 0.2:
            envelope["errors"] = rng.choice([None, None, None, *GRAPHQL_ERROR_VALUES])
        body = (
            rng.choice(MALFORMED_BODIES)
            if rng.random() < 0.15
            else json.dumps(envelope, indent=rng.choice([None, 1]))
        )
        request_key = rng.choice(
            [
                *USERS,
                "newcomer",
                "p-1",
                "P-1",
                "ada/2024",
                *(f"key{n}" for n in range(12)),
            ]
        )
        rows.append(
            (
                response_id,
                kind,
                request_key,
                at(rng.choice([0, 0, 3599.5, 3600, 5400, 90_000])),
                body,
            )
        )
    return rows


def _random_csv_files(rng: Random) -> list[tuple]:
    flag_values = [
        ["true", "FALSE", "", "NA"],
        ["0", "1", "0.0", "-2e-999", " 0 ", ""],
        ["no", "0", "False"],
        ["true", "0"],
    ]
    headers = {
        "users": USER_COLUMNS,
        "language_stats": LANGUAGE_COLUMNS,
        "solved_stats": SOLVED_COLUMNS,
        "submissions": (
            "submission_id",
            "username",
            "titleSlug",
            "timestamp",
            "lang",
            "is_accepted",
        ),
        "odd set/1": ("flag", "Wide Number", "a.b", "nothing", 'x,"y"'),
    }
    rows = []
    for file_id in range(40):
        dataset = rng.choice(list(headers))
        values_by_column = {
            **dict.fromkeys(["display_name", "titleSlug"], TEXTS),
            **dict.fromkeys(["languagename", "lang"], LANGUAGES),
            **{
                "username": NAMES,
                "country": COUNTRIES,
                "is_accepted": rng.choice(flag_values),
                "flag": flag_values[0],
            },
            **{
                "Wide Number": [str(2**63 - 1), " -1", ""],
                "a.b": [str(2**63), "1"],
                "nothing": ["", "nan"],
            },
        }
        header = list(headers[dataset])
        if rng.random() < 0.4:
            header = rng.sample([*header, "extra"], rng.randint(2, len(header) + 1))
        records = [
            [rng.choice(values_by_column.get(name, NUMERIC_STRINGS)) for name in header]
            for _ in range(rng.randint(0, 14))
        ]
        for record in rng.sample(records, len(records) // 3):
            uppercase_header = [name.upper() for name in header]
            record[:] = rng.choice(
                [
                    record[:1],
                    record[:-1],
                    [*record, None],
                    [*record, *header],
                    [],
                    uppercase_header,
                ]
            )
        buffer = io.StringIO()
        for record in [[rng.choice([name, name.title()]) for name in header], *records]:
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(
                buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
            ).writerow(record)
        content = (
            rng.choice(["", "", "\N{BYTE ORDER MARK}"])
            + rng.choice(["", "", "\n", "\r\n"])
            + buffer.getvalue()
        )
        rows.append(
            (
                file_id,
                dataset,
                "same.csv",
                rng.choice([content] * 8 + [content.rstrip("\r\n"), "", None]),
            )
        )
    return [*rows, (99, "hollow", "hollow.csv", "")]


def _random_submission(rng: Random, submission_id: int) -> tuple:
    choice = rng.choice
    submitted_at = at(
        choice([0, 1, 1800, 1800.5, 3600, 3601, 5400, 82_799, 82_800]),
        choice([-71, -70, -69, 0, 1, 2, 7, 8, 250]),
    )
    question_id = choice([None, 999, *range(6), *range(30)])
    return (
        submission_id,
        choice(USERS),
        question_id,
        submitted_at,
        choice(STATUSES),
        choice(LANGUAGES),
        at(days=choice([300, 301, 302, 303])),
    )


def _random_problem(rng: Random, question_id: int) -> dict:
    choice = rng.choice
    similar_json = json.dumps(
        [
            {
                "titleSlug": f"p-{choice([question_id, question_id + 1, rng.randrange(140)])}"
            }
            for _ in range(2)
        ]
    )
    return {
        "question_id": question_id,
        "frontend_id": choice([text for text in NUMERIC_STRINGS if text is not None]),
        "title": f"Problem {question_id}",
        "title_slug": f"p-{question_id}",
        "difficulty": choice([*DIFFICULTIES, "Medium", "Medium", "medium", "All"]),
        "is_paid_only": choice([True, False, None]),
        "content": choice(TEXTS),
        "topic_tags": _random_list(
            rng,
            lambda: {
                "slug": choice(TAGS + TAGS[:2] * 4),
                "tier": choice([*TAG_TIERS, "Advanced", None]),
            },
            9,
        ),
        "similar_questions": choice(
            [
                similar_json,
                similar_json,
                similar_json[:-1],
                similar_json + "]",
                None,
                "",
                "[]",
                similar_json[1:-1],
                "[null, 1]",
            ]
        ),
        "daily_dates": _random_list(
            rng, lambda: at(days=choice([-69, 0, 1, 7, 8, 9, 100])).date()
        ),
        "solution": choice(
            [
                None,
                {},
                {
                    "id": "1",
                    "ratings": _random_list(rng, lambda: choice([1, 5, INT_MAX])),
                },
            ]
        ),
    }


def _random_profile(rng: Random, username: str) -> dict:
    def make_badge() -> dict:
        earned_on = rng.choice([None, at().date(), at().date(), at(days=-70).date()])
        category = rng.choice(["daily", "contest", "contest", "Daily", None])
        return {
            "name": rng.choice(["Gold", "gold", None]),
            "category": category,
            "earned_on": earned_on,
        }

    avatar = rng.choice(TEXTS)
    reputation = rng.choice([None, 3])
    return {
        "username": username,
        "avatar": avatar,
        "reputation": reputation,
        "badges": _random_list(rng, make_badge, 8),
    }


def _random_contest_results(rng: Random) -> list[tuple]:
    choice = rng.choice
    ratings = [
        None,
        float("nan"),
        float("inf"),
        -float("inf"),
        1500.0,
        1500.0,
        1599.999,
        1600.0,
        -0.5,
    ]
    return [
        (username, contest_id, "Weekly", at(choice([0, 0, 1800]), contest_id % 3), 4)
        + (choice([None, 0, 3]), choice([None, 0, 60]), choice(ratings))
        for username in [*dict.fromkeys(USERS), "stranger"]
        for contest_id in rng.sample(range(7), rng.randint(0, 6))
    ]


def _random_topic(rng: Random, topic_id: int) -> dict:
    choice = rng.choice
    return {
        "topic_id": topic_id,
        "title": f"Topic {topic_id}",
        "username": choice(NAMES),
        "content": choice(TEXTS),
        "created_at": at(5400),
        "view_count": choice([None, 0, 5, 5, -1, 2**62]),
        "tags": _random_list(rng, lambda: choice(TAGS)),
        "hide_from_trending": choice([None, False, False, True]),
        "solution_of": choice([None, 999, *range(12)]),
        "coin_rewards": _random_list(rng, lambda: {"score": 5, "awarded_at": at(5400)}),
    }


def _random_comments(rng: Random) -> list[tuple]:
    choice = rng.choice
    parent_ids = {
        n: choice([None, None, None, rng.randrange(90), 999]) for n in range(90)
    }
    parent_ids |= {100: None, **{n: n - 1 for n in range(101, 170)}}
    parent_ids |= {200: 200, 201: 202, 202: 203, 203: 201, 204: 203}
    return [
        (
            comment_id,
            choice([0, 0, 0, 1, 2, 77]),
            parent_id,
            choice(NAMES),
            choice(TEXTS),
        )
        + (at(choice([0, 5400])), choice([None, 1]), choice([None, True]))
        for comment_id, parent_id in parent_ids.items()
    ]
