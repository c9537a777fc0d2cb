"""Small edge-case tables for tests. All rows, including the malformed ones, are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from typing import Any

from pledgecast.schemas import NUMERIC_COLUMNS, RAW_COLUMNS

Record = dict[str, Any]

HEADER = ",".join(RAW_COLUMNS).replace("description", "desc")
LAUNCH_EPOCH_SECONDS = 1_577_836_800
SECONDS_PER_DAY = 86_400

NUMBERS = [
    None,
    "",
    " ",
    "0",
    "1",
    "1.0",
    "+1",
    "-0",
    "0.9",
    "7.",
    "-3.7",
    "500.000",
    "5.001",
    ".5",
    "1e3",
    " 12 ",
    "12\n",
    "n/a",
    "NaN",
    "１２",
    "1,500",
    "1.2.3",
    "2147483647",
    "2147483648",
    "-2147483648",
    "-2147483649.5",
    "0000000000000000000001",
    "99999999999999999999999",
    "-86401",
    "1615690800",
    "1615689000",
]
TEXTS = [
    None,
    "",
    " ",
    "the of AND",
    "Café déjà-vu, I'll pay_2 $5",
    "İSTANBUL ΟΔΟΣ Kelvin",
    "🎸 別 مرحبا",
    'say "hi", ok',
    "back\\slash \\",
    "\\N",
    "line\nbreak\r\nand\rreturn",
    "\ttab space ",
    "x xx x xx X",
    "country US goal",
    "lamp " * 3000 + "tail",
]
CODES = [
    None,
    "",
    "US",
    "us",
    " US",
    "False",
    "True",
    "USD",
    "EURO",
    "€",
    "€UR",
    "😀😀😀",
    "unknown",
    "all",
    "ｚ",
]
SUCCESS_WORDS = ["prototype", "finished", "tested"]
FAILURE_WORDS = ["maybe", "idea", "someday"]
NEUTRAL_WORDS = ["lamp", "jazz", "vinyl", "the", "game", "film", "of", "red"]


def make_raw_campaign(**overrides: str | None) -> Record:
    """Return a valid raw campaign with `overrides` applied."""
    defaults = {
        "project_id": "p1",
        "name": "Solar Lamp",
        "description": "A lamp for CAMPING",
        "goal": "1000.0",
        "keywords": "solar-lamp",
        "disable_communication": "False",
        "country": "US",
        "currency": "USD",
        "deadline": str(LAUNCH_EPOCH_SECONDS + 31 * SECONDS_PER_DAY),
        "state_changed_at": str(LAUNCH_EPOCH_SECONDS + 31 * SECONDS_PER_DAY),
        "created_at": str(LAUNCH_EPOCH_SECONDS - 10 * SECONDS_PER_DAY),
        "launched_at": str(LAUNCH_EPOCH_SECONDS),
        "backers_count": "25",
        "final_status": "1",
    }
    return defaults | overrides


def make_feed_message(
    feed_id: int,
    changed_at: datetime | None,
    received_at: datetime,
    **overrides: str | None,
) -> Record:
    """Return a feed message for a valid campaign with `overrides` applied."""
    return {
        "feed_id": feed_id,
        "changed_at": changed_at,
        "received_at": received_at,
    } | make_raw_campaign(**overrides)


def make_csv_line(**overrides: str) -> str:
    """Return a CSV export line with `overrides` inserted verbatim, without quoting or escaping."""
    return ",".join(make_raw_campaign(**overrides).values())


def _random_campaign_text(rng: random.Random, label: int | None) -> str:
    signal_words = (
        SUCCESS_WORDS if (label == 1) == (rng.random() < 0.8) else FAILURE_WORDS
    )
    return " ".join(
        [
            *rng.choices(NEUTRAL_WORDS, k=4),
            rng.choice(signal_words),
            f"rare{rng.randrange(150)}",
        ]
    )


def _raw_campaigns(rng: random.Random) -> list[Record]:
    rows = []
    for i in range(330):
        label = rng.choice([0, 0, 1])
        launched_at = LAUNCH_EPOCH_SECONDS + rng.randrange(1000 * SECONDS_PER_DAY)
        rows.append(
            make_raw_campaign(
                project_id=f"r{i}",
                description=_random_campaign_text(rng, label),
                goal=str(rng.choice([100, 5000, 80_000])),
                launched_at=str(launched_at),
                deadline=str(
                    launched_at + rng.choice([30, 60, 400, -400]) * SECONDS_PER_DAY
                ),
                final_status=str(label),
            )
        )
    rows += [
        make_raw_campaign(project_id=name, **{name: value})
        for name in NUMERIC_COLUMNS
        for value in NUMBERS
    ]
    rows += [make_raw_campaign(project_id=text, description=text) for text in TEXTS]
    rows += [
        make_raw_campaign(country=rng.choice(CODES), currency=currency)
        for currency in CODES * 3
    ]
    rows += [
        make_raw_campaign(country="False", currency=currency, final_status="0")
        for currency in CODES
    ]
    for extra_fields in (
        ["cut"],
        [None, " twice"],
        ["", None, "thrice"],
        ["a", "b", "c", "too far"],
    ):
        values = list(make_raw_campaign(project_id="shifted").values())
        rows.append(dict(zip(RAW_COLUMNS, [*values[:3], *extra_fields, *values[3:]])))
    duplicates = [
        make_raw_campaign(project_id="twin", name=name) for name in (None, None, "")
    ]
    return [*rows, *duplicates, {}, {}]


def _campaign_csv() -> list[Record]:
    edge_case_lines = [
        make_csv_line(description='"Live, on vinyl"'),
        make_csv_line(description='"The ""big"", loud show"'),
        make_csv_line(name='""', description='""""'),
        make_csv_line(name='12" single', description='"ends in \\"'),
        make_csv_line(name=' "spaced', description='back\\"slash'),
        make_csv_line(project_id='"project_id"', description="null"),
        make_csv_line(project_id="#1", description="cut, at, commas"),
        make_csv_line(final_status='"1,"'),
        make_csv_line(final_status='"'),
        make_csv_line(final_status=""),
        make_csv_line() + ",",
        *(
            'p2,Open,"never closed, really',
            'p2,Open,"',
            'p2,Open,"""',
            'rest",1,2',
            '"',
            "project_id",
            "p3,Short",
        ),
        *("", "   ", "\t", "," * 13, HEADER),
    ]
    files = {
        "sound.csv": [
            make_csv_line(project_id=f"c{n}", final_status=str(n % 2), name=f"n{n % 2}")
            for n in range(30)
        ]
        * 2,
        "damaged 100%+é.csv": edge_case_lines,
        "numbers.csv": [
            make_csv_line(goal=value)
            for value in NUMBERS
            if value is not None and "\n" not in value
        ],
        "007": [
            make_csv_line(
                goal="NaN",
                deadline="3000000000",
                created_at="1" * 25,
                name="TRUE",
                keywords="",
            )
        ],
        "header only.csv": [],
    }
    lines = [
        (name, line) for name, content in files.items() for line in (HEADER, *content)
    ]
    return [
        {"line_id": line_id, "file_name": name, "line": line}
        for line_id, (name, line) in enumerate(lines)
    ]


def _prepared_campaigns(rng: random.Random) -> list[Record]:
    rows = []
    for i in range(240):
        label = rng.choice([0] * 10 + [1] * 6 + [None, 7, -1])
        rows.append(
            {
                "project_id": f"p{i}",
                "final_status": label,
                "text": (
                    TEXTS[i // 8 % len(TEXTS)]
                    if i % 8 == 0
                    else _random_campaign_text(rng, label)
                ),
                "days_campaign": rng.choice([None, -1, -9, 0, 6, 7, 30, 30, 30, 60]),
                "days_prep": rng.choice([None, -1, -40, 0, 3, 12, 900]),
                "goal": rng.choice(
                    [None, -1, -5, 0, 1, 9, 10, 999, 1000, 1000, 5000, 10**9, 2**31 - 1]
                ),
                "country": rng.choice(["US"] * 20 + CODES),
                "currency": rng.choice(["USD"] * 20 + CODES),
            }
        )
    rare_category_rows = [
        {
            "project_id": f"é{n}",
            "final_status": n % 2,
            "country": f"Q{n}",
            "currency": f"Q{n}",
        }
        for n in range(12)
    ]
    small_group_rows = [
        {"project_id": f"s{n}", "final_status": n % 2, "goal": n, "country": "LU"}
        for n in range(2)
    ]
    return [*rows, *rare_category_rows, *small_group_rows, {"project_id": ""}]


def _campaign_feed(rng: random.Random) -> list[Record]:
    rows = []
    for feed_id in range(150):
        # Span a daylight saving transition in the test session's time zone.
        received_at = datetime(2024, 3, 9, 2, 30) + timedelta(minutes=30 * feed_id)
        delay = rng.choice(
            [
                0,
                0,
                -5,
                3600,
                SECONDS_PER_DAY,
                SECONDS_PER_DAY + 1e-6,
                20 * SECONDS_PER_DAY,
            ]
        )
        changed_at = rng.choice(
            [received_at - timedelta(seconds=delay)] * 4 + [None, datetime(2024, 3, 11)]
        )
        rows.append(
            make_feed_message(
                feed_id,
                changed_at,
                received_at,
                project_id=rng.choice(
                    ["p0", f"p{rng.randrange(30)}", f"new{rng.randrange(20)}"]
                ),
                description=rng.choice([*TEXTS[:-1], _random_campaign_text(rng, 1)]),
                goal=rng.choice(NUMBERS),
                country=rng.choice(CODES),
                currency=rng.choice(CODES),
                final_status=rng.choice([None, None, None, "0", "1", "1.0", "", "7"]),
            )
        )
    return [*rows, *rng.choices(rows, k=20), *[rows[3]] * 40]


def _generate_story_lines(rng: random.Random) -> list[Record]:
    edge_cases = [
        "Spark spark  data ",
        "",
        " data Spark",
        "  ",
        "exactly twenty chars",
        "😀" * 21,
        "ｚ 😀 Ｚ",
        "a\t \t",
    ]
    texts = [text for text in TEXTS if text is not None and "\n" not in text]
    lines = [("p1", value) for value in (*edge_cases, *texts)] + [
        ("wordless", "of the"),
        ("blank", ""),
    ]
    lines += [
        (f"p{rng.choice([2, rng.randrange(260)])}", _random_campaign_text(rng, n % 2))
        for n in range(200)
    ]
    return [
        {"line_id": line_id, "project_id": key, "value": value}
        for line_id, (key, value) in enumerate(lines)
    ]


def _generate_score_log(rng: random.Random) -> list[Record]:
    edge_cases = [
        None,
        float("nan"),
        float("inf"),
        -0.1,
        1.1,
        0.0,
        1.0,
        0.3,
        0.30000000000000004,
        0.07,
        0.29,
        0.57,
        1e-300,
    ]
    rows = []
    for score_id in range(400):
        model_name = rng.choice(["base"] * 3 + ["tuned"] * 3 + ["pilot", "broken"])
        rows.append(
            {
                "score_id": score_id,
                "project_id": rng.choice(
                    ["p0", f"p{rng.randrange(30)}", f"new{rng.randrange(20)}"]
                ),
                "model_name": model_name,
                "scored_at": rng.choice(
                    [
                        datetime(2021, 1, 1),
                        datetime(2021, 3, 1, 2),
                        datetime(2020, 12, 31, 23),
                    ]
                ),
                "probability": (
                    None
                    if model_name == "broken"
                    else rng.choice([rng.choice(edge_cases), rng.random()])
                ),
                "final_status": (
                    1
                    if model_name == "pilot"
                    else rng.choice([0, 0, 1, 1, None, None, 7])
                ),
            }
        )
    return rows


def build_edge_case_tables() -> dict[str, list[Record]]:
    """Return edge-case records for every table in a data directory, keyed by table name."""
    rng = random.Random(7)
    weights = [
        ("intercept", -0.35, None),
        ("goal", -0.0001, 3.0),
        ("days_prep", 0.5, None),
        ("term:lamp", 0.5, 2.0),
        ("term:jazz", -1.0, None),
        ("term:vinyl", 1.0, 0.0),
        ("term:the", 9.0, 1.0),
        ("term:Red", 9.0, 1.0),
        ("term:goal", 0.25, 1.0),
        ("term:country:US", 9.0, 1.0),
        ("country:US", 1.0, None),
        ("country:", 0.1, None),
        ("currency:unknown", -0.2, None),
    ]
    return {
        "campaign_csv": _campaign_csv(),
        "raw_campaigns": _raw_campaigns(rng),
        "prepared_campaigns": _prepared_campaigns(rng),
        "campaign_feed": _campaign_feed(rng),
        "story_lines": _generate_story_lines(rng),
        "score_log": _generate_score_log(rng),
        "saved_model": [
            dict(zip(("feature", "weight", "idf"), row)) for row in weights
        ],
        "stop_words": [
            {"word": word}
            for word in ("The", "the", "OF", "and", "i'll", "back\\", "${x}", "")
        ],
        "term_list": [
            {"term": term, "slot": 2 * n}
            for n, term in enumerate(["lamp", "Jazz", "the", "x", "a b", ""])
        ],
    }
