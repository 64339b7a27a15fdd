"""Small input tables covering edge-case values.

All names, texts and payloads, including the corrupted ones, are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from earshot import schemas
from tests.support import write_table

SCHEMAS = {
    "raw_reviews": schemas.RAW_REVIEWS,
    "review_updates": schemas.RAW_REVIEWS,
    "review_feed": schemas.REVIEW_FEED,
    "campaigns": schemas.CAMPAIGNS,
    "products": schemas.PRODUCTS,
    "events": schemas.EVENTS,
    "lexicon": schemas.LEXICON,
    "theme_keywords": schemas.THEME_KEYWORDS,
    "aspect_keywords": schemas.ASPECT_KEYWORDS,
    "pain_patterns": schemas.PAIN_PATTERNS,
    "pain_actions": schemas.PAIN_ACTIONS,
    "stop_words": schemas.STOP_WORDS,
    "set_phrases": schemas.SET_PHRASES,
}

LEXICON = {
    "good": ("word", 1.9),
    "great": ("word", 3.1),
    "kind": ("word", 2.4),
    "fine": ("word", 0.2),
    "bad": ("word", -1.9),
    "awful": ("word", -2.8),
    "déçu": ("word", -2.0),
    "rip-off": ("word", -2.6),
    ":)": ("word", 2.0),
    ":-(": ("word", -1.5),
    ":d": ("word", 2.3),
    "👍👍": ("word", 2.1),
    "very": ("booster", 0.293),
    "so": ("booster", 0.293),
    "slightly": ("booster", -0.293),
    "not": ("negation", 0.0),
    "never": ("negation", 0.0),
    "without": ("negation", 0.0),
}
THEMES = {
    "fit": "Fit",
    "fits": "Fit",
    "outfit": "Looks",
    "größe": "Fit",
    "price": "Value",
    "${x}": "Value",
    "% off": "Value",
    "(sale)": "Value",
    "zip": "Maker's work",
    "c:\\": "Maker's work",
    "unheard": "Service",
}
ASPECTS = {
    "sizing": ["fit", "größe"],
    "outlay": ["price", "% off", "rip-off"],
    "maker's work": ["zip", "seam"],
    "looks": ["outfit"],
    "weather": ["leak", "seam"],
    "heft": ["heavy"],
    "étiquette": ["café"],
    "Mood": ["good", "bad"],
    "unheard": ["unheard"],
}
PATTERNS = {
    "leaks": r"leak(s|ed)?|wets?\s+(out|through)",
    "it's broken": r"zip\s+(snapped|won't\s+close)",
    "éclair-thin": r"rip-?off|too\s+heavy",
    "unheard": "unheard",
}
ACTIONS = {"leaks": 'Re-tape the "storm" seams', "retired": "Nothing"}
STOP_WORDS = [("the", "base"), ("and", "base"), ("and", "custom"), ("not", "custom")]

HOT_PRODUCT = "Velmorra Tarn Ski Boots"
PRODUCTS = [HOT_PRODUCT] * 6 + [
    "Ost Works Tent",
    "Ost Tent",
    "Ost+ Stove",
    "ost tent",
    "Ｚ wide",
    "😀 Cap",
    "",
    None,
]
CUSTOMERS = [
    "Ann",
    "Ann",
    "Ann",
    'Bo "B", Jr',
    " Cy ",
    "NULL",
    "#Di",
    "Anonymous",
    "",
    None,
]
CATEGORIES = ["Snow", "Snow", "Camp", "snow", "", None]
SOURCES = ["Web Shop", "Web Shop", "Club Forum", " web shop", "Unknown", "", None]
CAMPAIGNS = ["C1", "C1", "C1", "C10", "C2", "C3", "C15", "c1", "", None]
DATES = [
    *(
        f"2025-{month:02}-{day:02}"
        for month in (1, 2, 3, 4, 7, 10)
        for day in (1, 7, 14)
    ),
    *["2025-02-14"] * 8,
    *(
        "2024-02-29",
        "2024-12-31",
        "1970-01-01",
        "1500-06-01",
        "2025-02-29",
        "0000-01-01",
        "2025-2-3",
    ),
    *(
        "2025-02-03 ",
        "2025-02-03\n",
        "2025-02-03T10:00",
        "２０２５-02-03",
        "soon",
        "",
        None,
    ),
]
FRAGMENTS = [
    *(
        "Good fit.",
        "It fits, very GOOD outfit!",
        "The price is so very great",
        "NOT BAD AT ALL",
        "fine :D",
    ),
    *(
        "slightly fine",
        "It isn't good but the größe is great?",
        "never awful!!!!!",
        "good bad",
        "👍👍",
        ":)",
    ),
    *(
        "Awful, it leaked",
        "bad: wets\u00a0out",
        "The zip  snapped :-(",
        "zip won't close, déçu",
        "A rip-off price",
    ),
    *(
        "too\theavy and awful??",
        "bad price",
        '"Great" seam',
        "30% off (sale)",
        "saved in C:\\",
        "${x}",
        "CAFÉ",
    ),
    *(
        "cafe\u0301",
        "I cannot. We've one-handed 12km end.start",
        "awful rattle, bad rattle",
        "İyi",
        "軽くて丈夫。",
    ),
]
SEPARATORS = [" ", " ", ". ", "! ", "\n", "\r\n", "\r", "\u00a0", "?\u3000", ", "]
PAYLOADS = [
    *(
        None,
        "",
        "null",
        "[]",
        '[{"rating": 4}]',
        "4",
        '"text"',
        "<html>",
        '{"rating": 4',
        "{'rating': 4}",
    ),
    *(
        '{"rating": 4} trailing',
        '{"rating": 4}{"rating": 5}',
        '{"rating": 4}, 1]',
        '{"rating": 04}',
    ),
    *(
        '{"rating": "4"}',
        '{"rating": 4.0}',
        '{"rating": 4e0}',
        '{"rating": 2147483648}',
        '{"rating": true}',
    ),
    *(
        '{"source": 7}',
        '{"source": {"a": 1}}',
        '{"review_text": ["x"]}',
        '{"is_verified_purchase": []}',
    ),
    *(
        "{}",
        ' {"rating": -2147483648}\n',
        '{"Rating": "x", "more": {"rating": "x"}, "review_text": "a\\u00e9"}',
    ),
]


def build() -> dict[str, list[dict]]:
    """Generate deterministic rows for each input table."""
    rng = random.Random(7)
    return {
        "raw_reviews": _generate_raw_reviews(rng, 600, codes=range(900)),
        "review_updates": _generate_raw_reviews(rng, 200, codes=range(700, 1000)),
        "review_feed": _generate_feed(rng),
        "events": _generate_events(rng),
        "campaigns": _to_dict_rows(
            "campaigns",
            (
                "C1",
                "Low 2025 Tide",
                "Snow",
                "2025-02-01",
                "2025-02-14",
                1600,
                246,
                20,
                10.5,
                "Winter",
            ),
            (
                "C10",
                'A, "B"\u00a02024',
                "Snow",
                "2025-01-01",
                "2025-03-31",
                3_000_000_000,
                5,
                0,
                -1.0,
                None,
            ),
            ("C2", None, "Camp", "2025-02-14", "2025-02-14", 0, 0, 3, None, ""),
            (
                "C3",
                " padded ",
                None,
                "2025-01-01",
                "2025-12-31",
                None,
                16,
                13,
                1e21,
                "Fall",
            ),
            (
                "C4",
                "Swapped",
                "Camp",
                "2025-04-30",
                "2025-04-01",
                10,
                25,
                None,
                0.0,
                "Spring",
            ),
            (
                "C5",
                "Open-ended",
                "Camp",
                "2025-03-01",
                "2999-12-31",
                8,
                None,
                1,
                1e-7,
                "Spring",
            ),
            ("C6", "Undated", "Snow", None, "tbd", 16, 1, 1, 3.0, "Summer"),
            ("", "Blank", "", "1969-12-31", "1970-01-01", 2000, 1, -1, 2.0, "Winter"),
        ),
        "products": _to_dict_rows(
            "products",
            (HOT_PRODUCT, "Velmorra", "Snow", ["sizing", "outlay", "sizing", None]),
            ("Ost Works Tent", "Ost Works", "Camp", ["weather", "unheard"]),
            ("Ost Tent", "Ost", "Camp", ["weather", "no such aspect"]),
            ("Ost+ Lamp", "Ost+", "Camp", ["heft"]),
            ("Ost Peg", "Ost", "Camp", []),
        ),
        "lexicon": _to_dict_rows(
            "lexicon", *[(token, *entry) for token, entry in LEXICON.items()]
        ),
        "theme_keywords": _to_dict_rows("theme_keywords", *THEMES.items()),
        "aspect_keywords": _to_dict_rows(
            "aspect_keywords", *[(a, word) for a in ASPECTS for word in ASPECTS[a]]
        ),
        "pain_patterns": _to_dict_rows("pain_patterns", *PATTERNS.items()),
        "pain_actions": _to_dict_rows("pain_actions", *ACTIONS.items()),
        "stop_words": _to_dict_rows("stop_words", *STOP_WORDS),
    }


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        write_table(
            output_dir / f"{name}.parquet" / "part-0.parquet", rows, SCHEMAS[name]
        )
    return str(output_dir)


def _to_dict_rows(table_name: str, *rows: tuple) -> list[dict]:
    return [dict(zip(SCHEMAS[table_name].names, row)) for row in rows]


def _text(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([None, "", " \t", "a", "NULL"])
    fragments = rng.choices(FRAGMENTS, k=rng.choices([1, 2, 3, 30], [30, 40, 28, 2])[0])
    return fragments[0] + "".join(
        rng.choice(SEPARATORS) + fragment for fragment in fragments[1:]
    )


def _generate_review(rng: random.Random, codes: range) -> dict:
    review_id = (
        rng.choice([None, "", "R800", "r800", "R800 "])
        if rng.random() < 0.1
        else f"R{rng.choice(codes)}"
    )
    return {
        "review_id": review_id,
        "customer_name": rng.choice(CUSTOMERS),
        "product_name": rng.choice(PRODUCTS),
        "product_category": rng.choice(CATEGORIES),
        "review_text": _text(rng),
        "rating": rng.choice([1, 2, 3, 4, 5, 5, 5, -1, 10, None]),
        "review_date": rng.choice(DATES),
        "source": rng.choice(SOURCES),
        "campaign_id": rng.choice(CAMPAIGNS),
        "is_verified_purchase": rng.choice([0, 1, None]),
    }


def _generate_raw_reviews(rng: random.Random, count: int, codes: range) -> list[dict]:
    rows = [
        {"id": row_id, **_generate_review(rng, codes)}
        for row_id in rng.sample(range(2 * count), count)
    ]
    return [
        *rows,
        {
            **_generate_review(rng, codes),
            "id": -(2**63),
            "review_id": None,
            "review_text": "Good fit.",
        },
    ]


def _generate_feed(rng: random.Random) -> list[dict]:
    start = datetime(2026, 1, 1, 20, tzinfo=timezone.utc)
    reviews = [_generate_review(rng, range(150)) for _ in range(400)]
    payloads = [
        *PAYLOADS,
        *(json.dumps(review, ensure_ascii=rng.random() < 0.5) for review in reviews),
    ]
    messages = [
        {
            "message_id": message_id,
            "received_at": start
            + timedelta(
                minutes=10 * rng.randrange(130), microseconds=rng.choice([0, 0, 1])
            ),
            "payload": payload,
        }
        for message_id, payload in enumerate(payloads)
    ]
    messages += rng.choices(messages, k=80)
    rng.shuffle(messages)
    return messages


def _generate_events(rng: random.Random) -> list[dict]:
    sunday_night = datetime(2024, 1, 7, 23, 59, 59)
    timestamps = [
        None,
        *(
            sunday_night + timedelta(days=days, seconds=seconds)
            for days in (0, 7, 63)
            for seconds in (0, 1)
        ),
    ]
    return [
        {
            "event_id": rng.randrange(8),
            "ts": rng.choice(timestamps),
            "event_type": rng.choice(
                ["view", "view", "click", "purchase", "View", None]
            ),
            "value": rng.choice([None, 1.5]),
        }
        for _ in range(300)
    ] + [{"event_id": 9, "ts": datetime(2023, 6, 1), "event_type": "purchase"}]
