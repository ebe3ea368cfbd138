"""Personal data: strict formats against plain patterns, and learning without labels."""

import random
import re

import pytest
from pyspark.sql import functions as F

from plandesk.llm import personal_data

STRICT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, found):
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        checked = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1]))
        return 16 <= len(digits) <= 19 and checked % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_strict_spans_are_those_of_the_plain_patterns():
    draw = random.Random(2)
    for _ in range(20_000):
        letters = draw.choice(["a@.b-_ 1", "12 -", "0125. +()-", "4 -7+1.@a"])
        text = "".join(draw.choices(letters, k=draw.randint(0, 45)))
        expected = [
            (kind, m.start(), m.end())
            for kind, pattern in STRICT.items()
            for m in re.finditer(pattern, text)
            if passes(kind, m[0])
        ]
        found = sorted(personal_data.strict_spans(text))
        assert [(personal_data.KINDS[kind], start, end) for kind, start, end in found] == expected


def luhn_card(draw, length):
    digits = "4" + "".join(draw.choices("0123456789", k=length - 2))
    return next(digits + last for last in "0123456789" if personal_data.luhn(digits + last))


@pytest.fixture(scope="module")
def labelled():
    """Invented sentences with a span each, and whether it is personal data; made up for this test."""
    draw = random.Random(5)
    rows = []
    for _ in range(250):
        phone = f"{draw.randint(200, 989)}-555-{draw.randint(1000, 9999)}"
        number = f"{draw.randint(100, 650)}-{draw.randint(10, 99)}-{draw.randint(1000, 9999)}"
        name = f"{draw.choice(['Mary', 'Peter', 'Hans'])} {draw.choice(['Stone', 'Weber', 'Lopez'])}"
        day = f"{draw.randint(1930, 2005)}-0{draw.randint(1, 9)}-{draw.randint(10, 28)}"
        rows += [
            (f"please call {phone} today", phone, True),
            (f"see order {phone} in the list", phone, False),
            (f"social security {number} on file", number, True),
            (f"the part {number} is sold out", number, False),
            (f"dear {name} , welcome", name, True),
            ("we saw Green River there", "Green River", False),
            (f"she was born {day} in spring", day, True),
            (f"the build {day} is broken", day, False),
            (f"my card {(card := luhn_card(draw, 15))} expired", card, True),
        ]
    return rows


def test_candidates_are_told_apart_without_labels(spark, labelled):
    docs = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(labelled)], "id long, text string")
    found = personal_data.judge_candidates(docs.select("id", personal_data.candidates("text").alias("spans")))
    right = 0
    for row in found.collect():
        text, span, personal = labelled[row.id]
        right += [text[s.start : s.end] for s in row.spans] == ([span] if personal else [])
    assert right / len(labelled) > 0.95


def test_null_empty_and_repeated_texts(spark):
    # Invented addresses.
    texts = [None, "", "no data", "a.b@mail.example.com", "a.b@mail.example.com", "x" * 200_000 + "@", "1 " * 50_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "spans long, text string")
    found = docs.select(F.col("spans").alias("id"), personal_data.candidates("text").alias("Found"))
    rows = {r.id: [tuple(s) for s in r.Found] for r in personal_data.judge_candidates(found, "Found").collect()}
    assert rows == {i: [("email", 0, 20)] if i in (3, 4) else [] for i in range(len(texts))}
    assert personal_data.judge_candidates(found.limit(0), "Found").count() == 0
