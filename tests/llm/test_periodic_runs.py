"""Periodic runs against the plain definition, on invented texts that repeat in many ways."""

import random

import pytest
from pyspark.sql import functions as F

from plandesk.llm.periodic_runs import collapse_runs


def plain_runs(words):
    """Every run by its definition: start, length and smallest period."""
    n, found = len(words), set()
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            stop = start
            while stop + period < n and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if length >= max(24, 3 * period):
                run = words[start : start + length]
                least = next(p for p in range(1, period + 1) if run[p:] == run[:-p])
                found.add((start, length, least))
            start = stop + 1
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    made = [None, "", "  ", "a " * 23, "a " * 24, "a\tb  " * 12, "word " * 3000]
    for _ in range(250):
        words = []
        while len(words) < draw.choice([5, 30, 200, 500]):
            root = [str(draw.randint(0, draw.choice([1, 3, 30]))) for _ in range(draw.randint(1, draw.choice([3, 9, 70])))]
            words += root * draw.choice([1, 1, 2, 3, 4, 9]) + root[: draw.randint(0, len(root))]
        made.append(" ".join(words))
    return made


def test_runs_and_what_is_left(spark, texts):
    rows = [(i // 2, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "runs_ long, content string, _row long")
    for row in collapse_runs(docs, F.col("content")).collect():
        words = (texts[row["_row"]] or "").encode().split()
        expected = plain_runs(words)
        assert [tuple(run) for run in row.runs] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        kept = b" ".join(word for i, word in enumerate(words) if i not in dropped).decode()
        assert row.collapsed == (None if texts[row["_row"]] is None else kept)


def test_no_rows(spark):
    none = spark.createDataFrame([], "id long, text string")
    assert collapse_runs(none, F.col("text")).count() == 0
