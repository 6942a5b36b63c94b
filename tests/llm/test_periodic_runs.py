import random

import numpy as np
import pytest

from clinicflow.llm.periodic_runs import find_periodic_runs, runs_of


def brute_force(words, min_length):
    """Every stretch in which words one period apart are equal, tried for each period."""
    smallest = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(min_length, 2 * q):
                smallest.setdefault((start, i + q - start), q)
            i += 1
    return sorted(((a, n, q) for (a, n), q in smallest.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("signs", [1, 2, 3, 5])
def test_runs_of_random_words_equal_brute_force(signs):
    draw = random.Random(signs)
    for _ in range(800):
        words = [draw.randrange(signs) for _ in range(draw.randint(2, 45))]
        for least in (2, 5, 12):
            assert list(map(tuple, runs_of(np.array(words), least).tolist())) == brute_force(words, least), words


def expected(text, least):
    words = (text or "").encode().split()
    runs = brute_force(words, least)
    gone = {i for a, n, q in runs for i in range(a + q, a + n)}
    return runs, b" ".join(x for i, x in enumerate(words) if i not in gone).decode()


def test_texts_equal_brute_force(spark, odd_texts):
    draw = random.Random(3)
    made = []
    for _ in range(150):  # made-up texts in which some passages go round in circles
        words = []
        while len(words) < 150:
            part = [draw.choice("abcdefgh") * draw.randint(1, 3) for _ in range(draw.randint(1, 12))]
            words += part * draw.choice([1, 1, 1, 2, 4]) + part[:draw.randrange(len(part))]
        made.append(draw.choice([" ", "\n", " \t "]).join(words))
    texts = [t for t in odd_texts if len(t or "") < 20_000] + made
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, runs int").repartition(3)
    for least in (6, 12):
        for r in find_periodic_runs(df, min_length=least).collect():
            runs, text = expected(r.text, least)
            assert [(x.start, x.length, x.period) for x in r.runs] == runs and r.collapsed_text == text, r.text


def test_runs_do_not_cross_texts(spark):
    df = spark.createDataFrame([("a b c a b c",), ("a b c a b c a",), ("x",)], "text string").coalesce(1)
    assert [len(r.runs) for r in find_periodic_runs(df).collect()] == [0, 0, 0]


def test_very_long_repetition_and_empty_table(spark):
    text = "start " + "one two three " * 30_000 + "end"
    row, = find_periodic_runs(spark.createDataFrame([(text,)], "text string")).collect()
    assert [tuple(r) for r in row.runs] == [(1, 90_000, 3)] and row.collapsed_text == "start one two three end"
    assert find_periodic_runs(spark.createDataFrame([], "text string")).count() == 0
