import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from clinicflow.llm.language_model import STORED, score_texts, text_scores, train_language_model
from clinicflow.llm.store import write_store

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [*WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")), None]


def brute_force(train, texts, discounts):
    """The same model written with dictionaries."""
    pairs = Counter(p for t in train for p in zip(["<start>", *tokens(t)], tokens(t)))
    count, followed, after = Counter(), Counter(), defaultdict(list)
    for (a, b), n in pairs.items():
        count[b] += n
        followed[b] += 1
        after[a].append(n)
    high, low = ([0, *d[1:]] for d in discounts)
    n, v = sum(count.values()), len(count)
    spare = sum(low[min(f, 3)] for f in followed.values())
    out = []
    for t in texts:
        base = score = 0
        for a, b in zip(["<start>", *tokens(t)], tokens(t)):
            base += math.log10((count[b] + 1) / (n + v + 1))
            p = (max(followed[b] - low[min(followed[b], 3)], 0) + spare / (v + 1)) / len(pairs)
            if a in after:
                c = pairs[a, b]
                p = (max(c - high[min(c, 3)], 0) + sum(high[min(x, 3)] for x in after[a]) * p) / sum(after[a])
            score += math.log10(p)
        out.append((len(tokens(t)), sum(count[x] > 0 for x in tokens(t)), base, score))
    return out


def test_equals_dictionaries(spark, small_dir, odd_texts):
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()] + odd_texts + ["same pair " * 300] * 3
    train, rest = texts[::2], texts[1::2] + ["never seen before", None]
    model = train_language_model(spark.createDataFrame([(t,) for t in train], "text string").repartition(3))
    rows = score_texts(spark.createDataFrame([(i, t, "x") for i, t in enumerate(rest)], "i int, text string, score string"), model).orderBy("i").collect()
    want = brute_force(train, rest, [list(d) for d in model.discounts])
    for r, expected in zip(rows, want, strict=True):
        assert (r.n_tokens, r.n_known) == expected[:2]
        assert np.allclose([r.base_score, r.score], expected[2:], rtol=1e-9)


def test_held_out_texts_are_likelier_than_by_single_words(spark, small_dir):
    rows = text_scores(spark, small_dir.replace("sf0.001", "sf0.01")).where("held_out").collect()
    assert len(rows) > 50 and sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_probabilities_add_up_to_one(spark):
    model = train_language_model(spark.createDataFrame([("a b a c a b",), ("b c",), ("",), ("a b d e",)], "text string"))
    texts = spark.createDataFrame([(t,) for t in ["a " + x for x in "abcdez"] + ["a"]], "text string")
    # P(x | a) for all words, one unknown word and the end: the end's share after x is taken off again.
    token = {r.text: r for r in score_texts(texts, model).collect()}
    import pyarrow as pa

    from clinicflow.llm import language_model as lm

    total = 0.0
    for text in token:
        t, before, _ = lm._tokens(pa.array([text]))
        total += model.probabilities(t, before)[1][1]
    assert total == pytest.approx(1)


def test_single_word_probabilities_add_up_to_one(spark):
    model = train_language_model(spark.createDataFrame([("a b a c a b",), ("b c",)], "text string"))
    rows = score_texts(spark.createDataFrame([(x,) for x in ("", "a", "b", "c", "unknown")], "text string"), model).collect()
    end = next(r.base_score for r in rows if not r.text)
    assert 10 ** end + sum(10 ** (r.base_score - end) for r in rows if r.text) == pytest.approx(1)


def test_empty_training(spark):
    model = train_language_model(spark.createDataFrame([], "text string"))
    row = score_texts(spark.createDataFrame([("a b",)], "text string"), model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0.0, 0.0)


def test_words_that_occur_billions_of_times(spark):
    for stored in STORED.values():
        row = spark.createDataFrame([(7, *[3_000_000_000] * 4)], "key long, total long, n1 long, n2 long, n3 long")
        there, *found = write_store(row, stored).find(np.array([7, 8], np.uint64), *stored)
        assert there.tolist() == [True, False] and all(values.tolist() == [3_000_000_000, 0] for values in found)
