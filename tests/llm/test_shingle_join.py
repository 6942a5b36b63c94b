import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from clinicflow.llm import words as w
from clinicflow.llm.components import components
from clinicflow.llm.shingle_join import join_similar, shingle_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest(ids, links):
    group = {i: i for i in ids}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in links:
        x, y = sorted((top(a), top(b)))
        group[y] = x
    return {i: top(i) for i in ids}


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = smallest(sets, links)
    return {i: (len(s), group[i]) for i, s in sets.items()}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


@pytest.mark.parametrize("frequent", [0, 2, 64])
def test_equals_brute_force_whatever_counts_as_frequent(spark, odd_texts, frequent):
    draw = random.Random(frequent)
    texts = list(odd_texts)
    for n in (6, 9, 14, 40, 130, 700):  # made-up families of copies with some words changed, around one shared passage
        base = [f"v{draw.randrange(10_000)}" for _ in range(n)]
        for _ in range(12):
            copy = [x if draw.random() > draw.choice((0, 0.01, 0.03)) else "other" for x in base]
            texts.append(" ".join(copy + (["a shared passage of nine words stands here now"] if draw.random() < 0.3 else [])))
    rows = [(3 * i - 9, t) for i, t in enumerate(texts)]
    assert result(join_similar(spark.createDataFrame(rows, "doc_id long, text string"), frequent=frequent)) == brute_force(rows)


@pytest.mark.parametrize("frequent", [0, 64])
def test_links_four_shingles_with_five_behind_texts_that_begin_alike(spark, frequent):
    words = [f"w{i}" for i in range(9)]
    texts = [words[:7], words[3:8], words[:8], words]  # the first two hold all shingles of the third, but are not similar
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    want = brute_force(rows)
    assert want == {0: (3, 0), 1: (1, 1), 2: (4, 2), 3: (5, 2)}
    assert result(join_similar(spark.createDataFrame(rows, "doc_id long, text string"), frequent=frequent)) == want


def test_documents_equal_brute_force(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert result(join_similar(df)) == brute_force([(r.doc_id, r.text) for r in df.collect()])
    assert join_similar(df.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = list(range(200))
    random.Random(1).shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(1000, i) for i in range(1001, 1050)] + [(7, 7), (5, 3)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(200)} | {i: 1000 for i in range(1000, 1050)}


def test_sets_of_a_large_batch_take_little_memory():
    texts = pa.record_batch({"text": [" ".join(f"w{i * j % 9973}" for j in range(400)) for i in range(2000)]})
    tracemalloc.start()
    try:
        for part in w.slices([texts], "text"):
            shingle_sets(part["text"])
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 32_000_000
