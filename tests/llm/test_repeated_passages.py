import re

import pytest

from clinicflow.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, length=20):
    seen, out = set(), {}
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            key = tuple(words[i:i + length])
            if key in seen:
                gone[i:i + length] = [True] * length
            seen.add(key)
        out[doc_id] = (len(words), sum(gone), " ".join(x for x, g in zip(words, gone) if not g))
    return out


def result(df):
    return {r[0]: tuple(r)[1:] for r in df.select("doc_id", "n_words", "n_removed", "kept_text").collect()}


def test_equals_brute_force_on_odd_rows(spark, odd_texts):
    rows = [(7 * i - 20, t, "extra") for i, t in enumerate(odd_texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(5)
    assert result(remove_repeated_passages(df)) == brute_force([r[:2] for r in rows])


def test_equals_brute_force_on_documents(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert result(remove_repeated_passages(df)) == brute_force([(r.doc_id, r.text) for r in df.collect()])


def test_missing_ids_and_empty_table(spark):
    text = " ".join(map(str, range(25)))
    df = spark.createDataFrame([(None, text), (None, text), (3, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(df).collect()) == [(0, 0), (0, 0), (3, 0)]
    assert remove_repeated_passages(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        remove_repeated_passages(df, length=5)
