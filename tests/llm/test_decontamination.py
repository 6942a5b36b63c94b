import re

import pytest

from clinicflow.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window=13):
    windows = {}
    for item, text in items:
        words = words_of(text)
        n = min(window, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).add(str(item))
    out = {}
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(words) - n + 1):
                if (key := tuple(words[i:i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[key]
        out[doc_id] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    return out


def result(df):
    return {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in df.collect()}


def test_equals_brute_force_on_odd_rows(spark, odd_texts):
    phrase = " ".join(f"w{i}" for i in range(30))
    items = [(1, phrase), (2, "w3 W4, w5"), (2, "end"), (3, None), (4, "..."), (None, "one"), (5, phrase[30:] + " tail"),
             (6, "same " * 15), (7, "a b a b a b a b a b a b a b a c")]
    docs = list(enumerate(odd_texts + ["a b " * 9 + "a c", "b a " * 12, "x w3 w4 w5 w3 w4", phrase[60:]]))
    df = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string"))
    assert result(df) == brute_force(docs, [i for i in items if i[0] is not None])


def test_equals_brute_force_on_documents(spark, small_dir):
    docs, items = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    want = brute_force([(r.doc_id, r.text) for r in docs.collect()], [tuple(r) for r in items.select("item_id", "text").collect()])
    assert any(v[3] for v in want.values())
    assert result(find_contamination(docs, items)) == want


def test_clean_text_and_limits(spark):
    docs = spark.createDataFrame([(1, "É Keep this. One two, THREE! And this."), (2, "one two"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([("q", "one two three")], "item_id string, text string")
    assert [r.clean_text for r in find_contamination(docs, items).orderBy("doc_id").collect()] == ["É Keep this. ! And this.", "one two", None]
    assert result(find_contamination(docs, items.limit(0)))[1] == (8, 0, [], False)
    with pytest.raises(ValueError):
        find_contamination(docs, items, max_benchmark_words=1)
