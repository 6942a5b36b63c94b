import hashlib
import re

import pytest

from clinicflow.llm.fill_in_middle import MARKS, exchange, fill_in_middle, restore_texts


def expected(doc_id, text, rate=100, seed=7):
    """Output, form and cuts by plain slicing of the list of lines."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or h[2] % 100 >= rate or any(m in text for m in MARKS):
        return text, len(lines), "plain", None, None
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    p, s, m = MARKS
    form = "spm" if h[3] % 100 < 50 else "psm"
    output = s + suffix + p + prefix + m + middle if form == "spm" else p + prefix + s + suffix + m + middle
    return output, len(lines), form, len(prefix), len(middle)


def test_blocks_change_places():
    for a, m, b in ((0, 3, 7), (2, 2, 5), (1, 6, 6), (0, 0, 0)):
        buffer = bytearray(b"abcdefgh")
        exchange(buffer, a, m, b)
        assert buffer == b"abcdefgh"[:a] + b"abcdefgh"[m:b] + b"abcdefgh"[a:m] + b"abcdefgh"[b:]


@pytest.mark.parametrize("rate", [100, 40, 0])
def test_texts_are_rearranged_and_restored(spark, odd_texts, rate):
    texts = odd_texts + ["a\nb\nc", "\n", "\n\n\n", "é\nüü\n日本\n", "with <M> inside\n", "<P", "S>\n<", "one\r\ntwo\r\n"] * 8
    df = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    for r in restore_texts(fill_in_middle(df, rate=rate)).collect():
        assert (r.fim_text, r.n_lines, r.form, r.prefix_chars, r.middle_chars) == expected(r.doc_id, r.text or "", rate)
        assert r.restored_text == (r.text or "")


def test_documents_are_restored(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    done = restore_texts(fill_in_middle(docs))
    assert done.where("restored_text = coalesce(text, '')").count() == docs.count()
    assert {r.form for r in done.select("form").distinct().collect()} >= {"psm", "spm"}


def test_empty_table_and_unfit_marks(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert restore_texts(fill_in_middle(none)).count() == 0
    for marks in (("<P>", "<P>", "<M>"), ("aba", "ac", "ad"), ("<P>", "[S]", "<M>")):
        with pytest.raises(ValueError):
            fill_in_middle(none, marks=marks)
