import random
import re
import time

from clinicflow.llm.personal_data import estimate_reliability, find_personal_data, find_spans, luhn

PATTERNS = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
            ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]


def certain(text):
    out = []
    for order, (kind, pattern) in enumerate(PATTERNS):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((m.start(), order, m.end(), kind))
    return [(kind, a, b) for a, _, b, kind in sorted(out)]


# Invented addresses and numbers in reserved ranges.
MADE_UP = ["é mail a.b+c@mail.example.com. 10.0.0.1 300.1.1.1 1.2.3.4.5.6.7.8", "card 4111 1111 1111 1111 or 4111-1111-1111-1112",
           "+1 (999) 555-0100 +12 +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6", "x@y z@w.q a@@b.c 0000000000000000 00000000000000000000 007.0.0.0001",
           "write to jane [at] example [dot] com or call (999) 555-0100 now", "1 2 3 4", "+1-999-555-0100 4111111111111111@example.org"]


def test_certain_spans_equal_plain_patterns(spark, small_dir, odd_texts):
    texts = [(t, 1) for t in odd_texts + MADE_UP] + [(r.text, 2) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    rows = find_personal_data(spark.createDataFrame(texts, "text string, personal_data int")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [(x.kind, x.start, x.end) for x in r.personal_data if x.certain] == certain(r.text)


def test_very_long_runs_end_in_seconds(spark):
    # Made-up texts that patterns tried from every letter or digit would take hours for.
    texts = ["0" * 5000 + ".1.1.1", "x" * 1_000_000 + " a@b.org", "a@" + "b" * 1_000_000, "@" * 300_000 + "a@b.c", "a@b" * 300_000 + ".org",
             "7" * 1_000_000 + ".1", "+1" + " " * 500_000, "a@b.org " * 20_000 + "x [at] b.org " * 20_000]
    begin = time.monotonic()
    rows = find_personal_data(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")).collect()
    assert time.monotonic() - begin < 60
    found = {r.i: [(x.kind, x.start, x.end) for x in r.personal_data if x.certain] for r in rows}
    assert found[0] == [("ip", 0, 5006)] and found[1] == [("email", 1_000_001, 1_000_008)] and found[2] == []
    assert found[3] == [("email", 300_000, 300_005)] and found[4] == [("email", 899_996, 900_004)] and len(found[7]) == 20_000


def test_random_addresses_equal_plain_patterns():
    draw = random.Random(4)
    for _ in range(30_000):
        text = "".join(draw.choices("ab@@..-_ 1", k=draw.randint(3, 24)))
        assert sorted((a, b) for k, a, b, sure in find_spans(text) if sure and k == "email") == \
            [m.span() for m in re.finditer(PATTERNS[0][1], text)], text


def test_votes_add_what_patterns_miss(spark):
    texts = [(t,) for t in MADE_UP * 5 + ["order 123 456 7890123", "a 555.123.45678"]]
    found = {r.text: [r.text[x.start:x.end] for x in r.personal_data if not x.certain]
             for r in find_personal_data(spark.createDataFrame(texts, "text string")).collect()}
    assert found[MADE_UP[4]] == ["jane [at] example [dot] com", "(999) 555-0100"]
    assert found["order 123 456 7890123"] == found["a 555.123.45678"] == []
    assert find_personal_data(spark.createDataFrame([], "text string")).count() == 0


def test_reliability_prefers_the_agreeing_majority():
    truth = estimate_reliability({(0, (1, 1, 1, 1)): 90, (0, (1, 1, 0, -1)): 10, (0, (-1, -1, 0, -1)): 60, (0, (-1, -1, 1, -1)): 5})
    assert truth[0, (1, 1, 1, 1)] > 0.9 > 0.1 > truth[0, (-1, -1, 0, -1)]
    assert estimate_reliability({}) == {}
