import os
import random

import pytest
from tokenizers import Tokenizer

from clinicflow.llm.token_counts import count_tokens, load_counter

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def check(df, library):
    for r in count_tokens(df, PATH).collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids), repr(r.text)[:200]


def test_proved_strings_encode_as_one_token(library):
    counter, draw = load_counter(PATH), random.Random(1)
    strings = [s for s in counter.whole if s.isprintable()]
    assert len(strings) > 45_000
    for s in draw.sample(sorted(strings), 3000):
        if len(library.pre_tokenizer.pre_tokenize_str(s)) == 1:
            assert len(library.encode(s, add_special_tokens=False).ids) == 1, s


def test_odd_texts_equal_the_library(spark, library, odd_texts):
    draw = random.Random(6)
    blanks = [" ", "  ", "\n", "\t", "\x1c", "\x85", "　", "​", "a", "é", "'s", ".", "7", "<|endoftext|>"]
    extra = ["".join(draw.choices(blanks, k=draw.randint(1, 12))) for _ in range(2000)]
    extra += ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=n)) for n in range(1, 400)]
    extra += ["日本語" * 30_000, "ab" * 50_000]
    check(spark.createDataFrame([(t, "x") for t in odd_texts + extra], "text string, n_tokens string"), library)


def test_documents_equal_the_library(spark, small_dir, library):
    check(spark.read.parquet(f"{small_dir}/documents.parquet"), library)


def test_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "text string"), PATH).count() == 0
