import os
import pickle
import random
import tracemalloc

import pytest
from tokenizers import Tokenizer

from clinicflow.llm.tokenization import encode_texts, load_automaton

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def check(df, library):
    for r in encode_texts(df, PATH, decoded_col="decoded").collect():
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == want, repr(r.text)[:200]
        assert r.decoded == library.decode(want, skip_special_tokens=False) == (r.text or "")


def test_words_of_random_letters_equal_the_library(library):
    automaton, draw = load_automaton(PATH), random.Random(5)
    for letters in ("aeinrst", "abcdefghijklmnopqrstuvwxyz", " ", "-=_*#.", "éèüßñ日本", "0123456789"):
        for _ in range(1500):
            word = "".join(draw.choices(letters, k=draw.randint(1, 24)))
            tokens = [t for p in library.pre_tokenizer.pre_tokenize_str(word) for t in [p[0]]]
            if len(tokens) == 1:
                assert list(automaton.encode_word(word.encode())) == library.encode(word, add_special_tokens=False).ids, word


def test_odd_texts_equal_the_library(spark, library, odd_texts):
    draw = random.Random(6)
    signs = [chr(c) for c in range(0x3000) if not 0xD800 <= c < 0xE000]
    extra = ["<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>", "it's  we'll\n\n  \t x ", "\x1c\x1d\x85​　 a"]
    extra += ["".join(draw.choices(signs, k=60)) for _ in range(300)]
    check(spark.createDataFrame([(t, 1) for t in odd_texts + extra], "text string, token_ids int"), library)


def test_documents_equal_the_library(spark, small_dir, library):
    check(spark.read.parquet(f"{small_dir}/documents.parquet"), library)


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], "text string"), PATH).count() == 0


def test_a_task_stays_small_however_many_words_it_meets(library):
    automaton, draw = load_automaton(PATH), random.Random(7)
    assert len(pickle.dumps(automaton)) < 4_000_000
    tracemalloc.start()
    automaton = pickle.loads(pickle.dumps(automaton))
    loaded = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert loaded < 25_000_000
    # Made-up words of common syllables, whose longest first tokens often lead nowhere.
    syllables = ["ein", "sch", "ver", "heit", "ung", "ü", "lich", "er", "ach", "ß", "tion", "eux"]
    for _ in range(5000):
        word = "".join(draw.choices(syllables, k=draw.randint(1, 9)))
        assert list(automaton.encode_word(word.encode())) == library.encode(word, add_special_tokens=False).ids, word
