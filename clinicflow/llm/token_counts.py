"""Counts the tokens of texts without encoding them: most words are one token of the vocabulary as they stand."""

from __future__ import annotations

import heapq
import json
import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.store import Shared
from clinicflow.llm.tokenization import Known, byte_letters, pieces, piecewise
from clinicflow.llm.words import slices, with_columns

def merged_length(symbols: list[str], rank: dict[tuple[str, str], int]) -> int:
    """How many symbols are left once every pair that has a rank is merged, lowest rank first and leftmost among equals."""
    if len(symbols) > 100:
        return _merged_length_of_long(symbols, rank)
    symbols, never = list(symbols), len(rank)
    ranks = [rank.get(pair, never) for pair in zip(symbols, symbols[1:])]
    while ranks and (lowest := min(ranks)) < never:
        i = ranks.index(lowest)
        symbols[i] += symbols.pop(i + 1)
        del ranks[i]
        if i:
            ranks[i - 1] = rank.get((symbols[i - 1], symbols[i]), never)
        if i < len(ranks):
            ranks[i] = rank.get((symbols[i], symbols[i + 1]), never)
    return len(symbols)


def _merged_length_of_long(symbols: list[str], rank: dict[tuple[str, str], int]) -> int:
    """The same in time n log n, since a text without spaces can be one word of any length."""
    n = len(symbols)
    symbols, after, before = list(symbols), list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (r := rank.get((a, b))) is not None]
    heapq.heapify(heap)
    left = n
    while heap:
        _, i, a, b = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != a or j >= n or symbols[j] != b:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = a + b, ""
        left -= 1
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
        for x, y in ((before[i], i), (i, after[i])):
            if x >= 0 and y < n and (r := rank.get((symbols[x], symbols[y]))) is not None:
                heapq.heappush(heap, (r, x, symbols[x], symbols[y]))
    return left


class TokenCounter:
    """Number of tokens per text, for one vocabulary.

    `whole` holds the vocabulary's strings that are proved to encode as one token when they stand alone as a word: their
    letters were merged once, when the vocabulary was loaded. Other words are merged when they are first met.
    """

    def __init__(self, vocabulary: set[str], merges: list[tuple[str, str]], special: list[str]):
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.letter = {b: c for c, b in byte_letters().items()}
        byte_of = byte_letters()
        proved = (t for t in vocabulary if merged_length(list(t), self.rank) == 1)
        self.whole = frozenset(bytes(map(byte_of.__getitem__, t)).decode("utf-8", "surrogateescape") for t in proved)
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None

    def word(self, word: str) -> int:
        """Tokens of one word of the vocabulary's split."""
        return 1 if word in self.whole else merged_length([self.letter[b] for b in word.encode()], self.rank)

    def reader(self):
        """A function that counts the tokens of a text and remembers pieces met before, up to a bounded number."""
        words = Known(self.word)
        first, later = piecewise(lambda found: sum(map(words.__getitem__, found)))

        def count(text: str) -> int:
            if not text:
                return 0
            if self.special and self.special.search(text):
                return len(self.special.findall(text)) + sum(map(count, self.special.split(text)))
            start, *rest = pieces(text)
            return first[start] + sum(map(later.__getitem__, rest))

        return count


@lru_cache(maxsize=4)
def load_counter(path: str) -> TokenCounter:
    """Read a byte-level BPE tokenizer file (tokenizers library, JSON) and prove its whole-token strings."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    split = spec["pre_tokenizer"]
    if spec.get("normalizer") or split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["model"].get("ignore_merges"):
        raise ValueError(f"{path}: only byte-level BPE without normalizer and prefix space is supported")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        raise ValueError(f"{path}: added tokens that strip or need word borders are not supported")
    special = [t["content"] for t in spec["added_tokens"]]
    merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
    return TokenCounter(set(spec["model"]["vocab"]) - set(special), merges, special)


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """All rows and columns of docs with the number of tokens of the text, as the tokenizer would encode it.

    Special tokens written out in a text count as one. Null and empty texts have no tokens. A column of docs with the
    new column's name is replaced.
    """
    docs = docs.drop(count_col)
    shared, names = Shared(docs.sparkSession, load_counter(tokenizer_file)), [*docs.columns, count_col]

    def count(batches):
        tokens = shared.load().reader()
        for part in slices(batches, text_col):
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array([tokens(t or "") for t in part[text_col].to_pylist()], pa.int64())], names)

    return docs.mapInArrow(count, with_columns(docs, f"`{count_col}` long"))


def token_counts(spark: SparkSession, sf_dir: str, limit: int = 512) -> DataFrame:
    """Per document, its size in bytes and tokens and whether it has more tokens than the limit."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
