"""Scores texts with an interpolated modified Kneser-Ney model of word pairs, counted in Spark.

The counts lie in sorted hash arrays in the shared folder, which workers map into memory: neither the driver nor a
worker ever holds the model as a whole.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import words as w
from clinicflow.llm.store import SortedStore, shared_folder, write_store

_SPLITTER = w.spaced(lower=True)
#: Stand for the end of a text, which is a token, and for its start, which only comes before one.
END, START = np.uint64(0x5BD1E995), np.uint64(0x1B873593)
_STEP = np.uint64(0x9FB21C651E98DF25)
CONTEXT_BITS = np.uint64(24)  # dropped from the hash of the word before
CONTEXTS, WORDS, LARGE = range(3)
#: What is kept of each of them, in 64 bits: common words occur billions of times.
STORED = {CONTEXTS: dict.fromkeys(("total", "n1", "n2", "n3"), "<i8"), WORDS: dict.fromkeys(("total", "n1"), "<i8"), LARGE: {"total": "<i8"}}


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token of all texts: its hash and that of the token before; and the number of each text's first token."""
    words = w.split(texts, _SPLITTER)
    token = np.insert(words.hash, words.first[1:], END)
    first = words.first[:-1] + np.arange(len(texts))
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[first] = START
    return token, before >> CONTEXT_BITS, first


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in ascending order with the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], *((np.add.reduceat(v[order], first) if len(keys) else v) for v in values)


def _discounts(n: list[int]) -> list[float]:
    """Modified Kneser-Ney discounts of counts 1, 2 and 3 or more, from the number of events with counts 1 to 4."""
    if not all(n[:4]):
        return [0.0, 0.5, 0.75, 0.9]
    y = n[0] / (n[0] + 2 * n[1])
    return [0.0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))]


class LanguageModel:
    """Stores of pair counts and of sums per word and context, with the totals and discounts of both levels."""

    def __init__(self, pairs: SortedStore, sums: list[SortedStore], tokens: int, words: int, kinds: int,
                 discounts: tuple[list[float], list[float]], spare: float):
        self.pairs, (self.contexts, self.words, self.large) = pairs, sums
        self.n_tokens, self.n_words, self.n_pairs = tokens, words, kinds
        self.discounts, self.spare = [np.array(d) for d in discounts], spare

    def probabilities(self, token: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count in training, and its probability after the token before."""
        _, count, followed = self.words.find(token, "total", "n1")
        p = np.full(len(token), 1 / (self.n_words + 1))
        if self.n_pairs:
            p = (np.maximum(followed - self.discounts[1][np.minimum(followed, 3)], 0) + self.spare * p) / self.n_pairs
        known, total, *n = self.contexts.find(before, "total", "n1", "n2", "n3")
        key = before * _STEP + token
        _, pairs = self.pairs.find(key, "n")
        pairs = pairs.astype(np.int64)
        pairs[pairs == 255] = self.large.find(key[pairs == 255], "total")[1]
        d = self.discounts[0]
        after = (np.maximum(pairs - d[np.minimum(pairs, 3)], 0) + (d[1] * n[0] + d[2] * n[1] + d[3] * n[2]) * p) / np.maximum(total, 1)
        return count, np.where(known, after, p)


def train_language_model(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count word pairs in all texts; words lie between ASCII white space, in lower case (A-Z). A null text is empty."""
    spark = docs.sparkSession
    parts, folder = int(spark.conf.get("spark.sql.shuffle.partitions")), shared_folder(spark, "pairs")

    def count(batches):
        held, size = [], 0

        def flush():
            token, before = (np.concatenate(x) for x in zip(*held))
            key, n, context = _summed(before * _STEP + token, np.ones(len(token), np.int64), before)
            order = np.argsort(context)  # neighbours with one context compress well on their way
            key, n, context = key[order], n[order], context[order]
            return pa.RecordBatch.from_arrays([key.view(np.int64), (context // n.view(np.uint64)).view(np.int64), n.astype(np.int32)], ["key", "context", "n"])

        for part in w.slices(batches, "text"):
            token, before, _ = _tokens(part["text"])
            held.append((token, before))
            size += len(token)
            if size > 4_000_000:  # pairs are summed over as many tokens before they are sent on
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    def summed_up(held):
        key, context, n = (np.concatenate(x) for x in zip(*held))
        one = np.ones_like(n)
        word = (key.view(np.uint64) - context.view(np.uint64) * _STEP).view(np.int64)
        yield _sums(CONTEXTS, *_summed(context, n, one * (n == 1), one * (n == 2), one * (n > 2)))
        yield _sums(WORDS, *_summed(word, n, one, 0 * n, 0 * n))
        yield _sums(LARGE, key[n > 254], n[n > 254], *[n[n > 254]] * 3)

    def write(batches):
        """Sum the counts of equal keys, which come in order, keep them as a part of the store, and sum up by word."""
        os.makedirs(folder, exist_ok=True)
        path, first, rows, rest = f"{folder}/{uuid.uuid4().hex}", None, 0, None
        frequency, held, size = np.zeros(5, np.int64), [], 0
        with open(f"{path}.key", "wb") as keys, open(f"{path}.n", "wb") as counts:
            for batch in _with_last(batches):
                key, context, n = rest or (np.zeros(0, np.int64),) * 3
                if batch is not None:
                    key, context, n = (np.append(x, batch[c].to_numpy().astype(np.int64)) for x, c in zip((key, context, n), ("key", "context", "n")))
                if not len(key):
                    continue
                starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
                key, context, n = key[starts], context[starts], np.add.reduceat(n, starts)
                if batch is not None:  # the last key may go on in the next batch
                    rest = key[-1:], context[-1:], n[-1:]
                    key, context, n = key[:-1], context[:-1], n[:-1]
                if not len(key):
                    continue
                first = int(key[0]) if first is None else first
                rows += len(key)
                keys.write(key.tobytes())
                counts.write(np.minimum(n, 255).astype(np.uint8).tobytes())
                frequency += np.bincount(np.minimum(n, 5) - 1, minlength=5)
                held.append((key, context, n))
                size += len(key)
                if size > 2_000_000:  # a word comes once per so many pairs
                    yield from summed_up(held)
                    held, size = [], 0
        if held:
            yield from summed_up(held)
        if rows:
            yield pa.RecordBatch.from_pydict({"kind": pa.array([-1], pa.int32()), "key": [first], "total": [rows], **{f"n{i}": [int(frequency[i - 1])] for i in (1, 2, 3)},
                                              "path": [f"{path} {frequency[3]}"]})

    pairs = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "key long, context long, n int")
    place = F.expr(f"cast(shiftright((shiftright(key, 33) + {1 << 30}) * {parts}, 31) as int)")
    sums = pairs.repartitionById(parts, place).sortWithinPartitions("key").mapInArrow(
        write, "kind int, key long, total long, n1 long, n2 long, n3 long, path string")
    columns = ("total", "n1", "n2", "n3")
    table = f"{folder}-sums"
    # A task that runs again writes its part under another name, but reports it under the same first key: one name stays.
    sums.groupBy("kind", "key").agg(*(F.sum(c).alias(c) for c in columns), F.max("path").alias("path")).write.partitionBy("kind").parquet(table)
    sums = spark.read.schema("key long, total long, n1 long, n2 long, n3 long, path string, kind int").parquet(table)
    files = sums.where("kind = -1").collect()
    store = SortedStore([(r.key, r.total, r.path.split(" ")[0]) for r in files], {"key": "<i8", "n": "u1"})
    of_counts = [sum(r[f"n{i}"] for r in files) for i in (1, 2, 3)] + [sum(int(r.path.split(" ")[1]) for r in files)]
    words = sums.where(F.col("kind") == WORDS)
    total = words.agg(F.sum("total"), F.count("*"), F.sum("n1"), *(F.count_if(F.col("n1") == i) for i in (1, 2, 3, 4)), F.count_if(F.col("n1") > 2)).first()
    followed = _discounts(list(total[3:7]))
    return LanguageModel(store, [write_store(sums.where(F.col("kind") == k), stored) for k, stored in STORED.items()],
                         total[0] or 0, total[1], total[2] or 0, (_discounts(of_counts), followed),
                         followed[1] * total[3] + followed[2] * total[4] + followed[3] * total[7])


def _with_last(batches):
    yield from batches
    yield None


def _sums(kind: int, key: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(key), kind, np.int32)), pa.array(key), *map(pa.array, values), pa.nulls(len(key), pa.string())],
                                      ["kind", "key", "total", "n1", "n2", "n3", "path"])


def score_texts(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All rows of docs with n_tokens (words and one end), n_known (those seen in training), base_score (log10
    probability by single words with one added to each count, that of an unknown word included), score (log10 probability by the model) and perplexity.

    A null text is scored as an empty one. Columns of docs that have the new names are replaced.
    """
    added = ["n_tokens", "n_known", "base_score", "score", "perplexity"]
    docs = docs.drop(*added)
    names = [*docs.columns, *added]

    def score(batches):
        for part in w.slices(batches, text_col):
            token, before, first = _tokens(part[text_col])
            count, p = model.probabilities(token, before)
            size = np.diff(np.append(first, len(token)))
            base = np.log10((count + 1) / (model.n_tokens + model.n_words + 1))
            own = np.add.reduceat(np.log10(p), first)
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, (size, np.add.reduceat((count > 0).astype(np.int64), first),
                                                                            np.add.reduceat(base, first), own, 10 ** (-own / size)))], names)

    return docs.mapInArrow(score, w.with_columns(docs, "n_tokens long, n_known long, base_score double, score double, perplexity double"))


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document by a model that learned from six sevenths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = train_language_model(docs.where(~held_out))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")
