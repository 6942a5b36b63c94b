"""Finds and removes passages of evaluation benchmarks in training documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import words as w
from clinicflow.llm.store import Shared


class SuffixAutomaton:
    """A generalised suffix automaton of word sequences: its paths from state 0 are all their runs of words.

    State v stands for runs that end at the same places; the longest has length[v] words, and link[v] is the state of
    the longest shorter run that ends at more places.
    """

    def __init__(self, items: dict[str, list[int]], window: int):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.window = [-1], [0], window
        ends: list[set[str]] = [set()]
        whole: dict[int, dict[int, set[str]]] = {}
        self._ends = ends
        for item, words in items.items():
            last = 0
            for word in words:
                last = self._add(last, word)
                ends[last].add(item)
        for v in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            if self.length[self.link[v]] >= window:
                ends[self.link[v]] |= ends[v]
        for item, words in items.items():  # an item shorter than a window counts as a whole
            if len(words) < window:
                v = 0
                for word in words:
                    v = self.next[v][word]
                whole.setdefault(v, {}).setdefault(len(words), set()).add(item)
        self.whole = whole

    def _state(self, length: int, copy: int | None = None) -> int:
        self.next.append({} if copy is None else dict(self.next[copy]))
        self.link.append(0 if copy is None else self.link[copy])
        self.length.append(length)
        self._ends.append(set())
        return len(self.length) - 1

    def _split(self, p: int, word: int) -> int:
        """The state that holds exactly the runs of p followed by word."""
        q = self.next[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(self.length[p] + 1, q)
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def _add(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, p = self._state(self.length[last] + 1), last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        self.link[new] = 0 if p < 0 else self._split(p, word)
        return new

    def matches(self, words: list[int]):
        """Walk over words; yield (start, end, items) for each window or whole short item that ends at a word."""
        v = matched = 0
        for i, word in enumerate(words):
            while v and word not in self.next[v]:
                v = self.link[v]
                matched = self.length[v]
            v = self.next[v].get(word, 0)
            matched = matched + 1 if v else 0
            u, most = v, matched
            while u:
                if self.length[self.link[u]] < self.window <= most:
                    yield i + 1 - self.window, i + 1, self._ends[u]
                for n, items in self.whole.get(u, {}).items():
                    if n <= most:
                        yield i + 1 - n, i + 1, items
                u = self.link[u]
                most = self.length[u]


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = 13,
                       max_share: float = 0.05, max_benchmark_words: int = 5_000_000) -> DataFrame:
    """Rows of docs with what they share with benchmark items.

    Words are runs of letters and digits, compared in lower case. An item's windows are its runs of `window` words, or
    all of it if it is shorter; a document word inside an occurrence of a window is hit. Adds n_words, n_hit, items (the
    ids, as text in ascending order, of items with windows that occur), contaminated (hit words make up at least
    max_share of all) and clean_text (the text without the characters from the first to the last word of each hit run).
    Columns of docs that have these names are replaced. A null or empty text has no words; an item without an id or
    words takes no part, and items that share an id count as one. All workers get the benchmark, whose size is checked:
    one of more than max_benchmark_words words is refused, and can be given in parts.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    items = items.where("item is not null and text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > 8 * max_benchmark_words:
        raise ValueError(f"the benchmark has {size} characters, more than workers should hold; give it in parts")
    splitter = w.alphanumeric()
    rows = sorted((r.item, r.text) for r in items.collect())
    split = w.split(pa.array([t for _, t in rows], pa.string()), splitter)
    hashes = split.hash.view(np.int64)
    known = np.unique(hashes)
    # An id with several texts: each text is an item of its own under the same name.
    coded = {(item, i): hashes[a:b].tolist() for i, ((item, _), a, b) in enumerate(zip(rows, split.first, split.first[1:])) if b > a}
    shortest = min([window, *map(len, coded.values())]) if coded else 0
    pairs = np.unique(np.concatenate([_pairs(np.array(x)) for x in coded.values()])) if coded else known
    shared = Shared(docs.sparkSession, (SuffixAutomaton(coded, window) if coded else None, known, pairs))

    def scan(batches):
        automaton, known, pairs = shared.load()
        for part in w.slices(batches, text_col):
            words = w.split(part[text_col], splitter)
            codes, n = words.hash.view(np.int64), len(words.hash)
            start, end, found = [], [], [set() for _ in range(part.num_rows)]
            if automaton:
                for a, b in _runs(codes, words.first, known, pairs, shortest):
                    text = found[np.searchsorted(words.first, a, "right") - 1]
                    for x, y, items in automaton.matches(codes[a:b].tolist()):
                        start.append(a + x)
                        end.append(a + y)
                        text.update(i for i, _ in items)
            hit = w.covered(np.array(start, np.int64), np.array(end, np.int64), n)
            total = np.concatenate(([0], np.cumsum(hit)))
            counts, hits = np.diff(words.first), np.diff(total[words.first])
            bad = (hits > 0) & (hits >= max_share * counts - 1e-9)
            clean = part[text_col]
            if hits.any():
                texts = clean.to_pylist()
                for i in np.flatnonzero(hits):
                    texts[i] = _without(texts[i], words, hit, i)
                clean = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(counts), pa.array(hits), pa.array([sorted(s) for s in found], pa.list_(pa.string())),
                 pa.array(bad), clean], names)

    added = ["n_words", "n_hit", "items", "contaminated", "clean_text"]
    docs = docs.drop(*added)
    names = [*docs.columns, *added]
    return docs.mapInArrow(scan, w.with_columns(
        docs, "n_words long, n_hit long, items array<string>, contaminated boolean, clean_text string"))


def _pairs(codes: np.ndarray) -> np.ndarray:
    return codes[:-1] * np.int64(31) + codes[1:]


def _runs(codes: np.ndarray, first: np.ndarray, known: np.ndarray, pairs: np.ndarray, shortest: int):
    """Runs of words in which each word, and each pair of neighbours, occurs in the benchmark: all that can match."""
    if not len(codes):
        return
    fits = np.zeros(len(codes), bool)  # whether a word continues the run before it
    if shortest > 1:
        fits[1:] = np.isin(_pairs(codes), pairs)
    else:
        single = np.isin(codes, known)
        fits[1:] = single[1:] & single[:-1]
    fits[first[:-1][first[:-1] < len(codes)]] = False
    begins = np.flatnonzero(~fits)
    ends = np.append(begins[1:], len(codes))
    long = ends - begins >= shortest
    if shortest <= 1:
        long &= single[begins]
    yield from zip(begins[long].tolist(), ends[long].tolist())


def _without(text: str, words: w.Words, hit: np.ndarray, i: int) -> str:
    """Text i without the characters of its hit runs."""
    a, b = words.first[i], words.first[i + 1]
    data, at, out = text.encode(), 0, []
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[a:b].astype(np.int8), [0]))))
    for x, y in zip(edges[::2], edges[1::2]):
        out.append(data[at:words.start[a + x] - words.offset[i]])
        at = words.end[a + y - 1] - words.offset[i]
    return b"".join([*out, data[at:]]).decode()


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its words that occur in runs of 13 benchmark words, and the benchmark items they come from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
