"""Finds stretches of a text in which the same words come again and again, and keeps one round of each.

A run is a stretch of words that repeats with some period and can't be extended either way. All runs of a sequence are
found from the longest Lyndon words that start at each place: every run holds one of its own length of period, under the
usual order of words or the reverse one. How far the period goes on from there to both sides are questions about
longest common extensions, which suffix trees of the sequence and of its reversal answer in constant time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clinicflow.llm import words as w
from clinicflow.llm.words import with_columns


class SuffixTree:
    """Suffix tree of a sequence of numbers from 0 up, built from left to right in linear time (Ukkonen)."""

    def __init__(self, sequence: list[int]):
        text = self.text = [*sequence, -1]  # the end sign makes every suffix a leaf
        size = len(text)
        start, end, link, child = [0], [0], [0], [{}]
        node = edge = length = waiting = 0
        for at, sign in enumerate(text):
            waiting += 1
            inner = 0  # the node whose suffix link is still open
            while waiting:
                if not length:
                    edge = at
                below = child[node].get(text[edge])
                if below is None:
                    child[node][text[edge]] = len(start)
                    start.append(at), end.append(size), link.append(0), child.append(None)
                    if inner:
                        link[inner] = node
                    inner = node
                else:
                    span = min(end[below], at + 1) - start[below]
                    if length >= span:
                        edge, length, node = edge + span, length - span, below
                        continue
                    if text[start[below] + length] == sign:
                        length += 1
                        if inner:
                            link[inner] = node
                        break
                    split = len(start)
                    child[node][text[edge]] = split
                    start.append(start[below]), end.append(start[below] + length), link.append(0)
                    start[below] += length
                    child.append({sign: split + 1, text[start[below]]: below})
                    start.append(at), end.append(size), link.append(0), child.append(None)
                    if inner:
                        link[inner] = split
                    inner = split
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length, edge = length - 1, at - waiting + 1
        self.start, self.end, self.child = start, end, child

    def tour(self, descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in the order of an Euler tour, and the depth of the highest node passed before each of them.

        The order is that of their words; a suffix that ends comes before those that go on.
        """
        start, end, child, size = self.start, self.end, self.child, len(self.text)
        suffixes, turns, stack, turn = [], [], [(0, 0)], -1
        while stack:
            node, depth = stack.pop()
            if turn < 0:
                turn = depth
            if (below := child[node]) is None:
                suffixes.append(start[node] - depth)
                turns.append(turn)
                turn = -1
                continue
            depth += end[node] - start[node]
            order = sorted(below, reverse=not descending)  # the stack returns the last one first
            if descending and order[0] == -1:
                order.append(order.pop(0))
            stack.extend((below[sign], depth) for sign in order)
        return np.array(suffixes[:size]), np.array(turns[:size])


class CommonExtensions:
    """How many words are equal from two places on, for many pairs of places at once.

    That is the depth of the two suffixes' lowest common ancestor: the least depth passed between them on the tour.
    """

    def __init__(self, suffixes: np.ndarray, turns: np.ndarray):
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.least = [turns.astype(np.int32)]
        while 2 << len(self.least) - 1 <= len(turns):
            last, step = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = self.rank[a], self.rank[b]
        first, last = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((last - first).astype(float))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.least[k][first[at]], self.least[k][last[at] - (1 << int(k))])
        return out


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each place the next one with a lower rank: where the longest Lyndon word from there ends."""
    out, open_places = [0] * len(rank), []
    values = rank.tolist()
    for i, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            out[open_places.pop()] = i
        open_places.append(i)
    return np.array(out)


def runs_of(sequence: np.ndarray, min_length: int) -> np.ndarray:
    """All runs of at least min_length words and two periods, as rows of start, length and smallest period, in that order."""
    n = len(sequence)
    symbols = np.unique(sequence, return_inverse=True)[1].tolist()
    tree = SuffixTree(symbols)
    tours = [tree.tour(), tree.tour(descending=True)]
    ahead = CommonExtensions(*tours[0])
    back = CommonExtensions(*SuffixTree(symbols[::-1]).tour())
    found = []
    for suffixes, _ in tours:
        rank = np.empty(n + 1, np.int64)
        rank[suffixes] = np.arange(n + 1)
        i, j = np.arange(n), _next_smaller(rank)[:n]
        start, end = i.copy(), j.copy()
        inside = i > 0
        start[inside] -= back(n - i[inside], n - j[inside])
        inside = j < n
        end[inside] += ahead(i[inside], j[inside])
        length, period = end - start, j - i
        good = length >= np.maximum(min_length, 2 * period)
        found.append(np.stack((start, length, period), 1)[good])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _places_for_runs(words: w.Words, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of words outside which no run can lie.

    Each word of a run lies in a window of half its least length that comes again one period later or earlier, so within
    the same text. Windows that are unique in their text thus rule out most words of ordinary prose.
    """
    at, h = w.windows(words, min_length // 2)
    text = words.text_of()[at]
    h = w.mix(h + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(h)
    same = h[order][1:] == h[order][:-1]
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    marked = w.covered(at[again], at[again] + min_length // 2, len(words.hash))
    edge = np.zeros(len(marked) + 1, bool)
    edge[words.first] = True
    before, after = np.append(False, marked[:-1]), np.append(marked[1:], False)
    start = np.flatnonzero(marked & (~before | edge[:-1]))
    end = np.flatnonzero(marked & (~after | edge[1:])) + 1
    long = end - start >= min_length
    return start[long], end[long]


def find_periodic_runs(docs: DataFrame, text_col: str = "text", min_length: int = 12, runs_col: str = "runs",
                       collapsed_col: str = "collapsed_text") -> DataFrame:
    """All rows and columns of docs with the runs of their text and the text that keeps one round of each.

    A run is a stretch of at least `min_length` words and two periods in which words one (smallest) period apart are equal,
    and that neither neighbouring word extends. `runs` holds their start (words count from 0), length and period, in order
    of start, then period. The collapsed text joins all words by one space but those that some run holds after its first
    period. Words lie between ASCII white space and are compared as they are. A null or empty text has no words and no
    runs. Columns of docs with the new columns' names are replaced.

    Memory grows with the longest stretch of one text that repeats itself, by some 600 bytes a word.
    """
    if min_length < 2:
        raise ValueError("min_length must be 2 at least")
    docs, splitter = docs.drop(runs_col, collapsed_col), w.spaced(lower=False)
    names = [*docs.columns, runs_col, collapsed_col]
    item = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches):
        for part in w.slices(batches, text_col):
            words = w.split(part[text_col], splitter)
            found = [np.zeros((0, 3), np.int64)]
            for a, b in zip(*_places_for_runs(words, min_length)):
                found.append(runs_of(words.hash[a:b], min_length) + [a, 0, 0])
            start, length, period = np.concatenate(found).T
            gone = w.covered(start + period, start + length, len(words.hash))
            ends = np.searchsorted(start, words.first)
            own = start - np.repeat(words.first[:-1], np.diff(ends))
            runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(own), pa.array(length), pa.array(period)], fields=list(item)))
            data, texts = words.data.tobytes(), []
            for a, b, c, d in zip(words.first, words.first[1:], words.offset, words.offset[1:]):
                kept = data[c:d].split()
                if gone[a:b].any():
                    kept = [x for x, g in zip(kept, gone[a:b].tolist()) if not g]
                texts.append(b" ".join(kept))
            yield pa.RecordBatch.from_arrays([*part.columns, runs, pa.array(texts, pa.binary()).cast(pa.string())], names)

    return docs.mapInArrow(find, with_columns(
        docs, f"`{runs_col}` array<struct<start:long,length:long,period:long>>, `{collapsed_col}` string"))
