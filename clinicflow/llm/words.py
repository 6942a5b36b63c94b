"""Splits whole Arrow batches of text into hashed words with array operations, without a Python object per word.

A word's hash depends on its bytes alone, so equal words have equal hashes in every process and batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_ROW = 1 << 12


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_LOW = {b: _powers(b, _ROW) for b in (_BASE, _BASE_INVERSE)}


def _high(base: int, rows: int) -> np.ndarray:
    return _powers(pow(base, _ROW, 1 << 64), rows)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of the result can serve as a hash."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class Splitter:
    """Which bytes belong to words, and whether A-Z counts as a-z."""

    def __init__(self, word_byte, lower: bool):
        codes = mix(np.arange(1, 257, dtype=np.uint64))
        if lower:
            codes[65:91] = codes[97:123]
        self.is_word = np.array([bool(word_byte(b)) for b in range(256)])
        self.codes = np.where(self.is_word, codes, np.uint64(0))


def spaced(lower: bool) -> Splitter:
    """Words between ASCII white space (space and \\x09-\\x0D)."""
    return Splitter(lambda b: not (b == 32 or 9 <= b <= 13), lower)


def alphanumeric() -> Splitter:
    """Lower-cased words of ASCII letters, digits and all characters beyond ASCII."""
    return Splitter(lambda b: b >= 128 or chr(b).isalnum(), True)


class Words(NamedTuple):
    """Words of several texts: those of text d are first[d] to first[d + 1]; start and end are byte offsets in data,
    where text d begins at offset[d]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    offset: np.ndarray

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split(texts: pa.Array, splitter: Splitter) -> Words:
    """The words of every text; a null text has none."""
    data, offsets = _bytes_of(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none.view(np.uint64), np.zeros(len(texts) + 1, np.int64), offsets)
    word = splitter.is_word[data]
    edge = np.zeros(n + 1, bool)  # a text's first byte begins a word even if the text before ends in one
    edge[offsets] = True
    before = np.concatenate(([False], word[:-1]))
    start = np.flatnonzero(word & (~before | edge[:-1]))
    end = np.flatnonzero(word & (~np.concatenate((word[1:], [False])) | edge[1:])) + 1
    first = np.searchsorted(start, offsets)
    if not len(start):
        return Words(data, start, end, np.zeros(0, np.uint64), first, offsets)
    rows = n // _ROW + 1
    values = (_high(_BASE, rows)[:, None] * _LOW[_BASE]).ravel()[:n] if rows > 1 else _LOW[_BASE][:n].copy()
    values *= splitter.codes[data]
    sums = np.add.reduceat(values, start)
    shift = _high(_BASE_INVERSE, rows)[start // _ROW] * _LOW[_BASE_INVERSE][start % _ROW]
    return Words(data, start, end, mix(sums * shift), first, offsets)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about `size` bytes of text, so that memory follows the longest text and not the batch."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        block = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which n words of one text follow, and the hash of those words."""
    total = len(words.hash)
    if total < n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = np.zeros(total - n + 1, np.uint64)
    for i in range(n):
        h *= _STEP
        h += words.hash[i:total - n + 1 + i]
    last = np.repeat(words.first[1:], np.diff(words.first))[:total - n + 1]
    at = np.flatnonzero(np.arange(n, total + 1) <= last)
    return at, mix(h[at])


def covered(start: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of n positions lie in one of the ranges start to end."""
    return np.cumsum(np.bincount(start, minlength=n + 1) - np.bincount(end, minlength=n + 1))[:n] > 0


def with_columns(docs: DataFrame, added: str) -> StructType:
    """The schema of docs followed by the columns that a DDL string describes."""
    return StructType([*docs.schema.fields, *StructType.fromDDL(added).fields])


def sequence_hashes(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of each run of words first to last; the runs follow one another."""
    if not len(first):
        return np.zeros(0, np.uint64)
    place = np.arange(len(hashes)) - np.repeat(first, last - first)
    return mix(np.add.reduceat(hashes * (mix(place.astype(np.uint64) + np.uint64(7)) | np.uint64(1)), first))
