"""Removal of passages that occur earlier in the corpus, word by word."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import words as w
from clinicflow.llm.store import write_store

#: Difference cover of 13: for any two positions there is a shift below 13 that brings both to one of these remainders.
PERIOD, COVER = 13, (0, 1, 3, 9)


def _anchors(words: w.Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions that the cover selects, counted from the start of each text, and the hash of the words from there."""
    at, h = w.windows(words, length - PERIOD + 1)
    own = at - words.first[:-1][words.text_of()[at]]
    chosen = np.isin(own % PERIOD, COVER)
    return at[chosen], h[chosen]


def _windows_near(words: w.Words, anchors: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of `length` words that hold one of the anchors, and their hashes."""
    at, h = w.windows(words, length)
    chosen = w.covered(np.maximum(anchors - PERIOD + 1, 0), anchors + 1, len(words.hash))[at]
    return at[chosen], h[chosen]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = 20) -> DataFrame:
    """Per document, its text without every word that a repeated window of `length` words covers.

    A window is repeated if the same words also start earlier: in a document with a smaller id, or before it in the
    same one. Words lie between ASCII white space and are compared as they are. Returns the id, n_words, n_removed and
    kept_text (the words left, joined by one space). A null or empty text has no words; a document without an id is
    never changed and makes no other passage repeated; equal ids count as one document. Other columns are ignored.

    Anchors, short runs of words at the positions of a difference cover, are counted first: any long match holds one at
    the same place in both texts. Only windows around anchors that occur twice are then hashed and compared in full.
    """
    if length < PERIOD:
        raise ValueError(f"length must be {PERIOD} at least")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    known = docs.where("id is not null")
    splitter = w.spaced(lower=False)

    def anchors(batches):
        for part in w.slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([_anchors(w.split(part["text"], splitter), length)[1].view(np.int64)], ["key"])

    twice = known.select("text").mapInArrow(anchors, "key long").groupBy("key").count().where("count > 1").select("key")
    repeated = write_store(twice)

    def candidates(part: pa.RecordBatch):
        words = w.split(part["text"], splitter)
        at, h = _anchors(words, length)
        at, h = _windows_near(words, at[repeated.find(h)[0]], length)
        text = words.text_of()[at]
        return words, at, h, part["id"].to_numpy(zero_copy_only=False)[text], at - words.first[:-1][text]

    def occurrences(batches):
        for part in w.slices(batches, "text"):
            _, _, h, ids, own = candidates(part)
            yield pa.RecordBatch.from_arrays([h.view(np.int64), ids, own], ["key", "id", "at"])

    firsts = (known.mapInArrow(occurrences, "key long, id long, at long")
              .groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("id", "at")).alias("first"))
              .where("n > 1").select("key", "first.id", "first.at"))
    earliest = write_store(firsts, {"id": "<i8", "at": "<i8"})

    def keep(batches):
        for part in w.slices(batches, "text"):
            if part["id"].null_count:
                words = w.split(part["text"], splitter)
                gone = np.zeros(len(words.hash), bool)
            else:
                words, at, h, ids, own = candidates(part)
                found, first_id, first_at = earliest.find(h, "id", "at")
                again = at[found & ((first_id != ids) | (first_at != own))]
                gone = w.covered(again, again + length, len(words.hash))
            texts, removed = [], []
            data = words.data.tobytes()
            for a, b in zip(words.first, words.first[1:]):
                own = gone[a:b]
                removed.append(int(own.sum()))
                if removed[-1] == b - a:
                    texts.append("")
                    continue
                kept = data[words.start[a]:words.end[b - 1]].split()
                texts.append(b" ".join(x for x, g in zip(kept, own) if not g) if removed[-1] else b" ".join(kept))
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(np.diff(words.first)), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept_text"])

    schema = "id long, n_words long, n_removed long, kept_text string"
    out = known.mapInArrow(keep, schema).unionByName(docs.where("id is null").mapInArrow(keep, schema))
    return out.withColumnRenamed("id", id_col)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated passages of 20 words leaves of each document, as counts and a digest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
