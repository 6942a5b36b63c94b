"""Reorders documents for fill-in-the-middle training, and restores them exactly."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.words import slices, with_columns

#: The signs that stand before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

_CONTINUATION = bytes(range(0x80, 0xC0))


def _reverse(buffer: bytearray, a: int, b: int) -> None:
    buffer[a:b] = buffer[a:b][::-1]


def exchange(buffer: bytearray, a: int, m: int, b: int) -> None:
    """Swap the neighbouring blocks a to m and m to b within the buffer: turn each round, then both together."""
    _reverse(buffer, a, m)
    _reverse(buffer, m, b)
    _reverse(buffer, a, b)


def line_ends(text: bytes) -> np.ndarray:
    """The offset after each line; the last line may lack its line feed."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if not text or text[-1] == 10 else np.append(ends, len(text))


def rearrange(text: bytes, cut: int, second: int, suffix_first: bool, marks: tuple[bytes, bytes, bytes]) -> bytearray:
    """The text cut in three at two offsets, as prefix, suffix, middle or as suffix, prefix, middle."""
    p, s, m = marks
    buffer = bytearray(text)
    buffer[second:second] = s
    buffer[cut:cut] = m
    buffer[0:0] = p
    middle = cut + len(p)
    suffix = second + len(p) + len(m)
    exchange(buffer, 0 if suffix_first else middle, suffix, len(buffer))
    return buffer


def restore(output: bytes, form: str, marks: tuple[bytes, bytes, bytes]) -> bytearray:
    """The text that rearrange was given."""
    buffer = bytearray(output)
    if form == "plain":
        return buffer
    p, s, m = marks
    if form == "spm":
        exchange(buffer, 0, buffer.index(p), len(buffer))
    else:
        exchange(buffer, buffer.index(s), buffer.index(m), len(buffer))
    for mark in (s, m, p):
        at = buffer.index(mark)
        del buffer[at:at + len(mark)]
    return buffer


def _signs(marks: tuple[str, str, str]) -> tuple[bytes, ...]:
    if len(set(marks)) < 3 or any(mark.rfind(marks[0][:1]) for mark in marks):
        raise ValueError(f"{marks}: three different marks must begin with one sign that they hold nowhere else")
    return tuple(m.encode() for m in marks)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", output_col: str = "fim_text", seed: int = 7,
                   rate: int = 100, suffix_first_rate: int = 50, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """All rows and columns of docs with `output_col`, `n_lines`, `form`, `prefix_chars` and `middle_chars`.

    Texts are cut between lines at two places drawn from the seed and the row's id, so that a run gives the same cuts
    again whatever the partitions; rows with equal ids are cut at the same draws. `rate` per cent of the texts are
    reordered, `suffix_first_rate` per cent of these into form "spm" (suffix, prefix, middle) and the others into "psm".
    The rest stay "plain" with null lengths, as do empty and null texts, whose output is empty, and texts that hold one of the marks.
    Columns of docs with the names of new ones are replaced.
    """
    docs = docs.drop(output_col, "n_lines", "form", "prefix_chars", "middle_chars")
    signs = _signs(marks)

    def draws(doc_id) -> list[int]:
        digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
        return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]

    def transform(batches):
        for part in slices(batches, text_col):
            texts = pc.fill_null(part[text_col].cast(pa.binary()), b"").to_pylist()
            rows = []
            for doc_id, text in zip(part[id_col].to_pylist(), texts):
                ends = line_ends(text)
                n = len(ends)
                h1, h2, h3, h4 = draws(doc_id)
                if not text or h3 % 100 >= rate or any(sign in text for sign in signs):
                    rows.append((text, n, "plain", None, None))
                    continue
                first, last = (int(ends[k - 1]) if k else 0 for k in sorted((h1 % (n + 1), h2 % (n + 1))))
                spm = h4 % 100 < suffix_first_rate
                rows.append((bytes(rearrange(text, first, last, spm, signs)), n, "spm" if spm else "psm",
                             len(text[:first].translate(None, _CONTINUATION)), len(text[first:last].translate(None, _CONTINUATION))))
            output, lines, form, prefix, middle = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(output, pa.binary()).cast(pa.string()), pa.array(lines, pa.int64()), pa.array(form),
                 pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())], names)

    names = [*docs.columns, output_col, "n_lines", "form", "prefix_chars", "middle_chars"]
    return docs.mapInArrow(transform, with_columns(
        docs, f"`{output_col}` string, n_lines long, form string, prefix_chars long, middle_chars long"))


def restore_texts(docs: DataFrame, output_col: str = "fim_text", restored_col: str = "restored_text",
                  marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """All rows and columns of docs with the text that `fill_in_middle` was given, from its output and `form` alone."""
    docs = docs.drop(restored_col)
    signs, names = _signs(marks), [*docs.columns, restored_col]

    def transform(batches):
        for part in slices(batches, output_col):
            texts = part[output_col].cast(pa.binary()).to_pylist()
            restored = [bytes(restore(t, form, signs)) for t, form in zip(texts, part["form"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(restored, pa.binary()).cast(pa.string())], names)

    return docs.mapInArrow(transform, with_columns(docs, f"`{restored_col}` string"))


def fill_in_middle_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its form and cuts, with digests of the reordered text and of the text restored from it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    done = restore_texts(fill_in_middle(docs).drop("text"))
    return done.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("fim_text", 256).alias("output_sha256"), F.sha2("restored_text", 256).alias("restored_sha256"))
