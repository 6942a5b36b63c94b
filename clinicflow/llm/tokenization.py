"""Byte-pair encoding and decoding of text columns with a compiled token automaton."""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.store import Shared
from clinicflow.llm.words import slices, with_columns

#: How many words, and how many pieces of text, a task remembers the tokens of: together less than 100 MB.
REMEMBERED = 250_000
#: The split into words that byte-level BPE vocabularies of this family are made for.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                     r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files: itself if visible, else the next from U+0100."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenAutomaton:
    """A deterministic automaton whose states are tokens and whose accepted paths are exactly the BPE encodings.

    It begins with all arcs between single bytes. Each merge (u, v), in order of rank, adds the arcs of the token uv
    and takes away every arc at which a path would still hold u right before v. What a token shows to its neighbours at
    a given rank are the parts at its edges, so the arcs taken away are kept by those parts instead of one by one.
    """

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]], special: dict[str, int]):
        known = labels | {i: s.encode() for s, i in special.items()}
        self.labels, self.special = pa.array([known.get(i, b"") for i in range(max(known) + 1)], pa.large_binary()), special
        self.rank = {u << 32 | v: r for r, (u, v, _) in enumerate(merges)}
        # The part at each token's left and right edge, and the rank at which it went up in the token; -1 for single bytes.
        self.left, self.right, self.made = (array("i", [-1]) * len(self.labels) for _ in range(3))
        self.arcs: dict[int, bool] = {}
        reached = {t: len(b) == 1 for t, b in labels.items()}
        for r, (u, v, t) in enumerate(merges):
            reached[t] = reached[u] and reached[v] and self._merged_at(u, v) == r
            self.left[t], self.right[t], self.made[t] = u, v, r
        self.ids = {b: t for t, b in labels.items() if reached[t]}
        self.longest: dict[bytes, int] = {}  # of the tokens that begin with these four bytes
        for b in self.ids:
            if len(b) > 3:
                self.longest[b[:4]] = max(len(b), self.longest.get(b[:4], 0))
        self.size, self.shorter = (array("i", [-1]) * len(self.labels) for _ in range(2))
        for b, t in self.ids.items():
            self.size[t] = len(b)
            self.shorter[t] = self._longest_at(b[:-1], 0) if len(b) > 1 else -1

    def _edge(self, parts: array, t: int) -> list[tuple[int, int]]:
        """The token and the parts within parts at one of its edges, each with the rank at which it goes up in a larger part."""
        found, until = [], len(self.rank)
        while t >= 0:
            found.append((t, until))
            t, until = parts[t], self.made[t]
        return found

    def _merged_at(self, s: int, t: int) -> int | None:
        """The rank of the first merge across the border between s and t, if any."""
        after = self._edge(self.left, t)
        found = [r for u, up in self._edge(self.right, s) for v, until in after
                 if (r := self.rank.get(u << 32 | v)) is not None and r < up and r <= until]
        return min(found, default=None)

    def _longest_at(self, word: bytes, start: int) -> int:
        """The longest token that the word goes on with."""
        for end in range(min(len(word), start + self.longest.get(word[start:start + 4], 3)), start, -1):
            if (t := self.ids.get(word[start:end])) is not None:
                return t
        return -1

    def follows(self, s: int, t: int) -> bool:
        """Whether an arc leads from state s to state t."""
        arc = self.arcs.get(s << 32 | t)
        if arc is None:
            if len(self.arcs) > 250_000:  # a table of what has been asked for, dropped when large
                self.arcs.clear()
            arc = self.arcs[s << 32 | t] = self._merged_at(s, t) is None
        return arc

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """The one path through the automaton whose labels spell the word."""
        if (whole := self.ids.get(word)) is not None:
            return (whole,)
        # Longest tokens first. A prefix has one path only, so a place that no token leads on from is not tried again.
        size, shorter = self.size, self.shorter
        path, dead, start, t = [], set(), 0, self._longest_at(word, 0)
        while start < len(word):
            while t >= 0 and (start + size[t] in dead or path and not self.follows(path[-1], t)):
                t = shorter[t]
            if t >= 0:
                path.append(t)
                start += size[t]
                t = self._longest_at(word, start)
            else:
                dead.add(start)
                t = path.pop()
                start -= size[t]
                t = shorter[t]
        return tuple(path)

    def decode(self, tokens: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts whose tokens follow one another, text i's from ends[i] to ends[i + 1]."""
        spelled = self.labels.take(pa.array(tokens))
        offsets = np.frombuffer(spelled.buffers()[1], np.int64)[ends]
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(offsets), spelled.buffers()[2]])
        return texts.cast(pa.string())


#: A word always begins at a space before a visible character, so a text can be cut there and each piece split alone.
_CUT = re.compile(r" (?=\S)")
_BLANKS = re.compile(r" \s")


def pieces(text: str) -> list[str]:
    """The text cut at such spaces, which are left out: all pieces but the first follow one."""
    return _CUT.split(text) if _BLANKS.search(text) else text.split(" ")


class Known(dict):
    """Results of a function for short strings met before; emptied when it holds `most`."""

    def __init__(self, function, most: int = 1_000_000):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, text: str):
        found = self.function(text)
        if len(text) < 64:
            if len(self) >= self.most:
                self.clear()
            self[text] = found
        return found


def piecewise(function, most: int = 1_000_000) -> tuple[Known, Known]:
    """A function of the list of words of a text, remembered for pieces at its start and for those after a space."""
    return Known(lambda piece: function(WORD.findall(piece)), most), Known(lambda piece: function(WORD.findall(" " + piece)), most)


def load_automaton(path: str) -> TokenAutomaton:
    """Compile the merges of a byte-level BPE tokenizer file (tokenizers library, JSON)."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, letters = spec["model"], byte_letters()
    if spec.get("normalizer") or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError(f"{path}: only byte-level BPE without normalizer and prefix space is supported")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        raise ValueError(f"{path}: added tokens that strip or need word borders are not supported")
    vocabulary = {k: i for k, i in model["vocab"].items() if k not in special}
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    return TokenAutomaton({i: bytes(letters[c] for c in k) for k, i in vocabulary.items()},
                          [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs], special)


def encode_texts(docs: DataFrame, tokenizer_file: str, text_col: str = "text", tokens_col: str = "token_ids",
                 decoded_col: str | None = None) -> DataFrame:
    """All rows and columns of docs with the text's token ids and, if asked for, the text decoded from them again.

    Special tokens written out in a text get their own ids. A null text encodes as an empty one. Columns of docs that
    have the new columns' names are replaced.
    """
    automaton = load_automaton(tokenizer_file)
    shared = Shared(docs.sparkSession, automaton)
    docs = docs.drop(tokens_col, *([decoded_col] if decoded_col else []))
    special = regex.compile("(" + "|".join(map(regex.escape, automaton.special)) + ")") if automaton.special else None

    def encode(batches):
        automaton = shared.load()
        # Token ids are kept as the bytes of 32-bit numbers, which take a fraction of the memory of Python's own.
        words = Known(lambda word: array("i", automaton.encode_word(word.encode())).tobytes(), REMEMBERED)
        first, later = piecewise(lambda found: b"".join(map(words.__getitem__, found)), REMEMBERED)

        def tokens_of(text: str) -> bytes:
            ids = []
            for i, part in enumerate(special.split(text) if special else [text]):
                if i % 2:
                    ids.append(array("i", [automaton.special[part]]).tobytes())
                else:
                    start, *rest = pieces(part)
                    ids.append(first[start])
                    ids.extend(map(later.__getitem__, rest))
            return b"".join(ids)

        for part in slices(batches, text_col):
            ids = [tokens_of(t or "") for t in part[text_col].to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            flat = np.frombuffer(b"".join(ids), np.int32)
            columns = [*part.columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))]
            if decoded_col:
                columns.append(automaton.decode(flat, ends))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [*docs.columns, tokens_col, *([decoded_col] if decoded_col else [])]
    added = f"`{tokens_col}` array<int>" + (f", `{decoded_col}` string" if decoded_col else "")
    return docs.mapInArrow(encode, with_columns(docs, added))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the number of tokens and digests of the token ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = encode_texts(docs, path, decoded_col="decoded")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
