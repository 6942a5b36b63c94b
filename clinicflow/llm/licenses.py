"""Finds licence notices in texts by how much a licence's wording helps to compress them."""

from __future__ import annotations

import re
from difflib import SequenceMatcher
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.words import alphanumeric, covered, slices, split, windows, with_columns

#: Notices as the licences ask for them, and the words that a notice must hold to mean this licence and version.
TEMPLATES = {
    "MIT": ("Released under the MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files, to deal in the Software without restriction", "mit"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
                   "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", "apache 2.0"),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2. This program is free software; you can redistribute "
                "it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", "gnu general 2"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3. This program is free software: you can redistribute "
                "it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", "gnu general 3"),
    "LGPL-3.0": ("This library is licensed under the GNU Lesser General Public License, version 3, as published by the Free Software "
                 "Foundation", "gnu lesser 3"),
    "AGPL-3.0": ("This program is licensed under the GNU Affero General Public License, version 3, as published by the Free Software "
                 "Foundation", "gnu affero 3"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla 2.0"),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License. Redistribution and use in source and binary forms, with or without "
                     "modification, are permitted", "bsd 3"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0. This work is licensed under a Creative Commons Attribution 4.0 International License", "by 4.0"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0. This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                     "International License", "by sa 4.0"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0. This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                     "International License", "by nc 4.0"),
    "CC0-1.0": ("Released under CC0 1.0. The person who associated a work with this deed has dedicated the work to the public domain", "cc0 1.0"),
}
#: Long names of conditions, which notices use in place of the short ones.
SYNONYMS = {"attribution": "by", "sharealike": "sa", "noncommercial": "nc", "v2": "2", "v3": "3", "gpl": "gnu general", "gplv2": "gnu general 2", "gplv3": "gnu general 3"}
SIGNS = ("licen", "permission is hereby", "public domain", "cc by", "cc0", "creative commons")
#: Words that a part of a whole licence text must hold, where other versions or variants have much the same text.
VERSIONS = {"Apache-2.0": "apache 2.0", "GPL-2.0": "gnu general 2", "GPL-3.0": "gnu general 3", "LGPL-3.0": "gnu lesser 3", "MPL-2.0": "mozilla 2.0",
            "CC-BY-SA-4.0": "by sa 4.0", "CC0-1.0": "cc0 1.0", "BSD-3-Clause": "endorse"}
#: So many words in a row that a licence text holds too make their lines worth a look.
SHARED_WORDS = 6
_SPLITTER = alphanumeric()
WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")


def wording(text: str) -> list[str]:
    return " ".join(SYNONYMS.get(x, x) for x in WORD.findall(text.lower())).split()


def whole_texts() -> dict[str, str]:
    """The licence texts that come with this package."""
    return {p.stem: p.read_text("utf-8") for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}


def _primed(text: str) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=19, dict_data=zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))


class LicenseScanner:
    """Compressors with each template and each whole licence text as dictionary, and the words that tell them apart."""

    def __init__(self, templates: dict[str, tuple[str, str]], texts: dict[str, str], least_gain: float = 0.15, least_text_gain: float = 0.5):
        self.texts = {k: _primed(" ".join(wording(text))) for k, text in texts.items()}
        self.known = np.unique(windows(split(pa.array([*texts.values()], pa.string()), _SPLITTER), SHARED_WORDS)[1])
        self.least_text_gain = least_text_gain
        self.words = {k: wording(text) for k, (text, _) in templates.items()}
        self.telling = {k: frozenset(marks.split()) for k, (_, marks) in templates.items()}
        self.all_telling = frozenset().union(*self.telling.values())
        self.vocabulary = frozenset(x for words in self.words.values() for x in words)
        self.plain = zstandard.ZstdCompressor(level=19)
        self.primed = {k: _primed(text.lower()) for k, (text, _) in templates.items()}
        self.least_gain = least_gain

    def shared_lines(self, texts: pa.Array) -> dict[int, set[int]]:
        """For each text that has some, the lines with words in a row that a whole licence text holds too."""
        words = split(texts, _SPLITTER)
        at, h = windows(words, SHARED_WORDS)
        if not len(at) or not len(self.known):
            return {}
        at = at[self.known[np.minimum(np.searchsorted(self.known, h), len(self.known) - 1)] == h]
        word = np.flatnonzero(covered(at, at + SHARED_WORDS, len(words.hash)))
        text, breaks = words.text_of()[word], np.flatnonzero(words.data == 10)
        line = np.searchsorted(breaks, words.start[word]) - np.searchsorted(breaks, words.offset[text])
        out: dict[int, set[int]] = {}
        for t, n in zip(text.tolist(), line.tolist()):
            out.setdefault(t, set()).add(n)
        return out

    def blocks(self, text: str, shared: set[int]):
        """Lines with a sign of a licence or words shared with one, joined with neighbours that speak its language:
        (first line, last line, block)."""
        lines, end = text.split("\n"), -1
        for i, line in enumerate(lines):
            if i <= end or i not in shared and not any(s in line.lower() for s in SIGNS):
                continue
            start, stop = i, i + 1
            while start - 1 > end and self._legal(lines[start - 1]):
                start -= 1
            while stop < len(lines):
                after = stop
                while after < len(lines) and after not in shared and len(wording(lines[after])) < SHARED_WORDS:
                    after += 1  # blank lines and headings between parts of a licence text
                if after in shared:
                    stop = after + 1
                elif self._legal(lines[stop]):
                    stop += 1
                else:
                    break
            end = stop - 1
            yield start, end, "\n".join(lines[start:stop])

    def _legal(self, line: str) -> bool:
        words = wording(line)
        return len(words) > 2 and sum(x in self.vocabulary for x in words) >= 0.7 * len(words)

    def part_of_text(self, block: str) -> tuple[str, float, list[str]] | None:
        """The licence whose whole text shrinks the block most, if by enough, and the share saved."""
        own = wording(block)
        data = " ".join(own).encode()
        size = len(self.plain.compress(data))
        for gain, name in sorted(((1 - len(c.compress(data)) / size, k) for k, c in self.texts.items()), reverse=True):
            if gain < self.least_text_gain or len(own) < 2 * SHARED_WORDS:
                return None
            if set(VERSIONS.get(name, "").split()) <= set(own):
                return name, gain, []
        return None

    def identify(self, block: str) -> tuple[str, float, list[str]] | None:
        """The licence whose template shrinks the block most among those whose telling words all stand in it, with no
        other telling number or name: its name, the share saved, and the words that differ from the template."""
        data, own = block.lower().encode(), wording(block)
        size = len(self.plain.compress(data))
        ranked = sorted(((1 - len(c.compress(data)) / size, k) for k, c in self.primed.items()), reverse=True)
        for gain, name in ranked:
            if gain < self.least_gain:
                return None
            template = self.words[name]
            changes = SequenceMatcher(None, template, own, autojunk=False).get_opcodes()
            extra = [x for tag, _, _, a, b in changes if tag != "equal" for x in own[a:b]]
            strange = {x for x in extra if x in self.all_telling or re.fullmatch(r"[0-9]+(\.[0-9]+)+", x)} - set(template)
            if self.telling[name] <= set(own) and not strange:
                return name, gain, extra
        return None


def find_licenses(docs: DataFrame, text_col: str = "text", templates: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """All rows of docs with `licenses`: the notices found, in order, as (license, first_line, last_line, gain, other_words).

    A block with signs of a licence that no template explains is listed with a null license, so that someone can look at
    it. A null or empty text has none. A column licenses is replaced.
    """
    docs = docs.drop("licenses")
    names, texts, templates = [*docs.columns, "licenses"], {} if templates else whole_texts(), templates or TEMPLATES
    item = pa.struct([("license", pa.string()), ("first_line", pa.int32()), ("last_line", pa.int32()), ("gain", pa.float64()), ("other_words", pa.list_(pa.string()))])

    def scan(batches):
        scanner = LicenseScanner(templates, texts)
        for part in slices(batches, text_col):
            found, shared = [], scanner.shared_lines(part[text_col])
            for i, text in enumerate(part[text_col].to_pylist()):
                low = (text or "").lower()
                rows = []
                if i in shared or any(s in low for s in SIGNS):
                    for a, b, block in scanner.blocks(text, shared.get(i, set())):
                        whole = scanner.part_of_text(block) if not shared.get(i, set()).isdisjoint(range(a, b + 1)) else None
                        name, gain, other = scanner.identify(block) or whole or (None, 0.0, [])
                        if name is None and not any(s in block.lower() for s in SIGNS):
                            continue  # ordinary words that a licence uses too
                        rows.append({"license": name, "first_line": a, "last_line": b, "gain": gain, "other_words": other})
                found.append(rows)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.list_(item))], names)

    return docs.mapInArrow(scan, with_columns(
        docs, "licenses array<struct<license:string,first_line:int,last_line:int,gain:double,other_words:array<string>>>"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices of every document."""
    found = find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", F.expr("array_sort(array_distinct(filter(licenses.license, x -> x is not null)))").alias("license_ids"), "licenses")
