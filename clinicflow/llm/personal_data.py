"""Finds e-mail and IP addresses, payment card and phone numbers, with labelling rules that are weighed against each other."""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.words import slices, with_columns

KINDS = ("email", "ip", "card", "phone")

#: What stands before the @ of an e-mail address, and the pattern of what follows.
LOCAL = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")

#: Patterns whose matches count as personal data whatever the votes, if they pass their check. None takes longer than in
#: proportion to the text: a run of digits is tried from its start alone.
STRICT = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}

#: Wider patterns for what people write to the same end. A match is a candidate that the votes decide on.
LOOSE = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+ ?(?:\[at\]|\(at\)) ?[A-Za-z0-9-]+(?:(?:\.| ?(?:\[dot\]|\(dot\)) ?)[A-Za-z0-9-]+)+", re.I),
    "ip": re.compile(r"(?<![0-9A-Fa-f:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}(?![0-9A-Fa-f:])"),
    "card": re.compile(r"(?<![0-9./])[0-9]{4}([./])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9./])"),
    "phone": re.compile(r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![\w-]|\.[0-9])"),
}

#: Signs without which neither pattern of a kind can match; checked first since most texts hold none.
NEEDS = {"email": re.compile(r"@|[\[(]at[\])]", re.I), "ip": re.compile(r"[0-9]\.[0-9]+\.|[0-9A-Fa-f]:[0-9A-Fa-f]+:"),
         "card": re.compile(r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]"), "phone": re.compile(r"\+[0-9]|[0-9]{3}\)? ?[-. ]?[0-9]{3}[-. ][0-9]{4}")}

#: Words near a value that name its kind.
CONTEXT = {
    "email": re.compile(r"\b(e-?mail|mail|contact|write|reach)\b", re.I),
    "ip": re.compile(r"\b(ip|address|host|server|client|login|from)\b", re.I),
    "card": re.compile(r"\b(card|visa|mastercard|amex|credit|debit|payment|pay)\b", re.I),
    "phone": re.compile(r"\b(phone|tel|telephone|mobile|cell|call|fax|text|sms)\b", re.I),
}
#: Gazetteers: common top-level domains, first digits of card schemes, and toll-free area codes, which belong to companies.
DOMAINS = frozenset("com org net edu gov mil int info biz io co us uk ca au nz ie de at ch fr be nl lu es pt it se no dk fi pl cz ru jp cn in br mx".split())
CARD_STARTS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35", "22", "23", "24", "25", "26", "27")
TOLL_FREE = frozenset("800 833 844 855 866 877 888".split())

LABELERS = ("check", "gazetteer", "context", "alone")


def luhn(digits: str) -> bool:
    values = [int(c) for c in digits[::-1]]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _passes(kind: str, value: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in value.split("."))) if "." in value else True
    digits = re.sub(r"[^0-9]", "", value)
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 10 <= len(digits) <= 15


def _votes(kind: str, text: str, start: int, end: int) -> tuple[int, ...]:
    """One vote of each labeler: 1 personal data, -1 not, 0 no opinion."""
    value = text[start:end]
    digits = re.sub(r"[^0-9]", "", value)
    if kind == "email":
        known = 1 if re.split(r"[^a-z0-9-]+", value.lower().rstrip("])"))[-1] in DOMAINS else -1
    elif kind == "ip":
        known = 0 if ":" in value else -1 if value.split(".")[0] in ("0", "127", "255") else 1
    elif kind == "card":
        known = 1 if digits.startswith(CARD_STARTS) else -1
    else:
        known = -1 if digits[-10:-7] in TOLL_FREE or digits[-10:-9] in ("0", "1") and not value.startswith("+") else 1
    near = 1 if CONTEXT[kind].search(text, max(0, start - 40), start) else 0
    alone = 1 if (not start or text[start - 1].isspace() or text[start - 1] in "(<:,;\"'") and (end == len(text) or not text[end].isalnum()) else -1
    return (1 if _passes(kind, value) else -1, known, near, alone)


def _addresses(text: str):
    """Spans of e-mail addresses, leftmost first and without overlap, found from each @ outwards."""
    free, at = 0, text.find("@")  # free: where the next address may begin
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        free = at + 1
        if start < at and (domain := DOMAIN.match(text, free)):
            free = domain.end()
            yield start, free
        at = text.find("@", free)


def find_spans(text: str):
    """Yield (kind, start, end, certain) for strict matches that pass their check and for candidates beside them."""
    for kind in KINDS:
        if not NEEDS[kind].search(text):
            continue
        found = _addresses(text) if kind == "email" else (m.span() for m in STRICT[kind].finditer(text))
        taken = [(a, b) for a, b in found if _passes(kind, text[a:b])]
        yield from ((kind, a, b, True) for a, b in taken)
        for m in LOOSE[kind].finditer(text):
            after = bisect_left(taken, (m.end(),))  # the last certain span before the end of this one
            if not after or taken[after - 1][1] <= m.start():
                yield kind, *m.span(), False


def estimate_reliability(counts: dict[tuple[int, tuple[int, ...]], int], rounds: int = 50) -> dict[tuple[int, tuple[int, ...]], float]:
    """Probability that a candidate is personal data, for each pattern of kind and votes, by expectation-maximisation.

    Labelers are taken to err independently. Each starts out as right in 8 of 10 votes; counts hold as much weight as
    their candidates. Works on the table of distinct patterns, whose size is fixed by the number of labelers.
    """
    if not counts:
        return {}
    patterns = sorted(counts)
    n = np.array([counts[p] for p in patterns], float)
    kinds, votes = np.array([k for k, _ in patterns]), np.array([v for _, v in patterns])
    right = np.full((2, votes.shape[1]), 0.8)  # of votes on true and on false candidates
    share = np.full(len(KINDS), 0.5)
    for _ in range(rounds):
        odds = np.log(share[kinds] / (1 - share[kinds]))
        odds = odds + np.where(votes > 0, np.log(right[0] / (1 - right[1])), 0).sum(1) + np.where(votes < 0, np.log((1 - right[0]) / right[1]), 0).sum(1)
        true = 1 / (1 + np.exp(-odds))
        for c, weight in enumerate((n * true, n * (1 - true))):
            agree, cast = votes == (1 if c == 0 else -1), votes != 0
            right[c] = np.clip(((weight[:, None] * agree).sum(0) + 8) / ((weight[:, None] * cast).sum(0) + 10), 0.05, 0.95)
        share = np.array([(n[kinds == k] @ true[kinds == k] + 1) / (n[kinds == k].sum() + 2) for k in range(len(KINDS))])
    return dict(zip(patterns, true.tolist()))


def _features(kind: int, votes: tuple[int, ...]) -> list[float]:
    return [float(kind == k) for k in range(len(KINDS))] + [float(v > 0) for v in votes] + [float(v < 0) for v in votes]


def train_classifier(truth: dict, counts: dict, steps: int = 400) -> np.ndarray:
    """Weights of a logistic span classifier fitted to the estimated probabilities, each pattern weighted by its count."""
    size = len(_features(0, (0,) * len(LABELERS)))
    if not truth:
        return np.zeros(size)
    x = np.array([_features(*p) for p in truth])
    y, n = np.array([truth[p] for p in truth]), np.array([counts[p] for p in truth], float)
    n /= n.sum()
    w = np.zeros(size)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        curve = (x.T * (n * p * (1 - p))) @ x + 1e-3 * np.eye(size)
        step = np.linalg.solve(curve, x.T @ (n * (p - y)) + 1e-3 * w)
        w -= step
        if np.abs(step).max() < 1e-9:
            break
    return w


def find_personal_data(docs: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """All rows of docs with `personal_data`: an array of (kind, start, end, certain) in order of start, then kind.

    Positions count characters, end exclusive. Certain spans match a strict pattern; the others are candidates that
    the trained classifier takes for personal data. A null or empty text has none. A column personal_data is replaced.
    The first pass over the texts counts how labelers vote, the second classifies.
    """
    docs = docs.drop("personal_data")

    def vote(batches):
        seen = Counter()
        for part in slices(batches, "text"):
            for text in part["text"].to_pylist():
                seen.update((KINDS.index(k), _votes(k, text, a, b)) for k, a, b, _ in find_spans(text or ""))
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in seen], pa.int32()), pa.array([list(v) for _, v in seen], pa.list_(pa.int32())),
                                              pa.array(list(seen.values()), pa.int64())], ["kind", "votes", "n"])

    votes = docs.select(F.col(text_col).alias("text")).mapInArrow(vote, "kind int, votes array<int>, n long")
    counts = {(r.kind, tuple(r.votes)): r.n for r in votes.groupBy("kind", "votes").agg(F.sum("n").alias("n")).collect()}
    weights = train_classifier(estimate_reliability(counts), counts)
    names = [*docs.columns, "personal_data"]
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("certain", pa.bool_())])

    def classify(batches):
        for part in slices(batches, text_col):
            found = []
            for text in part[text_col].to_pylist():
                spans = [(a, KINDS.index(k), b, sure) for k, a, b, sure in find_spans(text or "")
                         if sure or 1 / (1 + np.exp(-np.dot(weights, _features(KINDS.index(k), _votes(k, text, a, b))))) >= threshold]
                found.append([{"kind": KINDS[k], "start": a, "end": b, "certain": sure} for a, k, b, sure in sorted(spans)])
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.list_(item))], names)

    return docs.mapInArrow(classify, with_columns(docs, "personal_data array<struct<kind:string,start:long,end:long,certain:boolean>>"))


def _joined(condition: str) -> str:
    return f"array_join(transform(filter(personal_data, x -> {condition}), x -> concat_ws(':', x.kind, x.start, x.end)), ',')"


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the number of certain finds of each kind, a digest of them, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", *(F.expr(f"cast(size(filter(personal_data, x -> x.certain and x.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS),
                        F.sha2(F.expr(_joined("x.certain")), 256).alias("base_sha256"), F.expr(_joined("true")).alias("spans"))
