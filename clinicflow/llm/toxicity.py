"""Toxicity scores from a lexicon learned from labelled documents, with misspelled terms and quotations recognised."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.store import Shared, write_store, written
from clinicflow.llm.words import slices, with_columns

WORD = re.compile(r"\w+")
#: Opening and closing quotation marks; the straight one does both.
QUOTES = {'"': '"', "“": "”", "„": "“”", "«": "»", "»": "«"}
LONGEST_TERM = 40


class LexiconAutomaton:
    """Levenshtein automata of all terms at once, intersected with the terms' trie and made deterministic on use.

    A state is the set of trie nodes that the letters so far can stand for, each with the edits spent on it (0 or 1).
    """

    def __init__(self, terms: list[str], shortest_fuzzy: int = 5):
        self.children: list[dict[str, int]] = [{}]
        self.term: dict[int, str] = {}
        self.fuzzy: set[int] = {0}  # nodes that lead to a term long enough to be misspelled
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
                if len(term) >= shortest_fuzzy:
                    self.fuzzy.add(node)
            self.term[node] = term
        self.letters = {c for term in terms for c in term}
        self.shortest_fuzzy = shortest_fuzzy
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.accepts: list[tuple[str, int] | None] = []
        self.dead = self._state(set())
        self.start = self._state({(0, 0)})

    def _state(self, nodes: set[tuple[int, int]]) -> int:
        nodes |= {(child, 1) for node, edits in nodes if not edits for child in self.children[node].values() if child in self.fuzzy}
        nodes = frozenset((n, e) for n, e in nodes if not e or (n, 0) not in nodes)
        if nodes not in self.states:
            self.states[nodes] = len(self.sets)
            self.sets.append(nodes)
            self.steps.append({})
            ends = [(e, self.term[n]) for n, e in nodes if n in self.term and (not e or len(self.term[n]) >= self.shortest_fuzzy)]
            self.accepts.append(min(ends)[::-1] if ends else None)
        return self.states[nodes]

    def _step(self, state: int, letter: str) -> int:
        out = set()
        for node, edits in self.sets[state]:
            if letter in self.children[node]:
                out.add((self.children[node][letter], edits))
            if not edits:
                out |= {(n, 1) for n in (node, *self.children[node].values()) if n in self.fuzzy}
        self.steps[state][letter] = found = self._state(out)
        return found

    def match(self, word: str) -> tuple[str, int] | None:
        """The term that word is, or misspells by one letter, and the number of edits."""
        state = self.start
        for letter in word:
            letter = letter if letter in self.letters else ""
            state = self.steps[state].get(letter, -1) if letter in self.steps[state] else self._step(state, letter)
            if state == self.dead:
                return None
        return self.accepts[state]


class ToxicityModel:
    """Weights of lexicon terms, as written and misspelled, and the score of a text without any."""

    def __init__(self, exact: dict[str, float], misspelled: dict[str, float], rest: float, quoted: float = 0.3):
        self.exact, self.misspelled, self.rest, self.quoted = exact, misspelled, rest, quoted

    def scorer(self):
        """A function of a text that gives its score and the terms found in it."""
        automaton, seen = LexiconAutomaton(sorted(self.exact)), {}

        def weight(word: str) -> float:
            if (known := seen.get(word)) is None:
                if len(seen) > 500_000:
                    seen.clear()
                found = automaton.match(word.lower()) if len(word) <= LONGEST_TERM + 1 else None
                known = 0.0 if not found else self.misspelled.get(found[0], 0.0) if found[1] else self.exact[found[0]]
                seen[word] = known
            return known

        def score(text: str) -> tuple[float, list[str]]:
            hits = {x for x in set(WORD.findall(text)) if weight(x)}
            if not hits:
                return self.rest, []
            clean = 1 - self.rest
            for m in WORD.finditer(text):
                if m[0] in hits:
                    clean *= 1 - weight(m[0]) * (self.quoted if is_quoted(text, m.start(), m.end()) else 1)
            return 1 - clean, sorted({x.lower() for x in hits})

        return score


def is_quoted(text: str, start: int, end: int, window: int = 120) -> bool:
    """Whether quotation marks enclose the word, within one line and the context window on either side."""
    before = text[max(0, start - window):start].rpartition("\n")[2]
    after = text[end:end + window].partition("\n")[0]
    for opening, closing in QUOTES.items():
        if opening == closing:
            if before.count(opening) % 2 and opening in after:
                return True
        elif (at := before.rfind(opening)) >= 0 and not any(c in before[at + 1:] for c in closing) and any(c in after for c in closing):
            return True
    return False


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_terms: int = 20_000, alone: float = 0.4) -> ToxicityModel:
    """Learn a lexicon from the documents that have a label (1 toxic, 0 not; other labels are ignored).

    A term must occur in toxic documents far more often than chance allows among so many words, and in different
    surroundings each time, so that copies of one toxic document don't make its harmless words toxic. The most frequent
    max_terms terms stay. Rows without an id or text are not used; of several labels for one id the highest counts.
    """
    labels = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    store = write_store(labels.groupBy(F.col(id_col).cast("long").alias("key")).agg(F.max(label_col).alias("toxic")), {"toxic": "i1"})

    def count(batches):
        for part in slices(batches, "text"):
            there, toxic = store.find(part["id"].to_numpy(zero_copy_only=False), "toxic")
            counts = defaultdict(lambda: [0, 0, 0])
            for text, bad in zip(part["text"].filter(pa.array(there)).to_pylist(), toxic[there].tolist()):
                words = WORD.findall(text.lower())
                if bad:
                    for word, before in dict(zip(words, ["", *words])).items():
                        own = counts[word]
                        own[0] += 1
                        own[2] |= 1 << sum(before.encode()) % 63
                else:
                    for word in set(words):
                        counts[word][1] += 1
            words = [x for x in counts if len(x) <= LONGEST_TERM]
            columns = zip(*map(counts.__getitem__, words)) if words else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(pa.array(c, pa.int64()) for c in columns)],
                                             ["word", "toxic", "clean", "around"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    words = written(texts.mapInArrow(count, "word string, toxic long, clean long, around long")
                    .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.expr("bit_or(around)").alias("around")), "words")
    shares = {r.toxic: r["count"] for r in labels.groupBy(F.col(label_col).alias("toxic")).count().collect()}
    share = max(shares.get(1, 0), 1) / max(sum(shares.values()), 2)
    if not shares.get(1):
        return ToxicityModel({}, {}, 0.01)
    needed = math.ceil(math.log(words.count() + 2) / -math.log(min(share, 0.5)))
    terms = (words.where((F.col("toxic") >= 9 * F.col("clean")) & (F.least("toxic", F.bit_count("around")) >= min(needed, 32)))
             .orderBy(F.desc("toxic"), "word").limit(max_terms).collect())
    # A toxic text mostly holds several terms, so that each owes only a part of its toxic texts to itself.
    exact = {r.word: (alone * r.toxic + share) / (alone * r.toxic + r.clean + 1) for r in terms}

    def near(batches):
        automaton = LexiconAutomaton(sorted(exact))
        for batch in batches:
            found = [(m[0], t, c) for x, t, c in zip(*(batch[n].to_pylist() for n in ("word", "toxic", "clean")))
                     if x not in exact and (m := automaton.match(x))]
            yield pa.RecordBatch.from_pylist([{"term": a, "toxic": t, "clean": c} for a, t, c in found], schema=wanted)

    # A misspelling is trusted unless ordinary words are that close to the term; two of them make a text toxic, not one.
    wanted = pa.schema([("term", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())])
    close = words.mapInArrow(near, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic"), F.sum("clean")).collect()
    misspelled = {term: 0.65 for term in exact} | {term: (alone * t + 0.65) / (alone * t + c + 1) for term, t, c in close}
    return ToxicityModel(exact, {t: p for t, p in misspelled.items() if p >= 0.6}, 0.01)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """All rows of docs with toxicity (0 to 1) and toxic_terms, the words that raised it, in lower case.

    Terms within quotation marks count for less than terms used. A null or empty text gets the score of a text without
    terms. Columns of docs that have the new names are replaced.
    """
    shared = Shared(docs.sparkSession, model)
    docs = docs.drop("toxicity", "toxic_terms")
    names = [*docs.columns, "toxicity", "toxic_terms"]

    def score(batches):
        scorer = shared.load().scorer()
        for part in slices(batches, text_col):
            found = [scorer(t or "") for t in part[text_col].to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array([s for s, _ in found], pa.float64()),
                                              pa.array([t for _, t in found], pa.list_(pa.string()))], names)

    return docs.mapInArrow(score, with_columns(docs, "toxicity double, toxic_terms array<string>"))


def trained_on(labels: DataFrame) -> DataFrame:
    """The labels to learn from: about two thirds of the documents, by a checksum of their id."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out from training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = train_toxicity(docs, trained_on(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return score_toxicity(docs, model).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "toxic_terms")
