"""Joins documents whose sets of word shingles are nearly equal, without comparing all pairs."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import words as w
from clinicflow.llm.components import components
from clinicflow.llm.store import SortedStore, Temporary, write_store, written

#: Bits of a shingle's hash by which its documents are counted.
COUNTED_BITS = 40
#: Shingles with hashes below this are counted first: they fill the prefixes of nearly all documents.
FIRST_ZONE = np.uint64(int(0.4 * 2**64))


def shingle_sets(texts: pa.Array, n: int = 5) -> list[np.ndarray]:
    """Each text's set of n-word shingles, as ascending hashes; a shorter text is one shingle, one without words none."""
    words = w.split(texts, _SPLITTER)
    at, h = w.windows(words, n)
    cuts = np.searchsorted(at, words.first)
    sets = [np.unique(h[a:b]) for a, b in zip(cuts, cuts[1:])]
    for i in np.flatnonzero((np.diff(words.first) > 0) & (np.diff(cuts) == 0)):
        own = words.hash[words.first[i]:words.first[i + 1]]
        sets[i] = w.mix(np.array([sum(int(x) * (2 * j + 3) ** 5 for j, x in enumerate(own)) + len(own) & (1 << 64) - 1], np.uint64))
    return sets


_SPLITTER = w.spaced(lower=True)
_SHIFT = np.uint64(64 - COUNTED_BITS)


def counted(tokens: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([(tokens >> _SHIFT).view(np.int64)], ["key"])


def signatures(tokens: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two sets share at least one if their similarity reaches percent / 100; and for each key, how many of
    the set's tokens another set surely lacks if this is the first key that both share.

    Tokens stand in one order for all sets: rare ones first, then frequent ones, each by hash. A partner may lack `lost`
    of a set's tokens. If there are more rare tokens than that, the first lost + 1 are keys by themselves: a partner has
    at least one, and among its own keys. Else all rare tokens are keys, and the prefix is extended by frequent tokens,
    which fall into bins; within a bin only pairs are keys. A partner must lack all but one token of each bin to share no
    pair, so the prefix ends where that takes more than `lost` tokens. Bins depend on the size of the set, and a set has
    keys for the sizes of all its possible partners.

    Sets that first meet at a key share no rare token before it, and at most one frequent token of each bin.
    """
    n = len(tokens)
    lost = n - -(-percent * n // 100)
    if 100 * n // percent == n:  # a larger set is too large and a smaller one too small: only an equal set would do
        return tokens[:0], np.zeros(0, np.int64)
    rare = tokens[~frequent]
    if len(rare) > lost:
        return rare[:lost + 1], np.arange(lost + 1)
    keys, lacking, common = [rare], [np.arange(len(rare))], tokens[frequent]
    for level in range((-(-percent * n // 100)).bit_length(), (100 * n // percent).bit_length() + 1):
        bins = (common >> np.uint64(7)) % np.uint64(max(1, (1 << level - 1) // 4))
        again = np.zeros(len(common), bool)  # tokens that are not the first of their bin
        again[np.setdiff1d(np.arange(len(common)), np.unique(bins, return_index=True)[1])] = True
        again = np.cumsum(again)
        end = int(np.searchsorted(again, lost + 1 - len(rare))) + 1
        bins = bins[:end]
        order = np.argsort(bins, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(bins[order])) + 1):
            if len(group) > 1:
                x, y = np.array(list(combinations(group.tolist(), 2))).T
                keys.append(w.mix(common[x] * np.uint64(3) + w.mix(common[y] + np.uint64(level))))
                lacking.append(len(rare) + again[y] - 1)
    return np.concatenate(keys), np.concatenate(lacking)


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80,
                 frequent: int = 64) -> DataFrame:
    """Per document, n_shingles and component_id.

    Documents are linked if the Jaccard index of their sets of shingles, of `shingle` words in lower case (A-Z), is at
    least percent / 100; component_id is the smallest id reachable by links. Documents without words have no links.
    Documents with equal sets are one class, and only one of each is compared further. Large groups of near copies are
    found first, by comparing the documents that share one of their lowest hashes with the first of them alone; after
    that only documents of different groups are compared. Shingles in more than `frequent` classes count as frequent: this bounds how
    many documents meet at one key, but not what is found. Rows without an id are left out; equal ids count as one
    document, of which one text counts.
    """
    steps = Temporary()
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")

    def measure(batches):
        for part in w.slices(batches, "text"):
            sets = shingle_sets(part["text"], shingle)
            sums = [(int(s.sum()), int(w.mix(s + np.uint64(1)).sum())) for s in sets]
            x, y = np.array(sums, np.uint64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([part["id"], pa.array([len(s) for s in sets], pa.int64()),
                                              pa.array(x.view(np.int64)), pa.array(y.view(np.int64))], ["id", "n", "x", "y"])

    sizes = written(docs.mapInArrow(measure, "id long, n long, x long, y long").groupBy("id").agg(F.min_by(F.struct("n", "x", "y"), F.struct("n", "x", "y")).alias("s"))
                    .select("id", "s.*"), "sizes", steps)
    classes = sizes.where("n > 0").groupBy("n", "x", "y").agg(F.min("id").alias("first"))
    members = written(sizes.join(classes, ["n", "x", "y"], "left").select("id", "n", F.coalesce("first", "id").alias("first")), "members")
    copies = write_store(members.where("id != first").select(F.col("id").alias("key")), temporary=steps)

    def of_classes(batches):
        """The ids and sets of one document of each class."""
        for part in w.slices(batches, "text"):
            part = part.filter(pa.array(~copies.find(part["id"].to_numpy())[0]))
            if part.num_rows:
                yield part["id"].to_numpy(), shingle_sets(part["text"], shingle)

    # Only documents with too few rare shingles in the first zone have keys from beyond it, so only they count there.
    def count_first(batches):
        for _, sets in of_classes(batches):
            yield counted(np.concatenate([s[:np.searchsorted(s, FIRST_ZONE)] for s in sets]))

    def count_rest(batches):
        for _, sets in of_classes(batches):
            ends = [int(np.searchsorted(s, FIRST_ZONE)) for s in sets]
            often = np.split(in_first.find(np.concatenate([s[:e] for s, e in zip(sets, ends)]) >> _SHIFT)[0], np.cumsum(ends)[:-1])
            yield counted(np.concatenate([s[e if e - x.sum() <= len(s) - -(-percent * len(s) // 100) else len(s):]
                                          for s, e, x in zip(sets, ends, often)]))

    def common(count) -> SortedStore:
        return write_store(docs.mapInArrow(count, "key long").groupBy("key").count().where(F.col("count") > frequent).select("key"), temporary=steps)

    in_first = common(count_first)
    in_rest = common(count_rest)

    def lowest(batches):
        for ids, sets in of_classes(batches):
            keys = [s[:3] for s in sets]
            yield pa.RecordBatch.from_arrays([np.concatenate(keys).view(np.int64), np.repeat(ids, [len(k) for k in keys])], ["key", "id"])

    low = written(docs.mapInArrow(lowest, "key long, id long"), "lowest", steps)
    near_first = low.join(low.groupBy("key").agg(F.min("id").alias("a")), "key").where("a < id").select("a", F.col("id").alias("b")).distinct()
    links = _verified(docs, near_first, shingle, percent)
    groups = write_store(components(links).select(F.col("id").alias("key"), "component"), {"component": "<i8"}, temporary=steps)

    def sign(batches):
        for ids, sets in of_classes(batches):
            flat = np.concatenate(sets) >> _SHIFT
            flat = in_first.find(flat)[0] | in_rest.find(flat)[0]
            ends = np.cumsum([len(s) for s in sets])
            keys, lacking = zip(*(signatures(s, flat[e - len(s):e], percent) for s, e in zip(sets, ends)))
            lengths = [len(k) for k in keys]
            grouped, group = groups.find(ids, "component")
            yield pa.RecordBatch.from_arrays([np.concatenate(keys).view(np.int64), np.repeat(ids, lengths), np.repeat(np.where(grouped, group, ids), lengths),
                                              np.repeat([len(s) for s in sets], lengths).astype(np.int32), np.concatenate(lacking).astype(np.int32)],
                                             ["key", "id", "of", "n", "lacking"])

    signed = docs.mapInArrow(sign, "key long, id long, of long, n int, lacking int")
    # What the two sets lack of each other bounds their similarity. That rules out most sets which a common passage brings
    # together; similar ones pass at the first key that they share.
    near = F.expr(f"l.key = r.key and l.of < r.of and 100 * l.n >= {percent} * r.n and 100 * r.n >= {percent} * l.n "
                  f"and {100 + percent} * (l.lacking + r.lacking) <= {100 - percent} * (l.n + r.n)")
    pairs = signed.alias("l").join(signed.alias("r"), near).select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).distinct()
    links = links.union(_verified(docs, pairs, shingle, percent))
    found = members.join(components(links).withColumnRenamed("id", "first"), "first", "left")
    steps.remove()
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))


def _verified(docs: DataFrame, pairs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar enough."""
    steps = Temporary()
    pairs = written(pairs, "pairs", steps)
    wanted = write_store(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), temporary=steps)

    def keep_sets(batches):
        for part in w.slices(batches, "text"):
            part = part.filter(pa.array(wanted.find(part["id"].to_numpy())[0]))
            if part.num_rows:
                yield pa.RecordBatch.from_arrays([part["id"], pa.array([s.tobytes() for s in shingle_sets(part["text"], shingle)], pa.binary())], ["key", "tokens"])

    sets = write_store(docs.mapInArrow(keep_sets, "key long, tokens binary"), lists={"tokens": "<u8"}, temporary=steps)
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = written(pairs.repartition(tasks, "a", "b").mapInArrow(_verifier(sets, percent), "a long, b long"), "links")
    steps.remove()
    return links


def _verifier(sets: SortedStore, percent: int):
    def verify(batches):
        for batch in batches:
            a, b = (batch[c].to_numpy() for c in ("a", "b"))
            good = np.zeros(len(a), bool)
            for start in range(0, len(a), 1000):
                here = slice(start, start + 1000)
                for i, (x, y) in enumerate(zip(sets.lists(a[here], "tokens"), sets.lists(b[here], "tokens"))):
                    shared = len(x) + len(y) - len(np.union1d(x, y))
                    good[start + i] = 100 * shared >= percent * (len(x) + len(y) - shared)
            yield batch.filter(pa.array(good))

    return verify


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles or more."""
    return join_similar(spark.read.parquet(f"{sf_dir}/documents.parquet"))
