"""The table that a stream keeps current: plain Parquet, split by key into a fixed number of buckets.

A micro-batch rewrites the buckets of the keys it changed and leaves the others as they are. The new files become the
table's state when a small file that names every bucket's folder is written last, so a reader sees all of a batch or
nothing of it, and a batch that runs again after a stop gives the same table. The last few versions stay readable.
"""

from __future__ import annotations

import json
from collections import deque
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinicflow.sources.snapshots import list_names, read_text, remove_own, stamp, write_text

BUCKET = "_bucket"
KEPT_VERSIONS = 5


def replace_by_key(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """``old`` without the keys that ``new`` holds, and all of ``new`` (NULL keys match each other)."""
    changed = new.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys])
    return old.join(changed, same, "left_anti").unionByName(new)


class BucketedTarget:
    """``keys`` decide a row's bucket. Choose ``buckets`` so that each stays within a few hundred MB; an existing table
    keeps the number it was made with."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: StructType, buckets: int = 16):
        self.spark, self.path, self.keys, self.schema = spark, path.rstrip("/"), keys, schema
        self.n_buckets, self._state_file = buckets, None
        self._own: set[str] = set()  # what this object wrote and has not removed
        self._superseded: deque[list[str]] = deque()

    def _state(self) -> dict:
        names = list_names(self.spark, f"{self.path}/_state")
        return json.loads(read_text(self.spark, f"{self.path}/_state/{names[-1]}")) if names else \
            {"n_buckets": self.n_buckets, "folders": {}}

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def current(self) -> DataFrame:
        """All rows as of the last complete micro-batch."""
        return self._read(sorted(self._state()["folders"].values()))

    def merge(self, batch: DataFrame, combine=None) -> None:
        """Bring the buckets of the batch's keys up to date.

        ``combine(old, new)`` gives the rows of those buckets from their stored rows and the batch; by default the
        batch's rows replace the stored ones of the same keys.
        """
        state = self._state()
        folder = f"{self.path}/data/{stamp()}"
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(state["n_buckets"])).cast("int")
        # The batch is computed once, in the stream's own session; the rest runs with adaptive execution.
        batch.write.parquet(f"{folder}/batch")
        new = self.spark.read.schema(batch.schema).parquet(f"{folder}/batch")
        changed = [str(r[0]) for r in new.select(bucket).distinct().collect()]  # at most n_buckets numbers
        if not changed:
            return
        old = self._read([state["folders"][b] for b in changed if b in state["folders"]])
        rows = combine(old, new) if combine else replace_by_key(old, new.select(*self.schema.names), self.keys)
        # Rebalancing keeps the files of a bucket few, yet splits one that a hot key makes large.
        (rows.select(*self.schema.names, bucket.alias(BUCKET)).hint("rebalance", BUCKET)
         .write.partitionBy(BUCKET).parquet(f"{folder}/rows"))
        replaced = [state["folders"][b] for b in changed if b in state["folders"]] + [self._state_file or ""]
        state["folders"] |= {b: f"{folder}/rows/{BUCKET}={b}" for b in changed}
        self._state_file = f"{self.path}/_state/{stamp()}"
        write_text(self.spark, self._state_file, json.dumps(state))
        remove_own(self.spark, f"{folder}/batch")
        self._own |= {self._state_file, *(state["folders"][b] for b in changed)}
        self._superseded.append(replaced)
        if len(self._superseded) > KEPT_VERSIONS:  # files of earlier runs stay
            for path in self._own.intersection(self._superseded.popleft()):
                remove_own(self.spark, path)
                self._own.discard(path)
