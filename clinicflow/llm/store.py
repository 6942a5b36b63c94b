"""Sorted arrays of keys and values in a shared folder, written by Spark tasks and memory-mapped by workers.

Looking keys up this way costs neither a shuffle of the texts nor memory that grows with the table. The folder that
spark.checkpoint.dir names must therefore be reachable as a file path on every executor (a mounted shared disk).
"""

from __future__ import annotations

import os
import pickle
import shutil
import uuid
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path below spark.checkpoint.dir, as a plain file path."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    url = urlparse(base)
    if url.scheme not in ("", "file"):
        raise ValueError(f"{base}: the shared folder must be mounted as a file path (file:/...) on every executor")
    return os.path.join(unquote(url.path), f"{name}-{uuid.uuid4().hex}")


class Temporary:
    """The folders of tables and stores that are only steps on the way to a result, to be removed once that is written."""

    def __init__(self):
        self._made: list[str] = []

    def folder(self, spark: SparkSession, name: str) -> str:
        self._made.append(shared_folder(spark, name))
        return self._made[-1]

    def remove(self) -> None:
        while self._made:
            shutil.rmtree(self._made.pop(), ignore_errors=True)


class SortedStore:
    """Keys in ascending order over several files, each with one array per column; opened once per task.

    Lists are read when asked for, not mapped: tasks that look up many would come to hold whole files in memory.
    """

    def __init__(self, parts: list[tuple[int, int, str]], columns: dict[str, str]):
        self.parts, self.columns = sorted(parts), columns
        self.rows = sum(n for _, n, _ in parts)
        self._open: list[dict] | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": None}

    def _arrays(self) -> list[dict]:
        """Each file's arrays, and for list columns the open file."""
        if self._open is None:
            self._open = [{c: open(f"{path}.{c}", "rb") if f"{c}_end" in self.columns else np.memmap(f"{path}.{c}", dtype, "r")
                           for c, dtype in self.columns.items()} for _, _, path in self.parts]
        return self._open

    def lists(self, keys: np.ndarray, column: str) -> list[np.ndarray]:
        """The array that a list column holds for each key; all keys must be there."""
        _, end = self.find(keys, f"{column}_end")
        _, size = self.find(keys, f"{column}_size")
        if not len(keys):
            return []
        files, dtype = [f[column].fileno() for f in self._arrays()], np.dtype(self.columns[column])
        part = np.searchsorted([p[0] for p in self.parts], keys, "right") - 1
        return [np.frombuffer(os.pread(files[p], n * dtype.itemsize, (b - n) * dtype.itemsize), dtype)
                for p, b, n in zip(part.tolist(), end.tolist(), size.tolist())]

    def find(self, keys: np.ndarray, *columns: str) -> list[np.ndarray]:
        """For each key whether it is there, then the named columns' values (0 where it isn't)."""
        keys = keys.view(np.int64)
        there = np.zeros(len(keys), bool)
        out = [np.zeros(len(keys), self.columns[c]) for c in columns]
        if not self.parts or not len(keys):
            return [there, *out]
        order = np.argsort(keys)
        wanted = keys[order]
        cuts = [0, *np.searchsorted(wanted, [p[0] for p in self.parts[1:]]).tolist(), len(keys)]
        for arrays, a, b in zip(self._arrays(), cuts, cuts[1:]):
            if b > a:
                own = arrays["key"]
                at = np.minimum(np.searchsorted(own, wanted[a:b]), len(own) - 1)
                hit = own[at] == wanted[a:b]
                rows, at = order[a:b][hit], at[hit]
                there[rows] = True
                for c, values in zip(columns, out):
                    values[rows] = arrays[c][at]
        return [there, *out]


def write_store(rows: DataFrame, columns: dict[str, str] | None = None, lists: dict[str, str] | None = None,
                temporary: Temporary | None = None) -> SortedStore:
    """Write rows, one per value of their long column `key`, as a store; columns: the others' numpy types.

    lists: binary columns, each the bytes of an array of that numpy type, kept one after the other.

    Each task writes files under names of its own and reports them once complete, so that a task that runs again
    leaves nothing half-written in use. Only the list of files comes to the driver.
    """
    columns, lists = {"key": "<i8"} | (columns or {}), lists or {}
    kept = columns | lists | {f"{c}_{x}": "<i8" for c in lists for x in ("end", "size")}
    folder = (temporary.folder if temporary else shared_folder)(rows.sparkSession, "store")

    def write(batches):
        os.makedirs(folder, exist_ok=True)
        path, first, n = f"{folder}/{uuid.uuid4().hex}", None, 0
        files, total = {c: open(f"{path}.{c}", "wb") for c in kept}, dict.fromkeys(lists, 0)
        try:
            for batch in batches:
                if batch.num_rows:
                    first = batch["key"][0].as_py() if first is None else first
                    n += batch.num_rows
                    for c, dtype in columns.items():
                        files[c].write(batch[c].to_numpy(zero_copy_only=False).astype(dtype).tobytes())
                    for c, dtype in lists.items():
                        # Written straight from the batch: copies of long lists would fill the worker's memory.
                        values = batch[c].cast(pa.large_binary())
                        at = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
                        size = np.diff(at) // np.dtype(dtype).itemsize
                        end = np.cumsum(size) + total[c]
                        total[c] = int(end[-1])
                        if at[-1] > at[0]:
                            files[c].write(memoryview(values.buffers()[2])[at[0]:at[-1]])
                        files[f"{c}_end"].write(end.tobytes())
                        files[f"{c}_size"].write(size.tobytes())
        finally:
            for f in files.values():
                f.close()
        if n:
            yield pa.RecordBatch.from_pydict({"first": [first], "n": [n], "path": [path]})

    ordered = rows.select(*columns, *lists).repartitionByRange("key").sortWithinPartitions("key")
    parts = ordered.mapInArrow(write, "first long, n long, path string").collect()
    return SortedStore([tuple(p) for p in parts], kept)


def written(df: DataFrame, name: str, temporary: Temporary | None = None) -> DataFrame:
    """The same rows, written to the shared folder and read again: later steps neither repeat the work nor lose it."""
    path = (temporary.folder if temporary else shared_folder)(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Shared:
    """A value of checked size that every worker gets once, together with the code of its class."""

    def __init__(self, spark: SparkSession, value):
        self.sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def load(self):
        return pickle.loads(self.sent.value)
