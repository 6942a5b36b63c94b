"""Versioned snapshots: write every table of a run, then publish a manifest last.

Parquet files cannot be updated in place, so a job writes the next state of each
table under a new version folder and only then writes a new manifest file naming that
version (the newest manifest is the current one; none is ever overwritten). Readers follow the manifest, so they never see a half-written run, and no
job overwrites a path that a running plan reads.
"""

from __future__ import annotations

import json
import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Physical layout per table: creneaux is laid out by date so date filters prune folders, and sorted
# by doctor inside each file so Parquet statistics skip row groups on doctor filters.
PARTITION_COLUMNS = {"creneaux": ["date_creneau"]}
SORT_COLUMNS = {"creneaux": ["medecin_id", "heure_debut"]}


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def stamp() -> str:
    """A name part that sorts in creation order and never repeats."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file once through the Hadoop file system (any shared store).

    The text goes to a temporary name first and is renamed into place, so readers see the whole
    file or nothing. An existing file is never replaced: writers pick fresh names instead.
    """
    fs, jpath = _hadoop_fs(spark, path)
    if fs.exists(jpath):
        raise FileExistsError(path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, jpath):
        raise FileExistsError(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files directly under ``folder`` (empty when it does not exist), temporaries excluded."""
    fs, jpath = _hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath)
                  if not st.getPath().getName().endswith(".tmp"))


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return fs.exists(jpath)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the calling run has written itself."""
    fs, jpath = _hadoop_fs(spark, path)
    fs.delete(jpath, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def write_manifest(spark: SparkSession, root: str, manifest: dict) -> None:
    """Publish a manifest as a new file under ``root/_manifests``; the newest one is current."""
    write_text(spark, f"{root.rstrip('/')}/_manifests/{stamp()}.json", json.dumps(manifest, sort_keys=True))


def write_table(df: DataFrame, path: str, table: str | None = None, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at a new ``path``.

    A partitioned layout is range-partitioned on the partition and sort columns first, so each task
    writes a few contiguous folders instead of every task writing a small file into every folder, and
    a folder with many rows is written by several tasks.
    """
    parts = partition_by if partition_by is not None else PARTITION_COLUMNS.get(table or "", [])
    if parts:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        order = [*parts, *SORT_COLUMNS.get(table or "", [])]
        df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        df.write.mode("errorifexists").partitionBy(*parts).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)


def publish_snapshot(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                     extra: dict | None = None, changes: frozenset[str] = frozenset()) -> dict:
    """Write ``tables`` as a new version under ``root`` and publish its manifest.

    The manifest's ``current`` names where each table's rows are now: the path of its last full
    version (None: the original export) and those of the changed rows published since. It carries
    over the tables that this run does not write, and the highest ids ever used (``max_user_id``,
    ``max_slot_id``). ``changes`` names the tables that hold changed rows only.

    Returns the manifest. Nothing is visible to readers of the manifest until every
    table is written; a failed run leaves an unpublished version folder behind.
    """
    version = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    vroot = f"{root.rstrip('/')}/v={version}"
    for name, df in tables.items():
        write_table(df, f"{vroot}/{name}.parquet", name)
    previous = read_manifest(spark, root) or {}
    current = dict(previous.get("current", {}))
    for name in tables:
        path = f"{vroot}/{name}.parquet"
        base = current.get(name, {"path": None, "changes": []})
        current[name] = ({"path": base["path"], "changes": [*base["changes"], path]} if name in changes
                         else {"path": path, "changes": []})
    manifest = {"version": version, "path": vroot, "tables": sorted(tables), **(extra or {}), "current": current}
    for mark in ("max_user_id", "max_slot_id"):
        top = max(previous.get(mark, 0), manifest.get(mark, 0))
        if top:
            manifest[mark] = top
    write_manifest(spark, root, manifest)
    return manifest


def read_manifest(spark: SparkSession, root: str) -> dict | None:
    """The newest published manifest under ``root`` (None before the first publish)."""
    names = [n for n in list_names(spark, f"{root.rstrip('/')}/_manifests") if n.endswith(".json")]
    if not names:
        return None
    return json.loads(read_text(spark, f"{root.rstrip('/')}/_manifests/{names[-1]}"))


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read ``table`` from the version that the manifest under ``root`` names."""
    manifest = read_manifest(spark, root)
    if manifest is None:
        raise FileNotFoundError(f"no published snapshot under {root}")
    return spark.read.parquet(f"{manifest['path']}/{table}.parquet")
