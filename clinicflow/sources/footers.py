"""Checks the schema of every Parquet file of a table, from the files' footers alone."""

from __future__ import annotations

import sys

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Tasks run this module's functions, also where the package is not installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NAMES = {pa.int64(): "bigint", pa.int32(): "int", pa.int8(): "tinyint", pa.string(): "string", pa.large_string(): "string",
          pa.bool_(): "boolean", pa.date32(): "date"}


def spark_type(dtype: pa.DataType) -> str:
    """The Spark name of a column type, for the types that tables declare; other types keep their own name."""
    if pa.types.is_timestamp(dtype):
        return "timestamp" if dtype.tz else "timestamp_ntz"
    if pa.types.is_decimal(dtype):
        return f"decimal({dtype.precision},{dtype.scale})"
    return _NAMES.get(dtype, str(dtype))


def file_problems(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """The files under ``path`` that don't hold exactly the declared columns with their types: file, problem.

    Columns that stand in the folder names of a partitioned layout need not be in the files. Tasks read the footers, some
    files each, through the file systems that Arrow opens (local or mounted disks, HDFS, S3, GCS).
    """
    want = {f.name: f.dataType.simpleString() for f in declared.fields}
    files = [(f,) for f in spark.read.schema(declared).parquet(path).inputFiles()]
    if not files:
        return spark.createDataFrame([], "file string, problem string")

    def problem(file: str) -> str | None:
        store, name = fs.FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
        try:
            with store.open_input_file(name) as f:
                found = {c.name: spark_type(c.type) for c in pq.read_schema(f)}
        except pa.ArrowInvalid as error:  # not a Parquet file; storage faults are raised, so that Spark tries again
            return f"unreadable: {error}"
        in_path = {part.split("=")[0] for part in name.split("/") if "=" in part}
        wrong = sorted(c for c in want.keys() | found.keys() if want.get(c) != found.get(c) and not (c in in_path and c not in found))
        return "; ".join(f"{c}: expected {want.get(c)}, found {found.get(c)}" for c in wrong) or None

    def check(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["file"], pa.array([problem(f) for f in batch["file"].to_pylist()], pa.string())],
                                             ["file", "problem"])

    tasks = min(len(files), 4 * spark.sparkContext.defaultParallelism)
    return (spark.createDataFrame(files, "file string").repartition(tasks).mapInArrow(check, "file string, problem string")
            .where(F.col("problem").isNotNull()))
