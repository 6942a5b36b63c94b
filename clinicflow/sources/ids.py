"""Dense, increasing ids without a single-partition window.

A global ``row_number()`` pulls every row into one task. Here rows are range-partitioned
on the ordering key, each partition is counted (one small row per partition), the running
sum of those counts gives each partition its offset, and a row's id is its offset plus its
rank inside the partition. The range-partitioned rows are checkpointed first so that both
passes see the same partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _target_partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf))


def assign_dense_ids(df: DataFrame, order_by: list[str], start: Column | int, name: str = "id",
                     partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start + 1, ... following ``order_by`` (ascending, unique key).

    ``start`` may be a literal or a one-row aggregate column expression evaluated over ``df``'s
    session (pass ``F.lit``); a scalar subquery is computed once, not per row.
    """
    from clinicflow.session import work_dir

    work_dir(df.sparkSession)
    n = partitions or _target_partitions(df)
    ranged = (df.repartitionByRange(n, *[F.col(c) for c in order_by])
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, so a single-task window is fine.
    offsets = counts.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_pid", "_off")
    ranked = ranged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*[F.col(c) for c in order_by])))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ranked.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (start_col + F.col("_off") + F.col("_rn") - 1).cast("bigint"))
            .drop("_pid", "_off", "_rn"))


def rank_in_groups(df: DataFrame, keys: list[str], order_by: list[Column], name: str, large: list | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group of ``keys``, following ``order_by`` (a total order of the group's rows).
    Rows without a key are left out.

    ``large`` names the values of the first key whose groups may be too large for one task (default: any). The others are
    ranked by a plain window.
    """
    if large is None:
        return _rank_in_large_groups(df, keys, order_by, name)
    is_large = F.col(keys[0]).isin(large)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("bigint")
    has_keys = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    ranked = df.where(has_keys & ~is_large).withColumn(name, rank)
    return ranked.unionByName(_rank_in_large_groups(df.where(is_large), keys, order_by, name)) if large else ranked


def _rank_in_large_groups(df: DataFrame, keys: list[str], order_by: list[Column], name: str) -> DataFrame:
    """Rows are range-partitioned on keys and order, so a group of any size spreads over several tasks. Each of these
    blocks is ranked alone; the rows of the same group in earlier blocks come on top, from one count per group and block.
    """
    from clinicflow.session import work_dir

    work_dir(df.sparkSession)
    order = {f"_o{i}": c for i, c in enumerate(order_by)}
    ranged = (df.withColumns(order).repartitionByRange(_target_partitions(df), *keys, *order)
              .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    ranked = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys, "_pid").orderBy(*order)))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    return (ranked.join(offsets, [*keys, "_pid"]).withColumn(name, (F.col("_off") + F.col("_rn")).cast("bigint"))
            .drop("_pid", "_rn", "_off", *order))


def max_id(df: DataFrame, column: str = "id") -> int:
    """Largest value of ``column`` (0 for an empty table); one aggregate, a scalar to the driver."""
    row = df.agg(F.max(column).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0
