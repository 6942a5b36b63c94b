"""Skew-safe building blocks: two-phase top-k and bucketed interval-overlap self-joins.

A window over a hot group key puts the whole group in one task. ``top_k`` first ranks
within (group, salt) sub-groups, keeps k rows of each, and only then ranks per group over
at most k x salts rows. ``overlapping_pairs`` equi-joins intervals on (key, time bucket)
so each task compares only intervals that share a short time bucket, never all intervals
of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 64


def top_k(df: DataFrame, group_cols: list[str], order: list[Column], k: int, salt_col: str,
          rank_name: str = "rank", salts: int = SALT_BUCKETS) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (which must be a total order), plus ``rank_name``."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts)))
    local = (salted.withColumn("_r", F.row_number().over(Window.partitionBy(*group_cols, "_salt").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_r", "_salt"))
    return (local.withColumn(rank_name, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
            .where(F.col(rank_name) <= k))


def frequent_values(df: DataFrame, column: str, more_than: int) -> list:
    """Values of ``column`` that more than ``more_than`` rows have.

    Rows are counted by a sketch of fixed size, which finds every value that 0.5 % of all rows have. At most 500 values
    reach the driver.
    """
    top = df.agg(F.expr(f"approx_top_k({column}, 500, 2000)").alias("top")).select(F.inline("top"))
    return [r["item"] for r in top.where(F.col("item").isNotNull() & (F.col("count") > more_than)).collect()]


def overlapping_pairs(intervals: DataFrame, key: str, bucket_seconds: int = 1800,
                      long_seconds: int = 86400) -> DataFrame:
    """Pairs (key, id_a, id_b, start_a, start_b) with id_a < id_b whose [start, end) overlap.

    ``intervals`` has columns key, id, s, e (epoch seconds, longs). Intervals with e <= s
    overlap nothing. Short intervals are exploded into the buckets they touch and joined on
    (key, bucket); a pair is emitted only in the first bucket both touch, so no pair repeats.
    Rare long intervals are joined on the key alone against all intervals of that key.
    """
    iv = intervals.where(F.col("e") > F.col("s"))
    short = iv.where(F.col("e") - F.col("s") <= long_seconds)
    long_ = iv.where(F.col("e") - F.col("s") > long_seconds)
    b0 = F.floor(F.col("s") / bucket_seconds)
    b1 = F.floor((F.col("e") - 1) / bucket_seconds)
    exploded = short.select(key, "id", "s", "e", b0.alias("_b0"),
                            F.explode(F.sequence(b0, b1)).alias("_b"))
    a = exploded.select(*[F.col(c).alias(f"{c}_a") for c in (key, "id", "s", "e", "_b0", "_b")])
    b = exploded.select(*[F.col(c).alias(f"{c}_b") for c in (key, "id", "s", "e", "_b0", "_b")])
    short_pairs = (a.join(b, (F.col(f"{key}_a") == F.col(f"{key}_b")) & (F.col("_b_a") == F.col("_b_b"))
                          & (F.col("id_a") < F.col("id_b")), "inner")
                   .where((F.col("s_a") < F.col("e_b")) & (F.col("s_b") < F.col("e_a"))
                          & (F.col("_b_a") == F.greatest(F.col("_b0_a"), F.col("_b0_b"))))
                   .select(F.col(f"{key}_a").alias(key), "id_a", "id_b", "s_a", "s_b"))
    la = long_.select(F.col(key).alias("_k"), F.col("id").alias("_lid"), F.col("s").alias("_ls"),
                      F.col("e").alias("_le"))
    lx = (la.join(iv, F.col("_k") == F.col(key), "inner")
          .where((F.col("_lid") != F.col("id")) & (F.col("_ls") < F.col("e")) & (F.col("s") < F.col("_le"))
                 & ((F.col("e") - F.col("s") <= long_seconds) | (F.col("_lid") < F.col("id")))))
    swap = F.col("_lid") > F.col("id")
    long_pairs = lx.select(
        F.col(key),
        F.when(swap, F.col("id")).otherwise(F.col("_lid")).alias("id_a"),
        F.when(swap, F.col("_lid")).otherwise(F.col("id")).alias("id_b"),
        F.when(swap, F.col("s")).otherwise(F.col("_ls")).alias("s_a"),
        F.when(swap, F.col("_ls")).otherwise(F.col("s")).alias("s_b"))
    return short_pairs.unionByName(long_pairs)


def epoch_seconds(date_col: str, secs_col: str) -> Column:
    """date + seconds as seconds since 1970-01-01 (a long)."""
    return F.unix_date(F.col(date_col)).cast("long") * 86400 + F.col(secs_col).cast("long")


def previous_in_blocks(df: DataFrame, keys: list[str], block: str, order: list[str], carry: list[str],
                       cut: Column | None = None, following: bool = False) -> DataFrame:
    """Add ``_prev_<c>`` for each column in ``carry``: its value on the previous row of the same key
    in ``order`` (NULL on a key's first row), without a window over a whole key. With ``following``
    it is the next row's value instead, as ``_next_<c>``.

    Rows are ordered first by ``block`` (a coarse, monotone function of the order, such as the day
    or a range of sequence numbers) and then by ``order`` inside it. The lag is taken inside each
    (key, block); a block's first row takes the last row of the key's nearest earlier non-empty
    block, found over one summary row per (key, block). Both windows are bounded: by the rows of a
    block, and by the number of blocks of a key.

    ``cut`` is a condition on the keys that have several blocks. Keys that don't meet it must have all
    their rows in one block; they are neither summarised nor carried.
    """
    shift, edge, prefix = (F.lead, F.min_by, "_next") if following else (F.lag, F.max_by, "_prev")
    w_local = Window.partitionBy(*keys, block).orderBy(*order)
    local = df
    for c in carry:
        local = local.withColumn(f"{prefix}_{c}", shift(c).over(w_local))
    local = local.withColumn("_at_edge", shift(F.lit(True)).over(w_local).isNull())
    nearest = edge(F.struct(*carry), F.struct(*order))
    summary = (df if cut is None else df.where(cut)).groupBy(*keys, block).agg(nearest.alias("_nearest"))
    w_blocks = Window.partitionBy(*keys).orderBy(block)
    carried = summary.withColumn("_carry", shift("_nearest").over(w_blocks)).drop("_nearest")
    joined = local.join(carried, [*keys, block], "left")
    for c in carry:
        value = F.when(F.col("_at_edge"), F.col(f"_carry.{c}")).otherwise(F.col(f"{prefix}_{c}"))
        joined = joined.withColumn(f"{prefix}_{c}", value)
    return joined.drop("_carry", "_at_edge")


def running_total_before(df: DataFrame, keys: list[str], block: str, order: list[str], value: str,
                         name: str, how: str = "sum") -> DataFrame:
    """Add ``name`` = sum (or max) of ``value`` over the key's earlier rows in ``order``, using the
    same two bounded levels as ``previous_in_blocks``."""
    agg = F.sum if how == "sum" else F.max
    w_local = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local", agg(value).over(w_local))
    per_block = df.groupBy(*keys, block).agg(agg(value).alias("_b"))
    w_blocks = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.withColumn("_carry", agg("_b").over(w_blocks)).drop("_b")
    out = local.join(carried, [*keys, block], "left")
    if how == "sum":
        total = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
        total = F.when(F.col("_carry").isNull() & F.col("_local").isNull(), F.lit(None)).otherwise(total)
    else:
        total = F.greatest(F.col("_carry"), F.col("_local"))
    return out.withColumn(name, total).drop("_local", "_carry")
