"""Approximate aggregates for dashboards: distinct counts, quantiles and heavy hitters.

Each is a mergeable summary computed per partition and combined, so memory per task is
bounded by the summary size, not by the number of rows or keys.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.slots import hours_between, start_ts
from clinicflow.functions.text import specialty_key

HLL_LG_K = 14          # 2^14 buckets: about 0.8% relative standard error; small sets are counted exactly
QUANTILE_ACCURACY = 10000  # rank error at most n / 10000
HEAVY_COUNTERS = 2000  # Misra-Gries counters: count error at most N / 2001


def approx_distinct_patients(rdv: DataFrame) -> DataFrame:
    """Distinct patients per doctor from HyperLogLog sketches (exact while a sketch is in list mode)."""
    return (rdv.groupBy("medecin_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", HLL_LG_K)).cast("bigint").alias("approx_patients")))


def approx_lead_time_quantiles(rdv: DataFrame, slots: DataFrame, doctors: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of booking lead time per specialty."""
    s = slots.select(F.col("id").alias("_cid"), "date_creneau", "heure_debut")
    d = doctors.select(F.col("id").alias("_mid"), specialty_key().alias("specialty_key"))
    j = (rdv.where(F.col("created_at").isNotNull()).select("creneau_id", "medecin_id", "created_at")
         .join(s, F.col("creneau_id") == F.col("_cid"), "inner")
         .join(d, F.col("medecin_id") == F.col("_mid"), "inner")
         .where(F.col("specialty_key").isNotNull())
         .select("specialty_key", hours_between(F.col("created_at"), start_ts()).alias("lead")))
    q = F.percentile_approx("lead", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (j.groupBy("specialty_key").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("specialty_key", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def _misra_gries(counters: pd.Series, batch: pd.Series, k: int) -> tuple[pd.Series, int]:
    merged = counters.add(batch, fill_value=0)
    if len(merged) <= k:
        return merged, 0
    cut = int(merged.nlargest(k + 1).iloc[-1])
    merged = merged - cut
    return merged[merged > 0], cut


def _heavy_summary(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        dropped = 0
        seen = 0
        for b in batches:
            seen += len(b)
            counters, cut = _misra_gries(counters, b["key"].dropna().value_counts(), k)
            dropped += cut
        # Counter rows carry dropped = 0; one marker row (key NULL) carries the partition's row
        # count and the total it subtracted.
        yield pd.DataFrame({"key": pd.array(list(counters.index) + [None], dtype="Int64"),
                            "count": list(counters.values.astype("int64")) + [seen],
                            "dropped": [0] * len(counters) + [dropped]})
    return run


def heavy_hitters(df: DataFrame, key: str, min_share: float, k: int = HEAVY_COUNTERS) -> DataFrame:
    """Keys holding at least ``min_share`` of rows, with an over-estimate of their count.

    Each partition keeps a Misra-Gries summary of at most ``k`` counters over its Arrow
    batches and reports how much it subtracted (``dropped``). Summing the summaries gives
    a lower bound per key; adding the total ``dropped`` gives an upper bound within N/(k+1)
    of the true count. Every key at or above the share is reported. The data is read once; only
    the two totals (row count and dropped amount) reach the driver.
    """
    from clinicflow.session import work_dir

    work_dir(df.sparkSession)
    summaries = (df.select(F.col(key).cast("bigint").alias("key"))
                 .mapInPandas(_heavy_summary(k), "key bigint, count bigint, dropped bigint")
                 .checkpoint(eager=True))
    totals = summaries.where(F.col("key").isNull()).agg(F.sum("count").alias("n"), F.sum("dropped").alias("d")).first()
    n_rows = int(totals["n"] or 0)
    slack = int(totals["d"] or 0)
    counts = summaries.where(F.col("key").isNotNull()).groupBy("key").agg(F.sum("count").alias("_c"))
    return (counts.withColumn("approx", F.col("_c") + F.lit(slack))
            .where(F.col("approx") >= F.lit(min_share * n_rows))
            .select(F.col("key").alias(key), F.col("approx").cast("bigint").alias("approx_count")))


def approx_hot_slots(requests: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Slots drawing at least ``min_share`` of all booking requests, with over-estimated counts."""
    return heavy_hitters(requests, "creneau_id", min_share).withColumnRenamed("approx_count", "approx_requests")


def _ship_by_value() -> None:
    """Serialise this module's functions by value, so Python workers run them without the
    package installed on their path."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
