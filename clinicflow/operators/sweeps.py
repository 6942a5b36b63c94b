"""The two clock sweeps of the hourly job: close past appointments, expire unused slots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.slots import as_of_lit, end_ts, parse_as_of, shift
from clinicflow.sources.schemas import OPEN_STATUSES


def past_open_ids(rdv: DataFrame, slots: DataFrame, as_of) -> DataFrame:
    """Ids of open appointments whose slot ended strictly before ``as_of``.

    Only open rows are shuffled: the join sees the small open subset against slot ids
    and end times, not the whole appointment table.
    """
    ended = slots.where(end_ts() < as_of_lit(as_of)).select(F.col("id").alias("_cid"))
    return (rdv.where(F.col("statut").isin(*OPEN_STATUSES)).select("id", "creneau_id")
            .join(ended, F.col("creneau_id") == F.col("_cid"), "left_semi")
            .select(F.col("id").alias("rdv_id")))


def complete_past_appointments(rdv: DataFrame, slots: DataFrame, as_of, completed_ids: DataFrame | None = None) -> DataFrame:
    """Next appointments: open ones whose slot ended before ``as_of`` become 'effectue'.

    ``completed_ids`` (the ``past_open_ids`` of the same inputs) can be passed when already computed.
    """
    ids = completed_ids if completed_ids is not None else past_open_ids(rdv, slots, as_of)
    hit = ids.withColumnRenamed("rdv_id", "_hid").withColumn("_hit", F.lit(True))
    now = as_of_lit(as_of)
    joined = rdv.join(hit, F.col("id") == F.col("_hid"), "left")
    flag = F.col("_hit").isNotNull()
    return joined.select(
        *[F.when(flag, F.lit("effectue")).otherwise(F.col(c)).alias(c) if c == "statut"
          else F.when(flag, now).otherwise(F.col(c)).alias(c) if c == "updated_at"
          else F.col(c) for c in rdv.columns])


def expire_condition(as_of):
    """A free slot that ended more than 24 hours before the clock."""
    cutoff = as_of_lit(shift(parse_as_of(as_of), hours=-24))
    return (F.col("statut") == "libre") & (end_ts() < cutoff)


def expire_slots(slots: DataFrame, as_of) -> DataFrame:
    """Next slots: free slots that ended more than a day before ``as_of`` become 'annule'.

    A row-local projection: no shuffle, any partitioning is kept.
    """
    return slots.select(*[F.when(expire_condition(as_of), F.lit("annule")).otherwise(F.col(c)).alias(c)
                          if c == "statut" else F.col(c) for c in slots.columns])
