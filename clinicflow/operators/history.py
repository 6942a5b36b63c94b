"""The history of appointments as periods of constant status and answer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.operators.changes import SEQ_BLOCK
from clinicflow.operators.skew import frequent_values, previous_in_blocks

EVENT = ["rdv_id", "seq", "new_statut", "new_confirmation", "changed_at"]


def busy_appointments(changes: DataFrame) -> list[int]:
    """Appointments with so many events that they are cut into blocks of seq: those with over a tenth of ``SEQ_BLOCK``."""
    return frequent_values(changes, "rdv_id", SEQ_BLOCK // 10)


def status_history(changes: DataFrame, busy: list[int] | None = None) -> DataFrame:
    """One row per appointment and period; the last one has no end.

    A period begins with the appointment's first event and with every event that changes the pair of status and answer.
    Events count once and in order of seq alone. All steps share one distribution of the rows by appointment; the ``busy``
    ones (found in ``changes`` if not given) are spread by blocks of seq, so that no task holds all their events.
    """
    is_busy = F.col("rdv_id").isin(busy_appointments(changes) if busy is None else busy)
    block = F.when(is_busy | F.col("rdv_id").isNull(), F.floor(F.col("seq") / SEQ_BLOCK)).otherwise(0)
    # Rows that repeat a seq are copies, so they meet in the same appointment and block.
    events = changes.select(*EVENT, block.alias("_b")).repartition("rdv_id", "_b").dropDuplicates(["rdv_id", "_b", "seq"])
    seen = previous_in_blocks(events, ["rdv_id"], "_b", ["seq"], ["seq", "new_statut", "new_confirmation"], cut=is_busy)
    same = F.col("_prev_seq").isNotNull() & F.col("new_statut").eqNullSafe(F.col("_prev_new_statut")) \
        & F.col("new_confirmation").eqNullSafe(F.col("_prev_new_confirmation"))
    starts = seen.where(~same).select(*EVENT, "_b")
    ended = previous_in_blocks(starts, ["rdv_id"], "_b", ["seq"], ["changed_at"], cut=is_busy, following=True)
    return ended.select("rdv_id", F.col("seq").alias("first_seq"), F.col("new_statut").alias("statut"),
                        F.col("new_confirmation").alias("confirmation"), F.col("changed_at").alias("valid_from"),
                        F.col("_next_changed_at").alias("valid_to"))


def extend_status_history(history: DataFrame, later: DataFrame) -> DataFrame:
    """The history with a later part of the feed, equal to the history of the whole feed.

    Open periods join the new events as if they were events themselves, so that these close or continue them. Events that
    the history has seen already change nothing.
    """
    open_periods = history.where("valid_to is null")
    as_events = open_periods.select("rdv_id", F.col("first_seq").alias("seq"), F.col("statut").alias("new_statut"),
                                    F.col("confirmation").alias("new_confirmation"), F.col("valid_from").alias("changed_at"))
    known = open_periods.select("rdv_id", F.col("first_seq").alias("_known"))
    new = later.select(*EVENT).join(known, "rdv_id", "left").where("_known is null or seq > _known").drop("_known")
    return history.where("valid_to is not null").unionByName(status_history(as_events.unionByName(new), busy_appointments(later)))
