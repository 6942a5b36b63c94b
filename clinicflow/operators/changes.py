"""The appointment change feed: deriving it from snapshots, applying it, validating and auditing it.

Rows repeating a ``seq`` are copies of one event, and ``seq`` alone orders events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.slots import as_of_lit
from clinicflow.sources.ids import assign_dense_ids
from clinicflow.sources.schemas import APPOINTMENT_STATUSES, CONFIRMATION_VALUES, columns_of

CHANGE_COLUMNS = columns_of("rdv_changes")
RDV_COLUMNS = columns_of("rendez_vous")


def distinct_events(changes: DataFrame) -> DataFrame:
    """One row per seq (repeated rows are exact copies)."""
    return changes.dropDuplicates(["seq"])


def appointment_changes(before: DataFrame, after: DataFrame, start_seq: int, as_of) -> DataFrame:
    """Insert and update events turning ``before`` into ``after``, in the change-feed schema.

    A row is an update when any column differs, NULLs compared as values. ``seq`` numbers
    the events start_seq, start_seq + 1, ... by increasing ``rdv_id``.
    """
    # Beside status and answer, only a fingerprint of the other columns crosses the join.
    others = [c for c in after.columns if c not in ("id", "statut", "confirmation_patient")]
    mark = F.xxhash64(*others, *[F.col(c).isNull() for c in others]).alias("_mark")
    b = before.select(F.col("id").alias("_bid"), mark.alias("_was"), F.col("statut").alias("old_statut"),
                      F.col("confirmation_patient").alias("old_confirmation"))
    a = after.select("id", "patient_id", "medecin_id", "creneau_id", F.col("statut").alias("new_statut"),
                     F.col("confirmation_patient").alias("new_confirmation"), mark)
    same = (F.col("_mark") == F.col("_was")) & F.col("new_statut").eqNullSafe(F.col("old_statut")) \
        & F.col("new_confirmation").eqNullSafe(F.col("old_confirmation"))
    events = (a.join(b, F.col("id") == F.col("_bid"), "left").where(F.col("_bid").isNull() | ~same)
              .select(F.when(F.col("_bid").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("op"),
                      F.col("id").alias("rdv_id"), "patient_id", "medecin_id", "creneau_id", "old_statut", "new_statut",
                      "old_confirmation", "new_confirmation", as_of_lit(as_of).alias("changed_at")))
    numbered = assign_dense_ids(events, ["rdv_id"], start_seq, name="seq")
    return numbered.select(*CHANGE_COLUMNS)


def last_events(changes: DataFrame) -> DataFrame:
    """Per rdv_id: the highest-seq event's fields and the first event's time."""
    last = F.max_by(F.struct("patient_id", "medecin_id", "creneau_id", "new_statut", "new_confirmation",
                             "changed_at"), "seq")
    return (changes.groupBy("rdv_id")
            .agg(last.alias("_last"), F.min_by("changed_at", "seq").alias("_first_at")))


def apply_appointment_changes(rdv: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the feed into the appointments: each takes the status and confirmation of its last event."""
    ev = last_events(changes)
    j = rdv.join(ev, F.col("id") == F.col("rdv_id"), "full")
    known = F.col("id").isNotNull()
    has_ev = F.col("rdv_id").isNotNull()
    new_st = F.coalesce(F.col("_last.new_statut"), F.col("statut"))
    new_conf = F.coalesce(F.col("_last.new_confirmation"), F.col("confirmation_patient"))
    changed = ~new_st.eqNullSafe(F.col("statut")) | ~new_conf.eqNullSafe(F.col("confirmation_patient"))

    def pick(existing: Column, added: Column) -> Column:
        return F.when(known, existing).otherwise(added)

    out = {
        "id": F.coalesce(F.col("id"), F.col("rdv_id")),
        "patient_id": pick(F.col("patient_id"), F.col("_last.patient_id")),
        "medecin_id": pick(F.col("medecin_id"), F.col("_last.medecin_id")),
        "creneau_id": pick(F.col("creneau_id"), F.col("_last.creneau_id")),
        "statut": pick(F.when(has_ev, new_st).otherwise(F.col("statut")), F.col("_last.new_statut")),
        "confirmation_patient": pick(F.when(has_ev, new_conf).otherwise(F.col("confirmation_patient")),
                                     F.col("_last.new_confirmation")),
        "email_rappel_envoye": pick(F.col("email_rappel_envoye"), F.lit(False)),
        "date_rappel_envoye": pick(F.col("date_rappel_envoye"), F.lit(None)),
        "motif": pick(F.col("motif"), F.lit(None)),
        "notes_patient": pick(F.col("notes_patient"), F.lit(None)),
        "created_at": pick(F.col("created_at"), F.col("_first_at")),
        "updated_at": pick(F.when(has_ev & changed, F.col("_last.changed_at")).otherwise(F.col("updated_at")),
                           F.col("_last.changed_at")),
    }
    return j.select(*[out[c].cast(t).alias(c) for c, t in rdv.dtypes])


def change_replay_consistency(rdv: DataFrame, changes: DataFrame) -> DataFrame:
    """Appointments whose stored status or confirmation disagrees with their last event."""
    ev = last_events(changes)
    return (rdv.join(ev, F.col("id") == F.col("rdv_id"), "inner")
            .where(~F.col("statut").eqNullSafe(F.col("_last.new_statut"))
                   | ~F.col("confirmation_patient").eqNullSafe(F.col("_last.new_confirmation")))
            .select("id", "statut", F.col("_last.new_statut").alias("replay_statut"),
                    "confirmation_patient", F.col("_last.new_confirmation").alias("replay_confirmation")))


SEQ_BLOCK = 1_000_000  # events per ordering block: windows never span more than this many seq values


def change_order_anomalies(changes: DataFrame) -> DataFrame:
    """Per event: time_order, broken_chain, no_insert and double_insert anomalies (one row each).

    No window covers a whole appointment: the previous event and the latest earlier change time
    are found inside blocks of ``SEQ_BLOCK`` sequence numbers and carried across blocks, and the
    first insert of each appointment is a plain aggregate.
    """
    from clinicflow.operators.skew import previous_in_blocks, running_total_before

    ev = distinct_events(changes).withColumn("_blk", F.floor(F.col("seq") / SEQ_BLOCK))
    first_insert = (ev.where(F.col("op") == "insert").groupBy("rdv_id").agg(F.min("seq").alias("_fi")))
    flagged = previous_in_blocks(ev, ["rdv_id"], "_blk", ["seq"], ["seq", "new_statut", "new_confirmation"])
    flagged = running_total_before(flagged, ["rdv_id"], "_blk", ["seq"], "changed_at", "_max_prev_at", how="max")
    flagged = flagged.join(first_insert, "rdv_id", "left")
    has_prev = F.col("_prev_seq").isNotNull()
    prev_insert = F.coalesce(F.col("_fi") < F.col("seq"), F.lit(False))
    update = F.col("op") == "update"
    checks = [
        ("time_order", F.col("changed_at") < F.col("_max_prev_at")),
        ("broken_chain", update & has_prev & (~F.col("old_statut").eqNullSafe(F.col("_prev_new_statut"))
                                              | ~F.col("old_confirmation").eqNullSafe(F.col("_prev_new_confirmation")))),
        ("no_insert", update & ~prev_insert),
        ("double_insert", (F.col("op") == "insert") & prev_insert),
    ]
    tags = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]))
    return flagged.select("seq", "rdv_id", F.explode(tags).alias("anomaly"))

# --- validation of incoming change rows ---------------------------------------------------


def invalid_reason() -> Column:
    """The first rule a change row breaks, or NULL for a valid row."""
    required = ["seq", "op", "rdv_id", "patient_id", "medecin_id", "creneau_id", "changed_at"]
    rules = [(F.col(c).isNull(), f"null_{c}") for c in required]
    rules += [
        (~F.col("op").isin("insert", "update"), "bad_op"),
        (F.col("old_statut").isNotNull() & ~F.col("old_statut").isin(*APPOINTMENT_STATUSES), "bad_old_statut"),
        (F.col("new_statut").isNotNull() & ~F.col("new_statut").isin(*APPOINTMENT_STATUSES), "bad_new_statut"),
        (F.col("old_confirmation").isNotNull() & ~F.col("old_confirmation").isin(*CONFIRMATION_VALUES),
         "bad_old_confirmation"),
        (F.col("new_confirmation").isNotNull() & ~F.col("new_confirmation").isin(*CONFIRMATION_VALUES),
         "bad_new_confirmation"),
        ((F.col("op") == "insert") & (F.col("old_statut").isNotNull() | F.col("old_confirmation").isNotNull()),
         "insert_with_old_value"),
    ]
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def split_valid(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason`` column)."""
    tagged = changes.withColumn("reason", invalid_reason())
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()))
