"""Booking requests: admission by the appointment table's keys and links, then insertion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.slots import as_of_lit
from clinicflow.sources.ids import assign_dense_ids, max_id
from clinicflow.sources.schemas import columns_of


def flag_orphans(requests: DataFrame, users: DataFrame, doctors: DataFrame, slots: DataFrame) -> DataFrame:
    """Adds ``_orphan``: the patient, doctor or slot named by the request does not exist."""
    def known(df: DataFrame, alias: str) -> DataFrame:
        return df.select(F.col("id").alias(alias)).withColumn(alias + "_ok", F.lit(True))

    return (requests
            .join(known(users, "_u"), F.col("patient_id") == F.col("_u"), "left")
            .join(known(doctors, "_m"), F.col("medecin_id") == F.col("_m"), "left")
            .join(known(slots, "_c"), F.col("creneau_id") == F.col("_c"), "left")
            .withColumn("_orphan", F.col("_u_ok").isNull() | F.col("_m_ok").isNull() | F.col("_c_ok").isNull())
            .drop("_u", "_m", "_c", "_u_ok", "_m_ok", "_c_ok"))


def outcome(orphan: Column, held: Column, first_seq: Column) -> Column:
    """'orphaned', 'slot_taken' (held by an appointment or wanted by an earlier live request) or 'accepted'."""
    return (F.when(orphan, F.lit("orphaned")).when(held | (F.col("request_seq") > first_seq), F.lit("slot_taken"))
            .otherwise(F.lit("accepted")))


def first_requests(flagged: DataFrame) -> DataFrame:
    """Per slot, the lowest request_seq that names no missing patient, doctor or slot."""
    return flagged.where(~F.col("_orphan")).groupBy("creneau_id").agg(F.min("request_seq").alias("_first"))


def flag_held(requests: DataFrame, rdv: DataFrame) -> DataFrame:
    """Adds ``_held``: an appointment, cancelled or not, names the slot (the slot key is unique)."""
    held = rdv.select(F.col("creneau_id").alias("_hc")).distinct()
    return (requests.join(held, F.col("creneau_id") == F.col("_hc"), "left")
            .withColumn("_held", F.col("_hc").isNotNull()).drop("_hc"))


def decide(flagged: DataFrame) -> DataFrame:
    """Adds ``outcome`` to requests that carry ``_orphan`` and ``_held``, among all requests for the same slots."""
    first = first_requests(flagged).withColumnRenamed("creneau_id", "_fc")
    return (flagged.join(first, F.col("creneau_id") == F.col("_fc"), "left")
            .withColumn("outcome", outcome(F.col("_orphan"), F.col("_held"), F.col("_first"))).drop("_fc", "_first"))


def admit_bookings(requests: DataFrame, users: DataFrame, doctors: DataFrame, slots: DataFrame,
                   rdv: DataFrame) -> DataFrame:
    """Label each request 'accepted', 'orphaned' or 'slot_taken' (earliest live request per free slot wins)."""
    flagged = flag_held(flag_orphans(requests.select("request_seq", "patient_id", "medecin_id", "creneau_id"),
                                     users, doctors, slots), rdv)
    return decide(flagged).select("request_seq", "patient_id", "medecin_id", "creneau_id", "outcome")


def new_appointments(accepted: DataFrame, requests: DataFrame, start_id: int, as_of) -> DataFrame:
    """Appointment rows for accepted requests, with defaults and ids increasing with request_seq."""
    now = as_of_lit(as_of)
    rows = (accepted.where(F.col("outcome") == "accepted").select("request_seq")
            .join(requests.select("request_seq", "patient_id", "medecin_id", "creneau_id", "motif"),
                  "request_seq")
            .select("request_seq", "patient_id", "medecin_id", "creneau_id",
                    F.lit("en_attente").alias("statut"), F.lit("sans_reponse").alias("confirmation_patient"),
                    F.lit(False).alias("email_rappel_envoye"),
                    F.lit(None).cast("timestamp_ntz").alias("date_rappel_envoye"), "motif",
                    F.lit(None).cast("string").alias("notes_patient"),
                    now.alias("created_at"), now.alias("updated_at")))
    return assign_dense_ids(rows, ["request_seq"], start_id).select(*columns_of("rendez_vous"))


def append_bookings(requests: DataFrame, users: DataFrame, doctors: DataFrame, slots: DataFrame,
                    rdv: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """(next appointments, the new rows): accepted requests appended with fresh ids."""
    outcome = admit_bookings(requests, users, doctors, slots, rdv)
    added = new_appointments(outcome, requests, max_id(rdv) + 1, as_of)
    return rdv.select(*columns_of("rendez_vous")).unionByName(added), added


def insert_events(added: DataFrame, start_seq: int) -> DataFrame:
    """Change-feed insert events for new appointments, numbered from ``start_seq`` by rdv id."""
    ev = added.select(F.lit("insert").alias("op"), F.col("id").alias("rdv_id"), "patient_id", "medecin_id",
                      "creneau_id", F.lit(None).cast("string").alias("old_statut"),
                      F.col("statut").alias("new_statut"), F.lit(None).cast("string").alias("old_confirmation"),
                      F.col("confirmation_patient").alias("new_confirmation"),
                      F.col("created_at").alias("changed_at"))
    return assign_dense_ids(ev, ["rdv_id"], start_seq, name="seq").select(*columns_of("rdv_changes"))
