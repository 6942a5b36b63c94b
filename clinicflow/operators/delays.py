"""Notifications of delays that doctors have reported for a day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.slots import as_of_lit, end_ts
from clinicflow.functions.text import hhmm
from clinicflow.sources.schemas import OPEN_STATUSES


def delays_to_announce(delays: DataFrame) -> DataFrame:
    """The last report of each doctor and day, if it is a delay that the patients don't know of yet."""
    last = delays.groupBy("medecin_id", "date_retard").agg(
        F.max_by(F.struct("id", "duree_minutes", "patients_notifies"), "id").alias("_r"))
    return (last.where("_r.duree_minutes > 0 and not coalesce(_r.patients_notifies, false)")
            .select("medecin_id", "date_retard", F.col("_r.id").alias("retard_id"), F.col("_r.duree_minutes").alias("duree_minutes")))


def delay_notifications(delays: DataFrame, rdv: DataFrame, slots: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """One message, still without an id, per open appointment on an announced day that has not ended at ``as_of``."""
    day = (slots.where(end_ts() >= as_of_lit(as_of))
           .select(F.col("id").alias("creneau_id"), F.col("date_creneau").alias("date_retard"), "heure_debut"))
    message = F.concat(F.lit("Votre médecin annonce un retard de "), F.col("duree_minutes").cast("string"),
                       F.lit(" minutes pour votre rendez-vous de "), hhmm("heure_debut"), F.lit("."))
    return (rdv.where(F.col("statut").isin(*OPEN_STATUSES)).select(F.col("id").alias("rdv_id"), "medecin_id", "patient_id", "creneau_id")
            .join(day, "creneau_id").join(delays_to_announce(delays), ["medecin_id", "date_retard"])
            .join(users.select(F.col("id").alias("patient_id")).distinct(), "patient_id", "left_semi")
            .select("rdv_id", "retard_id", "duree_minutes", F.col("patient_id").alias("user_id"), F.lit("retard").alias("type"),
                    F.lit("Retard de votre médecin").alias("titre"), message.alias("message"), F.lit(False).alias("lue"),
                    F.lit(False).alias("envoye_email"), as_of_lit(as_of).alias("created_at")))


def mark_announced(delays: DataFrame) -> DataFrame:
    """Next reports: those just announced count as known to the patients."""
    done = delays_to_announce(delays).select(F.col("retard_id").alias("_done"))
    return (delays.join(done, F.col("id") == F.col("_done"), "left")
            .withColumn("patients_notifies", F.when(F.col("_done").isNotNull(), True).otherwise(F.col("patients_notifies")))
            .select(*delays.columns))
