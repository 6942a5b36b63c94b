"""The two listing views: appointment details and the doctor directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.text import concat_or_null


def doctors_with_accounts(doctors: DataFrame, users: DataFrame, columns: list[str]) -> DataFrame:
    """Doctor profiles joined to their own account (inner): doctor columns plus account ``prenom``/``nom``."""
    acct = users.select(F.col("id").alias("_uid"), F.col("prenom").alias("medecin_prenom"),
                        F.col("nom").alias("medecin_nom"))
    return (doctors.select("id", "utilisateur_id", *columns)
            .join(acct, F.col("utilisateur_id") == F.col("_uid"), "inner")
            .drop("_uid"))


def appointment_details(rdv: DataFrame, slots: DataFrame, users: DataFrame, doctors: DataFrame) -> DataFrame:
    """Every appointment whose slot, patient, doctor and doctor's account exist; no status filter."""
    doc = doctors_with_accounts(doctors, users, ["specialite"]).select(
        F.col("id").alias("_mid"), "medecin_prenom", "medecin_nom", "specialite")
    patients = users.select(F.col("id").alias("_pid"), F.col("prenom").alias("patient_prenom"),
                            F.col("nom").alias("patient_nom"), F.col("email").alias("patient_email"))
    slot = slots.select(F.col("id").alias("_cid"), "date_creneau", "heure_debut", "heure_fin")
    return (rdv.select("id", "patient_id", "medecin_id", "creneau_id", "statut", "confirmation_patient")
            .join(slot, F.col("creneau_id") == F.col("_cid"), "inner")
            .join(doc, F.col("medecin_id") == F.col("_mid"), "inner")
            .join(patients, F.col("patient_id") == F.col("_pid"), "inner")
            .select("id", "statut", "confirmation_patient", "date_creneau", "heure_debut", "heure_fin",
                    "patient_prenom", "patient_nom", "patient_email", "medecin_prenom", "medecin_nom",
                    "specialite"))


def distinct_reviews(reviews: DataFrame, columns: list[str]) -> DataFrame:
    """Reviews with repeated ids collapsed (repeated rows are exact copies).

    Grouping by (medecin_id, id) keeps the partial aggregation map-side, so a doctor with
    many reviews never lands whole in one task.
    """
    keep = [c for c in columns if c not in ("medecin_id", "id")]
    return reviews.groupBy("medecin_id", "id").agg(*[F.first(c).alias(c) for c in keep])


def review_stats(reviews: DataFrame) -> DataFrame:
    """Per reviewed doctor: number of distinct reviews and the exact sum of their notes."""
    return (distinct_reviews(reviews, ["note"])
            .groupBy("medecin_id")
            .agg(F.count(F.lit(1)).alias("nb_avis"), F.sum(F.col("note").cast("long")).alias("sum_note")))


def exact_mean(sum_col: str, n_col: str, scale: int) -> "F.Column":
    """sum / n rounded half away from zero to ``scale`` decimals, computed in decimal arithmetic."""
    return F.round(F.col(sum_col).cast("decimal(20,0)") / F.col(n_col).cast("decimal(20,0)"), scale)


def doctor_directory(doctors: DataFrame, users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Doctors whose account is 'actif', with review count and mean rating to one decimal."""
    active = users.where(F.col("statut") == "actif").select(
        F.col("id").alias("_uid"), "prenom", "nom")
    stats = review_stats(reviews).withColumnRenamed("medecin_id", "_mid")
    return (doctors.join(active, F.col("utilisateur_id") == F.col("_uid"), "inner")
            .join(stats, F.col("id") == F.col("_mid"), "left")
            .select(F.col("id").alias("medecin_id"), "prenom", "nom",
                    concat_or_null(F.col("prenom"), F.lit(" "), F.col("nom")).alias("nom_complet"),
                    "specialite", "localisation", "type_creneau", "score_confiance", "nb_patients_total",
                    "annees_experience",
                    F.coalesce(F.col("nb_avis"), F.lit(0)).cast("bigint").alias("nb_avis"),
                    exact_mean("sum_note", "nb_avis", 1).try_cast("decimal(3,1)").alias("note_moyenne")))
