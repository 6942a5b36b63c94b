"""Patient records: what a doctor may see of them, and everything stored about a person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.operators.state import record_access

FLAGS = ["masquer_historique", "masquer_allergies", "masquer_antecedents"]


def doctor_record_view(changes: DataFrame, records: DataFrame, privacy: DataFrame, consultations: DataFrame) -> DataFrame:
    """One row per doctor with access and record of the patient, with every column hidden that the doctor may not see.

    Blood group and allergies show at both levels, the rest at 'complet' alone. A privacy flag hides if any of the
    patient's settings sets it.
    """
    flags = privacy.groupBy("patient_id").agg(*[F.max(F.coalesce(F.col(c), F.lit(False))).alias(c) for c in FLAGS])
    visits = (consultations.groupBy("patient_id", "id").agg(F.max("date_consultation").alias("_d"))
              .groupBy("patient_id").agg(F.count(F.lit(1)).alias("_n"), F.max("_d").alias("_last")))
    full = F.col("niveau_acces") == "complet"

    def shown(value: Column, hidden_by: str | None = None, at_all_levels: bool = False) -> Column:
        allowed = F.lit(True) if at_all_levels else full
        return F.when(allowed & ~F.coalesce(F.col(hidden_by), F.lit(False)) if hidden_by else allowed, value)

    return (record_access(changes).join(records.withColumnRenamed("id", "dossier_id"), "patient_id")
            .join(flags, "patient_id", "left").join(visits, "patient_id", "left")
            .select("medecin_id", "dossier_id", "patient_id", "niveau_acces", "groupe_sanguin",
                    shown(F.col("allergies"), "masquer_allergies", True).alias("allergies"),
                    shown(F.col("antecedents"), "masquer_antecedents").alias("antecedents"),
                    *[shown(F.col(c)).alias(c) for c in ("maladies_chroniques", "traitements", "notes_generales")],
                    shown(F.coalesce("_n", F.lit(0)), "masquer_historique").cast("bigint").alias("n_consultations"),
                    shown(F.col("_last"), "masquer_historique").alias("derniere_consultation")))


ACCOUNT_FIELDS = ["prenom", "nom", "email", "telephone", "date_naissance", "genre", "created_at"]
#: Per array of the export: its table, the column that names the person, and the fields it shows.
EXPORTED = {
    "rendez_vous": ("rendez_vous", "patient_id", ["medecin_id", "date_creneau", "heure_debut", "statut", "motif", "notes_patient"]),
    "consultations": ("fiches_consultation", "patient_id", ["medecin_id", "date_consultation", "diagnostic", "traitement",
                                                            "ordonnance", "notes_medecin"]),
    "dossiers": ("dossiers_medicaux", "patient_id", ["groupe_sanguin", "allergies", "antecedents", "maladies_chroniques",
                                                     "traitements", "notes_generales"]),
    "avis": ("avis", "patient_id", ["medecin_id", "note", "commentaire", "created_at"]),
    "notifications": ("notifications", "user_id", ["type", "titre", "message", "created_at"]),
    "attentes": ("file_attente", "patient_id", ["medecin_id", "date_souhaitee", "statut", "created_at"]),
}


def _first_of_each_id(rows: str) -> Column:
    """The array column ``rows``, sorted by id, without the rows that repeat the id before them."""
    return F.filter(rows, lambda row, i: (i == 0) | ~row["id"].eqNullSafe(F.get(F.col(rows), i - 1)["id"]))


def personal_data(tables) -> DataFrame:
    """One nested document per account with everything that belongs to it; secrets never leave the table.

    Each table is gathered per person on its own and joined once, so rows never multiply; repeated ids appear once. Rows
    that repeat an id are copies and belong to the same person, so they are dropped from what was gathered.
    """
    slots = tables["creneaux"].select(F.col("id").alias("creneau_id"), "date_creneau", "heure_debut").dropDuplicates(["creneau_id"])
    out = tables["utilisateurs"].select(F.col("id").alias("user_id"), *ACCOUNT_FIELDS)
    for name, (table, person, fields) in EXPORTED.items():
        rows = tables[table]
        if table == "rendez_vous":
            rows = rows.join(slots, "creneau_id", "left")
        gathered = rows.groupBy(F.col(person).alias("user_id")).agg(F.array_sort(F.collect_list(F.struct("id", *fields))).alias(name))
        gathered = gathered.select("user_id", _first_of_each_id(name).alias(name))
        none = F.array().cast(gathered.schema[name].dataType)
        out = out.join(gathered, "user_id", "left").withColumn(name, F.coalesce(name, none))
    return out
