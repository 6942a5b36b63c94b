"""Loads raw tables as a database with their rules would: rows that break one are left out, and so are rows that depend on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.operators.integrity import UNIQUE_KEYS, find_duplicates, key_rows, row_violations
from clinicflow.session import work_dir

#: Tables in an order in which every table comes after those it refers to, with its references.
REFERENCES = {
    "utilisateurs": {},
    "medecins": {"utilisateur_id": "utilisateurs"},
    "disponibilites": {"medecin_id": "medecins"},
    "creneaux": {"medecin_id": "medecins"},
    "rendez_vous": {"patient_id": "utilisateurs", "medecin_id": "medecins", "creneau_id": "creneaux"},
    "fiches_consultation": {"rendez_vous_id": "rendez_vous", "medecin_id": "medecins", "patient_id": "utilisateurs"},
    "avis": {"patient_id": "utilisateurs", "medecin_id": "medecins"},
    "notifications": {"user_id": "utilisateurs"},
    "admin_logs": {"admin_id": "utilisateurs"},
    "file_attente": {"patient_id": "utilisateurs", "medecin_id": "medecins"},
    "retards_medecin": {"medecin_id": "medecins"},
    "dossiers_medicaux": {"patient_id": "utilisateurs"},
    "confidentialite_patient": {"patient_id": "utilisateurs"},
}
KEYS = UNIQUE_KEYS | {t: [("patient_id", ["patient_id"], False)] for t in ("dossiers_medicaux", "confidentialite_patient")}


def key_losers(keys: DataFrame) -> DataFrame:
    """Ids of rows that share a key with an accepted row of lower id. A row that loses holds none of its keys.

    Rows of ``keys`` (key_name, k, id) are decided in rounds: a row that is the lowest at all of its keys is accepted, the
    others there lose, and what is left goes on. Only rows at keys that several share take part.
    """
    shared = keys.groupBy("key_name", "k").agg(F.count_distinct("id").alias("n")).where("n > 1").drop("n")
    contested = keys.join(shared, ["key_name", "k"], "left_semi").select("id").distinct()
    left = keys.join(contested, "id", "left_semi").checkpoint(eager=True)
    lost = left.select("id").where("false")
    while not left.isEmpty():
        least = left.groupBy("key_name", "k").agg(F.min("id").alias("least"))
        ranked = left.join(least, ["key_name", "k"])
        accepted = ranked.groupBy("id").agg(F.min(F.col("id") == F.col("least")).alias("ok")).where("ok").select("id")
        taken = left.join(accepted, "id", "left_semi").select("key_name", "k").distinct()
        out = left.join(taken, ["key_name", "k"], "left_semi").select("id").distinct().join(accepted, "id", "left_anti").checkpoint(eager=True)
        lost = lost.unionByName(out)
        left = left.join(accepted, "id", "left_anti").join(out, "id", "left_anti").checkpoint(eager=True)
    return lost


def constrained_load(tables) -> tuple[dict[str, DataFrame], DataFrame]:
    """(accepted rows of every table, rejected rows as table_name, id, reason).

    The reason is 'column' for a broken column rule, else 'link' for a reference to a row that is missing or rejected, else
    'key' for a unique key that an accepted row of lower id holds. Rows repeating an id are one row.
    """
    accepted, rejected = {}, []
    for name, references in REFERENCES.items():
        work_dir(tables[name].sparkSession)
        rows = tables[name].dropDuplicates(["id"])
        reasons = [row_violations(rows, name).select("id", F.lit(0).alias("rank"))]
        for column, parent in references.items():
            ids = accepted[parent].select(F.col("id").alias(column))
            reasons.append(rows.where(F.col(column).isNotNull()).join(ids, column, "left_anti").select("id", F.lit(1).alias("rank")))
        bad = reduce(DataFrame.unionByName, reasons).groupBy("id").agg(F.min("rank").alias("rank")).checkpoint(eager=True)
        if name in KEYS:
            keys = key_rows(rows.join(bad, "id", "left_anti"), name, KEYS[name]).select("key_name", "k", "id")
            # With a single key the lowest id holds it, whatever else happens.
            losers = key_losers(keys) if len(KEYS[name]) > 1 else find_duplicates(keys.withColumn("table_name", F.lit(name)))
            bad = bad.unionByName(losers.select("id", F.lit(2).alias("rank"))).checkpoint(eager=True)
        accepted[name] = rows.join(bad, "id", "left_anti").select(*tables[name].columns)
        reason = F.element_at(F.array(*map(F.lit, ("column", "link", "key"))), F.col("rank") + 1)
        rejected.append(bad.select(F.lit(name).alias("table_name"), "id", reason.alias("reason")))
    return accepted, reduce(DataFrame.unionByName, rejected)
