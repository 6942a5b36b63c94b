"""Deletes that cascade to dependent rows, and account replacement by e-mail.

An account's delete set is the account, its notifications, its doctor profiles and their
availability ranges and slots. Any appointment, consultation note, review or audit-log row
pointing into the set blocks the whole delete of that account.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.slots import as_of_lit
from clinicflow.functions.text import email_key
from clinicflow.session import work_dir
from clinicflow.sources.schemas import columns_of


def delete_sets(tables, roots: DataFrame) -> DataFrame:
    """Per root account (``user_id``): ``blocked`` and ``n_rows`` = size of its delete set."""
    r = roots.select("user_id").distinct()
    docs = tables["medecins"].select(F.col("utilisateur_id").alias("user_id"), F.col("id").alias("medecin_id")) \
        .join(r, "user_id", "left_semi")
    slots = tables["creneaux"].select("medecin_id", F.col("id").alias("creneau_id")).join(docs, "medecin_id")
    dispo = tables["disponibilites"].select("medecin_id").join(docs, "medecin_id")

    def count_by_root(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))

    notif = tables["notifications"].select(F.col("user_id")).join(r, "user_id", "left_semi")
    sizes = (r.join(count_by_root(notif, "_nn"), "user_id", "left")
             .join(count_by_root(docs, "_nd"), "user_id", "left")
             .join(count_by_root(dispo, "_ndi"), "user_id", "left")
             .join(count_by_root(slots, "_ns"), "user_id", "left"))

    def blockers_via(df: DataFrame, col: str, targets: DataFrame, target_col: str) -> DataFrame:
        # distinct() collapses a heavily referenced id map-side before the semi join shuffles it.
        refs = df.select(F.col(col).alias(target_col)).where(F.col(target_col).isNotNull()).distinct()
        return targets.join(refs, target_col, "left_semi").select("user_id")

    rdv, notes, reviews, logs = (tables["rendez_vous"], tables["fiches_consultation"], tables["avis"],
                                 tables["admin_logs"])
    blocked = reduce(DataFrame.unionByName, [
        blockers_via(rdv, "patient_id", r, "user_id"),
        blockers_via(rdv, "medecin_id", docs, "medecin_id"),
        blockers_via(rdv, "creneau_id", slots, "creneau_id"),
        blockers_via(notes, "patient_id", r, "user_id"),
        blockers_via(notes, "medecin_id", docs, "medecin_id"),
        blockers_via(reviews, "patient_id", r, "user_id"),
        blockers_via(reviews, "medecin_id", docs, "medecin_id"),
        blockers_via(logs, "admin_id", r, "user_id"),
    ]).distinct().withColumn("blocked", F.lit(True))
    total = (F.lit(1) + F.coalesce(F.col("_nn"), F.lit(0)) + F.coalesce(F.col("_nd"), F.lit(0))
             + F.coalesce(F.col("_ndi"), F.lit(0)) + F.coalesce(F.col("_ns"), F.lit(0)))
    return (sizes.join(blocked, "user_id", "left")
            .select("user_id", F.coalesce(F.col("blocked"), F.lit(False)).alias("blocked"),
                    total.cast("bigint").alias("n_rows")))


def apply_deletes(tables, deleted: DataFrame) -> dict[str, DataFrame]:
    """Next state of the tables a delete touches, without the deleted accounts' delete sets."""
    d = deleted.select("user_id").distinct()
    docs = tables["medecins"].select(F.col("id").alias("medecin_id"), F.col("utilisateur_id").alias("user_id")) \
        .join(d, "user_id", "left_semi").select("medecin_id")
    return {
        "utilisateurs": tables["utilisateurs"].join(d, F.col("id") == F.col("user_id"), "left_anti"),
        "notifications": tables["notifications"].join(d, "user_id", "left_anti"),
        "medecins": tables["medecins"].join(docs, F.col("id") == F.col("medecin_id"), "left_anti"),
        "disponibilites": tables["disponibilites"].join(docs, "medecin_id", "left_anti"),
        "creneaux": tables["creneaux"].join(docs, "medecin_id", "left_anti"),
    }


def cascade_delete(tables, roots: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(per-root outcome 'deleted'/'blocked' with n_rows, next tables)."""
    work_dir(roots.sparkSession)
    # The per-root sets feed the report and every next table: compute them once.
    sets = delete_sets(tables, roots).checkpoint(eager=True)
    report = sets.select("user_id", F.when(F.col("blocked"), F.lit("blocked")).otherwise(F.lit("deleted")).alias("outcome"),
                         F.when(F.col("blocked"), F.lit(0)).otherwise(F.col("n_rows")).cast("bigint").alias("n_rows"))
    nxt = apply_deletes(tables, sets.where(~F.col("blocked")).select("user_id"))
    return report, nxt


def cascade_delete_suspended(tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Cascading delete of every account whose status is exactly suspended."""
    roots = tables["utilisateurs"].where(F.col("statut") == "suspendu").select(F.col("id").alias("user_id"))
    return cascade_delete(tables, roots)


def replace_accounts(tables, requests: DataFrame, start_id: int, as_of) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Replace every account holding a requested address by one fresh, verified, active admin.

    ``requests`` has request_seq, email and optionally prenom, nom, mot_de_passe. Addresses
    compare by ``email_key``; the last request per key supplies the new account. A key whose
    accounts include a blocked one is rejected whole. New ids start at ``start_id`` (above
    every id ever used) and increase with the key's last request_seq.
    """
    work_dir(requests.sparkSession)
    req = requests.withColumn("email_key", email_key("email")).where(F.col("email_key").isNotNull())
    for c in ("prenom", "nom", "mot_de_passe"):
        if c not in req.columns:
            req = req.withColumn(c, F.lit(None).cast("string"))
    last = (req.groupBy("email_key")
            .agg(F.max_by(F.struct("email", "prenom", "nom", "mot_de_passe"), "request_seq").alias("_r"),
                 F.max("request_seq").alias("_seq")))
    holders = (tables["utilisateurs"].select(F.col("id").alias("user_id"), email_key("email").alias("email_key"))
               .join(last.select("email_key"), "email_key", "inner"))
    sets = delete_sets(tables, holders.select("user_id")).join(holders, "user_id").checkpoint(eager=True)
    per_key = sets.groupBy("email_key").agg(F.max(F.col("blocked").cast("int")).alias("_blocked"),
                                            F.count(F.lit(1)).alias("_n"))
    outcome = (last.join(per_key, "email_key", "left")
               .select("email_key", "_r", "_seq",
                       F.when(F.coalesce(F.col("_blocked"), F.lit(0)) == 1, F.lit("rejected"))
                       .otherwise(F.lit("replaced")).alias("outcome"),
                       F.when(F.coalesce(F.col("_blocked"), F.lit(0)) == 1, F.lit(0))
                       .otherwise(F.coalesce(F.col("_n"), F.lit(0))).cast("bigint").alias("n_removed")))
    deleted = sets.join(outcome.where(F.col("outcome") == "replaced").select("email_key"), "email_key", "left_semi")
    nxt = apply_deletes(tables, deleted.select("user_id"))
    from clinicflow.sources.ids import assign_dense_ids

    now = as_of_lit(as_of)
    fresh = assign_dense_ids(
        outcome.where(F.col("outcome") == "replaced").select("_seq", "_r"), ["_seq"], start_id)
    new_rows = fresh.select(
        "id", F.lit("admin").alias("role"), F.col("_r.prenom").alias("prenom"), F.col("_r.nom").alias("nom"),
        F.col("_r.email").alias("email"), F.col("_r.mot_de_passe").alias("mot_de_passe"),
        F.lit(None).cast("string").alias("telephone"), F.lit(None).cast("date").alias("date_naissance"),
        F.lit(None).cast("string").alias("genre"), F.lit(True).alias("email_verifie"),
        F.lit(None).cast("string").alias("token_email"), F.lit("actif").alias("statut"),
        now.alias("created_at"), now.alias("updated_at"))
    nxt["utilisateurs"] = nxt["utilisateurs"].select(*columns_of("utilisateurs")).unionByName(new_rows)
    return outcome.select("email_key", "outcome", "n_removed"), nxt
