"""Jobs around patients: waiting list, delays, duplicate accounts, medical records, personal data, status history, demand."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow import DEFAULT_AS_OF
from clinicflow.operators import accounts, delays, forecast, history, protected, records, waiting
from clinicflow.session import new_run_dir, work_dir
from clinicflow.sources.ids import assign_dense_ids, max_id
from clinicflow.sources.schemas import PATIENT_SERVICE_DDL, TABLE_DDL, columns_of
from clinicflow.sources.snapshots import publish_snapshot, read_manifest, read_published
from clinicflow.sources.tables import Tables, published_tables


def _with_messages(t: Tables, messages: DataFrame) -> DataFrame:
    return t["notifications"].unionByName(messages.select(*columns_of("notifications")))


def run_waiting_list_matching(t: Tables, out_root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Offer free slots to waiting patients; publish the next waiting list, slots and notifications together. Returns the
    matches. A second run on the published tables matches nothing."""
    work_dir(t.spark)
    matches = waiting.match_waiting_list(t["file_attente"], t["utilisateurs"], t["creneaux"], as_of).checkpoint(eager=True)
    messages = assign_dense_ids(waiting.offer_notifications(matches, as_of), ["request_id"], max_id(t["notifications"]) + 1)
    publish_snapshot(t.spark, out_root, {
        "file_attente": waiting.mark_notified(t["file_attente"], matches),
        "creneaux": waiting.reserve_slots(t["creneaux"], matches),
        "notifications": _with_messages(t, messages)}, {"as_of": str(as_of)})
    return matches


def waiting_list_matching(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return run_waiting_list_matching(Tables(spark, root), new_run_dir(spark, "waiting_list_matching"), as_of)


def run_delay_notifications(t: Tables, out_root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Tell patients of reported delays; publish the next notifications and reports together. Returns the messages."""
    work_dir(t.spark)
    found = delays.delay_notifications(t["retards_medecin"], t["rendez_vous"], t["creneaux"], t["utilisateurs"], as_of)
    messages = assign_dense_ids(found, ["rdv_id"], max_id(t["notifications"]) + 1).checkpoint(eager=True)
    publish_snapshot(t.spark, out_root, {"notifications": _with_messages(t, messages),
                                         "retards_medecin": delays.mark_announced(t["retards_medecin"])}, {"as_of": str(as_of)})
    return messages.select("id", *found.columns)


def delay_notifications(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return run_delay_notifications(Tables(spark, root), new_run_dir(spark, "delay_notifications"), as_of)


def run_status_history(spark: SparkSession, out_root: str, changes: DataFrame) -> DataFrame:
    """Extend the status history published under ``out_root`` by a later part of the change feed, or begin it."""
    if "historique_statuts" in (read_manifest(spark, out_root) or {}).get("current", {}):
        table = history.extend_status_history(published_tables(spark, out_root, "")["historique_statuts"], changes)
    else:
        table = history.status_history(changes)
    publish_snapshot(spark, out_root, {"historique_statuts": table})
    return read_published(spark, out_root, "historique_statuts")


def appointment_status_history(spark: SparkSession, root: str) -> DataFrame:
    return run_status_history(spark, new_run_dir(spark, "status_history"), Tables(spark, root)["rdv_changes"])


def run_merge_duplicate_accounts(t: Tables, out_root: str) -> DataFrame:
    """Merge accounts registered twice and publish every table that refers to accounts, together with the report and the
    unique keys that repeat since. Returns the report, one row per removed account."""
    work_dir(t.spark)
    merged = accounts.merged_accounts(t["utilisateurs"]).checkpoint(eager=True)
    nxt = accounts.merge_accounts(t, merged)
    top = max(max_id(t["utilisateurs"]), int((read_manifest(t.spark, out_root) or {}).get("max_user_id", 0)))
    publish_snapshot(t.spark, out_root, {**nxt, "merge_report": accounts.count_moved(t, merged),
                                         "repeated_keys": accounts.repeated_account_keys(nxt, merged)}, {"max_user_id": top})
    return read_published(t.spark, out_root, "merge_report")


def merge_duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    return run_merge_duplicate_accounts(Tables(spark, root), new_run_dir(spark, "merge_duplicate_accounts"))


def doctor_record_view(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return records.doctor_record_view(t["rdv_changes"], t["dossiers_medicaux"], t["confidentialite_patient"], t["fiches_consultation"])


def run_personal_data_export(t: Tables, out: str) -> None:
    """Write one JSON document per account under the new folder ``out``."""
    records.personal_data(t).write.option("ignoreNullFields", "false").json(out)


def personal_data_export(spark: SparkSession, root: str) -> DataFrame:
    return records.personal_data(Tables(spark, root))


def protected_visit_statistics(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    t = Tables(spark, root)
    return protected.protected_visit_statistics(t["fiches_consultation"], t["medecins"], t["utilisateurs"], k)


def run_pseudonymized_copy(t: Tables, out_root: str, key: str | None = None) -> DataFrame:
    """Publish a copy of all tables without personal details. The secret key decides the new ids: give the same one to make
    later copies that fit this one. Without it a new key is drawn and forgotten; it is never written. Returns rows and persons per table."""
    key = key or secrets.token_hex(32)
    names = [*TABLE_DDL, *PATIENT_SERVICE_DDL]
    publish_snapshot(t.spark, out_root, {n: protected.pseudonymized(t[n], n, key) for n in names})
    counts = []
    for name in names:
        person = protected.person_column(name)
        persons = F.count_distinct(person) if person else F.lit(0)
        counts.append(read_published(t.spark, out_root, name).agg(F.count(F.lit(1)).alias("n_rows"), persons.cast("bigint").alias("n_persons"))
                      .select(F.lit(name).alias("table_name"), "n_rows", "n_persons"))
    return reduce(DataFrame.unionByName, counts)


def pseudonymized_copy(spark: SparkSession, root: str) -> DataFrame:
    return run_pseudonymized_copy(Tables(spark, root), new_run_dir(spark, "pseudonymized_copy"))


def run_demand_forecast(t: Tables, out: str, from_week: str) -> DataFrame:
    """Train on all appointments dated before the Monday ``from_week``, save the model as the table ``out``/model, and
    forecast with what was saved. ``forecast.forecast_demand`` gives later weeks from the same model."""
    work_dir(t.spark)
    demand = forecast.weekly_demand(t["rendez_vous"], t["creneaux"], t["medecins"], from_week).checkpoint(eager=True)
    forecast.fit_demand(demand, from_week).write.parquet(f"{out}/model")
    return forecast.forecast_demand(t.spark.read.parquet(f"{out}/model"), from_week)


def specialty_demand_forecast(spark: SparkSession, root: str, from_week: str = "2025-08-04") -> DataFrame:
    return run_demand_forecast(Tables(spark, root), new_run_dir(spark, "demand_forecast"), from_week)


APPOINTMENT_STATUS_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT seq, rdv_id, new_statut, new_confirmation, changed_at FROM rdv_changes),
p AS (SELECT *, row_number() OVER w AS k, lag(new_statut) OVER w AS s, lag(new_confirmation) OVER w AS c
      FROM e WINDOW w AS (PARTITION BY rdv_id ORDER BY seq))
SELECT rdv_id, seq AS first_seq, new_statut AS statut, new_confirmation AS confirmation, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY rdv_id ORDER BY seq) AS valid_to
FROM p WHERE k = 1 OR new_statut IS DISTINCT FROM s OR new_confirmation IS DISTINCT FROM c
"""

WAITING_LIST_MATCHING_SQL = f"""
WITH q AS (
  SELECT min_by(id, (created_at IS NULL, created_at, id)) AS id, patient_id, medecin_id, date_souhaitee,
         min_by(created_at, (created_at IS NULL, created_at, id)) AS arrived
  FROM file_attente WHERE statut = 'en_attente' AND patient_id IN (SELECT id FROM utilisateurs) GROUP BY ALL),
f AS (
  SELECT medecin_id, date_creneau, heure_debut, min(id) AS creneau_id FROM creneaux
  WHERE CAST(date_creneau AS TIMESTAMP) + to_seconds(heure_debut) > TIMESTAMP '{DEFAULT_AS_OF}'
  GROUP BY ALL HAVING bool_and(coalesce(statut = 'libre', false))),
fk AS (SELECT *, row_number() OVER (PARTITION BY medecin_id, date_creneau ORDER BY heure_debut) AS k FROM f),
qk AS (SELECT *, row_number() OVER (PARTITION BY medecin_id, date_souhaitee ORDER BY arrived NULLS LAST, id) AS k FROM q),
d AS (SELECT qk.id AS request_id, qk.patient_id, fk.* EXCLUDE (k) FROM qk
      JOIN fk ON fk.medecin_id = qk.medecin_id AND fk.date_creneau = qk.date_souhaitee AND fk.k = qk.k),
l AS (SELECT *, row_number() OVER (PARTITION BY medecin_id ORDER BY date_creneau, heure_debut) AS k
      FROM f WHERE creneau_id NOT IN (SELECT creneau_id FROM d))
SELECT request_id, patient_id, medecin_id, creneau_id, date_creneau, heure_debut FROM d
UNION ALL
SELECT qk.id, qk.patient_id, l.medecin_id, l.creneau_id, l.date_creneau, l.heure_debut
FROM qk JOIN l ON l.medecin_id = qk.medecin_id AND l.k = qk.k WHERE qk.date_souhaitee IS NULL
"""

MERGE_DUPLICATE_ACCOUNTS_SQL = """
WITH u AS (SELECT id, role, rtrim(strip_accents(lower(email)), ' ') AS k FROM utilisateurs WHERE email IS NOT NULL),
m AS (SELECT u.id AS removed_id, g.kept_id FROM u JOIN (SELECT k, role, min(id) AS kept_id FROM u GROUP BY ALL) g
      ON g.k = u.k AND g.role = u.role WHERE u.id > g.kept_id),
r AS (
  SELECT 1 AS t, id, utilisateur_id AS a FROM medecins UNION SELECT 2, id, patient_id FROM rendez_vous
  UNION SELECT 3, seq, patient_id FROM rdv_changes UNION SELECT 4, request_seq, patient_id FROM demandes_rdv
  UNION SELECT 5, id, patient_id FROM fiches_consultation UNION SELECT 6, id, patient_id FROM avis
  UNION SELECT 7, id, user_id FROM notifications UNION SELECT 8, id, admin_id FROM admin_logs
  UNION SELECT 9, id, patient_id FROM file_attente UNION SELECT 10, id, patient_id FROM dossiers_medicaux
  UNION SELECT 11, id, patient_id FROM confidentialite_patient)
SELECT m.removed_id, m.kept_id, count(r.a) AS n_moved FROM m LEFT JOIN r ON r.a = m.removed_id GROUP BY ALL
"""

DOCTOR_RECORD_VIEW_SQL = """
WITH e AS (
  SELECT DISTINCT seq, rdv_id, medecin_id, patient_id,
    coalesce(op = 'update' AND new_confirmation = 'oui' AND old_confirmation <> 'oui', false) AS conf,
    coalesce(op = 'update' AND new_statut = 'effectue' AND old_statut <> 'effectue', false) AS comp FROM rdv_changes),
a AS (SELECT medecin_id, patient_id, arg_max(CASE WHEN comp THEN 'complet' ELSE 'basique' END, seq) AS niveau_acces
      FROM e WHERE conf OR comp GROUP BY ALL),
p AS (SELECT patient_id, bool_or(coalesce(masquer_historique, false)) AS h, bool_or(coalesce(masquer_allergies, false)) AS al,
             bool_or(coalesce(masquer_antecedents, false)) AS an FROM confidentialite_patient GROUP BY patient_id),
v AS (SELECT patient_id, count(DISTINCT id) AS n, max(date_consultation) AS d FROM fiches_consultation GROUP BY patient_id)
SELECT a.medecin_id, d.id AS dossier_id, a.patient_id, a.niveau_acces, d.groupe_sanguin,
       CASE WHEN NOT coalesce(p.al, false) THEN d.allergies END AS allergies,
       CASE WHEN niveau_acces = 'complet' AND NOT coalesce(p.an, false) THEN d.antecedents END AS antecedents,
       CASE WHEN niveau_acces = 'complet' THEN d.maladies_chroniques END AS maladies_chroniques,
       CASE WHEN niveau_acces = 'complet' THEN d.traitements END AS traitements,
       CASE WHEN niveau_acces = 'complet' THEN d.notes_generales END AS notes_generales,
       CASE WHEN niveau_acces = 'complet' AND NOT coalesce(p.h, false) THEN coalesce(v.n, 0) END AS n_consultations,
       CASE WHEN niveau_acces = 'complet' AND NOT coalesce(p.h, false) THEN v.d END AS derniere_consultation
FROM a JOIN dossiers_medicaux d ON d.patient_id = a.patient_id
LEFT JOIN p ON p.patient_id = a.patient_id LEFT JOIN v ON v.patient_id = a.patient_id
"""
