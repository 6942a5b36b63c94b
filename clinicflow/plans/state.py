"""Jobs over the appointment change feed and the consultation notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.operators import changes as ch
from clinicflow.operators import state
from clinicflow.session import new_run_dir
from clinicflow.sources.schemas import DERIVED_DDL, columns_of
from clinicflow.sources.snapshots import publish_snapshot, read_manifest
from clinicflow.sources.tables import Tables, published_tables


def slot_status(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return state.slot_status(t["creneaux"], t["rdv_changes"])


def record_access(spark: SparkSession, root: str) -> DataFrame:
    return state.record_access(Tables(spark, root)["rdv_changes"])


def relationship_history(spark: SparkSession, root: str) -> DataFrame:
    return state.relationship_history(Tables(spark, root)["fiches_consultation"])


def apply_appointment_changes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ch.apply_appointment_changes(t["rendez_vous"], t["rdv_changes"])


# The columns that a refresh can change, with the key that says which row is which.
REFRESHED = {"creneaux": ["id", "statut"], "medecins": ["id", "score_confiance"],
             **{name: columns_of(name) for name in DERIVED_DDL}}


def run_refresh_derived_state(t: Tables, out_root: str) -> DataFrame:
    """Rebuild slot statuses, trust scores, record access and visit history, and publish the four tables together.

    Returns per table the rows written and how many of them differ from the version before: the given slots and
    doctors, and the access and history tables that ``out_root`` holds (without these, all rows count as changed).
    Repeated rows are written once. A second run on the published tables with the same events changes nothing.
    """
    spark = t.spark
    before = {"creneaux": t["creneaux"], "medecins": t["medecins"]}
    published = (read_manifest(spark, out_root) or {}).get("current", {})
    if published:
        earlier = published_tables(spark, out_root, t.root)
        before |= {name: earlier[name] for name in DERIVED_DDL if name in published}
    publish_snapshot(spark, out_root, {
        "creneaux": state.slot_status(t["creneaux"], t["rdv_changes"]).distinct(),
        "medecins": state.trust_scores(t["medecins"], t["avis"]).distinct(),
        "acces_dossier": state.record_access(t["rdv_changes"]),
        "historique_relation": state.relationship_history(t["fiches_consultation"])})
    now = published_tables(spark, out_root, t.root)
    counts = []
    for name, columns in REFRESHED.items():
        n = now[name].count()
        counts.append((name, n, state.changed_rows(now[name], before[name], columns).count() if name in before else n))
    return spark.createDataFrame(counts, "table_name string, n_rows bigint, n_changed bigint")


def run_merge_consultations(spark: SparkSession, out_root: str, delta: DataFrame) -> bool:
    """Merge newly entered consultations into the visit history published under ``out_root``, once.

    The table ``merged_deltas``, published together with the history, records what was merged: the number of distinct
    consultations and a checksum of their ids. A delta that is already in it, as after a stop between publishing and
    reporting, changes nothing. Returns whether the delta was merged now.
    """
    ids = delta.select("id").distinct()
    mark = ids.agg(F.count(F.lit(1)).alias("n_consultations"), F.expr("bit_xor(xxhash64(id))").alias("checksum"))
    current = (read_manifest(spark, out_root) or {}).get("current", {})
    earlier = published_tables(spark, out_root, "") if current else {}
    if "merged_deltas" in current:
        done = earlier["merged_deltas"]
        if mark.join(done, ["n_consultations", "checksum"], "left_semi").count():
            return False
        mark = done.unionByName(mark)
    if "historique_relation" in current:
        history = state.merge_relationship_history(earlier["historique_relation"], delta)
    else:
        history = state.relationship_history(delta)
    publish_snapshot(spark, out_root, {"historique_relation": history, "merged_deltas": mark.coalesce(1)})
    return True


def run_merge_changes(spark: SparkSession, out_root: str, delta: DataFrame) -> None:
    """Merge a later part of the change feed into the record access published under ``out_root``. The last event decides,
    so merging the same part again changes nothing."""
    current = (read_manifest(spark, out_root) or {}).get("current", {})
    if "acces_dossier" in current:
        access = state.merge_record_access(published_tables(spark, out_root, "")["acces_dossier"], delta)
    else:
        access = state.record_access(delta)
    publish_snapshot(spark, out_root, {"acces_dossier": access})


def run_apply_changes(t: Tables, out_root: str) -> dict:
    """Publish the next rendez_vous: every appointment with the status and answer of its last event."""
    return publish_snapshot(t.spark, out_root, {"rendez_vous": ch.apply_appointment_changes(t["rendez_vous"], t["rdv_changes"])})


def refresh_derived_state(spark: SparkSession, root: str) -> DataFrame:
    return run_refresh_derived_state(Tables(spark, root), new_run_dir(spark, "refresh_derived_state"))


def change_replay_consistency(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ch.change_replay_consistency(t["rendez_vous"], t["rdv_changes"])


def change_order_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return ch.change_order_anomalies(Tables(spark, root)["rdv_changes"])


SLOT_STATUS_SQL = """
WITH ev AS (
  SELECT creneau_id, arg_max(v, seq) AS v FROM (
    SELECT DISTINCT seq, creneau_id,
           CASE WHEN op = 'insert' THEN 'reserve' WHEN op = 'update' AND new_statut = 'annule' THEN 'libre' END AS v
    FROM rdv_changes) WHERE v IS NOT NULL GROUP BY creneau_id)
SELECT c.id, c.medecin_id, c.date_creneau, c.heure_debut, c.heure_fin, coalesce(ev.v, c.statut) AS statut
FROM creneaux c LEFT JOIN ev ON ev.creneau_id = c.id
"""

RECORD_ACCESS_SQL = """
WITH e AS (
  SELECT DISTINCT seq, rdv_id, medecin_id, patient_id,
    coalesce(op = 'update' AND new_confirmation = 'oui' AND old_confirmation IS NOT NULL AND old_confirmation <> 'oui', false) AS conf,
    coalesce(op = 'update' AND new_statut = 'effectue' AND old_statut IS NOT NULL AND old_statut <> 'effectue', false) AS comp
  FROM rdv_changes),
f AS (SELECT * FROM e WHERE conf OR comp)
SELECT medecin_id, patient_id,
       arg_max(CASE WHEN comp THEN 'complet' ELSE 'basique' END, seq) AS niveau_acces,
       coalesce(arg_max(rdv_id, seq) FILTER (WHERE conf), arg_min(rdv_id, seq) FILTER (WHERE comp)) AS rendez_vous_id
FROM f GROUP BY medecin_id, patient_id
"""

RELATIONSHIP_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT id, patient_id, medecin_id, date_consultation FROM fiches_consultation),
g AS (SELECT patient_id, medecin_id, CAST(count(*) AS INTEGER) AS n,
             CAST(arg_max(date_consultation, id) AS DATE) AS last_d FROM d GROUP BY patient_id, medecin_id)
SELECT patient_id, medecin_id, n AS nb_consultations, last_d AS derniere_visite, n >= 2 AS patient_regulier,
       CAST(CASE WHEN n = 1 THEN 0 ELSE n + 1 END AS INTEGER) AS priorite
FROM g
"""

CHANGE_REPLAY_CONSISTENCY_SQL = """
WITH l AS (SELECT rdv_id, arg_max(new_statut, seq) AS s, arg_max(new_confirmation, seq) AS c,
                  max(seq) AS m FROM rdv_changes GROUP BY rdv_id),
last AS (SELECT DISTINCT x.rdv_id, x.new_statut AS s, x.new_confirmation AS c
         FROM rdv_changes x JOIN l ON l.rdv_id = x.rdv_id AND l.m = x.seq)
SELECT r.id, r.statut, last.s AS replay_statut, r.confirmation_patient, last.c AS replay_confirmation
FROM rendez_vous r JOIN last ON last.rdv_id = r.id
WHERE r.statut IS DISTINCT FROM last.s OR r.confirmation_patient IS DISTINCT FROM last.c
"""

CHANGE_ORDER_ANOMALIES_SQL = """
WITH e AS (SELECT DISTINCT * FROM rdv_changes),
w AS (SELECT *,
        max(changed_at) OVER (PARTITION BY rdv_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx,
        lag(seq) OVER (PARTITION BY rdv_id ORDER BY seq) AS pseq,
        lag(new_statut) OVER (PARTITION BY rdv_id ORDER BY seq) AS pst,
        lag(new_confirmation) OVER (PARTITION BY rdv_id ORDER BY seq) AS pconf,
        coalesce(max(CASE WHEN op = 'insert' THEN 1 ELSE 0 END) OVER (PARTITION BY rdv_id ORDER BY seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pins
      FROM e)
SELECT seq, rdv_id, 'time_order' AS anomaly FROM w WHERE changed_at < mx
UNION ALL SELECT seq, rdv_id, 'broken_chain' FROM w WHERE op = 'update' AND pseq IS NOT NULL
  AND (old_statut IS DISTINCT FROM pst OR old_confirmation IS DISTINCT FROM pconf)
UNION ALL SELECT seq, rdv_id, 'no_insert' FROM w WHERE op = 'update' AND pins = 0
UNION ALL SELECT seq, rdv_id, 'double_insert' FROM w WHERE op = 'insert' AND pins = 1
"""

APPLY_APPOINTMENT_CHANGES_SQL = """
WITH e AS (SELECT DISTINCT * FROM rdv_changes),
l AS (SELECT rdv_id, max(seq) AS m, min(seq) AS f FROM e GROUP BY rdv_id),
last AS (SELECT e.* FROM e JOIN l ON l.rdv_id = e.rdv_id AND e.seq = l.m),
first AS (SELECT e.rdv_id, e.changed_at FROM e JOIN l ON l.rdv_id = e.rdv_id AND e.seq = l.f)
SELECT r.id, r.patient_id, r.medecin_id, r.creneau_id,
       CASE WHEN x.rdv_id IS NULL THEN r.statut ELSE coalesce(x.new_statut, r.statut) END AS statut,
       CASE WHEN x.rdv_id IS NULL THEN r.confirmation_patient
            ELSE coalesce(x.new_confirmation, r.confirmation_patient) END AS confirmation_patient,
       r.email_rappel_envoye, r.date_rappel_envoye, r.motif, r.notes_patient, r.created_at,
       CASE WHEN x.rdv_id IS NOT NULL AND (coalesce(x.new_statut, r.statut) IS DISTINCT FROM r.statut
              OR coalesce(x.new_confirmation, r.confirmation_patient) IS DISTINCT FROM r.confirmation_patient)
            THEN x.changed_at ELSE r.updated_at END AS updated_at
FROM rendez_vous r LEFT JOIN last x ON x.rdv_id = r.id
UNION ALL
SELECT x.rdv_id, x.patient_id, x.medecin_id, x.creneau_id, x.new_statut, x.new_confirmation, false,
       CAST(NULL AS TIMESTAMP), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), f.changed_at, x.changed_at
FROM last x JOIN first f ON f.rdv_id = x.rdv_id
WHERE NOT EXISTS (SELECT 1 FROM rendez_vous r WHERE r.id = x.rdv_id)
"""
