"""Booking admission and insertion, and cascading account deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow import DEFAULT_AS_OF
from clinicflow.operators import analytics, bookings, deletes, state
from clinicflow.session import new_run_dir
from clinicflow.sources.ids import assign_dense_ids, max_id
from clinicflow.sources.snapshots import publish_snapshot, read_manifest
from clinicflow.sources.tables import Tables, published_tables


def admit_bookings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bookings.admit_bookings(t["demandes_rdv"], t["utilisateurs"], t["medecins"], t["creneaux"], t["rendez_vous"])


def book_requests(t: Tables, as_of: str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Next rendez_vous with accepted requests appended, their insert events, and next creneaux."""
    nxt, added = bookings.append_bookings(t["demandes_rdv"], t["utilisateurs"], t["medecins"], t["creneaux"],
                                          t["rendez_vous"], as_of)
    events = bookings.insert_events(added, max_id(t["rdv_changes"], "seq") + 1)
    return {"rendez_vous": nxt, "rdv_changes": t["rdv_changes"].unionByName(events), "new_events": events,
            "creneaux": state.slot_status(t["creneaux"], events)}


def append_bookings(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    nxt, _ = bookings.append_bookings(t["demandes_rdv"], t["utilisateurs"], t["medecins"], t["creneaux"],
                                      t["rendez_vous"], as_of)
    return nxt


def cascade_delete_users(spark: SparkSession, root: str) -> DataFrame:
    report, _ = deletes.cascade_delete_suspended(Tables(spark, root))
    return report


def run_slot_generation(t: Tables, out_root: str, from_date: str = "2025-10-01", to_date: str = "2025-10-31") -> DataFrame:
    """Publish the next creneaux: all slots so far and, under ids never used before, those that weekly availability adds
    for the dates given. A second run for the same dates adds none. Returns the published table."""
    manifest = read_manifest(t.spark, out_root) or {}
    start = max(max_id(t["creneaux"]), int(manifest.get("max_slot_id", 0))) + 1
    new = analytics.generate_slots(t["disponibilites"], t["medecins"], t["creneaux"], from_date, to_date)
    new = assign_dense_ids(new, ["medecin_id", "date_creneau", "heure_debut"], start)
    nxt = t["creneaux"].unionByName(new)
    publish_snapshot(t.spark, out_root, {"creneaux": nxt}, {"max_slot_id": max(max_id(nxt), start - 1)})
    return published_tables(t.spark, out_root, t.root)["creneaux"]


def slot_generation_publish(spark: SparkSession, root: str) -> DataFrame:
    return run_slot_generation(Tables(spark, root), new_run_dir(spark, "slot_generation"))


ADMIT_BOOKINGS_SQL = """
WITH f AS (
  SELECT d.request_seq, d.patient_id, d.medecin_id, d.creneau_id,
         (d.patient_id NOT IN (SELECT id FROM utilisateurs) OR d.medecin_id NOT IN (SELECT id FROM medecins)
          OR d.creneau_id NOT IN (SELECT id FROM creneaux)) AS orphan
  FROM demandes_rdv d),
first AS (SELECT creneau_id, min(request_seq) AS s FROM f WHERE NOT orphan GROUP BY creneau_id)
SELECT f.request_seq, f.patient_id, f.medecin_id, f.creneau_id,
       CASE WHEN f.orphan THEN 'orphaned'
            WHEN f.creneau_id IN (SELECT creneau_id FROM rendez_vous) OR f.request_seq > first.s THEN 'slot_taken'
            ELSE 'accepted' END AS outcome
FROM f LEFT JOIN first ON first.creneau_id = f.creneau_id
"""

CASCADE_DELETE_USERS_SQL = """
WITH r AS (SELECT id AS user_id FROM utilisateurs WHERE statut = 'suspendu'),
d AS (SELECT m.utilisateur_id AS user_id, m.id AS medecin_id FROM medecins m JOIN r ON r.user_id = m.utilisateur_id),
s AS (SELECT d.user_id, c.id AS creneau_id FROM creneaux c JOIN d ON d.medecin_id = c.medecin_id),
blocked AS (
  SELECT user_id FROM r WHERE user_id IN (SELECT patient_id FROM rendez_vous)
     OR user_id IN (SELECT patient_id FROM fiches_consultation) OR user_id IN (SELECT patient_id FROM avis)
     OR user_id IN (SELECT admin_id FROM admin_logs)
  UNION SELECT user_id FROM d WHERE medecin_id IN (SELECT medecin_id FROM rendez_vous)
     OR medecin_id IN (SELECT medecin_id FROM fiches_consultation) OR medecin_id IN (SELECT medecin_id FROM avis)
  UNION SELECT user_id FROM s WHERE creneau_id IN (SELECT creneau_id FROM rendez_vous)),
size AS (
  SELECT r.user_id, 1
    + (SELECT count(*) FROM notifications n WHERE n.user_id = r.user_id)
    + (SELECT count(*) FROM d WHERE d.user_id = r.user_id)
    + (SELECT count(*) FROM disponibilites x JOIN d ON d.medecin_id = x.medecin_id WHERE d.user_id = r.user_id)
    + (SELECT count(*) FROM s WHERE s.user_id = r.user_id) AS n
  FROM r)
SELECT size.user_id, CASE WHEN b.user_id IS NULL THEN 'deleted' ELSE 'blocked' END AS outcome,
       CAST(CASE WHEN b.user_id IS NULL THEN size.n ELSE 0 END AS BIGINT) AS n_rows
FROM size LEFT JOIN (SELECT DISTINCT user_id FROM blocked) b ON b.user_id = size.user_id
"""


def run_bookings(t: Tables, out_root: str, as_of: str = DEFAULT_AS_OF) -> dict:
    """Admit and append the requests, then publish next rendez_vous, rdv_changes and creneaux together."""
    out = book_requests(t, as_of)
    return publish_snapshot(t.spark, out_root, {k: out[k] for k in ("rendez_vous", "rdv_changes", "creneaux")},
                            {"as_of": str(as_of)})


def run_cascade_delete(t: Tables, out_root: str) -> dict:
    """Delete suspended accounts with their dependants and publish the next state of the touched tables."""
    top = id_high_water(t, out_root)
    report, nxt = deletes.cascade_delete_suspended(t)
    return publish_snapshot(t.spark, out_root, {**nxt, "delete_report": report}, {"max_user_id": top})


def id_high_water(t: Tables, out_root: str) -> int:
    """The highest account id ever used: the larger of the table's maximum and the last published mark."""
    manifest = read_manifest(t.spark, out_root) or {}
    return max(max_id(t["utilisateurs"]), int(manifest.get("max_user_id", 0)))


def run_replace_accounts(t: Tables, requests: DataFrame, out_root: str, as_of: str = DEFAULT_AS_OF) -> dict:
    """Replace accounts by e-mail and publish the next tables. The manifest keeps the highest id used,
    taken before any delete, so a later run never hands out an id again."""
    start = id_high_water(t, out_root) + 1
    report, nxt = deletes.replace_accounts(t, requests, start, as_of)
    report = report.checkpoint(eager=True)
    added = report.where("outcome = 'replaced'").count()  # each got the next id
    return publish_snapshot(t.spark, out_root, {**nxt, "replace_report": report}, {"max_user_id": start - 1 + added})
