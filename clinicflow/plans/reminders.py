"""The hourly job and its steps: reminders due tomorrow, delivery bookkeeping, sweeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow import DEFAULT_AS_OF
from clinicflow.operators import changes as ch
from clinicflow.operators import reminders as rm
from clinicflow.operators import state, sweeps
from clinicflow.session import new_run_dir, work_dir
from clinicflow.sources.ids import assign_dense_ids, max_id
from clinicflow.sources.schemas import columns_of
from clinicflow.sources.snapshots import publish_snapshot, read_manifest, read_published
from clinicflow.sources.tables import REPLACE_KEYS, Tables, with_changes


def due_reminders(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return rm.due_reminders(t["rendez_vous"], t["creneaux"], t["utilisateurs"], t["medecins"], as_of)


def reminder_outbox(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, app_name: str = "Clinique",
                    base_url: str = "https://rdv.example.org") -> DataFrame:
    return rm.reminder_outbox(due_reminders(spark, root, as_of), app_name, base_url)


def _sent_due(t: Tables, as_of) -> DataFrame:
    due = rm.due_reminders(t["rendez_vous"], t["creneaux"], t["utilisateurs"], t["medecins"], as_of)
    return rm.delivered(due, t["receipts"])


def mark_reminded(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return rm.mark_reminded(t["rendez_vous"], _sent_due(t, as_of).select("rdv_id"), as_of)


def with_notification_ids(rows: DataFrame, notifications: DataFrame) -> DataFrame:
    """Fresh notification ids above every existing one, increasing with rdv_id."""
    return assign_dense_ids(rows, ["rdv_id"], max_id(notifications) + 1)


def reminder_notifications(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    rows = rm.reminder_notifications(_sent_due(t, as_of), as_of)
    return with_notification_ids(rows, t["notifications"]).select(
        "id", "rdv_id", "user_id", "type", "titre", "message", "lue", "envoye_email", "created_at")


def complete_past_appointments(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return sweeps.complete_past_appointments(t["rendez_vous"], t["creneaux"], as_of)


def expire_slots(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return sweeps.expire_slots(t["creneaux"], as_of)


def appointment_changes(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, start_seq: int = 1) -> DataFrame:
    t = Tables(spark, root)
    before = t["rendez_vous"]
    after = sweeps.complete_past_appointments(before, t["creneaux"], as_of)
    return ch.appointment_changes(before, after, start_seq, as_of)


FOLD_AFTER = 24  # runs whose changes to a table are kept apart


def run_hourly_maintenance(t: Tables, out_root: str, as_of: str = DEFAULT_AS_OF,
                           app_name: str = "Clinique", base_url: str = "https://rdv.example.org",
                           prior_access: DataFrame | None = None, changed_only: bool = False) -> dict:
    """Run the hourly job on one snapshot and publish every output table together.

    Writes: the reminder outbox, next rendez_vous (reminder flags, completed statuses),
    notifications with the new reminders appended, next creneaux (expired slots), the
    change events of the completion sweep appended to rdv_changes, and record access
    brought up to date with those events: merged into ``prior_access`` (the previous run's
    table) when given, else computed once over the whole feed. Returns the manifest, which
    carries the counts.

    With ``changed_only`` the run publishes only what it changed - appointments and slots whose
    row changed, the new notifications and change events, and the access rows of touched pairs -
    instead of rewriting the large tables every hour; ``apply_published_changes`` rebuilds the
    next tables from the base tables and such a run. Once FOLD_AFTER such runs have added to a
    table, the next one writes it in full, so that reading it stays cheap.
    """
    spark = t.spark
    work_dir(spark)
    rdv, slots = t["rendez_vous"], t["creneaux"]
    # The due set is small; checkpointing it keeps the later steps from re-running the joins.
    due = rm.due_reminders(rdv, slots, t["utilisateurs"], t["medecins"], as_of).checkpoint(eager=True)
    outbox = rm.reminder_outbox(due, app_name, base_url)
    sent_ids = rm.delivered(due.select("rdv_id"), t["receipts"]).checkpoint(eager=True)
    sent_due = due.join(sent_ids, "rdv_id", "left_semi")
    rdv1 = rm.mark_reminded(rdv, sent_ids, as_of)
    notes = with_notification_ids(rm.reminder_notifications(sent_due, as_of), t["notifications"])
    notifications = t["notifications"].unionByName(notes.select(*columns_of("notifications")))
    completed_ids = sweeps.past_open_ids(rdv1, slots, as_of).checkpoint(eager=True)
    rdv2 = sweeps.complete_past_appointments(rdv1, slots, as_of, completed_ids)
    next_seq = max_id(t["rdv_changes"], "seq") + 1
    events = ch.appointment_changes(rdv1.join(completed_ids, F.col("id") == F.col("rdv_id"), "left_semi"),
                                    rdv2.join(completed_ids, F.col("id") == F.col("rdv_id"), "left_semi"),
                                    next_seq, as_of)
    events = events.checkpoint(eager=True)
    if prior_access is not None:
        access = state.merge_record_access(prior_access, events)
    else:
        access = state.record_access(t["rdv_changes"].unionByName(events))
    slots2 = sweeps.expire_slots(slots, as_of)
    counts = {
        "n_due": due.count(),
        "n_sent": sent_ids.count(),
        "n_completed": completed_ids.count(),
        "n_expired": slots.where(sweeps.expire_condition(as_of)).count(),
    }
    counts["n_failed"] = counts["n_due"] - counts["n_sent"]
    whole = {
        "reminder_outbox": outbox,
        "rendez_vous": rdv2,
        "notifications": notifications,
        "creneaux": slots2,
        "rdv_changes": t["rdv_changes"].unionByName(events),
        "acces_dossier": access,
    }
    if changed_only:
        touched = sent_ids.select(F.col("rdv_id").alias("_t")).unionByName(
            completed_ids.select(F.col("rdv_id").alias("_t"))).distinct()
        pairs = events.select("medecin_id", "patient_id").distinct()
        tables = {
            "reminder_outbox": outbox,
            "rendez_vous": rdv2.join(touched, F.col("id") == F.col("_t"), "left_semi"),
            "notifications": notes.select(*columns_of("notifications")),
            "creneaux": slots2.join(slots.where(sweeps.expire_condition(as_of)).select(F.col("id").alias("_e")),
                                    F.col("id") == F.col("_e"), "left_semi"),
            "rdv_changes": events,
            "acces_dossier": access.join(pairs, ["medecin_id", "patient_id"], "left_semi"),
        }
        changes = {"rendez_vous", "notifications", "creneaux", "rdv_changes"}
        if prior_access is None:  # no earlier access table to change
            tables["acces_dossier"] = access
        else:
            changes.add("acces_dossier")
        published = (read_manifest(spark, out_root) or {}).get("current", {})
        for name in [n for n in changes if len(published.get(n, {"changes": []})["changes"]) >= FOLD_AFTER]:
            tables[name] = whole[name]
            changes.remove(name)
        extra = {"as_of": str(as_of), "counts": counts, "changed_only": True}
        return publish_snapshot(spark, out_root, tables, extra, frozenset(changes))
    return publish_snapshot(spark, out_root, whole, {"as_of": str(as_of), "counts": counts})


def apply_published_changes(base: dict[str, DataFrame], spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """Next tables from base tables and a ``changed_only`` run: changed rows replace base rows by key,
    new notifications and change events are appended."""
    current, out = read_manifest(spark, out_root)["current"], {}
    for name in ("rendez_vous", "creneaux", "acces_dossier", "notifications", "rdv_changes"):
        if name not in base:
            continue
        rows = read_published(spark, out_root, name)
        out[name] = with_changes(base[name], [rows], REPLACE_KEYS.get(name)) if current[name]["changes"] else rows
    return out


COUNT_COLUMNS = ["n_due", "n_sent", "n_failed", "n_completed", "n_expired"]


def hourly_maintenance(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    manifest = run_hourly_maintenance(Tables(spark, root), new_run_dir(spark, "hourly_maintenance"), as_of)
    c = manifest["counts"]
    return spark.createDataFrame([tuple(int(c[k]) for k in COUNT_COLUMNS)],
                                 ", ".join(f"{k} bigint" for k in COUNT_COLUMNS))


END_TS = "(CAST(c.date_creneau AS TIMESTAMP) + to_seconds(c.heure_fin))"

COMPLETE_PAST_APPOINTMENTS_SQL = f"""
WITH hit AS (
  SELECT r.id FROM rendez_vous r JOIN creneaux c ON c.id = r.creneau_id
  WHERE r.statut IN ('en_attente', 'confirme') AND {END_TS} < TIMESTAMP '{DEFAULT_AS_OF}')
SELECT r.id, r.patient_id, r.medecin_id, r.creneau_id,
       CASE WHEN h.id IS NOT NULL THEN 'effectue' ELSE r.statut END AS statut,
       r.confirmation_patient, r.email_rappel_envoye, r.date_rappel_envoye, r.motif, r.notes_patient, r.created_at,
       CASE WHEN h.id IS NOT NULL THEN TIMESTAMP '{DEFAULT_AS_OF}' ELSE r.updated_at END AS updated_at
FROM rendez_vous r LEFT JOIN hit h ON h.id = r.id
"""

EXPIRE_SLOTS_SQL = f"""
SELECT c.id, c.medecin_id, c.date_creneau, c.heure_debut, c.heure_fin,
       CASE WHEN c.statut = 'libre' AND {END_TS} < TIMESTAMP '{DEFAULT_AS_OF}' - INTERVAL 24 HOUR
            THEN 'annule' ELSE c.statut END AS statut
FROM creneaux c
"""

APPOINTMENT_CHANGES_SQL = f"""
WITH after AS ({COMPLETE_PAST_APPOINTMENTS_SQL}),
d AS (
  SELECT a.*, b.id AS bid, b.statut AS old_statut, b.confirmation_patient AS old_confirmation
  FROM after a LEFT JOIN rendez_vous b ON b.id = a.id
  WHERE b.id IS NULL OR (a.patient_id, a.medecin_id, a.creneau_id, a.statut, a.confirmation_patient,
        a.email_rappel_envoye, a.date_rappel_envoye, a.motif, a.notes_patient, a.created_at, a.updated_at)
        IS DISTINCT FROM (b.patient_id, b.medecin_id, b.creneau_id, b.statut, b.confirmation_patient,
        b.email_rappel_envoye, b.date_rappel_envoye, b.motif, b.notes_patient, b.created_at, b.updated_at))
SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS seq,
       CASE WHEN bid IS NULL THEN 'insert' ELSE 'update' END AS op, id AS rdv_id, patient_id, medecin_id, creneau_id,
       old_statut, statut AS new_statut, old_confirmation, confirmation_patient AS new_confirmation,
       TIMESTAMP '{DEFAULT_AS_OF}' AS changed_at
FROM d
"""
