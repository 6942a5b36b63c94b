"""Reporting jobs: funnels, rates, occupancy, trends, audits and agendas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow import DEFAULT_AS_OF
from clinicflow.operators import analytics as an
from clinicflow.operators.sessions import admin_sessions as _admin_sessions
from clinicflow.session import new_run_dir
from clinicflow.sources.ids import max_id
from clinicflow.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def booking_funnel(spark, root):
    t = _t(spark, root)
    return an.booking_funnel(t["medecins"], t["demandes_rdv"], t["rendez_vous"])


def doctor_patient_stats(spark, root):
    t = _t(spark, root)
    return an.doctor_patient_stats(t["medecins"], t["rendez_vous"])


def cancellation_rates_monthly(spark, root):
    t = _t(spark, root)
    return an.cancellation_rates_monthly(t["rendez_vous"], t["creneaux"])


def booking_lead_time(spark, root):
    t = _t(spark, root)
    return an.booking_lead_time(t["rendez_vous"], t["creneaux"])


def top_doctors_by_specialty(spark, root):
    t = _t(spark, root)
    return an.top_doctors_by_specialty(t["medecins"], t["rendez_vous"])


def score_drift(spark, root):
    t = _t(spark, root)
    return an.score_drift(t["medecins"], t["avis"])


def rating_trend_monthly(spark, root):
    return an.rating_trend_monthly(_t(spark, root)["avis"])


def specialty_catalog(spark, root):
    return an.specialty_catalog(_t(spark, root)["medecins"])


def slot_occupancy_daily(spark, root):
    return an.slot_occupancy_daily(_t(spark, root)["creneaux"])


def weekday_hour_occupancy(spark, root):
    t = _t(spark, root)
    return an.weekday_hour_occupancy(t["creneaux"], t["rendez_vous"])


def stale_slot_status(spark, root):
    t = _t(spark, root)
    return an.stale_slot_status(t["creneaux"], t["rendez_vous"])


def next_free_slot(spark, root, as_of: str = DEFAULT_AS_OF):
    return an.next_free_slot(_t(spark, root)["creneaux"], as_of)


def free_slots_by_specialty(spark, root, as_of: str = DEFAULT_AS_OF):
    t = _t(spark, root)
    return an.free_slots_by_specialty(t["creneaux"], t["medecins"], as_of)


def overlapping_doctor_slots(spark, root):
    return an.overlapping_doctor_slots(_t(spark, root)["creneaux"])


def overlapping_patient_bookings(spark, root):
    t = _t(spark, root)
    return an.overlapping_patient_bookings(t["rendez_vous"], t["creneaux"])


def weekly_availability_hours(spark, root):
    return an.weekly_availability_hours(_t(spark, root)["disponibilites"])


def generate_slots(spark, root, from_date: str = "2025-10-01", to_date: str = "2025-10-31"):
    t = _t(spark, root)
    return an.generate_slots(t["disponibilites"], t["medecins"], t["creneaux"], from_date, to_date)


def publish_generated_slots(t: Tables, from_date: str, to_date: str) -> DataFrame:
    """Next creneaux: existing slots plus the generated ones under fresh increasing ids."""
    from clinicflow.sources.ids import assign_dense_ids

    new = an.generate_slots(t["disponibilites"], t["medecins"], t["creneaux"], from_date, to_date)
    ided = assign_dense_ids(new, ["date_creneau", "medecin_id", "heure_debut"], max_id(t["creneaux"]) + 1)
    return t["creneaux"].unionByName(ided.select(*t["creneaux"].columns))


def reminder_coverage(spark, root):
    t = _t(spark, root)
    return an.reminder_coverage(t["rendez_vous"], t["creneaux"])


def hot_slot_contention(spark, root):
    t = _t(spark, root)
    return an.hot_slot_contention(t["demandes_rdv"], t["rendez_vous"])


def reviews_without_visit(spark, root):
    t = _t(spark, root)
    return an.reviews_without_visit(t["avis"], t["rendez_vous"])


def consultation_mismatch(spark, root):
    t = _t(spark, root)
    return an.consultation_mismatch(t["fiches_consultation"], t["rendez_vous"])


def revisit_intervals(spark, root):
    return an.revisit_intervals(_t(spark, root)["fiches_consultation"])


def patient_cohort_retention(spark, root):
    t = _t(spark, root)
    return an.patient_cohort_retention(t["rendez_vous"], t["creneaux"])


def rebooking_runs(spark, root):
    return an.rebooking_runs(_t(spark, root)["rendez_vous"])


def doctor_daily_agenda(spark, root, as_of: str = DEFAULT_AS_OF):
    t = _t(spark, root)
    return an.doctor_daily_agenda(t["rendez_vous"], t["creneaux"], t["utilisateurs"], as_of)


def reminder_delivery_status(spark, root):
    return an.reminder_delivery_status(_t(spark, root)["receipts"])


def receipt_failure_hourly(spark, root):
    return an.receipt_failure_hourly(_t(spark, root)["receipts"])


def notification_backlog(spark, root):
    return an.notification_backlog(_t(spark, root)["notifications"])


def admin_activity_daily(spark, root):
    return an.admin_activity_daily(_t(spark, root)["admin_logs"])


def log_details_extract(spark, root):
    return an.log_details_extract(_t(spark, root)["admin_logs"])


def admin_sessions(spark, root):
    return _admin_sessions(_t(spark, root)["admin_logs"])


def run_cancellation_risk(spark: SparkSession, root: str, out_root: str | None = None):
    """Fit the cancellation model on appointments dated before July, save it, score the held-out
    July-August appointments, and score open appointments with the same saved model.

    Returns (held-out scores, open-appointment scores, model folder).
    """
    from pyspark.ml import PipelineModel

    from clinicflow.operators.risk import appointment_features, cancellation_risk as fit_and_score, score_open

    t = _t(spark, root)
    out = out_root or new_run_dir(spark, "cancellation_risk")
    scores, _ = fit_and_score(t["rendez_vous"], t["creneaux"], model_path=f"{out}/model")
    saved = PipelineModel.load(f"{out}/model")
    train = appointment_features(t["rendez_vous"], t["creneaux"]).where(
        F.col("label").isNotNull() & (F.col("date_creneau") < F.lit("2025-07-01").cast("date")))
    open_scores = score_open(saved, t["rendez_vous"], t["creneaux"], train)
    open_scores.write.mode("errorifexists").parquet(f"{out}/open_scores.parquet")
    return scores, spark.read.parquet(f"{out}/open_scores.parquet"), f"{out}/model"


def cancellation_risk(spark, root):
    scores, _, _ = run_cancellation_risk(spark, root)
    return scores


def open_appointment_risk(spark, root):
    _, open_scores, _ = run_cancellation_risk(spark, root)
    return open_scores


def approx_distinct_patients(spark, root):
    from clinicflow.operators.estimates import approx_distinct_patients as est

    return est(_t(spark, root)["rendez_vous"])


def approx_lead_time_quantiles(spark, root):
    from clinicflow.operators.estimates import approx_lead_time_quantiles as est

    t = _t(spark, root)
    return est(t["rendez_vous"], t["creneaux"], t["medecins"])


def approx_hot_slots(spark, root):
    from clinicflow.operators.estimates import approx_hot_slots as est

    return est(_t(spark, root)["demandes_rdv"])


def account_clusters(spark, root):
    from clinicflow.operators.clusters import account_clusters as clusters

    return clusters(_t(spark, root)["utilisateurs"])


ST = "(CAST(c.date_creneau AS TIMESTAMP) + to_seconds(c.heure_debut))"
AS_OF = f"TIMESTAMP '{DEFAULT_AS_OF}'"

BOOKING_FUNNEL_SQL = """
SELECT m.id AS medecin_id,
  CAST((SELECT count(*) FROM demandes_rdv d WHERE d.medecin_id = m.id) AS BIGINT) AS n_requests,
  CAST((SELECT count(*) FROM rendez_vous r WHERE r.medecin_id = m.id) AS BIGINT) AS n_appointments,
  CAST((SELECT count(*) FROM rendez_vous r WHERE r.medecin_id = m.id AND r.confirmation_patient = 'oui') AS BIGINT) AS n_confirmed,
  CAST((SELECT count(*) FROM rendez_vous r WHERE r.medecin_id = m.id AND r.statut = 'effectue') AS BIGINT) AS n_completed,
  CAST((SELECT count(*) FROM rendez_vous r WHERE r.medecin_id = m.id AND r.statut = 'annule') AS BIGINT) AS n_cancelled
FROM medecins m
"""

DOCTOR_PATIENT_STATS_SQL = """
WITH a AS (SELECT medecin_id, count(DISTINCT patient_id) AS np, count(*) FILTER (WHERE statut = 'effectue') AS c,
                  count(*) FILTER (WHERE statut = 'annule') AS x FROM rendez_vous GROUP BY medecin_id)
SELECT m.id AS medecin_id, CAST(coalesce(a.np, 0) AS INTEGER) AS nb_patients_total,
       CAST(coalesce(a.c, 0) AS BIGINT) AS n_completed, CAST(coalesce(a.x, 0) AS BIGINT) AS n_cancelled,
       CASE WHEN coalesce(a.c, 0) + coalesce(a.x, 0) = 0 THEN NULL
            ELSE CAST(((20000 * a.c + (a.c + a.x)) // (2 * (a.c + a.x))) / 100 AS DECIMAL(5,2)) END AS taux_reussite
FROM medecins m LEFT JOIN a ON a.medecin_id = m.id
"""

CANCELLATION_RATES_MONTHLY_SQL = """
SELECT r.medecin_id, CAST(date_trunc('month', c.date_creneau) AS DATE) AS month, count(*) AS n_appointments,
       count(*) FILTER (WHERE r.statut = 'annule') AS n_cancelled,
       (count(*) FILTER (WHERE r.statut = 'annule'))::DOUBLE / count(*) AS cancel_rate
FROM rendez_vous r JOIN creneaux c ON c.id = r.creneau_id GROUP BY 1, 2
"""

BOOKING_LEAD_TIME_SQL = f"""
WITH l AS (SELECT r.medecin_id, epoch_us({ST} - r.created_at) / 3.6e9 AS lead
           FROM rendez_vous r JOIN creneaux c ON c.id = r.creneau_id WHERE r.created_at IS NOT NULL)
SELECT medecin_id, count(*) AS n, avg(lead) AS avg_lead_hours, min(lead) AS min_lead_hours, max(lead) AS max_lead_hours,
       (count(*) FILTER (WHERE lead < 24))::DOUBLE / count(*) AS share_within_24h
FROM l GROUP BY medecin_id
"""

SLOT_OCCUPANCY_DAILY_SQL = """
SELECT medecin_id, date_creneau, count(*) AS n_slots, count(*) FILTER (WHERE statut = 'reserve') AS n_reserve,
       count(*) FILTER (WHERE statut = 'libre') AS n_libre, count(*) FILTER (WHERE statut = 'annule') AS n_annule,
       count(*) FILTER (WHERE statut IS NULL OR statut NOT IN ('reserve', 'libre', 'annule')) AS n_unknown,
       (count(*) FILTER (WHERE statut = 'reserve'))::DOUBLE / count(*) AS occupancy
FROM creneaux GROUP BY 1, 2
"""

WEEKDAY_HOUR_OCCUPANCY_SQL = """
WITH b AS (SELECT DISTINCT creneau_id FROM rendez_vous WHERE statut IN ('en_attente', 'confirme', 'effectue'))
SELECT CAST(isodow(c.date_creneau) AS INTEGER) AS weekday, CAST(floor(c.heure_debut / 3600) AS INTEGER) AS hour,
       count(*) AS n_slots, count(b.creneau_id) AS n_booked, count(b.creneau_id)::DOUBLE / count(*) AS share
FROM creneaux c LEFT JOIN b ON b.creneau_id = c.id GROUP BY 1, 2
"""

STALE_SLOT_STATUS_SQL = """
WITH h AS (SELECT DISTINCT creneau_id FROM rendez_vous WHERE statut IN ('en_attente', 'confirme', 'effectue'))
SELECT c.id AS creneau_id, c.statut,
       CASE WHEN h.creneau_id IS NOT NULL THEN 'held_not_reserved' ELSE 'reserved_not_held' END AS issue
FROM creneaux c LEFT JOIN h ON h.creneau_id = c.id
WHERE (h.creneau_id IS NOT NULL AND c.statut IS DISTINCT FROM 'reserve')
   OR (h.creneau_id IS NULL AND c.statut = 'reserve')
"""

NEXT_FREE_SLOT_SQL = f"""
WITH c AS (SELECT c.*, {ST} AS st FROM creneaux c WHERE c.statut = 'libre' AND {ST} > {AS_OF})
SELECT medecin_id, arg_min(id, (st, id)) AS creneau_id, arg_min(date_creneau, (st, id)) AS date_creneau,
       arg_min(heure_debut, (st, id)) AS heure_debut, count(*) AS n_free_after
FROM c GROUP BY medecin_id
"""

REMINDER_COVERAGE_SQL = """
SELECT CAST(date_trunc('month', c.date_creneau) AS DATE) AS month, count(*) AS n_completed,
       count(*) FILTER (WHERE r.email_rappel_envoye) AS n_reminded,
       (count(*) FILTER (WHERE r.email_rappel_envoye))::DOUBLE / count(*) AS share
FROM rendez_vous r JOIN creneaux c ON c.id = r.creneau_id WHERE r.statut = 'effectue' GROUP BY 1
"""

HOT_SLOT_CONTENTION_SQL = """
SELECT d.creneau_id, count(*) AS n_requests, count(DISTINCT d.patient_id) AS n_patients,
       min(d.request_seq) AS first_request_seq,
       d.creneau_id IN (SELECT creneau_id FROM rendez_vous) AS held
FROM demandes_rdv d GROUP BY d.creneau_id HAVING count(*) >= 2
"""

REVIEWS_WITHOUT_VISIT_SQL = """
SELECT DISTINCT a.id, a.patient_id, a.medecin_id, a.note FROM avis a
WHERE NOT EXISTS (SELECT 1 FROM rendez_vous r WHERE r.patient_id = a.patient_id AND r.medecin_id = a.medecin_id
                  AND r.statut = 'effectue')
"""

CONSULTATION_MISMATCH_SQL = """
WITH f AS (SELECT DISTINCT id, rendez_vous_id, medecin_id, patient_id FROM fiches_consultation)
SELECT f.id, f.rendez_vous_id, 'missing_appointment' AS issue FROM f
  WHERE f.rendez_vous_id NOT IN (SELECT id FROM rendez_vous)
UNION ALL SELECT f.id, f.rendez_vous_id, 'doctor_mismatch' FROM f JOIN rendez_vous r ON r.id = f.rendez_vous_id
  WHERE f.medecin_id IS DISTINCT FROM r.medecin_id
UNION ALL SELECT f.id, f.rendez_vous_id, 'patient_mismatch' FROM f JOIN rendez_vous r ON r.id = f.rendez_vous_id
  WHERE f.patient_id IS DISTINCT FROM r.patient_id
"""

REVISIT_INTERVALS_SQL = """
WITH f AS (SELECT DISTINCT id, patient_id, medecin_id, date_consultation FROM fiches_consultation),
w AS (SELECT *, lag(id) OVER (PARTITION BY patient_id, medecin_id ORDER BY date_consultation, id) AS prev_id,
             lag(date_consultation) OVER (PARTITION BY patient_id, medecin_id ORDER BY date_consultation, id) AS pd
      FROM f)
SELECT patient_id, medecin_id, id, prev_id,
       CAST(date_diff('day', CAST(pd AS DATE), CAST(date_consultation AS DATE)) AS INTEGER) AS days_since_prev
FROM w WHERE prev_id IS NOT NULL
"""

NOTIFICATION_BACKLOG_SQL = """
SELECT user_id, count(*) AS n_unread, min(created_at) AS oldest_unread,
       count(*) FILTER (WHERE type = 'rappel_rdv') AS n_unread_reminders
FROM notifications WHERE lue = false GROUP BY user_id
"""

ADMIN_ACTIVITY_DAILY_SQL = """
SELECT admin_id, CAST(created_at AS DATE) AS day, count(*) AS n_actions, count(DISTINCT action) AS n_kinds,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM admin_logs GROUP BY 1, 2
"""

RECEIPT_FAILURE_HOURLY_SQL = """
SELECT date_trunc('hour', attempted_at) AS hour, count(*) AS n_attempts, count(*) FILTER (WHERE NOT sent) AS n_failed,
       (count(*) FILTER (WHERE NOT sent))::DOUBLE / count(*) AS failure_rate
FROM (SELECT DISTINCT * FROM receipts) GROUP BY 1
"""

REMINDER_DELIVERY_STATUS_SQL = """
WITH r AS (SELECT DISTINCT * FROM receipts)
SELECT rdv_id, count(*) AS attempts, coalesce(bool_or(sent), false) AS delivered, min(attempted_at) AS first_attempt,
       max(attempted_at) AS last_attempt,
       (SELECT x.erreur FROM r x WHERE x.rdv_id = r.rdv_id AND NOT x.sent
        ORDER BY x.attempted_at DESC, x.erreur DESC NULLS LAST LIMIT 1) AS last_error
FROM r GROUP BY rdv_id
"""

SCORE_DRIFT_SQL = """
WITH a AS (SELECT medecin_id, count(*) AS n, CAST(sum(note) AS BIGINT) AS s
           FROM (SELECT DISTINCT id, medecin_id, note FROM avis) GROUP BY medecin_id),
j AS (SELECT m.id AS medecin_id, m.score_confiance AS stored,
             CAST(sign(a.s) * ((200 * abs(a.s) + a.n) // (2 * a.n)) / 100 AS DECIMAL(4,2)) AS recomputed
      FROM medecins m JOIN a ON a.medecin_id = m.id)
SELECT medecin_id, stored, recomputed, CAST(recomputed - stored AS DECIMAL(5,2)) AS drift FROM j
WHERE stored IS NULL OR stored <> recomputed
"""

RATING_TREND_MONTHLY_SQL = """
WITH d AS (SELECT DISTINCT id, medecin_id, note, created_at FROM avis),
m AS (SELECT medecin_id, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS n, sum(note) AS s
      FROM d GROUP BY 1, 2)
SELECT medecin_id, month, n AS n_reviews, s::DOUBLE / n AS mean_note,
       CAST(sum(n) OVER w AS BIGINT) AS cum_reviews, (sum(s) OVER w)::DOUBLE / sum(n) OVER w AS cum_mean_note
FROM m WINDOW w AS (PARTITION BY medecin_id ORDER BY month NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PATIENT_COHORT_RETENTION_SQL = """
WITH pm AS (SELECT DISTINCT r.patient_id, CAST(date_trunc('month', c.date_creneau) AS DATE) AS month
            FROM rendez_vous r JOIN creneaux c ON c.id = r.creneau_id
            WHERE r.statut IS NOT NULL AND r.statut <> 'annule'),
co AS (SELECT patient_id, min(month) AS cohort FROM pm GROUP BY patient_id),
sz AS (SELECT cohort, count(*) AS cohort_size FROM co GROUP BY cohort)
SELECT co.cohort, CAST(date_diff('month', co.cohort, pm.month) AS INTEGER) AS months_after,
       count(*) AS n_patients, any_value(sz.cohort_size) AS cohort_size
FROM pm JOIN co USING (patient_id) JOIN sz USING (cohort) GROUP BY 1, 2
"""

REBOOKING_RUNS_SQL = """
WITH r AS (SELECT id, patient_id, medecin_id, statut, created_at FROM rendez_vous WHERE created_at IS NOT NULL),
w AS (SELECT *, coalesce(sum(CASE WHEN statut = 'annule' THEN 0 ELSE 1 END) OVER (PARTITION BY patient_id, medecin_id
        ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run FROM r)
SELECT patient_id, medecin_id, arg_min(id, (created_at, id)) AS first_id, arg_max(id, (created_at, id)) AS last_id,
       CAST(count(*) AS INTEGER) AS length, coalesce(arg_max(statut, (created_at, id)) = 'effectue', false) AS ends_completed
FROM w GROUP BY patient_id, medecin_id, run HAVING count(*) >= 2
"""

SPECIALTY_CATALOG_SQL = """
WITH d AS (SELECT id, specialite, rtrim(ltrim(lower(strip_accents(specialite)))) AS k FROM medecins
           WHERE specialite IS NOT NULL),
s AS (SELECT k, specialite, count(DISTINCT id) AS n FROM d GROUP BY 1, 2)
SELECT k AS specialty_key, (SELECT count(DISTINCT id) FROM d WHERE d.k = s.k) AS n_doctors,
       count(*) AS n_spellings, arg_min(specialite, (-n, specialite)) AS display
FROM s GROUP BY k
"""

TOP_DOCTORS_BY_SPECIALTY_SQL = """
WITH c AS (SELECT medecin_id, count(*) AS n FROM rendez_vous WHERE statut = 'effectue' GROUP BY 1),
d AS (SELECT rtrim(ltrim(lower(strip_accents(m.specialite)))) AS k, m.id AS medecin_id, c.n
      FROM medecins m JOIN c ON c.medecin_id = m.id WHERE m.specialite IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY n DESC, medecin_id) AS rk FROM d)
SELECT k AS specialty_key, CAST(rk AS INTEGER) AS rank, medecin_id, n AS n_completed FROM r WHERE rk <= 3
"""

FREE_SLOTS_BY_SPECIALTY_SQL = f"""
SELECT rtrim(ltrim(lower(strip_accents(m.specialite)))) AS specialty_key, c.date_creneau,
       count(DISTINCT c.id) AS n_free, count(DISTINCT c.medecin_id) AS n_doctors
FROM creneaux c JOIN medecins m ON m.id = c.medecin_id
WHERE c.statut = 'libre' AND {ST} > {AS_OF} AND c.date_creneau <= CAST({AS_OF} AS DATE) + INTERVAL 14 DAY
  AND m.specialite IS NOT NULL
GROUP BY 1, 2
"""

OVERLAPPING_DOCTOR_SLOTS_SQL = """
WITH c AS (SELECT id, medecin_id, CAST(date_creneau AS TIMESTAMP) + to_seconds(heure_debut) AS s,
                  CAST(date_creneau AS TIMESTAMP) + to_seconds(heure_fin) AS e FROM creneaux)
SELECT a.medecin_id, a.id AS creneau_id_a, b.id AS creneau_id_b, a.s = b.s AS same_start
FROM c a JOIN c b ON a.medecin_id = b.medecin_id AND a.id < b.id AND a.s < b.e AND b.s < a.e
WHERE a.e > a.s AND b.e > b.s
"""

OVERLAPPING_PATIENT_BOOKINGS_SQL = """
WITH l AS (SELECT r.id, r.patient_id, CAST(c.date_creneau AS TIMESTAMP) + to_seconds(c.heure_debut) AS s,
                  CAST(c.date_creneau AS TIMESTAMP) + to_seconds(c.heure_fin) AS e
           FROM rendez_vous r JOIN creneaux c ON c.id = r.creneau_id
           WHERE r.statut IN ('en_attente', 'confirme', 'effectue'))
SELECT a.patient_id, a.id AS rdv_id_a, b.id AS rdv_id_b
FROM l a JOIN l b ON a.patient_id = b.patient_id AND a.id < b.id AND a.s < b.e AND b.s < a.e
WHERE a.e > a.s AND b.e > b.s
"""

GENERATE_SLOTS_SQL = """
WITH len AS (SELECT id AS medecin_id, CASE WHEN type_creneau IN ('15', '20', '30') THEN CAST(type_creneau AS INTEGER)
                                           ELSE 20 END * 60 AS l FROM medecins),
days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2025-10-01', DATE '2025-11-01', INTERVAL 1 DAY) t(d)),
g AS (SELECT DISTINCT x.medecin_id, days.d AS date_creneau, CAST(s.s AS INTEGER) AS heure_debut, len.l
      FROM disponibilites x JOIN len ON len.medecin_id = x.medecin_id
      JOIN days ON isodow(days.d) = x.jour_semaine
      CROSS JOIN LATERAL (SELECT unnest(range(x.heure_debut, x.heure_fin - len.l + 1, len.l)) AS s) s
      WHERE x.actif AND x.heure_fin > x.heure_debut)
SELECT g.medecin_id, g.date_creneau, g.heure_debut, CAST(g.heure_debut + g.l AS INTEGER) AS heure_fin, 'libre' AS statut
FROM g WHERE NOT EXISTS (SELECT 1 FROM creneaux c WHERE c.medecin_id = g.medecin_id AND c.date_creneau = g.date_creneau
                         AND c.heure_debut = g.heure_debut)
"""

WEEKLY_AVAILABILITY_HOURS_SQL = """
WITH u AS (SELECT * FROM disponibilites WHERE actif AND jour_semaine BETWEEN 1 AND 7 AND heure_fin > heure_debut),
w AS (SELECT *, max(heure_fin) OVER (PARTITION BY medecin_id, jour_semaine ORDER BY heure_debut, heure_fin, id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM u),
i AS (SELECT *, sum(CASE WHEN pe IS NULL OR heure_debut > pe THEN 1 ELSE 0 END) OVER (PARTITION BY medecin_id,
                jour_semaine ORDER BY heure_debut, heure_fin, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS isl
      FROM w),
s AS (SELECT medecin_id, jour_semaine, max(heure_fin) - min(heure_debut) AS len FROM i GROUP BY 1, 2, isl)
SELECT medecin_id, sum(len)::DOUBLE / 3600 AS hours, count(DISTINCT jour_semaine) AS n_days FROM s GROUP BY 1
"""

DOCTOR_DAILY_AGENDA_SQL = f"""
SELECT r.medecin_id, c.date_creneau, count(*) AS n_appointments,
       list({{'heure_debut': c.heure_debut, 'heure_fin': c.heure_fin, 'rdv_id': r.id, 'patient_id': r.patient_id,
              'patient_nom': u.nom, 'statut': r.statut, 'confirmation_patient': r.confirmation_patient}}
            ORDER BY c.heure_debut, r.id) AS agenda
FROM rendez_vous r JOIN creneaux c ON c.id = r.creneau_id LEFT JOIN utilisateurs u ON u.id = r.patient_id
WHERE r.statut IN ('en_attente', 'confirme')
  AND c.date_creneau BETWEEN CAST({AS_OF} AS DATE) AND CAST({AS_OF} AS DATE) + INTERVAL 6 DAY
GROUP BY 1, 2
"""

ADMIN_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT id, admin_id, action, created_at FROM admin_logs WHERE created_at IS NOT NULL),
w AS (SELECT *, lag(created_at) OVER (PARTITION BY admin_id ORDER BY created_at, id) AS p FROM d),
s AS (SELECT *, sum(CASE WHEN p IS NULL OR created_at > p + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY admin_id ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM w)
SELECT admin_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS n_actions,
       count(*) FILTER (WHERE action = 'consulter_dossier') AS n_records
FROM s GROUP BY admin_id, sn
UNION ALL
SELECT admin_id, NULL, NULL, count(DISTINCT id), count(DISTINCT id) FILTER (WHERE action = 'consulter_dossier')
FROM admin_logs WHERE created_at IS NULL GROUP BY admin_id
"""


def access_without_confirmation(spark, root):
    t = _t(spark, root)
    return an.access_without_confirmation(t["rdv_changes"], t["rendez_vous"])


def reminder_effect_monthly(spark, root):
    t = _t(spark, root)
    return an.reminder_effect_monthly(t["rendez_vous"], t["creneaux"])


ACCESS_WITHOUT_CONFIRMATION_SQL = """
WITH e AS (
  SELECT DISTINCT seq, rdv_id, medecin_id, patient_id,
    coalesce(op = 'update' AND new_confirmation = 'oui' AND old_confirmation IS NOT NULL AND old_confirmation <> 'oui', false) AS conf,
    coalesce(op = 'update' AND new_statut = 'effectue' AND old_statut IS NOT NULL AND old_statut <> 'effectue', false) AS comp
  FROM rdv_changes),
a AS (SELECT medecin_id, patient_id, arg_max(CASE WHEN comp THEN 'complet' ELSE 'basique' END, seq) AS lvl,
             arg_max(rdv_id, seq) FILTER (WHERE comp) AS rid
      FROM e WHERE conf OR comp GROUP BY 1, 2)
SELECT a.medecin_id, a.patient_id, a.rid AS rendez_vous_id, r.statut AS rdv_statut, r.confirmation_patient
FROM a LEFT JOIN rendez_vous r ON r.id = a.rid
WHERE a.lvl = 'complet' AND r.confirmation_patient IS DISTINCT FROM 'oui'
"""

REMINDER_EFFECT_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', c.date_creneau) AS DATE) AS month, coalesce(r.email_rappel_envoye, false) AS reminded,
       count(*) AS n_appointments, count(*) FILTER (WHERE r.statut = 'annule') AS n_cancelled,
       (count(*) FILTER (WHERE r.statut = 'annule'))::DOUBLE / count(*) AS cancel_rate
FROM rendez_vous r JOIN creneaux c ON c.id = r.creneau_id GROUP BY 1, 2
"""


def doctor_weekly_utilization(spark, root):
    t = _t(spark, root)
    return an.doctor_weekly_utilization(t["creneaux"], t["rendez_vous"], t["disponibilites"])


DOCTOR_WEEKLY_UTILIZATION_SQL = f"""
WITH held AS (SELECT DISTINCT creneau_id FROM rendez_vous WHERE statut IN ('en_attente', 'confirme', 'effectue')),
w AS (SELECT c.medecin_id, CAST(date_trunc('week', c.date_creneau) AS DATE) AS week_start,
             sum(CASE WHEN c.heure_fin > c.heure_debut THEN c.heure_fin - c.heure_debut ELSE 0 END) / 3600.0 AS slot_hours,
             sum(CASE WHEN h.creneau_id IS NOT NULL AND c.heure_fin > c.heure_debut
                      THEN c.heure_fin - c.heure_debut ELSE 0 END) / 3600.0 AS booked_hours
      FROM creneaux c LEFT JOIN held h ON h.creneau_id = c.id GROUP BY 1, 2),
a AS ({WEEKLY_AVAILABILITY_HOURS_SQL})
SELECT w.medecin_id, w.week_start, w.slot_hours, w.booked_hours, a.hours AS available_hours,
       w.booked_hours / a.hours AS utilization
FROM w LEFT JOIN a ON a.medecin_id = w.medecin_id
"""
