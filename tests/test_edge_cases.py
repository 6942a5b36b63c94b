"""Hand-built rows for the boundary rules of each job.

All accounts, names, addresses, phone numbers and texts below are made up for the tests; the
malformed JSON and over-long values are deliberately corrupted input.
"""

from decimal import Decimal

from pyspark.sql import functions as F

from clinicflow.operators import analytics, changes, deletes, integrity, reminders, state, sweeps, views
from clinicflow.operators.estimates import heavy_hitters
from clinicflow.sources.tables import Tables

from helpers import d, frame, ts

AS_OF = "2025-09-01 11:00:00"


def _people(spark):
    users = frame(spark, "utilisateurs", [
        {"id": 1, "role": "admin", "prenom": "Ana", "nom": "Admin", "email": "a@example.org", "statut": "actif"},
        {"id": 2, "role": "medecin", "prenom": "Lea", "nom": "Martin", "email": "m@example.org", "statut": "actif"},
        {"id": 3, "role": "patient", "prenom": "Zoé", "nom": "Roux", "email": "z@example.org", "statut": "suspendu"},
    ])
    doctors = frame(spark, "medecins", [{"id": 10, "utilisateur_id": 2, "specialite": "Cardiologie",
                                          "localisation": None, "type_creneau": "20"}])
    return users, doctors


def test_reminder_window_bounds_and_flags(spark):
    users, doctors = _people(spark)
    # Slots starting at as_of + 23h - 1s, + 23h, + 25h, + 25h + 1s (2025-09-02 09:59:59 ... 12:00:01).
    starts = [35999, 36000, 43200, 43201]
    slots = frame(spark, "creneaux", [{"id": 100 + i, "medecin_id": 10, "date_creneau": d("2025-09-02"),
                                       "heure_debut": s, "heure_fin": s + 1200, "statut": "reserve"}
                                      for i, s in enumerate(starts)]
                  + [{"id": 200 + i, "medecin_id": 10, "date_creneau": d("2025-09-02"), "heure_debut": 40000,
                      "heure_fin": 41200, "statut": "reserve"} for i in range(4)])
    rdv = frame(spark, "rendez_vous", [
        {"id": i, "patient_id": 3, "medecin_id": 10, "creneau_id": 100 + i, "statut": "confirme",
         "email_rappel_envoye": False} for i in range(4)] + [
        {"id": 10, "patient_id": 3, "medecin_id": 10, "creneau_id": 200, "statut": "confirme", "email_rappel_envoye": None},
        {"id": 11, "patient_id": 3, "medecin_id": 10, "creneau_id": 201, "statut": None, "email_rappel_envoye": False},
        {"id": 12, "patient_id": 3, "medecin_id": 10, "creneau_id": 202, "statut": "en_attente",
         "confirmation_patient": "non", "email_rappel_envoye": False},
        {"id": 13, "patient_id": 3, "medecin_id": 10, "creneau_id": 203, "statut": "annule", "email_rappel_envoye": False},
    ])
    due = reminders.due_reminders(rdv, slots, users, doctors, AS_OF)
    assert sorted(r.rdv_id for r in due.collect()) == [1, 2, 12]


def test_outbox_rendering(spark):
    due = spark.createDataFrame(
        [(1, 3, None, d("2024-08-01"), 32759, 33900, "Zoé", "Roux", "z@example.org", "Lea", "Martin", "Cardio", None),
         (2, 3, "0", d("2025-12-25"), 3600, 4500, "Al<b>", "Nu", "n@example.org", "Lea", "Martin", "Cardio", "' '"),
         (3, 3, "Suivi <b> & bilan", d("2025-03-09"), 0, 900, "Al", None, "n@example.org", "Lea", "Martin", "Cardio", "0")],
        "rdv_id long, patient_id long, motif string, date_creneau date, heure_debut int, heure_fin int, "
        "patient_prenom string, patient_nom string, patient_email string, med_prenom string, med_nom string, "
        "specialite string, localisation string")
    out = {r.rdv_id: r for r in reminders.reminder_outbox(due).collect()}
    assert out[1].date_fr == "1 août 2024" and out[1].heure_debut == "09:05" and out[1].lieu == "Non précisé"
    assert out[1].motif_txt is None and out[2].motif_txt is None
    assert out[2].lieu == "' '" and out[3].lieu == "Non précisé"
    assert out[2].date_fr == "25 décembre 2025" and out[2].heure_debut == "01:00"
    assert out[3].recipient_name is None and out[1].recipient_name == "Zoé Roux"
    assert out[1].subject == "⏰ Clinique – Rappel : RDV demain à 09:05 avec Dr. Martin"
    assert out[1].confirm_url == "https://rdv.example.org/backend/api-patient.php?action=confirmer_rdv&rdv_id=1"
    assert "Al&lt;b&gt;" in out[2].body and "<b>" not in out[3].body.replace("<li>", "")
    assert "Suivi &lt;b&gt; &amp; bilan" in out[3].body
    for r in out.values():
        assert r.date_fr in r.body and r.heure_fin in r.body and "Cardio" in r.body and "Martin" in r.body


def test_mark_reminded_counts_only_successful_receipts(spark):
    rdv = frame(spark, "rendez_vous", [{"id": i, "patient_id": 3, "medecin_id": 10, "creneau_id": i,
                                        "statut": "confirme", "email_rappel_envoye": False} for i in range(1, 5)])
    receipts = frame(spark, "receipts", [
        {"rdv_id": 1, "sent": True, "attempted_at": ts("2025-09-01 11:00:00")},
        {"rdv_id": 2, "sent": False, "attempted_at": ts("2025-09-01 11:00:00")},
        {"rdv_id": 4, "sent": True, "attempted_at": ts("2025-09-01 11:00:00")},
        {"rdv_id": 4, "sent": True, "attempted_at": ts("2025-09-01 11:00:00")}])
    due_ids = spark.createDataFrame([(1,), (2,), (3,), (4,)], "rdv_id long")
    sent = reminders.delivered(due_ids, receipts)
    out = {r.id: r for r in reminders.mark_reminded(rdv, sent, AS_OF).collect()}
    assert [out[i].email_rappel_envoye for i in range(1, 5)] == [True, False, False, True]
    assert out[1].date_rappel_envoye == ts(AS_OF) and out[2].date_rappel_envoye is None
    assert len(out) == 4


def test_sweeps_use_strict_end_comparisons(spark):
    slots = frame(spark, "creneaux", [
        {"id": 1, "medecin_id": 10, "date_creneau": d("2025-09-01"), "heure_debut": 38399, "heure_fin": 39599, "statut": "reserve"},
        {"id": 2, "medecin_id": 10, "date_creneau": d("2025-09-01"), "heure_debut": 38400, "heure_fin": 39600, "statut": "reserve"},
        {"id": 3, "medecin_id": 10, "date_creneau": d("2025-08-31"), "heure_debut": 38399, "heure_fin": 39599, "statut": "libre"},
        {"id": 4, "medecin_id": 10, "date_creneau": d("2025-08-31"), "heure_debut": 38400, "heure_fin": 39600, "statut": "libre"},
        {"id": 5, "medecin_id": 10, "date_creneau": d("2025-01-01"), "heure_debut": 38400, "heure_fin": 39600, "statut": "reserve"},
        {"id": 6, "medecin_id": 10, "date_creneau": d("2025-01-01"), "heure_debut": 38400, "heure_fin": 39600, "statut": None},
        # Ends after midnight: its end looks earlier than its start and is taken as is.
        {"id": 7, "medecin_id": 10, "date_creneau": d("2025-09-01"), "heure_debut": 85500, "heure_fin": 600, "statut": "reserve"},
    ])
    rdv = frame(spark, "rendez_vous", [
        {"id": 1, "patient_id": 3, "medecin_id": 10, "creneau_id": 1, "statut": "confirme", "confirmation_patient": "non"},
        {"id": 2, "patient_id": 3, "medecin_id": 10, "creneau_id": 2, "statut": "en_attente"},
        {"id": 7, "patient_id": 3, "medecin_id": 10, "creneau_id": 7, "statut": "en_attente"},
        {"id": 8, "patient_id": 3, "medecin_id": 10, "creneau_id": 999, "statut": "en_attente"}])
    done = {r.id: r.statut for r in sweeps.complete_past_appointments(rdv, slots, AS_OF).collect()}
    assert done == {1: "effectue", 2: "en_attente", 7: "effectue", 8: "en_attente"}
    expired = {r.id: r.statut for r in sweeps.expire_slots(slots, AS_OF).collect()}
    assert expired[3] == "annule" and expired[4] == "libre" and expired[5] == "reserve" and expired[6] is None
    again = sweeps.complete_past_appointments(sweeps.complete_past_appointments(rdv, slots, AS_OF), slots, AS_OF)
    assert {r.id: r.statut for r in again.collect()} == done


def _changes(spark, rows):
    base = {"patient_id": 3, "medecin_id": 10, "creneau_id": 100, "changed_at": ts("2025-01-01 00:00:00")}
    return frame(spark, "rdv_changes", [{**base, **r} for r in rows])


def test_record_access_rules(spark):
    ev = _changes(spark, [
        # pair (10, 3): confirm 1, complete 1, confirm 2 -> basique, rdv 2
        {"seq": 1, "op": "update", "rdv_id": 1, "old_confirmation": "sans_reponse", "new_confirmation": "oui"},
        {"seq": 2, "op": "update", "rdv_id": 1, "old_statut": "confirme", "new_statut": "effectue"},
        {"seq": 3, "op": "update", "rdv_id": 2, "old_confirmation": "non", "new_confirmation": "oui"},
        {"seq": 3, "op": "update", "rdv_id": 2, "old_confirmation": "non", "new_confirmation": "oui"},
        # pair (11, 3): confirm 1 then complete 2 -> complet, rdv 1
        {"seq": 4, "op": "update", "rdv_id": 5, "medecin_id": 11, "old_confirmation": "non", "new_confirmation": "oui"},
        {"seq": 5, "op": "update", "rdv_id": 6, "medecin_id": 11, "old_statut": "en_attente", "new_statut": "effectue"},
        # pair (12, 3): one update both confirms and completes -> complet, rdv 7
        {"seq": 6, "op": "update", "rdv_id": 7, "medecin_id": 12, "old_statut": "confirme", "new_statut": "effectue",
         "old_confirmation": "non", "new_confirmation": "oui"},
        # pair (13, 3): NULL old confirmation fires nothing; inserts never count
        {"seq": 7, "op": "update", "rdv_id": 8, "medecin_id": 13, "old_confirmation": None, "new_confirmation": "oui"},
        {"seq": 8, "op": "insert", "rdv_id": 9, "medecin_id": 13, "new_statut": "effectue", "new_confirmation": "oui"},
        # pair (14, 3): only completions -> rdv of the first completion
        {"seq": 9, "op": "update", "rdv_id": 11, "medecin_id": 14, "old_statut": "confirme", "new_statut": "effectue"},
        {"seq": 10, "op": "update", "rdv_id": 12, "medecin_id": 14, "old_statut": "confirme", "new_statut": "effectue"},
    ])
    got = {(r.medecin_id, r.patient_id): (r.niveau_acces, r.rendez_vous_id) for r in state.record_access(ev).collect()}
    assert got == {(10, 3): ("basique", 2), (11, 3): ("complet", 5), (12, 3): ("complet", 7), (14, 3): ("complet", 11)}


def test_slot_status_rules(spark):
    slots = frame(spark, "creneaux", [{"id": i, "medecin_id": 10, "date_creneau": d("2025-01-01"), "heure_debut": 0,
                                       "heure_fin": 900, "statut": "libre"} for i in (100, 101, 102)])
    ev = _changes(spark, [
        {"seq": 1, "op": "insert", "rdv_id": 1, "creneau_id": 100, "new_statut": "annule"},
        {"seq": 2, "op": "insert", "rdv_id": 2, "creneau_id": 101, "new_statut": "en_attente"},
        {"seq": 3, "op": "update", "rdv_id": 2, "creneau_id": 101, "old_statut": "annule", "new_statut": "annule"},
        {"seq": 4, "op": "update", "rdv_id": 2, "creneau_id": 101, "old_statut": "annule", "new_statut": "confirme"},
    ])
    got = {r.id: r.statut for r in state.slot_status(slots, ev).collect()}
    assert got == {100: "reserve", 101: "libre", 102: "libre"}


def test_visit_counters_and_last_entered_date(spark):
    notes = frame(spark, "fiches_consultation", [
        {"id": 1, "rendez_vous_id": 1, "medecin_id": 10, "patient_id": 3, "date_consultation": ts("2025-03-10 09:00:00")},
        {"id": 2, "rendez_vous_id": 2, "medecin_id": 10, "patient_id": 3, "date_consultation": ts("2025-03-01 09:00:00")},
        {"id": 2, "rendez_vous_id": 2, "medecin_id": 10, "patient_id": 3, "date_consultation": ts("2025-03-01 09:00:00")},
        {"id": 3, "rendez_vous_id": 3, "medecin_id": 11, "patient_id": 3, "date_consultation": ts("2025-03-01 09:00:00")},
        {"id": 4, "rendez_vous_id": 4, "medecin_id": 12, "patient_id": 3, "date_consultation": ts("2025-03-01 09:00:00")},
        {"id": 5, "rendez_vous_id": 5, "medecin_id": 12, "patient_id": 3, "date_consultation": ts("2025-03-02 09:00:00")},
        {"id": 6, "rendez_vous_id": 6, "medecin_id": 12, "patient_id": 3, "date_consultation": ts("2025-03-03 09:00:00")},
    ])
    got = {r.medecin_id: (r.nb_consultations, r.derniere_visite, r.patient_regulier, r.priorite)
           for r in state.relationship_history(notes).collect()}
    assert got[10] == (2, d("2025-03-01"), True, 3)
    assert got[11] == (1, d("2025-03-01"), False, 0)
    assert got[12] == (3, d("2025-03-03"), True, 4)


def test_scores_round_half_away_from_zero(spark):
    users, _ = _people(spark)
    doctors = frame(spark, "medecins", [
        {"id": 10, "utilisateur_id": 2, "specialite": "Cardio", "score_confiance": Decimal("0.00")},
        {"id": 11, "utilisateur_id": 2, "specialite": "Cardio", "score_confiance": None}])
    reviews = frame(spark, "avis", [{"id": i, "patient_id": 3, "medecin_id": 10, "note": 1} for i in range(39)]
                    + [{"id": 39, "patient_id": 3, "medecin_id": 10, "note": 2},
                       {"id": 39, "patient_id": 3, "medecin_id": 10, "note": 2},
                       {"id": 50, "patient_id": 3, "medecin_id": 99, "note": 5}])
    scores = {r.id: r.score_confiance for r in state.trust_scores(doctors, reviews).collect()}
    assert scores == {10: Decimal("1.03"), 11: None}
    listing = {r.medecin_id: (r.nb_avis, r.note_moyenne) for r in views.doctor_directory(doctors, users, reviews).collect()}
    assert listing == {10: (40, Decimal("1.0")), 11: (0, None)}


def test_duplicate_keys_fold_case_accents_and_trailing_spaces(spark):
    users = frame(spark, "utilisateurs", [
        {"id": 5, "email": "Éa@example.org"}, {"id": 6, "email": "ea@example.org  "},
        # 'e' followed by a combining acute accent: the decomposed form of 'é'.
        {"id": 7, "email": "EÉ@example.org"}, {"id": 8, "email": "eé@EXAMPLE.org"},
        {"id": 9, "email": None}, {"id": 10, "email": None}, {"id": 11, "email": " ea@example.org"}])
    got = {(r.id, r.kept_id) for r in integrity.duplicate_keys_of(users, "utilisateurs").collect()}
    assert got == {(6, 5), (8, 7)}


def test_row_violations_rules(spark):
    users = frame(spark, "utilisateurs", [
        {"id": 1, "role": "Patient", "prenom": "x" * 101, "nom": None, "email": "e", "mot_de_passe": "h",
         "genre": "H", "statut": None, "telephone": "+999 " * 5},
        {"id": 2, "role": "patient", "prenom": "é" * 100, "nom": "n", "email": "e", "mot_de_passe": "h"}])
    got = {(r.id, r.column_name, r.rule) for r in integrity.row_violations(users, "utilisateurs").collect()}
    assert got == {(1, "role", "domain"), (1, "prenom", "length"), (1, "nom", "not_null"), (1, "genre", "domain"),
                   (1, "telephone", "length")}
    logs = frame(spark, "admin_logs", [
        {"id": 1, "admin_id": 1, "action": "a", "details": '{"a": 1, "b": {"c": 1, "c": 2}}'},
        {"id": 2, "admin_id": 1, "action": "a", "details": '{"a": 1} trailing'},
        {"id": 3, "admin_id": 1, "action": "a", "details": ' {"table": "rendez_vous", "id": 4} '},
        {"id": 4, "admin_id": None, "action": "a", "details": None, "ip_address": "2001:db8::" + "1" * 40}])
    got = {(r.id, r.column_name, r.rule) for r in integrity.row_violations(logs, "admin_logs").collect()}
    assert got == {(1, "details", "json"), (2, "details", "json"), (4, "admin_id", "not_null"),
                   (4, "ip_address", "length")}
    reviews = frame(spark, "avis", [{"id": 1, "patient_id": 3, "medecin_id": 10, "note": 0},
                                    {"id": 1, "patient_id": 3, "medecin_id": 10, "note": 0},
                                    {"id": 2, "patient_id": 3, "medecin_id": 10, "note": 5}])
    assert [(r.id, r.rule) for r in integrity.row_violations(reviews, "avis").collect()] == [(1, "range")]


def test_log_details_extract(spark):
    logs = frame(spark, "admin_logs", [
        {"id": 1, "admin_id": 1, "action": "a", "cible_table": "rendez_vous", "cible_id": 4,
         "details": '{"table": "rendez_vous", "id": 4}'},
        {"id": 2, "admin_id": 1, "action": "a", "cible_table": "rendez_vous", "cible_id": 4,
         "details": '{"table": "rendez_vous", "id": 4.0}'},
        {"id": 3, "admin_id": 1, "action": "a", "cible_table": None, "cible_id": None, "details": '{"table": 5, "id": "4"}'},
        {"id": 4, "admin_id": 1, "action": "a", "details": '{"table": "x", "table": "y"}'},
        {"id": 5, "admin_id": 1, "action": "a", "details": None},
        {"id": 6, "admin_id": 1, "action": "a", "details": '{"table": "x", "id": tru'}])
    got = {r.id: (r.valid, r.json_table, r.json_id, r.matches_target)
           for r in analytics.log_details_extract(logs).collect()}
    assert got == {1: (True, "rendez_vous", 4, True), 2: (True, "rendez_vous", None, False),
                   3: (True, None, None, False), 4: (False, None, None, False), 6: (False, None, None, False)}


def test_cascade_delete_blocks_whole_root(spark):
    users = frame(spark, "utilisateurs", [
        {"id": 1, "role": "patient", "statut": "suspendu"}, {"id": 2, "role": "patient", "statut": "suspendu"},
        {"id": 3, "role": "medecin", "statut": "suspendu"}, {"id": 4, "role": "patient", "statut": "actif"}])
    tables = Tables(spark, "/nonexistent", {
        "utilisateurs": users,
        "notifications": frame(spark, "notifications", [{"id": 1, "user_id": 1}, {"id": 2, "user_id": 1},
                                                        {"id": 3, "user_id": 2}]),
        "medecins": frame(spark, "medecins", [{"id": 30, "utilisateur_id": 3}]),
        "disponibilites": frame(spark, "disponibilites", [{"id": 1, "medecin_id": 30}]),
        "creneaux": frame(spark, "creneaux", [{"id": 300, "medecin_id": 30}, {"id": 301, "medecin_id": 30}]),
        "rendez_vous": frame(spark, "rendez_vous", [{"id": 1, "patient_id": 2, "medecin_id": 99, "creneau_id": 999}]),
        "fiches_consultation": frame(spark, "fiches_consultation", []),
        "avis": frame(spark, "avis", []),
        "admin_logs": frame(spark, "admin_logs", []),
    })
    report, nxt = deletes.cascade_delete_suspended(tables)
    assert {(r.user_id, r.outcome, r.n_rows) for r in report.collect()} == {
        (1, "deleted", 3), (2, "blocked", 0), (3, "deleted", 5)}
    assert sorted(r.id for r in nxt["utilisateurs"].collect()) == [2, 4]
    assert [r.id for r in nxt["notifications"].collect()] == [3]
    assert nxt["creneaux"].count() == 0 and nxt["disponibilites"].count() == 0


def test_admission_and_change_feed_audits(spark):
    users, doctors = _people(spark)
    slots = frame(spark, "creneaux", [{"id": i, "medecin_id": 10} for i in (100, 101, 102)])
    rdv = frame(spark, "rendez_vous", [{"id": 1, "patient_id": 3, "medecin_id": 10, "creneau_id": 102, "statut": "annule"}])
    req = frame(spark, "demandes_rdv", [
        {"request_seq": 1, "patient_id": 3, "medecin_id": 10, "creneau_id": 100},
        {"request_seq": 2, "patient_id": 3, "medecin_id": 10, "creneau_id": 100},
        {"request_seq": 0, "patient_id": 99, "medecin_id": 10, "creneau_id": 101},
        {"request_seq": 3, "patient_id": 3, "medecin_id": 10, "creneau_id": 101},
        {"request_seq": 4, "patient_id": 3, "medecin_id": 10, "creneau_id": 102}])
    from clinicflow.operators.bookings import admit_bookings
    got = {r.request_seq: r.outcome for r in admit_bookings(req, users, doctors, slots, rdv).collect()}
    assert got == {0: "orphaned", 1: "accepted", 2: "slot_taken", 3: "accepted", 4: "slot_taken"}
    ev = _changes(spark, [
        {"seq": 1, "op": "update", "rdv_id": 1, "old_statut": "en_attente", "new_statut": "confirme"},
        {"seq": 2, "op": "insert", "rdv_id": 1, "new_statut": "en_attente", "changed_at": ts("2024-12-31 00:00:00")},
        {"seq": 3, "op": "insert", "rdv_id": 1, "new_statut": "en_attente"},
        {"seq": 4, "op": "update", "rdv_id": 1, "old_statut": "confirme", "new_statut": "annule"}])
    got = {(r.seq, r.anomaly) for r in changes.change_order_anomalies(ev).collect()}
    assert got == {(1, "no_insert"), (2, "time_order"), (3, "double_insert"), (4, "broken_chain")}


def test_heavy_hitters_bounds(spark):
    rows = [(1,)] * 500 + [(2,)] * 30 + [(i,) for i in range(10, 2000)]
    df = spark.createDataFrame(rows, "creneau_id long").repartition(3)
    got = {r.creneau_id: r.approx_count for r in heavy_hitters(df, "creneau_id", 0.01, k=20).collect()}
    n = len(rows)
    assert 1 in got and 2 in got and 500 <= got[1] <= 500 + n / 21 + 1
    assert all(c >= 0.01 * n for c in got.values())


def test_change_audit_carries_state_across_sequence_blocks(spark):
    far = changes.SEQ_BLOCK
    ev = _changes(spark, [
        {"seq": 5, "op": "insert", "rdv_id": 1, "new_statut": "en_attente", "new_confirmation": "sans_reponse",
         "changed_at": ts("2025-01-05 00:00:00")},
        {"seq": far + 3, "op": "update", "rdv_id": 1, "old_statut": "en_attente", "new_statut": "confirme",
         "old_confirmation": "sans_reponse", "new_confirmation": "oui", "changed_at": ts("2025-01-04 00:00:00")},
        {"seq": 3 * far + 1, "op": "update", "rdv_id": 1, "old_statut": "en_attente", "new_statut": "annule",
         "old_confirmation": "oui", "new_confirmation": "oui", "changed_at": ts("2025-01-06 00:00:00")},
        {"seq": 3 * far + 2, "op": "insert", "rdv_id": 1, "new_statut": "en_attente", "changed_at": ts("2025-01-06 00:00:00")},
    ])
    got = {(r.seq - 0, r.anomaly) for r in changes.change_order_anomalies(ev).collect()}
    assert got == {(far + 3, "time_order"), (3 * far + 1, "broken_chain"), (3 * far + 2, "double_insert")}


def test_load_fills_only_absent_columns_with_defaults(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from clinicflow.sources.tables import append_rows, load

    pq.write_table(pa.table({"id": pa.array([1, 2], pa.int64()), "medecin_id": pa.array([10, 10], pa.int64()),
                             "jour_semaine": pa.array([1, 2], pa.int8()), "heure_debut": pa.array([0, 0], pa.int32()),
                             "heure_fin": pa.array([60, 60], pa.int32())}), f"{scratch}/disponibilites.parquet")
    pq.write_table(pa.table({"id": pa.array([1], pa.int64()), "user_id": pa.array([3], pa.int64()),
                             "titre": ["t"], "message": ["m"], "lue": pa.array([None], pa.bool_())}),
                   f"{scratch}/notifications.parquet")
    dispo = load(spark, scratch, "disponibilites", fill_defaults=True)
    assert [r.actif for r in dispo.collect()] == [True, True]
    notes = load(spark, scratch, "notifications", fill_defaults=True, as_of=AS_OF).collect()
    assert notes[0].lue is None and notes[0].envoye_email is False and notes[0].created_at == ts(AS_OF)
    current = load(spark, scratch, "notifications", fill_defaults=True, as_of=AS_OF)
    new = spark.createDataFrame([(3, "a", "b", 7), (3, "c", "d", 5)], "user_id long, titre string, message string, k int")
    out = append_rows(current, new.drop("k").withColumn("k", F.col("user_id")), "notifications", ["titre"], AS_OF)
    rows = {r.titre: r for r in out.collect()}
    assert rows["a"].id == 2 and rows["c"].id == 3 and rows["c"].lue is False and rows["a"].created_at == ts(AS_OF)
