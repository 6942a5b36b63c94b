"""Waiting list, delays, merged accounts, records, data export, status history and demand forecast. All rows are made up."""

import json
import os

import pytest
from pyspark.sql import functions as F

from clinicflow.operators import accounts, forecast, history, protected, records, waiting
from clinicflow.plans import bookings, integrity, patients
from clinicflow.sources.ids import rank_in_groups
from clinicflow.sources.schemas import PATIENT_SERVICE_DDL, TABLES
from clinicflow.sources.tables import Tables, published_tables

from helpers import canon, d, frame, ts


def tables(spark, **rows):
    return Tables(spark, "", {n: frame(spark, n, rows.get(n, [])) for n in [*TABLES, *PATIENT_SERVICE_DDL]})


def test_ranks_in_groups_equal_a_window(spark):
    df = spark.createDataFrame([(i % 3 if i % 7 else None, (i * 37) % 101) for i in range(101)], "k int, v int")
    got = {(r.k, r.v): r.rank for r in rank_in_groups(df.where("k is not null"), ["k"], [F.col("v")], "rank").collect()}
    for k in range(3):
        values = sorted(v for g, v in got if g == k)
        assert [got[k, v] for v in values] == list(range(1, len(values) + 1))


@pytest.mark.parametrize("large", [None, [], [1]])
def test_ranks_are_the_same_for_large_groups(spark, large):
    rows = [(g, v) for g in (0, 1, None) for v in range(40, 0, -1)]
    df = spark.createDataFrame(rows, "k int, v int")
    assert canon(rank_in_groups(df, ["k"], [F.col("v")], "rank", large).select("k", "v", "rank").collect()) == canon(
        [(g, v, v) for g, v in rows if g is not None])


WAITING = [
    {"id": 1, "patient_id": 1, "medecin_id": 5, "date_souhaitee": d("2025-09-03"), "statut": "en_attente", "created_at": ts("2025-08-02")},
    {"id": 2, "patient_id": 2, "medecin_id": 5, "date_souhaitee": d("2025-09-03"), "statut": "en_attente", "created_at": ts("2025-08-01")},
    {"id": 3, "patient_id": 2, "medecin_id": 5, "date_souhaitee": d("2025-09-03"), "statut": "en_attente", "created_at": ts("2025-08-03")},
    {"id": 4, "patient_id": 3, "medecin_id": 5, "date_souhaitee": d("2025-09-03"), "statut": "en_attente", "created_at": None},
    {"id": 5, "patient_id": 1, "medecin_id": 5, "statut": "en_attente", "created_at": ts("2025-08-05")},
    {"id": 6, "patient_id": 3, "medecin_id": 5, "statut": "en_attente", "created_at": ts("2025-08-04")},
    {"id": 7, "patient_id": 9, "medecin_id": 5, "statut": "en_attente", "created_at": ts("2025-08-01")},  # no account
    {"id": 8, "patient_id": 2, "medecin_id": 5, "statut": "En_attente", "created_at": ts("2025-08-01")},
]
SLOTS = [
    {"id": 10, "medecin_id": 5, "date_creneau": d("2025-09-03"), "heure_debut": 36000, "heure_fin": 37200, "statut": "libre"},
    {"id": 11, "medecin_id": 5, "date_creneau": d("2025-09-03"), "heure_debut": 32400, "heure_fin": 33600, "statut": "libre"},
    {"id": 12, "medecin_id": 5, "date_creneau": d("2025-09-03"), "heure_debut": 32400, "heure_fin": 33600, "statut": "libre"},
    {"id": 13, "medecin_id": 5, "date_creneau": d("2025-09-03"), "heure_debut": 39600, "heure_fin": 40800, "statut": "reserve"},
    {"id": 14, "medecin_id": 5, "date_creneau": d("2025-09-02"), "heure_debut": 32400, "heure_fin": 33600, "statut": "libre"},
    {"id": 15, "medecin_id": 5, "date_creneau": d("2025-09-01"), "heure_debut": 39600, "heure_fin": 40800, "statut": "libre"},  # starts at the clock
]


def test_matching_does_the_same_for_busy_doctors(spark, odd_dir, monkeypatch):
    t = Tables(spark, odd_dir)
    found = waiting.match_waiting_list(t["file_attente"], t["utilisateurs"], t["creneaux"], "2025-09-01 11:00:00")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" not in plan  # without busy doctors nothing is stored on the way
    monkeypatch.setattr(waiting, "BUSY_DOCTOR", 20)
    busy = waiting.match_waiting_list(t["file_attente"], t["utilisateurs"], t["creneaux"], "2025-09-01 11:00:00")
    assert "ExistingRDD" in busy._jdf.queryExecution().executedPlan().toString()
    assert canon(found.collect()) == canon(busy.collect()) != []


def test_waiting_patients_get_free_slots_in_order(spark, scratch):
    t = tables(spark, file_attente=WAITING, creneaux=SLOTS, utilisateurs=[{"id": 1}, {"id": 2}, {"id": 3}],
               notifications=[{"id": 100, "user_id": 1}])
    got = patients.run_waiting_list_matching(t, scratch)
    assert sorted((r.request_id, r.creneau_id) for r in got.collect()) == [(1, 10), (2, 11), (6, 14)]
    now = published_tables(spark, scratch, "")
    assert {r.id: r.statut for r in now["file_attente"].collect()} == {
        1: "notifie", 2: "notifie", 3: "notifie", 4: "en_attente", 5: "en_attente", 6: "notifie", 7: "en_attente", 8: "En_attente"}
    assert {r.id for r in now["creneaux"].where("statut = 'reserve'").collect()} == {10, 11, 12, 13, 14}
    new = now["notifications"].where("id > 100").orderBy("id").collect()
    assert [(r.id, r.user_id, r.type) for r in new] == [(101, 1, "file_attente"), (102, 2, "file_attente"), (103, 3, "file_attente")]
    assert "03/09/2025 à 10:00" in new[0].message


def test_a_second_run_offers_nothing(spark, odd_dir, scratch):
    base = Tables(spark, odd_dir)
    assert patients.run_waiting_list_matching(base, scratch).count() > 0
    now = published_tables(spark, scratch, odd_dir)
    again = Tables(spark, odd_dir, {n: now[n] for n in ("file_attente", "creneaux", "notifications")})
    assert patients.run_waiting_list_matching(again, scratch).count() == 0
    assert patients.run_delay_notifications(base, f"{scratch}/d").count() >= 0
    now = published_tables(spark, f"{scratch}/d", odd_dir)
    assert patients.run_delay_notifications(now, f"{scratch}/d").count() == 0


def test_delays_reach_open_appointments_of_the_day(spark, scratch):
    day = {"medecin_id": 5, "date_retard": d("2025-09-01")}
    t = tables(
        spark, utilisateurs=[{"id": 1}], notifications=[{"id": 7, "user_id": 1}],
        retards_medecin=[{"id": 1, **day, "duree_minutes": 90}, {"id": 2, **day, "duree_minutes": 20},
                         {"id": 3, "medecin_id": 6, "date_retard": d("2025-09-02"), "duree_minutes": 10, "patients_notifies": True}],
        creneaux=[{"id": i, "medecin_id": 5, "date_creneau": d("2025-09-01"), "heure_debut": h, "heure_fin": h + 1200}
                  for i, h in ((1, 36000), (2, 38400), (3, 50400))] + [
                      {"id": 4, "medecin_id": 6, "date_creneau": d("2025-09-02"), "heure_debut": 50400, "heure_fin": 51600}],
        rendez_vous=[{"id": 10 + i, "patient_id": p, "medecin_id": m, "creneau_id": c, "statut": s} for i, (p, m, c, s) in enumerate([
            (1, 5, 1, "confirme"), (1, 5, 2, "confirme"), (1, 5, 3, "en_attente"), (1, 5, 3, "annule"), (8, 5, 3, "confirme"),
            (1, 6, 4, "confirme")])])
    rows = patients.run_delay_notifications(t, scratch).orderBy("id").collect()
    assert [(r.id, r.rdv_id, r.retard_id, r.duree_minutes, r.user_id) for r in rows] == [(8, 11, 2, 20, 1), (9, 12, 2, 20, 1)]
    assert "20 minutes" in rows[1].message and "14:00" in rows[1].message
    assert {r.id: r.patients_notifies for r in published_tables(spark, scratch, "")["retards_medecin"].collect()} == {1: None, 2: True, 3: True}


def test_generated_slots_are_published_once(spark, odd_dir, scratch):
    base = Tables(spark, odd_dir)
    first = bookings.run_slot_generation(base, scratch)
    old, top = base["creneaux"].count(), base["creneaux"].agg(F.max("id")).first()[0]
    added = first.where(F.col("id") > top)
    assert added.count() == first.count() - old > 0 and added.select("id").distinct().count() == added.count()
    assert canon(bookings.run_slot_generation(published_tables(spark, scratch, odd_dir), scratch).collect()) == canon(first.collect())
    # Ids of slots that are gone by the next run are not given again.
    fewer = base.with_table("creneaux", base["creneaux"].where("id < 0"))
    assert bookings.run_slot_generation(fewer, scratch).agg(F.min("id")).first()[0] > first.agg(F.max("id")).first()[0]


def test_merged_accounts_leave_no_reference(spark, odd_dir, scratch):
    base = Tables(spark, odd_dir)
    report = patients.run_merge_duplicate_accounts(base, scratch)
    removed = report.select("removed_id")
    now = published_tables(spark, scratch, odd_dir)
    for name, column in accounts.ACCOUNT_COLUMNS.items():
        assert now[name].join(removed, F.col(column) == F.col("removed_id"), "left_semi").isEmpty(), name
        assert now[name].count() == base[name].count(), name
    assert report.count() > 0 and patients.run_merge_duplicate_accounts(now, scratch).count() == 0


def test_merge_keeps_roles_apart_and_reports_repeated_keys(spark, scratch):
    people = [(1, "patient", "Zoé@example.org "), (2, "patient", "zoe@example.org"), (3, "medecin", "zoe@example.org"), (4, "patient", None),
              (5, "patient", None)]
    t = tables(spark, utilisateurs=[{"id": i, "role": r, "email": e} for i, r, e in people],
               dossiers_medicaux=[{"id": 7, "patient_id": 1}, {"id": 8, "patient_id": 2}, {"id": 9, "patient_id": 4}],
               avis=[{"id": 1, "patient_id": 2, "medecin_id": 5}] * 2, notifications=[{"id": 3, "user_id": 2}])
    assert [tuple(r) for r in patients.run_merge_duplicate_accounts(t, scratch).collect()] == [(2, 1, 3)]
    now = published_tables(spark, scratch, "")
    assert sorted(r.id for r in now["utilisateurs"].collect()) == [1, 3, 4, 5]
    assert [tuple(r) for r in now["repeated_keys"].collect()] == [("dossiers_medicaux", 8, "patient_id", 7)]
    assert [r.patient_id for r in now["avis"].collect()] == [1, 1]


@pytest.mark.parametrize("level, flags, shown", [
    ("basique", [], {"allergies": "pollen"}),
    ("basique", [{"masquer_allergies": True}], {}),
    ("complet", [{"masquer_allergies": None}], {"allergies": "pollen", "antecedents": "asthme", "traitements": "aucun", "n_consultations": 2,
                                                "derniere_consultation": ts("2025-05-01")}),
    ("complet", [{"masquer_historique": True}, {}], {"allergies": "pollen", "antecedents": "asthme", "traitements": "aucun"}),
    ("complet", [{"masquer_antecedents": True, "masquer_allergies": True}],
     {"traitements": "aucun", "n_consultations": 2, "derniere_consultation": ts("2025-05-01")}),
])
def test_record_columns_show_by_level_and_flags(spark, level, flags, shown):
    event = {"seq": 1, "op": "update", "rdv_id": 4, "medecin_id": 5, "patient_id": 1, "old_statut": "confirme",
             "new_statut": "effectue" if level == "complet" else "confirme", "old_confirmation": "sans_reponse", "new_confirmation": "oui"}
    t = tables(spark, rdv_changes=[event], confidentialite_patient=[{"id": i, "patient_id": 1, **f} for i, f in enumerate(flags)],
               dossiers_medicaux=[{"id": 7, "patient_id": 1, "groupe_sanguin": "O+", "allergies": "pollen", "antecedents": "asthme",
                                   "traitements": "aucun"}, {"id": 8, "patient_id": 2}],
               fiches_consultation=[{"id": i, "patient_id": 1, "medecin_id": 6, "date_consultation": ts(x)}
                                    for i, x in ((1, "2025-05-01"), (1, "2025-05-01"), (2, "2025-04-01"))])
    row, = records.doctor_record_view(t["rdv_changes"], t["dossiers_medicaux"], t["confidentialite_patient"], t["fiches_consultation"]).collect()
    found = {k: v for k, v in row.asDict().items() if v is not None}
    assert found == {"medecin_id": 5, "dossier_id": 7, "patient_id": 1, "niveau_acces": level, "groupe_sanguin": "O+", **shown}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_export_holds_every_row_of_known_accounts_once(spark, request, folder):
    t = Tables(spark, request.getfixturevalue(folder))
    export = records.personal_data(t).checkpoint()
    assert export.count() == t["utilisateurs"].count()
    for name, (table, person, _) in records.EXPORTED.items():
        known = t["utilisateurs"].select(F.col("id").alias(person)).distinct()
        want = t[table].join(known, person, "left_semi").select("id").distinct().count()
        assert export.agg(F.sum(F.size(name))).first()[0] == want, name


def test_export_of_one_person_as_json(spark, scratch):
    t = tables(spark, utilisateurs=[{"id": 1, "prenom": "Ana", "mot_de_passe": "secret", "token_email": "secret"}, {"id": 2}],
               rendez_vous=[{"id": 4, "patient_id": 1, "creneau_id": 99}, {"id": 3, "patient_id": 1, "creneau_id": 7}],
               creneaux=[{"id": 7, "date_creneau": d("2025-09-03"), "heure_debut": 36000}],
               avis=[{"id": 5, "patient_id": 1, "medecin_id": 6, "note": 4}] * 2 + [{"id": 6, "patient_id": 77}])
    patients.run_personal_data_export(t, f"{scratch}/export")
    lines = [line for f in os.listdir(f"{scratch}/export") if f.endswith(".json") for line in open(f"{scratch}/export/{f}", encoding="utf-8")]
    docs = {doc["user_id"]: doc for doc in map(json.loads, lines)}
    assert [(r["id"], r["date_creneau"]) for r in docs[1]["rendez_vous"]] == [(3, "2025-09-03"), (4, None)]
    assert len(docs[1]["avis"]) == 1 and docs[2]["avis"] == [] and not any("secret" in line for line in lines)


def test_export_moves_each_row_to_its_person_once(spark, small_dir):
    plan = records.personal_data(Tables(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id#" not in plan and plan.count("hashpartitioning(patient_id#") == 5


def test_export_of_odd_rows(spark):
    review = {"id": 5, "patient_id": 1, "medecin_id": 6, "note": 4, "commentaire": None}
    t = tables(spark, utilisateurs=[{"id": 1, "prenom": "Ana"}, {"id": 1, "prenom": "Ana"}, {"id": 2}],
               avis=[review, review, {**review, "id": 3}, {**review, "id": 4, "patient_id": None}],
               notifications=[{"id": 5, "user_id": 1, "message": None}, {"id": 6, "user_id": 77}])
    got = records.personal_data(t).orderBy("user_id").collect()
    assert [(r.user_id, [a.id for a in r.avis], [n.id for n in r.notifications]) for r in got] == [(1, [3, 5], [5]), (1, [3, 5], [5]), (2, [], [])]
    assert all(r[name] == [] for r in got for name in ("rendez_vous", "consultations", "dossiers", "attentes"))


def test_history_extended_in_parts_equals_the_whole(spark, odd_dir, scratch):
    changes = Tables(spark, odd_dir)["rdv_changes"]
    a, b = changes.approxQuantile("seq", [0.3, 0.7], 0.01)
    for part in (F.col("seq") <= a, (F.col("seq") > a) & (F.col("seq") <= b), (F.col("seq") > a) & (F.col("seq") <= b), F.col("seq") > b):
        got = patients.run_status_history(spark, scratch, changes.where(part))  # the second part comes twice
    whole = history.status_history(changes)
    assert canon(got.collect()) == canon(whole.collect())
    assert got.where("valid_to is null").count() == changes.select("rdv_id").distinct().count()


def test_history_periods_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(history, "SEQ_BLOCK", 2)
    steps = [(1, "en_attente", None, 1), (2, "en_attente", None, 2), (4, "confirme", None, 9), (5, "confirme", "oui", 8), (9, "en_attente", None, 10)]
    rows = [{"seq": s, "rdv_id": 1, "op": "update", "new_statut": a, "new_confirmation": c, "changed_at": ts(f"2025-01-{day:02}")}
            for s, a, c, day in steps]
    got = history.status_history(frame(spark, "rdv_changes", rows)).orderBy("first_seq").collect()
    assert [(r.first_seq, r.statut, r.confirmation, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got] == [
        (1, "en_attente", None, 1, 9), (4, "confirme", None, 9, 8), (5, "confirme", "oui", 8, 10), (9, "en_attente", None, 10, None)]


def test_history_moves_each_event_once(spark, small_dir):
    plan = history.status_history(Tables(spark, small_dir)["rdv_changes"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Join" not in plan


@pytest.mark.parametrize("block", [3, 1_000_000])
def test_history_of_odd_events(spark, monkeypatch, block):
    monkeypatch.setattr(history, "SEQ_BLOCK", block)
    events = [(1, 7, "confirme"), (2, 7, None), (2, 7, None), (4, 7, None), (8, 7, "confirme"), (5, None, "annule"), (7, None, "annule"), (3, 8, None)]
    rows = [{"seq": s, "rdv_id": r, "op": "update", "new_statut": a, "changed_at": ts(f"2025-01-{s:02}")} for s, r, a in events]
    got = {(r.rdv_id, r.first_seq, r.statut, r.valid_to and r.valid_to.day) for r in history.status_history(frame(spark, "rdv_changes", rows)).collect()}
    unknown = {(None, 5, "annule", None)} | ({(None, 7, "annule", None)} if block == 3 else set())  # not carried from block to block
    assert got == {(7, 1, "confirme", 2), (7, 2, None, 8), (7, 8, "confirme", None), (8, 3, None, None)} | unknown
    assert history.status_history(frame(spark, "rdv_changes", [])).count() == 0


def test_forecast_is_no_worse_than_repeating_the_last_week(spark, small_dir, scratch):
    larger = f"{os.path.dirname(small_dir)}/sf0.1"
    t, start = Tables(spark, larger), "2025-08-04"
    got = patients.run_demand_forecast(t, scratch, start)
    demand = forecast.weekly_demand(t["rendez_vous"], t["creneaux"], t["medecins"], "2025-09-01").toPandas()
    demand["week"] = demand["week"].astype(str)
    actual = demand.set_index(["specialty_key", "week"])["n"].to_dict()
    rows = got.collect()
    assert len(rows) == 4 * len({r.specialty_key for r in rows}) and all(r.n_expected >= 0 for r in rows)
    error = sum(abs(r.n_expected - actual[r.specialty_key, str(r.week)]) for r in rows)
    assert error <= sum(abs(actual[r.specialty_key, "2025-07-28"] - actual[r.specialty_key, str(r.week)]) for r in rows)
    later = forecast.forecast_demand(spark.read.parquet(f"{scratch}/model"), "2025-09-01", 2)
    assert later.count() == len(rows) // 2


def test_forecast_sees_no_later_appointment(spark):
    rows = [(1, "2025-07-07", 3), (1, "2025-07-28", 5), (1, "2025-08-04", 900)]
    slots = [{"id": i, "date_creneau": d(day)} for i, (_, day, _) in enumerate(rows)]
    rdv = [{"id": 10 * i + k, "medecin_id": m, "creneau_id": i} for i, (m, _, n) in enumerate(rows) for k in range(n)]
    t = tables(spark, creneaux=slots, rendez_vous=rdv, medecins=[{"id": 1, "specialite": " Cardiologie"}, {"id": 2, "specialite": "Autre"}])
    demand = forecast.weekly_demand(t["rendez_vous"], t["creneaux"], t["medecins"], "2025-08-04")
    assert [(r.specialty_key, r.week.day, r.n) for r in demand.orderBy("week").collect()] == [
        ("cardiologie", 7, 3), ("cardiologie", 14, 0), ("cardiologie", 21, 0), ("cardiologie", 28, 5)]


def test_statistics_hide_small_groups(spark):
    people = [{"id": i, "genre": "femme" if i < 12 else "homme", "date_naissance": d("1985-02-01") if i != 3 else None} for i in range(1, 18)]
    notes = [{"id": i, "patient_id": p, "medecin_id": m, "date_consultation": ts("2025-03-05")}
             for i, (p, m) in enumerate([*((p, 1) for p in range(1, 18)), (1, 1), (2, 2), (99, 3)])]
    t = tables(spark, utilisateurs=people, medecins=[{"id": 1, "specialite": " Cardiologie "}, {"id": 2, "specialite": "Autre"}],
               fiches_consultation=notes + notes[:4])
    run = lambda k: sorted(map(tuple, protected.protected_visit_statistics(t["fiches_consultation"], t["medecins"], t["utilisateurs"], k).collect()))
    assert run(10) == [("cardiologie", "2025-03", "1980", "femme", 11, 10)]  # nine others are too few even together
    assert run(8) == [("*", "*", "*", "*", 9, 9)] + run(10)
    assert run(1)[0] == ("autre", "2025-03", "1980", "femme", 1, 1) and sum(r[4] for r in run(1)) == 20


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_statistics_count_every_visit_of_large_groups(spark, request, folder):
    t = Tables(spark, request.getfixturevalue(folder))
    cells = protected.protected_visit_statistics(t["fiches_consultation"], t["medecins"], t["utilisateurs"], 10).collect()
    visits = t["fiches_consultation"].select("id").distinct().count()
    assert all(r.n_patients >= 10 for r in cells) and visits - 300 < sum(r.n_visits for r in cells) <= visits


def test_pseudonyms_keep_links_and_tell_nothing(spark, odd_dir, scratch):
    base = Tables(spark, odd_dir)
    counts = {r.table_name: r for r in patients.run_pseudonymized_copy(base, scratch, "a key").collect()}
    copy = published_tables(spark, scratch, odd_dir)
    assert set(counts) == {*TABLES, *PATIENT_SERVICE_DDL}
    for name, r in counts.items():
        assert r.n_rows == base[name].count() and copy[name].dtypes == base[name].dtypes
        assert copy[name].distinct().count() == base[name].distinct().count() or name == "receipts"
    for child, column, parent in (("rendez_vous", "creneau_id", "creneaux"), ("avis", "patient_id", "utilisateurs"), ("receipts", "rdv_id", "rendez_vous")):
        sizes = [t[child].join(t[parent].select(F.col("id").alias(column)), column).count() for t in (base, copy)]
        assert sizes[0] == sizes[1] > 0
    old, new = ([r for r in t["utilisateurs"].collect()] for t in (base, copy))
    secrets_before = {v for r in old for v in (r.prenom, r.nom, r.email, r.telephone, r.mot_de_passe) if v}
    assert not secrets_before & {v for r in new for v in r if isinstance(v, str)}
    assert not {r.id for r in old} & {r.id for r in new}
    again = protected.pseudonymized(base["avis"], "avis", "another key").select("id")
    assert again.join(copy["avis"], "id").isEmpty()


def test_load_rejects_what_the_rules_forbid(spark, scratch):
    user = {"role": "patient", "prenom": "A", "nom": "B", "mot_de_passe": "x"}
    t = tables(
        spark, utilisateurs=[{"id": 1, "email": "a@example.org", **user}, {"id": 2, "email": "A@example.org ", **user}, {"id": 3, "email": None, **user},
                             {"id": 4, "email": "d@example.org", **user}, {"id": 5, "email": "e@example.org", **user}],
        # 11 shares its account with 10 and so holds no licence number, which 12 may then use.
        medecins=[{"id": 10, "utilisateur_id": 1, "specialite": "x", "numero_ordre": "N1"}, {"id": 11, "utilisateur_id": 1, "specialite": "x", "numero_ordre": "N2"},
                  {"id": 12, "utilisateur_id": 4, "specialite": "x", "numero_ordre": "n2 "}, {"id": 13, "utilisateur_id": 5, "specialite": "x", "numero_ordre": "N2"},
                  {"id": 14, "utilisateur_id": 2, "specialite": "x"}],
        creneaux=[{"id": 20, "medecin_id": 11, "date_creneau": d("2025-01-01"), "heure_debut": 0, "heure_fin": 1}],
        dossiers_medicaux=[{"id": 30, "patient_id": 1}, {"id": 31, "patient_id": 1}, {"id": 31, "patient_id": 1}])
    rows = integrity.run_constrained_load(t, scratch).collect()
    assert sorted(map(tuple, rows)) == [("creneaux", 20, "link"), ("dossiers_medicaux", 31, "key"), ("medecins", 11, "key"), ("medecins", 13, "key"),
                                        ("medecins", 14, "link"), ("utilisateurs", 2, "key"), ("utilisateurs", 3, "column")]


def test_loading_accepted_rows_again_rejects_none(spark, odd_dir, scratch):
    first = integrity.run_constrained_load(Tables(spark, odd_dir), scratch)
    assert first.count() == first.select("table_name", "id").distinct().count() > 0
    assert integrity.run_constrained_load(published_tables(spark, scratch, odd_dir), scratch).count() == 0
