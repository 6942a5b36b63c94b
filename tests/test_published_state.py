"""Runs of different jobs on one snapshot root lose no row and never use an account id again."""

from datetime import datetime

from pyspark.sql import functions as F

from clinicflow.functions.jsoncheck import parse_strict
from clinicflow.functions.text import folded_key
from clinicflow.operators import analytics, clusters, integrity, sweeps, views
from clinicflow.operators.state import relationship_history as history
from clinicflow.plans import bookings, reminders, state
from clinicflow.plans import integrity as integrity_plans
from clinicflow.sources.snapshots import read_manifest
from clinicflow.sources.tables import Tables, published_tables

from helpers import canon


def test_runs_on_one_root_build_on_each_other(spark, small_dir, scratch):
    root = f"{scratch}/runs"
    base = Tables(spark, small_dir)
    size = {n: base[n].count() for n in ("rendez_vous", "creneaux", "notifications", "utilisateurs")}
    first = reminders.run_hourly_maintenance(base, root, "2025-09-01 11:00:00")
    now = published_tables(spark, root, small_dir)
    second = reminders.run_hourly_maintenance(now, root, "2025-09-01 12:00:00", prior_access=now["acces_dossier"], changed_only=True)
    now = published_tables(spark, root, small_dir)
    sent = first["counts"]["n_sent"] + second["counts"]["n_sent"]
    assert {n: now[n].count() for n in size} == size | {"notifications": size["notifications"] + sent}
    bookings.run_bookings(now, root)
    now = published_tables(spark, root, small_dir)
    assert now["rendez_vous"].count() > size["rendez_vous"] and now["notifications"].count() == size["notifications"] + sent
    top = now["utilisateurs"].agg(F.max("id")).first()[0]
    bookings.run_cascade_delete(now, root)
    now = published_tables(spark, root, small_dir)
    requests = now["utilisateurs"].where("role = 'admin'").select(F.col("id").alias("request_seq"), "email", "prenom", "nom", "mot_de_passe")
    before = {r.id for r in now["utilisateurs"].select("id").collect()}
    bookings.run_replace_accounts(now, requests, root)
    after = {r.id for r in published_tables(spark, root, small_dir)["utilisateurs"].select("id").collect()}
    assert all(i > top for i in after - before)


def test_a_typed_load_keeps_what_earlier_runs_published(spark, small_dir, scratch):
    root, base = f"{scratch}/runs", Tables(spark, small_dir)
    bookings.run_cascade_delete(base, root)
    top, deleted = read_manifest(spark, root)["max_user_id"], published_tables(spark, root, small_dir)["utilisateurs"].count()
    reminders.run_hourly_maintenance(base, root, "2025-09-01 11:00:00")
    access = published_tables(spark, root, small_dir)["acces_dossier"].count()
    integrity_plans.run_typed_snapshot_load(spark, small_dir, root, tables=("rendez_vous", "creneaux", "notifications"))
    now = published_tables(spark, root, small_dir)
    assert (now["acces_dossier"].count(), now["utilisateurs"].count(), read_manifest(spark, root)["max_user_id"]) == (access, deleted, top)
    assert all(now[n].count() == base[n].count() for n in ("rendez_vous", "creneaux", "notifications"))
    reminders.run_hourly_maintenance(now, root, "2025-09-01 12:00:00", prior_access=now["acces_dossier"])
    assert published_tables(spark, root, small_dir)["rendez_vous"].count() == base["rendez_vous"].count()


def test_many_hourly_changes_are_folded_into_whole_tables(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(reminders, "FOLD_AFTER", 1)
    base, rows = Tables(spark, small_dir), []
    now = base
    for hour in (11, 12, 13):
        reminders.run_hourly_maintenance(now, scratch, f"2025-09-01 {hour}:00:00", changed_only=True,
                                         prior_access=now["acces_dossier"] if hour > 11 else None)
        now = published_tables(spark, scratch, small_dir)
        rows.append((len(read_manifest(spark, scratch)["current"]["creneaux"]["changes"]), now["creneaux"].count()))
    assert rows == [(1, rows[0][1]), (0, rows[0][1]), (1, rows[0][1])] and rows[0][1] == base["creneaux"].count()


def test_merging_a_delta_again_changes_nothing(spark, odd_dir, scratch):
    notes = Tables(spark, odd_dir)["fiches_consultation"]
    cut = notes.agg(F.expr("percentile_approx(id, 0.6)")).first()[0]
    first, second = notes.where(F.col("id") <= cut), notes.where(F.col("id") > cut)
    merged = [state.run_merge_consultations(spark, scratch, delta) for delta in (first, second, second.repartition(3), first)]
    assert merged == [True, True, False, False]
    got = published_tables(spark, scratch, odd_dir)["historique_relation"]
    assert canon(got.collect()) == canon(history(notes).collect())


def test_audit_names_unconfirmed_completion_after_a_confirmed_one(spark):
    changes = spark.createDataFrame(
        [(1, "update", 10, 7, 3, 1, "en_attente", "en_attente", "sans_reponse", "oui"), (2, "update", 10, 7, 3, 1, "confirme", "effectue", "oui", "oui"),
         (3, "update", 11, 7, 3, 2, "en_attente", "effectue", "sans_reponse", "sans_reponse")],
        "seq long, op string, rdv_id long, patient_id long, medecin_id long, creneau_id long, old_statut string, new_statut string, "
        "old_confirmation string, new_confirmation string").withColumn("changed_at", F.lit("2025-01-01").cast("timestamp_ntz"))
    rdv = spark.createDataFrame([(10, "effectue", "oui"), (11, "effectue", "sans_reponse")], "id long, statut string, confirmation_patient string")
    assert [tuple(r) for r in analytics.access_without_confirmation(changes, rdv).collect()] == [(3, 7, 11, "effectue", "sans_reponse")]


def test_appointment_details_of_one_visit(spark):
    rdv = spark.createDataFrame([(1, 5, 2, 9, "confirme", "oui"), (2, 6, 2, 9, "confirme", "oui")],
                                "id long, patient_id long, medecin_id long, creneau_id long, statut string, confirmation_patient string")
    slots = spark.createDataFrame([(9, 28800, 29700)], "id long, heure_debut int, heure_fin int").withColumn("date_creneau", F.lit("2025-03-04").cast("date"))
    users = spark.createDataFrame([(5, "Ana", "Roy", "ana@example.org"), (8, "Bo", "Lin", "bo@example.org")], "id long, prenom string, nom string, email string")
    doctors = spark.createDataFrame([(2, 8, "Cardiologie")], "id long, utilisateur_id long, specialite string")
    rows = [r.asDict() for r in views.appointment_details(rdv, slots, users, doctors).collect()]
    assert len(rows) == 1 and (rows[0]["patient_nom"], rows[0]["medecin_nom"], rows[0]["specialite"], rows[0]["heure_debut"]) == ("Roy", "Lin", "Cardiologie", 28800)


def test_clock_keeps_fractions_of_a_second(spark):
    slots = spark.createDataFrame([(1, 2, 36000, 39600, "libre")], "id long, medecin_id long, heure_debut int, heure_fin int, statut string")
    slots = slots.withColumn("date_creneau", F.lit("2025-03-04").cast("date"))
    for clock, statut in ((datetime(2025, 3, 5, 11, 0, 0, 500_000), "annule"), (datetime(2025, 3, 5, 11), "libre")):
        assert sweeps.expire_slots(slots, clock).first().statut == statut


def test_keys_fold_all_scripts(spark):
    pairs = [("が", "が"), ("한글", "한글"), ("É", "e"), ("𪘀", "𪘀")]
    df = spark.createDataFrame(pairs, "a string, b string")
    assert all(r[0] == r[1] for r in df.select(folded_key("a"), folded_key("b")).collect())


def test_long_numbers_and_deep_nesting_are_valid_json():
    deep = "[" * 200_000 + '{"a": 1}' + "]" * 200_000
    assert parse_strict('{"id": ' + "9" * 5000 + "}")[0] and parse_strict(deep)[0]
    assert not parse_strict(deep[:-1])[0] and not parse_strict(deep.replace("1}", '1, "a": 2}'))[0] and not parse_strict(deep + "1")[0]


def test_second_refresh_of_derived_state_changes_nothing(spark, odd_dir, scratch):
    first = {r.table_name: r for r in state.run_refresh_derived_state(Tables(spark, odd_dir), scratch).collect()}
    assert set(first) == {"creneaux", "medecins", "acces_dossier", "historique_relation"}
    assert first["acces_dossier"].n_changed == first["acces_dossier"].n_rows > 0 and 0 < first["creneaux"].n_changed < first["creneaux"].n_rows
    again = state.run_refresh_derived_state(published_tables(spark, scratch, odd_dir), scratch).collect()
    assert {r.table_name: (r.n_rows, r.n_changed) for r in again} == {n: (r.n_rows, 0) for n, r in first.items()}


def test_clusters_need_few_rounds_for_a_chain_in_falling_order(spark, monkeypatch):
    chain = [1, *range(400, 1, -1)]
    edges = spark.createDataFrame([(i, f"k{n}") for n, pair in enumerate(zip(chain, chain[1:])) for i in pair], "id long, key string")
    rounds, is_empty = [], type(edges).isEmpty
    monkeypatch.setattr(type(edges), "isEmpty", lambda df: rounds.append(1) or is_empty(df))
    assert {r.label for r in clusters.connected_labels(edges).collect()} == {1}
    assert len(rounds) <= 20


def test_rules_of_notifications_and_availability(spark):
    rows = [(1, 5, "retard", "t", "m"), (2, None, "Retard", "é" * 255, None), (2, None, "Retard", "é" * 255, None), (3, 5, None, "é" * 256, "é" * 32768)]
    df = spark.createDataFrame(rows, "id long, user_id long, type string, titre string, message string")
    assert {tuple(r)[1:] for r in integrity.row_violations(df, "notifications").collect()} == {
        (2, "user_id", "not_null"), (2, "type", "domain"), (2, "message", "not_null"), (3, "titre", "length"), (3, "message", "text_bytes")}
    df = spark.createDataFrame([(1, 2, 7, 0, 86399), (2, 2, 0, -1, None)], "id long, medecin_id long, jour_semaine int, heure_debut int, heure_fin int")
    found = integrity.row_violations(df, "disponibilites").collect()
    assert sorted(tuple(r)[1:] for r in found) == [(2, "heure_debut", "range"), (2, "heure_fin", "not_null"), (2, "jour_semaine", "range")]
