"""Whole jobs: what they write, and the laws they promise (reruns, merges, no dangling rows)."""

import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clinicflow.operators import bookings, changes, deletes, integrity, state, sweeps
from clinicflow.plans import integrity as integrity_plan
from clinicflow.plans import reminders as reminder_plan
from clinicflow.plans import reports as report_plan
from clinicflow.sources.snapshots import read_manifest, read_published
from clinicflow.sources.tables import Tables

from helpers import canon, duck

AS_OF = "2025-09-01 11:00:00"


def _published_tables(spark, base: Tables, out: str) -> Tables:
    from clinicflow.sources.tables import published_tables

    return published_tables(spark, out, base.root)


def test_hourly_job_second_run_changes_nothing(spark, odd_dir, scratch):
    base = Tables(spark, odd_dir)
    first = reminder_plan.run_hourly_maintenance(base, f"{scratch}/run1", AS_OF)
    assert read_manifest(spark, f"{scratch}/run1")["version"] == first["version"]
    c1 = first["counts"]
    nxt = _published_tables(spark, base, f"{scratch}/run1")
    access1 = read_published(spark, f"{scratch}/run1", "acces_dossier")
    second = reminder_plan.run_hourly_maintenance(nxt, f"{scratch}/run2", AS_OF, prior_access=access1)
    access2 = read_published(spark, f"{scratch}/run2", "acces_dossier")
    assert canon(access2.collect()) == canon(access1.collect())
    assert canon(access1.collect()) == canon(state.record_access(nxt["rdv_changes"]).collect())
    c2 = second["counts"]
    assert c2["n_sent"] == 0 and c2["n_completed"] == 0 and c2["n_expired"] == 0
    assert c2["n_due"] == c1["n_failed"]
    after = _published_tables(spark, base, f"{scratch}/run2")
    for name in ("rendez_vous", "creneaux", "notifications"):
        assert canon(after[name].collect()) == canon(nxt[name].collect()), name
    assert nxt["notifications"].count() == base["notifications"].count() + c1["n_sent"]
    # Completion events reach the feed and record access.
    events = nxt["rdv_changes"].where(F.col("seq") > base["rdv_changes"].agg(F.max("seq")).first()[0])
    assert events.count() == c1["n_completed"]
    assert events.where(F.col("new_statut") != "effectue").count() == 0
    outbox = read_published(spark, f"{scratch}/run1", "reminder_outbox")
    assert outbox.count() == c1["n_due"]


def test_notifications_have_fresh_ids(spark, odd_dir):
    got = reminder_plan.reminder_notifications(spark, odd_dir)
    top = Tables(spark, odd_dir)["notifications"].agg(F.max("id")).first()[0]
    rows = got.collect()
    assert len({r.id for r in rows}) == len(rows) and all(r.id > top for r in rows)
    assert all(r.message is None or r.message.startswith("N'oubliez pas votre RDV avec Dr. ") for r in rows)


def test_appointment_changes_numbered_by_rdv_id(spark, odd_dir):
    ev = reminder_plan.appointment_changes(spark, odd_dir, AS_OF, start_seq=5).orderBy("rdv_id").collect()
    assert [r.seq for r in ev] == list(range(5, 5 + len(ev)))
    assert all(r.op == "update" and r.new_statut == "effectue" for r in ev)


def test_apply_changes_twice_is_stable(spark, odd_dir):
    t = Tables(spark, odd_dir)
    once = changes.apply_appointment_changes(t["rendez_vous"], t["rdv_changes"])
    twice = changes.apply_appointment_changes(once, t["rdv_changes"])
    assert canon(once.collect()) == canon(twice.collect())
    assert once.count() == once.select("id").distinct().count()


def test_merges_equal_full_recomputation(spark, odd_dir):
    t = Tables(spark, odd_dir)
    ch = t["rdv_changes"]
    split = 3000
    merged = state.merge_record_access(state.record_access(ch.where(F.col("seq") < split)), ch.where(F.col("seq") >= split))
    assert canon(merged.collect()) == canon(state.record_access(ch).collect())
    notes = t["fiches_consultation"]
    cut = notes.select(F.percentile_approx("id", 0.5)).first()[0]
    merged = state.merge_relationship_history(state.relationship_history(notes.where(F.col("id") <= cut)),
                                              notes.where(F.col("id") > cut))
    assert canon(merged.collect()) == canon(state.relationship_history(notes).collect())


def test_bookings_append_events_and_reserve(spark, odd_dir):
    from clinicflow.plans.bookings import book_requests

    t = Tables(spark, odd_dir)
    out = book_requests(t, AS_OF)
    accepted = bookings.admit_bookings(t["demandes_rdv"], t["utilisateurs"], t["medecins"], t["creneaux"],
                                       t["rendez_vous"]).where(F.col("outcome") == "accepted")
    new = out["rendez_vous"].join(t["rendez_vous"].select("id"), "id", "left_anti")
    assert new.count() == accepted.count()
    top = t["rendez_vous"].agg(F.max("id")).first()[0]
    ordered = new.join(accepted.select("creneau_id", "request_seq"), "creneau_id").orderBy("request_seq").collect()
    ids = [r.id for r in ordered]
    assert ids == sorted(ids) and min(ids) > top and len(set(ids)) == len(ids)
    assert out["new_events"].count() == accepted.count()
    reserved = out["creneaux"].join(accepted.select(F.col("creneau_id").alias("id")), "id", "left_semi")
    assert reserved.where(F.col("statut") != "reserve").count() == 0


def test_cascade_delete_leaves_no_dangling_rows(spark, odd_dir):
    t = Tables(spark, odd_dir)
    report, nxt = deletes.cascade_delete_suspended(t)
    gone = report.where("outcome = 'deleted'").select("user_id")
    assert report.where("outcome = 'blocked' AND n_rows <> 0").count() == 0
    for table, col in (("notifications", "user_id"), ("medecins", "utilisateur_id")):
        hit = t[table].join(gone.withColumnRenamed("user_id", col), col, "left_semi").count()
        assert t[table].count() - nxt[table].count() == hit
        assert nxt[table].join(gone.withColumnRenamed("user_id", col), col, "left_semi").count() == 0
    deleted_docs = t["medecins"].join(gone.withColumnRenamed("user_id", "utilisateur_id"), "utilisateur_id",
                                      "left_semi").select(F.col("id").alias("medecin_id"))
    for table in ("creneaux", "disponibilites"):
        assert nxt[table].join(deleted_docs, "medecin_id", "left_semi").count() == 0
    for table, col in (("rendez_vous", "medecin_id"), ("avis", "medecin_id"), ("fiches_consultation", "medecin_id")):
        assert t[table].join(deleted_docs.withColumnRenamed("medecin_id", col), col, "left_semi").count() == 0
    for table, col in (("rendez_vous", "patient_id"), ("avis", "patient_id"), ("admin_logs", "admin_id")):
        assert t[table].join(gone.withColumnRenamed("user_id", col), col, "left_semi").count() == 0
    removed = sum(r.n_rows for r in report.where("outcome = 'deleted'").collect())
    before = sum(t[n].count() for n in nxt)
    assert before - sum(df.count() for df in nxt.values()) == removed


def test_typed_snapshot_load_rejects_mismatched_files(spark, small_dir, scratch):
    import os
    import shutil

    src = f"{scratch}/src"
    os.mkdir(src)
    for name in os.listdir(small_dir):
        shutil.copyfile(f"{small_dir}/{name}", f"{src}/{name}")
    bad = pq.read_table(f"{src}/avis.parquet")
    bad = bad.set_column(bad.schema.get_field_index("note"), "note", bad.column("note").cast("int64"))
    pq.write_table(bad, f"{src}/avis.parquet")
    accepted, rejected = integrity_plan.run_typed_snapshot_load(spark, src, f"{scratch}/snap")
    assert [n for n, _ in rejected] == ["avis"]
    manifest = read_manifest(spark, f"{scratch}/snap")
    assert "avis" in manifest["rejected"] and "avis" not in manifest["tables"]
    counts = {n: r for n, r, _ in accepted}
    con = duck(small_dir)
    for name, n in counts.items():
        assert n == con.execute(f"SELECT count(*) FROM {name}").fetchall()[0][0]
    creneaux = spark.read.parquet(f"{manifest['path']}/creneaux.parquet")
    assert "date_creneau" in creneaux.columns
    assert json.loads(json.dumps(manifest))["tables"]["creneaux"]["n_columns"] == 6


def test_integrity_report_counts_each_check(spark, odd_dir, scratch):
    class OneUnknownType(Tables):
        """The tables, with a made-up type on one notification."""

        def __getitem__(self, name):
            df = super().__getitem__(name)
            return df.withColumn("type", F.when(F.col("id") == wrong, "unheard of").otherwise(F.col("type"))) if name == "notifications" else df

    wrong = Tables(spark, odd_dir)["notifications"].agg(F.max("id")).first()[0]
    t = OneUnknownType(spark, odd_dir)
    summary = {(r.table_name, r.check_name): (r.n_findings, r.n_rows)
               for r in integrity_plan.run_integrity(t, f"{scratch}/ir").collect()}
    dup = integrity.duplicate_keys(t)
    for r in dup.groupBy("table_name").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("id").alias("k")).collect():
        assert summary[(r.table_name, "duplicate")] == (r.n, r.k)
    orph = integrity.orphan_rows(t)
    assert sum(v[0] for (tn, c), v in summary.items() if c == "orphan") == orph.count()
    broken = 0
    for name in ("avis", "disponibilites", "fiches_consultation", "notifications"):
        rows = spark.read.parquet(f"{scratch}/ir/rows/{name}.parquet")
        assert rows.count() == t[name].count()
        flagged_ids = {r.id for r in rows.where(F.col("flagged").cast("boolean")).select("id").collect()}
        violating = {r.id for r in integrity.row_violations(t[name], name).collect()}
        others = {r.id for d in (dup, orph) for r in d.where(F.col("table_name") == name).collect()}
        assert flagged_ids == violating | others
        broken += len(violating - others) if name != "avis" else 0
    assert broken


def test_generated_slots_get_fresh_ids(spark, small_dir):
    t = Tables(spark, small_dir)
    nxt = report_plan.publish_generated_slots(t, "2025-10-01", "2025-10-31")
    assert nxt.count() == nxt.select("id").distinct().count()
    assert nxt.count() == t["creneaux"].count() + report_plan.generate_slots(spark, small_dir).count()


def test_completion_sweep_then_access_gives_full_access_to_no_shows(spark, small_dir):
    t = Tables(spark, small_dir)
    rdv = t["rendez_vous"]
    after = sweeps.complete_past_appointments(rdv, t["creneaux"], AS_OF)
    ev = changes.appointment_changes(rdv, after, 1, AS_OF)
    no_show = ev.where(F.col("old_confirmation") == "non")
    access = state.record_access(ev)
    if no_show.count():
        pairs = no_show.select("medecin_id", "patient_id").distinct()
        assert access.join(pairs, ["medecin_id", "patient_id"], "left_semi").where(
            F.col("niveau_acces") != "complet").count() == 0


def test_published_bookings_deletes_and_replacements(spark, odd_dir, scratch):
    from clinicflow.plans import bookings as booking_plan

    t = Tables(spark, odd_dir)
    m = booking_plan.run_bookings(t, f"{scratch}/book")
    nxt = read_published(spark, f"{scratch}/book", "rendez_vous")
    assert nxt.count() == nxt.select("id").distinct().count() > t["rendez_vous"].count()
    assert set(m["tables"]) == {"rendez_vous", "rdv_changes", "creneaux"}
    booking_plan.run_cascade_delete(t, f"{scratch}/del")
    assert read_published(spark, f"{scratch}/del", "delete_report").count() > 0
    requests = t["utilisateurs"].where(F.col("role") == "admin").select(
        F.col("id").alias("request_seq"), F.upper("email").alias("email"), "prenom", "nom", "mot_de_passe")
    first = booking_plan.run_replace_accounts(t, requests, f"{scratch}/rep")
    users = read_published(spark, f"{scratch}/rep", "utilisateurs")
    replaced = read_published(spark, f"{scratch}/rep", "replace_report").where("outcome = 'replaced'").count()
    fresh = users.where(F.col("id") > t["utilisateurs"].agg(F.max("id")).first()[0])
    assert fresh.count() == replaced and fresh.where("role <> 'admin' OR NOT email_verifie").count() == 0
    # A second run over the replaced accounts starts above the recorded high-water mark.
    again = booking_plan.run_replace_accounts(Tables(spark, odd_dir, {"utilisateurs": users}), requests,
                                              f"{scratch}/rep")
    assert again["max_user_id"] >= first["max_user_id"]


def test_changed_only_run_gives_the_same_next_tables(spark, odd_dir, scratch):
    base = Tables(spark, odd_dir)
    full = reminder_plan.run_hourly_maintenance(base, f"{scratch}/full", AS_OF)
    part = reminder_plan.run_hourly_maintenance(base, f"{scratch}/part", AS_OF, changed_only=True)
    assert part["counts"] == full["counts"]
    prior = state.record_access(base["rdv_changes"])
    tables = {n: base[n] for n in ("rendez_vous", "creneaux", "notifications", "rdv_changes")}
    tables["acces_dossier"] = prior
    applied = reminder_plan.apply_published_changes(tables, spark, f"{scratch}/part")
    for name in ("rendez_vous", "creneaux", "notifications", "rdv_changes", "acces_dossier"):
        want = read_published(spark, f"{scratch}/full", name).select(*applied[name].columns)
        assert canon(applied[name].collect()) == canon(want.collect()), name
    small = read_published(spark, f"{scratch}/part", "rendez_vous").count()
    assert small == part["counts"]["n_sent"] + part["counts"]["n_completed"]


def test_typed_snapshot_load_checks_every_file_of_a_folder(spark, small_dir, scratch):
    import os
    import shutil

    src = f"{scratch}/src"
    os.makedirs(src)
    for name in ("avis", "medecins"):
        shutil.copy(f"{small_dir}/{name}.parquet", f"{src}/{name}.parquet")
    folder = f"{src}/receipts.parquet"
    os.makedirs(folder)
    good = pq.read_table(f"{small_dir}/receipts.parquet")
    pq.write_table(good, f"{folder}/part-0.parquet")
    # A second file of the same table with a conflicting column type, deliberately wrong for the test.
    bad = good.set_column(good.schema.get_field_index("rdv_id"), "rdv_id", good.column("rdv_id").cast("string"))
    pq.write_table(bad, f"{folder}/part-1.parquet")
    # A table of which one file lacks a column, and one that is no Parquet file.
    os.makedirs(f"{src}/admin_logs.parquet")
    logs = pq.read_table(f"{small_dir}/admin_logs.parquet")
    pq.write_table(logs, f"{src}/admin_logs.parquet/part-0.parquet")
    pq.write_table(logs.drop_columns(["details"]), f"{src}/admin_logs.parquet/part-1.parquet")
    with open(f"{src}/creneaux.parquet", "w") as f:
        f.write("not a table")
    accepted, rejected = integrity_plan.run_typed_snapshot_load(
        spark, src, f"{scratch}/snap", tables=("avis", "medecins", "receipts", "admin_logs", "creneaux", "notifications"))
    assert sorted(n for n, _, _ in accepted) == ["avis", "medecins"]
    reasons = dict(rejected)
    assert "rdv_id: expected bigint, found string" in reasons["receipts"] and "part-1" in reasons["receipts"]
    assert "details: expected string, found None" in reasons["admin_logs"]
    assert "unreadable" in reasons["creneaux"] and reasons["notifications"] == "missing"
