"""Approximate jobs within their error bounds, clusters against union-find, the risk model's AUC,
and record access against a row-by-row model of the update trigger."""

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinicflow.functions.text import email_key
from clinicflow.operators import clusters, estimates, state
from clinicflow.operators.risk import cancellation_risk
from clinicflow.sources.tables import Tables

from conftest import data_root
from helpers import frame


def test_approx_distinct_patients_bounds(spark, odd_dir):
    rdv = Tables(spark, odd_dir)["rendez_vous"]
    exact = {r.medecin_id: r.n for r in rdv.groupBy("medecin_id").agg(F.countDistinct("patient_id").alias("n")).collect()}
    got = {r.medecin_id: r.approx_patients for r in estimates.approx_distinct_patients(rdv).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.10 * n and (n > 100 or got[k] == n)
    # Large groups: generated ids, one hot key holding most rows.
    big = spark.range(0, 300000).select((F.col("id") % 3 == 0).cast("long").alias("medecin_id"),
                                        F.col("id").alias("patient_id"))
    for r in estimates.approx_distinct_patients(big).collect():
        true = 100000 if r.medecin_id == 1 else 200000
        assert abs(r.approx_patients - true) <= 0.05 * true


def test_lead_time_quantiles_rank_error(spark, small_dir):
    t = Tables(spark, small_dir)
    got = {r.specialty_key: r for r in estimates.approx_lead_time_quantiles(t["rendez_vous"], t["creneaux"],
                                                                            t["medecins"]).collect()}
    from clinicflow.functions.slots import hours_between, start_ts
    from clinicflow.functions.text import specialty_key
    leads = (t["rendez_vous"].where(F.col("created_at").isNotNull())
             .join(t["creneaux"].select(F.col("id").alias("creneau_id"), "date_creneau", "heure_debut"), "creneau_id")
             .join(t["medecins"].select(F.col("id").alias("medecin_id"), specialty_key().alias("k")), "medecin_id")
             .select("k", hours_between(F.col("created_at"), start_ts()).alias("lead")).collect())
    by = {}
    for r in leads:
        by.setdefault(r.k, []).append(r.lead)
    for k, values in by.items():
        values.sort()
        n = len(values)
        assert got[k].n == n
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90), (0.99, got[k].p99)):
            ranks = [i for i, x in enumerate(values) if x == v]
            target = q * n
            assert ranks and min(abs(i + 1 - target) for i in ranks) <= 0.01 * n + 1


def test_hot_slots_bounds(spark, odd_dir):
    req = Tables(spark, odd_dir)["demandes_rdv"]
    n = req.count()
    exact = {r.creneau_id: r.c for r in req.groupBy("creneau_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.creneau_id: r.approx_requests for r in estimates.approx_hot_slots(req).collect()}
    for k, c in exact.items():
        if c >= 0.001 * n:
            assert k in got
    for k, a in got.items():
        assert exact[k] >= 0.0005 * n and exact[k] <= a <= exact[k] + 0.0005 * n


def _union_find(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for i, keys in rows:
        find(i)
        for k in keys:
            if k in owner:
                a, b = find(i), find(owner[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = i
    comps = {}
    for i, _ in rows:
        comps.setdefault(find(i), []).append(i)
    return {i: (min(m), len(m)) for m in comps.values() if len(m) >= 2 for i in m}


def test_account_clusters_match_union_find(spark, odd_dir):
    users = Tables(spark, odd_dir)["utilisateurs"]
    keys = clusters.account_keys(users).collect()
    per = {}
    for r in keys:
        per.setdefault(r.id, []).append(r.key)
    want = _union_find(sorted(per.items()))
    got = {r.id: (r.cluster_id, r.cluster_size) for r in clusters.account_clusters(users).collect()}
    assert got == want


def test_account_clusters_follow_long_chains(spark):
    # Made-up accounts for the test: each shares its e-mail with one neighbour and its phone with the other.
    rows = []
    for i in range(1, 41):
        rows.append({"id": i, "email": f"user{(i + 1) // 2}@example.org",
                     "telephone": f"+999 0000 {i // 2:04d}"})
    users = frame(spark, "utilisateurs", rows + [{"id": 99, "email": "solo@example.org", "telephone": "12"}])
    got = {r.id: (r.cluster_id, r.cluster_size) for r in clusters.account_clusters(users).collect()}
    assert got == {i: (1, 40) for i in range(1, 41)}
    assert users.select(email_key("email")).count() == 41


def test_cancellation_model_auc(spark, scratch):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    root = f"{data_root()}/sf0.01"
    t = Tables(spark, root)
    scores, _ = cancellation_risk(t["rendez_vous"], t["creneaux"], model_path=f"{scratch}/model")
    labels = t["rendez_vous"].select("id", F.when(F.col("statut") == "annule", 1.0).otherwise(0.0).alias("label"))
    joined = scores.join(labels, "id")
    assert joined.where((F.col("p_cancel") < 0) | (F.col("p_cancel") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_cancel", labelCol="label").evaluate(joined)
    assert auc >= 0.70, auc


def _model_access(events):
    """Row-by-row reading of the update trigger: confirm sets basique and the rdv; complete sets complet
    and keeps an existing rdv."""
    rows = {}
    for e in sorted(events, key=lambda e: e["seq"]):
        if e["op"] != "update":
            continue
        key = (e["medecin_id"], e["patient_id"])
        conf = e["new_confirmation"] == "oui" and e["old_confirmation"] is not None and e["old_confirmation"] != "oui"
        comp = e["new_statut"] == "effectue" and e["old_statut"] is not None and e["old_statut"] != "effectue"
        if conf:
            rows[key] = ["basique", e["rdv_id"]]
        if comp:
            rows[key] = ["complet", rows[key][1] if key in rows else e["rdv_id"]]
    return {k: tuple(v) for k, v in rows.items()}


STATUS = st.sampled_from([None, "en_attente", "confirme", "annule", "effectue"])
CONF = st.sampled_from([None, "oui", "non", "sans_reponse"])
EVENT = st.fixed_dictionaries({"op": st.sampled_from(["insert", "update", "update"]),
                               "rdv_id": st.integers(1, 6), "medecin_id": st.integers(1, 2),
                               "patient_id": st.integers(1, 2), "old_statut": STATUS, "new_statut": STATUS,
                               "old_confirmation": CONF, "new_confirmation": CONF})


@settings(max_examples=25, deadline=None)
@given(st.lists(EVENT, min_size=1, max_size=30), st.randoms(use_true_random=False))
def test_record_access_matches_row_model(spark, events, rnd):
    base = datetime(2025, 1, 1)
    rows = [dict(e, seq=i + 1, creneau_id=1, changed_at=base + timedelta(minutes=i)) for i, e in enumerate(events)]
    arrival = rows + rnd.sample(rows, len(rows) // 3)
    rnd.shuffle(arrival)
    got = {(r.medecin_id, r.patient_id): (r.niveau_acces, r.rendez_vous_id)
           for r in state.record_access(frame(spark, "rdv_changes", arrival)).collect()}
    assert got == _model_access(rows)
    split = rnd.randint(1, len(rows))
    prior = state.record_access(frame(spark, "rdv_changes", [r for r in rows if r["seq"] < split]))
    merged = state.merge_record_access(prior, frame(spark, "rdv_changes", [r for r in rows if r["seq"] >= split]))
    assert {(r.medecin_id, r.patient_id): (r.niveau_acces, r.rendez_vous_id) for r in merged.collect()} == got


def _model_slots(events):
    """Row by row: an insert reserves its slot, an update to 'annule' frees it."""
    status = {}
    for e in sorted(events, key=lambda e: e["seq"]):
        if e["op"] == "insert":
            status[e["creneau_id"]] = "reserve"
        elif e["new_statut"] == "annule":
            status[e["creneau_id"]] = "libre"
    return status


SLOT_EVENT = st.fixed_dictionaries({"op": st.sampled_from(["insert", "update"]), "rdv_id": st.integers(1, 4),
                                    "creneau_id": st.integers(1, 3), "new_statut": STATUS, "old_statut": STATUS})


@settings(max_examples=20, deadline=None)
@given(st.lists(SLOT_EVENT, min_size=1, max_size=25), st.randoms(use_true_random=False))
def test_slot_status_matches_row_model(spark, events, rnd):
    base = datetime(2025, 1, 1)
    rows = [dict(e, seq=i + 1, patient_id=1, medecin_id=1, changed_at=base) for i, e in enumerate(events)]
    arrival = rows + rnd.sample(rows, len(rows) // 2)
    rnd.shuffle(arrival)
    got = {r.creneau_id: r.statut for r in state.slot_status_events(frame(spark, "rdv_changes", arrival)).collect()}
    assert got == _model_slots(rows)


def _model_history(notes):
    """Row by row in id order: first visit inserts (1, date, false, 0); later visits add one and
    read the new count for the flag and priority."""
    rows = {}
    for n in sorted({n["id"]: n for n in notes}.values(), key=lambda n: n["id"]):
        key = (n["patient_id"], n["medecin_id"])
        if key not in rows:
            rows[key] = (1, n["date_consultation"].date(), False, 0)
        else:
            c = rows[key][0] + 1
            rows[key] = (c, n["date_consultation"].date(), c >= 2, c + 1)
    return rows


NOTE = st.fixed_dictionaries({"patient_id": st.integers(1, 2), "medecin_id": st.integers(1, 2),
                              "day": st.integers(0, 40)})


@settings(max_examples=20, deadline=None)
@given(st.lists(NOTE, min_size=1, max_size=25), st.randoms(use_true_random=False))
def test_relationship_history_matches_row_model(spark, notes, rnd):
    base = datetime(2025, 1, 1, 9)
    rows = [dict(patient_id=n["patient_id"], medecin_id=n["medecin_id"], id=i + 1, rendez_vous_id=i + 1,
                 date_consultation=base + timedelta(days=n["day"])) for i, n in enumerate(notes)]
    arrival = rows + rnd.sample(rows, len(rows) // 3)
    rnd.shuffle(arrival)
    got = {(r.patient_id, r.medecin_id): (r.nb_consultations, r.derniere_visite, r.patient_regulier, r.priorite)
           for r in state.relationship_history(frame(spark, "fiches_consultation", arrival)).collect()}
    assert got == _model_history(rows)
    cut = rnd.randint(0, len(rows))
    prior = state.relationship_history(frame(spark, "fiches_consultation", [r for r in rows if r["id"] <= cut]))
    merged = state.merge_relationship_history(prior, frame(spark, "fiches_consultation",
                                                           [r for r in arrival if r["id"] > cut]))
    assert {(r.patient_id, r.medecin_id): (r.nb_consultations, r.derniere_visite, r.patient_regulier, r.priorite)
            for r in merged.collect()} == got
