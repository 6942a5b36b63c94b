"""Streaming jobs end equal to their batch twins, whatever the arrival order, batching and restarts.

The input table is shuffled, some rows are repeated, and it is split into files that arrive
in two waves; the query is stopped after the first wave and restarted from its checkpoint.
"""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clinicflow.functions.slots import hour_floor
from clinicflow.operators import analytics, state
from clinicflow.operators.bookings import admit_bookings
from clinicflow.operators.sessions import admin_sessions, merge_pieces
from clinicflow.sources.tables import Tables
from clinicflow.streaming import jobs
from clinicflow.streaming.target import BucketedTarget

from helpers import canon


def _split(source: str, table: str, folder: str, parts: int = 6, seed: int = 7):
    data = pq.read_table(f"{source}/{table}.parquet")
    n = data.num_rows
    import random

    rng = random.Random(seed)
    order = list(range(n)) + rng.sample(range(n), max(1, n // 20))  # about 5% repeated rows
    rng.shuffle(order)
    shuffled = data.take(pa.array(order))
    size = (len(order) + parts - 1) // parts
    return [(f"{folder}/{table}-{i:03d}.parquet", shuffled.slice(i * size, size)) for i in range(parts)]


def _run_in_two_waves(spark, source, table, scratch, start, **kw):
    inbox = f"{scratch}/in"
    os.makedirs(inbox)
    files = _split(source, table, inbox)
    for path, part in files[:3]:
        pq.write_table(part, path)
    query, log = start(spark, inbox, f"{scratch}/out", max_files=1, **kw)
    jobs._finish(query)
    for path, part in files[3:]:
        pq.write_table(part, path)
    query, log = start(spark, inbox, f"{scratch}/out", max_files=2, **kw)
    jobs._finish(query)
    return log


def _same(df, twin):
    assert canon(df.select(*twin.columns).collect()) == canon(twin.collect())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_slot_status_stream(spark, request, scratch, folder):
    src = request.getfixturevalue(folder)
    log = _run_in_two_waves(spark, src, "rdv_changes", scratch, jobs.start_slot_status)
    _same(log.current(), state.slot_status_events(Tables(spark, src)["rdv_changes"]))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_record_access_stream(spark, request, scratch, folder):
    src = request.getfixturevalue(folder)
    log = _run_in_two_waves(spark, src, "rdv_changes", scratch, jobs.start_record_access)
    _same(log.current(), state.record_access(Tables(spark, src)["rdv_changes"]))


def test_relationship_history_stream(spark, odd_dir, scratch):
    log = _run_in_two_waves(spark, odd_dir, "fiches_consultation", scratch, jobs.start_relationship_history)
    _same(log.current(), state.relationship_history(Tables(spark, odd_dir)["fiches_consultation"]))


def test_trust_scores_stream(spark, odd_dir, scratch):
    log = _run_in_two_waves(spark, odd_dir, "avis", scratch, jobs.start_trust_scores)
    t = Tables(spark, odd_dir)
    twin = (state.trust_scores(t["medecins"], t["avis"]).select(F.col("id").alias("medecin_id"), "score_confiance")
            .join(t["avis"].dropDuplicates(["id"]).groupBy("medecin_id").agg(F.count(F.lit(1)).alias("nb_avis")),
                  "medecin_id"))
    got = log.current().join(t["medecins"].select(F.col("id").alias("medecin_id")), "medecin_id", "left_semi")
    _same(got, twin.select("medecin_id", "nb_avis", "score_confiance"))
    assert log.current().count() == t["avis"].select("medecin_id").distinct().count()


def test_reminder_receipts_stream(spark, odd_dir, scratch):
    log = _run_in_two_waves(spark, odd_dir, "receipts", scratch, jobs.start_reminder_receipts)
    _same(log.current(), analytics.reminder_delivery_status(Tables(spark, odd_dir)["receipts"]))


def test_change_counts_stream(spark, odd_dir, scratch):
    log = _run_in_two_waves(spark, odd_dir, "rdv_changes", scratch, jobs.start_change_counts_hourly)
    ev = Tables(spark, odd_dir)["rdv_changes"].dropDuplicates(["seq"])
    twin = (ev.groupBy(hour_floor("changed_at").alias("window_start"), "new_statut")
            .agg(F.count(F.lit(1)).alias("n_events"), F.count_if(F.col("op") == "insert").alias("n_inserts")))
    _same(log.current(), twin)


def test_admin_sessions_stream(spark, odd_dir, scratch):
    log = _run_in_two_waves(spark, odd_dir, "admin_logs", scratch, jobs.start_admin_sessions)
    logs = Tables(spark, odd_dir)["admin_logs"]
    _same(merge_pieces(log.current()), admin_sessions(logs))
    assert merge_pieces(log.current()).agg(F.sum("n_actions")).first()[0] == logs.select("id").distinct().count()


def test_admit_bookings_stream(spark, odd_dir, scratch):
    ref = Tables(spark, odd_dir)
    target = _run_in_two_waves(spark, odd_dir, "demandes_rdv", scratch,
                               lambda *args, **kw: jobs.start_admit_bookings(*args, ref, **kw))
    twin = admit_bookings(ref["demandes_rdv"], ref["utilisateurs"], ref["medecins"], ref["creneaux"], ref["rendez_vous"])
    _same(target.current(), twin)


def test_a_late_request_takes_the_slot_in_one_step(spark, scratch):
    from helpers import frame

    ref = Tables(spark, "", {"utilisateurs": frame(spark, "utilisateurs", [{"id": 1}, {"id": 2}]),
                             "medecins": frame(spark, "medecins", [{"id": 5}]),
                             "creneaux": frame(spark, "creneaux", [{"id": 7}, {"id": 8}, {"id": 9}]),
                             "rendez_vous": frame(spark, "rendez_vous", [{"id": 1, "creneau_id": 9}])})
    inbox = f"{scratch}/in"
    os.makedirs(inbox)
    # Per micro-batch: (request_seq, patient_id, creneau_id) as they arrive, and all outcomes after it.
    waves = [([(20, 1, 7), (30, 2, 7), (31, 1, 9)], {20: "accepted", 30: "slot_taken", 31: "slot_taken"}),
             ([(5, 99, 7), (10, 2, 7), (40, 1, 8)], {5: "orphaned", 10: "accepted", 20: "slot_taken", 30: "slot_taken",
                                                     31: "slot_taken", 40: "accepted"})]
    for i, (rows, outcomes) in enumerate(waves):
        part = frame(spark, "demandes_rdv", [{"request_seq": s, "patient_id": p, "medecin_id": 5, "creneau_id": c}
                                             for s, p, c in rows])
        pq.write_table(part.toArrow(), f"{inbox}/demandes_rdv-{i}.parquet")
        query, target = jobs.start_admit_bookings(spark, inbox, f"{scratch}/out", ref)
        jobs._finish(query)
        assert {r.request_seq: r.outcome for r in target.current().collect()} == outcomes


def test_ingest_changes_stream(spark, odd_dir, scratch):
    inbox = f"{scratch}/in"
    os.makedirs(inbox)
    files = _split(odd_dir, "rdv_changes", inbox)
    for path, part in files[:2]:
        pq.write_table(part, path)
    (q1, q2), (events, quarantine) = jobs.start_ingest_changes(spark, inbox, f"{scratch}/out", max_files=1)
    jobs._finish(q1)
    jobs._finish(q2)
    for path, part in files[2:]:
        pq.write_table(part, path)
    (q1, q2), (events, quarantine) = jobs.start_ingest_changes(spark, inbox, f"{scratch}/out", max_files=2)
    jobs._finish(q1)
    jobs._finish(q2)
    from clinicflow.operators.changes import split_valid

    valid, bad = split_valid(Tables(spark, odd_dir)["rdv_changes"])
    got = spark.read.parquet(events)
    assert got.count() == got.select("seq").distinct().count()
    _same(got, valid.dropDuplicates(["seq"]))
    assert spark.read.parquet(quarantine).where(F.col("reason").isNull()).count() == 0


def test_target_rewrites_only_changed_buckets(spark, scratch):
    from clinicflow.sources.schemas import parse_ddl

    ddl = "k BIGINT, v STRING"
    target = BucketedTarget(spark, f"{scratch}/t", ["k"], parse_ddl(ddl), buckets=8)
    target.merge(spark.createDataFrame([(i, "a") for i in range(40)] + [(None, "n")], ddl))
    before = target._state()["folders"]
    for _ in range(2):  # a batch that runs again changes nothing
        target.merge(spark.createDataFrame([(3, "b"), (None, "m")], ddl))
        assert sorted(map(tuple, target.current().where("v != 'a'").collect()), key=str) == [(3, "b"), (None, "m")]
        assert target.current().count() == 41
    after = target._state()["folders"]
    assert 1 <= sum(before[b] != after[b] for b in before) <= 2
    # Another process goes on with the same buckets; a batch without rows changes nothing.
    again = BucketedTarget(spark, f"{scratch}/t", ["k"], parse_ddl(ddl), buckets=3)
    again.merge(spark.createDataFrame([], ddl))
    assert again._state() == target._state()
    for i in range(8):
        again.merge(spark.createDataFrame([(3, f"c{i}")], ddl))
    assert again.current().count() == 41 and again.current().where("k = 3").first().v == "c7"
    assert sum(not name.startswith(".") for name in os.listdir(f"{scratch}/t/_state")) < 12


def test_state_partitions_restore_the_session_setting(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with jobs.state_partitions(spark):
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(spark.sparkContext.defaultParallelism)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_stream_reads_a_table_folder_of_part_files(spark, small_dir, scratch):
    folder = f"{scratch}/export/avis.parquet"
    os.makedirs(folder)
    data = pq.read_table(f"{small_dir}/avis.parquet")
    half = data.num_rows // 2
    pq.write_table(data.slice(0, half), f"{folder}/part-0.parquet")
    pq.write_table(data.slice(half), f"{folder}/part-1.parquet")
    query, log = jobs.start_trust_scores(spark, f"{scratch}/export", f"{scratch}/out", max_files=1)
    jobs._finish(query)
    twin = Tables(spark, small_dir)["avis"].dropDuplicates(["id"]).groupBy("medecin_id").count()
    assert sorted((r.medecin_id, r.nb_avis) for r in log.current().collect()) == \
        sorted((r.medecin_id, r["count"]) for r in twin.collect())
