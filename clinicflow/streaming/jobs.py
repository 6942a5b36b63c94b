"""Streaming jobs. Each ``start_*`` function starts a query from a source folder into a ``BucketedTarget`` and returns
(query, target); each ``stream_*`` function runs its query to the end of the available input (``availableNow``) and
returns the current result.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinicflow.functions.slots import hour_floor
from clinicflow.operators import bookings, state
from clinicflow.operators.sessions import half_hour_pieces, merge_pieces
from clinicflow.session import new_run_dir, work_dir
from clinicflow.sources.schemas import schema_of
from clinicflow.sources.tables import Tables
from clinicflow.streaming.target import BucketedTarget

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_table_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """The table's files as a stream, read with the table's declared schema: the part files of a
    ``<table>.parquet`` folder when there is one, else the files ``<table>.parquet`` and
    ``<table>-<number>*.parquet`` directly under ``folder``. New files are picked up by later micro-batches. The session's state store is set
    to RocksDB, which keeps large state on local disk."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Each micro-batch uploads only the state changes, not a full RocksDB snapshot.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    reader = spark.readStream.schema(schema_of(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    from clinicflow.sources.snapshots import _hadoop_fs

    fs, table_dir = _hadoop_fs(spark, f"{folder.rstrip('/')}/{table}.parquet")
    if fs.exists(table_dir) and fs.getFileStatus(table_dir).isDirectory():
        return reader.option("pathGlobFilter", "*.parquet").parquet(f"{folder.rstrip('/')}/{table}.parquet")
    return reader.option("pathGlobFilter", f"{{{table},{table}-[0-9]*}}.parquet").parquet(folder)


@contextmanager
def state_partitions(spark: SparkSession):
    """Start queries with one state partition per task slot of the cluster.

    A query copies the session's settings when it starts and a restarted query keeps the count
    recorded in its checkpoint, so the caller's ``spark.sql.shuffle.partitions`` is restored right
    after the start.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(max(1, spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _start(spark: SparkSession, writer):
    with state_partitions(spark):
        return writer.start()


def _run(df: DataFrame, handler, checkpoint: str, mode: str = "update", available_now: bool = True):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return _start(df.sparkSession, writer)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _schema(ddl: str) -> StructType:
    from clinicflow.sources.schemas import parse_ddl

    return parse_ddl(ddl)

# --- aggregate-only jobs: the state store holds the aggregate, each batch upserts changed keys


SLOT_DDL = "creneau_id BIGINT, statut STRING"
ACCESS_DDL = "medecin_id BIGINT, patient_id BIGINT, niveau_acces STRING, rendez_vous_id BIGINT"
HISTORY_DDL = ("patient_id BIGINT, medecin_id BIGINT, nb_consultations INT, derniere_visite DATE, "
               "patient_regulier BOOLEAN, priorite INT")
TRUST_DDL = "medecin_id BIGINT, nb_avis BIGINT, score_confiance DECIMAL(4,2)"
RECEIPT_DDL = ("rdv_id BIGINT, attempts BIGINT, delivered BOOLEAN, first_attempt TIMESTAMP_NTZ, "
               "last_attempt TIMESTAMP_NTZ, last_error STRING")
COUNTS_DDL = "window_start TIMESTAMP_NTZ, new_statut STRING, n_events BIGINT, n_inserts BIGINT"
PIECES_DDL = "admin_id BIGINT, half_hour TIMESTAMP_NTZ, s TIMESTAMP_NTZ, e TIMESTAMP_NTZ, n BIGINT, r BIGINT"
ADMIT_DDL = ("request_seq BIGINT, patient_id BIGINT, medecin_id BIGINT, creneau_id BIGINT, _orphan BOOLEAN, "
             "_held BOOLEAN, outcome STRING")


def _aggregate_job(spark, source: DataFrame, out: str, keys: list[str], ddl: str, project=lambda b: b):
    target = BucketedTarget(spark, f"{out}/target", keys, _schema(ddl))
    return _run(source, lambda batch, _: target.merge(project(batch)), f"{out}/checkpoint"), target


def start_slot_status(spark, folder, out, max_files=None):
    ev = read_table_stream(spark, folder, "rdv_changes", max_files)
    agg = (ev.select("creneau_id", "seq", state.slot_event_value().alias("_v")).where(F.col("_v").isNotNull())
           .groupBy("creneau_id").agg(F.max_by("_v", "seq").alias("statut")))
    return _aggregate_job(spark, agg, out, ["creneau_id"], SLOT_DDL)


def start_record_access(spark, folder, out, max_files=None):
    ev = read_table_stream(spark, folder, "rdv_changes", max_files)
    agg = state.access_partials(state.access_events(ev))

    def project(b: DataFrame) -> DataFrame:
        return b.select("medecin_id", "patient_id", F.col("_level").alias("niveau_acces"),
                        F.when(F.col("_any_confirm"), F.col("_last_confirm"))
                        .otherwise(F.col("_first_complete")).alias("rendez_vous_id"))
    return _aggregate_job(spark, agg, out, ["medecin_id", "patient_id"], ACCESS_DDL, project)


def start_relationship_history(spark, folder, out, max_files=None):
    notes = read_table_stream(spark, folder, "fiches_consultation", max_files)
    agg = (notes.dropDuplicates(["id"]).groupBy("patient_id", "medecin_id")
           .agg(F.count(F.lit(1)).alias("_n"), F.max_by("date_consultation", "id").alias("_last_d")))

    def project(b: DataFrame) -> DataFrame:
        n = F.col("_n").cast("int")
        return b.select("patient_id", "medecin_id", n.alias("nb_consultations"),
                        F.to_date("_last_d").alias("derniere_visite"), *state.history_counters(n))
    return _aggregate_job(spark, agg, out, ["patient_id", "medecin_id"], HISTORY_DDL, project)


def start_trust_scores(spark, folder, out, max_files=None):
    reviews = read_table_stream(spark, folder, "avis", max_files)
    agg = (reviews.dropDuplicates(["id"]).groupBy("medecin_id")
           .agg(F.count(F.lit(1)).alias("nb_avis"), F.sum(F.col("note").cast("long")).alias("sum_note")))

    def project(b: DataFrame) -> DataFrame:
        return b.select("medecin_id", "nb_avis", state.score_from("sum_note", "nb_avis").alias("score_confiance"))
    return _aggregate_job(spark, agg, out, ["medecin_id"], TRUST_DDL, project)


def start_reminder_receipts(spark, folder, out, max_files=None):
    rec = read_table_stream(spark, folder, "receipts", max_files)
    failed = F.col("sent") == F.lit(False)
    agg = (rec.dropDuplicates().groupBy("rdv_id")
           .agg(F.count(F.lit(1)).alias("attempts"), F.max(F.col("sent")).alias("delivered"),
                F.min("attempted_at").alias("first_attempt"), F.max("attempted_at").alias("last_attempt"),
                F.max_by("erreur", F.when(failed, F.struct("attempted_at", "erreur"))).alias("last_error")))

    def project(b: DataFrame) -> DataFrame:
        return b.withColumn("delivered", F.coalesce(F.col("delivered"), F.lit(False)))
    return _aggregate_job(spark, agg, out, ["rdv_id"], RECEIPT_DDL, project)


def start_change_counts_hourly(spark, folder, out, max_files=None):
    ev = read_table_stream(spark, folder, "rdv_changes", max_files)
    agg = (ev.dropDuplicates(["seq"])
           .groupBy(hour_floor("changed_at").alias("window_start"), "new_statut")
           .agg(F.count(F.lit(1)).alias("n_events"),
                F.count_if(F.coalesce(F.col("op") == "insert", F.lit(False))).alias("n_inserts")))
    return _aggregate_job(spark, agg, out, ["window_start", "new_statut"], COUNTS_DDL)

def start_admin_sessions(spark, folder, out, max_files=None):
    """Keeps one piece per admin and half hour, not whole sessions, so that no state grows with an admin's actions;
    ``merge_pieces`` joins the target's pieces into sessions when they are read."""
    logs = read_table_stream(spark, folder, "admin_logs", max_files).dropDuplicates(["id"])
    return _aggregate_job(spark, half_hour_pieces(logs), out, ["admin_id", "half_hour"], PIECES_DDL)


def start_admit_bookings(spark, folder, out, reference: Tables, max_files=None):
    """Outcomes of the requests so far, bucketed by slot. Each batch decides again on all requests for the slots in the
    buckets it touches and publishes them together, so a late request with a lower number takes the slot from the one
    accepted before it, and no reader ever sees two accepted requests for a slot."""
    requests = read_table_stream(spark, folder, "demandes_rdv", max_files)
    flagged = bookings.flag_held(
        bookings.flag_orphans(requests.select("request_seq", "patient_id", "medecin_id", "creneau_id"),
                              reference["utilisateurs"], reference["medecins"], reference["creneaux"]),
        reference["rendez_vous"])
    target = BucketedTarget(spark, f"{out}/target", ["creneau_id"], _schema(ADMIT_DDL))

    def combine(old: DataFrame, new: DataFrame) -> DataFrame:
        return bookings.decide(old.drop("outcome").unionByName(new).dropDuplicates(["request_seq"]))

    return _run(flagged, lambda batch, _: target.merge(batch, combine), f"{out}/checkpoint", "append"), target

# --- registered entry points: run to the end of the available input ---------------------


def _out(spark: SparkSession, name: str) -> str:
    work_dir(spark)
    return new_run_dir(spark, name)


def _complete(starter, spark, root, name):
    query, target = starter(spark, root, _out(spark, name))
    _finish(query)
    return target.current()


def stream_slot_status(spark, root):
    return _complete(start_slot_status, spark, root, "stream_slot_status")


def stream_record_access(spark, root):
    return _complete(start_record_access, spark, root, "stream_record_access")


def stream_relationship_history(spark, root):
    return _complete(start_relationship_history, spark, root, "stream_relationship_history")


def stream_trust_scores(spark, root):
    return _complete(start_trust_scores, spark, root, "stream_trust_scores")


def stream_reminder_receipts(spark, root):
    return _complete(start_reminder_receipts, spark, root, "stream_reminder_receipts")


def stream_change_counts_hourly(spark, root):
    return _complete(start_change_counts_hourly, spark, root, "stream_change_counts_hourly")


def stream_admin_sessions(spark, root):
    return merge_pieces(_complete(start_admin_sessions, spark, root, "stream_admin_sessions"))


def stream_admit_bookings(spark, root):
    query, target = start_admit_bookings(spark, root, _out(spark, "stream_admit_bookings"), Tables(spark, root))
    _finish(query)
    return target.current().drop("_orphan", "_held")


def start_ingest_changes(spark, folder, out, max_files=None):
    """Two queries over the change files: valid rows, one per seq, appended to the event table;
    invalid rows, with their reason, appended to a quarantine. Both use the file sink, whose
    commit log makes a restart neither lose nor repeat a file."""
    from clinicflow.operators.changes import invalid_reason

    raw = read_table_stream(spark, folder, "rdv_changes", max_files).withColumn("reason", invalid_reason())
    valid = raw.where(F.col("reason").isNull()).drop("reason").dropDuplicates(["seq"])
    bad = raw.where(F.col("reason").isNotNull())
    q1 = _start(spark, valid.writeStream.format("parquet").outputMode("append").option("path", f"{out}/events")
                .option("checkpointLocation", f"{out}/checkpoint-events").trigger(availableNow=True))
    q2 = _start(spark, bad.writeStream.format("parquet").outputMode("append").option("path", f"{out}/quarantine")
                .option("checkpointLocation", f"{out}/checkpoint-quarantine").trigger(availableNow=True))
    return (q1, q2), (f"{out}/events", f"{out}/quarantine")


def ingest_appointment_changes(spark, root):
    (q1, q2), (events, _) = start_ingest_changes(spark, root, _out(spark, "ingest_appointment_changes"))
    _finish(q1)
    _finish(q2)
    return spark.read.schema(schema_of("rdv_changes")).parquet(events)


# Reference SQL for the final result of each streaming job (its batch twin over the whole table).
STREAM_SLOT_STATUS_SQL = """
SELECT creneau_id, arg_max(v, seq) AS statut FROM (
  SELECT DISTINCT seq, creneau_id,
         CASE WHEN op = 'insert' THEN 'reserve' WHEN op = 'update' AND new_statut = 'annule' THEN 'libre' END AS v
  FROM rdv_changes) WHERE v IS NOT NULL GROUP BY creneau_id
"""

STREAM_TRUST_SCORES_SQL = """
WITH a AS (SELECT medecin_id, count(*) AS n, CAST(sum(note) AS BIGINT) AS s
           FROM (SELECT DISTINCT id, medecin_id, note FROM avis) GROUP BY medecin_id)
SELECT medecin_id, n AS nb_avis,
       CAST(sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100 AS DECIMAL(4,2)) AS score_confiance FROM a
"""

STREAM_CHANGE_COUNTS_HOURLY_SQL = """
SELECT date_trunc('hour', changed_at) AS window_start, new_statut, count(*) AS n_events,
       count(*) FILTER (WHERE op = 'insert') AS n_inserts
FROM (SELECT DISTINCT seq, op, new_statut, changed_at FROM rdv_changes) GROUP BY 1, 2
"""

INGEST_APPOINTMENT_CHANGES_SQL = """
SELECT DISTINCT * FROM rdv_changes
WHERE seq IS NOT NULL AND op IS NOT NULL AND rdv_id IS NOT NULL AND patient_id IS NOT NULL
  AND medecin_id IS NOT NULL AND creneau_id IS NOT NULL AND changed_at IS NOT NULL
  AND op IN ('insert', 'update')
  AND (old_statut IS NULL OR old_statut IN ('en_attente', 'confirme', 'annule', 'effectue'))
  AND (new_statut IS NULL OR new_statut IN ('en_attente', 'confirme', 'annule', 'effectue'))
  AND (old_confirmation IS NULL OR old_confirmation IN ('oui', 'non', 'sans_reponse'))
  AND (new_confirmation IS NULL OR new_confirmation IN ('oui', 'non', 'sans_reponse'))
  AND NOT (op = 'insert' AND (old_statut IS NOT NULL OR old_confirmation IS NOT NULL))
"""
