"""Bulk integrity jobs and the typed snapshot load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.operators import constraints, integrity
from clinicflow.session import new_run_dir
from clinicflow.sources.footers import file_problems
from clinicflow.sources.schemas import COLUMN_RULES, TABLES, schema_of
from clinicflow.sources.snapshots import exists, publish_snapshot, read_published, write_table, write_text
from clinicflow.sources.tables import Tables, table_path


def row_violations_users(spark: SparkSession, root: str) -> DataFrame:
    return integrity.row_violations(Tables(spark, root)["utilisateurs"], "utilisateurs")


def row_violations_appointments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reduce(DataFrame.unionByName, [integrity.row_violations(t[n], n)
                                          for n in ("creneaux", "rendez_vous", "medecins")])


def row_violations_logs_reviews(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reduce(DataFrame.unionByName, [integrity.row_violations(t[n], n) for n in ("avis", "admin_logs")])


def row_violations_other_tables(spark: SparkSession, root: str) -> DataFrame:
    """Broken column rules of availability, consultations, notifications, waiting list, delays and patient records."""
    t = Tables(spark, root)
    return reduce(DataFrame.unionByName, [
        integrity.row_violations(t[n], n)
        for n in ("disponibilites", "fiches_consultation", "notifications", "file_attente", "retards_medecin",
                  "dossiers_medicaux", "confidentialite_patient")])


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.duplicate_keys(Tables(spark, root))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return integrity.orphan_rows(Tables(spark, root))


CHECKED_TABLES = ["utilisateurs", "medecins", "disponibilites", "creneaux", "rendez_vous", "demandes_rdv",
                  "fiches_consultation", "avis", "notifications", "admin_logs"]
# Tables whose broken column rules the summary counts. Those of the other checked tables are written
# as findings of their own and flag rows as well; row_violations_other_tables reports them.
SUMMARIZED_TABLES = ["utilisateurs", "creneaux", "rendez_vous", "medecins", "avis", "admin_logs"]


def run_integrity(t: Tables, out_root: str) -> DataFrame:
    """Write each check's findings, then clean and flagged rows apart; return the summary.

    Findings are written once and read back, so the summary and the clean/flagged split
    do not recompute the checks.
    """
    spark = t.spark
    others = [n for n in CHECKED_TABLES if n in COLUMN_RULES and n not in SUMMARIZED_TABLES]
    violations, other_violations = (reduce(DataFrame.unionByName, [integrity.row_violations(t[n], n) for n in names])
                                    for names in (SUMMARIZED_TABLES, others))
    checks = {
        "violation": violations,
        "other_violation": other_violations,
        "duplicate": integrity.duplicate_keys(t),
        "orphan": integrity.orphan_rows(t),
    }
    summaries = []
    written = {}
    for name, df in checks.items():
        path = f"{out_root}/findings/{name}.parquet"
        write_table(df, path)
        written[name] = spark.read.parquet(path)
        if name != "other_violation":
            summaries.append(integrity.summarize_findings(written[name], name))
    flagged = reduce(DataFrame.unionByName, [d.select("table_name", "id") for d in written.values()]).distinct()
    flagged.write.mode("errorifexists").partitionBy("table_name").parquet(f"{out_root}/flagged")
    flagged_ids = spark.read.schema("id long, table_name string").parquet(f"{out_root}/flagged")
    for name in CHECKED_TABLES:
        # One pass per table: rows land under flagged=true or flagged=false.
        key = "request_seq" if name == "demandes_rdv" else "id"
        ids = (flagged_ids.where(F.col("table_name") == name).select(F.col("id").alias("_fid"))
               .withColumn("flagged", F.lit(True)))
        rows = (t[name].join(ids, F.col(key) == F.col("_fid"), "left").drop("_fid")
                .withColumn("flagged", F.coalesce(F.col("flagged"), F.lit(False))))
        rows.write.mode("errorifexists").partitionBy("flagged").parquet(f"{out_root}/rows/{name}.parquet")
    summary = reduce(DataFrame.unionByName, summaries)
    write_table(summary, f"{out_root}/summary.parquet")
    write_text(spark, f"{out_root}/_SUCCESS_REPORT", "ok")
    return spark.read.parquet(f"{out_root}/summary.parquet")


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return run_integrity(Tables(spark, root), new_run_dir(spark, "integrity_report"))


def run_typed_snapshot_load(spark: SparkSession, root: str, out_root: str, tables=TABLES) -> tuple[list, list]:
    """Load the tables whose every file has exactly the declared columns and types, and publish them together as the
    next snapshot under ``out_root`` (creneaux laid out by date). What earlier runs published there of other tables, and
    the highest account id ever used, stay.

    Returns (accepted rows [(table, n_rows, n_columns)], rejected [(table, reason)]). A missing table is rejected; any other
    failure to read, such as a storage fault, is raised and publishes nothing.
    """
    accepted, rejected, frames = [], [], {}
    for name in tables:
        declared, path = schema_of(name), table_path(root, name)
        if not exists(spark, path):
            rejected.append((name, "missing"))
            continue
        problems = file_problems(spark, path, declared)
        worst = problems.agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("file", "problem")).alias("first")).first()
        if worst.n:
            rejected.append((name, f"{worst.n} files, first {worst.first.file}: {worst.first.problem}"))
            continue
        frames[name] = spark.read.schema(declared).parquet(path)
        accepted.append((name, frames[name].count(), len(declared.fields)))
    publish_snapshot(spark, out_root, frames, {
        "tables": {n: {"n_rows": r, "n_columns": c} for n, r, c in accepted}, "rejected": dict(rejected)})
    return accepted, rejected


def typed_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    accepted, _ = run_typed_snapshot_load(spark, root, new_run_dir(spark, "typed_snapshot_load"))
    return spark.createDataFrame(accepted, "table_name string, n_rows bigint, n_columns int")


def run_constrained_load(t: Tables, out_root: str) -> DataFrame:
    """Publish every table without the rows that its rules forbid, and these apart as ``rejected_rows``, which is returned."""
    accepted, rejected = constraints.constrained_load(t)
    publish_snapshot(t.spark, out_root, {**accepted, "rejected_rows": rejected})
    return read_published(t.spark, out_root, "rejected_rows")


def constrained_load(spark: SparkSession, root: str) -> DataFrame:
    return run_constrained_load(Tables(spark, root), new_run_dir(spark, "constrained_load"))


ORPHAN_ROWS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'medecins' AS table_name, id, 'utilisateur_id' AS column_name, utilisateur_id AS value FROM medecins
    WHERE utilisateur_id IS NOT NULL AND utilisateur_id NOT IN (SELECT id FROM utilisateurs)
  UNION ALL SELECT 'rendez_vous', id, 'patient_id', patient_id FROM rendez_vous
    WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM utilisateurs)
  UNION ALL SELECT 'demandes_rdv', request_seq, 'patient_id', patient_id FROM demandes_rdv
    WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM utilisateurs)
  UNION ALL SELECT 'fiches_consultation', id, 'patient_id', patient_id FROM fiches_consultation
    WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM utilisateurs)
  UNION ALL SELECT 'avis', id, 'patient_id', patient_id FROM avis
    WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM utilisateurs)
  UNION ALL SELECT 'notifications', id, 'user_id', user_id FROM notifications
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM utilisateurs)
  UNION ALL SELECT 'admin_logs', id, 'admin_id', admin_id FROM admin_logs
    WHERE admin_id IS NOT NULL AND admin_id NOT IN (SELECT id FROM utilisateurs)
  UNION ALL SELECT 'disponibilites', id, 'medecin_id', medecin_id FROM disponibilites
    WHERE medecin_id IS NOT NULL AND medecin_id NOT IN (SELECT id FROM medecins)
  UNION ALL SELECT 'creneaux', id, 'medecin_id', medecin_id FROM creneaux
    WHERE medecin_id IS NOT NULL AND medecin_id NOT IN (SELECT id FROM medecins)
  UNION ALL SELECT 'rendez_vous', id, 'medecin_id', medecin_id FROM rendez_vous
    WHERE medecin_id IS NOT NULL AND medecin_id NOT IN (SELECT id FROM medecins)
  UNION ALL SELECT 'demandes_rdv', request_seq, 'medecin_id', medecin_id FROM demandes_rdv
    WHERE medecin_id IS NOT NULL AND medecin_id NOT IN (SELECT id FROM medecins)
  UNION ALL SELECT 'fiches_consultation', id, 'medecin_id', medecin_id FROM fiches_consultation
    WHERE medecin_id IS NOT NULL AND medecin_id NOT IN (SELECT id FROM medecins)
  UNION ALL SELECT 'avis', id, 'medecin_id', medecin_id FROM avis
    WHERE medecin_id IS NOT NULL AND medecin_id NOT IN (SELECT id FROM medecins)
  UNION ALL SELECT 'rendez_vous', id, 'creneau_id', creneau_id FROM rendez_vous
    WHERE creneau_id IS NOT NULL AND creneau_id NOT IN (SELECT id FROM creneaux)
  UNION ALL SELECT 'demandes_rdv', request_seq, 'creneau_id', creneau_id FROM demandes_rdv
    WHERE creneau_id IS NOT NULL AND creneau_id NOT IN (SELECT id FROM creneaux)
  UNION ALL SELECT 'fiches_consultation', id, 'rendez_vous_id', rendez_vous_id FROM fiches_consultation
    WHERE rendez_vous_id IS NOT NULL AND rendez_vous_id NOT IN (SELECT id FROM rendez_vous))
"""

ROW_VIOLATIONS_USERS_SQL = """
SELECT DISTINCT 'utilisateurs' AS table_name, id, column_name, rule FROM (
  SELECT id, 'role' AS column_name, 'not_null' AS rule FROM utilisateurs WHERE role IS NULL
  UNION ALL SELECT id, 'prenom', 'not_null' FROM utilisateurs WHERE prenom IS NULL
  UNION ALL SELECT id, 'nom', 'not_null' FROM utilisateurs WHERE nom IS NULL
  UNION ALL SELECT id, 'email', 'not_null' FROM utilisateurs WHERE email IS NULL
  UNION ALL SELECT id, 'mot_de_passe', 'not_null' FROM utilisateurs WHERE mot_de_passe IS NULL
  UNION ALL SELECT id, 'role', 'domain' FROM utilisateurs WHERE role NOT IN ('patient', 'medecin', 'admin')
  UNION ALL SELECT id, 'genre', 'domain' FROM utilisateurs WHERE genre NOT IN ('homme', 'femme', 'autre')
  UNION ALL SELECT id, 'statut', 'domain' FROM utilisateurs WHERE statut NOT IN ('actif', 'suspendu', 'en_attente')
  UNION ALL SELECT id, 'prenom', 'length' FROM utilisateurs WHERE length(prenom) > 100
  UNION ALL SELECT id, 'nom', 'length' FROM utilisateurs WHERE length(nom) > 100
  UNION ALL SELECT id, 'email', 'length' FROM utilisateurs WHERE length(email) > 255
  UNION ALL SELECT id, 'mot_de_passe', 'length' FROM utilisateurs WHERE length(mot_de_passe) > 255
  UNION ALL SELECT id, 'telephone', 'length' FROM utilisateurs WHERE length(telephone) > 20
  UNION ALL SELECT id, 'token_email', 'length' FROM utilisateurs WHERE length(token_email) > 255)
"""

# Text keys fold case, accents and trailing spaces.
DUPLICATE_KEYS_SQL = """
WITH k AS (
  SELECT DISTINCT 'utilisateurs' AS table_name, id, 'email' AS key_name, rtrim(strip_accents(lower(email)), ' ') AS k
    FROM utilisateurs WHERE email IS NOT NULL
  UNION ALL SELECT DISTINCT 'medecins', id, 'numero_ordre', rtrim(strip_accents(lower(numero_ordre)), ' ')
    FROM medecins WHERE numero_ordre IS NOT NULL
  UNION ALL SELECT DISTINCT 'medecins', id, 'utilisateur_id', CAST(utilisateur_id AS VARCHAR)
    FROM medecins WHERE utilisateur_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'creneaux', id, 'medecin_id,date_creneau,heure_debut',
    medecin_id || '|' || date_creneau || '|' || heure_debut FROM creneaux
    WHERE medecin_id IS NOT NULL AND date_creneau IS NOT NULL AND heure_debut IS NOT NULL
  UNION ALL SELECT DISTINCT 'rendez_vous', id, 'creneau_id', CAST(creneau_id AS VARCHAR)
    FROM rendez_vous WHERE creneau_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'fiches_consultation', id, 'rendez_vous_id', CAST(rendez_vous_id AS VARCHAR)
    FROM fiches_consultation WHERE rendez_vous_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'avis', id, 'patient_id,medecin_id', patient_id || '|' || medecin_id
    FROM avis WHERE patient_id IS NOT NULL AND medecin_id IS NOT NULL),
m AS (SELECT table_name, key_name, k, min(id) AS kept_id FROM k GROUP BY 1, 2, 3)
SELECT DISTINCT k.table_name, k.id, k.key_name, m.kept_id FROM k JOIN m USING (table_name, key_name, k)
WHERE k.id <> m.kept_id
"""

ROW_VIOLATIONS_APPOINTMENTS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'creneaux' AS table_name, id, 'statut' AS column_name, 'domain' AS rule FROM creneaux
    WHERE statut NOT IN ('libre', 'reserve', 'annule')
  UNION ALL SELECT 'creneaux', id, 'heure_debut', 'range' FROM creneaux WHERE heure_debut NOT BETWEEN 0 AND 86399
  UNION ALL SELECT 'creneaux', id, 'heure_fin', 'range' FROM creneaux WHERE heure_fin NOT BETWEEN 0 AND 86399
  UNION ALL SELECT 'rendez_vous', id, 'patient_id', 'not_null' FROM rendez_vous WHERE patient_id IS NULL
  UNION ALL SELECT 'rendez_vous', id, 'medecin_id', 'not_null' FROM rendez_vous WHERE medecin_id IS NULL
  UNION ALL SELECT 'rendez_vous', id, 'creneau_id', 'not_null' FROM rendez_vous WHERE creneau_id IS NULL
  UNION ALL SELECT 'rendez_vous', id, 'statut', 'domain' FROM rendez_vous
    WHERE statut NOT IN ('en_attente', 'confirme', 'annule', 'effectue')
  UNION ALL SELECT 'rendez_vous', id, 'confirmation_patient', 'domain' FROM rendez_vous
    WHERE confirmation_patient NOT IN ('oui', 'non', 'sans_reponse')
  UNION ALL SELECT 'rendez_vous', id, 'motif', 'text_bytes' FROM rendez_vous WHERE strlen(motif) > 65535
  UNION ALL SELECT 'rendez_vous', id, 'notes_patient', 'text_bytes' FROM rendez_vous WHERE strlen(notes_patient) > 65535
  UNION ALL SELECT 'medecins', id, 'utilisateur_id', 'not_null' FROM medecins WHERE utilisateur_id IS NULL
  UNION ALL SELECT 'medecins', id, 'specialite', 'not_null' FROM medecins WHERE specialite IS NULL
  UNION ALL SELECT 'medecins', id, 'type_creneau', 'domain' FROM medecins WHERE type_creneau NOT IN ('15', '20', '30')
  UNION ALL SELECT 'medecins', id, 'specialite', 'length' FROM medecins WHERE length(specialite) > 150
  UNION ALL SELECT 'medecins', id, 'localisation', 'length' FROM medecins WHERE length(localisation) > 200
  UNION ALL SELECT 'medecins', id, 'numero_ordre', 'length' FROM medecins WHERE length(numero_ordre) > 50
  UNION ALL SELECT 'medecins', id, 'biographie', 'text_bytes' FROM medecins WHERE strlen(biographie) > 65535)
"""

TYPED_SNAPSHOT_LOAD_SQL = """
SELECT * FROM (VALUES
  ('utilisateurs', (SELECT count(*) FROM utilisateurs), 14), ('medecins', (SELECT count(*) FROM medecins), 12),
  ('disponibilites', (SELECT count(*) FROM disponibilites), 6), ('creneaux', (SELECT count(*) FROM creneaux), 6),
  ('rendez_vous', (SELECT count(*) FROM rendez_vous), 12), ('rdv_changes', (SELECT count(*) FROM rdv_changes), 11),
  ('demandes_rdv', (SELECT count(*) FROM demandes_rdv), 6),
  ('fiches_consultation', (SELECT count(*) FROM fiches_consultation), 10), ('avis', (SELECT count(*) FROM avis), 6),
  ('notifications', (SELECT count(*) FROM notifications), 8), ('receipts', (SELECT count(*) FROM receipts), 4),
  ('admin_logs', (SELECT count(*) FROM admin_logs), 8)) t(table_name, n_rows, n_columns)
"""
