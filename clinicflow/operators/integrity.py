"""Bulk integrity checks: column rules, repeated unique keys and dangling references.

Violations come back as rows, so one bad row never stops a bulk job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.jsoncheck import parsed_details
from clinicflow.functions.text import folded_key
from clinicflow.sources.schemas import COLUMN_RULES, TEXT_BYTES

FINDING_COLUMNS = ["table_name", "id", "column_name", "rule"]


def _rule_checks(table: str) -> list[tuple[str, str, Column]]:
    rules = COLUMN_RULES[table]
    checks: list[tuple[str, str, Column]] = []
    for c in rules.get("required", []):
        checks.append((c, "not_null", F.col(c).isNull()))
    for c, values in rules.get("domain", {}).items():
        checks.append((c, "domain", F.col(c).isNotNull() & ~F.col(c).isin(*values)))
    for c, limit in rules.get("length", {}).items():
        checks.append((c, "length", F.char_length(F.col(c)) > limit))
    for c in rules.get("text_bytes", []):
        checks.append((c, "text_bytes", F.octet_length(F.col(c)) > TEXT_BYTES))
    for c, (lo, hi) in rules.get("range", {}).items():
        checks.append((c, "range", ~F.col(c).between(lo, hi)))
    for c in rules.get("json", []):
        checks.append((c, "json", F.col(c).isNotNull() & ~parsed_details(c).getField("valid")))
    return checks


def row_violations(df: DataFrame, table: str) -> DataFrame:
    """(table_name, id, column_name, rule) for each distinct breach of the table's declared rules.

    All checks of a row are evaluated in one projection and exploded, so the table is read once.
    """
    checks = _rule_checks(table)
    found = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
        for col, rule, cond in checks]))
    return (df.select("id", F.explode(found).alias("_f"))
            .select(F.lit(table).alias("table_name"), "id", "_f.column_name", "_f.rule")
            .distinct())


# Unique keys per table; text keys compare ignoring case, accents and trailing spaces.
UNIQUE_KEYS = {
    "utilisateurs": [("email", ["email"], True)],
    "medecins": [("numero_ordre", ["numero_ordre"], True), ("utilisateur_id", ["utilisateur_id"], False)],
    "creneaux": [("medecin_id,date_creneau,heure_debut", ["medecin_id", "date_creneau", "heure_debut"], False)],
    "rendez_vous": [("creneau_id", ["creneau_id"], False)],
    "fiches_consultation": [("rendez_vous_id", ["rendez_vous_id"], False)],
    "avis": [("patient_id,medecin_id", ["patient_id", "medecin_id"], False)],
}


def key_rows(df: DataFrame, table: str, keys: list | None = None) -> DataFrame:
    """(table_name, key_name, k, id) for every unique key of ``table``, or the given ones, whose value has no NULL part.

    Text keys are folded (case, accents, trailing spaces); composite keys are joined into one string.
    Rows repeating an id with the same key are kept once.
    """
    outs = []
    for key_name, cols, textual in keys or UNIQUE_KEYS[table]:
        parts = [folded_key(c) if textual else F.col(c).cast("string") for c in cols]
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        outs.append(df.where(present).select(F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"),
                                             F.concat_ws("|", *parts).alias("k"), "id"))
    return reduce(DataFrame.unionByName, outs)


def find_duplicates(keys: DataFrame) -> DataFrame:
    """Rows whose key value is shared with a lower id, with ``kept_id`` = lowest id of the value.

    One aggregation finds each value's lowest id and how many ids share it; only values shared by two
    or more ids are joined back, so the join sees repeated values only.
    """
    distinct = keys.dropDuplicates(["table_name", "key_name", "k", "id"])
    groups = ["table_name", "key_name", "k"]
    keepers = (distinct.groupBy(*groups).agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") > 1).drop("_n"))
    return (distinct.join(keepers, groups, "inner")
            .where(F.col("id") != F.col("kept_id"))
            .select("table_name", "id", "key_name", "kept_id"))


def duplicate_keys_of(df: DataFrame, table: str) -> DataFrame:
    """Rows of one table that repeat a unique key of it."""
    return find_duplicates(key_rows(df, table))


def duplicate_keys(tables) -> DataFrame:
    """Repeated unique keys over all tables: every key of every table goes through one aggregation."""
    return find_duplicates(reduce(DataFrame.unionByName, [key_rows(tables[t], t) for t in UNIQUE_KEYS]))


# Links to parent ids: parent table -> [(child table, child id column, reference column)].
LINKS = {
    "utilisateurs": [("medecins", "id", "utilisateur_id"), ("rendez_vous", "id", "patient_id"),
                     ("demandes_rdv", "request_seq", "patient_id"), ("fiches_consultation", "id", "patient_id"),
                     ("avis", "id", "patient_id"), ("notifications", "id", "user_id"),
                     ("admin_logs", "id", "admin_id")],
    "medecins": [("disponibilites", "id", "medecin_id"), ("creneaux", "id", "medecin_id"),
                 ("rendez_vous", "id", "medecin_id"), ("demandes_rdv", "request_seq", "medecin_id"),
                 ("fiches_consultation", "id", "medecin_id"), ("avis", "id", "medecin_id")],
    "creneaux": [("rendez_vous", "id", "creneau_id"), ("demandes_rdv", "request_seq", "creneau_id")],
    "rendez_vous": [("fiches_consultation", "id", "rendez_vous_id")],
}


def orphan_rows(tables) -> DataFrame:
    """Every non-NULL reference without a parent row.

    All references to one parent table are unioned and checked with a single anti join,
    so each parent's ids are shuffled once rather than once per link.
    """
    outs = []
    for parent, links in LINKS.items():
        refs = reduce(DataFrame.unionByName, [
            tables[child].select(F.lit(child).alias("table_name"), F.col(id_col).cast("bigint").alias("id"),
                                 F.lit(ref).alias("column_name"), F.col(ref).cast("bigint").alias("value"))
            .where(F.col("value").isNotNull())
            for child, id_col, ref in links])
        ids = tables[parent].select(F.col("id").alias("_pid"))
        outs.append(refs.join(ids, F.col("value") == F.col("_pid"), "left_anti"))
    return reduce(DataFrame.unionByName, outs).distinct()


def summarize_findings(findings: DataFrame, check_name: str) -> DataFrame:
    """Per table: number of findings and distinct row ids among them."""
    return (findings.groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("n_findings"), F.count_distinct("id").alias("n_rows"))
            .select("table_name", F.lit(check_name).alias("check_name"), "n_findings", "n_rows"))
