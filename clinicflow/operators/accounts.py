"""Accounts registered twice: merging them moves everything that belongs to them to the account that stays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.text import email_key
from clinicflow.operators.integrity import find_duplicates, key_rows

#: Per table, the column that refers to an account.
ACCOUNT_COLUMNS = {
    "medecins": "utilisateur_id", "rendez_vous": "patient_id", "rdv_changes": "patient_id", "demandes_rdv": "patient_id",
    "fiches_consultation": "patient_id", "avis": "patient_id", "notifications": "user_id", "admin_logs": "admin_id",
    "file_attente": "patient_id", "dossiers_medicaux": "patient_id", "confidentialite_patient": "patient_id",
}
#: Unique keys that hold an account, which a merge can make repeat.
ACCOUNT_KEYS = {"medecins": ["utilisateur_id"], "avis": ["patient_id", "medecin_id"], "dossiers_medicaux": ["patient_id"],
                "confidentialite_patient": ["patient_id"]}


def merged_accounts(users: DataFrame) -> DataFrame:
    """removed_id and kept_id: accounts equal in e-mail key and role merge into the one with the lowest id."""
    keyed = users.select("id", "role", email_key("email").alias("_key")).where("_key is not null")
    kept = keyed.groupBy("_key", "role").agg(F.min("id").alias("kept_id"), F.max("id").alias("_top")).where("_top > kept_id")
    return (keyed.join(kept, ["_key", "role"]).where("id > kept_id")
            .select(F.col("id").alias("removed_id"), "kept_id").distinct())


def merge_accounts(tables, merged: DataFrame) -> dict[str, DataFrame]:
    """Next state of all tables: without the removed accounts, every reference to one naming the account that stays."""
    out = {"utilisateurs": tables["utilisateurs"].join(merged, F.col("id") == F.col("removed_id"), "left_anti")}
    for name, column in ACCOUNT_COLUMNS.items():
        rows = tables[name]
        out[name] = (rows.join(merged, F.col(column) == F.col("removed_id"), "left")
                     .withColumn(column, F.coalesce("kept_id", column)).select(*rows.columns))
    return out


def count_moved(tables, merged: DataFrame) -> DataFrame:
    """Per removed account, the rows of all other tables that name it; rows repeating their table's first column count once."""
    refs = reduce(DataFrame.unionByName, [
        tables[name].select(F.lit(name).alias("_t"), F.col(tables[name].columns[0]).alias("_row"), F.col(column).alias("removed_id"))
        for name, column in ACCOUNT_COLUMNS.items()])
    moved = refs.join(merged, "removed_id", "left_semi").distinct().groupBy("removed_id").agg(F.count(F.lit(1)).alias("n"))
    return merged.join(moved, "removed_id", "left").select("removed_id", "kept_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_moved"))


def repeated_account_keys(tables: dict[str, DataFrame], merged: DataFrame) -> DataFrame:
    """Rows of accounts that took over others whose unique key is now shared with a lower id: table_name, id, key_name, kept_id."""
    kept = merged.select(F.col("kept_id").alias("_kept")).distinct()
    keys = [key_rows(tables[name].join(kept, F.col(ACCOUNT_COLUMNS[name]) == F.col("_kept"), "left_semi"), name,
                     [(",".join(columns), columns, False)]) for name, columns in ACCOUNT_KEYS.items()]
    return find_duplicates(reduce(DataFrame.unionByName, keys))
