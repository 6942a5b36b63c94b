"""Data that can leave the service: statistics without small groups, and a copy without personal details."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.text import specialty_key
from clinicflow.operators.accounts import ACCOUNT_COLUMNS
from clinicflow.session import work_dir

CELL = ["specialty", "month", "birth_decade", "gender"]
UNKNOWN = "inconnu"


def protected_visit_statistics(consultations: DataFrame, doctors: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """Visits per specialty, month, birth decade and gender, each row with at least ``k`` patients.

    Visits of smaller cells lose their gender and are counted again, then their birth decade, month and specialty. Each
    round works on what the one before left, one row per cell and patient.
    """
    work_dir(consultations.sparkSession)
    specialty = doctors.select(F.col("id").alias("medecin_id"), specialty_key().alias("specialty")).dropDuplicates(["medecin_id"])
    born = F.concat(F.floor(F.year("date_naissance") / 10).cast("string"), F.lit("0"))
    person = (users.select(F.col("id").alias("patient_id"), born.alias("birth_decade"),
                           F.when(F.col("genre").isin("homme", "femme", "autre"), F.col("genre")).alias("gender"))
              .dropDuplicates(["patient_id"]))
    visits = (consultations.select("id", "medecin_id", "patient_id", F.date_format("date_consultation", "yyyy-MM").alias("month"))
              .dropDuplicates(["id"]).join(specialty, "medecin_id", "left").join(person, "patient_id", "left")
              .groupBy(*[F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in CELL], "patient_id").agg(F.count(F.lit(1)).alias("n")))
    published = None
    for hidden in [None, *reversed(CELL)]:
        if hidden:
            visits = visits.withColumn(hidden, F.lit("*")).groupBy(*CELL, "patient_id").agg(F.sum("n").alias("n"))
        visits = visits.checkpoint(eager=True)
        cells = (visits.groupBy(*CELL).agg(F.sum("n").alias("n_visits"), F.count(F.lit(1)).alias("n_patients"))
                 .where(F.col("n_patients") >= k))
        published = published.unionByName(cells) if published is not None else cells
        visits = visits.join(cells, CELL, "left_anti")
    return published


#: Strings that name no person and stay as they are, beside those whose column begins with old_ or new_.
OPEN_STRINGS = {"role", "genre", "statut", "specialite", "type_creneau", "confirmation_patient", "type", "op", "groupe_sanguin", "action",
                "cible_table"}
#: The table whose ids a reference column holds.
REFERS_TO = {"medecin_id": "medecins", "creneau_id": "creneaux", "rdv_id": "rendez_vous", "rendez_vous_id": "rendez_vous",
             "patient_id": "utilisateurs", "user_id": "utilisateurs", "admin_id": "utilisateurs", "utilisateur_id": "utilisateurs"}


def pseudonym(column: str, table: str, secret: str) -> Column:
    """A new id for an id of a table (an SQL expression): equal ids stay equal, different ones different, and none can be
    told without the secret, a string of hexadecimal digits.

    Four rounds swap the two halves of the number and mix one with a keyed digest of the other, which can be undone only
    with the secret and never brings two ids together.
    """
    digest = f"sha2(concat_ws('|', '{secret}', i, {table}, s.b), 256)"
    return F.expr(f"""aggregate(
        array(1, 2, 3, 4), named_struct('a', shiftrightunsigned({column}, 32), 'b', {column} & {(1 << 32) - 1}L),
        (s, i) -> named_struct('a', s.b, 'b', s.a ^ cast(conv(substr({digest}, 1, 8), 16, 10) as bigint)),
        s -> shiftleft(s.a, 32) | s.b)""")


def pseudonymized(rows: DataFrame, table: str, key: str) -> DataFrame:
    """The rows of a table without personal details, its links intact: ids are replaced, birth dates keep their year, and
    strings that may name someone become their column's name with the row's new id."""
    secret = hashlib.sha256(key.encode()).hexdigest()
    first_id = next(c for c in rows.columns if c == "id" or c.endswith("_id"))

    def new_id(c: str) -> Column:
        owner = "coalesce(cible_table, '')" if c == "cible_id" else f"'{table if c == 'id' else REFERS_TO[c]}'"
        return pseudonym(c, owner, secret)

    def replaced(c: str, dtype: str) -> Column:
        if c == "id" or c.endswith("_id"):
            return new_id(c)
        if c == "date_naissance":
            return F.trunc(c, "year")
        if dtype == "string" and c not in OPEN_STRINGS and not c.startswith(("old_", "new_")):
            return F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{c} "), F.coalesce(F.col("_row").cast("string"), F.lit("?"))))
        return F.col(c)

    return rows.withColumn("_row", new_id(first_id)).select(*[replaced(c, t).alias(c) for c, t in rows.dtypes])


def person_column(table: str) -> str | None:
    """The column of a table that names an account."""
    return "id" if table == "utilisateurs" else ACCOUNT_COLUMNS.get(table)
