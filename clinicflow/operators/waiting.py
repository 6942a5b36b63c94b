"""Waiting list: free slots offered to waiting patients, first come first served."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.slots import as_of_lit, start_ts
from clinicflow.functions.text import hhmm
from clinicflow.operators.skew import frequent_values
from clinicflow.sources.ids import rank_in_groups

WISH = ["patient_id", "medecin_id", "date_souhaitee"]
SLOT = ["medecin_id", "date_creneau", "heure_debut"]
#: Doctors with more requests or slots than this are ranked by several tasks.
BUSY_DOCTOR = 10_000


def arrival() -> list[Column]:
    """Order of arrival on the waiting list: by time, those without one last, then by id."""
    return [F.col("created_at").isNull(), F.col("created_at"), F.col("id")]


def waiting_requests(waiting: DataFrame, users: DataFrame) -> DataFrame:
    """The first of each patient's equal wishes that still wait; patients without an account don't wait."""
    first = F.min(F.struct(F.col("created_at").isNull().alias("_late"), "created_at", "id")).alias("_first")
    return (waiting.where(F.col("statut") == "en_attente")
            .join(users.select(F.col("id").alias("patient_id")), "patient_id", "left_semi")
            .groupBy(*WISH).agg(first).select(*WISH, "_first.created_at", "_first.id"))


def free_slots(slots: DataFrame, as_of) -> DataFrame:
    """Doctor, day and start of slots after ``as_of`` all of whose published copies are free, with the lowest id."""
    return (slots.where(start_ts() > as_of_lit(as_of)).groupBy(*SLOT)
            .agg(F.min("id").alias("creneau_id"), F.min(F.coalesce(F.col("statut") == "libre", F.lit(False))).alias("_free"))
            .where("_free").drop("_free"))


def match_waiting_list(waiting: DataFrame, users: DataFrame, slots: DataFrame, as_of) -> DataFrame:
    """One row per request that gets a slot; no slot is offered twice.

    Per doctor and day, the k-th request for that day gets the k-th free slot of the day. Then, per doctor, the k-th
    request without a date gets the k-th slot that is left. Both sides are ranked and joined on the rank. Requests are few
    beside slots and no two share a rank, so the joins hash them instead of sorting both sides.
    """
    busy = sorted({*frequent_values(waiting, "medecin_id", BUSY_DOCTOR), *frequent_values(slots, "medecin_id", BUSY_DOCTOR)})
    requests, free = waiting_requests(waiting, users), free_slots(slots, as_of)
    dated = rank_in_groups(requests.where("date_souhaitee is not null").withColumnRenamed("date_souhaitee", "date_creneau"),
                           ["medecin_id", "date_creneau"], arrival(), "_k", busy)
    free = rank_in_groups(free, ["medecin_id", "date_creneau"], [F.col("heure_debut")], "_k", busy)
    # A day's k-th slot is taken if the day has k requests, so what is left follows from the number of requests.
    wanted = dated.groupBy("medecin_id", "date_creneau").agg(F.max("_k").alias("_wanted"))
    left = (free.join(wanted.hint("shuffle_hash"), ["medecin_id", "date_creneau"], "left")
            .where("_wanted is null or _k > _wanted").select(*SLOT, "creneau_id"))
    undated = rank_in_groups(requests.where("date_souhaitee is null"), ["medecin_id"], arrival(), "_k", busy)
    left = rank_in_groups(left, ["medecin_id"], [F.col("date_creneau"), F.col("heure_debut")], "_k", busy)
    columns = [F.col("id").alias("request_id"), "patient_id", "medecin_id", "creneau_id", "date_creneau", "heure_debut"]
    return (dated.hint("shuffle_hash").join(free, ["medecin_id", "date_creneau", "_k"]).select(*columns)
            .unionByName(undated.hint("shuffle_hash").join(left, ["medecin_id", "_k"]).select(*columns)))


def mark_notified(waiting: DataFrame, matches: DataFrame) -> DataFrame:
    """Next waiting list: matched requests and their repeats no longer wait."""
    wishes = (waiting.join(matches.select(F.col("request_id").alias("id")).hint("shuffle_hash"), "id", "left_semi")
              .select(*[F.col(c).alias(f"_{c}") for c in WISH]).distinct())
    same = (F.col("patient_id") == F.col("_patient_id")) & (F.col("medecin_id") == F.col("_medecin_id")) \
        & F.col("date_souhaitee").eqNullSafe(F.col("_date_souhaitee"))
    statut = F.when((F.col("statut") == "en_attente") & F.col("_patient_id").isNotNull(), "notifie").otherwise(F.col("statut"))
    return waiting.join(wishes.hint("shuffle_hash"), same, "left").withColumn("statut", statut).select(*waiting.columns)


def reserve_slots(slots: DataFrame, offered: DataFrame) -> DataFrame:
    """Next slots: every published copy of an offered slot is reserved."""
    taken = offered.select(*SLOT).distinct().withColumn("_taken", F.lit(True)).hint("shuffle_hash")
    return (slots.join(taken, SLOT, "left").withColumn("statut", F.when(F.col("_taken"), "reserve").otherwise(F.col("statut")))
            .select(*slots.columns))


def offer_notifications(matches: DataFrame, as_of) -> DataFrame:
    """One unread message per match, still without an id."""
    message = F.concat(F.lit("Un créneau s'est libéré le "), F.date_format("date_creneau", "dd/MM/yyyy"), F.lit(" à "),
                       hhmm("heure_debut"), F.lit("."))
    return matches.select("request_id", F.col("patient_id").alias("user_id"), F.lit("file_attente").alias("type"),
                          F.lit("Un créneau est disponible").alias("titre"), message.alias("message"), F.lit(False).alias("lue"),
                          F.lit(False).alias("envoye_email"), as_of_lit(as_of).alias("created_at"))
