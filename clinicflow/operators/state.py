"""Derived state kept current from events: slot status, record access, visit history, trust scores.

Each state is an aggregate whose result does not depend on the order rows arrive in:
the event ``seq`` (or the consultation ``id``) decides which event is last, so the same
aggregates serve batch runs, incremental merges and the streaming jobs. Repeated events
are exact copies, so ``max_by``/``min_by`` are unaffected by them; counts use distinct ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.operators.views import exact_mean


def changed_rows(now: DataFrame, before: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``now`` that ``before`` does not hold with the same values in ``columns`` (NULL equals NULL)."""
    same = reduce(lambda a, b: a & b, [F.col(f"n.{c}").eqNullSafe(F.col(f"b.{c}")) for c in columns])
    return now.select(*columns).alias("n").join(before.select(*columns).distinct().alias("b"), same, "left_anti")


# --- slot status -------------------------------------------------------------------------


def slot_event_value() -> Column:
    """'reserve' for every booking, 'libre' for every cancellation, NULL for other events."""
    return (F.when(F.col("op") == "insert", F.lit("reserve"))
            .when((F.col("op") == "update") & (F.col("new_statut") == "annule"), F.lit("libre")))


def slot_status_events(changes: DataFrame) -> DataFrame:
    """Per slot with a qualifying event: the value of the highest-seq one."""
    return (changes.select("creneau_id", "seq", slot_event_value().alias("_v"))
            .where(F.col("_v").isNotNull())
            .groupBy("creneau_id")
            .agg(F.max_by("_v", "seq").alias("statut")))


def slot_status(slots: DataFrame, changes: DataFrame) -> DataFrame:
    """Next slots: each slot with qualifying events takes the last one's value; others keep theirs."""
    ev = slot_status_events(changes).withColumnRenamed("statut", "_ev")
    return (slots.join(ev, F.col("id") == F.col("creneau_id"), "left")
            .select(*[F.coalesce(F.col("_ev"), F.col("statut")).alias("statut") if c == "statut"
                      else F.col(c) for c in slots.columns]))

# --- record access -----------------------------------------------------------------------


def confirms() -> Column:
    """An update that turns the patient's answer into 'oui' from another known answer."""
    return ((F.col("op") == "update") & (F.col("new_confirmation") == "oui")
            & F.col("old_confirmation").isNotNull() & (F.col("old_confirmation") != "oui"))


def completes() -> Column:
    """An update that turns the status into 'effectue' from another known status."""
    return ((F.col("op") == "update") & (F.col("new_statut") == "effectue")
            & F.col("old_statut").isNotNull() & (F.col("old_statut") != "effectue"))


def access_events(changes: DataFrame) -> DataFrame:
    """Updates that confirm or complete, with their flags; NULL old values fire neither."""
    return (changes.select("seq", "rdv_id", "medecin_id", "patient_id",
                           F.coalesce(confirms(), F.lit(False)).alias("_confirm"),
                           F.coalesce(completes(), F.lit(False)).alias("_complete"))
            .where(F.col("_confirm") | F.col("_complete")))


def access_partials(events: DataFrame) -> DataFrame:
    """Per (medecin_id, patient_id): last level, last confirming rdv, first completing rdv."""
    level = F.when(F.col("_complete"), F.lit("complet")).otherwise(F.lit("basique"))
    return (events.groupBy("medecin_id", "patient_id")
            .agg(F.max_by(level, "seq").alias("_level"),
                 F.max_by("rdv_id", F.when(F.col("_confirm"), F.col("seq"))).alias("_last_confirm"),
                 F.max(F.col("_confirm")).alias("_any_confirm"),
                 F.min_by("rdv_id", F.when(F.col("_complete"), F.col("seq"))).alias("_first_complete")))


def record_access(changes: DataFrame) -> DataFrame:
    """Access level and granting appointment per doctor and patient, from the change feed."""
    p = access_partials(access_events(changes))
    return p.select("medecin_id", "patient_id", F.col("_level").alias("niveau_acces"),
                    F.when(F.col("_any_confirm"), F.col("_last_confirm"))
                    .otherwise(F.col("_first_complete")).alias("rendez_vous_id"))


def merge_record_access(prior: DataFrame, delta_changes: DataFrame) -> DataFrame:
    """Upsert a later slice of the feed into prior access rows (every delta seq above prior's)."""
    d = access_partials(access_events(delta_changes))
    p = prior.select("medecin_id", "patient_id", F.col("niveau_acces").alias("_p_level"),
                     F.col("rendez_vous_id").alias("_p_rdv"), F.lit(True).alias("_in_prior"))
    m = p.join(d, ["medecin_id", "patient_id"], "full")
    rdv = (F.when(F.col("_any_confirm"), F.col("_last_confirm"))
           .when(F.col("_in_prior"), F.col("_p_rdv"))
           .otherwise(F.col("_first_complete")))
    return m.select("medecin_id", "patient_id",
                    F.coalesce(F.col("_level"), F.col("_p_level")).alias("niveau_acces"),
                    rdv.alias("rendez_vous_id"))

# --- visit history -----------------------------------------------------------------------


def history_counters(n: Column) -> list[Column]:
    """Regular-patient flag and priority from the visit count.

    The counter update assigns left to right, so the flag and priority read the count after
    its increment: one visit gives (false, 0); n >= 2 visits give (true, n + 1).
    """
    return [(n >= 2).alias("patient_regulier"),
            F.when(n == 1, F.lit(0)).otherwise(n + 1).cast("int").alias("priorite")]


def consultation_partials(consultations: DataFrame) -> DataFrame:
    """Per (patient_id, medecin_id): distinct consultation ids and the date of the highest id."""
    per_id = (consultations.groupBy("patient_id", "medecin_id", "id")
              .agg(F.max("date_consultation").alias("_d")))
    return (per_id.groupBy("patient_id", "medecin_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.max_by("_d", "id").alias("_last_d")))


def relationship_history(consultations: DataFrame) -> DataFrame:
    """Visit counts, last visit (last entered, not latest date), regular flag and priority."""
    p = consultation_partials(consultations)
    n = F.col("_n").cast("int")
    return p.select("patient_id", "medecin_id", n.alias("nb_consultations"),
                    F.to_date("_last_d").alias("derniere_visite"), *history_counters(n))


def merge_relationship_history(prior: DataFrame, delta_consultations: DataFrame) -> DataFrame:
    """Upsert consultations entered after ``prior`` into the visit history."""
    d = consultation_partials(delta_consultations)
    p = prior.select("patient_id", "medecin_id", F.col("nb_consultations").alias("_p_n"),
                     F.col("derniere_visite").alias("_p_last"))
    m = p.join(d, ["patient_id", "medecin_id"], "full")
    n = (F.coalesce(F.col("_p_n"), F.lit(0)) + F.coalesce(F.col("_n"), F.lit(0))).cast("int")
    last = F.when(F.col("_n").isNotNull(), F.to_date("_last_d")).otherwise(F.col("_p_last"))
    return m.select("patient_id", "medecin_id", n.alias("nb_consultations"), last.alias("derniere_visite"),
                    *history_counters(n))

# --- trust scores ------------------------------------------------------------------------


def score_from(sum_col: str, n_col: str) -> Column:
    """Exact mean at two decimals as the stored score type (NULL if it does not fit)."""
    return exact_mean(sum_col, n_col, 2).try_cast("decimal(4,2)")


def trust_scores(doctors: DataFrame, reviews: DataFrame) -> DataFrame:
    """Next doctors: reviewed doctors' score becomes their mean rating at two decimals."""
    from clinicflow.operators.views import review_stats

    stats = review_stats(reviews).withColumnRenamed("medecin_id", "_mid")
    return (doctors.join(stats, F.col("id") == F.col("_mid"), "left")
            .select(*[F.when(F.col("nb_avis").isNotNull(), score_from("sum_note", "nb_avis"))
                      .otherwise(F.col("score_confiance")).alias("score_confiance")
                      if c == "score_confiance" else F.col(c) for c in doctors.columns]))
