"""Reporting jobs over appointments, slots, reviews, consultations, receipts and logs.

All are aggregates or joins expressed with built-in functions, so they run as
whole-stage-generated code with map-side partial aggregation.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.slots import (as_of_lit, hour_floor, hours_between, iso_weekday, parse_as_of,
                                        start_ts)
from clinicflow.functions.text import specialty_key
from clinicflow.operators.skew import (epoch_seconds, overlapping_pairs, previous_in_blocks, running_total_before,
                                       top_k)
from clinicflow.operators.views import distinct_reviews, review_stats
from clinicflow.operators.state import score_from
from clinicflow.sources.schemas import LIVE_STATUSES, OPEN_STATUSES


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _ratio(num: str, den: str) -> Column:
    return F.col(num).cast("double") / F.col(den).cast("double")


def _slot_of(rdv: DataFrame, slots: DataFrame, slot_cols: list[str]) -> DataFrame:
    s = slots.select(F.col("id").alias("_cid"), *slot_cols)
    return rdv.join(s, F.col("creneau_id") == F.col("_cid"), "inner").drop("_cid")


def month_of(col: str) -> Column:
    """First day of the month of a date or timestamp column."""
    return F.trunc(F.col(col), "month")

# --- per doctor --------------------------------------------------------------------------


def booking_funnel(doctors: DataFrame, requests: DataFrame, rdv: DataFrame) -> DataFrame:
    """Per doctor (zeros included): requests, appointments, confirmations, completions, cancellations."""
    req = requests.groupBy("medecin_id").agg(F.count(F.lit(1)).alias("n_requests"))
    app = rdv.groupBy("medecin_id").agg(
        F.count(F.lit(1)).alias("n_appointments"),
        _count_if(F.col("confirmation_patient") == "oui").alias("n_confirmed"),
        _count_if(F.col("statut") == "effectue").alias("n_completed"),
        _count_if(F.col("statut") == "annule").alias("n_cancelled"))
    out = doctors.select(F.col("id").alias("medecin_id")).join(req, "medecin_id", "left").join(app, "medecin_id", "left")
    return out.select("medecin_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                                      ("n_requests", "n_appointments", "n_confirmed", "n_completed", "n_cancelled")])


def doctor_patient_stats(doctors: DataFrame, rdv: DataFrame) -> DataFrame:
    """Recomputes the counters a doctor profile stores: distinct patients and success rate
    100 * completed / (completed + cancelled), two decimals, NULL when nothing is decided."""
    patients = (rdv.select("medecin_id", "patient_id").groupBy("medecin_id")
                .agg(F.count_distinct("patient_id").alias("_np")))
    outcomes = rdv.groupBy("medecin_id").agg(_count_if(F.col("statut") == "effectue").alias("n_completed"),
                                             _count_if(F.col("statut") == "annule").alias("n_cancelled"))
    out = (doctors.select(F.col("id").alias("medecin_id")).join(patients, "medecin_id", "left")
           .join(outcomes, "medecin_id", "left")
           .select("medecin_id", F.coalesce(F.col("_np"), F.lit(0)).cast("int").alias("nb_patients_total"),
                   F.coalesce(F.col("n_completed"), F.lit(0)).cast("bigint").alias("n_completed"),
                   F.coalesce(F.col("n_cancelled"), F.lit(0)).cast("bigint").alias("n_cancelled")))
    decided = F.col("n_completed") + F.col("n_cancelled")
    rate = F.round(F.col("n_completed").cast("decimal(20,0)") * F.lit(100) / decided.cast("decimal(20,0)"), 2)
    return out.withColumn("taux_reussite", F.when(decided > 0, rate).try_cast("decimal(5,2)"))


def cancellation_rates_monthly(rdv: DataFrame, slots: DataFrame) -> DataFrame:
    """Per doctor and month of the slot date: appointments, cancellations and their ratio."""
    j = _slot_of(rdv.select("medecin_id", "creneau_id", "statut"), slots, ["date_creneau"])
    return (j.groupBy("medecin_id", month_of("date_creneau").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_appointments"), _count_if(F.col("statut") == "annule").alias("n_cancelled"))
            .withColumn("cancel_rate", _ratio("n_cancelled", "n_appointments")))


def booking_lead_time(rdv: DataFrame, slots: DataFrame) -> DataFrame:
    """Per doctor: how many hours ahead appointments are booked (mean, min, max, share under a day)."""
    j = _slot_of(rdv.where(F.col("created_at").isNotNull()).select("medecin_id", "creneau_id", "created_at"),
                 slots, ["date_creneau", "heure_debut"])
    lead = hours_between(F.col("created_at"), start_ts())
    return (j.select("medecin_id", lead.alias("lead"))
            .groupBy("medecin_id")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("lead").alias("avg_lead_hours"),
                 F.min("lead").alias("min_lead_hours"), F.max("lead").alias("max_lead_hours"),
                 _count_if(F.col("lead") < 24).alias("_n24"))
            .select("medecin_id", "n", "avg_lead_hours", "min_lead_hours", "max_lead_hours",
                    _ratio("_n24", "n").alias("share_within_24h")))


def top_doctors_by_specialty(doctors: DataFrame, rdv: DataFrame, k: int = 3) -> DataFrame:
    """The k doctors with the most completed appointments per folded specialty (ties: lower id)."""
    done = rdv.where(F.col("statut") == "effectue").groupBy("medecin_id").agg(F.count(F.lit(1)).alias("n_completed"))
    d = (doctors.select(F.col("id").alias("medecin_id"), specialty_key().alias("specialty_key"))
         .where(F.col("specialty_key").isNotNull()).join(done, "medecin_id", "inner"))
    ranked = top_k(d, ["specialty_key"], [F.col("n_completed").desc(), F.col("medecin_id").asc()], k, "medecin_id")
    return ranked.select("specialty_key", F.col("rank").cast("int"), "medecin_id", "n_completed")


def score_drift(doctors: DataFrame, reviews: DataFrame) -> DataFrame:
    """Doctors whose stored trust score differs from the exact mean of their reviews."""
    stats = review_stats(reviews)
    j = doctors.select(F.col("id").alias("medecin_id"), F.col("score_confiance").alias("stored")).join(stats, "medecin_id")
    j = j.withColumn("recomputed", score_from("sum_note", "nb_avis"))
    return (j.where(F.col("stored").isNull() | ~F.col("stored").eqNullSafe(F.col("recomputed")))
            .select("medecin_id", "stored", "recomputed",
                    (F.col("recomputed") - F.col("stored")).try_cast("decimal(5,2)").alias("drift")))


def rating_trend_monthly(reviews: DataFrame) -> DataFrame:
    """Per doctor and review month: count and mean rating, plus running count and mean. Reviews without a time form a
    row with month NULL, which comes last."""
    monthly = (distinct_reviews(reviews, ["note", "created_at"])
               .groupBy("medecin_id", month_of("created_at").alias("month"))
               .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum(F.col("note").cast("long")).alias("_s")))
    # One row per doctor and month: the running window is bounded by the months covered.
    w = Window.partitionBy("medecin_id").orderBy(F.col("month").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    return (monthly.withColumn("cum_reviews", F.sum("n_reviews").over(w))
            .withColumn("_cs", F.sum("_s").over(w))
            .select("medecin_id", "month", "n_reviews", _ratio("_s", "n_reviews").alias("mean_note"),
                    "cum_reviews", _ratio("_cs", "cum_reviews").alias("cum_mean_note")))


def specialty_catalog(doctors: DataFrame) -> DataFrame:
    """Specialties with spelling variants merged, doctor counts and the most used spelling."""
    spell = (doctors.select("id", "specialite", specialty_key().alias("specialty_key"))
             .where(F.col("specialty_key").isNotNull())
             .groupBy("specialty_key", "specialite").agg(F.count_distinct("id").alias("_n")))
    n_doc = (doctors.select("id", specialty_key().alias("specialty_key")).where(F.col("specialty_key").isNotNull())
             .groupBy("specialty_key").agg(F.count_distinct("id").alias("n_doctors")))
    best = (spell.groupBy("specialty_key")
            .agg(F.count(F.lit(1)).alias("n_spellings"),
                 F.min_by("specialite", F.struct((-F.col("_n")).alias("n"), F.col("specialite").alias("s")))
                 .alias("display")))
    return n_doc.join(best, "specialty_key").select("specialty_key", "n_doctors", "n_spellings", "display")

# --- slots -------------------------------------------------------------------------------


def slot_occupancy_daily(slots: DataFrame) -> DataFrame:
    """Per doctor and day: slots by status and the reserved share."""
    st = F.col("statut")
    known = st.isin("reserve", "libre", "annule")
    return (slots.groupBy("medecin_id", "date_creneau")
            .agg(F.count(F.lit(1)).alias("n_slots"), _count_if(st == "reserve").alias("n_reserve"),
                 _count_if(st == "libre").alias("n_libre"), _count_if(st == "annule").alias("n_annule"),
                 _count_if(~F.coalesce(known, F.lit(False))).alias("n_unknown"))
            .withColumn("occupancy", _ratio("n_reserve", "n_slots")))


def live_slot_ids(rdv: DataFrame) -> DataFrame:
    """Slots held by a pending, confirmed or completed appointment."""
    return rdv.where(F.col("statut").isin(*LIVE_STATUSES)).select(F.col("creneau_id").alias("_held")).distinct()


def weekday_hour_occupancy(slots: DataFrame, rdv: DataFrame) -> DataFrame:
    """Booked share of slots by weekday and starting hour, to show when demand peaks."""
    booked = live_slot_ids(rdv).withColumn("_b", F.lit(1))
    j = slots.select("id", "date_creneau", "heure_debut").join(booked, F.col("id") == F.col("_held"), "left")
    return (j.groupBy(iso_weekday("date_creneau").alias("weekday"),
                      F.floor(F.col("heure_debut") / 3600).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_slots"), F.count("_b").alias("n_booked"))
            .withColumn("share", _ratio("n_booked", "n_slots")))


def stale_slot_status(slots: DataFrame, rdv: DataFrame) -> DataFrame:
    """Slots whose stored status disagrees with the appointments that hold them."""
    held = live_slot_ids(rdv).withColumn("_h", F.lit(True))
    j = slots.select("id", "statut").join(held, F.col("id") == F.col("_held"), "left")
    is_held = F.col("_h").isNotNull()
    reserved = F.coalesce(F.col("statut") == "reserve", F.lit(False))
    issue = (F.when(is_held & ~reserved, F.lit("held_not_reserved"))
             .when(~is_held & reserved, F.lit("reserved_not_held")))
    return j.select(F.col("id").alias("creneau_id"), "statut", issue.alias("issue")).where(F.col("issue").isNotNull())


def next_free_slot(slots: DataFrame, as_of) -> DataFrame:
    """Per doctor, the earliest free slot starting after the clock, and how many free slots follow."""
    t = parse_as_of(as_of)
    lower = F.col("date_creneau") >= F.lit(t.date().isoformat()).cast("date")
    odd = (F.col("heure_debut") < 0) | (F.col("heure_debut") >= 86400)
    cand = (slots.where((F.col("statut") == "libre") & (lower | odd))
            .withColumn("_st", start_ts()).where(F.col("_st") > as_of_lit(as_of)))
    return (cand.groupBy("medecin_id")
            .agg(F.min_by(F.struct("id", "date_creneau", "heure_debut"), F.struct("_st", "id")).alias("_m"),
                 F.count(F.lit(1)).alias("n_free_after"))
            .select("medecin_id", F.col("_m.id").alias("creneau_id"), F.col("_m.date_creneau").alias("date_creneau"),
                    F.col("_m.heure_debut").alias("heure_debut"), "n_free_after"))


def free_slots_by_specialty(slots: DataFrame, doctors: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Free future slots per folded specialty and day over the next ``days`` days."""
    t = parse_as_of(as_of)
    last_day = F.lit((t.date() + timedelta(days=days)).isoformat()).cast("date")
    lower = F.col("date_creneau") >= F.lit(t.date().isoformat()).cast("date")
    odd = (F.col("heure_debut") < 0) | (F.col("heure_debut") >= 86400)
    cand = (slots.where((F.col("statut") == "libre") & (F.col("date_creneau") <= last_day) & (lower | odd))
            .where(start_ts() > as_of_lit(as_of))
            .select("id", "medecin_id", "date_creneau"))
    doc = doctors.select(F.col("id").alias("_mid"), specialty_key().alias("specialty_key")) \
        .where(F.col("specialty_key").isNotNull())
    return (cand.join(doc, F.col("medecin_id") == F.col("_mid"), "inner")
            .groupBy("specialty_key", "date_creneau")
            .agg(F.count_distinct("id").alias("n_free"), F.count_distinct("medecin_id").alias("n_doctors")))


def overlapping_doctor_slots(slots: DataFrame) -> DataFrame:
    """Pairs of one doctor's slots whose times overlap (re-published copies included)."""
    iv = slots.select("medecin_id", "id", epoch_seconds("date_creneau", "heure_debut").alias("s"),
                      epoch_seconds("date_creneau", "heure_fin").alias("e"))
    return overlapping_pairs(iv, "medecin_id").select(
        "medecin_id", F.col("id_a").alias("creneau_id_a"), F.col("id_b").alias("creneau_id_b"),
        (F.col("s_a") == F.col("s_b")).alias("same_start"))


def overlapping_patient_bookings(rdv: DataFrame, slots: DataFrame) -> DataFrame:
    """Pairs of one patient's live appointments whose slot times overlap."""
    live = rdv.where(F.col("statut").isin(*LIVE_STATUSES)).select("id", "patient_id", "creneau_id")
    j = _slot_of(live, slots, ["date_creneau", "heure_debut", "heure_fin"])
    iv = j.select("patient_id", "id", epoch_seconds("date_creneau", "heure_debut").alias("s"),
                  epoch_seconds("date_creneau", "heure_fin").alias("e"))
    return overlapping_pairs(iv, "patient_id").select(
        "patient_id", F.col("id_a").alias("rdv_id_a"), F.col("id_b").alias("rdv_id_b"))


def weekly_availability_hours(dispo: DataFrame) -> DataFrame:
    """Hours per week covered by a doctor's active ranges, overlaps counted once.

    A sweep over time points: each range adds +1 at its start and -1 at its end; after summing the
    changes per (doctor, weekday, second), the covered length is the total width of the gaps between
    consecutive points where the running coverage is positive. Windows run over distinct times of
    day, so their size is bounded by the day, not by the number of ranges.
    """
    used = dispo.where((F.col("actif") == F.lit(True)) & F.col("jour_semaine").between(1, 7)
                       & (F.col("heure_fin") > F.col("heure_debut")))
    points = (used.select("medecin_id", "jour_semaine", F.col("heure_debut").alias("t"), F.lit(1).alias("d"))
              .unionByName(used.select("medecin_id", "jour_semaine", F.col("heure_fin").alias("t"),
                                       F.lit(-1).alias("d")))
              .groupBy("medecin_id", "jour_semaine", "t").agg(F.sum("d").alias("d")))
    w = Window.partitionBy("medecin_id", "jour_semaine").orderBy("t")
    spans = (points.withColumn("_cov", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_next", F.lead("t").over(w))
             .where((F.col("_cov") > 0) & F.col("_next").isNotNull())
             .select("medecin_id", "jour_semaine", (F.col("_next") - F.col("t")).alias("_len")))
    return (spans.groupBy("medecin_id")
            .agg((F.sum(F.col("_len").cast("long")).cast("double") / 3600.0).alias("hours"),
                 F.count_distinct("jour_semaine").alias("n_days")))


def slot_length_minutes() -> Column:
    """A doctor's slot length: 15, 20 or 30 minutes as declared, else 20."""
    return F.when(F.col("type_creneau").isin("15", "20", "30"), F.col("type_creneau").cast("int")).otherwise(F.lit(20))


def generate_slots(dispo: DataFrame, doctors: DataFrame, slots: DataFrame, from_date: str, to_date: str) -> DataFrame:
    """New free slots from weekly availability over [from_date, to_date], skipping existing ones.

    Dates and start times are generated per availability row with ``sequence``; there is no
    join on the weekday, which would put each weekday's rows in one task.
    """
    d0 = F.lit(from_date).cast("date")
    d1 = F.lit(to_date).cast("date")
    doc = doctors.select(F.col("id").alias("medecin_id"), (slot_length_minutes() * 60).alias("_len"))
    ranges = (dispo.where((F.col("actif") == F.lit(True)) & F.col("jour_semaine").between(1, 7)
                          & (F.col("heure_fin") > F.col("heure_debut")))
              .join(doc, "medecin_id", "inner"))
    first = F.date_add(d0, F.pmod(F.col("jour_semaine").cast("int") - iso_weekday(d0), F.lit(7)))
    dated = (ranges.withColumn("_first", first).where(F.col("_first") <= d1)
             .withColumn("date_creneau", F.explode(F.sequence(F.col("_first"), d1, F.expr("INTERVAL 7 DAYS")))))
    last_start = F.col("heure_fin") - F.col("_len")
    starts = (dated.where(last_start >= F.col("heure_debut"))
              .withColumn("heure_debut", F.explode(F.sequence(F.col("heure_debut"), last_start, F.col("_len")))))
    cand = (starts.select("medecin_id", "date_creneau", "heure_debut", "_len")
            .dropDuplicates(["medecin_id", "date_creneau", "heure_debut"]))
    existing = slots.where(F.col("date_creneau").between(d0, d1)).select("medecin_id", "date_creneau", "heure_debut")
    return (cand.join(existing, ["medecin_id", "date_creneau", "heure_debut"], "left_anti")
            .select("medecin_id", "date_creneau", F.col("heure_debut").cast("int"),
                    (F.col("heure_debut") + F.col("_len")).cast("int").alias("heure_fin"),
                    F.lit("libre").alias("statut")))

# --- appointments, patients --------------------------------------------------------------


def reminder_coverage(rdv: DataFrame, slots: DataFrame) -> DataFrame:
    """Per month, the share of completed appointments that got a reminder e-mail."""
    j = _slot_of(rdv.where(F.col("statut") == "effectue").select("creneau_id", "email_rappel_envoye"),
                 slots, ["date_creneau"])
    return (j.groupBy(month_of("date_creneau").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_completed"),
                 _count_if(F.col("email_rappel_envoye") == F.lit(True)).alias("n_reminded"))
            .withColumn("share", _ratio("n_reminded", "n_completed")))


def hot_slot_contention(requests: DataFrame, rdv: DataFrame) -> DataFrame:
    """Slots named by several booking requests, with competing patients and whether held."""
    held = rdv.select(F.col("creneau_id").alias("_hc")).distinct().withColumn("_h", F.lit(True))
    per_slot = (requests.groupBy("creneau_id")
                .agg(F.count(F.lit(1)).alias("n_requests"), F.count_distinct("patient_id").alias("n_patients"),
                     F.min("request_seq").alias("first_request_seq"))
                .where(F.col("n_requests") >= 2))
    return (per_slot.join(held, F.col("creneau_id") == F.col("_hc"), "left")
            .select("creneau_id", "n_requests", "n_patients", "first_request_seq",
                    F.col("_h").isNotNull().alias("held")))


def reviews_without_visit(reviews: DataFrame, rdv: DataFrame) -> DataFrame:
    """Reviews from patients with no completed appointment with the reviewed doctor."""
    visits = rdv.where(F.col("statut") == "effectue").select("patient_id", "medecin_id").distinct()
    r = reviews.dropDuplicates(["id"]).select("id", "patient_id", "medecin_id", "note")
    return r.join(visits, ["patient_id", "medecin_id"], "left_anti").select("id", "patient_id", "medecin_id", "note")


def consultation_mismatch(consultations: DataFrame, rdv: DataFrame) -> DataFrame:
    """Consultation notes whose appointment is missing or names another doctor or patient."""
    notes = consultations.dropDuplicates(["id"]).select("id", "rendez_vous_id", "medecin_id", "patient_id")
    a = rdv.select(F.col("id").alias("_rid"), F.col("medecin_id").alias("_m"), F.col("patient_id").alias("_p"))
    j = notes.join(a, F.col("rendez_vous_id") == F.col("_rid"), "left")
    missing = F.col("_rid").isNull()
    issues = F.array_compact(F.array(
        F.when(missing, F.lit("missing_appointment")),
        F.when(~missing & ~F.col("medecin_id").eqNullSafe(F.col("_m")), F.lit("doctor_mismatch")),
        F.when(~missing & ~F.col("patient_id").eqNullSafe(F.col("_p")), F.lit("patient_mismatch"))))
    return j.select("id", "rendez_vous_id", F.explode(issues).alias("issue"))


def revisit_intervals(consultations: DataFrame) -> DataFrame:
    """Days since the previous consultation of the same pair, ordered by date then id.

    The predecessor is found within each (pair, clock hour) and carried across hours from one summary
    row per (pair, hour), so a pair with very many consultations is never one window.
    """
    notes = (consultations.dropDuplicates(["id"]).select("id", "patient_id", "medecin_id", "date_consultation")
             .withColumn("_day", F.to_date("date_consultation"))
             .withColumn("_hour", hour_floor("date_consultation")))
    x = previous_in_blocks(notes, ["patient_id", "medecin_id"], "_hour", ["date_consultation", "id"],
                           ["id", "date_consultation"])
    return (x.where(F.col("_prev_id").isNotNull())
            .select("patient_id", "medecin_id", "id", F.col("_prev_id").alias("prev_id"),
                    F.datediff(F.col("_day"), F.to_date("_prev_date_consultation")).cast("int").alias("days_since_prev")))


def patient_cohort_retention(rdv: DataFrame, slots: DataFrame) -> DataFrame:
    """Patients by month of first visit, and how many come back each later month."""
    visits = _slot_of(rdv.where(F.col("statut").isNotNull() & (F.col("statut") != "annule"))
                      .select("patient_id", "creneau_id"), slots, ["date_creneau"])
    pm = visits.select("patient_id", month_of("date_creneau").alias("month")).distinct()
    cohort = pm.groupBy("patient_id").agg(F.min("month").alias("cohort"))
    j = pm.join(cohort, "patient_id")
    size = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    after = F.months_between(F.col("month"), F.col("cohort")).cast("int")
    return (j.groupBy("cohort", after.alias("months_after")).agg(F.count(F.lit(1)).alias("n_patients"))
            .join(size, "cohort").select("cohort", "months_after", "n_patients", "cohort_size"))


def rebooking_runs(rdv: DataFrame) -> DataFrame:
    """Runs of cancelled appointments with the same doctor, closed by the next non-cancelled one.

    The run number of an appointment is the number of the pair's earlier appointments that are not
    cancelled; it is a running count computed per (pair, clock hour) and carried across hours.
    """
    r = (rdv.where(F.col("created_at").isNotNull()).select("id", "patient_id", "medecin_id", "statut", "created_at")
         .withColumn("_kept", F.coalesce(F.col("statut") != "annule", F.lit(True)).cast("long"))
         .withColumn("_hour", hour_floor("created_at")))
    runs = running_total_before(r, ["patient_id", "medecin_id"], "_hour", ["created_at", "id"], "_kept", "_run")
    runs = runs.withColumn("_run", F.coalesce(F.col("_run"), F.lit(0)))
    return (runs.groupBy("patient_id", "medecin_id", "_run")
            .agg(F.min_by("id", F.struct("created_at", "id")).alias("first_id"),
                 F.max_by(F.struct("id", "statut"), F.struct("created_at", "id")).alias("_last"),
                 F.count(F.lit(1)).cast("int").alias("length"))
            .where(F.col("length") >= 2)
            .select("patient_id", "medecin_id", "first_id", F.col("_last.id").alias("last_id"), "length",
                    F.coalesce(F.col("_last.statut") == "effectue", F.lit(False)).alias("ends_completed")))


def doctor_daily_agenda(rdv: DataFrame, slots: DataFrame, users: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Each doctor's open appointments per day for ``days`` days from the clock, as a sorted array."""
    d0 = parse_as_of(as_of).date()
    lo, hi = F.lit(d0.isoformat()).cast("date"), F.lit((d0 + timedelta(days=days - 1)).isoformat()).cast("date")
    s = slots.where(F.col("date_creneau").between(lo, hi)).select(
        F.col("id").alias("_cid"), "date_creneau", "heure_debut", "heure_fin")
    pat = users.select(F.col("id").alias("_pid"), F.col("nom").alias("patient_nom"))
    j = (rdv.where(F.col("statut").isin(*OPEN_STATUSES))
         .select(F.col("id").alias("rdv_id"), "patient_id", "medecin_id", "creneau_id", "statut", "confirmation_patient")
         .join(s, F.col("creneau_id") == F.col("_cid"), "inner")
         .join(pat, F.col("patient_id") == F.col("_pid"), "left"))
    # The struct's leading fields give the sort order (start time, then appointment id).
    item = F.struct("heure_debut", "rdv_id", "heure_fin", "patient_id", "patient_nom", "statut", "confirmation_patient")
    agg = (j.groupBy("medecin_id", "date_creneau")
           .agg(F.count(F.lit(1)).alias("n_appointments"), F.sort_array(F.collect_list(item)).alias("_items")))
    agenda = F.transform("_items", lambda x: F.struct(
        x["heure_debut"].alias("heure_debut"), x["heure_fin"].alias("heure_fin"), x["rdv_id"].alias("rdv_id"),
        x["patient_id"].alias("patient_id"), x["patient_nom"].alias("patient_nom"), x["statut"].alias("statut"),
        x["confirmation_patient"].alias("confirmation_patient")))
    return agg.select("medecin_id", "date_creneau", "n_appointments", agenda.alias("agenda"))

# --- receipts, notifications, logs -------------------------------------------------------


def reminder_delivery_status(receipts: DataFrame) -> DataFrame:
    """Per appointment with mailer receipts: attempts, delivery, first/last attempt, last error."""
    r = receipts.dropDuplicates()
    failed = F.col("sent") == F.lit(False)
    return (r.groupBy("rdv_id")
            .agg(F.count(F.lit(1)).alias("attempts"), F.max(F.col("sent")).alias("delivered"),
                 F.min("attempted_at").alias("first_attempt"), F.max("attempted_at").alias("last_attempt"),
                 F.max_by("erreur", F.when(failed, F.struct("attempted_at", "erreur"))).alias("last_error"))
            .withColumn("delivered", F.coalesce(F.col("delivered"), F.lit(False))))


def receipt_failure_hourly(receipts: DataFrame) -> DataFrame:
    """Mailer failure rate per clock hour of attempt, to spot delivery outages."""
    r = receipts.dropDuplicates()
    return (r.groupBy(hour_floor("attempted_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_attempts"), _count_if(F.col("sent") == F.lit(False)).alias("n_failed"))
            .withColumn("failure_rate", _ratio("n_failed", "n_attempts")))


def notification_backlog(notifications: DataFrame) -> DataFrame:
    """Per user: unread notifications, the oldest one, and unread reminders."""
    return (notifications.where(F.col("lue") == F.lit(False))
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_unread"), F.min("created_at").alias("oldest_unread"),
                 _count_if(F.col("type") == "rappel_rdv").alias("n_unread_reminders")))


def admin_activity_daily(logs: DataFrame) -> DataFrame:
    """Per admin and day: actions, distinct action kinds, first and last action time."""
    return (logs.groupBy("admin_id", F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_actions"), F.count_distinct("action").alias("n_kinds"),
                 F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")))


def log_details_extract(logs: DataFrame) -> DataFrame:
    """Audit-log JSON details: validity, the target they name, and whether it matches the row."""
    from clinicflow.functions.jsoncheck import parsed_details

    p = logs.where(F.col("details").isNotNull()).select("id", "cible_table", "cible_id",
                                                         parsed_details("details").alias("_d"))
    match = F.coalesce((F.col("_d.json_table") == F.col("cible_table")) & (F.col("_d.json_id") == F.col("cible_id")),
                       F.lit(False))
    return p.select("id", F.col("_d.valid").alias("valid"), F.col("_d.json_table").alias("json_table"),
                    F.col("_d.json_id").alias("json_id"), match.alias("matches_target"))


def access_without_confirmation(changes: DataFrame, rdv: DataFrame) -> DataFrame:
    """Full record access held through an appointment the patient never confirmed.

    Completing an appointment grants 'complet' access whatever the patient answered, so a
    no-show opens the whole record. One row per (doctor, patient) whose current level is
    'complet' and whose last completed appointment, which opened the record, is not confirmed
    'oui' (or is missing), whatever the patient answered to earlier ones.
    """
    from clinicflow.operators.state import access_events

    done = F.col("_complete")
    access = (access_events(changes).groupBy("medecin_id", "patient_id")
              .agg(F.max_by(done, "seq").alias("_open"),
                   F.max_by("rdv_id", F.when(done, F.col("seq"))).alias("rendez_vous_id")).where("_open"))
    a = rdv.select(F.col("id").alias("_rid"), F.col("statut").alias("rdv_statut"), "confirmation_patient")
    return (access.join(a, F.col("rendez_vous_id") == F.col("_rid"), "left")
            .where(~F.coalesce(F.col("confirmation_patient") == "oui", F.lit(False)))
            .select("medecin_id", "patient_id", "rendez_vous_id", "rdv_statut", "confirmation_patient"))


def reminder_effect_monthly(rdv: DataFrame, slots: DataFrame) -> DataFrame:
    """Per month of the appointment date and reminder flag: appointments, cancellations, rate."""
    j = _slot_of(rdv.select("creneau_id", "statut", "email_rappel_envoye"), slots, ["date_creneau"])
    return (j.groupBy(month_of("date_creneau").alias("month"),
                      F.coalesce(F.col("email_rappel_envoye"), F.lit(False)).alias("reminded"))
            .agg(F.count(F.lit(1)).alias("n_appointments"), _count_if(F.col("statut") == "annule").alias("n_cancelled"))
            .withColumn("cancel_rate", _ratio("n_cancelled", "n_appointments")))


def doctor_weekly_utilization(slots: DataFrame, rdv: DataFrame, dispo: DataFrame) -> DataFrame:
    """Per doctor and week (starting Monday) with slots: hours of slots published, hours held by a
    live appointment, the weekly hours their active availability covers, and booked / available.

    Slots whose end is not after their start count for nothing; the utilisation is NULL for a doctor
    without active availability.
    """
    held = live_slot_ids(rdv).withColumn("_b", F.lit(True))
    length = F.when(F.col("heure_fin") > F.col("heure_debut"), F.col("heure_fin") - F.col("heure_debut")).otherwise(0)
    weekly = (slots.select("id", "medecin_id", "date_creneau", length.cast("long").alias("_len"))
              .join(held, F.col("id") == F.col("_held"), "left")
              .groupBy("medecin_id", F.date_sub(F.col("date_creneau"), F.weekday("date_creneau")).alias("week_start"))
              .agg((F.sum("_len") / 3600.0).alias("slot_hours"),
                   (F.sum(F.when(F.col("_b"), F.col("_len")).otherwise(0)) / 3600.0).alias("booked_hours")))
    avail = weekly_availability_hours(dispo).select("medecin_id", F.col("hours").alias("available_hours"))
    return (weekly.join(avail, "medecin_id", "left")
            .withColumn("utilization", F.col("booked_hours") / F.col("available_hours")))
