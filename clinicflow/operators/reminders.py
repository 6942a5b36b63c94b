"""Reminders for appointments due tomorrow: selection, rendering, delivery bookkeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.slots import as_of_lit, parse_as_of, shift, start_ts, time_bound_filter
from clinicflow.functions.text import concat_or_null, date_fr, hhmm, html_escape, is_blank
from clinicflow.sources.schemas import OPEN_STATUSES

REMINDER_TYPE = "rappel_rdv"
REMINDER_TITLE = "⏰ Rappel – Rendez-vous demain"
CONFIRM_PATH = "/backend/api-patient.php?action=confirmer_rdv&rdv_id="


def due_reminders(rdv: DataFrame, slots: DataFrame, users: DataFrame, doctors: DataFrame,
                  as_of) -> DataFrame:
    """Open, not yet reminded appointments whose slot starts 23 to 25 hours after ``as_of`` (inclusive)."""
    t = parse_as_of(as_of)
    lo, hi = shift(t, hours=23), shift(t, hours=25)
    slot = (slots.where(time_bound_filter("heure_debut", lo, hi))
            .select(F.col("id").alias("_cid"), "date_creneau", "heure_debut", "heure_fin")
            .where(start_ts().between(as_of_lit(lo), as_of_lit(hi))))
    open_rdv = rdv.where(F.col("statut").isin(*OPEN_STATUSES) & (F.col("email_rappel_envoye") == F.lit(False)))
    patients = users.select(F.col("id").alias("_pid"), F.col("prenom").alias("patient_prenom"),
                            F.col("nom").alias("patient_nom"), F.col("email").alias("patient_email"))
    accounts = users.select(F.col("id").alias("_uid"), F.col("prenom").alias("med_prenom"),
                            F.col("nom").alias("med_nom"))
    doc = (doctors.select(F.col("id").alias("_mid"), "utilisateur_id", "specialite", "localisation")
           .join(accounts, F.col("utilisateur_id") == F.col("_uid"), "inner"))
    return (slot.join(open_rdv.select("id", "patient_id", "medecin_id", "creneau_id", "motif"),
                      F.col("creneau_id") == F.col("_cid"), "inner")
            .join(patients, F.col("patient_id") == F.col("_pid"), "inner")
            .join(doc, F.col("medecin_id") == F.col("_mid"), "inner")
            .select(F.col("id").alias("rdv_id"), "patient_id", "motif", "date_creneau", "heure_debut",
                    "heure_fin", "patient_prenom", "patient_nom", "patient_email", "med_prenom", "med_nom",
                    "specialite", "localisation"))


def reminder_outbox(due: DataFrame, app_name: str = "Clinique",
                    base_url: str = "https://rdv.example.org") -> DataFrame:
    """One rendered e-mail per due appointment, for an external mailer."""
    lieu = F.when(is_blank(F.col("localisation")), F.lit("Non précisé")).otherwise(F.col("localisation"))
    motif_txt = F.when(is_blank(F.col("motif")), F.lit(None).cast("string")).otherwise(F.col("motif"))
    start, end = hhmm("heure_debut"), hhmm("heure_fin")

    def esc(c):
        return F.coalesce(html_escape(c), F.lit(""))

    body = F.concat(
        F.lit("<p>Bonjour "), esc(F.col("patient_prenom")), F.lit(",</p>"),
        F.lit("<p>Nous vous rappelons votre rendez-vous de demain avec le Dr. "),
        esc(F.col("med_prenom")), F.lit(" "), esc(F.col("med_nom")),
        F.lit(" ("), esc(F.col("specialite")), F.lit(").</p><ul>"),
        F.lit("<li>Date : "), esc(F.col("date_fr")), F.lit("</li>"),
        F.lit("<li>Heure : "), start, F.lit(" - "), end, F.lit("</li>"),
        F.lit("<li>Lieu : "), esc(F.col("lieu")), F.lit("</li>"),
        F.when(F.col("motif_txt").isNotNull(),
               F.concat(F.lit("<li>Motif : "), esc(F.col("motif_txt")), F.lit("</li>"))).otherwise(F.lit("")),
        F.lit("</ul><p>Merci de confirmer votre présence : <a href=\""), esc(F.col("confirm_url")),
        F.lit("\">confirmer</a></p>"))
    return (due
            .withColumn("date_fr", date_fr("date_creneau"))
            .withColumn("lieu", lieu)
            .withColumn("motif_txt", motif_txt)
            .withColumn("confirm_url", F.concat(F.lit(base_url + CONFIRM_PATH), F.col("rdv_id").cast("string")))
            .select("rdv_id",
                    F.col("patient_email").alias("recipient_email"),
                    concat_or_null(F.col("patient_prenom"), F.lit(" "), F.col("patient_nom")).alias("recipient_name"),
                    F.concat(F.lit("⏰ " + app_name + " – Rappel : RDV demain à "), start, F.lit(" avec Dr. "),
                             F.col("med_nom")).alias("subject"),
                    "date_fr",
                    start.alias("heure_debut"), end.alias("heure_fin"),
                    "lieu", "motif_txt", "confirm_url", body.alias("body")))


def delivered(due_ids: DataFrame, receipts: DataFrame) -> DataFrame:
    """Due appointment ids with at least one successful receipt (repeats count once)."""
    ok = receipts.where(F.col("sent") == F.lit(True)).select(F.col("rdv_id").alias("_rid"))
    return due_ids.join(ok, F.col("rdv_id") == F.col("_rid"), "left_semi")


def mark_reminded(rdv: DataFrame, sent_ids: DataFrame, as_of) -> DataFrame:
    """Set the reminder flag and time on appointments whose reminder was sent."""
    now = as_of_lit(as_of)
    hit = sent_ids.select(F.col("rdv_id").alias("_sid")).distinct().withColumn("_hit", F.lit(True))
    joined = rdv.join(hit, F.col("id") == F.col("_sid"), "left")
    flag = F.col("_hit").isNotNull()
    return joined.select(
        *[F.when(flag, F.lit(True)).otherwise(F.col(c)).alias(c) if c == "email_rappel_envoye"
          else F.when(flag, now).otherwise(F.col(c)).alias(c) if c in ("date_rappel_envoye", "updated_at")
          else F.col(c) for c in rdv.columns])


def reminder_notifications(sent_due: DataFrame, as_of) -> DataFrame:
    """One unread, e-mailed 'rappel_rdv' notification per sent reminder (without ``id``)."""
    message = concat_or_null(F.lit("N'oubliez pas votre RDV avec Dr. "), F.col("med_prenom"), F.lit(" "),
                             F.col("med_nom"), F.lit(" demain à "), hhmm("heure_debut"), F.lit("."))
    return sent_due.select(
        "rdv_id", F.col("patient_id").alias("user_id"), F.lit(REMINDER_TYPE).alias("type"),
        F.lit(REMINDER_TITLE).alias("titre"), message.alias("message"), F.lit(False).alias("lue"),
        F.lit(True).alias("envoye_email"), as_of_lit(as_of).alias("created_at"))
