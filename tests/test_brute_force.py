"""Jobs without reference SQL, checked against plain-Python versions over the odd tables."""

import html
import json

from pyspark.sql import functions as F

from clinicflow.operators import analytics, integrity
from clinicflow.plans import reminders as reminder_plan
from clinicflow.plans import reports as report_plan
from clinicflow.sources.tables import Tables

MONTHS = ["janvier", "février", "mars", "avril", "mai", "juin", "juillet", "août", "septembre", "octobre",
          "novembre", "décembre"]


def _hhmm(s):
    return f"{s // 3600:02d}:{(s % 3600) // 60:02d}"


def _blank(v):
    return v is None or v in ("", "0")


def test_outbox_matches_python_rendering(spark, odd_dir):
    due = reminder_plan.due_reminders(spark, odd_dir).collect()
    out = {r.rdv_id: r for r in reminder_plan.reminder_outbox(spark, odd_dir).collect()}
    assert len(out) == len(due) > 0
    for d in due:
        o = out[d.rdv_id]
        assert o.recipient_email == d.patient_email
        assert o.recipient_name == (None if d.patient_prenom is None or d.patient_nom is None
                                    else f"{d.patient_prenom} {d.patient_nom}")
        assert o.subject == (None if d.med_nom is None
                             else f"⏰ Clinique – Rappel : RDV demain à {_hhmm(d.heure_debut)} avec Dr. {d.med_nom}")
        assert o.date_fr == f"{d.date_creneau.day} {MONTHS[d.date_creneau.month - 1]} {d.date_creneau.year}"
        assert (o.heure_debut, o.heure_fin) == (_hhmm(d.heure_debut), _hhmm(d.heure_fin))
        assert o.lieu == ("Non précisé" if _blank(d.localisation) else d.localisation)
        assert o.motif_txt == (None if _blank(d.motif) else d.motif)
        assert o.confirm_url.endswith(f"&rdv_id={d.rdv_id}")
        for part in (d.patient_prenom, d.med_prenom, d.med_nom, d.specialite, o.lieu, o.date_fr, o.motif_txt):
            if part is not None:
                assert html.escape(part) in o.body


def test_notifications_match_python_rendering(spark, odd_dir):
    t = Tables(spark, odd_dir)
    due = {r.rdv_id: r for r in reminder_plan.due_reminders(spark, odd_dir).collect()}
    sent = {r.rdv_id for r in t["receipts"].where(F.col("sent")).collect()}
    got = {r.rdv_id: r for r in reminder_plan.reminder_notifications(spark, odd_dir).collect()}
    assert set(got) == {i for i in due if i in sent}
    for i, n in got.items():
        d = due[i]
        want = (None if d.med_prenom is None or d.med_nom is None
                else f"N'oubliez pas votre RDV avec Dr. {d.med_prenom} {d.med_nom} demain à {_hhmm(d.heure_debut)}.")
        assert (n.user_id, n.type, n.message, n.lue, n.envoye_email) == (d.patient_id, "rappel_rdv", want, False, True)


def _strict(text):
    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(items)

    def constant(name):
        raise ValueError(name)

    try:
        return True, json.loads(text, object_pairs_hook=pairs, parse_constant=constant)
    except ValueError:
        return False, None


def test_log_details_match_python_parsing(spark, odd_dir):
    logs = Tables(spark, odd_dir)["admin_logs"]
    got = {r.id: r for r in analytics.log_details_extract(logs).collect()}
    rows = logs.where(F.col("details").isNotNull()).collect()
    assert len(got) == len(rows)
    for r in rows:
        ok, doc = _strict(r.details)
        table = doc.get("table") if ok and isinstance(doc, dict) and isinstance(doc.get("table"), str) else None
        ident = doc.get("id") if ok and isinstance(doc, dict) else None
        ident = ident if isinstance(ident, int) and not isinstance(ident, bool) and abs(ident) < 2 ** 63 else None
        g = got[r.id]
        assert (g.valid, g.json_table, g.json_id) == (ok, table, ident)
        assert g.matches_target == (table is not None and ident is not None
                                    and table == r.cible_table and ident == r.cible_id)


def test_review_and_log_violations_match_python_rules(spark, odd_dir):
    t = Tables(spark, odd_dir)
    got = {(r.table_name, r.id, r.column_name, r.rule)
           for n in ("avis", "admin_logs") for r in integrity.row_violations(t[n], n).collect()}
    want = set()
    for r in t["avis"].collect():
        for c in ("patient_id", "medecin_id", "note"):
            if r[c] is None:
                want.add(("avis", r.id, c, "not_null"))
        if r.note is not None and not 1 <= r.note <= 5:
            want.add(("avis", r.id, "note", "range"))
    for r in t["admin_logs"].collect():
        for c in ("admin_id", "action"):
            if r[c] is None:
                want.add(("admin_logs", r.id, c, "not_null"))
        for c, limit in (("action", 255), ("cible_table", 100), ("ip_address", 45)):
            if r[c] is not None and len(r[c]) > limit:
                want.add(("admin_logs", r.id, c, "length"))
        if r.details is not None and not _strict(r.details)[0]:
            want.add(("admin_logs", r.id, "details", "json"))
    assert got == want


def test_open_appointments_are_all_scored(spark, small_dir):
    scores, open_scores, model = report_plan.run_cancellation_risk(spark, small_dir)
    t = Tables(spark, small_dir)
    open_ids = (t["rendez_vous"].where(F.col("statut").isin("en_attente", "confirme"))
                .join(t["creneaux"].select(F.col("id").alias("creneau_id")), "creneau_id", "left_semi"))
    assert open_scores.count() == open_ids.count()
    assert open_scores.where((F.col("p_cancel") < 0) | (F.col("p_cancel") > 1)).count() == 0
    assert scores.count() > 0 and model.endswith("/model")
