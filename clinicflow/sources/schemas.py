"""Declared schemas of the service's tables and their column rules.

Times of day are ``int`` seconds since midnight and timestamps are wall-clock
``timestamp_ntz``. Column names and enum values are the service's own (French).
"""

from __future__ import annotations

import re

from pyspark.sql.types import (BooleanType, ByteType, DataType, DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

TABLE_DDL = {
    "utilisateurs": (
        "id BIGINT, role STRING, prenom STRING, nom STRING, email STRING, mot_de_passe STRING, "
        "telephone STRING, date_naissance DATE, genre STRING, email_verifie BOOLEAN, token_email STRING, "
        "statut STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"),
    "medecins": (
        "id BIGINT, utilisateur_id BIGINT, specialite STRING, localisation STRING, biographie STRING, "
        "annees_experience INT, numero_ordre STRING, type_creneau STRING, score_confiance DECIMAL(4,2), "
        "nb_patients_total INT, taux_reussite DECIMAL(5,2), created_at TIMESTAMP_NTZ"),
    "disponibilites": (
        "id BIGINT, medecin_id BIGINT, jour_semaine TINYINT, heure_debut INT, heure_fin INT, actif BOOLEAN"),
    "creneaux": (
        "id BIGINT, medecin_id BIGINT, date_creneau DATE, heure_debut INT, heure_fin INT, statut STRING"),
    "rendez_vous": (
        "id BIGINT, patient_id BIGINT, medecin_id BIGINT, creneau_id BIGINT, statut STRING, "
        "confirmation_patient STRING, email_rappel_envoye BOOLEAN, date_rappel_envoye TIMESTAMP_NTZ, "
        "motif STRING, notes_patient STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"),
    "rdv_changes": (
        "seq BIGINT, op STRING, rdv_id BIGINT, patient_id BIGINT, medecin_id BIGINT, creneau_id BIGINT, "
        "old_statut STRING, new_statut STRING, old_confirmation STRING, new_confirmation STRING, "
        "changed_at TIMESTAMP_NTZ"),
    "demandes_rdv": (
        "request_seq BIGINT, patient_id BIGINT, medecin_id BIGINT, creneau_id BIGINT, motif STRING, "
        "requested_at TIMESTAMP_NTZ"),
    "fiches_consultation": (
        "id BIGINT, rendez_vous_id BIGINT, medecin_id BIGINT, patient_id BIGINT, diagnostic STRING, "
        "traitement STRING, ordonnance STRING, notes_medecin STRING, date_consultation TIMESTAMP_NTZ, "
        "created_at TIMESTAMP_NTZ"),
    "avis": (
        "id BIGINT, patient_id BIGINT, medecin_id BIGINT, note TINYINT, commentaire STRING, "
        "created_at TIMESTAMP_NTZ"),
    "notifications": (
        "id BIGINT, user_id BIGINT, type STRING, titre STRING, message STRING, lue BOOLEAN, "
        "envoye_email BOOLEAN, created_at TIMESTAMP_NTZ"),
    "receipts": "rdv_id BIGINT, sent BOOLEAN, attempted_at TIMESTAMP_NTZ, erreur STRING",
    "admin_logs": (
        "id BIGINT, admin_id BIGINT, action STRING, cible_table STRING, cible_id BIGINT, details STRING, "
        "ip_address STRING, created_at TIMESTAMP_NTZ"),
}

TABLES = tuple(TABLE_DDL)

# Waiting list, delays and patient records: read by jobs of their own, not part of the snapshot load.
PATIENT_SERVICE_DDL = {
    "file_attente": (
        "id BIGINT, patient_id BIGINT, medecin_id BIGINT, date_souhaitee DATE, priorite INT, statut STRING, "
        "created_at TIMESTAMP_NTZ"),
    "retards_medecin": (
        "id BIGINT, medecin_id BIGINT, date_retard DATE, duree_minutes INT, patients_notifies BOOLEAN, "
        "created_at TIMESTAMP_NTZ"),
    "dossiers_medicaux": (
        "id BIGINT, patient_id BIGINT, groupe_sanguin STRING, allergies STRING, antecedents STRING, "
        "maladies_chroniques STRING, traitements STRING, notes_generales STRING, created_at TIMESTAMP_NTZ, "
        "updated_at TIMESTAMP_NTZ"),
    "confidentialite_patient": (
        "id BIGINT, patient_id BIGINT, masquer_historique BOOLEAN, masquer_allergies BOOLEAN, "
        "masquer_antecedents BOOLEAN, mode_anonyme_forum BOOLEAN"),
}

# Record-access and visit-history tables, produced by the state jobs.
DERIVED_DDL = {
    "acces_dossier": "medecin_id BIGINT, patient_id BIGINT, niveau_acces STRING, rendez_vous_id BIGINT",
    "historique_relation": (
        "patient_id BIGINT, medecin_id BIGINT, nb_consultations INT, derniere_visite DATE, "
        "patient_regulier BOOLEAN, priorite INT"),
}


_SIMPLE_TYPES = {"BIGINT": LongType(), "INT": IntegerType(), "TINYINT": ByteType(), "STRING": StringType(),
                 "BOOLEAN": BooleanType(), "DATE": DateType(), "TIMESTAMP_NTZ": TimestampNTZType()}
_COLUMN = re.compile(r"\s*(\w+)\s+(\w+)(?:\((\d+),(\d+)\))?\s*(?:,|$)")


def _type(name: str, precision: str | None, scale: str | None) -> DataType:
    if name == "DECIMAL":
        return DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def parse_ddl(ddl: str) -> StructType:
    """A flat 'name TYPE, ...' column list as a ``StructType`` (no Spark session needed)."""
    return StructType([StructField(m.group(1), _type(m.group(2), m.group(3), m.group(4)), True)
                       for m in _COLUMN.finditer(ddl)])


def schema_of(table: str) -> StructType:
    """The declared schema of a table as a ``StructType``."""
    return parse_ddl((TABLE_DDL | PATIENT_SERVICE_DDL | DERIVED_DDL)[table])


def columns_of(table: str) -> list[str]:
    return [f.name for f in schema_of(table).fields]


# Column defaults applied when rows are inserted without a value ("now" is the job clock).
DEFAULTS = {
    "utilisateurs": {"email_verifie": False, "statut": "en_attente", "created_at": "now", "updated_at": "now"},
    "medecins": {"annees_experience": 0, "type_creneau": "20", "score_confiance": 0,
                 "nb_patients_total": 0, "taux_reussite": 0, "created_at": "now"},
    "disponibilites": {"actif": True},
    "creneaux": {"statut": "libre"},
    "rendez_vous": {"statut": "en_attente", "confirmation_patient": "sans_reponse",
                    "email_rappel_envoye": False, "created_at": "now", "updated_at": "now"},
    "notifications": {"lue": False, "envoye_email": False, "created_at": "now"},
    "avis": {"created_at": "now"},
    "fiches_consultation": {"created_at": "now"},
    "admin_logs": {"created_at": "now"},
}

# Declared column rules, checked by the row-violation jobs.
# required: NOT NULL columns; domain: allowed values (exact match); length: max characters;
# text_bytes: max UTF-8 bytes of a TEXT column; range: inclusive numeric bounds; json: JSON validity.
TEXT_BYTES = 65535

COLUMN_RULES = {
    "utilisateurs": {
        "required": ["role", "prenom", "nom", "email", "mot_de_passe"],
        "domain": {"role": ["patient", "medecin", "admin"],
                   "genre": ["homme", "femme", "autre"],
                   "statut": ["actif", "suspendu", "en_attente"]},
        "length": {"prenom": 100, "nom": 100, "email": 255, "mot_de_passe": 255,
                   "telephone": 20, "token_email": 255},
    },
    "creneaux": {
        "domain": {"statut": ["libre", "reserve", "annule"]},
        "range": {"heure_debut": (0, 86399), "heure_fin": (0, 86399)},
    },
    "rendez_vous": {
        "required": ["patient_id", "medecin_id", "creneau_id"],
        "domain": {"statut": ["en_attente", "confirme", "annule", "effectue"],
                   "confirmation_patient": ["oui", "non", "sans_reponse"]},
        "text_bytes": ["motif", "notes_patient"],
    },
    "medecins": {
        "required": ["utilisateur_id", "specialite"],
        "domain": {"type_creneau": ["15", "20", "30"]},
        "length": {"specialite": 150, "localisation": 200, "numero_ordre": 50},
        "text_bytes": ["biographie"],
    },
    "avis": {
        "required": ["patient_id", "medecin_id", "note"],
        "range": {"note": (1, 5)},
    },
    "admin_logs": {
        "required": ["admin_id", "action"],
        "length": {"action": 255, "cible_table": 100, "ip_address": 45},
        "json": ["details"],
    },
    "disponibilites": {
        "required": ["medecin_id", "jour_semaine", "heure_debut", "heure_fin"],
        "range": {"jour_semaine": (1, 7), "heure_debut": (0, 86399), "heure_fin": (0, 86399)},
    },
    "fiches_consultation": {
        "required": ["rendez_vous_id", "medecin_id", "patient_id", "date_consultation"],
        "text_bytes": ["diagnostic", "traitement", "ordonnance", "notes_medecin"],
    },
    "notifications": {
        "required": ["user_id", "titre", "message"],
        "domain": {"type": ["rappel_rdv", "confirmation", "annulation", "file_attente", "retard",
                            "email_verification", "autre"]},
        "length": {"titre": 255},
        "text_bytes": ["message"],
    },
    "file_attente": {
        "required": ["patient_id", "medecin_id"],
        "domain": {"statut": ["en_attente", "notifie", "confirme", "expire"]},
    },
    "retards_medecin": {
        "required": ["medecin_id", "date_retard", "duree_minutes"],
    },
    "dossiers_medicaux": {
        "required": ["patient_id"],
        "length": {"groupe_sanguin": 5},
        "text_bytes": ["allergies", "antecedents", "maladies_chroniques", "traitements", "notes_generales"],
    },
    "confidentialite_patient": {
        "required": ["patient_id"],
    },
}

# Appointment and slot vocabularies.
OPEN_STATUSES = ["en_attente", "confirme"]
LIVE_STATUSES = ["en_attente", "confirme", "effectue"]
APPOINTMENT_STATUSES = ["en_attente", "confirme", "annule", "effectue"]
CONFIRMATION_VALUES = ["oui", "non", "sans_reponse"]
