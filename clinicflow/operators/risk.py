"""Cancellation risk: a logistic-regression model on facts known when an appointment is booked.

Labels: 'annule' is 1, 'effectue' is 0. Features are the booking lead time, the patient's
answer, the slot's weekday and hour, the doctor's cancellation rate and the patient's own
cancellation history, both taken from training labels only (a training row never sees its
own label). Everything runs as Spark ML stages; the fitted pipeline can be saved and reused
to score open appointments.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.slots import hours_between, iso_weekday, start_ts
from clinicflow.session import work_dir

PRIOR_WEIGHT = 20.0  # pseudo-count pulling sparse doctor and patient rates towards the overall rate


def appointment_features(rdv: DataFrame, slots: DataFrame) -> DataFrame:
    """Booking-time features and the label (1 cancelled, 0 completed, else NULL) per appointment."""
    s = slots.select(F.col("id").alias("_cid"), "date_creneau", "heure_debut")
    lead = hours_between(F.col("created_at"), start_ts())
    return (rdv.select("id", "patient_id", "medecin_id", "creneau_id", "statut", "confirmation_patient", "created_at")
            .join(s, F.col("creneau_id") == F.col("_cid"), "inner")
            .select("id", "patient_id", "medecin_id", "statut", "date_creneau",
                    F.coalesce(F.col("confirmation_patient"), F.lit("inconnu")).alias("confirmation"),
                    F.log1p(F.greatest(F.coalesce(lead, F.lit(0.0)), F.lit(0.0))).alias("log_lead"),
                    F.coalesce((lead < 24).cast("double"), F.lit(0.0)).alias("short_lead"),
                    F.col("created_at").isNull().cast("double").alias("no_created_at"),
                    iso_weekday("date_creneau").cast("string").alias("weekday"),
                    (F.col("heure_debut") / 3600.0).alias("hour"),
                    F.when(F.col("statut") == "annule", 1.0).when(F.col("statut") == "effectue", 0.0).alias("label")))


def with_history(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Add smoothed doctor and patient cancellation rates from training labels.

    A training row's own label is subtracted from its patient's and doctor's totals.
    """
    base = train.agg(F.avg("label").alias("b")).first()["b"] or 0.0
    doc = train.groupBy("medecin_id").agg(F.sum("label").alias("_ds"), F.count(F.lit(1)).alias("_dn"))
    pat = train.groupBy("patient_id").agg(F.sum("label").alias("_ps"), F.count(F.lit(1)).alias("_pn"))
    own = F.when(F.col("_is_train"), F.col("label")).otherwise(F.lit(0.0))
    one = F.when(F.col("_is_train"), F.lit(1.0)).otherwise(F.lit(0.0))
    j = rows.join(doc, "medecin_id", "left").join(pat, "patient_id", "left")
    ds = F.coalesce(F.col("_ds"), F.lit(0.0)) - own
    dn = F.coalesce(F.col("_dn"), F.lit(0.0)) - one
    ps = F.coalesce(F.col("_ps"), F.lit(0.0)) - own
    pn = F.coalesce(F.col("_pn"), F.lit(0.0)) - one
    return (j.withColumn("doctor_rate", (ds + F.lit(PRIOR_WEIGHT * base)) / (dn + F.lit(PRIOR_WEIGHT)))
            .withColumn("patient_rate", (ps + F.lit(PRIOR_WEIGHT * base)) / (pn + F.lit(PRIOR_WEIGHT)))
            .withColumn("patient_history", F.log1p(pn))
            .drop("_ds", "_dn", "_ps", "_pn"))


def build_pipeline() -> Pipeline:
    """Index and encode categories, assemble and scale features, then logistic regression."""
    conf_idx = StringIndexer(inputCol="confirmation", outputCol="conf_idx", handleInvalid="keep")
    day_idx = StringIndexer(inputCol="weekday", outputCol="day_idx", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["conf_idx", "day_idx"], outputCols=["conf_vec", "day_vec"], handleInvalid="keep")
    assemble = VectorAssembler(
        inputCols=["log_lead", "short_lead", "no_created_at", "hour", "doctor_rate", "patient_rate",
                   "patient_history", "conf_vec", "day_vec"], outputCol="raw", handleInvalid="keep")
    scale = StandardScaler(inputCol="raw", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[conf_idx, day_idx, onehot, assemble, scale, lr])


def cancellation_risk(rdv: DataFrame, slots: DataFrame, train_before: str = "2025-07-01",
                      score_from: str = "2025-07-01", score_to: str = "2025-08-31",
                      model_path: str | None = None) -> tuple[DataFrame, PipelineModel]:
    """(scores for labelled appointments dated score_from..score_to, fitted model)."""
    feats = appointment_features(rdv, slots)
    labelled = feats.where(F.col("label").isNotNull())
    is_train = F.col("date_creneau") < F.lit(train_before).cast("date")
    train = labelled.where(is_train)
    rows = labelled.withColumn("_is_train", is_train)
    # The optimiser scans the training rows once per iteration: materialise the joined features once.
    work_dir(rdv.sparkSession)
    rows = with_history(rows, train).checkpoint(eager=True)
    model = build_pipeline().fit(rows.where(F.col("_is_train")))
    if model_path:
        model.write().save(model_path)
    scored_rows = rows.where(F.col("date_creneau").between(F.lit(score_from).cast("date"),
                                                           F.lit(score_to).cast("date")))
    scores = (model.transform(scored_rows)
              .select("id", vector_to_array("probability")[1].alias("p_cancel")))
    return scores, model


def score_open(model: PipelineModel, rdv: DataFrame, slots: DataFrame, train_rows: DataFrame) -> DataFrame:
    """Cancellation probability for open appointments with a fitted model."""
    feats = appointment_features(rdv.where(F.col("statut").isin("en_attente", "confirme")), slots)
    rows = with_history(feats.withColumn("_is_train", F.lit(False)), train_rows)
    return model.transform(rows).select("id", vector_to_array("probability")[1].alias("p_cancel"))
