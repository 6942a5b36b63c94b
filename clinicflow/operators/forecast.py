"""Weekly appointment counts per specialty, and their forecast by exponential smoothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.text import specialty_key

HORIZON = 4  # weeks that are forecast at once
#: Weight of a week against the one after it. 0 repeats the last week.
DECAYS = (0.0, 0.2, 0.4, 0.6, 0.7, 0.8, 0.9, 0.95)
BACKTESTS = 6  # past blocks of HORIZON weeks that the decay is chosen on


def weekly_demand(rdv: DataFrame, slots: DataFrame, doctors: DataFrame, before: str) -> DataFrame:
    """specialty_key, week (its Monday) and n for appointments dated before a Monday; weeks without any in between have 0.

    The result has a row per specialty and week, however many appointments there are.
    """
    dated = slots.where(F.col("date_creneau") < F.lit(before).cast("date")).select(
        F.col("id").alias("creneau_id"), F.date_trunc("week", "date_creneau").cast("date").alias("week"))
    keys = doctors.select(F.col("id").alias("medecin_id"), specialty_key().alias("specialty_key")).where("specialty_key is not null")
    counts = (rdv.select("creneau_id", "medecin_id").join(dated, "creneau_id").join(keys, "medecin_id")
              .groupBy("specialty_key", "week").agg(F.count(F.lit(1)).alias("n")))
    last = F.date_sub(F.lit(before).cast("date"), 7)
    every = (counts.groupBy("specialty_key").agg(F.min("week").alias("_first"))
             .select("specialty_key", F.explode(F.sequence("_first", last, F.expr("interval 7 days"))).alias("week")))
    return every.join(counts, ["specialty_key", "week"], "left").withColumn("n", F.coalesce("n", F.lit(0)))


def levels(demand: DataFrame, origins: DataFrame) -> DataFrame:
    """Per specialty, origin (the Monday from which on nothing is known) and decay: the weighted mean of the weeks before."""
    age = F.datediff("origin", "week") / 7 - 1
    weight = F.when(age == 0, 1.0).otherwise(F.pow("decay", age))
    return (demand.join(F.broadcast(origins), F.col("week") < F.col("origin"))  # a few dozen rows, by the constants above
            .groupBy("specialty_key", "origin", "decay").agg((F.sum(weight * F.col("n")) / F.sum(weight)).alias("level")))


def fit_demand(demand: DataFrame, before: str) -> DataFrame:
    """The model: specialty_key, level and decay. One decay serves all specialties: the one with the least absolute error
    over the last blocks of weeks, each forecast from the weeks before it."""
    spark, start = demand.sparkSession, F.lit(before).cast("date")
    decays = spark.createDataFrame([(d,) for d in DECAYS], "decay double")
    past = decays.withColumn("origin", F.explode(F.array(*[F.date_sub(start, 7 * (HORIZON + i)) for i in range(BACKTESTS)])))
    tested = levels(demand, past).join(demand, "specialty_key").where(
        (F.col("week") >= F.col("origin")) & (F.datediff("week", "origin") < 7 * HORIZON))
    errors = tested.groupBy("decay").agg(F.sum(F.abs(F.col("n") - F.col("level"))).alias("error"))
    best = errors.orderBy("error", "decay").first()
    chosen = decays.where(F.col("decay") == (best.decay if best else 0.0)).withColumn("origin", start)
    return levels(demand, chosen).select("specialty_key", "level", "decay")


def forecast_demand(model: DataFrame, from_week: str, weeks: int = HORIZON) -> DataFrame:
    """Expected appointments per specialty for the weeks from a Monday on."""
    start = F.lit(from_week).cast("date")
    return model.select("specialty_key", F.explode(F.array(*[F.date_add(start, 7 * i) for i in range(weeks)])).alias("week"),
                        F.col("level").alias("n_expected"))
