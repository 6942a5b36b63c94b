"""Admin sessions: actions separated by more than 30 minutes of inactivity start a new session.

One admin may write a large share of the log, so no step groups all of an admin's rows in one task. Actions first
collapse to one piece per admin and clock half hour, with map-side partial aggregation: two actions in the same half
hour are never more than 30 minutes apart, so they share a session. The pieces, whose number is bounded by the time span
rather than by the row count, are then merged per admin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.slots import hour_floor

GAP_MINUTES = 30
RECORD_ACTION = "consulter_dossier"


def half_hour(column: str) -> Column:
    """Start of the clock half hour that a time lies in."""
    return F.timestamp_add("MINUTE", F.when(F.minute(column) >= 30, 30).otherwise(0), hour_floor(column))


def half_hour_pieces(events: DataFrame) -> DataFrame:
    """Per admin and half hour: first and last action, their number and how many opened a record. Events must be distinct
    by id; those without a time form one piece per admin with NULL times."""
    return (events.groupBy("admin_id", half_hour("created_at").alias("half_hour"))
            .agg(F.min("created_at").alias("s"), F.max("created_at").alias("e"), F.count(F.lit(1)).alias("n"),
                 F.count_if(F.coalesce(F.col("action") == RECORD_ACTION, F.lit(False))).alias("r")))


def merge_pieces(pieces: DataFrame) -> DataFrame:
    """Join pieces into sessions: one that starts at most 30 minutes after the end of the piece before continues it. Pieces
    without a time stay apart."""
    w = Window.partitionBy("admin_id", F.col("s").isNull()).orderBy("s")
    begins = F.col("_end").isNull() | (F.timestamp_add("MINUTE", F.lit(GAP_MINUTES), F.col("_end")) < F.col("s"))
    return (pieces.withColumn("_end", F.lag("e").over(w))
            .withColumn("session_start", F.max(F.when(begins, F.col("s"))).over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("admin_id", "session_start")
            .agg(F.max("e").alias("session_end"), F.sum("n").alias("n_actions"), F.sum("r").alias("n_records")))


def admin_sessions(logs: DataFrame) -> DataFrame:
    """Sessions per admin: start, end, number of distinct actions and of record consultations. Actions without a time
    form one row per admin with NULL start and end."""
    return merge_pieces(half_hour_pieces(logs.dropDuplicates(["id"])))
