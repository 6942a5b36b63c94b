"""Account clusters: connected components of accounts sharing an e-mail key or a phone key.

Each key links its accounts through the key itself (a star), never through all pairs.
Labels start at the account id and repeatedly take the minimum label over the keys an
account holds. Two steps shorten long chains: a smaller label also goes to the account that the old
label names, and an account adopts the label of its label. The loop stops when no label changes,
and the lineage is cut with ``checkpoint`` every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.text import email_key
from clinicflow.session import work_dir

MIN_PHONE_DIGITS = 8


def account_keys(users: DataFrame) -> DataFrame:
    """(id, key) edges: 'e:' + email key and 'p:' + phone digits (at least 8 digits)."""
    digits = F.regexp_replace(F.col("telephone"), r"[^0-9]", "")
    e = users.select("id", F.concat(F.lit("e:"), email_key("email")).alias("key"))
    p = users.select("id", F.when(F.length(digits) >= MIN_PHONE_DIGITS, F.concat(F.lit("p:"), digits)).alias("key"))
    return e.unionByName(p).where(F.col("key").isNotNull()).distinct()


def connected_labels(edges: DataFrame) -> DataFrame:
    """(id, label) where label is the smallest id of the id's component in the id-key graph.

    Labels only decrease and are bounded below, so the loop always ends; it runs until no label moves.
    """
    spark = edges.sparkSession
    work_dir(spark)
    edges = edges.checkpoint(eager=True)
    labels = edges.select("id").distinct().withColumn("label", F.col("id")).checkpoint(eager=True)
    while True:
        key_min = edges.join(labels, "id").groupBy("key").agg(F.min("label").alias("klabel"))
        moved = (edges.join(key_min, "key").groupBy("id").agg(F.min("klabel").alias("m"))
                 .join(labels, "id")
                 .select("id", F.col("label").alias("_was"), F.least("m", "label").alias("label")))
        # An account that gets a smaller label passes it to the account that its old label names.
        passed = moved.where(F.col("label") < F.col("_was")).groupBy(F.col("_was").alias("id")).agg(F.min("label").alias("_passed"))
        step = (moved.join(passed, "id", "left")
                .select("id", F.least("label", "_passed").alias("label")))
        # Pointer jumping: adopt the label of the current label's own label.
        hop = step.select(F.col("id").alias("_l"), F.col("label").alias("_ll"))
        nxt = (step.join(hop, F.col("label") == F.col("_l"), "left")
               .select("id", F.least(F.col("label"), F.coalesce(F.col("_ll"), F.col("label"))).alias("label"))
               .checkpoint(eager=True))
        stable = (nxt.join(labels.withColumnRenamed("label", "_old"), "id")
                  .where(F.col("label") != F.col("_old")).isEmpty())
        labels = nxt
        if stable:
            break
    return labels


def account_clusters(users: DataFrame) -> DataFrame:
    """Accounts in clusters of two or more, with the smallest id of the cluster and its size."""
    labels = connected_labels(account_keys(users))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes.where(F.col("cluster_size") >= 2), "label")
            .select("id", F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint")))
