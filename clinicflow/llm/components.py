"""Connected components of link tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.store import Temporary, written


def components(links: DataFrame) -> DataFrame:
    """For links (a long, b long): each id that has a link, with the smallest id it is connected to (id, component).

    Alternates two steps that replace links by links to smaller ids, until every id is linked to its component's
    smallest alone. Each step only takes minima per id, so no component's members ever meet in one task, and chains
    shrink by a constant factor each time.
    """
    a, b = F.col("a"), F.col("b")
    made = Temporary()
    stars = written(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links", made)
    seen = None
    while True:
        both = stars.union(stars.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        wide = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("least").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("least"))
        near = wide.join(least, "a")
        near = near.select("a", F.col("least").alias("b")).union(near.where(b != F.col("least")).select(b.alias("a"), F.col("least").alias("b")))
        before, made = made, Temporary()
        stars = written(near.distinct(), "links", made)
        before.remove()
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == seen:
            return stars.select(a.alias("id"), b.alias("component")).union(stars.select(b, b).distinct())
        seen = now
