"""Connected components of a link table, by joins and grouping only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.session import keep_table


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Each id of ``links(a, b)`` with the smallest id it can reach, as ``id, component``.

    Every round gives an id the smallest label among its neighbours and then that label's own
    label, so paths shorten by half; rounds end when no label changes. Each round is written
    under ``folder``, which keeps plans short and lets a lost executor resume from there.
    """
    links = keep_table(links.select("a", "b").where("a is not null and b is not null"), f"{folder}/links")
    both = links.union(links.select("b", "a")).toDF("id", "near")
    labels = keep_table(both.groupBy("id").agg(F.least(F.col("id"), F.min("near")).alias("component")), f"{folder}/0")
    step, changed = 0, labels.limit(1).count()
    while changed:
        step += 1
        heard = both.join(labels.toDF("near", "heard"), "near").groupBy("id").agg(F.min("heard").alias("heard"))
        lower = keep_table(
            labels.join(heard, "id").select("id", "component", F.least("component", "heard").alias("next")),
            f"{folder}/{step}-near",
        )
        jumps = lower.select(F.col("id").alias("next"), F.col("next").alias("beyond"))
        moved = keep_table(
            lower.join(jumps, "next").select("id", F.col("beyond").alias("component"), (F.col("beyond") != F.col("component")).alias("moved")),
            f"{folder}/{step}",
        )
        changed = moved.where("moved").limit(1).count()
        labels = moved.drop("moved")
    return labels
