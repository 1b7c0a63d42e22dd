"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.shared_tables import scratch_folder, stored


def components(links: DataFrame, into: str | None = None) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node in ``links`` (``a``, ``b``).

    Each round gives a node the smallest label among its neighbours' and then its label's own
    label, so chains shorten by more than half per round.  A round keeps one row per node.
    The result is stored in the folder ``into``.
    """
    with scratch_folder(links.sparkSession) as folder:
        both = stored(
            links.select(F.col("a").alias("node"), F.col("b").alias("next"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("next")))
            .distinct(),
            "links",
            folder,
        )
        labels = stored(both.groupBy("node").agg(F.least("node", F.min("next")).alias("component")), "labels", folder)
        while True:
            heard = (
                both.join(labels.select(F.col("node").alias("next"), "component"), "next")
                .groupBy("node")
                .agg(F.min("component").alias("heard"))
            )
            lower = labels.join(heard, "node").select(
                "node", F.least("component", "heard").alias("label"), F.col("component").alias("old")
            )
            further = labels.select(F.col("node").alias("label"), F.col("component").alias("final"))
            new = stored(lower.join(further, "label").select("node", F.least("label", "final").alias("component"), "old"), "labels", folder)
            if new.where(F.col("component") != F.col("old")).isEmpty():
                return stored(new.select("node", "component"), "components", into)
            labels = new.select("node", "component")
