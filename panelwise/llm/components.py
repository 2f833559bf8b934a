"""Connected components of a link table, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.llm.common import written


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for links (``a``, ``b``): the smallest node
    reachable.  Each round takes the smallest label among a node's neighbours,
    then that label's own label, so long chains need few rounds; each is
    written to the shared folder."""
    edges = written(
        links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
        "edges")
    labels = written(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("component")), "components")
    while True:
        near = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        lower = written(lower, "components")
        jump = lower.select(F.col("node").alias("via"), F.col("component").alias("next"))
        after = written(lower.join(jump, F.col("component") == F.col("via"), "left").select(
            "node", "old", F.coalesce("next", "component").alias("component")), "components")
        labels = after.select("node", "component")
        if after.where("component < old").isEmpty():
            return labels
