"""Connected components of large graphs by label propagation with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costforest.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of the links ``a``-``b``.

    Every turn gives a node the smallest label among its neighbours' and then
    the label of that label, so the number of turns grows with the logarithm
    of a component's width for most graphs.  Labels are written between turns.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                         .select("node", F.least("node", "near").alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        closer = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("next"))
        turned = materialize(closer.join(jump, "via").select("node", "old", F.least("via", "next").alias("component")), "labels")
        labels = turned.select("node", "component")
        if turned.filter("old != component").isEmpty():
            return labels
