"""Connected groups of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.sources.store import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node it can reach, for every node in
    the pairs `a`, `b`. Each round takes the smallest label among neighbours and
    then the label of that label, so long chains need few rounds; grouped
    minimums are combined before the shuffle, so a node with many links does
    not overload a task. Labels are checkpointed every round."""
    both = materialize(links.select("a", "b").union(links.select("b", "a")).toDF("node", "other").distinct())
    labels = materialize(both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("component")))
    while True:
        seen = both.join(labels.select(F.col("node").alias("other"), F.col("component").alias("near")), "other")
        lower = seen.groupBy("node").agg(F.min("near").alias("near")).join(labels, "node")
        stepped = lower.select("node", F.least("near", "component").alias("step"), F.col("component").alias("old"))
        jump = labels.select(F.col("node").alias("step"), F.col("component").alias("jump"))
        stepped = materialize(stepped.join(jump, "step", "left").select("node", F.least("step", "jump").alias("component"), "old"))
        labels = stepped.select("node", "component")
        if stepped.where("component < old").isEmpty():
            return labels
