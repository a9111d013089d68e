"""Connected components of a link table, computed by Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoverpoint.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    `links` has two columns, a and b, of the nodes' own type; nulls are dropped, direction,
    repeats and self-links don't matter. Returns node, component; an empty table gives an
    empty one. Large-star and small-star steps alternate until each node hangs on the smallest one
    it can reach: each step hangs a node's neighbours onto the smallest one, by a grouped minimum, stored
    so that Spark can split the join with it for a node with very many links.
    """
    edges = saved(
        links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links")
    while True:
        both = edges.union(edges.select("v", "u"))
        least = saved(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"), F.count_if(F.expr("v < u")).alias("below"), F.count("*").alias("n")), "least")
        # A node with a smaller neighbour has no other one once all links lead to the smallest node.
        if least.where("below > 0 and n > 1").isEmpty():
            return least.select(F.col("u").alias("node"), F.col("m").alias("component"))
        hung = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        tops = saved(hung.groupBy("u").agg(F.min("v").alias("m")), "tops")
        edges = saved(
            hung.join(tops, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct(),
            "links")


def merged_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components (node, component) after further links (two columns) were added to the ones they came from.

    Only links between different components are followed, as links between their smallest nodes.
    """
    for end in links.columns:
        links = links.join(groups.toDF(end, "_component"), end, "left").withColumn(end, F.coalesce("_component", end)).drop("_component")
    links = saved(links.where(F.col(links.columns[0]) != F.col(links.columns[1])), "merging-links")
    if links.isEmpty():
        return groups
    tops = connected_components(links).toDF("component", "top")
    return saved(groups.join(tops, "component", "left").select("node", F.coalesce("top", "component").alias("component")).union(tops).distinct(), "components")
