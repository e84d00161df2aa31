"""Connected components of large sparse graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (a, b); a component is named by its smallest node.

    Every node holds the smallest name it knows of. In each round it takes the
    smallest name among its neighbours, then the name held by the node of that
    name, so that names travel twice as far each round. Rounds are written out,
    which keeps plans short and lets Spark split the rows of nodes with many
    links. Direction, repeats and self-links don't matter; links with a NULL end
    are ignored.
    """
    links = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    edges = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    names = written(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "components")
    while True:
        heard = edges.join(names, edges["b"] == names["node"]).select(F.col("a").alias("node"), "component")
        own = names.select("node", "component", F.col("component").alias("old"))
        best = heard.withColumn("old", F.lit(None).cast(names.schema["component"].dataType)).unionByName(own)
        best = best.groupBy("node").agg(F.min("component").alias("via"), F.max("old").alias("old"))
        jump = names.select(F.col("node").alias("via"), "component")
        after = written(best.join(jump, "via").select("node", "component", (F.col("component") != F.col("old")).alias("moved")), "components")
        names = after.select("node", "component")
        if after.where("moved").isEmpty():
            return names
