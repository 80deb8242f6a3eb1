"""Connected components of an undirected graph given as an edge DataFrame.

Every node starts labelled with itself. Each round, a node takes the smallest label among
its own and its neighbours' (a join and a grouped minimum), then jumps to the label that its
label's node had, which shortens paths; rounds stop when no label changes. Each
round's labels are checkpointed to the shared checkpoint folder, so lineage stays short
and a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roteiro.session import shared_dir


def connected_components(edges: DataFrame, order_key: Callable[[Column], Column]) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` has node columns ``a`` and ``b`` (any comparable type, structs included;
    nulls inside a struct compare equal). ``order_key`` maps a node column to the value
    that decides which node is smallest. Returns ``node``, ``label`` and ``size`` (the
    component's node count).
    """
    shared_dir(edges.sparkSession)

    def labelled(node: Column) -> Column:
        return F.struct(order_key(node).alias("k"), node.alias("n"))

    links = edges.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    links = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = links.where(~F.col("src").eqNullSafe(F.col("dst"))).distinct().checkpoint()
    nodes = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node"))).distinct()
    labels = nodes.select("node", labelled(F.col("node")).alias("label")).checkpoint()

    while True:
        offered = links.join(labels.select(F.col("node").alias("dst"), "label"), "dst").groupBy("src").agg(F.min("label").alias("offer"))
        taken = labels.select("node", F.col("label").alias("before")).join(offered.withColumnRenamed("src", "node"), "node", "left").select(
            "node", "before", F.least("before", "offer").alias("taken"))
        hop = labels.select(F.col("node").alias("_via"), F.col("label").alias("_via_label"))
        labels = taken.join(hop, F.col("taken.n") == F.col("_via"), "left").select(
            "node", "before", F.least("taken", "_via_label").alias("label")).checkpoint()
        if labels.where("label != before").isEmpty():
            break

    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label.n").alias("label"), "size")
