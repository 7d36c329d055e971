"""Connected components of an edge list, computed by hooking and shortcutting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    least,
)

from smogcast.llm.tables import Save


def find_component_roots(edges: DataFrame, save: Save) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node ID in its connected component.

    `edges` has two columns of node IDs. A node's parent is the minimum of its smaller neighbours.
    Each iteration replaces an edge with one from its larger endpoint to the smaller of the two
    parents, and one between the parents, halving path lengths until only stars remain. Edges of
    high-degree nodes are aggregated map-side or split by the skew join, never collected into a list.
    """
    edges = edges.toDF("a", "b").where("a != b")
    edges = save(edges.selectExpr("greatest(a, b) as node", "least(a, b) as root"))
    n_changed = edges.count()
    while n_changed:
        parents = save(edges.groupBy("node").agg(F.min("root").alias("parent")))
        with_parents = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        endpoint_parents = [col("parent"), coalesce("above", "root")]
        new_edges = with_parents.select(
            explode(array("node", greatest(*endpoint_parents))).alias("node"),
            least(*endpoint_parents).alias("root"),
            (least(*endpoint_parents) != col("root")).alias("moved"),
        )
        by_edge = new_edges.where("node != root").groupBy("node", "root")
        edges = save(by_edge.agg(bool_or("moved").alias("moved")))
        n_changed = edges.where("moved").count()
    return edges.select("node", "root")
