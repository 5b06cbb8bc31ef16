"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from tallybook.skew import is_hot_key, look_up
from tallybook.storage.scratch import materialize, materialize_result


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the two-column ``edge_list`` to ``root``, the minimum node of its component.

    In each iteration, a node takes the minimum of its smaller neighbours as its parent, reattaches the others to that
    parent's tree, and advances to its grandparent (pointer jumping). This halves path lengths. To avoid skew, the
    edges of high-degree nodes are handled by lookups and never gathered into one group.
    """

    def contract_graph() -> DataFrame:
        edges = edge_list.select(
            greatest(*edge_list.columns).alias("node"),
            least(*edge_list.columns).alias("root"),
        )
        edges = edges.filter(col("node") != col("root"))
        while True:
            neighbour_bounds = F.min("root").alias("root"), F.max("root").alias("last")
            nodes = materialize(
                edges.groupBy("node").agg(*neighbour_bounds, count("*").alias("degree"))
            )
            grandparents = nodes.select(
                col("node").alias("root"), col("root").alias("above")
            )
            nodes = materialize(look_up(nodes, grandparents, ["root"], "left"))
            if nodes.filter(
                col("above").isNotNull() | (col("last") != col("root"))
            ).isEmpty():
                return nodes.select("node", "root")
            shortcut_edges = nodes.select(
                "node",
                coalesce("above", "root").alias("root"),
                col("root").alias("least"),
            )
            is_high_degree = is_hot_key(nodes, ["node"], weight="degree")
            reattached_edges = (
                look_up(
                    edges.select("node", col("root").alias("other")),
                    shortcut_edges,
                    ["node"],
                    busy=is_high_degree,
                )
                .filter(col("other") != col("least"))
                .select(col("other").alias("node"), "root")
            )
            edges = materialize(
                shortcut_edges.drop("least").unionByName(reattached_edges).distinct()
            )

    return materialize_result(contract_graph)
