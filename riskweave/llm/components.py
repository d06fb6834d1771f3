"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from riskweave.llm.documents import skew_join
from riskweave.runtime import checkpoint


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its ``component_id``, given edges between ids ``a`` and ``b``.

    The component id is the smallest id in the component, and that root node is omitted from the
    result. The iteration count is logarithmic in the component size, and the edge count never grows.
    """
    edges_df = _distinct_edges(pairs_df.select(greatest("a", "b"), least("a", "b")))
    while True:
        adjacency_df = edges_df.union(edges_df.select("low", "high")).toDF(
            "node", "neighbour"
        )
        unconverged_df = checkpoint(
            adjacency_df.groupBy("node")
            .agg(F.min("neighbour").alias("lowest"), count("*").alias("degree"))
            .filter("lowest < node AND degree > 1")
        )
        if not unconverged_df.count():
            return edges_df.toDF("doc_id", "component_id")
        # Link each node's larger (large-star), then smaller (small-star) neighbours to its minimum.
        joined_df = edges_df.join(unconverged_df, col("low") == col("node"), "left")
        edges_df = _distinct_edges(joined_df.select("high", coalesce("lowest", "low")))
        min_neighbour_df = edges_df.groupBy("high").agg(F.min("low").alias("lowest"))
        source_node = when(col("low") == col("lowest"), col("high")).otherwise(
            col("low")
        )
        edges_df = _distinct_edges(
            skew_join(edges_df, min_neighbour_df, ["high"]).select(
                source_node, "lowest"
            )
        )


def with_components(
    df: DataFrame, components_df: DataFrame, node_col: str = "doc_id"
) -> DataFrame:
    """Add ``component_id`` by joining on ``node_col``. Unmatched nodes default to their own id."""
    roots_df = components_df.select(
        col("doc_id").alias(node_col), col("component_id").alias("root")
    )
    joined_df = df.join(roots_df, node_col, "left")
    return joined_df.withColumn("component_id", coalesce("root", node_col)).drop("root")


def _distinct_edges(pairs_df: DataFrame) -> DataFrame:
    return checkpoint(pairs_df.toDF("high", "low").filter("high > low").distinct())
