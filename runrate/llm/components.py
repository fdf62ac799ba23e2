"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from runrate.operators.skew import lookup_join
from runrate.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in ``edges`` (a, b) to the smallest node in its component, as (node, root).

    Root nodes have no output row. The iteration count is logarithmic in the longest path length.
    Each iteration is materialized, and high-degree nodes are spread across tasks to handle skew.
    """
    ordered_edges = edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    high = col("high")
    low = col("low")
    min_neighbour = col("least")
    current_edges = ordered_edges.where(high != low)
    for join_key in cycle(("low", "high")):
        current_edges = materialize(current_edges.distinct())
        unconverged = materialize(_find_unconverged_nodes(current_edges))
        if unconverged.isEmpty():
            return current_edges.select(high.alias("node"), low.alias("root"))
        joined_df = lookup_join(
            current_edges, unconverged.withColumnRenamed("node", join_key), [join_key]
        )
        # Link to the minimum: larger neighbours in large-star ("low"), smaller in small-star ("high").
        relinked_node = (
            high
            if join_key == "low"
            else when(min_neighbour < low, low).otherwise(high)
        )
        current_edges = joined_df.select(
            relinked_node.alias("high"), coalesce(min_neighbour, low).alias("low")
        )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that are neither roots nor leaves, each with its smallest neighbour."""
    symmetric_edges = (
        edges.select("high", "low")
        .union(edges.select("low", "high"))
        .toDF("node", "neighbour")
    )
    return (
        symmetric_edges.groupBy("node")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
        .where("least < node AND degree > 1")
        .select("node", "least")
    )
