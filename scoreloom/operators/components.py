"""Connected components of a graph stored as an edge list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least

from scoreloom.session import checkpoint


def component_roots(
    input_edges: DataFrame, group_cols: Sequence[str], src_col: str, dst_col: str
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    Each group in ``group_cols`` is a separate graph. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so a chain converges in a
    logarithmic number of iterations and no task has to hold an entire component.
    """
    node, neighbour = col("node"), col("other")

    def link_to_min_neighbour(
        edges: DataFrame, edges_to_relink: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Link each node, and its neighbours in ``edges_to_relink``, to the smallest node in its neighbourhood."""
        min_neighbours = edges.groupBy(*group_cols, "node").agg(
            least(F.min(neighbour), node).alias("smallest")
        )
        relinked_edges = edges_to_relink.join(
            min_neighbours, [*group_cols, "node"]
        ).select(*group_cols, neighbour.alias("node"), col("smallest").alias("other"))
        return min_neighbours.withColumnRenamed("smallest", "other"), relinked_edges

    # Invariant: each edge points from ``node`` to a smaller ``other``.
    edges = input_edges.select(
        *group_cols,
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("other")
    )
    while True:
        edges = checkpoint(edges.filter(node != neighbour).distinct())
        symmetric_edges = edges.union(edges.select(*group_cols, neighbour, node))
        degrees = symmetric_edges.groupBy(*group_cols, "node").agg(
            count_if(neighbour < node).alias("down"), count("*").alias("all")
        )
        if degrees.filter((col("down") > 0) & (col("all") > 1)).isEmpty():
            return edges.withColumnRenamed("other", "root")
        _, large_star_edges = link_to_min_neighbour(
            symmetric_edges, symmetric_edges.filter(neighbour > node)
        )
        large_star_edges = large_star_edges.distinct()
        edges = DataFrame.union(
            *link_to_min_neighbour(large_star_edges, large_star_edges)
        )
