"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tallyhouse.llm.frames import checkpoint_and_cleanup
from tallyhouse.operators.joins import lookup_join


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to its component's minimum, given edges from ``node`` to a smaller ``root``.

    The minimum nodes themselves get no row. Steps use only min aggregations and skew-safe joins,
    so no task has to hold an entire neighbourhood. Each iteration is checkpointed, which also
    truncates the lineage.
    """
    edges_df = checkpoint_and_cleanup(edges_df.distinct())
    while not _has_converged(edges_df):
        edges_df = checkpoint_and_cleanup(
            _small_star(_large_star(edges_df), sized_like=edges_df)
        )
    return edges_df


def _min_root_per_node(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its root's minimum root, if there is one."""
    min_roots_df = _min_root_per_node(edges_df).withColumnRenamed("node", "root")
    joined_df = lookup_join(edges_df, min_roots_df, "root", sized_like=edges_df)
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame, sized_like: DataFrame) -> DataFrame:
    """Connect each node and its other roots to that node's minimum root."""
    joined_df = lookup_join(
        edges_df, _min_root_per_node(edges_df), "node", "inner", sized_like=sized_like
    )
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined_df.select(node.alias("node"), col("least").alias("root")).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Check whether every node has a single root, treating each root as its own root."""
    grouped = edges_df.union(edges_df.select("root", "root")).groupBy("node")
    return (
        grouped.agg((F.min("root") < F.max("root")).alias("torn"))
        .filter("torn")
        .count()
        == 0
    )
