"""Compute connected components of multiple graphs at once by iterative contraction.

Each iteration splits the sorted edges into batches and finds local component roots in each batch.
Nodes assigned different roots by different batches produce the edges of a much smaller graph.
Roots are chosen by a hash that is reseeded every iteration, so even a long chain shrinks by a
constant factor each time (Bögeholz, Brand and Todor, "In-database connected component analysis").
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlens.primitives.joins import allow_skew_split
from peerlens.primitives.kernels import local_components
from peerlens.sources.scratch import materialise

EDGES_PER_SLICE = 500_000

_NODE_KEY = ["graph", "node"]


def symmetrise_edges(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return the distinct edges in both directions, excluding self-loops."""
    reversed_edge = F.struct(
        F.col(dst_col).alias(src_col), F.col(src_col).alias(dst_col)
    )
    other_cols = [name for name in edges_df.columns if name not in (src_col, dst_col)]
    non_loop_df = edges_df.where(F.col(src_col) != F.col(dst_col))
    return non_loop_df.select(
        *other_cols, F.inline(F.array(F.struct(src_col, dst_col), reversed_edge))
    ).distinct()


def _contract_edges(edges_df: DataFrame, seed: int, batch_size: int) -> DataFrame:
    """Find each node's ``root`` per batch and choose one of those roots as its ``parent``."""
    sort_cols = [*_NODE_KEY, "neighbour"]
    priorities = {
        f"{endpoint}_priority": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("node", "neighbour")
    }
    roots_df = (
        edges_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(priorities)
        .mapInPandas(
            partial(local_components, max_edges=batch_size),
            "graph string, node string, root string, is_home boolean",
        )
    )
    # A node has at most one row per batch.
    parent = F.max(F.struct("is_home", "root")).over(Window.partitionBy(*_NODE_KEY))[
        "root"
    ]
    return materialise(roots_df.withColumn("parent", parent), "components")


def connected_components(
    edges_df: DataFrame, batch_size: int = EDGES_PER_SLICE
) -> DataFrame:
    """Label the nodes of ``(graph, node, neighbour)`` edges with a ``component``.

    All three columns must be non-null strings. The label is one of the component's nodes.
    """
    label_stack = []
    while True:
        roots_df = _contract_edges(edges_df, len(label_stack), batch_size)
        label_stack.append(
            roots_df.select(*_NODE_KEY, F.col("parent").alias("component")).distinct()
        )
        unmerged_df = roots_df.where(F.col("root") != F.col("parent"))
        if unmerged_df.isEmpty():
            break
        root_edges_df = unmerged_df.select("graph", "root", "parent").toDF(
            *_NODE_KEY, "neighbour"
        )
        edges_df = symmetrise_edges(root_edges_df, "node", "neighbour")

    labels_df = label_stack.pop()
    for prev_labels_df in reversed(label_stack):
        mapping_df = allow_skew_split(
            labels_df.toDF("graph", "component", "merged_into")
        )
        labels_df = prev_labels_df.join(
            mapping_df, ["graph", "component"], "left"
        ).select(*_NODE_KEY, F.coalesce("merged_into", "component").alias("component"))
    return labels_df
