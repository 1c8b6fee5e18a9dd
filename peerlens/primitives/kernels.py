"""Three numeric kernels that run on executors, each on a bounded batch of data.

The module is pickled by value, so executors need numpy and pandas but not this package.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def min_connected_node(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in the component of each node ``0 .. num_nodes - 1``."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        edge_roots = np.sort([root[src], root[dst]], axis=0)
        np.minimum.at(root, edge_roots[1], edge_roots[0])
        while (root[root] != root).any():
            root = root[root]
    return root


def _rebatch(
    batches: Iterator[pd.DataFrame], target_rows: int
) -> Iterator[pd.DataFrame]:
    """Concatenate a task's batches into DataFrames of about ``target_rows`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pd.concat(buffer)
            buffer = []
    if buffer:
        yield pd.concat(buffer)


def local_components(
    batches: Iterator[pd.DataFrame], max_edges: int
) -> Iterator[pd.DataFrame]:
    """Find connected components within each batch of edges and yield every node's ``root``.

    The root is the component's lowest-priority node. ``is_home`` marks nodes that have outgoing
    edges in the batch.
    """
    for edges in _rebatch(batches, max_edges):
        endpoints = pd.DataFrame(
            {
                "graph": np.tile(edges["graph"], 2),
                "priority": np.concatenate(
                    [edges["node_priority"], edges["neighbour_priority"]]
                ),
                "node": np.concatenate([edges["node"], edges["neighbour"]]),
            }
        )
        node_ids = endpoints.groupby(list(endpoints.columns)).ngroup().to_numpy()
        _, first_index = np.unique(node_ids, return_index=True)
        nodes = endpoints.iloc[first_index][["graph", "node"]]
        roots = min_connected_node(len(nodes), *np.split(node_ids, 2))
        yield nodes.assign(
            root=nodes["node"].to_numpy()[roots], is_home=first_index < len(edges)
        )


def find_nearest_in_leaf(leaf: pd.DataFrame, k: int) -> pd.DataFrame:
    """Return each query profile's ``k`` nearest neighbours in the leaf, excluding itself."""
    queries = leaf[leaf["asks"]]
    candidates = leaf[leaf["resides"]]
    sq_distances = np.zeros((len(queries), len(candidates)))
    for query_coords, candidate_coords in zip(
        np.stack(queries["profile"]).T, np.stack(candidates["profile"]).T
    ):
        sq_distances += np.subtract.outer(query_coords, candidate_coords) ** 2
    nearest_idx = np.argpartition(sq_distances, min(k, len(candidates) - 1), axis=1)[
        :, : k + 1
    ]
    matches = pd.DataFrame(
        {
            "country_code": np.repeat(
                queries["country_code"].to_numpy(), nearest_idx.shape[1]
            ),
            "similar_code": candidates["country_code"].to_numpy()[nearest_idx.ravel()],
            "distance": np.sqrt(
                np.take_along_axis(sq_distances, nearest_idx, axis=1).ravel()
            ),
        }
    )
    neighbours = matches[matches["country_code"] != matches["similar_code"]]
    return neighbours.sort_values("distance").groupby("country_code").head(k)


def year_effects(overlaps: pd.DataFrame) -> pd.DataFrame:
    """Solve the year fixed-effects normal equations for one indicator's coverage-adjusted means."""
    years = overlaps[overlaps["year"] == overlaps["other_year"]].sort_values("year")
    row_idx, col_idx = np.searchsorted(
        years["year"], overlaps[["year", "other_year"]].to_numpy().T
    )
    adjusted_means = np.nan
    if not min_connected_node(len(years), row_idx, col_idx).any():
        normal_matrix = np.diag(years["member_count"].to_numpy(float))
        normal_matrix[row_idx, col_idx] -= overlaps["weight"]
        rhs = (years["value_total"] - years["mean_total"]).to_numpy()
        # Only differences between years are identifiable, so fix the first year's effect at 0.
        effects = np.append(0.0, np.linalg.solve(normal_matrix[1:, 1:], rhs[1:]))
        weights = years["weight"].to_numpy()
        country_effects = years["weighted_mean_total"].sum() - weights @ effects
        adjusted_means = effects + country_effects / weights.sum()
    return years[["indicator_code", "year", "member_count"]].assign(
        adjusted_mean=adjusted_means
    )
