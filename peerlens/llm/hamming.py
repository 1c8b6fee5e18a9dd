"""Similarity search for 64-bit fingerprints within a given Hamming distance of each other.

The bits are split into groups, each with its own threshold. By the general pigeonhole principle, if
``sum(threshold + 1)`` exceeds the distance, any matching pair is within the threshold in at least
one group. A threshold of -1 skips its group. Thresholds are allocated per fingerprint to minimize
the estimated number of candidates, and no valid allocation misses a match. See Qin et al.,
"GPH: Similarity Search in Hamming Space".
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.llm.batches import Batches, find_run_starts
from peerlens.primitives.joins import broadcast_if_small
from peerlens.primitives.kernels import min_connected_node
from peerlens.sources.scratch import materialise

FINGERPRINT_BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50

# Buckets with more index rows or probe rows than this are split into tiles across tasks.
TILE_ROWS = 1024

_HISTOGRAM_BITS = 11
_CHUNK_SIZE = 1 << 19


def _get_fingerprint_array(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(fingerprints.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def _project_bits(matrix: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Pack the selected bits of each fingerprint into an integer."""
    return matrix[:, bits] @ (1 << np.arange(len(bits)))


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, flips) for flips in range(radius + 1))


def _hamming_ball_masks(width: int, radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``radius`` of ``width`` bits."""
    bits = [1 << bit for bit in range(width)]
    subsets = (
        subset for flips in range(radius + 1) for subset in combinations(bits, flips)
    )
    return np.array([sum(subset) for subset in subsets])


def _chunk_by_weight(weights: np.ndarray) -> list[np.ndarray]:
    """Split indices into contiguous chunks, each with a total weight of about ``_CHUNK_SIZE``."""
    splits = np.flatnonzero(np.diff(np.cumsum(weights) // _CHUNK_SIZE)) + 1
    return np.split(np.arange(len(weights)), splits)


def _sum_bit_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``count_fn`` to each batch's bit matrix and sum the fixed-length results."""
    zero_counts = count_fn(np.zeros((0, FINGERPRINT_BITS), np.uint8)).astype(np.int64)

    def count_partition(batches: Batches) -> Batches:
        counts = sum(
            (
                count_fn(_to_bit_matrix(_get_fingerprint_array(batch)))
                for batch in batches
            ),
            zero_counts,
        )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts[cells].astype(np.int64)})

    partial_counts = fingerprints.mapInArrow(count_partition, "cell long, count long")
    cells, counts = partial_counts.groupBy("cell").sum("count").toArrow().columns
    return np.bincount(cells.to_numpy(), counts.to_numpy(), len(zero_counts))


def choose_group_count(num_fingerprints: int, distance: int) -> int:
    """Return the lowest-cost number of bit groups, assuming uniformly distributed fingerprints.

    Where possible, the count is less than ``distance`` to leave room for threshold allocation.
    """

    def estimate_cost(groups: int) -> float:
        width = FINGERPRINT_BITS // groups
        radii = [(distance + 1 + group) // groups - 1 for group in range(groups)]
        num_probes = sum(_hamming_ball_size(width, radius) for radius in radii)
        return num_probes * (PROBE_COST + num_fingerprints / 2**width)

    return min(range(2, max(distance, 3)), key=estimate_cost)


def group_bits(
    cooccurrence: np.ndarray, num_fingerprints: int, groups: int
) -> list[np.ndarray]:
    """Split the bits into evenly sized groups based on their pairwise co-occurrence counts.

    Each group greedily adds the bit with the lowest conditional entropy given any one member. This
    concentrates skewed buckets in a few groups, which threshold allocation can then avoid.
    """

    def entropy(*counts: np.ndarray) -> np.ndarray:
        probs = np.maximum(counts, 1e-9) / max(num_fingerprints, 1)
        return -(probs * np.log2(probs)).sum(axis=0)

    set_counts = np.diag(cooccurrence)
    only_row = set_counts[:, None] - cooccurrence
    only_column = set_counts[None, :] - cooccurrence
    joint_entropy = entropy(
        cooccurrence,
        only_row,
        only_column,
        num_fingerprints - set_counts[:, None] - only_column,
    )
    marginal_entropy = entropy(set_counts, num_fingerprints - set_counts)
    remaining_bits = list(range(FINGERPRINT_BITS))
    bit_groups = []
    for width in map(len, np.array_split(remaining_bits, groups)):
        members = []
        conditional_entropy = marginal_entropy
        for _ in range(width):
            members.append(
                bit := min(remaining_bits, key=conditional_entropy.__getitem__)
            )
            remaining_bits.remove(bit)
            conditional_entropy = np.minimum(
                conditional_entropy, joint_entropy[bit] - marginal_entropy[bit]
            )
        bit_groups.append(np.array(members))
    return bit_groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds per group and fingerprint using dynamic programming.

    ``costs[group, fingerprint, units]`` is the cost of the threshold ``units - 1``. The units for
    each fingerprint must sum to the largest index of the last axis, which is ``distance + 1``.
    """
    groups, num_fingerprints, steps = costs.shape
    min_costs, backpointers = costs[0], []
    for group_costs in costs[1:]:
        candidate_costs = np.full((num_fingerprints, steps, steps), np.inf)
        for units in range(steps):
            candidate_costs[:, units:, units] = (
                min_costs[:, : steps - units] + group_costs[:, [units]]
            )
        min_costs = candidate_costs.min(axis=2)
        backpointers.append(candidate_costs.argmin(axis=2))
    units = np.zeros((groups, num_fingerprints), int)
    units[0] = steps - 1
    for group in range(groups - 1, 0, -1):
        units[group] = backpointers[group - 1][np.arange(num_fingerprints), units[0]]
        units[0] -= units[group]
    return units - 1


@dataclass(frozen=True)
class SearchPlan:
    """Bit groups and fixed-size lookup tables for estimating candidate counts.

    Each group is split into pieces of a few bits. ``shares[group][piece][value, flips]`` is the
    fraction of all fingerprints whose piece differs from ``value`` in exactly ``flips`` bits.
    """

    distance: int
    fingerprints: int
    pieces: list[list[np.ndarray]]
    shares: list[list[np.ndarray]]

    def _costs(self, matrix: np.ndarray, group: int) -> np.ndarray:
        steps = self.distance + 1
        distance_probs = np.eye(1, steps).repeat(len(matrix), axis=0)
        for bits, fractions in zip(self.pieces[group], self.shares[group]):
            piece_probs = fractions[_project_bits(matrix, bits)]
            convolved = [
                (distance_probs[:, : k + 1] * piece_probs[:, k::-1]).sum(axis=1)
                for k in range(steps)
            ]
            distance_probs = np.column_stack(convolved)
        width = sum(map(len, self.pieces[group]))
        probe_counts = np.array(
            [_hamming_ball_size(width, radius) for radius in range(steps)]
        )
        costs = (
            self.fingerprints * distance_probs.cumsum(axis=1)
            + PROBE_COST * probe_counts
        )
        return np.pad(costs, ((0, 0), (1, 0)))

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the threshold for each group and fingerprint."""
        matrix = _to_bit_matrix(fingerprints)
        costs = [self._costs(matrix, group) for group in range(len(self.pieces))]
        return allocate_thresholds(np.stack(costs))

    def visits(self, batches: Batches) -> Batches:
        """Emit one index row per fingerprint and group, plus probe rows for nearby buckets."""
        for batch in batches:
            fingerprints = _get_fingerprint_array(batch)
            matrix = _to_bit_matrix(fingerprints)
            for group, thresholds in enumerate(self.thresholds(fingerprints)):
                bits = np.concatenate(self.pieces[group])
                index_buckets = _project_bits(matrix, bits) | group << 32
                yield _build_bucket_batch(index_buckets, fingerprints, False)
                for radius in np.unique(thresholds[thresholds >= 0]):
                    query_indices = np.flatnonzero(thresholds == radius)
                    masks = _hamming_ball_masks(len(bits), radius)
                    for chunk in _chunk_by_weight(
                        np.full(len(query_indices), len(masks))
                    ):
                        probe_buckets = (
                            index_buckets[query_indices[chunk], None] ^ masks
                        ).ravel()
                        probes = fingerprints[query_indices[chunk]].repeat(len(masks))
                        yield _build_bucket_batch(probe_buckets, probes, True)


def _build_bucket_batch(
    buckets: np.ndarray, fingerprints: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    columns = [buckets, np.full(len(buckets), is_probe), fingerprints.view(np.int64)]
    return pa.record_batch(columns, names=["bucket", "is_probe", "fingerprint"])


def _shares_by_distance(histogram: np.ndarray, distance: int) -> np.ndarray:
    fractions = np.outer(histogram / max(histogram.sum(), 1), np.eye(1, distance + 1))
    for bit in range(len(histogram).bit_length() - 1):
        fractions[:, 1:] += fractions[np.arange(len(histogram)) ^ 1 << bit, :-1]
    return fractions


def plan_search(
    fingerprints: DataFrame, distance: int, groups: int | None = None
) -> SearchPlan:
    """Build the bit groups and their histograms in two passes over the distinct fingerprints."""
    if (
        not 0 <= distance < FINGERPRINT_BITS
        or not 2 <= (groups or 2) <= FINGERPRINT_BITS
    ):
        raise ValueError(
            f"the distance must be below {FINGERPRINT_BITS}, and there must be 2 to {FINGERPRINT_BITS} groups"
        )
    num_fingerprints = fingerprints.count()
    cooccurrence = _sum_bit_counts(
        fingerprints, lambda matrix: (matrix.T.astype(float) @ matrix).ravel()
    )
    groups = groups or choose_group_count(num_fingerprints, distance)
    bit_groups = group_bits(
        cooccurrence.reshape(FINGERPRINT_BITS, FINGERPRINT_BITS),
        num_fingerprints,
        groups,
    )
    pieces = [
        np.array_split(bits, ceil(len(bits) / _HISTOGRAM_BITS)) for bits in bit_groups
    ]

    def compute_histograms(matrix: np.ndarray) -> np.ndarray:
        values = [_project_bits(matrix, bits) for group in pieces for bits in group]
        return np.ravel(
            [np.bincount(value, minlength=1 << _HISTOGRAM_BITS) for value in values]
        )

    histograms = iter(
        _sum_bit_counts(fingerprints, compute_histograms).reshape(
            -1, 1 << _HISTOGRAM_BITS
        )
    )
    fractions = [
        [
            _shares_by_distance(next(histograms)[: 1 << len(bits)], distance)
            for bits in group
        ]
        for group in pieces
    ]
    return SearchPlan(distance, num_fingerprints, pieces, fractions)


def _tile_skewed_buckets(bucket_rows: DataFrame, tile_rows: int) -> DataFrame:
    """Split skewed buckets into a grid so each (probe row, index row) pair shares one tile."""
    is_probe = F.col("is_probe")
    grid_sizes = bucket_rows.groupBy("bucket").agg(
        F.ceil(F.count_if(is_probe) / tile_rows).alias("rows"),
        F.ceil(F.count_if(~is_probe) / tile_rows).alias("columns"),
    )
    skewed_buckets = materialise(
        grid_sizes.where(F.greatest("rows", "columns") > 1), "crowded-buckets"
    )
    num_rows, num_columns = (F.greatest(name, F.lit(1)) for name in ("rows", "columns"))
    row, column = (
        F.pmod(F.xxhash64("fingerprint"), size) for size in (num_rows, num_columns)
    )
    row_tiles = F.sequence(row * num_columns, (row + 1) * num_columns - 1)
    column_tiles = F.sequence(column, num_rows * num_columns - 1, num_columns)
    tile = F.explode(F.when(is_probe, row_tiles).otherwise(column_tiles))
    return bucket_rows.join(
        broadcast_if_small(skewed_buckets), "bucket", "left"
    ).select("bucket", tile.alias("tile"), "is_probe", "fingerprint")


def _find_tile_starts(table: pa.Table) -> np.ndarray:
    return np.union1d(
        *(find_run_starts(table[name].to_numpy()) for name in ("bucket", "tile"))
    )


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.Table]:
    """Rebatch sorted input so that no tile spans multiple batches."""
    pending = []
    for batch in batches:
        table = pa.concat_tables([*pending, pa.Table.from_batches([batch])])
        last_tile_start = _find_tile_starts(table)[-1]
        pending = [table.slice(last_tile_start)]
        if last_tile_start:
            yield table.slice(0, last_tile_start)
    yield from pending


def _verify_candidates(batches: Batches, distance: int) -> Batches:
    """Compare each tile's probe rows with its index rows, which must come first in the tile."""
    for table in _rebatch_by_tile(batches):
        fingerprints = _get_fingerprint_array(table)
        is_probe = table["is_probe"].to_numpy()
        tile_starts = _find_tile_starts(table)
        probe_indices = np.flatnonzero(is_probe)
        probe_tiles = np.searchsorted(tile_starts, probe_indices, side="right") - 1
        candidate_counts = np.add.reduceat(~is_probe, tile_starts, dtype=int)[
            probe_tiles
        ]
        for chunk in _chunk_by_weight(candidate_counts):
            counts = candidate_counts[chunk]
            offsets = tile_starts[probe_tiles[chunk]] - (np.cumsum(counts) - counts)
            probes = fingerprints[probe_indices[chunk]].repeat(counts)
            candidates = fingerprints[np.arange(counts.sum()) + offsets.repeat(counts)]
            is_match = (np.bitwise_count(probes ^ candidates) <= distance) & (
                probes < candidates
            )
            yield _build_spanning_edges(probes[is_match], candidates[is_match])


def _build_spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the given edges to a forest with the same connected components."""
    nodes, endpoints = np.unique(
        np.concatenate([left, right]).view(np.int64), return_inverse=True
    )
    roots = nodes[min_connected_node(len(nodes), *np.split(endpoints, 2))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "neighbour": roots[nodes != roots]}
    )


def find_connecting_edges(
    fingerprints: DataFrame,
    distance: int,
    groups: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges with the same connected components as the graph of pairs within ``distance``.

    ``fingerprints`` must have unique ``fingerprint`` values and is scanned several times. Each task
    reduces its verified pairs to a forest of ``(node, neighbour)`` edges, which avoids emitting
    every pair in a dense cluster.
    """
    fingerprints = fingerprints.select("fingerprint")
    plan = plan_search(fingerprints, distance, groups)
    bucket_rows = fingerprints.mapInArrow(
        plan.visits, "bucket long, is_probe boolean, fingerprint long"
    )
    tiles = _tile_skewed_buckets(bucket_rows, tile_rows).repartition("bucket", "tile")
    return tiles.sortWithinPartitions(*tiles.columns).mapInArrow(
        partial(_verify_candidates, distance=distance), "node long, neighbour long"
    )
