"""Train a probabilistic suffix tree on a corpus and use it to score texts.

The tree grows with the corpus and is unbounded. Its *trunk*, the contexts that precede at least
``trunk_share`` of all tokens, would cause task skew, so it is broadcast. Including candidates, it
has at most ``2 * max_depth / trunk_share`` states. Its next-word counts stay distributed, sharded
by word. All other contexts are stored with their counts in :mod:`.branches`, sharded by context
hash. The same pruning criterion applies to the trunk and the branches.

During scoring, each block of texts sends the word shards one lookup per distinct *event*, a
(word, trunk state) pair, regardless of the number of shards. It also queries the branches for every
position that may have a longer context, and combines the two responses. A size-bounded broadcast
Bloom filter excludes most other positions; a false positive only costs an extra lookup.

Position records are several times larger than their text, so branch growth and scoring run in a
few passes, each of which releases its shuffle data before the next starts.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peerlens.llm import packets
from peerlens.llm.batches import (
    Batches,
    map_batches,
    factorize_keys,
    find_run_starts,
    iter_text_blocks,
)
from peerlens.llm.branches import (
    BRANCHES_SCHEMA,
    POSITIONS_SCHEMA,
    Branches,
    BranchPartitioner,
)
from peerlens.llm.corpus import texts
from peerlens.llm.suffix_tree import ROOT, Counts, Tokens, Tree
from peerlens.primitives.grouping import union_all
from peerlens.sources.scratch import settle

# Bytes of text that a task processes at a time. A shard covers about twice as much.
BLOCK_BYTES = 6 << 20
MIN_SHARDS = 64

# Limits on the number of passes, and the target number of blocks per pass.
_MAX_GROWTH_PASSES = 2
_MAX_SCORING_PASSES = 4
_BLOCKS_PER_PASS = 6

_BLOOM_BITS_PER_CONTEXT = 12
_MAX_BLOOM_FILTER_BYTES = 32 << 20

# Counts for a hot word are aggregated in multiple rounds, merging this many parts at a time.
_MERGED_PARTS = 256

# Fixed-point unit for log-probabilities, so that sums don't depend on the order of addition.
_LOG_UNIT = -(2.0**-32)

_RECORD_FIELDS = ("word", "state", "value")
_PACKETS_SCHEMA = "route long, word binary, state binary, value binary"
_SENDER_SCHEMA = "block long, doc_ids array<long>, lengths array<long>, uses binary"
_REQUESTS_SCHEMA = f"{POSITIONS_SCHEMA}, token binary, {_SENDER_SCHEMA}"
_TERMS_SCHEMA = "token binary, own binary, inherited binary"
_RESPONSES_SCHEMA = (
    f"route long, {_SENDER_SCHEMA}, word_count binary, log binary, {_TERMS_SCHEMA}"
)
_FORK_REQUESTS_SCHEMA = "route long, block long, word binary, state binary"
_FORK_RESPONSES_SCHEMA = "route long, block long, value binary"
_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score long, score long"


@dataclass(frozen=True)
class WordPartitioner:
    """Hash-partitions words into shards. ``loads`` maps each skewed shard to its token share.

    Skewed shards are salted into several parts. The *route* key is ``part * shards + shard``.
    """

    shards: int
    loads: dict[int, float]

    @classmethod
    def balanced(
        cls, shards: int, words: np.ndarray, shares: np.ndarray
    ) -> WordPartitioner:
        """Build a partitioner that salts the shards skewed by the given frequent words."""
        loads = pd.Series(shares).groupby(cls(shards, {}).shard_of(words)).sum()
        return cls(shards, loads[loads > 2 / shards].to_dict())

    def shard_of(self, words: np.ndarray) -> np.ndarray:
        """Return the shard of each word hash. Sorted hashes map to sorted shards."""
        return ((words >> 32) * np.uint64(self.shards) >> 32).view(np.int64)

    @property
    def parts(self) -> dict[int, int]:
        return {shard: ceil(load * self.shards) for shard, load in self.loads.items()}

    def routes(self, shard: Column) -> Column:
        """Return an array column of all route keys for a shard."""
        parts_map = F.from_json(F.lit(json.dumps(self.parts)), "map<string, long>")
        num_parts = F.coalesce(
            F.try_element_at(parts_map, shard.cast("string")), F.lit(1)
        )
        return F.sequence(shard, num_parts * self.shards - 1, F.lit(self.shards))

    def pack(self, block_id: int, *fields: np.ndarray) -> pa.RecordBatch:
        """Pack a block's records, which must be sorted by word. Parts are chosen round-robin."""
        shards, columns = packets.pack(
            self.shard_of(fields[0]), **dict(zip(_RECORD_FIELDS, fields))
        )
        num_parts = (
            pd.Series(self.parts, dtype=int).reindex(shards, fill_value=1).to_numpy()
        )
        salt = sum(divmod(block_id, 1 << 32))
        return pa.record_batch(
            {"route": salt % num_parts * self.shards + shards, **columns}
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained trunk, plus one packet of trunk counts or branches per non-empty shard."""

    tree: Tree
    sharding: WordPartitioner
    counts: DataFrame
    branching: BranchPartitioner
    branches: DataFrame

    def count_contexts(self) -> int:
        """Return the number of retained contexts, including the empty context."""
        num_branch_contexts = self.branches.agg(F.sum("contexts")).first()[0] or 0
        return len(np.unique(self.tree.retained)) + num_branch_contexts

    @property
    def train_tokens(self) -> int:
        return int(self.tree.totals[ROOT])


def _count_blocks(rows: DataFrame, block_bytes: int) -> int:
    return ceil(
        (rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1) / block_bytes
    )


def _coalesce_to_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the texts coalesced to at most one partition per block, and the block count."""
    rows = texts(docs)
    num_blocks = _count_blocks(rows, block_bytes)
    return rows.coalesce(num_blocks), num_blocks


def _count_passes(blocks: int, max_passes: int) -> int:
    return min(ceil(blocks / _BLOCKS_PER_PASS), max_passes)


def _enumerate_blocks(
    batches: Batches, block_bytes: int
) -> Iterable[tuple[int, pa.Table]]:
    return enumerate(
        iter_text_blocks(batches, block_bytes), TaskContext.get().partitionId() << 32
    )


def _map_with_tree(
    rows: DataFrame, tree: Tree, step: Callable[[Batches, Tree], Batches], schema: str
) -> DataFrame:
    """Broadcast the tree and apply ``step`` per partition, filling missing columns with nulls."""
    broadcast_tree = rows.sparkSession.sparkContext.broadcast(asdict(tree))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_step(batches: Batches) -> Batches:
        for batch in step(batches, Tree(**broadcast_tree.value)):
            nulls = {
                field.name: pa.nulls(len(batch), field.type) for field in arrow_schema
            }
            yield pa.record_batch(
                nulls | dict(zip(batch.column_names, batch.columns)), arrow_schema
            )

    return map_batches(rows, apply_step, schema)


def _sort_for_determinism(rows: DataFrame) -> DataFrame:
    """Sort within partitions so that a retried task produces the same blocks."""
    return rows.sortWithinPartitions("doc_id", "text")


def _find_trunk_candidates(
    rows: DataFrame,
    max_depth: int,
    trunk_share: float,
    min_count: int,
    block_bytes: int,
) -> tuple[Tree, np.ndarray]:
    """Return a tree of all candidate trunk contexts, and lower bounds on their counts.

    Each block emits only the contexts that reach half the required share locally. The omitted
    occurrences total at most half the required count, so no frequent context is missed.
    """

    def emit_frequent_contexts(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches, block_bytes):
            levels = Tokens(block["text"]).common_contexts(max_depth, trunk_share / 2)
            yield from map(pa.record_batch, levels)

    block_counts = map_batches(
        rows,
        emit_frequent_contexts,
        "context long, parent long, depth long, count long",
    )
    totals = block_counts.groupBy("context", "parent", "depth").agg(
        F.sum("count").alias("count")
    )
    totals = settle(totals, "contexts")
    num_tokens = totals.agg(F.max("count")).first()[0] or 0
    threshold = max(min_count, trunk_share * num_tokens) - trunk_share / 2 * num_tokens
    candidates = totals.where(
        (F.col("depth") > 0) & (F.col("count") >= threshold)
    ).toArrow()
    # Give frequent states small IDs, which encode to the fewest bytes in a packet.
    sort_keys = [
        ("count", "descending"),
        ("depth", "ascending"),
        ("context", "ascending"),
    ]
    candidates = candidates.sort_by(sort_keys)
    contexts, parents, depths, counts = (
        np.append(root_value, column.to_numpy())
        for root_value, column in zip((0, 0, 0, num_tokens), candidates)
    )
    parents = pd.Index(contexts).get_indexer(parents)
    return (
        Tree(contexts.view(np.uint64), parents, depths, np.arange(len(contexts))),
        counts,
    )


def _count_next_words(
    rows: DataFrame, tree: Tree, sharding: WordPartitioner, block_bytes: int
) -> DataFrame:
    """Count the words that follow each state, assigning each position to its longest state only."""

    def count_per_block(batches: Batches, tree: Tree) -> Batches:
        for block_id, block in _enumerate_blocks(batches, block_bytes):
            tokens = Tokens(block["text"])
            words, codes = tokens.vocabulary()
            events = codes * len(tree) + tree.states_of(tokens)
            counts = Counts(tree, words, *np.unique(events, return_counts=True))
            yield sharding.pack(block_id, *counts.records())

    def merge_counts(batches: Batches, tree: Tree) -> Batches:
        for route, chunks in packets.iter_groups(batches, "route", "value"):
            acc = []
            for chunk in chunks:
                records = map(
                    np.concatenate,
                    zip(*acc, packets.unpack(chunk, *_RECORD_FIELDS)[1:]),
                )
                acc = [Counts.add_up(tree, *records).records()]
            yield sharding.pack(0, *acc[0]).set_column(0, "route", pa.array([route]))

    unmerged = _map_with_tree(
        _sort_for_determinism(rows), tree, count_per_block, _PACKETS_SCHEMA
    )
    merged = []
    shard, parts = F.col("route") % sharding.shards, sharding.parts
    while True:
        partitioned = unmerged.repartition("route").sortWithinPartitions("route")
        counts = settle(
            _map_with_tree(partitioned, tree, merge_counts, _PACKETS_SCHEMA),
            "followers",
        )
        salted_shards = [
            shard_id for shard_id, num_parts in parts.items() if num_parts > 1
        ]
        merged.append(counts.where(~shard.isin(salted_shards)))
        if not salted_shards:
            return union_all(merged)
        part = F.floor(F.col("route") / (sharding.shards * _MERGED_PARTS))
        unmerged = counts.where(shard.isin(salted_shards))
        unmerged = unmerged.withColumn("route", part * sharding.shards + shard)
        parts = {
            shard_id: ceil(num_parts / _MERGED_PARTS)
            for shard_id, num_parts in parts.items()
        }


def _load_shard_counts(packet: pa.RecordBatch, tree: Tree) -> Counts:
    _, words, states, counts = packets.unpack(packet, *_RECORD_FIELDS)
    return Counts.listed(
        tree, words, tree.retained[states], counts
    ).under_all_suffixes()


def _sum_by_state(
    counts: DataFrame,
    tree: Tree,
    metric_fn: Callable[[Counts], np.ndarray],
    num_metrics: int,
) -> np.ndarray:
    """Sum ``num_metrics`` metrics per state across all shards."""
    sum_cols = [f"sum_{i}" for i in range(num_metrics)]

    def sum_partition(batches: Batches, tree: Tree) -> Batches:
        shards = (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        )
        sums = sum(
            (metric_fn(_load_shard_counts(shard, tree)) for shard in shards),
            np.zeros((num_metrics, 1)),
        )
        states = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch([states, *sums[:, states]], names=["state", *sum_cols])

    schema = ", ".join(["state long", *(f"{name} double" for name in sum_cols)])
    states, *sums = (
        _map_with_tree(counts, tree, sum_partition, schema)
        .groupBy("state")
        .sum(*sum_cols)
        .toArrow()
    )
    return np.array(
        [
            np.bincount(states.to_numpy(), column.to_numpy(), len(tree))
            for column in sums
        ]
    )


def _with_block_id(block_id: int, requests: pa.RecordBatch) -> pa.RecordBatch:
    return requests.append_column("block", pa.array(np.full(len(requests), block_id)))


def _partition_by_route(
    requests: DataFrame, counts: DataFrame, sharding: WordPartitioner
) -> DataFrame:
    """Co-partition requests and shard data by route. Shard data has a null block and sorts first."""
    replicated_counts = counts.withColumn(
        "route", F.explode(sharding.routes(F.col("route")))
    )
    partitioned = requests.unionByName(
        replicated_counts, allowMissingColumns=True
    ).repartition("route")
    return partitioned.sortWithinPartitions("route", F.asc_nulls_first("block"))


def _partition_by_block(responses: DataFrame, sharding: WordPartitioner) -> DataFrame:
    """Partition responses by block, sorting word shard responses into request order."""
    shard = F.col("route") % sharding.shards
    return responses.repartition("block").sortWithinPartitions("block", shard)


def _split_by_origin(chunks: Batches) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split packets into those from word shards and those from branch shards."""
    combined = pa.concat_batches(list(chunks))
    is_branch = combined["route"].to_numpy() < 0
    return combined.filter(~is_branch), combined.filter(is_branch)


def _grow_branches(
    rows: DataFrame,
    tree: Tree,
    branching: BranchPartitioner,
    only: range,
    min_count: int,
    block_bytes: int,
) -> DataFrame:
    """Count next words for each context seen at least ``min_count`` times in the ``only`` shards."""

    def emit_positions(batches: Batches, tree: Tree) -> Batches:
        for block in iter_text_blocks(batches, block_bytes):
            tokens = Tokens(block["text"])
            yield from branching.pack(
                tokens, tree, tree.forks[tree.states_of(tokens)], only=only
            )

    def grow_shards(batches: Batches, tree: Tree) -> Batches:
        for route, chunks in packets.iter_groups(batches, "route", "state"):
            positions = branching.unpack(pa.concat_batches(list(chunks)), tree)
            if branches := Branches.grow(positions, min_count):
                yield branches.pack(route)

    positions_df = _map_with_tree(
        rows, tree, emit_positions, POSITIONS_SCHEMA
    ).repartition("route")
    branches_df = _map_with_tree(
        positions_df.sortWithinPartitions("route"), tree, grow_shards, BRANCHES_SCHEMA
    )
    return settle(branches_df, "grown-branches")


def _prune_branches(
    branches: DataFrame,
    tree: Tree,
    counts: DataFrame,
    sharding: WordPartitioner,
    min_divergence: float,
) -> DataFrame:
    """Prune branches by divergence. Each shard acts as a block to request its fork probabilities."""

    def build_requests(batches: Batches, tree: Tree) -> Batches:
        for route, (packet,) in packets.iter_groups(batches, "route", "state"):
            requests = Branches.unpack(packet).questions(tree)
            yield _with_block_id(route, sharding.pack(-route, *requests))

    def handle_requests(batches: Batches, tree: Tree) -> Batches:
        for _, chunks in packets.iter_groups(batches, "route", "state"):
            for requests, shard in _pair_requests_with_shard(
                chunks, partial(_load_shard_counts, tree=tree)
            ):
                row_indices, words, states = packets.unpack(requests, "word", "state")
                leave_one_out_probs = shard.probability(
                    shard.events_of(words, states), 1
                )
                values = packets.encode_column(
                    leave_one_out_probs.view(np.uint64), find_run_starts(row_indices)
                )
                yield requests.select(["route", "block"]).append_column("value", values)

    def prune_shards(batches: Batches, tree: Tree) -> Batches:
        for route, chunks in packets.iter_groups(batches, "block", "value"):
            responses, packet = _split_by_origin(chunks)
            leave_one_out_probs = packets.decode_column(responses["value"])[0].view(
                np.float64
            )
            if retained := Branches.unpack(packet).tested(
                tree, leave_one_out_probs, min_divergence
            ):
                yield retained.pack(route)

    requests = _map_with_tree(branches, tree, build_requests, _FORK_REQUESTS_SCHEMA)
    responses = _map_with_tree(
        _partition_by_route(requests, counts, sharding),
        tree,
        handle_requests,
        _FORK_RESPONSES_SCHEMA,
    )
    combined = responses.unionByName(
        branches.withColumn("block", F.col("route")), allowMissingColumns=True
    )
    return settle(
        _map_with_tree(
            _partition_by_block(combined, sharding), tree, prune_shards, BRANCHES_SCHEMA
        ),
        "branches",
    )


def _has_branches(branches: DataFrame, tree: Tree) -> np.ndarray:
    """Return a boolean mask of the trunk states that at least one branch forks from."""

    def emit_forks(batches: Batches) -> Batches:
        for batch in batches:
            forks = np.unique(packets.decode_column(batch["fork"])[0])
            yield pa.record_batch({"fork": forks.view(np.int64)})

    forks = (
        map_batches(branches.select("fork"), emit_forks, "fork long")
        .distinct()
        .toArrow()
    )
    return np.bincount(forks["fork"].to_numpy(), minlength=len(tree)) > 0


def _build_bloom_filter(branches: DataFrame, shards: int) -> np.ndarray:
    """Build the Bloom filter for :attr:`Tree.sieve`. The size cap only adds false positives."""
    num_contexts = branches.agg(F.sum("contexts")).first()[0] or 1
    bytes_per_shard = ceil(
        min(num_contexts * _BLOOM_BITS_PER_CONTEXT / 8, _MAX_BLOOM_FILTER_BYTES)
        / shards
    )

    def build_shard_filters(batches: Batches) -> Batches:
        for route, (packet,) in packets.iter_groups(batches, "route", "context"):
            yield pa.record_batch(
                {
                    "route": [route],
                    "bits": [Branches.sieve_row(packet, bytes_per_shard)],
                }
            )

    bloom_filter = np.zeros((shards, bytes_per_shard), np.uint8)
    shard_filters = map_batches(
        branches.select("route", "context"),
        build_shard_filters,
        "route long, bits binary",
    )
    for route, bits in shard_filters.collect():
        bloom_filter[-1 - route] = np.frombuffer(bits, np.uint8)
    return bloom_filter


def train_model(
    docs: DataFrame,
    max_depth: int = 4,
    trunk_share: float = 1e-5,
    min_count: int = 8,
    min_divergence: float = 0.01,
    block_bytes: int = BLOCK_BYTES,
) -> LanguageModel:
    """Train a language model on every token of every document, including duplicate rows.

    A context of up to ``max_depth`` tokens is retained if it occurs at least ``min_count`` times and
    its next-word distribution diverges from its parent's by at least ``min_divergence`` bits. The
    suffixes of a retained context are also retained. ``trunk_share`` controls which contexts are
    broadcast, and ``block_bytes`` bounds task memory. Neither affects the resulting model.
    """
    rows, num_blocks = _coalesce_to_blocks(docs, block_bytes)
    # The leave-one-out test requires at least two occurrences.
    min_count = max(min_count, 2)
    tree, context_counts = _find_trunk_candidates(
        rows, max_depth, trunk_share, min_count, block_bytes
    )
    # A single-word context has the same hash as its word.
    words = tree.contexts[tree.depths == 1]
    shares = context_counts[tree.depths == 1] / max(context_counts[ROOT], 1)
    sharding = WordPartitioner.balanced(max(MIN_SHARDS, num_blocks // 2), words, shares)
    counts = _count_next_words(rows, tree, sharding, block_bytes)

    tree = tree.with_statistics(_sum_by_state(counts, tree, Counts.summary, 4))
    [divergence] = _sum_by_state(counts, tree, Counts.divergence, 1)
    in_trunk = tree.totals >= max(min_count, trunk_share * tree.totals[ROOT])
    tree = replace(tree, forks=tree.longest_retained(in_trunk))

    branching = BranchPartitioner(max(MIN_SHARDS, num_blocks), max_depth)
    num_passes = _count_passes(num_blocks, _MAX_GROWTH_PASSES)
    shard_ranges = pairwise(
        branching.shards * i // num_passes for i in range(num_passes + 1)
    )
    unpruned = union_all(
        _grow_branches(rows, tree, branching, range(*bounds), min_count, block_bytes)
        for bounds in shard_ranges
    )
    branches = _prune_branches(unpruned, tree, counts, sharding, min_divergence)
    is_retained = in_trunk & (divergence >= min_divergence) | _has_branches(
        branches, tree
    )
    tree = replace(tree, retained=tree.longest_retained(is_retained))
    bloom_filter = _build_bloom_filter(branches, branching.shards)
    return LanguageModel(
        replace(tree, sieve=bloom_filter), sharding, counts, branching, branches
    )


def _build_block_requests(
    block_id: int,
    block: pa.Table,
    tree: Tree,
    sharding: WordPartitioner,
    branching: BranchPartitioner,
) -> Batches:
    """Yield a block's request packets for the word shards, then for the branch shards.

    Word shard requests contain the block's distinct events; ``uses`` maps each token to its event.
    """
    tokens = Tokens(block["text"])
    forks = tree.forks[tree.states_of(tokens)]
    words, codes = tokens.vocabulary()
    events, event_indices = factorize_keys(
        codes * len(tree) + tree.retained.take(forks)
    )
    codes = events // len(tree)
    requests = sharding.pack(block_id, words.take(codes), events - codes * len(tree))
    metadata = pa.record_batch(
        {
            "doc_ids": _to_single_list_array(block["doc_id"]),
            "lengths": _to_single_list_array(pa.chunked_array([tokens.lengths])),
            "uses": packets.encode_column(
                event_indices.view(np.uint64), np.zeros(1, int)
            ),
        }
    )
    # Only one packet per block carries the metadata needed to aggregate the responses.
    null_mask = np.arange(len(requests)) != len(tokens) % len(requests)
    metadata = metadata.take(pa.array(np.zeros(len(requests), int), mask=null_mask))
    columns = [*requests.columns, np.full(len(requests), block_id), *metadata.columns]
    yield pa.record_batch(
        columns, names=[*requests.column_names, "block", *metadata.column_names]
    )
    # A pruned fork has no branches.
    for requests in branching.pack(tokens, tree, forks, tree.retained[forks] == forks):
        yield _with_block_id(block_id, requests)


def _to_single_list_array(values: pa.ChunkedArray) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values.combine_chunks())


def _generate_requests(
    batches: Batches,
    tree: Tree,
    sharding: WordPartitioner,
    branching: BranchPartitioner,
    block_bytes: int,
) -> Batches:
    for block_id, block in _enumerate_blocks(batches, block_bytes):
        yield from _build_block_requests(block_id, block, tree, sharding, branching)


def _to_log_units(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) / _LOG_UNIT).astype(np.uint64)


def _encode_terms(terms: np.ndarray) -> np.ndarray:
    """Encode values in [0, 1] as their fixed-point logarithm plus one; zero encodes as zero."""
    return (_to_log_units(np.where(terms > 0, terms, 1).clip(max=1)) + 1) * (terms > 0)


def _decode_terms(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, 10 ** ((codes - 1.0) * _LOG_UNIT), 0)


def _lookup_word_events(requests: pa.RecordBatch, counts: Counts) -> pa.RecordBatch:
    """Look up the word count and log-probability of each event, in request order."""
    row_indices, words, states = packets.unpack(requests, "word", "state")
    root_events = counts.events_of(words, ROOT)
    starts = find_run_starts(row_indices)
    stats = {
        "word_count": counts.count_of(root_events).astype(np.uint64),
        "log": _to_log_units(counts.probability(root_events + states)),
    }
    responses = requests.drop_columns(list(_RECORD_FIELDS))
    for name, values in stats.items():
        responses = responses.append_column(name, packets.encode_column(values, starts))
    return responses


def _lookup_branch_terms(
    requests: pa.RecordBatch,
    branches: Branches,
    tree: Tree,
    branching: BranchPartitioner,
) -> Batches:
    """Yield the ``own`` and ``inherited`` probability terms of each token with a branch context."""
    matched, own, inherited = branches.predict(branching.unpack(requests, tree))
    if len(matched):
        row_indices, tokens = packets.unpack(requests, "token")
        terms = {"own": _encode_terms(own), "inherited": _encode_terms(inherited)}
        rows, columns = packets.pack(
            row_indices[matched], token=tokens[matched], **terms
        )
        routing_keys = {name: requests[name].take(rows) for name in ("route", "block")}
        yield pa.record_batch(routing_keys | columns)


def _pair_requests_with_shard(chunks: Batches, load_shard: Callable) -> Iterable[tuple]:
    """Yield each chunk of a route's requests with its loaded shard, or None for an empty shard."""
    shard = None
    for chunk in chunks:
        if not chunk["block"][0].is_valid:
            shard, chunk = load_shard(chunk[:1]), chunk[1:]
        if len(chunk):
            yield chunk, shard


def _handle_route_requests(
    batches: Batches, tree: Tree, branching: BranchPartitioner
) -> Batches:
    empty_counts = Counts(
        tree, np.zeros(1, np.uint64), np.zeros(1, int), np.zeros(1, int)
    )
    for route, chunks in packets.iter_groups(batches, "route", "state"):
        load_shard = (
            Branches.unpack if route < 0 else partial(_load_shard_counts, tree=tree)
        )
        for requests, shard in _pair_requests_with_shard(chunks, load_shard):
            if route >= 0:
                yield _lookup_word_events(requests, shard or empty_counts)
            elif shard:
                yield from _lookup_branch_terms(requests, shard, tree, branching)


def _compute_block_scores(
    word_responses: pa.RecordBatch, branch_responses: pa.RecordBatch, tree: Tree
) -> pa.RecordBatch:
    """Aggregate a block's responses per document. Word responses must be in request order."""
    metadata = word_responses.filter(word_responses["uses"].is_valid())
    doc_ids = metadata["doc_ids"][0].values
    lengths = metadata["lengths"][0].values.to_numpy()
    event_indices = packets.decode_column(metadata["uses"])[0].view(np.int64)
    word_counts, log_probs = (
        packets.decode_column(word_responses[name])[0] for name in ("word_count", "log")
    )
    base_log_probs = _to_log_units(tree.root_probability(word_counts))
    terms = [
        term[event_indices]
        for term in (
            np.ones_like(log_probs),
            word_counts > 0,
            base_log_probs,
            log_probs,
        )
    ]
    if len(branch_responses):
        (_, positions), log_probs = packets.unpack(branch_responses, "token"), terms[-1]
        own, inherited = (
            _decode_terms(packets.decode_column(branch_responses[name])[0])
            for name in ("own", "inherited")
        )
        log_probs[positions] = _to_log_units(
            (own + inherited * 10 ** (log_probs[positions] * _LOG_UNIT)).clip(max=1)
        )
    sums = [
        np.add.reduceat(term.astype(np.int64), np.cumsum(lengths) - lengths)
        for term in terms
    ]
    names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    return pa.record_batch([doc_ids, *sums], names=names)


def _aggregate_block_scores(batches: Batches, tree: Tree) -> Batches:
    for _, chunks in packets.iter_groups(batches, "block", "log"):
        yield _compute_block_scores(*_split_by_origin(chunks), tree)


def _run_scoring_pass(
    rows: DataFrame, model: LanguageModel, block_bytes: int
) -> DataFrame:
    build_requests = partial(
        _generate_requests,
        sharding=model.sharding,
        branching=model.branching,
        block_bytes=block_bytes,
    )
    requests = _map_with_tree(
        _sort_for_determinism(rows), model.tree, build_requests, _REQUESTS_SCHEMA
    )

    tree = replace(model.tree, sieve=None)
    with_branches = requests.unionByName(model.branches, allowMissingColumns=True)
    partitioned = _partition_by_route(with_branches, model.counts, model.sharding)
    responses = _map_with_tree(
        partitioned,
        tree,
        partial(_handle_route_requests, branching=model.branching),
        _RESPONSES_SCHEMA,
    )
    scores = _map_with_tree(
        _partition_by_block(responses, model.sharding),
        tree,
        _aggregate_block_scores,
        _SCORES_SCHEMA,
    )
    return settle(scores, "scores")


def score_texts(
    docs: DataFrame, model: LanguageModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Compute the log10 probability of each document's full text as ``score``.

    Each token is predicted from the longest retained suffix of the preceding tokens. ``base_score``
    is the unigram score, and ``n_known`` is how many of the ``n_tokens`` were seen in training. A
    null or blank text consists of only the end token. A model trained on no data scores zero.
    Duplicate rows are scored separately, extra columns are ignored, and empty input yields no rows.
    """
    rows = texts(docs)
    num_blocks = _count_blocks(rows, block_bytes)
    num_passes = _count_passes(num_blocks, _MAX_SCORING_PASSES)
    pass_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_passes))
    pass_dfs = (
        rows.where(pass_id == i).coalesce(ceil(num_blocks / num_passes))
        for i in range(num_passes)
    )
    scores = union_all(_run_scoring_pass(df, model, block_bytes) for df in pass_dfs)
    log_prob_cols = {
        name: F.col(name) * _LOG_UNIT + 0.0 for name in ("base_score", "score")
    }
    return scores.withColumns(log_prob_cols)
