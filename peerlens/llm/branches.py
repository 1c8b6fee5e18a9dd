"""Hash-partitioned storage for the suffix tree contexts that are not in the trunk.

A position's *fork* is its longest context in the trunk. Extending the fork by one word gives the
head of a *branch*, the subtree of all contexts with that head as a suffix. Heads are infrequent
(otherwise they would be in the trunk), so each branch is counted, pruned and queried entirely
within the shard of its head.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from peerlens.llm import packets
from peerlens.llm.batches import factorize_keys, find_run_starts
from peerlens.llm.suffix_tree import ROOT, Counts, Tokens, Tree, extend_contexts

_FIELDS = ("word", "state", "value", "context", "parent", "depth", "fork")

POSITIONS_SCHEMA = "route long, word binary, state binary, older binary"
BRANCHES_SCHEMA = ", ".join(
    ["route long", "contexts long", *(f"{name} binary" for name in _FIELDS)]
)


def _bloom_filter_bits(contexts: np.ndarray, num_bytes: int) -> np.ndarray:
    """Return each context's bit index in a Bloom filter of ``num_bytes`` bytes."""
    return ((extend_contexts(contexts, 0) >> 32) * np.uint64(8 * num_bytes) >> 32).view(
        np.int64
    )


def _probe_bloom_filter(
    filters: np.ndarray, shards: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Return the indices of the contexts that match their shard's Bloom filter."""
    bits = _bloom_filter_bits(contexts, filters.shape[1])
    filter_bytes = filters.take(
        shards.astype(np.int64) * filters.shape[1] + (bits >> 3)
    )
    return np.flatnonzero((filter_bytes >> (bits.astype(np.uint8) & 7) & 1).view(bool))


@dataclass(frozen=True)
class BranchPartitioner:
    """Partitions positions into shards by branch, using ``-1 - shard`` as the routing key."""

    shards: int
    max_depth: int

    def pack(
        self,
        tokens: Tokens,
        trunk: Tree,
        forks: np.ndarray,
        mask: np.ndarray | bool = True,
        only: range | None = None,
    ) -> Iterator[pa.RecordBatch]:
        """Serialize, by shard, the positions in ``mask`` whose context extends past their fork.

        ``only`` restricts the output to a range of shards. If the trunk has a Bloom filter, each
        position includes only the context words that could match a branch.
        """
        depths = trunk.depths.astype(np.int32).take(forks)
        lengths = np.minimum(tokens.places + 1, self.max_depth) - depths
        indices = np.flatnonzero(mask & (lengths > 0))
        starts = indices - depths.take(indices) - 1
        heads = extend_contexts(
            trunk.contexts.take(forks.take(indices)), tokens.hashes.take(starts)
        )
        shards = (heads >> 32) * np.uint64(self.shards) >> 32
        shards, lengths = shards.astype(np.min_scalar_type(self.shards)), lengths.take(
            indices
        )
        if trunk.sieve is not None:
            hits = _probe_bloom_filter(trunk.sieve, shards, heads)
            contexts, max_lengths, lengths = (
                heads[hits],
                lengths,
                np.zeros_like(lengths),
            )
            for depth in range(1, self.max_depth + 1):
                lengths[hits] = depth
                extendable = np.flatnonzero(max_lengths[hits] > depth)
                hits = hits[extendable]
                words = tokens.hashes.take(starts.take(hits) - depth)
                contexts = extend_contexts(contexts[extendable], words)
                extendable = _probe_bloom_filter(trunk.sieve, shards[hits], contexts)
                hits = hits[extendable]
                contexts = contexts[extendable]
        only = range(self.shards) if only is None else only
        selected = np.flatnonzero(
            (lengths > 0) & (shards >= only.start) & (shards < only.stop)
        )
        if not len(selected):
            return
        selected = selected[np.argsort(shards[selected], kind="stable")]
        indices, starts, shards, lengths = (
            arr.take(selected) for arr in (indices, starts, shards, lengths)
        )

        # Encode words in the trunk by state ID, which takes fewer bytes than the hash.
        word_states = trunk.find(tokens.hashes)
        word_ids = np.where(word_states < 0, tokens.hashes, word_states.view(np.uint64))
        states = forks.take(indices) * self.max_depth + lengths - 1
        routes, columns = packets.pack(
            shards, token=indices, word=word_ids.take(indices), state=states
        )
        offsets = np.cumsum(lengths) - lengths
        history = word_ids.take(
            (starts + offsets).repeat(lengths) - np.arange(lengths.sum())
        )
        columns["older"] = packets.encode_column(
            history, offsets[find_run_starts(shards)]
        )
        yield pa.record_batch({"route": -1 - routes.astype(np.int64), **columns})

    def unpack(self, batch: pa.RecordBatch, trunk: Tree) -> Positions:
        words, states, history = (
            packets.decode_column(batch[name])[0] for name in ("word", "state", "older")
        )
        for word_ids in (words, history):
            in_trunk = np.flatnonzero(word_ids < len(trunk))
            word_ids[in_trunk] = trunk.contexts[word_ids.view(np.int64)[in_trunk]]
        forks, extra_lengths = np.divmod(states.view(np.int64), self.max_depth)
        return Positions(
            words, forks, trunk.contexts[forks], extra_lengths + 1, history
        )


@dataclass(frozen=True)
class Positions:
    """Target words, each with its fork and the ``reach`` words before it, most recent first."""

    words: np.ndarray
    forks: np.ndarray
    fork_contexts: np.ndarray
    reach: np.ndarray
    older: np.ndarray

    def __len__(self) -> int:
        return len(self.words)

    @cached_property
    def _offsets(self) -> np.ndarray:
        return np.cumsum(self.reach) - self.reach

    def shortest_states(self, tree: Tree) -> np.ndarray:
        """Return the state of each position's branch head, or -1 if it is not in the tree."""
        return tree.find(extend_contexts(self.fork_contexts, self.older[self._offsets]))

    def lengthen(
        self, indices: np.ndarray, parents: np.ndarray, depth: int
    ) -> tuple[np.ndarray, ...]:
        """Extend contexts like :meth:`Tokens.lengthen`, with ``depth`` relative to the fork."""
        extendable = self.reach[indices] >= depth
        indices = indices[extendable]
        parents = self.fork_contexts[indices] if depth == 1 else parents[extendable]
        return (
            indices,
            parents,
            extend_contexts(parents, self.older[self._offsets[indices] + depth - 1]),
        )


@dataclass(frozen=True)
class Branches:
    """A shard's branches, stored as a single tree whose root represents every branch's fork.

    ``counts`` records each position under its longest state only. ``forks`` is indexed by state.
    """

    counts: Counts
    forks: np.ndarray

    @classmethod
    def grow(cls, positions: Positions, min_count: int) -> Branches | None:
        """Build branches from contexts seen at least ``min_count`` times; return None if empty."""
        indices = np.arange(len(positions))
        contexts = np.zeros(len(positions), np.uint64)
        states = np.full(len(positions), ROOT)
        num_states = 1
        levels = [(contexts[:1], [ROOT], [0], [ROOT])]
        for depth in range(1, positions.reach.max() + 1):
            indices, _, contexts = positions.lengthen(indices, contexts, depth)
            codes, distinct = pd.factorize(contexts)
            is_frequent = np.bincount(codes) >= min_count
            examples = np.empty(len(distinct), int)
            examples[codes] = indices
            examples = examples[is_frequent]
            depths = np.full(len(examples), depth)
            levels.append(
                (
                    distinct[is_frequent],
                    states[examples],
                    depths,
                    positions.forks[examples],
                )
            )
            keep_mask = is_frequent[codes]
            indices = indices[keep_mask]
            contexts = contexts[keep_mask]
            states[indices] = (num_states + np.cumsum(is_frequent) - 1)[
                codes[keep_mask]
            ]
            num_states += len(examples)
        *tree_arrays, forks = map(np.concatenate, zip(*levels))
        tree = Tree(*tree_arrays, np.arange(num_states))
        return cls._counted(
            tree, forks, positions.words, states, np.ones(len(positions), int)
        )

    @classmethod
    def _counted(
        cls,
        tree: Tree,
        forks: np.ndarray,
        words: np.ndarray,
        states: np.ndarray,
        counts: np.ndarray,
    ) -> Branches | None:
        non_root = np.flatnonzero(states != ROOT)
        if not len(non_root):
            return None
        return cls(
            Counts.add_up(tree, words[non_root], states[non_root], counts[non_root]),
            forks,
        )

    @classmethod
    def unpack(cls, packet: pa.RecordBatch) -> Branches:
        _, *records, contexts, parents, depths, forks = packets.unpack(packet, *_FIELDS)
        tree = Tree(contexts.view(np.uint64), parents, depths, np.arange(len(contexts)))
        return cls(Counts.listed(tree, *records), forks)

    @staticmethod
    def sieve_row(packet: pa.RecordBatch, num_bytes: int) -> bytes:
        """Build a Bloom filter of ``num_bytes`` bytes from a serialized shard's contexts."""
        bits = np.zeros(8 * num_bytes, bool)
        bits[
            _bloom_filter_bits(packets.decode_column(packet["context"])[0], num_bytes)
        ] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def pack(self, route: int) -> pa.RecordBatch:
        tree = self.counts.tree
        records = self.counts.records()
        state_arrays = tree.contexts, tree.parents, tree.depths, self.forks
        fields = dict(zip(_FIELDS, (*records, *state_arrays)))
        routes, columns = packets.pack(np.full(len(records[0]), route), **fields)
        return pa.record_batch(
            {"route": routes, "contexts": [len(tree) - 1], **columns}
        )

    @cached_property
    def _complete(self) -> Counts:
        counts = self.counts.under_all_suffixes()
        return replace(counts, tree=counts.tree.with_statistics(counts.summary()))

    def _fork_events(self, trunk: Tree) -> np.ndarray:
        """Map each non-root event to the event for the same word at its fork."""
        word_indices, states = np.divmod(self._complete.events, len(self.forks))
        return (word_indices * len(trunk) + self.forks[states])[states != ROOT]

    def questions(self, trunk: Tree) -> tuple[np.ndarray, np.ndarray]:
        """Return the words and forks to score for the divergence test, sorted by word."""
        events = np.sort(self._fork_events(trunk))
        word_indices, forks = np.divmod(events[find_run_starts(events)], len(trunk))
        return self.counts.words[word_indices], forks

    def tested(
        self, trunk: Tree, fork_probs: np.ndarray, min_divergence: float
    ) -> Branches | None:
        """Prune the branches to the contexts that meet ``min_divergence`` and their suffixes.

        ``fork_probs`` holds the probability of each (word, fork) pair from :meth:`questions`.
        """
        tree = self.counts.tree
        root_probs = np.ones(len(self._complete.events))
        _, query_indices = factorize_keys(self._fork_events(trunk))
        root_probs[self._complete.states != ROOT] = fork_probs[query_indices]
        retained = tree.longest_retained(
            self._complete.divergence(root_probs)[0] >= min_divergence
        )
        old_ids, new_ids = np.unique(retained, return_inverse=True)
        tree_arrays = (
            tree.contexts[old_ids],
            new_ids[tree.parents[old_ids]],
            tree.depths[old_ids],
        )
        words, states, counts = self.counts.records()
        pruned = Tree(*tree_arrays, np.arange(len(old_ids)))
        return self._counted(
            pruned, self.forks[old_ids], words, new_ids[states], counts
        )

    def predict(
        self, positions: Positions
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return indices, local probabilities and backoff weights of positions with a context here.

        The full probability is ``local_prob + backoff_weight * P(word | fork)``.
        """
        states = self.counts.tree.states_of(positions)
        matched = np.flatnonzero(states != ROOT)
        events = self._complete.events_of(positions.words[matched], states[matched])
        events, event_indices = factorize_keys(events)
        local_probs, backoff_weights = self._complete.terms(events)
        return matched, local_probs[event_indices], backoff_weights[event_indices]
