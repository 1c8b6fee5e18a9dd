"""NumPy kernels for a probabilistic suffix tree, applied to one text batch or one count shard.

A *context* is the last few tokens before a position, and its parent drops the oldest token.
A *state* is the index of a context in the tree; state 0, the root, is the empty context. Words
and contexts are identified by 64-bit hashes. See Ron, Singer and Tishby, "The Power of Amnesia".
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from peerlens.llm.batches import (
    get_bytes_and_offsets,
    find_run_starts,
    sort_pairs_by_key,
)

ROOT = 0

# Hashing is vectorised for words up to this many bytes, in slices that fit the CPU cache.
_SHORT_WORD = 32
_SLICE_SIZE = 1 << 15
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def extend_contexts(parents: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash the contexts formed by prepending each word to its parent context."""
    contexts = parents >> 31
    contexts ^= parents
    contexts *= np.uint64(0x9E3779B97F4A7C15)
    contexts += words
    return contexts


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer with full avalanche."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _hash_words(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash words eight bytes at a time. ``data`` must end with eight bytes of padding."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    seeds = _mix64(np.arange(1, _SHORT_WORD + 2, dtype=np.uint64))
    hashes = seeds.take(sizes, mode="clip")
    active = slice(None)
    for offset in range(0, _SHORT_WORD, 8):
        chunk = uint64_view[starts[active] + offset] & _BYTE_PREFIX_MASKS.take(
            sizes[active] - offset, mode="clip"
        )
        hashes[active] = _mix64(hashes[active] ^ chunk)
        active = np.flatnonzero(sizes > offset + 8)
    buffer = data.data
    spans = zip(starts[active].tolist(), sizes[active].tolist())
    long_words = (buffer[start : start + size] for start, size in spans)
    hashes[active] = np.fromiter(
        map(xxh64_intdigest, long_words), np.uint64, len(active)
    )
    return hashes


class Tokens:
    """A tokenised batch of texts: ASCII-lowercased words, followed by one end token per text.

    The end token is the empty word. It also precedes the first word, where contexts stop.
    """

    def __init__(self, texts: pa.ChunkedArray) -> None:
        lowered = pc.ascii_lower(texts.combine_chunks())
        data, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(lowered, "", " ")
        )
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        padded = np.append(data, np.zeros(8, np.uint8))
        chunks = np.split(
            boundaries, range(2 * _SLICE_SIZE, len(boundaries), 2 * _SLICE_SIZE)
        )
        hashes = [
            _hash_words(padded, chunk[::2], chunk[1::2] - chunk[::2])
            for chunk in chunks
        ]
        word_offsets = np.searchsorted(boundaries, offsets) // 2
        end_hash = _hash_words(padded, *np.zeros((2, 1), int))
        self.hashes = np.insert(np.concatenate(hashes), word_offsets[1:], end_hash)
        self.lengths = np.diff(word_offsets) + 1
        self.places = np.arange(len(self), dtype=np.int32)
        self.places -= self.places[np.cumsum(self.lengths) - self.lengths].repeat(
            self.lengths
        )

    def __len__(self) -> int:
        return len(self.hashes)

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct word hashes and each token's index into them."""
        codes, words = pd.factorize(self.hashes, size_hint=_SLICE_SIZE)
        words, ranks = np.unique(words, return_inverse=True)
        return words, ranks.take(codes)

    def shortest_states(self, tree: Tree) -> np.ndarray:
        """Return the state of each position's one-word context, or -1 if it is not in the tree."""
        return np.roll(tree.find(self.hashes), 1)

    def lengthen(
        self, positions: np.ndarray, parents: np.ndarray, depth: int
    ) -> tuple[np.ndarray, ...]:
        """Extend contexts to ``depth``; return the eligible positions, parents and new contexts."""
        has_context = self.places.take(positions) >= depth - 1
        positions = positions[has_context]
        parents = parents[has_context]
        return (
            positions,
            parents,
            extend_contexts(parents, self.hashes.take(positions - depth)),
        )

    def common_contexts(
        self, max_depth: int, min_support: float
    ) -> Iterator[dict[str, np.ndarray]]:
        """Yield, per depth, contexts with relative frequency above ``min_support`` and their counts."""
        positions = np.arange(len(self))
        distinct = np.zeros(1, np.uint64)
        counts = np.array([len(self)])
        for depth in range(max_depth + 1):
            if depth == 1:
                codes, distinct = pd.factorize(
                    np.roll(self.hashes, 1), size_hint=_SLICE_SIZE
                )
                counts = np.bincount(codes)
            parent_of = np.zeros_like(distinct)
            if depth > 1:
                active = np.flatnonzero((counts > min_support * len(self))[codes])
                positions, parents, contexts = self.lengthen(
                    positions[active], distinct[codes[active]], depth
                )
                codes, distinct = pd.factorize(contexts)
                counts = np.bincount(codes)
                parent_of = np.empty_like(distinct)
                parent_of[codes] = parents
            is_frequent = counts > min_support * len(self)
            yield {
                "context": distinct[is_frequent].view(np.int64),
                "parent": parent_of[is_frequent].view(np.int64),
                "depth": np.full(is_frequent.sum(), depth),
                "count": counts[is_frequent],
            }


@dataclass(frozen=True)
class Tree:
    """A tree as state-indexed arrays, parents before children. Training fills in the statistics."""

    contexts: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    # Each state's longest retained suffix; before pruning, this is the state itself.
    retained: np.ndarray
    totals: np.ndarray | None = None
    followers: np.ndarray | None = None
    discounts: np.ndarray | None = None
    # Each state's longest suffix that is frequent enough for the trunk.
    forks: np.ndarray | None = None
    # One bitmap filter per branch shard. A context whose bit is unset is not in that shard.
    sieve: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.contexts)

    @cached_property
    def _states(self) -> pd.Index:
        return pd.Index(self.contexts)

    def find(self, contexts: np.ndarray) -> np.ndarray:
        """Return the state of each context, or -1 if it is not in the tree."""
        return self._states.get_indexer(contexts)

    def states_of(self, tokens: Tokens) -> np.ndarray:
        """Return the state of the longest matching context at each position."""
        matches = tokens.shortest_states(self)
        states = np.maximum(matches, ROOT)
        positions = np.flatnonzero(matches >= 0)
        contexts = self.contexts[matches[positions]]
        for depth in range(2, self.depths.max() + 1):
            positions, _, contexts = tokens.lengthen(positions, contexts, depth)
            matches = self.find(contexts)
            hits = np.flatnonzero(matches >= 0)
            positions = positions[hits]
            contexts = contexts[hits]
            states[positions] = matches[hits]
        return states

    def with_statistics(self, summary: np.ndarray) -> Tree:
        """Return a copy with smoothing statistics from the :meth:`Counts.summary` of all words."""
        totals, followers, singletons, doubletons = summary
        # The standard absolute discounting estimate, kept strictly between 0 and 1.
        discounts = (singletons + 1) / (singletons + 2 * doubletons + 1.25)
        return replace(self, totals=totals, followers=followers, discounts=discounts)

    def root_probability(self, counts: np.ndarray, left_out: int = 0) -> np.ndarray:
        """Compute unigram probabilities from word counts, with add-one smoothing."""
        return (counts + 1) / (self.totals[ROOT] - left_out + self.followers[ROOT] + 1)

    def longest_retained(self, passed: np.ndarray) -> np.ndarray:
        """Compute ``retained`` after pruning to the ``passed`` states and all their suffixes."""
        is_retained = passed.copy()
        retained = np.full(len(self), ROOT)
        for _ in range(self.depths.max()):
            is_retained[self.parents[is_retained]] = True
        for _ in range(self.depths.max()):
            retained = np.where(
                is_retained, np.arange(len(self)), retained[self.parents]
            )
        return retained


@dataclass(frozen=True)
class Counts:
    """Next-word counts per state. An *event* is encoded as ``word_index * len(tree) + state``."""

    tree: Tree
    words: np.ndarray
    events: np.ndarray
    counts: np.ndarray

    @classmethod
    def add_up(
        cls, tree: Tree, words: np.ndarray, states: np.ndarray, counts: np.ndarray
    ) -> Counts:
        """Sum counts by word and state. Optimised for input where equal words are mostly adjacent."""
        starts = find_run_starts(words)
        distinct, index = np.unique(words[starts], return_inverse=True)
        events = index.repeat(np.diff(starts, append=len(words))) * len(tree) + states
        return cls._summed(tree, distinct, events, counts)

    @classmethod
    def listed(
        cls, tree: Tree, words: np.ndarray, states: np.ndarray, counts: np.ndarray
    ) -> Counts:
        """Build from pre-aggregated records, which must be in the order :meth:`records` returns."""
        is_first = np.append(True, words[1:] != words[:-1])
        events = (np.cumsum(is_first) - 1) * len(tree) + states
        return cls(tree, words.compress(is_first), events, counts)

    @classmethod
    def _summed(
        cls, tree: Tree, words: np.ndarray, events: np.ndarray, counts: np.ndarray
    ) -> Counts:
        events, counts = sort_pairs_by_key(events, counts)
        ends = np.flatnonzero(np.append(events[1:] != events[:-1], True))
        return cls(
            tree,
            words,
            events.take(ends),
            np.diff(np.cumsum(counts).take(ends), prepend=0),
        )

    def _states_in(self, events: np.ndarray) -> np.ndarray:
        # In NumPy, floor division by a scalar is several times faster than modulo.
        return events - events // len(self.tree) * len(self.tree)

    @cached_property
    def states(self) -> np.ndarray:
        return self._states_in(self.events)

    def records(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the words, states and counts in the format :meth:`add_up` accepts."""
        return self.words[self.events // len(self.tree)], self.states, self.counts

    def _shortened(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of non-root events, and those events backed off to their parent states."""
        states = self._states_in(events)
        non_root = np.flatnonzero(states != ROOT)
        return non_root, (events - states + self.tree.parents.take(states)).take(
            non_root
        )

    def under_all_suffixes(self) -> Counts:
        """Roll up counts from each position's longest matching state to all of its suffixes."""
        events, counts = [self.events], [self.counts]
        while len(events[-1]):
            non_root, parent_events = self._shortened(events[-1])
            events.append(parent_events)
            counts.append(counts[-1][non_root])
        return self._summed(
            self.tree, self.words, np.concatenate(events), np.concatenate(counts)
        )

    @cached_property
    def _word_index(self) -> pd.Index:
        return pd.Index(self.words)

    def events_of(self, words: np.ndarray, states: np.ndarray | int) -> np.ndarray:
        """Encode words and states as events; out-of-vocabulary words share one extra index."""
        index = self._word_index.get_indexer(words)
        return np.where(index < 0, len(self.words), index) * len(self.tree) + states

    def count_of(self, events: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.events[:-1], events)
        return self.counts.take(indices) * (self.events.take(indices) == events)

    def probability(
        self,
        events: np.ndarray,
        left_out: int = 0,
        root_probs: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute smoothed probabilities; set ``left_out`` to 1 for leave-one-out estimates.

        The root uses add-one smoothing, unless ``root_probs`` gives its probability for each event.
        Other states use interpolated absolute discounting, which redistributes the discounted mass
        according to the parent's distribution.
        """
        tree, states = self.tree, self._states_in(events)
        counts = self.count_of(events) - left_out
        result = (
            tree.root_probability(counts, left_out)
            if root_probs is None
            else root_probs.copy()
        )
        non_root, parent_events = self._shortened(events)
        if len(non_root):
            states = states[non_root]
            counts = counts[non_root]
            backoff_mass = tree.discounts[states] * (
                tree.followers[states] - left_out * (counts == 0)
            )
            discounted = np.maximum(counts - tree.discounts[states], 0)
            root_probs = None if root_probs is None else root_probs[non_root]
            backoff = backoff_mass * self.probability(
                parent_events, left_out, root_probs
            )
            result[non_root] = (discounted + backoff) / (tree.totals[states] - left_out)
        return result

    def terms(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decompose each :meth:`probability` into a context term and a weight on the root probability."""
        tree = self.tree
        context_terms = np.zeros(len(events))
        backoff_weights = np.ones(len(events))
        active = np.arange(len(events))
        while len(active):
            non_root, parent_events = self._shortened(events)
            active = active[non_root]
            events = events[non_root]
            states = self._states_in(events)
            scale = backoff_weights[active] / tree.totals[states]
            discounts = tree.discounts[states]
            context_terms[active] += scale * np.maximum(
                self.count_of(events) - discounts, 0
            )
            backoff_weights[active] = scale * discounts * tree.followers[states]
            events = parent_events
        return context_terms, backoff_weights

    def summary(self) -> np.ndarray:
        """Count each state's occurrences, distinct next words, and next words seen once and twice."""
        weights = [self.counts, self.counts > 0, self.counts == 1, self.counts == 2]
        return np.array(
            [np.bincount(self.states, weight, len(self.tree)) for weight in weights]
        )

    def divergence(self, root_probs: np.ndarray | None = None) -> np.ndarray:
        """Compute these words' contribution to each state's KL divergence from its parent, in bits.

        Uses leave-one-out estimates, because raw counts would make every rare context look
        informative.
        """
        totals = self.tree.totals[self.states]
        testable = (self.states != ROOT) & (totals > 1)
        events = self.events[testable]
        weights = (self.counts / totals)[testable]
        root_probs = None if root_probs is None else root_probs[testable]
        parent_probs = self.probability(self._shortened(events)[1], 1, root_probs)
        ratios = self.probability(events, 1, root_probs) / parent_probs
        return np.bincount(
            self._states_in(events), weights * np.log2(ratios), len(self.tree)
        )[None]
