"""Detect licence text anywhere in a document using the Dice coefficient of word bigrams.

A passage of ``a`` bigrams that shares ``s`` with a template of ``b`` scores ``2s / (a + b)``.
Reaching a threshold ``t`` requires ``b * t / (2 - t) <= s <= a <= b * (2 - t) / t``. These size
bounds prune nearly all templates for a text, and nearly all passages for each remaining template.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.llm.batches import map_partition_rows
from peerlens.llm.corpus import texts
from peerlens.llm.licence_templates import CATEGORIES, Template, standard_templates

Bigram = tuple[str, str]

_WORD_PATTERN = re.compile(r"[^\W_]+")

# Spellings that licence texts use interchangeably.
_SPELLINGS = {
    "licenc": "licens",
    "https": "http",
    "authoris": "authoriz",
    "organis": "organiz",
}

_ROUNDING_TOLERANCE = 1e-9

_MATCHES_SCHEMA = "array<struct<licence: string, category: string, dice: double, start: long, end: long>>"


def normalised_words(text: str) -> list[str]:
    """Split text into lowercase alphanumeric tokens with normalised spelling."""
    normalised = " ".join(_WORD_PATTERN.findall(text)).lower()
    for variant, canonical in _SPELLINGS.items():
        normalised = normalised.replace(variant, canonical)
    return normalised.split(" ") if normalised else []


class _Passage(NamedTuple):
    """A match over words ``first`` to ``last``. ``merit`` is shared minus unmatched bigrams."""

    merit: int
    dice: float
    first: int
    last: int
    template: int


class LicenceMatcher:
    """Matches text against licence templates using an inverted index of their bigrams."""

    def __init__(self, templates: Sequence[Template], min_dice: float) -> None:
        if not 0 < min_dice <= 1:
            raise ValueError("min_dice must be above 0 and at most 1")
        self.templates = list(templates)
        self.min_dice = min_dice
        self.least_ratio = min_dice / (2 - min_dice) - _ROUNDING_TOLERANCE
        self.bigrams = [Counter(pairwise(normalised_words(t.text))) for t in templates]
        self.sizes = [counts.total() for counts in self.bigrams]
        self.holders: dict[Bigram, list[int]] = {}
        for template_id, counts in enumerate(self.bigrams):
            for bigram in counts:
                self.holders.setdefault(bigram, []).append(template_id)

    def _passages(
        self, template_id: int, hits: list[tuple[int, Bigram]]
    ) -> Iterator[_Passage]:
        """Yield passages that meet the threshold. Optimal passages start and end on a bigram hit."""
        template_counts = self.bigrams[template_id]
        template_size = self.sizes[template_id]
        for i, (first, _) in enumerate(hits):
            passage_counts, overlap = Counter(), 0
            for j in range(i, len(hits)):
                position, bigram = hits[j]
                length = position - first + 1
                if length * self.least_ratio > template_size:
                    break
                passage_counts[bigram] += 1
                if passage_counts[bigram] <= template_counts[bigram]:
                    overlap += 1
                    dice = 2 * overlap / (length + template_size)
                    if dice >= self.min_dice - _ROUNDING_TOLERANCE:
                        yield _Passage(
                            3 * overlap - length - template_size,
                            dice,
                            first,
                            position + 1,
                            template_id,
                        )

    def find(self, text: str) -> list[tuple[str, str, float, int, int]]:
        """Return ``(licence, category, dice, start, end)`` for the best non-overlapping matches."""
        bigram_positions = defaultdict(list)
        for position, bigram in enumerate(pairwise(normalised_words(text))):
            if bigram in self.holders:
                bigram_positions[bigram].append(position)
        overlaps = Counter()
        for bigram, positions in bigram_positions.items():
            for template_id in self.holders[bigram]:
                overlaps[template_id] += min(
                    len(positions), self.bigrams[template_id][bigram]
                )

        candidates = {}
        for template_id, overlap in overlaps.items():
            if overlap >= self.least_ratio * self.sizes[template_id]:
                template_counts = self.bigrams[template_id]
                hits = [
                    (position, bigram)
                    for bigram in template_counts
                    for position in bigram_positions.get(bigram, ())
                ]
                for passage in self._passages(template_id, sorted(hits)):
                    key = template_id, passage.first
                    candidates[key] = max(passage, candidates.get(key, passage))
        if not candidates:
            return []

        spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        covered, matches = bytearray(len(spans)), []
        ranked = sorted(
            candidates.values(), key=lambda p: (-p.merit, -p.dice, p.first, p.template)
        )
        for _, dice, first, last, template_id in ranked:
            if not any(covered[first : last + 1]):
                covered[first : last + 1] = b"\1" * (last + 1 - first)
                licence, category, _ = self.templates[template_id]
                matches.append(
                    (licence, category, dice, spans[first][0], spans[last][1])
                )
        return sorted(matches, key=lambda match: match[3])


def scan_licences(
    docs: DataFrame, templates: Sequence[Template] | None = None, min_dice: float = 0.85
) -> DataFrame:
    """Find licence ``matches`` in each document's full text, in text order, without a shuffle.

    Each match has a ``licence``, ``category``, ``dice`` coefficient, and ``start`` and exclusive
    ``end`` offsets in code points. The document-level ``licence``, ``category`` and ``dice`` come
    from the most restrictive match, with ties broken by highest ``dice``, then earliest position.
    They are null if nothing matches, as with null or empty text. If templates match equally well,
    the first is used. Duplicate rows are scanned separately, extra columns are ignored, and empty
    input yields no rows.
    """
    matcher = LicenceMatcher(
        standard_templates() if templates is None else templates, min_dice
    )

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, matcher.find(text)) for doc_id, text in rows)

    matches_df = map_partition_rows(
        texts(docs), scan_partition, f"doc_id long, matches {_MATCHES_SCHEMA}"
    )
    ranked = F.transform(
        "matches",
        lambda match: F.struct(
            F.array_position(F.lit(list(CATEGORIES)), match["category"]),
            match["dice"],
            -match["start"],
            match.alias("match"),
        ),
    )
    strictest_match = F.array_max(ranked)["match"]
    summary_cols = (
        strictest_match[name].alias(name) for name in ("licence", "category", "dice")
    )
    return matches_df.select("doc_id", *summary_cols, "matches")
