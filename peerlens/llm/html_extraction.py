"""Extract the main text of web pages using wrapper induction.

The outlines of all pages of a host are aligned by simple tree matching (Yang, "Identifying
syntactic differences between two programs") and merged into one *wrapper* tree. Nodes with
constant text form the host's template, and the others are slots. A page's main text is the content
of the slots in its main region.

Wrappers support partial aggregation, so each task merges its own pages first and only wrappers are
shuffled. A wrapper that exceeds the task's size limit is flushed without pruning. Spark aggregates
node and text counts by host and path, so pruning decisions are based on all pages of a host.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from peerlens.llm.batches import BoundedCache, map_partition_rows
from peerlens.llm.corpus import text_or_empty
from peerlens.llm.page_outline import TEXT, OutlineNode, build_outline
from peerlens.primitives.joins import salted_join, allow_skew_split
from peerlens.sources.scratch import materialise

# A text is constant if the pages containing it outnumber the node's other pages by at least this
# count and this fraction of the node's pages.
MIN_TEMPLATE_PAGES = 3
TEMPLATE_MARGIN = 0.6

# Outside an <article>, a slot with more than this share of its text in links is treated as a menu.
MAX_LINK_SHARE = 0.5

# Minimum share of its parent's non-template text for a child to be selected as the main region.
# The lower threshold applies to subtrees that contain <article> or <main>.
DOMINANT_SHARE = 0.7
DECLARED_SHARE = 0.2

MAX_BROADCAST_BYTES = 16 << 20

# A task flushes a wrapper once its node count exceeds twice that of its largest page plus
# _SPARE_NODES. It flushes all wrappers on reaching the limit on hosts or on processed page nodes.
_SPARE_NODES = 512
_MAX_CACHED_NODES = 1 << 19
_MAX_CACHED_HOSTS = 1024
_MERGED_PARTITIONS = 256

_WRAPPERS_SCHEMA = "host string, wrapper string, pages long"
_COUNTS_SCHEMA = (
    "host string, piece string, path long, digest long, depth int, pages long"
)

# Pairs of aligned children: the index of each, and the alignment of their own children.
Alignment = list[tuple[int, int, "Alignment"]]


def _digest(text: str, seed: int = 0) -> int:
    return xxh64_intdigest(text.encode(), seed) >> 1


@dataclass(slots=True)
class WrapperNode:
    """A node in a wrapper tree. For a leaf, ``texts`` maps each text digest to its page count.

    ``digest`` and ``lead`` are the candidate and margin of a streaming majority vote that guides
    the alignment, until :meth:`settle` replaces them with the exact result.
    """

    label: str
    pages: int
    digest: int
    lead: int
    chars: int
    link_chars: int
    children: list[WrapperNode] = field(default_factory=list)
    texts: dict[int, int] = field(default_factory=dict)

    @classmethod
    def of_page(cls, outline: OutlineNode) -> WrapperNode:
        """Build a wrapper from the outline of a single page."""
        text = "\n".join(outline.blocks)
        children = list(map(cls.of_page, outline.children))
        digest = _digest(text)
        texts = {digest: 1} if outline.label == TEXT else {}
        return cls(
            outline.label, 1, digest, 1, len(text), outline.link_chars, children, texts
        )

    @classmethod
    def from_lists(cls, fields: list) -> WrapperNode:
        return cls(*fields[:6], list(map(cls.from_lists, fields[6])), dict(fields[7:]))

    def as_lists(self) -> list:
        scalars = [
            self.label,
            self.pages,
            self.digest,
            self.lead,
            self.chars,
            self.link_chars,
        ]
        return [
            *scalars,
            [child.as_lists() for child in self.children],
            *self.texts.items(),
        ]

    @property
    def is_constant(self) -> bool:
        return self.lead >= max(MIN_TEMPLATE_PAGES, TEMPLATE_MARGIN * self.pages)

    def nodes(self) -> list[WrapperNode]:
        nodes = [self]
        for node in nodes:
            nodes += node.children
        return nodes

    def paths(self) -> list[tuple[WrapperNode, int, int]]:
        """Return every node with the digest of its label path and its depth."""
        paths = [(self, 0, 0)]
        for node, path, depth in paths:
            paths += [
                (child, _digest(child.label, path), depth + 1)
                for child in node.children
            ]
        return paths

    def keep(self, retained_keys: set[tuple[int, int | None]], path: int = 0) -> None:
        """Prune to the given keys: ``(path, digest)`` for texts and ``(path, None)`` for nodes."""
        self.texts = {
            digest: pages
            for digest, pages in self.texts.items()
            if (path, digest) in retained_keys
        }
        children, self.children = self.children, []
        for child in children:
            if (child_path := _digest(child.label, path), None) in retained_keys:
                child.keep(retained_keys, child_path)
                self.children.append(child)

    def settle(self) -> None:
        """Replace each node's text counts with its most frequent digest and majority margin."""
        for node in self.nodes():
            node.digest = max(sorted(node.texts), key=node.texts.get, default=0)
            node.lead = max(2 * node.texts.get(node.digest, 0) - node.pages, 0)
            node.texts = {}

    def absorb(self, other: WrapperNode, alignment: Alignment) -> None:
        """Merge another wrapper into this one, inserting its unmatched nodes in sibling order."""
        self.pages += other.pages
        self.chars += other.chars
        self.link_chars += other.link_chars
        for digest, pages in other.texts.items():
            self.texts[digest] = self.texts.get(digest, 0) + pages
        self.lead += other.lead if other.digest == self.digest else -other.lead
        if self.lead < 0:
            self.digest, self.lead = other.digest, -self.lead
        merged, self_start, other_start = [], 0, 0
        for i, j, child_alignment in alignment:
            self.children[i].absorb(other.children[j], child_alignment)
            merged += other.children[other_start:j] + self.children[self_start : i + 1]
            self_start, other_start = i + 1, j + 1
        self.children = (
            merged + other.children[other_start:] + self.children[self_start:]
        )


def _match_same_shape(
    first: WrapperNode, second: WrapperNode
) -> tuple[float, Alignment] | None:
    """Match two trees by position, without a search. Return None if their structures differ."""
    if first.label != second.label or len(first.children) != len(second.children):
        return None
    if first.label == TEXT:
        return 1.25 if first.digest == second.digest else 1, []
    score, alignment = 1, []
    for i, pair in enumerate(zip(first.children, second.children)):
        if not (match := _match_same_shape(*pair)):
            return None
        score += match[0]
        alignment.append((i, i, match[1]))
    return score, alignment


def match_trees(first: WrapperNode, second: WrapperNode) -> tuple[float, Alignment]:
    """Return the score and alignment of two trees, using simple tree matching.

    Matches as many nodes as possible while preserving ancestry and sibling order. Identical text
    earns a small bonus, which breaks ties between similar siblings.
    """
    if first.label != second.label:
        return 0, []
    if full_match := _match_same_shape(first, second):
        return full_match
    row = [(0, [])] * (len(second.children) + 1)
    for i, left in enumerate(first.children):
        prev_row, row = row, [(0, [])]
        for j, right in enumerate(second.children):
            best = row[j] if row[j][0] >= prev_row[j + 1][0] else prev_row[j + 1]
            if left.label == right.label:
                score, child_alignment = match_trees(left, right)
                if prev_row[j][0] + score > best[0]:
                    best = prev_row[j][0] + score, [
                        *prev_row[j][1],
                        (i, j, child_alignment),
                    ]
            row.append(best)
    return row[-1][0] + 1, row[-1][1]


def _merge(wrapper: WrapperNode | None, other: WrapperNode) -> WrapperNode:
    if wrapper is None:
        return other
    wrapper.absorb(other, match_trees(wrapper, other)[1])
    return wrapper


def _serialise_wrappers(wrappers: Iterable[tuple[str, WrapperNode]]) -> Iterator[tuple]:
    for host, wrapper in wrappers:
        yield host, json.dumps(wrapper.as_lists(), separators=(",", ":")), wrapper.pages


def _load(wrapper: str) -> WrapperNode:
    return WrapperNode.from_lists(json.loads(wrapper))


def _build_partial_wrappers(rows: Iterator[tuple]) -> Iterator[tuple]:
    wrappers, max_page_size, total_nodes = {}, {}, 0
    for host, html in rows:
        page = WrapperNode.of_page(build_outline(html))
        size = len(page.nodes())
        total_nodes, max_page_size[host] = total_nodes + size, max(
            max_page_size.get(host, 0), size
        )
        wrappers[host] = _merge(wrappers.get(host), page)
        if len(wrappers[host].nodes()) > 2 * max_page_size[host] + _SPARE_NODES:
            yield from _serialise_wrappers([(host, wrappers.pop(host))])
        if len(wrappers) >= _MAX_CACHED_HOSTS or total_nodes >= _MAX_CACHED_NODES:
            yield from _serialise_wrappers(wrappers.items())
            wrappers, max_page_size, total_nodes = {}, {}, 0
    yield from _serialise_wrappers(wrappers.items())


def _count_nodes(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each partial wrapper's page counts per path (null digest) and per text at that path."""
    for host, wrapper_id, wrapper in rows:
        counts = Counter()
        for node, path, depth in _load(wrapper).paths():
            for digest, pages in [(None, node.pages), *node.texts.items()]:
                counts[path, digest, depth] += pages
        yield from ((host, wrapper_id, *key, pages) for key, pages in counts.items())


def _prune_wrappers(rows: Iterator[tuple]) -> Iterator[tuple]:
    for host, wrapper_json, retained_keys in rows:
        wrapper = _load(wrapper_json)
        wrapper.keep({(key["path"], key["digest"]) for key in retained_keys})
        yield from _serialise_wrappers([(host, wrapper)])


def _filter_recurring_nodes(partials: DataFrame) -> DataFrame:
    """Prune infrequent nodes and texts from partial wrappers, based on host-level counts.

    Extraction uses a node only if it occurs in at least half of its parent's pages, and therefore
    in at least ``1 / 2 ** depth`` of the host's. A node seen on a single page adds no information
    beyond that page. A constant text must occur in more than half of its node's pages.
    """
    partials = partials.withColumn("piece", F.md5("wrapper"))
    counts = map_partition_rows(
        partials.select("host", "piece", "wrapper"), _count_nodes, _COUNTS_SCHEMA
    )
    counts = counts.withColumn("node", F.struct("path", "digest"))
    node_totals = counts.groupBy("host", "node", "depth").agg(
        F.sum("pages").alias("pages")
    )
    host_totals = partials.groupBy("host").agg(F.sum("pages").alias("host_pages"))
    exponent = F.col("depth") + F.col("node.digest").isNotNull().cast("int")
    frequent = node_totals.where(F.col("pages") > 1).join(
        allow_skew_split(host_totals), "host"
    )
    frequent = frequent.where(
        F.col("pages") * F.pow(2, exponent) >= F.col("host_pages")
    )
    retained = counts.join(frequent, ["host", "node"], "left_semi")
    retained = retained.groupBy("host", "piece").agg(
        F.collect_set("node").alias("wanted")
    )
    rows = partials.join(retained, ["host", "piece"]).select(
        "host", "wrapper", "wanted"
    )
    return map_partition_rows(rows, _prune_wrappers, _WRAPPERS_SCHEMA)


def _merge_wrappers(rows: Iterator[tuple], is_last: bool) -> Iterator[tuple]:
    for host, host_rows in groupby(rows, itemgetter(0)):
        wrapper = None
        for _, wrapper_json, _ in host_rows:
            wrapper = _merge(wrapper, _load(wrapper_json))
        if is_last:
            wrapper.settle()
        yield from _serialise_wrappers([(host, wrapper)])


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    host = F.regexp_extract(
        F.lower(url), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)", 1
    )
    return F.nullif(host, F.lit(""))


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Learn a JSON ``wrapper`` from all ``pages`` of each ``host``, skipping single-page hosts."""
    rows = pages.select(extract_host("url").alias("host"), "html").dropna()
    wrappers = _filter_recurring_nodes(
        materialise(
            map_partition_rows(rows, _build_partial_wrappers, _WRAPPERS_SCHEMA),
            "wrapper-pieces",
        )
    )
    partition_group = F.floor(F.spark_partition_id() / _MERGED_PARTITIONS)
    for salt, is_last in ((partition_group, False), (F.lit(0), True)):
        repartitioned = (
            wrappers.withColumn("salt", salt).repartition("host", "salt").drop("salt")
        )
        ordered = repartitioned.sortWithinPartitions("host", F.desc("pages"), "wrapper")
        wrappers = map_partition_rows(
            ordered, partial(_merge_wrappers, is_last=is_last), _WRAPPERS_SCHEMA
        )
    return wrappers.where(F.col("pages") > 1)


@dataclass(slots=True)
class _Region:
    """A page subtree with the template removed. ``weight`` is its average non-link text length."""

    part: OutlineNode
    children: list[_Region]
    weight: float
    tags: set[str]

    def blocks(self) -> list[str]:
        return self.part.blocks + [
            block for child in self.children for block in child.blocks()
        ]


def _strip_template(
    node: OutlineNode, slot: WrapperNode, alignment: Alignment, in_article: bool
) -> _Region | None:
    if node.label == TEXT:
        is_menu = not in_article and slot.link_chars > MAX_LINK_SHARE * slot.chars
        weight = (slot.chars - slot.link_chars) / slot.pages
        return None if slot.is_constant or is_menu else _Region(node, [], weight, set())
    # Statistics of infrequent nodes are unreliable, as their pages may be duplicates.
    matches = {
        j: (slot.children[i], child_alignment) for i, j, child_alignment in alignment
    }
    matches = {
        j: match for j, match in matches.items() if 2 * match[0].pages >= slot.pages
    }
    children = []
    for j, child in enumerate(node.children):
        child_slot, child_alignment = matches.get(j) or (_single_page_node(child), [])
        if region := _strip_template(
            child, child_slot, child_alignment, in_article or node.tag == "article"
        ):
            children.append(region)
    if not children and node.tag != "article":
        return None
    tags = {node.tag}.union(*(child.tags for child in children))
    return _Region(node, children, sum(child.weight for child in children), tags)


def _single_page_node(node: OutlineNode) -> WrapperNode:
    return WrapperNode(node.label, 1, 0, 1, sum(map(len, node.blocks)), node.link_chars)


def _find_article_child(region: _Region) -> _Region | None:
    """Return the child that contains the entire article, or None if there is none."""
    containers = [child for child in region.children if child.part.label != TEXT]
    if region.part.tag == "article" or not containers:
        return None
    if semantic_containers := [
        child for child in containers if child.tags & {"article", "main"}
    ]:
        best = max(
            semantic_containers, key=lambda child: ("h1" in child.tags, child.weight)
        )
        if "h1" in best.tags or best.weight >= DECLARED_SHARE * region.weight:
            return best
    best = max(containers, key=lambda child: child.weight)
    if "h1" in region.tags:
        has_full_article = "h1" in best.tags and best.part.tag != "h1"
    else:
        has_unique_label = (
            sum(child.part.label == best.part.label for child in containers) == 1
        )
        has_full_article = has_unique_label and len(containers) == len(region.children)
    return (
        best
        if has_full_article and best.weight >= DOMINANT_SHARE * region.weight
        else None
    )


def extract_main_text(html: str, wrapper: WrapperNode | None = None) -> str:
    """Return the text blocks of a page's article, one per line."""
    page, region = build_outline(html), None
    if wrapper is not None:
        region = _strip_template(
            page, wrapper, match_trees(wrapper, WrapperNode.of_page(page))[1], False
        )
    if region is None or not region.weight:
        # Fall back to single-page extraction: if all of a host's pages are duplicates, their
        # article is misclassified as template text.
        region = _strip_template(page, _single_page_node(page), [], False)
    while region and (article_child := _find_article_child(region)):
        region = article_child
    return "\n".join(region.blocks()) if region else ""


def _extract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
    wrapper_cache = BoundedCache(_load, _MAX_CACHED_HOSTS)
    for page_id, url, html, wrapper in rows:
        yield page_id, url, extract_main_text(html, wrapper and wrapper_cache[wrapper])


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each page's full ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. Null or empty HTML yields empty text. If a page has no host, or
    is its host's only page, extraction uses only its markup and links. Duplicate rows count as
    separate pages. Other input columns are ignored, and empty input yields no rows.

    Pass ``wrappers`` from an earlier :func:`induce_wrappers` call to skip the first pass. Pages are
    shuffled only if the wrappers are too large to broadcast, in which case a salted join spreads
    skewed hosts across tasks.
    """
    if wrappers is None:
        wrappers = materialise(induce_wrappers(pages), "wrappers")
    wrappers = wrappers.select("host", "wrapper")
    rows = pages.select(
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html"),
        extract_host("url").alias("host"),
    )
    size_bytes = wrappers.agg(
        F.sum(F.octet_length("host") + F.octet_length("wrapper"))
    ).first()[0]
    if (size_bytes or 0) <= MAX_BROADCAST_BYTES:
        rows = rows.join(F.broadcast(wrappers), "host", "left")
    else:
        rows = salted_join(rows, wrappers, ["host"], "left")
    rows = rows.select("page_id", "url", "html", "wrapper")
    return map_partition_rows(
        rows, _extract_partition, "page_id long, url string, text string"
    )
