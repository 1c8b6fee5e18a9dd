"""Parse a web page into an outline: a tree of containers with text blocks in the leaves.

Elements that the markup identifies as boilerplate, such as scripts, menus and comments, are
dropped. Consecutive paragraphs are merged into one leaf, as are siblings of the same class, so
that the pages of a site have the same outline regardless of article length.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

TEXT = "#text"

# HTML tags, grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
_CONTAINER_TAGS = set(
    "article center details div dl figure h1 main ol section table td ul".split()
)
_BLOCK_TAGS = set(
    "address blockquote br caption dd dt figcaption h2 h3 h4 h5 h6 hr li p pre summary th tr".split()
)
_PARAGRAPH_CLOSING_TAGS = (
    _CONTAINER_TAGS | _BLOCK_TAGS | {"aside", "footer", "form", "header", "nav"}
) - {"br"}
_SIBLINGS_CLOSED_BY_TAG = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Skip headings and inline elements: their class or id tends to describe content (a code comment).
_BOILERPLATE_CANDIDATE_TAGS = (_CONTAINER_TAGS | {"blockquote", "li", "p", "tr"}) - {
    "h1",
    "main",
}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set("""
    ad ads advert adverts advertisement banner promo sponsor sponsored
    breadcrumb breadcrumbs menu nav navbar navigation pagination
    contentinfo footer header masthead complementary related sidebar widget
    alert consent cookie cookies modal newsletter notice popup share social subscribe
    comment comments replies
    """.split())

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+)>?"""
    r"|<!--.*?(?:-->|\Z)|<[!?][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Deeper elements are flattened into their ancestor to bound recursion. Their text is kept.
_MAX_DEPTH = 128


@dataclass(slots=True)
class _Element:
    tag: str
    names: list[str]
    is_hidden: bool = False
    holds_main_part: bool = False
    chars: int = 0
    children: list[_Element | str] = field(default_factory=list)


@dataclass(slots=True)
class OutlineNode:
    """A container, labelled by tag and class, or a ``TEXT`` leaf with its blocks."""

    label: str
    children: list[OutlineNode] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    link_chars: int = 0

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]


def _build_element(tag: str, raw_attrs: str) -> _Element:
    if not raw_attrs:
        return _Element(tag, [])
    attrs = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return _Element(
        tag, [word.lower() for word in _NAME_WORD_PATTERN.findall(names)], is_hidden
    )


def _close_elements(stack: list[_Element], depth: int) -> None:
    while len(stack) > depth:
        closed = stack.pop()
        stack[-1].chars += closed.chars
        stack[-1].holds_main_part |= closed.holds_main_part or closed.tag in (
            "h1",
            "main",
        )


def _close_implied(stack: list[_Element], tag: str) -> None:
    """Close any open paragraph, list item or table cell that ``tag`` implicitly ends."""
    tags_to_close = _SIBLINGS_CLOSED_BY_TAG.get(tag, ())
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag == "p" or stack[depth].tag in tags_to_close:
            _close_elements(stack, depth)
        elif (
            stack[depth].tag in _PARAGRAPH_CLOSING_TAGS
            or stack[depth].tag in _BOILERPLATE_TAGS
        ):
            return


def _parse(html: str) -> _Element:
    stack, position = [_Element("body", [])], 0
    while True:
        markup = _MARKUP_PATTERN.search(html, position)
        if text := html[position : markup.start() if markup else None]:
            stack[-1].children.append(text)
            stack[-1].chars += len(text.strip())
        if not markup:
            _close_elements(stack, 1)
            return stack[0]
        position, tag = markup.end(), (markup[2] or "").lower()
        if markup[1]:
            depths = (
                depth
                for depth in range(len(stack) - 1, 0, -1)
                if stack[depth].tag == tag
            )
            _close_elements(stack, next(depths, len(stack)))
        elif tag in _RAW_TEXT_TAGS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        elif tag not in ("", "html", "head", "body"):
            if tag in _PARAGRAPH_CLOSING_TAGS:
                _close_implied(stack, tag)
            stack[-1].children.append(element := _build_element(tag, markup[3]))
            is_self_closing = tag in _VOID_TAGS or (
                tag == "svg" and markup[3].endswith("/")
            )
            if not is_self_closing and len(stack) < _MAX_DEPTH:
                stack.append(element)


class _Outliner:
    """Traverses a page's elements once, buffering inline text into blocks."""

    def __init__(self, page_chars: int) -> None:
        self.page_chars = page_chars
        self.running: list[str] = []
        self.link_chars = 0

    def _is_furniture(self, element: _Element, in_article: bool) -> bool:
        hints = _BOILERPLATE_TAGS & {element.tag}
        if element.tag in _BOILERPLATE_CANDIDATE_TAGS:
            hints |= _BOILERPLATE_KEYWORDS.intersection(element.names)
        if in_article:
            # Keep headers inside an article, since they contain its headline.
            hints.discard("header")
        is_major = element.tag == "article" or 2 * element.chars > self.page_chars
        return element.is_hidden or (
            bool(hints) and not (is_major and element.holds_main_part)
        )

    def end_block(self, node: OutlineNode) -> None:
        if block := " ".join("".join(self.running).split()):
            _append_or_merge_child(
                node,
                OutlineNode(
                    TEXT, blocks=[block], link_chars=min(self.link_chars, len(block))
                ),
            )
        self.running, self.link_chars = [], 0

    def fill(
        self, node: OutlineNode, element: _Element, in_article: bool, in_link: bool
    ) -> None:
        for child in element.children:
            if isinstance(child, str):
                self.running.append(unescape(child))
                self.link_chars += in_link * len(child)
                continue
            if is_block := child.tag in _PARAGRAPH_CLOSING_TAGS or child.tag == "br":
                self.end_block(node)
            if self._is_furniture(child, in_article):
                continue
            is_container = child.tag in _CONTAINER_TAGS or (is_block and child.names)
            target = (
                OutlineNode(".".join([child.tag, *child.names]))
                if is_container
                else node
            )
            child_context = (
                in_article or child.tag == "article",
                in_link or child.tag == "a",
            )
            self.fill(target, child, *child_context)
            if is_block:
                self.end_block(target)
            if is_container and (target.children or child.tag == "article"):
                _append_or_merge_child(node, target)


def _append_or_merge_child(parent: OutlineNode, node: OutlineNode) -> None:
    """Append a node, or merge it into the last child if both are text or share a tag and class."""
    last = parent.children[-1] if parent.children else None
    if last and last.label == node.label and (node.label == TEXT or "." in node.label):
        last.blocks += node.blocks
        last.link_chars += node.link_chars
        for child in node.children:
            _append_or_merge_child(last, child)
    else:
        parent.children.append(node)


def build_outline(html: str) -> OutlineNode:
    """Build a page's outline, tolerating malformed HTML. A ``<br>`` element ends a block."""
    body, root = _parse(html), OutlineNode("body")
    outliner = _Outliner(body.chars)
    outliner.fill(root, body, in_article=False, in_link=False)
    outliner.end_block(root)
    return root
