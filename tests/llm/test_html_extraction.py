"""Tests for article extraction and per-host template detection. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peerlens.llm import html_extraction, jobs
from peerlens.llm.html_extraction import (
    WrapperNode,
    extract_articles,
    extract_main_text,
    match_trees,
)
from tests.llm.support import prose, create_table_df
from tests.support import CLUSTER_LIKE_CONF, collect_by_key, session_settings

SLOGAN = "All the invented news that is fit to test, every single day of the week"


def make_article_lines(seed: int) -> list[str]:
    return [f"Headline {seed}", *prose(seed, 60 + seed % 4 * 50).split("\n")]


def make_non_semantic_page(seed: int, slogan: str = SLOGAN) -> str:
    """Build a page whose markup does not distinguish the template from the article."""
    headline, *paragraphs = make_article_lines(seed)
    promo = "<div class='z'>Today only</div>" * (seed % 4 > 0)
    return (
        f"<div class='q'><a href='/'>Home {seed}</a> <a href='/a'>More {seed}</a></div>"
        f"<div class='w'><div class='e'>{slogan}</div>{promo}<h1>{headline}</h1>"
        f"<div class='r'>{''.join(f'<p>{text}' for text in paragraphs)}</div>"
        "<div class='t'>Tell your friends about us.</div></div>"
        f"<div class='y'>Buy item {seed}</div>"
    )


def make_site_pages(seeds, host: str = "news.example.com") -> list[tuple]:
    return [
        (seed, f"https://{host}/{seed}", make_non_semantic_page(seed)) for seed in seeds
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just text < 3 &amp; more", "just text < 3 & more"),
        (
            "<p> a\n\t b<b>c</b> &lt;i&gt; &#233;&#x41;&nbsp;x<br>d<p>e",
            "a bc <i> éA x\nd\ne",
        ),
        (
            "<title>t</title><style>p{}</style><script>a='</p><p>x'</script><!-- <p>c -->ok",
            "ok",
        ),
        (
            "<header>h</header><nav>n</nav><p>a<aside>s</aside><form>f</form><footer>f</footer>",
            "a",
        ),
        (
            "<article><header><h1>T</h1></header><p>a<div id=comments>c</div>b</article>x",
            "T\na\nb",
        ),
        (
            "<article><p>a</p><div class='ad-slot'>buy</div><p hidden>h<p>a</article>",
            "a\na",
        ),
        ("<nav><a>m</a></nav><article></article><footer>f</footer>", ""),
        (
            "<form class='has-sidebar'><h1>T</h1><p>the whole page</p></form>",
            "T\nthe whole page",
        ),
        (
            "<article><ul><li>a<li><a>b</a></ul><table><tr><td>1<td>2<tr><td>3",
            "a\nb\n1\n2\n3",
        ),
        (
            "<article class=tag-menu><h1>T</h1><h2 id=related-work>w</h2></article>long rest",
            "T\nw",
        ),
        (
            "<pre>x <span class='comment'># why</span></pre><article class=comment>c",
            "x # why",
        ),
        ("<P TITLE='a > b'>x</i></P></div>y<img src=z", "x\ny"),
    ],
)
def test_extracts_single_page_using_markup(page, text):
    assert extract_main_text(page) == text


def test_preserves_text_of_deeply_nested_and_long_pages():
    assert extract_main_text("<div>" * 20_000 + "deep" + "</div>" * 20_000) == "deep"
    lines = [f"line {number}" for number in range(30_000)]
    assert extract_main_text("<article><p>" + "<p>".join(lines)) == "\n".join(lines)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/='\" &x", *"div <p> <article> <h1> <!-- <li>".split()])
    )
)
def test_malformed_html_yields_trimmed_blocks(parts):
    text = extract_main_text("".join(parts))
    assert not text or all(
        block and block == block.strip() for block in text.split("\n")
    )


def test_tree_matching_preserves_hierarchy_and_sibling_order():
    def make_tree(label, *children):
        return WrapperNode(label, 1, 0, 1, 0, 0, list(children))

    first = make_tree(
        "a",
        make_tree("b", make_tree("x"), make_tree("y")),
        make_tree("c"),
        make_tree("d", make_tree("z")),
    )
    second = make_tree(
        "a",
        make_tree("c"),
        make_tree("b", make_tree("y")),
        make_tree("e", make_tree("z")),
    )
    assert match_trees(first, second) == (3, [(0, 1, [(1, 0, [])])])


@pytest.mark.parametrize("broadcast_bytes", [html_extraction.MAX_BROADCAST_BYTES, 0])
def test_removes_constant_nodes_as_template(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(html_extraction, "MAX_BROADCAST_BYTES", broadcast_bytes)
    variant_page = (
        30,
        "HTTP://user@News.Example.com:80/30",
        make_non_semantic_page(30, "Another slogan"),
    )
    pages = [
        *make_site_pages(range(30)),
        variant_page,
        *make_site_pages([99], "lone.example.com"),
    ]
    with session_settings(spark, CLUSTER_LIKE_CONF):
        articles = extract_articles(
            create_table_df(spark, pages, "pages").repartition(4)
        )
        texts = collect_by_key(articles, "page_id", "text")
    assert SLOGAN in texts.pop(99)
    assert texts == {seed: "\n".join(make_article_lines(seed)) for seed in range(31)}


def make_page_with_notice(
    seed: int, prefix_html: str = "", notice: str = SLOGAN
) -> tuple:
    """Build a page row with a notice nested in plain divs inside the article."""
    article_html = (
        f"{prefix_html}<h1>Headline {seed}</h1><p>Story {seed}<div><div><div>{notice}"
    )
    return seed, f"//news.example.com/{seed}", f"<article>{article_html}</article>"


def test_detects_template_node_after_large_table(spark):
    cells_by_page = {
        seed: [f"cell {seed} {n}" for n in range(300 + seed % 2)] for seed in range(6)
    }
    pages = [
        make_page_with_notice(n, f"<table><td>{'<td>'.join(cells)}</table>")
        for n, cells in cells_by_page.items()
    ]
    articles = extract_articles(create_table_df(spark, pages, "pages").repartition(2))
    expected = {
        n: "\n".join([*cells, f"Headline {n}", f"Story {n}"])
        for n, cells in cells_by_page.items()
    }
    assert collect_by_key(articles, "page_id", "text") == expected


@pytest.mark.parametrize(("step", "partitions"), [(1, 1), (-1, 1), (1, 5)])
def test_template_detection_uses_all_pages_of_host_with_many_layouts(
    spark, step, partitions
):
    def make_unique_divs(seed):
        class_names = (
            "".join(chr(97 + int(d)) for d in f"{seed:02}{n:03}") for n in range(300)
        )
        return "".join(f"<div class=x{name}>box</div>" for name in class_names)

    pages = [
        make_page_with_notice(seed, make_unique_divs(seed) * (seed < 5))
        for seed in range(12)
    ][::step]
    articles = extract_articles(
        create_table_df(spark, pages, "pages").repartition(partitions)
    )
    expected = {
        n: "box\n" * 300 * (n < 5) + f"Headline {n}\nStory {n}" for n in range(12)
    }
    assert collect_by_key(articles, "page_id", "text") == expected


@pytest.mark.parametrize("step", [1, -1])
@pytest.mark.parametrize(("others", "is_template"), [(4, True), (6, False)])
def test_template_vote_is_exact_regardless_of_page_order(
    spark, step, others, is_template
):
    pages = [
        make_page_with_notice(n, notice=f"Note {n}" if n < others else SLOGAN)
        for n in range(20)
    ]
    articles = extract_articles(
        create_table_df(spark, pages[::step], "pages").coalesce(1)
    )
    assert (
        SLOGAN not in collect_by_key(articles, "page_id", "text")[19]
    ) == is_template


def test_duplicate_articles_are_not_treated_as_template(spark):
    def make_duplicate_pages(host, start_id):
        page = "<article><h1>T</h1><p>same</article>"
        return [(start_id + n, f"//{host}/{n}", page) for n in range(5)]

    unique_pages = [
        (n, f"//b.example/{n}", f"<article><h1>{n}</h1><p>own {n}") for n in range(9)
    ]
    rows = [
        *make_duplicate_pages("a.example", 100),
        *make_duplicate_pages("b.example", 200),
        *unique_pages,
    ]
    pages = create_table_df(spark, rows, "pages")
    texts = collect_by_key(extract_articles(pages), "page_id", "text")
    assert {text for page_id, text in texts.items() if page_id >= 100} == {"T\nsame"}


def test_job_extracts_article_from_every_sample_page(spark, sample_dir):
    expected = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        parts = re.split("<[^>]*>", article_html)
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected[page["page_id"]] = (page["url"], text, len(text))
    result = jobs.page_texts(spark, sample_dir)
    assert collect_by_key(result, "page_id", "url", "text", "n_chars") == expected
