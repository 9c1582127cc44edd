"""Tests for article extraction on synthetic pages."""

import re
from html import unescape

import pyarrow.parquet as pq
import pytest

from shoptrail.llm import plans
from shoptrail.llm.kernels.markup import parse_page
from shoptrail.llm.page_differencing import extract_main_text
from tests.comparison import to_multiset
from tests.llm.corpora import (
    LONG_TEXT,
    PAGES_SCHEMA,
    generate_text,
    table,
    with_clashing_columns,
)


def to_html_paragraphs(text: str) -> str:
    return "".join(f"<p>{line}</p>" for line in text.split("\n"))


def make_nonsemantic_page(text: str, section: str = "news") -> str:
    """Build a page with no semantic markup to distinguish boilerplate from the article."""
    return f"<div>Welcome</div><div>In {section}</div>{to_html_paragraphs(text)}<div>Thanks</div>"


def extract_page_texts(spark, pages: list[tuple[str, str]]) -> list[str]:
    pages_df = table(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [row.text for row in sorted(extract_main_text(pages_df).collect())]


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<P> a\n\t<B>b</B>c &amp;&#233;&lt;p&gt; <p>1 < 2<br>d",
            ["a bc &é<p>", "1 < 2", "d"],
        ),
        (
            "<title>t</title><script>x='</p><p>'</script><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        (
            "<header>h</header><nav>n</nav>a<aside>s</aside><form>f</form><footer>f</footer>",
            ["a"],
        ),
        (
            "<p>x<article><header><h1>T</h1></header>a<footer>f</footer></article>",
            ["T", "a"],
        ),
        ("<main>a<div id=comments><article><h1>c</h1></article></div></main>", ["a"]),
        (
            "<p class='top-ad'>x<p>a<span hidden>y</span><p title='a>b' class=loaded>b",
            ["a", "b"],
        ),
        (
            "<div class='has-sidebar'>a<div role=dialog><div>x</div>y</div>b</div>",
            ["a", "b"],
        ),
        (
            "<p><a href=/>Home</a> | <a href=/x>Shop</a></p>See <a href=/y>this</a>",
            ["See this"],
        ),
        ("<ul><li class=promo>x<li>a</ul></div></b>b<svg/>c<a href='cut", ["a", "bc"]),
        (
            "<form><nav>n</nav><div class=sidebar-left><h1>Title</h1>a<form>f",
            ["Title", "a"],
        ),
        ("<div id=header><h1>Site</h1></div>a story", ["a story"]),
        ("<article><h1>T</h1>a<article>a long comment</article></article>", ["T", "a"]),
        ("a<script>never closed", ["a"]),
        ("<div>" * 5_000 + "deep", ["deep"]),
    ],
    ids=range(14),
)
def test_parses_html_into_lines(html, lines):
    assert parse_page(html).lines == lines


def test_extracts_articles_from_sample_pages(spark, sample):
    expected = []
    for page in pq.read_table(f"{sample}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_multiset(
        plans.page_texts(spark, sample).drop("n_shared_lines")
    ) == to_multiset(expected)


def test_removes_boilerplate_across_blocks_sections_and_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    articles = [generate_text(i, 40) for i in range(300)]
    pages = []
    for i, article in enumerate(articles):
        host = (
            "https://Big.example:8443" if i < 200 else f"http://small{i // 2}.example"
        )
        section = f"s{i % 50}" if i < 200 else "news"
        pages.append(
            (f"{host}/{section}/{i}#top", make_nonsemantic_page(article, section))
        )
    assert extract_page_texts(spark, pages) == articles


def test_removes_only_aligned_lines(spark):
    article_quoting_boilerplate = (
        f"{generate_text(1, 20)}\nWelcome\n{generate_text(2, 20)}"
    )
    articles = [article_quoting_boilerplate, generate_text(3), generate_text(4)]
    pages = [
        (f"http://a.example/{i}", make_nonsemantic_page(article))
        for i, article in enumerate(articles)
    ]
    assert extract_page_texts(spark, pages) == articles


def test_duplicate_and_revised_articles_are_not_treated_as_boilerplate(spark):
    article = f"Title\n{generate_text(1, 200)}"
    texts = [
        *[article] * 20,
        *(f"{article}\nUpdate {i}" for i in range(2)),
        generate_text(2),
        generate_text(3),
    ]
    pages = [
        (
            f"http://a.example/{i:02d}",
            make_nonsemantic_page(text).replace("<p>Title</p>", "<h1>Title</h1>"),
        )
        for i, text in enumerate(texts)
    ]
    assert extract_page_texts(spark, pages) == texts


def test_removes_line_inside_article_only_if_shared_by_all_compared_pages(spark):
    articles = [generate_text(i) + "\nA famous saying" * (i < 3) for i in range(8)]
    pages = [
        (
            f"http://a.example/{i}",
            f"<article>{to_html_paragraphs(article)}<p>Tell a friend</article>",
        )
        for i, article in enumerate(articles)
    ]
    assert extract_page_texts(spark, pages) == articles


def test_returns_text_for_every_edge_case_page(spark):
    cases = [
        ((1, None, None), ""),
        ((2, "http://a.example/empty", ""), ""),
        (
            (None, "not a url", make_nonsemantic_page("x")),
            "Welcome\nIn news\nx\nThanks",
        ),
        ((None, None, make_nonsemantic_page("y")), "Welcome\nIn news\ny\nThanks"),
        ((3, "http://alone.example", "plain \U0001f600"), "plain \U0001f600"),
        *[((4, "http://a.example/1", make_nonsemantic_page("twice")), "twice")] * 2,
        ((4, "http://a.example/1", make_nonsemantic_page(LONG_TEXT)), LONG_TEXT),
    ]
    pages_df = with_clashing_columns(
        table(spark, [page for page, _ in cases], PAGES_SCHEMA)
    )
    expected = [(*page[:2], text) for page, text in cases]
    assert to_multiset(
        extract_main_text(pages_df).drop("n_shared_lines")
    ) == to_multiset(expected)
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).isEmpty()
