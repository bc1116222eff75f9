"""Test HTML extraction on synthetic sites with known article text."""

import html
import re
from collections import Counter

import pytest

from lapsewatch.llm.html_pages import Page
from lapsewatch.llm.page_templates import Template, find_violated_classes
from lapsewatch.llm.queries import page_texts
from tests.llm.corpus import (
    CLASHING_NAMES,
    collect_row_counts,
    prose,
    stored,
    write_corpus,
)

# This layout has no semantic markup, so boilerplate can only be detected by comparing pages.
ANONYMOUS_LAYOUT = """<html><body><div><div>Welcome to the valley gazette, {visitor}</div></div>
<div><div><h1>{title}</h1>{paragraphs}<p>Printed copies may be out of date.</p></div>
<div>{remarks}</div></div><div><p>{terms}</p></div></body></html>"""

NAMED_LAYOUT = """<body class="has-sidebar comments-open"><form><header><h1>Gazette</h1></header>
<div id="cookieNotice">{visitor}</div><main><article class="post tag-social"><header><h1>{title}</h1><p>By {visitor}</p>
</header>{paragraphs}<div class="ad-slot">{visitor}</div><section id="comments">{remarks}</section></article>
<aside><article>{terms}</article></aside></main><footer>{terms}</footer></form>"""

# More layouts without descriptive class names: numbered classes, a table, and comments next to an <article>.
OTHER_LAYOUTS = [
    "<div class=k1>{visitor}</div><div class=k2><div class=k3><h1>{title}</h1></div><div class=k4>{paragraphs}</div>"
    "<div class=k5>{remarks}</div></div><div class=k6>{terms}</div>",
    "<table><tr><td>{terms}<tr><td>{visitor}<td><h2>{title}</h2>{paragraphs}<td>{remarks}</table>",
    "<main><article><h1>{title}</h1><section>{paragraphs}</section></article><section>{remarks}</section></main>",
]

# Layouts without classes or IDs, where the same DOM path holds content in one and boilerplate in another.
UNNAMED_LAYOUTS = [
    ANONYMOUS_LAYOUT,
    "<div><p>{terms}</p></div><div>{visitor}</div><div><h1>{title}</h1>{paragraphs}<p>Prices may change.</p></div>",
    "<div><h2>{title}</h2>{paragraphs}</div><div><div><p>{terms}</p></div></div>",
]


def make_site_pages(host: str, layout: str, articles: list[list[str]]) -> list[tuple]:
    """Return (URL, HTML, expected main text) for each article, given as a title followed by paragraphs."""
    pages = []
    for number, (title, *paragraphs) in enumerate(articles):
        comment_template = '<div class="c"><h4>{}</h4><p>{}</p></div>'
        comments = "".join(
            comment_template.format(prose(seed, 2), prose(seed + number * 9, 25))
            for seed in range(number % 7)
        )
        body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
        fields = {
            "visitor": prose(number, 1),
            "remarks": comments,
            "terms": prose(0, 400),
        }
        source = layout.format(title=title, paragraphs=body, **fields)
        pages.append(
            (f"https://{host}/{number}", source, " ".join([title, *paragraphs]))
        )
    return pages


def article(number: int) -> list[str]:
    return [
        prose(1000 + number, 5),
        *(prose(2000 + 10 * number + i, 50) for i in range(1 + number % 4)),
    ]


def assert_extracted(spark, corpus_dir, pages: list[tuple]) -> None:
    rows = [
        (page_id or None, url, source) for page_id, (url, source, _) in enumerate(pages)
    ]
    data_dir = write_corpus(corpus_dir, CLASHING_NAMES, pages=rows + rows[:1])
    expected = [
        (page_id or None, url, text, len(text))
        for page_id, (url, _, text) in enumerate(pages)
    ]
    assert collect_row_counts(page_texts(spark, data_dir)) == Counter(
        expected + expected[:1]
    )


def test_extracts_article_text_from_sample_pages(spark, medium_shop):
    expected = Counter()
    for page_id, source in stored(medium_shop, "pages", "page_id", "html"):
        article_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        expected[
            page_id,
            " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split()),
        ] += 1
    assert (
        collect_row_counts(page_texts(spark, medium_shop), "page_id", "text")
        == expected
    )


def test_infers_template_without_semantic_markup(spark, tmp_path, without_broadcasts):
    pages = make_site_pages(
        "plain.example",
        ANONYMOUS_LAYOUT,
        [*map(article, range(12)), ["A very short note"]],
    )
    assert Template().main_text(Page(pages[0][1])) != pages[0][2]
    assert_extracted(
        spark,
        tmp_path,
        pages
        + make_site_pages("named.example", NAMED_LAYOUT, list(map(article, range(8)))),
    )


def test_infers_separate_template_per_host(spark, tmp_path):
    articles = list(map(article, range(9)))
    sites = [
        make_site_pages(f"host{number}.example", layout, articles)
        for number, layout in enumerate(OTHER_LAYOUTS)
    ]
    assert_extracted(spark, tmp_path, sum(sites, []))


def test_shared_paragraphs_and_duplicate_articles_are_not_boilerplate(spark, tmp_path):
    articles = [
        [*article(number), *["A much quoted line."] * (number % 4 > 0)]
        for number in range(12)
    ]
    pages = make_site_pages("quotes.example", NAMED_LAYOUT, articles) + make_site_pages(
        "copies.example", NAMED_LAYOUT, [article(3)] * 6
    )
    assert_extracted(
        spark,
        tmp_path,
        pages
        + make_site_pages(
            "most.example", NAMED_LAYOUT, [article(2)] * 5 + [article(5)]
        ),
    )


def test_infers_separate_template_per_layout_within_host(spark, tmp_path):
    pages = []
    for host, sizes in {
        "thirds.example": (8, 8, 8),
        "halves.example": (8, 8),
        "uneven.example": (30, 20, 3),
    }.items():
        for number, (layout, size) in enumerate(zip(UNNAMED_LAYOUTS, sizes)):
            pages += make_site_pages(
                host, layout, [article(100 * number + page) for page in range(size)]
            )
    base_layout = "<div><h1>{title}</h1>{paragraphs}</div><div>{terms}</div>"
    extended_layout = "<div><h1>{title}</h1>{paragraphs}</div><div>Shop: {terms}</div><div>Open on Sundays</div>"
    pages += make_site_pages(
        "nested.example", base_layout, list(map(article, range(5)))
    )
    pages += make_site_pages(
        "nested.example", extended_layout, list(map(article, range(5, 10)))
    )
    assert_extracted(spark, tmp_path, pages)


def test_null_and_duplicate_pages_do_not_bias_template_inference(spark, tmp_path):
    pages = make_site_pages(
        "plain.example", ANONYMOUS_LAYOUT, list(map(article, range(8)))
    )
    error_pages = [
        ("https://plain.example/lost", None, ""),
        ("https://plain.example/gone", "<p>Not found", "Not found"),
    ]
    assert_extracted(spark, tmp_path, pages + error_pages * 20)


def test_duplicate_article_with_custom_markup_is_not_treated_as_layout(spark, tmp_path):
    duplicate_article = [
        *article(50),
        "<blockquote>A saying of the valley</blockquote>",
    ]
    pages = make_site_pages(
        "plain.example",
        ANONYMOUS_LAYOUT,
        [*map(article, range(12)), *[duplicate_article] * 4],
    )
    assert_extracted(
        spark,
        tmp_path,
        [(url, source, re.sub("<[^>]*>", "", text)) for url, source, text in pages],
    )


def test_handles_invalid_urls_and_null_empty_or_large_pages(spark, tmp_path):
    long_text = prose(0, 100_000)
    pages = [
        (None, "<p>No address", "No address"),
        ("::", None, ""),
        ("http://a.example", "", ""),
    ]
    assert_extracted(
        spark, tmp_path, [*pages, ("http://a.example", f"<main>{long_text}", long_text)]
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert page_texts(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p>caf&eacute; &amp;lt; &#x1F600; 1 < 2 &#" + "9" * 5000,
            "café &lt; 😀 1 < 2 �",
        ),
        ("<p>&#000000065;&#" + "0" * 5000 + "66; &#00001000000000;", "AB �"),
        (
            "<p> a&nbsp;b\u2003c  d </p><p>e\u200bf</p><p STYLE='display: none'>g",
            "a b c d e\u200bf",
        ),
        (
            "<P title='a>b'>un<b>bro</b>ken\n\t word<br>next</P>tail",
            "unbroken word next tail",
        ),
        (
            "<script>'</p>'</script><style>p{}</style><!-- <p>no --><p>yes<script>open",
            "yes",
        ),
        (
            "<article><p>a<span class=ad>x<span>y</span>z</span><p hidden>h</p><ul><li>b<li>c</ul>",
            "a b c",
        ),
        (
            "<div><a href=1>Home</a> <a href=2>News</a> <a href=3>Shop</a></div><p>See <a href=4>this</a>.",
            "See this.",
        ),
        ("<table><tr><td>a<td>b<tr><td>c<td>d</table></div></p>", "a b c d"),
        (
            "<div class=b1><p>Weather</div><div class='b2 x7ad3'><p>The story itself</div>",
            "The story itself",
        ),
        (
            "<div class=layout-sidebar><div class=sidebar>Links</div><h1>Title</h1><p>The story</div>",
            "Title The story",
        ),
        ("<div>" * 20_000 + "deep" + '<a b="' * 20_000, "deep"),
    ],
    ids="references zeros blanks spacing scripts furniture menu table numbered wrapper broken".split(),
)
def test_extracts_main_text_from_single_page(source, text):
    assert Template().main_text(Page(source)) == text


@pytest.mark.parametrize(
    ("page", "broken"),
    [
        ("AxyxyBC", set()),
        ("xyABC", set()),
        ("AxByC", {1}),
        ("xAyBC", {1}),
        ("ACBxy", {0}),
    ],
)
def test_classes_must_be_ordered_and_nested(page, broken):
    assert find_violated_classes(page, ["ABC", "xy"]) == broken
