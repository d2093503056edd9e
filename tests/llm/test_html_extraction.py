import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.html_article import extract_article_text
from tablewright.llm.html_extraction import infer_templates, extract_main_text
from tablewright.llm.html_template import Template
from tablewright.llm.html_tokens import tokenize
from tablewright.llm.queries import page_texts
from tests.helpers import to_multiset
from tests.llm.helpers import prose
from tests.llm.made_up_sites import STYLES, site

PAGE_SCHEMA = "page_id long, url string, html string"
MARKUP_FRAGMENTS = [
    " ",
    *"< > </ p li div h1 td a script ! -- = \" ' & # x / <p> </p> <b> <article>".split(),
]


def alone(page):
    return extract_article_text(Template(), tokenize(page))


def article(page_id):
    return [
        f"Headline {page_id}",
        *(
            prose(f"p{page_id}x{index}w", 10 + page_id)
            for index in range(1 + page_id % 3)
        ),
    ]


def make_unlabelled_page(page_id):
    """Build a synthetic page with no semantic markup, so that only a site template can identify its boilerplate."""
    headline, *paragraphs = article(page_id)
    replies = (
        f"<div class=g><div class=h>user{page_id}{n}</div><p>{prose(f'r{page_id}x{n}', 9)}</div>"
        for n in range(page_id % 4)
    )
    return f"""
        <div class=a>{prose("welcome", 80)}</div>
        <div class=b><h1>{headline}</h1><p>Tell your friends about us.</p>{"".join(f"<p>{p}" for p in paragraphs)}
        {"".join(replies)}</div><div class=c>Weather today: {page_id} degrees</div>"""


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;amp; b&nbsp;\n c&#233;&#x41;", "a &amp; b céA"),
        (
            "<p>in<b>line</b> <a href='x>y'>link</a> stays<br>next<p>1 < 2",
            "inline link stays\nnext\n1 < 2",
        ),
        (
            "<title>t</title><style>p{}</style><script>'</p><p>x'</script><!-- <p>y --><P>z</P>",
            "z",
        ),
        (
            "<nav>menu</nav><article><header><h1>T</h1></header><p>b<footer>f</footer></article><aside>s</aside>",
            "T\nb",
        ),
        (
            "<main><p>a<span class='ad-slot'>buy</span><button>ok</button><p hidden>b<div id=comments>c</div></main>",
            "a",
        ),
        (
            "<form><main class='has-sidebar'><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></main></form>",
            "a\nb\nc\nd",
        ),
        (
            "<h1>T</h1><div class=post><section><p>one one</section><section><p>two</section></div>",
            "T\none one\ntwo",
        ),
        ("<article><p>body<ul><li><a href=x>Read this next</a></ul></article>", "body"),
        (
            "<form><div class=sidebar-left><nav>m</nav><h1>T</h1><p>the story</div></form>",
            "T\nthe story",
        ),
        ("<nav>only a menu</nav>", ""),
        ("plain &#" + "0" * 5_000 + "65;", "plain A"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(12),
)
def test_extraction_falls_back_to_markup_without_template(page, text):
    assert alone(page) == text


@settings(max_examples=300)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = alone("".join(fragments))
    assert (
        all(line and line == " ".join(line.split()) for line in text.split("\n"))
        or text == ""
    )


@pytest.mark.parametrize("size", ["small", "as_if_large"])
def test_template_removes_unlabelled_boilerplate(frame, request, size):
    if size != "small":
        request.getfixturevalue(size)
    pages = frame(
        PAGE_SCHEMA,
        *((n, f"http://Site.example/{n}", make_unlabelled_page(n)) for n in range(12)),
    )
    assert "welcome0" in alone(make_unlabelled_page(1))
    assert dict(extract_main_text(pages).select("page_id", "text").collect()) == {
        n: "\n".join(article(n)) for n in range(12)
    }


def test_extracts_exact_articles_for_every_layout_style(frame):
    sites = {
        f"http://{style}{seed}.example/": site(style, 30, seed)
        for style in STYLES
        for seed in (0, 1)
    }
    rows = [
        (page_id, url, *page)
        for url, pages in sites.items()
        for page_id, page in enumerate(pages)
    ]
    extracted_df = extract_main_text(frame(f"{PAGE_SCHEMA}, truth string", *rows))
    assert to_multiset(extracted_df) == to_multiset(
        [(page_id, url, expected) for page_id, url, _, expected in rows]
    )


def test_heavily_duplicated_article_is_not_treated_as_boilerplate(frame):
    rows = [
        (0, f"http://{style}.example/", *page)
        for style in STYLES
        for page in site(style, 8) + site(style, 1) * 30
    ]
    extracted_df = extract_main_text(frame(f"{PAGE_SCHEMA}, truth string", *rows))
    assert to_multiset(extracted_df) == to_multiset(
        [(0, url, expected) for _, url, _, expected in rows]
    )


def test_templates_apply_to_new_pages_with_reordered_blocks(frame):
    templates = infer_templates(
        frame(
            PAGE_SCHEMA,
            *((n, "http://site.example/", make_unlabelled_page(n)) for n in range(12)),
        )
    )
    weather_block = "<div class=c>Weather today: 20 degrees</div>"
    new_pages = frame(
        PAGE_SCHEMA,
        (
            20,
            "https://site.example/new",
            weather_block + make_unlabelled_page(20).replace(weather_block, ""),
        ),
    )
    assert extract_main_text(new_pages, templates).first().text == "\n".join(
        article(20)
    )


def test_duplicate_pages_and_edge_case_rows_preserve_text(frame):
    duplicate_rows = [(1, "http://copies.example/", "<div><p>same<p>text</div>")] * 12
    edge_case_rows = [
        (None, None, "<p>no url"),
        (2, "nonsense", None),
        (3, "http://copies.example/", ""),
        (4, "", "<p>x" * 50_000),
    ]
    pages = frame(
        f"{PAGE_SCHEMA}, host int, classes int, text int",
        *((*row, 1, 2, 3) for row in duplicate_rows + edge_case_rows),
    )
    expected_texts = ["same\ntext"] * 12 + ["no url", "", "", "\n".join("x" * 50_000)]
    assert to_multiset(extract_main_text(pages)) == to_multiset(
        [
            (*row[:2], text)
            for row, text in zip(
                duplicate_rows + edge_case_rows, expected_texts, strict=True
            )
        ]
    )
    assert extract_main_text(frame(PAGE_SCHEMA)).count() == 0


@pytest.mark.parametrize("scale", ["0.01", "0.1"])
def test_extracts_exact_articles_from_sample_pages(
    spark, sample_dir, sample_rows, scale
):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block).split())
                    for block in re.split("<[^>]*>", article_html)
                ),
            )
        )
        return page["page_id"], page["url"], text, len(text)

    assert to_multiset(page_texts(spark, sample_dir(scale))) == to_multiset(
        list(map(build_expected_row, sample_rows("pages", scale)))
    )
