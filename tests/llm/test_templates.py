"""Tests for main text extraction on synthetic pages with known article text."""

from __future__ import annotations

import html
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartferry.llm.articles import FIXED_TEXT, RECORD, main_text
from cartferry.llm.markup import Outline
from cartferry.llm.templates import infer_templates, extract_main_text
from tests.llm.support import make_prose
from tests.support import collect_sorted_rows, get_sample_shop_dir

PAGES_SCHEMA = "page_id bigint, url string, html string"


def extract_without_template(page: str) -> str:
    return main_text(Outline("", page), {})


def make_unmarked_page(page_id: int, headline: str, paragraphs: list[str]) -> str:
    """Build a page whose tags and class names do not distinguish the article from boilerplate."""
    comments = "".join(
        f'<div class="e"><p class="f">Reader {n}</p><p>{make_prose(page_id * 50 + n, 70)}</p></div>'
        for n in range(page_id % 5)
    )
    return f"""<html><body>
        <div class="a"><a href="/">Home</a> <a href="/{page_id}">{make_prose(page_id + 1000, 3)}</a></div>
        <div class="b">{make_prose(page_id + 2000, 15)}</div>
        <div class="c"><h2>{headline}</h2>{"".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)}
            <p>Tell your friends about us.</p></div>
        <div class="d">{comments}</div>
        <div class="g">{make_prose(7777, 400)}</div></body></html>"""


def test_template_extracts_article_without_semantic_markup(table, as_if_large):
    shared_paragraph = make_prose(4242, 30)
    articles = [
        [
            make_prose(n + 3000, 4),
            *(make_prose(n * 9 + k + 4000, 50) for k in range(1 + n % 3)),
        ]
        + [shared_paragraph] * (n % 4 > 0)
        for n in range(20)
    ]
    articles[5] = ["Brief", "Shorter than the advert."]
    rows = [
        (n, f"http://News.example/{n}", make_unmarked_page(n, headline, paragraphs))
        for n, (headline, *paragraphs) in enumerate(articles)
    ]
    pages_df = table(PAGES_SCHEMA, rows)
    templates_df = infer_templates(pages_df)
    assert collect_sorted_rows(
        extract_main_text(pages_df, templates_df), "page_id", "text"
    ) == [(n, "\n".join(article)) for n, article in enumerate(articles)]
    assert extract_without_template(rows[1][2]) != "\n".join(articles[1])

    ((host, tokens),) = templates_df.collect()
    root, (record,) = tokens[0], [token for token in tokens if token.role == RECORD]
    assert host == "news.example"
    assert (root.outer_class_id, record.outer_class_id) == (None, root.class_id)
    assert [token.class_id for token in tokens if token.role == FIXED_TEXT] == [
        root.class_id
    ] * 2


def test_extracts_full_article_across_sibling_regions(table):
    layout = """<nav>Home</nav><div class="lead">{}</div><div class="text"><p>{}</p></div>
        <div class="end"><p>{}</p></div><a href="/next">Next</a>"""
    articles = [
        [make_prose(n, 30), make_prose(n + 100, 100), make_prose(n + 200, 3)]
        for n in range(6)
    ]
    rows = []
    for n, article in enumerate(articles):
        comments = (
            f'<div class="e"><p>{make_prose(300 + 9 * n + k, 9)}</p></div>'
            for k in range(n)
        )
        page = f'{layout.format(*article)}{"".join(comments)}<div class="g">Visit us again.</div>'
        rows.append((n, f"http://news.example/{n}", page))
    assert collect_sorted_rows(
        extract_main_text(table(PAGES_SCHEMA, rows)), "page_id", "text"
    ) == [(n, "\n".join(article)) for n, article in enumerate(articles)]
    assert extract_without_template(
        "<h1>T</h1>" + layout.format(*articles[0])
    ) == "\n".join(["T", *articles[0]])


def extract_texts(table, pages_by_host: dict[str, list[str]], **options) -> list[str]:
    pages = [
        (f"http://{host}/", page)
        for host, host_pages in pages_by_host.items()
        for page in host_pages
    ]
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    result_df = extract_main_text(table(PAGES_SCHEMA, rows), **options)
    return [text for _, text in collect_sorted_rows(result_df, "page_id", "text")]


def test_detects_unlabelled_boilerplate_by_position_and_content(table):
    layouts = {
        "varying": """<div><a href="/">Home</a></div><div>{advert}</div>
            <div><h1>{title}</h1>{body}</div>
            <div><h3>{more}</h3><p>{side}</p></div><div><p>{advert}</p></div><div>{more}</div>""",
        "headline apart": "<p>{advert}</p><h1>{title}</h1><div>{body}</div><div>{more}</div>",
        "no paragraphs": """<div>{stock}</div><div>{title}<br>{lines}</div>
            <div>Copyright {more}</div>""",
        "advert within": "<div><h1>{title}</h1><div>{stock}</div>{body}</div><div>{more}</div>",
        "sidebar first": "<div><h2>{more}</h2>{advert}</div><div><h2>{title}</h2>{body}</div>",
        "misnamed": '<div class="sidebar"><p>{title}</p>{body}</div><div>{more}</div>',
    }
    articles = [
        [make_prose(n, 4), *(make_prose(9 * n + k, 40) for k in range(50, 52 + n % 2))]
        for n in range(20)
    ]
    page_fields = [
        {
            "title": title,
            "body": "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            "lines": "<br>".join(paragraphs),
            "advert": make_prose(1000 + n, 12),
            "side": make_prose(2000 + n, 80),
            "more": make_prose(3000 + n, 6),
            "stock": make_prose(4000 + n % 3, 10),
        }
        for n, (title, *paragraphs) in enumerate(articles)
    ]
    pages_by_host = {
        host: [layout.format(**fields) for fields in page_fields]
        for host, layout in layouts.items()
    }
    assert extract_texts(table, pages_by_host) == [
        "\n".join(article) for article in articles
    ] * len(pages_by_host)


def test_preserves_article_links_and_sections_with_boilerplate_like_names(table):
    layout = """<nav>Home</nav><article><h1>{0}</h1><p>{1}</p>
        <section id="related-work"><h2>Related work</h2><p>{2}</p></section>
        <h2 id="social-impact">{3}</h2><h2 id="comments-in-python">{4}</h2>
        <p>closed at <span class="share-price">{5}</span> today</p>
        <div class="share-buttons">{0}</div>
        <table><tr><th>Source<td><a href="/t">{6}</a></table>
        <ul><li><a href="/1">{7}</a><li><a href="/2">{8}</a></ul></article>"""
    expected_format = (
        "{}\n{}\nRelated work\n{}\n{}\n{}\nclosed at {} today\nSource\n{}\n{}\n{}"
    )
    page_fields = [[make_prose(10 * n + k, 6) for k in range(9)] for n in range(9)]
    pages = [layout.format(*fields) for fields in page_fields]
    actual = extract_texts(table, {"many": pages[:-1], "one": pages[-1:]})
    assert actual == [expected_format.format(*fields) for fields in page_fields]


def test_templates_extract_sample_pages_with_semantic_markup_removed(table):
    sample_pages = pq.read_table(
        f"{get_sample_shop_dir('sf0.1')}/pages.parquet"
    ).to_pylist()
    rows, expected = [], []
    for page_id, url, page in sorted(tuple(row.values()) for row in sample_pages):
        generic_html = re.sub(
            r"<(/?)(article|aside|footer|header|nav)\b", r"<\1div", page
        )
        rows.append((page_id, url, re.sub(r' (class|id)="[^"]*"', "", generic_html)))
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected.append((page_id, "\n".join(filter(None, blocks))))
    pages_df = table(PAGES_SCHEMA, rows).repartition(4)
    templates_df = infer_templates(pages_df)
    assert (
        collect_sorted_rows(
            extract_main_text(pages_df, templates_df), "page_id", "text"
        )
        == expected
    )
    without_templates = collect_sorted_rows(
        extract_main_text(pages_df, templates_df.limit(0)), "page_id", "text"
    )
    assert len(set(without_templates) & set(expected)) < len(expected) / 10


def test_equivalence_classes_group_tokens_by_full_occurrence_vector(table):
    rng = random.Random(0)
    pages = []
    vectors = defaultdict(lambda: [0] * 12)
    name_groups = ["ab", "c", "def", "g", "hi"]
    for page_index in range(12):
        names = [
            name for group in name_groups for name in group * rng.choice([0, 1, 1, 2])
        ]
        names += ["rare"] * (page_index < 2)
        pages.append("".join(f'<div class="{name}"></div>' for name in names))
        for name in ["page", *names]:
            vectors[name][page_index] += 1
    expected_sizes = Counter(
        tuple(vector) for vector in vectors.values() if sum(map(bool, vector)) >= 3
    )
    ((_, tokens),) = infer_templates(
        table(PAGES_SCHEMA, [(0, "://h", page) for page in pages])
    ).collect()
    actual_sizes = Counter(token.class_id for token in tokens)
    assert (
        sorted(actual_sizes.values())
        == sorted(expected_sizes.values())
        == [1, 1, 1, 2, 2, 3]
    )


def test_keeps_both_regions_when_weights_tie():
    assert (
        extract_without_template("<div><p>left</p></div><div><p>west</p></div>")
        == "left\nwest"
    )


def test_rejects_equivalence_class_with_inconsistent_order(table):
    divs = ['<div class="x">left</div>', '<div class="y">right</div>']
    rows = [
        (
            n,
            f"http://{host}/",
            "<p>text</p>" + "".join(divs[:: step if n % 2 else 1] * (n > 1)),
        )
        for host, step in (("steady", 1), ("shifting", -1))
        for n in range(8)
    ]
    sizes_df = infer_templates(table(PAGES_SCHEMA, rows)).selectExpr(
        "host", "size(template)"
    )
    assert collect_sorted_rows(sizes_df) == [("shifting", 3), ("steady", 7)]


def test_extracts_text_from_edge_case_rows(table):
    long_text = make_prose(1, 100_000)
    duplicate_text = make_prose(2, 40)
    duplicate_row = (
        5,
        "http://copies.example/",
        f"<nav>Home</nav><div><p>{duplicate_text}</p></div>",
    )
    rows = [
        (None, None, "<p>no address"),
        (1, "http://a.example/", None),
        (2, "http://a.example/", ""),
        (3, "http://a.example/", f"<p>{long_text}</p>"),
        (4, "no host", "﻿plain"),
        *[duplicate_row] * 3,
    ]
    assert collect_sorted_rows(
        extract_main_text(table(PAGES_SCHEMA, rows)), "page_id", "text", "has_template"
    ) == [
        (None, "no address", False),
        (1, "", True),
        (2, "", True),
        (3, long_text, True),
        (4, "plain", False),
        *[(5, duplicate_text, True)] * 3,
    ]


def test_empty_input_returns_no_rows(table):
    assert extract_main_text(table(PAGES_SCHEMA, [])).collect() == []


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; b&nbsp;&#233;\n\t c", "a &lt; b é c"),
        ("<p>one<p><b>un<i>closed<br>next", "one\nunclosed\nnext"),
        (
            '<TITLE>t</TITLE><script>x="</p>"</script><style>p{}</style><!-- <p>no -->yes',
            "yes",
        ),
        ('<p title="a > b">1 < 2 <a href="/x">link</a>.</p>', "1 < 2 link."),
        (
            "<ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table>",
            "one\ntwo\na\nb\nc",
        ),
        (
            "<header>site</header><article><header><h1>T</h1></header>body</article>",
            "T\nbody",
        ),
        (
            '<div class="post has-comments"><div class="post-header">T</div>body',
            "T\nbody",
        ),
        ("<nav>a</nav><aside>b</aside><form>c</form><footer>d</footer>", ""),
        ('<p>text<span class="ad">buy</span><button>go</button><p hidden>no', "text"),
        (
            '<div class="cookieNotice">accept</div><p>text<div id="comments"><p>long reply',
            "text",
        ),
        (
            '<form><div class="has-sidebar"><h1>T</h1><p>wrapped</div></form>',
            "T\nwrapped",
        ),
        ('<div><p>text</p></div><ul><li><a href="/1">more stories</a></ul>', "text"),
        (
            "<div><h1>T</h1></div><div><p>a long paragraph</p></div>",
            "T\na long paragraph",
        ),
        ("<div>" * 5000 + "deep" + "</span>" * 5000 + "&#" + "9" * 5000, "deep�"),
    ],
    ids=range(14),
)
def test_extracts_text_from_single_page(page, text):
    assert extract_without_template(page) == text


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab<>&;#\"' \n").map(lambda text: f"{text}a{text}")))
def test_escaped_paragraphs_round_trip(paragraphs):
    page = "".join(f"<p>{html.escape(paragraph)}</p>" for paragraph in paragraphs)
    assert extract_without_template(page) == "\n".join(
        " ".join(paragraph.split()) for paragraph in paragraphs
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*"<>/=\"'! x-", "<p", "</p>", "<li>", "<div", "<script"]))
)
def test_handles_malformed_markup(fragments):
    assert "  " not in extract_without_template("".join(fragments))
