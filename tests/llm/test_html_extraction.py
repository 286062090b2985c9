"""Tests for suffix arrays and main text extraction from synthetic web pages."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyward.llm.html_extraction import extract_main_text
from tallyward.llm.suffix_array import count_ngram_owners, suffix_array
from tests.helpers import collect_as_dict, collect_sorted_rows
from tests.llm.corpora import random_text

TOKEN_LISTS = st.lists(st.integers(0, 2), max_size=60)
BODY = random_text("body", 40)

# (HTML, expected text) pairs. Each page is the only one on its host.
SINGLE_PAGE_CASES = [
    (None, ""),
    ("", ""),
    ("plain  text, 1 < 2 &amp; 3 > 2", "plain text, 1 < 2 & 3 > 2"),
    (
        "<P>un<b>bro</b>ken<br>line<p>&eacute;&#233;&#xE9;&nbsp;&lt;p&gt;",
        "unbroken line ééé <p>",
    ),
    (
        '<title>t</title><style>p{}</style><script>"</p>"</script><!-- <p>c --><p a="x>y">text',
        "text",
    ),
    ("<p>kept</p><script>never closed", "kept"),
    (
        "<p>a <span hidden>b <span>c</span> d</span>e</p><p style='display: none'>f</p>",
        "a e",
    ),
    (
        "<ul><li>one<li>two</ul><table><tr><td>3<td>4<tr><td>5</table></div>",
        "one two 3 4 5",
    ),
    (
        "<header>Site</header><nav>Menu</nav><div class='cookie-notice'>Accept</div>"
        "<article><header><h1>Title</h1></header><p>See <a href=x>this</a> for more.</p>"
        "<div class='ad'>Buy</div><form>Mail <button>Go</button></form></article>"
        f"<div class='k7'>{BODY}</div><aside>Side</aside><footer>Legal</footer>",
        "Title See this for more.",
    ),
    (
        f"<div><h1>T</h1><p>short</p></div><div id='comments'><p>{BODY}</p></div>",
        "T short",
    ),
    (
        f"<main><article><h1>T</h1><p>a b</p><article><p>{BODY}</p></article></article></main>",
        "T a b",
    ),
    (
        f"<form><div class='has-sidebar'><p>{BODY}</p><div class='menu'>m</div></div></form>",
        BODY,
    ),
    (
        f"<div class=a><a href=1>Home</a> <a href=2>News</a></div><div class=b>{BODY}</div>",
        BODY,
    ),
    (
        f"<div class=a>Welcome</div><div class=b><h1>T</h1><p>{BODY}</p></div>",
        f"T {BODY}",
    ),
    ("<div class='ad'>Buy</div><article><h1></h1></article><footer>Legal</footer>", ""),
    ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ("<div>open" * 20_000, " ".join(["open"] * 20_000)),
    (
        "<div>out" * 5000
        + "<article><h1>T</h1><div><p>in</p><nav><p>m</nav></article>out",
        "T in",
    ),
    ("<p>word word</p>" * 50_000, " ".join(["word"] * 100_000)),
]


def make_pages_df(spark, rows):
    schema = (
        "page_id long, url string, html string, host string, text string, shard string"
    )
    return spark.createDataFrame([(*row, "x", "x", "x") for row in rows], schema)


def make_non_semantic_page(page_id, paragraphs):
    """Build a page with no semantic markup identifying the article."""
    offer = random_text(f"offer{page_id % 3}", 12)
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div class=a>The home of made-up news</div><div class=b>{offer}</div>"
        f"<div class=c>{body}<p>Please subscribe to our weekly letter today</p></div>"
        f"<div class=d>Page {page_id} belongs to the made-up publisher of this made-up site</div>"
    )


@given(TOKEN_LISTS)
def test_suffixes_are_sorted(tokens):
    expected = sorted(range(len(tokens)), key=lambda i: tokens[i:])
    assert suffix_array(np.array(tokens, int)).tolist() == expected


@given(TOKEN_LISTS)
def test_counts_distinct_owners_per_ngram(tokens):
    positions = range(len(tokens))
    expected = [
        len({j // 7 for j in positions if tokens[j : j + 3] == tokens[i : i + 3]})
        for i in positions
    ]
    assert (
        count_ngram_owners(
            np.array(tokens, int), np.arange(len(tokens)) // 7, 3
        ).tolist()
        == expected
    )


def test_extracts_single_page_hosts_using_markup_only(spark):
    rows = [
        (i, f"https://h{i}.example/", html)
        for i, (html, _) in enumerate(SINGLE_PAGE_CASES)
    ]
    actual = collect_as_dict(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
    )
    assert list(actual.values()) == [text for _, text in SINGLE_PAGE_CASES]


@pytest.mark.parametrize(
    ("session", "shard_pages"), [("spark", 200), ("large_spark", 40)]
)
def test_detects_template_from_repeated_text_without_semantic_markup(
    request, session, shard_pages
):
    articles = [[random_text(f"{i}.{j}", 30) for j in range(3)] for i in range(160)]
    for article in articles[:20]:
        article.append(BODY)
    articles[100:150] = [articles[99]] * 50
    rows = [
        (
            i,
            f"http://{'WWW.' * (i % 2)}news.example:80/{i}",
            make_non_semantic_page(i, article),
        )
        for i, article in enumerate(articles)
    ]
    extracted_df = extract_main_text(
        make_pages_df(request.getfixturevalue(session), rows), shard_pages
    )
    expected = [(i, " ".join(article), 4) for i, article in enumerate(articles)]
    assert (
        collect_sorted_rows(extracted_df, "page_id", "text", "n_template_blocks")
        == expected
    )


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_removes_template_of_rare_layout_on_large_host(request, session):
    articles = {i: random_text(f"article{i}", 40) for i in range(804)}
    html_by_id = {
        i: make_non_semantic_page(i, [article]) for i, article in articles.items()
    }
    for i in range(800, 804):
        html_by_id[i] = (
            f"<div class=shop>{BODY}</div><div class=item>{articles[i]}</div>"
        )
    rows = [(i, f"https://news.example/{i}", html) for i, html in html_by_id.items()]
    extracted_df = extract_main_text(
        make_pages_df(request.getfixturevalue(session), rows), shard_pages=40
    )
    assert collect_as_dict(extracted_df, "page_id", "text") == articles


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_preserves_heavily_duplicated_rows(request, session):
    articles = {i: random_text(f"article{i}", 40) for i in [None, *range(30)]}
    page_ids = [*range(30), 3, *[7] * 100, *[None] * 3000]
    rows = [(i, None, make_non_semantic_page(i or 0, [articles[i]])) for i in page_ids]
    extracted_df = extract_main_text(
        make_pages_df(request.getfixturevalue(session), rows), shard_pages=40
    )
    expected = Counter((i, None, articles[i], 4) for i in page_ids)
    assert Counter(map(tuple, extracted_df.collect())) == expected


@pytest.mark.parametrize("shard_pages", [5, 1000])
def test_removes_low_frequency_boilerplate_regardless_of_shard_size(spark, shard_pages):
    articles = {i: random_text(f"article{i}", 40) for i in range(300)}
    notices = {i: random_text(f"notice{i % 150}", 12) for i in articles}
    # Duplicate pages across shards and notices repeated only on another host are not boilerplate.
    for i in range(300, 340):
        articles[i], notices[i] = articles[i % 20], notices[i % 20]
    html_by_id = {
        i: f"<main><p>{articles[i]}</p><div>{notices[i]}</div></main>" for i in articles
    }
    rows = [(i, f"https://news.example/{i}", html) for i, html in html_by_id.items()]
    rows += [
        (-i, f"https://other.example/{i}", html_by_id[i % 10]) for i in range(1, 31)
    ]
    other_host_texts = {
        -i: f"{articles[i % 10]} {notices[i % 10]}" for i in range(1, 31)
    }
    extracted_df = extract_main_text(make_pages_df(spark, rows), shard_pages)
    assert (
        collect_as_dict(extracted_df, "page_id", "text") == articles | other_host_texts
    )


def test_removes_only_template_spans_and_keeps_text_shared_by_few_articles(spark):
    promo, disclaimer, quotation = (
        random_text(seed, 12) for seed in ("plea", "legal", "quotation")
    )
    rows, expected = [], {}
    for i in range(60):
        body = random_text(f"article{i}", 40)
        caption = random_text(f"caption{i}", 6)
        quotes = [quotation] * (i < 3)
        headings = ["What comes next"] * (i < 20)
        html = (
            f"<article><p>{body} {promo}</p><div>{caption} {disclaimer}</div>"
            f"<blockquote>{''.join(quotes)}</blockquote><h2>{''.join(headings)}</h2></article>"
        )
        rows.append((i, f"https://news.example/{i}", html))
        expected[i] = " ".join([body, caption, *quotes, *headings])
    assert (
        collect_as_dict(
            extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
        )
        == expected
    )


@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_article_duplicated_across_entire_host(spark, tag):
    rows = [
        (
            i,
            "https://copies.example/",
            f"<nav>{i}</nav><{tag}><h1>A B C</h1><p>{BODY}</p></{tag}>",
        )
        for i in range(20)
    ]
    rows += [
        (
            i,
            "https://edits.example/",
            f"<{tag}><h1>A B C</h1><p>{BODY}</p><p>{i}</p></{tag}>",
        )
        for i in range(20, 40)
    ]
    actual = collect_as_dict(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
    )
    assert actual == {i: f"A B C {BODY}" + f" {i}" * (i >= 20) for i in range(40)}


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (None, None, None),
        (1, None, "<p>a"),
        (1, None, "<p>a"),
        (2, "not a url", "b"),
    ]
    actual = collect_sorted_rows(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "url", "text"
    )
    assert actual == [
        (None, None, ""),
        (1, None, "a"),
        (1, None, "a"),
        (2, "not a url", "b"),
    ]
    assert extract_main_text(make_pages_df(spark, [])).count() == 0
