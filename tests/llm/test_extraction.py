import html
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paysieve.llm.extraction.blocks import parse_page
from paysieve.llm.extraction.main_text import extract_main_text
from paysieve.llm.extraction.repeats import RepeatedSubstrings
from paysieve.llm.queries import page_texts
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import create_df, load, prose

COOKIE_NOTICE = (
    "We use small files to remember you, and by staying here you agree to that."
)
ADVERTS = [
    "Fly to the coast for less this very summer",
    "Nine tricks that no gardener should ever miss",
]
MARKUP_FRAGMENTS = [
    *(
        f"<{slash}{tag}>"
        for tag in "p li td h1 div article main form script b br svg/".split()
        for slash in ("", "/")
    ),
    *"< > <! <![ ]]> <!-- --> <? <a class href= ' & &#xD800; &#0; text".split(),
    "&#" + "9" * 5000 + ";",
]


def paragraphs(text):
    return "".join(f"<p>{line}</p>" for line in text.split("\n"))


def make_div_only_page(text, page_index):
    """Build a page of plain divs, where boilerplate can only be detected by repetition across pages."""
    menu = "".join(f"<div>{item}</div>" for item in ("Home", "News", "About us"))
    return f"<body>{menu}<div>{COOKIE_NOTICE}</div>{paragraphs(text)}<div>{ADVERTS[page_index % 2]}</div></body>"


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("", []),
        ("plain &amp; simple &#x1F600;&eacute", ["plain & simple 😀é"]),
        ("<p> one\n\t<b>tw</b>o <p>three<br>four", ["one two", "three", "four"]),
        (
            '<title>t</title><script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><p>yes',
            ["yes"],
        ),
        (
            "<header>site</header><nav>menu</nav><p>yes</p><aside>no</aside><form>no</form><footer>no",
            ["yes"],
        ),
        (
            "<p>no</p><article><header><h1>Title</h1></header><p>yes<article>no</article></article>",
            ["Title", "yes"],
        ),
        ('<div id="userComments"><article><h1>no</h1></article></div><p>yes', ["yes"]),
        (
            '<div class="has-sidebar"><p class="cookie-notice">no<p>yes<p hidden>no<p style="display: none">no',
            ["yes"],
        ),
        (
            "<div>no</div><div><div><h1>Title</h1></div><p>the story</div><div><p>no</div>",
            ["Title", "the story"],
        ),
        (
            "<div><h1>Title</h1><p>by me</div><div>most of the story</div>",
            ["Title", "by me", "most of the story"],
        ),
        ('<article class="comments-open"><p>cut off <a href="/wher', ["cut off"]),
        ("<form><p>no</p><main><p>yes</p></main></form>", ["yes"]),
        (
            '<ul><li><a href="/">Home</a><li>an item with <a href="/">a link</a></ul>',
            ["an item with a link"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><![if odd]></b></div>d<![",
            ["a", "b", "c", "d"],
        ),
        ("<b>" * 20_000 + "deep" + "</i>" * 20_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parses_markup_into_blocks(markup, blocks):
    assert parse_page(markup).blocks == blocks


@settings(max_examples=200, deadline=None)
@given(
    pages=st.lists(
        st.lists(st.lists(st.sampled_from("ab"), min_size=1, max_size=6), min_size=1),
        min_size=1,
    ),
    length=st.integers(1, 6),
)
def test_coverage_matches_brute_force(pages, length):
    streams = [
        ["|", *(token for block in page for token in [*block, "|"])] for page in pages
    ]
    windows = [
        [tuple(stream[i : i + length]) for i in range(len(stream) - length + 1)]
        for stream in streams
    ]
    expected = []
    for page, page_windows in zip(pages, windows):
        shared_starts = [
            i
            for i, window in enumerate(page_windows)
            if sum(window in other for other in windows) >= 2
        ]
        covered = {i + offset for i in shared_starts for offset in range(length)}
        position = 1
        for block in page:
            expected.append(
                len(covered & set(range(position, position + len(block)))) / len(block)
            )
            position += len(block) + 1
    repeats = RepeatedSubstrings(
        pa.array([[" ".join(block) for block in page] for page in pages]), length
    )
    assert np.allclose(repeats.coverage(2), expected)


def test_removes_unmarked_boilerplate_in_every_shard_and_preserves_duplicate_pages(
    spark,
):
    articles = [prose(seed, 70) for seed in range(200)] + [prose(0, 70)] * 3
    cases = [
        (f"https://Big.example/{n}", make_div_only_page(text, n), text)
        for n, text in enumerate(articles)
    ]
    for n in range(4):
        boilerplate = "<p>Tell your friends about this story"
        near_duplicate = f"{prose('story', 90)}\nUpdate {n}"
        cases.append(
            (
                f"http://me@news.example:80/{n}",
                f"<article>{paragraphs(prose(n))}{boilerplate}</article>",
                prose(n),
            )
        )
        cases.append(
            (
                f"//mirror.example/{n}",
                f"<article>{paragraphs(near_duplicate)}</article>",
                near_duplicate,
            )
        )
    long_text = prose("long", 50_000)
    cases += [
        ("https://lone.example", paragraphs(COOKIE_NOTICE), COOKIE_NOTICE),
        (None, paragraphs(long_text), long_text),
    ]
    cases += [
        ("not a url", None, ""),
        ("https://big.example/empty", "", ""),
        ("https://blank.example", "<p>", ""),
    ]
    pages = [
        {"page_id": n or None, "url": url, "html": markup}
        for n, (url, markup, _) in enumerate(cases)
    ]
    conflicting_columns_df = create_df(spark, "pages", [*pages, pages[5]]).withColumns(
        {"text": F.lit(1), "host": F.lit(2)}
    )
    expected = [(n or None, url, text) for n, (url, _, text) in enumerate(cases)]
    assert_same_rows(
        rows(extract_main_text(conflicting_columns_df, shard_bytes=30_000)),
        [*expected, expected[5]],
    )


def extract_single_host_texts(spark, html_pages, **options):
    pages = [
        {"page_id": n, "url": f"https://one.example/{n}", "html": markup}
        for n, markup in enumerate(html_pages)
    ]
    return [
        text
        for _, _, text in sorted(
            rows(extract_main_text(create_df(spark, "pages", pages), **options))
        )
    ]


def test_detects_boilerplate_despite_duplicate_and_empty_pages(spark):
    articles = [prose(seed, 70) for seed in range(40)]
    html_pages = [make_div_only_page(text, n) for n, text in enumerate(articles)]
    texts = extract_single_host_texts(spark, html_pages + [None, "<p>Not found"] * 5000)
    assert sum(text == article for text, article in zip(texts, articles)) == 40
    assert texts[40:] == ["", "Not found"] * 5000


@pytest.mark.parametrize("shard_bytes", [1 << 30, 50_000, 2000])
def test_boilerplate_frequency_is_per_host_regardless_of_sharding(spark, shard_bytes):
    """One advert is on exactly 10% of 200 distinct pages. The other is one page short, but its pages are duplicated."""
    articles = [prose(seed, 70) for seed in range(200)]
    with_frequent_advert = [f"{text}\n{ADVERTS[0]}" for text in articles[:20]]
    other_texts = [f"{text}\n{ADVERTS[1]}" for text in articles[20:39]] * 3 + articles[
        39:
    ]
    html_pages = [
        paragraphs(f"{COOKIE_NOTICE}\n{text}")
        for text in with_frequent_advert + other_texts
    ]
    assert (
        extract_single_host_texts(spark, html_pages, shard_bytes=shard_bytes)
        == articles[:20] + other_texts
    )


def in_article(*texts):
    return f"<article>{''.join(map(paragraphs, texts))}</article>"


@pytest.mark.parametrize("shard_bytes", [1 << 30, 2000])
def test_removes_rotating_adverts_inside_articles(spark, shard_bytes):
    halves = [(prose(n, 70), prose(f"end {n}", 70)) for n in range(60)]
    html_pages = [
        in_article(start, ADVERTS[n % 2], end) for n, (start, end) in enumerate(halves)
    ]
    near_duplicates = [
        f"A headline that all updates share\n{prose('story', 90)}\nUpdate {n}"
        for n in range(12)
    ]
    texts = extract_single_host_texts(
        spark, html_pages + [*map(in_article, near_duplicates)], shard_bytes=shard_bytes
    )
    assert sum(text == "\n".join(article) for text, article in zip(texts, halves)) == 60
    assert texts[60:] == near_duplicates


def test_preserves_line_shared_by_some_articles_when_removing_boilerplate(spark):
    articles = [
        "The mayor would not comment on it.\n" * (n % 2) + prose(n, 70)
        for n in range(40)
    ]
    assert (
        extract_single_host_texts(
            spark, [in_article(text, COOKIE_NOTICE) for text in articles]
        )
        == articles
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in load(sample_dir, "pages"):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(rows(page_texts(spark, sample_dir)), expected)


@settings(max_examples=500, deadline=None)
@given(parts=st.lists(st.sampled_from(MARKUP_FRAGMENTS) | st.text(max_size=3)))
def test_parses_arbitrary_malformed_markup(parts):
    assert all(
        block == " ".join(block.split()) != ""
        for block in parse_page("".join(parts)).blocks
    )
