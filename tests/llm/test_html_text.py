"""Tests for main-text extraction. All pages, notices and reader comments are synthetic."""

import html
import re
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from outskirts.llm.html_text import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    extract_main_text,
    propagate_labels,
    extract_page_text,
)
from outskirts.llm.queries import page_texts
from outskirts.session import create_small_dataframe
from tests.brute_force import read
from tests.llm.made_up import make_adversarial_df, words
from tests.toy import collect_sorted_tuples

FIRST, SECOND, OTHER = (" ".join(words(Random(seed), 70)) for seed in (1, 2, 3))
KEYWORDS = "cheap flights hotels cars deals " * 4
LINKS = "".join(
    f'<div><a href="/{number}">Section {number}</a></div>' for number in range(5)
)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><h2>More</h2><p>{SECOND}</p><p>The end.</p>"
ARTICLE_TEXT = "\n\n".join(["Title", FIRST, "Short.", "More", SECOND, "The end."])


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article><footer>{OTHER}</footer>",
        f"<div>{OTHER}</div><main>{ARTICLE_HTML}<aside>{OTHER}</aside><form><p>{OTHER}</p><button>Send</button></form></main>",
        f"<article>{ARTICLE_HTML}<section id=comments><h2>Replies</h2>{f'<article><p>{OTHER}</p></article>' * 9}</section>",
        f"<div class='cookieBar'>{OTHER}</div><div>{ARTICLE_HTML}</div><div class='side-widget'><p>{OTHER}</p></div>",
        f"<body class='has-sidebar sidebar'><form><div>{LINKS}</div><div class='post tag-social'>{ARTICLE_HTML}</div></form>",
        f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<td>{KEYWORDS}<tr><td>© {OTHER}</table>",
        f"<div>Welcome</div>{LINKS}{ARTICLE_HTML}{LINKS}<div>Imprint</div>",
        f"<div class=x1><p>{OTHER}</p></div><div class=x2>{ARTICLE_HTML}</div><div class=x3><div><p>{OTHER}</p></div></div>",
        f"<article>{ARTICLE_HTML.replace('<h1>Title</h1>', '<header><h1>Title</h1><p>By us</p></header>')}</article>",
        f"<article>{ARTICLE_HTML.replace('<h2>', f'<div class=ad>{OTHER}</div>{LINKS}<p hidden>No</p><h2>')}</article>",
        f"<title>No</title><style>p{{}}</style><script>a='<p>{OTHER}</p>'</script><!-- <p>No</p> -->{ARTICLE_HTML}",
        f"<article class='comments-open'>{ARTICLE_HTML}</article><aside><h1>Also</h1>{f'<p>{OTHER}</p>' * 9}</aside>",
        f"<article>{ARTICLE_HTML.replace('Short.', 'Short.<span class=ad> Buy!</span>')}</article>{f'<p>{OTHER}' * 9}",
        f"<div><p>We use cookies.</p></div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>Imprint</div>",
        f"<article>{ARTICLE_HTML.replace('</p>', '').replace('<p>', '<P><b>')}",
    ],
)
def test_extracts_article_across_page_layouts(page):
    assert extract_page_text(page) == ARTICLE_TEXT


def test_falls_back_to_block_classification_without_markup_hints():
    blocks = [
        "Menu",
        KEYWORDS,
        "Advert",
        FIRST,
        "Short.",
        SECOND,
        "Share",
        f"<a href=/>{OTHER}</a>",
        "Top",
    ]
    assert (
        extract_page_text("".join(f"<div>{block}</div>" for block in blocks))
        == f"{FIRST}\n\nShort.\n\n{SECOND}"
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([GOOD, SHORT, SHORT, GOOD], [GOOD] * 4),
        ([BAD, SHORT, NEAR_GOOD, BAD], [BAD] * 4),
        ([GOOD, SHORT, BAD], [GOOD, BAD, BAD]),
        ([SHORT, NEAR_GOOD, SHORT, GOOD], [BAD, GOOD, GOOD, GOOD]),
        ([], []),
    ],
)
def test_ambiguous_blocks_inherit_neighbor_labels(labels, expected):
    assert propagate_labels(labels, edge=BAD) == expected


def test_decodes_entities_and_normalizes_whitespace():
    page = "<article><p> a&amp;lt;b\t&#233;&#x1F600;\n<i>i</i>n<br>line <a href=/>link</a><br> <br>next &unknown;"
    assert extract_page_text(page) == "a&lt;b é😀 in line link\n\nnext &unknown;"


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&;#='\" !-[?x",
                *"<p> </p> <li> <td> <svg> <a </div> <div> <![".split(),
                FIRST,
            ]
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        block == block.strip()
        for block in extract_page_text("".join(fragments)).split("\n\n")
    )


def test_handles_edge_case_pages(spark):
    long_html, nested_html = (
        f"<article>{f'<p>{FIRST}</p>' * 5000}",
        f"{'<div>' * 20_000}&#{'9' * 5000};{'</span>' * 20_000}",
    )
    rows = [
        (None, "u", ARTICLE_HTML),
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{LINKS}</nav>"),
        (4, "u", long_html),
    ]
    pages_df = make_adversarial_df(
        create_small_dataframe(
            spark,
            [*rows, rows[2], (5, "u", nested_html)],
            "page_id long, url string, html string",
        )
    )
    assert collect_sorted_tuples(extract_main_text(pages_df)) == [
        *(
            (None, "u", ARTICLE_TEXT),
            (1, None, ""),
            (2, "u", ""),
            (2, "u", ""),
            (3, "u", ""),
        ),
        *((4, "u", "\n\n".join([FIRST] * 5000)), (5, "u", "�")),
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_articles_from_sample_pages(spark, larger_dir):
    expected = []
    for page in read(larger_dir, "pages"):
        blocks = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1].split(
            "<p>"
        )
        text = "\n\n".join(
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(page_texts(spark, larger_dir)) == sorted(expected)
