"""Main text of pages. The hand-written pages are made up for the tests."""

import html
import re

import pytest

from gaugeline.llm import queries
from gaugeline.llm.extraction import extract_main_text
from tests.support import brute_force
from tests.support.compare import assert_same_rows, to_records, to_tuples
from tests.support.rows import create_dataframe

ONE = "The river rose in the night, as it does each spring, and the ferry stayed at its mooring."
SECOND_PARAGRAPH = "By noon, though, the water had fallen far enough for the first crossing, with six aboard."
COMMENT_TEXT = "I think, and I have said so before, that the bridge, the road, and the ferry all need work."
MENU_HTML = "<ul>" + '<li><a href="/x">Weather, sport, and more</a>' * 12 + "</ul>"
ARTICLE_HTML = f"<p>{ONE}<p>{SECOND_PARAGRAPH}</p>"
COMMENT_HTML = f'<div><a href="/u">reader</a><p>{COMMENT_TEXT}</p></div>'

# Maps each test case name to (page HTML, expected article lines).
HTML_PAGES = {
    "marked up": (
        f"<header><h1>Gazette</h1></header><nav>{MENU_HTML}</nav><main><article><header><h1>Flood</h1>"
        f'<p>By A. Writer</header>{ARTICLE_HTML}<div class="adSlot">{COMMENT_TEXT}</div><form>{COMMENT_TEXT}</form>'
        f'<section id="comments">{COMMENT_HTML * 30}</section></article></main><aside>{COMMENT_TEXT}</aside>',
        ["Flood", ONE, SECOND_PARAGRAPH],
    ),
    "unmarked": (
        f"<div>{MENU_HTML}</div><div><h2>Flood</h2><div>{ARTICLE_HTML * 2}<p>Yes.</div>"
        f"<div>{COMMENT_HTML * 3}</div></div><div>We use cookies.</div>",
        ["Flood", ONE, SECOND_PARAGRAPH, ONE, SECOND_PARAGRAPH, "Yes."],
    ),
    "short, above a long thread": (
        f"<div><p>{COMMENT_TEXT}</div><div><h1>Flood</h1><p>{ONE}</div><div>{COMMENT_HTML * 30}</div>",
        ["Flood", ONE],
    ),
    "split in siblings": (
        f'<div class="a">{ARTICLE_HTML * 3}</div><div>{MENU_HTML}</div><div class="a"><p>End.</div>'
        f"<div>{ARTICLE_HTML * 2}</div><div><p>Buy now</div>",
        [ONE, SECOND_PARAGRAPH] * 3 + ["End."] + [ONE, SECOND_PARAGRAPH] * 2,
    ),
    "links inside": (
        f'<article><p>{ONE} <a href="/m">Map</a></p>{MENU_HTML}<ol><li>Oars<li>Rope</ol></article>',
        [f"{ONE} Map", "Oars", "Rope"],
    ),
    "wrapped in a form": (
        f'<form><div class="page has-sidebar"><h1>Flood</h1>{ARTICLE_HTML}</div></form>',
        ["Flood", ONE, SECOND_PARAGRAPH],
    ),
    "laid out in a table": (
        f"<table><tr><td>{MENU_HTML}<td>{ONE}<br>{SECOND_PARAGRAPH}</table>",
        [ONE, SECOND_PARAGRAPH],
    ),
    "not shown": (
        '<title>T</title><script>a = "</p><p>x"</script><style>p{}</style><!-- <p>x -->'
        f"<div><p title='a>b'>{ONE}<svg><text>x</text></svg><p hidden>x"
        f'<p><span style="display: none"><span>x</span>x</span>{SECOND_PARAGRAPH}<button>x</div>',
        [ONE, SECOND_PARAGRAPH],
    ),
    "references and spaces": (
        "<P>  a&nbsp;&amp;\n b&#x1F642;&lt;i&gt; <B>c</B>d 1 < 2 &am &#"
        + "9" * 5000
        + ";",
        ["a & b🙂<i> cd 1 < 2 &am \ufffd"],
    ),
    "tie": ("<article>first</article><article>later</article>", ["first"]),
    "deep": ("<div>" * 20_000 + ONE, [ONE]),
    "long": (f"<article>{ARTICLE_HTML * 5000}", [ONE, SECOND_PARAGRAPH] * 5000),
    "cut off": (f"<p>{ONE}</p>" + '<a href="' * 50_001, [ONE]),
    "only furniture": (
        f"<nav>{MENU_HTML}</nav><div>{MENU_HTML}</div><footer>{COMMENT_TEXT}</footer>",
        [],
    ),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = create_dataframe(
        spark,
        [(name, page) for name, (page, _) in HTML_PAGES.items()],
        "a STRING, html STRING",
    )
    return {row["a"]: row for row in to_records(extract_main_text(pages))}


@pytest.mark.parametrize("name", HTML_PAGES)
def test_extracts_article_text(extracted, name):
    text = "\n".join(HTML_PAGES[name][1])
    assert (extracted[name]["text"], extracted[name]["n_chars"]) == (text, len(text))


def test_keeps_duplicates_overwrites_conflicting_columns_and_handles_empty_input(spark):
    pages = create_dataframe(
        spark, [("<p>a", "old", "old")] * 2, "html STRING, text STRING, n_chars STRING"
    )
    assert to_tuples(extract_main_text(pages)) == [("<p>a", "a", 1)] * 2
    assert to_tuples(extract_main_text(pages.limit(0))) == []


def test_main_text_of_recorded_pages_matches_article_element(spark, large_dir):
    expected = []
    for page in brute_force.table(large_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_main_text(spark, large_dir), expected)
