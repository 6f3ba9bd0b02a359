"""Main text of pages: what is left out, and rows and pages out of the ordinary."""

import pytest

from dayloom.llm import html_text
from dayloom.llm.html_blocks import page_blocks

STORY = "The river rose by two metres overnight, and people in the lower town moved to the school."
PAGES = "page_id long, url string, html string, text string, n_chars string"


def text_of(body: str) -> str:
    return html_text.page_texts([f"<html><body>{body}</body></html>"], html_text.train_labeller())[0]


@pytest.mark.parametrize("page", [
    "<table><tr><td class=menu><a href=/>Home</a> <a href=/n>News</a></td><td><p>{}</p></td></tr></table>",
    "<table><tr><td class='navigation'><a href=/>Home</a></td></tr></table><article><p>{}</p></article>",
    "<article><p>{}</p><textarea>Type here</textarea><button>Send</button></article>",
    "<article><noscript>Turn on scripts</noscript><select><option>One<option>Two</select><p>{}</p></article>",
    "<article><p>{}</p></article></div></b></td>",
])
def test_menus_in_tables_and_form_controls_are_left_out(page):
    assert text_of(page.format(STORY)) == STORY


def test_unclosed_elements_keep_paths_short():
    blocks = page_blocks("<div>x" * 20_000)
    assert len(blocks) == 20_000 and {len(b.path) for b in blocks} == {1}
    named = page_blocks("".join(f"<div class=c{i}>x</ul>" for i in range(3000)))
    assert len(named) == 3000 and max(len(b.path) for b in named) <= 1024


def test_null_repeated_and_empty_pages_with_clashing_columns(spark):
    page = f"<article><p>{STORY}</p></article>"
    rows = [(1, "u", page, "old", "x"), (1, "u", page, "old", "x"), (2, None, None, None, None), (None, "u", "", "old", "x"), (3, "v", "<p", "", "")]
    out = html_text.extract_main_text(spark.createDataFrame(rows, PAGES))
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(
        [(1, "u", STORY), (1, "u", STORY), (2, None, ""), (None, "u", ""), (3, "v", "")], key=repr)
    assert html_text.extract_main_text(spark.createDataFrame([], PAGES)).count() == 0
