import time

import pytest

from postline.llm.main_text import main_text

LONG = "<p>" + "The river ran past the old stone house and on to the sea. " * 6 + "</p>"
MENU = "<div>" + "".join(f"<a href=/{i}>Some other page {i}</a> " for i in range(30)) + "</div>"


@pytest.mark.parametrize(
    "page",
    [
        f"<div id=post><h1>Title</h1><div class=intro>Short intro</div><div class=body>{LONG * 8}</div></div>",
        f"<div id=post><h1>Title</h1><section>{LONG * 8}</section><section><p>Short intro</p></section></div>",
        f"<article><h1>Title</h1>{LONG * 8}</article><article><p>Short intro</p></article>",
    ],
)
def test_short_parts_beside_the_body_stay(page):
    text = main_text(f"<html><body>{MENU}{page}</body></html>")
    assert "Title" in text and "Short intro" in text and text.count("The river") == 48
    assert "other page" not in text


def test_an_articles_own_header_stays():
    page = f'<div class="site-header">Site name</div><article><header class="entry-header"><h1>Title</h1></header>{LONG * 8}</article>'
    text = main_text(f"<html><body>{page}</body></html>")
    assert text.startswith("Title\n\nThe river") and "Site name" not in text


@pytest.mark.parametrize(
    "page",
    [
        f'<article><h2 id="login">Title</h2>{LONG}<section id="comments-in-code"><h2 id="related-work">End</h2></section></article>',
        f'<article><p class="ad">Buy now<div><h2>Title</h2>{LONG}<p>End</div></article>',
        f'<article><ul><li class="share">Buy now<li>Title<li>{LONG}<li>End</ul></article>',
        f'<table><tr><td class="nav">Buy now<td><h2>Title</h2>{LONG}<p>End</table>',
        f'<div><div class="post-header"><h1>Title</h1></div>{LONG * 3}<p>End</div>',
    ],
)
def test_articles_keep_what_looks_like_furniture_or_follows_it(page):
    text = main_text(f"<html><body>{page}</body></html>")
    assert text.startswith("Title") and text.endswith("End") and "The river" in text and "Buy now" not in text


def test_an_articles_comments_go():
    text = main_text(f'<article><h1>Title</h1>{LONG}<section id="comments"><p>I disagree</p></section></article>')
    assert "The river" in text and "disagree" not in text


def test_time_grows_in_proportion_to_nesting():
    begin = time.perf_counter()
    assert main_text("<div>" * 100_000 + "deep") == "deep"
    assert main_text("<div><li><td>" * 30_000 + "deep") == "deep"
    assert time.perf_counter() - begin < 20
