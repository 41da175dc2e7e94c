import time

import pytest

from orderlens.llm.html_text import extract_text, main_text, page_texts

PAGE = """<!DOCTYPE html><html><head><title>Rain</title><style>p{}</style></head><body class="page with-sidebar">
<header><h1>Daily</h1><nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav></header>
<div id="cookie-notice">This site sets cookies so that it can remember who you are and what you read.</div>
%s
<div class=sidebar><p>A long text beside the article that has nothing at all to do with what it says.</p></div>
<section id="comments"><p>First! I think that it has rained far too much for the people up there.</p></section>
<footer>&copy; Daily, all rights reserved</footer><script>document.write("<p>No</p>")</script></body></html>"""
PARTS = """<h2>Rain in  the north</h2><p>It rained for <b>many days</b> in the north, and rivers
rose over their banks.<br>Yes.<p class="ad">Buy rubber boots now, while there are any left to buy.</p>
<p>More is to come &amp; soon, says the office for weather, which has been right about this before.</p>
<form><label>Your mail</label><button>Send</button></form>"""
TEXT = ("Rain in the north\nIt rained for many days in the north, and rivers rose over their banks. Yes.\n"
        "More is to come & soon, says the office for weather, which has been right about this before.")


def test_article_without_its_surroundings():
    assert main_text(PAGE % f"<article>{PARTS}</article>") == TEXT
    assert main_text(PAGE % f"<div class=content>{PARTS}</div>") == TEXT


LONG = "It is described here at some length how all of this was done and what came of it in the end."


@pytest.mark.parametrize("part", [
    f'<section id="search-methods"><h2>Search</h2><p>{LONG}</p></section>', f'<div class="share-prices">Prices\n{LONG}</div>',
    f'<h2 id="related-work">Related work</h2><p>{LONG}</p>', f'<section id="discussion"><h2>Discussion</h2><p>{LONG}</p></section>',
    f'<div class="withSidebar">{LONG}</div>', f'<h2 id="comments">Comments of the judges</h2><p>{LONG}</p>'])
def test_sections_of_the_article_stay_whatever_their_names(part):
    found = main_text(f"<article><h1>How it was done</h1><p>{LONG}</p>{part}<p>{LONG}</p></article>")
    assert found.count(LONG) == 3 and len(found.split("\n")) == (4 if part.startswith("<div") else 5)


@pytest.mark.parametrize("name", ["comments-wrapper", "comment-content", "sidebar page-sidebar", "cookie-notice no-print",
                                  "newsletterBox", "ad ad-top", "post-comments", "reader_comments comments__list"])
def test_surroundings_go_by_their_names(name):
    for at in ("class", "id"):
        part = f'<div {at}="{name}"><p>{LONG}</p><div class=text>{LONG}</div></div>'
        assert main_text(f"<article><p>Once. {LONG}</p>{part}</article>{part}") == f"Once. {LONG}"


def test_stray_end_tags_take_little_time():
    began = time.time()
    assert main_text("<article><div>" + "<b><div>x" * 5000 + "</section></p></ul>" * 35_000 + "</article>").count("x") == 5000
    assert time.time() - began < 5


def test_broken_pages():
    assert main_text("") == main_text("<nav><a href=x>Home</a>") == main_text("<script>x") == ""
    assert main_text("<article><p>One word<p>Two</article><foo") == "One word\nTwo"
    assert main_text("<article>" + "<div>" * 5000 + "deep") == "deep"
    assert main_text("<p>5 < 6 and \"7\" > 6</p>") == '5 < 6 and "7" > 6'


def test_tables(spark, data_dir):
    rows = page_texts(spark, f"{data_dir}/odd").collect()
    assert len(rows) == 250 and all(row["n_chars"] == len(row["text"]) for row in rows)
    odd = spark.createDataFrame([(None, None, "x"), (1, "<p>some words here</p>", "y")], "page long, html string, text string")
    assert sorted(row["text"] for row in extract_text(odd).collect()) == ["", "some words here"]
    assert extract_text(odd.limit(0)).count() == 0
