import html
import re
import time

import pytest
from table_folders import data_root

from tidemark.llm.html_text import extract_text, main_text, main_text_report

# A made-up page with every kind of part that is not the article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style></head><body class="has-sidebar">
<header><a href="/">Site</a></header><nav><ul><li><a>One</a></li><li><a>Two</a></li></ul></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Fish &amp; chips</h1><!-- no --><p>First <b>bo</b>ld&nbsp;text.<p>Second<br>line
<div class="ad">Buy</div><aside>More</aside><p>Be.</p><form><input value=x><label>Mail</label></form></article>
<section id="comments"><p>Nice post, long long comment</p></section><script>var t="</p>";</script><footer>&copy; us</footer></body></html>"""


def test_keeps_the_article_alone():
    assert main_text(PAGE) == "Fish & chips First bold text. Second line Be."
    assert main_text(PAGE[:PAGE.index("&nbsp;text")]) == "Fish & chips First bold"


def test_pages_without_an_article_element():
    body = "".join(f"<p>Paragraph {i} with some words in it.</p>" for i in range(5))
    page = f"<ul class=menu><li>a<li>b<li>c</ul><div>{body}</div><ul class=nav><li>x<li>y<li>z</ul><p>tiny</p>"
    assert main_text(page) == " ".join(f"Paragraph {i} with some words in it." for i in range(5))


def test_classes_hide_only_parts_that_they_name():
    text = " ".join(f"Paragraph {i} with some words in it." for i in range(5))
    body = "".join(f"<p>Paragraph {i} with some words in it.</p>" for i in range(5))
    for wrapper in ("div class='site has-sidebar'", "div class='content no-sidebar'", "div class='navy'", "article class='post comments-open'",
                    "article class='widget'", "main id='share'", "div class='page sidebar'"):
        page = f"<body><div class='ad'>Buy</div><{wrapper}>{body}<div class='Share_Buttons'>Tell</div></{wrapper.split()[0]}><div id=comments>Nice</div>"
        assert main_text(page) == text, wrapper
    assert main_text(f"<div class=widget><article>{body}</article></div><p>x") == text
    assert main_text("<div class=ad>Buy this and that</div><article></article>") == ""


def test_short_stretches_beside_a_long_text_stay():
    intro, body, end = "Intro words. " * 25, "Body words here. " * 30, "The end."
    toc, advert = "<nav><ul><li>a<li>b<li>c<li>d</ul></nav>", "<div class=ad><p>x<p>y<p>z</div>"
    text = " ".join([intro.strip(), *[body.strip()] * 20, end])
    for block, around in (("p", "div"), ("div", "div"), ("p", "body"), ("li", "ul")):
        paragraphs = f"<{block}>{body}</{block}>" * 20
        page = f"<{around}><{block}>{intro}</{block}>{toc}{paragraphs}{advert}<{block}>{end}</{block}></{around}>"
        assert main_text(page) == text, block
        assert main_text(f"<{around}><p>{intro}</p>{toc}<section>{paragraphs}</section>{advert}<p>{end}</p></{around}>") == text
    assert main_text(f"<div><p>{intro}</p>{toc}<p>{body * 20}</p></div>") == f"{intro}{body * 20}".strip()


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "plain words", None), (4, "<p>" * 3000 + "deep", "x"), (5, "<nav>menu</nav>", "x"), (5, "a &am", "x"), (None, "<", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, size string")
    assert [r.text for r in extract_text(pages).collect()] == ["", "", "plain words", "deep", "", "a &am", "<"]
    assert extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("mark", ["class=comments", "class='post-comments'", "id=comments_section", "class='ad-slot'", "class='ad-slot-3 wide'", "class=sponsored"])
def test_comments_and_adverts_longer_than_the_article_go(mark):
    added = "<p>A remark that is not part of what the author wrote.</p>" * 30
    body = "<h1>Title</h1><p>What the author wrote in a few words.</p>"
    text = "Title What the author wrote in a few words."
    for page in (f"<article>{body}<div {mark}>{added}</div></article>", f"<article>{body}</article><div {mark}>{added}</div>", f"<div>{body}<div {mark}>{added}</div></div>",
                 f"<div class=widget>{body}<div {mark}>{added}</div></div>"):
        assert main_text(page) == text
    assert main_text(f"<body><div {mark}>{body}</div></body>") == text  # there is nothing else


def test_an_introduction_in_a_container_of_its_own_stays():
    intro, body = "A short introduction that says what the long text below is about.", "Body words here, as many as it takes. " * 300
    toc = "<nav><ul><li>a<li>b<li>c<li>d</ul></nav>"
    links = "<div><a>Home page</a> <a>All of the news</a> <a>Who we are and what we do</a></div>"
    assert main_text(f"<div>{intro}</div>{toc}<div><p>{body}</p></div>{toc}{links}") == f"{intro} {body.strip()}"


def test_time_grows_with_the_length_of_a_page():
    start = time.monotonic()
    assert main_text("<li>x</u>" * 120_000).count("x") == 120_000  # 1 MB of end tags that close nothing
    assert main_text("<div>" * 50_000 + "x" + "</b></div>" * 50_000) == "x"
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_report_over_the_tables(spark, name):
    """The pages in these tables have one plain article each, or are cut off."""
    folder = f"{data_root()}/{name}"
    want = []
    for r in spark.read.parquet(f"{folder}/pages.parquet").collect():
        article = re.search("<article>(.*?)(</article>|<[^>]*$|$)", r.html or "", re.S)
        text = re.sub("<(?!/?b>)[^>]*>", " ", article[1]).replace("<b>", "").replace("</b>", "") if article else ""
        text = " ".join(html.unescape(text).split())
        want.append((r.page_id, r.url, text, len(text)))
    assert any(w[3] for w in want)
    assert sorted(map(tuple, main_text_report(spark, folder).collect()), key=str) == sorted(want, key=str)
