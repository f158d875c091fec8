"""Main texts of web pages, against the articles that the pages were made around."""

import re
from html import unescape

from orderlake.llm.page_text import extract_text, main_text
from orderlake.llm.queries import page_texts
from orderlake.session import read_table

# Made up for the tests.
PROSE = ("The river runs past the old stone house, under the bridge and out to the sea, "
         "where green light falls on the water.")


def test_surroundings_are_left_out_of_a_page_without_article_element():
    page = f"""<body class="no-comments"><div id="header"><h1>The site</h1><p>{PROSE}</p></div>
        <div class="wrap has-sidebar"><div class="content"><h1>Title</h1><p>{PROSE}<p>Short.
        <div class="related">More: <a href="/x">other</a></div><ul><li>one<li>two</ul>
        <form><p>Sign up</p><input><button>Go</button></form></div>
        <div class="sidebar">{PROSE}</div></div>
        <div class="cookieNotice">{PROSE * 4}</div>
        <section id="comments"><article class="comment"><p>{PROSE * 9}</p></article></section>
        <footer>The end</footer>"""
    assert main_text(page) == f"Title\n{PROSE}\nShort.\none\ntwo"


def test_article_is_kept_whole_with_the_headings_of_its_header():
    page = f"""<body><header><h1>The site</h1></header><main><article>
        <header><h1>Title</h1><p class="byline">By me</p></header>
        <section><p>A&nbsp;b &lt;c&gt; &#233;<br>d <b>bold</b>ly</p></section>
        <section><h2>Part</h2><p>{PROSE}</p><table><tr><td>1<td>2</table></section>
        <aside>{PROSE}</aside></article><div class="ad">{PROSE * 5}</div></main>"""
    assert main_text(page) == f"Title\nA b <c> é d boldly\nPart\n{PROSE}\n1\n2"


def test_menus_without_a_name_and_whole_page_forms():
    menu = "<ul><li><a>Home</a><li><a>News</a><li><a>About us</a></ul>"
    assert main_text(f"<form><div>{menu}<h2>T</h2><p>{PROSE}</p>{PROSE}<input></div></form>") == f"T\n{PROSE}\n{PROSE}"


def test_sections_beside_the_best_one_belong_to_the_text():
    page = f"""<div id="page"><h1>Title</h1><div class="part"><p>{PROSE * 3}</p></div>
        <div class="part"><p>End.</p></div><div class="x"><a href="/">Back</a></div></div>"""
    assert main_text(page) == f"Title\n{PROSE * 3}\nEnd."


def test_broken_markup():
    assert main_text("plain <b>text") == "plain text"
    assert main_text('<p>one<script>"</p>"</script><p>two<!-- open <p>three') == "one\ntwo"
    assert main_text('<p>kept<p class="cut') == "kept"
    assert main_text("<div>" * 5000 + "deep") == "deep"
    for many in ("<!--", "<a ", "<", '<a b="', "</p>", "<li>", "&"):
        main_text(many * 20000)


def test_odd_pages(spark):
    page = f"<article><p>{PROSE}</p></article>"
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (None, "u", page, None), (3, "v", page, "y"), (3, "v", page, "y"),
            (4, "long", f"<article>{page * 3000}</article>", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(map(tuple, extract_text(pages).collect()), key=repr)
    assert got == sorted([(1, "u", ""), (2, None, ""), (None, "u", PROSE), (3, "v", PROSE), (3, "v", PROSE),
                          (4, "long", "\n".join([PROSE] * 3000))], key=repr)
    assert extract_text(pages.limit(0)).collect() == []


def test_stored_pages_give_exactly_their_articles(spark, stored_dir):
    """The stored pages mark their article, so cutting it out by its tags gives the same text."""
    def article(html: str) -> str:
        inner = html.split("<article>")[1].split("</article>")[0]
        blocks = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>", "", inner).replace("<br>", " "))
        return "\n".join(" ".join(unescape(b).split()) for b in blocks if b.strip())

    expected = {row.page_id: article(row.html) for row in read_table(spark, stored_dir, "pages").collect()}
    got = page_texts(spark, stored_dir).collect()
    assert {row.page_id: row.text for row in got} == expected
    assert all(row.n_chars == len(row.text) for row in got)
