"""Main text of made-up pages, each with the clutter that real pages have."""

import time

from kessan.llm.main_text import main_text, page_texts

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style><script>var t="</p>";</script></head>
<body class="with-sidebar"><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="ad">Buy this long and wordy thing
now, it is a bargain for everyone.</div><article><h1>Head &amp; line</h1><p><b>First&nbsp;part,<br>second   part.<p>Short.</p>
<form><label>Mail</label><input name=x></form><ul><li>One</li><li>T<i>w</i>o</li></ul>
<p>A longer paragraph that says what the page is about, in many words.</p><div id="comments"><p>Nice page, I like it.</p></div>
</article><aside>More</aside><div class="cookie-notice">We use cookies</div><footer>&copy; me</footer></body></html>"""


def test_article_without_clutter():
    assert main_text(PAGE) == ("Head & line\nFirst part, second part.\nShort.\nOne\nTwo\n"
                               "A longer paragraph that says what the page is about, in many words.")


def test_page_without_article_element():
    body = "<div class=top><a href=/>Home</a></div><div class=c><p>" + "</p><p>".join(
        ["Many words make a paragraph that is long enough to stand out.", "Yes.", "And here is another one, just as long as that."]) + "</p></div>"
    assert main_text(f"<html><body>{body}</body></html>").split("\n")[-2:] == ["Yes.", "And here is another one, just as long as that."]


BODY = "<h2>Title</h2><p>The first paragraph says at some length what the page is about.</p><p>Short.</p>"
TEXT = "Title\nThe first paragraph says at some length what the page is about.\nShort."
CLUTTER = ("<nav><a href=/>Home</a> Menu</nav>", "<div class=sidebar>Other things to read on this site, in a few words.</div>"
           "<div id=comments><p>" + "A reader has much more to say about this than the page itself. " * 9 + "</p></div><footer>Us</footer>")


def test_body_inside_a_marked_container():
    for begin, end in (("<form id=aspnetForm>", "</form>"), ("<div class='wrapper has-sidebar'>", "</div>"),
                       ("<form><div class='with-sidebar'>", "</div></form>"), ("<header>", "</header>")):
        for inner in (BODY, f"<article>{BODY}</article>", f"<main>{BODY}</main>", f"<div>{BODY}</div>"):
            for page in (begin + CLUTTER[0] + inner + CLUTTER[1] + end, CLUTTER[0] + begin + inner + end + CLUTTER[1]):
                assert main_text(f"<html><head><title>T</title></head><body>{page}</body></html>") == TEXT, page
    assert main_text("<form><main><p>Few words.</p></main></form>") == "Few words."
    assert main_text(f"<head><title>T</title><body>{BODY}") == TEXT  # the head's end tag may be left out


def test_marks_stay_where_the_body_is_elsewhere():
    teasers = "<aside>" + "<article><p>Read this other page as well, it is about something else.</p></article>" * 9 + "</aside>"
    assert main_text(f"<article>{BODY}</article>{teasers}") == TEXT
    assert main_text(f"<main>{BODY}<form><label>Mail</label></form></main>{CLUTTER[1]}") == TEXT


def test_marks_in_compound_class_names():
    for name in ("page-footer", "comment-body", "comment-content", "post-navigation", "sidebar-content", "main-menu", "related-articles"):
        for page in (f"<article>{BODY}</article><div class='{name}'><p>Something else.</p></div>",
                     f"<div class=content>{BODY}<div class='x {name}'><p>Something else, said in a few more words than that.</p></div></div>"):
            assert main_text(page) == TEXT, name
    assert main_text(f"<div class='page-content'><div class=entry-header><h1>Head</h1></div>{BODY}</div>") == "Head\n" + TEXT


def test_table_parts_without_end_tags():
    cells = [f"Cell {k} says a little more than nothing at all." for k in range(100_000)]
    started = time.process_time()
    text = main_text("<table><tbody><tr>" + "<tr>".join("<td>" + "<td>".join(cells[k:k + 10]) for k in range(0, len(cells), 10)) + "</table>")
    assert text.split("\n") == cells and time.process_time() - started < 30
    nested = main_text("<table><tr><td>One<table><tr><td>Two<td>Three</table>Four<td>Five</table>")
    assert nested == "One\nTwo\nThree\nFour\nFive"


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, "u", ""), (3, None, "just text &lt;b&gt; \U0001F600"), (3, "u", "<p>" * 3000 + "deep"),
            (4, "u", "<nav>only a menu</nav>"), (5, "u", "<p>unclosed <b>tags <script>x")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = {(r.page_id, r.url): (r.text, r.n_chars) for r in page_texts(pages).collect()}
    assert got == {(1, "u"): ("", 0), (2, "u"): ("", 0), (3, None): ("just text <b> \U0001F600", 15), (3, "u"): ("deep", 4),
                   (4, "u"): ("", 0), (5, "u"): ("unclosed tags", 13)}
    assert page_texts(pages.limit(0)).count() == 0
