from __future__ import annotations

import pytest

from fleetlake.llm.main_text import Page, extract_main_text

PROSE = "A sentence, with a comma, that goes on for long enough to count as text of the article number {}."

#: Invented pages, with the numbers of the sentences that are their main text.
PAGES = {
    "article": ("<nav><a href=/>Home</a></nav><article><h1>{0}</h1><p><b>{1}<br><p>{2}</article><footer>{3}</footer>", [0, 1, 2]),
    "scored": (
        "<header>{0}</header><div><div class='sidebar'><p>{1}</p></div><div><h2>{2}</h2><p>{3}</p><p>{4}</p></div></div>"
        "<div id=comments><p>{5}</p></div>",
        [2, 3, 4],
    ),
    "links": ("<div><ul>" + "<li><a href=x>{0}</a>" * 9 + "</ul></div><div><p>{1}<p>{2}</div>", [1, 2]),
    "inside": ("<main><section><p>{0}</p></section><form><p>{1}</p></form><section><p>{2}</p><div hidden>{3}</div></section></main>", [0, 2]),
    "scripts": ("<script>'<p>{0}</p>'</script><style>{1}</style><!-- <p>{2}</p> --><p>{3}</p>", [3]),
    "wrapper": (
        "<div class='content-sidebar-wrap'><main><div class='content has-sidebar'><p>{0}<p>{1}</div></main>"
        "<div class=sidebar><p>{2}</div></div>",
        [0, 1],
    ),
    "wrapped article": ("<p>{0}</p><div class='no-comments'><article><p>{1}<p>{2}</article></div>", [1, 2]),
    "wrapper inside": ("<article><div class='content has-sidebar'><p>{0}<p>{1}<div class=sidebar><p>{2}</div></div></article>", [0, 1]),
    "plain wrapper": ("<div class='header-content'><p>{0}<p>{1}<p>{2}</div><div class=cookie-notice><p>{3}</div>", [0, 1, 2]),
    "ad-free": ("<div class='content ad-free'><p>{0}<p>{1}</div>", [0, 1]),
    "long comments": (
        "<article><p>{0}</article><div id=comments><article class=comment><p>{1}<p>{2}</article><article><p>{3}<p>{4}</article></div>",
        [0],
    ),
    "long notice": ("<div class=cookie-consent><p>{1}<p>{2}<p>{3}</div><div><p>{0}</div>", [0]),
    "id of a section": ("<article><p>{0}<section id='related-work'><h2>{1}</h2><p>{2}</section><section id=newsletter-signup><p>{3}</section></article>", [0, 1, 2]),
    "ids of headings": (
        "<article><h1 id='search-trees'>{0}</h1><p>{1}<h2 id='header-files'>{2}</h2><p>{3}<h2 id=comments>{4}</h2></article>",
        [0, 1, 2, 3],
    ),
    "title in a header": (
        "<header class=site-header><h1>{5}</h1></header><article><header class='entry-header'><h1>{0}</h1></header><p>{1}"
        "<header class=header><h2>{2}</h2></header><div class=post-header><h2>{3}</h2></div><p>{4}</article>",
        [0, 1, 2, 3, 4],
    ),
    "form around the page": (
        "<form id=aspnetForm action=x><nav>{4}</nav><article><h1>{0}</h1><p>{1}</article><footer>{3}</footer></form>", [0, 1],
    ),
    "form around plain text": ("<form><div><p>{0}<p>{1}</div><div class=footer>{2}</div></form>", [0, 1]),
    "beside": ("<div><p>{0}</p><ul><li>{1}<li>{2}</ul></div>", [0, 1, 2]),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text_of_a_page(name):
    source, kept = PAGES[name]
    texts = [PROSE.format(i) for i in range(9)]
    assert Page(source.format(*texts)).main_text() == "\n\n".join(texts[i] for i in kept)


@pytest.mark.parametrize("title, kept", [("Cookie &amp; header formats", True), ("Something else", False)])
def test_an_id_made_from_the_heading(title, kept):
    """Documentation generators name a plain container after its heading."""
    more = "".join(f"<p>{PROSE.format(i)}" for i in range(3))
    source = f"<div><p>{PROSE}{more}<div id='cookie-header-formats'><h2>{title}</h2><p>Its text, which is long enough to count.</div></div>"
    assert ("Its text" in Page(source).main_text()) == kept


def test_references_and_white_space():
    assert Page("<p>a &amp; b&nbsp;&#233;\n\t c&lt;d <i>e</i>f<br>g").main_text() == "a & b é c<d ef g"


@pytest.mark.parametrize("source", ["", " ", "<", "<p", "</p></div>", "<a b='>", "<!--", "<script>", "<div>" * 5000, "&", "<p>" * 5000])
def test_broken_pages(source):
    assert isinstance(Page(source).main_text(), str)


def test_rows(spark):
    pages = spark.createDataFrame([(1, None, "t"), (2, "", "t"), (None, "<p>héllo", "t"), (1, "x" * 100000, "t")], "page_id long, html string, text string")
    found = sorted((tuple(r) for r in extract_main_text(pages).collect()), key=repr)
    assert found == sorted([(1, "", 0), (2, "", 0), (None, "héllo", 5), (1, "x" * 100000, 100000)], key=repr)
