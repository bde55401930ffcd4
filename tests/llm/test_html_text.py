import html
import re
import time

import pytest

from loanlake.llm.html_text import LineBlockConfig
from loanlake.llm.queries import page_main_text
from tests.llm.corpora import assert_same_rows, generate_text

A, B, C = (generate_text(seed, 40) for seed in range(3))
MENU_HTML = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in generate_text(9, 30).split()
)

main_text = LineBlockConfig().main_text


def test_main_text_matches_article_blocks(spark, corpus, rows_of):
    def extract_article_text(page):
        inner_html = (page or "").split("<article>")[-1].split("</article>")[0]
        blocks = re.split(r"</?(?:p|h1|br)>", inner_html.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in rows_of(corpus, "pages")
    ]
    assert_same_rows(
        page_main_text(spark, corpus).collect(),
        ((*row, len(row[2])) for row in expected),
    )


def test_text_density_finds_main_text_without_semantic_markup():
    page = f"""<body><div><div>My site</div><div><ul>{MENU_HTML}</ul></div></div>
        <div><div><h2>Title</h2><p>{A}</p><p>Yes.</p><div>{B}</div><p>The end.</p></div></div>
        <div><div>{generate_text(7, 17)}</div></div><div><div>All rights reserved</div></div>"""
    assert main_text(page) == f"Title\n{A}\nYes.\n{B}\nThe end."


def test_extraction_resumes_after_low_density_gap():
    page = f"<div><div>{A}</div></div><div><div>Buy now</div></div><div><div>{B}</div></div>"
    assert main_text(page) == f"{A}\n{B}"


@pytest.mark.parametrize(
    "layout", ["<div>{}</div>{}", "<main>{}</main>{}", "<main>{}{}</main>"]
)
def test_teasers_in_article_tags_do_not_replace_main_text(layout):
    teasers = (
        f"<article><h3><a href=/next>Next</a></h3><p>{generate_text(7, 8)}</p></article>"
        * 2
    )
    page = layout.format(f"<h1>Title</h1><p>{A}</p><p>{B}</p><p>{C}</p>", teasers)
    assert main_text(page) == f"Title\n{A}\n{B}\n{C}"


@pytest.mark.parametrize("site, tag", [("", "h1"), ("", "h2"), ("<h1>Site</h1>", "h1")])
def test_prefers_short_article_to_longer_text_without_semantic_markup(site, tag):
    page = (
        f"{site}<article><{tag}>Title</{tag}><p>Short.</p></article><div>{A} {B}</div>"
    )
    assert main_text(page) == "Title\nShort."


@pytest.mark.parametrize(
    "opening, closing", [("<article>", "</article>"), ("<div>", "</div>")]
)
@pytest.mark.parametrize(
    "furniture",
    [
        "<aside><p>{}</p></aside>",
        '<div class="cookie-notice"><div>{}</div></div>',
        "<section id=userComments><article><p>{}</article></section>",
        "<form><label>Name</label><p>{}</p><input></form>",
        "<div role='navigation'>{}</div>",
        '<p style="display: none">{}</p>',
        '<span class="ad">{}</span>',
        "<script>if (a < b) write('</p>{}')</script>",
        "<!-- <p>{}</p> -->",
        "<FOOTER>{}</FOOTER>",
    ],
)
def test_removes_boilerplate_at_any_position(furniture, opening, closing):
    boilerplate = furniture.format(C * 3)
    page = f"{boilerplate}{opening}<h1>Title</h1><p>{A}</p>{boilerplate}<p>Short.</p>{closing}{boilerplate}"
    assert main_text(page) == f"Title\n{A}\nShort."


@pytest.mark.parametrize(
    "content",
    [
        '<h2 id="binary-search">{}</h2>',
        '<h3><span id="Social_history">{}</span></h3>',
        '<pre><code><span class="token comment">{}</span></code></pre>',
        '<div class="entry category-legal tag-cookies hasComments">{}</div>',
    ],
)
def test_keeps_content_with_boilerplate_like_ids_or_classes(content):
    advert = f'<div class="has-image ad">{C}</div>'
    page = f"<article><p>{A}</p>{content.format('Kept.')}{advert}<p>{B}</p></article>"
    assert main_text(page) == f"{A}\nKept.\n{B}"


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>a &amp;lt; b&nbsp;&#233;&#x1F600; &copy;\n\t c</p>", "a &lt; b é😀 © c"),
        (
            "<p>un<b>bro</b>ken <a title='a > b' href=x>link</a> and 1 < 2",
            "unbroken link and 1 < 2",
        ),
        ("<article><header><h1>Title</h1></header>Hi</article>", "Title\nHi"),
        (
            "<form><div class=has-sidebar><h1>Title</h1><p>Text</div></form>",
            "Title\nText",
        ),
        ("<header><h1>Site</h1></header><main><ul><li>a<li>b</ul></main>", "a\nb"),
        ("<title>Tab</title><p>Cut <a href='x", "Cut"),
        ("<p>&#" + "9" * 5000 + ";</p>", "�"),
        (f"<ul>{MENU_HTML}</ul>", ""),
    ],
)
def test_handles_markup_edge_cases(page, expected):
    assert main_text(page) == expected


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", "<div>", "</div>", "<b>x", "<!--", "<script ", '<a b="', "<nav>x"],
)
def test_parses_malformed_markup_in_linear_time(piece):
    start = time.process_time()
    main_text(piece * 50_000)
    assert time.process_time() - start < 3
