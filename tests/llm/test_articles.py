import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlake.llm import queries
from cohortlake.llm.articles import extract_articles, extract_main_text
from tests.llm import corpus

ONE, TWO, THREE = (
    f"Paragraph {word} tells of the river, the mill, the miller and that year's long dry summer."
    for word in ("one", "two", "three")
)
PROMO_TEXT = "Buy now, pay later, and tell all your friends, relatives and neighbours about this offer."
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
MENU = "<ul>" + f'<li><a href="/">{PROMO_TEXT}</a></li>' * 6 + "</ul>"


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{MENU}</div><div>{BODY}</div><div>Imprint and terms</div>",
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><main>{BODY}</main><footer>{PROMO_TEXT}",
        f"<article>{BODY}</article><div id=comments>{f'<article><p>{PROMO_TEXT}</article>' * 30}</div>",
        f"<article>{BODY}</article><section><h2>Said below</h2>{f'<p>{PROMO_TEXT}</p>' * 9}</section>",
        f"<article><p>{ONE}<aside>{PROMO_TEXT}</aside><p>{TWO}<div class='adSlot ad'>{PROMO_TEXT}</div>"
        f"<form><p>{PROMO_TEXT}<input></form><p hidden>{PROMO_TEXT}<p>{THREE}{MENU}</article>",
        f"<div class='cookie-notice'><p>{PROMO_TEXT}</div><div class='page has-sidebar'>{BODY}</div>",
        f"<article><section><p>{ONE}</section><section><ul><li>{TWO}<li>{THREE}</ul></section>",
        f"<div><div class=part><p>{ONE}<p>{TWO}</div>{MENU}<div class=part><p>{THREE}</div></div>",
        f"<table><tr><td>{MENU}<td>{ONE}<br><br>{TWO}<br>{THREE}<tr><td>Imprint</table>",
        f"<form><div class=menu>{MENU}</div><main>{BODY}</main></form>",
        f"<title>Site</title><script>var a='</p>{PROMO_TEXT}'</script><style>p{{}}</style>"
        f"<!-- {PROMO_TEXT} -->{BODY}",
        f"<div class=c1>{BODY}</div><div class=c2><p>{PROMO_TEXT}</div>",
        f"<div>{BODY}</div><div><h3>9 comments</h3>{f'<div><p>{PROMO_TEXT}</div>' * 9}</div>",
        f"<header><h1>Site</h1></header><div class='post comments-open'><h1></h1>{BODY}</div>",
        f"<article><header><h1>{ONE}</h1></header><p>{TWO}<p>{THREE}<footer>{PROMO_TEXT}</article>",
        "<div>" * 50_000 + BODY,
    ],
    ids=range(16),
)
def test_extracts_article_without_boilerplate(page):
    assert extract_main_text(page) == f"{ONE}\n{TWO}\n{THREE}"


@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_sections_whose_topic_ids_resemble_boilerplate(tag):
    topics = [
        "Intro",
        "Discussion",
        "Side effects",
        "Related work",
        "Responses",
        "Cookies",
    ]
    ids = [topic.lower().replace(" ", "-") for topic in topics]
    with_headings = map(
        f"<section id={{}}><h2>{{}}</h2><p>{ONE}</section>".format, ids, topics
    )
    assert extract_main_text(f"<{tag}>{''.join(with_headings)}") == "\n".join(
        f"{topic}\n{ONE}" for topic in topics
    )
    without_headings = (
        f"<section id={section_id}><p>{ONE}</section>" for section_id in ids[:4]
    )
    assert extract_main_text(f"<{tag}>{''.join(without_headings)}") == "\n".join(
        [ONE] * 4
    )


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            "<p>Found <span class=legal-term>no liability</span> here",
            ["Found no liability here"],
        ),
        (
            f"<nav>{MENU}</nav><div class=content-sidebar-wrap><div><h2>Title</h2><p>{ONE}</div>"
            f"<aside>{PROMO_TEXT}</aside></div><div>Imprint</div>",
            ["Title", ONE],
        ),
        (
            f"<article><p>{ONE}<p>{TWO}</article><div>{BODY * 2}</div>",
            [ONE, TWO, THREE] * 2,
        ),
        (
            f"<main><header><h1>Title</h1></header>{BODY}</main>",
            ["Title", ONE, TWO, THREE],
        ),
        (f"<form><div>{BODY}</div></form><div>Imprint</div>", [ONE, TWO, THREE]),
        (
            f"<article><p>{ONE}<div class=share-this>Share</div><div class=cookie-recipe>{BODY}",
            [ONE, ONE, TWO, THREE],
        ),
        (f"<article>Short</article><div id=comments>{BODY * 50}</div>", ["Short"]),
    ],
    ids=range(7),
)
def test_classes_ids_and_tags_adjust_score_without_overriding_it(page, lines):
    assert extract_main_text(page).split("\n") == lines


def test_selects_first_container_when_scores_tie():
    def wrap_in_divs(text):
        return f"<div><div><div><p>{text}</div></div></div>"

    assert extract_main_text(wrap_in_divs(ONE) + wrap_in_divs(TWO)) == ONE
    assert extract_main_text(wrap_in_divs(TWO) + wrap_in_divs(ONE)) == TWO


def test_sample_pages_yield_same_text_without_article_tag():
    for (page,) in corpus.query_sample_data("SELECT html FROM pages"):
        assert extract_main_text(page.replace("article>", "div>")) == extract_main_text(
            page
        )


def test_decodes_entities_normalises_whitespace_and_keeps_short_blocks():
    page = """<article><h1> Tea &amp;\n cake </h1><p>A<b>B</b> <a href=/>c</a>&nbsp;&#233;&lt;i&gt;
        <p>Of.<p><a href=/>A link alone</a><pre>x  =  1 <span class=comment># one</span></pre>"""
    assert (
        extract_main_text(page)
        == "Tea & cake\nAB c é<i>\nOf.\nA link alone\nx = 1 # one"
    )


@pytest.mark.parametrize(
    "page",
    ["", MENU, f"<nav>Home</nav><div class=ad>{PROMO_TEXT}</div><article></article>"],
)
def test_page_without_article_returns_empty_text(page):
    assert extract_main_text(page) == ""


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <tr> <a> </a> <b> </b> <nav> <article> </article>"
            " <svg> <script> </script> <h1> <br> <![x <!-- --> < > &# ; text <p/>".split()
            + ["<a href=/>", "<i hidden>", "<p hidden>", " ", "9" * 5_000]
        )
    )
)
def test_malformed_html_yields_normalised_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>😀 a</p>"),
        (2, "<p>😀 a</p>"),
        (3, BODY * 10_000),
    ]
    pages = corpus.with_colliding_columns(
        spark.createDataFrame(rows, "page_id LONG, html STRING")
    )
    result = extract_articles(pages.withColumn("text", F.lit(0)))
    long_text = "\n".join([ONE, TWO, THREE] * 10_000)
    assert [(row.text, row.n_chars) for row in result.orderBy("page_id").collect()] == [
        ("", 0),
        ("", 0),
        ("😀 a", 3),
        ("😀 a", 3),
        (long_text, len(long_text)),
    ]
    assert corpus.colliding_columns_unchanged(result)
    assert extract_articles(pages.limit(0)).collect() == []


def test_query_matches_article_tag_text_on_sample_data(spark):
    def extract_article_tag_text(page):
        blocks = re.split(
            r"<[^>]+>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = corpus.query_sample_data("SELECT page_id, html FROM pages")
    result = queries.page_articles(spark, corpus.sample_folder()).collect()
    assert {row.page_id: row.text for row in result} == {
        page_id: extract_article_tag_text(page) for page_id, page in pages
    }
