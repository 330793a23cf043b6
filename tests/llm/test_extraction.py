"""Tests for HTML text extraction. All sites and reader comments are synthetic."""

from functools import reduce

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import wrappers
from tallyhouse.llm.extraction import (
    extract_main_text,
    infer_wrappers,
    extract_article_text,
)
from tallyhouse.llm.markup import parse_html
from tallyhouse.operators.columns import create_literal_df
from tests.llm.corpus import check_and_collect, prose, with_colliding_columns
from tests.support import rows, without_broadcasts

TEMPLATES = {
    "semantic": """<!DOCTYPE html><html><head><title>{title}</title><script>x = "</p>"</script>
        </head><body><header><h1>The Site</h1></header><nav>{links}</nav><!-- <p>no</p> -->
        <main><article><header><h1>{title}</h1><p>by {other}</p></header>{body}
        <div class="ad-slot">{other}</div><form><label>Mail</label></form></article>
        <section id="comments">{comments}</section></main><aside>{other}</aside>
        <footer>&copy; {other}</footer></body></html>""",
    "named": """<form><div class="page has-sidebar"><div id="topMenu">{links}</div>
        <div class="cookie">We bake.</div><div class="post"><h1>{title}</h1>
        <div class="entry">{body}</div><div class="share">{other}</div></div>
        <div class="comments">{comments}</div><div class="sidebar"><p>{other}</div></div></form>""",
    "nameless": """<div class="q1">{links}</div><div class="w"><div class="t"><h1>{title}</h1>
        <div class="k">Read this on our other site too.</div>{body}
        <div class="m">{links}</div></div>
        <div class="z">{comments}</div></div><div class="f">All rights reserved, for ever.</div>""",
    "tables": """<TABLE><TR><TD class=a>{links}<TD class=b><H1>{title}</H1>{body}
        <TD class=c>{other}</TABLE><P>Printed on recycled bits.""",
}
HTML_FRAGMENTS = '<p> </p> <li> <div> </div> <a x < > " = <!-- & <script> é'.split()


def page(template: str, page_id: int) -> tuple[str, str]:
    """Return a page's HTML and its expected article text."""
    title, *paragraphs = [
        prose((page_id, n), 30 if n else 4) for n in range(3 + page_id % 4)
    ]
    comments = [prose((page_id, "said", n), 25) for n in range(page_id % 5)]
    html = TEMPLATES[template].format(
        title=title,
        body="".join(f"<p>{text}</p>" for text in paragraphs),
        links="".join(
            f'<div><a href="/">{prose((page_id, n, 0), 3)}</a></div>' for n in range(4)
        ),
        comments="".join(
            f'<div class="c"><div>Ann</div><p>{text}</p></div>' for text in comments
        ),
        other=prose((page_id, "other"), 9),
    )
    return html, "\n".join([title, *paragraphs])


def learn_wrapper(html_pages) -> wrappers.Pattern:
    return reduce(
        wrappers.generalise,
        (wrappers.build_page_wrapper(parse_html(html)) for html in html_pages),
    )


def pages(spark, records):
    return create_literal_df(spark, records, "page_id long, url string, html string")


def test_mismatches_generalise_to_slots_optionals_and_repeats():
    wrapper = learn_wrapper(
        [
            "<h1>A</h1><dl><dt>k<dd>1</dl><h2>End</h2>",
            "<h1>B</h1><p>New!</p><dl><dt>k<dd>2<dt>k<dd>3</dl><h2>End</h2>",
        ]
    )
    assert wrappers.load(wrappers.dump(wrapper)).expression() == (
        "<page><h1>#slot</>(<p>#fixed</>)?<dl>(<dt>#fixed</><dd>#slot</>)+</><h2>#fixed</></>"
    )


def test_wrapper_size_is_bounded_for_dissimilar_pages():
    html_pages = [
        f'<div><p class="{prose(n, 3)}">{prose(n, 9)}</p></div>' for n in range(500)
    ]
    wrapper = learn_wrapper(html_pages)
    assert len(list(wrapper.walk())) < 10
    assert extract_article_text(html_pages[7], wrapper) == prose(7, 9)


@pytest.mark.parametrize("template", TEMPLATES)
def test_extracts_articles_with_site_wrapper(template):
    site_pages = [page(template, page_id) for page_id in range(12)]
    wrapper = learn_wrapper(html for html, _ in site_pages[:10])
    assert [extract_article_text(html, wrapper) for html, _ in site_pages] == [
        text for _, text in site_pages
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp;lt; <b>b</b>c&#233;\n\t d</p><p> </p>", "a &lt; bcé d"),
        (
            "<article><p><b>one<br><p>two<ul><li>three<li>four</article>",
            "one\ntwo\nthree\nfour",
        ),
        (
            '<p title="a > b">1 < 2 <a href="x">link</a></div><script>never closed',
            "1 < 2 link",
        ),
        (
            '<article><p>seen</p><p hidden>no</p><p style="display: none">no</p></article>',
            "seen",
        ),
        (
            "<article><p>a<table><tr><td><a href=x>b</a><td>long cell</table>",
            "a\nb\nlong cell",
        ),
        ("<div>" * 3000 + "deep", "deep"),
        ("<nav>only furniture</nav>", ""),
    ],
    ids=range(7),
)
def test_extracts_text_from_single_page(html, text):
    assert (
        extract_article_text(html)
        == extract_article_text(html, learn_wrapper([html] * 4))
        == text
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    html = "".join(fragments)
    assert isinstance(
        extract_article_text(html, learn_wrapper([html, html[::-1], html * 3])), str
    )


def test_wrappers_are_learned_per_host_from_all_partitions(spark):
    site_pages = [
        (template, *page(template, n)) for template in TEMPLATES for n in range(9)
    ]
    records = [
        (n, f"https://{host}.example/{n}", html)
        for n, (host, html, _) in enumerate(site_pages)
    ]
    pages_df = pages(without_broadcasts(spark), records)
    wrappers_df = infer_wrappers(pages_df)
    assert rows(wrappers_df, "host", "pages") == sorted(
        (f"{host}.example", 9) for host in TEMPLATES
    )
    actual = rows(extract_main_text(pages_df, wrappers_df), "page_id", "text")
    assert actual == [
        (page_id, text) for page_id, (_, _, text) in enumerate(site_pages)
    ]


def test_edge_case_rows(spark):
    url = "http://odd.example"
    lines = [prose(n, 10) for n in range(6000)]
    records = [(1, url, None), (2, url, ""), (3, None, "<p>a"), (None, "::", "b")]
    records += [(4, url, "<p>" + "<p>".join(lines))] * 2
    extracted_df = extract_main_text(
        with_colliding_columns(pages(spark, records), "text")
    )
    long_page_rows = [(4, "\n".join(lines))] * 2
    actual = check_and_collect(extracted_df, "page_id", "text")
    assert actual == [(1, ""), (2, ""), (3, "a"), *long_page_rows, (None, "b")]


def test_empty_table(spark):
    assert rows(extract_main_text(pages(spark, []))) == []
