"""Tests for HTML text extraction. All pages are synthetic, and some are intentionally malformed."""

import pytest

from gridlake.llm import relational
from gridlake.llm.html_pages import PageParser
from gridlake.llm.html_templates import (
    iter_class_layouts,
    deduce_templates,
    extract_main_text,
)
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import make_df, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
BODY = "A sentence that is long enough to be the article."
TITLED_BODY = f"T\n\n{BODY}"

SINGLE_PAGE_CASES = {
    "": "",
    "plain &lt;b&gt; &amp;amp; 1 < 2 &#233;&nbsp;\n x": "plain <b> &amp; 1 < 2 é x",
    "<P>one<b>two<br>three<p>four</P><!-- <p>hidden -->": "onetwo three\n\nfour",
    '<title>t</title><script>x="</p>"</script><style>p{}</style><p title="a>b">kept<script>cut short': "kept",
    "<nav>menu</nav><article><h1>T</h1><p>b</p></article><aside>far longer than that</aside><footer>f": "T\n\nb",
    '<div class="ad">only an advert</div><article></article>': "",
    f'<article><p>{BODY}<span class="share">x</span><button>y</button><div id="comments"><p>z</div></article>': BODY,
    f"<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>{BODY}</article>": TITLED_BODY,
    f'<form><div class="has-sidebar"><h1>T</h1><p>{BODY}</p></div><div class="cookie-bar">c</div></form>': TITLED_BODY,
    f"<div><a href=/>Home</a> <a href=/b>More</a></div><h1>T</h1><div><p>{BODY}</div><div>Imprint</div>": TITLED_BODY,
    "<article><ul><li>a<li><a href=x>b</a></ul><table><tr><td>c<td>d<tr><td>e</table>": "a\n\nb\n\nc\n\nd\n\ne",
    f"<div><p>{BODY * 9}</div><article><h1>T</h1><p>b<aside><h1>Other</h1></aside></article>": "T\n\nb",
    f"<div><h1>T</h1><div>{BODY}</div><div>b</div></div>": f"{TITLED_BODY}\n\nb",
    f'<article><div class="entry-header"><h1>T</h1><p>By X</div><div><p>{BODY}</div></article>': TITLED_BODY,
    f'<header><h1>Site</h1></header><div><div class="post-header"><h1>T</h1></div><p>{BODY}</div>': TITLED_BODY,
    f"<main><header><h1>T</h1></header><p>{BODY}</main>": TITLED_BODY,
    f"<main><header><h1>Site</h1></header><h1>T</h1><p>{BODY}</main>": TITLED_BODY,
    f"<article><header><hgroup><h2>T</h2></hgroup><nav><h2>Go to</h2></nav></header><p>{BODY}</article>": TITLED_BODY,
    f'<article><h2 id="market-share" class="section-header">T</h2><p>{BODY}<h3 class="comments">2</h3>': TITLED_BODY,
    f'<div><h1>T</h1><section><p>{BODY}</section><div class="more"><p>b</div></div>': f"{TITLED_BODY}\n\nb",
    f"<article><h1>T</h1><p>{BODY}<section><article><p>A reader</article></section></article>": TITLED_BODY,
    f"<article><p>T<article><p>{BODY}</article></article>": TITLED_BODY,
    f'<article class="hasSidebar"><p>{BODY}<div class="adSlot">x</div><p STYLE="Visibility: hidden">y': BODY,
    f"<p><svg>{BODY}": BODY,
    f"a&#{'1' * 5000};b": "a\ufffdb",
    "<div>" * 20_000 + "deep" + "</span>" * 20_000: "deep",
}


@pytest.mark.parametrize("html", SINGLE_PAGE_CASES, ids=range(len(SINGLE_PAGE_CASES)))
def test_extracts_main_text_from_page_structure_without_template(html):
    assert PageParser().read(html.encode()).main_text() == SINGLE_PAGE_CASES[html]


def make_non_semantic_site(n_pages: int) -> list[tuple[str, str]]:
    """Return (HTML, article text) pairs with no semantic markup. Page 0's teaser is longer than its article."""
    pages = []
    for n in range(n_pages):
        blocks = [
            f"Title {n}",
            *(
                generate_text(100 * n + part, 90 if n else 3, per_line=99)
                for part in range(1 + n % 3)
            ),
        ]
        blocks += ["A line that some articles quote."] * (n % 2)
        paragraphs = "".join(f"<p>{block}</p>" for block in blocks[1:])
        reader_ids = range(10 * n, 10 * n + 2 + n % 4)
        comments = "".join(
            f'<div class="r"><h4>Reader {m}</h4><p>{generate_text(m, 40)}</p></div>'
            for m in reader_ids
        )
        html = f"""<div class="a">Welcome to our site</div><div class="b">{generate_text(n, 20)}</div>
            <div class="c"><h1>{blocks[0]}</h1>{paragraphs}<p>Thank you for reading.</p></div>
            <div class="d">{comments}</div><div class="e">All rights reserved</div>"""
        pages.append((html, "\n\n".join(blocks)))
    return pages


@pytest.mark.parametrize("broadcast_bytes", [relational.BROADCAST_BYTES, 0])
def test_template_extracts_articles_where_single_page_heuristics_fail(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", broadcast_bytes)
    site = make_non_semantic_site(9)
    assert all(
        PageParser().read(html.encode()).main_text() != article
        for html, article in site
    )
    duplicate_page = (
        f"<nav>n</nav><article><h1>T</h1><p>{BODY}</p></article>",
        TITLED_BODY,
    )
    cases = [
        (n, f"https://{'Site' if n % 2 else 'site'}.test:80/{n}", *page)
        for n, page in enumerate(site)
    ]
    cases += [(20 + n, "http://copies.test/", *duplicate_page) for n in (0, 0, 1, 2)]
    cases += [
        (
            25 + n,
            "//few.test",
            f"<div>Ad</div><p>{n}{BODY}<p>Yes.",
            f"{n}{BODY}\n\nYes.",
        )
        for n in range(3)
    ]
    cases += [
        (None, None, *duplicate_page),
        (30, "https://site.test/gone", None, ""),
        (31, "::", "<p>x", "x"),
    ]
    extracted_df = extract_main_text(
        with_clashing_columns(
            make_df(spark, PAGES_SCHEMA, [case[:3] for case in cases])
        )
    )
    assert collect_sorted_rows(extracted_df, "page_id", "text") == collect_sorted_rows(
        make_df(spark, "a bigint, b string", [c[::3] for c in cases])
    )


def test_template_class_hierarchy_matches_markup_nesting(spark):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [
            (n, "http://site.test", html)
            for n, (html, _) in enumerate(make_non_semantic_site(9))
        ],
    )
    template = deduce_templates(pages_df).collect()
    classes = {
        tuple(sorted(member.tag or "text" for member in row.members)): row
        for row in template
    }
    (root_class,) = (row for row in classes.values() if row.parent is None)
    assert len(classes) == 3
    assert (
        classes["p",].parent == classes["div", "h4", "p"].parent == root_class["class"]
    )
    assert classes["p",].slot < classes["div", "h4", "p"].slot


def test_out_of_order_or_improperly_nested_class_is_invalid():
    page_tokens = [10, 20, 22, 20, 22, 30, 32, 32, 30, 40, 12, 42, 0, 14]
    layouts = iter_class_layouts(
        page_tokens, {token: token // 10 for token in page_tokens if token}
    )
    assert {
        class_id: position
        for class_id, order, *position in layouts
        if order is not None
    } == {1: [None, 0], 2: [1, 1]}
