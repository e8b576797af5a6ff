"""Tests for wrapper inference and main text extraction. All sites are synthetic."""

import html
import re
from functools import reduce
from string import ascii_lowercase

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.extraction import extract_main_text, infer_wrappers
from starloom.llm.html_tokens import CLOSE, tokenize
from starloom.llm.queries import page_texts
from starloom.llm.wrappers import (
    GROUP,
    build_expression,
    generalize,
    serialize_wrapper,
    deserialize_wrapper,
)
from starloom.sources.tables import create_local_df
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.samples import generate_text, stored, with_conflicting_columns

# The first five templates have no semantic tags or class names that identify the page sections.
SITE_TEMPLATES = {
    "boxes": "<div class=k1>{menu}</div><div class=zq><h1>{title}</h1>{body}<p class=w>Pass it on"
    "</p></div><div class=v>{advert}</div><div class=u>{notice}</div>",
    "bare": "<div>{menu}</div><div><div>{notice}</div><div><h2>{title}</h2>{body}</div></div>",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}</table><p>{notice}",
    "threads": "<div class=a><h1>{title}</h1>{body}</div><div class=b>{comments}{comments}</div>",
    "divided": "<div class=a><h2>{title}</h2>{boxes}</div><div class=b><p>{advert}</div>",
    "semantic": "<header><h1>The Site</h1></header><nav>{menu}</nav><main><article><header><h1>"
    "{title}</h1></header><div class='ad slot'>{advert}</div>{body}<footer>{notice}</footer>"
    "</article><section id=comments>{comments}</section></main><aside>{advert}</aside>",
    "enclosed": "<form><div class='page has-sidebar'><div class=top><h1>{title}</h1></div><div "
    "class=text>{body}<span class=promo><span>Buy</span> {advert}</span></div>"
    "<div class=sidebar>{advert}</div><div class=comments>{comments}</div>"
    "<ul><li>{menu}<li>{menu}</ul></div></form>",
    "nested": "{menu}<article><h1>{title}</h1>{body}<div class=b>{comments}</div></article>",
    "announced": "<main><h1>{title}</h1>{body}<div><h3>3 Kommentare</h3><p>{advert}</div></main>",
    "humped": "<article><h1>{title}</h1><div class=adSlot>{advert}</div>{body}"
    "<div ID=userComments><p>{advert}</div></article>",
    "spoken": "<article><h1>{title}</h1><div aria-label=Advertisement>{advert}</div><section "
    "aria-label='How to share'>{body}</section><p style='VISIBILITY: hidden'>{advert}</article>",
    "entry": "<div><div class=entry-header><h1>{title}</h1></div><div class=k>{body}</div></div>",
    "wrapped": "<article><h1>{title}</h1><article>{body}</article></article>",
}


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, list(rows), "page_id bigint, url string, html string")
    )


def render_site_page(site, n):
    """Return the HTML of a site's page and its expected main text."""
    blocks = [
        generate_text(6, n),
        *[generate_text(40, 100 * n + i) for i in range(1 + n % 5)],
    ]
    markup = SITE_TEMPLATES[site].format(
        title=blocks[0],
        body="".join(f"<p>{block}</p>" for block in blocks[1:]),
        boxes="".join(f"<div>{block}</div>" for block in blocks[1:]),
        menu=" | ".join(
            f"<a href='/{i}'>{generate_text(3, n + i)}</a>" for i in range(3 + n % 3)
        ),
        advert=generate_text(25, -1 - n % 2),
        notice=generate_text(300, 7777),
        comments="".join(
            f"<article><p>{generate_text(90, 7 * n + i)}</article>"
            for i in range(n % 4)
        ),
    )
    return markup, "\n\n".join(blocks)


def induce_wrapper(*markups):
    return reduce(
        generalize, [build_expression(tokenize(markup).tokens) for markup in markups]
    )


def as_regex(term):
    pattern = "".join(map(as_regex, term.body))
    if not term.label.startswith(GROUP):
        tag = re.escape(term.label.partition(">")[0])
        pattern = f"{tag} " if term.is_slot else f"{tag} {pattern}{CLOSE} "
    return f"(?:{pattern})" + ("", "?", "+", "*")[term.optional + 2 * term.repeated]


def test_mismatches_become_optional_and_repeated_groups():
    wrapper = induce_wrapper(
        "<h1>a</h1><dl><dt>b<dd>c</dl><p>d",
        "<h1>a</h1><pre>e</pre><dl><dt>f<dd>g<dt>h<dd>i<dt>j<dd>k</dl><p>l<p>m",
        "<h1>a</h1><dl><dt>n<dd>o<dt>p<dd>q</dl>",
    )
    expected = "page(h1(#text) pre(#text)? dl((dt(#text) dd(#text))+) p(#text)*)"
    assert (
        wrapper.pattern()
        == deserialize_wrapper(serialize_wrapper(wrapper)).pattern()
        == expected
    )


HTML_ELEMENT_STRATEGY = st.recursive(
    st.sampled_from(
        ["<p>a</p>", "<h2>b</h2>", "<div>c</div>", "<pre><a href=x>d</a></pre>"]
    ),
    lambda children: st.builds(
        "<{0}>{1}</{0}>".format,
        st.sampled_from(["div", "section", "blockquote"]),
        st.lists(children, min_size=1, max_size=5).map("".join),
    ),
    max_leaves=8,
)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(HTML_ELEMENT_STRATEGY, max_size=5).map("".join), min_size=1, max_size=4
    )
)
def test_wrapper_matches_all_training_pages(markups):
    wrapper = induce_wrapper(*markups)
    for page in map(tokenize, markups):
        assert re.fullmatch(
            as_regex(wrapper), " ".join(["page", *page.tokens, CLOSE, ""])
        )
        matched = generalize(
            deserialize_wrapper(serialize_wrapper(wrapper)),
            build_expression(page.tokens),
        )
        block_indices = sorted(
            index for term in matched.walk() for index in term.blocks
        )
        assert block_indices == list(range(len(page.blocks)))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a<b>b</b>\n c&amp;&#233;&lt;p&gt;<br>d<p>e<br> <br>f",
            ["ab c&é<p> d", "e", "f"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><STYLE>p{}</STYLE><!-- <p>c -->y",
            ["y"],
        ),
        (
            "<p title='a > b'>1 < 2 <svg><g>icon</g></svg>and <svg/>3</i></div>",
            ["1 < 2 and 3"],
        ),
        pytest.param(f"a&#{'9' * 5000};b", ["a\ufffdb"], id="endless reference"),
        ("<p>cut off <a href='x", ["cut off"]),
    ],
)
def test_blocks_are_decoded_and_normalized(markup, blocks):
    assert tokenize(markup).blocks == blocks


def test_extracts_main_text_with_per_site_wrappers(spark, cluster_like):
    rendered = {
        (site, n): render_site_page(site, n)
        for site in SITE_TEMPLATES
        for n in range(1, 31)
    }
    rows = [
        (n, f"https://{site}.example/{n}", markup)
        for (site, n), (markup, _) in rendered.items()
    ]
    expected = [(*row[:2], text) for row, (_, text) in zip(rows, rendered.values())]
    pages_df = pages(spark, rows)
    assert_rows_equal(extract_main_text(pages_df), expected)
    subset_wrappers = infer_wrappers(pages_df.where("page_id <= 12"))
    assert_rows_equal(extract_main_text(pages_df, subset_wrappers), expected)
    assert_rows_equal(
        infer_wrappers(pages_df.where("page_id <= 12").coalesce(1)),
        collect_rows(subset_wrappers),
    )


def test_host_exceeding_wrapper_size_limit_gets_multiple_wrappers(spark):
    def make_case(n):
        """Build a test page. The first 20 share the site layout; the rest have unique layouts."""
        url = None if n % 2 else "//wide.example"
        if n <= 20:
            return n, url, *render_site_page("boxes", n)
        layout_id = "".join(chr(ord("g") + int(digit)) for digit in str(n))
        suffixes = ascii_lowercase[: 1 + n % 7]
        menu = "".join(
            f"<div class=q{layout_id}z{suffix}><a href=x>more</a></div>"
            for suffix in suffixes
        )
        return n, url, f"<p>{generate_text(40, n)}</p>{menu}", generate_text(40, n)

    cases = [make_case(n) for n in range(1, 1501)]
    cases += [
        (n, "//small.example", *render_site_page("boxes", n)) for n in range(2001, 2011)
    ]
    pages_df = pages(spark, [case[:3] for case in cases])
    wrappers = infer_wrappers(pages_df.where("page_id > 2"))
    assert_rows_equal(
        extract_main_text(pages_df, wrappers),
        [(n, url, text) for n, url, _, text in cases],
    )
    assert wrappers.where("host = ''").count() > 1
    assert all(
        len(list(deserialize_wrapper(row.wrapper).walk())) <= 2000
        for row in wrappers.collect()
    )
    assert_rows_equal(
        infer_wrappers(pages_df.where("page_id > 2").coalesce(1)),
        collect_rows(wrappers),
    )


def test_single_pattern_wrappers_share_statistics(spark, any_layout):
    rendered = {n: render_site_page("boxes", n) for n in range(1, 7)}
    pages_df = pages(
        spark, [(n, "//a.example", markup) for n, (markup, _) in rendered.items()]
    )
    result = extract_main_text(pages_df, infer_wrappers(pages_df, max_terms=1))
    assert_rows_equal(
        result.drop("url"), [(n, text) for n, (_, text) in rendered.items()]
    )


@pytest.mark.parametrize(
    ("template", "blocks"),
    [
        (
            "<div class=a><h1>{0}</h1><p>{1}</div><div class=b><p>{2}</div>",
            "{0}|{1}|{2}",
        ),
        ("<article><h1>Daily report</h1><p>{2}</article>", "Daily report|{2}"),
        ("<div><h1>The Site</h1><h2>{0}</h2><p>{2}</div>", "{0}|{2}"),
        (
            "<div><h1>{0}</h1><h2>See also</h2><ul><li><a href=x>{1}</a></ul><h2>Method</h2><p>{2}"
            "<table><tr><th>Name<th>Value<tr><td>{0}<td>{1}</table><h2>Thanks</h2></div>",
            "{0}|Method|{2}|Name|Value|{0}|{1}",
        ),
    ],
)
def test_main_text_includes_lead_paragraphs_and_static_headings(
    spark, template, blocks
):
    texts_by_id = {
        n: (
            generate_text(4, n),
            generate_text(12, 100 + n),
            generate_text(150, 200 + n),
        )
        for n in range(8)
    }
    rows = [
        (n, "//a.example", template.format(*texts)) for n, texts in texts_by_id.items()
    ]
    expected = [
        (n, blocks.replace("|", "\n\n").format(*texts))
        for n, texts in texts_by_id.items()
    ]
    assert_rows_equal(extract_main_text(pages(spark, rows)).drop("url"), expected)


def test_page_texts_query_returns_full_articles(spark, medium_data):
    expected = []
    for page_id, url, markup in stored(medium_data, "pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(page_texts(spark, medium_data), expected)


@pytest.mark.parametrize("max_terms", [0, 2000])
def test_edge_case_pages_with_and_without_wrapper(spark, max_terms):
    paragraphs = [generate_text(30, n) for n in range(5000)]
    cases = [
        (1, None, None, ""),
        (2, "", "", ""),
        (None, "::", "just text", "just text"),
        (
            3,
            "//a.example",
            "<nav>menu</nav><article></article><footer>end</footer>",
            "",
        ),
        *[(4, "http://copies.example", "<h1>Same</h1><p>page</p>", "Same\n\npage")] * 5,
        (
            5,
            "http://long.example",
            "<p>" + "<p>".join(paragraphs),
            "\n\n".join(paragraphs),
        ),
        (6, "http://deep.example", "<div>" * 5000 + "deep", "deep"),
        (7, "http://alone.example", *render_site_page("semantic", 3)),
    ]
    pages_df = pages(spark, [case[:3] for case in cases])
    result = extract_main_text(pages_df, infer_wrappers(pages_df, max_terms))
    assert_rows_equal(result, [(page_id, url, text) for page_id, url, _, text in cases])


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(extract_main_text(pages(spark, [])), [])
