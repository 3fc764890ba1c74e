"""Test main-text extraction on sites with known article text. All pages are synthetic."""

import html
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import jobs
from tallyworks.llm.dom import parse_html
from tallyworks.llm.extraction import extract_main_text, extract_site_texts
from tallyworks.llm.wrappers import Slot, match_trees
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import create_df, get_shared_data_dir

PAGE_SCHEMA = "page_id bigint, url string, html string"

# FIXED expands to the same text on every page of a site; NOISE differs at each occurrence.
LAYOUTS = {
    "declared": (
        "<head><title>NOISE</title><script>x='</p>'</script></head><header><h1>Site</h1></header>"
        "<nav>LINKS</nav><main><article><header>TITLE<p>NOISE</p></header>BODY"
        "<div class='ad-slot'>NOISE</div><p hidden>NOISE</p><footer>NOISE</footer></article>"
        "<section id=comments><article><p>NOISE NOISE NOISE</p></article></section></main>"
        "<aside>NOISE</aside><form>NOISE<button>Go</button></form><footer>FIXED</footer>"
    ),
    "named": (
        "<div class='page has-sidebar'><div id=topMenu>LINKS</div><div class=cookie-bar>FIXED</div>"
        "<div class=post>TITLE<div class=entry>BODY</div></div><div class=sidebar>NOISE</div>"
        "<div class=comments><div class=comment><p>NOISE</p></div></div></div>"
    ),
    "meaningless names": (
        "<div class=k>LINKS</div><div class=q><p>FIXED</p></div><div class=w><div class=z>TITLE"
        "BODY</div><div class=v><p>NOISE</p>LINKS</div></div><div class=j>FIXED NOISE</div>"
    ),
    "no names": (
        "<div>LINKS</div><div><div>NOISE</div><div>TITLEBODY<p>Thanks for reading.</p></div>"
        "<div><p>FIXED</p></div></div><div>NOISE</div>"
    ),
    "table": "<table><tr><td>FIXED<tr><td>LINKS<td>TITLEBODY<td>NOISE<tr><td>FIXED</table>",
    "flat": "<p>FIXED</p>TITLEBODY<p>Thanks for reading.</p>",
    "undeclared comments": (
        "<div class=a>LINKS</div><div class=b><div class=c>TITLEBODYLINKS</div><div class=d>"
        f"<h3>Readers say</h3>{'<div class=e><b>NAME</b><p>NOISE NOISE</p></div>' * 12}</div></div>"
    ),
}


def make_site(layout: str, n_pages: int, seed: int = 0) -> tuple[list[str], list[str]]:
    """Generate HTML pages and the expected article text for each."""
    rng, pages, articles = random.Random(seed), [], []
    boilerplate = generate_text(rng, 400)
    for _ in range(n_pages):
        blocks = [
            generate_text(rng, 5),
            *(generate_text(rng, 40) + " a<b & c" for _ in range(rng.randint(2, 6))),
        ]
        body = "".join(f"<p>{html.escape(block)}</p>" for block in blocks[1:])
        links = "".join(
            f"<li><a href='/'>{generate_text(rng, 3)}</a>"
            for _ in range(rng.randint(3, 9))
        )
        page = re.sub("NOISE", lambda _: generate_text(rng, 12), layout).replace(
            "FIXED", boilerplate
        )
        page = re.sub("NAME", lambda _: generate_text(rng, 1), page).replace(
            "LINKS", f"<ul>{links}</ul>"
        )
        pages.append(
            page.replace("TITLE", f"<h1>{blocks[0]}</h1>").replace("BODY", body)
        )
        articles.append("\n".join(blocks))
    return pages, articles


@pytest.mark.parametrize("n_pages", [3, 12])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text(layout, n_pages):
    pages, articles = make_site(LAYOUTS[layout], n_pages)
    assert extract_site_texts(pages) == articles


def test_handles_multiple_layouts_per_host():
    sites = [
        make_site(LAYOUTS[name], 5, len(name))
        for name in ("declared", "no names", "table")
    ]
    pages, articles = (sum(parts, []) for parts in zip(*sites, strict=True))
    assert extract_site_texts(pages) == articles


def test_near_duplicate_articles_are_not_treated_as_boilerplate():
    (page,), (article,) = make_site(LAYOUTS["declared"], 1)
    pages = [page.replace("</h1><p>", f" {index}</h1><p>") for index in range(4)]
    assert extract_site_texts(pages) == [
        article.replace("\n", f" {index}\n", 1) for index in range(4)
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("plain", "plain"),
        ("<p> a\n\tb&nbsp;c <b>d</b>e &amp;lt; &#233;&#x41;</p>", "a b c de &lt; éA"),
        ("<p><b>a<br><p>b<br>c<br> <br>d<!-- e -->", "a\nb c\nd"),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>e</article>f",
            "a\nb\nc\nd\ne",
        ),
        (
            "<p>see <a href=x>this</a><span style='display: none'><i>x</i>y</span></div>",
            "see this",
        ),
        ("<p>a<span class=advert>x</span> b<p hidden>y<p>c", "a b\nc"),
        (
            "<article><p>same<p>same<p><a href=x>linked</a></article>",
            "same\nsame\nlinked",
        ),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        ("<div>" * 5_000 + "deep", "deep"),
        (f"a<![bogus[ x ]]><?y?>&#{'9' * 5_000};&#xD800;", "a\ufffd\ufffd"),
    ],
    ids=range(10),
)
def test_extracts_text_blocks_from_single_page(markup, text):
    assert extract_site_texts([markup]) == [text]


def test_long_article_is_not_truncated():
    blocks = [[f"block {page} {index}" for index in range(6_000)] for page in range(3)]
    tags = ["h2", "p", "div"] * 2_000
    pages = [
        "".join(f"<{t}>{b}</{t}>" for t, b in zip(tags, page_blocks, strict=True))
        for page_blocks in blocks
    ]
    assert extract_site_texts(pages) == [
        "\n".join(page_blocks) for page_blocks in blocks
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*re.findall("<[^>]*>", LAYOUTS["declared"]), *"<&#!x"])
        )
    )
)
def test_handles_malformed_html(pages):
    assert len(extract_site_texts(["", *map("".join, pages)])) == len(pages) + 1


def test_tree_matching_preserves_order_and_depth():
    left = parse_html("<ul><li></ul><p></p><section><h1></h1><h2></h2></section>")
    right = parse_html(
        "<section><h2></h2><h1></h1></section><ul><li></ul><div><p></div><p>"
    )
    assert match_trees(Slot([left], 0), Slot([right], 1)) == (
        4,
        [(0, 1, [(0, 0, [])]), (1, 3, [])],
    )


def test_handles_host_skew_and_edge_case_rows(spark):
    rows, expected = [], []
    for host, layout, n_pages in (("hot", "no names", 90), ("small", "table", 3)):
        for page, article in zip(
            *make_site(LAYOUTS[layout], n_pages, n_pages), strict=True
        ):
            rows.append((len(rows), f"https://{host}.example/{len(rows)}", page))
            expected.append(article)
    rows += [rows[0], rows[-1], (200, "https://hot.example/", None), (201, None, "")]
    rows += [(None, None, "<p>no host</p>"), (None, None, None)]
    expected += [expected[0], expected[-1], "", "", "no host", ""]
    actual = extract_main_text(
        with_conflicting_columns(create_df(spark, PAGE_SCHEMA, rows))
    ).collect()
    assert Counter(
        (row.page_id, row.url, row.host, row.text) for row in actual
    ) == Counter(
        (*row[:2], "host", text) for row, text in zip(rows, expected, strict=True)
    )


@pytest.mark.parametrize("rare", ["no names", "flat"])
def test_removes_boilerplate_from_rare_layout_on_large_host(spark, rare):
    sites = [make_site(LAYOUTS["declared"], 294, 1), make_site(LAYOUTS[rare], 6, 2)]
    pages, articles = (sum(parts, []) for parts in zip(*sites, strict=True))
    rows = [
        (page_id, f"https://big.example/{page_id}", page)
        for page_id, page in enumerate(pages)
    ]
    actual = sorted(extract_main_text(create_df(spark, PAGE_SCHEMA, rows)).collect())
    assert [row.text for row in actual] == articles


def test_near_duplicates_across_page_groups_are_not_treated_as_boilerplate(spark):
    pages, articles = make_site(LAYOUTS["table"], 200, 1)
    (page,), (article,) = make_site(LAYOUTS["declared"], 1)
    pages += [page.replace("</h1><p>", f" {index}</h1><p>") for index in range(4)]
    articles += [article.replace("\n", f" {index}\n", 1) for index in range(4)]
    rows = [
        (page_id, f"https://big.example/{page_id}", page)
        for page_id, page in enumerate(pages)
    ]
    actual = sorted(extract_main_text(create_df(spark, PAGE_SCHEMA, rows)).collect())
    assert [row.text for row in actual] == articles


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_df(spark, PAGE_SCHEMA, [])).collect() == []


def test_job_extracts_articles_from_generated_pages(spark):
    expected = []
    for page in pq.read_table(
        f"{get_shared_data_dir('sf0.1')}/pages.parquet"
    ).to_pylist():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(
        jobs.html_extraction(spark, get_shared_data_dir("sf0.1")).collect()
    ) == sorted(expected)
