"""Tests for template inference and main text extraction on synthetic sites."""

import re
from collections import defaultdict
from html import unescape

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import in_order, generate_text, table, collect_sorted_tuples
from tests.support import collect_by_key
from tillwise.llm import templates
from tillwise.llm.page_tokens import TokenizedPage
from tillwise.llm.queries import page_main_text
from tillwise.llm.templates import infer_templates, extract_main_text

SCHEMA = "page_id long, url string, html string"


def make_page_without_hints(page_id, n_words=40):
    """Return the HTML and main text of a page with no semantic tags or descriptive class names."""
    title, *paragraphs = [generate_text(5, -page_id)] + [
        generate_text(n_words, 10 * page_id + n) for n in range(1 + page_id % 3)
    ]
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    comments = "".join(
        f"<div class=r><div class=u>user{n}</div><p>{generate_text(15, page_id + 1000 * n)}</p></div>"
        for n in range(page_id % 4)
    )
    promo = "<div class=o>Try a month for free.</div>" * (page_id % 2)
    html = (
        "<div class=a><a href=/>Home</a> | <a href=/x>News</a></div>"
        f"<div class=w><div class='b page-{page_id}'><h2>{title}</h2>{promo}{body}<p>Tell your friends.</p></div>"
        f"<div class=c>{comments}</div></div><div class=d><p>{generate_text(400, 0)}</p></div>"
    )
    return html, "\n\n".join([title, *paragraphs])


@pytest.fixture(scope="module")
def site(spark):
    pages_by_id = {
        page_id: make_page_without_hints(page_id) for page_id in range(1, 30)
    } | {31: make_page_without_hints(31, n_words=2)}
    pages_df = table(
        spark,
        [
            (page_id, f"https://Site.example:80/{page_id}", html)
            for page_id, (html, _) in pages_by_id.items()
        ],
        SCHEMA,
    )
    return (
        pages_df,
        infer_templates(pages_df),
        [(page_id, text, True) for page_id, (_, text) in pages_by_id.items()],
    )


@pytest.mark.parametrize("broadcast_bytes", [templates.MAX_BROADCAST_BYTES, 0])
def test_template_extracts_article_without_semantic_hints(
    site, broadcast_bytes, monkeypatch
):
    monkeypatch.setattr(templates, "MAX_BROADCAST_BYTES", broadcast_bytes)
    pages_df, templates_df, expected = site
    assert (
        collect_sorted_tuples(
            extract_main_text(pages_df, templates_df), "page_id", "text", "by_template"
        )
        == expected
    )


def test_equivalence_classes_nest_into_one_template(site):
    root, *children = sorted(site[1].collect(), key=lambda row: row.gap or 0)
    assert (root.host, root.parent_id, root.n_pages, len(root.article_slots)) == (
        "site.example",
        None,
        30,
        1,
    )
    assert {row.parent_id for row in children} == {root.class_id}
    # The child classes are the promo (including its text) and the comments (three elements each). The paragraph class
    # is invalid because the last paragraph contains root tokens, so it does not fit within a single gap.
    assert sorted((len(row.tokens), row.n_pages) for row in children) == [
        (3, 16),
        (6, 23),
    ]


def test_inferred_slot_keeps_full_article_and_drops_boilerplate(spark):
    extras = {
        1: ("<h2 id=related-work>Related work</h2>", ["Related work"]),
        2: (
            "<section class=part id=market-share><p>It grew.</p></section>",
            ["It grew."],
        ),
        3: (
            "<ul><li><a href=/a>A source</a></ul><table><tr><td><a href=/b>A cell</a></table>",
            ["A source", "A cell"],
        ),
        4: (
            "<div class=ad-2>Buy</div><div class=social-share>Post</div><nav><a href=/>Up</a></nav>",
            [],
        ),
        5: (
            "<p id=share-price hidden>Unseen</p><aside class=side-nav>More</aside>",
            [],
        ),
    }
    rows, expected = [], []
    for tag in ("article", "div"):
        for page_index in range(12):
            page_id = len(rows)
            title, lead, first, second, teaser = (
                generate_text(size, 10 * page_id + size) for size in (5, 8, 41, 42, 9)
            )
            markup, texts = extras.get(
                page_index, ("<article>Nice!</article>" * (tag == "article"), [])
            )
            html = (
                f"<header><p>Edition {page_id}</p></header><ul><li><a href=/{page_id}>Story {page_id + 1}</a></ul>"
                f"<{tag}><header><h1>{title}</h1><p>{lead}</p></header><p>{first}</p>"
                f"{f'<section class=part><p>{second}</p></section>' * (1 + page_id % 2)}{markup}"
                f"<div class='box related-posts'><p>{teaser}</p></div></{tag}>"
            )
            rows.append((page_id, f"https://{tag}.example/{page_id}", html))
            expected.append(
                (
                    page_id,
                    "\n\n".join(
                        [title, lead, first, *[second] * (1 + page_id % 2), *texts]
                    ),
                    True,
                )
            )
    pages_df = table(spark, rows, SCHEMA)
    assert (
        collect_sorted_tuples(
            extract_main_text(pages_df, infer_templates(pages_df)),
            "page_id",
            "text",
            "by_template",
        )
        == expected
    )


def make_article_layouts(page_index):
    """Return a mapping from layout name to (HTML, expected main text blocks)."""
    title, lead, first, second = (
        generate_text(size, 100 * page_index + size) for size in (4, 12, 50, 60)
    )
    heading = f"<h1>{title}</h1>"
    sections = f"<div class=intro><p>{lead}</p></div><div class=body><p>{first}<p>{second}</div>"
    recipe = (
        f"<h2>Ingredients</h2><ul><li>{lead}<li>Salt</ul><h2>Method</h2><p>{first}</p>"
    )
    report = f"<p>{first}</p><section id=market-share><p>{second}</section><ul><li><a href=/>Source {page_index}</a></ul>"
    return {
        "parts": (f"<main>{heading}{sections}</main>", [title, lead, first, second]),
        "wrapped": (
            f"<div class=w>{heading}{sections}</div>",
            [title, lead, first, second],
        ),
        "coda": (
            f"<main><div class=a>{heading}<p>{first}</div><div class=b>{lead}</div></main>",
            [title, first, lead],
        ),
        "recipe": (
            f"<article>{heading}{recipe}</article>",
            [title, "Ingredients", lead, "Salt", "Method", first],
        ),
        "report": (
            f"<article><header>{heading}<p>{lead}</header>{report}",
            [title, lead, first, second, f"Source {page_index}"],
        ),
        "deep": (
            "<div>" * 300
            + f"<nav><p>MENU {page_index}</nav><article>{heading}<p>{first}</article>",
            [title, first],
        ),
    }


def test_extracts_full_article_regardless_of_host_page_count(spark):
    rows, expected = [], []
    for n_pages in (1, 3, 4, 12):
        for page_index in range(n_pages):
            for layout, (html, blocks) in make_article_layouts(page_index).items():
                expected.append((len(rows), "\n\n".join(blocks), n_pages >= 4))
                rows.append(
                    (
                        len(rows),
                        f"//{layout}{n_pages}.example",
                        f"<nav>Up</nav>{html}<footer><p>LEGAL {page_index}",
                    )
                )
    pages_df = table(spark, rows, SCHEMA)
    assert (
        collect_sorted_tuples(
            extract_main_text(pages_df, infer_templates(pages_df)),
            "page_id",
            "text",
            "by_template",
        )
        == expected
    )


def test_equivalence_classes_group_tokens_by_occurrence_vector(site):
    page_codes = [TokenizedPage(row.html).codes for row in site[0].collect()]
    tokens_by_vector = defaultdict(set)
    for code in set().union(*page_codes):
        tokens_by_vector[tuple(codes.count(code) for codes in page_codes)].add(code)
    reference_classes = {
        frozenset(tokens): sum(map(bool, vector))
        for vector, tokens in tokens_by_vector.items()
    }
    inferred_classes = {frozenset(row.tokens): row.n_pages for row in site[1].collect()}
    assert (
        len(inferred_classes) == 3
        and inferred_classes.items() <= reference_classes.items()
    )


def test_handles_pages_without_template_and_edge_cases(spark):
    body_text = generate_text(30, 1)
    cases = [
        (None, ""),
        ("", ""),
        ("only  text", "only text"),
        ("<nav>Menu</nav><footer>Legal</footer>", ""),
        (
            "<P>a &lt;b&gt;&nbsp;&#x1F600;<BR>c<b>d</b>\n 1 < 2 &amp;amp;",
            "a <b> 😀 cd 1 < 2 &amp;",
        ),
        (
            "<title>T</title><p>a<script>'</p>'</script><!-- <p>x --><style>p{}</style>b",
            "ab",
        ),
        (
            f"<header><h1>Site</h1></header><article><header><h1>T</h1><p>By X</header><p>{body_text}<div class=ad>Buy"
            "</div><ul><li>one<li>two</ul><form><p>Mail</form><article>Nice!</article></article><aside>More</aside>",
            f"T\n\nBy X\n\n{body_text}\n\none\n\ntwo",
        ),
        (
            f"<h1>T</h1><div class=has-sidebar title='>'><p>{body_text}</div><div id=comments>{body_text * 3}",
            f"T\n\n{body_text}",
        ),
        (
            f"<form><div class=sidebar-layout><div><h1>T</h1><p>{body_text}</div><div class=sidebar><p>More",
            f"T\n\n{body_text}",
        ),
        (
            f"<div id=header><h1>S</h1><p>Motto</div><div class=post-header><h1>T</h1>X</div><p>{body_text}",
            f"T\n\n{body_text}",
        ),
        (
            "<article>" + f"<p>{body_text}" * 5000 + "<a href='",
            "\n\n".join([body_text] * 5000),
        ),
        ("<article>" + "<div>x" * 100_000, "\n\n".join("x" * 100_000)),
        ("<div>" * 3000 + "deep &#" + "1" * 5000 + ";", "deep �"),
    ]
    rows = [
        (n, f"http://host{n}.example/" if n % 2 else None, html)
        for n, (html, _) in enumerate(cases)
    ]
    duplicate_rows = [
        (None, "http://mirror.example/", f"<article><h1>T</h1><p>{body_text}</article>")
    ] * 6
    pages_df = table(spark, rows + duplicate_rows, SCHEMA)
    expected = [(n, text) for n, (_, text) in enumerate(cases)] + [
        (None, f"T\n\n{body_text}")
    ] * 6
    assert collect_sorted_tuples(
        extract_main_text(pages_df, infer_templates(pages_df)), "page_id", "text"
    ) == in_order(expected)


def test_empty_input_returns_no_rows(spark):
    pages_df = table(spark, [], SCHEMA)
    assert extract_main_text(pages_df, infer_templates(pages_df)).collect() == []


def test_omitted_end_tags_produce_same_tokens():
    well_formed_html = "<ul><li><p>a</p></li><li>b</li></ul><table><tr><td>c</td><td>d</td></tr><tr><td>e</td></tr></table>"
    assert (
        TokenizedPage(
            "<ul><li><p>a<li>b</ul></div><table><tr><td>c<td>d<tr><td>e"
        ).codes
        == TokenizedPage(well_formed_html).codes
    )


def test_sample_main_text_matches_article_element(spark, larger_dir):
    rows_by_id = collect_by_key(page_main_text(spark, larger_dir), "page_id")
    for page in pq.read_table(larger_dir / "pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        expected = "\n\n".join(filter(None, blocks))
        assert (
            rows_by_id[page["page_id"]]["text"],
            rows_by_id[page["page_id"]]["n_chars"],
        ) == (expected, len(expected))
    assert sum(row["by_template"] for row in rows_by_id.values()) > 0.95 * len(
        rows_by_id
    )
