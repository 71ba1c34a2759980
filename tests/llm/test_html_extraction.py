"""Test exact article extraction from synthetic sites with and without semantic markup."""

import html
import json
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import regexp_replace

from ledgerlake.execution import create_local_dataframe
from ledgerlake.llm import jobs
from ledgerlake.llm.html_articles import extract_article_text
from ledgerlake.llm.html_extraction import _deduplicate_outlines, extract_articles
from ledgerlake.llm.html_templates import Template, TemplateRules, infer_templates
from ledgerlake.llm.html_tokens import page_tokens
from ledgerlake.operators import skew
from tests.llm.corpora import (
    collect_sorted_rows,
    generate_prose,
    with_conflicting_columns,
)

FOOTER_TEXT = generate_prose(-1, 300)


def pages(spark, rows):
    df = create_local_dataframe(spark, rows, "page_id long, url string, html string")
    return with_conflicting_columns(df.repartition(3))


def article(number: int) -> list[str]:
    return [
        generate_prose(number, 5),
        *(generate_prose(number * 10 + n + 1000, 30) for n in range(2 + number % 3)),
    ]


def make_links(number: int) -> str:
    return " ".join(
        f'<a href="/{n}">{generate_prose(number + n + 5000, 6)}</a>' for n in range(9)
    )


def opaque_page(number: int) -> str:
    """Build a page with no markup identifying the article and a footer longer than the article."""
    title, *paragraphs = article(number)
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    advert = f'<div class="x7">{generate_prose(-2 - number % 2, 12)}</div>'
    comments = "".join(
        f'<div class="x9"><p>{generate_prose(number * 10 + n + 9000, 25)}</p></div>'
        for n in range(number % 7)
    )
    return f"""<div class="x1">{make_links(number)}</div>
        <div class="x2"><h1>{title}</h1>
        <div class="x3">{advert}{body}<p>Tell a friend.</p></div></div>
        <div class="x4">{comments}</div><div class="x5"><p>{FOOTER_TEXT}</p></div>"""


def table_page(number: int) -> str:
    title, *paragraphs = article(number)
    body = "<br><br>".join(paragraphs)
    return f"<table><tr><td>{make_links(number)}<td><h1>{title}</h1>{body}<tr><td>{FOOTER_TEXT}</table>"


def sectioned_page(number: int) -> str:
    title, *paragraphs = article(number)
    body = "".join(f"<section><p>{text}</section>" for text in paragraphs)
    return f"""<body class="has-sidebar"><form><header><h1>Site</h1></header><main><article>
        <header><h1><a href="/">{title}</a></h1><p>By Ba Ke</p></header>
        <div id="post-{number}">{body}</div>
        <div id="comments"><article><p>{generate_prose(number, 900)}</p></article></div>
        </article></main></form>"""


def extract_without_template(markup: str) -> str:
    return extract_article_text(page_tokens(markup), Template([]), {})


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_infers_template_per_host(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (page_id, f"https://{make_page.__name__}.example/{page_id}", make_page(page_id))
        for make_page in (opaque_page, table_page, sectioned_page)
        for page_id in range(30)
    ]
    expected = [(page_id, url, "\n".join(article(page_id))) for page_id, url, _ in rows]
    assert collect_sorted_rows(extract_articles(pages(spark, rows))) == sorted(
        expected, key=repr
    )
    assert extract_without_template(opaque_page(0)) != expected[0][2]


def test_duplicate_articles_and_shared_lines_are_not_treated_as_template(spark):
    def make_page(number, paragraphs):
        body = "".join(f"<p>{text}</p>" for text in paragraphs)
        return (
            f'<div class="ad">{generate_prose(number)}</div><article>{body}</article>'
        )

    texts = {("copies", n): article(1) for n in range(6)}
    texts |= {
        ("quotes", n): ["A common line."] * bool(n) + article(n) for n in range(6)
    }
    rows = [
        (n, f"http://{host}.example/", make_page(n, text))
        for (host, n), text in texts.items()
    ]
    result_df = extract_articles(pages(spark, rows))
    assert sorted(row.text for row in result_df.collect()) == sorted(
        map("\n".join, texts.values())
    )


@pytest.mark.parametrize(
    ("classes", "tokens", "invalid"),
    [
        ([[1, 2, 3], [4, 5]], [1, 4, 9, 5, 4, 5, 2, 9, 3], set()),
        ([[1, 2, 3], [4, 5]], [1, 3, 4, 5, 2], {1}),
        ([[1, 2], [4, 5]], [1, 4, 2, 5], {4}),
        ([[1, 2], [4, 5, 6]], [1, 4, 5, 2], {4}),
    ],
)
def test_equivalence_classes_must_be_ordered_and_nested(classes, tokens, invalid):
    assert Template(classes).nest(tokens)[1] == invalid


def test_gap_is_identified_by_position_in_all_enclosing_classes():
    gaps, _ = Template([[1, 2, 3], [4, 5]]).nest(
        [1, 4, 9, 5, 4, 9, 5, 9, 2, 4, 9, 5, 3]
    )
    first_gap, repeated_gap, outer_gap, later_gap = (
        gap for gap in gaps if gap is not None
    )
    assert first_gap == repeated_gap and len({first_gap, outer_gap, later_gap}) == 3


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp;lt; &#233;&#x1F600; &copy</p>", "a &lt; é😀 ©"),
        ("<P>  one\n<B>bo</b>ld <p>two<br>three", "one bold\ntwo\nthree"),
        (
            '<p title="a > b">1 < 2<!-- <p>no --><script>"</p>"</script> end',
            "1 < 2 end",
        ),
        (
            "<p>one<span hidden>not <span>at</span> all</span>, two<button>Go</button>",
            "one, two",
        ),
        (
            "<article><p>Text<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>",
            "Text\na\nb\nc\nd",
        ),
        ("<nav>Home</nav><div class='cookie-bar'>Yes?</div><footer>Bye</footer>", ""),
        (
            "<div class='post-header'><h1>Hi</h1>Today</div><p>A long story",
            "Hi\nA long story",
        ),
        ("</div>bare text<a href='cut", "bare text"),
        ("<div>" * 5000 + "deep", "deep"),
        ("&#" + "1" * 5000 + ";", "\ufffd"),
        ("&#" + "0" * 5000 + "65;", "A"),
    ],
    ids=lambda value: value[:20],
)
def test_parses_markup_like_a_browser(markup, text):
    assert extract_without_template(markup) == text


ONE, TWO, THREE = (generate_prose(seed, 30) for seed in range(3))
MENU = '<nav><p>Home and <a href="/">away</a></p></nav>'
FOOTER = f"<footer><p>{FOOTER_TEXT}</footer>"

PAGES = {
    "deep": (
        f"{'<div>' * 5000}{MENU}<article><p>{ONE}</article>{FOOTER}{'</ul>' * 5000}",
        [ONE],
    ),
    "inline name": (
        '<p>Closed at <span class="share-price">12.50</span>, up <b class="ad">5</b>.',
        ["Closed at 12.50, up 5."],
    ),
    "inline advert": (f'<p>{ONE}<p><span class="ad">Buy now</span> ', [ONE]),
    "ids that spell titles": (
        f"""<article><p>{ONE}<section id="social-impact"><p>{TWO}</section>
        <section id="cookie-dough"><p>Knead.</section><h2 id="related-work">Related work</h2>
        <p>{THREE}<h2 id="comments">On comments</h2><p class="share-price">12.50</article>""",
        [ONE, TWO, "Knead.", "Related work", THREE, "On comments", "12.50"],
    ),
    "furniture inside": (
        f"""<article><p>{ONE}<div class="ad-leaderboard"><p>{TWO}</div><p class="share-bar">Share
        <form><p>Write to us</form><ul class="x"><li><a href="/">More</a></ul></article>""",
        [ONE],
    ),
    "page-wide form": (
        f"<form>{MENU}<div><p>{ONE}<p>{TWO}</div>{FOOTER}</form>",
        [ONE, TWO],
    ),
    "article in a form": (
        f"<form>{MENU}<article><p>Short.</article></form>",
        ["Short."],
    ),
    "header of a section": (
        f"<article><p>{ONE}<section><header><h2>Part</h2></header><p>{TWO}</section></article>",
        [ONE, "Part", TWO],
    ),
    "headings of furniture": (
        f"<header><h1>Site</h1></header><p>{ONE}<main><div id='comments'><h1>Replies</h1></main>",
        [ONE],
    ),
    "linked list item": (
        f'<article><p>{ONE}<ul><li>a<li><a href="/r">The full report</a></ul></article>',
        [ONE, "a", "The full report"],
    ),
    "links between paragraphs": (
        f'<ul><li><a href="/">Home</a></ul><p>{ONE}<ul><li><a href="/r">Report</a></ul><p>{TWO}',
        [ONE, "Report", TWO],
    ),
    "lead after the headline": (
        f'<h1>Hi</h1><div>By Ba</div><div class="a"><p>{ONE}</div><div><p>{TWO}<p>{THREE * 3}',
        ["Hi", ONE, TWO, THREE * 3],
    ),
    "lead beside the body": (
        f'<div><div class="a"><p>{ONE}</div><div class="b"><p>{TWO}<p>{THREE}</div></div>',
        [ONE, TWO, THREE],
    ),
    "long lead": (
        f'<div><h1>Hi</h1><div class="a"><p>{ONE}</div><div class="b"><p>{TWO}<p>End.</div></div>',
        ["Hi", ONE, TWO, "End."],
    ),
    "lead in the header": (
        f"<article><header><h1>Hi</h1><p>By Ba<p>{ONE}</header><p>{TWO}</article>",
        ["Hi", ONE, TWO],
    ),
    "body in several boxes": (
        f'<main><div class="a"><p>{ONE}<p>{TWO}</div><div class="b"><p>{THREE}</div></main>',
        [ONE, TWO, THREE],
    ),
    "tie": ('<div class="a"><p>First.</div><div class="b"><p>Later.</div>', ["First."]),
}


@pytest.mark.parametrize("case", PAGES)
def test_extracts_full_article_without_boilerplate(case):
    markup, expected_lines = PAGES[case]
    assert extract_without_template(markup).split("\n") == expected_lines


def test_template_removal_preserves_article_body_and_headings(spark):
    def render_paragraphs(texts):
        return "".join(f"<p>{text}</p>" for text in texts)

    def make_recipe_page(n):
        lines = [
            f"Dish {n}",
            "Ingredients",
            "Salt",
            generate_prose(n, 3),
            "Method",
            generate_prose(n + 9, 30),
        ]
        layout = """<article><h1>{}</h1><h2>{}</h2><ul><li>{}<li>{}</ul><h2>{}</h2><p>{}</p>
            <h2>See also</h2><ul class="x"><li><a href="/">All dishes</a></ul></article>"""
        return layout.format(*lines), lines

    body = render_paragraphs([ONE, TWO])
    page_factories = {
        "counter": lambda n: (
            f"<div>{body}</div><div class='x'>Read {n} times</div>",
            [ONE, TWO],
        ),
        "teaser": lambda n: (
            f"<article>{body}</article><div>{generate_prose(n + 7, 30)}",
            [ONE, TWO],
        ),
        "recipes": make_recipe_page,
        "misnamed": lambda n: (
            f"<p>Day {n}<div class='sidebar'>{render_paragraphs(article(n)[1:])}</div>",
            article(n)[1:],
        ),
    }
    cases = {
        (n, f"http://{host}/{n}"): make_page(n)
        for host, make_page in page_factories.items()
        for n in range(3)
    }
    result_df = extract_articles(
        pages(spark, [(*key, markup) for key, (markup, _) in cases.items()])
    )
    assert {row[:2]: row.text.split("\n") for row in result_df.collect()} == {
        key: lines for key, (_, lines) in cases.items()
    }


def test_equivalence_classes_group_tokens_by_occurrence_vector(spark):
    html_pages = [opaque_page(page_id) for page_id in range(20)]
    token_counts = [
        Counter(token.id for token in page_tokens(markup)) for markup in html_pages
    ]
    expected_classes = defaultdict(set)
    actual_classes = defaultdict(set)
    for token in set().union(*token_counts):
        vector = tuple(page_counts[token] for page_counts in token_counts)
        if sum(map(bool, vector)) >= 4:
            expected_classes[vector].add(token)
    pages_df = create_local_dataframe(
        spark, [("a", 0, m) for m in html_pages], "host string, lane int, html string"
    )
    template = infer_templates(_deduplicate_outlines(pages_df), TemplateRules()).first()
    for token in json.loads(template.classes):
        actual_classes[token["vector"]].add(token["id"])
    assert len(expected_classes) > 3
    assert set(map(frozenset, actual_classes.values())) == set(
        map(frozenset, expected_classes.values())
    )


def test_sample_extraction_does_not_depend_on_css_class_names(spark, tiny_dir):
    pages_df = jobs.table(spark, tiny_dir, "pages")
    obfuscated_df = pages_df.withColumn(
        "html", regexp_replace("html", 'class="', 'class="zq')
    )
    assert collect_sorted_rows(extract_articles(obfuscated_df)) == collect_sorted_rows(
        extract_articles(pages_df)
    )


def test_handles_nulls_long_pages_and_duplicate_rows(spark):
    long_page_lines = [f"Line {number}." for number in range(20_000)]
    rows = [
        (1, "http://a.example", None),
        (2, "http://a.example", ""),
        (None, None, "<p>x"),
    ]
    rows += [(3, "no url", "<p>y")] * 2 + [
        (4, "http://a.example", "<p>".join(["", *long_page_lines]))
    ]
    assert collect_sorted_rows(
        extract_articles(pages(spark, rows)), "page_id", "text"
    ) == [
        (1, ""),
        (2, ""),
        (3, "y"),
        (3, "y"),
        (4, "\n".join(long_page_lines)),
        (None, "x"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_articles(pages(spark, [])).collect() == []


def test_job_output_matches_article_elements_in_sample(spark, sample_dir):
    def extract_expected(markup):
        article_html = markup.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        return text, len(text)

    actual = jobs.html_main_text(spark, sample_dir).collect()
    sample_pages = jobs.table(spark, sample_dir, "pages").collect()
    assert set(map(tuple, actual)) == {
        (p.page_id, p.url, *extract_expected(p.html)) for p in sample_pages
    }
