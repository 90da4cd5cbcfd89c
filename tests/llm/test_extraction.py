"""Tests for wrapper inference and main-text extraction. All pages are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from assayline.llm.extraction import extract_main_text, infer_wrappers
from assayline.llm.extraction.main_text import main_text
from assayline.llm.extraction.markup import parse_page
from assayline.llm.extraction.wrappers import Node
from assayline.llm.queries import page_texts
from assayline.operators import skew
from tests.llm.corpus import collect_column, random_text, with_conflicting_columns
from tests.support import assert_same_rows, data_folder, frame

PAGES_SCHEMA = "page_id bigint, url string, html string"
TAGS = "<div>,</div>,<p>,</p>,<li>,<td>,<h1>,<a href=x>,</a>,<nav>,<article>,<script>".split(
    ","
)
HTML_FRAGMENTS = [*TAGS, "<!--", "-->", "<", ">", "&amp;", "word", " ", "='"]
LAYOUTS = {
    "fixed subheadings": (
        "<article><h1>{title}</h1><h2>Method</h2><p>{long}<h2>More</h2><div><a href=x>{short}</a></div></article>",
        "{title} Method {long}",
    ),
    "fixed table head": (
        "<article><p>{long}<table><thead><tr><th>Name<th>Price</thead><tr><td>{title}<td>{short}</table></article>",
        "{long} Name Price {title} {short}",
    ),
    "copies under new headlines": (
        "<article><h1>{title}</h1><p>One story.</article>",
        "{title} One story.",
    ),
    "uneven sections": (
        "<main><h1>{title}</h1><section id=a><p>{short}</section><section id=b><p>{long}</section></main>",
        "{title} {short} {long}",
    ),
    "comments as inner articles": (
        "<article><h1>{title}</h1><p>{short}<section><article><p>{long}</article></section><p>{short}</article>",
        "{title} {short} {short}",
    ),
    "comments as further articles": (
        "<main><article><h1>{title}</h1><p>{short}</article><section><article><p>{long}</article></section></main>",
        "{title} {short}",
    ),
    "body as an inner article": (
        "<article><h1>{title}</h1><article><p>{long}</article></article>",
        "{title} {long}",
    ),
    "hidden by style": (
        "<article><p>{long}</p><div style='DISPLAY: none'>{short}</div></article>",
        "{long}",
    ),
    "lesser headline in a header": (
        "<article><header><h2>{title}</h2></header><p>{long}<h3 class=comments-header>{short}</h3></article>",
        "{title} {long}",
    ),
    "named headings": (
        "<article><h2 id=related-work>{title}</h2><p>{long}<h2 class=section-header>{short}</h2></article>",
        "{title} {long} {short}",
    ),
    "coloured code": (
        "<article><pre>x = 1 <span class=comment># {short}</span></pre></article>",
        "x = 1 # {short}",
    ),
    "tagged article": (
        "<div>Site</div><article class='post category-social tag-ads'><p>{long}</article>",
        "{long}",
    ),
    "rare inline elements": (
        "<p>un<acronym>bro</acronym>ken {long}<video>{short}</video></p>",
        "unbroken {long}",
    ),
    "unmarked menu": (
        "<ul><li><a href=x>{short}</a></ul><h1>{title}</h1><p>{long}",
        "{title} {long}",
    ),
    "links of the article": (
        "<article><p>{long}<ol><li><a href=x>{short}</a></ol></article>",
        "{long} {short}",
    ),
    "layout table": (
        "<table><tr><td><a href=x>{short}</a><td><h1>{title}</h1><p>{long}<tr><td>Imprint</table>",
        "{title} {long}",
    ),
}


def build_wrapper(*pages):
    wrapper, _ = parse_page(pages[0])
    for page in pages[1:]:
        wrapper.absorb(parse_page(page)[0])
    return Node.loads(wrapper.dumps())


def make_non_semantic_page(rng):
    """Return a page without semantic markup and its expected article text."""
    title = random_text(rng, 5)
    paragraphs = [random_text(rng, 40) for _ in range(rng.randint(1, 6))]
    links = "".join(
        f'<li><a href="/{i}">{random_text(rng, 3)}</a></li>'
        for i in range(rng.randint(3, 9))
    )
    notice = rng.choice(["", "<div>This site remembers your visit.</div>"])
    comments = "".join(
        f"<div><h4>{random_text(rng, 1)}</h4><p>{random_text(rng, 12)}</p></div>"
        for _ in range(rng.randint(0, 4))
    )
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    page = f"""{notice}<div><ul>{links}</ul></div>
        <div><div><h1>{title}</h1>{body}<div>Tell your friends about this story!</div></div>
             <div><h3>Offer</h3><p>{random_text(rng, 10)}</p></div></div>
        <div>{comments}</div><div><p>{"All rights reserved. " * 60}</p><p>Imprint</p></div>"""
    return page, " ".join([title, *paragraphs])


@pytest.mark.parametrize(
    ("pages", "pattern"),
    [
        (
            ["<h2>Shop</h2><p>a", "<h2>Shop</h2><p>b", "<h2>Shop</h2><p>c"],
            "<h2>#FIXED</h2><p>#SLOT</p>",
        ),
        (["<h2>a</h2><p>b", "<p>c"], "(<h2>#SLOT</h2>)?<p>#SLOT</p>"),
        (
            ["<div>a</div>", "<div>b</div><div>c</div><div>d</div>"],
            "(<div>#SLOT</div>)+",
        ),
        (
            ["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f", "<dt>g<dd>h" * 3],
            "(<dt>#SLOT</dt><dd>#SLOT</dd>)+",
        ),
        (["<ul><li>a<li>b</ul>", "<ul></ul>"], "<ul>(<li>#SLOT</li>)*</ul>"),
        (["<p>copy"] * 5, "<p>#SLOT</p>"),
    ],
)
def test_mismatches_generalize_to_slots_optionals_and_repeats(pages, pattern):
    assert build_wrapper(*pages).pattern() == f"<page>{pattern}</page>"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just  text,\n1 < 2", "just text, 1 < 2"),
        (
            "<P>un<b>bro</b>ken<br>line<P>caf&eacute; &amp;lt; &#x41;",
            "unbroken line café &lt; A",
        ),
        (
            "<title>no</title><script>a = '</p><p>no'</script><style>p {}</style><!-- <p>no --><p>yes<script>no",
            "yes",
        ),
        (
            '<p title="a > b">yes<span class="adLabel">no</span> yes</p><form>no</form><footer>no</footer>',
            "yes yes",
        ),
        (
            "<header><h1>no</h1></header><article><header><h1>yes</h1></header><p>too<div id=comments>no",
            "yes too",
        ),
        (
            "<form><div class='sidebar-left'><main><p>yes</main><aside>no</aside></div></form>",
            "yes",
        ),
        (
            "<article><h2>a</h2><p>b<h2>c</h2><table><tr><td>d<td>e<tr><td>f<td><a href=x>g</a></table>",
            "a b c d e f g",
        ),
        ("<div class='post has-comments'><p>yes</div>", "yes"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<h2>a</h2><p>b</p><pre>c</pre>" * 3000, " ".join(["a b c"] * 3000)),
        (f"&#{'9' * 5000};", "\ufffd"),
    ],
    ids=range(11),
)
def test_single_page_extraction_relies_on_markup(page, text):
    assert main_text(page, None) == main_text(page, build_wrapper(page)) == text


@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=60).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_malformed_html_yields_whitespace_normalized_text(pages):
    wrapper = build_wrapper(*pages)
    assert all(
        text == " ".join(text.split())
        for text in (main_text(page, wrapper) for page in pages)
    )


@pytest.mark.parametrize(
    ("partitions", "broadcast_bytes"), [(1, skew.BROADCAST_BYTES), (7, 0)]
)
def test_wrapper_extracts_articles_without_semantic_markup(
    spark, monkeypatch, partitions, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    samples = [make_non_semantic_page(rng) for _ in range(60)]
    rows = [
        (page_id, f"https://News.example/{page_id}", page)
        for page_id, (page, _) in enumerate(samples)
    ]
    pages_df = frame(spark, PAGES_SCHEMA, rows).repartition(partitions)
    wrappers_df = infer_wrappers(pages_df)
    assert_same_rows(wrappers_df.select("host", "pages"), [("news.example", 60)])
    assert collect_column(
        extract_main_text(pages_df, wrappers_df), "text", "page_id"
    ) == [text for _, text in samples]
    assert not any(main_text(page, None) == text for page, text in samples)


@pytest.mark.parametrize(
    "layout",
    ["<div><div>{}</div><div>{}</div></div>", "<article>{}<div>{}</div></article>"],
)
def test_excludes_unmarked_comments_even_when_longer_than_article(layout):
    rng, pages, articles = random.Random(2), [], []
    for num_comments in range(12):
        blocks = [random_text(rng, 5), random_text(rng, 40), random_text(rng, 40)]
        comments = "".join(
            f"<div><b>{random_text(rng, 1)}</b><p>{random_text(rng, 40)}</p></div>"
            for _ in range(num_comments)
        )
        pages.append(
            layout.format("<h2>{}</h2><p>{}</p><p>{}</p>".format(*blocks), comments)
        )
        articles.append(" ".join(blocks))
    wrapper = build_wrapper(*pages)
    assert [main_text(page, wrapper) for page in pages] == articles


@pytest.mark.parametrize(("layout", "article"), LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_exact_article_text_from_common_layouts(layout, article):
    rng = random.Random(3)
    slot_values = [
        dict(
            title=random_text(rng, 5),
            short=random_text(rng, 8),
            long=random_text(rng, 60),
        )
        for _ in range(8)
    ]
    pages = [layout.format(**values) for values in slot_values]
    wrapper = build_wrapper(*pages)
    assert [main_text(page, wrapper) for page in pages] == [
        article.format(**values) for values in slot_values
    ]


def test_extraction_preserves_null_empty_and_duplicate_rows(spark):
    rows = [
        (1, None, "<p>a"),
        (2, "no host", None),
        (None, "http://x/", ""),
        *[(3, "http://x/", "<p>b")] * 4,
    ]
    for input_rows, texts in ((rows, ["a", "", "", *"bbbb"]), ([], [])):
        pages_df = with_conflicting_columns(frame(spark, PAGES_SCHEMA, input_rows))
        expected = [(*row[:2], text) for row, text in zip(input_rows, texts)]
        assert_same_rows(
            extract_main_text(pages_df, infer_wrappers(pages_df)), expected
        )


def test_page_texts_extracts_articles_from_sample_dataset(spark):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    folder = data_folder("sf0.01")
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    expected = [
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    ]
    assert_same_rows(page_texts(spark, folder), expected)


def make_sectioned_page(rng, num_sections, link_words):
    """Return a page ending in a unique note, a link box and boilerplate, all plain divs, and its article text."""
    title = random_text(rng, 5)
    note = random_text(rng, 10)
    sections = [
        (random_text(rng, 3), random_text(rng, 30)) for _ in range(num_sections)
    ]
    body = "".join(
        f"<h2>{heading}</h2><p>{paragraph}</p>" for heading, paragraph in sections
    )
    trailing_divs = f"<div>{note}</div><div><a href=x>{random_text(rng, link_words)}</a></div><div>Tell your friends!</div>"
    return f"<article><h1>{title}</h1>{body}{trailing_divs}</article>", " ".join(
        [title, *map(" ".join, sections), note]
    )


@pytest.mark.parametrize("link_words", [5, 80])
@pytest.mark.parametrize(
    "lengths",
    [[10] * 4, [16] * 4, [100] * 4, [8, 9, 10, 11], [3, 4, 5, 100, 6, 130]],
    ids=str,
)
def test_extraction_is_independent_of_section_count(lengths, link_words):
    rng = random.Random(4)
    samples = [
        make_sectioned_page(rng, num_sections, link_words) for num_sections in lengths
    ]
    wrapper = build_wrapper(*(page for page, _ in samples))
    assert [main_text(page, wrapper) for page, _ in samples] == [
        text for _, text in samples
    ]


def test_dissimilar_siblings_in_repeated_group_are_not_merged():
    rng = random.Random(5)
    articles = [
        [random_text(rng, 20) for _ in range(num_sections)]
        for num_sections in (2, 5, 3, 60)
    ]
    section_template = "<div>{}</div><div><a href=x>Back to the top</a></div>"
    pages = [
        f"<article>{''.join(map(section_template.format, paragraphs))}</article>"
        for paragraphs in articles
    ]
    wrapper = build_wrapper(*pages)
    assert [main_text(page, wrapper) for page in pages] == [
        " ".join(paragraphs) for paragraphs in articles
    ]


def make_templated_page(rng, template):
    """Return a page for the named non-semantic template, with 150 boilerplate nodes, and its article text."""
    title = random_text(rng, 5)
    paragraph = random_text(rng, 40)
    boilerplate = "".join(
        f"<div>Term {i} of template {template} applies to you.</div>" for i in range(75)
    )
    page = (
        f"<div class={template}><h2>{title}</h2><p>{paragraph}</p>{boilerplate}</div>"
    )
    return page, f"{title} {paragraph}"


@pytest.mark.parametrize(
    ("partitions", "broadcast_bytes"), [(1, skew.BROADCAST_BYTES), (7, 0)]
)
def test_wrappers_cover_all_templates_per_host(
    spark, monkeypatch, partitions, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(6)
    samples = [
        (host, *make_templated_page(rng, name))
        for host in ("a", "b")
        for name in "abcdefghijklmnopqrst" * 3
    ]
    rows = [
        (page_id, f"https://{host}.example/{page_id}", page)
        for page_id, (host, page, _) in enumerate(samples)
    ]
    wrappers_df = infer_wrappers(
        frame(spark, PAGES_SCHEMA, rows).repartition(partitions)
    )
    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        [*rows, (len(rows), "https://unknown.example/", "<p>On its own")],
    )
    expected = [*(text for *_, text in samples), "On its own"]
    assert (
        collect_column(extract_main_text(pages_df, wrappers_df), "text", "page_id")
        == expected
    )
    assert (
        wrappers_df.count() > 2
        and wrappers_df.filter(
            "length(wrapper) > 65536 OR length(pattern) > 65536"
        ).isEmpty()
    )
