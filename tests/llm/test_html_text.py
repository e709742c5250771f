"""Test main text extraction on synthetic pages and on sample pages with known article text."""

import html
import math
import re
from random import Random
from statistics import fmean

import numpy as np
import pytest

from millrace.llm import html_text
from millrace.llm.html_text import (
    extract_main_text,
    main_text,
    smoothed,
    two_means_threshold,
)
from millrace.llm.queries import page_texts
from tests.brute_force import read_rows
from tests.comparing import assert_rows
from tests.llm.texts import LONG_TEXT, generate_text

BLOCKS = ["Title", generate_text(1, 60), "Yes.", generate_text(2, 45), "The end."]
ARTICLE = "<h1>{}</h1><p>{}<p>{}</p><p>{}</p><p>{}</p>".format(*BLOCKS)
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a>' for word in generate_text(3, 8).split()
    )
    + "</ul>"
)
FURNITURE = f"""
    <header><h1>Site</h1></header><nav>{MENU}</nav><div class="cookie-notice">{generate_text(4, 40)}</div>
    <aside><p>{generate_text(5, 50)}</aside><form><label>Name</label><input><button>Go</button></form>
    <section id="readerComments"><article><p>{generate_text(6, 400)}</p></article></section><footer>{generate_text(7, 30)}</footer>
"""
MINOR = ARTICLE.replace("h1", "h2")
PARAGRAPHS = ARTICLE.partition("</h1>")[2]
COMMENTS = "".join(
    f"<div><b>reader{seed}</b><p>{generate_text(seed, 90)}</p></div>"
    for seed in range(20, 26)
)
LONG_COMMENT = f"<p>{generate_text(30, 200)}</p><p>{generate_text(31, 100)}</p>"
MISLEADING_PAGES = {
    "page in a form": f"<form><div>{MENU}</div><div>{MINOR}</div></form>",
    "box named after the sidebar": f'<div class="sidebar-wrap"><article>{MINOR}</article><aside>{MENU}</aside></div>',
    "wrapper and long comments": f'<div class="sidebar-right">{ARTICLE}</div><div id="comments">{COMMENTS}</div>',
    "open for comments": f'<article class="comments-open">{ARTICLE}</article><div id="comments">{COMMENTS}</div>',
    "comments inside": f"<article>{ARTICLE}<section><h2>Comments (6)</h2>{COMMENTS}</section></article>",
    "comments after a heading": f"<article>{ARTICLE}<h3>2 comments</h3>{LONG_COMMENT}</article>",
    "comments by a longer id": f'<article>{ARTICLE}<section id="all-comments">{COMMENTS}</section></article>',
    "sparse box by its id": f'<article>{ARTICLE}<div id="share-it"><h4>Share</h4><p><b>Send</b> <i>it</i></div>',
    "comments in main": f"<main><div>{ARTICLE}</div><div><h3>6 Kommentare</h3>{COMMENTS}</div></main>",
    "comment as an article": f"<main><article>{ARTICLE}</article><article>{LONG_COMMENT}</article></main>",
    "one long unmarked comment": f"<div><div>{ARTICLE}</div><div><div>{LONG_COMMENT}</div></div></div>",
    "site name as the only title": f'<div><h1><a href="/">Site</a></h1>{MENU}</div><div>{MINOR}</div>',
    "site name as a second title": f"<div><h1>Site</h1>{MENU}</div><div>{ARTICLE}</div>",
    "title before the article": f"<main><h1>Title</h1><article>{PARAGRAPHS}</article></main>",
    "main by role": '<div role="main"><h1>{}</h1><div><p>{}<p>{}<p>{}</div><p>{}</div>'.format(
        *BLOCKS
    ),
    "player": f"<article>{ARTICLE}<video>Your browser cannot play this.</video></article>",
    "dialog by role": f'<div role="alertdialog">{LONG_COMMENT}</div><div>{ARTICLE}</div>',
    "headline in a header": f"<nav>{MENU}</nav><header><h1>Title</h1><p>Monday</p></header><div>{PARAGRAPHS}</div>",
    "header within a box": f"<header><h1>Site</h1>{MENU}</header><div><header><h1>Title</h1></header>{PARAGRAPHS}",
    "decoration": f'<article>{ARTICLE}<i aria-hidden="true">star</i><p aria-hidden="true">{BLOCKS[1]}</article>',
    "behind a dialog": f'<div aria-hidden="true">{ARTICLE}</div><dialog>{LONG_COMMENT}</dialog>',
    "row of links": f"<article>{ARTICLE}<p><a href=a>Mail</a> | <a href=b>Print</a> | <a href=c>Top</a></article>",
    "minor headline above its box": f"<div>{MENU}</div><div><h2>Title</h2><div>{PARAGRAPHS}</div></div>",
    "minor headline and long comment": f"<div><div>{MINOR}</div><div><div>{LONG_COMMENT}</div></div></div>",
    "boxed text and long comment": f"<div><h1>Title</h1><div>{PARAGRAPHS}</div></div><div><div>{LONG_COMMENT}</div>",
    "sidebar in the next cell": f"<table><td><div><p>{generate_text(5, 50)}<p>{generate_text(6, 30)}</div><td><div>{ARTICLE}</div>",
}


@pytest.mark.parametrize(
    "page",
    [
        f"<title>T</title><script>var a = '<p>{generate_text(8, 99)}</p>'</script>{FURNITURE}<article>{ARTICLE}</article>",
        f'<body class="has-sidebar"><main>{ARTICLE}<div class="ad">{generate_text(9, 30)}</div>{MENU}</main>{FURNITURE}',
        f"<div><div>{MENU}<div>Sign in</div></div><div>{ARTICLE}</div><div>{MENU}<div>2025 Site</div></div></div>",
        f"<table><tr><td>{MENU}Hello<td>{ARTICLE}<td>Buy now{MENU}</table>",
        f"<form><div>{MENU}</div><div>{ARTICLE}</div></form>",
        f"<body>{MENU}{ARTICLE}{MENU}<div>2025 Site</div>",
        '<h1>{}</h1><div class="c"><p>{}<p>{}</div><div>Buy now</div><div class="c"><p>{}<p>{}</div>'.format(
            *BLOCKS
        ),
        f'<div><div class="a">{ARTICLE}</div><div class="b">{f"<div><p>{generate_text(10, 70)}</div>" * 5}</div></div>',
        "<article><header><h1><a href=x>{}</a></h1></header><div>{}</div>{}<br><br>{}<p><a href=y>{}".format(
            *BLOCKS
        ),
    ],
    ids=[
        "marked",
        "main",
        "unmarked",
        "table",
        "wrapped",
        "flat",
        "interrupted",
        "discussed",
        "unclosed",
    ],
)
def test_extracts_full_article_without_boilerplate(page):
    assert main_text(page) == "\n\n".join(BLOCKS)


@pytest.mark.parametrize("layout", MISLEADING_PAGES)
def test_extracts_exact_article_despite_misleading_markup(layout):
    assert main_text(MISLEADING_PAGES[layout]) == "\n\n".join(BLOCKS)


@pytest.mark.parametrize(
    "name",
    [
        "related-work",
        "binary-search",
        "market-share",
        "copyright-law",
        "immune-responses",
    ],
)
@pytest.mark.parametrize(
    "section",
    ['<section id="{}"><p>{}<p>{}</section>', '<div id="{}"><h2>{}</h2><p>{}</div>'],
)
def test_keeps_dense_text_despite_boilerplate_keyword_in_id(name, section):
    for boilerplate, text in [
        (FURNITURE, generate_text(40, 30)),
        ("", generate_text(40, 8)),
    ]:
        page = f"{boilerplate}<article>{ARTICLE}{section.format(name, 'More', text)}</article>"
        assert main_text(page) == "\n\n".join([*BLOCKS, "More", text])


@pytest.mark.parametrize(
    "layout",
    [
        "<div><h1>{}</h1><section><p>{}</section><section><p>{}<p>{}</section><section><p>{}</section></div>",
        '<div><h1>{}</h1><div class="intro">{}</div><div class="body"><p>{}<p>{}<p>{}</div></div>',
        '<div><div class="intro"><p>{}<p>{}</div><div class="body"><p>{}<p>{}<p>{}</div></div>',
        "<div><h1>{}</h1><div><p>{}</div><div><p>{}<p>{}</div><div><p>{}</div></div>",
        '<h1>{}</h1><section><p>{}</section><section class="a"><p>{}<p>{}</section><section class="b"><p>{}</section>',
        '<div><div class="intro"><h1>{}</h1><p>{}<p>{}</div><div class="body"><p>{}<p>{}</div></div>',
    ],
    ids=[
        "sections",
        "introduction",
        "untitled introduction",
        "plain boxes",
        "classed sections",
        "titled opening",
    ],
)
def test_keeps_short_sections_adjacent_to_long_section(layout):
    blocks = [
        "Title",
        generate_text(41, 40),
        generate_text(42, 200),
        generate_text(43, 400),
        generate_text(44, 40),
    ]
    assert main_text(
        f"{MENU}{layout.format(*blocks)}{MENU}<div>2025 Site</div>"
    ) == "\n\n".join(blocks)


def test_keeps_link_list_between_paragraphs():
    page = f"<article><h1>Title</h1>{MENU}<p>{BLOCKS[1]}</p>{MENU}<p>{BLOCKS[3]}</p>{MENU}</article>"
    assert main_text(page) == "\n\n".join(
        [*BLOCKS[:2], *generate_text(3, 8).split(), BLOCKS[3]]
    )


def test_clusters_smoothed_tag_ratios_without_semantic_markup(monkeypatch):
    def reference_main_text(texts: list[str], tag_counts: list[int]) -> str:
        ratios = [
            math.log1p(len(text) / (2 * count + 2))
            for text, count in zip(texts, tag_counts)
        ]
        lines = range(len(texts))
        kernels = [
            {neighbor: math.exp(-((neighbor - line) ** 2) / 2) for neighbor in lines}
            for line in lines
        ]
        kernels = [
            {neighbor: weight for neighbor, weight in kernel.items() if weight > 0.01}
            for kernel in kernels
        ]
        smoothed_ratios = [
            sum(weight * ratios[neighbor] for neighbor, weight in kernel.items())
            / sum(kernel.values())
            for kernel in kernels
        ]

        def compute_inertia(threshold: float) -> float:
            centroid = fmean(value for value in smoothed_ratios if value >= threshold)
            return sum(
                (value - centroid * (value >= threshold)) ** 2
                for value in smoothed_ratios
            )

        content_lines = [
            line
            for line, value in enumerate(smoothed_ratios)
            if value >= min(smoothed_ratios, key=compute_inertia)
        ]
        return "\n\n".join(texts[content_lines[0] : content_lines[-1] + 1])

    rng, expected = Random(0), {}
    for _ in range(30):
        word_counts = (
            rng.choices([1, 2, 3, 25], k=9)
            + rng.choices([2, 50, 90], k=6)
            + rng.choices([1, 2, 25], k=9)
        )
        texts, tag_counts = [
            generate_text(rng.random(), count) for count in word_counts
        ], [4 * (count < 20) for count in word_counts]
        page = "".join(
            f"<div>{'<b>' * count}{text}{'</b>' * count}</div>"
            for text, count in zip(texts, tag_counts)
        )
        expected[page] = reference_main_text(texts, tag_counts)
    assert all(main_text(page) == text for page, text in expected.items())
    for function_name, stub in [("smoothed", np.array), ("two_means_threshold", min)]:
        with monkeypatch.context() as patch:
            patch.setattr(html_text, function_name, stub)
            assert sum(main_text(page) != text for page, text in expected.items()) > 10


def test_does_not_use_site_name_as_missing_headline():
    page = f"<header><h1>Site</h1>{MENU}</header><article>{PARAGRAPHS}</article>"
    assert main_text(page) == "\n\n".join(BLOCKS[1:])


def test_excludes_footer_longer_than_article():
    page = f"<div>{generate_text(1, 8)}</div><div><h1>{generate_text(2, 4)}</h1><p>{generate_text(3, 4)}</div><div>{generate_text(4, 16)}</div>"
    assert main_text(page) == f"{generate_text(2, 4)}\n\n{generate_text(3, 4)}"


def test_keeps_sentence_with_high_link_density():
    page = f"<article>{ARTICLE}<p>See <a href=a>this</a>, <a href=b>that</a>, <a href=c>those</a>.</article>"
    assert main_text(page) == "\n\n".join([*BLOCKS, "See this, that, those."])


def test_keeps_article_section_titled_comments():
    page = (
        f"<article>{ARTICLE}<section><h2>Comments</h2><p>None.</p></section></article>"
    )
    assert main_text(page) == "\n\n".join([*BLOCKS, "Comments", "None."])
    page = f"<article>{ARTICLE}<h3>2.1 Comments</h3><p>None.<h3>2 comments</h3>{COMMENTS}<h2>Sources</h2></article>"
    assert main_text(page) == "\n\n".join([*BLOCKS, "2.1 Comments", "None.", "Sources"])


@pytest.mark.parametrize(
    "page",
    [FURNITURE, f"<form><p>{generate_text(5, 30)}</p><input></form>"],
    ids=["all kinds", "form"],
)
def test_returns_empty_text_for_boilerplate_only_page(page):
    assert main_text(page) == ""


@pytest.mark.parametrize(
    ("inner", "text"),
    [
        (
            " a&amp;lt;\n\t<b>b</b>c&nbsp;&#x1F600;<br>d ",
            "a&lt; bc \N{GRINNING FACE} d",
        ),
        ("a<!-- b --><span hidden>c</span><style>p{}</style>d</i>", "ad"),
        (
            "a<![strange]>b &#" + "9" * 5000 + "; &#0000000065;",
            "ab \N{REPLACEMENT CHARACTER} A",
        ),
        ("<span>" * 5000 + "deep", "deep"),
    ],
    ids=["references", "unseen", "broken", "deep"],
)
def test_extracts_visible_block_text(inner, text):
    assert main_text(f"<p>{inner}</p>") == text


def test_smoothing_and_clustering():
    assert smoothed(np.full(2, 3.0)) == pytest.approx([3, 3])
    assert smoothed(np.array([9.0, 0, 9, 0, 0, 0, 0]))[[1, 6]] == pytest.approx(
        [4.6, 0], abs=0.1
    )
    assert (
        two_means_threshold(np.array([1.0, 9, 0, 7, 2])) == 7
        and two_means_threshold(np.array([4.0])) == 4
    )


def test_handles_edge_case_pages_and_empty_input(table):
    rows = [
        (1, None, "x"),
        (None, "", "x"),
        (2, f"<nav>{MENU}</nav>", None),
        (3, "plain", "x"),
        (3, "plain", "x"),
    ]
    pages_df = table(
        "page_id int, html string, text string", *rows, (4, f"<p>{LONG_TEXT}", "x")
    )
    expected = [
        (1, ""),
        (None, ""),
        (2, ""),
        (3, "plain"),
        (3, "plain"),
        (4, LONG_TEXT),
    ]
    assert_rows(extract_main_text(pages_df).drop("html"), expected)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_exact_article_from_sample_pages(spark, sample_data):
    expected = []
    for page in read_rows(sample_data, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(page_texts(spark, sample_data), expected)
