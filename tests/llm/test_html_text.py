import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeline.llm import queries
from lakeline.llm.html_text import (
    PageParser,
    find_best_container,
    extract_main_text,
    main_text,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, read_table, add_conflicting_columns

FIRST, SECOND, THIRD = (
    f"{prose(seed, 25)}, {prose(seed + 9, 25)}." for seed in range(3)
)
BODY_HTML = f"<p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
ARTICLE_TEXT = f"{FIRST}\n\n{SECOND}\n\n{THIRD}"
OTHER_PARAGRAPH_HTML = f"<p>{prose(20, 30)}, {prose(21, 10)}.</p>"
LINK_LIST_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 6)}</a>' for n in range(30, 42))
    + "</ul>"
)
MARKUP_FRAGMENTS = (
    "<p> </p> <div> </div> <a\thref> <li> <form> <article> <h1> &#0; &#xD800;".split(
        " "
    )
)

BOILERPLATE_HTML = [
    f"<nav>{OTHER_PARAGRAPH_HTML}</nav>",
    f"<header>{OTHER_PARAGRAPH_HTML}</header>",
    f"<footer>{OTHER_PARAGRAPH_HTML}</footer>",
    f"<aside>{OTHER_PARAGRAPH_HTML}</aside>",
    f"<form><label>Name</label><input>{OTHER_PARAGRAPH_HTML}<button>Send</button></form>",
    f'<div class="cookie-notice">{OTHER_PARAGRAPH_HTML}</div>',
    f'<div class="ad">{OTHER_PARAGRAPH_HTML}</div>',
    f'<div id="rightSidebar"><div class="content">{OTHER_PARAGRAPH_HTML}</div></div>',
    f'<section class="comments">{f"<article>{OTHER_PARAGRAPH_HTML * 3}</article>" * 9}</section>',
    f'<div style="display: none">{OTHER_PARAGRAPH_HTML}</div>',
    f'<script>var s = "</p>{OTHER_PARAGRAPH_HTML}";</script><style>p {{ margin: 0 }}</style><!-- {OTHER_PARAGRAPH_HTML} -->',
    f"<div>{LINK_LIST_HTML}</div>",
    f'<ol class="commentlist">{f"<li>{OTHER_PARAGRAPH_HTML}" * 20}</ol>',
    f'<div class="ad-leaderboard col-4">{OTHER_PARAGRAPH_HTML}</div>',
    f'<div class="sidebar wide">{f"<article>{OTHER_PARAGRAPH_HTML}</article>" * 3}</div>',
    '<div><span class="advert">Advertisement</span></div>',
]


@pytest.mark.parametrize(
    "furniture", BOILERPLATE_HTML, ids=range(len(BOILERPLATE_HTML))
)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_removes_boilerplate_around_and_inside_article(tag, furniture):
    page = f"<html><body>{furniture}<{tag}>{BODY_HTML}{furniture}</{tag}>{furniture}</body></html>"
    assert main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            f"<div><div>{BODY_HTML}</div></div><div><p>Small print.</p></div>",
            ARTICLE_TEXT,
        ),
        (
            f"<div class=a>{BODY_HTML}</div><p class=ad>x</p><div class=a>End.",
            f"{ARTICLE_TEXT}\n\nEnd.",
        ),
        (
            f"<div><h1>Title</h1><div>{BODY_HTML}</div><p>Last.</p></div>",
            f"Title\n\n{ARTICLE_TEXT}\n\nLast.",
        ),
        (
            f"<div>{BODY_HTML}</div><div><p>{FIRST}</p></div>",
            f"{ARTICLE_TEXT}\n\n{FIRST}",
        ),
        (
            f"<article><header><h1>Title</h1><p>By me</header><div>{BODY_HTML}",
            f"Title\n\n{ARTICLE_TEXT}",
        ),
        (
            f'<form><div class="content-sidebar"><div class="has-ads">{BODY_HTML}',
            ARTICLE_TEXT,
        ),
        (f"<table><tr><td>{LINK_LIST_HTML}<td>{BODY_HTML}</table>", ARTICLE_TEXT),
        (
            f"<article>{BODY_HTML}<ul><li>A<li>B</ul><blockquote>Q",
            f"{ARTICLE_TEXT}\n\nA\n\nB\n\nQ",
        ),
        (
            f'<div class="ad">{OTHER_PARAGRAPH_HTML}</div><article><p>Short.</article>',
            "Short.",
        ),
        (
            "<p><b>Op<br>en<p>next</b>  one</i> <a href=x>link</a>s",
            "Op en\n\nnext one links",
        ),
        (
            "<p> A&amp;B &lt;p&gt; &#233;&#x1F600;\n\t&copy; 1 < 2 </p>",
            "A&B <p> é😀 © 1 < 2",
        ),
        ("<head><title>Name</title><body>Just text", "Just text"),
        ("<![odd[ x ]]><p>After", "After"),
        (f"<nav>{LINK_LIST_HTML}</nav><div>{LINK_LIST_HTML}</div>", ""),
        (
            f'<header>Site</header><div class="ad">{OTHER_PARAGRAPH_HTML}</div><footer>Bye</footer>',
            "",
        ),
        ("", ""),
    ],
    ids=range(16),
)
def test_handles_varied_layouts_and_malformed_markup(page, expected):
    assert main_text(page) == expected


@pytest.mark.parametrize(
    "opening",
    [
        '<div class="layout sidebar-right"><article>',
        '<div class="layout sidebar-right"><div>',
        '<div class="site header-fixed"><main><article>',
        '<div class="ads"><main>',
        '<article class="post comments-open">',
        '<article class="post sponsored">',
        '<article class="post topic-social-media">',
    ],
)
def test_keeps_article_despite_boilerplate_class_on_it_or_ancestors(opening):
    boilerplate = "".join(
        f'<div class="{name}">{OTHER_PARAGRAPH_HTML * 5}</div>'
        for name in ("sidebar", "comments")
    )
    assert main_text(f"{opening}{BODY_HTML}") == ARTICLE_TEXT
    assert (
        main_text(f"<div><div>Est. 1999</div></div>{opening}{BODY_HTML}{boilerplate}")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "part, text",
    [
        (
            '<section id="discussion"><h2>Discussion</h2>So.</section>',
            "Discussion\n\nSo.",
        ),
        ('<section id="related-work"><p>Others.</section>', "Others."),
        ('<section id="cookie-recipes"><p>Flour.</section>', "Flour."),
        ('<h2 id="social-impact">Impact</h2>', "Impact"),
        (
            '<p>closed at <span class="share-price">42</span> today',
            "closed at 42 today",
        ),
        ('<p>the <span class="menu">File</span> menu', "the File menu"),
    ],
)
def test_keeps_content_whose_id_or_class_resembles_boilerplate(part, text):
    assert (
        main_text(f"<article>{BODY_HTML}{part}</article>")
        == f"{ARTICLE_TEXT}\n\n{text}"
    )


def test_main_element_is_extracted_in_full_like_article():
    page = f"<main><h1>Title</h1><section>{BODY_HTML * 9}</section><section><p>Short.</section></main>"
    assert main_text(page) == "\n\n".join(["Title", *[ARTICLE_TEXT] * 9, "Short."])


def test_score_tie_selects_first_container():
    assert main_text("<article><p>One.</article><article><p>Two.</article>") == "One."


@pytest.mark.parametrize("seed", range(40))
def test_best_container_matches_recursive_reference_scorer(seed):
    rng, scores = random.Random(seed), {}

    def generate_tree(depth: int, class_name: str) -> tuple[str, list[tuple]]:
        """Return random markup and each paragraph's (distance, length, commas, link length)."""
        if depth == 0:
            text = "x" * rng.randint(1, 400) + "," * rng.randint(0, 4)
            link_length = rng.randint(0, 60)
            stats = (-1, len(text) + link_length, text.count(","), link_length)
            return f"<p>{text}<a href=x>{'y' * link_length}</a></p>", [stats]
        children = [
            generate_tree(rng.randrange(depth), f"{class_name}{n}")
            for n in range(rng.randint(1, 4))
        ]
        paragraphs = [
            (distance + 1, *rest)
            for _, child_stats in children
            for distance, *rest in child_stats
        ]
        raw_score = sum(
            (1 + commas + length / 100)
            * (1 - link_length / length)
            / [1, 2, 3, 6, 9][distance]
            for distance, length, commas, link_length in paragraphs
            if distance < 5
        )
        scores[class_name] = raw_score * (
            1 - sum(p[3] for p in paragraphs) / sum(p[1] for p in paragraphs)
        )
        return (
            f"<div class={class_name}>{''.join(markup for markup, _ in children)}</div>",
            paragraphs,
        )

    parser = PageParser()
    best = find_best_container(
        parser.blocks_of(generate_tree(9, "n")[0]), parser.elements
    )
    assert best.classes == max(scores, key=scores.get)
    assert best.score == pytest.approx(scores[best.classes])


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert main_text(f"<article>{'<p>A, b.' * 50_000}").count("A, b.") == 50_000
    assert main_text(f"{'<div><span>' * 20_000}{BODY_HTML}") == ARTICLE_TEXT


@pytest.mark.parametrize(
    "furniture", BOILERPLATE_HTML, ids=range(len(BOILERPLATE_HTML))
)
@pytest.mark.parametrize("depth", [254, 5_000])
def test_removes_boilerplate_at_any_depth(depth, furniture):
    page = f"{'<div>' * depth}{furniture}<article>{BODY_HTML}{furniture}</article>{furniture}"
    assert main_text(page) == ARTICLE_TEXT


def test_deeply_nested_end_tags_close_only_matching_elements():
    comments = f'<div class="comments">{"<div>" * 300}{"</div>" * 300}{OTHER_PARAGRAPH_HTML * 9}</div>'
    assert main_text(f"<article>{BODY_HTML}{comments}</article>") == ARTICLE_TEXT


def test_keeps_all_deeply_nested_blocks_with_unmatched_end_tags():
    page = f"<article>{'<span>' * 30_000}{'<p>A, b.</i></p></table>' * 30_000}"
    assert main_text(page).count("A, b.") == 30_000


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*'<>/&;![-"= x,', *MARKUP_FRAGMENTS])))
def test_arbitrary_markup_yields_whitespace_normalised_blocks(fragments):
    text = main_text("".join(fragments))
    text.encode()
    assert text == "" or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_preserves_rows_and_columns_for_edge_case_pages(spark):
    rows = [(n, None, text, "old") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "u", BODY_HTML, None)] * 2
    pages = spark.createDataFrame(
        rows, "page_id bigint, url string, html string, text string"
    )
    result = extract_main_text(add_conflicting_columns(pages)).collect()
    assert [row.text for row in result] == [main_text(row[2] or "") for row in rows]
    assert [row.text for row in result[:3]] == ["", "", ""] and result[0].row == "row"
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def reference_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        block_words = (
            html.unescape(re.sub("</?b>", "", b.replace("<br>", " "))).split()
            for b in blocks
        )
        return "\n\n".join(" ".join(words) for words in block_words if words)

    expected = {
        page["page_id"]: reference_article_text(page["html"])
        for page in read_table(sample_dir, "pages")
    }
    rows = queries.page_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
