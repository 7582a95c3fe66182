"""Tests for main-text extraction, using synthetic HTML pages."""

import html
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybrief.llm import main_text, queries, repeats
from daybrief.llm.markup import parse_layout
from daybrief.llm.suffix_array import assign_substring_ids, build_suffix_array
from tests.llm.samples import create_df, generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header>
        <h1>{title}</h1></header>{body}<div class="share-bar">Pass it on</div></article>
        <section id="comments"><article><p>{once}</p></article></section></main>
        <aside><p>{once}</p></aside><footer>{notice}</footer>""",
    "named": """<form><div class="page sidebar-left"><div id="topMenu">{menu}</div>
        <div class="cookie_note">{notice}</div><div class="text"><h1>{title}</h1>{body}
        <div class="ad">{once}</div></div><div class="sidebar">{once}</div></div></form>""",
    "nameless": """<div class="a">{menu}</div><div class="b"><p>{notice}</p><p>{notice}</p></div>
        <div class="c"><h1>{title}</h1>{body}<div class="d">{notice}</div></div>
        <div class="e"><div class="f"><h4>Reader</h4><p>{once}</p></div></div>""",
    "qualified": """<div class="sidebar">{once}</div><div class="story with-comments tag-social">
        <h2>{title}</h2>{body}</div><div class="comment-list">{once}</div>""",
    "threaded": """<div class="a"><h1>{title}</h1>{body}<div class="b"><h3>What our readers say</h3>
        <div class="c"><p>{once}</p><div>Answer this or report it to us</div></div></div></div>""",
    "outweighed": """<h1>{title}</h1><div class="a">{body}</div>
        <div class="b"><p>{once}</p><p>{once}</p><p>{once}</p><p>{once}</p></div>""",
    "topical": """<nav>{menu}</nav><article class="post topic-social-media"><h2>{title}</h2>{body}
        </article><div class="comments"><article><p>{once}</p></article></div><p>{notice}</p>""",
    "widgets": """<div class="widget Header"><h1>Site</h1></div><div class="widget Blog">
        <h3><a href="/">{title}</a></h3>{body}<div class="comments"><p>{once}</p></div></div>
        <div class="widget Text"><p>{once}</p></div><div class="g">{notice}</div>""",
    "flat": "<h1>{title}</h1><p>{notice}</p>{body}<p>{notice}</p><ul>{menu}</ul>",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td>{notice}</table>""",
}


def extract_text_by_page(spark, rows: list[tuple]) -> dict:
    result = main_text.extract_main_text(create_df(spark, rows, PAGES_SCHEMA)).collect()
    assert len(result) == len(rows) and all(
        row.n_chars == len(row.text) for row in result
    )
    return {row.page_id: row.text for row in result}


def generate_site(
    layout: str, num_pages: int, first_id: int = 0
) -> tuple[list[tuple], dict]:
    rows, articles = [], {}
    for page_id in range(first_id, first_id + num_pages):
        title, paragraphs = generate_text(page_id, 5), [
            generate_text(1000 * part + page_id, 25) for part in (1, 2)
        ]
        content = LAYOUTS[layout].format(
            title=title,
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            menu="".join(
                f'<li><a href="/">{generate_text(-page_id - n, 1)}</a>'
                for n in range(4)
            ),
            notice=generate_text(-5, 70),
            once=generate_text(9000 + page_id, 30),
        )
        rows.append((page_id, f"https://{layout}.example.org/{page_id}", content))
        articles[page_id] = "\n".join([title, *paragraphs])
    return rows, articles


@given(st.lists(st.integers(-2, 2), max_size=60))
def test_suffix_array_sorts_all_suffixes(tokens):
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert build_suffix_array(np.array(tokens, np.int64)).tolist() == expected


@given(st.lists(st.text("ab", max_size=12), min_size=1, max_size=5), st.integers(1, 4))
def test_substring_ids_match_iff_substrings_are_equal(streams, length):
    tokens = [
        token
        for n, stream in enumerate(streams)
        for token in [*map(ord, stream), -1 - n]
    ]
    substrings = [tuple(tokens[start : start + length]) for start in range(len(tokens))]
    substring_ids = assign_substring_ids(np.array(tokens), length).tolist()
    assert (
        len(set(zip(substrings, substring_ids)))
        == len(set(substrings))
        == len(set(substring_ids))
    )


def test_frequent_substrings_match_brute_force_counts(spark, monkeypatch):
    monkeypatch.setattr(main_text, "SHARD_PAGES", 6)
    monkeypatch.setattr(repeats, "RELAY_SHARDS", 2)
    rng = random.Random(8)
    texts = [rng.choices("abc", [6, 3, 1], k=25) for _ in range(60)]
    rows = [
        (n, "http://a.org/", f"<p>{' '.join(text)}</p>")
        for n, text in enumerate(texts * 2)
    ]
    streams = [["<p>", *text] for text in texts]
    page_counts = Counter(
        ngram for s in streams for ngram in set(zip(s, s[1:], s[2:], s[3:]))
    )
    expected = sorted(count for count in page_counts.values() if count >= 15)

    shards = main_text._parse_and_shard(create_df(spark, rows, PAGES_SCHEMA))
    actual = repeats.find_frequent_substrings(*shards, 4, F.lit(15)).collect()
    assert (
        5 < len(expected) < len(page_counts) and len({row.relay for row in actual}) > 5
    )
    assert all(row.pages == 60 and sorted(row.counts) == expected for row in actual)


def test_keeps_article_sections_with_boilerplate_like_ids(spark):
    blocks = [generate_text(seed, 30 if seed % 2 else 4) for seed in range(8)]
    template = """<article><h1>{}</h1><p>{}</p><h2 id="binary-search">{}</h2><p>{}</p>
        <div class="ad-leaderboard"><p>{once}</p></div><h2><a href="#x">{}</a></h2>
        <section id="related-work"><p>{}</p></section><ul><li><a href="/x">{}</a></ul>
        <section id="http-cookies"><p>{}</p></section>
        <div class="related-reading"><ul><li><a href="/y">{once}</a></ul></div>
        <section class="user-comments"><h3>Replies</h3><p>{once}</p></section></article>"""
    content = template.format(*blocks, once=generate_text(99, 40))
    assert extract_text_by_page(spark, [(1, "http://a.org", content)]) == {
        1: "\n".join(blocks)
    }


def test_removes_frequent_notice_present_on_minority_of_pages(spark):
    rows, articles = [], {}
    for page_id in range(200):
        blocks = [generate_text(page_id, 5), generate_text(1000 + page_id, 40)]
        notice = f"<p>{generate_text(-5 - (page_id < 100), 20)}</p>" * (page_id < 125)
        rows.append(
            (page_id, "http://a.org/", "<h1>{}</h1><p>{}</p>".format(*blocks) + notice)
        )
        articles[page_id] = "\n".join(blocks)
    assert extract_text_by_page(spark, rows) == articles


def test_tie_selects_first_article_and_boilerplate_only_page_is_empty(spark):
    tied_articles = (
        "<article><p>first text</p></article><article><p>other text</p></article>"
    )
    boilerplate_only = f'<div class="comments"><p>{generate_text(1, 40)}</p></div><div class="menu">Home</div>'
    rows = [(1, "http://a.org", tied_articles), (2, "http://b.org", boilerplate_only)]
    assert extract_text_by_page(spark, rows) == {1: "first text", 2: ""}


@given(
    st.lists(
        st.sampled_from(
            "< > / ! [ - & # ; = ' p div a li svg script x 9".split() + [" "]
        )
    )
)
@settings(max_examples=500)
def test_parses_malformed_html_without_error(fragments):
    assert all(
        text == " ".join(text.split()) != ""
        for text in parse_layout("".join(fragments)).texts
    )


def test_extracts_articles_from_every_layout(spark):
    sites = [generate_site(layout, 6, 10 * i) for i, layout in enumerate(LAYOUTS)]
    actual = extract_text_by_page(spark, [row for rows, _ in sites for row in rows])
    assert actual == {
        page_id: text for _, articles in sites for page_id, text in articles.items()
    }


def test_keeps_unmarked_boilerplate_repeated_only_across_hosts(spark):
    rows, articles = generate_site("flat", 6)
    actual = extract_text_by_page(
        spark,
        [
            (page_id, f"http://host{page_id}.org/", content)
            for page_id, _, content in rows
        ],
    )
    assert all(generate_text(-5, 70) in actual[page_id] for page_id in articles)


def test_sharding_large_host_does_not_change_articles(spark, monkeypatch):
    monkeypatch.setattr(main_text, "SHARD_BYTES", 60_000)
    rows, articles = generate_site("flat", 150)
    assert (
        main_text._parse_and_shard(create_df(spark, rows, PAGES_SCHEMA))[0]
        .select("shard")
        .distinct()
        .count()
        > 3
    )
    assert extract_text_by_page(spark, rows) == articles


@pytest.mark.parametrize("shard_pages", [2, 40])
def test_boilerplate_thresholds_apply_per_host_regardless_of_shard_size(
    spark, monkeypatch, shard_pages
):
    monkeypatch.setattr(main_text, "SHARD_PAGES", shard_pages)
    # (tag, pages out of 100, is_kept): at each tag's boilerplate threshold and one page below it.
    threshold_cases = [
        ("p", 60, False),
        ("p", 59, True),
        ("div", 10, False),
        ("div", 9, True),
    ]
    rows, articles = [], {}
    for page_id, source_id in enumerate([*range(100), *[0] * 30]):
        blocks = [
            ("h1", generate_text(source_id, 5), True),
            ("p", generate_text(1000 + source_id, 90), True),
        ]
        blocks += [
            (tag, generate_text(-n, 30), is_kept)
            for tag, n, is_kept in threshold_cases
            if source_id < n
        ]
        # Append an empty div so that all pages share the same template.
        content = (
            "".join(f"<{tag}>{text}</{tag}>" for tag, text, _ in blocks) + "<div></div>"
        )
        rows.append(
            (page_id, f"https://example.org/{page_id}", f"<article>{content}</article>")
        )
        articles[page_id] = "\n".join(text for _, text, is_kept in blocks if is_kept)
    assert extract_text_by_page(spark, rows) == articles


def test_removes_section_specific_notices(spark, monkeypatch):
    monkeypatch.setattr(main_text, "SHARD_PAGES", 5)
    rows, articles = generate_site("flat", 24)
    for page_id, _, content in list(rows):
        section, notice = (
            ("en", generate_text(-5, 70))
            if page_id % 2
            else ("de", generate_text(-6, 70))
        )
        url = f"https://example.org/{section}/{page_id}"
        rows[page_id] = (page_id, url, content.replace(generate_text(-5, 70), notice))
    assert extract_text_by_page(spark, rows) == articles


def test_keeps_passage_shared_by_most_pages_in_small_section(spark):
    rows, articles = [], {}
    for page_id in range(30):
        blocks = [
            generate_text(1000 + page_id, 60),
            *[generate_text(-7, 30)] * (page_id < 5),
        ]
        url = f"https://example.org/{'fr' if page_id < 7 else 'en'}/{page_id}"
        rows.append((page_id, url, "".join(f"<p>{text}</p>" for text in blocks)))
        articles[page_id] = "\n".join(blocks)
    assert extract_text_by_page(spark, rows) == articles


def test_removes_rare_template_boilerplate_but_keeps_shared_passages(spark):
    rows = []
    articles = {}
    quote = generate_text(-7, 30)
    for page_id in range(100):
        # The last five pages form their own section and share a body under different headlines.
        blocks = [generate_text(page_id, 5), generate_text(1000 + min(page_id, 95), 60)]
        content = f"<h1>{blocks[0]}</h1><p>{blocks[1]}</p>"
        if page_id < 5:
            content += f'<div class="d">{generate_text(-5, 30)}</div>'
        if 3 <= page_id < 10:
            content += f"<blockquote><ul><li>{quote}</ul></blockquote>"
            blocks.append(quote)
        url = f"https://example.org/{'news' if page_id < 95 else 'story'}/{page_id}"
        rows.append((page_id, url, f"<article>{content}</article>"))
        articles[page_id] = "\n".join(blocks)
    assert extract_text_by_page(spark, rows) == articles


@pytest.mark.parametrize("others", [0, 10])
def test_keeps_article_on_duplicate_and_near_duplicate_pages(spark, others):
    rows, articles = generate_site("semantic", 1 + others)
    _, url, content = rows[0]
    suffix = articles[0][-20:]
    for page_id in range(100, 106):
        new_suffix = suffix + ("" if page_id < 102 else f" take{page_id}")
        rows.append((page_id, url, content.replace(suffix, new_suffix)))
        articles[page_id] = articles[0].replace(suffix, new_suffix)
    assert extract_text_by_page(spark, rows) == articles


def test_handles_html_entities_whitespace_and_hidden_content(spark):
    content = """<title>T</title><script>x = "</p>"</script><article><p>a &amp;\n\t<b>b</b>&#233;
        <span hidden>no</span><!-- no --><p>c<br>d&nbsp;&lt;e&gt;<ul><li>f<li>g <a href=x>h</a> ij
        </ul><form><p>no</p></form><style>p {}</style></article>"""
    assert extract_text_by_page(spark, [(1, "http://a.org", content)]) == {
        1: "a & bé\nc\nd <e>\nf\ng h ij"
    }


def test_handles_edge_cases_and_empty_input(spark):
    long_text = generate_text(1, 100_000)
    nested_html = "<div>" * 20_000 + "deep"
    rows = [
        (1, None, None),
        (2, "x", ""),
        (3, None, f"<p>{long_text}"),
        (None, "", nested_html),
    ]
    rows += [
        (4, "http://a.org", "<nav>menu</nav>"),
        *[(5, "http://a.org", "<p>twice</p>")] * 2,
    ]
    assert extract_text_by_page(spark, rows) == {
        1: "",
        2: "",
        3: long_text,
        None: "deep",
        4: "",
        5: "twice",
    }
    assert (
        main_text.extract_main_text(
            with_conflicting_columns(create_df(spark, rows[-1:], PAGES_SCHEMA))
        ).count()
        == 1
    )
    assert extract_text_by_page(spark, []) == {}


def test_extracts_full_article_from_sample_pages(spark, medium_tables):
    actual = {
        row.page_id: row.text
        for row in queries.page_articles(spark, medium_tables).collect()
    }
    for page in pq.read_table(f"{medium_tables}/pages.parquet").to_pylist():
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        blocks = [" ".join(html.unescape(part).split()) for part in parts]
        assert actual[page["page_id"]] == "\n".join(filter(None, blocks))
