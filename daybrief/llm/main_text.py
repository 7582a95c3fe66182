"""Extract the main text of web pages by removing content repeated across pages of the same host.

The tags and words of a host's pages are concatenated into one token stream. A suffix array finds
long substrings shared by distinct pages. Blocks covered by those substrings are boilerplate, and
the part of a page with the unique text is its article. Markup identifies boilerplate that
repetition cannot, such as an advert or comment that appears only once. Other class, id and role
hints only lower an element's likelihood of containing the article.

A host may have several sections, languages and templates, each with its own boilerplate. A page is
therefore compared with four groups: its host, the pages in its section (the first directory of the
URL path), those with its template (the same set of tag paths), and those that share both.
"""

import hashlib
import math
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from daybrief.llm.markup import (
    PROSE_TAGS,
    TITLE_TAGS,
    Layout,
    BoilerplateHint,
    parse_layout,
)
from daybrief.llm.repeats import (
    SHARD_KEYS,
    Stream,
    iter_groups,
    find_frequent_substrings,
)
from daybrief.llm.tasks import MEGABYTE, Columns, map_chunks, map_cogroups
from daybrief.operators.skew import broadcast_if_small
from daybrief.sources.scratch import materialize

MIN_PARAGRAPH_CHARS = 50
HEADLINE_BOOST = 4
# Weight multipliers for an element with a boilerplate hint, with and without a title.
TITLED_CONFIDENCE = 0.25
UNTITLED_CONFIDENCE = 0.02

# Larger hosts are hash-partitioned into shards of at most about this many pages and bytes, each with
# its own suffix array. Counts are summed across shards, so results do not depend on the partitioning.
SHARD_PAGES = 200
SHARD_BYTES = 4 * MEGABYTE

# Like plain prose, these tags vary with an article's content and do not identify its template.
_CONTENT_TAGS = set("dl figure ol table tbody tfoot thead tr ul".split())


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for classifying a block as boilerplate.

    Substrings of ``min_tokens`` tags and words must cover ``covered_share`` of the block's words and
    occur on ``page_share`` of the distinct pages (at least two) in one of the page's groups.
    Articles quote one another, so a block laid out like the article's own paragraphs requires
    ``prose_page_share`` of the pages and ``min_prose_pages``. A few related articles can make up a
    whole section, so in groups other than the host every block requires ``min_prose_pages``, and
    prose must occur on all pages or exceed its share by two standard deviations (the square root of
    the page count).

    On pages without explicit article markup, prose that occurs on ``many_pages`` only requires the
    same ``page_share`` as other blocks.
    """

    min_tokens: int = 8
    covered_share: float = 0.8
    page_share: float = 0.1
    prose_page_share: float = 0.6
    min_prose_pages: int = 4
    many_pages: int = 20


@dataclass(frozen=True)
class _BoilerplateSignals:
    """Per block: the mean share of other pages with its frequent substrings, and repetition flags."""

    spread: list[float]
    is_repeated: list[bool]
    is_repeated_widely: list[bool]
    is_on_many_pages: list[bool]


def extract_main_text(
    pages: DataFrame, thresholds: BoilerplateThresholds = BoilerplateThresholds()
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the article ``text`` extracted from its ``html``.

    The text contains the article's blocks in page order, one per line. ``n_chars`` is its length,
    and ``repeated_chars`` is the total length of the blocks dropped as host boilerplate.

    Null or empty HTML gives empty text, and long pages are never truncated. Duplicate pages are
    counted once, so every copy, including duplicate rows, keeps its article. Pages whose url is
    null or has no host are grouped as one additional host. Ties between articles or headlines of
    equal weight go to the first. Other columns are ignored, and empty input gives empty output.
    """

    def extract_shard(shard: pa.Table, groups: pa.Table) -> Columns:
        stream = Stream.of(shard, thresholds.min_tokens)
        articles = map(
            _extract_article,
            stream.layouts,
            _detect_boilerplate(stream, groups, thresholds),
        )
        texts, repeated_chars = zip(*articles)
        texts = pa.array(texts, pa.string())
        return {
            "page_id": shard["page_id"],
            "url": shard["url"],
            "text": texts,
            "n_chars": pc.utf8_length(texts),
            "repeated_chars": repeated_chars,
        }

    shards, max_shards = _parse_and_shard(pages)
    lower_bound = F.when(F.col("level") == 0, 2).otherwise(thresholds.min_prose_pages)
    block_threshold = F.greatest(
        F.ceil(thresholds.page_share * F.col("pages")), lower_bound
    )
    prose_threshold = F.greatest(
        F.ceil(thresholds.prose_page_share * F.col("pages")),
        F.lit(thresholds.min_prose_pages),
    )
    min_pages = F.least(block_threshold, prose_threshold)
    frequent_substrings = find_frequent_substrings(
        shards, max_shards, thresholds.min_tokens, min_pages
    )
    schema = "page_id long, url string, text string, n_chars long, repeated_chars long"
    return map_cogroups(shards, frequent_substrings, SHARD_KEYS, extract_shard, schema)


def _parse_and_shard(pages: DataFrame) -> tuple[DataFrame, int]:
    """Return the parsed, sharded pages and the maximum shards per host, without shuffling HTML."""

    def parse_chunk(chunk: pa.Table) -> Columns:
        parsed_rows = []
        for page in chunk.select(["html", "site", "section"]).to_pylist():
            layout = parse_layout(page["html"])
            blocks = zip(layout.texts, layout.elements)
            content_hash = _stable_hash(
                *(text for text, element in blocks if not layout.is_furniture[element])
            )
            url_groups, template = [page["site"], page["section"]], _template_tag_paths(
                layout
            )
            groups = [
                *url_groups,
                *(_stable_hash(url_group, template) for url_group in url_groups),
            ]
            parsed_rows.append((layout.packed(), content_hash, groups))
        passthrough = {name: chunk[name] for name in ("page_id", "url", "host")}
        return {
            **passthrough,
            **dict(zip(("layout", "content", "groups"), zip(*parsed_rows))),
        }

    normalized_df = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host",
        "coalesce(html, '') AS html",
    )
    num_shards_expr = f"ceil(greatest(count(*) / {SHARD_PAGES}, sum(octet_length(html)) / {SHARD_BYTES}))"
    hosts = normalized_df.groupBy("host").agg(F.expr(num_shards_expr).alias("shards"))
    large_hosts = materialize(hosts.filter("shards > 1"), "hosts")
    section_expr = (
        "regexp_extract(coalesce(url, ''), '^[^/?#]*//[^/?#]*/([^/?#]*)/', 1)"
    )
    sanitized_df = normalized_df.withColumn(
        "html", F.make_valid_utf8("html")
    ).selectExpr(
        "*", "xxhash64(host) AS site", f"xxhash64(host, '/', {section_expr}) AS section"
    )
    parsed_schema = "layout binary, content long, groups array<long>"
    sharded_df = (
        map_chunks(
            sanitized_df,
            parse_chunk,
            f"page_id long, url string, host string, {parsed_schema}",
        )
        .join(broadcast_if_small(large_hosts), "host", "left")
        .withColumn("variant", F.xxhash64("layout"))
        .withColumn(
            "shard", F.expr("pmod(xxhash64(page_id, url, layout), coalesce(shards, 1))")
        )
    )
    return sharded_df, large_hosts.agg(F.max("shards")).first()[0] or 1


def _template_tag_paths(layout: Layout) -> list[int]:
    """Return the sorted, distinct tag paths that identify a page's template."""
    elements = zip(layout.paths, layout.tags, layout.is_plain_prose)
    return sorted(
        {
            path
            for path, tag, is_plain in elements
            if not is_plain and tag not in _CONTENT_TAGS
        }
    )


def _stable_hash(*values: object) -> int:
    """Return a 64-bit hash of ``values`` that is deterministic across processes."""
    digest = hashlib.blake2b(repr(values).encode(), digest_size=8).digest()
    return int.from_bytes(digest, signed=True)


def _detect_boilerplate(
    stream: Stream, groups: pa.Table, thresholds: BoilerplateThresholds
) -> list[_BoilerplateSignals]:
    """Compute per-block boilerplate signals for each page in a shard, using counts from all shards."""
    # The end-of-page marker counts as an extra block.
    block_counts = np.array([len(layout.texts) + 1 for layout in stream.layouts])
    page_offsets = lengths_to_offsets(block_counts)
    token_counts = stream.tokens.counts.reshape(-1, 2)
    char_counts = np.array(
        [
            length
            for layout in stream.layouts
            for length in (*_body_text_lengths(layout), 0)
        ]
    )
    signals = np.zeros((4, page_offsets[-1]))
    for group in iter_groups(groups):
        if not len(group["grams"]):
            continue
        num_pages = group["pages"]
        is_host = group["level"] == 0
        block_threshold = max(
            math.ceil(thresholds.page_share * num_pages),
            2 if is_host else thresholds.min_prose_pages,
        )
        prose_threshold = max(
            math.ceil(thresholds.prose_page_share * num_pages),
            thresholds.min_prose_pages,
        )
        if not is_host:
            significance_threshold = math.ceil(
                thresholds.prose_page_share * num_pages + math.sqrt(num_pages)
            )
            prose_threshold = max(
                prose_threshold, min(significance_threshold, num_pages)
            )
        members, counts = stream.members[group["group"]], stream.repeat_counts(group)
        blocks = concat_ranges(page_offsets[members], block_counts[members])
        offsets, word_counts = (
            lengths_to_offsets(token_counts[blocks].ravel()),
            token_counts[blocks, 1],
        )
        many_pages_threshold = max(block_threshold, thresholds.many_pages)
        mean_other_pages, block_coverage, prose_coverage, many_pages_coverage = (
            segment_sums(token_values, offsets)[1::2] / word_counts
            for token_values in (
                counts - 1,
                counts >= block_threshold,
                counts >= prose_threshold,
                counts >= many_pages_threshold,
            )
        )
        flags = (
            np.array([block_coverage, prose_coverage, many_pages_coverage])
            >= thresholds.covered_share
        )
        group_signals = np.vstack([mean_other_pages / max(num_pages - 1, 1), flags])
        if not is_host:
            # Near-duplicates can fill a section or template, so skip pages with no unique paragraph.
            unique_chars = segment_sums(
                char_counts[blocks] * (prose_coverage < 0.5),
                lengths_to_offsets(block_counts[members]),
            )
            group_signals *= np.repeat(
                unique_chars >= MIN_PARAGRAPH_CHARS, block_counts[members]
            )
        signals[:, blocks] = np.maximum(signals[:, blocks], group_signals)
    columns = (signals[0], *signals[1:].astype(bool))
    return [
        _BoilerplateSignals(*(column[start : end - 1].tolist() for column in columns))
        for start, end in pairwise(page_offsets)
    ]


def _body_text_lengths(layout: Layout) -> list[int]:
    """Return each block's length excluding links, or 0 for headlines and boilerplate elements."""
    return [
        (
            0
            if layout.is_furniture[element] or layout.tags[element] == "h1"
            else len(text) - link_chars
        )
        for text, link_chars, element in zip(
            layout.texts, layout.link_chars, layout.elements
        )
    ]


def _extract_article(layout: Layout, evidence: _BoilerplateSignals) -> tuple[str, int]:
    """Return a page's article text and the total length of the repeated blocks that were dropped."""
    confidence = _element_confidence(layout)
    weights = [
        confidence[element] * (len(text) - link_chars + 1) * (1.1 - spread) ** 2
        for text, link_chars, element, spread in zip(
            layout.texts, layout.link_chars, layout.elements, evidence.spread
        )
    ]
    candidates, has_article_markup = (
        _find_article_blocks(layout, weights, confidence)
        if any(weights)
        else ([], False)
    )
    core_block = max(candidates, key=weights.__getitem__, default=None)
    hints = _boilerplate_hints_outside_core(layout, core_block, confidence, evidence)
    article_blocks = [
        block
        for block in candidates
        if hints[layout.elements[block]] < BoilerplateHint.PLAIN
    ]
    path_weights: Counter[int] = Counter()
    for block in article_blocks:
        path_weights[layout.paths[layout.elements[block]]] += weights[block]
    body_path = max(path_weights, key=path_weights.get, default=None)
    # A page with no unique block is a near-duplicate of other pages, not entirely boilerplate.
    is_near_duplicate = all(
        evidence.is_repeated_widely[block] for block in article_blocks
    )
    in_body = [layout.paths[element] == body_path for element in layout.elements]
    body_blocks = [block for block in article_blocks if in_body[block]]
    has_unique_body = not all(evidence.is_repeated[block] for block in body_blocks)

    def should_keep(block: int) -> bool:
        element = layout.elements[block]
        tag = layout.tags[element]
        is_body = in_body[block]
        hint = hints[element]
        if hint and tag not in PROSE_TAGS:
            return False
        is_link_heavy = 5 * layout.link_chars[block] > 3 * len(layout.texts[block])
        if is_link_heavy and tag != "h1" and not (is_body and tag == "p"):
            is_within_text = block < body_blocks[-1] and (
                tag in TITLE_TAGS or block > body_blocks[0]
            )
            is_content = (
                tag in PROSE_TAGS
                and not hint
                and (has_article_markup or is_within_text)
            )
            return is_content and not evidence.is_repeated[block]
        if not is_body and not layout.is_plain_prose[element]:
            return not evidence.is_repeated[block]
        if (
            evidence.is_on_many_pages[block]
            and has_unique_body
            and not has_article_markup
        ):
            return False
        return is_near_duplicate or not evidence.is_repeated_widely[block]

    content_blocks = list(filter(should_keep, article_blocks))
    labels = {
        block
        for block in set(article_blocks) - set(content_blocks)
        if evidence.is_repeated[block]
    }
    output_blocks = (
        _exclude_template_widgets(layout, content_blocks, labels, in_body)
        if labels
        else content_blocks
    )
    dropped_blocks = set(np.flatnonzero(evidence.is_repeated).tolist()) - set(
        output_blocks
    )
    text = "\n".join(layout.texts[block] for block in output_blocks)
    return text, sum(len(layout.texts[block]) for block in dropped_blocks)


def _element_confidence(layout: Layout) -> list[float]:
    """Return the weight multiplier applied to each element's text when locating the article."""
    title_counts = layout.totals(
        [layout.tags[element] in TITLE_TAGS for element in layout.elements]
    )
    confidence = [1.0] * len(layout.tags)
    for element, (parent, hint) in enumerate(zip(layout.parents, layout.namings)):
        factor = (
            1
            if not hint
            else TITLED_CONFIDENCE if title_counts[element] else UNTITLED_CONFIDENCE
        )
        confidence[element] = (
            0 if layout.is_furniture[element] else factor * confidence[parent]
        )
    return confidence


def _boilerplate_hints_outside_core(
    layout: Layout,
    core_block: int | None,
    confidence: list[float],
    evidence: _BoilerplateSignals,
) -> list[int]:
    """Return the strongest boilerplate hint on each element or its ancestors.

    Hints on elements enclosing ``core_block`` are ignored if that block looks like article content,
    meaning it is under a title or is a unique paragraph.
    """
    hints = list(layout.namings)
    element = 0 if core_block is None else layout.elements[core_block]
    if element and confidence[element] <= UNTITLED_CONFIDENCE:
        if (
            evidence.is_repeated[core_block]
            or _body_text_lengths(layout)[core_block] < MIN_PARAGRAPH_CHARS
        ):
            element = 0
    while element:
        hints[element], element = BoilerplateHint.NONE, layout.parents[element]
    for element, parent in enumerate(layout.parents):
        hints[element] = max(hints[element], hints[parent])
    return hints


def _exclude_template_widgets(
    layout: Layout, blocks: list[int], labels: set[int], in_body: list[bool]
) -> list[int]:
    """Drop ``blocks`` inside elements that contain repeated ``labels`` but no body text or headline.

    A container with a fixed heading or a reply link is a template widget, regardless of its content.
    """
    is_core = [
        is_body or layout.tags[element] == "h1"
        for is_body, element in zip(in_body, layout.elements)
    ]
    core_counts = layout.totals(is_core)
    label_counts = layout.totals([block in labels for block in range(len(in_body))])
    in_widget = [
        bool(num_labels) and not num_core
        for num_labels, num_core in zip(label_counts, core_counts)
    ]
    for element, parent in enumerate(layout.parents):
        in_widget[element] |= in_widget[parent]
    return [block for block in blocks if not in_widget[layout.elements[block]]]


def _find_article_blocks(
    layout: Layout, weights: list[float], confidence: list[float]
) -> tuple[list[int], bool]:
    """Return the blocks of the article element, plus the headline if it lies outside that element.

    Also return whether the element is explicitly marked up as an article.
    """
    candidates = [block for block, weight in enumerate(weights) if weight]
    is_headline = [
        tag == "h1" and score == 1 for tag, score in zip(layout.tags, confidence)
    ]
    headings = [block for block in candidates if is_headline[layout.elements[block]]]
    headline = max(headings, key=weights.__getitem__, default=None)
    has_headline = layout.totals([block == headline for block in range(len(weights))])
    total_weights = layout.totals(weights)

    def find_elements(tag: str) -> list[int]:
        return [
            element
            for element, name in enumerate(layout.tags)
            if name == tag and total_weights[element]
        ]

    def get_subtree_blocks(root: int) -> list[int]:
        in_subtree = [element == root for element in range(len(total_weights))]
        for element in range(root + 1, len(total_weights)):
            in_subtree[element] = in_subtree[layout.parents[element]]
        return [block for block in candidates if in_subtree[layout.elements[block]]]

    if articles := find_elements("article"):
        best = max(
            articles,
            key=lambda element: (has_headline[element], total_weights[element]),
        )
        is_only_article = [
            element for element in articles if confidence[element] == 1
        ] == [best]
        if (
            is_only_article
            or has_headline[best]
            or 4 * total_weights[best] >= total_weights[0]
        ):
            return get_subtree_blocks(best), True
    main_blocks = get_subtree_blocks(
        max(find_elements("main"), key=total_weights.__getitem__, default=0)
    )
    blocks = get_subtree_blocks(
        _find_densest_element(layout, weights, main_blocks, headline)
    )
    return (
        [headline, *blocks]
        if headline in main_blocks and headline < blocks[0]
        else blocks
    ), False


def _find_densest_element(
    layout: Layout, weights: list[float], blocks: list[int], headline: int | None
) -> int:
    """Find the element with the highest direct paragraph weight, expanded to cover similar sections.

    The first substantial paragraph after the headline probably belongs to the article, so its
    container is boosted to outrank a longer comment thread.
    """
    block_counts = layout.totals([1] * len(weights))
    containers = [0] * len(layout.tags)
    for element, parent in enumerate(layout.parents):
        is_container = block_counts[element] > 1 and layout.tags[element] not in (
            "p",
            "ul",
            "ol",
        )
        containers[element] = element if is_container else containers[parent]
    scores: Counter[int] = Counter()
    for block in blocks:
        scores[containers[layout.elements[block]]] += weights[block]
    after_headline = [
        block for block in blocks if headline is not None and block > headline
    ]
    paragraphs = (
        block for block in after_headline if weights[block] >= MIN_PARAGRAPH_CHARS
    )
    lead_container = next(
        (containers[layout.elements[block]] for block in paragraphs), None
    )
    best = max(
        scores, key=lambda i: scores[i] * (HEADLINE_BOOST if i == lead_container else 1)
    )
    sections = {
        i
        for i in scores
        if layout.paths[i] == layout.paths[best] and 10 * scores[i] >= scores[best]
    }
    while len(sections) > 1:
        sections = {layout.parents[i] for i in sections}
    return sections.pop()
