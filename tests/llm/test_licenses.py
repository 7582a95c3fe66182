"""Tests for licence detection: exact phrase matching and fuzzy notice matching."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daybrief.llm import queries
from daybrief.llm.license_texts import TEMPLATES, Template
from daybrief.llm.licenses import scan_licenses
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents,
    documents,
    generate_text,
)
from tests.support import get_physical_plan, collect_sorted_rows

NOTICES = [template for template in TEMPLATES if not template.is_phrase]
PERMISSION_NOTICE = next(
    notice.text for notice in NOTICES if notice.text.startswith("Permission is")
)


def detect_notice_spans(spark, texts: list[str]) -> list[list]:
    rows = scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    return [[span for span in row.spans if not span.is_phrase] for row in rows]


def test_phrase_mentions_match_reference_implementation(spark, small_tables, tmp_path):
    texts = (
        pq.read_table(f"{small_tables}/documents.parquet")["text"].to_pylist()
        + EDGE_CASE_TEXTS
    )
    texts += [
        "MIT-License mit\nlicense; apache_license GENERAL public license mit",
        "mit licensed, émit license, mit license2, general license",
        "mit license " * 3000,
        "mit",
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    actual = collect_sorted_rows(queries.license_mentions(spark, str(tmp_path)))
    assert [row[1:6] for row in actual] == list(map(plain.phrase_mentions, texts))
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0.8 <= score <= 1 if labels else score == 0


def test_each_notice_matches_only_its_own_label(spark):
    actual = detect_notice_spans(
        spark,
        [
            f"{generate_text(1, 10)} {notice.text} {generate_text(2, 10)}"
            for notice in NOTICES
        ],
    )
    assert [[(s.label, s.first_word, s.score) for s in spans] for spans in actual] == [
        [(notice.label, 10, 1.0)] for notice in NOTICES
    ]


def test_matches_edited_notice_but_not_fragments(spark):
    words = PERMISSION_NOTICE.replace("and/or", "and or").split()
    edited = [
        *words[:12],
        "two",
        "more",
        *words[12:25],
        *words[26:40],
        "other",
        *words[41:],
    ]
    fragmented = [
        word for i in range(0, 51, 3) for word in [*words[i : i + 3], "x", "y"]
    ]
    (span,), *fragment_spans = detect_notice_spans(
        spark, [" ".join(w) for w in (edited, fragmented, words[:20])]
    )
    assert (span.label, span.first_word, span.last_word) == ("mit", 0, len(edited) - 1)
    assert span.score == pytest.approx((len(words) - 2) / len(edited))
    assert fragment_spans == [[], []]


def test_edit_near_notice_boundary_has_one_word_penalty(spark):
    # The edited notices are synthetic.
    edited = {
        "licensed under the Creative Commons Attribution 4.0": ("cc-by", 8, 7 / 8),
        "Licensed under the CC BY-NC 4.0": ("cc-by-nc", 8, 7 / 8),
        "Licensed here under CC BY 4.0": ("cc-by", 7, 6 / 7),
        "Licensed under CC BY-SA version 4.0": ("cc-by-sa", 8, 7 / 8),
        "Licensed under the Apache License, v. 2.0": ("apache", 8, 7 / 8),
        "Released under the permissive MIT License": ("mit", 6, 5 / 6),
    }
    texts = [
        *edited,
        *(f"{generate_text(1, 20)} {text} {generate_text(2, 20)}" for text in edited),
    ]
    actual = detect_notice_spans(spark, texts)
    assert [
        [(s.label, s.first_word, s.last_word, s.score) for s in spans]
        for spans in actual
    ] == [
        [(label, start, start + length - 1, score)]
        for start in (0, 20)
        for label, length, score in edited.values()
    ]


def test_truncated_notice_does_not_suppress_next_notice(spark):
    text = (
        PERMISSION_NOTICE.removesuffix("of the Software")
        + "Licensed under the Apache License 2.0"
    )
    (spans,) = detect_notice_spans(spark, [text])
    assert [span.label for span in spans] == ["mit", "apache"]


def test_repeated_notices_yield_separate_spans_and_keywords_are_required(spark):
    texts = ["All rights reserved. " * 3, "Released under the Zed License"]
    repeated_spans, unknown_license_spans = detect_notice_spans(spark, texts)
    assert [span.first_word for span in repeated_spans] == [
        0,
        3,
        6,
    ] and unknown_license_spans == []


def test_handles_edge_cases_and_empty_input(spark):
    assert collect_sorted_rows(scan_licenses(create_edge_case_documents(spark))) == [
        (1, 120, []),
        (2, 120, []),
        (3, 0, []),
        (None, 120, []),
    ]
    docs_df = documents(spark, ["the MIT license"])
    assert len(scan_licenses(docs_df.union(docs_df)).first().spans) == 1
    assert scan_licenses(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="must have words"):
        scan_licenses(docs_df, [Template("none", "...")])


def test_plan_has_single_scan_and_single_shuffle(spark, small_tables):
    plan = get_physical_plan(queries.license_mentions(spark, small_tables))
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 1


def test_restrictive_license_is_not_misclassified_as_more_permissive(spark):
    cc_prefix = "This text is licensed under a Creative Commons Attribution"
    expected = {
        f"{cc_prefix}-Non-Commercial 4.0 licence": ["cc-by-nc"],
        f"{cc_prefix}-Share Alike 4.0 licence": ["cc-by-sa"],
        f"{cc_prefix}-NonCommercial-NoDerivs 3.0 Unported License": ["cc-by-nc-nd"],
        f"{cc_prefix}-NoDerivs 2.0 Generic License": ["cc-by-nd"],
        f"{cc_prefix} 4.0. Commercial use is welcome.": ["cc-by"],
        f"{cc_prefix} NC 4.0": [],
        f"{cc_prefix}-Non-Commercial (ND) 4.0": [],
        "This work is licensed under the GNU Affero General Public License": ["agpl"],
        "SPDX-License-Identifier: MIT": ["mit"],
        "SPDX-License-Identifier: CC-BY-NC-SA-4.0": ["cc-by-nc-sa"],
    }
    actual = detect_notice_spans(spark, list(expected))
    assert [[span.label for span in spans] for spans in actual] == list(
        expected.values()
    )


def brute_force_best_score(words: list[str], template: list[str]) -> float:
    best_score = 0.0
    for start in range(len(words)):
        lcs = [0] * (len(template) + 1)
        for length, word in enumerate(words[start:], start=1):
            prev_lcs = list(lcs)
            for i, template_word in enumerate(template):
                lcs[i + 1] = max(
                    lcs[i], prev_lcs[i + 1], prev_lcs[i] + (template_word == word)
                )
            best_score = max(best_score, lcs[-1] / max(length, len(template)))
    return best_score


def test_diagonal_voting_matches_brute_force_alignment(spark):
    rng = random.Random(5)
    template = re.findall("[a-z]+", PERMISSION_NOTICE.lower())
    texts = []
    for i in range(60):
        words = list(template)
        for _ in range(i // 3):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice([[], ["other"], [words[pos], "more"]])
        texts.append(["before"] * 9 + words + ["after"] * 9)
    expected = [brute_force_best_score(words, template) for words in texts]
    actual = detect_notice_spans(spark, list(map(" ".join, texts)))
    assert 20 < sum(score >= 0.8 for score in expected) < 55
    assert [[span.score for span in spans] for spans in actual] == [
        [score] * (score >= 0.8) for score in expected
    ]
