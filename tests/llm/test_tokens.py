"""Test BPE encoding with forced token boundaries against the tokenizers library."""

import hashlib
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daybrief.llm import queries, tokens
from daybrief.llm.arrays import to_lists
from daybrief.llm.vocabulary import Vocabulary
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents,
    documents,
    create_df,
    get_tokenizer_path,
)
from tests.support import collect_sorted_rows

_TEXT_FRAGMENTS = [
    *"aeTÉß'!.1×\n\t\u00a0\u0301\u2003Σж",
    " ",
    " ",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[Vocabulary, Tokenizer]:
    path = get_tokenizer_path(request.param)
    return Vocabulary(path), Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(
    texts: list, vocabulary: Vocabulary, tokenizer: Tokenizer
) -> None:
    ids = to_lists(*tokens.encode_texts(pa.array(texts, pa.string()), vocabulary))
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert ids.to_pylist() == expected_ids
    expected_texts = [
        tokenizer.decode(token_ids, skip_special_tokens=False)
        for token_ids in expected_ids
    ]
    assert tokens.decode_ids(ids, vocabulary).to_pylist() == expected_texts


def test_edge_case_and_long_texts_match_reference(both):
    assert_matches_reference_tokenizer([*EDGE_CASE_TEXTS, "therein" * 400], *both)


@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(max_examples=200)
def test_arbitrary_texts_match_reference(both, texts):
    assert_matches_reference_tokenizer(texts, *both)


def test_basic_multilingual_plane_matches_reference(both):
    characters = [
        chr(code_point)
        for code_point in range(0x10000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_matches_reference_tokenizer(
        ["".join(f" a{char}, {char}\n" for char in characters)], *both
    )


def test_fragment_offsets_are_token_boundaries(both):
    vocabulary, tokenizer = both
    word = "straßenÿzqxжqжé".encode()
    offsets = tokens.find_fragment_offsets(
        np.frombuffer(word, np.uint8), np.array([0, len(word)]), vocabulary
    )
    reference_tokens = tokenizer.encode(word.decode(), add_special_tokens=False).tokens
    boundaries = np.cumsum(
        [0, *(len(token.removesuffix("</w>")) for token in reference_tokens)]
    )
    assert len(offsets) > 2 and set(offsets) <= set(boundaries)


def test_byte_level_vocabulary_round_trips_on_spark(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    decoded_df = tokens.decode(
        tokens.encode(documents(spark, EDGE_CASE_TEXTS), path), path
    )
    assert collect_sorted_rows(decoded_df) == [
        (doc_id, text or "") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_edge_case_rows_and_empty_input(spark):
    encoded = collect_sorted_rows(
        tokens.encode(create_edge_case_documents(spark), get_tokenizer_path())
    )
    assert [doc_id for doc_id, _ in encoded] == [1, 1, 2, 3, None]
    assert encoded[0][1] == encoded[2][1] and encoded[3][1] == []
    assert tokens.encode(documents(spark, []), get_tokenizer_path()).count() == 0
    invalid_ids_df = create_df(
        spark, [(1, None), (2, [None, 10**6, 256])], "doc_id long, ids array<int>"
    )
    assert collect_sorted_rows(tokens.decode(invalid_ids_df, get_tokenizer_path())) == [
        (1, ""),
        (2, "!</w>"),
    ]


def test_rejects_unsupported_normalizer(tmp_path):
    config = json.loads(Path(get_tokenizer_path()).read_text()) | {
        "normalizer": {"type": "NFKD"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="normalizer is not supported"):
        Vocabulary(str(tmp_path / "other.json"))


def test_sample_corpus_digests_match_reference(spark, small_tables):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for row in pq.read_table(f"{small_tables}/documents.parquet").to_pylist():
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(queries.token_digests(spark, small_tables)) == sorted(
        expected
    )
