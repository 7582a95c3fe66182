"""BPE encoding and decoding by forced-boundary splitting.

If two bytes are never adjacent within any token, no merge can join them, so there is a guaranteed
token boundary between them. Words are split at all such pairs, each distinct fragment in a chunk is
encoded once and independently, and the results are concatenated. No shuffle is required.
"""

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.llm.arrays import (
    ArrowColumn,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    to_lists,
)
from daybrief.llm.corpus import select_id_and_text
from daybrief.llm.tasks import MEGABYTE, Columns, map_chunks
from daybrief.llm.texts import Texts
from daybrief.llm.vocabulary import NO_MERGE, Vocabulary

CHUNK_BYTES = 6 * MEGABYTE
# Fragments up to this many bytes are merged in a vectorized batch; longer ones each use a heap.
MAX_SHORT_FRAGMENT_LENGTH = 48

# A byte that never occurs in UTF-8. Distinguishes a word-final fragment from the same bytes mid-word.
_WORD_END = b"\xff"

Ragged = tuple[np.ndarray, np.ndarray]


def encode(
    documents: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and the token ``ids`` of its full text.

    The ids match the ``tokenizers`` library without added special tokens, truncation or padding.
    ``with_decoded`` adds a ``decoded`` column containing the text that ``decode`` would return.
    Null or empty text yields no ids. Duplicate rows are preserved; empty input gives empty output.
    """
    vocabulary = broadcast_vocabulary(documents, tokenizer_path)

    def encode_chunk(chunk: pa.Table) -> Columns:
        ids = to_lists(*encode_texts(chunk["text"], vocabulary.value))
        decoded = {"decoded": decode_ids(ids, vocabulary.value)} if with_decoded else {}
        return {"doc_id": chunk["doc_id"], "ids": ids, **decoded}

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_chunks(sanitize_texts(documents), encode_chunk, schema, CHUNK_BYTES)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``.

    Special tokens are included in the text, null and unknown ids are skipped, and a null list
    decodes to an empty string. Invalid UTF-8 sequences are replaced with U+FFFD.
    """
    vocabulary = broadcast_vocabulary(encoded, tokenizer_path)

    def decode_chunk(chunk: pa.Table) -> Columns:
        return {
            "doc_id": chunk["doc_id"],
            "text": decode_ids(chunk["ids"], vocabulary.value),
        }

    ids_df = encoded.select(
        F.col("doc_id").cast("long"), F.array_compact("ids").alias("ids")
    )
    return map_chunks(ids_df, decode_chunk, "doc_id long, text string", CHUNK_BYTES)


def broadcast_vocabulary(df: DataFrame, tokenizer_path: str) -> Broadcast:
    """Load a tokenizer file on the driver and broadcast its vocabulary to the executors."""
    return df.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_path))


def sanitize_texts(documents: DataFrame) -> DataFrame:
    """Select ids and texts, replacing invalid UTF-8 sequences with U+FFFD."""
    return select_id_and_text(documents).withColumn("text", F.make_valid_utf8("text"))


def encode_texts(column: ArrowColumn, vocabulary: Vocabulary) -> Ragged:
    """Return the flattened token ids of all texts and their per-text offsets."""
    texts = Texts.of(column)
    # Spans between guaranteed word boundaries are independent, so encode each distinct span once.
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[1:-1] = vocabulary.splitter.certain_word_ends(texts)
    is_boundary[texts.offsets] = is_boundary[texts.offsets[1:] - 1] = True
    boundaries = np.flatnonzero(is_boundary)
    spans = _to_binary_array(texts.data, boundaries).dictionary_encode()
    text_offsets = np.searchsorted(boundaries, texts.offsets)
    content_span_indices = np.delete(spans.indices.to_numpy(), text_offsets[1:] - 1)

    words, span_offsets = vocabulary.splitter.words(
        spans.dictionary.cast(pa.large_string())
    )
    ids, word_offsets = _encode_words(words, vocabulary)
    ids, offsets = _gather_ragged(ids, word_offsets[span_offsets], content_span_indices)
    return ids, offsets[text_offsets - np.arange(len(text_offsets))]


def decode_ids(column: ArrowColumn, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to a string."""
    ids, offsets = from_lists(column)
    unknown_positions = np.flatnonzero((ids < 0) | (ids >= len(vocabulary.spellings)))
    token_bytes = vocabulary.spellings.take(np.delete(ids, unknown_positions))
    token_lists = to_lists(
        token_bytes, offsets - np.searchsorted(unknown_positions, offsets)
    )
    joined = pc.binary_join(token_lists, vocabulary.separator)
    return pa.array(
        [text.as_py().decode(errors="replace") for text in joined], pa.string()
    )


def find_fragment_offsets(
    data: np.ndarray, word_offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return fragment offsets, splitting at word boundaries and byte pairs found in no token."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable[data[:-1], data[1:]]
    is_boundary[word_offsets] = True
    return np.flatnonzero(is_boundary)


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> Ragged:
    """Encode each word. Special tokens use a one-byte placeholder whose id is replaced afterwards."""
    special_indices = pc.index_in(
        words, pa.array(list(vocabulary.special_ids), words.type)
    )
    is_special = np.asarray(special_indices.is_valid())
    words = pc.if_else(is_special, pa.scalar("?", words.type), words).cast(
        pa.large_binary()
    )
    word_offsets = lengths_to_offsets(np.asarray(pc.binary_length(words)))
    data = _flatten_bytes(words)

    boundaries = find_fragment_offsets(data, word_offsets, vocabulary)
    word_bounds = np.searchsorted(boundaries, word_offsets)
    is_word_final = np.zeros(len(boundaries) - 1, bool)
    is_word_final[word_bounds[1:] - 1] = True
    end_marker, empty = (
        pa.scalar(value, pa.large_binary()) for value in (_WORD_END, b"")
    )
    marked_fragments = pc.binary_join_element_wise(
        _to_binary_array(data, boundaries),
        pc.if_else(is_word_final, end_marker, empty),
        empty,
    )
    fragments = marked_fragments.dictionary_encode()
    merged = _apply_merges(*_byte_tokens(fragments.dictionary, vocabulary), vocabulary)
    ids, offsets = _gather_ragged(*merged, fragments.indices.to_numpy())

    special_ids = np.array(list(vocabulary.special_ids.values()), np.int32)
    ids[offsets[word_bounds[:-1][is_special]]] = special_ids[
        special_indices.drop_null().to_numpy()
    ]
    return ids, offsets[word_bounds]


def _byte_tokens(fragments: pa.Array, vocabulary: Vocabulary) -> Ragged:
    """Map each byte to a token id, using the word-final form before an end-of-word marker."""
    data = _flatten_bytes(fragments)
    offsets = lengths_to_offsets(np.asarray(pc.binary_length(fragments)))
    marker_positions = np.flatnonzero(data == _WORD_END[0])
    ids = vocabulary.byte_ids[data]
    ids[marker_positions - 1] = vocabulary.last_byte_ids[data[marker_positions - 1]]
    return np.delete(ids, marker_positions), offsets - np.searchsorted(
        marker_positions, offsets
    )


def _apply_merges(
    ids: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> Ragged:
    """Apply BPE merges within each fragment, lowest rank first and leftmost on ties.

    Fragments of equal length are batched as the rows of a matrix. Each row applies its best merge
    and then moves to the next batch, alongside the fragments that started one token shorter.
    """
    starts, lengths = offsets[:-1], np.diff(offsets)
    merged_lengths = lengths.copy()
    for fragment in np.flatnonzero(lengths > MAX_SHORT_FRAGMENT_LENGTH):
        merged = _merge_long_fragment(
            ids[starts[fragment] : offsets[fragment + 1]].tolist(), vocabulary
        )
        ids[starts[fragment] : starts[fragment] + len(merged)] = merged
        merged_lengths[fragment] = len(merged)

    max_length = min(lengths.max(initial=0), MAX_SHORT_FRAGMENT_LENGTH)
    active = np.empty(0, np.int64)
    rows = np.empty((0, max_length), np.int32)
    for length in range(max_length, 1, -1):
        new_fragments = np.flatnonzero(lengths == length)
        active = np.concatenate([active, new_fragments])
        rows = np.concatenate(
            [rows, ids[starts[new_fragments, None] + np.arange(length)]]
        )
        ranks = vocabulary.ranks_of(rows[:, :-1], rows[:, 1:])
        merge_pos = ranks.argmin(axis=1)
        min_rank = ranks[np.arange(len(rows)), merge_pos]
        done = min_rank == NO_MERGE
        ids[starts[active[done], None] + np.arange(length)] = rows[done]
        active = active[~done]
        rows = rows[~done]
        merge_pos = merge_pos[~done]
        min_rank = min_rank[~done]
        rows = np.where(
            np.arange(length - 1) < merge_pos[:, None], rows[:, :-1], rows[:, 1:]
        )
        rows[np.arange(len(rows)), merge_pos] = vocabulary.merged_ids[min_rank]
        merged_lengths[active] = length - 1
    ids[starts[active]] = rows.ravel()
    return ids[concat_ranges(starts, merged_lengths)], lengths_to_offsets(
        merged_lengths
    )


def _merge_long_fragment(ids: list[int | None], vocabulary: Vocabulary) -> list[int]:
    """Apply BPE merges to a single fragment of any length in O(n log n) time."""
    ids = [None, *ids, None]
    prev_pos = list(range(-1, len(ids) - 1))
    next_pos = list(range(1, len(ids) + 1))
    get_rank = vocabulary.ranks.get
    heap = [(get_rank(pair), left) for left, pair in enumerate(zip(ids, ids[1:]))]
    heap = [entry for entry in heap if entry[0] is not None]
    heapq.heapify(heap)
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_pos[left]
        if get_rank((ids[left], ids[right])) != rank:
            continue
        ids[left], ids[right] = int(vocabulary.merged_ids[rank]), None
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for start in (prev_pos[left], left):
            if (rank := get_rank((ids[start], ids[next_pos[start]]))) is not None:
                heapq.heappush(heap, (rank, start))
    return [token for token in ids if token is not None]


def _gather_ragged(ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray) -> Ragged:
    """Gather the id lists at ``indices`` into a new ragged array."""
    lengths = np.diff(offsets)[indices]
    return ids[concat_ranges(offsets[indices], lengths)], lengths_to_offsets(lengths)


def _to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _flatten_bytes(strings: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of a ``large_binary`` array."""
    _, offsets, data = strings.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [strings.offset, strings.offset + len(strings)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]
