"""Build a shingle set for each distinct text, keeping only shingles shared with other texts.

Texts are hash-partitioned into blocks by digest, so duplicates are co-located and processed once.
Each block sends its shingle counts to the shards that own those shingles, and the shards return
the ones that occur more than once in the corpus. Shingles are shuffled as four-byte array elements
and pre-aggregated, so even one that occurs in every text is sent only once per block.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.llm import arrays
from daybrief.llm.tasks import (
    MEGABYTE,
    Columns,
    chunks,
    map_chunks,
    map_cogroups,
    map_groups,
)
from daybrief.llm.texts import Texts

BLOCK_BYTES = 8 * MEGABYTE
# Number of hash buckets for shingles. A set's per-bucket counts form its count vector.
GROUPS = 128


class _ShingleSets(NamedTuple):
    digests: pa.ChunkedArray
    shingles: np.ndarray
    offsets: np.ndarray


def build_shingle_sets(
    texts: DataFrame, total_bytes: int, words: int, percent: int
) -> DataFrame:
    """Return one row per distinct ``digest`` in ``texts``, whose combined size is ``total_bytes``.

    Each row has a ``set_id`` and the ``size`` of its set of shingles, each ``words`` lowercased
    words long. If at least ``percent`` percent of them also occur in other texts, ``shared`` lists
    those as 64-bit hashes, rarest first, and ``point`` counts them per hash bucket. Otherwise the
    set cannot reach the similarity threshold with any other set, and both arrays are empty.
    """
    n_partitions = total_bytes // BLOCK_BYTES + 1

    def to_tokens(shingles: np.ndarray) -> np.ndarray:
        """Pack the shard ID above the low 32 hash bits. Collisions only overestimate frequency."""
        return (shingles >> 32) % n_partitions << 32 | shingles & 0xFFFFFFFF

    def count_block_tokens(block: pa.Table) -> Columns:
        tokens, counts = arrays.value_counts(
            to_tokens(_shingle_block(block, words).shingles)
        )
        shard_offsets = arrays.run_offsets(tokens >> 32)
        return {
            "block": pa.repeat(block["block"][0], len(shard_offsets) - 1),
            "shard": tokens[shard_offsets[:-1]] >> 32,
            "keys": arrays.to_lists(tokens.astype(np.int32), shard_offsets),
            "counts": arrays.to_lists(counts.astype(np.int32), shard_offsets),
        }

    def build_block_sets(block: pa.Table, shared_counts: pa.Table) -> Columns:
        digests, shingles, offsets = _shingle_block(block, words)
        tokens, counts = (
            arrays.from_lists(shared_counts[name])[0] for name in ("tokens", "counts")
        )
        token_idx = (
            pc.index_in(to_tokens(shingles), pa.array(tokens)).fill_null(-1).to_numpy()
        )
        sizes = np.diff(offsets)
        shared_sizes = arrays.segment_sums(token_idx >= 0, offsets)
        is_candidate = (100 * shared_sizes >= percent * sizes) & (sizes > 0)
        shared_idx = np.flatnonzero((token_idx >= 0) & np.repeat(is_candidate, sizes))
        shared = shingles[shared_idx]
        set_idx = arrays.parent_indices(
            arrays.lengths_to_offsets(shared_sizes[is_candidate])
        )
        points = np.bincount(
            set_idx * GROUPS + (shared >> 8) % GROUPS, None, is_candidate.sum() * GROUPS
        )
        # Each set is already sorted by hash, so the stable sort breaks frequency ties by hash.
        rarest_first = shared[np.lexsort((counts[token_idx[shared_idx]], set_idx))]
        return {
            "digest": digests,
            "set_id": (block["block"][0].as_py() << 32) + np.arange(len(sizes)),
            "size": sizes,
            "shared": arrays.to_lists(
                rarest_first, arrays.lengths_to_offsets(shared_sizes * is_candidate)
            ),
            "point": arrays.to_lists(
                points, arrays.lengths_to_offsets(GROUPS * is_candidate)
            ),
        }

    def deduplicate_chunk(chunk: pa.Table) -> Columns:
        return dict(zip(chunk.column_names, _deduplicate_by_digest(chunk).columns))

    blocks = map_chunks(
        texts.select("digest", "text"),
        deduplicate_chunk,
        "digest string, text string",
        BLOCK_BYTES,
    ).withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(n_partitions)))
    schema = "block long, shard long, keys array<int>, counts array<int>"
    partial_counts = map_groups(blocks, ["block"], count_block_tokens, schema)
    schema = "block long, tokens array<long>, counts array<long>"
    shared_counts = map_groups(partial_counts, ["shard"], _count_shared_tokens, schema)
    schema = (
        "digest string, set_id long, size long, shared array<long>, point array<int>"
    )
    return map_cogroups(blocks, shared_counts, ["block"], build_block_sets, schema)


def _count_shared_tokens(reports: pa.Table) -> Columns:
    """Sum a shard's partial counts and return each block's repeated tokens with their totals."""
    keys, offsets = arrays.from_lists(reports["keys"])
    counts, _ = arrays.from_lists(reports["counts"])
    order = np.argsort(keys)
    runs = arrays.run_offsets(keys[order])
    totals = np.empty(len(keys), np.int64)
    totals[order] = np.repeat(arrays.segment_sums(counts[order], runs), np.diff(runs))
    repeated_idx = np.flatnonzero(totals > 1)
    block_offsets = np.searchsorted(repeated_idx, offsets)
    tokens = (
        keys[repeated_idx].astype(np.int64) & 0xFFFFFFFF
        | reports["shard"][0].as_py() << 32
    )
    return {
        "block": reports["block"],
        "tokens": arrays.to_lists(tokens, block_offsets),
        "counts": arrays.to_lists(totals[repeated_idx], block_offsets),
    }


def _shingle_block(block: pa.Table, words: int) -> _ShingleSets:
    texts = _deduplicate_by_digest(block)
    chunk_sets = [
        arrays.sort_and_deduplicate(
            *Texts.of(chunk["text"]).lowered().split().grams(words, keep_short=True)
        )
        for chunk in chunks(texts)
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in chunk_sets])
    shingles = np.concatenate([shingles for shingles, _ in chunk_sets])
    return _ShingleSets(texts["digest"], shingles, arrays.lengths_to_offsets(sizes))


def _deduplicate_by_digest(texts: pa.Table) -> pa.Table:
    return texts.take(pc.index_in(texts["digest"].unique().sort(), texts["digest"]))
