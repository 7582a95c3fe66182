"""Pack tokenised documents into training sequences, without splitting those that fit in one."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief.llm import tokens
from daybrief.llm.arrays import lengths_to_offsets, concat_ranges
from daybrief.llm.packing_plan import Placement, find_best_plan
from daybrief.llm.tasks import Columns, map_chunks
from daybrief.sources.scratch import materialize

CAPACITY = 2048
SMALL_PIECE_FRACTIONS = (1 / 4, 1 / 3, 2 / 5)
# Equal-length pieces are ranked in buckets: at most this many in total, plus one per length.
RANK_BUCKETS = 65_536
MIN_BUCKET_ROWS = 64


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split it into pieces of ``capacity`` tokens.

    The last piece may be shorter. Returns ``doc_id``, ``piece`` (zero-based), ``start`` (the token
    offset in the document), ``length`` and ``ids``, as little-endian unsigned 32-bit integers. A
    null or empty text yields one piece with only ``eos_id``. Duplicate rows yield duplicate pieces.
    """
    vocabulary = tokens.broadcast_vocabulary(documents, tokenizer_file)

    def tokenize_and_split(chunk: pa.Table) -> Columns:
        ids, offsets = tokens.encode_texts(chunk["text"], vocabulary.value)
        ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_index = concat_ranges(0, piece_counts)
        lengths = np.minimum(doc_lengths[doc_index] - piece_index * capacity, capacity)
        buffers = [
            None,
            pa.py_buffer(4 * lengths_to_offsets(lengths)),
            pa.py_buffer(ids),
        ]
        return {
            "doc_id": chunk["doc_id"].take(doc_index),
            "piece": piece_index,
            "start": piece_index * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(piece_index), buffers),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_chunks(
        tokens.sanitize_texts(documents), tokenize_and_split, schema, tokens.CHUNK_BYTES
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    small_fractions: Sequence[float] = SMALL_PIECE_FRACTIONS,
    num_groups: int = 256,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    ``pieces`` has ``doc_id``, ``piece`` and ``length``. Other columns are passed through, but an
    existing ``sequence_id`` or ``offset`` is overwritten. Pieces longer than a fraction of the
    capacity are rounded into ``num_groups`` sizes, as ``plan_packing`` describes. Each of
    ``small_fractions`` is tried, and the one that needs the fewest sequences is used.

    Spark counts the pieces of each length, the plan says where the n-th piece of each length goes,
    and Spark ranks the pieces and joins them to the plan. Pieces of equal length are ranked by a
    hash of ``doc_id`` and ``piece``, so the result does not depend on partitioning. Duplicate rows
    are placed separately, and empty input gives empty output. A length that is null or outside 1 to
    ``capacity`` gets null for both new columns.
    """
    input_pieces = pieces.drop("sequence_id", "offset")
    length = F.when(F.col("length").between(1, capacity), F.col("length").cast("int"))
    rows = materialize(
        input_pieces.select(length.alias("length"), F.struct("*").alias("row")),
        "pieces",
    )
    valid_rows = rows.filter("length IS NOT NULL")
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in valid_rows.groupBy("length").count().collect():
        histogram[size] = count

    small_thresholds = [int(fraction * capacity) for fraction in small_fractions]
    placements = np.array(
        find_best_plan(histogram, small_thresholds, num_groups), np.int64
    )
    columns = placements.reshape(-1, len(Placement._fields)).T
    plan = rows.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, columns)))
    )
    packed = (
        _rank_within_length(valid_rows, histogram)
        .join(F.broadcast(plan), "length")
        .withColumn("nth", F.expr("rank - first_rank"))
        .filter("nth >= 0 AND nth < pieces")
        .selectExpr(
            "row",
            "first_sequence + nth DIV per_sequence AS sequence_id",
            "offset + nth % per_sequence * length AS offset",
        )
    )
    invalid_rows = rows.filter("length IS NULL").select("row")
    return packed.unionByName(invalid_rows, allowMissingColumns=True).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, more) -> concat(joined, more)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _rank_within_length(rows: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Rank the pieces of each length from 0, using hash buckets to avoid skew on common lengths."""
    bucket_rows = max(MIN_BUCKET_ROWS, -(-int(histogram.sum()) // RANK_BUCKETS))
    buckets_per_length = ", ".join(map(str, histogram // bucket_rows + 1))
    bucket_expr = (
        f"pmod(xxhash64(row.doc_id, row.piece), array({buckets_per_length})[length])"
    )
    bucketed = rows.withColumn("bucket", F.expr(bucket_expr))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    bucket_offsets = (
        bucketed.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", (running_total - F.col("count")).alias("earlier"))
    )
    bucket_window = Window.partitionBy("length", "bucket").orderBy(
        "row.doc_id", "row.piece"
    )
    return (
        bucketed.withColumn("place", F.row_number().over(bucket_window) - 1)
        .join(F.broadcast(bucket_offsets), ["length", "bucket"])
        .selectExpr("row", "length", "earlier + place AS rank")
    )
