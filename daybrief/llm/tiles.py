"""Cross join of queries and vectors, partitioned into tiles of bounded size.

Vectors are hash-partitioned by id into shards, and queries into blocks, so labels and duplicate
vectors cannot cause skew. A search processes one shard and one block at a time, which keeps its
arrays in the CPU cache. Rows are replicated to every tile that needs them, so on large inputs a
tile holds several shards and blocks and emits only its top results. A query's results from earlier
shards in a tile set a score threshold that lets the search of later shards terminate sooner.

Scores are integer inner products. They are exact and therefore independent of the tiling.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybrief.llm import arrays
from daybrief.llm.tasks import Columns, map_cogroups
from daybrief.operators.ranking import top_n_per_group

# Approximate number of vector components per shard and per block.
SHARD_VALUES = 1 << 19
BLOCK_VALUES = 1 << 20
# Maximum shards and blocks per tile. Tiles shrink if needed to give each core TILES_PER_CORE tiles.
TILE_SHARDS = 8
TILE_BLOCKS = 4
TILES_PER_CORE = 4
# Below this limit, inner products and their bounds fit in 64 bits.
MAX_PRODUCT = 2.0**62

# Fixed per-row overhead, measured in vector components.
_MIN_ROW_VALUES = 16
_SIZE_CLASS_SQL = f"int(ceil(log2(greatest(size(vector), {_MIN_ROW_VALUES}))))"
_RANK_SORT_KEYS = (("score", "descending"), ("vec_id", "ascending"))

# The k-th best score of each group that already has k results.
ScoreThresholds = dict[tuple[int, ...], int]
SearchFunction = Callable[[pa.Table, pa.Table, ScoreThresholds], Columns]


def quantize_vectors(df: DataFrame, scale: int, *required: str) -> DataFrame:
    """Return ``vec_id``, ``required`` columns and ``vector``, ``floor(scale * x)`` of ``embedding``.

    Rows are dropped if any of these columns is null, or if a component is null or non-finite.
    Rows are deduplicated by id, keeping the one that sorts first.
    """
    valid_df = (
        df.filter("forall(embedding, x -> abs(double(x)) < double('inf'))")
        .selectExpr(
            "bigint(vec_id) AS vec_id",
            *required,
            f"transform(embedding, x -> floor({int(scale)} * double(x))) AS vector",
        )
        .dropna(subset=["vec_id", *required])
    )
    # Duplicate ids are rare, and checking for them does not shuffle the vectors.
    if valid_df.groupBy("vec_id").count().filter("count > 1").isEmpty():
        return valid_df
    first_row = F.min(F.struct(*required, "vector")).alias("first")
    return valid_df.groupBy("vec_id").agg(first_row).select("vec_id", "first.*")


@dataclass(frozen=True)
class Tiling:
    """Partitioning plan: ``vectors`` with a ``shard`` column, and the shard and block counts."""

    vectors: DataFrame
    shards: int
    blocks: int

    @classmethod
    def plan(cls, vectors: DataFrame, queries: DataFrame) -> "Tiling":
        """Plan the tiling for vectors and queries produced by ``quantize_vectors``.

        Vectors share a shard only if their lengths round up to the same power of two, so that one
        long vector cannot widen a matrix of short ones.
        """
        shard, num_shards = F.lit(0), 0
        for size_class, num_rows in sorted(
            vectors.groupBy(F.expr(_SIZE_CLASS_SQL)).count().collect()
        ):
            count = min(math.ceil((num_rows << size_class) / SHARD_VALUES), num_rows)
            in_class = F.expr(_SIZE_CLASS_SQL) == size_class
            shard = F.when(in_class, num_shards + _hash_bucket(count)).otherwise(shard)
            num_shards = num_shards + count
        (num_values,) = queries.selectExpr(
            f"sum(size(vector) + {_MIN_ROW_VALUES})"
        ).first()
        num_blocks = math.ceil((num_values or 1) / BLOCK_VALUES)
        return cls(
            vectors.withColumn("shard", shard.cast("int")),
            max(num_shards, 1),
            num_blocks,
        )

    def meet(
        self,
        queries: DataFrame,
        func: Callable[[list[pa.Table], pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` for each query block in a tile, with the tile's shards sorted by id."""
        column_names = [column.split()[0] for column in schema.split(",")]

        def process_tile(tile_vectors: pa.Table, tile_queries: pa.Table) -> Columns:
            if not len(tile_vectors) or not len(tile_queries):
                return dict.fromkeys(column_names, [])
            shards = _split_by_column(tile_vectors, "shard")
            results = pa.concat_tables(
                func(shards, block) for block in _split_by_column(tile_queries, "block")
            )
            return dict(zip(column_names, results.select(column_names).columns))

        height, width = self.tile_shape()
        tiled_vectors = self.vectors.withColumns(
            {
                "band": _range_bucket("shard", height),
                "strip": _explode_range(math.ceil(self.blocks / width)),
            }
        )
        tiled_queries = queries.withColumn(
            "block", _hash_bucket(self.blocks)
        ).withColumns(
            {
                "band": _explode_range(math.ceil(self.shards / height)),
                "strip": _range_bucket("block", width),
            }
        )
        return map_cogroups(
            tiled_vectors, tiled_queries, ["band", "strip"], process_tile, schema
        )

    def best(
        self,
        queries: DataFrame,
        search: SearchFunction,
        schema: str,
        by: Sequence[str],
        count: int,
    ) -> DataFrame:
        """Return the top ``count`` results of ``search`` per group, with their rank in ``place``.

        Rows are ranked by descending ``score``, then ascending ``vec_id``. A search may prune rows
        below their group's threshold, but a row equal to it can still win the tie-break on id.
        """
        sort_keys = [*((key, "ascending") for key in by), *_RANK_SORT_KEYS]

        def search_shards(shards: list[pa.Table], block: pa.Table) -> pa.Table:
            top_rows, thresholds = [], {}
            for shard in shards:
                matches = pa.table(search(shard, block, thresholds))
                rows = pa.concat_tables([*top_rows, matches]).sort_by(sort_keys)
                group_offsets = arrays.run_offsets(
                    *(rows[key].to_numpy() for key in by)
                )
                ranks = arrays.concat_ranges(1, np.diff(group_offsets))
                top_rows, kth_rows = [rows.filter(ranks <= count)], rows.filter(
                    ranks == count
                )
                *keys, scores = (
                    kth_rows[name].to_numpy().tolist() for name in (*by, "score")
                )
                thresholds = dict(zip(zip(*keys), scores))
            return top_rows[0]

        tile_results = self.meet(queries, search_shards, schema)
        return top_n_per_group(
            tile_results, by, [F.desc("score"), F.asc("vec_id")], count
        )

    def tile_shape(self) -> tuple[int, int]:
        """Return the number of shards (height) and blocks (width) per tile."""
        num_cores = self.vectors.sparkSession.sparkContext.defaultParallelism
        max_area = max(self.shards * self.blocks // (TILES_PER_CORE * num_cores), 1)
        width = min(TILE_BLOCKS, self.blocks, math.isqrt(max_area))
        return min(TILE_SHARDS, self.shards, max_area // width), width


def as_matrix(shard: pa.Table) -> np.ndarray:
    """Return a shard's vectors as matrix rows, zero-padding the shorter ones."""
    values, offsets = arrays.from_lists(shard["vector"])
    lengths = np.diff(offsets)
    matrix = np.zeros((len(shard), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def iter_query_vectors(block: pa.Table, matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each query padded or truncated to the width of ``matrix``, preserving inner products."""
    values, offsets = arrays.from_lists(block["vector"])
    max_magnitudes = np.abs(matrix.astype(np.float64)).max(axis=0)
    for start, end in pairwise(offsets.tolist()):
        query = np.zeros(len(max_magnitudes), np.int64)
        query[: end - start] = values[start:end][: len(query)]
        if np.abs(query.astype(np.float64)) @ max_magnitudes >= MAX_PRODUCT:
            raise OverflowError(
                "inner products may not fit 64 bits; use a smaller scale"
            )
        yield query


def top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the top ``count`` scores, highest first; ties go to the lower index."""
    indices = np.arange(len(scores))
    if len(scores) > count:
        indices = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return indices[np.argsort(-scores[indices], kind="stable")[:count]]


def _split_by_column(table: pa.Table, column: str) -> list[pa.Table]:
    """Split into one table per distinct value of ``column``, each sorted by ``vec_id``."""
    table = table.sort_by([(column, "ascending"), ("vec_id", "ascending")])
    offsets = arrays.run_offsets(table[column].to_numpy()).tolist()
    return [table[start:end] for start, end in pairwise(offsets)]


def _range_bucket(column: str, size: int) -> Column:
    return F.expr(f"int({column} DIV {size})")


def _hash_bucket(count: int) -> Column:
    return F.expr(f"int(pmod(xxhash64(vec_id), {count}))")


def _explode_range(count: int) -> Column:
    return F.expr(f"explode(sequence(0, {count - 1}))")
