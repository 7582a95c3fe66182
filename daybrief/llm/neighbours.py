"""Approximate nearest neighbour search by Euclidean distance, over balanced posting lists.

The design follows Chen et al., "SPANN: highly-efficient billion-scale approximate nearest
neighbor search" (2021). Centroids and a graph over them are held in memory. Each vector is assigned
to its nearest centroid, and replicated to a few more if it lies near their boundary. A query probes
only the lists whose centroids are within a ratio of the distance to its nearest one.

Memory limits the number of centroids, so the lists of a large table grow long. Long lists are
therefore partitioned, on the executors, into cells of the target size with their own centroids,
and a query probes only the nearest cells.

Lists are assigned to shards of bounded size (the ``shelf`` column), with long lists spanning
several. The queries routed to a shard are salted into batches of bounded size (the ``shift``
column). If a list is skewed by duplicate vectors, only the few duplicates that can win a tie are
searched. Search parameters are calibrated against brute force when the index is built.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief.llm import arrays, cells
from daybrief.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    split_into_blocks,
    squared_distances,
)
from daybrief.llm.corpus import hash_sample
from daybrief.llm.tasks import MEGABYTE, Columns, map_chunks, map_cogroups
from daybrief.operators.ranking import top_n_per_group
from daybrief.operators.skew import broadcast_if_small
from daybrief.sources.scratch import materialize

SHELF_VALUES = 1 << 20
QUERY_BLOCK_ROWS = 2_000
POSTING_BEAM_WIDTH = 24
# Lists longer than this multiple of the median size are worth checking for duplicate vectors.
CROWDED_RATIO = 4
# Lists longer than this multiple of the target size are partitioned into cells.
LONG_LIST_RATIO = 4

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
# (queries, postings) pairs, where every query scans all the postings it is paired with.
_SearchBatches = Iterable[tuple[pa.Table, pa.Table]]


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building an index.

    Centroids are fitted on a sample of at most ``sample_values`` numbers, which with ``max_lists``
    bounds the data collected and broadcast. Every row is then indexed in up to ``replicas`` lists:
    that of its nearest centroid, and those whose boundary with it is within ``boundary_width`` of
    the row, as a fraction of the boundary-to-centroid distance. Searches are tuned to reach
    ``target_recall`` on the true ``neighbours`` of ``calibration_queries`` held-out vectors, capped
    at half of the rows.
    """

    list_size: int = 100
    max_lists: int = 8_192
    sample_values: int = 4_000_000
    replicas: int = 4
    boundary_width: float = 0.03
    neighbours: int = 10
    target_recall: float = 0.98
    calibration_queries: int = 300


@dataclass(frozen=True)
class VectorIndex:
    """Stored ``postings`` (``list``, ``cell``, ``vec_id``, ``embedding``) and search parameters.

    ``centres`` has the ``centre`` of each cell of the long lists. A query probes the lists within
    ``beam`` and ``pruning_ratio``, and the nearest ``cell_beam`` cells in each part of a long list.
    """

    postings: DataFrame
    centres: DataFrame
    graph: Broadcast
    list_sizes: np.ndarray
    dimension: int
    beam: int
    pruning_ratio: float
    cell_beam: int


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Return each query's approximate neighbours: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``. A query never matches its own id. ``score`` is
    the exact distance, and ties go to the smaller id. With too few candidates, all are returned.

    Rows are skipped if the id is null, or the vector is null, zero, or has a null or non-finite
    component. Distance requires equal dimensions, so a separate index is built for each dimension.
    Duplicate rows count once, and other columns are ignored. If either input has no valid rows,
    the result is empty.
    """
    results = [_rank_neighbours(_empty_results(vectors), settings.neighbours)]
    for dimension in _count_by_dimension(queries):
        if index := build_index(_filter_valid_vectors(vectors, dimension), settings):
            results.append(search(index, queries, settings.neighbours))
    return reduce(DataFrame.union, results)


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex | None:
    """Index all valid ``vectors``, which must share one dimension. Return None if there are none."""
    dimension_counts = _count_by_dimension(vectors)
    if len(dimension_counts) > 1:
        raise ValueError(
            f"one index cannot hold vectors of the lengths {list(dimension_counts)}"
        )
    if not dimension_counts:
        return None
    ((dimension, count),) = dimension_counts.items()
    valid_vectors = _filter_valid_vectors(vectors, dimension)
    train_size = max(settings.sample_values // dimension, 64)
    sample = hash_sample(
        valid_vectors, "vec_id", train_size + settings.calibration_queries
    ).toArrow()
    # Calibrate on held-out vectors: training vectors are closer to the centroids than real queries.
    holdout_size = min(settings.calibration_queries, len(sample) // 2)
    holdout = sample[: max(holdout_size, 1)]
    train = sample[holdout_size : holdout_size + train_size]
    num_lists = min(math.ceil(count / settings.list_size), settings.max_lists)
    graph = CentroidGraph.of(
        fit_balanced_centroids(_embedding_matrix(train, dimension), num_lists)
    )
    broadcast_graph = vectors.sparkSession.sparkContext.broadcast(graph)

    def assign_to_lists(chunk: pa.Table) -> Columns:
        nearest_lists, distances = broadcast_graph.value.nearest(
            _embedding_matrix(chunk, dimension), POSTING_BEAM_WIDTH
        )
        nearest_lists = nearest_lists[:, : settings.replicas]
        sq_distances = distances[:, : settings.replicas] ** 2
        centroids = broadcast_graph.value.centroids[nearest_lists]
        sq_spacing = ((centroids - centroids[:, :1]) ** 2).sum(axis=2)
        row, rank = np.nonzero(
            sq_distances - sq_distances[:, :1] <= settings.boundary_width * sq_spacing
        )
        return {
            "list": nearest_lists[row, rank],
            **{c: chunk[c].take(row) for c in chunk.column_names},
        }

    schema = f"list long, {valid_vectors.schema.toNullable().toDDL()}"
    postings = materialize(
        map_chunks(valid_vectors, assign_to_lists, schema), "postings"
    )
    sizes = _list_sizes(postings, len(graph.centroids))
    is_long = sizes > LONG_LIST_RATIO * settings.list_size
    part_counts = _assign_shards(sizes, _rows_per_shard(dimension))[1] * is_long
    postings, centres = cells.partition_postings(
        postings, part_counts, settings.list_size
    )
    search_params = _calibrate_search(
        graph,
        postings,
        centres if is_long.any() else None,
        valid_vectors,
        holdout,
        settings,
    )
    return VectorIndex(
        postings, centres, broadcast_graph, sizes, dimension, *search_params
    )


def search(index: VectorIndex, queries: DataFrame, neighbours: int = 10) -> DataFrame:
    """Search an index with the queries that match its dimension. See ``find_nearest_neighbours``."""

    def find_top_k(batches: _SearchBatches) -> Columns:
        return _top_k_per_query(
            [_find_nearest_candidates(*batch, neighbours) for batch in batches],
            neighbours,
        )

    return _rank_neighbours(
        _read(index, queries, neighbours, find_top_k, _RESULT_SCHEMA), neighbours
    )


def postings_read(
    index: VectorIndex, queries: DataFrame, neighbours: int = 10
) -> float:
    """Return the average number of postings that a search scans per query."""

    def count_postings(batches: _SearchBatches) -> Columns:
        scanned = Counter()
        for batch_queries, postings in batches:
            scanned.update(
                dict.fromkeys(batch_queries["vec_id"].to_pylist(), len(postings))
            )
        return {"query_id": list(scanned), "postings": list(scanned.values())}

    counts = _read(
        index, queries, neighbours, count_postings, "query_id long, postings long"
    )
    return (
        counts.selectExpr(
            "try_divide(sum(postings), count(DISTINCT query_id))"
        ).first()[0]
        or 0
    )


def _read(
    index: VectorIndex,
    queries: DataFrame,
    neighbours: int,
    aggregate: Callable[[_SearchBatches], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup queries with the postings they probe, and apply ``aggregate`` per salted shard."""
    graph = index.graph
    dimension = index.dimension
    cell_beam = index.cell_beam
    postings, sizes = contenders(index, neighbours)
    beam = max(index.beam, POSTING_BEAM_WIDTH, 4 * neighbours)
    ratio = index.pruning_ratio
    shard_rows = _rows_per_shard(dimension)
    first_shard, shard_counts = _assign_shards(sizes, shard_rows)

    def route_queries(chunk: pa.Table) -> Columns:
        nearest_lists, distances = graph.value.nearest(
            _embedding_matrix(chunk, dimension), beam
        )
        # Skip pruning up to and including the first list that has enough candidates on its own.
        has_enough = np.maximum.accumulate(sizes[nearest_lists], axis=1) > neighbours
        is_required = ~np.pad(has_enough[:, :-1], ((0, 0), (1, 0)))
        row, rank = np.nonzero(is_required | (distances <= ratio * distances[:, :1]))
        list_ids = nearest_lists[row, rank]
        shard_ids = arrays.concat_ranges(first_shard[list_ids], shard_counts[list_ids])
        row, list_ids = np.repeat(row, shard_counts[list_ids]), np.repeat(
            list_ids, shard_counts[list_ids]
        )
        order = np.lexsort((shard_ids, row))
        probe_offsets = arrays.run_offsets(row[order], shard_ids[order])
        first = order[probe_offsets[:-1]]
        query_columns = {
            name: chunk[name].take(row[first]) for name in chunk.column_names
        }
        return {
            "shelf": shard_ids[first],
            "lists": arrays.to_lists(list_ids[order], probe_offsets),
            **query_columns,
        }

    def scan_shard(shard: pa.Table, probes: pa.Table) -> Columns:
        probed_lists, probe_offsets = arrays.from_lists(probes["lists"])
        probe_rows = arrays.parent_indices(probe_offsets)
        shard_lists = shard["list"].to_numpy()
        return aggregate(
            batch
            for list_id in np.intersect1d(probed_lists, shard_lists)
            for batch in cells.probe_cells(
                probes.take(probe_rows[probed_lists == list_id]),
                shard.filter(shard_lists == list_id),
                cell_beam,
                neighbours,
            )
        )

    valid_queries = _filter_valid_vectors(queries, dimension)
    probe_schema = (
        f"shelf long, lists array<long>, {valid_queries.schema.toNullable().toDDL()}"
    )
    probes = map_chunks(valid_queries, route_queries, probe_schema, MEGABYTE // 16)
    layout = pa.table(
        {"list": range(len(sizes)), "first_shelf": first_shard, "shelves": shard_counts}
    )
    index_rows = postings.unionByName(index.centres, allowMissingColumns=True)
    shard_expr = f"first_shelf + pmod(coalesce({cells.PART_EXPR}, xxhash64(vec_id)), shelves) AS shelf"
    sharded = index_rows.join(
        F.broadcast(queries.sparkSession.createDataFrame(layout)), "list"
    )
    salted_inputs = _salt_shards(
        sharded.selectExpr(shard_expr, *index_rows.columns), probes, shard_rows
    )
    return map_cogroups(*salted_inputs, ["shelf", "shift"], scan_shard, schema)


def contenders(index: VectorIndex, neighbours: int) -> tuple[DataFrame, np.ndarray]:
    """Return the postings that a top-``neighbours`` search must scan, and their list sizes.

    Duplicate vectors are equidistant from any query and ties go to the smaller id, so only the
    first ``neighbours`` can be returned, plus one in case the query's own id is among them. Pruning
    the rest from skewed lists changes no result, and avoids comparing all pairs of duplicates.
    """
    sizes = index.list_sizes
    is_skewed = sizes > CROWDED_RATIO * np.median(sizes)
    if not is_skewed.any():
        return index.postings, sizes
    in_skewed_list = F.col("list").isin(np.flatnonzero(is_skewed).tolist())
    skewed_postings = index.postings.filter(in_skewed_list).distinct()
    candidates = top_n_per_group(
        skewed_postings, ["list", "embedding"], [F.asc("vec_id")], neighbours + 1
    )
    candidates = materialize(candidates.drop("place"), "contenders")
    sizes = np.where(is_skewed, _list_sizes(candidates, len(sizes)), sizes)
    return index.postings.filter(~in_skewed_list).unionByName(candidates), sizes


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, neighbours: int = 10
) -> DataFrame:
    """Compute ground truth for ``find_nearest_neighbours``, with a full scan per query block."""
    results = [_empty_results(vectors)]
    for dimension, count in _count_by_dimension(queries).items():
        valid_vectors = _filter_valid_vectors(vectors, dimension)
        valid_queries = _filter_valid_vectors(queries, dimension).distinct()
        num_blocks = math.ceil(count / QUERY_BLOCK_ROWS)
        for block_id in range(num_blocks):
            block = valid_queries.filter(
                F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)) == block_id
            ).toArrow()
            results.append(_brute_force_search(valid_vectors, block, neighbours))
    return _rank_neighbours(reduce(DataFrame.union, results), neighbours)


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``approximate``, or 1 if ``exact`` is empty."""
    hits = approximate.select("query_id", "vec_id", F.lit(1).alias("hit"))
    hit_rate = exact.join(hits, ["query_id", "vec_id"], "left").selectExpr(
        "avg(coalesce(hit, 0))"
    )
    return hit_rate.fillna(1).first()[0]


def _calibrate_search(
    graph: CentroidGraph,
    postings: DataFrame,
    centres: DataFrame | None,
    vectors: DataFrame,
    queries: pa.Table,
    settings: IndexSettings,
) -> tuple[int, float, int]:
    """Find the smallest beam, pruning ratio and cell beam, splitting the allowed recall loss evenly."""
    exact = _rank_neighbours(
        _brute_force_search(vectors, queries, settings.neighbours), settings.neighbours
    )
    by_pair = postings.join(F.broadcast(exact), "vec_id").groupBy("query_id", "vec_id")
    query_matrix = _embedding_matrix(queries, graph.centroids.shape[1])
    distances = np.sqrt(
        np.maximum(squared_distances(query_matrix, graph.centroids), 1e-300)
    )
    row_by_id = {
        vec_id: row for row, vec_id in enumerate(queries["vec_id"].to_pylist())
    }
    required_params, target_cells = [(1, 1.0)], []
    for query_id, _, locations in by_pair.agg(
        F.collect_set(F.struct("list", "cell"))
    ).collect():
        list_distances = distances[row_by_id[query_id]]
        location = locations[
            list_distances[[location.list for location in locations]].argmin()
        ]
        target_distance = list_distances[location.list]
        required_params.append(
            (
                (list_distances <= target_distance).sum(),
                target_distance / list_distances.min(),
            )
        )
        target_cells.append((row_by_id[query_id], *location))
    stage_recall = 1 - (1 - settings.target_recall) / (2 if centres is None else 3)
    beam, ratio = np.quantile(required_params, stage_recall, axis=0, method="higher")
    cell_widths = (
        []
        if centres is None
        else cells.required_beam_widths(centres, query_matrix, target_cells)
    )
    cell_beam = np.quantile([1, *cell_widths], stage_recall, method="higher")
    return int(beam), float(ratio) * (1 + 1e-9), int(cell_beam)


def _rows_per_shard(dimension: int) -> int:
    return max(SHELF_VALUES // dimension, 1)


def _list_sizes(postings: DataFrame, lists: int) -> np.ndarray:
    sizes = np.zeros(lists, np.int64)
    for list_id, size in postings.groupBy("list").count().collect():
        sizes[list_id] = size
    return sizes


def _assign_shards(sizes: np.ndarray, shard_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's first shard and shard count. Adjacent lists can share a shard."""
    return arrays.lengths_to_offsets(sizes)[:-1] // shard_rows, np.maximum(
        sizes // shard_rows, 1
    )


def _salt_shards(
    sharded: DataFrame, probes: DataFrame, batch_size: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each shard's probes into batches of about ``batch_size``, replicating the shard per salt.

    Shards with no probes are dropped before the shuffle.
    """
    probes = materialize(probes, "visits")
    num_salts = F.expr(f"ceil(count(*) / {batch_size}) AS shifts")
    salt_counts = broadcast_if_small(
        materialize(probes.groupBy("shelf").agg(num_salts), "shifts")
    )
    all_salts = "explode(sequence(0, shifts - 1))"
    row_salt = "pmod(xxhash64(vec_id), shifts)"
    return (
        sharded.join(salt_counts, "shelf").selectExpr(
            *sharded.columns, f"{all_salts} AS shift"
        ),
        probes.join(salt_counts, "shelf").selectExpr(
            *probes.columns, f"{row_salt} AS shift"
        ),
    )


def _brute_force_search(
    vectors: DataFrame, queries: pa.Table, neighbours: int
) -> DataFrame:
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(
        queries.take(np.arange(len(queries)))
    )
    return map_chunks(
        vectors,
        lambda chunk: _find_nearest_candidates(
            broadcast_queries.value, chunk, neighbours
        ),
        _RESULT_SCHEMA,
        8 * MEGABYTE,
    )


def _find_nearest_candidates(
    queries: pa.Table, candidates: pa.Table, neighbours: int
) -> Columns:
    """Shortlist each query's nearest candidates by matrix product, then rerank by exact distance."""
    dimension = len(candidates["embedding"][0])
    query_matrix = _embedding_matrix(queries, dimension)
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids, unique_rows = np.unique(
        candidates["vec_id"].to_numpy(), return_index=True
    )
    candidate_matrix = _embedding_matrix(candidates, dimension)[unique_rows]
    partial_results = []
    for rows in split_into_blocks(np.arange(len(query_matrix)), len(candidate_matrix)):
        approx_sq_distances = squared_distances(query_matrix[rows], candidate_matrix)
        kth = min(neighbours, len(candidate_matrix) - 1)
        tolerance = 1e-12 * (
            (query_matrix[rows] ** 2).sum(axis=1)
            + (candidate_matrix**2).sum(axis=1).max()
        )
        cutoff = np.partition(approx_sq_distances, kth, axis=1)[:, kth] + tolerance
        shortlist = np.argwhere(
            (approx_sq_distances <= cutoff[:, None])
            & (query_ids[rows, None] != candidate_ids)
        )
        for query, candidate in (
            pairs.T for pairs in split_into_blocks(shortlist, dimension)
        ):
            scores = np.sqrt(
                ((query_matrix[rows[query]] - candidate_matrix[candidate]) ** 2).sum(
                    axis=1
                )
            )
            matches = {
                "query_id": query_ids[rows[query]],
                "vec_id": candidate_ids[candidate],
                "score": scores,
            }
            partial_results.append(_top_k_per_query([matches], neighbours))
    return _top_k_per_query(partial_results, neighbours)


def _top_k_per_query(partial_results: list[Columns], neighbours: int) -> Columns:
    query_ids, vec_ids, scores = (
        np.concatenate(
            [np.empty(0, np.int64), *(result[name] for result in partial_results)]
        )
        for name in ("query_id", "vec_id", "score")
    )
    order = np.lexsort((vec_ids, scores, query_ids))
    order = order[arrays.run_offsets(query_ids[order], vec_ids[order])[:-1]]
    order = order[
        arrays.concat_ranges(0, np.diff(arrays.run_offsets(query_ids[order])))
        < neighbours
    ]
    return {
        "query_id": query_ids[order],
        "vec_id": vec_ids[order],
        "score": scores[order],
    }


def _rank_neighbours(matches: DataFrame, neighbours: int) -> DataFrame:
    """Rank by distance. Duplicate matches from different shards share a rank and are deduplicated."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= neighbours).distinct()


def _empty_results(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(0).selectExpr(
        "id AS query_id", "id AS vec_id", "0D AS score"
    )


def _count_by_dimension(vectors: DataFrame) -> dict[int, int]:
    """Count the valid vectors of each dimension."""
    return dict(
        sorted(
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding"))
            .count()
            .collect()
        )
    )


def _filter_valid_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    # array_contains is null, not false, for an array with a null component.
    valid_vectors = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        """vec_id IS NOT NULL AND array_contains(embedding, double('NaN')) <=> false
           AND array_max(embedding) < double('inf') AND array_min(embedding) > double('-inf')
           AND (array_max(embedding) <> 0 OR array_min(embedding) <> 0)"""
    )
    return (
        valid_vectors
        if dimension is None
        else valid_vectors.filter(F.size("embedding") == dimension)
    )


def _embedding_matrix(table: pa.Table, dimension: int) -> np.ndarray:
    return arrays.from_rows(table["embedding"], dimension).astype(np.float64)
