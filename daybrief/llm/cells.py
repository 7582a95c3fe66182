"""Second level of the vector index: long posting lists clustered into cells.

A long list is hash-partitioned into parts that each fit in a task, and each part gets its own
centroids. These are stored with the postings and never collected to the driver, so their number
can scale with the table.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.functions.literals import typed_literal
from daybrief.llm import arrays
from daybrief.llm.centroids import (
    fit_balanced_centroids,
    split_into_blocks,
    squared_distances,
)
from daybrief.llm.tasks import Columns, map_groups
from daybrief.sources.scratch import materialize

# A cell id packs the part id into the high 32 bits and the index within the part into the low 32.
PART_EXPR = "shiftright(cell, 32)"


def partition_postings(
    postings: DataFrame, part_counts: np.ndarray, cell_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the postings with their assigned ``cell``, and the ``centre`` of each cell.

    ``part_counts`` gives the number of parts per posting list. A list with zero parts is left
    unsplit and gets a null cell.
    """

    def assign_cells(part: pa.Table) -> Columns:
        vectors = _to_matrix(part["embedding"])
        centroids = fit_balanced_centroids(vectors, -(-len(part) // cell_size))
        blocks = split_into_blocks(vectors, len(centroids))
        cell_idx = np.concatenate(
            [squared_distances(b, centroids).argmin(axis=1) for b in blocks]
        )
        cell_offset = part["part"][0].as_py() << 32
        list_id = part["list"][0]
        centroid_columns = {
            "list": pa.repeat(list_id, len(centroids)),
            "cell": cell_offset + np.arange(len(centroids)),
            "centre": arrays.to_rows(centroids),
        }
        tables = [
            part.append_column("cell", [cell_offset + cell_idx]),
            pa.table(centroid_columns),
        ]
        combined = pa.concat_tables(tables, promote_options="default")
        return dict(zip(combined.column_names, combined.columns))

    n_parts = typed_literal(part_counts.tolist(), "array<long>")[
        F.col("list").cast("int")
    ]
    unsplit = postings.withColumn("cell", F.lit(None).cast("long"))
    if not part_counts.any():
        return unsplit, unsplit.limit(0).selectExpr(
            "list", "cell", "array(0D) AS centre"
        )
    salted = postings.filter(n_parts > 0).withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), n_parts)
    )
    schema = f"{unsplit.schema.toNullable().toDDL()}, centre array<double>"
    entries = materialize(
        map_groups(salted, ["list", "part"], assign_cells, schema), "cells"
    )
    assigned = entries.filter("vec_id IS NOT NULL").drop("centre")
    centroids = entries.filter("vec_id IS NULL").select("list", "cell", "centre")
    return unsplit.filter(n_parts == 0).unionByName(assigned), centroids


def probe_cells(
    queries: pa.Table, entries: pa.Table, beam_width: int, k: int
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield the queries and postings for each probed cell of a posting list.

    ``entries`` holds the list's postings and centroids. In each part, a query probes its
    ``beam_width`` nearest cells, then continues until it has enough candidates for ``k``
    neighbours. A list without cells is scanned in full.
    """
    if entries["cell"].null_count:
        yield queries, entries
        return
    part_ids = entries["cell"].to_numpy() >> 32
    for part_id in np.unique(part_ids):
        yield from _probe_cells_in_part(
            queries, entries.filter(part_ids == part_id), beam_width, k
        )


def _probe_cells_in_part(
    queries: pa.Table, entries: pa.Table, beam_width: int, k: int
) -> Iterator[tuple[pa.Table, pa.Table]]:
    postings = entries.filter(entries["vec_id"].is_valid())
    centroids = entries.filter(entries["vec_id"].is_null())
    if not len(postings):
        return
    posting_cells = postings["cell"].to_numpy()
    cells, sizes = np.unique(posting_cells, return_counts=True)
    centroids = _to_matrix(
        centroids.filter(np.isin(centroids["cell"], cells)).sort_by("cell")["centre"]
    )
    for rows in split_into_blocks(np.arange(len(queries)), len(cells)):
        batch = queries.take(rows)
        order = np.argsort(
            squared_distances(_to_matrix(batch["embedding"]), centroids), axis=1
        )
        scanned_before = np.cumsum(sizes[order], axis=1) - sizes[order]
        query_idx, rank = np.nonzero(
            (np.arange(len(cells)) < beam_width) | (scanned_before <= k)
        )
        cell_idx = order[query_idx, rank]
        for i in np.unique(cell_idx):
            yield batch.take(query_idx[cell_idx == i]), postings.filter(
                posting_cells == cells[i]
            )


def required_beam_widths(
    centroids: DataFrame, queries: np.ndarray, targets: list[tuple]
) -> list[int]:
    """Return the beam widths needed to reach ``targets``, given as (query index, list, cell)."""
    targets_by_part = defaultdict(list)
    for query_idx, list_id, cell in targets:
        targets_by_part[None if cell is None else (list_id, cell >> 32)].append(
            (query_idx, cell)
        )

    def rank_target_cells(part: pa.Table) -> Columns:
        part_centroids = _to_matrix(part["centre"])
        cells = part["cell"].to_numpy()
        ranks = []
        for query_idx, cell in targets_by_part[
            part["list"][0].as_py(), part["part"][0].as_py()
        ]:
            (distances,) = squared_distances(queries[[query_idx]], part_centroids)
            ranks.append((distances <= distances[cells == cell]).sum())
        return {"place": ranks}

    centroids_with_part = centroids.withColumn("part", F.expr(PART_EXPR))
    ranked = map_groups(
        centroids_with_part, ["list", "part"], rank_target_cells, "place long"
    )
    return [rank for (rank,) in ranked.collect()] + [1] * len(targets_by_part[None])


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return arrays.from_rows(column, len(column[0])).astype(np.float64)
