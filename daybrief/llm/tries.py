"""Distributed trie node id assignment, without hashing, for key sets too large for one machine.

Keys are range-partitioned and sorted. In sorted order, each key shares a prefix with the previous
key and creates new nodes after it, so each partition can assign its own node ids. A node shared by
two partitions lies on the path of a boundary (first or last) key of both. These few boundary keys
form a smaller trie, whose ids are assigned first, recursively, and then reused by the partitions.

Prefixes are never materialized, so the cost is linear in key length.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.llm import arrays
from daybrief.llm.tasks import Columns, map_cogroups
from daybrief.sources.scratch import Scratch

RANGE_CODE_POINTS = 1 << 20


def assign_node_ids(keys: DataFrame, scratch: Scratch, level: int = 0) -> DataFrame:
    """Assign a ``path`` and a ``key_id`` to each ``key``. Keys must be distinct, non-null strings.

    ``path[i]`` is the node id of the prefix of i code points; equal ids mean equal prefixes. A path
    ends at the longest prefix shared with another key. Key ids increase in code-point order.
    """

    def assign_partition_ids(partition: pa.Table, boundaries: pa.Table) -> Columns:
        partition, base_id = (
            partition.sort_by("key"),
            (level << 26 | partition["range"][0].as_py()) << 32,
        )
        nodes, offsets, shared_lengths = _build_local_trie(partition["key"])
        node_ids = base_id + np.arange(len(nodes))
        for key_idx, path in zip(
            pc.index_in(boundaries["key"], partition["key"]).to_numpy(),
            boundaries["path"],
        ):
            node_ids[nodes[offsets[key_idx] :][: len(path)]] = path.values
            shared_lengths[key_idx] = max(shared_lengths[key_idx], len(path))
        paths = node_ids[nodes[arrays.concat_ranges(offsets[:-1], shared_lengths)]]
        return {
            "key": partition["key"],
            "key_id": base_id + np.arange(len(partition)),
            "path": arrays.to_lists(paths, arrays.lengths_to_offsets(shared_lengths)),
        }

    keys = keys.select("key")
    num_keys, num_code_points = keys.selectExpr(
        "count(*)", "coalesce(sum(length(key) + 1), 0)"
    ).first()
    # With at least four keys per partition, each recursion level at least halves the key count.
    num_partitions = min(math.ceil(num_code_points / RANGE_CODE_POINTS), num_keys // 4)
    if num_partitions > 1:
        partitioned_keys = scratch.save(
            keys.repartitionByRange(num_partitions, "key").withColumn(
                "range", F.spark_partition_id()
            )
        )
        min_max_keys = F.expr(
            "explode(array_distinct(array(min(key), max(key)))) AS key"
        )
        boundary_keys = scratch.save(
            partitioned_keys.groupBy("range").agg(min_max_keys)
        )
        boundary_keys = boundary_keys.join(
            assign_node_ids(boundary_keys, scratch, level + 1), "key"
        )
    else:
        partitioned_keys = keys.withColumn("range", F.lit(0))
        boundary_keys = keys.limit(0).selectExpr(
            "key", "0 AS range", "array(0L) AS path"
        )
    schema = "key string, key_id long, path array<long>"
    return map_cogroups(
        partitioned_keys, boundary_keys, ["range"], assign_partition_ids, schema
    )


def _build_local_trie(
    keys: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the root-first node paths of sorted keys, their offsets and their shared node counts.

    A node is identified by the position of its first occurrence. The root always counts as shared.
    """
    # Prepend a sentinel code point to each key to represent the root.
    codes = np.frombuffer(
        "^".join(["", *keys.to_pylist()]).encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(keys).to_numpy() + 1
    offsets = arrays.lengths_to_offsets(lengths)
    depths = arrays.concat_ranges(0, lengths)
    prev_lengths = np.repeat(np.append(0, lengths[:-1]), lengths)
    matches_prev = (depths < prev_lengths) & (
        codes == codes[np.arange(len(codes)) - prev_lengths]
    )
    lcp_lengths = np.minimum.reduceat(
        np.where(matches_prev, np.repeat(lengths, lengths), depths), offsets[:-1]
    )

    depth_order = np.argsort(depths, kind="stable")
    is_new_node = (depths >= np.repeat(lcp_lengths, lengths))[depth_order]
    nodes = np.empty(len(codes), np.int64)
    nodes[depth_order] = depth_order[is_new_node][np.cumsum(is_new_node) - 1]
    return nodes, offsets, np.maximum(lcp_lengths, np.append(lcp_lengths[1:], 1))
