"""Provide tasks with entries from a large lookup table of hashed keys, as sorted arrays.

A table with a small enough row count is broadcast. A larger one stays distributed: the input rows
are hash-partitioned into blocks, and each block joins on its distinct keys to fetch only the entries
it needs. Keys needed by most blocks would skew that join, so the first few blocks are used as a
random sample to find the hot keys, whose entries are broadcast instead. The choice of hot keys
affects only the query plan, not the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.llm.arrays import distinct, run_offsets
from daybrief.llm.tasks import (
    MEGABYTE,
    Columns,
    chunks,
    map_chunks,
    map_cogroups,
    map_groups,
)
from daybrief.sources.scratch import materialize

MAX_BROADCAST_ENTRIES = 5_000_000
BLOCK_BYTES = 16 * MEGABYTE
HEAD_ENTRIES = 1_000_000
SAMPLED_BLOCKS = 2


@dataclass(frozen=True)
class SortedEntries:
    """Parallel key and value arrays in ascending key order. See ``HashTable`` for ``low_bits``."""

    keys: np.ndarray
    values: np.ndarray
    low_bits: int = 0

    @classmethod
    def of(cls, sorted_table: pa.Table, low_bits: int) -> "SortedEntries":
        keys, values = (
            np.concatenate([np.asarray(chunk) for chunk in column.chunks or [column]])
            for column in sorted_table.select(["key", "value"]).columns
        )
        return cls(keys, values, low_bits)

    def merged(self, new_entries: pa.Table) -> "SortedEntries":
        """Return a copy with ``new_entries`` added. Their keys must be new but may be unsorted."""
        keys = np.append(self.keys, new_entries["key"].to_numpy())
        values = np.append(
            self.values, new_entries["value"].to_numpy().astype(self.values.dtype)
        )
        order = np.argsort(keys, kind="stable")
        return SortedEntries(keys[order], values[order], self.low_bits)

    def families(self, family_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and key count of each requested family."""
        known_ids, offsets = self._families
        indices = np.searchsorted(known_ids[:-1], family_ids)
        return offsets[indices], (offsets[indices + 1] - offsets[indices]) * (
            known_ids[indices] == family_ids
        )

    @cached_property
    def _families(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct family ids and their offsets, followed by an empty sentinel family."""
        families = self.keys >> self.low_bits
        offsets = run_offsets(families)
        return np.append(families[offsets[:-1]], 0), np.append(offsets, len(families))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Look up each key's value by binary search, probing in key order for cache locality."""
        result = np.full(len(keys), default, self.values.dtype)
        if len(self.keys):
            order = np.argsort(keys)
            indices = np.minimum(
                np.searchsorted(self.keys, keys[order]), len(self.keys) - 1
            )
            result[order] = np.where(
                self.keys[indices] == keys[order], self.values[indices], default
            )
        return result


class HashTable:
    """A materialized lookup table with a unique 64-bit ``key`` and a numeric ``value``.

    Keys that differ only in their ``low_bits`` form a family, which is always fetched as a unit.
    """

    def __init__(self, entries: DataFrame, low_bits: int = 0):
        self.entries = materialize(entries, "entries")
        self.low_bits = low_bits
        self.size = self.entries.count()
        self.shared = None
        if self.size <= MAX_BROADCAST_ENTRIES:
            sorted_entries = SortedEntries.of(
                self.entries.orderBy("key").toArrow(), low_bits
            )
            self.shared = entries.sparkSession.sparkContext.broadcast(sorted_entries)

    def by_family(self) -> DataFrame:
        """Return the entries with a ``family`` column added."""
        return self.entries.withColumn("family", F.shiftright("key", self.low_bits))


class _HotEntries(NamedTuple):
    """The most requested ``families``, sorted, and all their ``entries``. A family may be empty."""

    families: np.ndarray
    entries: SortedEntries


class Lookup(NamedTuple):
    """A lookup table and a function that returns the keys to fetch for a chunk of rows."""

    table: HashTable
    wanted: Callable[[pa.Table], np.ndarray]


def map_with_lookups(
    df: DataFrame,
    lookups: Sequence[Lookup],
    func: Callable[..., Columns],
    schema: str,
    chunk_bytes: int,
    row_bytes_expr: str = "octet_length(text) + 16",
) -> DataFrame:
    """Apply ``func`` like ``map_chunks``, passing an extra ``SortedEntries`` argument per lookup."""
    broadcasts = [lookup.table.shared for lookup in lookups]
    large_lookups = {
        i: lookup for i, lookup in enumerate(lookups) if broadcasts[i] is None
    }
    if not large_lookups:

        def apply_with_broadcasts(chunk: pa.Table) -> Columns:
            return func(chunk, *(broadcast.value for broadcast in broadcasts))

        return map_chunks(df, apply_with_broadcasts, schema, chunk_bytes)

    def apply_to_block(block: pa.Table, cold_entries: pa.Table) -> Columns:
        entries = [
            (
                broadcast.value
                if broadcast
                else hot_entries[i].value.entries.merged(
                    cold_entries.filter(pc.field("table") == i)
                )
            )
            for i, broadcast in enumerate(broadcasts)
        ]
        results = [
            pa.table(func(chunk, *entries)) for chunk in chunks(block, chunk_bytes)
        ]
        combined = pa.concat_tables(results)
        return dict(zip(combined.column_names, combined.columns))

    num_blocks = (
        df.agg(F.expr(f"sum({row_bytes_expr})")).first()[0] or 0
    ) // BLOCK_BYTES + 1
    blocks = df.withColumn("block", F.pmod(F.xxhash64(*df.columns), F.lit(num_blocks)))
    sample_df = blocks.filter(F.col("block") < SAMPLED_BLOCKS)
    hot_entries = {
        i: _broadcast_hot_entries(sample_df, lookup, chunk_bytes)
        for i, lookup in large_lookups.items()
    }
    cold_dfs = [
        _fetch_cold_entries(blocks, i, lookup, hot_entries[i], chunk_bytes)
        for i, lookup in large_lookups.items()
    ]
    return map_cogroups(
        blocks, reduce(DataFrame.union, cold_dfs), ["block"], apply_to_block, schema
    )


def _broadcast_hot_entries(
    sample_df: DataFrame, lookup: Lookup, chunk_bytes: int
) -> Broadcast[_HotEntries]:
    """Broadcast the complete families requested by the most chunks, up to ``HEAD_ENTRIES`` entries."""
    get_keys = lookup.wanted
    low_bits = lookup.table.low_bits

    def count_families(chunk: pa.Table) -> Columns:
        families, codes = distinct(get_keys(chunk) >> low_bits)
        return {"family": families, "uses": np.bincount(codes)}

    top_entries = (
        map_chunks(sample_df, count_families, "family long, uses long", chunk_bytes)
        .groupBy("family")
        .agg(F.expr("count(*) AS chunks"), F.expr("sum(uses) AS uses"))
        .join(lookup.table.by_family(), "family", "left")
        .orderBy(F.desc("chunks"), F.desc("uses"), "family")
        .limit(HEAD_ENTRIES + 1)
        .select("family", "key", "value")
        .toArrow()
    )
    if len(top_entries) > HEAD_ENTRIES:
        top_entries = top_entries.filter(
            pc.field("family") != top_entries["family"][-1]
        )
    entries = SortedEntries.of(
        top_entries.filter(pc.field("key").is_valid()).sort_by("key"), low_bits
    )
    return sample_df.sparkSession.sparkContext.broadcast(
        _HotEntries(np.unique(top_entries["family"]), entries)
    )


def _fetch_cold_entries(
    blocks: DataFrame,
    table_id: int,
    lookup: Lookup,
    hot_entries: Broadcast[_HotEntries],
    chunk_bytes: int,
) -> DataFrame:
    """Fetch the entries each block needs that are not in ``hot_entries``, tagged with ``table_id``."""
    get_keys = lookup.wanted
    low_bits = lookup.table.low_bits

    def get_cold_families(block: pa.Table) -> Columns:
        keys = np.concatenate([get_keys(chunk) for chunk in chunks(block, chunk_bytes)])
        families = np.setdiff1d(
            distinct(keys >> low_bits)[0], hot_entries.value.families, True
        )
        return {
            "block": pa.repeat(block["block"][0], len(families)),
            "family": families,
        }

    return (
        map_groups(blocks, ["block"], get_cold_families, "block long, family long")
        .join(lookup.table.by_family(), "family")
        .select(
            "block",
            F.lit(table_id).alias("table"),
            "key",
            F.col("value").cast("double"),
        )
    )
