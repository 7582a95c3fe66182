"""Exact page counts for frequent substrings in page groups that span multiple shards.

Shuffling every substring would move several times the input size, so counting takes two passes.
First, each shard uses a suffix array to emit its locally frequent substrings as candidates. The
local pruning limits sum to less than the group's threshold, so there are no false negatives.
Second, every shard counts all candidates, including those that occur only once locally.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybrief.llm import arrays
from daybrief.llm.markup import Layout
from daybrief.llm.suffix_array import assign_substring_ids
from daybrief.llm.tasks import Columns, map_cogroups, map_groups
from daybrief.llm.texts import Parts, Texts

SHARD_KEYS = ("host", "shard")
# Fraction of the threshold that the first pass may prune locally. Trades first-pass output rows
# against second-pass candidates without affecting the result.
LOCAL_PRUNING_FRACTION = 0.8
# Approximate number of shards per relay (a join key salt). Salting prevents a single task from
# replicating a group's totals to every shard of a large host.
RELAY_SHARDS = 64

_COUNTS_SCHEMA = "group long, relays long, at_least long, gram long, count long"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Stream:
    """The concatenated tag and word tokens of a shard's pages.

    ``grams`` holds the hash of the ``length``-token n-gram starting at each position. ``by_page``
    holds the token offsets of the pages, and ``members`` maps each group to its page indices.
    """

    layouts: list[Layout]
    variants: list[int]
    members: dict[int, list[int]]
    tokens: Parts
    hashes: np.ndarray
    by_page: np.ndarray
    length: int
    grams: np.ndarray

    @classmethod
    def of(cls, shard: pa.Table, length: int) -> "Stream":
        layouts = list(map(Layout.unpack, shard["layout"].to_pylist()))
        parts, members = [], {}
        for page, (layout, groups) in enumerate(
            zip(layouts, shard["groups"].to_pylist())
        ):
            parts += [
                part
                for block in zip(layout.tags_before, layout.texts)
                for part in block
            ]
            parts += ["", f"<end-of-page-{page}>"]
            for group in groups:
                members.setdefault(group, []).append(page)
        tokens = Texts.of(pa.array(parts, pa.large_string())).split()
        block_offsets = arrays.lengths_to_offsets(
            np.array([len(layout.texts) + 1 for layout in layouts])
        )
        hashes = tokens.hashes().view(np.uint64)
        ngrams = hashes.copy()
        for step in range(1, length):
            ngrams *= _HASH_MULTIPLIER
            ngrams[:-step] += hashes[step:]
        variants = shard["variant"].to_pylist()
        page_offsets = tokens.offsets[2 * block_offsets]
        ngrams = ngrams.view(np.int64)
        return cls(
            layouts, variants, members, tokens, hashes, page_offsets, length, ngrams
        )

    def starts(self, pages: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and page index of each n-gram contained in one of ``pages``."""
        pages = np.array(pages, np.int64)
        counts = np.maximum(np.diff(self.by_page)[pages] - self.length, 0)
        return arrays.concat_ranges(self.by_page[pages], counts), np.repeat(
            pages, counts
        )

    def counted(self, group: dict) -> list[int]:
        """Return this shard's canonical pages for ``group``, each representing its duplicates."""
        page_by_variant = {
            self.variants[page]: page for page in self.members[group["group"]]
        }
        return [page_by_variant[variant] for variant in group["counted"].tolist()]

    def repeat_counts(self, group: dict) -> np.ndarray:
        """Return, per token in ``group``, the max page count of the frequent n-grams covering it."""
        pages = self.members[group["group"]]
        sizes = np.diff(self.by_page)[pages]
        offsets = arrays.lengths_to_offsets(sizes)
        starts, ngram_idx = _find_in_sorted(
            self.grams[arrays.concat_ranges(self.by_page[pages], sizes)], group["grams"]
        )
        within_page = (
            starts + self.length < offsets[np.searchsorted(offsets, starts, "right")]
        )
        starts = starts[within_page]
        totals = group["counts"][ngram_idx[within_page]]
        counts = np.ones(offsets[-1], np.int64)
        for step in range(self.length):
            counts[starts + step] = np.maximum(counts[starts + step], totals)
        return counts


def find_frequent_substrings(
    shards: DataFrame, max_shards: int, length: int, min_pages: Column
) -> DataFrame:
    """Return one row per shard and ``group`` with its total ``pages`` and frequent substrings.

    Each input page has a ``layout``, a layout hash ``variant``, a ``content`` hash shared by its
    duplicates, and a list of ``groups``. A group's ``level`` is its index in that list. ``grams``
    holds the sorted hashes of substrings found on at least ``min_pages`` distinct pages of the
    group, and ``counts`` holds their page counts. ``max_shards`` is the shard count of the largest
    host and affects only the query plan.
    """

    def generate_candidates(shard: pa.Table, groups: pa.Table) -> Columns:
        stream, results = Stream.of(shard, length), []
        substring_ids = assign_substring_ids(stream.hashes, length)
        ngrams = np.zeros_like(stream.grams)
        ngrams[substring_ids] = stream.grams
        for group in iter_groups(groups):
            starts, pages = stream.starts(stream.counted(group))
            unique_ids, counts = _count_distinct_pages(substring_ids[starts], pages)
            is_frequent = counts > group["unreported"]
            results.append(
                (
                    group,
                    group["reported"],
                    ngrams[unique_ids[is_frequent]],
                    counts[is_frequent],
                )
            )
        return _as_columns(results)

    def count_candidates(shard: pa.Table, groups: pa.Table) -> Columns:
        stream, results = Stream.of(shard, length), []
        for group in iter_groups(groups):
            starts, pages = stream.starts(stream.counted(group))
            match_idx, ngram_idx = _find_in_sorted(stream.grams[starts], group["grams"])
            ngram_idx, counts = _count_distinct_pages(ngram_idx, pages[match_idx])
            results.append((group, group["needed"], group["grams"][ngram_idx], counts))
        return _as_columns(results)

    def with_totals(counts: DataFrame) -> DataFrame:
        totals = (
            counts.groupBy("group", "relays", "at_least", "gram")
            .agg(F.expr("sum(count) AS count"))
            .filter("count >= at_least")
            .groupBy("group", "relays")
            .agg(F.expr("sort_array(collect_list(struct(gram, count))) AS found"))
            .withColumn("relay", F.expr("explode(sequence(0, relays - 1))"))
            .selectExpr(
                "group", "relay", "found.gram AS grams", "found.count AS counts"
            )
        )
        return group_metadata.join(
            totals.hint("shuffle_hash"), ["group", "relay"], "left"
        )

    group_metadata = _build_group_metadata(shards, min_pages, max_shards)
    candidates = with_totals(
        map_cogroups(
            shards, group_metadata, SHARD_KEYS, generate_candidates, _COUNTS_SCHEMA
        )
    )
    return with_totals(
        map_cogroups(shards, candidates, SHARD_KEYS, count_candidates, _COUNTS_SCHEMA)
    )


def iter_groups(groups: pa.Table) -> Iterator[dict]:
    """Yield each row of a shard's ``groups`` as a dict, converting lists to NumPy arrays."""
    for row in range(len(groups)):
        yield {
            name: (
                arrays.from_lists(column[row : row + 1])[0]
                if pa.types.is_list(column.type)
                else column[row].as_py()
            )
            for name, column in zip(groups.column_names, groups.columns)
        }


def _build_group_metadata(
    shards: DataFrame, min_pages: Column, max_shards: int
) -> DataFrame:
    """Return the deduplicated pages (``counted``) and thresholds for each shard and group.

    A shard prunes substrings found on at most ``unreported`` of its pages, so a substring on
    ``min_pages`` pages overall has a first-pass total of at least ``reported``.
    """

    def select_page_columns(shard: pa.Table) -> Columns:
        return {
            name: shard[name] for name in (*SHARD_KEYS, "content", "variant", "groups")
        }

    # A plain select would be pushed below the shuffle shared by all passes, re-parsing the pages.
    schema = "host string, shard long, content long, variant long, groups array<long>"
    members = map_groups(shards, SHARD_KEYS, select_page_columns, schema).selectExpr(
        "*", "posexplode(groups) AS (level, group)"
    )
    shard_groups = (
        members.groupBy("host", "level", "group", "content")
        .agg(
            F.expr("min(struct(variant, shard)) AS chosen"),
            F.expr("collect_set(shard) AS homes"),
        )
        .selectExpr("*", "explode(homes) AS shard")
        .groupBy(*SHARD_KEYS, "level", "group")
        .agg(
            F.expr(
                "collect_list(if(shard = chosen.shard, chosen.variant, NULL)) AS counted"
            )
        )
        .withColumn("size", F.size("counted"))
    )
    if max_shards <= RELAY_SHARDS:
        group_metadata = _with_thresholds(
            shard_groups.withColumn("shards", F.lit(1)), min_pages
        )
    else:
        # Pre-aggregate by size: even a huge group has at most a few hundred distinct shard sizes.
        salted = shard_groups.withColumn("salt", F.expr(f"shard DIV {RELAY_SHARDS}"))
        by_size = salted.groupBy("level", "group", "size").agg(
            F.expr("count(*) AS shards"), F.expr("collect_set(salt) AS salt")
        )
        thresholds = (
            _with_thresholds(by_size, min_pages)
            .drop("level")
            .withColumn("salt", F.explode("salt"))
        )
        group_metadata = salted.join(thresholds, ["group", "size", "salt"], "left")
    return group_metadata.withColumn("relay", F.expr("pmod(xxhash64(shard), relays)"))


def _with_thresholds(shard_sizes: DataFrame, min_pages: Column) -> DataFrame:
    """Add group totals and thresholds to rows that each count ``shards`` of a given ``size``."""
    group_window = Window.partitionBy("group")
    pruning_fraction = f"if(size = pages, 1, {LOCAL_PRUNING_FRACTION} * size / pages)"
    return (
        shard_sizes.withColumn("pages", F.expr("sum(size * shards)").over(group_window))
        .withColumn("relays", F.ceil(F.sum("shards").over(group_window) / RELAY_SHARDS))
        .withColumn("needed", min_pages)
        .withColumn(
            "unreported", F.expr(f"bigint(floor((needed - 1) * {pruning_fraction}))")
        )
        .withColumn(
            "reported",
            F.col("needed") - F.expr("sum(unreported * shards)").over(group_window),
        )
    )


def _find_in_sorted(
    values: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``values`` in ``sorted_keys`` and return the indices of the matches in each array."""
    # Prefilter on the low 16 bits, which rejects most values more cheaply than a binary search.
    prefilter = np.zeros(1 << 16, bool)
    prefilter[sorted_keys & 0xFFFF] = True
    value_idx = np.flatnonzero(prefilter.take(values & 0xFFFF))
    key_idx = np.searchsorted(sorted_keys, values[value_idx])
    is_match = sorted_keys.take(key_idx, mode="clip") == values[value_idx]
    return value_idx[is_match], key_idx[is_match]


def _count_distinct_pages(
    ids: np.ndarray, pages: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique ``ids`` and the number of distinct pages containing each."""
    pairs, _ = arrays.value_counts(ids << 32 | pages)
    return arrays.value_counts(pairs >> 32)


def _as_columns(results: list[tuple]) -> Columns:
    groups, thresholds, ngrams, counts = zip(*results)
    sizes = list(map(len, ngrams))
    return {
        "group": np.repeat([group["group"] for group in groups], sizes),
        "relays": np.repeat([group["relays"] for group in groups], sizes),
        "at_least": np.repeat(thresholds, sizes),
        "gram": np.concatenate(ngrams),
        "count": np.concatenate(counts),
    }
