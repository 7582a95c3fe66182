"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Similar sets must share one of their rarest shingles, so those serve as bucket keys (prefix
filtering). Within a bucket, sets are indexed in an R-tree of count vectors, which prunes most
pairs. The remaining candidates are verified against their shingles in the task that generates them.

Large buckets are split into tiles of bounded size. If a bucket holds many near duplicates, they are
first linked to one central member, and sets that are already connected are not compared again.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybrief.llm.arrays import from_rows
from daybrief.llm.corpus import select_id_and_text, filter_by_id_and_hash, text_hash
from daybrief.llm.overlaps import verify_in_batches
from daybrief.llm.rtree import Boxes, RTreeForest
from daybrief.llm.shingles import GROUPS, build_shingle_sets
from daybrief.llm.tasks import Columns, map_groups
from daybrief.operators.components import connected_components
from daybrief.operators.skew import Salting, salted_join
from daybrief.sources.scratch import Scratch, materialize

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80
CROWDED_BUCKET = 64
# Approximate number of indexed sets, and of queries, per tile. Tasks process tiles in batches.
TILE_SETS = 1024
BATCH_ROWS = 8_000
# When sizing tiles and batches, a set counts as one load unit per this many shingles.
SHINGLES_PER_LOAD_UNIT = 500


class SimilarTexts(NamedTuple):
    """A mapping of documents to distinct texts, and the similarity links between those texts.

    ``members`` has each row's ``doc_id``, ``text_hash`` and text ``digest``. ``sets`` maps each
    digest to a ``set_id`` and ``size``. ``links`` has pairs of set ids, ``low`` and ``high``, with
    their ``jaccard`` similarity.
    """

    members: DataFrame
    sets: DataFrame
    links: DataFrame


def find_similar_texts(
    documents: DataFrame,
    percent: int = MIN_JACCARD_PERCENT,
    words: int = SHINGLE_WORDS,
    every_link: bool = True,
) -> SimilarTexts:
    """Find pairs of distinct texts whose shingle sets have a similarity of at least ``percent``.

    A shingle is ``words`` consecutive words, with A-Z lower-cased, compared by 64-bit hash. A
    shorter text forms a single shingle. Null texts and texts with no words have no shingles or
    links.

    If ``every_link`` is false, links between transitively connected texts may be omitted.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    scratch = Scratch(documents.sparkSession, "jaccard")
    texts = select_id_and_text(documents, text_hash()).withColumn(
        "digest", F.md5("text")
    )
    members = scratch.save(
        texts.withColumn("bytes", F.octet_length("text") + 32).drop("text")
    )
    text_bytes = members.agg(F.sum("bytes")).first()[0] or 0
    sets = scratch.save(build_shingle_sets(texts, text_bytes, words, percent))
    candidate_sets = sets.filter("size(shared) > 0")
    entries = scratch.save(_build_prefix_index(candidate_sets, percent, scratch))

    verify = partial(
        verify_in_batches, sets=candidate_sets, percent=percent, every_link=every_link
    )
    hub_links = []
    labelled = entries.withColumn("label", F.col("set_id"))
    if not every_link:
        hub_links.append(
            scratch.save(
                verify(_build_hub_batches(entries, percent, scratch), _hub_pairs)
            )
        )
        components = connected_components(hub_links[0], scratch).toDF(
            "set_id", "component"
        )
        labelled = entries.join(components, "set_id", "left")
        labelled = scratch.save(
            labelled.withColumn("label", F.coalesce("component", "set_id"))
        )
    tiles = _build_tile_batches(labelled, sets, percent, scratch)
    links = verify(tiles, partial(_rtree_candidate_pairs, percent=percent))
    links = scratch.save(links.union(*hub_links) if hub_links else links)
    return SimilarTexts(
        members.drop("bytes"), sets.select("digest", "set_id", "size"), links
    )


def find_similar_pairs(
    documents: DataFrame, percent: int = MIN_JACCARD_PERCENT, words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return similar document pairs: ``doc_id``, a larger ``other_id``, ``jaccard``, ``is_copy``.

    Each distinct text is represented by its smallest id. Every link from ``find_similar_texts``
    becomes a pair of representatives, and each exact duplicate is paired only with its
    representative, with ``is_copy`` set. Null ids and texts with no words are excluded, duplicate
    rows count once, and empty input gives an empty result.
    """
    valid_documents = documents.filter(F.col("doc_id").isNotNull())
    members, sets, links = find_similar_texts(valid_documents, percent, words)
    min_ids = members.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    texts = materialize(
        min_ids.join(sets.filter("size > 0"), "digest"), "representatives"
    )
    for side in ("low", "high"):
        id_lookup = texts.selectExpr(f"set_id AS {side}", f"first_id AS {side}_id")
        links = salted_join(links, id_lookup, side)
    duplicates = salted_join(members.distinct(), texts, "digest").filter(
        "doc_id > first_id"
    )
    return links.selectExpr(
        "least(low_id, high_id) AS doc_id",
        "greatest(low_id, high_id) AS other_id",
        "jaccard",
        "false AS is_copy",
    ).union(duplicates.selectExpr("first_id", "doc_id", "1D", "true"))


def group_near_duplicates(
    documents: DataFrame, percent: int = MIN_JACCARD_PERCENT, words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``text_hash`` for each row.

    ``component_id`` is the smallest id in the row's connected component of ``find_similar_texts``
    links, including the row itself and its exact duplicates. A text with no words keeps its own id.
    Texts are never truncated, and the ``percent`` threshold is inclusive. Duplicate rows are
    preserved, ``component_id`` is null only if every id in the component is null, and empty input
    gives an empty result.
    """
    members, sets, links = find_similar_texts(
        documents, percent, words, every_link=False
    )
    scratch = Scratch(documents.sparkSession, "duplicates")
    components = connected_components(links, scratch).toDF("set_id", "component")
    texts = scratch.save(
        members.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"))
        .join(sets, "digest")
        .join(components, "set_id", "left")
        .selectExpr(
            "digest", "size", "first_id", "coalesce(component, set_id) AS component"
        )
    )
    min_ids = texts.groupBy("component").agg(F.min("first_id").alias("name"))
    return salted_join(
        members, salted_join(texts, min_ids, "component"), "digest"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(size = 0, doc_id, name) AS component_id",
        "text_hash",
    )


def keep_one_per_group(
    documents: DataFrame, percent: int = MIN_JACCARD_PERCENT, words: int = SHINGLE_WORDS
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate group.

    All columns are preserved. If that row occurs more than once, only one occurrence is kept.
    """
    duplicate_keys = materialize(
        group_near_duplicates(documents, percent, words)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.expr("bool_or(doc_id <=> component_id) AS leads"),
            F.count("*").alias("rows"),
        )
        .filter("NOT leads OR rows > 1"),
        "surplus",
    )
    repeated = filter_by_id_and_hash(documents, duplicate_keys.filter("leads"), "semi")
    return filter_by_id_and_hash(documents, duplicate_keys, "anti").union(
        repeated.dropDuplicates(["doc_id", "text"])
    )


def _build_prefix_index(
    candidate_sets: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """Index each set by its prefix: its rarest shingles, one of which any similar set must share.

    ``reach`` is the maximum overlap with a set whose first common shingle is ``token``. Buckets
    with identical members are deduplicated, and a bucket is dropped if no member could be the
    smaller set of a similar pair. ``centre`` is the member with the highest ``reach / size``.
    """
    prefix_sql = (
        f"slice(shared, 1, int(size(shared) - (size * {percent} + 99) DIV 100 + 1))"
    )
    postings = candidate_sets.selectExpr(
        "set_id",
        "size",
        "size(shared) AS shared_size",
        f"posexplode({prefix_sql}) AS (place, token)",
    ).selectExpr("token", "set_id", "size", "bigint(shared_size - place) AS reach")
    buckets = scratch.save(
        postings.groupBy("token")
        .agg(
            F.expr("count(*) AS members"),
            F.expr("bit_xor(xxhash64(set_id)) AS membership"),
            F.expr("sum(reach) AS total_reach"),
            F.expr("max(struct(reach / size, set_id, size, reach)) AS centre"),
        )
        .filter(
            f"members > 1 AND centre.reach * {100 + percent} >= centre.size * {2 * percent}"
        )
        .groupBy("members", "membership")
        .agg(F.expr("max(struct(total_reach, token, centre)) AS first"))
        .select("first.token", "members", "first.centre")
    )
    return Salting.from_counts(buckets, "token", "members").join(postings, buckets)


def _build_hub_batches(entries: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Assign each member of a large bucket to a ``batch`` with its ``hub``, the bucket's centre.

    A hub's members are salted into groups of bounded size, and the hub is replicated to each group.
    """
    spokes = scratch.save(
        entries.filter(f"members > {CROWDED_BUCKET} AND set_id <> centre.set_id")
        .filter(
            f"least(reach, centre.reach) * {100 + percent} >= (size + centre.size) * {percent}"
        )
        .selectExpr("set_id", "centre.set_id AS hub", "size")
        .distinct()
    )
    hubs = scratch.save(
        spokes.groupBy("hub").agg(F.expr("count(*) AS sets"), _total_load())
    )
    n_batches = _batch_count(hubs, "load")
    salt_sql = f"pmod(xxhash64(set_id), ceil(load / {TILE_SETS}))"
    return (
        Salting.from_counts(hubs, "hub", "sets")
        .join(spokes, hubs)
        .withColumn("batch", F.expr(f"pmod(xxhash64(hub, {salt_sql}), {n_batches})"))
        .selectExpr("batch", "hub", "explode(array(set_id, hub)) AS set_id")
    )


def _hub_pairs(batch: pa.Table) -> np.ndarray:
    pairs = np.array([batch["hub"], batch["set_id"]])
    return pairs[:, pairs[0] != pairs[1]]


def _build_tile_batches(
    entries: DataFrame, sets: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """Assign sets to a ``tree`` and ``batch``, keeping those in at least one R-tree candidate pair.

    Each bucket is split into a grid of tiles. Every member is indexed in one column of tiles and
    queries one row. Members with the most common label skip querying, since the other members'
    queries find them. Small buckets are batched by their first member, which tends to co-locate
    buckets that contain the same sets.
    """
    grids = scratch.save(
        entries.groupBy("token", "label")
        .agg(F.expr("count(*) AS sets"), _total_load())
        .groupBy("token")
        .agg(
            F.expr("sum(sets) AS sets"),
            F.expr("sum(load) AS load"),
            F.expr("min(label) AS first_label"),
            F.expr("max(struct(load, label)) AS commonest"),
        )
        .filter("commonest.load < load")
        .selectExpr(
            "* EXCEPT (commonest)",
            "commonest.label AS common_label",
            f"ceil((load - commonest.load) / {TILE_SETS}) AS height",
            f"ceil(load / {TILE_SETS}) AS width",
        )
    )
    n_batches = _batch_count(grids, "load * height")
    batch_key = f"if(sets > {CROWDED_BUCKET}, token, first_label)"
    column_tiles = "sequence(own_column, height * width - 1, width)"
    row_tiles = "if(own_row IS NULL, array(), sequence(own_row * width, (own_row + 1) * width - 1))"
    tiles = (
        Salting.from_counts(grids, "token", "sets")
        .join(entries, grids)
        .join(sets.select("set_id", "point").filter("size(point) > 0"), "set_id")
        .selectExpr(
            "*",
            "pmod(xxhash64(set_id), width) AS own_column",
            "if(label = common_label, NULL, pmod(xxhash64(set_id), height)) AS own_row",
        )
        .selectExpr("*", f"explode(array_union({column_tiles}, {row_tiles})) AS tile")
        .selectExpr(
            f"pmod(xxhash64({batch_key}, tile), {n_batches}) AS batch",
            "xxhash64(token, tile) AS tree",
            "set_id",
            "point",
            "size",
            "reach",
            f"if(label = common_label, {np.iinfo(np.int64).max}, label) AS rank",
            "tile % width = own_column AS is_indexed",
            "tile DIV width <=> own_row AS is_query",
        )
    )

    def filter_paired_rows(batch: pa.Table) -> Columns:
        is_paired = np.zeros(len(batch), bool)
        for rows in _iter_rtree_candidates(batch, percent):
            is_paired[rows] = True
        return dict(zip(batch.column_names, batch.filter(is_paired).columns))

    schema = tiles.schema.toNullable().toDDL()
    return scratch.save(map_groups(tiles, ["batch"], filter_paired_rows, schema))


def _iter_rtree_candidates(batch: pa.Table, percent: int) -> Iterator[np.ndarray]:
    """Yield chunks of row index pairs in the batch that pass their tile's R-tree filter."""
    counts = from_rows(batch["point"], GROUPS)
    box_fields = {
        name: batch[name].to_numpy() for name in Boxes._fields if name != "counts"
    }
    boxes = Boxes(counts=counts.astype(np.min_scalar_type(counts.max())), **box_fields)
    indexed, queries = (
        np.flatnonzero(batch[flag]) for flag in ("is_indexed", "is_query")
    )
    if len(indexed):
        for query, point in RTreeForest(boxes.take(indexed)).search(
            boxes.take(queries), percent
        ):
            yield np.array([queries[query], indexed[point]])


def _rtree_candidate_pairs(batch: pa.Table, percent: int) -> np.ndarray:
    return np.sort(
        batch["set_id"].to_numpy()[
            np.hstack(list(_iter_rtree_candidates(batch, percent)))
        ],
        axis=0,
    )


def _total_load() -> Column:
    """Return an aggregate expression that counts sets, weighted by their size in load units."""
    return F.expr(f"sum(ceil(size / {SHINGLES_PER_LOAD_UNIT})) AS load")


def _batch_count(groups: DataFrame, load_sql: str) -> int:
    return (groups.selectExpr(f"sum({load_sql})").first()[0] or 0) // BATCH_ROWS + 1
