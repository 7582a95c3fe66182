"""Streaming content metrics: trending posts and view-to-like conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.functions.clock import HOUR, MINUTE, floor_to, from_micros, to_micros
from daybrief.operators.activity import filter_valid_activity
from daybrief.operators.portions import repartition_and_aggregate, repartition_by_size
from daybrief.operators.ranking import top_n_per_group
from daybrief.operators.skew import Salting, broadcast_if_small
from daybrief.operators.user_sets import (
    BIT_MASK_SQL,
    WORD_INDEX_SQL,
    require_integer_ids,
)
from daybrief.sources.scratch import cached
from daybrief.sources.sinks import SnapshotTable, create_empty_df
from daybrief.streaming.runtime import (
    LiveTable,
    MergeSpec,
    MergeOnReadTable,
    start_foreach_batch,
)
from daybrief.streaming.source import filter_on_time_rows

TRENDING_TOP_N = 5
TRENDING_WINDOW = HOUR
TRENDING_SLIDE = 15 * MINUTE
CONVERSION_WINDOW = 10 * MINUTE

_CONVERSION_SCHEMA = (
    "hour_start timestamp_ntz, views bigint, converted bigint, conversion double"
)
_CONVERSION_KEYS = ["user_id", "post_id", "slot"]
_VIEWER_BITMAP_KEYS = ["post_id", "word", "slot", "date"]
# Maximum gap between the start times of two 15-minute buckets in the same window.
_TRENDING_OVERLAP = TRENDING_WINDOW - TRENDING_SLIDE
_WINDOWS_PER_BUCKET = TRENDING_WINDOW // TRENDING_SLIDE


def start_trending_posts_stream(
    feed: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Start a stream that ranks posts by distinct viewers per sliding hour, using on-time rows.

    The job has no state store. A journal holds an exact viewer bitmap per post and 15-minute
    bucket, so a view takes one bit regardless of duplicates or overlapping windows.
    Each batch appends the new bits and recounts only the affected posts and windows.

    Viewer counts never decrease, so a window's new top posts must come from its previous top posts
    or the recounted posts. Each batch therefore stores only the top N recounted posts.
    """
    require_integer_ids(feed)
    spark = feed.sparkSession
    journal = MergeOnReadTable(spark, f"{folder}/journal", _VIEWERS_MERGE)
    table = MergeOnReadTable(spark, folder, _TRENDING_MERGE)
    views = _select_post_actions(feed, m.IS_VIEW).select(
        "post_id",
        F.expr(f"{WORD_INDEX_SQL} AS word"),
        floor_to("at", TRENDING_SLIDE).alias("slot"),
        F.expr(f"{BIT_MASK_SQL} AS bits"),
        "date",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(_merge_viewer_bitmaps(batch)) as incoming:
            existing = _read_adjacent_buckets(
                incoming,
                journal,
                batch_id,
                ["post_id"],
                _TRENDING_OVERLAP,
                TRENDING_SLIDE,
            )
            with cached(existing), cached(
                _find_new_viewers(incoming, existing) if batch_id else incoming
            ) as new_viewers:
                # Write the top posts first, while no journal partition can be partially rewritten.
                table.add(
                    _rank_top_posts(_recount_affected_windows(new_viewers, existing)),
                    batch_id,
                )
                journal.add(new_viewers, batch_id)

    return LiveTable(
        start_foreach_batch(views, "append", process_batch, folder, every), table.read
    )


def read_trending_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current output of the trending posts job that writes to ``folder``."""
    return MergeOnReadTable(spark, folder, _TRENDING_MERGE).read()


def start_view_conversion_stream(
    feed: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Start a stream of hourly counts of distinct on-time views and those liked within ten minutes.

    A stream-stream join would pair every view with every like for a hot (user, post) key. Instead,
    views and likes go to a journal partitioned by date and sorted by ten-minute bucket, and each
    batch reads only its own and adjacent buckets. Hourly totals are updated by a delta: the counts
    for those buckets with the batch minus the counts without it.
    """
    spark = feed.sparkSession
    journal = MergeOnReadTable(spark, f"{folder}/journal", _JOURNAL_MERGE)
    hourly_table = SnapshotTable(spark, f"{folder}/table", _CONVERSION_SCHEMA)
    actions = _select_post_actions(feed, m.IS_VIEW_OR_LIKE).select(
        "user_id",
        "post_id",
        floor_to("at", CONVERSION_WINDOW).alias("slot"),
        "at",
        F.expr(f"{m.IS_LIKE} AS is_like"),
        "date",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as incoming:
            # Write hourly totals first, while the journal is sure to hold only earlier batches.
            if not hourly_table.has(batch_id):
                offset_and_step = CONVERSION_WINDOW, CONVERSION_WINDOW
                existing = _read_adjacent_buckets(
                    incoming,
                    journal,
                    batch_id,
                    ["user_id", "post_id"],
                    *offset_and_step,
                )
                previous = hourly_table.read(hourly_table.latest(before=batch_id))
                hourly_table.write(
                    _update_hourly_conversions(previous, existing, incoming), batch_id
                )
            journal.add(incoming, batch_id)

    return LiveTable(
        start_foreach_batch(actions, "append", process_batch, folder, every),
        hourly_table.current,
    )


def _merge_viewer_bitmaps(viewers: DataFrame, output_col: str = "bits") -> DataFrame:
    return repartition_and_aggregate(
        viewers, _VIEWER_BITMAP_KEYS, F.bit_or("bits").alias(output_col)
    )


def _find_new_viewers(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    return (
        incoming.join(
            _merge_viewer_bitmaps(existing, "known_bits"), _VIEWER_BITMAP_KEYS, "left"
        )
        .selectExpr(*_VIEWER_BITMAP_KEYS, "bits & ~coalesce(known_bits, 0) AS bits")
        .filter("bits <> 0")
    )


def _recount_affected_windows(new_viewers: DataFrame, existing: DataFrame) -> DataFrame:
    """Recount each post's distinct viewers in the windows where it has ``new_viewers``.

    Bitmap words are shuffled before being exploded into windows, with the partition count sized for
    the exploded rows. Hot posts are split by word index; every other post is counted in one task.
    """
    bitmaps = new_viewers.withColumn("is_new", F.lit(True)).unionByName(
        existing.withColumn("is_new", F.lit(False))
    )
    salting = Salting.measure(bitmaps, "post_id")
    skewed, non_skewed = salting.split(bitmaps)
    counts = _count_window_viewers(non_skewed, ["post_id"], salting.rows)
    if salting.hot:
        counts = counts.unionByName(
            _count_window_viewers(skewed, ["post_id", "word"], skewed.count())
        )
    return counts


def _count_window_viewers(
    bitmaps: DataFrame, partition_keys: list[str], row_count: int
) -> DataFrame:
    window_starts = (
        f"explode(sequence(slot - {_TRENDING_OVERLAP}, slot, {TRENDING_SLIDE}))"
    )
    return (
        repartition_by_size(bitmaps, partition_keys, _WINDOWS_PER_BUCKET * row_count)
        .withColumn("start", F.expr(window_starts))
        .groupBy("post_id", "word", "start")
        .agg(F.expr("bit_or(bits) AS bits"), F.expr("bool_or(is_new) AS is_new"))
        .groupBy("post_id", "start")
        .agg(
            F.expr("sum(bit_count(bits)) AS viewers"),
            F.expr("bool_or(is_new) AS is_new"),
        )
        .filter("is_new")
        .select(from_micros("start").alias("window_start"), "post_id", "viewers")
    )


def _rank_top_posts(counts: DataFrame) -> DataFrame:
    order = [F.desc("viewers"), F.asc("post_id")]
    return top_n_per_group(counts, ["window_start"], order, TRENDING_TOP_N).selectExpr(
        "window_start", "place", "post_id", "viewers", "date(window_start) AS date"
    )


def _merge_top_posts(leaders: DataFrame, challengers: DataFrame) -> DataFrame:
    candidates = leaders.unionByName(challengers).groupBy("window_start", "post_id")
    return _rank_top_posts(candidates.agg(F.expr("max(viewers) AS viewers")))


def _get_changed_dates(_stored: DataFrame, changes: DataFrame) -> DataFrame:
    return changes.select("date")


_TRENDING_MERGE = MergeSpec(
    "window_start timestamp_ntz, place int, post_id bigint, viewers bigint, date date",
    "date",
    _get_changed_dates,
    _merge_top_posts,
)
_VIEWERS_MERGE = MergeSpec(
    "post_id bigint, word bigint, slot bigint, bits bigint, date date",
    "date",
    _get_changed_dates,
    lambda stored, changes: stored.unionByName(changes),
    order="slot",
)
_JOURNAL_MERGE = MergeSpec(
    "user_id bigint, post_id bigint, slot bigint, at bigint, is_like boolean, date date",
    "date",
    _get_changed_dates,
    lambda stored, changes: stored.unionByName(changes),
    order="slot",
)


def _select_post_actions(feed: DataFrame, condition: str) -> DataFrame:
    actions = filter_valid_activity(filter_on_time_rows(feed)).filter(
        f"post_id IS NOT NULL AND {condition}"
    )
    return actions.withColumn("at", to_micros())


def _read_adjacent_buckets(
    incoming: DataFrame,
    journal: MergeOnReadTable,
    batch_id: int,
    keys: list[str],
    max_offset: int,
    step: int,
) -> DataFrame:
    """Read earlier batches' journal rows for incoming ``keys`` in buckets within ``max_offset``."""
    if batch_id == 0:
        return create_empty_df(incoming.sparkSession, incoming.schema)
    adjacent_buckets = F.expr(
        f"sequence(slot - {max_offset}, slot + {max_offset}, {step})"
    )
    lookup_keys = incoming.select(
        *keys, F.explode(adjacent_buckets).alias("slot")
    ).distinct()
    bucket_dates = dict(
        lookup_keys.select("slot", F.to_date(from_micros("slot"))).distinct().collect()
    )
    in_buckets = F.expr(
        f"slot IN ({', '.join(f'{bucket}L' for bucket in bucket_dates) or 'NULL'})"
    )
    stored, pending = journal.parts(before=batch_id)
    candidates = stored.unionByName(pending).filter(
        F.col("date").isin(set(bucket_dates.values())) & in_buckets
    )
    return candidates.join(
        broadcast_if_small(lookup_keys), [*keys, "slot"], "left_semi"
    )


def _update_hourly_conversions(
    hourly_totals: DataFrame, existing: DataFrame, incoming: DataFrame
) -> DataFrame:
    return (
        hourly_totals.drop("conversion")
        .unionByName(_count_hourly_conversions(existing.unionByName(incoming), sign=1))
        .unionByName(_count_hourly_conversions(existing, sign=-1))
        .groupBy("hour_start")
        .agg(*m.sum_columns("views", "converted"))
        .withColumn("conversion", m.ratio("converted", "views"))
    )


def _count_hourly_conversions(actions: DataFrame, sign: int) -> DataFrame:
    """Count views and converted views per hour, multiplied by ``sign``.

    Buckets are as wide as the conversion window, so each view only needs checking against two
    likes: the last in its own bucket and the first in the next.
    """
    likes = (
        actions.filter("is_like")
        .selectExpr(
            "user_id",
            "post_id",
            f"stack(2, slot, at, NULL, slot - {CONVERSION_WINDOW}, NULL, at) AS (slot, own, next)",
        )
        .groupBy(_CONVERSION_KEYS)
        .agg(F.expr("max(own) AS last_own"), F.expr("min(next) AS first_next"))
    )
    is_converted = f"last_own >= at OR first_next <= at + {CONVERSION_WINDOW}"
    return (
        actions.filter("NOT is_like")
        .distinct()
        .join(likes, _CONVERSION_KEYS, "left")
        .groupBy(floor_to("slot", HOUR).alias("hour"))
        .agg(F.expr("count(*) AS views"), m.count_where(is_converted, "converted"))
        .withColumn("hour_start", from_micros("hour"))
        .selectExpr(
            "hour_start", f"{sign} * views AS views", f"{sign} * converted AS converted"
        )
    )
