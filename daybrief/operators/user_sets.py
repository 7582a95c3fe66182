"""User ID bitmaps and exact distinct user counts over arbitrary date ranges.

A bitmap is a list of 64-bit words: an ID's upper 58 bits are the ``word`` index, and its lower six
are the bit offset. This supports every 64-bit ID, including negative ones. Sequential IDs share
words, and an isolated ID costs a few bytes, compared with 4 KB in Spark's built-in bitmaps. Union
and intersection are ``bit_or`` and ``bit_and``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.functions.dates import days_before, in_dates, on_dates
from daybrief.functions.literals import typed_literal
from daybrief.operators.activity import filter_valid_activity
from daybrief.operators.skew import broadcast_if_small

# Above this overlap factor, date ranges are counted in a single pass instead of individually.
MAX_OVERLAP = 8

USER_COUNT_COLUMNS = ("users_feed", "users_message", "users", "every_day_users")

# SQL expressions for a user ID's word index and its bit mask within that word.
WORD_INDEX_SQL = "shiftright(bigint(user_id), 6)"
BIT_MASK_SQL = "shiftleft(1L, int(user_id & 63))"

_RANGE_INDEX_COLUMNS = ["first_place", "last_place"]


def require_integer_ids(df: DataFrame) -> None:
    """Raise ``ValueError`` unless ``user_id`` is an int or bigint, as bitmap indexing requires."""
    if dict(df.dtypes)["user_id"] not in ("bigint", "int"):
        raise ValueError("sets of users need ids that are whole numbers")


def build_daily_bitmaps(activity_df: DataFrame) -> DataFrame:
    """Build the ``feed`` and ``message`` user bitmaps, with one row per ``word`` and ``date``."""
    require_integer_ids(activity_df)
    return (
        filter_valid_activity(activity_df)
        .groupBy(F.expr(f"{WORD_INDEX_SQL} AS word"), "date")
        .agg(
            F.expr(f"bit_or(if({m.IS_FEED}, {BIT_MASK_SQL}, 0)) AS feed"),
            F.expr(f"bit_or(if({m.IS_MESSAGE}, {BIT_MASK_SQL}, 0)) AS message"),
        )
    )


def merge_bitmaps(sets: DataFrame) -> DataFrame:
    """Merge partial daily bitmaps into one row per word and date."""
    union_exprs = F.expr("bit_or(feed) AS feed"), F.expr("bit_or(message) AS message")
    return sets.groupBy("word", "date").agg(*union_exprs)


def explode_set_bits(words: DataFrame, bits: str) -> DataFrame:
    """Return one row for each ``bit`` that is set in the SQL expression ``bits``."""
    exploded_df = words.withColumn("bit", F.expr("explode(sequence(0, 63))"))
    return exploded_df.filter(f"getbit({bits}, bit) = 1")


def subtract_bitmaps(sets: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Remove users from ``sets`` that are in ``existing_df`` for the same date and log."""
    existing_df = merge_bitmaps(existing_df).toDF(
        "word", "date", "known_feed", "known_message"
    )
    return (
        sets.join(existing_df, ["word", "date"], "left")
        .selectExpr(
            "word",
            "date",
            "feed & ~coalesce(known_feed, 0) AS feed",
            "message & ~coalesce(known_message, 0) AS message",
        )
        .filter("feed | message <> 0")
    )


def with_membership_bitmap(sets: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``listed``, each word's bit mask of the ``user_id`` values in ``users``."""
    masks_df = users.groupBy(F.expr(f"{WORD_INDEX_SQL} AS word")).agg(
        F.expr(f"bit_or({BIT_MASK_SQL}) AS listed")
    )
    return sets.join(broadcast_if_small(masks_df, users), "word", "left").fillna(
        0, ["listed"]
    )


def compute_user_churn(
    sets: DataFrame, first: date, last: date, days_back: Sequence[int]
) -> DataFrame:
    """Break down the change in ``users`` for each ``date`` and ``days_back`` offset.

    ``retained`` users were active on both dates, ``gained`` only on the current date, and ``lost``
    only on the earlier date, whose total is ``users_before``. The row is omitted if neither date
    has activity.
    """
    stack_expr = (
        "stack(2, date, bits, 0L, date + days_back, 0L, bits) AS (date, own, earlier)"
    )
    metric_bitmaps = {
        "users": "own",
        "users_before": "earlier",
        "retained": "own & earlier",
        "gained": "own & ~earlier",
        "lost": "earlier & ~own",
    }
    return (
        sets.filter(in_dates(days_before(first, max(days_back)), last))
        .selectExpr("word", "date", "feed | message AS bits")
        .repartition("word")
        .withColumn("days_back", F.explode(F.lit(list(days_back))))
        .selectExpr("word", "days_back", stack_expr)
        .filter(in_dates(first, last))
        .groupBy("word", "date", "days_back")
        .agg(F.expr("bit_or(own) AS own"), F.expr("bit_or(earlier) AS earlier"))
        .groupBy("date", "days_back")
        .agg(
            *(
                F.expr(f"sum(bit_count({bits})) AS {name}")
                for name, bits in metric_bitmaps.items()
            )
        )
    )


def members(sets: DataFrame, first: date, last: date) -> DataFrame:
    """Return each ``user_id`` in a date range, with per-log and active-every-day flags."""
    range_df = merge_bitmaps(sets.filter(in_dates(first, last)).repartition("word"))
    words_df = range_df.groupBy("word").agg(
        *_build_bitmap_aggregates(str((last - first).days + 1))
    )
    return explode_set_bits(words_df, "users").selectExpr(
        "shiftleft(word, 6) | bit AS user_id",
        "getbit(users_feed, bit) = 1 AS in_feed",
        "getbit(users_message, bit) = 1 AS in_messages",
        "getbit(every_day_users, bit) = 1 AS came_every_day",
    )


def count_users_in_ranges(
    sets: DataFrame, dates: Sequence[date], spans: DataFrame
) -> DataFrame:
    """Add ``USER_COUNT_COLUMNS`` to each row of ``spans``, for ``first_date`` through ``last_date``.

    ``dates`` lists the dates in ``sets`` in ascending order; only those covered by a range are read.
    Counts are 0 for a range that has a null bound, ends before it starts or has no activity.
    """
    date_array = typed_literal([day.isoformat() for day in dates], "array<date>")
    first = F.col("first_date")
    last = F.col("last_date")
    indexed_df = spans.withColumns(
        {
            "first_place": _place(date_array, first),
            "last_place": F.when(last.isNull(), 0).otherwise(
                _place(date_array, last + 1)
            )
            - 1,
        }
    )
    ranges_df = (
        indexed_df.select(_RANGE_INDEX_COLUMNS)
        .filter("first_place <= last_place")
        .distinct()
    )
    starts_df = ranges_df.groupBy("first_place").agg(
        F.expr("max(last_place) AS reach"),
        F.expr("sum(last_place - first_place + 1) AS days"),
    )
    start_rows = starts_df.collect()
    required_dates = {
        day for start, max_end, _ in start_rows for day in dates[start : max_end + 1]
    }
    bitmaps_df = merge_bitmaps(
        sets.filter(on_dates(required_dates)).repartition("word")
    )
    if sum(row.days for row in start_rows) <= MAX_OVERLAP * len(required_dates):
        counts_df = _count_per_range(bitmaps_df, date_array, ranges_df)
    else:
        counts_df = _count_in_single_pass(bitmaps_df, date_array, starts_df)
    has_no_gap = "last_place - first_place = datediff(last_date, first_date)"
    return indexed_df.join(counts_df, _RANGE_INDEX_COLUMNS, "left").select(
        *spans.columns,
        *(F.expr(f"coalesce({name}, 0) AS {name}") for name in USER_COUNT_COLUMNS[:-1]),
        F.expr(f"coalesce(if({has_no_gap}, every_day_users, 0), 0) AS every_day_users"),
    )


def _count_per_range(
    bitmaps_df: DataFrame, date_array: Column, ranges_df: DataFrame
) -> DataFrame:
    """Count users by merging each range's bitmaps. Assumes low overlap to bound the join fan-out."""
    range_dates = F.slice(
        date_array, F.col("first_place") + 1, F.expr("last_place - first_place + 1")
    )
    return (
        bitmaps_df.join(
            F.broadcast(ranges_df.withColumn("date", F.explode(range_dates))), "date"
        )
        .groupBy("word", *_RANGE_INDEX_COLUMNS)
        .agg(*_build_bitmap_aggregates("last_place - first_place + 1"))
        .groupBy(_RANGE_INDEX_COLUMNS)
        .agg(
            *(
                F.expr(f"sum(bit_count({name})) AS {name}")
                for name in USER_COUNT_COLUMNS
            )
        )
    )


def _count_in_single_pass(
    bitmaps_df: DataFrame, date_array: Column, starts_df: DataFrame
) -> DataFrame:
    """Count users for any number of date ranges in one pass over the bitmaps.

    A user is counted on their first active day in a range, i.e. the day whose previous active day
    precedes the range. They were active every day if their streak on the range's last day began on
    or before its start. User-days are therefore aggregated by the earliest range start they count
    towards, and the totals are running sums over a start-date by end-date grid.
    """
    user_window = Window.partitionBy("word", "bit").orderBy("date")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)

    def get_earliest_range_start(bits: str) -> Column:
        is_active = F.expr(f"getbit({bits}, bit) = 1")
        previous_date = F.max(F.when(is_active, F.col("date"))).over(preceding_window)
        return F.when(
            is_active, F.coalesce(previous_date + 1, F.expr("DATE'0001-01-01' - 1"))
        )

    streak_start = F.max(F.expr("if(users < date, date, NULL)")).over(user_window)
    counts_df = (
        explode_set_bits(bitmaps_df, "feed | message")
        .withColumns(
            dict(
                zip(
                    USER_COUNT_COLUMNS,
                    map(
                        get_earliest_range_start, ("feed", "message", "feed | message")
                    ),
                )
            )
        )
        .withColumn("every_day_users", streak_start)
        .unpivot("date", list(USER_COUNT_COLUMNS), "measure", "since")
        .dropna()
        .groupBy("since", "date")
        .agg(
            *(m.count_where(f"measure = '{name}'", name) for name in USER_COUNT_COLUMNS)
        )
        .select(
            *(_place(date_array, F.col(name)) for name in ("since", "date")),
            *USER_COUNT_COLUMNS,
        )
        .toDF(*_RANGE_INDEX_COLUMNS, *USER_COUNT_COLUMNS)
    )
    grid_df = starts_df.selectExpr(
        "first_place",
        "explode(sequence(first_place, reach)) AS last_place",
        "true AS is_cell",
    )
    start_window = Window.partitionBy("last_place").orderBy("first_place")
    end_window = Window.partitionBy("first_place").orderBy("last_place")
    return (
        grid_df.unionByName(counts_df, allowMissingColumns=True)
        .withColumns(
            {name: F.sum(name).over(start_window) for name in USER_COUNT_COLUMNS}
        )
        .filter("is_cell")
        .withColumns(
            {name: F.sum(name).over(end_window) for name in USER_COUNT_COLUMNS[:-1]}
        )
    )


def _build_bitmap_aggregates(days: str) -> list[Column]:
    """Build a bitmap aggregate for each of ``USER_COUNT_COLUMNS`` over a range of length ``days``."""
    return [
        F.expr("bit_or(feed) AS users_feed"),
        F.expr("bit_or(message) AS users_message"),
        F.expr("bit_or(feed | message) AS users"),
        F.expr(f"if(count(*) = {days}, bit_and(feed | message), 0) AS every_day_users"),
    ]


def _place(date_array: Column, day: Column) -> Column:
    """Return the index of the first date on or after ``day``, or the array size if ``day`` is null.

    Counting with a lambda would disable code generation for every filter on the result.
    """
    position = F.array_position(F.sort_array(F.concat(date_array, F.array(day))), day)
    return F.coalesce(position.cast("int") - 1, F.size(date_array))
