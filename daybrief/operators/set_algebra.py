"""Audience segmentation by activity date and frequency, computed on daily user bitmaps.

An audience is an expression like ``ActiveUsers(*last_month, min_days=8) - ActiveUsers(*last_week)``.
Any number of audiences are evaluated together, 64 users per bitmap word, with one scan of the dates
they reference and one shuffle by word. Each word has one row per date regardless of event volume,
so there are no hot keys.

All functions take bitmaps from ``user_sets.build_daily_bitmaps``, which may be split into any
number of overlapping partial bitmaps.
"""

import operator
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybrief.functions.dates import in_dates
from daybrief.operators.user_sets import explode_set_bits, merge_bitmaps

# SQL for each service's daily active user bitmap; None means either service.
_BITMAP_SQL_BY_SERVICE = {None: "feed | message", "feed": "feed", "message": "message"}


class Audience(ABC):
    """A set of users. ``&``, ``|`` and ``-`` give intersection, union and difference."""

    @abstractmethod
    def spans(self) -> set[tuple[date, date]]:
        """Return the date ranges this audience depends on."""

    @abstractmethod
    def bits(self) -> Column:
        """Return an aggregate that reduces one word's daily rows to a membership bitmap."""

    def __and__(self, other: "Audience") -> "Audience":
        return _SetOperation(self, other, lambda left, right: left.bitwiseAND(right))

    def __or__(self, other: "Audience") -> "Audience":
        return _SetOperation(self, other, lambda left, right: left.bitwiseOR(right))

    def __sub__(self, other: "Audience") -> "Audience":
        return _SetOperation(
            self, other, lambda left, right: left.bitwiseAND(F.bitwise_not(right))
        )


@dataclass(frozen=True)
class ActiveUsers(Audience):
    """Users active on at least ``min_days`` dates between ``first`` and ``last``, inclusive.

    If ``service`` is ``feed`` or ``message``, only activity in that log counts.
    """

    first: date
    last: date
    service: str | None = None
    min_days: int = 1

    def __post_init__(self) -> None:
        if self.service not in _BITMAP_SQL_BY_SERVICE:
            raise ValueError(
                f"service must be feed, message or None, not {self.service!r}"
            )
        if not 1 <= self.min_days <= _count_days_inclusive(self.first, self.last):
            raise ValueError(
                f"min_days must be from 1 to the length of the span: {self}"
            )

    def spans(self) -> set[tuple[date, date]]:
        return {(self.first, self.last)}

    def bits(self) -> Column:
        active_bits = F.when(
            in_dates(self.first, self.last),
            F.expr(_BITMAP_SQL_BY_SERVICE[self.service]),
        ).otherwise(0)
        if self.min_days == 1:
            return F.bit_or(active_bits)
        return _PackedDayCounters(
            active_bits, _count_days_inclusive(self.first, self.last)
        ).at_least(self.min_days)


@dataclass(frozen=True)
class _SetOperation(Audience):
    left: Audience
    right: Audience
    combine: Callable[[Column, Column], Column]

    def spans(self) -> set[tuple[date, date]]:
        return self.left.spans() | self.right.spans()

    def bits(self) -> Column:
        return self.combine(self.left.bits(), self.right.bits())


class _PackedDayCounters:
    """Aggregates that count the rows with each user's bit set, for all 64 users of a word at once.

    Several counters are packed into each long, so a single sum updates all of them. The sum for
    lane k counts bits k, k + width, and so on. Each counter reserves two guard bits: one for
    threshold comparison, and one to keep the highest counter from overflowing into the sign bit.
    """

    def __init__(self, bits: Column, max_days: int):
        self._width = next(
            width for width in (8, 16, 32) if max_days < 1 << (width - 2)
        )
        self._places = range(0, 64, self._width)
        self._ones = sum(1 << offset for offset in self._places)
        self._lanes = [
            F.sum(F.shiftrightunsigned(bits, lane).bitwiseAND(self._ones))
            for lane in range(self._width)
        ]

    def at_least(self, min_days: int) -> Column:
        """Return a bitmap of the users active on at least ``min_days`` days.

        A bias is added so that only counters that meet the threshold carry into the guard bit.
        """
        guard_bit = self._width - 2
        bias = ((1 << guard_bit) - min_days) * self._ones
        carry_bits = (
            F.shiftleft(
                F.shiftright(counters + bias, guard_bit).bitwiseAND(self._ones), lane
            )
            for lane, counters in enumerate(self._lanes)
        )
        return reduce(lambda acc, lane_bits: acc.bitwiseOR(lane_bits), carry_bits)

    def each(self) -> Column:
        """Return an array of all 64 counts, in no particular order."""
        mask = (1 << self._width) - 1
        counts = (
            F.shiftright(lane, offset)
            for lane in self._lanes
            for offset in self._places
        )
        return F.array(*(count.bitwiseAND(mask) for count in counts))


def members(sets: DataFrame, audiences: Mapping[str, Audience]) -> DataFrame:
    """Return one row per ``audience`` name and member ``user_id``."""
    bitmaps = _evaluate_audiences(sets, audiences)
    audience_structs = (
        F.struct(F.lit(name).alias("audience"), bitmaps[column].alias("bits"))
        for name, column in zip(audiences, bitmaps.columns[1:])
    )
    non_empty = bitmaps.select("word", F.inline(F.array(*audience_structs))).filter(
        "bits <> 0"
    )
    return explode_set_bits(non_empty, "bits").selectExpr(
        "audience", "shiftleft(word, 6) | bit AS user_id"
    )


def count_audience_overlaps(
    sets: DataFrame, audiences: Mapping[str, Audience]
) -> DataFrame:
    """Count the ``users`` in each ``audience`` and those ``shared`` with each ``other`` audience.

    Each audience is also paired with itself. Empty audiences have a count of 0.
    """
    bitmaps = _evaluate_audiences(sets, audiences)
    columns = dict(zip(audiences, bitmaps.columns[1:]))

    def count_intersection(*names: str) -> Column:
        bits = " & ".join(sorted({columns[name] for name in names}))
        return F.expr(f"coalesce(sum(bit_count({bits})), 0)")

    overlap_structs = (
        F.struct(
            F.lit(name).alias("audience"),
            F.lit(other).alias("other"),
            count_intersection(name).alias("users"),
            count_intersection(name, other).alias("shared"),
        )
        for name in audiences
        for other in audiences
    )
    return bitmaps.agg(F.array(*overlap_structs).alias("rows")).select(F.inline("rows"))


def compute_activity_frequency(
    sets: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count ``users`` by number of ``active_days``, with a cumulative ``users_at_least`` count."""
    counters = _PackedDayCounters(
        F.expr(_BITMAP_SQL_BY_SERVICE[None]),
        _count_days_inclusive(start_date, end_date),
    )
    # After aggregation, this window holds at most one row per day in the date range.
    cumulative_window = Window.partitionBy(F.expr("active_days > 0")).orderBy(
        F.desc("active_days")
    )
    return (
        _merge_bitmaps_in_ranges(sets, [(start_date, end_date)])
        .groupBy("word")
        .agg(counters.each().alias("counts"))
        .selectExpr("explode(counts) AS active_days")
        .filter("active_days > 0")
        .groupBy("active_days")
        .agg(F.expr("count(*) AS users"))
        .withColumn("users_at_least", F.sum("users").over(cumulative_window))
    )


def compute_cohort_retention(
    sets: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count active ``users`` per ``cohort_date`` and ``age``, with the cohort size ``cohort_users``.

    Cohorts are based on the first active date within the range, so over a run's lookback the
    cohorts of the last eight days are that run's new users. Ages (in days) with no active users are
    omitted. A word holds at most 64 cohorts, so the cost is bounded by the number of active
    user-days.
    """
    word_window = Window.partitionBy("word").orderBy("date")
    previously_seen = F.bit_or("bits").over(
        word_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cohort = F.expr("if(firsts <> 0, struct(date AS cohort_date, firsts), NULL)")
    return (
        _merge_bitmaps_in_ranges(sets, [(start_date, end_date)])
        .selectExpr("word", "date", f"{_BITMAP_SQL_BY_SERVICE[None]} AS bits")
        .withColumn("seen", F.coalesce(previously_seen, F.lit(0)))
        .withColumn("firsts", F.expr("bits & ~seen"))
        .select(
            "date", "bits", F.collect_list(cohort).over(word_window).alias("cohorts")
        )
        .select("date", "bits", F.inline("cohorts"))
        .filter("bits & firsts <> 0")
        .groupBy("cohort_date", F.expr("datediff(date, cohort_date) AS age"))
        .agg(F.expr("sum(bit_count(bits & firsts)) AS users"))
        .withColumn(
            "cohort_users", F.max("users").over(Window.partitionBy("cohort_date"))
        )
    )


def _evaluate_audiences(
    sets: DataFrame, audiences: Mapping[str, Audience]
) -> DataFrame:
    """Return ``word`` and one bitmap column per audience, numbered since names can be any text."""
    if not audiences:
        raise ValueError("name at least one audience")
    date_ranges = set().union(*(audience.spans() for audience in audiences.values()))
    bitmap_cols = (
        audience.bits().alias(f"bits_{i}")
        for i, audience in enumerate(audiences.values())
    )
    return (
        _merge_bitmaps_in_ranges(sets, sorted(date_ranges))
        .groupBy("word")
        .agg(*bitmap_cols)
    )


def _merge_bitmaps_in_ranges(
    sets: DataFrame, date_ranges: Iterable[tuple[date, date]]
) -> DataFrame:
    in_any_range = reduce(
        operator.or_, (in_dates(*date_range) for date_range in date_ranges)
    )
    return merge_bitmaps(sets.filter(in_any_range).repartition("word"))


def _count_days_inclusive(start_date: date, end_date: date) -> int:
    return (end_date - start_date).days + 1
