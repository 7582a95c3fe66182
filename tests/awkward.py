"""A small synthetic dataset that covers the edge cases of every job.

Timestamps come from a coarse grid with one microsecond of jitter, so ties and exact boundaries
(1, 5, 10 and 30 minutes; midnight; 7, 8 and 90 days) are common. One hot user and one hot post
account for a third of the rows, ids include the int64 minimum and maximum, and nulls are frequent.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import write_tables

MICROSECOND = timedelta(microseconds=1)
BUSY_USER, BUSY_POST = 7, 3
USERS = [-(2**63), -5, 0, 2**63 - 1, *range(10, 40)]
POSTS = [-1, 0, 2**63 - 1, *range(100, 114)]
ACTIONS = (
    ["view"] * 12 + ["like"] * 6 + ["share", "VIEW", " like", "", "ｌｉｋｅ", None]
)
OPERATING_SYSTEMS = ["android", "ios", "web", "web ", "", "all", "unknown", None]
MINUTES = [0, 1, 5, 10, 15, 30, 35, 60, 65, 150, 660, 665, 1405, 1410, 1430, 1435, 1439]
DAYS = [
    *(
        date(2024, 1, day)
        for day in (2, 3, 9, 10, 16, 17, 22, 23, 24, 26, 28, 29, 30, 31)
    ),
    *(date(2024, 1, day) for day in (22, 23, 29, 30)),
    *(date(2023, 12, day) for day in (5, 19, 24, 31)),
    date(2023, 11, 1),
    date(2023, 11, 2),
    date(2024, 1, 1),
]
# Clocks reset to the Unix epoch, and New York's daylight saving time transitions.
EDGE_CASE_DAYS = [
    date(1969, 12, 31),
    date(1970, 1, 1),
    date(2023, 11, 5),
    date(2024, 3, 10),
]
DELAYS = [
    timedelta(hours=hours) for hours in (0, 0, 0, 0, 0, 0, 1, 24, 35, 192, -192, 480)
]


def write_edge_case_tables(directory: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    feed = _add_duplicates(rng, _generate_feed(rng))
    messages = _add_duplicates(rng, _generate_messages(rng))
    return write_tables(
        directory,
        feed_actions=feed,
        message_actions=messages,
        feed_export=_generate_feed_export(rng, feed),
        message_export=_generate_message_export(rng, messages),
        user_profiles=_generate_profiles(rng),
        feed_posts=_generate_posts(rng),
        report_runs=_generate_runs(rng),
    )


def _random_time(rng: random.Random, days: list[date] = DAYS) -> datetime:
    midnight = datetime.combine(rng.choice(days), datetime.min.time())
    return (
        midnight
        + timedelta(minutes=rng.choice(MINUTES))
        + MICROSECOND * rng.choice([0, 0, 0, 1, -1])
    )


def _random_event_and_load_times(
    rng: random.Random, user: int | None
) -> tuple[datetime | None, datetime]:
    time = _random_time(
        rng, EDGE_CASE_DAYS if user in (-5, 10, 11) and rng.random() < 0.3 else DAYS
    )
    loaded_at = time + rng.choice(DELAYS) + MICROSECOND * rng.choice([0, 0, 1, -1])
    return (None if rng.random() < 0.02 else time), loaded_at


def _random_skewed_id(
    rng: random.Random, hot_id: int, other_ids: list[int]
) -> int | None:
    return rng.choices([hot_id, rng.choice(other_ids), None], [33, 64, 3])[0]


def _generate_feed(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(3000):
        user = _random_skewed_id(rng, BUSY_USER, USERS)
        post = _random_skewed_id(rng, BUSY_POST, POSTS)
        time, loaded_at = _random_event_and_load_times(rng, user)
        rows.append(
            (
                user,
                post,
                rng.choice(ACTIONS),
                time,
                rng.choice(OPERATING_SYSTEMS),
                loaded_at,
            )
        )
    for user in range(200, 260):
        returned_at = _random_time(rng)
        for time in (returned_at - timedelta(days=rng.randint(80, 92)), returned_at):
            rows.append(
                (user, BUSY_POST, "view", time, "ios", time + rng.choice(DELAYS))
            )
    for user, num_actions, interval_seconds in (
        (300, 20, 3),
        (301, 19, 1),
        (302, 45, 2),
        (303, 30, 60 / 19),
    ):
        for n in range(num_actions):
            time = datetime(2024, 1, 28, 23, 59, 31) + timedelta(
                seconds=n * interval_seconds
            )
            rows.append(
                (user, rng.choice(POSTS), rng.choice(ACTIONS), time, "web", time)
            )
    null_user_time = datetime(2024, 1, 25, 12)
    return [*rows, (None, 100, "view", null_user_time, "web", null_user_time)]


def _generate_messages(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(700):
        user = _random_skewed_id(rng, BUSY_USER, USERS)
        receiver = _random_skewed_id(rng, BUSY_USER, USERS)
        time, loaded_at = _random_event_and_load_times(rng, user)
        rows.append((user, time, receiver, rng.choice(OPERATING_SYSTEMS), loaded_at))
    time = datetime(2023, 10, 20)
    for user in range(400, 430):
        rows.append((user, time, user + 1, "ios", time))
        if user % 11:
            rows.append((user, time, user - 1, "ios", time))
        time += rng.choice([MICROSECOND, timedelta(hours=2), timedelta(hours=168)])
        time += MICROSECOND * (user % 9 == 0)
    message_only_time = datetime(2024, 1, 27, 12)
    return [*rows, (500, message_only_time, 501, "web", message_only_time)]


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    duplicates = rng.sample(rows, len(rows) // 20)
    redelivered = [
        (*row[:-1], row[-1] + timedelta(days=1)) for row in rng.sample(rows, 60)
    ]
    all_rows = rows + duplicates + redelivered
    rng.shuffle(all_rows)
    return all_rows


def _to_export_rows(rng: random.Random, lines: list[str | None]) -> list[tuple]:
    return [
        (n, rng.choice(["a.log", "A.log", "b c.log"]), line)
        for n, line in enumerate(lines)
    ]


def _generate_feed_export(rng: random.Random, feed: list[tuple]) -> list[tuple]:
    lines = []
    for user, post, action, time, *_ in rng.choices(feed[:300], k=400):
        record = {
            "user_id": rng.choice([user, user, user, str(user), 1.5]),
            "post_id": rng.choice([post, post, 999]),
            "action": action,
            "time": str(time),
        }
        line = json.dumps(record, ensure_ascii=rng.random() < 0.5)
        variants = [line, line[:-3], f"[{line}]", line * 2, None]
        lines += rng.choices(variants, [20, 1, 1, 1, 1])
    return _to_export_rows(rng, [*lines, '{"time": "2022-02-22 22:22:22"}'])


def _generate_message_export(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    lines = ["user_id\ttime\treceiver_id", "user_id\ttime\treceiver_id\r", "", None]
    for row in rng.sample(messages, 200):
        fields = ["\\N" if value is None else str(value) for value in row[:3]]
        lines.append(
            "\t".join(fields) + rng.choice(["", "", "", "\r", "\r\r", "\t", "\n"])
        )
    return _to_export_rows(rng, lines)


def _generate_profiles(rng: random.Random) -> list[tuple]:
    countries = ["Peru", "PERU", "Türkiye", "Fiji", "", "unknown", "all", None]
    sources = ["organic", "ads", "Ads", "", None]
    user_ids = [BUSY_USER] * 15 + USERS[:-5] + [200, 201, 9999]
    return [
        (
            version,
            rng.choice(user_ids),
            _random_time(rng),
            rng.choice(countries),
            rng.choice(sources),
        )
        for version in rng.sample(range(-50, 1000), 300)
    ]


def _generate_posts(rng: random.Random) -> list[tuple]:
    topics = ["news", "News", "sport", "unknown", "", None]
    titles = ['A "quoted"\ntitle', "", None]
    rows = [
        (post, _random_time(rng), rng.choice(topics), rng.choice(titles))
        for post in POSTS[:-3]
    ]
    return [
        *rows,
        (BUSY_POST, datetime(2023, 12, 24, 0, 30), "news", "x"),
        (112, None, "x", "x"),
    ]


def _generate_runs(rng: random.Random) -> list[tuple]:
    rows = []
    for day in sorted({*DAYS, date(2024, 1, 25), date(2024, 1, 27), date(2023, 6, 1)}):
        run_date = day + timedelta(days=1)
        scheduled_at = datetime.combine(run_date, datetime.min.time()) + timedelta(
            hours=11
        )
        for report in ("feed", "app", "App"):
            for attempt in range(1, rng.randint(1, 4) + 1):
                delay = timedelta(minutes=rng.choice([0, 0, 5, 1440, -1440, 4 * 1440]))
                rows.append(
                    (len(rows), report, run_date, attempt, scheduled_at + delay)
                )
    return rows
