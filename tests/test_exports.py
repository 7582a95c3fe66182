"""Test the parse status and values of raw lines. All lines, valid or corrupt, are synthetic."""

from datetime import datetime

from daybrief.sources.exports import (
    FEED_FIELDS,
    MESSAGE_FIELDS,
    parse_feed_lines,
    parse_message_lines,
)

TIMESTAMP_STR = "2024-01-05 09:30:00"
TIME = datetime(2024, 1, 5, 9, 30)

INVALID_IDS = [
    "",
    " 7",
    "7 ",
    "+7",
    "7.0",
    "1e3",
    "0x1",
    "٧",
    "-",
    "9223372036854775808",
    "guest",
]
VALID_IDS = ["7", "-0", "007", "9223372036854775807", "-9223372036854775808"]
INVALID_TIMESTAMPS = [
    "",
    "2024-01-05",
    "2024-01-05 09:30",
    "2024-01-05T09:30:00",
    "2024-1-5 09:30:00",
    f"{TIMESTAMP_STR}.",
    f"{TIMESTAMP_STR}.1234567",
    f"{TIMESTAMP_STR}Z",
    f" {TIMESTAMP_STR}",
    "2023-02-29 00:00:00",
    "2024-01-05 24:00:00",
    "2024-01-05 23:59:60",
    "0000-01-01 00:00:00",
]
# The last timestamp falls in a daylight saving time gap in the test session's time zone.
VALID_TIMESTAMPS = [
    f"{TIMESTAMP_STR}.5",
    "2024-02-29 23:59:59.999999",
    "1582-10-10 00:00:00",
    "2024-03-10 02:30:00",
]


def make_json_record(members: str = "", time: str = f'"{TIMESTAMP_STR}"') -> str:
    return f'{{{members}{"," if members else ""}"time":{time}}}'


def assert_parse_results(spark, parse_lines, fields, expected: dict) -> None:
    """Assert that each line parses to the typed values or rejection status in ``expected``."""
    rows = [(line_id, "file", line) for line_id, line in enumerate(expected)]
    lines_df = spark.createDataFrame(
        rows, "line_id bigint, file_name string, line string"
    )
    parsed_rows = parse_lines(lines_df).toArrow().to_pylist()
    assert len(parsed_rows) == len(expected)
    for row in parsed_rows:
        expected_result = expected[row["line"]]
        is_rejected = isinstance(expected_result, str)
        expected_row = (
            (expected_result, *[None] * len(fields))
            if is_rejected
            else ("ok", *expected_result)
        )
        assert tuple(row[name] for name in ("status", *fields)) == expected_row, row[
            "line"
        ]


def test_rejects_lines_that_are_not_a_single_json_object(spark):
    valid_line = make_json_record()
    lines = [
        None,
        "",
        "  ",
        "null",
        "7",
        '"text"',
        "[]",
        f"[{valid_line}]",
        valid_line[:-1],
        valid_line + valid_line,
    ]
    lines += [
        f"{valid_line} x",
        f"{valid_line},",
        f"{valid_line},{valid_line}",
        f"{valid_line}]",
        f'{valid_line},"0"]',
        valid_line + "}",
    ]
    lines += [
        valid_line.replace('"', "'"),
        make_json_record('"a":NaN'),
        make_json_record('"user_id":007'),
        "\ufeff" + valid_line,
    ]
    lines += [
        make_json_record('"a":"tab\there"'),
        make_json_record('"a":"\\x"'),
        make_json_record("a:1"),
        valid_line[:-1] + ",}",
    ]
    assert_parse_results(
        spark, parse_feed_lines, FEED_FIELDS, dict.fromkeys(lines, "malformed")
    )


def test_validates_json_ids(spark):
    unquoted_values = [
        "7.0",
        "0.0",
        "1e3",
        "1E0",
        "true",
        "[7]",
        "{}",
        "9223372036854775808",
        "9" * 60,
    ]
    invalid_values = [
        *(f'"{text}"' for text in INVALID_IDS),
        *unquoted_values,
        '"7\\n"',
        '"null"',
    ]
    expected = {
        make_json_record(f'"{name}":{value}'): "bad_id"
        for value in invalid_values
        for name in FEED_FIELDS[:2]
    }
    expected |= {
        make_json_record(f'"user_id":"{text}"'): (int(text), None, None, TIME)
        for text in VALID_IDS
    }
    expected |= {
        make_json_record('"user_id":-9223372036854775808,"post_id":null'): (
            -(2**63),
            None,
            None,
            TIME,
        ),
        make_json_record('"post_id":"\\u0037","USER_ID":"x"'): (None, 7, None, TIME),
        make_json_record('"user_id":"x"', time='"never"'): "bad_id",
    }
    assert_parse_results(spark, parse_feed_lines, FEED_FIELDS, expected)


def test_validates_json_timestamps(spark):
    invalid_values = [
        *(f'"{text}"' for text in INVALID_TIMESTAMPS),
        "null",
        "20240105",
        f'["{TIMESTAMP_STR}"]',
        f'"{TIMESTAMP_STR}\\n"',
    ]
    expected = {
        make_json_record(time=value): "bad_time" for value in invalid_values
    } | {"{}": "bad_time"}
    for text in VALID_TIMESTAMPS:
        expected[make_json_record(time=f'"{text}"')] = (
            None,
            None,
            None,
            datetime.fromisoformat(text),
        )
    assert_parse_results(spark, parse_feed_lines, FEED_FIELDS, expected)


def test_parses_json_actions_whitespace_and_extra_fields(spark):
    actions = {
        '" View"': " View",
        '""': "",
        '"v\\u0069ew\\n"': "view\n",
        '"null"': "null",
    }
    actions |= dict.fromkeys(["7", "true", "null", '["view"]', '{"a":1}'])
    expected = {
        make_json_record(f'"action":{raw}'): (None, None, text, TIME)
        for raw, text in actions.items()
    }
    large_payload = (
        '"debug":{"time":"n/a","user_id":"x","log":"' + "z" * 100_000 + '"},"user_id":1'
    )
    expected[make_json_record(large_payload)] = (1, None, None, TIME)
    expected[f' \t{{ "time" : "{TIMESTAMP_STR}" , "user\\u005fid" : 2 }}\r\n'] = (
        2,
        None,
        None,
        TIME,
    )
    assert_parse_results(spark, parse_feed_lines, FEED_FIELDS, expected)


def test_parses_tab_separated_lines(spark):
    expected = dict.fromkeys(
        [None, "", "\r", f"1\t{TIMESTAMP_STR}", f"1\t{TIMESTAMP_STR}\t2\t", "\t" * 500],
        "malformed",
    )
    expected |= dict.fromkeys(
        ["user_id\ttime\treceiver_id", "user_id\ttime\treceiver_id\r"], "header"
    )
    expected |= {f"{text}\t{TIMESTAMP_STR}\t2": "bad_id" for text in INVALID_IDS}
    expected |= {
        f"1\tnever\t{text}": "bad_id" for text in [*INVALID_IDS, "2\r\r", "2\n", "\\n"]
    }
    expected |= {f"1\t{text}\t2": "bad_time" for text in [*INVALID_TIMESTAMPS, "\\N"]}
    expected |= {
        f"{text}\t{TIMESTAMP_STR}\t\\N\r": (int(text), TIME, None) for text in VALID_IDS
    }
    expected |= {
        f"\\N\t{text}\t2": (None, datetime.fromisoformat(text), 2)
        for text in VALID_TIMESTAMPS
    }
    assert_parse_results(spark, parse_message_lines, MESSAGE_FIELDS, expected)
