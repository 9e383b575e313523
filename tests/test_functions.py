"""Edge case tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starloom.functions import keys, numbers, text, times
from starloom.operators.literals import create_literal_df

SUNDAY_NIGHT_MS = 1541903636796
NEW_YEARS_EVE_MS = 1546214400000
# This wall-clock time does not exist in the session time zone because of the DST transition.
DST_GAP_MS = 1552185000120

CASES = {
    "digits": (
        "string",
        lambda: numbers.parse_digits("x"),
        [
            ("007", 7),
            ("9" * 18, 10**18 - 1),
            ("9" * 19, None),
            ("", None),
            ("7\n", None),
        ]
        + [("-7", None), ("٧", None), (None, None)],
    ),
    "nearest_whole": (
        "double",
        lambda: numbers.nearest_whole("x"),
        [(152.5, 153), (-12.5, -13), (0.49999999999999994, 0), (-0.4, 0), (1e18, None)]
        + [(4503599627370497.0, 4503599627370497), (float("nan"), None), (None, None)],
    ),
    "has_content": (
        "string",
        lambda: text.has_content("x"),
        [
            (None, False),
            ("", False),
            (" \t\r\n\x0b\f", False),
            ("\u00a0", True),
            (" a ", True),
        ],
    ),
    "truncate": (
        "string",
        lambda: F.expr(text.truncate_bytes_sql("x", 4)),
        [
            ("abcde", "abcd"),
            ("abcd", "abcd"),
            ("aéé", "aé"),
            ("a😀", "a"),
            ("ab\ufffd", "ab"),
        ],
    ),
    "is_mobile": (
        "string",
        lambda: text.is_mobile("x"),
        [("AutoMOBILE", True), ("", False), ("MOBİLE", False), (None, None)],
    ),
    "fold": (
        "string",
        lambda: text.fold("x"),
        [
            (" CAFE\u0301 \t Noir\n", "café noir"),
            ("\u00a0", "\u00a0"),
            (" ", ""),
            (None, None),
        ],
    ),
    "timestamp": (
        "bigint",
        lambda: times.epoch_ms_to_timestamp("x"),
        [(DST_GAP_MS, datetime(2019, 3, 10, 2, 30, 0, 120000)), (None, None)],
    ),
    "timestamp_in_a_zone": (
        "bigint",
        lambda: times.epoch_ms_to_timestamp("x", "Asia/Tokyo"),
        [(NEW_YEARS_EVE_MS, datetime(2018, 12, 31, 9))],
    ),
    "second": (
        "bigint",
        lambda: times.epoch_ms_to_second("x"),
        [(SUNDAY_NIGHT_MS, datetime(2018, 11, 11, 2, 33, 56)), (2**63 - 1, None)],
    ),
    "iso": (
        "bigint",
        lambda: times.epoch_ms_to_iso("x"),
        [
            (DST_GAP_MS, "2019-03-10T02:30:00.120000"),
            (NEW_YEARS_EVE_MS, "2018-12-31T00:00:00"),
        ],
    ),
    "week": (
        "bigint",
        lambda: times.epoch_ms_to_week("x"),
        [
            (NEW_YEARS_EVE_MS, date(2018, 12, 31)),
            (NEW_YEARS_EVE_MS - 1, date(2018, 12, 24)),
        ],
    ),
    "calendar_parts": (
        "timestamp_ntz",
        lambda: F.struct(*times.calendar_parts("x", sunday=0)),
        [(datetime(2018, 12, 31, 5), (5, 31, 1, 12, 2018, 1))]
        + [(datetime(2018, 11, 11), (0, 11, 45, 11, 2018, 0))],
    ),
    "weekday_from_one": (
        "timestamp_ntz",
        lambda: times.weekday("x", sunday=1),
        [(datetime(2018, 11, 11), 1), (datetime(2018, 11, 10), 7)],
    ),
    "hash_key": (
        "timestamp_ntz",
        lambda: keys.hash_key("7", "x"),
        [
            (datetime(2018, 11, 11, 2, 33, 56), "3f5db8d5fb51ac894dc6b3d36df6a28f"),
            (None, None),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name):
    input_type, build_expr, cases = CASES[name]
    df = create_literal_df(spark, [(value,) for value, _ in cases], f"x {input_type}")
    assert [row[0] for row in df.select(build_expr()).collect()] == [
        expected for _, expected in cases
    ]
