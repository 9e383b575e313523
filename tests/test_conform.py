"""Tests for casting and validating input values against a table schema."""

from datetime import datetime
from decimal import Decimal

import pytest

from starloom.operators.conform import conform
from starloom.operators.literals import create_literal_df
from starloom.schema import (
    BIGINT,
    DECIMAL,
    INT,
    TIMESTAMP,
    Field,
    LoadRules,
    TableSpec,
    varchar,
)


def get_conform_outcomes(spark, values, source_type, field, rules=LoadRules()):
    """Return each conformed value, or its rejection reason in angle brackets."""
    is_json = source_type == "json"
    df = create_literal_df(
        spark, zip(values), f"x {'string' if is_json else source_type}"
    )
    df = df.selectExpr("parse_json(x)") if is_json else df
    conformed_rows = conform(df, TableSpec("t", (field,), rules)).collect()
    return [
        value if error is None else f"<{error.reason}>"
        for value, error in conformed_rows
    ]


def test_string_to_int_requires_plain_integer_in_range(spark):
    values = ["39", "-39.00", "", None, "39.5", "2147483648", "x", " 39", "+39", "1e3"]
    expected = [39, -39, None, None, *["<bad_number>"] * 2, *["<wrong_type>"] * 4]
    assert get_conform_outcomes(spark, values, "string", Field("n", INT)) == expected


def test_scientific_notation_is_allowed_only_in_unquoted_json_numbers(spark):
    values = [
        "1e3",
        '"12"',
        "12.0",
        "9007199254740993.0",
        "null",
        "15e-1",
        "1e19",
        '"1e3"',
        "true",
    ]
    expected = [
        1000,
        12,
        12,
        2**53 + 1,
        None,
        *["<bad_number>"] * 2,
        *["<wrong_type>"] * 2,
    ]
    assert get_conform_outcomes(spark, values, "json", Field("n", BIGINT)) == expected


def test_decimals_round_half_away_from_zero_before_overflow_check(spark):
    values = [
        "0.5",
        '"-0.5"',
        "0.49999999999999999999",
        "9" * 18 + ".4",
        "9" * 18 + ".5",
        "1e400",
    ]
    expected = [1, -1, 0, Decimal("9" * 18), "<bad_number>", "<bad_number>"]
    assert get_conform_outcomes(spark, values, "json", Field("n", DECIMAL)) == expected


def test_varchar_accepts_only_json_strings_within_byte_limit(spark):
    values = ['"\\u00e9é"', '""', "null", '"ééa"', "12", "{}"]
    expected = ["éé", "", None, "<too_long>", "<wrong_type>", "<wrong_type>"]
    assert get_conform_outcomes(spark, values, "json", varchar("t", 4)) == expected


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (LoadRules(), ["", " ", " a ", "<too_long>", "<too_long>"]),
        (LoadRules(empty_as_null=True), [None, " ", " a ", "<too_long>", "<too_long>"]),
        (LoadRules(blanks_as_null=True), ["", None, " a ", None, "<too_long>"]),
        (LoadRules(truncate=True), ["", " ", " a ", "   ", "   "]),
        (LoadRules(True, True, True), [None, None, " a ", None, "   "]),
    ],
)
def test_load_rules_apply_independently_and_check_blanks_before_truncation(
    spark, rules, expected
):
    values = ["", " ", " a ", "    ", "    a"]
    assert (
        get_conform_outcomes(spark, values, "string", varchar("t", 3), rules)
        == expected
    )


def test_lenient_rules_convert_overflow_to_null_unless_column_is_required(spark):
    lenient = LoadRules(unfit_numbers_as_null=True)
    assert get_conform_outcomes(spark, [1, 2**31], "bigint", Field("n", INT)) == [
        1,
        "<bad_number>",
    ]
    assert get_conform_outcomes(
        spark, [1, 2**31], "bigint", Field("n", INT), lenient
    ) == [1, None]
    required = Field("n", INT, required=True)
    assert (
        get_conform_outcomes(spark, [2**31, None], "bigint", required, lenient)
        == ["<missing>"] * 2
    )


def test_parses_timestamps_from_epoch_millis_or_strings(spark):
    values = ["1500", '"2018-11-11 02:33:56"', "9223372036854775807", '"yesterday"']
    timestamps = [
        datetime(1970, 1, 1, 0, 0, 1, 500000),
        datetime(2018, 11, 11, 2, 33, 56),
    ]
    expected = [*timestamps, "<bad_number>", "<wrong_type>"]
    assert (
        get_conform_outcomes(spark, values, "json", Field("t", TIMESTAMP)) == expected
    )


def test_maps_columns_by_position_and_reports_first_invalid_column(spark):
    spec = TableSpec("t", (varchar("a", 1), Field("b", INT), Field("c", required=True)))
    valid_row, invalid_row = conform(
        spark.sql("VALUES (7, '8', 'z'), (7, 'x', NULL) t(c, c, a)"), spec
    ).collect()
    assert valid_row == ("7", 8, "z", None)
    assert (invalid_row[-1].field, invalid_row[-1].text) == ("b", '{"a":7,"b":"x"}')


def test_column_count_mismatch_raises(spark):
    with pytest.raises(ValueError, match="has 2 columns, but the load supplies 1"):
        conform(spark.range(1), TableSpec("t", (Field("a"), Field("b"))))


def test_lenient_rules_reject_non_numeric_values_unless_field_is_digits_only(spark):
    lenient = LoadRules(unfit_numbers_as_null=True)
    values = ["1e30", '"NaN"', '"-Infinity"', '" "', '"abc"', "true", '{"a": 1}']
    for dtype in (BIGINT, DECIMAL, TIMESTAMP):
        expected = [None] * 4 + ["<wrong_type>"] * 3
        assert (
            get_conform_outcomes(spark, values, "json", Field("n", dtype), lenient)
            == expected
        )
    user_id_field = Field("n", BIGINT, digits_only=True)
    assert (
        get_conform_outcomes(spark, values, "json", user_id_field, lenient)
        == [None] * 7
    )
