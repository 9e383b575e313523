"""Conform input rows to a table spec: map columns by position, cleanse, cast and validate.

Values may arrive typed, as text, or as JSON variants. The result is a plain projection of the
declared columns plus `REJECTION`, which is null for valid rows and otherwise holds the validation
error and the row's source. No rows are filtered out, so one pass over the input serves both the
target table and its quarantine.

Rejection reasons, in addition to those already set by a reader:

    wrong_type   a text column got a non-string JSON value, or a numeric column a non-numeric value
    too_long     text exceeds the column width
    bad_number   a number is out of range, or is fractional where an integer is required
    missing      a required column is null
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    StringType,
    VariantType,
)

from starloom.functions.numbers import (
    parse_digits_sql,
    is_plain_decimal_sql,
    round_to_bigint_sql,
)
from starloom.functions.text import is_white_space_sql, truncate_bytes_sql
from starloom.functions.times import (
    MIN_EPOCH_MS,
    MAX_EPOCH_MS,
    epoch_ms_to_timestamp_sql,
)
from starloom.schema import (
    BIGINT,
    DECIMAL,
    DOUBLE,
    INT,
    TEXT,
    TIMESTAMP,
    Field,
    LoadRules,
    TableSpec,
    sql_string_literal,
    quoted,
)

# Optional metadata columns added by a reader: the source file, raw text and parse error.
SOURCE_PATH = "_path"
SOURCE_TEXT = "_text"
SOURCE_FAULT = "_fault"

REJECTION = "_rejection"
REJECTION_TYPE = "struct<path: string, text: string, reason: string, field: string>"


def conform(df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Return `df` with the columns and types of `spec`, followed by `REJECTION` and `keep`.

    Raises:
        ValueError: If the input does not have exactly one column for each declared column.
    """
    passthrough_cols = [
        name for name in df.columns if name in (SOURCE_PATH, SOURCE_TEXT, SOURCE_FAULT)
    ]
    passthrough_cols += [name for name in keep if name not in passthrough_cols]
    aliases = [
        name if name in passthrough_cols else f"_in{i}"
        for i, name in enumerate(df.columns)
    ]
    input_cols = [
        (alias, column)
        for alias, column in zip(aliases, df.schema)
        if alias not in passthrough_cols
    ]
    if len(input_cols) != len(spec.fields):
        raise ValueError(
            f"{spec.name} has {len(spec.fields)} columns, but the load supplies {len(input_cols)}"
        )
    mappings = [
        _ColumnMapping(alias, column.dataType, field, spec.rules)
        for (alias, column), field in zip(input_cols, spec.fields)
    ]
    return (
        df.toDF(*aliases)
        .selectExpr("*", *(expr for mapping in mappings for expr in mapping.unpacked()))
        .selectExpr(
            "*", *(f"{mapping.conversion()} AS {mapping.value}" for mapping in mappings)
        )
        .selectExpr("*", f"{_first_fault(mappings, passthrough_cols)} AS _first_fault")
        .selectExpr(
            *(
                f"{mapping.value} AS {quoted(mapping.field.name)}"
                for mapping in mappings
            ),
            f"{_rejection(mappings, passthrough_cols)} AS {REJECTION}",
            *map(quoted, keep),
        )
    )


def conform_typed_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform typed columns by name and return the valid rows. Unused columns are never read."""
    conformed_df = conform(df.selectExpr(*map(quoted, spec.columns)), spec)
    return conformed_df.filter(f"{REJECTION} IS NULL").drop(REJECTION)


def get_accepted_records(records_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform a reader's records and return those that pass validation."""
    row_sql = f"struct({', '.join(map(quoted, spec.columns))})"
    return conform(records_df, spec).selectExpr(
        _emit_row_if(f"{REJECTION} IS NULL", row_sql)
    )


def get_rejected_records(
    records_df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `keep` columns, path, text, reason and field of each invalid record."""
    rejection_sql = _emit_row_if(f"{REJECTION} IS NOT NULL", REJECTION)
    return conform(records_df, spec, keep).selectExpr(*map(quoted, keep), rejection_sql)


def _emit_row_if(condition: str, row_sql: str) -> str:
    """Filter with `inline`, since predicate pushdown would repeat parsing for each tested field."""
    return f"inline(IF({condition}, array({row_sql}), NULL))"


def _fault(reason: str, field: str) -> str:
    return f"named_struct('reason', {reason}, 'field', CAST({field} AS STRING))"


def _first_fault(
    mappings: Sequence[_ColumnMapping], passthrough_cols: Sequence[str]
) -> str:
    cases = [
        f"WHEN {condition} THEN {_fault(sql_string_literal(reason), sql_string_literal(mapping.field.name))}"
        for mapping in mappings
        for condition, reason in mapping.faults()
    ]
    if SOURCE_FAULT in passthrough_cols:
        cases.insert(
            0, f"WHEN {SOURCE_FAULT} IS NOT NULL THEN {_fault(SOURCE_FAULT, 'NULL')}"
        )
    if not cases:
        return "CAST(NULL AS struct<reason: string, field: string>)"
    return f"CASE {' '.join(cases)} END"


def _rejection(
    mappings: Sequence[_ColumnMapping], passthrough_cols: Sequence[str]
) -> str:
    struct_args = ", ".join(
        f"{sql_string_literal(mapping.field.name)}, {mapping.slot}"
        for mapping in mappings
    )
    text = (
        SOURCE_TEXT
        if SOURCE_TEXT in passthrough_cols
        else f"to_json(named_struct({struct_args}))"
    )
    path = SOURCE_PATH if SOURCE_PATH in passthrough_cols else "CAST(NULL AS STRING)"
    return (
        f"IF(_first_fault IS NULL, NULL, named_struct('path', {path}, 'text', {text}, "
        "'reason', _first_fault.reason, 'field', _first_fault.field))"
    )


@dataclass(frozen=True)
class _ColumnMapping:
    """Builds the SQL that maps one input column, aliased as `slot`, to one target column."""

    slot: str
    source: DataType
    field: Field
    rules: LoadRules

    @property
    def value(self) -> str:
        return f"{self.slot}_value"

    @property
    def _is_json(self) -> bool:
        return isinstance(self.source, VariantType)

    @property
    def _is_textual(self) -> bool:
        return self._is_json or isinstance(self.source, StringType)

    @property
    def _text(self) -> str:
        return f"{self.slot}_text" if self._is_json else f"CAST({self.slot} AS STRING)"

    @property
    def _kind(self) -> str:
        return f"{self.slot}_kind" if self._is_json else "'STRING'"

    @property
    def _is_number(self) -> str:
        return f"({self._kind} IN ('BIGINT', 'DOUBLE') OR {is_plain_decimal_sql(self._text)})"

    def unpacked(self) -> list[str]:
        """Return SQL for a JSON value's text and type, shared by conversion and validation."""
        if not self._is_json:
            return []
        return [
            f"CAST({self.slot} AS STRING) AS {self._text}",
            f"schema_of_variant({self.slot}) AS {self._kind}",
        ]

    def conversion(self) -> str:
        """Return SQL that casts the value to the target type, yielding null on failure."""
        target_type = self.field.type
        if target_type == TEXT:
            return self._repaired_text()
        if self._is_textual:
            return self._parsed_text()
        if target_type == TIMESTAMP and isinstance(self.source, IntegralType):
            return _safe_timestamp_sql(self.slot)
        if target_type in (INT, BIGINT, DECIMAL) and isinstance(
            self.source, DoubleType
        ):
            return f"try_cast({round_to_bigint_sql(self.slot)} AS {target_type})"
        if target_type in (INT, BIGINT) and isinstance(self.source, FractionalType):
            return f"try_cast(round({self.slot}) AS {target_type})"
        return f"try_cast({self.slot} AS {target_type})"

    def faults(self) -> list[tuple[str, str]]:
        """Return the (condition, reason) pairs that reject a row, in evaluation order."""
        field, checks = self.field, []
        if field.type == TEXT and self._is_json:
            numeric_exemption = (
                f" AND NOT {self._is_number}" if self.rules.as_written else ""
            )
            checks.append(
                (
                    f"{self._kind} NOT IN ('STRING', 'VOID'){numeric_exemption}",
                    "wrong_type",
                )
            )
        if field.width is not None and not self.rules.truncate:
            checks.append(
                (f"octet_length({self._cleansed_text()}) > {field.width}", "too_long")
            )
        needs_cast = field.type not in (TEXT, self.source.simpleString())
        if needs_cast and not self.rules.unfit_numbers_as_null:
            checks += self._conversion_faults()
        elif needs_cast and self._is_textual:
            checks += self._non_number_faults()
        if field.required:
            checks.append((f"{self.value} IS NULL", "missing"))
        return checks

    def _conversion_faults(self) -> list[tuple[str, str]]:
        if not self._is_textual:
            return [(f"{self.value} IS NULL AND {self.slot} IS NOT NULL", "bad_number")]
        cast_failed = f"{self.value} IS NULL AND {self._text} <> ''"
        return [
            (f"{cast_failed} AND {self._is_number}", "bad_number"),
            (cast_failed, "wrong_type"),
        ]

    def _non_number_faults(self) -> list[tuple[str, str]]:
        if self.field.digits_only or self.rules.non_numbers_as_null:
            return []
        cast_failed = f"{self.value} IS NULL AND {self._text} <> ''"
        is_blank = is_white_space_sql(self._text)
        is_non_numeric = f"try_cast({self._text} AS DOUBLE) IS NULL AND NOT {is_blank}"
        return [(f"{cast_failed} AND {is_non_numeric}", "wrong_type")]

    def _cleansed_text(self) -> str:
        text, null_conditions = self._text, []
        if self.rules.empty_as_null:
            null_conditions.append(f"{text} = ''")
        if self.rules.blanks_as_null:
            null_conditions.append(is_white_space_sql(text))
        return (
            f"IF({' OR '.join(null_conditions)}, NULL, {text})"
            if null_conditions
            else text
        )

    def _repaired_text(self) -> str:
        if self.rules.truncate and self.field.width is not None:
            truncated = truncate_bytes_sql(self._text, self.field.width)
            return f"IF({self._cleansed_text()} IS NULL, NULL, {truncated})"
        return self._cleansed_text()

    def _parsed_text(self) -> str:
        text, target_type = self._text, self.field.type
        if self.field.digits_only:
            return f"try_cast({parse_digits_sql(text)} AS {target_type})"
        if target_type in (INT, BIGINT):
            return self._whole_number(target_type)
        if target_type == TIMESTAMP:
            from_epoch_sql = _safe_timestamp_sql(self._whole_number(BIGINT))
            return f"IF({self._is_number}, {from_epoch_sql}, try_cast({text} AS {target_type}))"
        if target_type == DOUBLE and self.rules.as_written:
            return f"try_cast({text} AS {target_type})"
        if target_type == DOUBLE or target_type.startswith("decimal"):
            return f"IF({self._is_number}, try_cast({text} AS {target_type}), NULL)"
        return f"try_cast({text} AS {target_type})"

    def _whole_number(self, target_type: str) -> str:
        text = self._text
        return rf"""CASE
            WHEN {self._kind} = 'BIGINT' THEN try_cast({text} AS {target_type})
            WHEN {text} RLIKE r'^-?[0-9]+(\.0+)?\z'
                THEN try_cast(substring_index({text}, '.', 1) AS {target_type})
            WHEN {self._kind} = 'DOUBLE' AND try_cast({text} AS DOUBLE) % 1 = 0
                THEN try_cast(try_cast({text} AS DECIMAL(20, 0)) AS {target_type})
        END"""


def _safe_timestamp_sql(epoch_ms: str) -> str:
    in_range = f"{epoch_ms} >= {MIN_EPOCH_MS} AND {epoch_ms} <= {MAX_EPOCH_MS}"
    return f"IF({in_range}, {epoch_ms_to_timestamp_sql(epoch_ms)}, NULL)"
