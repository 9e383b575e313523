"""Table schemas: column types, byte widths, required columns and load rules."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

TEXT = "string"
INT = "int"
BIGINT = "bigint"
DOUBLE = "double"
DECIMAL = "decimal(18,0)"
BOOLEAN = "boolean"
BINARY = "binary"
DATE = "date"
TIMESTAMP = "timestamp_ntz"

TEXT_WIDTH = 256


@dataclass(frozen=True)
class Field:
    """A column definition.

    Attributes:
        name: The column name.
        type: The Spark SQL type.
        width: The maximum length of incoming text in UTF-8 bytes, or None for no limit.
        required: Whether a row with a null in this column is rejected.
        digits_only: Whether text must be 1-18 plain digits to be parsed as a number, as for IDs.
    """

    name: str
    type: str = TEXT
    width: int | None = None
    required: bool = False
    digits_only: bool = False


def varchar(name: str, width: int = TEXT_WIDTH, required: bool = False) -> Field:
    """Define a string column with a maximum width in bytes."""
    return Field(name, TEXT, width, required)


@dataclass(frozen=True)
class LoadRules:
    """Cleansing rules for incoming values. Rows that are still invalid afterwards are rejected.

    Attributes:
        empty_as_null: Convert empty strings to null.
        blanks_as_null: Convert whitespace-only strings to null. Other strings are never trimmed.
        truncate: Truncate strings to the column width.
        unfit_numbers_as_null: Set numbers that do not fit the column type, and IDs that are not
            plain digits, to null. Non-numeric text, booleans and objects still reject the row.
        non_numbers_as_null: With `unfit_numbers_as_null`, set those non-numeric values to null too.
        as_written: Keep a JSON number's digits when loading it into a string column, and allow
            NaN and infinite doubles.
    """

    empty_as_null: bool = False
    blanks_as_null: bool = False
    truncate: bool = False
    unfit_numbers_as_null: bool = False
    non_numbers_as_null: bool = False
    as_written: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table's name, ordered columns and load rules."""

    name: str
    fields: tuple[Field, ...]
    rules: LoadRules = LoadRules()

    @property
    def columns(self) -> list[str]:
        """The column names in order."""
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"{quoted(field.name)} {field.type}" for field in self.fields)

    def with_fields(self, *overrides: Field) -> TableSpec:
        """Return a copy of the spec with `overrides` replacing the fields of the same name."""
        overrides_by_name = {field.name: field for field in overrides}
        return replace(
            self,
            fields=tuple(
                overrides_by_name.get(field.name, field) for field in self.fields
            ),
        )

    def with_rules(self, rules: LoadRules) -> TableSpec:
        """Return a copy of the spec with the given load rules."""
        return replace(self, rules=rules)

    def accepting_nulls(self) -> TableSpec:
        """Return a copy of the spec with every column nullable."""
        return self.with_fields(
            *(replace(field, required=False) for field in self.fields)
        )


def quoted(name: str) -> str:
    """Quote an identifier for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape text as a Spark SQL string literal, preventing `${...}` variable substitution."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"
