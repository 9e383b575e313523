"""Parse raw text into one column per field. Type casting is handled by `operators.conform`.

Rows that cannot be parsed are retained and flagged with a `SOURCE_FAULT`:

    blank         the text is empty or only whitespace
    malformed     the text is not exactly one JSON object
    field_count   a delimited line has too few or too many fields
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import is_plain_decimal_sql
from starloom.functions.text import has_content
from starloom.operators.conform import SOURCE_FAULT, SOURCE_TEXT
from starloom.schema import sql_string_literal, quoted

JSON_OBJECT = "_object"

_TOP_LEVEL_PATH = re.compile(r"\$\['(\w+)'\]")


def with_json_object(df: DataFrame, text_col: str) -> DataFrame:
    """Add the `JSON_OBJECT` variant column and `SOURCE_FAULT`. Exactly one of the two is null."""
    # Spark's parser ignores anything after the first value. To detect trailing content, parse
    # [<text>, <hash of text>] and check that the second element is the sentinel hash.
    sentinel = f"xxhash64({text_col})"
    wrapped_sql = (
        f"try_parse_json(concat('[', {text_col}, ',', CAST({sentinel} AS STRING), ']'))"
    )
    is_object = rf"{text_col} RLIKE r'^\s*\{{' AND try_variant_get(_sealed, '$[1]', 'bigint') = {sentinel}"
    fault_reason = F.when(has_content(text_col), "malformed").otherwise("blank")
    return (
        df.selectExpr("*", f"{wrapped_sql} AS _sealed")
        .selectExpr(
            "*", f"IF({is_object}, variant_get(_sealed, '$[0]'), NULL) AS {JSON_OBJECT}"
        )
        .withColumn(SOURCE_FAULT, F.when(F.isnull(JSON_OBJECT), fault_reason))
        .drop("_sealed")
    )


def key_path(key: str) -> str:
    """Return the JSON path of a top-level key. Keys are case-sensitive."""
    return f"$['{key}']"


def json_value_sql(path: str) -> str:
    """Build SQL that extracts the variant at a path in `JSON_OBJECT`, or null if it is missing."""
    return f"variant_get({JSON_OBJECT}, {sql_string_literal(path)})"


def json_value(key: str) -> Column:
    """Extract a top-level field of `JSON_OBJECT` as a variant, or null if the key is missing."""
    return F.expr(json_value_sql(key_path(key)))


def json_string(key: str) -> Column:
    """Extract a top-level field of `JSON_OBJECT` if it is a string, otherwise null."""
    value_sql = json_value_sql(key_path(key))
    return F.expr(
        f"IF(schema_of_variant({value_sql}) = 'STRING', CAST({value_sql} AS STRING), NULL)"
    )


def json_double(key: str) -> Column:
    """Extract a top-level `JSON_OBJECT` number or plain decimal string as a double, else null."""
    value_sql = json_value_sql(key_path(key))
    text_sql = f"CAST({value_sql} AS STRING)"
    is_number = (
        f"schema_of_variant({value_sql}) = 'DOUBLE' OR {is_plain_decimal_sql(text_sql)}"
    )
    return F.expr(f"IF({is_number}, try_cast({text_sql} AS DOUBLE), NULL)")


def parse_json_records(text_df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Extract one variant column per JSON path, parsing each record only once."""
    parsed_df = with_json_object(text_df, SOURCE_TEXT)
    keys = [match[1] for match in map(_TOP_LEVEL_PATH.fullmatch, paths) if match]
    if len({key.lower() for key in keys}) == len(paths):
        # Extract simple top-level keys in one pass over the object instead of one lookup per key.
        struct_fields = ", ".join(f"{quoted(key)}: variant" for key in keys)
        parsed_df = parsed_df.selectExpr(
            "*", f"CAST({JSON_OBJECT} AS struct<{struct_fields}>) AS _members"
        )
        value_exprs = [f"_members.{quoted(key)}" for key in keys]
    else:
        value_exprs = [json_value_sql(path) for path in paths]
    field_exprs = (f"{expr} AS field_{i}" for i, expr in enumerate(value_exprs))
    return parsed_df.selectExpr(*field_exprs, *text_df.columns, SOURCE_FAULT)


def parse_delimited_records(
    lines_df: DataFrame, field_count: int, delimiter: str
) -> DataFrame:
    """Split lines into string columns at every delimiter. Quotes and backslashes are literal."""
    if not delimiter:
        raise ValueError("The delimiter cannot be empty")
    split_df = lines_df.withColumn(
        "_fields", F.split(SOURCE_TEXT, re.escape(delimiter), -1)
    )
    fault_reason = F.when(has_content(SOURCE_TEXT), "field_count").otherwise("blank")
    fault = F.when(F.expr(f"size(_fields) <> {field_count}"), fault_reason)
    field_exprs = (f"get(_fields, {i}) AS field_{i}" for i in range(field_count))
    flagged_df = split_df.withColumn(SOURCE_FAULT, fault)
    return flagged_df.selectExpr(*field_exprs, *lines_df.columns, SOURCE_FAULT)
