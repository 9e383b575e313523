"""Profile all columns of any table in one scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
)

from starloom.functions.text import has_content
from starloom.operators.literals import create_literal_df
from starloom.schema import TEXT_WIDTH, sql_string_literal, quoted


def profile_columns(df: DataFrame, width: int = TEXT_WIDTH) -> DataFrame:
    """Return one row per column with its row_count, nulls and exact distinct_values.

    String columns also get blanks, overlong (above `width` bytes) and max_bytes. Values are
    pre-aggregated, so only distinct values are shuffled and each is evaluated once.
    """
    stack_args = ", ".join(
        f"{sql_string_literal(field.name)}, {_typed_value_fields_sql(field)}"
        for field in df.schema
    )
    value_counts = (
        df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (column_name, text, whole, real)"
        )
        .groupBy("column_name", "text", "whole", "real")
        .count()
        .withColumn("absent", F.expr("text IS NULL AND whole IS NULL AND real IS NULL"))
        .withColumn("has_content", has_content("text"))
    )
    column_stats = value_counts.groupBy("column_name").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(IF(absent, count, 0)) AS nulls"),
        F.expr("count_if(NOT absent) AS distinct_values"),
        F.expr("sum(IF(absent OR has_content, 0, count)) AS blanks"),
        F.expr(f"sum(IF(octet_length(text) > {width}, count, 0)) AS overlong"),
        F.expr("CAST(max(octet_length(text)) AS BIGINT) AS max_bytes"),
    )
    column_metadata = create_literal_df(
        df.sparkSession,
        ((field.name, isinstance(field.dataType, StringType)) for field in df.schema),
        "column_name string, is_text boolean",
    )
    count_columns = ["row_count", "nulls", "distinct_values"]
    profile = column_metadata.join(column_stats, "column_name", "left").fillna(
        0, [*count_columns, "blanks", "overlong"]
    )
    text_stat_exprs = (
        f"IF(is_text, {name}, NULL) AS {name}"
        for name in ("blanks", "overlong", "max_bytes")
    )
    return profile.selectExpr("column_name", *count_columns, *text_stat_exprs)


def _typed_value_fields_sql(field: StructField) -> str:
    """Build SQL for `text`, `whole` and `real`, populating only the one with a lossless cast."""
    if isinstance(field.dataType, IntegralType):
        target_type = "BIGINT"
    elif isinstance(field.dataType, (DoubleType, FloatType)):
        target_type = "DOUBLE"
    else:
        target_type = "STRING"
    return ", ".join(
        f"CAST({quoted(field.name) if sql_type == target_type else 'NULL'} AS {sql_type})"
        for sql_type in ("STRING", "BIGINT", "DOUBLE")
    )
