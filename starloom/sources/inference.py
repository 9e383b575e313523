"""JSON schema inference, for reading files without a declared schema and detecting schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.errors import LoadRejected
from starloom.schema import BIGINT, INT, TEXT, quoted
from starloom.session import scoped_settings
from starloom.sources.files import WILDCARD_SETTINGS
from starloom.sources.records import JSON_OBJECT, with_json_object


def read_json_inferred(
    spark: SparkSession, pattern: str, multi_line: bool = False
) -> DataFrame:
    """Read the JSON files that match a glob pattern, inferring the schema from every record."""
    with scoped_settings(spark, WILDCARD_SETTINGS):
        return spark.read.json(pattern, multiLine=multi_line)


def read_json_fields(
    spark: SparkSession, pattern: str, target_ddl: str, multi_line: bool = False
) -> DataFrame:
    """Read JSON with schema inference and return the fields in `target_ddl`, cast to its types.

    Inference alone is brittle: a key missing from every record yields no column, one quoted or
    fractional number changes the type of its whole column, and keys that differ only in case fail
    the read. Here, missing keys become null, columns with mismatched types are read as strings to
    preserve precision, and keys are matched case-sensitively against `target_ddl`.

    Raises:
        LoadRejected: If a record is not a JSON object, e.g. it spans lines without `multi_line`.
    """
    with scoped_settings(spark, {"spark.sql.caseSensitive": "true"}):
        inferred_types = dict(read_json_inferred(spark, pattern, multi_line).dtypes)
    target_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(target_ddl)
    }
    read_types = {
        key: dtype if inferred_types.get(key) == dtype else TEXT
        for key, dtype in target_types.items()
    }
    corrupt_col = spark.conf.get("spark.sql.columnNameOfCorruptRecord")
    read_ddl = ", ".join(
        f"{quoted(key)} {dtype}"
        for key, dtype in (read_types | {corrupt_col: TEXT}).items()
    )
    with scoped_settings(spark, WILDCARD_SETTINGS):
        df = spark.read.json(pattern, read_ddl, multiLine=multi_line)
    if corrupt_col in inferred_types:
        corrupt_row = (
            df.select("*", "_metadata.file_path").dropna(subset=corrupt_col).first()
        )
        if corrupt_row:
            *_, text, path = corrupt_row
            raise LoadRejected(
                f"{path} has a record that is no JSON object: {text:.200}"
            )
    return df.selectExpr(
        *(
            _cast_sql(quoted(key), read_types[key], target_types[key])
            for key in target_types
        )
    )


def _cast_sql(column: str, source_type: str, target_type: str) -> str:
    """Build a SQL cast. String-to-integer casts use a decimal to accept `7.0` losslessly."""
    needs_decimal_cast = source_type == TEXT and target_type in (INT, BIGINT)
    value_sql = (
        f"try_cast({column} AS DECIMAL(38, 18))" if needs_decimal_cast else column
    )
    return f"try_cast({value_sql} AS {target_type}) AS {column}"


def infer_fields(df: DataFrame, text_col: str) -> DataFrame:
    """Return one row per top-level JSON key in `text_col`, to reveal new keys and mixed types.

    The columns are field, inferred_type, records (containing the key) and non_null. The type is
    bigint, double, boolean, struct or array if all non-null values fit it, and string otherwise.
    """
    objects_df = with_json_object(df, text_col).select(JSON_OBJECT)
    members_df = objects_df.lateralJoin(
        df.sparkSession.tvf.variant_explode(F.col(JSON_OBJECT).outer())
    )
    # Strip the parameters from DECIMAL(5,2), OBJECT<...> and ARRAY<...>, leaving eight base types.
    base_type_sql = (
        "substring_index(substring_index(schema_of_variant(value), '<', 1), '(', 1)"
    )
    type_counts_df = members_df.groupBy(
        F.expr("key AS field"), F.expr(f"{base_type_sql} AS kind")
    ).count()
    fields_df = type_counts_df.groupBy("field").agg(
        F.expr("collect_set(nullif(kind, 'VOID')) AS kinds"),
        F.expr("sum(count) AS records"),
        F.expr("sum(IF(kind = 'VOID', 0, count)) AS non_null"),
    )
    inferred_type = """CASE
        WHEN size(kinds) = 0 THEN 'string'
        WHEN kinds = array('BIGINT') THEN 'bigint'
        WHEN size(array_except(kinds, array('BIGINT', 'DECIMAL', 'DOUBLE'))) = 0 THEN 'double'
        WHEN kinds = array('BOOLEAN') THEN 'boolean'
        WHEN kinds = array('OBJECT') THEN 'struct'
        WHEN kinds = array('ARRAY') THEN 'array'
        ELSE 'string'
    END"""
    return fields_df.selectExpr(
        "field", f"{inferred_type} AS inferred_type", "records", "non_null"
    )
