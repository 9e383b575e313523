"""Key audits. Tables enforce NOT NULL constraints, but not uniqueness or referential integrity."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import hash_key
from starloom.functions.numbers import parse_digits, parse_digits_sql
from starloom.functions.times import epoch_ms_to_timestamp
from starloom.operators.joins import salted_join
from starloom.plans import gated, lake, warehouse
from starloom.plans.events import filter_listener_events, plays
from starloom.plans.matching import NAME_AND_LENGTH_JOIN_KEYS, count_matches_per_key
from starloom.schema import sql_string_literal
from starloom.storage.scratch import materialize


def required_field_violations(log_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Count the raw rows that would violate each NOT NULL constraint in the gated star schema."""
    invalid_user_id_sql = f"{parse_digits_sql('userid')} IS NULL"
    play_rules = {
        ("songplays", "playid"): "sessionid IS NULL OR ts IS NULL",
        ("songplays", "start_time"): "ts IS NULL",
        ("songplays", "userid"): invalid_user_id_sql,
        ("users", "userid"): invalid_user_id_sql,
    }
    catalog_rules = {
        ("songs", "songid"): "song_id IS NULL",
        ("artists", "artistid"): "artist_id IS NULL",
    }
    play_violations_df = count_violations(plays(log_df), "log_file", play_rules)
    return play_violations_df.union(
        count_violations(catalog_df, "song_file", catalog_rules)
    )


def count_violations(
    df: DataFrame, file_column: str, rules: Mapping[tuple[str, str], str]
) -> DataFrame:
    """Summarize rows checked, violations and affected files in one scan, with one row per rule.

    `rules` maps (table, column) to a SQL predicate that is true for violating rows.
    """
    file_counts_df = df.groupBy(file_column).agg(
        F.expr("count(*) AS checked"),
        *(
            F.expr(f"count_if({condition}) AS broken_{i}")
            for i, condition in enumerate(rules.values())
        ),
    )
    summary_structs = ", ".join(f"""named_struct(
            'table_name', {sql_string_literal(table)},
            'column_name', {sql_string_literal(column)},
            'checked', coalesce(sum(checked), 0),
            'violations', coalesce(sum(broken_{i}), 0),
            'bad_files', count_if(broken_{i} > 0),
            'first_file', min(IF(broken_{i} > 0, {file_column}, NULL))
        )""" for i, (table, column) in enumerate(rules))
    return file_counts_df.selectExpr(
        f"array({summary_structs}) AS findings"
    ).selectExpr("inline(findings)")


def find_duplicate_or_null_keys(dimension_df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate or null `key_value` with its `row_count` and distinct `variants`."""
    variants_df = dimension_df.groupBy(*dimension_df.columns).agg(
        F.expr("count(*) AS copies")
    )
    key_counts_df = variants_df.groupBy(F.expr(f"{key} AS key_value")).agg(
        F.expr("sum(copies) AS row_count"), F.expr("count(*) AS variants")
    )
    return key_counts_df.filter("row_count > 1 OR key_value IS NULL")


def dimension_key_audit(log_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Run `find_duplicate_or_null_keys` on the lake's users, songs and artists dimensions.

    Duplicate keys cause fan-out in every join to these dimensions.
    """
    audit_dfs = {
        "users": find_duplicate_or_null_keys(lake.users(log_df), "userid"),
        "songs": find_duplicate_or_null_keys(lake.songs(catalog_df), "song_id"),
        "artists": find_duplicate_or_null_keys(lake.artists(catalog_df), "artist_id"),
    }
    labeled_dfs = (
        df.selectExpr(f"'{table}' AS table_name", "*")
        for table, df in audit_dfs.items()
    )
    return reduce(DataFrame.union, labeled_dfs)


def audit_foreign_key(
    fact_df: DataFrame, dimension_df: DataFrame, key: str
) -> DataFrame:
    """Return a one-row referential integrity summary for a `key` shared by a fact and dimension.

    Out of `fact_rows`, `null_keys` have a null key, `orphans` match no dimension row and
    `ambiguous` match more than one. `joined_rows` is the row count an inner join would produce.
    """
    fact_counts_df = fact_df.groupBy(key).agg(F.expr("count(*) AS facts"))
    dimension_counts_df = dimension_df.groupBy(key).agg(F.expr("count(*) AS targets"))
    metric_exprs = {
        "fact_rows": "facts",
        "null_keys": f"IF({key} IS NULL, facts, 0)",
        "orphans": f"IF({key} IS NOT NULL AND targets IS NULL, facts, 0)",
        "ambiguous": "IF(targets > 1, facts, 0)",
        "joined_rows": "facts * targets",
    }
    return fact_counts_df.join(dimension_counts_df, key, "left").selectExpr(
        f"{sql_string_literal(key)} AS column_name",
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metric_exprs.items()),
    )


def audit_warehouse_foreign_keys(
    events_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Run `audit_foreign_key` on the warehouse fact and its four dimensions, from staged inputs."""
    dimensions_by_key = {
        "user_id": warehouse.users(events_df).withColumnRenamed("userid", "user_id"),
        "song_id": warehouse.songs(catalog_df),
        "artist_id": warehouse.artists(catalog_df),
        "start_time": warehouse.time(events_df),
    }
    valid_df = warehouse.songplays(events_df, catalog_df).filter("user_id IS NOT NULL")
    fact_df = materialize(valid_df.select(*dimensions_by_key))
    audit_dfs = (
        audit_foreign_key(fact_df, df, key) for key, df in dimensions_by_key.items()
    )
    return reduce(DataFrame.union, audit_dfs)


def find_orphan_users(log_df: DataFrame, stored_users_df: DataFrame) -> DataFrame:
    """Return listeners with plays but no row in the users dimension, whose IDs are strings."""
    listeners_df = (
        filter_listener_events(plays(log_df))
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS plays"),
            epoch_ms_to_timestamp("min(ts)").alias("first_play"),
            epoch_ms_to_timestamp("max(ts)").alias("last_play"),
        )
    )
    existing_ids_df = stored_users_df.select(
        parse_digits("user_id").alias("user_id")
    ).distinct()
    return listeners_df.join(existing_ids_df, "user_id", "left_anti")


def playid_collisions(events_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Find `playid` hash keys shared by multiple gated fact rows, from staged inputs.

    `plays` > 1 indicates duplicate or simultaneous plays; `fact_rows` > `plays` indicates multiple
    catalog matches. Fact rows are counted without building the fact table.
    """
    valid_df = gated.build_keyed_plays(events_df).dropna(
        subset=["sessionid", "start_time", "userid"]
    )
    match_counts_df = count_matches_per_key(
        catalog_df, NAME_AND_LENGTH_JOIN_KEYS, "matches"
    )
    key_counts_df = (
        salted_join(valid_df, match_counts_df, NAME_AND_LENGTH_JOIN_KEYS, "left")
        .groupBy("sessionid", "start_time")
        .agg(
            F.expr("sum(coalesce(matches, 1)) AS fact_rows"),
            F.expr("count(*) AS plays"),
            F.expr("count(DISTINCT struct(artist, song)) AS songs"),
        )
    )
    playid = hash_key("sessionid", "start_time").alias("playid")
    return key_counts_df.filter("fact_rows > 1").select(
        playid, "fact_rows", "plays", "songs"
    )
