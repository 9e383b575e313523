"""Update the plays tables. They are as large as the log, so only affected loads are rewritten."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import epoch_ms_to_timestamp
from starloom.operators.ranking import first_per_group
from starloom.plans.events import plays
from starloom.plans.matching import round_to_seconds, with_first_match
from starloom.schema import BIGINT, TIMESTAMP, Field, TableSpec
from starloom.storage.days import (
    daily_load_name,
    collect_event_days,
    list_loads_for_days,
)
from starloom.storage.scratch import ScratchDirectory
from starloom.storage.table import LOAD_COLUMN, Table, generate_load_name

# ts is start_time in epoch milliseconds. It is part of the natural key and determines the load day.
MERGED_PLAYS = TableSpec(
    "merged_plays",
    (
        Field("sessionid", BIGINT, required=True),
        Field("iteminsession", BIGINT, required=True),
        Field("start_time", TIMESTAMP, required=True),
        Field("userid"),
        Field("artist"),
        Field("song"),
        Field("first_file"),
        Field("ts", BIGINT),
    ),
)
MATCHED_PLAYS = TableSpec(
    "matched_plays",
    (
        Field("sessionid", BIGINT),
        Field("ts", BIGINT),
        Field("artist"),
        Field("song"),
        Field("song_id"),
        Field("artist_id"),
        Field("source"),
        Field("length", BIGINT),
    ),
)

_NATURAL_KEY = ["sessionid", "iteminsession", "ts"]
_HAS_KEY = " AND ".join(f"{column} IS NOT NULL" for column in _NATURAL_KEY)
# Deduplication keeps the row with the smallest struct per key. The IS NULL fields sort nulls last.
_PRECEDENCE = """named_struct(
    'file', first_file, 'no_user', userid IS NULL, 'user', userid,
    'no_artist', artist IS NULL, 'artist', artist, 'no_song', song IS NULL, 'song', song
)"""

_ID_COLUMNS = ["song_id", "artist_id"]
_UNMATCHED_LOAD_SUFFIX = "-open"


def merge_plays(table: Table, log: DataFrame) -> None:
    """Merge a batch of plays into a `MERGED_PLAYS` table, keeping one row per natural key.

    Only the days present in the batch are read from the table. New keys are written to one new
    load per day. An existing load is rewritten only when one of its rows is replaced by a row of
    higher precedence. Plays with an incomplete key are quarantined unless already in quarantine.
    The merge is idempotent, and the result does not depend on how plays are split into batches.
    """
    start_time = {"start_time": epoch_ms_to_timestamp("ts")}
    incoming = plays(log).withColumns({**start_time, "first_file": F.col("log_file")})
    incoming = incoming.select(*MERGED_PLAYS.columns)
    valid_plays = incoming.filter(_HAS_KEY)
    batch_id = generate_load_name()
    deduplicated = first_per_group(valid_plays, _NATURAL_KEY, [F.expr(_PRECEDENCE)])
    existing = table.read_with_loads(
        list_loads_for_days(table, collect_event_days(valid_plays))
    )
    existing_keys = existing.selectExpr(
        *_NATURAL_KEY, f"{_PRECEDENCE} AS held", LOAD_COLUMN
    )
    upserts = deduplicated.join(existing_keys, _NATURAL_KEY, "left").filter(
        f"held IS NULL OR {_PRECEDENCE} < held"
    )
    upserts = upserts.withColumn(
        LOAD_COLUMN, F.coalesce(LOAD_COLUMN, daily_load_name(batch_id))
    ).select(*existing.columns)

    quarantined = table.rejects().select(
        F.inline(F.array(F.from_json("text", MERGED_PLAYS.ddl)))
    )
    new_rejects = incoming.filter(f"NOT ({_HAS_KEY})").exceptAll(
        quarantined.withColumns(start_time)
    )
    new_rejects = new_rejects.withColumn(LOAD_COLUMN, F.lit(f"keyless.{batch_id}"))

    with ScratchDirectory(table.spark) as scratch:
        changes = scratch.materialize(upserts.union(new_rejects))
        affected_loads = [
            load for (load,) in changes.select(LOAD_COLUMN).distinct().collect()
        ]
        if affected_loads:
            unchanged = table.read_with_loads(affected_loads).join(
                changes, _NATURAL_KEY, "left_anti"
            )
            table.replace_scattered_loads(
                changes.unionByName(unchanged), affected_loads
            )


def append_matched_plays(
    table: Table, log: DataFrame, catalog: DataFrame, batch_id: str | None = None
) -> None:
    """Append each play once to a `MATCHED_PLAYS` table, with the ids of its first catalog match.

    `source` is 'catalog' or 'none'. Unmatched plays go to a separate load for `rematch_plays`.
    """
    load_prefix = batch_id or generate_load_name()
    matched_load = f"{load_prefix}-matched"
    unmatched_load = f"{load_prefix}{_UNMATCHED_LOAD_SUFFIX}"
    matched = _with_catalog_ids(
        round_to_seconds(plays(log), "length"), catalog, "catalog"
    )
    load = (
        F.when(F.col("source") == "none", unmatched_load)
        .otherwise(matched_load)
        .alias(LOAD_COLUMN)
    )
    table.replace_loads(
        matched.select(*MATCHED_PLAYS.columns, load), [matched_load, unmatched_load]
    )


def rematch_plays(table: Table, late_catalog: DataFrame) -> None:
    """Backfill ids of unmatched plays from `late_catalog`, setting `source` to 'late' on a match."""
    unmatched_loads = [
        load for load in table.loads() if load.endswith(_UNMATCHED_LOAD_SUFFIX)
    ]
    existing = table.read_with_loads(unmatched_loads)
    unmatched = existing.filter("source = 'none'").drop(*_ID_COLUMNS)
    with ScratchDirectory(table.spark) as scratch:
        rematched = _with_catalog_ids(
            unmatched, scratch.materialize(late_catalog), "late"
        )
        table.replace_loads(
            existing.filter("source <> 'none'").unionByName(rematched), unmatched_loads
        )


def _with_catalog_ids(
    unmatched: DataFrame, catalog: DataFrame, source: str
) -> DataFrame:
    matched = with_first_match(
        unmatched, round_to_seconds(catalog, "duration"), "song_file", _ID_COLUMNS
    )
    match_source = F.when(F.isnull("song_file"), "none").otherwise(source)
    return matched.withColumn("source", match_source).drop("song_file")
