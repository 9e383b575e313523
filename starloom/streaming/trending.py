"""Rank the most played artists over sliding windows without unbounded streaming state.

Each batch's plays are counted per artist and six-hour slot, then partitioned by event day. A window
spans four slots, so a batch only aggregates stored counts from its own and adjacent days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.times import HOUR_MS, epoch_ms_to_timestamp, floor_to
from starloom.operators.ranking import top_per_group
from starloom.plans.events import plays
from starloom.schema import BIGINT, INT, TIMESTAMP, Field, TableSpec
from starloom.storage.days import append_by_day, collect_event_days, list_loads_for_days
from starloom.storage.scratch import ScratchDirectory
from starloom.storage.table import LOAD_COLUMN, Table
from starloom.streaming.runner import StreamRun, get_batch_load_name
from starloom.streaming.totals import newest_totals

TRENDING_ARTISTS = TableSpec(
    "trending_artists",
    (
        Field("window_start", TIMESTAMP),
        Field("place", INT),
        Field("artist"),
        Field("plays", BIGINT),
    ),
)
# `ts` is the start of the slot.
SLOT_PLAYS = TableSpec(
    "artist_slot_plays", (Field("ts", BIGINT), Field("artist"), Field("plays", BIGINT))
)

_TOTAL_KEYS = ("window_start", "artist")
_WINDOW_MS = 24 * HOUR_MS
_SLOT_MS = 6 * HOUR_MS
# Maximum difference between the start times of two slots in the same window.
_WINDOW_OVERLAP_MS = _WINDOW_MS - _SLOT_MS


def start_trending_artists(
    log: DataFrame, leaders: Table, counts: Table, run: StreamRun, places: int = 5
) -> StreamingQuery:
    """Maintain the top artists for 24-hour windows that slide every 6 hours.

    Rankings go to `leaders`, a `TRENDING_ARTISTS` table. Play counts are persisted in `counts`, a
    `SLOT_PLAYS` table, so plays are counted no matter how late they arrive.
    """

    def rank_batch(events_df: DataFrame, batch_id: int) -> None:
        plays_df = plays(events_df).select("ts", "artist").dropna()
        update_top_artists(leaders, counts, places, plays_df, batch_id)

    return run.start_events(log, ("page", "ts", "artist"), rank_batch)


def update_top_artists(
    leaders: Table, counts: Table, places: int, batch_df: DataFrame, batch_id: int
) -> None:
    """Store a batch's play counts and update the rankings. Replaying a batch is idempotent.

    An artist can only enter the top N by gaining plays, so it is enough to compare the previous
    top N with the top N of the changed totals.
    """
    slot_groups = batch_df.groupBy(floor_to("ts", _SLOT_MS).alias("ts"), "artist")
    with ScratchDirectory(batch_df.sparkSession) as scratch:
        new_counts_df = scratch.materialize(
            slot_groups.agg(F.expr("count(*) AS plays"))
        )
        load_name = get_batch_load_name(batch_id)
        append_by_day(
            counts, new_counts_df, collect_event_days(new_counts_df), load_name
        )
        overlapping_loads = list_loads_for_days(
            counts,
            collect_event_days(new_counts_df, _WINDOW_OVERLAP_MS),
            before=load_name,
        )
        changed_df = _compute_changed_totals(
            new_counts_df, counts.read_with_loads(overlapping_loads).drop(LOAD_COLUMN)
        )
        candidates_df = newest_totals(
            leaders, _get_top_artists(changed_df, places).drop("place"), _TOTAL_KEYS
        )
        leaders.replace(
            _get_top_artists(candidates_df, places).select(*TRENDING_ARTISTS.columns)
        )


def _get_top_artists(totals_df: DataFrame, places: int) -> DataFrame:
    return top_per_group(
        totals_df, ["window_start"], [F.desc("plays"), "artist"], places
    )


def _compute_changed_totals(new: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the total play count for each (window, artist) pair that has new plays."""
    slots_df = new.selectExpr("*", "true AS is_new").union(
        existing_df.selectExpr("*", "false")
    )
    windows_df = slots_df.selectExpr(
        "*", f"explode(sequence(ts - {_WINDOW_OVERLAP_MS}, ts, {_SLOT_MS})) AS start"
    )
    totals_df = windows_df.groupBy(
        epoch_ms_to_timestamp("start").alias("window_start"), "artist"
    ).agg(F.expr("sum(plays) AS plays"), F.expr("any(is_new) AS is_new"))
    return totals_df.filter("is_new").drop("is_new")
