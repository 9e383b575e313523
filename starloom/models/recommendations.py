"""Recommend unplayed artists based on what listeners with similar taste play.

Listeners are grouped into communities by the artists they have in common. Each community has an
artist chart, and a listener gets its top entries that they have not played. Unlike scoring every
listener against every artist, the cost is proportional to the size of the listening history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.analytics.artists import get_listener_artist_pairs
from starloom.functions.times import start_of_day_ms
from starloom.graphs.communities import Communities, detect_bipartite_communities
from starloom.operators.joins import lookup, salted_join
from starloom.operators.numbering import number_rows
from starloom.operators.ranking import top_per_group
from starloom.storage.scratch import ScratchDirectory

# The chart across all listeners, used as a fallback when a community's chart is too short.
_GLOBAL_CHART_ID = -1
_ENTRIES_PER_PAGE = 8


def recommend_artists(
    events_df: DataFrame, cutoff_date: date, top_n: int = 10
) -> DataFrame:
    """Recommend `top_n` unplayed artists to each listener with plays before `cutoff_date`.

    Only plays before the cutoff are used. A listener gets fewer artists only if none remain.
    Returns user_id, place, artist and score, which is the smoothed share of the listener's
    community that plays the artist.
    """
    scratch = ScratchDirectory(events_df.sparkSession)
    history_df = scratch.materialize(
        get_listener_artist_pairs(
            events_df.filter(f"ts < {start_of_day_ms(cutoff_date)}")
        )
    )
    communities = detect_bipartite_communities(history_df, "user_id", "artist", scratch)
    sorted_df = _build_artist_charts(history_df, communities).orderBy(
        "chart", F.desc("support"), "artist"
    )
    charts_df = number_rows(sorted_df, "position", scratch)

    sizes_df = communities.members.groupBy("community").agg(
        F.expr("count(*) AS scene_size")
    )
    listeners_df = salted_join(communities.members, sizes_df, ["community"])
    unplayed_df = _generate_candidates(listeners_df, charts_df, top_n).join(
        history_df, history_df.columns, "left_anti"
    )
    support_df = unplayed_df.groupBy("user_id", "artist", "scene_size").agg(
        F.expr("max(support) AS support")
    )
    top_df = top_per_group(
        support_df, ["user_id"], [F.desc("support"), "artist"], top_n
    )
    return top_df.selectExpr(
        "user_id", "place", "artist", "support / (scene_size + 1) AS score"
    )


def _build_artist_charts(history_df: DataFrame, communities: Communities) -> DataFrame:
    """Compute artist support per chart: community listener count plus global listener share."""
    listener_count = max(communities.members.count(), 1)
    global_shares_df = communities.items.selectExpr(
        "artist", f"degree / {listener_count} AS share"
    )
    community_history_df = lookup(history_df, communities.members, ["user_id"])
    community_counts_df = community_history_df.groupBy("community", "artist").count()
    return (
        community_counts_df.join(global_shares_df, "artist")
        .selectExpr("community AS chart", "artist", "count + share AS support")
        .union(global_shares_df.selectExpr(str(_GLOBAL_CHART_ID), "artist", "share"))
    )


def _generate_candidates(
    listeners_df: DataFrame, charts_df: DataFrame, top_n: int
) -> DataFrame:
    """Return candidates covering a chart's first n + `top_n` entries, given n played artists."""
    chart_bounds_df = charts_df.groupBy("chart").agg(
        F.expr("min(position) AS head"), F.expr("max(position) AS tail")
    )
    depths_df = listeners_df.selectExpr(
        "user_id", "scene_size", "community AS chart", f"degree + {top_n} AS depth"
    )
    is_too_short = "head + depth - 1 > tail"
    charts_sql = f"explode(IF({is_too_short}, array(chart, {_GLOBAL_CHART_ID}), array(chart))) AS chart"
    last_position = "least(head + depth - 1, tail)"
    pages_sql = f"explode(sequence(head DIV {_ENTRIES_PER_PAGE}, {last_position} DIV {_ENTRIES_PER_PAGE}))"
    listener_charts_df = salted_join(depths_df, chart_bounds_df, ["chart"]).selectExpr(
        "user_id", "scene_size", "depth", charts_sql
    )
    listener_pages_df = salted_join(
        listener_charts_df, chart_bounds_df, ["chart"]
    ).selectExpr("user_id", "scene_size", "chart", f"{pages_sql} AS page")
    paged_charts_df = charts_df.withColumn(
        "page", F.expr(f"position DIV {_ENTRIES_PER_PAGE}")
    )
    return salted_join(listener_pages_df, paged_charts_df, ["chart", "page"])
