"""Fuzzy-match plays to the catalog, tolerating typos and case, whitespace or Unicode variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import fold
from starloom.operators.edit_distance import edit_distance_join
from starloom.operators.ranking import first_per_group
from starloom.plans.events import plays
from starloom.plans.matching import NAME_JOIN_KEYS, alias_catalog_keys


def find_fuzzy_matches(
    log: DataFrame, catalog: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Find the closest catalog row for each played artist and song with no exact name match.

    After normalization, artists must be equal and titles within an edit distance of `max_edits`.
    Candidates are ranked by edit distance, then song_file. Returns artist, song, the matched
    song_id and title, edits and the number of plays that the match would recover.
    """
    named_plays = plays(log).dropna(subset=list(NAME_JOIN_KEYS))
    play_counts = named_plays.groupBy(*NAME_JOIN_KEYS).agg(F.expr("count(*) AS plays"))
    unmatched = play_counts.join(
        alias_catalog_keys(catalog, NAME_JOIN_KEYS).distinct(),
        list(NAME_JOIN_KEYS),
        "left_anti",
    )
    records = catalog.select("artist_name", "title", "song_id", "song_file")
    normalized_catalog = first_per_group(
        _normalize_match_keys(records, "artist_name", "title"),
        ["folded_artist", "folded_title"],
        ["song_file"],
    )
    candidates = edit_distance_join(
        _normalize_match_keys(unmatched, "artist", "song"),
        normalized_catalog,
        keys=["folded_artist"],
        probe_text="folded_song",
        target_text="folded_title",
        max_edits=max_edits,
    )
    best_matches = first_per_group(candidates, NAME_JOIN_KEYS, ["edits", "song_file"])
    return best_matches.select("artist", "song", "song_id", "title", "edits", "plays")


def _normalize_match_keys(
    df: DataFrame, artist_column: str, title_column: str
) -> DataFrame:
    normalized = df.withColumns(
        {
            "folded_artist": fold(artist_column),
            f"folded_{title_column}": fold(title_column),
        }
    )
    return normalized.filter(f"folded_artist <> '' AND folded_{title_column} <> ''")
