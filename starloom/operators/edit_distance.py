"""Fuzzy join on Levenshtein distance without an all-pairs comparison.

Uses the partition filter from Pass-Join (Li, Deng, Wang and Feng, VLDB 2012). If a string is split
into k + 1 segments, k edits leave at least one segment unchanged, shifted by a bounded offset.
Probing a small number of substrings is therefore enough to find every match.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def edit_distance_join(
    probe_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    probe_text: str,
    target_text: str,
    max_edits: int,
) -> DataFrame:
    """Return the distinct row pairs with equal keys and an edit distance of at most `max_edits`.

    An edit inserts, deletes or replaces one code point. The distance is added as `edits`.
    """
    num_segments = max_edits + 1
    segment_start = f"(_piece * _length) DIV {num_segments}"
    segment_length = f"((_piece + 1) * _length) DIV {num_segments} - {segment_start}"
    target_segments_df = target_df.selectExpr(
        "*",
        f"length({target_text}) AS _length",
        f"explode(sequence(0, {max_edits})) AS _piece",
    ).withColumn(
        "_part",
        F.expr(
            f"substring({target_text}, int({segment_start} + 1), int({segment_length}))"
        ),
    )

    probe_structs = ", ".join(
        f"named_struct('_length', length({probe_text}) - {length_diff}, "
        f"'_piece', {segment}, '_shift', {shift})"
        for length_diff, segment, shift in _enumerate_segment_probes(max_edits)
    )
    probe_segments_df = (
        probe_df.selectExpr("*", f"inline(array({probe_structs}))")
        .filter(f"_length >= 0 AND {segment_start} + _shift >= 0")
        .withColumn(
            "_part",
            F.expr(
                f"substring({probe_text}, int({segment_start} + _shift + 1), int({segment_length}))"
            ),
        )
    )
    segment_keys = ["_part", "_length", "_piece"]
    candidates_df = probe_segments_df.join(
        target_segments_df, [*keys, *segment_keys]
    ).drop("_shift", *segment_keys)
    distances_df = candidates_df.withColumn(
        "edits", F.levenshtein(probe_text, target_text, max_edits)
    )
    return distances_df.filter("edits >= 0").distinct()


def _enumerate_segment_probes(max_edits: int) -> Iterator[tuple[int, int, int]]:
    """Yield (probe length minus target length, segment index, shift) for each possible match.

    Some unchanged segment has at most one edit per segment before it and one per segment after it.
    """
    for length_diff in range(-max_edits, max_edits + 1):
        for segment in range(max_edits + 1):
            for shift in range(-segment, segment + 1):
                if abs(length_diff - shift) <= max_edits - segment:
                    yield length_diff, segment, shift
