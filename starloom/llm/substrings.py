"""Remove every later occurrence of a long substring, with a distributed suffix array.

Suffixes are range-partitioned into buckets of about equal size using sampled splitters. One task
sorts each bucket with multikey quicksort, which makes duplicates adjacent. Skewed prefixes that
fill several buckets are salted across them, and a second, small step compares the first
occurrence of each window in those buckets to find cross-bucket duplicates.
`starloom.llm.suffixes` explains why a subset of the suffixes gives an exact result.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.keys import unique_row_id
from starloom.llm.arrays import (
    to_list_array,
    unflatten_bytes,
    flatten_bytes,
    splitmix64,
    sizes_to_offsets,
)
from starloom.llm.execution import (
    Columns,
    map_groups,
    map_slices,
    checkpoint_to_scratch,
    text_or_empty,
    unpack_row,
    pack_row,
    with_computed_columns,
)
from starloom.llm.suffixes import (
    SuffixLayout,
    Suffixes,
    build_anchored_suffixes,
    mark_repeated_windows,
)
from starloom.operators.joins import salted_join
from starloom.operators.numbering import number_rows
from starloom.session import get_shuffle_partitions
from starloom.storage.scratch import ScratchDirectory

# The splitters are broadcast, so the bucket count is capped. Beyond the cap, buckets grow instead.
MOST_BUCKETS = 1 << 21
_SAMPLES_PER_BUCKET = 32
_BUCKETS_PER_TASK = 8
_BLOCK_INPUT_BYTES = 8 << 20
_MOST_DIRECT_BUCKETS = 1 << 14
_MAX_ID = (1 << 63) - 1

_BLOCKS_DDL = "bucket int, places binary, rows binary"
_MATCHES_DDL = (
    "doc long, variant long, start int, end int, context binary, undecided array<int>"
)
_RESULT_DDL = (
    "n_bytes long, removed array<struct<start: long, end: long>>, kept_bytes binary"
)


def remove_repeated_substrings(
    docs: DataFrame, window: int = 100, bucket_bytes: int = 6 << 20
) -> DataFrame:
    """Remove each byte of `text` covered by a `window`-byte substring that also occurs earlier.

    Earlier means in a smaller `doc_id`, or at a lower offset in the same text. Matches may overlap
    and never cross texts. Adds `n_bytes`, the maximal `removed` spans as byte offsets, and
    `kept_bytes`, which is binary because a span may end inside a character. A task processes the
    suffixes of about `bucket_bytes` of text at a time, regardless of document length.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as
    one document and get the same result; different texts with the same id are ordered by CRC-32.
    Empty input gives empty output. Other columns are preserved unless an output column has the
    same name.
    """
    if window < 8:
        raise ValueError("The window must have at least 8 bytes")
    spark = docs.sparkSession
    layout = SuffixLayout(window)
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    text = text_or_empty().cast("binary")
    total_bytes, has_duplicate_ids = _profile_corpus(docs, doc, text)
    variant = F.crc32(text) if has_duplicate_ids else F.lit(0).cast("long")
    keys = [doc.alias("doc"), variant.alias("variant")]
    texts = docs.select(*keys, text.alias("text"))

    num_buckets = min(
        max(total_bytes // bucket_bytes, get_shuffle_partitions(spark)), MOST_BUCKETS
    )
    spans = _find_repeated_spans(
        texts.distinct() if has_duplicate_ids else texts,
        layout,
        total_bytes,
        num_buckets,
    )
    joined = salted_join(
        docs.select(*keys, pack_row()), spans, ["doc", "variant"], "left"
    )
    inputs = {"text": text_or_empty("row.text"), "spans": F.col("spans")}
    return unpack_row(
        with_computed_columns(joined, inputs, _remove_spans, _RESULT_DDL),
        "n_bytes",
        "removed",
        "kept_bytes",
    )


def _profile_corpus(docs: DataFrame, doc: Column, text: Column) -> tuple[int, bool]:
    """Return the total text size in bytes and whether any document id is duplicated."""
    stats_by_id = docs.groupBy(doc).agg(
        F.sum(F.length(text)).alias("size"), F.count("*").alias("rows")
    )
    total_bytes, max_rows_per_id = stats_by_id.agg(F.sum("size"), F.max("rows")).first()
    return total_bytes or 0, (max_rows_per_id or 0) > 1


def _find_repeated_spans(
    texts: DataFrame, layout: SuffixLayout, total_bytes: int, num_buckets: int
) -> DataFrame:
    """Return the possibly overlapping `spans` of repeated text for each document that has any."""
    spark = texts.sparkSession
    with ScratchDirectory(spark) as scratch:
        sampled_splitters = _sample_splitters(
            texts, layout, total_bytes, num_buckets, scratch
        )
        splitters = spark.sparkContext.broadcast(sampled_splitters)
        blocks = _partition_suffixes(texts, layout, splitters, num_buckets)
        matches = map_groups(
            blocks, ["bucket"], partial(_search_bucket, layout, splitters), _MATCHES_DDL
        )
        matches = checkpoint_to_scratch(matches, scratch)

        local_spans = matches.filter("context IS NULL").select(
            "doc", "variant", "start", "end"
        )
        spans = local_spans.unionByName(
            _find_cross_bucket_repeats(matches, layout.window)
        )
        spans_agg = F.collect_list(F.struct("start", "end")).alias("spans")
        spans_by_doc = (
            spans.repartition("doc", "variant").groupBy("doc", "variant").agg(spans_agg)
        )
        return checkpoint_to_scratch(spans_by_doc, ScratchDirectory(spark))


def _partition_suffixes(
    texts: DataFrame, layout: SuffixLayout, splitters: Broadcast, num_buckets: int
) -> DataFrame:
    """Shuffle the suffixes to their buckets in compressed blocks.

    With very many buckets, a block would hold too few suffixes to compress well. In that case
    they are first shuffled to groups of adjacent buckets and repacked there.
    """
    num_partitions = max(
        get_shuffle_partitions(texts.sparkSession), num_buckets // _BUCKETS_PER_TASK
    )
    buckets_per_group = (
        math.isqrt(num_buckets) if num_buckets > _MOST_DIRECT_BUCKETS else 1
    )
    pack = partial(_pack_texts, layout, splitters, buckets_per_group)
    blocks = map_slices(texts, pack, _BLOCKS_DDL, _BLOCK_INPUT_BYTES)
    if buckets_per_group > 1:
        salt = F.pmod(F.hash("places"), F.lit(buckets_per_group))
        grouped_blocks = blocks.repartition(
            num_partitions, "bucket", salt
        ).sortWithinPartitions("bucket")
        repack = partial(_repack_blocks, layout, splitters)
        blocks = map_slices(grouped_blocks, repack, _BLOCKS_DDL, _BLOCK_INPUT_BYTES)
    return blocks.repartitionById(num_partitions, "bucket")


def _sample_splitters(
    texts: DataFrame,
    layout: SuffixLayout,
    total_bytes: int,
    num_buckets: int,
    scratch: ScratchDirectory,
) -> np.ndarray:
    """Sample windows at a fixed stride and return quantiles of their anchored suffixes' prefixes."""
    stride = total_bytes // (num_buckets * _SAMPLES_PER_BUCKET) + 1
    first_pos = f"pmod(xxhash64(doc, variant), {stride}L) + 1"
    last_pos = f"length(text) - {layout.window - 1}"
    window_at = f"at -> substring(text, CAST(at AS INT), {layout.window})"
    windows = texts.filter(f"{first_pos} <= {last_pos}").selectExpr(
        f"explode(transform(sequence({first_pos}, {last_pos}, {stride}L), {window_at})) AS text"
    )

    def extract_prefixes(batch: pa.RecordBatch) -> Columns:
        return {
            "lead": build_anchored_suffixes(
                *flatten_bytes(batch["text"]), layout
            ).leads.tolist()
        }

    sample = map_slices(windows, extract_prefixes, "lead binary").withColumn(
        "id", unique_row_id()
    )
    ranked = number_rows(
        checkpoint_to_scratch(sample, scratch).orderBy("lead", "id"),
        "rank",
        scratch,
        start=1,
    )
    quantiles = (
        ranked.filter(F.col("rank") % _SAMPLES_PER_BUCKET == 0).select("lead").toArrow()
    )
    return np.sort(np.array(quantiles["lead"].to_pylist(), f"S{layout.lead}"))


def _bucket_range(
    suffixes: Suffixes, splitters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the last eligible bucket and the number of eligible buckets for each suffix."""
    prefixes = suffixes.leads
    last_bucket = np.searchsorted(splitters, prefixes, "right")
    return last_bucket, np.maximum(
        last_bucket - np.searchsorted(splitters, prefixes, "left"), 1
    )


def _pack_texts(
    layout: SuffixLayout, splitters: Broadcast, run: int, batch: pa.RecordBatch
) -> Columns:
    suffixes = build_anchored_suffixes(*flatten_bytes(batch["text"]), layout)
    positions = suffixes.places
    positions["variant"] = batch["variant"].to_numpy()[positions["doc"]]
    positions["doc"] = batch["doc"].to_numpy()[positions["doc"]]
    return _pack(suffixes, splitters.value, run)


def _repack_blocks(
    layout: SuffixLayout, splitters: Broadcast, parcels: pa.RecordBatch
) -> Columns:
    return _pack(_unpack(layout, parcels), splitters.value, 1)


def _unpack(layout: SuffixLayout, parcels: pa.RecordBatch | pa.Table) -> Suffixes:
    pairs = zip(parcels["places"], parcels["rows"])
    return Suffixes.unpack(
        layout, ((positions.as_py(), rows.as_py()) for positions, rows in pairs)
    )


def _pack(suffixes: Suffixes, splitters: np.ndarray, run: int) -> Columns:
    """Build one compressed block for each non-empty group of `run` adjacent buckets."""
    positions = suffixes.places
    last_bucket, num_eligible = _bucket_range(suffixes, splitters)
    salt = (
        splitmix64(
            splitmix64(positions["doc"].astype(np.uint64))
            + positions["anchor"].astype(np.uint64)
        )
        >> 1
    )
    bucket = (last_bucket - salt.astype(np.int64) % num_eligible) // run
    order = np.argsort(bucket, kind="stable")
    buckets, starts = np.unique(bucket[order], return_index=True)
    compressor = zstandard.ZstdCompressor()
    blocks = [
        suffixes[indices].pack(compressor) for indices in np.split(order, starts)[1:]
    ]
    return {
        "bucket": buckets,
        "places": [block[0] for block in blocks],
        "rows": [block[1] for block in blocks],
    }


def _search_bucket(
    layout: SuffixLayout, splitters: Broadcast, bucket: pa.Table
) -> Columns:
    """Return a bucket's repeated spans, followed by its candidates for cross-bucket matches."""
    suffixes = _unpack(layout, bucket)
    repeated = mark_repeated_windows(suffixes)
    positions = suffixes.places
    window = layout.window
    anchor = positions["anchor"]
    left = positions["left"]
    right = positions["right"]

    # All windows of a suffix cover its anchor, so the repeated ones form one contiguous span.
    matched = np.flatnonzero(repeated.any(axis=1))
    max_lookback = layout.reach - repeated[matched, ::-1].argmax(axis=1)
    min_lookback = repeated[matched].argmax(axis=1)
    collapsed = np.flatnonzero(positions["echo_end"])

    salted = np.flatnonzero(_bucket_range(suffixes, splitters.value)[1] > 1)
    lookback = np.arange(layout.reach + 1)
    covered = (lookback <= left[salted, None]) & (
        lookback >= window - right[salted, None]
    )
    undecided = covered & ~repeated[salted]
    salted, undecided = salted[undecided.any(axis=1)], undecided[undecided.any(axis=1)]

    num_decided = len(matched) + len(collapsed)
    output_indices = np.concatenate([matched, collapsed, salted])
    collapsed_starts = (anchor + right)[collapsed] - window + 1
    starts = [
        anchor[matched] - max_lookback,
        collapsed_starts,
        anchor[salted] - layout.before,
    ]
    ends = [
        anchor[matched] - min_lookback + window,
        positions["echo_end"][collapsed],
        (anchor + right)[salted],
    ]
    undecided_counts = np.concatenate(
        [np.zeros(num_decided, int), undecided.sum(axis=1)]
    )
    return {
        "doc": positions["doc"][output_indices],
        "variant": positions["variant"][output_indices],
        "start": np.concatenate(starts),
        "end": np.concatenate(ends),
        "context": [None] * num_decided
        + [row.tobytes() for row in suffixes.rows[salted]],
        "undecided": to_list_array(
            layout.before - np.nonzero(undecided)[1], undecided_counts
        ),
    }


def _find_cross_bucket_repeats(matches: DataFrame, window: int) -> DataFrame:
    """Find windows that are the first occurrence in their bucket but not globally.

    Each bucket emits a given window at most once.
    """
    candidates = matches.select("*", F.explode("undecided").alias("skip")).selectExpr(
        "doc",
        "variant",
        "start + skip AS start",
        f"substring(context, skip + 1, {window}) AS bytes",
    )
    rank = F.row_number().over(
        Window.partitionBy("bytes").orderBy("doc", "variant", "start")
    )
    duplicates = candidates.withColumn("rank", rank).filter("rank > 1")
    return duplicates.selectExpr("doc", "variant", "start", f"start + {window} AS end")


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    """Merge each text's overlapping or adjacent spans and remove the bytes they cover."""
    data, offsets = flatten_bytes(batch["text"])
    spans = batch["spans"].flatten()
    counts = pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
    doc_indices = np.repeat(np.arange(len(batch)), counts)
    starts, ends = (
        spans.field(name).to_numpy() + offsets[doc_indices] for name in ("start", "end")
    )
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = (np.diff(doc_indices, prepend=-1) != 0) | (
        starts > np.roll(max_ends, 1)
    )
    starts, ends, doc_indices = (
        starts[is_new_span],
        max_ends[np.roll(is_new_span, -1)],
        doc_indices[is_new_span],
    )

    segment_lengths = np.diff(
        np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    sizes = np.diff(offsets)
    removed_sizes = np.bincount(doc_indices, ends - starts, len(batch)).astype(np.int64)
    bounds = [starts - offsets[doc_indices], ends - offsets[doc_indices]]
    merged_spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return {
        "n_bytes": sizes,
        "removed": to_list_array(
            merged_spans, np.bincount(doc_indices, minlength=len(batch))
        ),
        "kept_bytes": unflatten_bytes(
            data[keep_mask], sizes_to_offsets(sizes - removed_sizes)
        ),
    }
