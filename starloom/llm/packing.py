"""Pack tokenized documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Documents are split only if they exceed the sequence capacity. Packing patterns are computed from
a histogram of chunk lengths, whose size depends on the capacity rather than the corpus. Chunks
are then assigned to the planned slots by rank, so the packing is global even though each task
sees only its own partition.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import unique_row_id
from starloom.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    segment_positions,
)
from starloom.llm.execution import (
    Columns,
    map_slices,
    checkpoint_to_scratch,
    text_or_empty,
    unpack_row,
    pack_row,
)
from starloom.llm.tokenizing import TOKEN_DTYPE, broadcast_tokenizer, worker_encoder
from starloom.operators.joins import lookup
from starloom.operators.literals import create_literal_df
from starloom.operators.numbering import number_rows
from starloom.storage.scratch import ScratchDirectory

_CHUNKS_DDL = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
)
_SLOTS_DDL = "length long, first long, pieces long, first_sequence long, repeats long, first_offset long"


def chunk_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into chunks of at most `capacity` tokens.

    Each chunk has a `doc_id`, its `start` and `length` within the document's `doc_tokens` tokens,
    and its `ids` as little-endian uint16, or uint32 if the vocabulary requires it. The `ids_crc32`
    checksum is always computed on the 32-bit representation.

    Null or empty text produces only `end_id`, and long texts are never truncated. Duplicate rows
    each produce their own chunks, and null ids are preserved. Empty input produces empty output,
    and other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)
    text = F.make_valid_utf8(text_or_empty()).alias("text")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text)
    return map_slices(
        texts, partial(_chunk_batch, tokenizer_broadcast, end_id, capacity), _CHUNKS_DDL
    )


def pack_chunks(chunks: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within it, both zero-based with no gaps.

    Requires `doc_id`, `start` and `length`; other columns are passed through. Chunks of equal
    length are assigned to slots by a hash of id and start, so results are deterministic. Adjacent
    sequences contain chunks of similar lengths and should be read in random order.
    """
    spark = chunks.sparkSession
    output_scratch = ScratchDirectory(spark)
    checkpointed = checkpoint_to_scratch(
        chunks.select(pack_row(), unique_row_id().alias("piece")), output_scratch
    )
    keys = checkpointed.select(
        "piece", "row.length", F.xxhash64("row.doc_id", "row.start").alias("key")
    )
    histogram = dict(keys.groupBy("length").count().limit(capacity + 1).collect())
    if not histogram.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")

    with ScratchDirectory(spark) as scratch:
        ranked = number_rows(keys.orderBy("length", "key", "piece"), "rank", scratch)
        slots = F.broadcast(
            create_literal_df(spark, _generate_slots(histogram, capacity), _SLOTS_DDL)
        )
        matched = ranked.join(slots, "length").filter(
            "rank >= first AND rank < first + pieces"
        )
        assignments = matched.selectExpr(
            "piece",
            "first_sequence + (rank - first) % repeats AS sequence_id",
            "first_offset + (rank - first) DIV repeats * length AS offset",
        )
        assignments = checkpoint_to_scratch(assignments, output_scratch)
    return unpack_row(
        lookup(checkpointed, assignments, ["piece"], "left"), "sequence_id", "offset"
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per sequence, with its token `ids` and its chunks' `doc_ids` and `lengths`.

    Sequences are padded to `capacity` unless their token count is already a power of two.
    """
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n")
    )
    token_ids = F.expr(
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids))"
    )
    bytes_per_token = F.expr("CAST(length(pieces[0].ids) DIV pieces[0].length AS INT)")
    padded_size = (
        F.expr(f"CAST(IF(bit_count(n) = 1, n, {capacity}) AS INT)") * bytes_per_token
    )
    pad_token = F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()).substr(
        F.lit(1), bytes_per_token
    )
    padded = F.call_function("rpad", token_ids, padded_size, pad_token)
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns that cover the histogram, each with the number of sequences it fills.

    Each pattern starts with the longest remaining chunk, saving shorter ones to fill gaps. It is
    repeated while enough chunks remain, which at least halves the remaining count of one length.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = Counter({longest: 1}) + solve_subset_sum(
            remaining, capacity - longest
        )
        remaining[longest] += 1
        repeats = min(remaining[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            remaining[length] -= copies * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def solve_subset_sum(length_counts: Mapping[int, int], max_total: int) -> Counter:
    """Return chunk counts by length that maximize the total length without exceeding `max_total`.

    Uses a bitset in which bit `s` is set if the sum `s` is reachable. Chunks of each length are
    added in groups of doubling size (binary splitting), in `length_counts` order, until an exact
    fit is found. Backtracking selects a group if the remaining sum is unreachable without it.
    """
    reachable = 1
    capacity_mask = (2 << max_total) - 1
    history = []
    for length, available in length_counts.items():
        if reachable >> max_total:
            break
        available = min(available, max_total // length)
        group_size = 1
        while available:
            group_size = min(group_size, available)
            history.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            available = available - group_size
            group_size = 2 * group_size

    selected = Counter()
    remaining_sum = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(history):
        if not prev_reachable >> remaining_sum & 1:
            selected[length] += group_size
            remaining_sum -= length * group_size
    return selected


def _generate_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield one `_SLOTS_DDL` row per pattern and length, with the range of ranks assigned to it."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(
            lengths,
            sizes_to_offsets([histogram[length] for length in lengths]).tolist(),
        )
    )
    sequence_id = 0
    for pattern, repeats in minimum_slack_patterns(histogram, capacity):
        offset = 0
        for length, copies in pattern.items():
            yield length, next_rank[
                length
            ], copies * repeats, sequence_id, repeats, offset
            next_rank[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats


def _chunk_batch(
    tokenizer: Broadcast, end_id: int, capacity: int, batch: pa.RecordBatch
) -> Columns:
    encoder = worker_encoder(tokenizer.value)
    data, offsets = flatten_bytes(encoder.encode(batch["text"]))
    offsets = offsets // TOKEN_DTYPE.itemsize
    token_ids = np.insert(data.view(TOKEN_DTYPE), offsets[1:], end_id)
    token_counts = np.diff(offsets) + 1
    chunk_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
    start = segment_positions(chunk_counts) * capacity
    length = np.minimum(token_counts[doc_indices] - start, capacity)
    chunk_offsets = sizes_to_offsets(length)
    stored_ids = (
        token_ids if max(encoder.greatest_id, end_id) >> 16 else token_ids.astype("<u2")
    )
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "start": start,
        "length": length,
        "ids_crc32": [
            zlib.crc32(token_ids[begin:end]) for begin, end in pairwise(chunk_offsets)
        ],
        "doc_tokens": token_counts[doc_indices],
        "ids": unflatten_bytes(
            stored_ids.view(np.uint8), chunk_offsets * stored_ids.itemsize
        ),
    }
