"""Convert pairs of chosen and rejected conversations into preference training examples.

The common prefix of the two conversations is the prompt, which is rendered and tokenized once.
The remaining turns on each side form that side's completion. Its loss mask is 1 on the assistant's
tokens, including the end-of-turn token.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.arrays import (
    to_list_array,
    flatten_bytes,
    sizes_to_offsets,
    segment_sums,
)
from starloom.llm.execution import Columns, map_slices, text_or_empty
from starloom.llm.tokenizing import TOKEN_DTYPE, broadcast_tokenizer, worker_encoder

_SIDES = ("chosen", "rejected")
_PARTS = ("prompt", *_SIDES)
_EXAMPLES_DDL = (
    "conv_id long, page long, pages long, prompt_turns int, "
    "prompt string, chosen string, rejected string, "
    "prompt_ids array<int>, chosen_ids array<int>, rejected_ids array<int>, "
    "chosen_mask array<tinyint>, rejected_mask array<tinyint>, trainable boolean"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: `before_role`, role, `after_role`, text, `end_of_turn` token."""

    before_role: str = "<|"
    after_role: str = "|>\n"
    end_of_turn: str = "<|endoftext|>"
    learned_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer: str,
    template: ChatTemplate = ChatTemplate(),
    page_turns: int = 1024,
) -> DataFrame:
    """Build one example per `conv_id` from two tables of `conv_id`, `turn`, `role` and `text`.

    Each example has the `prompt`, `chosen` and `rejected` texts, their token `_ids`, a loss `_mask`
    per completion, and the number of `prompt_turns`. It is `trainable` if both completions contain
    target tokens. Special tokens inside a text are encoded as plain text and cannot end a turn.

    Long conversations are paginated to bound task memory: every `page_turns` turns of a side,
    regardless of their numbering, start a new row with the next `page`. Concatenating the pages in
    order gives the full prompt and completions. `pages`, `prompt_turns` and `trainable` are
    conversation-level values repeated on each row. A row is a complete example only if `pages` is 1.

    Turns are deduplicated and sorted by number, role and text. A null number sorts first on page 0,
    a null role becomes `unknown` and a null text is treated as empty. A turn with a null `conv_id`
    forms its own conversation. Identical conversations have no completions, and an unpaired one has
    no prompt; neither is trainable. Empty input gives empty output, and other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(chosen.sparkSession, tokenizer)
    end_id = Tokenizer.from_str(tokenizer_broadcast.value).token_to_id(
        template.end_of_turn
    )
    if end_id is None:
        raise ValueError(f"The tokenizer has no token {template.end_of_turn}")

    turns = _normalize_turns(chosen, "chosen", page_turns).union(
        _normalize_turns(rejected, "rejected", page_turns)
    )
    buckets = turns.groupBy("key", "stretch").agg(*map(_collect_messages, _SIDES))
    with_offsets = buckets.join(
        _compute_turn_offsets(buckets, page_turns), ["key", "stretch"], "left"
    )
    single_page = with_offsets.filter("chosen_before IS NULL").selectExpr(
        "key", "0L AS page", *_SIDES
    )
    paginated = _paginate_turns(
        with_offsets.filter("chosen_before IS NOT NULL"), page_turns
    )
    stats = _page_stats(template, page_turns)
    pages = single_page.withColumns(stats).unionByName(
        _with_conversation_stats(paginated, stats)
    )

    pages = pages.withColumn("prompt_turns", F.coalesce("fork", "turns").cast("int"))
    prefix_length_sql = f"CAST(least(greatest(prompt_turns - page * {page_turns}, 0), {page_turns}) AS INT)"
    examples = pages.withColumn("common", F.expr(prefix_length_sql)).selectExpr(
        "try_cast(key AS BIGINT) AS conv_id",
        "page",
        "pages",
        "prompt_turns",
        "least(chosen_learned, rejected_learned) > prompt_turns AS trainable",
        "slice(chosen, 1, common) AS prompt",
        "slice(chosen, common + 1, size(chosen)) AS chosen",
        "slice(rejected, common + 1, size(rejected)) AS rejected",
    )
    return map_slices(
        examples,
        partial(_render_examples, tokenizer_broadcast, template, end_id),
        _EXAMPLES_DDL,
    )


def _normalize_turns(turns: DataFrame, side: str, page_turns: int) -> DataFrame:
    message = F.struct(
        F.make_valid_utf8(
            F.coalesce(F.col("role").cast("string"), F.lit("unknown"))
        ).alias("role"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    entry = F.struct(F.col("turn").cast("long").alias("turn"), message.alias("message"))
    fallback_key = F.concat(F.lit("?"), F.hex(F.xxhash64(entry)))
    return turns.select(
        F.coalesce(F.col("conv_id").cast("long").cast("string"), fallback_key).alias(
            "key"
        ),
        F.expr(f"coalesce(CAST(turn AS BIGINT) DIV {page_turns}, 0) AS stretch"),
        F.lit(side).alias("side"),
        entry.alias("entry"),
    )


def _collect_messages(side: str) -> Column:
    entries = F.collect_set(F.when(F.col("side") == side, F.col("entry")))
    return F.sort_array(entries)["message"].alias(side)


def _compute_turn_offsets(buckets: DataFrame, page_turns: int) -> DataFrame:
    """Count each side's turns before each turn-number bucket (`stretch`), shuffling only counts.

    Single-bucket conversations that fit on one page are omitted, as they need no further shuffle.
    The keys are non-nullable, so all consumers of the buckets reuse one shuffle of the turns.
    """
    sizes = buckets.select(
        "key", "stretch", *(F.size(side).alias(side) for side in _SIDES)
    )
    conversation_window = Window.partitionBy("key")
    running_window = conversation_window.orderBy("stretch")
    offset_cols = [
        (F.sum(side).over(running_window) - F.col(side)).alias(f"{side}_before")
        for side in _SIDES
    ]
    fits_one_page = (F.count("*").over(conversation_window) == 1) & (
        F.greatest(*_SIDES) <= page_turns
    )
    offsets = sizes.select("key", "stretch", *offset_cols, fits_one_page.alias("fits"))
    return offsets.filter("NOT fits").drop("fits")


def _paginate_turns(buckets: DataFrame, page_turns: int) -> DataFrame:
    """Regroup buckets into pages, using their offsets to rank each turn within its side."""

    def rank_turns_sql(side: str) -> str:
        turn_sql = f"struct('{side}' AS side, struct({side}_before + i AS rank, m AS message) AS entry)"
        return f"transform({side}, (m, i) -> {turn_sql})"

    turns = buckets.selectExpr(
        "key", f"inline(concat({', '.join(map(rank_turns_sql, _SIDES))}))"
    )
    page = F.expr(f"coalesce(entry.rank DIV {page_turns}, 0) AS page")
    return turns.groupBy("key", page).agg(*map(_collect_messages, _SIDES))


def _page_stats(template: ChatTemplate, page_turns: int) -> dict[str, Column]:
    """Return per-page statistics, with turns counted from the start of the conversation.

    `fork` is the number of turns before the page's first mismatch, or null if the sides match.
    `<side>_learned` is the 1-based position of the page's last `learned_role` turn, or 0 if none.
    """
    page_offset = F.col("page") * page_turns
    turns_equal = F.zip_with(*_SIDES, lambda a, b: a.eqNullSafe(b))
    first_mismatch = F.array_position(turns_equal, False) - 1

    def find_last_target_turn(side: str) -> Column:
        from_end = F.array_position(
            F.reverse(F.col(side)["role"]), template.learned_role
        )
        return F.when(
            from_end > 0, page_offset + F.size(side) - from_end + 1
        ).otherwise(0)

    return {
        "pages": F.col("page") + 1,
        "turns": page_offset + F.size("chosen"),
        "fork": F.when(first_mismatch >= 0, page_offset + first_mismatch),
        **{f"{side}_learned": find_last_target_turn(side) for side in _SIDES},
    }


def _with_conversation_stats(pages: DataFrame, stats: dict[str, Column]) -> DataFrame:
    """Add conversation-level statistics to each page: the min of `fork` and max of the others."""
    conversation_window = Window.partitionBy("key")
    aggregates = [
        (F.min if name == "fork" else F.max)(name).over(conversation_window).alias(name)
        for name in stats
    ]
    conversation_stats = (
        pages.withColumns(stats).drop(*_SIDES).select("key", "page", *aggregates)
    )
    return pages.join(conversation_stats, ["key", "page"], "left")


def _render_examples(
    tokenizer: Broadcast, template: ChatTemplate, end_id: int, batch: pa.RecordBatch
) -> Columns:
    encoder = worker_encoder(tokenizer.value, special_as_text=True)
    columns = {name: batch[name] for name in batch.schema.names if name not in _PARTS}
    for part in _PARTS:
        turn_counts = pc.list_value_length(batch[part]).to_numpy()
        roles, texts = (
            field.cast(pa.string()) for field in batch[part].flatten().flatten()
        )
        headers = pc.binary_join_element_wise(
            template.before_role, roles, template.after_role, ""
        )
        rendered = pc.binary_join_element_wise(headers, texts, template.end_of_turn, "")

        # Encode headers and texts separately so that no token crosses a loss mask boundary.
        interleaved_indices = np.arange(2 * len(texts)).reshape(2, -1).T.ravel()
        segments = pa.concat_arrays([headers, texts]).take(interleaved_indices)
        data, offsets = flatten_bytes(encoder.encode(segments))
        offsets = offsets // TOKEN_DTYPE.itemsize
        token_ids = np.insert(data.view(TOKEN_DTYPE), offsets[2::2], end_id)
        sizes = np.diff(offsets).reshape(-1, 2) + [0, 1]
        is_target = pc.equal(roles, template.learned_role).to_numpy(
            zero_copy_only=False
        )
        loss_mask = np.repeat(
            np.outer(is_target, [0, 1]).astype(np.int8), sizes.ravel()
        )

        token_counts = segment_sums(sizes.sum(axis=1), sizes_to_offsets(turn_counts))
        columns[part] = pc.binary_join(to_list_array(rendered, turn_counts), "")
        columns[f"{part}_ids"] = to_list_array(token_ids, token_counts)
        if part != "prompt":
            columns[f"{part}_mask"] = to_list_array(loss_mask, token_counts)
    return columns
