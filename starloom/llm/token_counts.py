"""Compute exact token counts for whole texts without materializing the tokens.

The tokenizer file is compiled into the transducers of `starloom.llm.transducers`. Counting is one
pass over the texts, without a shuffle.
"""

import json
import re
import sys
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from starloom.llm.arrays import unflatten_bytes, flatten_bytes
from starloom.llm.execution import (
    SLICE_BYTES,
    Columns,
    text_or_empty,
    with_computed_columns,
)
from starloom.llm.tokenizing import broadcast_tokenizer
from starloom.llm.transducers import (
    Kind,
    BpeTokenCounter,
    parse_byte_merges,
    find_pretoken_starts,
)

# Sentinel bytes that never occur in UTF-8. Each becomes its own pre-token, and thus one token.
_SPECIAL, _TEXT_END = b"\xfe", b"\xff"
# Both transducers reset after the first of these two bytes, regardless of the preceding input.
_SAFE_SPLIT_PATTERN = re.compile(rb"[!-~][ \n]")
_UNKNOWN = 0xFF
_NAMED_KINDS = {
    "stmd": Kind.STMD,
    "rv": Kind.RV,
    "e": Kind.E,
    "l": Kind.L,
    "'": Kind.QUOTE,
    " ": Kind.BLANK,
}
_KIND_EXAMPLES = {"a": Kind.LETTER, "1": Kind.DIGIT, "!": Kind.OTHER}


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add `n_tokens`, the token count of `text` according to a byte-level BPE tokenizer file.

    No BOS or EOS token is added, and a special token's string in a text counts as one token. Other
    tokenizer types are rejected. Null or empty text has 0 tokens, and long text is not truncated.
    Rows are counted independently, so duplicate rows and null ids are preserved, and empty input
    gives empty output. An existing `n_tokens` column is replaced.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)
    _require_plain_byte_level(json.loads(tokenizer_broadcast.value))
    text = F.make_valid_utf8(text_or_empty()).cast("binary")
    return with_computed_columns(
        docs,
        {"text": text},
        partial(_count_batch_tokens, tokenizer_broadcast),
        "n_tokens long",
    )


class TokenCounter:
    """A tokenizer compiled for counting tokens."""

    def __init__(self, definition: str) -> None:
        self._merger = BpeTokenCounter(parse_byte_merges(definition))
        added_tokens = [
            token["content"].encode()
            for token in json.loads(definition)["added_tokens"]
        ]
        longest_first = sorted(added_tokens, key=len, reverse=True) or [_SPECIAL]
        self._special = re.compile(b"|".join(map(re.escape, longest_first)))
        self._splitter = ByteLevel(add_prefix_space=False)
        self._kinds = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)
        for characters, kind in _NAMED_KINDS.items():
            self._kinds[list(characters.encode())] = kind
        # Decoding turns the two sentinel bytes into these surrogates.
        self._kinds[[0xDCFE, 0xDCFF]] = Kind.END

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the token count of each text. Texts must be valid UTF-8."""
        stream = self._special.sub(_SPECIAL, _TEXT_END.join([*texts, b""]))
        totals, running_total = [np.zeros(1, np.int64)], 0
        for chunk in _split_stream(stream):
            data = np.frombuffer(chunk, np.uint8)
            character_starts = np.flatnonzero(data & 0xC0 != 0x80)
            starts = character_starts[find_pretoken_starts(self._classify(chunk))]
            pretokens = unflatten_bytes(
                data, np.append(starts, len(data))
            ).dictionary_encode()
            token_counts = self._merger.count(*flatten_bytes(pretokens.dictionary))[
                pretokens.indices.to_numpy()
            ]
            cumulative_counts = running_total + np.cumsum(token_counts)
            totals.append(cumulative_counts[data[starts] == _TEXT_END[0]])
            running_total = cumulative_counts[-1]
        return np.diff(np.concatenate(totals)) - 1

    def _classify(self, stream: bytes) -> np.ndarray:
        """Classify each character, probing `tokenizers` for new ones to match its Unicode version."""
        utf32 = stream.decode(errors="surrogateescape").encode(
            "utf-32-le", "surrogatepass"
        )
        code_points = np.frombuffer(utf32, "<u4")
        for code_point in np.unique(
            code_points[self._kinds.take(code_points) == _UNKNOWN]
        ).tolist():
            pretokenize = self._splitter.pre_tokenize_str
            matching_kinds = (
                kind
                for x, kind in _KIND_EXAMPLES.items()
                if len(pretokenize(x + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matching_kinds, Kind.SPACE)
        return self._kinds.take(code_points)


_get_cached_counter = lru_cache(maxsize=1)(TokenCounter)


def _count_batch_tokens(tokenizer: Broadcast, batch: pa.RecordBatch) -> Columns:
    return {
        "n_tokens": _get_cached_counter(tokenizer.value).count(
            batch["text"].to_pylist()
        )
    }


def _split_stream(stream: bytes) -> Iterator[bytes]:
    """Split the stream into chunks at safe boundaries to limit memory use on very long texts."""
    start = 0
    while boundary := _SAFE_SPLIT_PATTERN.search(stream, start + 2 * SLICE_BYTES):
        yield stream[start : boundary.start() + 1]
        start = boundary.start() + 1
    yield stream[start:]


def _require_plain_byte_level(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in definition["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(
            "Only byte-level BPE with the standard split pattern can be compiled"
        )
