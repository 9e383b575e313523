"""Encode texts as token ids using a `tokenizers` file and a per-worker cache of encoded words."""

import os
import re
import struct
from functools import lru_cache
from itertools import islice
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starloom.llm.arrays import unflatten_bytes, flatten_bytes
from starloom.storage import filesystem

TOKEN_DTYPE = np.dtype("<u4")
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 64
_PROBE_TEXT = "It's a test, isn't it?  Yes...\n\n Two  gaps\t, 3.14 and 12 345\nÄpfel: 'tis ΟΔΟΣ Да! x."
# The letters of the Latin and Cyrillic alphabets.
_LETTERS = list(filter(str.isalpha, map(chr, [*range(0x250), *range(0x400, 0x480)])))
_LETTER_LEAD_BYTES = bytes([*range(0xC3, 0xCA), 0xD0, 0xD1])
# The multiplication and division signs fall within the letter range, and the lowercase form of
# U+0130 ends in a combining mark.
_NON_LETTER_TRAIL_BYTES = "×÷İ".encode()[1::2]
_CLOSING_PUNCTUATION = b".,;:!?)#$%&*"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition. A bare file name is resolved against TOKENIZER_DIR."""
    if "/" not in path:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Give the full path of {path}, or set TOKENIZER_DIR to its folder"
            )
        path = f"{os.environ['TOKENIZER_DIR']}/{path}"
    definition = (
        filesystem.read_text(spark, path)
        if ":/" in path
        else Path(path).read_text("utf-8")
    )
    return spark.sparkContext.broadcast(definition)


class Encoder:
    """Produces the same ids as `tokenizers`, without BOS or EOS tokens, several times faster.

    Texts are split where the standard pre-tokenizer patterns would split them anyway, and the
    pieces are looked up in a cache. On a cache miss, a plain word is mapped to the tokenizer's
    alphabet and passed directly to its model. If this fast path changes the ids of a probe text,
    as it may with an unusual tokenizer, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str, special_as_text: bool = False) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = special_as_text
        self.greatest_id = max(tokenizer.get_vocab().values())
        self._known: dict[bytes, bytes] = {}
        self._spelling = _spelling(tokenizer)
        letters = "".join(map(chr, self._spelling)).strip()
        self._plain_word = re.compile(f" ?[{letters}]+" if letters else "(?!)")

        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([_PROBE_TEXT, *added_tokens])
        self._may_cut = self._by_words(probe).equals(self._whole(probe))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed as little-endian unsigned 32-bit integers."""
        return self._by_words(texts) if self._may_cut else self._whole(texts)

    def _whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [_pack_ids(self._ids(text)) for text in texts.to_pylist()],
            pa.large_binary(),
        )

    def _by_words(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        split_points = _find_safe_split_points(data, offsets)
        words = unflatten_bytes(data, split_points).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return unflatten_bytes(
            ids, word_offsets[np.searchsorted(split_points, offsets)]
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        if len(self._known) > _MAX_CACHED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._known = dict(islice(self._known.items(), _MAX_CACHED_WORDS // 2))
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, words))
        tokenize = self._tokenizer.model.tokenize
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            word = words[index].decode()
            if self._plain_word.fullmatch(word):
                ids = [token.id for token in tokenize(word.translate(self._spelling))]
            else:
                ids = self._ids(word)
            encoded[index] = _pack_ids(ids)
            if len(word) <= _MAX_CACHED_WORD_LENGTH:
                self._known[words[index]] = encoded[index]
        return pa.array(encoded, pa.large_binary())

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def worker_encoder(definition: str, special_as_text: bool = False) -> Encoder:
    """Return this Python worker's encoder, whose word cache is reused across tasks."""
    return Encoder(definition, special_as_text)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space, and each letter that never splits a word, to its pre-tokenized form."""

    def pretokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    if tokenizer.pre_tokenizer is None:
        return {}
    probe_results = {ord(letter): pretokenize(f"a{letter}a") for letter in _LETTERS}
    char_map = {
        code_point: pieces[0][1:-1]
        for code_point, pieces in probe_results.items()
        if len(pieces) == 1
    }
    return char_map | {ord(" "): pretokenize(" a")[-1][:-1]}


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find split offsets between a word and a space, a single newline or closing punctuation."""
    padded = np.pad(data, 3)

    def match_bytes(values: bytes) -> np.ndarray:
        return np.isin(np.arange(256), list(values)).take(padded)

    # Masks of bytes guaranteed to start or end a non-whitespace character, or to end a letter.
    visible_ascii = match_bytes(bytes(range(0x21, 0x7F)))
    letter_lead = match_bytes(_LETTER_LEAD_BYTES)
    letter_end = match_bytes(ascii_letters.encode()) | np.roll(
        letter_lead, 1
    ) & ~match_bytes(_NON_LETTER_TRAIL_BYTES)
    follows_non_space = np.roll(visible_ascii | letter_end, 1)
    starts_non_space = visible_ascii | letter_lead

    line_end = (padded == ord("\n")) & follows_non_space
    split_mask = (padded == ord(" ")) & (
        follows_non_space | np.roll(starts_non_space, -1)
    )
    split_mask |= line_end | np.roll(line_end, 1) & starts_non_space
    split_mask |= match_bytes(_CLOSING_PUNCTUATION) & np.roll(letter_end, 1)
    split_mask[offsets + 3] = True
    return np.flatnonzero(split_mask[3:])
