"""Encode texts to the same token ids as the ``tokenizers`` library, using a word-level cache."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from blotter.llm.batches import as_objects, get_bytes_and_offsets

ID_TYPE = np.dtype("<u4")

# The cache uses about 100 MB per Python worker. It holds words shorter than 24 bytes with at most 12 token ids.
_SLOT_BITS = 21
_KEY_BYTES = 24
_CACHED_IDS = 12
_BYTE_PREFIX_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)

# The Latin, Greek and Cyrillic letters. No two of them combine under Unicode normalisation.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_GRAPHIC_ASCII_BYTES = bytes(range(0x21, 0x7F))
# Leading UTF-8 bytes of non-whitespace characters.
_VISIBLE_BYTES = _GRAPHIC_ASCII_BYTES + bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
# Bit flags for the type of boundary between two adjacent bytes.
_BEFORE_BREAK = 1
_BEFORE_MARK = 2
_AFTER_BREAK = 4
_AFTER_SPACE = 8
_PROBE_TEXT = "It's  a test,\n\n of 12 345 naïve\twords .   New York: 3.5; so?\nYes! "


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


class _WordCache:
    """A fixed-size, direct-mapped cache keyed by a word's bytes. A collision evicts the existing entry."""

    def __init__(self, vocabulary_size: int) -> None:
        self._keys = np.zeros((2**_SLOT_BITS, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros(
            (2**_SLOT_BITS, _CACHED_IDS), np.min_scalar_type(vocabulary_size)
        )
        self._counts = np.zeros(2**_SLOT_BITS, np.uint8)

    def look_up(self, words: pa.Array, encode: Callable[[str], list[int]]) -> pa.Array:
        """Return the ids of each of the distinct, non-empty ``words`` as bytes, calling ``encode`` on cache misses."""
        data, word_offsets = get_bytes_and_offsets(words)
        lengths = np.diff(word_offsets)
        shifts = np.arange(0, _KEY_BYTES, 8)
        blocks = np.ndarray(
            len(data) + _KEY_BYTES - 7,
            "<u8",
            np.pad(data, (0, _KEY_BYTES)),
            strides=(1,),
        )
        keys = (
            blocks[word_offsets[:-1, None] + shifts]
            & _BYTE_PREFIX_MASKS[np.clip(lengths[:, None] - shifts, 0, 8)]
        )
        keys[:, -1] |= lengths.astype(np.uint64) << np.uint64(56)
        slots = (
            ((keys ^ keys >> np.uint64(29)) @ _HASH_MULTIPLIERS)
            >> np.uint64(64 - _SLOT_BITS)
        ).astype(np.int64)
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1) & (
            lengths < _KEY_BYTES
        )
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        hit_counts = self._counts[slots[hits]]
        hit_ids = self._ids.take(slots[hits], axis=0)[
            np.arange(_CACHED_IDS) < hit_counts[:, None]
        ]

        encoded = list(map(encode, as_objects(words.take(misses))))
        counts = np.fromiter(map(len, encoded), np.int64)
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        cacheable = np.flatnonzero(
            (counts <= _CACHED_IDS) & (lengths[misses] < _KEY_BYTES)
        )
        target_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        to_cache = cacheable[first_indices]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[misses[to_cache]],
            counts[to_cache],
        )
        starts = (np.cumsum(counts) - counts)[to_cache]
        self._ids[target_slots] = np.pad(ids, (0, _CACHED_IDS))[
            starts[:, None] + np.arange(_CACHED_IDS)
        ]

        id_offsets = ID_TYPE.itemsize * np.cumsum(
            np.concatenate([[0], hit_counts, counts])
        )
        buffers = [
            None,
            pa.py_buffer(id_offsets),
            pa.py_buffer(np.concatenate([hit_ids, ids], dtype=ID_TYPE)),
        ]
        result_indices = (
            np.where(is_hit, np.cumsum(is_hit), len(hits) + np.cumsum(~is_hit)) - 1
        )
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers).take(
            result_indices
        )


class Encoder:
    """Splits texts into words, each with its leading space, and calls the tokenizer only for uncached words.

    This is exact when the tokenizer's own pre-tokenizer also splits at those boundaries, as in byte-level and
    word-level BPE. If splitting changes the encoding of a probe text, whole texts are encoded instead.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        self._cache = _WordCache(self._tokenizer.get_vocab_size())
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

        word_start_bytes = _VISIBLE_BYTES.translate(
            None, bytes(token.encode()[0] for token in added_tokens)
        )
        boundary_rules = {
            _BEFORE_BREAK: (_GRAPHIC_ASCII_BYTES, b"\n"),
            _BEFORE_MARK: (string.ascii_letters.encode(), b".,;:!?#$%&*)"),
            _AFTER_BREAK: (b"\n", word_start_bytes),
            _AFTER_SPACE: (b" ", word_start_bytes),
        }
        self._as_left, self._as_right = (
            bytes(
                sum(flag for flag, pair in boundary_rules.items() if byte in pair[side])
                for byte in range(256)
            )
            for side in (0, 1)
        )

        # For alphabetic words, the normalizer and pre-tokenizer output can be precomputed per letter.
        char_map = {letter: "".join(self._pre_tokens(letter)) for letter in _LETTERS}
        fast_path_letters = [
            char
            for char, mapped in char_map.items()
            if self._pre_tokens(f"{char}a{char}") == [f"{mapped}a{mapped}"]
        ]
        self._spelling = str.maketrans(
            {**char_map, " ": "".join(self._pre_tokens(" a"))[:-1]}
        )
        self._is_plain = re.compile(f" ?[a{''.join(fast_path_letters)}]+").fullmatch

        probe = _PROBE_TEXT + " ".join(added_tokens)
        words = as_objects(self._cut(pa.array([probe]))[0])
        if list(
            chain.from_iterable(map(self._encode_word, words))
        ) != self._encode_text(probe):
            self._as_left = bytes(256)
            self._is_plain = lambda word: False

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts``, with ``eos_id`` after each text, and the text offsets."""
        words, text_offsets = self._cut(texts)
        dict_encoded = pc.dictionary_encode(words)
        token_ids = self._cache.look_up(dict_encoded.dictionary, self._encode_word)
        data, word_offsets = get_bytes_and_offsets(token_ids.take(dict_encoded.indices))
        offsets = word_offsets[text_offsets] // ID_TYPE.itemsize
        return np.insert(data.view(ID_TYPE), offsets[1:], eos_id), offsets + np.arange(
            len(offsets)
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = get_bytes_and_offsets(texts)
        padded = b"".join([b"\0", data, b"\0"])
        left, right = (
            np.frombuffer(padded.translate(table), np.uint8)
            for table in (self._as_left, self._as_right)
        )
        flags = left[:-1] & right[1:]
        is_split = (flags & (_BEFORE_BREAK | _BEFORE_MARK)) != 0
        is_split[:-1] |= (flags[1:] & _AFTER_SPACE) != 0
        # Split after a newline only if it is isolated, since a run of whitespace may be a single token.
        is_split[1:] |= ((flags[1:] & _AFTER_BREAK) != 0) & (
            (flags[:-1] & _BEFORE_BREAK) != 0
        )
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        words = pa.LargeStringArray.from_buffers(
            len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
        )
        return words, np.searchsorted(split_points, offsets)

    def _encode_word(self, word: str) -> list[int]:
        """Encode one word. Alphabetic words go directly to the tokenizer's model, which is three times as fast."""
        if self._is_plain(word):
            return [
                token.id for token in self._tokenize(word.translate(self._spelling))
            ]
        return self._encode_text(word)

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a vocabulary file and return an encoder getter for tasks. Only the driver needs the file."""
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    return lambda: _get_encoder(definition.value)
