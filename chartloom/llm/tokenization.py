"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from chartloom.llm import arrays

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_WORD_CACHE_SIZE = 600_000


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(byte_values, np.uint8))


_ASCII_LETTER_MASK = _build_byte_mask(
    bytes(byte for byte in range(128) if bytes([byte]).isalpha())
)

# UTF-8 leading bytes that never start a whitespace character.
_VISIBLE_BYTES = bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])


class CachingEncoder:
    """Tokenizer wrapper that produces identical token ids but caches them per word where possible.

    A plain byte-level tokenizer never merges across the boundary before a space followed by a visible character,
    or between a letter and punctuation, so texts are split at those boundaries. For any other tokenizer, the
    whole text is treated as a single word.
    """

    def __init__(self, definition: str, special_as_text: bool) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self._known: dict[bytes, bytes] = {}

        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        reserved_bytes = "".join(token["content"] for token in added_tokens).encode()
        self._by_words = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            and b" " not in reserved_bytes
        )
        self._may_open = bytes(
            byte in b" .,;:!?\n" and byte not in reserved_bytes for byte in range(256)
        )
        self._after_space = _build_byte_mask(_VISIBLE_BYTES) & ~_build_byte_mask(
            bytes(token["content"].encode()[0] for token in added_tokens)
        )

    def _cuts(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        if not self._by_words:
            return np.unique(offsets)
        values = np.frombuffer(data + b"\0", np.uint8)
        is_boundary = np.zeros(len(values), bool)
        is_boundary[offsets] = True
        candidates = np.flatnonzero(np.frombuffer(data.translate(self._may_open), bool))
        is_word_start = (
            (values[candidates] == 32)
            & self._after_space[values[candidates + 1]]
            & ~is_boundary[candidates + 1]
        )
        is_boundary[
            candidates[is_word_start | _ASCII_LETTER_MASK[values[candidates - 1]]]
        ] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        """Return the token ids of each distinct word, packed as 32-bit integers."""
        results = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(results) if ids is None]
        uncached_words = [
            words[index].decode(errors="replace") for index in cache_misses
        ]
        encoded = self._tokenizer.encode(
            uncached_words, is_pretokenized=True, add_special_tokens=False
        )
        packed = np.array(encoded.ids, "<u4").tobytes()
        byte_offsets = 4 * np.searchsorted(
            encoded.word_ids, np.arange(len(cache_misses) + 1)
        )
        for index, (start, end) in zip(
            cache_misses, pairwise(byte_offsets.tolist()), strict=True
        ):
            results[index] = packed[start:end]
            if len(words[index]) <= 64:
                self._known[words[index]] = results[index]
        if len(self._known) > _WORD_CACHE_SIZE:
            # Frequent words tend to be cached early, so evict the newest entries first.
            for _ in range(len(self._known) - _WORD_CACHE_SIZE * 9 // 10):
                self._known.popitem()
        return results

    def encode(self, texts: pa.Array, terminator: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, appending ``terminator`` to each text. Nulls count as empty."""
        data, offsets = arrays.flatten_bytes(texts)
        boundaries = self._cuts(data, offsets)
        words = pc.dictionary_encode(arrays.binary_array(data, boundaries))
        packed = self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        word_offsets = np.searchsorted(boundaries, offsets)
        indices = np.insert(words.indices.to_numpy(), word_offsets[1:], len(packed))
        ids, byte_offsets = arrays.flatten_bytes(
            pa.array([*packed, terminator.to_bytes(4, "little")]).take(indices)
        )
        return (
            np.frombuffer(ids, "<u4"),
            byte_offsets[word_offsets + np.arange(len(offsets))] // 4,
        )


_get_cached_encoder = lru_cache(maxsize=1)(CachingEncoder)


class BroadcastEncoder:
    """A ``CachingEncoder`` for executors. The vocabulary is broadcast, and workers reuse their cache across tasks."""

    def __init__(
        self, spark: SparkSession, vocabulary: str | None, special_as_text: bool
    ) -> None:
        """``vocabulary`` is a path on the driver and defaults to the byte-level vocabulary in ``$TOKENIZER_DIR``."""
        path = (
            Path(vocabulary)
            if vocabulary
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._definition = spark.sparkContext.broadcast(
            path.read_text(encoding="utf-8")
        )
        self._special_as_text = special_as_text

    def encode(self, texts: pa.Array, terminator: int) -> tuple[np.ndarray, np.ndarray]:
        """See ``CachingEncoder.encode``."""
        return _get_cached_encoder(
            self._definition.value, self._special_as_text
        ).encode(texts, terminator)
