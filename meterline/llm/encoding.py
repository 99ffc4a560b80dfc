"""Encoding many texts with a tokenizer file of the `tokenizers` library."""

import json
import os
import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from meterline.llm.arrays import (
    to_list_array,
    flatten_texts,
    flatten_lists,
    splitmix64,
    counts_to_offsets,
    find_run_offsets,
    slice_texts,
)

_WORDS_PER_STRING = 256

# A row of the cache is a word's bytes and length as four integers, then its ids, padded with -1.
_KEY_BYTES = 16
_KEY_INTEGERS = _KEY_BYTES // 4
_CACHED_IDS = 8
_CACHED_WORDS = 2**20


def _build_byte_mask(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


_VISIBLE_MASK = _build_byte_mask(bytes(range(0x21, 0x7F)))
_LETTER_MASK = _build_byte_mask(string.ascii_letters.encode())
_WHITESPACE_MASK = _build_byte_mask(b" \n")
_PUNCTUATION_MASK = _build_byte_mask(b".,")
# The first bytes of U+00C0 to U+07FF, which are two bytes long and hold no white space.
_VISIBLE_LEAD_BYTE_MASK = _build_byte_mask(bytes(range(0xC3, 0xE0)))


class Encoder(NamedTuple):
    """Gives the ids that `Tokenizer.encode(text, add_special_tokens=False)` gives.

    Byte-level BPE splits a text into words before it merges, and most words recur. With such a
    tokenizer, only the words that a cache of fixed size lacks are encoded. Truncation and padding
    are switched off.
    """

    tokenizer: Tokenizer
    by_word: bool
    token_bytes: np.ndarray
    # Empty until the first use, so that the cache is made in the process that needs it.
    cache: list[np.ndarray]

    @classmethod
    def from_file(cls, path: str) -> "Encoder":
        """The encoder for a tokenizer's JSON file."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        # Byte-level tokens are spelt with one character for each byte.
        token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return cls(
            tokenizer,
            _supports_word_splitting(json.loads(tokenizer.to_str())),
            token_bytes,
            [],
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the offsets of the texts in it."""
        if not self.by_word:
            return self._encode_whole(texts)
        data, offsets = flatten_texts(texts)
        cuts = _find_word_starts(data)
        cuts[offsets] = True
        cuts = np.flatnonzero(cuts)
        words = _to_string_array(data, cuts).dictionary_encode()
        ids = self._through_cache(words.dictionary).take(words.indices)
        return (
            np.asarray(ids.values),
            np.asarray(ids.offsets)[np.searchsorted(cuts, offsets)],
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # A task has one core, and the library would start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoded = [np.zeros(0, np.int32)]
        for part in slice_texts(texts):
            found = self.tokenizer.encode_batch_fast(
                texts[part].tolist(), add_special_tokens=False
            )
            encoded += [np.array(encoding.ids, np.int32) for encoding in found]
        return np.concatenate(encoded), np.cumsum([len(ids) for ids in encoded])

    def _through_cache(self, words: pa.Array) -> pa.ListArray:
        """The ids of distinct words. Each has one place in the cache, which the last comer gets."""
        if not self.cache:
            self.cache.append(
                np.zeros((_CACHED_WORDS, _KEY_INTEGERS + _CACHED_IDS), np.int32)
            )
        (cache,), (keys, is_whole) = self.cache, _build_cache_keys(words)
        front, back = keys.view(np.uint64).T
        places = splitmix64(front ^ splitmix64(back)).view(np.int64) & (
            _CACHED_WORDS - 1
        )
        cached_keys, cached_ids = np.hsplit(cache.take(places, axis=0), [_KEY_INTEGERS])
        is_known = (cached_keys == keys).all(axis=1)
        known = np.flatnonzero(is_known)
        new = np.flatnonzero(~is_known)
        filled = cached_ids[known] >= 0
        recalled = to_list_array(cached_ids[known][filled], filled.sum(axis=1))

        encoded = self._encode_words(words.take(new))
        fits = is_whole[new] & (flatten_lists(encoded)[1] <= _CACHED_IDS)
        ids, counts = flatten_lists(encoded.filter(fits))
        padded = np.full((len(counts), _CACHED_IDS), -1, np.int32)
        padded[np.arange(_CACHED_IDS) < counts[:, None]] = ids
        cache[places[new[fits]]] = np.hstack([keys[new[fits]], padded])
        return pa.concat_arrays([recalled, encoded]).take(
            np.argsort(np.append(known, new))
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Words are strung together wherever the tokenizer is sure to part them again."""
        data, offsets = flatten_texts(words)
        apart = ~_find_word_starts(data)[offsets]
        apart[find_run_offsets(np.arange(len(words)) // _WORDS_PER_STRING)] = True
        ids, _ = self._encode_whole(_to_string_array(data, offsets[apart]))
        return to_list_array(
            ids,
            np.diff(np.searchsorted(counts_to_offsets(self.token_bytes[ids]), offsets)),
        )


def _supports_word_splitting(definition: dict) -> bool:
    """Whether this is plain byte-level BPE, with no added token that spans or eats a word start."""
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and (splitter.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            re.fullmatch(r"[\w<|>/\[\]]+", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )


def _build_cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word's first bytes and its length, and whether that is all of the word."""
    data, offsets = flatten_texts(words)
    lengths = np.diff(offsets)
    keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[offsets[:-1]]
    keys *= np.arange(_KEY_BYTES) < lengths[:, None]
    keys[:, -1] = np.minimum(lengths, _KEY_BYTES)
    return keys.view(np.int32), lengths < _KEY_BYTES


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Marks some of the offsets at which byte-level splitting always parts a text."""
    raw = data.tobytes()
    visible, letter, blank, stop, leads_visible = (
        np.frombuffer(raw.translate(kind), bool)
        for kind in (
            _VISIBLE_MASK,
            _LETTER_MASK,
            _WHITESPACE_MASK,
            _PUNCTUATION_MASK,
            _VISIBLE_LEAD_BYTE_MASK,
        )
    )
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = (visible[:-1] & blank[1:]) | (letter[:-1] & stop[1:])
    starts[2:-1] |= leads_visible[:-2] & blank[2:]
    return starts


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )
