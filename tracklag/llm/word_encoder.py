"""Encode text with the `tokenizers` library, caching the token ids of each distinct word."""

import functools
import json
import os
import re

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from tokenizers import Tokenizer

from tracklag.llm import arrays

# Word cache size limit. Above it, the newest half is evicted, as words first seen later are rarer.
MAX_REMEMBERED = 680_000
_MAX_CACHED_WORD_LENGTH = 32
_CALL_BYTES = 1 << 12

_IS_ALPHANUMERIC = np.array([bytes([n]).isalnum() for n in range(256)])
# These UTF-8 lead bytes cover U+00C0 to U+0FFF and U+4000 onwards, which contain no whitespace.
_STARTS_WORD = _IS_ALPHANUMERIC | [0xC3 <= n <= 0xE0 or n >= 0xE4 for n in range(256)]


class WordEncoder:
    """A caching encoder matching `Tokenizer.encode(text, add_special_tokens=False)`, untruncated.

    Byte-level BPE always starts a token at a space before a letter or digit, and at a full stop or
    comma after one. Text can therefore be split into words at these boundaries, and each word's
    token ids cached. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_bpe(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offset into it."""
        if not self._by_word:
            return self._ask(texts.to_pylist())

        data, offsets = arrays.flatten_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        is_boundary[spaces] = _STARTS_WORD[data[spaces + 1]]
        is_boundary[punctuation] = _IS_ALPHANUMERIC[data[punctuation - 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, boundaries).dictionary_encode()
        packed_ids, word_offsets = arrays.flatten_binary(
            self._recall(words.dictionary).take(words.indices)
        )
        return (
            packed_ids.view(np.uint32),
            word_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        """Look up each word's token ids, packed as bytes, and encode any cache misses."""
        if len(self._remembered) + len(distinct_words) > MAX_REMEMBERED:
            for _ in range(len(self._remembered) // 2):
                self._remembered.popitem()
        words = distinct_words.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._remembered.get, words)), pa.binary())
        new_words = distinct_words.filter(cached_ids.is_null())
        slices = arrays.bounded_slices(arrays.flatten_binary(new_words)[1], _CALL_BYTES)
        new_ids = pa.concat_arrays(
            [cached_ids[:0], *(self._encode_words(new_words[s]) for s in slices)]
        )
        is_cacheable = pc.less_equal(
            pc.binary_length(new_words), _MAX_CACHED_WORD_LENGTH
        )
        words_and_ids = (
            arr.filter(is_cacheable).to_numpy(zero_copy_only=False)
            for arr in (new_words, new_ids)
        )
        self._remembered.update(zip(*words_and_ids))
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in bulk, concatenating them wherever a token boundary is guaranteed."""
        data, offsets = arrays.flatten_binary(words)
        starts = offsets[:-1]
        is_boundary = (data[starts] == ord(" ")) & _STARTS_WORD[
            data.take(starts + 1, mode="clip")
        ]
        segments = np.split(data, starts[~is_boundary | (np.diff(offsets) < 2)])
        ids, _ = self._ask([segment.tobytes().decode() for segment in segments])
        token_starts = arrays.lengths_to_offsets(self._token_bytes[ids])
        return arrays.to_binary_array(ids, 4 * token_starts.searchsorted(offsets))

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return arrays.flatten_lists(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        )


@functools.lru_cache(maxsize=1)
def load_encoder(definition: str) -> WordEncoder:
    """Build an encoder from a tokenizer's JSON definition, cached per process."""
    # Spark already runs one task per core, so disable the library's own multithreading.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(definition)


def _is_plain_byte_bpe(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = "dropout", "continuing_subword_prefix", "end_of_word_suffix"
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            re.fullmatch(r"(?a)[<\[][\w|/<>\]]*", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )
