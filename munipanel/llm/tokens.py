"""Encode text as token ids using the vocabulary files of public tokenizers."""

import os
from array import array
from collections.abc import Callable
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from munipanel.llm.tasks import split_by_weight

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Token ids are serialized as contiguous little-endian unsigned 32-bit integers.
ID_BYTES = 4

# Number of words a Python worker caches across batches, at 45 bytes each.
CACHE_SLOTS = 2**20
_SLOT_WORD_BYTES = 16
_SLOT_ID_BYTES = 7 * ID_BYTES

# Fibonacci hashing constant (2 ** 64 / golden ratio), which distributes similar keys evenly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BYTES_PER_CALL = 1024
_SEPARATOR = b" \0 "
_PROBE_TEXT = " It's  a\tprobe,\n\nof 12 'spaced' wörds . . .\r\n(End) "


def vocabulary_path(name: str) -> Path:
    """Resolve a vocabulary file from its path, or from its name under ``TOKENIZER_DIR``."""
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)


class _WordCache:
    """Fixed-size, direct-mapped cache of token ids for short words."""

    def __init__(self, encode: Callable[[pa.BinaryArray], pa.BinaryArray]) -> None:
        self._encode = encode
        # Words are padded with spaces, so an unused slot holds the empty word, which has no ids.
        self._words = np.full((CACHE_SLOTS, _SLOT_WORD_BYTES), ord(" "), np.uint8).view(
            np.uint64
        )
        self._ids = np.zeros((CACHE_SLOTS, _SLOT_ID_BYTES), np.uint8)
        self._sizes = np.zeros(CACHE_SLOTS, np.uint8)

    def ids(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return each word's token ids. A cache miss is encoded and evicts its slot's entry."""
        keys = _pad_bytes(words, _SLOT_WORD_BYTES).view(np.uint64)
        hashes = keys[:, 0] * _HASH_MULTIPLIER + keys[:, 1]
        slots = ((hashes ^ hashes >> 32) * _HASH_MULTIPLIER >> 32).astype(
            np.int64
        ) % CACHE_SLOTS
        is_short = _sizes(words) <= _SLOT_WORD_BYTES
        is_hit = is_short & (self._words.take(slots, axis=0) == keys).all(axis=1)
        cached_ids = _unpad_bytes(self._ids.take(slots, axis=0), self._sizes[slots])

        new_ids = self._encode(words.filter(~is_hit))
        is_cacheable = is_short[~is_hit] & (_sizes(new_ids) <= _SLOT_ID_BYTES)
        write_slots, first_indices = np.unique(
            slots[~is_hit][is_cacheable], return_index=True
        )
        entries = new_ids.filter(is_cacheable).take(first_indices)
        self._words[write_slots] = keys[~is_hit][is_cacheable][first_indices]
        self._ids[write_slots], self._sizes[write_slots] = _pad_bytes(
            entries, _SLOT_ID_BYTES
        ), _sizes(entries)
        return pc.replace_with_mask(cached_ids, ~is_hit, new_ids)


class TextEncoder:
    """Broadcastable encoder for a ``tokenizers`` file, with a per-word cache.

    Many tokenizers drop whitespace and never merge across it, so a text can be encoded word by
    word. Most words recur, and a cache lookup is many times cheaper than encoding. If a probe
    shows that the tokenizer preserves whitespace, whole texts are encoded instead.
    """

    def __init__(self, vocabulary: str) -> None:
        self._tokenizer = Tokenizer.from_file(str(vocabulary_path(vocabulary)))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = _PROBE_TEXT.encode()
        self._separator, text_ids, *word_ids = self._encode_each(
            [_SEPARATOR, probe, *probe.split()]
        )
        self.by_words = bool(self._separator) and text_ids == b"".join(word_ids)

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids of each UTF-8 text, without adding special tokens."""
        if not self.by_words:
            return _encode_in_batches(self._encode_each, texts)
        word_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
        dict_encoded = word_lists.values.view(pa.binary()).dictionary_encode()
        ids = self._cache.ids(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    @cached_property
    def _cache(self) -> _WordCache:
        return _WordCache(partial(_encode_in_batches, self._encode_words))

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words as one joined text, which halves the cost, then split the token ids.

        Falls back to encoding each word separately if any contains the separator.
        """
        (joined,) = self._encode_each([_SEPARATOR.join(words)])
        ids = joined.split(self._separator)
        if len(ids) != len(words) or any(len(part) % ID_BYTES for part in ids):
            return self._encode_each(words)
        return ids

    def _encode_each(self, texts: list[bytes]) -> list[bytes]:
        # A task has one core, but by default the library starts a thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        strings = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


def _encode_in_batches(
    encode: Callable[[list], list], texts: pa.BinaryArray
) -> pa.BinaryArray:
    spans = split_by_weight(_sizes(texts), _BYTES_PER_CALL)
    batches = (np.asarray(texts[start:end]).tolist() for start, end in spans)
    return pa.chunked_array(map(encode, batches), pa.binary()).combine_chunks()


def _sizes(values: pa.BinaryArray) -> np.ndarray:
    return pc.binary_length(values).to_numpy()


def _pad_bytes(values: pa.BinaryArray, width: int) -> np.ndarray:
    """Return a byte matrix with one row per value, truncated or space-padded to ``width``."""
    padded = pc.ascii_rpad(pc.binary_slice(values, 0, width).view(pa.string()), width)
    return np.frombuffer(padded.buffers()[2], np.uint8, len(values) * width).reshape(
        -1, width
    )


def _unpad_bytes(rows: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Return the first ``sizes`` bytes of each row as a binary array."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    data = rows[np.arange(rows.shape[1], dtype=np.uint8) < sizes[:, None]]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(rows), buffers)
