"""Tokenisation cache: texts are split at boundaries no token can span, and token ids are cached per segment."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from volgauge.llm.texts import as_bytes, byte_lengths, to_byte_strings, splitmix64

_CACHE_SLOTS = 1 << 20
# Longer segments are rare, so they bypass the cache.
_KEY_BYTES = 24
_MAX_CACHED_IDS = 12
# This byte never occurs in valid UTF-8.
_PADDING = 0xFF
_HASH_MULTIPLIERS = splitmix64(np.arange(1, _KEY_BYTES // 4 + 1, dtype=np.uint64))


class SegmentCache:
    """Cache for ``encode``, which maps each UTF-8 segment to token ids below ``id_count``.

    The cache is fixed-size and direct-mapped: each segment hashes to one slot, which stores the full key of the most
    recently inserted segment.
    """

    def __init__(
        self, encode: Callable[[list[bytes]], pa.ListArray], id_count: int
    ) -> None:
        self._encode = encode
        self._keys = np.zeros(_CACHE_SLOTS, f"V{_KEY_BYTES}")
        self._counts = np.zeros(_CACHE_SLOTS, np.uint8)
        self._ids = np.zeros(
            (_CACHE_SLOTS, _MAX_CACHED_IDS), np.min_scalar_type(id_count)
        )

    def ids(self, texts: pa.LargeStringArray, split_mask: np.ndarray) -> pa.ListArray:
        """Return each text's token ids. ``split_mask`` flags which bytes after the first may start a segment."""
        data, offsets = as_bytes(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = split_mask
        is_start[offsets] = True
        boundaries = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        ids = self._distinct_ids(segments.dictionary).take(segments.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )

    def _distinct_ids(self, segments: pa.LargeBinaryArray) -> pa.ListArray:
        lengths = byte_lengths(segments)
        fits_key = lengths <= _KEY_BYTES
        padded = _pad_sequences(
            as_bytes(segments.filter(fits_key))[0], lengths * fits_key, _KEY_BYTES
        )
        keys = padded.view(self._keys.dtype).ravel()
        slots = splitmix64(padded.view(np.uint32) @ _HASH_MULTIPLIERS) % _CACHE_SLOTS
        is_hit = (self._counts[slots] > 0) & (self._keys[slots] == keys)

        counts = self._counts[slots[is_hit]]
        values = self._ids.take(slots[is_hit].astype(np.int64), axis=0)[
            np.arange(_MAX_CACHED_IDS) < counts[:, None]
        ]
        cached = pa.ListArray.from_arrays(
            np.append(0, counts.cumsum(dtype=np.int32)), values.astype(np.int32)
        )
        encoded = self._encode(to_byte_strings(segments.filter(~is_hit)))
        self._remember(
            keys[~is_hit & fits_key],
            slots[~is_hit & fits_key],
            encoded.filter(fits_key[~is_hit]),
        )
        indices = (
            np.where(is_hit, is_hit.cumsum(), len(cached) + (~is_hit).cumsum()) - 1
        )
        return pa.concat_arrays([cached, encoded]).take(indices)

    def _remember(self, keys: np.ndarray, slots: np.ndarray, ids: pa.ListArray) -> None:
        counts = np.diff(ids.offsets)
        cacheable = np.flatnonzero(counts <= _MAX_CACHED_IDS)
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        selected = cacheable[first_indices]
        self._keys[slots], self._counts[slots] = keys[selected], counts[selected]
        self._ids[slots] = _pad_sequences(
            ids.take(selected).flatten().to_numpy(), counts[selected], _MAX_CACHED_IDS
        )


def _pad_sequences(values: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """Split ``values`` into sequences of the given ``lengths`` and right-pad each into a matrix row."""
    matrix = np.full((len(lengths), width), _PADDING, values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
