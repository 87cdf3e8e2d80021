"""Executor-side helpers for processing Arrow text arrays as bytes, terms and hashes, in chunks of about 512 KiB."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_CHUNK_BYTES = 1 << 19


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.LargeStringArray]:
    """Yield consecutive slices of about 512 KiB, replacing nulls with empty strings. A single text is never split."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(byte_lengths(texts)) // _CHUNK_BYTES)) + 1
    )
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield texts.slice(start, end - start)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in UTF-8 bytes."""
    return pc.binary_length(texts).to_numpy()


def as_bytes(
    texts: pa.LargeStringArray | pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and the ``len(texts) + 1`` offsets that delimit the texts."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    """Convert each text to Python bytes."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_byte_strings(texts)), np.uint64, len(texts)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def count_row_code_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows, codes and counts of the distinct (row, 32-bit code) pairs, in sorted order."""
    pairs, counts = np.unique(rows << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


@dataclass(frozen=True)
class Terms:
    """Dictionary-encoded non-empty words or lines in text order, each with a row index and a ``vocabulary`` index."""

    rows: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, term_lists: pa.ListArray) -> "Terms":
        """Build terms from texts that are already split."""
        encoded = term_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        non_empty = (byte_lengths(encoded.dictionary) > 0)[codes]
        return cls(
            pc.list_parent_indices(term_lists).to_numpy()[non_empty],
            codes[non_empty],
            encoded.dictionary,
        )

    @classmethod
    def words(cls, texts: pa.Array) -> "Terms":
        """Split texts into words on ASCII whitespace."""
        return cls.of(pc.ascii_split_whitespace(texts))

    def run_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each term. N-grams are truncated at the end of each text."""
        term_hashes = hash_texts(self.vocabulary)[self.codes]
        ngram_hashes = term_hashes
        for offset in range(1, ngram_size):
            ngram_hashes = splitmix64(ngram_hashes)
            ngram_hashes[:-offset] += term_hashes[offset:] * (
                self.rows[offset:] == self.rows[:-offset]
            )
        return ngram_hashes
