"""Bottom-k sketches of word shingles for estimating the Jaccard similarity of texts."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from volgauge.llm.texts import Terms, iter_text_chunks

_PADDING = np.iinfo(np.int64).max
_PAIRS_PER_BATCH = 1024


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate detection settings. Two texts match if their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words forms a single
    shingle, and a text without words has none. A sketch holds the ``sketch_size`` smallest values of one hash function
    over the set. ``miss_chance`` bounds the false negative probability for a pair exactly at the threshold. That
    probability is far lower for more similar pairs, and 0 when the union of both sets fits in one sketch.
    """

    words: int = 5
    threshold: Fraction = Fraction(4, 5)
    sketch_size: int = 128
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(1_000_000)
        )
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and at most 1"
            )
        if self.tolerance == self.sketch_size:
            raise ValueError(
                "The sketch is too small to find every pair at this threshold"
            )

    @cached_property
    def tolerance(self) -> int:
        """Maximum number of union sketch values that may occur in only one text, from a binomial tail bound."""
        size = self.sketch_size
        match_prob = float(self.threshold)
        tail_prob = 0.0
        for mismatches in range(size, 0, -1):
            tail_prob += (
                math.comb(size, mismatches)
                * (1 - match_prob) ** mismatches
                * match_prob ** (size - mismatches)
            )
            if tail_prob > self.miss_chance:
                return mismatches
        return 0

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the full shingle set of a UTF-8 text."""
        words = text.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.words, len(words)))),
                strict=False,
            )
        )

    def holds(self, left: set, right: set) -> bool:
        """Check whether two full shingle sets meet the Jaccard threshold, using exact integer arithmetic."""
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        return (
            intersection_size > 0
            and intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute ``n_shingles`` and the ``sketch``, sorted ascending, for each text."""
        sizes, sketches = [], []
        for hashes in self._hashed_sets(texts):
            sizes.append(len(hashes))
            sketches.append(hashes[: self.sketch_size].copy())
        columns = [
            pa.array(sizes, pa.int64()),
            pa.array(sketches, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "sketch"])

    def plausible(
        self, sketches: pa.ChunkedArray, sizes: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Return the candidate ``pairs`` of row indices that pass both the set size and union sketch filters.

        The union sketch is a uniform sample of the union of both sets. The number of its values found in only one set
        estimates the Jaccard distance, and is also a guaranteed lower bound on the size of the symmetric difference.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        pairs = pairs[
            sizes[pairs].min(axis=1) * denominator
            >= sizes[pairs].max(axis=1) * numerator
        ]
        padded = np.full((len(sizes), self.sketch_size), _PADDING)
        padded[np.arange(self.sketch_size) < sizes[:, None]] = pc.list_flatten(
            sketches
        ).to_numpy()
        batches = np.split(pairs, range(_PAIRS_PER_BATCH, len(pairs), _PAIRS_PER_BATCH))
        mismatches = np.concatenate(
            [self._unshared_in_union(padded[batch]) for batch in batches]
        )
        max_mismatches = (
            sizes[pairs].sum(axis=1)
            * (denominator - numerator)
            // (denominator + numerator)
        )
        return pairs[mismatches <= np.minimum(max_mismatches, self.tolerance)]

    def _unshared_in_union(self, sketch_pairs: np.ndarray) -> np.ndarray:
        merged = np.sort(sketch_pairs.reshape(-1, 2 * self.sketch_size))
        is_duplicate = np.zeros(merged.shape, bool)
        is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
        in_sketch = (
            np.cumsum(~is_duplicate, axis=1, dtype=np.int32) <= self.sketch_size
        ) & (merged != _PADDING)
        return in_sketch.sum(axis=1) - 2 * (in_sketch & is_duplicate).sum(axis=1)

    def _hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for chunk in iter_text_chunks(texts):
            words = Terms.words(pc.ascii_lower(chunk))
            shingle_hashes = words.run_hashes(self.words).view(np.int64)
            start = 0
            for word_count in np.bincount(words.rows, minlength=len(chunk)).tolist():
                hashes = np.sort(
                    shingle_hashes[
                        start : start
                        + max(word_count - self.words + 1, min(word_count, 1))
                    ]
                )
                yield np.concatenate(
                    [hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]
                )
                start += word_count
