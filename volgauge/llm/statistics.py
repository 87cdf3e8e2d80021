"""Language-agnostic, document-level statistics for text quality filtering."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from volgauge.llm.texts import (
    Terms,
    as_bytes,
    byte_lengths,
    iter_text_chunks,
    count_row_code_pairs,
)

# Byte categories whose shares are measured. Any other byte counts as a symbol.
_BYTE_KINDS = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "pause": b".,;:",
    "emphasis": b"!?",
    "non_ascii": bytes(range(128, 256)),
}
_KIND_OF_BYTE = np.array(
    [
        next(
            (
                kind
                for kind, members in enumerate(_BYTE_KINDS.values(), 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_SHORT_WORD_BYTES = 3
_SHORT_LINE_BYTES = 30

STATISTIC_NAMES = (
    "bytes",
    "symbol_share",
    *(f"{kind}_share" for kind in _BYTE_KINDS),
    "words",
    "mean_word_bytes",
    "short_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "lines",
    "mean_line_bytes",
    "short_line_share",
    "finished_line_share",
    "repeated_line_byte_share",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text and one column per entry in ``STATISTIC_NAMES``. Null or empty texts get all zeros."""
    return np.concatenate(
        [
            np.column_stack(
                [
                    *_byte_statistics(chunk),
                    *_word_statistics(chunk),
                    *_line_statistics(chunk),
                ]
            )
            for chunk in iter_text_chunks(texts)
        ]
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _match_terms(terms: Terms, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(terms.vocabulary, pattern).to_numpy(
        zero_copy_only=False
    )[terms.codes]


def _byte_statistics(texts: pa.LargeStringArray) -> list[np.ndarray]:
    data, offsets = as_bytes(texts)
    lengths = np.diff(offsets)
    num_kinds = len(_BYTE_KINDS) + 1
    bins = np.repeat(np.arange(len(texts)) * num_kinds, lengths)
    bins += _KIND_OF_BYTE[data]
    return [
        lengths,
        *_safe_ratio(
            np.bincount(bins, minlength=len(texts) * num_kinds)
            .reshape(-1, num_kinds)
            .T,
            lengths,
        ),
    ]


def _word_statistics(texts: pa.LargeStringArray) -> list[np.ndarray]:
    words = Terms.words(texts)
    lengths = byte_lengths(words.vocabulary)[words.codes]
    distinct_rows, _, frequencies = count_row_code_pairs(words.rows, words.codes)
    max_frequency = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequency, distinct_rows, frequencies)
    trigram_rows, _, _ = count_row_code_pairs(
        words.rows, words.run_hashes(3).astype(np.uint32)
    )
    num_words, *sums = (
        np.bincount(words.rows, weights, len(texts))
        for weights in (
            None,
            lengths,
            lengths <= _SHORT_WORD_BYTES,
            ~_match_terms(words, r"\pL"),
        )
    )
    num_distinct, num_trigrams = (
        np.bincount(rows, minlength=len(texts))
        for rows in (distinct_rows, trigram_rows)
    )
    return [
        num_words,
        *(
            _safe_ratio(total, num_words)
            for total in (*sums, num_distinct, max_frequency, num_trigrams)
        ),
    ]


def _line_statistics(texts: pa.LargeStringArray) -> list[np.ndarray]:
    lines = Terms.of(pc.split_pattern(texts, "\n"))
    vocabulary_lengths = byte_lengths(lines.vocabulary)
    lengths = vocabulary_lengths[lines.codes]
    num_lines, num_bytes, num_short, num_punctuated = (
        np.bincount(lines.rows, weights, len(texts))
        for weights in (
            None,
            lengths,
            lengths <= _SHORT_LINE_BYTES,
            _match_terms(lines, r"[.!?\"]\s*$"),
        )
    )
    rows, codes, frequencies = count_row_code_pairs(lines.rows, lines.codes)
    duplicate_bytes = np.bincount(
        rows, (frequencies - 1) * vocabulary_lengths[codes], len(texts)
    )
    return [
        num_lines,
        *(
            _safe_ratio(total, num_lines)
            for total in (num_bytes, num_short, num_punctuated)
        ),
        _safe_ratio(duplicate_bytes, num_bytes),
    ]
