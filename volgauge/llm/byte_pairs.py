"""Text encoding with the Hugging Face ``tokenizers`` library."""

import string
from functools import lru_cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from volgauge.llm.segments import SegmentCache
from volgauge.llm.texts import as_bytes

# Leading UTF-8 bytes of possible whitespace characters: ASCII up to the space, and parts of Latin-1, Ogham, general
# punctuation and CJK punctuation.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_WORD_BOUNDARY = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)
# Byte pairs that the byte-level pre-tokenizer always splits: alphanumeric ASCII followed by non-alphanumeric ASCII.
_ENDS_WORD = _IS_WORD_BOUNDARY[:, None] & ~_IS_WORD_BOUNDARY & (np.arange(256) < 128)
_SEGMENTS_PER_CALL = 512


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.id_count = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.id_count, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._memo = (
            SegmentCache(self._encode_segments, self.id_count)
            if _is_byte_level(self._tokenizer)
            else None
        )

    def encode(self, texts: pa.LargeStringArray) -> list[np.ndarray]:
        """Return each text's token ids. Added tokens may span words, so texts with one are encoded unsegmented."""
        if self._memo is None:
            return [self._encode_whole(text) for text in texts]
        data, _ = as_bytes(texts)
        boundary_mask = _ENDS_WORD.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        boundary_mask[:-1] |= (data[1:-1] == ord(" ")) & ~_MAY_START_WHITESPACE.take(
            data[2:]
        )
        ids = list(self._memo.ids(texts, boundary_mask).to_numpy(zero_copy_only=False))
        raw_bytes = data.tobytes()
        for token in (token for token in self._added if token.encode() in raw_bytes):
            for row in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
                ids[row] = self._encode_whole(texts[row])
        return ids

    def _encode_whole(self, text: pa.Scalar) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids, np.int32
        )

    def _encode_segments(self, segments: list[bytes]) -> pa.ListArray:
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        batches = batched(map(bytes.decode, segments), _SEGMENTS_PER_CALL)
        ids = np.array(
            [token_id for words in batches for token_id in encode([words])[0].ids],
            np.int32,
        )
        offsets = np.searchsorted(
            self._token_bytes[ids].cumsum(),
            np.cumsum([0, *map(len, segments)]),
            "right",
        )
        return pa.ListArray.from_arrays(offsets, ids)


@lru_cache(maxsize=1)
def text_encoder(definition: bytes) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached across tasks on the same worker."""
    return TextEncoder(definition)


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer encodes each word independently, into tokens that exactly cover its bytes."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.content.isascii() and not token.lstrip and not token.rstrip
            for token in added_tokens
        )
    )
