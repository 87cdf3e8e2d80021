"""SentencePiece encoding and decoding using streaming Viterbi.

The ``sentencepiece`` library provides the vocabulary and text normalisation. Segmentation is implemented here and
produces the same ids as the library. In a unigram model, each transition is scored by its piece's log probability. BPE
scores only encode merge order, but a segmentation matches the BPE result if and only if every pair of adjacent pieces
is reproduced by running BPE on that pair's characters. For BPE, the same search allows only those transitions.
"""

from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from volgauge.llm.frames import unused_column_names, text_or_empty
from volgauge.llm.segments import SegmentCache
from volgauge.llm.texts import as_bytes, to_byte_strings, iter_text_chunks
from volgauge.llm.viterbi import StreamingViterbi
from volgauge.llm.workers import prepare_workers
from volgauge.sources.filesystem import read_bytes

_SPACE_MARKER = "▁"
_ROWS_PER_DECODE = 256


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Add each text's token ``ids`` and a ``round_trip`` flag for whether they decode to the original text.

    Texts are never truncated, null or empty texts have no ids, and encoding is deterministic. Requires no shuffle.
    """
    (encoded_col,) = unused_column_names(documents, "encoded")
    encode = _make_codec_udf(
        documents.sparkSession,
        model_path,
        _encode_batches,
        "ids array<int>, round_trip boolean",
    )
    output_cols = {name: F.col(encoded_col)[name] for name in ("ids", "round_trip")}
    return (
        documents.withColumn(encoded_col, encode(text_or_empty()))
        .withColumns(output_cols)
        .drop(encoded_col)
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, which holds the original text as normalised by the model.

    Null lists decode to empty strings. Null and out-of-vocabulary ids decode to the unknown piece, control pieces are
    omitted, and invalid UTF-8 becomes U+FFFD. The format cannot distinguish U+2581 from a space.
    """
    decode = _make_codec_udf(df.sparkSession, model_path, _decode_batches, "string")
    return df.withColumn("decoded", decode(F.coalesce("ids", F.array())))


class PieceCodec:
    """Encoder and decoder for a unigram or BPE model without user-defined symbols."""

    def __init__(self, model: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model)
        piece_ids = range(len(self._model))
        special_checks = (
            self._model.is_byte,
            self._model.is_control,
            self._model.is_unknown,
            self._model.is_unused,
        )
        self._ids = {
            self._model.id_to_piece(i): i
            for i in piece_ids
            if not any(check(i) for check in special_checks)
        }
        self._scores = {
            piece: self._model.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._unknown_score = min(self._scores.values()) - 10
        self._byte_ids = [
            self._model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._search = StreamingViterbi(
            self._ids,
            self._log_chance if _is_unigram(self._model) else self._merge_gain,
        )
        self._memo = SegmentCache(self._encode_segments, len(piece_ids))
        self._surfaces = pa.array(map(self._surface, piece_ids), pa.large_binary())
        self._adds_space = self._model.normalize("a").startswith(_SPACE_MARKER)
        # It is safe to split between two characters if no piece contains the byte pair at their boundary.
        self._parts = np.tile(np.arange(256) >> 6 != 2, 256)
        self._parts[
            [
                left << 8 | right
                for piece in self._ids
                for left, right in pairwise(piece.encode())
            ]
        ] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalised = pa.array(
            map(self._model.normalize, to_byte_strings(texts)), pa.large_binary()
        )
        data, _ = as_bytes(normalised)
        split_mask = self._parts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        return self._with_unknowns_joined(self._memo.ids(normalised, split_mask))

    def decode(self, lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        ids = pc.fill_null(lists.flatten(), -1).to_numpy()
        ids = np.where(
            (ids < 0) | (ids >= len(self._surfaces)), self._model.unk_id(), ids
        )
        data, piece_offsets = as_bytes(self._surfaces.take(ids))
        text_offsets = piece_offsets[
            np.append(0, pc.list_value_length(lists).to_numpy().cumsum())
        ]
        texts = (
            data[start:end].tobytes().decode(errors="replace")
            for start, end in pairwise(text_offsets)
        )
        return pa.array(
            [text.removeprefix(" " * self._adds_space) for text in texts], pa.string()
        )

    def _log_chance(self, _previous: str, piece: str) -> float:
        return self._scores.get(piece, self._unknown_score)

    def _merge_gain(self, previous: str, piece: str) -> float:
        """Return 0 if BPE (best score first, leftmost on ties) rebuilds these pieces from characters, else -inf."""
        symbols = list(previous + piece)
        scores = self._scores
        while merges := [
            (-scores[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            _, pos = min(merges)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return 0.0 if symbols == ([previous, piece] if previous else [piece]) else -inf

    def _encode_segments(self, segments: list[bytes]) -> pa.ListArray:
        ids, offsets = array("i"), [0]
        for segment in segments:
            for piece in self._search.segment(segment.decode()):
                if piece in self._ids:
                    ids.append(self._ids[piece])
                else:
                    ids.extend(self._byte_ids[byte] for byte in piece.encode())
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, np.asarray(ids))

    def _with_unknowns_joined(self, lists: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown ids into one if the model has no byte fallback."""
        unk_id = self._model.unk_id()
        if unk_id not in self._byte_ids:
            return lists
        rows = lists.to_numpy(zero_copy_only=False)
        return pa.array(
            [ids[(ids != unk_id) | (np.diff(ids, prepend=-1) != 0)] for ids in rows],
            lists.type,
        )

    def _surface(self, piece_id: int) -> bytes:
        piece = self._model.id_to_piece(piece_id)
        if self._model.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        return (
            piece.replace(_SPACE_MARKER, " ")
            if piece in self._ids
            else self._model.decode([piece_id])
        ).encode()


@lru_cache(maxsize=1)
def piece_codec(model: bytes) -> PieceCodec:
    """Return the codec for a serialised model, cached across tasks on the same worker."""
    return PieceCodec(model)


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Check for n-best encoding, which only unigram models support. The library does not expose the model type."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def _encode_batches(codec: PieceCodec, texts: pa.Array) -> Iterator[pa.Array]:
    for chunk in iter_text_chunks(texts):
        ids = codec.encode(chunk)
        yield pa.StructArray.from_arrays(
            [ids, pc.equal(codec.decode(ids), chunk)], ["ids", "round_trip"]
        )


def _decode_batches(codec: PieceCodec, lists: pa.Array) -> Iterator[pa.Array]:
    for start in range(0, len(lists), _ROWS_PER_DECODE):
        yield codec.decode(lists.slice(start, _ROWS_PER_DECODE))


def _make_codec_udf(
    spark: SparkSession,
    model_path: str,
    process_batch: Callable[[PieceCodec, pa.Array], Iterator[pa.Array]],
    result_type: str,
) -> Callable[[Column], Column]:
    prepare_workers(spark)
    model = read_bytes(spark, model_path)

    @F.arrow_udf(result_type)
    def apply_codec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            pa.default_memory_pool().release_unused()
            yield from process_batch(piece_codec(model), batch)

    return apply_codec
