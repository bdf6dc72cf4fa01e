"""Encode and decode text with a SentencePiece model, using streaming Viterbi segmentation.

The ``sentencepiece`` library loads the model and normalizes text. The ``viterbi`` module segments
it into pieces, and ``lockstep`` vectorizes that across many words.

For unigram and BPE models without user-defined symbols, the ids match the library's, except that
ties between unigram paths with exactly equal scores may be broken differently.
"""

from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from sentencepiece import SentencePieceProcessor

from skyledger.llm import tasks
from skyledger.llm.corpus import doc_id, sanitize_utf8
from skyledger.llm.lockstep import VectorizedLattice, VectorizedMergeLattice
from skyledger.llm.segments import ID_TYPE, encode_by_segments
from skyledger.llm.viterbi import UnigramLattice, BpeLattice

SPACE_MARK = "▁"

# Beyond word length, a vectorized step is only worthwhile if it covers at least this many segments.
_WORD_CHARS, _FEWEST_ABREAST = 48, 32

# Each distinct word is encoded once per slice, so slices are as large as worker memory allows.
_SLICE_BYTES = 8 * 2**20


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id``, the full text's token ``ids`` and a ``round_trip`` flag for each row.

    Null and empty texts have no ids. An out-of-vocabulary character is encoded as its UTF-8 bytes
    if the model supports byte fallback, and as the unknown id otherwise. ``round_trip`` is true if
    the ids decode to the original text. It is false if the model's normalization changes the text,
    or if the text contains ``SPACE_MARK``, which decodes as a space.
    """
    model = _broadcast_model(docs.sparkSession, model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_codec(model.value)
        for batch in tasks.slice_batches(batches, "text", _SLICE_BYTES):
            ids = codec.encode(batch["text"])
            round_trip = pc.equal(codec.decode(ids), batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip}
            )

    texts = docs.select(doc_id(), sanitize_utf8())
    return texts.mapInArrow(encode, "doc_id long, ids array<int>, round_trip boolean")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` array and return ``doc_id`` and ``text``.

    A null array decodes to an empty string. Control ids produce no output, null and out-of-range
    ids are treated as the unknown id, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model = _broadcast_model(encoded.sparkSession, model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_codec(model.value)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    ids = coalesce(col("ids").cast("array<int>"), F.array().cast("array<int>"))
    return encoded.select(doc_id(), ids.alias("ids")).mapInArrow(
        decode, "doc_id long, text string"
    )


class PieceCodec:
    """A SentencePiece encoder and decoder for Arrow arrays without nulls."""

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for piece_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
                if not processor.is_unused(piece_id):
                    self._ids[piece] = piece_id
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._added_prefix = (
            " " if processor.normalize("a").startswith(SPACE_MARK) else ""
        )

        scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        # BPE scores are integer ranks, whereas unigram scores are log-probabilities.
        is_bpe = all(score.is_integer() for score in scores.values())
        self._lattice = BpeLattice(scores) if is_bpe else UnigramLattice(scores)
        self._lockstep = (
            VectorizedMergeLattice(self._lattice)
            if is_bpe
            else VectorizedLattice(self._lattice)
        )
        self._symbol_ids = self._pack([symbol] for symbol in self._lockstep.symbols)
        self._cuts = self._certain_boundaries()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = [self._model.normalize(text) for text in texts.to_pylist()]
        texts = pa.array(normalized, pa.large_string())
        ids, offsets = encode_by_segments(texts, self._cuts, self._encode_segments)
        if not self._byte_ids:
            ids, offsets = self._fuse_unknown(ids, offsets)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        ids = encoded.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        )
        data, piece_offsets = tasks.flatten(self._surfaces.take(ids))
        offsets = encoded.offsets.to_numpy()
        texts = tasks.unflatten(data, piece_offsets[offsets - offsets[0]]).to_pylist()
        prefix = self._added_prefix
        return pa.array(
            [text.decode(errors="replace").removeprefix(prefix) for text in texts]
        )

    def _certain_boundaries(self) -> np.ndarray:
        """Return a mask of safe split points: byte pairs never adjacent in a piece or character."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for piece in self._ids:
            piece_bytes = list(piece.encode())
            can_split[piece_bytes[:-1], piece_bytes[1:]] = False
        return can_split

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        """Return the packed ids of each segment, streaming the few longest ones individually."""
        lengths = pc.utf8_length(segments).to_numpy()
        long_lengths = np.sort(lengths[lengths > _WORD_CHARS])
        is_streamed = lengths > (
            long_lengths[-_FEWEST_ABREAST]
            if len(long_lengths) >= _FEWEST_ABREAST
            else _WORD_CHARS
        )
        vectorized = self._encode_abreast(
            segments.filter(~is_streamed), lengths[~is_streamed]
        )
        streamed = self._pack(
            map(self._lattice.segment, segments.filter(is_streamed).to_pylist())
        )
        indices = (
            np.where(
                is_streamed,
                len(vectorized) + np.cumsum(is_streamed),
                np.cumsum(~is_streamed),
            )
            - 1
        )
        return pa.concat_arrays([vectorized, streamed]).take(indices)

    def _encode_abreast(self, segments: pa.Array, lengths: np.ndarray) -> pa.Array:
        if not len(segments):
            return self._pack([])
        text = tasks.flatten(segments)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        path = self._lockstep.segment(code_points, lengths)
        ends = np.flatnonzero(path >= 0)
        symbols = path[ends]

        oov_indices = np.flatnonzero(symbols == 0)
        oov_chars, inverse = np.unique(
            code_points[ends[oov_indices]], return_inverse=True
        )
        symbols[oov_indices] = len(self._symbol_ids) + inverse
        id_lookup = pa.concat_arrays(
            [self._symbol_ids, self._pack([chr(char)] for char in oov_chars)]
        )
        ids, offsets = tasks.flatten(id_lookup.take(symbols), ID_TYPE)
        return tasks.unflatten(
            ids, offsets[np.searchsorted(ends, np.append(0, np.cumsum(lengths)))]
        )

    def _pack(self, paths: Iterable[Iterable[str]]) -> pa.Array:
        """Pack the ids of each sequence of pieces into one binary value."""
        packed, unk_id = [], self._model.unk_id()
        for path in paths:
            ids = array("I")
            for piece in path:
                if piece in self._ids:
                    ids.append(self._ids[piece])
                else:
                    ids.extend(
                        self._byte_ids.get(byte, unk_id) for byte in piece.encode()
                    )
            packed.append(ids.tobytes())
        return pa.array(packed, pa.large_binary())

    def _fuse_unknown(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown ids within each text into a single id."""
        is_unknown = ids == self._model.unk_id()
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = ~(is_unknown[1:] & is_unknown[:-1])
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], (np.cumsum(keep_mask) - 1)[offsets]


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _broadcast_model(spark: SparkSession, model_file: str) -> Broadcast:
    tasks.ship_package(spark)
    with tasks.open_file(model_file) as file:
        return spark.sparkContext.broadcast(file.read())
