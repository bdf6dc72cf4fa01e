import math
import random
import struct
from itertools import cycle, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from skyledger.llm.lockstep import VectorizedLattice, VectorizedMergeLattice
from skyledger.llm.queries import PIECE_MODEL
from skyledger.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from skyledger.llm.tokens import get_tokenizer_path
from skyledger.llm.viterbi import UnigramLattice, BpeLattice
from tests.llm.texts import sort_rows, documents, make_edge_case_rows


@pytest.fixture(scope="module")
def model_file() -> str:
    return get_tokenizer_path(PIECE_MODEL)


def random_scores(rng: random.Random, alphabet: str) -> dict[str, float]:
    multi_char_pieces = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 5))) for _ in range(40)
    )
    return {piece: rng.uniform(-9, -1) for piece in (*alphabet, *multi_char_pieces)}


def unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a SentencePiece unigram model with the given scores and ``<unk>`` as piece 0."""

    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        piece_bytes = piece.encode()
        fields = b"\n%c%b\x15%b\x18%c" % (
            len(piece_bytes),
            piece_bytes,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\n%c%b" % (len(fields), fields)

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(*piece, 1) for piece in scores.items()
    )


@pytest.mark.parametrize("seed", range(10))
def test_streaming_viterbi_matches_best_full_lattice_score(seed):
    rng = random.Random(seed)
    scores = random_scores(rng, "abc")
    text = "".join(rng.choices("abc", k=400))
    best_scores = [0.0]
    for end in range(1, len(text) + 1):
        best_scores.append(
            max(
                best_scores[start] + scores.get(text[start:end], -math.inf)
                for start in range(end)
            )
        )
    pieces = list(UnigramLattice(scores).segment(text))
    assert "".join(pieces) == text
    assert sum(map(scores.get, pieces)) == pytest.approx(best_scores[-1])


def test_emits_pieces_incrementally_from_unbounded_stream():
    lattice = UnigramLattice(random_scores(random.Random(0), "abc"))
    consumed_chars = []
    stream = (consumed_chars.append(char) or char for char in cycle("abcabbacc"))
    emitted_length = 0
    for piece in islice(lattice.segment(stream), 2000):
        emitted_length += len(piece)
        assert len(consumed_chars) - emitted_length <= 4 * lattice.window


def test_buffers_non_converging_paths_until_end_of_input():
    pieces = list(UnigramLattice({"a": -4.0, "aa": -1.0}).segment("a" * 200_001))
    assert pieces == ["a", *["aa"] * 100_000]


def test_unigram_ids_match_sentencepiece():
    rng = random.Random(1)
    model = unigram_model(random_scores(rng, "ab▁é"))
    texts = [
        "".join(rng.choices("aabb  é?漢", k=rng.randint(0, 60))) for _ in range(300)
    ]
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    actual = PieceCodec(model).encode(pa.array(texts)).to_pylist()
    # The same pieces in a different order, such as b + bb and bb + b, tie exactly on score.
    ties = [
        (ids, ref_ids)
        for ids, ref_ids in zip(actual, expected, strict=True)
        if ids != ref_ids
    ]
    assert len(ties) <= 1 and all(
        sorted(ids) == sorted(ref_ids) for ids, ref_ids in ties
    )


def test_bpe_ids_match_sentencepiece(model_file):
    rng = random.Random(2)
    processor = SentencePieceProcessor(model_file=model_file)
    texts = [
        processor.decode(rng.choices(range(3, 32_000), k=30)).replace(" ", "")
        for _ in range(300)
    ]
    texts += ["".join(rng.choices("aaeeht   -=*.\n", k=80)) for _ in range(300)]
    texts += [char * count for char in " -=a." for count in range(1, 70)]
    codec = PieceCodec(Path(model_file).read_bytes())
    assert codec.encode(pa.array(texts)).to_pylist() == processor.encode(texts)


def test_unseen_words_use_vectorized_segmentation(model_file, monkeypatch):
    rng = random.Random(3)
    processor = SentencePieceProcessor(model_file=model_file)
    words = [
        "".join(rng.choices("etaoinshrdlué漢🜁", k=rng.randint(1, 14)))
        for _ in range(9000)
    ]
    texts = [" ".join(words[offset::40]) for offset in range(40)] + ["a" * 5000]
    texts += ["".join(rng.choices("eatin", k=200)) for _ in range(50)]
    streamed_inputs = []
    original_segment = UnigramLattice.segment
    monkeypatch.setattr(
        UnigramLattice,
        "segment",
        lambda self, chars: streamed_inputs.append(chars)
        or original_segment(self, chars),
    )
    codec = PieceCodec(Path(model_file).read_bytes())
    assert codec.encode(pa.array(texts)).to_pylist() == processor.encode(texts)
    assert streamed_inputs == ["▁" + "a" * 5000]


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize(
    ("one", "many"),
    [(UnigramLattice, VectorizedLattice), (BpeLattice, VectorizedMergeLattice)],
)
def test_vectorized_segmentation_matches_scalar(seed, one, many):
    rng = random.Random(seed)
    lattice = one(
        {piece: score // 1 for piece, score in random_scores(rng, "abc").items()}
    )
    texts = ["".join(rng.choices("aaabbc?", k=rng.randint(0, 30))) for _ in range(300)]
    vectorized = many(lattice)
    code_points = np.array(list(map(ord, "".join(texts))))
    path = vectorized.segment(code_points, np.array(list(map(len, texts))))
    pieces = [vectorized.symbols[symbol] or "?" for symbol in path if symbol >= 0]
    assert pieces == [piece for text in texts for piece in lattice.segment(text)]


def test_edge_case_documents_round_trip_without_truncation(model_file):
    rows = make_edge_case_rows()
    processor = SentencePieceProcessor(model_file=model_file)
    encoded = encode_pieces(documents(rows), model_file)
    assert sort_rows(encoded.collect()) == sort_rows(
        (doc_id, processor.encode(text or ""), True) for doc_id, text in rows
    )
    decoded = decode_pieces(encoded, model_file)
    assert sort_rows(decoded.collect()) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_literal_whitespace_marker_reports_failed_round_trip(model_file):
    assert not encode_pieces(documents([(1, "a▁b")]), model_file).first().round_trip


def test_decodes_null_special_and_invalid_ids(spark, model_file):
    rows = [(1, None), (2, [1, 2]), (3, [3 + 0xFF]), (4, [None]), (5, [99_999])]
    decoded = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), model_file
    )
    assert sort_rows(decoded.collect()) == [
        (1, ""),
        (2, ""),
        (3, "�"),
        (4, "⁇ "),
        (5, "⁇ "),
    ]


def test_empty_input_returns_no_rows(model_file):
    assert (
        decode_pieces(encode_pieces(documents([]), model_file), model_file).collect()
        == []
    )
