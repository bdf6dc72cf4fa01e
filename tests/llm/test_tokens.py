import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skyledger.llm import segments
from skyledger.llm.stages import WORD_VOCABULARY_FILE
from skyledger.llm.tasks import chunk_spans_by_size
from skyledger.llm.tokens import tokenize, get_tokenizer_path
from tests.llm.texts import sort_rows, documents, make_edge_case_rows


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = WORD_VOCABULARY_FILE) -> bytes:
    """Encode the full text with ``tokenizers``, append the EOS ID and pack as uint32 bytes."""
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 2], "<u4").tobytes()


@pytest.mark.parametrize("name", [WORD_VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    rng = random.Random(0)
    fragments = [*"aEJs'.,!?:0 7\n\t\x1c ́̌⃣Σ<|>😀", "'re", "<|endoftext|>", "the"]
    fuzz_texts = ("".join(rng.choices(fragments, k=40)) for _ in range(500))
    rows = [*make_edge_case_rows(), *enumerate(fuzz_texts, 100)]
    actual = tokenize(documents(rows), get_tokenizer_path(name)).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, reference_token_ids(text, name)) for doc_id, text in rows
    )


def test_segment_is_encoded_once_unless_evicted_from_cache(monkeypatch):
    monkeypatch.setattr(segments, "MEMO_ENTRIES", 3)
    cache_misses = []

    def encode(parts: list[str]) -> list[bytes]:
        cache_misses.extend(parts)
        return [part.encode("utf-32-le") for part in parts]

    encoder = segments.SegmentEncoder(np.ones((256, 256), bool), encode)
    for text in ("abab", "cab", "dea", "abc"):
        assert encoder(pa.array([text]))[0].tolist() == list(map(ord, text))
    assert "".join(cache_misses) == "abcdec"


def test_spans_cover_all_items_and_split_at_target_size():
    assert list(chunk_spans_by_size(np.array([4, 4, 4, 30, 0, 1]), 10)) == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]
    assert list(chunk_spans_by_size(np.array([], int), 10)) == []
