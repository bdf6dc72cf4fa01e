"""Tokenize whole documents using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from skyledger.llm.corpus import doc_id, sanitize_utf8
from skyledger.llm.segments import ID_BYTES, ID_TYPE, SegmentEncoder
from skyledger.llm.tasks import open_file, ship_package, slice_batches, unflatten

END_ID = 2

# Preprocessing used by word-level vocabularies. It drops whitespace and never merges a letter with
# the punctuation after it, so a text's token ids are the concatenation of its words' ids.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_PUNCTUATION = ".,;:!?"
_WORDS_PER_CALL = 256


def get_tokenizer_path(name: str) -> str:
    """Return the path of ``name`` in the folder set by the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Return ``doc_id`` and ``ids``, the text's token ids plus ``end_id`` as little-endian uint32.

    No other special tokens are added, so null or empty text yields only ``end_id``. The tokenizer
    file is read once on the driver and broadcast, so executors don't need access to it.
    """
    ship_package(docs.sparkSession)
    with open_file(tokenizer_file) as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read().decode())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _build_encoder(definition.value)
        for batch in slice_batches(batches, "text"):
            ids, offsets = encoder(batch["text"])
            with_eos = unflatten(
                np.insert(ids, offsets[1:], end_id), offsets + range(len(offsets))
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": with_eos.cast(pa.binary())}
            )

    texts = docs.select(doc_id(), sanitize_utf8())
    return texts.mapInArrow(encode_batches, "doc_id long, ids binary")


@lru_cache(maxsize=1)
def _build_encoder(definition: str) -> SegmentEncoder:
    """Build a per-word encoder if that is known to give identical ids, else a per-text encoder."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    split_mask = np.zeros((256, 256), bool)
    if not _is_word_level(json.loads(definition)):
        return SegmentEncoder(split_mask, partial(_encode_texts, tokenizer))
    split_mask[:, list(string.whitespace.encode())] = True
    split_mask[
        np.ix_(list(string.ascii_letters.encode()), list(_PUNCTUATION.encode()))
    ] = True
    return SegmentEncoder(split_mask, partial(_encode_words, tokenizer))


def _is_word_level(definition: dict) -> bool:
    added_token_chars = "".join(
        token["content"] for token in definition["added_tokens"]
    )
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_PRE_TOKENIZERS
        and set(added_token_chars).isdisjoint(string.whitespace + _PUNCTUATION)
    )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False) for text in texts
    )
    return [np.array(encoding.ids, ID_TYPE).tobytes() for (encoding,) in encodings]


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """Encode words in batches, using "0" as a separator since a digit is always its own token."""
    (sep_id,) = tokenizer.encode("0", add_special_tokens=False).ids
    result = []
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        (packed,) = _encode_texts(tokenizer, ["0".join(batch) + "0"])
        sep_offsets = (
            np.flatnonzero(np.frombuffer(packed, ID_TYPE) == sep_id) * ID_BYTES
        )
        ends = sep_offsets[
            np.cumsum([word.count("0") + 1 for word in batch]) - 1
        ].tolist()
        result += [
            packed[prev + ID_BYTES : end] for prev, end in pairwise([-ID_BYTES, *ends])
        ]
    return result
