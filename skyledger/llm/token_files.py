"""Token ids stored in Huffman-coded shards, in ascending order of ``doc_id``.

All shards share one Huffman code, built from corpus-wide token frequencies. Each shard is
self-contained, with this layout:

    payload       each document's codes, most significant bit first, padded to a byte boundary
    code lengths  one byte per vocabulary id
    documents     per document: its id, a flag for a non-null id, and its token count
    checkpoints   bit offsets of every block and of the payload end; each document starts a block
    trailer       the byte sizes of these four sections, the tokens per block, and ``MAGIC``

Numbers are little-endian. The ``manifest`` Parquet table lists the shards and is committed last.
"""

import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from skyledger.llm import tasks
from skyledger.llm.corpus import doc_id
from skyledger.llm.huffman import HuffmanCode, compute_code_lengths
from skyledger.llm.ordering import range_partition_id
from skyledger.llm.segments import ID_BYTES, ID_TYPE
from skyledger.session import materialized, get_shuffle_partitions
from skyledger.sources.files import FileStore

MAGIC = b"TOKHUFF1"
MAX_CODE_BITS = 20
BLOCK_TOKENS = 256
# About 400 MB of payload and 20 MB of index per shard. A task keeps only the index in memory.
SHARD_TOKENS = 2**28

_TRAILER = struct.Struct("<5q8s")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_ENCODED_SCHEMA = "doc_id long, n_tokens long, payload binary, checkpoints binary"
_MANIFEST_SCHEMA = "shard int, file string, n_docs long, n_tokens long, n_bytes long"


def write_token_files(
    tokens: DataFrame,
    folder: str,
    shards: int | None = None,
    max_code_bits: int = MAX_CODE_BITS,
    block_tokens: int = BLOCK_TOKENS,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write the ``doc_id`` and ``ids`` rows produced by ``tokenize`` to an empty ``folder``.

    Writes at most ``shards`` files. The default is one per shuffle partition, or more if needed to
    keep the average shard within ``shard_tokens``. Documents are encoded before the shuffle that
    sorts them. Null ``ids`` are stored as empty, and a null ``doc_id`` sorts first. Rows with a
    duplicate ``doc_id`` are all kept, ordered by their encoded payload.
    """
    spark = tokens.sparkSession
    store = FileStore(spark, folder)
    if store.any_name(folder):
        raise FileExistsError(folder)
    store.make_folder(folder)
    tasks.ship_package(spark)

    tokens = tokens.select(doc_id(), coalesce("ids", lit(b"")).alias("ids"))
    with materialized(tokens, compression="zstd") as tokens:
        counts = count_token_frequencies(tokens)
        lengths = compute_code_lengths(counts, max_code_bits)
        shards = shards or max(
            get_shuffle_partitions(spark), -(-int(counts.sum()) // shard_tokens)
        )
        write_partition = partial(
            _write_shard, store.qualified(folder), lengths, block_tokens
        )
        (
            tokens.mapInArrow(partial(_encode, lengths, block_tokens), _ENCODED_SCHEMA)
            .withColumn("shard", range_partition_id(tokens, shards))
            .repartitionById(shards, "shard")
            .sortWithinPartitions("doc_id", "payload", "n_tokens")
            .mapInArrow(write_partition, _MANIFEST_SCHEMA)
            .write.parquet(f"{folder}/manifest")
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset) and ``ids``."""
    tasks.ship_package(spark)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    read_partition = partial(_read_shards, FileStore(spark, folder).qualified(folder))
    return (
        manifest.select("shard", "file", start.alias("start"))
        .repartitionById(max(manifest.count(), 1), "shard")
        .mapInArrow(read_partition, "doc_id long, start long, ids binary")
    )


def count_token_frequencies(tokens: DataFrame) -> np.ndarray:
    """Count each token id across all rows. The result is no longer than the vocabulary."""
    partial_counts = tokens.select("ids").mapInArrow(_count, "id long, n long")
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids = totals["id"].to_numpy()
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals["n"].to_numpy()
    return counts


class ShardReader:
    """Random-access shard reader that decodes any range of documents independently."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer = file.read_at(_TRAILER.size, max(file.size() - _TRAILER.size, 0))
        if not trailer.endswith(MAGIC):
            raise ValueError("not a complete token shard")
        *sizes, self._block_tokens, _ = _TRAILER.unpack(trailer)
        file.seek(sizes[0])
        lengths, self.documents, self._checkpoints = (
            np.frombuffer(file.read(size), dtype)
            for size, dtype in zip(
                sizes[1:], ("u1", _DOCUMENT_DTYPE, "<i8"), strict=True
            )
        )
        self._code = HuffmanCode(lengths)
        self.borders = np.concatenate([[0], np.cumsum(self.documents["n_tokens"])])
        block_starts, self._first_block = _compute_block_offsets(
            self.borders, self._block_tokens
        )
        self._block_sizes = np.diff(block_starts, append=self.borders[-1])

    def ids(self, start: int, end: int) -> pa.Array:
        """Return the packed token ids of the documents at positions ``[start, end)``."""
        start_block, end_block = self._first_block[[start, end]]
        start_byte, end_byte = (
            self._checkpoints[[start_block, end_block]] // 8
        ).tolist()
        data = self._file.read_at(end_byte - start_byte, start_byte)
        checkpoints = self._checkpoints[start_block:end_block] - 8 * start_byte
        ids = self._code.decode(
            data, checkpoints, self._block_sizes[start_block:end_block]
        )
        doc_offsets = self.borders[start : end + 1] - self.borders[start]
        return tasks.unflatten(ids.astype(ID_TYPE, copy=False), doc_offsets).cast(
            pa.binary()
        )


def _compute_block_offsets(
    doc_offsets: np.ndarray, block_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token offset of every block, and the document offsets measured in blocks."""
    block_counts = -(-np.diff(doc_offsets) // block_tokens)
    block_offsets = np.concatenate([[0], np.cumsum(block_counts)])
    index_in_doc = np.arange(block_offsets[-1]) - np.repeat(
        block_offsets[:-1], block_counts
    )
    return (
        np.repeat(doc_offsets[:-1], block_counts) + index_in_doc * block_tokens,
        block_offsets,
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(0, np.int64)
    for batch in tasks.slice_batches(batches, "ids"):
        counts = np.bincount(
            tasks.flatten(batch["ids"], ID_TYPE)[0], minlength=len(totals)
        )
        counts[: len(totals)] += totals
        totals = counts
    seen_ids = np.flatnonzero(totals)
    yield pa.record_batch({"id": seen_ids, "n": totals[seen_ids]})


def _encode(
    lengths: np.ndarray, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Huffman-encode each document, with checkpoints relative to the document's first bit."""
    code = HuffmanCode(lengths)
    for batch in tasks.slice_batches(batches, "ids"):
        ids, doc_offsets = tasks.flatten(batch["ids"], ID_TYPE)
        data, bit_offsets = code.encode(ids, doc_offsets)
        block_starts, block_offsets = _compute_block_offsets(doc_offsets, block_tokens)
        checkpoints = bit_offsets[block_starts] - np.repeat(
            bit_offsets[doc_offsets[:-1]], np.diff(block_offsets)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(doc_offsets),
                "payload": tasks.unflatten(data, bit_offsets[doc_offsets] // 8).cast(
                    pa.binary()
                ),
                "checkpoints": tasks.unflatten(checkpoints, block_offsets).cast(
                    pa.binary()
                ),
            }
        )


def _write_shard(
    folder: str,
    lengths: np.ndarray,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    name = f"tokens-{first_batch['shard'][0].as_py():06d}.huff"
    documents, checkpoints, payload_bytes = [], [], 0
    with tasks.create_file(f"{folder}/{name}") as file:
        for batch in chain([first_batch], batches):
            payload, byte_offsets = tasks.flatten(batch["payload"])
            relative_checkpoints, block_offsets = tasks.flatten(
                batch["checkpoints"], "i8"
            )
            start_bits = 8 * (payload_bytes + byte_offsets[:-1])
            checkpoints.append(
                relative_checkpoints + np.repeat(start_bits, np.diff(block_offsets))
            )
            fields = (
                batch["doc_id"].fill_null(0),
                batch["doc_id"].is_valid(),
                batch["n_tokens"],
            )
            documents.append(np.rec.fromarrays(fields, dtype=_DOCUMENT_DTYPE))
            payload_bytes += file.write(payload)
        index = np.concatenate(documents)
        sections = (
            lengths,
            index,
            np.concatenate([*checkpoints, [8 * payload_bytes]]).astype("<i8"),
        )
        sizes = [
            payload_bytes,
            *(file.write(section.tobytes()) for section in sections),
        ]
        file.write(_TRAILER.pack(*sizes, block_tokens, MAGIC))
    yield pa.record_batch(
        {
            "shard": first_batch["shard"][:1],
            "file": [name],
            "n_docs": [len(index)],
            "n_tokens": [index["n_tokens"].sum()],
            "n_bytes": [sum(sizes) + _TRAILER.size],
        }
    )


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with tasks.open_file(f"{folder}/{entry['file']}") as file:
            reader = ShardReader(file)
            sizes = reader.documents["n_tokens"] * ID_BYTES
            for start, end in tasks.chunk_spans_by_size(sizes, 2 * tasks.SLICE_BYTES):
                documents = reader.documents[start:end]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=~documents["has_id"]
                        ),
                        "start": entry["start"] + reader.borders[start:end],
                        "ids": reader.ids(start, end),
                    }
                )
