"""Write WARC archives, make single-stream archives seekable, and read them in parallel.

An archive gzipped as a single stream is not splittable, so one task must read it sequentially.
``normalise_archives`` decompresses it once and rewrites each record as its own gzip member, with a
sidecar offset index. This allows random access to records and lets many tasks read the same file.
"""

import gzip
import io
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, takewhile
from operator import itemgetter
from pathlib import PurePosixPath
from urllib.parse import unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    regexp_extract,
    sha1,
    struct,
    substring_index,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm import tasks
from skyledger.llm.warc_records import build_page_record, split_http, split_records
from skyledger.operators.skew import salted_lookup
from skyledger.session import materialize, get_shuffle_partitions
from skyledger.sources.files import FileStore

MIN_REVISIT_BYTES = 1000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
ARCHIVE_SUFFIX, INDEX_SUFFIX = ".warc.gz", ".idx"

# Size of each contiguous split of a normalised archive that is assigned to one task.
SPLIT_BYTES = 4 * 2**20

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_FILES_SCHEMA = "file string, n_records long, n_bytes long"
_INDEX_SCHEMA = "file string, offset long, length long, record_type string, record_id string, url string"
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    date: str = UNKNOWN_DATE,
) -> DataFrame:
    """Write one record per ``page_id``, ``url`` and ``html`` row, with one gzip stream per file.

    The payload is the UTF-8 HTML, or empty if null. A null URL becomes ``about:blank``. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets a
    response record and the other ids get revisit records that refer to it. Duplicate input rows
    are all written. ``folder`` must be empty. Returns one row per file written.
    """
    folder = _prepare_output_folder(pages.sparkSession, folder)
    pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        "url",
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("page", struct("page_id", sha1("payload").alias("digest")))
    digests = pages.where(F.length("payload") >= min_revisit_bytes).select(
        "page", "page.digest"
    )
    records = pages.join(
        _find_revisits(materialize(digests, "digests")), "page", "left"
    ).drop("page")
    return materialize(
        records.mapInArrow(partial(_write_archive, folder, date), _FILES_SCHEMA),
        "archives",
    )


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 6
) -> DataFrame:
    """Rewrite each ``.warc.gz`` in ``source`` to an empty ``target``, one gzip member per record.

    ``source`` is a file, a folder or a glob pattern. Subfolders are searched recursively and
    relative paths are preserved, so archives with the same file name don't collide.

    Headers and blocks are preserved byte for byte, regardless of the input's gzip member
    boundaries. Each file gets a ``<file>.idx`` sidecar with one JSON line per record. Tasks stream
    one megabyte at a time and fail on a corrupt archive rather than drop records. Returns one row
    per archive written.
    """
    rewrite_partition = partial(
        _normalise_files,
        _glob_prefix_depth(spark, source),
        _prepare_output_folder(spark, target),
        level,
    )
    source_files = (
        _reader_for_suffix(spark, ARCHIVE_SUFFIX).format("binaryFile").load(source)
    )
    paths = source_files.select(col("_metadata.file_path").alias("path"))
    return materialize(paths.mapInArrow(rewrite_partition, _FILES_SCHEMA), "archives")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's location, type, id and URL from a normalised folder's sidecar indexes."""
    return _reader_for_suffix(spark, INDEX_SUFFIX).json(
        folder, _INDEX_SCHEMA, mode="FAILFAST"
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch WARC ``fields``, ``http_fields`` and ``payload`` for only the records in ``index``."""
    spark = index.sparkSession
    tasks.ship_package(spark)
    fetch_partition = partial(
        _fetch_records, FileStore(spark, folder).qualified(folder)
    )
    return (
        index.select("file", "offset", "length")
        .repartition(
            get_shuffle_partitions(spark), "file", floor(col("offset") / SPLIT_BYTES)
        )
        .sortWithinPartitions("file", "offset")
        .mapInArrow(fetch_partition, from_arrow_schema(_RECORDS_SCHEMA))
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pages written by ``write_archives`` from their normalised folder.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. They are computed from the
    payload for response records and read from the headers for revisit records. A revisit has a null
    ``payload``; its content is stored with the page identified by ``refers_to``.
    """

    def get_header(name: str, headers_col: str = "fields") -> Column:
        return try_element_at(headers_col, lit(name))

    def extract_page_id(name: str) -> Column:
        return regexp_extract(get_header(name), r"^<urn:page:(-?\d+):", 1).try_cast(
            "long"
        )

    is_response = get_header("warc-type") == "response"
    payload = when(is_response, col("payload"))
    declared_bytes = get_header("content-length", "http_fields").try_cast("long")
    declared_digest = substring_index(get_header("warc-payload-digest"), ":", -1)
    index = read_index(spark, folder).where(
        col("record_type").isin("response", "revisit")
    )
    return read_records(index, folder).select(
        extract_page_id("warc-record-id").alias("page_id"),
        coalesce(F.length(payload), declared_bytes).alias("payload_bytes"),
        coalesce(sha1(payload), declared_digest).alias("payload_digest"),
        get_header("warc-type").alias("record_type"),
        extract_page_id("warc-refers-to").alias("refers_to"),
        get_header("warc-target-uri").alias("url"),
        payload.alias("payload"),
    )


def _prepare_output_folder(spark: SparkSession, folder: str) -> str:
    store = FileStore(spark, folder)
    if store.any_name(folder):
        raise FileExistsError(folder)
    store.make_folder(folder)
    tasks.ship_package(spark)
    return store.qualified(folder)


def _reader_for_suffix(spark: SparkSession, suffix: str) -> DataFrameReader:
    return spark.read.options(pathGlobFilter=f"*{suffix}", recursiveFileLookup=True)


def _glob_prefix_depth(spark: SparkSession, pattern: str) -> int:
    """Count the components of the absolute path before the first one containing a wildcard."""
    parts = PurePosixPath(FileStore(spark, pattern).qualified(pattern)).parts
    return len(list(takewhile(lambda part: not re.search(r"[*?\[{]", part), parts)))


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Return ``page`` and ``refers_to`` for each page that duplicates another page's payload.

    The result is materialized so that Spark can tell whether it is small enough to broadcast.
    """
    originals = digests.groupBy("digest").agg(F.max("page.page_id").alias("refers_to"))
    joined = salted_lookup(
        digests, "page", ["digest"], lambda keys_df: keys_df.join(originals, "digest")
    )
    duplicates = joined.where(~col("refers_to").eqNullSafe(col("page.page_id")))
    return materialize(duplicates.select("page", "refers_to").distinct(), "revisits")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = _rows(tasks.slice_batches(batches, "payload"))
    first_page = next(pages, None)
    if first_page is None:
        return
    name = f"pages-{TaskContext.get().partitionId():06d}{ARCHIVE_SUFFIX}"
    n_records = 0
    n_bytes = 0
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
    with tasks.create_file(f"{folder}/{name}") as file:
        for page in chain([first_page], pages):
            n_bytes += file.write(
                compressor.compress(build_page_record(**page, date=date))
            )
            n_records += 1
        n_bytes += file.write(compressor.flush())
    yield pa.record_batch(
        {"file": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
    )


def _normalise_files(
    depth: int, target: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path in (unquote(row["path"]) for row in _rows(batches)):
        parts = PurePosixPath(path).parts
        name = "/".join(parts[depth:]) or parts[-1]
        n_records = 0
        offset = 0
        # Commit the index after the archive so that it never references a missing file.
        with (
            tasks.open_file(path) as source,
            tasks.create_file(f"{target}/{name}{INDEX_SUFFIX}") as index,
            tasks.create_file(f"{target}/{name}") as archive,
        ):
            for fields, chunks in split_records(
                gzip.GzipFile(fileobj=source, mode="rb")
            ):
                compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
                length = sum(
                    archive.write(compressor.compress(chunk)) for chunk in chunks
                )
                length += archive.write(compressor.flush())
                entry = {
                    "file": name,
                    "offset": offset,
                    "length": length,
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                }
                index.write(json.dumps(entry).encode() + b"\n")
                n_records, offset = n_records + 1, offset + length
        yield pa.record_batch(
            {"file": [name], "n_records": [n_records], "n_bytes": [offset]}
        )


def _fetch_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for name, entries in groupby(_rows(batches), itemgetter("file")):
        with tasks.open_file(f"{folder}/{name}") as archive:
            for entry in entries:
                gzip_member = archive.read_at(entry["length"], entry["offset"])
                record = zlib.decompress(gzip_member, _GZIP_WBITS)
                records.append(entry | _parse_record(record))
                buffered_bytes += len(record)
                if buffered_bytes >= tasks.SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)


def _parse_record(record: bytes) -> dict:
    fields, (_, *chunks, _) = next(split_records(io.BytesIO(record)))
    http_fields, payload = {}, b"".join(chunks)
    if fields.get("content-type", "").startswith("application/http"):
        http_fields, payload = split_http(payload)
    return {"fields": fields, "http_fields": http_fields, "payload": payload}
