"""Queries that run each corpus operator with default settings on a full table in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from skyledger.llm import warc
from skyledger.llm.corpus import read_table, text_or_empty
from skyledger.llm.line_dedup import find_duplicate_lines, build_line_dedup_report
from skyledger.llm.pii import pseudonymization_report
from skyledger.llm.quality_rules import evaluate_quality, learn_rules
from skyledger.llm.secret_scan import BASE_SECRET_KINDS, OWNED_SECRET_KIND, scan_secrets
from skyledger.llm.segments import ID_BYTES
from skyledger.llm.sentence_pieces import encode_pieces
from skyledger.llm.simhash import find_near_duplicates
from skyledger.llm.stages import WORD_VOCABULARY_FILE, pack_sequences, get_surrogate_key
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.llm.tokens import tokenize, get_tokenizer_path
from skyledger.session import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by kind and verdict."""

    def count_findings(field: str, value: str) -> Column:
        matching = F.filter("findings", lambda finding: finding[field] == value)
        return size(matching).cast("long").alias(f"n_{value}")

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(spans, ",")

    base_findings = F.filter(
        "findings", lambda finding: finding["kind"] != OWNED_SECRET_KIND.name
    )
    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_findings("kind", kind.name) for kind in BASE_SECRET_KINDS),
        sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        array_join("findings.verdict", ",").alias("verdicts"),
        *(
            count_findings("verdict", verdict)
            for verdict in ("live", "shared", "example", "placeholder")
        ),
    )


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = encode_pieces(
        read_table(spark, folder, "documents"), get_tokenizer_path(PIECE_MODEL)
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate component."""
    return find_near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id",
        lower(lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, make them seekable and read each record back by offset."""
    scratch = create_scratch_folder(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), f"{scratch}/streams")
    warc.normalise_archives(spark, f"{scratch}/streams", f"{scratch}/members")
    return warc.read_pages(spark, f"{scratch}/members").drop("url", "payload")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_sequences(spark, read_table(spark, folder, "documents"), folder).drop(
        "ids"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics, whether it is kept and the learned rule it matches."""
    docs = read_table(spark, folder, "documents")
    evaluated = evaluate_quality(
        docs, learn_rules(docs, read_table(spark, folder, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids to Huffman-coded shards, read them back and summarize each document."""
    shard_folder = create_scratch_folder(spark, "tokens")
    docs = read_table(spark, folder, "documents")
    write_token_files(
        tokenize(docs, get_tokenizer_path(WORD_VOCABULARY_FILE)), shard_folder
    )
    return read_token_files(spark, shard_folder).select(
        "doc_id",
        "start",
        (length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts and a hash of the remaining text."""
    docs = read_table(spark, folder, "documents")
    return build_line_dedup_report(docs, find_duplicate_lines(docs)).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def pseudonymized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymized text and the spans that were replaced."""
    report = pseudonymization_report(
        read_table(spark, folder, "documents"), get_surrogate_key(spark)
    )
    return report.withColumn("n_replaced", size("replaced").cast("long"))
