"""Run corpus operators as jobs that read an input path and write to a new output directory."""

import argparse
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import warc
from skyledger.llm.line_dedup import (
    LineIndex,
    drop_duplicate_lines,
    find_duplicate_lines,
)
from skyledger.llm.order_minhash import OrderMinHash
from skyledger.llm.packing import MAX_LENGTH, pack, write_length_buckets
from skyledger.llm.pii import pseudonymize
from skyledger.llm.quality_rules import (
    filter_by_quality,
    learn_rules,
    read_rules,
    write_rules,
)
from skyledger.llm.secret_scan import scan_secrets
from skyledger.llm.sentence_pieces import decode_pieces, encode_pieces
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.llm.stages import get_surrogate_key
from skyledger.llm.token_files import write_token_files
from skyledger.llm.tokens import END_ID, tokenize


def _filter_quality(docs: DataFrame, options: Namespace) -> None:
    """Learn quality rules from labels, print them, and keep the documents that pass."""
    rule_set = learn_rules(docs, docs.sparkSession.read.parquet(options.labels))
    for rule in rule_set.rules:
        print(f"reject if {rule} (right on {rule.correct} of {rule.covered} examples)")
    filter_by_quality(docs, rule_set).write.parquet(options.output)


def _learn_rules(docs: DataFrame, options: Namespace) -> None:
    """Learn quality rules from labels and save them."""
    spark = docs.sparkSession
    write_rules(
        spark, learn_rules(docs, spark.read.parquet(options.labels)), options.output
    )


def _apply_rules(docs: DataFrame, options: Namespace) -> None:
    """Filter documents with saved quality rules; no labels are required."""
    filter_by_quality(docs, read_rules(docs.sparkSession, options.rules)).write.parquet(
        options.output
    )


def _dedup_lines(docs: DataFrame, options: Namespace) -> None:
    """Deduplicate long lines shared by many documents, keeping each in only one document."""
    drop_duplicate_lines(docs, find_duplicate_lines(docs)).write.parquet(options.output)


def _dedup_lines_incremental(docs: DataFrame, options: Namespace) -> None:
    """Add a batch of new documents to a line index and drop their frequently duplicated lines."""
    index = LineIndex(docs.sparkSession, options.index)
    line_hashes_df = index.hash_lines(docs)
    index.add(line_hashes_df, options.batch)
    drop_duplicate_lines(docs, index.surplus(line_hashes_df)).write.parquet(
        options.output
    )


def _dedup_documents(docs: DataFrame, options: Namespace) -> None:
    """Keep one document from each group of near-duplicates."""
    drop_near_duplicates(docs).write.parquet(options.output)


def _scan_secrets(docs: DataFrame, options: Namespace) -> None:
    """Scan each document for credentials and report whether they appear to be live."""
    scan_secrets(docs, options.owner, options.repository).write.parquet(options.output)


def _pseudonymize(docs: DataFrame, options: Namespace) -> None:
    """Replace PII with surrogate values."""
    pseudonymize(docs, get_surrogate_key(docs.sparkSession)).write.parquet(
        options.output
    )


def _fingerprint(docs: DataFrame, options: Namespace) -> None:
    """Compute each document's Order MinHash signature, a locality-sensitive hash for edit distance."""
    OrderMinHash().fingerprints(docs).write.parquet(options.output)


def _encode(docs: DataFrame, options: Namespace) -> None:
    """Encode text as SentencePiece ids."""
    encode_pieces(docs, options.model).write.parquet(options.output)


def _decode(encoded: DataFrame, options: Namespace) -> None:
    """Decode SentencePiece ids back into text."""
    decode_pieces(encoded, options.model).write.parquet(options.output)


def _write_tokens(docs: DataFrame, options: Namespace) -> None:
    """Write all token ids to Huffman-coded shards."""
    write_token_files(tokenize(docs, options.tokenizer, options.end_id), options.output)


def _pack(docs: DataFrame, options: Namespace) -> None:
    """Pack token ids into training sequences, with one subdirectory per sequence length."""
    tokens_df = tokenize(docs, options.tokenizer, options.end_id)
    write_length_buckets(pack(tokens_df, options.max_length), options.output)


_OPTIONS = {
    "labels": {
        "required": True,
        "help": "a Parquet table of doc_id and quality, 0 or 1",
    },
    "rules": {"required": True, "help": "the folder that learn-rules wrote"},
    "index": {"required": True, "help": "the folder of the line index"},
    "batch": {"required": True, "type": int, "help": "this batch's number, from 0"},
    "owner": {"default": "source", "help": "the column that names a document's owner"},
    "repository": {"default": "doc_id", "help": "the column that names its repository"},
    "model": {"required": True, "help": "a SentencePiece model file"},
    "tokenizer": {"required": True, "help": "a JSON file of the tokenizers library"},
    "end-id": {
        "default": END_ID,
        "type": int,
        "help": "the id that ends each document",
    },
    "max-length": {"default": MAX_LENGTH, "type": int, "help": "a power of two"},
}

# Jobs that read a Parquet table: subcommand -> (handler, *option names).
_TABLE_JOBS = {
    "filter-quality": (_filter_quality, "labels"),
    "learn-rules": (_learn_rules, "labels"),
    "apply-rules": (_apply_rules, "rules"),
    "dedup-lines": (_dedup_lines,),
    "add-lines": (_dedup_lines_incremental, "index", "batch"),
    "dedup-documents": (_dedup_documents,),
    "scan-secrets": (_scan_secrets, "owner", "repository"),
    "pseudonymize": (_pseudonymize,),
    "fingerprint": (_fingerprint,),
    "encode": (_encode, "model"),
    "decode": (_decode, "model"),
    "write-tokens": (_write_tokens, "tokenizer", "end-id"),
    "pack": (_pack, "tokenizer", "end-id", "max-length"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")

    def add_subcommand(
        name: str, description: str, input_help: str, options: Sequence[str] = ()
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("input", help=input_help)
        subparser.add_argument("output", help="a new folder")
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])

    for name, (handler, *options) in _TABLE_JOBS.items():
        add_subcommand(name, handler.__doc__, "a Parquet table", options)
    add_subcommand(
        "normalise-warc",
        "Make web archives seekable, and index them.",
        "a folder of .warc.gz",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"skyledger.llm {options.job}")
    spark = builder.config("spark.ui.enabled", False).getOrCreate()
    if options.job in _TABLE_JOBS:
        _TABLE_JOBS[options.job][0](spark.read.parquet(options.input), options)
    else:
        warc.normalise_archives(spark, options.input, options.output)


if __name__ == "__main__":
    main()
