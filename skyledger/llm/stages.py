"""Pipeline stages from raw documents to training sequences, each fed by the previous stage.

A stage takes the Spark session, the documents and the input table folder. Every stage except the
last returns documents with the same columns as its input.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyledger.llm.corpus import read_table
from skyledger.llm.line_dedup import drop_duplicate_lines, find_duplicate_lines
from skyledger.llm.packing import pack
from skyledger.llm.pii import pseudonymize
from skyledger.llm.quality_rules import filter_by_quality, learn_rules
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.llm.tokens import tokenize, get_tokenizer_path
from skyledger.sources.files import FileStore

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
SURROGATE_KEY_CONF = "spark.skyledger.surrogates.secret"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    folder: str,
    output_dir: str,
) -> DataFrame:
    """Run named stages on ``documents``, writing each result as Parquet to ``output_dir/<name>``.

    Each result is committed with an atomic rename, and stages with existing output are skipped, so
    an interrupted run resumes where it stopped. Use a new ``output_dir`` whenever the input or the
    configuration changes.
    """
    store = FileStore(spark, output_dir)
    docs = read_table(spark, folder, "documents")
    for name, stage in stages:
        stage_path = f"{output_dir}/{name}"
        if store.exists(stage_path):
            log.warning(
                "stage %s is taken from an earlier run, in %s", name, stage_path
            )
        else:
            with store.work_folder(f"{output_dir}/unfinished") as staging_dir:
                stage(spark, docs, folder).write.parquet(f"{staging_dir}/rows")
                store.move(f"{staging_dir}/rows", stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the key set in ``SURROGATE_KEY_CONF``. If unset, anyone can reproduce surrogates."""
    key = spark.conf.get(SURROGATE_KEY_CONF, "")
    if not key:
        log.warning(
            "%s is not set, so surrogates don't withstand guessing", SURROGATE_KEY_CONF
        )
    return key.encode()


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the fixed thresholds or rules learned from the ``labels`` table."""
    return filter_by_quality(
        docs, learn_rules(docs, read_table(spark, folder, "labels"))
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deduplicate long lines shared by many documents, keeping each in only one document."""
    return drop_duplicate_lines(docs, find_duplicate_lines(docs))


def dedup_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Replace names, contact details, account numbers and credentials with surrogates."""
    return pseudonymize(docs, get_surrogate_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize documents and split them into sequences with power-of-two lengths.

    Each sequence holds a single document chunk, so ``offset`` is always 0.
    """
    sequences = pack(tokenize(docs, get_tokenizer_path(WORD_VOCABULARY_FILE)))
    chunk_cols = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id")
    return sequences.select(
        *chunk_cols, lit(0).cast("long").alias("offset"), "batch", "ids"
    )
