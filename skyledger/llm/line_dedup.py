"""Line-level deduplication across documents, using an incrementally built index.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. The index stores 128-bit
hashes of sufficiently long keys in levelled sorted runs. A key is *settled* once it reaches the
document frequency threshold: the line is kept in one document and removed from all others.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    md5,
    min_by,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
)

from skyledger.llm.arrays import let
from skyledger.llm.corpus import doc_key, text_or_empty, unwrap_rows, wrap_rows
from skyledger.llm.ordering import range_partition_id
from skyledger.llm.sorted_runs import FAN_IN, SortedRunStore
from skyledger.operators.skew import (
    bloom_prefilter,
    salted_lookup,
    split_by_bloom_filter,
)
from skyledger.session import materialize, create_scratch_folder

MIN_CHARS = 40
MIN_DOCS = 5
NUM_BATCHES = 4

_INDEX_ENTRY_SCHEMA = "line_hash binary, n_docs long, batch int, keeper long"


class LineIndex:
    """An incremental index of long lines, stored in ``folder``. Reopen it with the same thresholds.

    A line's ``keeper`` is the largest ``doc_id`` containing it in the first batch it appeared in.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_chars: int = MIN_CHARS,
        min_docs: int = MIN_DOCS,
        fan_in: int = FAN_IN,
    ):
        self.runs = SortedRunStore(
            spark,
            folder,
            _INDEX_ENTRY_SCHEMA,
            "line_hash",
            _merge_index_entries,
            fan_in,
        )
        self._min_chars = min_chars
        self._settled = col("n_docs") >= min_docs

    def hash_lines(self, docs: DataFrame) -> DataFrame:
        """Materialize ``doc_key``, zero-based ``line_no`` and ``line_hash`` for each long line."""

        def hash_line(line: Column) -> Column:
            def hash_stripped(stripped: Column) -> Column:
                key = translate(
                    stripped, string.ascii_uppercase, string.ascii_lowercase
                )
                return when(length(stripped) >= self._min_chars, unhex(md5(key)))

            return let(btrim(line, lit(string.whitespace)), hash_stripped)

        hashes = posexplode(transform(_split_lines(), hash_line)).alias(
            "line_no", "line_hash"
        )
        lines = docs.select(doc_key(), "text").select("doc_key", hashes)
        return materialize(lines.filter(col("line_hash").isNotNull()), "lines")

    def unsettled(self, lines: DataFrame, batch: int) -> DataFrame:
        """Return a batch's index entries, anti-joined against the settled keys of each run."""
        entries = (
            lines.select("line_hash", "doc_key.doc_id")
            .distinct()
            .groupBy("line_hash")
            .agg(
                count("*").alias("n_docs"),
                lit(batch).alias("batch"),
                F.max("doc_id").alias("keeper"),
            )
        )
        # Referencing n_docs stops Spark pushing the join below the aggregate that reduces hot keys.
        is_settled = (col("line_hash") == col("settled")) & (col("n_docs") > 0)
        for run in self.runs.live():
            settled = (
                self.runs.read(run)
                .filter(self._settled)
                .selectExpr("line_hash AS settled")
            )
            entries = entries.join(settled.hint("merge"), is_settled, "left_anti")
        return entries

    def add(self, lines: DataFrame, batch: int) -> None:
        """Index the hashed lines of new documents. Batches start at 0; replaying one is a no-op."""
        next_batch = self.runs.batch_count()
        if batch > next_batch:
            raise ValueError(f"batch {next_batch} must be added before batch {batch}")
        if batch == next_batch:
            self.runs.append(self.unsettled(lines, batch))

    def surplus(self, lines: DataFrame) -> DataFrame:
        """Materialize ``doc_key`` and the ``dropped`` line numbers of each affected document."""
        keepers = self.runs.merged().filter(self._settled).select("line_hash", "keeper")
        lines = bloom_prefilter(lines, keepers.select("line_hash"))
        matched = salted_lookup(
            lines,
            "doc_key",
            ["line_hash"],
            lambda keys: keys.join(keepers, "line_hash"),
        )
        duplicates = matched.filter(~col("keeper").eqNullSafe(col("doc_key.doc_id")))
        dropped = duplicates.groupBy("doc_key").agg(
            collect_set("line_no").alias("dropped")
        )
        return materialize(dropped, "surplus")


def find_duplicate_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Find the lines to drop from a whole corpus, in the format returned by ``LineIndex.surplus``.

    A key of at least ``min_chars`` code points that occurs in at least ``min_docs`` documents is
    kept only in the one with the largest ``doc_id``, because a new index is built in descending id
    order. The result is independent of ``batches``. Rows sharing an id count as one document.
    """
    spark = docs.sparkSession
    index = LineIndex(
        spark, create_scratch_folder(spark, "line-index"), min_chars, min_docs
    )
    lines = index.hash_lines(docs)
    partition_id = range_partition_id(lines, batches, "doc_key.doc_id")
    for batch in range(batches):
        index.add(lines.filter(partition_id == batches - 1 - batch), batch)
    return index.surplus(lines)


def drop_duplicate_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove the lines listed in ``duplicates``, preserving all input rows and columns.

    A null text stays null, and a text with every line removed becomes empty.
    """
    return unwrap_rows(_with_dropped_lines(docs, duplicates), _deduplicated_text())


def build_line_dedup_report(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the deduplicated ``text``.

    A null text counts as one line.
    """
    return _with_dropped_lines(docs, duplicates).select(
        "doc_key.doc_id",
        size(_split_lines()).cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
        _deduplicated_text().alias("text"),
    )


def _merge_index_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("line_hash").agg(
        F.sum("n_docs").alias("n_docs"),
        F.min("batch").alias("batch"),
        min_by("keeper", "batch").alias("keeper"),
    )


def _with_dropped_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Left-join the ``dropped`` line numbers onto the documents.

    Documents ruled out by the Bloom filter bypass the join; a hash join avoids sorting the rest.
    """
    candidates, unaffected = split_by_bloom_filter(
        wrap_rows(docs, doc_key()), duplicates.select("doc_key")
    )
    joined = candidates.join(duplicates.hint("shuffle_hash"), "doc_key", "left")
    return joined.unionByName(unaffected, allowMissingColumns=True).withColumn(
        "text", col("row.text")
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _deduplicated_text() -> Column:
    def join_kept_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(transform(kept_indices, lambda index: lines[index]), "\n")

    return when(col("dropped").isNull(), col("text")).otherwise(
        let(_split_lines(), join_kept_lines)
    )
