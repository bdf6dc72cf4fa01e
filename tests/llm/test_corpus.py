from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence, transform

from skyledger.llm.arrays import count_below
from skyledger.llm.ordering import range_partition_id
from skyledger.llm.pii import pseudonymize
from skyledger.llm.queries import PIECE_MODEL
from skyledger.llm.sentence_pieces import encode_pieces
from skyledger.llm.stages import WORD_VOCABULARY_FILE
from skyledger.llm.tokens import tokenize, get_tokenizer_path
from tests.llm.test_tokens import reference_token_ids
from tests.llm.texts import documents


def test_invalid_utf8_reaches_python_as_replacement_characters(spark):
    # Deliberately invalid UTF-8, with a synthetic IP address.
    text = lit(b"bad \xff at 10.0.0.1").cast("string").alias("text")
    docs = spark.range(1, numPartitions=1).select(col("id").alias("doc_id"), text)
    tokenized = tokenize(docs, get_tokenizer_path(WORD_VOCABULARY_FILE)).first()
    assert tokenized.ids == reference_token_ids("bad � at 10.0.0.1")
    assert encode_pieces(docs, get_tokenizer_path(PIECE_MODEL)).first().round_trip
    pseudonymized = pseudonymize(docs, b"key").first().text
    assert pseudonymized.startswith("bad � at ") and "10.0.0.1" not in pseudonymized


def test_binary_search_handles_all_small_array_sizes(spark):
    items = F.slice(sequence(lit(0), lit(40), lit(2)), 1, col("id").cast("int"))
    counts = transform(
        sequence(lit(0), lit(40)), lambda value: count_below(items, value)
    )
    for size, actual in spark.range(18).select("id", counts).collect():
        assert actual == [min(size, (value + 1) // 2) for value in range(41)]


def test_range_partitions_are_ordered_and_balanced_for_skewed_ids():
    docs = documents((doc_id, "") for doc_id in (None, *(i**9 for i in range(100))))
    actual = [
        partition_id
        for (partition_id,) in docs.sort("doc_id")
        .select(range_partition_id(docs, 4))
        .collect()
    ]
    assert actual == [0] * 26 + [1] * 25 + [2] * 25 + [3] * 25
