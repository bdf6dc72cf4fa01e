"""Tests for the CLI jobs and for resuming a multi-stage pipeline."""

import gzip
from itertools import count

import pytest
from pyspark.sql.functions import assert_true, col

from skyledger.llm import warc
from skyledger.llm.cli import main
from skyledger.llm.queries import PIECE_MODEL
from skyledger.llm.stages import WORD_VOCABULARY_FILE, run_stages
from skyledger.llm.token_files import read_token_files
from skyledger.llm.tokens import get_tokenizer_path
from tests.llm.test_quality_rules import make_corrupted_text
from tests.llm.test_tokens import reference_token_ids
from tests.llm.test_warc import make_warc_record
from tests.llm.texts import sort_rows, documents, random_text

ROWS = [(doc_id, random_text(doc_id)) for doc_id in range(4)]


@pytest.fixture
def paths(tmp_path):
    return (f"{tmp_path}/{i}" for i in count())


@pytest.fixture
def table(paths):
    def write(rows: list[tuple]) -> str:
        documents(rows).write.parquet(path := next(paths))
        return path

    return write


@pytest.fixture
def job(paths):
    def run(name: str, input_path: str, *options: str) -> str:
        main([name, input_path, output_path := next(paths), *options])
        return output_path

    return run


def test_encode_decode_round_trip(spark, table, job):
    model_args = ("--model", get_tokenizer_path(PIECE_MODEL))
    decoded_path = job("decode", job("encode", table(ROWS), *model_args), *model_args)
    assert sort_rows(spark.read.parquet(decoded_path).collect()) == ROWS


def test_shards_and_packed_sequences_contain_all_token_ids(spark, table, job):
    input_path = table(ROWS)
    tokenizer_args = ("--tokenizer", get_tokenizer_path(WORD_VOCABULARY_FILE))
    expected_ids = [reference_token_ids(text) for _, text in ROWS]
    stored_df = read_token_files(
        spark, job("write-tokens", input_path, *tokenizer_args)
    )
    assert [row.ids for row in sorted(stored_df.collect())] == expected_ids
    packed_df = spark.read.parquet(
        job("pack", input_path, *tokenizer_args, "--max-length", "16")
    )
    sequences = sorted(packed_df.select("doc_id", "start", "length", "ids").collect())
    assert max(sequence.length for sequence in sequences) == 16
    assert b"".join(sequence.ids for sequence in sequences) == b"".join(expected_ids)


def test_saved_rules_filter_unlabelled_batch(spark, paths, table, job):
    spark.range(60).selectExpr("id AS doc_id", "int(id < 30) AS quality").write.parquet(
        labels_path := next(paths)
    )
    train_path = table(
        [
            (i, random_text(i, 60 + i) if i < 30 else make_corrupted_text(i))
            for i in range(60)
        ]
    )
    rules_path = job("learn-rules", train_path, "--labels", labels_path)
    filtered_path = job(
        "apply-rules",
        table([(60, random_text(60)), (62, make_corrupted_text(62))]),
        "--rules",
        rules_path,
    )
    assert [row.doc_id for row in spark.read.parquet(filtered_path).collect()] == [60]


def test_later_batch_drops_lines_that_reach_duplicate_threshold(
    spark, paths, table, job
):
    boilerplate = "This notice is repeated at the foot of every page."
    index_path = next(paths)
    for batch, expected_suffix in enumerate((f"\n{boilerplate}", "")):
        doc_ids = range(3 * batch, 3 * batch + 3)
        input_path = table([(i, f"{random_text(i)}\n{boilerplate}") for i in doc_ids])
        deduped_df = spark.read.parquet(
            job("add-lines", input_path, "--index", index_path, f"--batch={batch}")
        )
        assert sort_rows(deduped_df["doc_id", "text"].collect()) == [
            (i, random_text(i) + expected_suffix) for i in doc_ids
        ]


def test_warc_files_are_normalised_and_indexed(spark, tmp_path, job):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(
        gzip.compress(make_warc_record(1, b"x") + make_warc_record(2, b"y"))
    )
    assert warc.read_index(spark, job("normalise-warc", f"{tmp_path}/in")).count() == 2


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    documents(ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    started_stages = []

    def run(last_filter) -> list[int]:
        def make_filter_stage(name: str, condition) -> tuple:
            return name, lambda spark, docs, data_dir: started_stages.append(
                name
            ) or docs.filter(condition)

        stages = [
            make_filter_stage("first", "doc_id > 0"),
            make_filter_stage("last", last_filter),
        ]
        result = run_stages(spark, stages, str(tmp_path), f"{tmp_path}/results")
        return sorted(row.doc_id for row in result.collect())

    with pytest.raises(Exception, match="stopped on purpose"):
        run(assert_true(col("doc_id") < 3, "stopped on purpose").isNull())
    assert run("doc_id < 3") == run("doc_id < 3") == [1, 2]
    assert started_stages == ["first", "last", "last"]


def test_stages_handle_empty_input(spark, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    stages = [
        (name, lambda spark, docs, data_dir: docs.filter("false")) for name in "ab"
    ]
    result = run_stages(spark, stages, str(tmp_path), f"{tmp_path}/results")
    assert "text" in result.columns and result.isEmpty()
