"""End-to-end tests for the queries and pipeline stages on the sample tables."""

import hashlib
import re
import zlib
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor

from skyledger.llm import queries, stages
from skyledger.llm.corpus import read_table
from skyledger.llm.order_minhash import OrderMinHash
from skyledger.llm.quality_rules import evaluate_quality, filter_by_quality, learn_rules
from skyledger.llm.tokens import get_tokenizer_path
from skyledger.session import materialize
from tests.compare import differences
from tests.llm.test_packing import reference_pieces
from tests.llm.test_simhash import reference_components
from tests.llm.test_tokens import reference_token_ids
from tests.llm.texts import sort_rows, documents, random_text

pytestmark = pytest.mark.sample_data


@pytest.fixture(scope="module")
def texts(duck) -> list[tuple]:
    return duck.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()


def test_sentence_pieces(spark, data_dir, texts):
    processor = SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL)
    )
    actual = queries.sentence_pieces(spark, data_dir).drop("n_tokens").collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, processor.encode(text), True) for doc_id, text in texts
    )


def test_simhash_components(spark, data_dir, texts):
    expected = (
        (doc_id, f"{simhash % 2**64:016x}", root)
        for doc_id, simhash, root in reference_components(texts)
    )
    assert sort_rows(
        queries.simhash_components(spark, data_dir).collect()
    ) == sort_rows(expected)


def test_packed_pieces(spark, data_dir, texts):
    columns = ("doc_id", "start", "length", "doc_tokens", "ids_crc32")
    assert sort_rows(
        queries.packed_pieces(spark, data_dir)[columns].collect()
    ) == sort_rows(reference_pieces(texts))


def test_stored_tokens(spark, data_dir, texts):
    ids_by_doc = {doc_id: reference_token_ids(text) for doc_id, text in texts}
    token_counts = [len(ids) // 4 for ids in ids_by_doc.values()]
    expected = zip(
        ids_by_doc,
        accumulate([0, *token_counts[:-1]]),
        token_counts,
        map(zlib.crc32, ids_by_doc.values()),
        strict=True,
    )
    assert sort_rows(queries.stored_tokens(spark, data_dir).collect()) == sort_rows(
        expected
    )


def test_learned_rules_are_accurate_on_holdout_set(spark, large_data_dir):
    docs, labels = (
        read_table(spark, large_data_dir, name) for name in ("documents", "labels")
    )
    evaluated_df = evaluate_quality(
        docs, learn_rules(docs, labels.where("doc_id % 2 = 0"))
    )
    holdout_df = evaluated_df.where("NOT base_failed").join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    keep_rate_by_label = dict(
        holdout_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate_by_label[1] > 0.995 and keep_rate_by_label[0] < 0.03


def test_replaces_all_pii_and_leaves_other_texts_unchanged(spark, data_dir, texts):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{3}\) 555-\d{4}|\d+(?:\.\d+){3}|\d{16}|AKIA\w+|[0-9a-fA-F]{32,}"
    )
    actual = {
        row.doc_id: row.text
        for row in queries.pseudonymized_texts(spark, data_dir).collect()
    }
    for doc_id, text in texts:
        assert not any(value in actual[doc_id] for value in pii_pattern.findall(text))
        assert actual[doc_id] == text or pii_pattern.search(text) or "=" in text


def test_native_operators_use_no_python_udfs_or_shuffles(spark, data_dir, capsys):
    docs = read_table(spark, data_dir, "documents")
    filter_by_quality(
        docs, learn_rules(docs, read_table(spark, data_dir, "labels"))
    ).explain()
    OrderMinHash().fingerprints(docs).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    boilerplate = "This notice is repeated at the foot of every page."
    essay = random_text("essay", 3000)
    rows = [
        *((i, f"{random_text(i)}\n{boilerplate}") for i in range(6)),
        # Deliberately corrupted. If not filtered out, the last of these would keep the boilerplate.
        *(
            (i, f"{random_text(i).replace(' ', '### ')}\n{boilerplate}")
            for i in range(6, 12)
        ),
        (12, essay),
        (13, essay.title()),
        # The email address is synthetic.
        (14, f"{random_text(14)} jo@example.com"),
        (15, None),
    ]
    labels = spark.createDataFrame(
        [(i, int(i < 6)) for i in range(11)], "doc_id long, quality int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(rows)
    for stage in (
        stages.filter_quality,
        stages.dedup_lines,
        stages.dedup_documents,
        stages.replace_personal_data,
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.dtypes == documents([]).dtypes

    text_by_id = dict(docs.select("doc_id", "text").collect())
    assert sorted(text_by_id) == [0, 1, 2, 3, 4, 5, 12, 14]
    assert [doc_id for doc_id, text in text_by_id.items() if boilerplate in text] == [5]
    assert "@" in text_by_id[14] and "jo@example.com" not in text_by_id[14]
    packed_df = stages.pack_sequences(spark, docs, str(tmp_path))
    actual = packed_df.select(
        "doc_id", "start", "length", "doc_tokens", "ids_crc32"
    ).collect()
    assert sort_rows(actual) == sort_rows(reference_pieces(list(text_by_id.items())))
