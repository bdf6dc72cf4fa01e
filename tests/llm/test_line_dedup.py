import random
import re
from collections import defaultdict

import pytest

from skyledger.llm.line_dedup import (
    LineIndex,
    drop_duplicate_lines,
    find_duplicate_lines,
    build_line_dedup_report,
)
from skyledger.sources.files import FileStore
from tests.llm.texts import sort_rows, documents, make_edge_case_rows, random_text

BOILERPLATE_LINE = "This notice is repeated at the foot of every page."


def reference_dedup(rows: list[tuple]) -> list[tuple]:
    def normalise(line: str) -> str:
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\x0b\x0c\r")
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)

    def dedup_document(doc_id: int | None, text: str | None) -> tuple:
        def should_keep(key: str) -> bool:
            return (
                len(key) < 40
                or len(doc_ids_by_line[key]) < 5
                or doc_id == max(doc_ids_by_line[key] - {None})
            )

        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(normalise(line))]
        return (
            doc_id,
            len(lines),
            len(lines) - len(kept_lines),
            text and "\n".join(kept_lines),
        )

    return [dedup_document(*row) for row in rows]


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    common_lines = [
        BOILERPLATE_LINE,
        f" \t{BOILERPLATE_LINE.upper()}\x0b\r",
        "É" * 40,
        "é" * 40,
        "😀" * 39,
        f" {BOILERPLATE_LINE}",
        "",
    ]
    rare_lines = [random_text(i, 12) for i in range(40)]
    texts = (
        "\n".join(rng.choices(common_lines, k=2) + rng.choices(rare_lines, k=3))
        for _ in range(60)
    )
    rows = [*make_edge_case_rows(), *enumerate(texts, 20)]
    return [
        *rows,
        rows[-1],
        rows[-9],
        (None, BOILERPLATE_LINE),
        (30, BOILERPLATE_LINE),
        (-1, f"{BOILERPLATE_LINE}\n" * 20_000),
    ]


@pytest.mark.parametrize("batches", [1, 4, 5])
def test_keeps_duplicate_lines_only_in_max_doc_id_regardless_of_batching(batches):
    docs = documents(make_corpus())
    expected = reference_dedup(make_corpus())
    duplicates_df = find_duplicate_lines(docs, batches=batches)
    assert sort_rows(
        build_line_dedup_report(docs, duplicates_df).collect()
    ) == sort_rows(expected)
    expected_df = documents((doc_id, text) for doc_id, _, _, text in expected)
    assert sort_rows(drop_duplicate_lines(docs, duplicates_df).collect()) == sort_rows(
        expected_df.collect()
    )


def test_index_compacts_runs_by_level_and_skips_known_duplicates(
    spark, tmp_path, capsys
):
    def open_index() -> LineIndex:
        return LineIndex(spark, str(tmp_path), min_docs=2, fan_in=2)

    index, levels = open_index(), []
    lines = index.hash_lines(
        documents((i, f"{BOILERPLATE_LINE}\n{random_text(i)}") for i in range(5))
    )
    for batch in range(5):
        index.add(lines.filter(f"doc_key.doc_id = {batch}"), batch)
        levels.append([run.level for run in index.runs.live()])
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    assert len(list(tmp_path.iterdir())) == 2
    assert [index.runs.read(run).count() for run in index.runs.live()] == [5, 1]

    open_index().add(lines, 4)
    assert sort_rows(
        open_index().surplus(lines).select("doc_key.doc_id").collect()
    ) == [(1,), (2,), (3,), (4,)]
    with pytest.raises(ValueError, match="batch 5"):
        index.add(lines, 6)

    index.unsettled(lines, 5).explain()
    plan = capsys.readouterr().out
    assert (
        len(re.findall("SortMergeJoin.*LeftAnti", plan))
        == plan.count("Bucketed: true")
        == 2
    )
    assert plan.count("Exchange") == 2


def test_batch_interrupted_before_rename_is_counted_once_on_retry(
    spark, tmp_path, monkeypatch
):
    index = LineIndex(spark, str(tmp_path))
    lines = index.hash_lines(documents([(1, BOILERPLATE_LINE)]))

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileStore, "move", raise_interrupted)
        index.add(lines, 0)
    assert index.runs.merged().collect() == []
    index.add(lines, 0)
    assert [entry.n_docs for entry in index.runs.merged().collect()] == [1]


def test_empty_input_returns_no_rows():
    assert (
        drop_duplicate_lines(
            documents([]), find_duplicate_lines(documents([]))
        ).collect()
        == []
    )
