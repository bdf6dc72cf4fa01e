import gzip
import hashlib
import io
import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import lit

from skyledger.llm import warc
from skyledger.llm.warc_records import build_page_record, split_records
from skyledger.schemas import LONG, STRING, schema
from skyledger.session import create_local_df
from tests.llm.texts import sort_rows, random_text

PAGE_SCHEMA = schema(page_id=LONG, url=STRING, html=STRING)
WARCINFO_RECORD = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nCONTENT-LENGTH: 4\r\n\r\nnote\r\n\r\n"
)


def make_warc_record(page_id: int, payload: bytes) -> bytes:
    return build_page_record(
        page_id, "https://pages.invalid/", payload, None, warc.UNKNOWN_DATE
    )


def round_trip_warc(spark, base_dir: Path, rows: list[tuple]) -> list:
    pages_df = create_local_df(spark, rows, PAGE_SCHEMA).withColumns(
        {"page": lit(1), "payload": lit(2)}
    )
    warc.write_archives(pages_df.repartition(2), f"{base_dir}/whole files")
    warc.normalise_archives(spark, f"{base_dir}/whole files", f"{base_dir}/members")
    return warc.read_pages(spark, f"{base_dir}/members").collect()


def test_pages_round_trip_and_large_duplicates_become_revisits_of_max_id(
    spark, tmp_path
):
    large_html, small_html = "é" * 500, "x" * 999
    html_with_embedded_record = "a\r\n\r\n" + make_warc_record(0, b"inner").decode()
    # The last field is the ID of the page the row should refer to, or None if it is not a revisit.
    rows = [
        (1, "u", large_html, 9),
        (9, "u", large_html, None),
        (-4, "u", large_html, 9),
        (-4, "u", large_html, 9),
        (None, "u", large_html, 9),
        (2, "u", small_html, None),
        (3, "u", small_html, None),
        (5, None, None, None),
        (6, "", "", None),
        (
            7,
            "https://pages.invalid/a b\r\nWARC-Type: é",
            html_with_embedded_record,
            None,
        ),
        (8, "u", random_text("long", 500_000), None),
    ]
    actual = round_trip_warc(spark, tmp_path, [row[:3] for row in rows])

    def make_expected_row(page_id, url, html, refers_to) -> tuple:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("response", payload) if refers_to is None else ("revisit", None)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            refers_to,
            stored_payload,
        )

    assert sort_rows((*page[:5], page.payload) for page in actual) == sort_rows(
        make_expected_row(*row) for row in rows
    )
    urls = {page.page_id: page.url for page in actual}
    assert urls[5] == "about:blank"
    assert urls[7] == "https://pages.invalid/a%20b%0D%0AWARC-Type:%20%C3%A9"


def test_each_record_is_written_as_an_indexed_gzip_member(spark, tmp_path):
    records = [
        WARCINFO_RECORD,
        *(
            make_warc_record(page_id, random_text(page_id).encode())
            for page_id in range(20)
        ),
    ]
    stream = b"".join(records)
    (tmp_path / "in").mkdir()
    (tmp_path / "in/whole.warc.gz").write_bytes(gzip.compress(stream))
    (tmp_path / "in/cut.warc.gz").write_bytes(
        gzip.compress(stream[:999]) + gzip.compress(stream[999:])
    )
    written_files = warc.normalise_archives(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    ).collect()

    assert len(written_files) == 2
    for name, record_count, size in written_files:
        members = (tmp_path / "out" / name).read_bytes()
        index = map(json.loads, (tmp_path / f"out/{name}.idx").read_text().splitlines())
        assert [
            gzip.decompress(members[entry["offset"] :][: entry["length"]])
            for entry in index
        ] == records
        assert (gzip.decompress(members), record_count, size) == (
            stream,
            21,
            len(members),
        )

    warcinfo_index_df = warc.read_index(spark, f"{tmp_path}/out").filter(
        "record_type = 'warcinfo'"
    )
    assert [
        row.payload
        for row in warc.read_records(warcinfo_index_df, f"{tmp_path}/out").collect()
    ] == [b"note"] * 2
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("", {"a.warc.gz": 0, "day=1/a.warc.gz": 1, "day=2/b c%/a.warc.gz": 2}),
        ("day=*", {"day=1/a.warc.gz": 1, "day=2/b c%/a.warc.gz": 2}),
        ("day=1/a.warc.gz", {"a.warc.gz": 1}),
    ],
)
def test_same_archive_name_in_different_directories_does_not_collide(
    spark, tmp_path, source, expected
):
    for page_id, directory in enumerate(("in", "in/day=1", "in/day=2/b c%")):
        (tmp_path / directory).mkdir(parents=True)
        (tmp_path / directory / "a.warc.gz").write_bytes(
            gzip.compress(make_warc_record(page_id, b"x"))
        )
    warc.normalise_archives(
        spark, f"{tmp_path}/in/{source}", output_dir := f"{tmp_path}/out"
    )
    assert sorted(row.file for row in warc.read_index(spark, output_dir).collect()) == [
        *expected
    ]
    assert sorted(
        row.page_id for row in warc.read_pages(spark, output_dir).collect()
    ) == [*expected.values()]


def test_parses_folded_headers_and_bare_line_feeds(spark, tmp_path):
    message = b"HTTP/1.0 200 OK\nLink: a,\n\tserver: b\n\none\r\n\r\ntwo"
    header = (
        b"WARC/1.0\r\nContent-Type:\r\n application/http\r\nContent-Length: %d"
        % len(message)
    )
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(b"\r\n\r\n".join([header, message, b""]))
    )
    warc.normalise_archives(
        spark, f"{tmp_path}/a.warc.gz", output_dir := f"{tmp_path}/out"
    )
    (record,) = warc.read_records(
        warc.read_index(spark, output_dir), output_dir
    ).collect()
    assert (record.http_fields, record.payload) == (
        {"link": "a, server: b"},
        b"one\r\n\r\ntwo",
    )


# These streams are intentionally malformed.
@pytest.mark.parametrize(
    "stream",
    [
        WARCINFO_RECORD[:20],
        WARCINFO_RECORD[:-6],
        WARCINFO_RECORD + b"junk",
        b"WARC/1.1\r\n\r\n",
    ],
)
def test_rejects_malformed_records(stream):
    with pytest.raises(ValueError, match="WARC"):
        [list(chunks) for _, chunks in split_records(io.BytesIO(stream))]


def test_failed_task_leaves_no_visible_output_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/cut-off.warc.gz").write_bytes(
        gzip.compress(WARCINFO_RECORD * 9)[:-10]
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        warc.normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert not list(tmp_path.glob("out/[!.]*"))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip_warc(spark, tmp_path, []) == []
