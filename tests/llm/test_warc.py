"""Byte-for-byte round-trip tests for WARC normalisation. All pages and records are synthetic."""

import gzip
import hashlib
import json
import random
import zlib
from pathlib import Path

from tallyhouse.llm import warc
from tallyhouse.llm.queries import archive_round_trip, archived_pages
from tallyhouse.llm.warc_records import serialise_record
from tallyhouse.plain_sql import build_sql_query
from tests.compare import assert_same_table, run_sql
from tests.llm.corpora import make_documents_df, sort_rows, make_edge_case_rows

RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nX-Folded: one\r\n\ttwo\r\ncontent-length: 0\r\n\r\n\r\n\r\n",
    serialise_record(
        {"WARC-Type": "resource", "WARC-Target-URI": "http://a.example/"},
        b"\r\n\r\nWARC/1.1\r\n\x1f\x8b",
    ),
    serialise_record({"WARC-Type": "resource"}, random.Random(12).randbytes(3 << 20)),
    serialise_record({"WARC-Type": "metadata"}, b"last"),
]


def make_pages_df(spark, rows):
    column_mapping = {"doc_id": "page_id", "text": "html", "row": "first"}
    return make_documents_df(spark, rows, "url string").withColumnsRenamed(
        column_mapping
    )


def read_file_bytes(path):
    return Path(path.removeprefix("file:")).read_bytes()


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def normalise_archives(spark, folder, files):
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return warc.normalise(
        warc.list_archives(spark, f"{folder}/*.warc*"), str(folder / "new 100%")
    )


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    warc_bytes = b"".join(RECORDS)
    files = {
        "one stream.warc.gz": gzip.compress(warc_bytes, 1),
        "cut anywhere.warc.gz": gzip.compress(warc_bytes[:100], 1)
        + gzip.compress(warc_bytes[100:], 1),
        "plain.warc": warc_bytes,
    }
    archives = normalise_archives(spark, tmp_path, files)
    assert [(row.n_records, row.error) for row in archives.collect()] == [(4, None)] * 3
    for row in archives.collect():
        data, index = read_file_bytes(row.path), map(
            json.loads, read_file_bytes(row.path + warc.INDEX_SUFFIX).splitlines()
        )
        assert list(iter_gzip_members(data)) == RECORDS
        assert [
            gzip.decompress(data[entry["offset"] :][: entry["length"]])
            for entry in index
        ] == RECORDS
    warcinfo_records = warc.read_records(
        warc.read_index(archives).where("record_type = 'warcinfo'")
    ).collect()
    assert [row.fields["x-folded"] for row in warcinfo_records] == ["one two"] * 3


def test_corrupt_archive_keeps_complete_records_and_reports_error(spark, tmp_path):
    # These files are corrupted on purpose.
    files = {
        "a.warc.gz": gzip.compress(b"".join(RECORDS), 1)[:200_000],
        "b.warc": RECORDS[0] + b"<html>",
        "c.warc": b"WARC/1.1\r\nWARC-Type: resource\r\n\r\n",
    }
    archives = normalise_archives(spark, tmp_path, files)
    outcomes = [
        (row.n_records, bool(row.error)) for row in archives.sort("source").collect()
    ]
    assert outcomes == [(2, True), (1, True), (0, True)]
    assert warc.read_records(warc.read_index(archives)).count() == 3


def test_pages_round_trip_through_single_stream_archives(spark, tmp_path):
    format_url = "http://x.example/{} é\r\nWARC-Type: no".format
    rows = [
        (n, f"{n}{text or ''}", format_url(n))
        for n, (_, text) in enumerate(make_edge_case_rows())
    ]
    archives = warc.write_pages(
        make_pages_df(spark, rows), str(tmp_path / "whole"), archive_bytes=2000
    )
    assert archives.count() > 2 and all(
        len(list(iter_gzip_members(read_file_bytes(row.path)))) == 1
        for row in archives.collect()
    )
    records = warc.read_records(
        warc.read_index(warc.normalise(archives, str(tmp_path / "split")))
    )
    expected = [
        ("response", f"http://x.example/{n}%20é%0D%0AWARC-Type:%20no", html)
        for n, html, _ in rows
    ]
    assert sort_rows(
        records.selectExpr("record_type", "url", "string(payload)").collect()
    ) == sort_rows(expected)


def test_duplicate_payloads_of_100_bytes_become_revisits_of_lowest_page_id(spark):
    large_html, small_html = "é" * 50, "x" * 99
    cases = [
        (5, large_html, 2),
        (2, large_html, None),
        (2, large_html, None),
        (9, large_html, 2),
        (None, large_html, None),
    ]
    cases += [
        (3, small_html, None),
        (4, small_html, None),
        (6, None, None),
        (7, "", None),
    ]
    expected = [
        (
            page_id,
            len(data),
            hashlib.sha256(data).hexdigest(),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, data, refers_to in (
            (page_id, (html or "").encode(), refers_to)
            for page_id, html, refers_to in cases
        )
    ]
    pages = make_pages_df(spark, [(page_id, html, None) for page_id, html, _ in cases])
    assert sort_rows(archive_round_trip(pages).collect()) == sort_rows(expected)


def reference_records(rows):
    first_id_by_payload = {}
    for page_id, html in sorted(rows):
        data = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(data, page_id)
            if len(data) >= 100
            else page_id
        )
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        yield page_id, len(data), hashlib.sha256(data).hexdigest(), *type_and_reference


def test_crawl_with_many_duplicates_matches_reference(spark):
    rng = random.Random(2)
    bodies = [
        None,
        "",
        *(char * size for char in "aé🙂" for size in (24, 25, 49, 50, 99, 100, 3000)),
    ]
    frequent_body = "<p>not found</p>\r\n\r\n" * 20
    rows = [
        (page_id, frequent_body if rng.random() < 1 / 3 else rng.choice(bodies))
        for page_id in rng.sample(range(2**40), 600)
    ]
    pages = make_pages_df(spark, [(*row, None) for row in rows])
    assert sort_rows(archive_round_trip(pages).collect()) == sort_rows(
        reference_records(rows)
    )


def test_empty_table(spark):
    assert archive_round_trip(make_pages_df(spark, [])).collect() == []


def test_archived_pages_match_sql_on_sample_data(spark, medium_dir):
    assert_same_table(
        archived_pages(spark, medium_dir).toArrow(),
        run_sql(medium_dir, build_sql_query("archived_pages")),
    )
