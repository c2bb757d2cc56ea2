"""Tests for WARC archives and the capture index. All pages are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, timestamp_seconds

from measurelake.llm.capture_index import build_capture_index, merge_sorted, url_key
from measurelake.llm.warc import archived_pages, read_archives, write_archives
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)


def pages(spark, rows):
    return create_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_sorted(runs)) == sorted(value for run in runs for value in run)


def test_url_key_canonicalizes_to_surt(spark):
    expected = {
        "https://user@WWW.Example.com:443/A/b?z=1&a=2#top": "com,example)/a/b?a=2&z=1",
        "http://example.com": "com,example)/",
        "http://m.example.org:8080/?": "org,example,m:8080)/",
        None: ")/",
    }
    urls_df = create_df(spark, [(url,) for url in expected], url=pa.string())
    assert dict(urls_df.select("url", url_key(col("url"))).collect()) == expected


def test_edge_case_pages_round_trip(spark, tmp_path):
    warc_like_html = "x\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    htmls = [
        *EDGE_CASE_TEXTS,
        warc_like_html,
        generate_text(0, 200_000),
        warc_like_html,
    ]
    rows = [
        (i - 3, f"http://example.org/{i} \r\né", html) for i, html in enumerate(htmls)
    ]
    rows += [(None, None, warc_like_html), (50, "", "twice"), (50, "", "twice")]
    pages_df = with_clashing_columns(pages(spark, rows))
    manifest_df = write_archives(pages_df, str(tmp_path / "a b"), archive_bytes=600)
    captures = read_archives(manifest_df).collect()
    assert manifest_df.count() > 3
    revisits = {-2: -3, 7: 5}
    actual = Counter(
        (c.page_id, c.refers_to, c.payload_bytes, c.payload) for c in captures
    )
    assert actual == Counter(
        (i, revisits.get(i), len(data), None if i in revisits else data)
        for i, data in ((i, (html or "").encode()) for i, _, html in rows)
    )
    for capture in captures:
        data = Path(capture.archive.removeprefix("file:")).read_bytes()
        record = gzip.decompress(data[capture.offset :][: capture.length])
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {capture.record_type}\r\n".encode()
        )
        assert (
            f"WARC-Target-URI: {capture.url}\r\n".encode() in record
            and " " not in capture.url
        )


def test_small_payloads_skip_deduplication_and_truncated_archive_raises(
    spark, tmp_path
):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    manifest_df = write_archives(pages(spark, rows), str(tmp_path), min_revisit_bytes=4)
    assert [c.page_id for c in read_archives(manifest_df).collect() if c.refers_to] == [
        4
    ]
    archive = next(tmp_path.glob("*.warc.gz"))
    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(PythonException, match="ends inside the record"):
        read_archives(manifest_df).collect()


def test_capture_index_is_ordered_across_range_partitions(spark, tmp_path):
    urls = [f"http://example.org/{'hot' if i % 2 else i % 30}" for i in range(400)]
    pages_df = pages(spark, [(i - 200, url, "") for i, url in enumerate(urls)])
    captured_at = timestamp_seconds(col("page_id") * 7 % 5)
    captures_df = read_archives(write_archives(pages_df, str(tmp_path), captured_at))
    index = sorted(
        build_capture_index(captures_df, 20).collect(), key=lambda row: row.index_no
    )
    sort_keys = [(row.url_key, row.captured_at, row.page_id) for row in index]
    assert [row.index_no for row in index] == list(range(400)) and sort_keys == sorted(
        sort_keys
    )
    capture_counts = Counter()
    for row in index:
        capture_counts[row.url_key] += 1
        assert row.capture_no == capture_counts[row.url_key]


def test_handles_empty_input(spark, tmp_path):
    manifest_df = write_archives(pages(spark, []), str(tmp_path))
    assert build_capture_index(read_archives(manifest_df)).isEmpty()


def test_query_returns_expected_record_for_every_page(spark, tables):
    results = collect_by_id(archived_pages(spark, tables), "page_id")
    first_id_by_payload = {}
    for page in sorted(
        read_stored_rows(tables, "pages"), key=lambda page: page["page_id"]
    ):
        page_id = page["page_id"]
        payload = (page["html"] or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ["response", None] if first_id == page_id else ["revisit", first_id]
        )
        assert list(results.pop(page_id).values())[1:5] == [
            len(payload),
            digest,
            *type_and_reference,
        ]
    assert not results
