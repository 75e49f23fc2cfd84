"""All archives in this file, including the corrupt ones, are synthetic test data."""

import gzip
import hashlib
import random
import re
import tracemalloc
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagferry.llm import queries, warc_format, warc_reader
from tagferry.llm.documents import read_table
from tagferry.llm.warc_format import (
    HttpFramingError,
    decode_http_body,
    build_http_response,
    read_fragments,
    encode_gzip_record,
)
from tagferry.llm.warc_reader import index_warc, read_warc, resolve_revisits
from tagferry.llm.warc_writer import WarcLayout, write_warc
from tagferry.runtime.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import assert_matches_sql, get_physical_plan, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def make_segment_record(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    first_headers = {"WARC-Type": "resource", "WARC-Record-ID": origin_id}
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": origin_id,
    }
    segment_headers = {
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
    }
    return encode_gzip_record(
        (first_headers if segment_number == 1 else continuation_headers)
        | segment_headers,
        block,
    )


def cut(content: bytes, n_bytes: int) -> list[bytes]:
    return [
        content[start : start + n_bytes] for start in range(0, len(content), n_bytes)
    ]


def parse_http_payload(message: bytes, read_size: int = 3) -> bytes | None:
    try:
        return b"".join(decode_http_body(cut(message, read_size)))
    except HttpFramingError:
        return None


def read_record_blocks(content: bytes, read_size: int = 1000) -> list[bytes | None]:
    """Return the content block of each WARC record, with None in place of corrupt data."""
    blocks, block = [], b""
    for fragment in read_fragments(cut(content, read_size)):
        block = fragment and (block if fragment.offset else b"") + fragment.data
        blocks += [block] if not fragment or fragment.is_last else []
    return blocks


@given(st.binary(max_size=200), st.integers(1, 40), st.integers(1, 99))
def test_chunked_encoding_round_trips(payload, chunk_bytes, read_size):
    assert (
        parse_http_payload(build_http_response(payload, chunk_bytes), read_size)
        == payload
    )


@pytest.mark.parametrize(
    ("message", "payload"),
    [
        (
            CHUNKED_RESPONSE_HEADERS
            + b"A;n=1\r\n0123\r\n6789\r\n1\r\n!\r\n0\r\nTail: x\r\n\r\n",
            b"0123\r\n6789!",
        ),
        (CHUNKED_RESPONSE_HEADERS + b"5\r\nabc\r\n0\r\n\r\n", None),
        (CHUNKED_RESPONSE_HEADERS + b"3\r\nabc\r\n", None),
        (CHUNKED_RESPONSE_HEADERS + b"ffffffffffffffff\r\nabc", None),
        (b"HTTP/1.0 200 OK\n\n3\r\nabc", b"3\r\nabc"),
    ],
)
def test_handles_http_framing_variants_and_errors(message, payload):
    assert parse_http_payload(message) == payload


def test_reader_recovers_after_corrupt_records():
    members = [
        encode_gzip_record({"WARC-Type": "resource"}, b"%d" % n * 50) for n in range(3)
    ]
    uncompressed = [gzip.decompress(member) for member in members]
    for first, second, third in (members, uncompressed):
        blocks = read_record_blocks(first + second[:-20] + third + third[:30])
        assert [block and block[:1] for block in blocks] == [b"0", None, b"2", None]
    wrong_checksum = members[0][:-8] + b"????" + members[0][-4:]
    assert read_record_blocks(wrong_checksum + members[1], 1) == [None, b"1" * 50]


def test_reads_large_blocks_in_fragments_and_detects_truncation(monkeypatch):
    monkeypatch.setattr(warc_format, "PIECE_BYTES", 64)
    monkeypatch.setattr(warc_format, "HELD_BYTES", 30_000)
    block = random.Random(0).randbytes(100_000)
    members = [encode_gzip_record({}, content) for content in (block, b"after")]
    for large, small in (members, map(gzip.decompress, members)):
        assert read_record_blocks(large + large[:-900] + small + large) == [
            block,
            None,
            b"after",
            block,
        ]


def test_reads_block_over_one_gib_with_bounded_memory():
    def generate_chunks():
        yield b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % (1100 << 20)
        yield from [bytes(1 << 20)] * 1100
        yield b"\r\n\r\n"

    tracemalloc.start()
    sizes = [
        (len(fragment.data), fragment.is_last)
        for fragment in read_fragments(generate_chunks())
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        sizes == [(1 << 20, False)] * 1099 + [(1 << 20, True)]
        and peak_bytes < 100 << 20
    )


@given(st.integers(1, 200))
def test_parsed_records_are_independent_of_read_size(read_size):
    blocks = b"", b"a\r\n", b"\r\n\r\nWARC/1.1\r\n\r\n", b"b" * 90
    records = [gzip.decompress(encode_gzip_record({}, block)) for block in blocks]
    content = b"".join([*records, records[3][:-20], records[3], b"junk"])
    assert read_record_blocks(content, read_size) == [*blocks, None, blocks[3], None]


def test_streams_files_exceeding_binary_file_max_length(spark, tmp_path, configure):
    rng = random.Random(0)
    blocks = [bytes(rng.choices(b"\r\n\r\n\0\xffa", k=n * 37)) for n in range(200)]
    members = [
        encode_gzip_record({"Page-ID": n}, block) for n, block in enumerate(blocks)
    ]
    (tmp_path / "large.warc.gz").write_bytes(
        b"".join(members) + make_segment_record("<both>", 1, b"a")
    )
    (tmp_path / "small.warc.gz").write_bytes(make_segment_record("<both>", 2, b"b", 2))
    configure({"spark.sql.sources.binaryFile.maxLength": "1000"})
    records_df = read_warc(spark, str(tmp_path))
    assert collect_sorted_rows(records_df, "page_id", "payload") == [
        (None, b"ab"),
        *enumerate(blocks),
    ]


def test_corrupt_files_of_any_size_parse_consistently_without_rescans(
    spark, tmp_path, configure, monkeypatch
):
    def materialize_spy(df, purpose):
        plans.append(get_physical_plan(df))
        return materialize(df, purpose)

    plans = []
    monkeypatch.setattr(warc_reader, "materialize", materialize_spy)
    for n_bytes in (10, 200_000):
        blocks = [random.Random(n).randbytes(n_bytes) for n in range(3)]
        members = [
            encode_gzip_record({"Page-ID": n}, block) for n, block in enumerate(blocks)
        ]
        for suffix, (a, b, c) in (
            (".warc.gz", members),
            (".warc", map(gzip.decompress, members)),
        ):
            (tmp_path / f"{n_bytes}{suffix}").write_bytes(a + b[:-20] + c)
    configure({"spark.sql.files.maxPartitionBytes": "50k"})
    records_df = index_warc(spark, str(tmp_path))

    page_statuses = [
        row[1:] for row in collect_sorted_rows(records_df, "file", "page_id", "status")
    ]
    assert page_statuses == [(None, "damaged"), (0, "ok"), (2, "ok")] * 4
    assert [
        plan.count("FileScan text") for plan in [*plans, get_physical_plan(records_df)]
    ] == [2, 0, 0]


def test_hashes_segmented_record_without_concatenating_segments(spark, tmp_path):
    payload = random.Random(0).randbytes(5 << 20)
    block = build_http_response(payload, 300_001)
    headers = {
        "WARC-Record-ID": "<a>",
        "Content-Type": "application/http",
        "WARC-Segment-Number": 1,
    }
    first, second = cut(block, 3 << 20)
    last_segment = make_segment_record("<a>", 2, second, len(block))
    (tmp_path / "a.warc.gz").write_bytes(
        last_segment + encode_gzip_record(headers, first)
    )
    (tmp_path / "b.warc.gz").write_bytes(last_segment + last_segment[:-1000])
    records_df = index_warc(spark, str(tmp_path)).filter("status != 'damaged'")

    expected = [(len(payload), hashlib.sha1(payload).hexdigest(), 2)]
    assert (
        collect_sorted_rows(records_df, "payload_bytes", "payload_digest", "n_segments")
        == expected
    )
    assert not re.search("listagg|collect_list", get_physical_plan(records_df))


def test_reassembles_and_validates_segments_across_files(spark, tmp_path):
    segments = [
        make_segment_record("<many>", n, bytes([250 - n]), 12 if n == 12 else None)
        for n in range(1, 13)
    ]
    invalid_records = [
        *(
            make_segment_record("<gap>", 1, b"a"),
            make_segment_record("<gap>", 3, b"c", 2),
        ),
        *(
            make_segment_record("<short>", 1, b"a"),
            make_segment_record("<short>", 2, b"b", 3),
        ),
        *(
            make_segment_record("<huge>", 1, b"a" * 99),
            make_segment_record("<huge>", 2, b"b", 100),
        ),
        *(
            make_segment_record("<headless>", 2, b"b", 1),
            make_segment_record("<open>", 1, b"a"),
        ),
        encode_gzip_record(
            {"WARC-Record-ID": "<forged>", "WARC-Payload-Digest": "sha1:AAAA"}, b"a"
        ),
        encode_gzip_record(
            {"WARC-Record-ID": "<cut>", "Content-Type": "application/http"},
            CHUNKED_RESPONSE_HEADERS,
        ),
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(segments[:2:-1] + invalid_records) + b"\x1f\x8b\x08junk"
    )
    (tmp_path / "b.warc").write_bytes(gzip.decompress(b"".join(segments[:5])))
    records_df = read_warc(spark, str(tmp_path), max_record_bytes=50)
    assert collect_sorted_rows(records_df, "record_id", "status", "payload") == [
        (None, "damaged", None),
        (None, "missing_segments", None),
        ("<cut>", "bad_framing", None),
        ("<forged>", "wrong_digest", None),
        ("<gap>", "missing_segments", None),
        ("<huge>", "too_large", None),
        ("<many>", "ok", bytes(range(249, 237, -1))),
        ("<open>", "missing_segments", None),
        ("<short>", "wrong_length", None),
    ]


def test_sample_matches_sql(spark, sample_corpus, output_dir):
    records_df = queries.archived_pages(spark, sample_corpus, output_dir)
    assert_matches_sql(records_df, "archived_pages", sample_corpus)
    assert not records_df.filter("n_segments > 1").isEmpty()
    archives = Path(output_dir).glob("*.warc.gz")
    content = b"".join(gzip.decompress(archive.read_bytes()) for archive in archives)
    assert content.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 250


def test_page_deduplication_matches_python_reference(spark, sample_corpus, tmp_path):
    rows = collect_sorted_rows(read_table(spark, sample_corpus, "pages"))
    rows += [(-page_id, url, html) for page_id, url, html in rows[1::3]]
    rows += [(1000 + n, None, rows[n % 2][2]) for n in range(100)]
    rows += [
        (2000 + n, "u", html)
        for n, html in enumerate([None, "", "é" * 500, "a" * 999] * 2)
    ]
    table(spark, rows, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))

    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    expected = []
    for page_id, payload in sorted(payloads.items()):
        original_id = max(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        is_revisit = len(payload) >= 1000 and original_id != page_id
        record_fields = ("revisit", original_id) if is_revisit else ("response", None)
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *record_fields,
                "ok",
            )
        )
    assert (
        collect_sorted_rows(
            queries.archived_pages(spark, str(tmp_path)).drop("n_segments")
        )
        == expected
    )


def test_edge_case_rows_round_trip(spark, output_dir):
    large_html = "é" * 500
    small_html = "a" * 999
    segmented_html = "\0\r\n\r\nWARC/1.1\r\n😀" * 100_000
    rows = [(n, f"http://{n}", large_html) for n in (None, 1, 1, 9, 9)] + [
        (2, "a b\r\nX: y", small_html)
    ]
    rows += [
        (3, None, small_html),
        (4, "", None),
        (5, "é", ""),
        (-6, "long", segmented_html),
    ]
    pages_df = table(spark, [(*row, 0) for row in rows], f"{PAGES_SCHEMA}, payload int")
    layout = WarcLayout(segment_bytes=1024, chunk_bytes=333, file_bytes=1 << 19)
    write_warc(pages_df, output_dir, layout)
    records_df = resolve_revisits(read_warc(spark, output_dir).cache())
    columns = "page_id", "url", "record_type", "original_page_id", "payload", "status"
    assert collect_sorted_rows(records_df, *columns) == [
        (None, "http://None", "revisit", 9, large_html.encode(), "ok"),
        (-6, "long", "response", None, segmented_html.encode(), "ok"),
        *[(1, "http://1", "revisit", 9, large_html.encode(), "ok")] * 2,
        (2, "a%20b%0D%0AX:%20y", "response", None, small_html.encode(), "ok"),
        (3, None, "response", None, small_html.encode(), "ok"),
        (4, "", "response", None, b"", "ok"),
        (5, "é", "response", None, b"", "ok"),
        *[(9, "http://9", "response", None, large_html.encode(), "ok")] * 2,
    ]
    orphans_df = resolve_revisits(
        records_df.filter("page_id = 1").drop("original_page_id")
    )
    assert collect_sorted_rows(orphans_df, "status") == [("missing_original",)] * 2


def test_empty_input_produces_empty_archive(spark, output_dir):
    write_warc(table(spark, [], PAGES_SCHEMA), output_dir)
    assert read_warc(spark, output_dir).collect() == []
