"""Tests for WARC round trips and record recovery, using synthetic and deliberately corrupted archives."""

import gzip
import hashlib
import io

import pytest

from rollbook.llm import queries
from rollbook.llm.warc import read_archives, restore_pages, write_archives
from rollbook.llm.warc_format import Gap, Record, compress_record, recover_records
from tests.llm.corpus import (
    PAGE_SCHEMA,
    create_df,
    make_random_text,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, assert_same_table

BLOCKS = [
    b"first",
    b"holds WARC/1.1\r\n and \x1f\x8b\x08 " + make_random_text(1, 20).encode(),
    b"",
    b"last",
]


def make_archive_members(compressed):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2020-01-01T00:00:00Z",
    }
    members = [compress_record(headers, block) for block in BLOCKS]
    return members if compressed else list(map(gzip.decompress, members))


def scan_blocks_and_gaps(data):
    """Return an archive's record blocks and gaps, asserting that records and gaps together cover every byte."""
    entries = list(recover_records(io.BytesIO(data)))
    byte_ranges = list(dict.fromkeys(entry[:2] for entry in entries))
    assert [0, *(offset + length for offset, length in byte_ranges)] == [
        *(offset for offset, _ in byte_ranges),
        len(data),
    ]
    return [e.block for e in entries if isinstance(e, Record)], [
        e for e in entries if isinstance(e, Gap)
    ]


@pytest.mark.parametrize("compressed", [True, False])
def test_corrupt_record_does_not_affect_other_records(compressed):
    first, second, *rest = make_archive_members(compressed)
    assert scan_blocks_and_gaps(b"".join([first, second, *rest])) == (BLOCKS, [])
    intact_blocks = [BLOCKS[0], *BLOCKS[2:]]
    for offset in range(1, len(second)):
        blocks, gaps = scan_blocks_and_gaps(b"".join([first, second[:offset], *rest]))
        assert blocks == intact_blocks and [gap[:2] for gap in gaps] == [
            (len(first), offset)
        ]
        blocks, gaps = scan_blocks_and_gaps(
            b"".join(
                [
                    first,
                    second[:offset],
                    bytes([second[offset] ^ 0x55]),
                    second[offset + 1 :],
                    *rest,
                ]
            )
        )
        assert blocks == (intact_blocks if gaps else BLOCKS)


def test_gaps_report_failure_reason():
    plain = make_archive_members(False)
    gzipped = make_archive_members(True)
    parts = [
        b"?" * 40_000,
        plain[0],
        plain[0].replace(b"first", b"fir5t"),
        gzipped[2],
        plain[0][:-3],
        plain[3],
    ]
    blocks, gaps = scan_blocks_and_gaps(
        b"".join(
            [*parts, gzip.compress(plain[0] + b"junk" + plain[3]), gzipped[1][:-9]]
        )
    )
    assert blocks == [b"first", b"", b"last", b"first", b"last"]
    assert [gap.reason for gap in gaps] == [
        "no record start",
        "wrong block digest",
        "wrong content length",
        "no record start",
        "truncated gzip member",
    ]


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = make_random_text(1, 300_000) + "\r\n\r\nWARC/1.1\r\n"
    rows = [
        (1, "a", large_html),
        (9, "b", large_html),
        (None, None, large_html),
        (1, "a", large_html),
        (2, "c", small_html),
        (3, "c", small_html),
    ]
    rows += [(4, "", None), (5, "d\r\nWARC/1.1", ""), (-(2**63), "é", huge_html)]
    archive_dir = str(tmp_path / "with space%20")
    manifest_df = write_archives(
        with_conflicting_columns(create_df(spark, rows, PAGE_SCHEMA)), archive_dir
    )
    entries = read_archives(spark, archive_dir)

    assert sum(row.records for row in manifest_df.collect()) == len(rows)
    payloads = [
        (page_id, (html or "").encode(), html == large_html and page_id != 9)
        for page_id, _, html in rows
    ]
    assert_same_rows(
        entries.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ).collect(),
        [
            (
                page_id,
                len(data),
                hashlib.sha1(data).hexdigest(),
                *(("revisit", 9) if is_revisit else ("response", None)),
            )
            for page_id, data, is_revisit in payloads
        ],
    )
    expected_pages = [*rows[:6], (4, "", ""), (5, "d%0D%0AWARC/1%2E1", ""), rows[8]]
    assert_same_rows(restore_pages(entries).collect(), expected_pages)
    with pytest.raises(FileExistsError):
        write_archives(create_df(spark, rows, PAGE_SCHEMA), archive_dir)


def test_corrupt_archive_returns_intact_pages_and_reports_gap(spark, tmp_path):
    archive_dir = str(tmp_path / "archives")
    write_archives(
        create_df(
            spark,
            [(page_id, "u", make_random_text(page_id, 50)) for page_id in range(30)],
            PAGE_SCHEMA,
        ),
        archive_dir,
    )
    target_record = (
        read_archives(spark, archive_dir).orderBy("archive", "offset").collect()[1]
    )
    with open(target_record.archive.removeprefix("file:"), "r+b") as file:
        file.seek(target_record.offset + target_record.length // 2)
        file.write(b"damage")

    entries = read_archives(spark, archive_dir).collect()
    assert {row.page_id for row in entries if row.record_type == "response"} == set(
        range(30)
    ) - {target_record.page_id}
    assert [row[:3] for row in entries if row.record_type == "gap"] == [
        target_record[:3]
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        write_archives(
            create_df(spark, [], PAGE_SCHEMA), str(tmp_path / "none")
        ).collect()
        == []
    )
    assert read_archives(spark, str(tmp_path / "none")).collect() == []


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_table(
        queries.archive_pages(spark, sample_dir),
        run_reference_sql(sample_dir, queries.ARCHIVED_PAGES_SQL),
    )
