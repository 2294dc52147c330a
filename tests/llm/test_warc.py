"""Test writing WARC archives and recovering records from deliberately corrupted ones. All pages are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import random
import tracemalloc
import zlib
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import lit

from barloom.llm import warc
from tests.llm.corpus import CLASHING_NAMES, prose
from tests.support import assert_same_rows, sample_tables_dir

PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture(scope="module")
def records(spark):
    pages_df = spark.createDataFrame(
        [(n, f"https://example.org/{n}", prose(n)) for n in range(5)], PAGES_SCHEMA
    )
    return [
        bytes(row.record)
        for row in warc.build_page_records(
            pages_df, datetime(2024, 1, 1, tzinfo=UTC)
        ).collect()
    ]


def page_ids(entries):
    return [
        None if "problem" in entry else int(entry["headers"]["page-id"])
        for entry in entries
    ]


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path, out_dir):
    htmls = (
        ["é" * 500] * 3
        + ["x" * 999] * 2
        + [None, "", "\r\n\r\nWARC/1.1\r\n\x00", "long " * 3_500_000]
    )
    urls = [
        "https://example.org/a b\r\nWARC-Type: revisit",
        None,
        "https://example.org/WARC/1.0",
    ]
    rows = [(n, urls[n % 3], html) for n, html in enumerate(htmls)]
    pages_df = spark.createDataFrame(
        [*rows, rows[0], rows[2], (None, None, "no id")], PAGES_SCHEMA
    )
    pages_df.withColumns({name: lit(0) for name in CLASHING_NAMES}).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet/*.parquet'"
        )
        result = connection.execute(warc.ARCHIVED_PAGES_SQL)
        expected = [
            dict(zip([column[0] for column in result.description], row))
            for row in result.fetchall()
        ]
    assert [row["refers_to"] for row in expected].count(2) == 3
    assert_same_rows(warc.archive_pages(spark, str(tmp_path), out_dir), expected)

    decompressed = b"".join(
        gzip.decompress(path.read_bytes())
        for path in Path(out_dir, "archives").glob("part-*")
    )
    assert (
        decompressed.count(b"\r\nWARC-Type: revisit") == 3
        and decompressed.count(("é" * 500).encode()) == 2
    )
    assert spark.read.parquet(f"{out_dir}/quarantine").count() == 0


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.archive_pages(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_truncated_record_does_not_affect_other_records(records, pack):
    first, second, *rest = map(pack, records)
    for truncated_size in range(1, len(second)):
        entries = list(
            warc.recover_records(b"".join([first, second[:truncated_size], *rest]))
        )
        assert page_ids(entries) == [0, None, 2, 3, 4], truncated_size
        assert (entries[1]["start"], entries[1]["end"]) == (
            len(first),
            len(first) + truncated_size,
        )


def test_records_and_gaps_cover_randomly_corrupted_archive(records):
    rng = random.Random(0)
    members = [gzip.compress(record) for record in records]
    for _ in range(300):
        corrupt_indices = rng.sample(range(5), 2)
        member_buffers = [bytearray(member) for member in members]
        for index in corrupt_indices:
            member_buffers[index][rng.randrange(10, len(member_buffers[index]))] ^= 0xFF
        entries = list(warc.recover_records(b"".join(member_buffers)))
        assert set(page_ids(entries)) == {None, *range(5)} - set(corrupt_indices)
        starts, ends = ([entry[name] for entry in entries] for name in ("start", "end"))
        assert [0, *ends] == [*starts, sum(map(len, members))]


def test_uncompressed_records_in_truncated_member_are_not_duplicated(records):
    archive = gzip.compress(b"".join(records), compresslevel=0)
    assert page_ids(
        warc.recover_records(archive[: archive.index(records[3]) + 50])
    ) == [0, 1, 2, None]


def test_single_member_archive_recovers_records_before_truncation(records):
    archive = gzip.compress(b"".join(records))
    recovered_counts = set()
    for truncated_size in range(1, len(archive)):
        *recovered, gap = warc.recover_records(archive[:truncated_size])
        assert [entry["payload"].decode() for entry in recovered] == [
            prose(n) for n in range(len(recovered))
        ]
        assert "problem" in gap and (gap["start"], gap["end"]) == (0, truncated_size)
        recovered_counts.add(len(recovered))
    assert recovered_counts == {0, 1, 2, 3, 4}


def test_truncated_member_drops_records_without_digest(records):
    records_without_digest = [
        record.replace(b"WARC-Block-Digest", b"Comment") for record in records
    ]
    assert page_ids(
        warc.recover_records(gzip.compress(b"".join(records_without_digest))[:-3])
    ) == [None]


def test_reader_reports_gaps_and_recovers_later_records(spark, tmp_path, records):
    corrupt_record = records[1][:-10] + b"?" + records[1][-9:]
    (tmp_path / "plain.warc").write_bytes(
        b"junk" + records[0] + corrupt_record + records[2]
    )
    multi_record_member = gzip.compress(records[3] + b"junk" + records[4])
    (tmp_path / "solid.warc.gz").write_bytes(
        multi_record_member + gzip.compress(b"cut")[:-3]
    )
    (tmp_path / "empty.warc").write_bytes(b"")
    entries = warc.read_archives(spark, str(tmp_path)).collect()
    assert sorted(
        bytes(row.payload).decode() for row in entries if not row.problem
    ) == sorted(map(prose, (0, 2, 3, 4)))
    member_error = f"no version line at bytes {len(records[3])} to {len(records[3]) + 4} of the member"
    errors = {row.problem for row in entries if row.problem}
    assert errors == {
        "no version line",
        "block digest differs",
        "member is cut off",
        member_error,
    }


@pytest.mark.parametrize("packing", ["none", "by record", "as one member"])
def test_large_corrupted_archive_is_read_in_bounded_memory(monkeypatch, packing):
    monkeypatch.setattr(warc, "HELD_BYTES", 1 << 20)
    header = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: %d\r\nWARC-Date: x\r\nContent-Length: 100000\r\n\r\n"
    compressor = zlib.compressobj(0, wbits=31)
    block = b"x" * 100_000
    compress = {
        "none": bytes,
        "by record": lambda data: gzip.compress(data, 0),
        "as one member": compressor.compress,
    }[packing]

    def generate_chunks():
        for record_id in range(1_000):
            record = (
                block
                if 400 <= record_id < 600
                else header % record_id + block + warc.BLANK_LINE
            )
            yield compress(record)
        yield compressor.flush() if packing == "as one member" else b""

    tracemalloc.start()
    recovered_ids = [
        int(entry["headers"]["warc-record-id"])
        for entry in warc.recover_records(generate_chunks())
        if "problem" not in entry
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert recovered_ids == [*range(400), *range(600, 1_000)] and peak_bytes < 10 << 20


def test_sample_pages_match_reference_when_archives_exceed_split_size(spark, configure):
    configure("spark.sql.files.maxPartitionBytes", "20000")
    data_dir = sample_tables_dir("sf0.001")
    payloads = {
        row.page_id: row.html.encode()
        for row in spark.read.parquet(f"{data_dir}/pages.parquet").collect()
    }
    canonical_ids = {payloads[page_id]: page_id for page_id in sorted(payloads)}
    expected = []
    for page_id, payload in sorted(payloads.items()):
        is_revisit = len(payload) >= 1_000 and canonical_ids[payload] != page_id
        type_and_reference = (
            ("revisit", canonical_ids[payload]) if is_revisit else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert sorted(warc.archive_pages(spark, data_dir).collect()) == expected
