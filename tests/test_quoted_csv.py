"""Tests for reading CSV files with quoted fields. The malformed records are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random

import pytest

from barloom.sources import quoted_csv
from barloom.sources.csv_splits import read_split_records
from barloom.sources.quoted_csv import (
    SPLIT_BYTES_SETTING,
    load_quoted_csv,
    read_quoted_records,
)
from tests.support import read_latest_load, minute

HEADER = "instrument,epoch,note,open,high,low,close,volume,number"


@pytest.fixture(params=["whole files", "split files"])
def either_reader(request, configure):
    """Run the test once with whole-file reads and once with input splits of about 30 KB."""
    if request.param == "split files":
        configure(SPLIT_BYTES_SETTING, "0")
        configure("spark.sql.files.maxPartitionBytes", "30011")


@pytest.mark.usefixtures("either_reader")
def test_notes_round_trip_for_any_quoting_column_order_and_line_ending(
    spark, tmp_path, out_dir
):
    rng = random.Random(1)
    columns = HEADER.split(",")
    expected = []
    (tmp_path / "in/deeper").mkdir(parents=True)
    files = [
        ("a.csv", csv.QUOTE_MINIMAL, "\n"),
        ("b [1]+%20.csv", csv.QUOTE_ALL, "\n"),
        ("deeper/c", 0, "\r\n"),
    ]
    for instrument, (file_name, quoting, ending) in enumerate(files):
        tokens = ['"', '""', ",", "\n", "\r\n", "\\", " ", "#", "é", "x"]
        notes = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(2_000)]
        rows = [
            (instrument, minute(index / 7), note, *[rng.random()] * 5, index)
            for index, note in enumerate(notes)
        ]
        with open(
            tmp_path / "in" / file_name,
            "w",
            newline="",
            encoding="utf-8-sig" if instrument else "utf-8",
        ) as file:
            column_order = rng.sample([*columns, "unused"], 10)
            writer = csv.DictWriter(
                file, column_order, quoting=quoting, lineterminator=ending
            )
            writer.writerow({column: column.title() for column in column_order})
            writer.writerows(dict(zip(columns, row)) for row in rows)
        expected += [(*row[:2], row[2].replace(ending, "\n"), *row[3:]) for row in rows]
    for _ in range(2):
        assert (
            sorted(load_quoted_csv(spark, str(tmp_path / "in"), out_dir).collect())
            == expected
        )
    assert read_latest_load(spark, f"{out_dir}/rejected_records").isEmpty()


@pytest.mark.usefixtures("either_reader")
def test_malformed_records_are_quarantined_without_affecting_valid_records(
    spark, tmp_path, out_dir
):
    records = {
        '1,2024-03-10 00:00:00,"a,\nb",1,1,1,1,1,1,x': "wrong_field_count",
        '1,2024-03-10T00:01:00Z,,"",,1,1,1,""': None,
        '1,2024-03-10 00:02:00,"short\n",1': "wrong_field_count",
        "1,2024-02-30 00:00:00,n,1,1,1,1,1,1": "bad_epoch",
        "1,2024-03-10 00:03:00,n, 1,1,1,1,1,1": "bad_open",
        "1,2024-03-10 00:04:00,one,1,1,1,1,1,1": "repeated_key",
        "1,2024-03-10 00:04:00,two,1,1,1,1,1,1": "repeated_key",
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        "\n".join([HEADER, *records, "", list(records)[1]])
    )
    (tmp_path / "in/b.csv").write_text("instrument,epoch\n")
    (tmp_path / "in/empty.csv").write_text("")

    assert load_quoted_csv(spark, str(tmp_path / "in"), out_dir).collect() == [
        (1, minute(1), "", 0, 0, 1, 1, 1, 0)
    ]
    rejected = read_latest_load(spark, f"{out_dir}/rejected_records").collect()
    expected = [("a.csv", text, reason) for text, reason in records.items() if reason]
    expected.append(("b.csv", "instrument,epoch", "file_lacks_column"))
    assert sorted((row.file[-5:], row.text, row.reason) for row in rejected) == sorted(
        expected
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_split_reader_matches_sequential_reader_on_random_text(
    spark, tmp_path, configure, ending
):
    configure("spark.sql.files.maxPartitionBytes", "97")
    tokens = ['"', '"', '""', ',"', ",", "\n", "\n", "é", "x"]
    text = "".join(random.Random(ending).choices(tokens, k=3_000))
    (tmp_path / "a.csv").write_bytes(
        f"\nheader\n{text}x".replace("\n", ending).encode()
    )

    actual = read_split_records(spark, [str(tmp_path / "a.csv")], ending).collect()
    expected = [[fields] for fields in csv.reader(io.StringIO(f"{text}x")) if fields]
    assert len(expected) > 100 and not any(row.too_long for row in actual)
    assert sorted(list(csv.reader(io.StringIO(row.text))) for row in actual) == sorted(
        expected
    )


def test_multi_split_records_are_reassembled_unless_oversized(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "100")
    long_record = '1,"' + "a,b\n" * 100 + '"'
    unterminated_lines = ['2,"never closed', *map(str, range(400))]
    (tmp_path / "a.csv").write_text(
        "\n".join(["header", '0,5" stray', long_record, *unterminated_lines])
    )

    actual = read_split_records(
        spark, [str(tmp_path / "a.csv")], max_record_bytes=len(long_record)
    ).collect()
    assert sorted(row.text for row in actual if not row.too_long) == [
        '0,5" stray',
        long_record,
    ]
    fragments = [row.text for row in actual if row.too_long]
    assert max(map(len, fragments)) < 120 and sorted(
        "\n".join(fragments).split("\n")
    ) == sorted(unterminated_lines)


def test_only_large_uncompressed_files_are_split(
    spark, tmp_path, configure, monkeypatch
):
    configure(SPLIT_BYTES_SETTING, "0")
    split_files = []

    def spy_read_split_records(session, paths, ending):
        split_files.extend(path.rpartition("/")[2] for path in paths)
        return read_split_records(session, paths, ending, max_record_bytes=100)

    monkeypatch.setattr(quoted_csv, "read_split_records", spy_read_split_records)
    lines = [
        HEADER,
        *(
            f'{instrument},2024-03-10 00:00:00,"a\nb",1,1,1,1,1,1'
            for instrument in range(300)
        ),
    ]
    (tmp_path / "large.csv").write_text("\n".join([*lines, '"' + "x" * 200]))
    (tmp_path / "large.csv.gz").write_bytes(
        gzip.compress("\n".join(lines).encode(), compresslevel=0)
    )
    (tmp_path / "small.csv").write_text("\n".join(lines[:3]))

    counts = (
        read_quoted_records(spark, str(tmp_path))
        .groupBy("reason", "note")
        .count()
        .collect()
    )
    assert set(counts) == {(None, "a\nb", 602), ("record_too_long", None, 1)}
    assert split_files == ["large.csv"]
