"""Tests for the CSV and JSON file readers. All malformed input is synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
from decimal import Decimal
from random import Random

from tests.support import assert_rows_equal, write_tables
from vitrine.plans.ingestion import valuations
from vitrine.sources.csv_files import read_csv
from vitrine.sources.json_files import read_departments, read_objects


def test_reads_csv_directory_with_explicit_schema(spark, tmp_path):
    (tmp_path / "crlf.csv").write_bytes(
        b'code,day,price,note\r\n007,2024-02-29,1.5,"a\r\n""b"""\r\n\r\n,,,C:\\\r\n'
    )
    (tmp_path / "lf.csv").write_bytes(
        b"code,day,price,note\na,2023-02-29,,\nb,,1.005,\nc,,\n"
    )
    (tmp_path / "header_only.csv").write_bytes(b"code,day,price,note")
    records = read_csv(
        spark, str(tmp_path), "code STRING, day DATE, price DECIMAL(5, 2), note STRING"
    )
    assert_rows_equal(
        records.where("rejection IS NULL").drop("rejection", "record"),
        [
            ("007", dt.date(2024, 2, 29), Decimal("1.5"), 'a\r\n"b"'),
            (None, None, None, "C:\\"),
        ],
    )
    assert_rows_equal(
        records.where("rejection IS NOT NULL").select("rejection", "record"),
        [
            ("bad day", "a,2023-02-29,,"),
            ("bad price", "b,,1.005,"),
            ("wrong number of fields", "c,,"),
        ],
    )


def test_malformed_quoting_rejects_only_affected_record(spark, warehouse, tmp_path):
    contents = [
        'h\n1,,,,,"never closed\n2,,,,,fine',
        '\nh\n3,,,,,5" nail\n4,,,,,"closed"early\n5,,,,,"last\r"',
    ]
    files = [
        {"file_id": file_id, "file_name": "a.csv", "content": text}
        for file_id, text in enumerate(contents)
    ]
    loaded = valuations.load_csv_files(
        spark, write_tables(tmp_path, valuation_files=files), warehouse
    )
    assert_rows_equal(
        loaded.select("file_id", "object_id", "note"),
        [(0, 2, "fine"), (1, 3, '5" nail'), (1, 5, "last\r")],
    )
    assert_rows_equal(
        warehouse.read(valuations.REJECTED).select("file_id"), [(0,), (1,)]
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = Random(0)
    notes = [
        "".join(rng.choices(',""\r\n\\ #\0é😀', k=rng.randint(1, 6)))
        for _ in range(500)
    ] + ['x"\n,' * 100_000]
    content = io.StringIO()
    csv.writer(content).writerows(
        [["header"], *([i, "", "", "", "", note] for i, note in enumerate(notes))]
    )
    data_dir = write_tables(
        tmp_path, valuation_files=[{"file_id": 1, "content": content.getvalue()}]
    )
    assert_rows_equal(
        valuations.load_csv_files(spark, data_dir).select("object_id", "note"),
        enumerate(notes),
    )


def test_reads_objects_from_json_lines_or_multiline_files(spark, tmp_path):
    (tmp_path / "lines.json").write_text(
        '{"objectID": 1, "tags": [ ]}\nnull\n{"objectID": 2\n{"objectID": 3}\n'
    )
    (tmp_path / "whole.json").write_text('{\n  "objectID": 4\n}')
    assert_rows_equal(
        read_objects(spark, str(tmp_path)).select("objectid", "tags"),
        [(1, "[]"), (3, None)],
    )
    assert_rows_equal(
        read_objects(spark, str(tmp_path), one_per_file=True).select("objectid"), [(4,)]
    )


def test_reads_departments_from_latest_valid_file(spark, tmp_path):
    files_oldest_first = {
        "c": '{"departments": [{"departmentId": 1}]}',
        "b": '{"departments":\n[{"departmentId": 2, "displayName": "Glass"}]}',
        "a": '{"message": "try later"}',
    }
    for mtime_offset, (name, text) in enumerate(files_oldest_first.items()):
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (1000 + mtime_offset, 1000 + mtime_offset))
    assert_rows_equal(read_departments(spark, str(tmp_path)), [(2, "Glass")])
