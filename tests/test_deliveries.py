"""Tests for CSV file ingestion, using Python's csv module as the reference."""

import csv
import hashlib
import io
import re
from datetime import date

from ridegauge.plans.deliveries import (
    coerce_rental_files,
    prepare_rental_files,
    rental_file_audit,
)
from ridegauge.schema import CODE_COLUMNS, RANGES, SOURCE_COLUMNS, WEATHER_COLUMNS
from ridegauge.settings import DEFAULTS
from tests.brute_force import number
from tests.odd_rows import CSV_HEADER, make_csv_line, make_delivery
from tests.support import assert_same_rows, index_by, read_parquet_rows


def parse_csv(file: dict) -> tuple[list[str], list[list[str]]]:
    text = (file["content"] or "").removeprefix("\ufeff")
    lines = [line for line in csv.reader(io.StringIO(text, newline="")) if line]
    return (lines[0], lines[1:]) if lines else ([], [])


def checksum_ok(file: dict) -> bool:
    if file["content"] is None or file["expected_md5"] is None:
        return False
    return (
        hashlib.md5(file["content"].encode()).hexdigest()
        == file["expected_md5"].lower()
    )


def cast_cell(column: str, cell: str):
    if column == "dteday":
        try:
            return (
                date.fromisoformat(cell)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", cell)
                else None
            )
        except ValueError:
            return None
    value = number(cell)
    if value is None or column in WEATHER_COLUMNS:
        return value if value is None else float(value)
    return (
        int(value)
        if value == int(value)
        and abs(value) < 2 ** (31 if column in CODE_COLUMNS else 63)
        else None
    )


def parse_typed_rows(file: dict) -> list[dict | None]:
    header, lines = parse_csv(file)
    return [
        (
            {"file_id": file["file_id"], "line_no": line_no}
            | {
                name: (
                    cast_cell(name, line[header.index(name)])
                    if name in header
                    else None
                )
                for name in SOURCE_COLUMNS
            }
            if len(line) == len(header)
            else None
        )
        for line_no, line in enumerate(lines, start=1)
    ]


def is_valid(row: dict | None) -> bool:
    if row is None or None in row.values():
        return False
    return all(
        low <= row[name] and (high is None or row[name] <= high)
        for name, (low, high) in RANGES.items()
    )


def only(row: dict, *columns: str) -> dict:
    return {
        name: row[name]
        for name in ("file_id", "line_no", *CODE_COLUMNS, *WEATHER_COLUMNS, *columns)
    }


def test_file_audit_matches_reference_parser(spark, rough):
    expected = []
    for file in rough.rows("rental_files"):
        header, lines = parse_csv(file)
        expected.append(
            {
                "file_id": file["file_id"],
                "checksum_ok": checksum_ok(file),
                "missing_columns": sorted(set(SOURCE_COLUMNS) - set(header)),
                "extra_columns": sorted(set(header) - set(SOURCE_COLUMNS)),
                "n_lines": len(lines),
                "n_ragged": sum(len(line) != len(header) for line in lines),
            }
        )
    assert_same_rows(rental_file_audit(spark, rough.dir), expected)


def test_lenient_load_matches_reference_parser(spark, rough):
    expected = [
        only(row)
        for file in rough.rows("rental_files")
        for row in parse_typed_rows(file)
        if row
    ]
    assert_same_rows(coerce_rental_files(spark, rough.dir), expected, tolerance=0)


def test_strict_load_accepts_or_rejects_every_file(spark, rough, out):
    expected, rejected_ids = [], set()
    for file in rough.rows("rental_files"):
        rows = parse_typed_rows(file)
        file_ok = checksum_ok(file) and sorted(parse_csv(file)[0]) == sorted(
            SOURCE_COLUMNS
        )
        if (
            file_ok
            and all(map(is_valid, rows))
            and len({row["instant"] for row in rows}) == len(rows)
        ):
            expected += [only(row, "cnt") for row in rows]
        else:
            rejected_ids.add(file["file_id"])
    assert_same_rows(prepare_rental_files(spark, rough.dir, out), expected, tolerance=0)
    assert sorted(
        row["file_id"] for row in read_parquet_rows(f"{out}/rejected")
    ) == sorted(rejected_ids)


def test_strict_load_records_rejection_reasons_and_overwrites_on_rerun(
    spark, tables, out
):
    valid_csv = f"{CSV_HEADER}\n{make_csv_line(1)}\n"
    files = [
        make_delivery(1, valid_csv),
        make_delivery(2, valid_csv, expected_md5="0" * 32),
        make_delivery(3, valid_csv.replace("cnt", "CNT")),
        make_delivery(4, valid_csv + "1,2\n"),
        make_delivery(5, valid_csv + make_csv_line(2, season=7)),
        make_delivery(6, valid_csv + make_csv_line(1)),
    ]
    tables.add("rental_files", files)
    prepare_rental_files(spark, tables.dir, out)
    settings = DEFAULTS.updated(
        ingest={"drop_columns": ["casual", "registered", "never there"]}
    )
    (row,) = prepare_rental_files(spark, tables.dir, out, settings).collect()

    assert (row.instant, row.dteday) == (1, date(2023, 4, 3)) and "casual" not in row
    rejected = index_by("file_id", read_parquet_rows(f"{out}/rejected"))
    assert {
        key: (file["reason"], file["first_bad_line"]) for key, file in rejected.items()
    } == {
        2: ("checksum", None),
        3: ("columns", None),
        4: ("ragged_line", 2),
        5: ("invalid_cell", 2),
        6: ("repeated_instant", None),
    }
