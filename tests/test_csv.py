"""Tests for CSV ingestion. All records, valid or deliberately invalid, are synthetic."""

import gzip
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from patronage.jobs.load import load_file, load_files, load_records
from patronage.schemas import (
    BASE_TABLES,
    DISTRIBUTION_CENTERS,
    CSV_RECORDS,
    MONEY,
    TIMESTAMP,
    DataQualityError,
    Field,
    TableSpec,
)
from patronage.sources import csv_blocks
from patronage.sources.csv_files import read_csv, write_csv
from patronage.sources.csv_records import parse_records
from patronage.sources.shop import Shop
from tests.shops import EDGE_CASE_TEXTS, generate_edge_case_tables, format_csv_line
from tests.support import assert_rows_equal, create_df

SPEC = TableSpec(
    "things",
    (
        Field("id", "int", required=True),
        Field("name", "string", max_length=4),
        Field("price", MONEY),
        Field("seen", TIMESTAMP),
        Field("owner", "bigint", zero_fraction=True),
        Field("ratio", "double"),
    ),
)

# This local time does not exist in New York because of the daylight saving transition.
DST_GAP_TIMESTAMP = datetime(2021, 3, 14, 2, 30)
LEAP_DAY = datetime(2024, 2, 29, microsecond=500_000)

VALID_RECORDS = {
    "1,,,,,": (1, None, None, None, None, None),
    '"007","","0.005",,17.0,-0.5': (7, "", Decimal("0.01"), None, 17, -0.5),
    '-1,"a,""\n",-0.005,,,': (-1, 'a,"\n', Decimal("-0.01"), None, None, None),
    "1,null,23.459999084472656,,,": (1, "null", Decimal("23.46"), None, None, None),
    "1,🧵🧵🧵🧵,99999999.994,,,": (
        1,
        "🧵🧵🧵🧵",
        Decimal("99999999.99"),
        None,
        None,
        None,
    ),
    "1, \\ ,,2021-03-14 02:30:00+02:00,,": (
        1,
        " \\ ",
        None,
        DST_GAP_TIMESTAMP,
        None,
        None,
    ),
    "1,,,2024-02-29 00:00:00.5 UTC,,": (1, None, None, LEAP_DAY, None, None),
}

INVALID_RECORDS = {
    "malformed": [
        "",
        "1,,,,",
        "1,,,,,,",
        '1,"open,,,,',
        '1,a"b,,,,',
        '1,"a"b,,,,',
        '1, "a",,,,',
    ],
    "bad_value": [
        '"",,,,,',
        " 1,,,,,",
        "+1,,,,,",
        "1.0,,,,,",
        '"1\n",,,,,',
        "2147483648,,,,,",
        "1,,99999999.995,,,",
        "1,,.5,,,",
        "1,,1e2,,,",
        "1,,,2023-02-29 00:00:00,,",
        "1,,,2023-01-01 24:00:00,,",
        "1,,,2023-01-01T00:00:00,,",
        "1,,,2023-01-01 00:00:00.1234567,,",
        "1,,,,17.5,",
        "1,,,,,NaN",
        "1,,,,," + "9" * 400,
        ",too long,x,,,",
    ],
    "missing_required": [",,,,,", ",too long,,,,"],
    "too_long": ["1,abcd ,,,,", '1,"' + 'a""' * 50_000 + '",,,,'],
}


def parse_csv_texts(spark, texts):
    records = [
        {"target_table": SPEC.name, "record_no": 2, "record_text": text}
        for text in texts
    ]
    return parse_records(create_df(spark, CSV_RECORDS, records), SPEC)


def test_valid_records_are_cast_to_schema_types(cluster_like):
    assert_rows_equal(
        parse_csv_texts(cluster_like, VALID_RECORDS).select(
            "record_text", "verdict", *SPEC.columns
        ),
        [(text, None, *values) for text, values in VALID_RECORDS.items()],
    )


@pytest.mark.parametrize("verdict", INVALID_RECORDS)
def test_invalid_records_report_first_validation_error(spark, verdict):
    assert_rows_equal(
        parse_csv_texts(spark, INVALID_RECORDS[verdict]).select(
            "record_text", "verdict"
        ),
        [(text, verdict) for text in INVALID_RECORDS[verdict]],
    )


def test_csv_round_trip_preserves_rows(cluster_like, tmp_path):
    rows = [
        {
            "id": n,
            "name": text,
            "seen": DST_GAP_TIMESTAMP.replace(microsecond=n),
            "ratio": 10**n / 1e7,
        }
        for n, text in enumerate([*EDGE_CASE_TEXTS, "lone\rreturn"])
    ]
    write_csv(create_df(cluster_like, SPEC, rows), str(tmp_path / "things"))
    loaded_df = read_csv(cluster_like, str(tmp_path / "things"), SPEC)
    assert_rows_equal(loaded_df, create_df(cluster_like, SPEC, rows))


@pytest.fixture
def delivery(tmp_path):
    """Simulate an upstream export: one CSV per table, named without the ``shop_`` prefix."""
    tables = generate_edge_case_tables()
    for spec in BASE_TABLES:
        lines = [
            ",".join(spec.columns),
            *(format_csv_line(spec, row) for row in tables[spec]),
            "",
        ]
        path = tmp_path / f"{spec.name.removeprefix('shop_')}.csv"
        path.write_text("\n".join(lines), encoding="utf-8", newline="")
    return tmp_path


def test_load_files_matches_source_and_is_idempotent(
    spark, delivery, warehouse, awkward
):
    for _ in range(2):
        load_files(str(delivery), warehouse)
    for spec in BASE_TABLES:
        assert_rows_equal(Shop(spark, warehouse.path).read(spec), awkward.read(spec))


def test_unclosed_quote_in_last_column_fails_load(delivery, warehouse):
    with open(delivery / "events.csv", "a") as file:
        print('9001,,1,,2024-01-01 00:00:00,,,,,,,,"cart', file=file)
        print("9002,,2,,2024-01-01 00:00:00,,,,,,,,purchase", file=file)
    with pytest.raises(
        DataQualityError, match="events.csv has a stray or unclosed quote"
    ):
        load_files(str(delivery), warehouse)


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        ("1,Again,0,0", "repeated id"),
        ("9,,0,0", "null name"),
        ("9,West,north,0", "latitude is no double"),
    ],
)
def test_single_invalid_record_blocks_publishing_all_tables(
    delivery, warehouse, record, complaint
):
    with open(delivery / "distribution_centers.csv", "a") as file:
        print(record, file=file)
    with pytest.raises(Exception, match=complaint):
        load_files(str(delivery), warehouse)
    assert not [path for path in Path(warehouse.path).rglob("*") if path.is_file()]


HEADER = "id,name,latitude,longitude"


@pytest.fixture(params=[7, csv_blocks.TASK_BYTES])
def read_centers(request, spark, tmp_path):
    """Return a function that writes CSV text to a file and reads it in tiny blocks or one block."""

    def read(text):
        (tmp_path / "centers.csv").write_text(text, encoding="utf-8", newline="")
        return (
            read_csv(spark, str(tmp_path), DISTRIBUTION_CENTERS, request.param)
            .select("id", "name")
            .collect()
        )

    return read


@pytest.mark.parametrize(
    "records",
    [
        "9,West,0",
        "9,West,0,0,0",
        '9,"West,0,0',
        '9,"We"st",0,0',
        '9,We"s"t,0,0',
        "9,West\r,0,0",
        '1,a,0,5" heel\n2,b,0,"cart\n3,x,0,0\n4,y,0,0',
    ],
)
def test_malformed_record_fails_read_at_any_block_size(read_centers, records):
    with pytest.raises(Exception, match="centers.csv"):
        read_centers(f"{HEADER}\n{records}\n")


@pytest.mark.parametrize(
    "text",
    [
        f'{HEADER}\r1,"a\r",0,0\r2,é,0,0\r',
        "\r\n" * 9 + f'{HEADER}\n\n1,"a\r",0,0\r\n2,é,0,0',
        '\ufeff"the\nlong\nid",name,latitude,longitude\n1,"a\r",0,0\r2,é,0,0\n',
    ],
)
def test_handles_line_endings_blank_lines_and_headers_at_any_block_size(
    read_centers, text
):
    assert_rows_equal(read_centers(text), [(1, "a\r"), (2, "é")])


@pytest.mark.parametrize("text", ["", HEADER])
def test_empty_or_header_only_file_returns_no_rows(read_centers, text):
    assert read_centers(text) == []


def test_read_csv_supports_gzip_and_requires_utf8(spark, tmp_path):
    text = f"{HEADER}\n1,Après,0,0\n"
    (tmp_path / "sound.csv.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "latin.csv").write_bytes(text.encode("latin-1"))
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "sound.csv.gz"), DISTRIBUTION_CENTERS),
        [(1, "Après", 0, 0)],
    )
    with pytest.raises(Exception, match="INVALID_UTF8"):
        read_csv(spark, str(tmp_path / "latin.csv"), DISTRIBUTION_CENTERS).collect()


def test_paired_stray_quotes_across_records_block_publishing(delivery, warehouse):
    with open(delivery / "events.csv", "a") as file:
        for event_id, last_field in enumerate(
            ['5" heel', '"cart', "x", "y"], start=9001
        ):
            print(f"{event_id},,1,,2024-01-01 00:00:00,,,,,,,,{last_field}", file=file)
    with pytest.raises(Exception, match="malformed record in .*events.csv"):
        load_files(str(delivery), warehouse)
    assert not [path for path in Path(warehouse.path).rglob("*.json")]


@pytest.mark.parametrize(
    "record", ["1,,,2024,,", "1,,,2024-01-01 10,,", "1,,,,,1d", "1,,2f,,,"]
)
def test_rejects_truncated_timestamps_and_numeric_type_suffixes(
    spark, tmp_path, record
):
    (tmp_path / "things.csv").write_text(f"header\n{record}")
    with pytest.raises(Exception, match="things.* is no "):
        read_csv(spark, str(tmp_path), SPEC).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_large_file_preserves_records_across_split_boundaries(
    spark, tmp_path, line_end
):
    texts = [
        *EDGE_CASE_TEXTS,
        '"\n' * 400,
        "\n" * 700,
        "\r" * 400,
        "1,a,,,,\n2,b,,,,",
    ] * 3
    rows_by_file = {
        "large": [{"id": n, "name": text} for n, text in enumerate(texts)],
        "small": [{"id": -1}],
    }
    for name, rows in rows_by_file.items():
        lines = [
            ",".join(SPEC.columns),
            *(format_csv_line(SPEC, row) for row in rows),
            "",
            "",
        ]
        (tmp_path / f"{name}.csv").write_text(
            line_end.join(lines), encoding="utf-8", newline=""
        )
    loaded_df = read_csv(spark, str(tmp_path), SPEC, task_bytes=301)
    assert_rows_equal(
        loaded_df, create_df(spark, SPEC, rows_by_file["large"] + rows_by_file["small"])
    )
    assert loaded_df.select(F.spark_partition_id()).distinct().count() > 3


def test_load_file_is_idempotent_and_keeps_previous_load_on_duplicate_key(
    delivery, warehouse, awkward
):
    path = delivery / "distribution_centers.csv"
    for _ in range(2):
        table = load_file(str(path), DISTRIBUTION_CENTERS, warehouse, task_bytes=20)
    path.write_text(path.read_text() + "1,Again,0,0")
    with pytest.raises(DataQualityError, match="repeated id"):
        load_file(str(path), DISTRIBUTION_CENTERS, warehouse, task_bytes=20)
    assert_rows_equal(table.read(), awkward.centers)


def test_read_csv_accepts_alternative_value_formats(cluster_like, tmp_path):
    lines = [
        "header,is,skipped,,,",
        "1,,2.345,2021-03-14 02:30:00+02:00,17.0,1e-3",
        "2,,,2021-03-14 02:30:00 UTC,,",
    ]
    (tmp_path / "things.csv").write_text("\n".join(lines))
    seen_at = DST_GAP_TIMESTAMP
    assert_rows_equal(
        read_csv(cluster_like, str(tmp_path), SPEC),
        [
            (1, None, Decimal("2.35"), seen_at, 17, 0.001),
            (2, None, None, seen_at, None, None),
        ],
    )


def test_missing_file_error_includes_filename(tmp_path, warehouse):
    with pytest.raises(FileNotFoundError, match="distribution_centers.csv"):
        load_files(str(tmp_path), warehouse)
