"""Tests for reading invoice files. All records, including malformed ones, are synthetic."""

import gzip
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from comeback.operators.preparation import prepare_lines
from comeback.plans import ingest
from comeback.plans.ingest import (
    audit_archive,
    ingest_files,
    load_lines,
    load_mixed_layouts,
)
from comeback.queries.inputs import read_ledger
from comeback.sources import headers
from comeback.sources.delimited import (
    Dialect,
    parse_records,
    read_text_lines,
    restore_files,
    stream_text_lines,
)
from comeback.sources.files import read_lines, read_table, write_lines
from comeback.sources.literals import create_small_df
from comeback.sources.schemas import ARCHIVE_SCHEMA, EXPORT_COLUMNS, LINE_COLUMNS
from comeback.sources.workspace import materialize_as_parquet
from comeback.streaming.lines import FileLoadJob
from tests.support import (
    HEADER,
    assert_same_rows,
    make_line,
    make_lines_df,
    physical_plan,
    count_rows_read,
)

RAW_FIELDS = dict(
    zip(LINE_COLUMNS, ["1", "A", "mug", "1", "2011-01-05 08:00:00", "1", "7", "France"])
)
PARSED_LINE = make_line(7, "2011-01-05 08:00")


def make_record(**fields: str) -> str:
    return ",".join((RAW_FIELDS | fields).values())


def parse_texts(spark, texts, dialect=Dialect()):
    df = create_small_df(spark, [[text] for text in texts], "line_text string")
    return {row.line_text: row for row in parse_records(df, dialect).collect()}


def test_parsing_preserves_valid_values(spark):
    cases = [
        ("description", '"tall, ""blue"""', 'tall, "blue"'),
        ("description", " back\\slash\\ ", " back\\slash\\ "),
        ("description", '""', None),
        ("description", '"' + 'a,""' * 20_000 + '"', 'a,"' * 20_000),
        ("quantity", '"-007"', -7),
        ("invoice_date", "2012-02-29 23:59:59", datetime(2012, 2, 29, 23, 59, 59)),
        ("invoice_date", "2011-10-16 00:30:00", datetime(2011, 10, 16, 0, 30)),
        ("price", "-9999999999.9", Decimal("-9999999999.90")),
        ("customer_id", "9" * 18, 10**18 - 1),
        *[(name, "", None) for name in LINE_COLUMNS],
    ]
    parsed = parse_texts(
        spark, [make_record(**{name: text}) for name, text, _ in cases]
    )
    for name, text, value in cases:
        row = parsed[make_record(**{name: text})]
        assert (row[name], row.reason) == (value, None)


def test_invalid_record_gets_first_matching_rejection_reason(spark):
    invalid_values = {
        "quantity": ["two", "+5", " 5", "5.0", "1" * 10, "١٢"],
        "invoice_date": [
            "2011-02-29 08:00:00",
            "2011-01-05 24:00:00",
            "2011-1-5 8:00:00",
            "2011",
        ],
        "price": ["1.234", ".5", "1.", "1e3", "NaN", "1" * 11],
        "customer_id": ["-7", "7.0", "1" * 19],
    }
    malformed = [
        " ",
        make_record() + ",",
        make_record()[:20],
        make_record(country='"open'),
        make_record(invoice='a"b'),
    ]
    expected = {
        make_record(**{name: text}): name
        for name in invalid_values
        for text in invalid_values[name]
    }
    expected |= dict.fromkeys(malformed, "fields")
    expected[make_record(quantity="x", price="x")] = "quantity"
    assert {
        text: row.reason for text, row in parse_texts(spark, expected).items()
    } == expected


def test_skips_header_only_when_dialect_has_header(spark):
    assert parse_texts(spark, ["", HEADER]) == {}
    assert list(parse_texts(spark, ["", HEADER], Dialect(header=False))) == [HEADER]


@pytest.mark.parametrize(
    ("separator", "date_format", "written"),
    [
        ("|", "M/d/yyyy H:mm", "1/5/2011 8:00"),
        ("\t", "yyyyMMdd'T'HHmmss", "20110105T080000"),
    ],
)
def test_parses_custom_dialects(spark, separator, date_format, written):
    text = make_record(invoice_date=written, description='"mug"').replace(
        ",", separator
    )
    row = parse_texts(spark, [text], Dialect(separator, date_format=date_format))[text]
    assert row[1:] == (*PARSED_LINE, None)


@pytest.mark.parametrize(
    "settings",
    [{"separator": '"'}, {"separator": ";;"}, {"date_format": "dd MMM yyyy"}],
)
def test_rejects_unsupported_dialects(settings):
    with pytest.raises(ValueError):
        Dialect(**settings)


def test_ingest_files_is_idempotent(spark, tmp_path, caplog):
    input_dir = tmp_path / "files"
    output_path = str(tmp_path / "table")
    input_dir.mkdir()
    (input_dir / "a b+c.csv").write_bytes(
        f"{HEADER}\r\n{make_record()}\r\ncut short\r\n".encode()
    )
    (input_dir / "d.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n\n{make_record()}".encode())
    )
    ingest_files(spark, str(input_dir), output_path)
    table = ingest_files(spark, str(input_dir), output_path)
    assert_same_rows(
        table.lines(), [("a b+c.csv", *PARSED_LINE), ("d.csv.gz", *PARSED_LINE)]
    )
    assert_same_rows(table.quarantine(), [("a b+c.csv", "cut short", "fields")])
    assert f"{output_path}: {{'fields': 1}}" in caplog.text
    assert_same_rows(
        load_lines(spark, output_path, "records"), [PARSED_LINE, PARSED_LINE]
    )


def test_restored_files_match_archive(spark, odd_dir, tmp_path):
    archive_df = read_table(spark, odd_dir, "invoice_csv")
    restore_dir = str(tmp_path / "files")
    restore_files(archive_df.repartition(3), restore_dir)
    restored_df = read_text_lines(spark, restore_dir, Dialect(line_end="\n"))
    assert_same_rows(restored_df, archive_df.drop("line_no"))


@pytest.mark.parametrize("file_format", ["parquet", "ORC", "json"])
def test_typed_formats_round_trip(spark, odd_dir, tmp_path, file_format):
    lines = read_ledger(spark, odd_dir)
    path = str(tmp_path / "copy")
    write_lines(lines, path, file_format)
    assert_same_rows(load_lines(spark, path, file_format), lines)


def test_json_is_compressed_unless_disabled(spark, tmp_path):
    lines = make_lines_df(
        spark, *[make_line(n, "2011-01-05") for n in range(2000)]
    ).coalesce(1)
    write_lines(lines, str(tmp_path / "packed"), "json")
    write_lines(lines, str(tmp_path / "plain"), "json", compression="none")
    (compressed,), (uncompressed,) = tmp_path.glob("packed/part-*"), tmp_path.glob(
        "plain/part-*"
    )
    assert compressed.stat().st_size < uncompressed.stat().st_size / 5
    assert gzip.decompress(compressed.read_bytes()) == uncompressed.read_bytes()


@pytest.mark.parametrize(
    ("file_format", "text"),
    [
        ("json", '{"Quantity": "two"}'),
        ("csv", f"{HEADER}\n{make_record(quantity='two')}"),
        (
            "csv",
            f"{HEADER.replace('Invoice,StockCode', 'StockCode,Invoice')}\n{make_record()}",
        ),
    ],
    ids=["json value", "csv value", "csv column order"],
)
def test_malformed_input_fails_fast_without_quarantine(
    spark, tmp_path, file_format, text
):
    (tmp_path / "lines").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_lines(spark, str(tmp_path), file_format, EXPORT_COLUMNS).collect()


def test_read_lines_maps_column_names_and_rejects_missing_columns(spark, tmp_path):
    path = str(tmp_path / "export")
    write_lines(make_lines_df(spark, PARSED_LINE).toDF(*EXPORT_COLUMNS), path)
    assert_same_rows(read_lines(spark, path, columns=EXPORT_COLUMNS), [PARSED_LINE])
    with pytest.raises(ValueError, match="lacks the columns"):
        read_lines(spark, path)


def test_restore_preserves_file_names_and_byte_order_marks(spark, tmp_path):
    names = ["Счета магазина за сентябрь месяц.csv", "x" * 300, "", "../a=%41"]
    bom_record = make_record(invoice="\ufeffC1")
    bom_header = f"\ufeff{HEADER}"
    texts = [bom_record, bom_header, bom_record, "\ufeff"]
    rows = [
        (name, i + 1, texts[(i + offset) % 4])
        for offset, name in enumerate(names)
        for i in range(4)
    ]
    archive_df = create_small_df(spark, rows, ARCHIVE_SCHEMA)
    restore_dir = f"{tmp_path}/files"
    restore_files(archive_df, restore_dir)
    table = ingest_files(spark, restore_dir, f"{tmp_path}/records")
    assert_same_rows(
        table.lines(), [(name, "\ufeffC1", *PARSED_LINE[1:]) for name in names * 2]
    )
    audit_df = audit_archive(archive_df, f"{tmp_path}/audit")
    assert_same_rows(table.quarantine(), audit_df.drop("line_no"))
    report = FileLoadJob(spark, f"{tmp_path}/job").catch_up(
        stream_text_lines(spark, restore_dir)
    )
    assert_same_rows(report, [(name, 2, 2, 0, 2) for name in names])


def test_by_name_accepts_any_column_order_and_keeps_extra_columns(spark, tmp_path):
    csv_dir = tmp_path / "files"
    orc_path = str(tmp_path / "typed")
    csv_dir.mkdir()
    reversed_header, reversed_record = (
        ",".join(row.split(",")[::-1]) for row in (HEADER, make_record(invoice="C77"))
    )
    wide_lines = [
        f'"Till.`No`",{reversed_header}',
        f'"4, ""left""",{reversed_record}',
        reversed_record,
    ]
    (csv_dir / "wide one.csv").write_text(
        "\n".join([f"\ufeff{wide_lines[0]}", *wide_lines])
    )
    (csv_dir / "plain.csv").write_text(f"{HEADER}\n{make_record()}\n")
    make_lines_df(spark, PARSED_LINE).toDF(*EXPORT_COLUMNS).selectExpr(
        "3 AS Shelf", "*"
    ).write.orc(orc_path)
    loaded_df = load_mixed_layouts(
        spark, {str(csv_dir): "csv", orc_path: "orc"}, f"{tmp_path}/records"
    )
    assert loaded_df.columns == [*LINE_COLUMNS, "Till.`No`", "Shelf"]
    cancelled_row = ("C77", *PARSED_LINE[1:], '4, "left"', None)
    assert_same_rows(
        loaded_df, [cancelled_row, (*PARSED_LINE, None, None), (*PARSED_LINE, None, 3)]
    )
    prepared_df = prepare_lines(loaded_df).filter("cancel_flag = 'C'")
    assert [row["Till.`No`"] for row in prepared_df.collect()] == ['4, "left"']


@pytest.mark.parametrize(
    ("header", "fault"),
    [
        (HEADER.replace("Price", "Cost"), "lacks.*'Price'"),
        (f"{HEADER},Price", "names.*twice"),
    ],
    ids=["missing", "twice"],
)
def test_by_name_reports_file_with_invalid_header(spark, tmp_path, header, fault):
    (tmp_path / "good.csv").write_text(f"{HEADER}\n{make_record()}")
    (tmp_path / "bad.csv").write_text(f"{header}\n{make_record()}")
    with pytest.raises(ValueError, match=f"bad.csv {fault}"):
        load_lines(spark, str(tmp_path), "csv", dialect=Dialect(by_name=True))


def test_by_name_fails_if_any_parquet_file_is_missing_a_column(spark, tmp_path):
    path = str(tmp_path / "two files")
    lines = make_lines_df(spark, make_line(None, "2011-01-05"))
    lines.write.parquet(path)
    assert_same_rows(
        load_lines(spark, path, "parquet", dialect=Dialect(by_name=True)), lines
    )
    lines.drop("price").write.parquet(path, mode="append")
    with pytest.raises(ValueError, match="lacks.*'price'"):
        load_lines(spark, path, "parquet", dialect=Dialect(by_name=True))


def test_by_name_discovers_columns_without_extra_scan(spark, tmp_path):
    csv_dir = tmp_path / "files"
    parquet_path = str(tmp_path / "typed")
    csv_dir.mkdir()
    (csv_dir / "a.csv").write_text(
        "\n".join([f"{HEADER},Till", *[f"{make_record()},4"] * 500])
    )
    make_lines_df(spark, *[PARSED_LINE] * 500).toDF(*EXPORT_COLUMNS).write.parquet(
        parquet_path
    )
    formats = {str(csv_dir): "csv", parquet_path: "parquet"}
    rows_read = count_rows_read(
        spark, lambda: load_mixed_layouts(spark, formats, f"{tmp_path}/records")
    )
    assert 500 < rows_read < 550


@pytest.fixture(params=["opened", "scanned"])
def few_or_many_files(request, monkeypatch):
    """Cover both header discovery paths: opening files one by one, and scanning many files."""
    if request.param == "scanned":
        monkeypatch.setattr(headers, "MAX_OPENED_FILES", 0)


def test_by_name_detects_headers_in_edge_case_files(spark, tmp_path, few_or_many_files):
    input_dir = tmp_path / "in 100%"
    records_path = str(tmp_path / "records")
    csv_bytes = f"{HEADER},Till\n{make_record()},4\n".encode()
    text_df = create_small_df(spark, [[csv_bytes.decode()]], "value string")
    text_df.write.text(str(input_dir), compression="bzip2")
    contents = {
        "a b+c%41#Счета.csv": csv_bytes,
        "blank lines.csv": "\ufeff\n\n".encode() + csv_bytes,
        "crlf.csv": csv_bytes.replace(b"\n", b"\r\n"),
        "cr.csv": csv_bytes.replace(b"\n", b"\r"),
        "packed.csv.gz": gzip.compress(csv_bytes),
        "packed.csv.zst": pa.compress(csv_bytes, "zstd", asbytes=True),
        "nulls.csv": f"{HEADER},Till\n,,,,,,,,\n,,,,,,,,".encode(),
        "empty.csv": b"",
        "blank.csv": b"\n\n",
        "only header.csv": f"{HEADER},Größe".encode("latin-1"),
        "only bad.csv": f"{HEADER},Shelf\n{make_record(price='x')},1".encode(),
    }
    for name, content in contents.items():
        (input_dir / name).write_bytes(content)
    loaded_df = load_lines(
        spark, str(input_dir), "csv", records_path, Dialect(by_name=True)
    )
    assert loaded_df.columns == [*LINE_COLUMNS, "Till"]
    assert_same_rows(loaded_df, [(*PARSED_LINE, "4")] * 7 + [(*[None] * 8, "")] * 2)
    table = ingest.RecordTable(spark, records_path)
    assert_same_rows(table.wide_lines(), loaded_df)
    assert_same_rows(table.quarantine().drop("line_text"), [("only bad.csv", "price")])


@pytest.mark.parametrize(
    "text", ["", "\n", f"{HEADER},Till", f"{HEADER},Till\ncut short"]
)
def test_by_name_file_without_valid_records_adds_no_rows_or_columns(
    spark, tmp_path, text, few_or_many_files
):
    (tmp_path / "a.csv").write_text(text)
    loaded_df = load_lines(spark, str(tmp_path), "csv", dialect=Dialect(by_name=True))
    assert (loaded_df.columns, loaded_df.count()) == ([*LINE_COLUMNS], 0)


def test_by_name_rejects_too_many_extra_columns(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "MAX_EXTRAS", 1)
    for name in ("Till", "Shelf"):
        (tmp_path / f"{name}.csv").write_text(f"{HEADER},{name}\n{make_record()},4")
    with pytest.raises(ValueError, match="more than 1 further"):
        load_lines(spark, str(tmp_path), "csv", dialect=Dialect(by_name=True))


def test_by_name_allows_partition_columns_and_empty_files_with_missing_columns(
    spark, tmp_path, few_or_many_files
):
    path = str(tmp_path / "typed")
    lines = make_lines_df(spark, PARSED_LINE, PARSED_LINE)
    lines.write.partitionBy("country").parquet(path)
    make_lines_df(spark).select("invoice").write.parquet(
        f"{path}/country=France", mode="append"
    )
    assert_same_rows(
        load_lines(spark, path, "parquet", dialect=Dialect(by_name=True)), lines
    )


def test_by_name_resolves_column_positions_once_per_file(spark, tmp_path):
    dialect = Dialect(by_name=True)
    valid_record = f'"",{make_record()},"a,""b"""'
    texts = [
        f"Till,{HEADER},",
        valid_record,
        valid_record,
        "," * 9,
        f"{valid_record},",
        make_record(),
        f'"open,{make_record()},1',
    ]
    (tmp_path / "a.csv").write_text("\n".join(texts))
    text_lines = materialize_as_parquet(
        read_text_lines(spark, str(tmp_path), dialect), "text-lines"
    )
    parsed_df = parse_records(text_lines, dialect)
    assert "array_position" not in physical_plan(parsed_df)
    valid_df = parsed_df.filter("reason IS NULL").select(
        *LINE_COLUMNS, "extras.Till", "extras.unnamed"
    )
    assert_same_rows(
        valid_df, [(*PARSED_LINE, "", 'a,"b"')] * 2 + [(*[None] * 8, "", "")]
    )
    assert_same_rows(
        parsed_df.filter("reason = 'fields'").select("extras"), [(None,)] * 3
    )
