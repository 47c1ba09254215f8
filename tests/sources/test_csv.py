"""Tests for CSV reading and writing. Malformed files and edge-case strings are synthetic."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from metricloom.plans.startups import DATED_DUMP
from metricloom.sources.csv import infer_csv, ingest_csv, read_csv, write_csv
from metricloom.sources.schemas import (
    DATE,
    DOUBLE,
    LONG,
    READERS,
    TEXT,
    TIMESTAMP,
    Table,
    schema_of,
)
from metricloom.sources.tables import ExportReader
from tests.support import assert_same_rows, configured, check_concurrently, make_df

SALES = Table(
    "sales", schema_of(item_name=TEXT, units=LONG, price=DOUBLE, sold_on=DATE)
)
HEADER = "Item  Name,Units,Price,Sold On\n"


@pytest.fixture
def export(tmp_path):
    def write_file(text: str, name: str = "export.csv") -> str:
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(text.encode())
        return str(path)

    return write_file


def test_unparseable_values_become_null_and_are_counted(spark, export, tmp_path):
    lines = [
        '" a, ""b""\nc\\",2006.0, 1.5 ,2024-02-29',
        "NA,tbd,1d,2023-02-29",
        ",,N/A,",
        "x,1,?,",
    ]
    df = ingest_csv(
        spark, export(HEADER + "\n".join(lines)), SALES, str(tmp_path / "out")
    )
    expected = [(' a, "b"\nc\\', 2006, 1.5, date(2024, 2, 29)), ("x", 1, None, None)]
    assert_same_rows(df, expected + [(None,) * 4] * 2)
    report_df = spark.read.parquet(str(tmp_path / "out" / "unreadable_values"))
    assert_same_rows(report_df, [("units", 1), ("price", 2), ("sold_on", 1)])


def test_string_only_table_uses_custom_null_tokens(spark, export, tmp_path):
    table = Table("codes", schema_of(code=TEXT, name=TEXT))
    df = ingest_csv(
        spark, export('code,name\nNA,?\n"",x\n'), table, str(tmp_path), ["?"]
    )
    assert_same_rows(df, [("NA", None), (None, "x")])
    assert spark.read.parquet(str(tmp_path / "unreadable_values")).isEmpty()


def test_matches_columns_by_header_with_bom_and_crlf(spark, export):
    path = export("﻿Price,Extra,Item Name,Units\r\n2,ignored,чай,3\r\n")
    table = replace(SALES, optional=("sold_on",))
    for multiline in (True, False):
        assert read_csv(spark, path, table, multiline=multiline).collect() == [
            ("чай", 3, 2, None)
        ]
    with pytest.raises(ValueError, match="sold_on"):
        read_csv(spark, path, SALES)


def test_rejects_files_with_mismatched_headers(spark, export, tmp_path):
    export(HEADER + "a,1,2,\n", "parts/1.csv")
    export("Item  Name,Price,Units,Sold On\na,2,1,\n", "parts/2.csv")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path / "parts"), SALES).collect()


def test_headers_differing_only_in_case_require_override(spark, export):
    path = export("company  ID,company  id\n1,2\n")
    table = replace(
        DATED_DUMP, schema=schema_of(company_id=LONG, round_company_id=LONG)
    )
    assert read_csv(spark, path, table).collect() == [(1, 2)]
    with pytest.raises(ValueError, match="collide"):
        read_csv(spark, path, replace(table, header_overrides={}))


def test_reads_unnamed_index_column(spark, export):
    path = export(",city,puid,hours\n0,Москва,9007199254740993,1.5\n")
    assert read_csv(spark, path, READERS).collect() == [
        (0, 9007199254740993, "Москва", 1.5)
    ]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@example(
    ['""', '"', "\\", '\\"', "#a", " x ", "\r", "a\r\nb", '"\n"', '\0"', "я" * 50_000]
)
@given(st.lists(st.text(' ,"\\\n\r\t\0#aЯ🦔', max_size=6), min_size=60, max_size=200))
def test_round_trip_preserves_arbitrary_strings(spark, tmp_path_factory, texts):
    table = Table("texts", schema_of(first=TEXT, at=TIMESTAMP, last=TEXT))
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 123456)
    rows = [(text, timestamp, text) for text in texts if text] + [(None,) * 3]
    path = str(tmp_path_factory.mktemp("trip") / "texts")
    write_csv(make_df(spark, table.schema.toDDL(), rows), path)
    assert_same_rows(read_csv(spark, path, table), rows)


def test_load_all_tolerates_missing_exports(spark, export, tmp_path):
    paths = {
        "absent": str(tmp_path / "nowhere.csv"),
        "absent_parquet": str(tmp_path / "nowhere.parquet"),
        "full": export(HEADER + '"a\nb",1,2,\n,,,\n', "full.csv"),
        "bare": export(HEADER, "bare.csv"),
        "blank": export("", "blank.csv"),
    }
    exports = [(replace(SALES, name=name), path) for name, path in paths.items()]
    result = ExportReader(spark).load_all(exports)
    expected = [(name, False, None, None) for name in ("absent", "absent_parquet")]
    expected += [("full", True, 2, 4), ("bare", True, 0, 4), ("blank", True, 0, 4)]
    assert_same_rows(result.report, expected)
    assert result.tables["absent"].schema == SALES.schema


def test_load_all_rejects_csv_with_missing_columns(spark, export):
    with pytest.raises(ValueError, match="lacks the sales columns"):
        ExportReader(spark).load_all([(SALES, export("something,else\n1,2\n"))])


def test_load_all_rejects_parquet_with_missing_columns(spark, sample_dir):
    with pytest.raises(ValueError, match="lacks the readers columns"):
        ExportReader(spark).load_all([(READERS, f"{sample_dir}/games.parquet")])


def test_rejects_mismatched_column_order_with_unnamed_column(spark, export, tmp_path):
    for name in ("1", "2"):
        export(",city,puid,hours\n0,Москва,13,7.5\n", f"parts/{name}.csv")
    assert read_csv(spark, str(tmp_path / "parts"), READERS).count() == 2
    export(",city,hours,puid\n0,Москва,7.5,13\n", "parts/3.csv")
    with pytest.raises(ValueError, match="header does not conform"):
        read_csv(spark, str(tmp_path / "parts"), READERS)


@pytest.mark.parametrize("broken", ['"b,1,2,', 'b,1,2,"2024', "b,1", "b,1,2,,extra"])
def test_malformed_record_fails_even_when_only_counting(spark, export, broken):
    path = export(f"{HEADER}a,1,2,\n{broken}\nc,1,2,\nd,1,2,\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|never closed"):
        ExportReader(spark, stage=False).load_all([(SALES, path)]).report.collect()


NOTES = Table("notes", schema_of(item=TEXT, note=TEXT))
UNCLOSED_QUOTE_CASES = [
    'a,5" disk\nb,"never closed\nc,x\nd,y\n',
    'a,"never closed\nb,5" disk\nc,x\n',
    'a,"never closed\nb,"neither\nc,x\n',
    'a,"fine\n""too"""\nb,"ends in a doubled quote""\n',
    'a,x\nb,"last record',
]


def test_rejects_unclosed_quote_regardless_of_other_quotes(spark, export):
    def check(index):
        path = export(f"item,note\n{UNCLOSED_QUOTE_CASES[index]}", f"{index}.csv")
        for multiline in (True, False):
            with pytest.raises(ValueError, match="never closed"):
                read_csv(spark, path, NOTES, multiline=multiline).collect()

    check_concurrently(spark, check, range(len(UNCLOSED_QUOTE_CASES)))


def test_tracks_quote_state_across_partitions(spark, export):
    text = "item,note\n" + 'a,5" disk\nb,"two\n\n""lines"",\n"\n' * 1001
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
        counts_df = read_csv(spark, export(text), NOTES).groupBy("note").count()
        assert_same_rows(counts_df, [('5" disk', 1001), ('two\n\n"lines",\n', 1001)])
        with pytest.raises(ValueError, match="never closed"):
            read_csv(spark, export(f'{text}c,"open\nd,x\n', "broken.csv"), NOTES)


def test_single_column_file_preserves_null_rows(spark, export, tmp_path):
    table = Table("names", schema_of(name=TEXT))
    expected = [("a",), (None,), ("b\n\nc",)]
    df = read_csv(spark, export('name\na\n\n"b\n\nc"\n'), table)
    assert_same_rows(df, expected)
    write_csv(df, str(tmp_path / "again"))
    assert_same_rows(read_csv(spark, str(tmp_path / "again"), table), expected)


def test_infer_csv_preserves_header_punctuation_and_applies_overrides(spark, export):
    path = export(
        "Growth,Growth %,Price ($),No.  1,company  ID,company  id\n1,2,3.5,x,4,5\n"
    )
    df, _ = infer_csv(spark, path, overrides={"company  id": "round_company_id"})
    expected_columns = [
        "growth",
        "growth_%",
        "price_($)",
        "no._1",
        "company_id",
        "round_company_id",
    ]
    assert (df.columns, df.collect()) == (expected_columns, [(1, 2, 3.5, "x", 4, 5)])


def test_parses_custom_date_formats(spark, export):
    date_strings = ["2024-09-01", "2024-09-01 23:59:59", "01.09.2024", "09/01/2024"]
    path = export(HEADER + "".join(f"a,1,2,{text}\n" for text in date_strings))
    reader = ExportReader(spark, date_spellings=["yyyy-MM-dd HH:mm:ss", "dd.MM.yyyy"])
    parsed_dates = [row.sold_on for row in reader.read(path, SALES).collect()]
    assert parsed_dates == [date(2024, 9, 1)] * 3 + [None]


def test_quote_inside_unquoted_field_is_literal(spark, export):
    assert (
        read_csv(spark, export(f'{HEADER}5" nails,1,2,\n'), SALES).first()[0]
        == '5" nails'
    )


def test_reader_reports_unparseable_values_and_fails_on_required_column(spark, export):
    path = export(f'{HEADER}a,1,"10,5",2024-09-01 00:00:00\n')
    reader = ExportReader(spark)
    assert reader.read(path, SALES).collect() == [("a", 1, None, None)]
    counts = {"units": 0, "price": 1, "sold_on": 1}
    assert_same_rows(
        reader.unreadable_values(), [("sales", path, *kv) for kv in counts.items()]
    )
    with pytest.raises(
        Exception, match="sales.sold_on needs a value, but has 2024-09-01 00:00:00"
    ):
        reader.read(path, replace(SALES, required=("sold_on",)))


def test_csv_lines_format_splits_file_into_partitions(spark, export):
    path = export(HEADER + "".join(f'"item, {n}",{n},2,\n' for n in range(3000)))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        readers = (
            ExportReader(spark, fmt, stage=False) for fmt in ("csv", "csv-lines")
        )
        unsplit_df, split_df = (reader.read(path, SALES) for reader in readers)
        assert (
            unsplit_df.rdd.getNumPartitions() == 1
            and split_df.rdd.getNumPartitions() > 4
        )
        assert_same_rows(split_df, unsplit_df.collect())


@pytest.mark.parametrize("export_format", ["auto", "parquet"])
def test_reads_parquet_directory_without_extension(spark, tmp_path, export_format):
    rows = [("a", 1, 2.0, date(2024, 1, 1))]
    path = str(tmp_path / "sales")
    make_df(spark, SALES.schema.toDDL(), rows).write.partitionBy("sold_on").parquet(
        path
    )
    assert ExportReader(spark, export_format).read(path, SALES).collect() == rows


def test_schema_inference_uses_all_records(spark, export):
    lines = [
        "Item  No,Big,Price,Score,Note",
        *["1,1,1,1,"] * 2000,
        f" -7 ,{2**63},1e2,tbd,NA",
    ]
    df, profile = infer_csv(spark, export("\n".join(lines)))
    expected = [
        (1, "item_no", "bigint", 2001, 0, 0),
        (2, "big", "double", 2001, 0, 0),
        (3, "price", "double", 2001, 0, 0),
        (4, "score", "string", 2001, 0, 1),
        (5, "note", "string", 2001, 2001, 0),
    ]
    assert_same_rows(profile, expected)
    assert df.dtypes == [row[1:3] for row in expected]
    assert df.filter("item_no < 0").collect() == [(-7, 2.0**63, 100.0, "tbd", None)]
    with pytest.raises(ValueError, match="collide"):
        infer_csv(spark, export("Item No,item  no\n1,2\n", "clashing.csv"))
