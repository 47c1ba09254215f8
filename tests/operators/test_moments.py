"""Test date and timestamp parsing across formats. The malformed values are synthetic."""

from datetime import datetime

import pytest

from metricloom.functions.parsing import ISO_FORMATS, parse_timestamp
from metricloom.operators.cleaning import parse_timestamps, write_parsed_timestamps
from tests.support import assert_maps, assert_same_rows, configured, make_df

DATE_FORMATS = [*ISO_FORMATS, "dd.MM.yyyy HH:mm", "MM/dd/yyyy", "dd/MM/yyyy"]
MALFORMED = [
    *(
        "",
        "2024",
        "2024-02-30",
        "0000-01-01",
        "2024-9-1",
        " 2024-09-01",
        "2024-09-01\n",
    ),
    *(
        "2024-09-01 soon",
        "2024-09-01 24:00:00",
        "2024-09-01 23:59:60",
        "01x09x2024 18:05",
    ),
]


def test_parses_only_complete_valid_timestamps_regardless_of_time_zone(spark):
    cases = {
        "2024-03-10 02:30:09": datetime(2024, 3, 10, 2, 30, 9),
        "2024-09-01T18:05:09": datetime(2024, 9, 1, 18, 5, 9),
        "2024-02-29": datetime(2024, 2, 29),
        "01.09.2024 18:05": datetime(2024, 9, 1, 18, 5),
        "01/09/2024": datetime(2024, 1, 9),
        "13/09/2024": datetime(2024, 9, 13),
        **dict.fromkeys([None, *MALFORMED]),
    }
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_maps(
            spark, "string", lambda text: parse_timestamp(text, DATE_FORMATS), cases
        )


def test_lenient_parsing_reports_malformed_rows(spark, tmp_path):
    df = make_df(spark, "placed string", zip(["2024-09-01", None, "soon"]))
    parsed_df = write_parsed_timestamps(parse_timestamps(df, "placed"), str(tmp_path))
    ts = datetime(2024, 9, 1)
    malformed_row = ("soon", "malformed", None, None)
    valid_rows = [
        ("2024-09-01", "parsed", ts, ts.date()),
        (None, "missing", None, None),
    ]
    assert_same_rows(parsed_df, [*valid_rows, malformed_row])
    assert spark.read.parquet(str(tmp_path / "malformed_rows")).collect() == [
        malformed_row
    ]
    assert spark.read.parquet(str(tmp_path / "malformed_count")).collect() == [(1,)]


def test_strict_parsing_error_includes_column_and_malformed_value(spark):
    df = make_df(spark, "placed string", zip(["2024-09-01", None, "2024-02-30"]))
    assert parse_timestamps(df.limit(2), "placed", strict=True).count() == 2
    with pytest.raises(ValueError, match="placed holds '2024-02-30'"):
        parse_timestamps(df, "placed", strict=True)
