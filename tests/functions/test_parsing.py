"""Tests for the strict string parsers. All malformed values are synthetic."""

from datetime import date

from metricloom.functions import parsing
from tests.support import assert_maps


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"7": 7.0, " -1.50 ": -1.5, "+.5": 0.5, "3.": 3.0, "2E-2": 0.02}
    invalid = [
        "",
        ".",
        "tbd",
        "NaN",
        "Infinity",
        "0,25",
        "1d",
        "1e",
        "1e999",
        "1\n",
        "\t1",
        "٣",
    ]
    assert_maps(
        spark, "string", parsing.parse_number, valid | dict.fromkeys([*invalid, None])
    )


def test_parse_integer_truncates_fractions_and_preserves_long_precision(spark):
    cases = {
        "2006.0": 2006,
        "-2.9": -2,
        " 12 ": 12,
        "9007199254740993": 9007199254740993,
    }
    cases |= {"1.5E3": 1500, "+7.": 7, str(-(2**63)): -(2**63)}
    invalid = ["1e30", str(2**63), "1e-999999999", "1d", None]
    assert_maps(spark, "string", parsing.parse_integer, cases | dict.fromkeys(invalid))
    assert_maps(
        spark,
        "string",
        lambda x: parsing.parse_integer(x, "int"),
        {"5": 5, "3e9": None},
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    valid = {"2008-02-29": date(2008, 2, 29), "1500-01-01": date(1500, 1, 1)}
    invalid = [
        "2009-02-30",
        "0000-00-00",
        "0000-01-01",
        "2009",
        "2009-1-05",
        "2009-01-05\n",
        None,
    ]
    assert_maps(spark, "string", parsing.parse_date, valid | dict.fromkeys(invalid))


def test_parse_prefixed_id_requires_exact_prefix(spark):
    invalid = ["P:7", "c:7", "p:x7", "p:", "p:7 ", "p:-7", "p:" + "1" * 19, None]
    cases = {"p:7": 7, "p:007": 7} | dict.fromkeys(invalid)
    assert_maps(spark, "string", lambda x: parsing.parse_prefixed_id(x, "p:"), cases)


def test_parse_labelled_amount_returns_value_or_range_midpoint(spark):
    cases = {
        "Счёт (ср.): 950–1400 ₽": 1175.0,
        "Счёт (ср.):от\n145 ₽": 145.0,
        "Чек 5": 5.0,
        "Чек 1 000–2 000": None,
        "Чек по запросу": None,
        " Чек 5": None,
        "Пиво 300": None,
        None: None,
    }
    assert_maps(
        spark,
        "string",
        lambda x: parsing.parse_labelled_amount(x, ["Счёт (ср.)", "Чек"]),
        cases,
    )


def test_sentinels_become_null(spark):
    cases = {-1: None, 0: 0, 5: 5, None: None}
    assert_maps(spark, "int", lambda x: parsing.nullify_sentinels(x, [-1]), cases)
