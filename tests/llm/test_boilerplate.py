"""Tests that boilerplate is detected per host and all other content is preserved."""

import random
import re
from collections import Counter

import pytest

from metricloom.llm import boilerplate
from metricloom.llm.boilerplate import find_boilerplate_lines, drop_boilerplate, host_of
from tests.llm.corpus import (
    LONG_TEXT,
    assert_extra_columns_preserved,
    with_clashing_columns,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_maps,
    assert_same_rows,
    configured,
    make_df,
    get_physical_plan,
)

# (host, input text, expected text after cleaning with max_ratio=0.4)
PAGES = [
    ("a", "menu\nfirst\n\nmenu\n", "first\n\n"),
    ("a", " menu\t\r\nsecond\r\n\nshared", "second\r\n\nshared"),
    ("a", "menu", ""),
    ("a", "menu", ""),
    ("a", f"Menu\n{LONG_TEXT}\n\nshared\nmenu", f"Menu\n{LONG_TEXT}\n\nshared"),
    ("a", "shared\n\nshared\nshared", "shared\n\nshared\nshared"),
    ("a", "shared\n", "shared\n"),
    ("a", "", ""),
    ("a", None, None),
    ("a", None, None),
    ("b", "menu\nown", "menu\nown"),
    ("b", "menu", "menu"),
    *[(None, "menu", "menu")] * 4,
]


@pytest.fixture
def pages(spark):
    return make_df(spark, "host string, text string, wanted string", PAGES)


def test_drops_only_lines_above_per_host_ratio(pages):
    cleaned_df = drop_boilerplate(with_clashing_columns(pages), "host", max_ratio=0.4)
    assert_same_rows(
        cleaned_df.select("host", "text"), [(host, text) for host, _, text in PAGES]
    )
    assert cleaned_df.selectExpr("sum(n_lines_dropped)").first() == (6,)
    assert_extra_columns_preserved(cleaned_df, replaced="n_lines")
    assert_same_rows(
        find_boilerplate_lines(pages, "host", 0.4).drop("line_hash"), [("a", 5, 0.5)]
    )


def test_plan_has_no_shuffle_or_python_udf(pages):
    cleaned_df = drop_boilerplate(pages, "host", with_counts=False)
    assert cleaned_df.columns == pages.columns
    assert not re.search(
        r"Python|Pandas|Arrow|\bExchange", get_physical_plan(cleaned_df)
    )


def test_drops_boilerplate_above_broadcast_threshold(spark, monkeypatch):
    pages_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS host",
        "concat('page ', id, '\\nfoot of ', host) AS text",
    )
    monkeypatch.setattr(boilerplate, "BROADCAST_BYTES", 0)
    with configured(spark, LARGE_DATA_SETTINGS):
        cleaned_df = drop_boilerplate(pages_df, "host").select("text")
        assert_same_rows(cleaned_df, [(f"page {n}",) for n in range(9000)])
    assert "Broadcast" not in get_physical_plan(cleaned_df)


def test_extracts_host_from_url(spark):
    cases = {
        "https://me@WWW.Example.org:8080/a b?c=@d": "www.example.org",
        "//example.net#top": "example.net",
        "http://[::1]:80/": "[::1]",
        "no address": None,
        None: None,
    }
    assert_maps(spark, "string", host_of, cases)


def test_matches_brute_force_on_skewed_hosts(spark):
    rng, pages = random.Random(1), []
    for host in rng.choices("abcd", [8, 4, 2, 1], k=400):
        pages.append((host, [f"line {int(rng.paretovariate(0.6))}" for _ in range(6)]))
    page_counts = Counter(host for host, _ in pages)
    line_counts = Counter((host, line) for host, lines in pages for line in set(lines))
    dropped = {
        key
        for key, n in line_counts.items()
        if n >= 3 and n / page_counts[key[0]] > 0.1
    }
    expected = [
        (h, "\n".join(x for x in lines if (h, x) not in dropped)) for h, lines in pages
    ]
    df = make_df(
        spark, "host string, text string", [(h, "\n".join(x)) for h, x in pages]
    )
    assert_same_rows(drop_boilerplate(df, "host", 0.1, with_counts=False), expected)
