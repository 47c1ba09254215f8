"""Test the auxiliary tables that queries write in addition to their returned results."""

import pytest

from metricloom.cli import get_available_reports
from metricloom.functions.sql import row_loss
from metricloom.plans.games_sql import GAMES_CLEANING_ROW_LOSS
from metricloom.plans.startups_sql import (
    STARTUP_COMPANIES_SPLIT,
    STARTUP_ROUNDS_SPLIT,
    STARTUP_UNREADABLE_DATES,
)
from metricloom.plans.tickets_sql import TICKET_TRIM_BOUNDS
from tests.support import assert_matches_sql, assert_same_rows, select


@pytest.fixture
def written_by(spark, hostile_dir, tmp_path, monkeypatch):
    def run_query(query_name: str) -> dict:
        job = get_available_reports()[query_name]
        monkeypatch.setattr(f"{job.__module__}.scratch_path", lambda *_: str(tmp_path))
        job(spark, hostile_dir)
        return {path.name: spark.read.parquet(str(path)) for path in tmp_path.iterdir()}

    return run_query


def test_cleaning_writes_trim_bounds_and_row_loss(written_by, hostile_dir):
    bounds_df = written_by("ticket_orders_clean")["trim_bounds"]
    assert_matches_sql(bounds_df, hostile_dir, TICKET_TRIM_BOUNDS)
    assert_matches_sql(
        written_by("games_clean")["row_loss"], hostile_dir, GAMES_CLEANING_ROW_LOSS
    )


def test_company_split_reports_duplicates_and_unparseable_dates(
    written_by, hostile_dir
):
    tables = written_by("startup_companies_split")
    distinct_sql = f"({STARTUP_COMPANIES_SPLIT})"
    row_loss_sql = row_loss(
        {
            "company_sides": distinct_sql.replace("DISTINCT", ""),
            "distinct": distinct_sql,
        }
    )
    assert_matches_sql(tables["company_duplicates"], hostile_dir, row_loss_sql)
    assert_matches_sql(
        tables["unreadable_dates"], hostile_dir, STARTUP_UNREADABLE_DATES
    )


def test_funding_split_reports_duplicate_rows_and_ids(written_by, hostile_dir):
    ((n_duplicate_rows, n_duplicate_ids),) = select(
        hostile_dir,
        f"""SELECT count(*) - count(DISTINCT funding),
                count(funding_round_id) - count(DISTINCT funding_round_id)
            FROM ({STARTUP_ROUNDS_SPLIT}) funding""",
    )
    report_df = written_by("startup_rounds_split")["funding_round_duplicates"]
    counts_df = report_df.select("check_name", "n_surplus")
    assert_same_rows(
        counts_df, [("whole_row", n_duplicate_rows), ("id", n_duplicate_ids)]
    )


def test_numeric_downcast_preserves_values(written_by, hostile_dir):
    tables = written_by("numeric_downcast")
    target_types = (
        tables["narrow_orders_types"].select("column_name", "target_type").collect()
    )
    assert set(map(tuple, target_types)) <= set(tables["narrow_orders"].dtypes)
    assert_same_rows(
        tables["narrow_orders"], select(hostile_dir, "FROM ticket_orders"), 1e-7
    )


@pytest.mark.parametrize("query", ["venue_rating_model", "startup_acquisition_model"])
def test_saved_weights_satisfy_optimality_condition(written_by, query):
    weights = dict(written_by(query)["weights"].collect())
    category_weights = [
        weight for term, weight in weights.items() if term.startswith("category")
    ]
    # With an unpenalized intercept, the penalty is minimized when a feature's weights sum to zero.
    assert "(intercept)" in weights and len(set(category_weights)) > 3
    assert sum(category_weights) == pytest.approx(0, abs=1e-9)
