"""End-to-end tests that run each study from the CLI on CSV exports and check its reports."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from metricloom import cli
from metricloom.plans import startups
from metricloom.plans import journeys_sql
from metricloom.plans.conferences_sql import CONFERENCE_PROGRAMME_STUDY
from metricloom.plans.experiment_sql import EXPERIMENT_STUDY
from metricloom.plans.games import games_sorted_export
from metricloom.plans.games_sql import GAME_CATALOG_STUDY
from metricloom.plans.housing_sql import PROPERTY_MARKET_STUDY
from metricloom.plans.readers_sql import READER_CITY_STUDY
from metricloom.plans.startups_sql import (
    DEGREE_JOIN_COVERAGE,
    STARTUP_FUNDING_STUDY,
    USERNAME_KEY_OVERLAP,
)
from metricloom.plans.tickets_sql import (
    BUYER_DEVICE_PIVOT,
    ORDERS_WITHOUT_COPIES,
    TICKET_DEMAND_STUDY,
)
from metricloom.plans.venues_sql import MARKET_CONCLUSIONS
from metricloom.sources import tables
from metricloom.streaming.sql import DAILY_ORDER_KPIS, MERGED_SESSIONS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    configured,
    connect,
    select,
)

# Command -> (source relation for each input, main result table, reference SQL for that table).
STUDIES = {
    "experiment-study": (
        {
            "history": "(SELECT * EXCLUDE (test_group) FROM app_sessions WHERE test_group ISNULL)",
            "test": "app_sessions WHERE test_group NOTNULL",
        },
        "conclusions",
        EXPERIMENT_STUDY,
    ),
    "ticket-study": (
        {
            "orders": "ticket_orders",
            "events": "ticket_events",
            "rates": "exchange_rates",
        },
        "conclusions",
        TICKET_DEMAND_STUDY,
    ),
    "startup-study": (
        {"dump": "company_rounds"}
        | {n: n for n in ("acquisitions", "people", "education")},
        "conclusions",
        STARTUP_FUNDING_STUDY,
    ),
    "venue-study": (
        {"venues": "venues", "prices": "venue_prices"},
        "conclusions",
        MARKET_CONCLUSIONS,
    ),
    "game-study": (
        {
            "games": '(SELECT * RENAME (year_of_release AS "Year of Release") FROM games)'
        },
        "summary",
        GAME_CATALOG_STUDY,
    ),
    "reader-study": ({"readers": "readers"}, "city_comparison", READER_CITY_STUDY),
    "property-study": ({"listings": "listings"}, "conclusions", PROPERTY_MARKET_STUDY),
    "conference-study": ({"talks": "talks"}, "conclusions", CONFERENCE_PROGRAMME_STUDY),
}

OTHER_TABLES = {
    "experiment-study": """daily_engagement page_depth plan split_check covariate_balance
        traffic_check readout""",
    "ticket-study": """missing_values duplicates clean_orders trim_bounds row_loss seasonal_demand
        price_change autumn_activity contribution_shares leaderboards device_hypotheses""",
    "startup-study": """load_report missing_values duplicates companies company_duplicates
        unreadable_dates funding_rounds funding_round_duplicates staff_count_profile
        education_completeness degree_coverage username_overlap funding_by_year funding_profile
        token_price_deals category_spread funding_rounds_by_status""",
    "venue-study": """missing_values duplicates clean_venues market_structure chain_shares
        measure_summary seats_histogram benchmarks top_chains phik_matrix rating_drivers""",
    "game-study": "missing_values clean_games row_loss banded_games",
    "reader-study": "repeated_readers readers density_curves",
    "property-study": """missing_values date_faults zones duration_segments seasons localities
        sold_property_profile""",
    "conference-study": """missing_values length_faults programmes length_distribution
        audience_reactions""",
}


def export_csv(data_dir: str, relation: str, path: Path) -> str:
    with connect(data_dir) as connection:
        connection.sql(f"COPY (FROM {relation}) TO '{path}' (HEADER)")
    return str(path)


@pytest.mark.parametrize("command", STUDIES)
def test_study_runs_from_csv_exports(spark, sample_dir, tmp_path, command):
    exports, result_table, expected_sql = STUDIES[command]
    output = tmp_path / "out"
    options = [
        f"--{name}-path={export_csv(sample_dir, relation, tmp_path / f'{name}.csv')}"
        for name, relation in exports.items()
    ]
    cli.main([command, *options, f"--output-dir={output}"])
    expected_tables = {
        result_table,
        "unreadable_values",
        *OTHER_TABLES[command].split(),
    }
    assert {table.name for table in output.iterdir()} == expected_tables
    assert set(
        pq.read_table(output / "unreadable_values")["n_unreadable"].to_pylist()
    ) == {0}
    result_df = spark.read.parquet(str(output / result_table))
    assert_matches_sql(result_df.drop("strongest_driver"), sample_dir, expected_sql)


@pytest.mark.parametrize("schema_option", [[], ["--undeclared"]])
def test_deduplicates_nonstandard_order_export(
    spark, sample_dir, tmp_path, schema_option
):
    relation = """(
        SELECT order_id AS "Order No.", * EXCLUDE (order_id) REPLACE (
            strftime(created_dt_msk, '%d.%m.%Y 00:00:00') AS created_dt_msk,
            strftime(created_ts_msk, '%d.%m.%Y %H:%M:%S') AS created_ts_msk)
        FROM ticket_orders)"""
    path = export_csv(sample_dir, relation, tmp_path / "orders.csv")
    output = tmp_path / "out"
    flags = [
        '--header-overrides={"Order No.": "order_id"}',
        "--date-spellings=dd.MM.yyyy HH:mm:ss",
    ]
    path_options = [f"--orders-path={path}", f"--output-dir={output}"]
    cli.main(["drop-order-copies", *path_options, *flags, *schema_option])
    expected = select(sample_dir, ORDERS_WITHOUT_COPIES)
    assert_same_rows(spark.read.parquet(str(output / "orders")), expected)
    (row_loss,) = pq.read_table(output / "row_loss").to_pylist()
    assert row_loss["n_dropped"] == sum(row[-1] - 1 for row in expected) > 0


def test_journey_study_runs_from_csv_export(spark, sample_dir, tmp_path):
    path = export_csv(sample_dir, "events", tmp_path / "events.csv")
    output = tmp_path / "out"
    cli.main(["journey-study", f"--events-path={path}", f"--output-dir={output}"])
    expected_sql = f"""
        SELECT count(*) AS n_sessions, avg(duration_seconds) AS mean_seconds,
            (SELECT sum(n_users) FILTER (stage_no = 4) / sum(n_users) FILTER (stage_no = 1)
             FROM ({journeys_sql.SIGNUP_CONVERSION_FUNNEL})) AS conversion,
            (SELECT count(touch_id) / count(*) FROM ({journeys_sql.PURCHASE_ATTRIBUTION}))
                AS attributed_share
        FROM ({journeys_sql.EVENT_SESSIONS})"""
    assert_matches_sql(
        spark.read.parquet(str(output / "conclusions")), sample_dir, expected_sql
    )


def test_cli_splits_single_file_into_partitions(
    spark, sample_dir, tmp_path, monkeypatch
):
    partition_counts = []
    original_materialize = tables.materialize

    def materialize_spy(df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_materialize(df)

    monkeypatch.setattr(tables, "materialize", materialize_spy)
    path = export_csv(sample_dir, "readers", tmp_path / "readers.csv")
    output = tmp_path / "out"
    options = [
        f"--readers-path={path}",
        f"--output-dir={output}",
        "--export-format=csv-lines",
    ]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        cli.main(["reader-study", *options])
    assert partition_counts[0] > 4
    result_df = spark.read.parquet(str(output / "city_comparison"))
    assert_matches_sql(result_df, sample_dir, READER_CITY_STUDY)


def test_startup_study_handles_missing_and_optional_exports(
    spark, sample_dir, tmp_path
):
    relations = {
        "education": "(SELECT id, person_id, instituition, graduated_at FROM education)",
        "degrees": "(SELECT id, object_id, degree_type, subject FROM education)",
        "funds": "(SELECT *, company_id AS id, 0 AS invested_companies FROM company_rounds)",
    }
    paths = {
        f"{n}_path": export_csv(sample_dir, r, tmp_path / n)
        for n, r in relations.items()
    }
    paths |= {
        f"{n}_path": f"{sample_dir}/{n}.parquet" for n in ("acquisitions", "people")
    }
    output = tmp_path / "out"
    missing_csv = str(tmp_path / "absent.csv")
    conclusions = startups.run_study(
        spark, dump_path=missing_csv, output_dir=str(output), **paths
    )

    assert conclusions.select("n_companies", "median_funding").collect() == [(0, None)]
    missing_df = spark.read.parquet(str(output / "load_report")).filter("NOT loaded")
    assert [row.table_name for row in missing_df.collect()] == ["company_rounds"]
    coverage_df = spark.read.parquet(str(output / "degree_coverage"))
    assert_matches_sql(coverage_df, sample_dir, DEGREE_JOIN_COVERAGE)
    overlap_df = spark.read.parquet(str(output / "fund_overlap")).filter(
        "set_name = 'people&funds'"
    )
    expected_sql = f"SELECT n_shared AS n_names FROM ({USERNAME_KEY_OVERLAP})"
    assert_matches_sql(overlap_df.select("n_names"), sample_dir, expected_sql)


def test_incremental_loads_accept_csv(spark, sample_dir, tmp_path):
    jobs = {
        "app_sessions": (cli.merge_sessions, MERGED_SESSIONS),
        "ticket_orders": (cli.refresh_kpis, DAILY_ORDER_KPIS),
    }
    for table, (job, expected_sql) in jobs.items():
        path = export_csv(sample_dir, table, tmp_path / f"{table}.csv")
        assert_matches_sql(
            job(spark, path, "all", str(tmp_path / table)), sample_dir, expected_sql
        )


def test_cli_lists_and_writes_single_report(spark, sample_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "buyer_device_pivot" in capsys.readouterr().out
    path_options = [f"--data-dir={sample_dir}", f"--output-dir={tmp_path}"]
    cli.main(["report", "--name=buyer_device_pivot", *path_options])
    result_df = spark.read.parquet(str(tmp_path / "buyer_device_pivot"))
    assert_matches_sql(result_df, sample_dir, BUYER_DEVICE_PIVOT)
    with pytest.raises(SystemExit):
        cli.main(["report", "--name=unheard_of", *path_options])


def test_sorted_export_is_globally_ordered_by_file_name(spark, sample_dir):
    files = sorted(games_sorted_export(spark, sample_dir).inputFiles())
    positions = [
        n for file in files for n in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, len(positions) + 1))
