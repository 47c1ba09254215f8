"""DuckDB reference SQL for the data quality queries."""

from metricloom.plans.tickets_sql import BOOKING_KEY
from metricloom.sources.schemas import STUDY_INPUTS


def _value_counts_sql(table: str, columns: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, {name}::VARCHAR AS column_value, count(*) AS n_rows,
                nullif(count({name}), 0) / sum(count({name})) OVER () AS share
            FROM {table} GROUP BY {name}"""
        for name in columns.split()
    )


def _duplicate_counts_sql(check_name: str, table: str, key: str) -> str:
    return f"""
        SELECT '{check_name}' AS check_name, (SELECT count(*) FROM {table}) AS n_rows,
            count(*) AS n_keys, count(*) FILTER (copies > 1) AS n_repeated_keys,
            (SELECT count(*) FROM {table}) - count(*) AS n_surplus
        FROM (SELECT {key}, count(*) AS copies FROM {table} GROUP BY ALL)"""


def _join_key_audit_sql(
    join_name: str, left: str, left_key: str, right: str, right_key: str
) -> str:
    return f"""(
        WITH l AS (SELECT {left_key} AS k FROM {left}), r AS (SELECT {right_key} AS k FROM {right})
        SELECT '{join_name}' AS join_name, count(*) AS left_rows, count(*) - count(k) AS left_null,
            (SELECT count(*) FROM l ANTI JOIN r USING (k)) AS left_unmatched,
            count(DISTINCT k) AS left_keys, (SELECT count(DISTINCT k) FROM r) AS right_keys,
            (SELECT count(DISTINCT k) FROM l SEMI JOIN r USING (k)) AS shared_keys,
            (SELECT count(*) FROM l LEFT JOIN r USING (k)) AS joined_rows
        FROM l)"""


_NON_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, unnest({table.columns}) AS column_name,
            unnest(range(1, {len(table.columns) + 1}))::INT AS "position",
            unnest({[field.dataType.simpleString() for field in table.schema]}) AS data_type,
            count(*) AS n_rows,
            unnest([{", ".join(f"count({name})" for name in table.columns)}]) AS n_filled
        FROM {table.name}""" for table in STUDY_INPUTS
)

COLUMN_PROFILE = f"""
    SELECT *, n_rows - n_filled AS n_null, n_null / nullif(n_rows, 0) AS null_share,
        row_number() OVER (PARTITION BY table_name ORDER BY n_filled, "position")::INT AS null_rank
    FROM ({_NON_NULL_COUNTS})"""

COLUMN_VALUE_COUNTS = _value_counts_sql(
    "games", "platform genre rating eu_sales jp_sales user_score"
)

ORDER_CATEGORY_COUNTS = _value_counts_sql(
    "ticket_orders",
    "cinema_circuit age_limit currency_code device_type_canonical service_name",
)

DUPLICATE_AUDIT = " UNION ALL ".join(
    [
        _duplicate_counts_sql("games_rows", "games", "*"),
        _duplicate_counts_sql("company_rounds_rows", "company_rounds", "*"),
        _duplicate_counts_sql(
            "orders_without_id", "ticket_orders", "* EXCLUDE (order_id)"
        ),
        _duplicate_counts_sql("orders_same_booking", "ticket_orders", BOOKING_KEY),
        _duplicate_counts_sql("people_names", "people", "first_name, last_name"),
        _duplicate_counts_sql(
            "venues_name_address", "venues", "lower(name), lower(address)"
        ),
        _duplicate_counts_sql("readers_puid", "readers", "puid"),
    ]
)

JOIN_KEY_AUDIT = " UNION ALL ".join(
    [
        _join_key_audit_sql(
            "orders_events", "ticket_orders", "event_id", "ticket_events", "event_id"
        ),
        _join_key_audit_sql("venues_prices", "venues", "id", "venue_prices", "id"),
        _join_key_audit_sql(
            "people_education", "people", "id", "education", "person_id"
        ),
        _join_key_audit_sql(
            "deals_companies",
            "acquisitions",
            "acquired_company_id",
            "company_rounds",
            "company_id",
        ),
    ]
)

_INTEGER_TYPE = """CASE count(x) WHEN count(try_cast(x AS TINYINT)) THEN 'tinyint'
    WHEN count(try_cast(x AS SMALLINT)) THEN 'smallint'
    WHEN count(try_cast(x AS INTEGER)) THEN 'int' ELSE 'bigint' END"""
_FRACTION_TYPE = """CASE count(x)
    WHEN count(*) FILTER (abs(try_cast(x AS FLOAT)::DOUBLE - x) <= 0.0005) THEN 'float'
    ELSE 'double' END"""

NUMERIC_DOWNCAST = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(x) AS n_values, min(x)::DOUBLE AS minimum,
            max(x)::DOUBLE AS maximum, {type_expr} AS target_type
        FROM (SELECT {name} AS x FROM ticket_orders)"""
    for type_expr, columns in (
        (_INTEGER_TYPE, ("order_id", "event_id", "age_limit", "tickets_count")),
        (_FRACTION_TYPE, ("revenue", "total")),
    )
    for name in columns
)

ORDERS_HEAD_TAIL = " UNION ALL ".join(
    f"""SELECT '{edge}' AS edge,
            row_number() OVER (ORDER BY created_ts_msk {direction}, order_id {direction})::INT AS "position",
            order_id, user_id, created_dt_msk, created_ts_msk, event_id
        FROM ticket_orders QUALIFY "position" <= 5"""
    for edge, direction in (("head", "ASC"), ("tail", "DESC"))
)
