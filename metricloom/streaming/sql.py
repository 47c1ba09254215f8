"""DuckDB reference queries for the incremental tables after all input has been processed."""

from metricloom.plans.experiment_sql import ENROLLED_SESSIONS, RATE_COLUMNS
from metricloom.plans.journeys_sql import EVENT_SESSIONS
from metricloom.plans.tickets_sql import (
    BOOKING_KEY,
    EVENT_AND_RATE_JOINS,
    REVENUE_RUB_EXPR,
)

STREAM_DAILY_ENGAGEMENT = """
    SELECT session_date, count(DISTINCT user_id) AS n_users,
        count(DISTINCT user_id) FILTER (registration_flag = 1) AS n_registered,
        count(DISTINCT session_id) AS n_sessions,
        count(DISTINCT session_id) FILTER (page_counter >= 4) AS n_good,
        n_good / n_sessions AS good_rate
    FROM app_sessions GROUP BY session_date"""

STREAM_EXPERIMENT_MONITOR = f"""
    SELECT until AS session_date, n_a, n_b, rate_a, rate_b, lift, z FROM (
        SELECT until, {RATE_COLUMNS}
        FROM (SELECT DISTINCT session_date AS until FROM {ENROLLED_SESSIONS})
        JOIN {ENROLLED_SESSIONS} ON session_date <= until GROUP BY until)"""

STREAM_ARM_OVERLAP_ALERTS = f"""
    SELECT user_id, min(session_start_ts) FILTER (test_group = 'A') AS first_a_ts,
        min(session_start_ts) FILTER (test_group = 'B') AS first_b_ts,
        greatest(first_a_ts, first_b_ts) AS crossed_ts
    FROM {ENROLLED_SESSIONS} GROUP BY user_id HAVING count(DISTINCT test_group) = 2"""

STREAM_ORDER_DEDUP = f"""
    SELECT order_id, {BOOKING_KEY}, service_name, count(*) OVER booking AS n_copies
    FROM ticket_orders WINDOW booking AS (PARTITION BY {BOOKING_KEY})
    QUALIFY order_id = min(order_id) OVER booking"""

STREAM_REGION_REVENUE = f"""
    SELECT created_dt_msk, region AS region_name, count(*) AS n_orders,
        count(*) - count(roubles) AS n_unconverted, coalesce(sum(roubles), 0) AS revenue_rub
    FROM (SELECT created_dt_msk, coalesce(region_name, 'unknown') AS region, {REVENUE_RUB_EXPR} AS roubles
          FROM ticket_orders {EVENT_AND_RATE_JOINS})
    GROUP BY created_dt_msk, region"""

MERGED_SESSIONS = """
    FROM app_sessions QUALIFY row_number() OVER (
        PARTITION BY session_id
        ORDER BY page_counter DESC NULLS LAST, user_id, session_date, session_start_ts,
            install_date, registration_flag, region, device, test_group) = 1"""

DAILY_ORDER_KPIS = """
    SELECT created_dt_msk, count(*) AS n_orders, count(DISTINCT user_id) AS n_users,
        n_orders / n_users AS orders_per_user, coalesce(sum(tickets_count), 0)::BIGINT AS n_tickets
    FROM ticket_orders GROUP BY created_dt_msk"""

HOURLY_ORDER_TOTALS = """
    SELECT date_trunc('hour', created_ts_msk) AS hour_start,
        coalesce(currency_code, 'unknown') AS currency_code, count(*) AS n_orders,
        coalesce(sum(tickets_count), 0)::BIGINT AS n_tickets, coalesce(sum(revenue), 0) AS revenue
    FROM ticket_orders GROUP BY 1, 2"""

STREAM_EVENT_SESSIONS = EVENT_SESSIONS
