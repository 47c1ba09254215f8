"""DuckDB reference SQL for the commerce queries."""

from metricloom.functions.sql import nan_to_null
from metricloom.plans.tickets_sql import BOOKING_KEY

PURCHASE_PROFILE = """
    SELECT segment, count(*) AS n_purchases, count(*) - count(amount) AS n_anomalous,
        n_anomalous / n_purchases AS anomalous_share, avg(amount) AS mean_amount,
        median(amount) AS median_amount, stddev_samp(amount) AS std_amount,
        count(DISTINCT user_id) FILTER (total > 0) AS n_buyers,
        count(amount) / nullif(n_buyers, 0) AS purchases_per_buyer
    FROM (SELECT *, if(total > 0, total, NULL) AS amount,
              unnest(['all', 'device=' || device_type_canonical]) AS segment
          FROM ticket_orders WHERE currency_code = 'rub')
    WHERE segment NOTNULL GROUP BY segment"""

ITEM_POPULARITY = """
    WITH purchases AS (FROM ticket_orders WHERE total > 0)
    SELECT event_id, count(*) AS n_purchases, count(*) / sum(count(*)) OVER () AS purchase_share,
        count(DISTINCT user_id) AS n_buyers,
        n_buyers / (SELECT count(DISTINCT user_id) FROM purchases) AS buyer_share,
        row_number() OVER (ORDER BY count(*) DESC, event_id) AS "position"
    FROM purchases GROUP BY event_id"""

SALES_DYNAMICS = f"""
    SELECT grain, date_trunc(grain, o_orderdate)::DATE AS period_start, count(*) AS n_orders,
        count(DISTINCT o_custkey) AS n_customers,
        n_orders / nullif(n_customers, 0) AS orders_per_customer,
        coalesce(sum(price), 0) AS revenue, avg(price) AS mean_order
    FROM (SELECT *, {nan_to_null("o_totalprice")} AS price,
              unnest(['day', 'week', 'month']) AS grain
          FROM orders WHERE o_orderdate NOTNULL)
    GROUP BY grain, period_start"""

CUSTOMER_RETENTION_COHORTS = """
    WITH cohorts AS (
        SELECT user_id, date_trunc('month', min(created_dt_msk))::DATE AS cohort_month,
            count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM ticket_orders GROUP BY user_id)
    SELECT cohort_month, date_diff('month', cohort_month, created_dt_msk)::INT AS months_since,
        cohort_size, count(DISTINCT user_id) AS n_active, n_active / cohort_size AS retention
    FROM ticket_orders JOIN cohorts USING (user_id)
    GROUP BY cohort_month, months_since, cohort_size"""

_ORDER_KPIS = """
    count(*) AS n_orders, count(DISTINCT user_id) AS n_users,
    n_orders / n_users AS orders_per_user"""

_PANELS = {
    "daily_activity": f"""
        SELECT city, created_dt_msk AS period, NULL::VARCHAR AS item, {_ORDER_KPIS}
        FROM placed GROUP BY city, period""",
    "monthly_base": """
        SELECT city, in_month AS period, NULL::VARCHAR AS item,
            count(DISTINCT user_id) AS n_customers,
            count(DISTINCT user_id) FILTER (in_month = cohort) AS n_new,
            count(DISTINCT user_id) FILTER (stayed) AS n_retained,
            n_customers - n_new - n_retained AS n_won_back,
            count(*) / n_customers AS orders_per_customer,
            count(DISTINCT (user_id, created_dt_msk)) / n_customers AS active_days_per_customer,
            avg(paid) AS mean_check,
            sum(kept) / count(DISTINCT user_id) FILTER (kept NOTNULL) AS revenue_per_customer,
            n_customers - count(DISTINCT user_id) FILTER (kept NOTNULL) AS n_without_revenue
        FROM placed LEFT JOIN (
            SELECT DISTINCT city, user_id, (in_month + INTERVAL 1 MONTH)::DATE AS in_month,
                true AS stayed
            FROM placed) USING (city, user_id, in_month)
        GROUP BY city, period""",
    "retention": """
        SELECT *, n_active / cohort_size AS retention FROM (
            SELECT city, cohort AS period, date_diff('month', cohort, in_month)::VARCHAR AS item,
                count(DISTINCT user_id) AS n_active
            FROM placed GROUP BY ALL)
        JOIN (SELECT city, cohort AS period, count(DISTINCT user_id) AS cohort_size
              FROM placed GROUP BY ALL) USING (city, period)""",
    "segments": """
        SELECT city, NULL::DATE AS period,
            CASE WHEN n = 1 THEN 'one_time' WHEN n < 5 THEN 'occasional' ELSE 'regular' END || '/'
            || CASE WHEN idle <= 30 THEN 'active' WHEN idle <= 90 THEN 'cooling' ELSE 'lapsed' END
                AS item,
            count(*) AS n_customers, avg(worth) AS lifetime_value,
            count(*) - count(worth) AS n_without_revenue,
            count(*) / sum(count(*)) OVER (PARTITION BY city) AS customer_share
        FROM (SELECT city, count(*) AS n, sum(kept) AS worth,
                  max(max(created_dt_msk)) OVER () - max(created_dt_msk) AS idle
              FROM placed GROUP BY city, user_id)
        GROUP BY city, item""",
    "devices": f"""
        SELECT city, NULL::DATE AS period, device_type_canonical AS item, {_ORDER_KPIS},
            count(*) / sum(count(*)) OVER (PARTITION BY city) AS order_share
        FROM placed WHERE item NOTNULL GROUP BY city, item""",
    "top_venues": """
        SELECT city, NULL::DATE AS period, item, takings::DOUBLE AS revenue, n_orders,
            row_number() OVER (PARTITION BY city ORDER BY takings DESC, item) AS "position"
        FROM (SELECT city, venue_name AS item, sum(kept::DECIMAL(24, 4)) AS takings,
                  count(*) AS n_orders
              FROM placed WHERE item NOTNULL GROUP BY city, item)
        QUALIFY "position" <= 3""",
}

CUSTOMER_BASE_DASHBOARD = f"""
    WITH placed AS (
        SELECT *, coalesce(city_name, 'unknown') AS city,
            date_trunc('month', created_dt_msk)::DATE AS in_month,
            min(in_month) OVER (PARTITION BY city, user_id) AS cohort,
            if(currency_code = 'rub', total, NULL) AS paid,
            if(currency_code = 'rub', revenue, NULL) AS kept
        FROM (FROM ticket_orders QUALIFY order_id = min(order_id) OVER (PARTITION BY {BOOKING_KEY}))
        LEFT JOIN ticket_events USING (event_id))
    """ + " UNION ALL ".join(
    f"""SELECT '{name}' AS panel, city, period, item, metric, "value"::DOUBLE AS "value"
        FROM ({panel}) UNPIVOT INCLUDE NULLS (
            "value" FOR metric IN (COLUMNS(* EXCLUDE (city, period, item))))"""
    for name, panel in _PANELS.items()
)
