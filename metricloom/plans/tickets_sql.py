"""DuckDB reference SQL defining the expected results of the ticket queries."""

from metricloom.functions.sql import (
    normal_tail,
    percentile_columns,
    rank_sums,
    row_loss,
    summary_columns,
)

BOOKING_KEY = (
    "user_id, created_ts_msk, event_id, device_type_canonical, revenue, tickets_count"
)

REVENUE_RUB_EXPR = """
    CASE currency_code WHEN 'rub' THEN revenue
        WHEN 'kzt' THEN revenue * curs / nullif(nominal, 0) END"""

EVENT_AND_RATE_JOINS = """
    LEFT JOIN ticket_events USING (event_id)
    LEFT JOIN exchange_rates ON data = created_dt_msk AND cdx = 'kzt'"""

_KNOWN_CURRENCY_ORDERS = "(FROM ticket_orders WHERE currency_code IN ('rub', 'kzt'))"

_REVENUE_TRIMMED_ORDERS = f"""(
    FROM {_KNOWN_CURRENCY_ORDERS} QUALIFY revenue >= 0
        AND revenue < quantile_cont(revenue, 0.99::DOUBLE) OVER (PARTITION BY currency_code))"""

_TICKET_TRIMMED_ORDERS = f"""(
    FROM {_REVENUE_TRIMMED_ORDERS}
    QUALIFY tickets_count < quantile_cont(tickets_count, 0.99::DOUBLE) OVER ())"""

_DEDUPLICATED_ORDERS = f"""(
    FROM {_TICKET_TRIMMED_ORDERS} QUALIFY order_id = min(order_id) OVER (PARTITION BY {BOOKING_KEY}))"""

TICKET_ORDERS_CLEAN = f"""
    SELECT * EXCLUDE (data, nominal, curs, cdx), {REVENUE_RUB_EXPR} AS revenue_rub,
        revenue_rub / nullif(tickets_count, 0) AS one_ticket_revenue_rub,
        month(created_dt_msk)::INT AS "month",
        CASE WHEN "month" IN (3, 4, 5) THEN 'spring' WHEN "month" IN (6, 7, 8) THEN 'summer'
             WHEN "month" IN (9, 10, 11) THEN 'autumn' ELSE 'winter' END AS season
    FROM {_DEDUPLICATED_ORDERS} {EVENT_AND_RATE_JOINS}"""

_AUTUMN_ORDERS = f"(FROM ({TICKET_ORDERS_CLEAN}) WHERE season = 'autumn')"

TICKET_TRIM_BOUNDS = f"""
    SELECT currency_code, measure, count(*) AS n_values, quantile_cont(x, 0.99::DOUBLE) AS bound
    FROM (SELECT currency_code, 'revenue' AS measure, revenue AS x FROM {_KNOWN_CURRENCY_ORDERS}
          UNION ALL SELECT NULL, 'tickets_count', tickets_count FROM {_REVENUE_TRIMMED_ORDERS})
    WHERE x IS NOT NULL GROUP BY currency_code, measure"""

TICKET_CLEANING_ROW_LOSS = row_loss(
    {
        "raw": "ticket_orders",
        "revenue": _REVENUE_TRIMMED_ORDERS,
        "tickets": _TICKET_TRIMMED_ORDERS,
        "copies": f"(SELECT DISTINCT * EXCLUDE (order_id) FROM {_TICKET_TRIMMED_ORDERS})",
        "rebookings": _DEDUPLICATED_ORDERS,
    }
)

TICKET_SEASONAL_DEMAND = f"""
    SELECT season, dimension, level, count(*) AS n_orders, count(*) / in_season AS share
    FROM (
        UNPIVOT (
            SELECT season, count(*) OVER (PARTITION BY season) AS in_season,
                "month"::VARCHAR AS "month", event_type_main, device_type_canonical,
                age_limit::VARCHAR AS age_limit
            FROM ({TICKET_ORDERS_CLEAN}))
        ON COLUMNS(* EXCLUDE (season, in_season)) INTO NAME dimension VALUE level)
    GROUP BY season, dimension, level, in_season"""

TICKET_PRICE_SEASON_CHANGE = f"""
    SELECT event_type_main,
        avg(one_ticket_revenue_rub) FILTER (season = 'summer') AS summer_mean,
        avg(one_ticket_revenue_rub) FILTER (season = 'autumn') AS autumn_mean,
        100 * (autumn_mean - summer_mean) / nullif(summer_mean, 0) AS change_pct
    FROM ({TICKET_ORDERS_CLEAN}) WHERE event_type_main IS NOT NULL GROUP BY event_type_main"""

TICKET_AUTUMN_ACTIVITY = f"""
    SELECT grain, period, count(*) AS n_orders, count(DISTINCT user_id) AS n_users,
        n_orders / n_users AS orders_per_user, avg(one_ticket_revenue_rub) AS mean_ticket_revenue
    FROM (
        SELECT *, unnest(['day', 'day_type']) AS grain, unnest([
            created_dt_msk::VARCHAR, if(isodow(created_dt_msk) > 5, 'weekend', 'weekday')
        ]) AS period FROM {_AUTUMN_ORDERS})
    GROUP BY grain, period"""

TICKET_CONTRIBUTION_SHARES = f"""
    WITH members AS (
        SELECT dimension, member, count(DISTINCT event_id) AS n_events, count(*) AS n_orders,
            coalesce(sum(revenue_rub), 0) AS revenue_rub
        FROM (SELECT *, unnest(['region', 'partner']) AS dimension,
                  unnest([region_name, service_name]) AS member FROM {_AUTUMN_ORDERS})
        WHERE member IS NOT NULL GROUP BY dimension, member)
    SELECT *, n_events / sum(n_events) OVER peers AS event_share,
        n_orders / sum(n_orders) OVER peers AS order_share,
        revenue_rub / nullif(sum(revenue_rub) OVER peers, 0) AS revenue_share
    FROM members WINDOW peers AS (PARTITION BY dimension)"""

TICKET_LEADERBOARDS = f"""
    SELECT dimension, metric, row_number() OVER (
            PARTITION BY dimension, metric ORDER BY metric_value DESC, member)::INT AS "position",
        member, metric_value
    FROM (UNPIVOT ({TICKET_CONTRIBUTION_SHARES})
          ON n_events, n_orders, revenue_rub INTO NAME metric VALUE metric_value)
    QUALIFY "position" <= 5"""

DAYS_SINCE_PREVIOUS_ORDER = """
    SELECT order_id, user_id, lag(order_id) OVER timeline AS previous_order_id,
        (created_dt_msk - lag(created_dt_msk) OVER timeline)::INT AS days_since_prev
    FROM ticket_orders
    WINDOW timeline AS (PARTITION BY user_id ORDER BY created_ts_msk, order_id)"""

TICKET_DEVICE_HYPOTHESES = f"""
    WITH visits AS (
        SELECT order_id, user_id, device_type_canonical = 'mobile' AS is_a FROM {_AUTUMN_ORDERS}
        WHERE device_type_canonical IN ('mobile', 'desktop')),
    observations AS (
        SELECT 'orders_per_user' AS test, is_a, count(*) AS x FROM visits GROUP BY is_a, user_id
        UNION ALL
        SELECT 'days_since_prev', is_a, days_since_prev
        FROM visits JOIN ({DAYS_SINCE_PREVIOUS_ORDER}) USING (order_id)),
    centres AS (
        SELECT test, avg(x) FILTER (is_a) AS mean_mobile, avg(x) FILTER (NOT is_a) AS mean_desktop,
            median(x) FILTER (is_a) AS median_mobile, median(x) FILTER (NOT is_a) AS median_desktop
        FROM observations GROUP BY test),
    scores AS (
        SELECT test AS hypothesis, coalesce(n_a, 0) AS n_mobile, coalesce(n_b, 0) AS n_desktop,
            mean_mobile, mean_desktop, median_mobile, median_desktop,
            coalesce(u, 0) AS u, (d - 0.5) / s AS z
        FROM (VALUES ('orders_per_user'), ('days_since_prev')) hypotheses(test)
        LEFT JOIN centres USING (test) LEFT JOIN {rank_sums("observations")} USING (test))
    SELECT *, {normal_tail("z")} AS p_value, p_value < 0.05 AS reject FROM scores"""

TICKET_DEMAND_STUDY = f"""
    WITH clean AS ({TICKET_ORDERS_CLEAN}),
    winners AS (FROM ({TICKET_LEADERBOARDS}) WHERE "position" = 1),
    tests AS ({TICKET_DEVICE_HYPOTHESES})
    SELECT (SELECT count(*) FROM ticket_orders) AS n_raw, count(*) AS n_clean,
        coalesce(sum(clean.revenue_rub), 0) AS revenue_rub,
        count(*) - count(clean.revenue_rub) AS n_unconverted,
        (SELECT "month" FROM clean GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS peak_month,
        count(*) FILTER (season = 'summer') AS summer_orders,
        count(*) FILTER (season = 'autumn') AS autumn_orders,
        (SELECT member FROM winners WHERE dimension = 'region' AND metric = 'n_orders')
            AS top_region,
        (SELECT member FROM winners WHERE dimension = 'partner' AND metric = 'revenue_rub')
            AS top_partner,
        (SELECT p_value FROM tests WHERE hypothesis = 'orders_per_user') AS p_orders_per_user,
        (SELECT p_value FROM tests WHERE hypothesis = 'days_since_prev') AS p_days_since_prev
    FROM clean"""

TICKET_DEVICE_ORDER_COUNTS = f"""
    SELECT device_type_canonical, 'n_orders' AS measure, {summary_columns("x", 25, 50, 75)}
    FROM (SELECT device_type_canonical, count(*)::DOUBLE AS x FROM {_AUTUMN_ORDERS} GROUP BY 1, user_id)
    WHERE device_type_canonical IN ('mobile', 'desktop') GROUP BY device_type_canonical"""


def _unpivot_measures_sql(orders: str) -> str:
    return f"""(
        SELECT currency_code, unnest(['revenue', 'total', 'tickets_count']) AS measure,
            unnest([revenue, total, tickets_count]) AS x
        FROM {orders} WHERE currency_code IS NOT NULL)"""


def _build_box_stats_sql(orders: str) -> str:
    return f"""
        WITH observed AS (FROM {_unpivot_measures_sql(orders)} WHERE measure <> 'total' AND x IS NOT NULL),
        boxes AS (
            SELECT currency_code, measure, {percentile_columns("x", 25, 50, 75)},
                p25 - 1.5 * (p75 - p25) - 1e-6 AS low, p75 + 1.5 * (p75 - p25) + 1e-6 AS high
            FROM observed GROUP BY currency_code, measure)
        SELECT currency_code, measure, count(*) AS n_values, p25, p50, p75,
            min(x) FILTER (x >= low) AS whisker_low, max(x) FILTER (x <= high) AS whisker_high,
            count(*) FILTER (x < low) AS n_below, count(*) FILTER (x > high) AS n_above
        FROM observed JOIN boxes USING (currency_code, measure) GROUP BY ALL"""


ORDER_SUMMARY_STATISTICS = f"""
    SELECT currency_code, measure, {summary_columns("x", 25, 50, 75, 95, 99)}
    FROM {_unpivot_measures_sql("ticket_orders")} GROUP BY currency_code, measure"""

ORDER_BOX_STATS = _build_box_stats_sql("ticket_orders")

TICKET_TRIMMED_BOX_STATS = _build_box_stats_sql(_TICKET_TRIMMED_ORDERS)

RATES_WITHIN_ORDER_SPAN = """
    SELECT *, curs / nullif(nominal, 0) AS unit_rate FROM exchange_rates
    WHERE data >= (SELECT min(created_dt_msk) FROM ticket_orders)
        AND data <= (SELECT max(created_dt_msk) FROM ticket_orders)"""

BUYER_DEVICE_PIVOT = """
    SELECT user_id,
        nullif(count(DISTINCT order_id) FILTER (device_type_canonical = 'mobile'), 0) AS mobile,
        nullif(count(DISTINCT order_id) FILTER (device_type_canonical = 'desktop'), 0) AS desktop
    FROM ticket_orders WHERE device_type_canonical IN ('mobile', 'desktop') GROUP BY user_id"""

BUYER_THREE_WAY_OVERLAP = """
    WITH buyers AS (
        SELECT list(DISTINCT CASE event_type_main WHEN 'концерты' THEN 'concert'
            WHEN 'театр' THEN 'theatre' WHEN 'спорт' THEN 'sport' END) AS audiences
        FROM ticket_orders JOIN ticket_events USING (event_id) GROUP BY user_id),
    sizes AS (
        SELECT set_name,
            (SELECT count(*) FROM buyers WHERE list_has_all(audiences, split(set_name, '&')))
                AS n_buyers
        FROM unnest(['concert', 'theatre', 'sport', 'concert&theatre', 'concert&sport',
                     'theatre&sport', 'concert&theatre&sport']) names(set_name))
    SELECT *, n_buyers / (SELECT nullif(n_buyers, 0) FROM sizes WHERE set_name = 'concert')
        AS share_of_base
    FROM sizes"""

PARTNER_RANK_TESTS = f"""
    WITH observations AS (
        SELECT service_name AS test, device_type_canonical = 'mobile' AS is_a, revenue AS x
        FROM ticket_orders WHERE currency_code = 'rub' AND service_name IS NOT NULL
            AND device_type_canonical IN ('mobile', 'desktop')),
    tails AS (
        SELECT test AS service_name, n_a AS n_mobile, n_b AS n_desktop, u,
            {normal_tail("(d - 0.5) / s")} AS p_greater, {normal_tail("(-d - 0.5) / s")} AS p_less
        FROM {rank_sums("observations")})
    SELECT *, CASE WHEN p_less IS NOT NULL THEN least(1, 2 * p_greater, 2 * p_less) END
        AS p_two_sided, p_two_sided < 0.05 AS reject
    FROM tails"""

ORDERS_AS_OF_RATE = """
    SELECT order_id, created_dt_msk, currency_code, revenue, data AS rate_date,
        (created_dt_msk - data)::INT AS rate_age_days, curs / nullif(nominal, 0) AS unit_rate,
        if(currency_code = 'rub', revenue, revenue * unit_rate) AS revenue_rub
    FROM ticket_orders ASOF LEFT JOIN (FROM exchange_rates WHERE cdx != 'rub')
        ON cdx = currency_code AND created_dt_msk >= data"""

ORDER_HEAVY_HITTERS = """
    SELECT dimension, member, count(*) AS n_orders, n_orders / n_all AS share
    FROM (SELECT unnest(['buyer', 'buyer_event']) AS dimension,
              unnest([user_id, user_id || ':' || event_id]) AS member,
              (SELECT count(*) FROM ticket_orders) AS n_all
          FROM ticket_orders)
    GROUP BY dimension, member, n_all HAVING 1000 * n_orders > n_all"""

ORDERS_WITHOUT_COPIES = """
    SELECT min(order_id) AS order_id, * EXCLUDE (order_id), count(*) AS n_copies
    FROM ticket_orders GROUP BY ALL"""

PARTNER_ROLLING_BUYERS = """
    SELECT service_name, today AS created_dt_msk,
        count(DISTINCT user_id) FILTER (today - o.created_dt_msk < 7) AS buyers_7d,
        count(DISTINCT user_id) FILTER (today - o.created_dt_msk < 30) AS buyers_30d,
        count(DISTINCT user_id) FILTER (today - o.created_dt_msk < 90) AS buyers_90d
    FROM (SELECT service_name, unnest(generate_series(min(created_dt_msk),
              (SELECT max(created_dt_msk) FROM ticket_orders WHERE service_name NOTNULL),
              INTERVAL 1 DAY))::DATE AS today
          FROM ticket_orders GROUP BY service_name)
    JOIN ticket_orders o USING (service_name)
    WHERE o.created_dt_msk <= today GROUP BY service_name, today"""

ORDER_VELOCITY = """
    SELECT order_id, user_id, created_ts_msk, tickets_count, count(*) OVER recent AS recent_orders,
        sum(tickets_count) OVER recent::BIGINT AS recent_tickets,
        max(tickets_count) OVER recent AS largest_recent_order
    FROM ticket_orders
    WINDOW recent AS (PARTITION BY user_id ORDER BY epoch_us(created_ts_msk)
                      RANGE BETWEEN 86400000000 - 1 PRECEDING AND CURRENT ROW)"""
