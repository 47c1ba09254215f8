"""DuckDB reference SQL for the shop sales dashboard."""

from metricloom.functions.sql import nan_to_null


def _lagged_revenue_ratio_sql(n_months: int) -> str:
    return f"""revenue / (
        SELECT nullif(revenue, 0) FROM cells e
        WHERE (e.breakdown, e.region, e.category) = (c.breakdown, c.region, c.category)
            AND e.month_start = c.month_start - INTERVAL {n_months} MONTHS)"""


SHOP_SALES_DASHBOARD = f"""
    WITH sales AS (
        SELECT coalesce(r_name, 'unknown') AS place, coalesce(p_type, 'unknown') AS kind,
            date_trunc('month', o_orderdate)::DATE AS month_start, o_orderkey, o_custkey,
            {nan_to_null("l_extendedprice")} * (1 - {nan_to_null("l_discount")}) AS amount,
            month_start = min(month_start) OVER (PARTITION BY o_custkey) AS is_new
        FROM lineitem JOIN orders ON o_orderkey = l_orderkey
        LEFT JOIN part ON p_partkey = l_partkey LEFT JOIN customer ON c_custkey = o_custkey
        LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN region ON r_regionkey = n_regionkey
        WHERE o_orderdate NOTNULL),
    cells AS (
        SELECT ['region_category', 'region', 'category', 'total'][grouping(place, kind) + 1]
                AS breakdown,
            coalesce(place, 'all') AS region, coalesce(kind, 'all') AS category, month_start,
            coalesce(sum(amount), 0) AS revenue, count(DISTINCT o_orderkey) AS n_orders,
            count(DISTINCT o_custkey) AS n_customers,
            count(DISTINCT o_custkey) FILTER (is_new) AS n_new_customers
        FROM sales GROUP BY month_start, CUBE (place, kind))
    SELECT *, {_lagged_revenue_ratio_sql(1)} AS month_ratio, {_lagged_revenue_ratio_sql(12)} AS year_ratio
    FROM cells c"""
