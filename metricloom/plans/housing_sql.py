"""DuckDB reference SQL for the property market queries."""

_CLEAN_LISTINGS = """(
    SELECT *, closed_on - opened_on AS n_days,
        CASE WHEN closed_on ISNULL THEN 'open' WHEN n_days <= 30 THEN 'month'
             WHEN n_days <= 90 THEN 'quarter' WHEN n_days <= 180 THEN 'half_year'
             ELSE 'longer' END AS band,
        if(price > 0 AND area > 0, price / area, NULL) AS price_m2
    FROM listings WHERE opened_on <= coalesce(closed_on, opened_on))"""


def _mode_sql(expr: str) -> str:
    return f"""(
        SELECT {expr} AS v FROM dated d WHERE d.zone = z.zone AND v NOTNULL
        GROUP BY v ORDER BY count(*) DESC, v LIMIT 1)"""


PROPERTY_MARKET_STUDY = f"""
    WITH dated AS {_CLEAN_LISTINGS}
    SELECT zone, count(*) AS n_listings, count(closed_on) AS n_sold,
        median(n_days)::DOUBLE AS median_days, {_mode_sql("nullif(band, 'open')")} AS top_band,
        avg(price_m2) FILTER (band = 'month') AS quick_price_m2,
        avg(price_m2) FILTER (band = 'longer') AS slow_price_m2,
        {_mode_sql("month(opened_on)")}::INT AS peak_open_month,
        {_mode_sql("month(closed_on)")}::INT AS peak_sale_month,
        (SELECT locality FROM dated d WHERE d.zone = z.zone AND locality NOTNULL GROUP BY locality
         ORDER BY count(closed_on) / count(*) DESC, count(*) DESC, locality LIMIT 1) AS top_locality
    FROM dated z WHERE zone NOTNULL GROUP BY zone"""

SOLD_PROPERTY_PROFILE = f"""
    SELECT locality, kind AS property_type, n_rooms AS rooms, count(*) AS n_listings,
        count(closed_on) AS n_sold, n_sold / n_listings AS sold_share,
        n_sold / nullif(sum(n_sold) OVER (PARTITION BY locality), 0) AS share_of_sales,
        rank() OVER (PARTITION BY locality ORDER BY n_sold DESC)::INT AS sales_rank,
        avg(n_days) AS mean_days, median(price) FILTER (sold AND price > 0) AS median_price,
        avg(area) FILTER (sold AND area > 0) AS mean_area,
        avg(price_m2) FILTER (sold) AS mean_price_m2
    FROM (SELECT *, coalesce(property_type, 'unknown') AS kind, coalesce(rooms, -1) AS n_rooms,
              closed_on NOTNULL AS sold
          FROM {_CLEAN_LISTINGS} WHERE locality NOTNULL)
    GROUP BY locality, kind, n_rooms"""

PROPERTY_DURATION_SEGMENTS = f"""
    SELECT zone, band, count(*) AS n_listings, avg(price) FILTER (price > 0) AS mean_price,
        avg(price_m2) AS mean_price_m2, avg(area) FILTER (area > 0) AS mean_area,
        avg(rooms) AS mean_rooms, count(*) / sum(count(*)) OVER (PARTITION BY zone) AS share
    FROM {_CLEAN_LISTINGS} WHERE zone NOTNULL GROUP BY zone, band"""

PROPERTY_SEASONS = " UNION ALL ".join(
    f"""SELECT zone, '{event}' AS event, month({event}_on)::INT AS "month", count(*) AS n_listings,
            avg(price_m2) AS mean_price_m2, avg(area) FILTER (area > 0) AS mean_area
        FROM {_CLEAN_LISTINGS} WHERE zone NOTNULL AND {event}_on NOTNULL GROUP BY ALL"""
    for event in ("opened", "closed")
)

LISTING_OPEN_COMPETITION = f"""
    SELECT own.listing_id, own.locality, own.opened_on, count(rival.listing_id) AS n_rivals,
        count(*) FILTER (rival.price > 0) AS n_priced,
        avg(rival.price) FILTER (rival.price > 0) AS mean_rival_price,
        if(own.price > 0, own.price / mean_rival_price, NULL) AS price_ratio
    FROM {_CLEAN_LISTINGS} own LEFT JOIN {_CLEAN_LISTINGS} rival
        ON rival.locality = own.locality AND rival.listing_id != own.listing_id
        AND own.opened_on BETWEEN rival.opened_on AND coalesce(rival.closed_on, own.opened_on)
    WHERE own.locality NOTNULL GROUP BY own.listing_id, own.locality, own.opened_on, own.price"""

LISTING_TIME_TO_SALE = f"""
    WITH watched AS (
        SELECT zone, coalesce(rooms, -1) AS rooms, closed_on NOTNULL AS sold,
            coalesce(closed_on, max(coalesce(closed_on, opened_on)) OVER ()) - opened_on AS lasted
        FROM {_CLEAN_LISTINGS} WHERE zone NOTNULL),
    curves AS (
        SELECT zone, rooms, "days", count(*) AS n_at_risk,
            count(*) FILTER (sold AND lasted = "days") AS n_sold,
            product(1 - n_sold / n_at_risk) OVER (PARTITION BY zone, rooms ORDER BY "days")
                AS unsold_share
        FROM (SELECT DISTINCT zone, rooms, lasted::INT AS "days" FROM watched WHERE sold)
        JOIN watched USING (zone, rooms) WHERE lasted >= "days" GROUP BY zone, rooms, "days")
    SELECT *, min("days") FILTER (unsold_share <= 0.5 + 1e-9) OVER (PARTITION BY zone, rooms)
        AS median_days
    FROM curves"""

LISTING_SUPPLY_SPELLS = """
    WITH offers AS (
        SELECT *, coalesce(closed_on, 'infinity'::DATE) AS until FROM listings
        WHERE locality NOTNULL AND rooms NOTNULL AND opened_on <= until),
    marked AS (
        SELECT *, coalesce(opened_on - 1 > max(until) OVER (
            PARTITION BY locality, rooms ORDER BY opened_on, listing_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
        FROM offers),
    numbered AS (
        SELECT *, sum(opens) OVER (PARTITION BY locality, rooms ORDER BY opened_on)::BIGINT
            AS spell_no
        FROM marked)
    SELECT locality, rooms, spell_no, min(opened_on) AS first_day,
        nullif(max(until), 'infinity'::DATE) AS last_day, count(*) AS n_listings,
        min(price) FILTER (price > 0) AS lowest_price
    FROM numbered GROUP BY ALL"""
