"""DuckDB reference SQL defining the expected results of the restaurant market queries."""

from metricloom.functions.sql import f_tail, summary_columns

_DEDUP_WINDOW = "PARTITION BY lower(name), lower(address) ORDER BY id"

VENUES_CLEAN = f"""
    SELECT id, lower(name) AS name, category, lower(address) AS address, district, hours, rating,
        chain, coalesce(seats, -1) AS seats, coalesce(price, '') AS price,
        coalesce(avg_bill, '') AS avg_bill, if(hours = 'ежедневно, круглосуточно', 1, 0) AS is_24_7
    FROM (FROM venues QUALIFY row_number() OVER ({_DEDUP_WINDOW}) = 1) LEFT JOIN venue_prices USING (id)"""

VENUE_DUPLICATE_ROWS = f"""
    SELECT id, name, address, first(id) OVER place AS kept_id, row_number() OVER place AS copy_no
    FROM venues WINDOW place AS ({_DEDUP_WINDOW}) QUALIFY copy_no > 1"""

VENUE_PRICE_TEXT_EXTRACT = """
    SELECT id, CASE WHEN avg_bill LIKE 'Средний счёт%' THEN amount END AS middle_avg_bill,
        CASE WHEN avg_bill LIKE 'Цена чашки капучино%' OR avg_bill LIKE 'Цена одной чашки капучино%'
            THEN amount END AS middle_coffee_cup
    FROM (SELECT *, regexp_extract_all(avg_bill, '[0-9]+')::DOUBLE[] AS numbers,
              CASE WHEN len(numbers) <= 2 THEN list_avg(numbers) END AS amount
          FROM venue_prices)"""

_VENUES_WITH_PRICES = (
    f"({VENUES_CLEAN}) LEFT JOIN ({VENUE_PRICE_TEXT_EXTRACT}) USING (id)"
)

VENUE_MARKET_STRUCTURE = f"""
    WITH clean AS ({VENUES_CLEAN}),
    mixes AS (
        SELECT category, district, chain::VARCHAR AS chain,
            if(district = 'Центральный административный округ', category, NULL) AS central_category
        FROM clean)
    SELECT report, item, count(*) AS n_venues,
        count(*) / sum(count(*)) OVER (PARTITION BY report) AS share
    FROM (UNPIVOT mixes ON COLUMNS(*) INTO NAME report VALUE item) GROUP BY report, item
    UNION ALL
    SELECT 'chain_by_category', category, count(chain), avg((chain = 1)::INT)
    FROM clean WHERE category NOTNULL GROUP BY category
    UNION ALL
    SELECT 'always_open_by_district', district, count(*), avg(is_24_7)
    FROM clean WHERE district NOTNULL GROUP BY district"""

VENUE_CHAIN_SHARE_PIVOT = f"""
    SELECT category, count(*) AS n_venues,
        count(*) FILTER (chain = 0) / n_venues AS independent_share,
        count(*) FILTER (chain = 1) / n_venues AS chain_share
    FROM ({VENUES_CLEAN}) WHERE category NOTNULL GROUP BY category"""

VENUE_ALWAYS_OPEN_PIVOT = f"""
    SELECT district, avg(1 - is_24_7) AS closing_share, avg(is_24_7) AS always_open_share
    FROM ({VENUES_CLEAN}) WHERE district NOTNULL GROUP BY district"""

VENUE_DISTRICT_BILLS = f"""
    WITH bills AS (SELECT district, middle_avg_bill AS bill FROM {_VENUES_WITH_PRICES} WHERE bill NOTNULL)
    SELECT district, count(*) AS n_values, avg(bill) AS mean,
        (SELECT avg(bill) FROM bills) AS overall_mean, avg(avg(bill)) OVER () AS mean_of_groups
    FROM bills WHERE district NOTNULL GROUP BY district"""

VENUE_MEASURE_SUMMARY = f"""
    WITH observed AS (
        SELECT unnest(['seats', 'rating', 'middle_avg_bill', 'middle_coffee_cup']) AS measure,
            unnest([nullif(seats, -1), rating, middle_avg_bill, middle_coffee_cup]) AS x
        FROM {_VENUES_WITH_PRICES}),
    summary AS (
        SELECT measure, count(*) AS n_rows, {summary_columns("x", 25, 50, 75)},
            p25 - 1.5 * (p75 - p25) AS low, p75 + 1.5 * (p75 - p25) AS high
        FROM observed GROUP BY measure)
    SELECT summary.* EXCLUDE (low, high),
        min(x) FILTER (x >= low) AS whisker_low, max(x) FILTER (x <= high) AS whisker_high,
        count(*) FILTER (x < low) AS n_below, count(*) FILTER (x > high) AS n_above
    FROM summary JOIN observed USING (measure) GROUP BY ALL"""

VENUE_BENCHMARKS = f"""
    WITH clean AS (FROM {_VENUES_WITH_PRICES})
    FROM (
        SELECT 'median_seats' AS benchmark, category AS item, count(*) AS n_values,
            median(seats) AS figure
        FROM clean WHERE seats < 300 AND seats <> -1 GROUP BY category
        UNION ALL
        SELECT 'mean_rating', category, count(rating), avg(rating) FROM clean GROUP BY category
        UNION ALL
        SELECT 'mean_bill', district, count(middle_avg_bill), avg(middle_avg_bill)
        FROM clean GROUP BY district)
    WHERE item NOTNULL AND n_values > 0"""

VENUE_SEATS_HISTOGRAM = f"""
    WITH known AS (
        SELECT seats, if(min(seats) OVER () = max(seats) OVER (), 0.5, 0) AS padding,
            min(seats) OVER () - padding AS low, max(seats) OVER () + padding AS high,
            least(69, floor(70 * (seats - low) / (high - low))) AS bin_no
        FROM ({VENUES_CLEAN}) WHERE seats <> -1),
    bins AS (
        SELECT unnest(range(70)) AS bin_no, low, high FROM (SELECT DISTINCT low, high FROM known))
    SELECT bins.bin_no::INT AS bin_no, low + bins.bin_no * (high - low) / 70 AS lower_edge,
        low + (bins.bin_no + 1) * (high - low) / 70 AS upper_edge, count(seats) AS n_venues
    FROM bins LEFT JOIN known USING (bin_no, low, high) GROUP BY ALL"""

VENUE_TOP_CHAINS = f"""
    WITH clean AS ({VENUES_CLEAN}),
    top AS (
        SELECT row_number() OVER (ORDER BY count(*) DESC, name)::INT AS "position", name,
            count(*) AS n_venues, avg(rating) AS mean_rating
        FROM clean WHERE name NOTNULL GROUP BY name QUALIFY "position" <= 15)
    SELECT "position", name, category, count(*) AS n_in_category, n_venues, mean_rating,
        (SELECT avg(mean_rating) FROM top) AS top_mean_rating
    FROM top JOIN clean USING (name) WHERE category NOTNULL GROUP BY ALL"""

RATING_VARIANCE_TESTS = f"""
    WITH distances AS (
        SELECT district, category,
            abs(rating - median(rating) OVER (PARTITION BY district, category)) AS d
        FROM venues WHERE district NOTNULL AND category NOTNULL AND rating NOTNULL),
    centred AS (
        SELECT *, avg(d) OVER (PARTITION BY district, category) AS group_mean,
            avg(d) OVER (PARTITION BY district) AS grand_mean
        FROM distances),
    tests AS (
        SELECT district, count(*) AS n_venues, count(DISTINCT category) AS n_groups,
            CASE WHEN n_groups > 1 AND sum(pow(d - group_mean, 2)) >= 1e-12
                THEN sum(pow(group_mean - grand_mean, 2)) / sum(pow(d - group_mean, 2))
                    * (n_venues - n_groups) / (n_groups - 1) END AS levene_w
        FROM centred GROUP BY district)
    SELECT *, CASE WHEN levene_w NOTNULL
            THEN {f_tail("levene_w", "n_groups - 1", "n_venues - n_groups")} END AS p_value,
        p_value < 0.05 AS reject
    FROM tests"""

# The study's conclusions, excluding the strongest association, which cannot be computed in SQL.
MARKET_CONCLUSIONS = f"""
    WITH clean AS ({VENUES_CLEAN}),
    commonest AS (
        SELECT part, item
        FROM (UNPIVOT clean ON category, district, name INTO NAME part VALUE item)
        GROUP BY part, item
        QUALIFY row_number() OVER (PARTITION BY part ORDER BY count(*) DESC, item) = 1)
    SELECT (SELECT count(*) FROM venues) AS n_raw, count(*) AS n_clean,
        (SELECT item FROM commonest WHERE part = 'category') AS top_category,
        (SELECT item FROM commonest WHERE part = 'district') AS top_district,
        (SELECT item FROM commonest WHERE part = 'name') AS top_name,
        avg((chain = 1)::INT) AS chain_share, avg(is_24_7) AS always_open_share,
        (SELECT item FROM ({VENUE_BENCHMARKS}) WHERE benchmark = 'mean_bill'
         ORDER BY figure DESC, item LIMIT 1) AS dearest_district
    FROM clean"""

# DuckDB computes edit distance on bytes, so first map each pair's characters to single-byte codes.
_FUZZY_MATCH_PAIRS = """(
    WITH entries AS (
        SELECT id, string_split(lower(name), '') AS name,
            string_split(lower(address), '') AS address,
            regexp_replace(address, '[^0-9]', '', 'g') AS digits
        FROM venues WHERE name NOTNULL AND address NOTNULL),
    pairs AS (
        SELECT a.id AS id_a, b.id AS id_b, [a.name, b.name, a.address, b.address] AS texts,
            list_distinct(flatten(texts)) AS letters
        FROM entries a JOIN entries b USING (digits)
        WHERE a.id != b.id
            AND abs(len(a.name) - len(b.name)) + abs(len(a.address) - len(b.address)) <= 2),
    recoded AS (
        SELECT id_a, id_b, list_transform(texts, lambda text: array_to_string(list_transform(
            text, lambda c: if(c = '', '', chr(list_position(letters, c)))), '')) AS t
        FROM pairs)
    SELECT id_a, id_b, (levenshtein(t[1], t[2]) + levenshtein(t[3], t[4]))::INT AS distance
    FROM recoded WHERE distance <= 2)"""

VENUE_MISSPELLING_GROUPS = f"""
    WITH RECURSIVE links AS MATERIALIZED {_FUZZY_MATCH_PAIRS},
    reach(id, id_a) AS (
        SELECT id, id FROM venues UNION SELECT id, id_b FROM reach JOIN links USING (id_a))
    SELECT id, min(id_a) AS group_id, count(*) AS group_size,
        (SELECT count(*) FROM links WHERE links.id_a = id) AS n_links
    FROM reach GROUP BY id"""

VENUE_MISSPELLING_PAIRS = f"""
    WITH links AS MATERIALIZED {_FUZZY_MATCH_PAIRS},
    copies AS (SELECT id_b FROM links WHERE distance = 0 AND id_a < id_b)
    FROM links WHERE id_a < id_b AND id_a NOT IN (FROM copies) AND id_b NOT IN (FROM copies)"""
