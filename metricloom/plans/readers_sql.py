"""DuckDB reference SQL for the reading queries."""

from metricloom.functions.sql import normal_tail, rank_sums, summary_columns

DISTINCT_READERS = "FROM readers QUALIFY row_no = min(row_no) OVER (PARTITION BY puid)"

_CITIES = "['Москва', 'Санкт-Петербург']"
_CITY_SAMPLES = (
    f"(SELECT city, hours AS x FROM ({DISTINCT_READERS}) WHERE city IN {_CITIES})"
)

READER_CITY_STUDY = f"""
    WITH summaries AS (
        SELECT cities.city, count(compared.city) AS n_readers, {summary_columns("x", 25, 50, 75)}
        FROM unnest({_CITIES}) cities(city)
        LEFT JOIN {_CITY_SAMPLES} compared ON compared.city = cities.city GROUP BY cities.city),
    observations AS (
        SELECT test, city = test AS is_a, x
        FROM (SELECT *, unnest({_CITIES}) AS test FROM {_CITY_SAMPLES})),
    scores AS (
        SELECT summaries.*, coalesce(u, 0) AS u, (d - 0.5) / s AS z
        FROM summaries LEFT JOIN {rank_sums("observations")} ON test = city)
    SELECT *, {normal_tail("z")} AS p_value, p_value < 0.05 AS reject FROM scores"""

READER_HOURS_DENSITY = f"""
    WITH spans AS (
        SELECT city, stddev_samp(x) * pow(count(x), -0.2) AS bandwidth,
            greatest(0, min(x) - 3 * bandwidth) AS low, least(50, max(x) + 3 * bandwidth) AS high
        FROM {_CITY_SAMPLES} GROUP BY city HAVING count(DISTINCT x) > 1),
    grid AS (
        SELECT city, point_no::INT AS point_no, low + point_no * (high - low) / 199 AS hours,
            bandwidth
        FROM (SELECT *, unnest(range(200)) AS point_no FROM spans WHERE low < high))
    SELECT grid.*,
        avg(exp(-pow((hours - x) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density
    FROM grid JOIN {_CITY_SAMPLES} USING (city) GROUP BY ALL"""
