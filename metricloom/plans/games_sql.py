"""DuckDB reference SQL for the game catalogue queries."""

from metricloom.functions.sql import row_loss, strict_number

_DATED_GAMES = f"""(
    SELECT * REPLACE (
        trunc(year_of_release)::INT AS year_of_release, {strict_number("eu_sales")} AS eu_sales,
        {strict_number("jp_sales")} AS jp_sales, {strict_number("user_score")} AS user_score)
    FROM games WHERE year_of_release NOTNULL)"""

GAMES_CLEAN = f"""
    SELECT DISTINCT * REPLACE (lower(name) AS name, lower(genre) AS genre, upper(rating) AS rating)
    FROM (
        SELECT * REPLACE (
            coalesce(eu_sales, if(platform NOTNULL, avg(eu_sales) OVER alike, NULL)) AS eu_sales,
            coalesce(jp_sales, if(platform NOTNULL, avg(jp_sales) OVER alike, NULL)) AS jp_sales)
        FROM {_DATED_GAMES} WINDOW alike AS (PARTITION BY platform, year_of_release))
    WHERE name NOTNULL AND genre NOTNULL"""

GAMES_CLEANING_ROW_LOSS = row_loss(
    {
        "raw": "games",
        "dated": _DATED_GAMES,
        "named": f"{_DATED_GAMES} WHERE name NOTNULL AND genre NOTNULL",
        "distinct": f"({GAMES_CLEAN})",
    }
)

GAMES_SCORE_BANDS = f"""
    SELECT *,
        CASE WHEN user_score IS NULL OR user_score < 0 OR user_score > 10 THEN 'unrated'
             WHEN user_score < 3 THEN 'low' WHEN user_score < 8 THEN 'middle'
             ELSE 'high' END AS user_band,
        CASE WHEN critic_score IS NULL OR critic_score < 0 OR critic_score > 100 THEN 'unrated'
             WHEN critic_score < 30 THEN 'low' WHEN critic_score < 80 THEN 'middle'
             ELSE 'high' END AS critic_band
    FROM ({GAMES_CLEAN}) WHERE year_of_release BETWEEN 2000 AND 2013"""

GAME_CATALOG_STUDY = f"""
    WITH banded AS ({GAMES_SCORE_BANDS})
    SELECT report, item, count(*) AS n_games, NULL::INT AS "position"
    FROM (UNPIVOT banded ON user_band, critic_band INTO NAME report VALUE item)
    GROUP BY report, item
    UNION ALL
    SELECT 'top_platform', platform, count(*),
        row_number() OVER (ORDER BY count(*) DESC, platform)::INT AS place
    FROM banded WHERE platform NOTNULL GROUP BY platform QUALIFY place <= 7"""

GAMES_SORTED_EXPORT = """
    SELECT row_number() OVER (ORDER BY name, platform, year_of_release, genre, na_sales, eu_sales,
        jp_sales, other_sales, critic_score, user_score, rating) AS "position", *
    FROM games"""
