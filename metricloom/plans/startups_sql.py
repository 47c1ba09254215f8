"""DuckDB reference SQL for the startup queries."""

from itertools import combinations

from metricloom.functions.sql import percentile_columns, strict_date, summary_columns

STARTUP_COMPANIES_SPLIT = f"""
    SELECT DISTINCT * FROM (
        SELECT company_id, name, category_code, status, {strict_date("founded_at")} AS founded_at,
            {strict_date("closed_at")} AS closed_at, domain, network_username, country_code,
            investment_rounds, funding_rounds, funding_total, milestones
        FROM company_rounds)
    WHERE coalesce(company_id, investment_rounds, funding_rounds, funding_total, milestones) NOTNULL
        OR coalesce(name, category_code, status, domain, network_username, country_code) NOTNULL
        OR coalesce(founded_at, closed_at) NOTNULL"""

STARTUP_ROUNDS_SPLIT = f"""
    SELECT * FROM (
        SELECT funding_round_id, round_company_id, {strict_date("funded_at")} AS funded_at,
            funding_round_type, raised_amount, pre_money_valuation, participants,
            is_first_round, is_last_round
        FROM company_rounds)
    WHERE funded_at NOTNULL OR funding_round_type NOTNULL
        OR coalesce(funding_round_id, round_company_id, raised_amount, pre_money_valuation,
                    participants, is_first_round, is_last_round) NOTNULL"""

STARTUP_UNREADABLE_DATES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({name}) - count({strict_date(name)}) AS n_unreadable
        FROM company_rounds"""
    for name in ("founded_at", "closed_at", "funded_at")
)

_ACTIVE_COMPANIES = f"""(
    FROM ({STARTUP_COMPANIES_SPLIT})
    WHERE funding_rounds > 0 OR investment_rounds > 0 OR status = 'acquired')"""

FUNDING_BY_YEAR = f"""
    SELECT year(funded_at)::INT AS funding_year, count(*) AS n_rounds,
        median(raised_amount) AS median_amount
    FROM ({STARTUP_ROUNDS_SPLIT}) WHERE funded_at NOTNULL AND raised_amount NOTNULL
    GROUP BY funding_year HAVING count(*) > 50"""

ACQUISITIONS_PER_FUNDING_ROUND = f"""
    SELECT year(happened)::INT AS "year", sum(deal)::BIGINT AS n_deals,
        sum(funding)::BIGINT AS n_rounds, n_deals / n_rounds AS deals_per_round
    FROM (SELECT {strict_date("acquired_at")} AS happened, 1 AS deal FROM acquisitions
          UNION ALL BY NAME
          SELECT funded_at AS happened, 1 AS funding FROM ({STARTUP_ROUNDS_SPLIT}))
    WHERE happened NOTNULL GROUP BY 1"""

FUNDING_PROFILE = f"""
    WITH active AS {_ACTIVE_COMPANIES},
    summary AS (
        SELECT count(*) AS n_companies, {summary_columns("funding_total", 25, 50, 75, 95, 99)}
        FROM active),
    inside AS (
        SELECT funding_total FROM active
        WHERE funding_total >= (SELECT p25 - 1.5 * (p75 - p25) FROM summary)
            AND funding_total <= (SELECT p75 + 1.5 * (p75 - p25) FROM summary))
    SELECT *, (SELECT min(funding_total) FROM inside) AS whisker_low,
        (SELECT max(funding_total) FROM inside) AS whisker_high,
        n_values - (SELECT count(*) FROM inside) AS n_outliers
    FROM summary"""

TOKEN_PRICE_DEALS = f"""
    WITH deals AS (
        SELECT funding_total AS x
        FROM {_ACTIVE_COMPANIES} JOIN acquisitions ON acquired_company_id = company_id
        WHERE funding_total > 0 AND price_amount IN (0, 1)),
    fences AS (
        SELECT count(*) AS n_deals, min(x) AS minimum, {percentile_columns("x", 25, 50, 75, 95)},
            greatest(minimum, p25 - 2.5 * (p75 - p25)) AS lower_fence,
            p75 + 2.5 * (p75 - p25) AS upper_fence
        FROM deals)
    SELECT *, (SELECT 100 * count(*) FROM deals WHERE x < upper_fence) / nullif(n_deals, 0)
        AS kept_pct
    FROM fences"""

CATEGORY_FUNDING_SPREAD = f"""
    SELECT *,
        row_number() OVER (PARTITION BY is_large ORDER BY median_funding DESC, category_code)::INT
            AS median_rank,
        row_number() OVER (
            PARTITION BY is_large ORDER BY std_funding DESC NULLS LAST, category_code)::INT
            AS std_rank
    FROM (
        SELECT category_code, count(*) AS n_companies, median(funding_total) AS median_funding,
            stddev_samp(funding_total) AS std_funding, count(*) > 1000 AS is_large
        FROM {_ACTIVE_COMPANIES} WHERE category_code NOTNULL AND funding_total NOTNULL
        GROUP BY category_code)"""

FUNDING_ROUNDS_BY_STATUS = f"""
    SELECT 'distribution' AS report, funding_rounds::VARCHAR AS item, count(*) AS n_companies,
        count(*) / sum(count(*)) OVER () AS figure
    FROM {_ACTIVE_COMPANIES} WHERE funding_rounds NOTNULL GROUP BY funding_rounds
    UNION ALL
    SELECT 'mean_by_status', status, count(*), avg(funding_rounds)
    FROM {_ACTIVE_COMPANIES} WHERE funding_rounds <> 0 AND status NOTNULL GROUP BY status"""

ACQUISITION_ULTIMATE_OWNER = f"""
    WITH RECURSIVE links AS (
        SELECT acquired_company_id AS company_id, acquiring_company_id AS direct_owner_id
        FROM acquisitions WHERE acquired_company_id <> acquiring_company_id
        QUALIFY row_number() OVER (PARTITION BY acquired_company_id
            ORDER BY {strict_date("acquired_at")} DESC NULLS LAST, id DESC) = 1),
    owned AS (
        SELECT company_id, direct_owner_id AS ultimate_owner_id, 1 AS depth FROM links
        WHERE direct_owner_id NOT IN (SELECT company_id FROM links)
        UNION ALL
        SELECT links.company_id, ultimate_owner_id, depth + 1
        FROM links JOIN owned ON links.direct_owner_id = owned.company_id)
    SELECT *, depth IS NULL AS reaches_cycle FROM links LEFT JOIN owned USING (company_id)"""

PEOPLE_EDUCATION_JOIN = """
    SELECT people.id AS id_peop, first_name, last_name, company_id, education.id AS id_edu,
        person_id, instituition, graduated_at, instituition IS NULL AS inst_isna,
        graduated_at IS NULL AS grad_isna, (inst_isna AND grad_isna)::INT AS not_education
    FROM people LEFT JOIN education ON person_id = people.id"""

_FIRST_EDUCATION_RECORDS = f"""(
    FROM ({PEOPLE_EDUCATION_JOIN})
    QUALIFY row_number() OVER (PARTITION BY id_peop ORDER BY id_edu) = 1)"""

COMPANY_STAFF_PROFILE = f"""
    SELECT * RENAME (n_values AS n_companies) FROM (
        SELECT {summary_columns("staff", 25, 50, 75, 95, 99)}
        FROM (SELECT count(*)::DOUBLE AS staff FROM people
              WHERE company_id NOTNULL GROUP BY company_id))"""

EDUCATION_COMPLETENESS_BY_SIZE = f"""
    SELECT CASE WHEN staff <= 15 THEN 'micro' WHEN staff <= 100 THEN 'small' ELSE 'medium' END
            AS size_band,
        count(*) AS n_companies, sum(staff)::BIGINT AS n_staff, avg(lacking) AS mean_missing_share
    FROM (SELECT count(*) AS staff, avg(not_education) AS lacking FROM {_FIRST_EDUCATION_RECORDS}
          WHERE company_id NOTNULL GROUP BY company_id)
    WHERE staff <= 250 GROUP BY size_band"""

DEGREE_JOIN_COVERAGE = f"""
    WITH degrees AS (
        SELECT try_cast(object_id[3:] AS BIGINT) AS id_peop, degree_type, subject FROM education
        WHERE regexp_full_match(object_id, 'p:[0-9]{{1,18}}')
        QUALIFY row_number() OVER (PARTITION BY id_peop ORDER BY id) = 1)
    SELECT count(*) AS n_people, count(*) FILTER (not_education = 0) AS n_with_education,
        count(*) FILTER (not_education = 0 OR coalesce(degree_type, subject) NOTNULL) AS n_with_any,
        n_with_education / nullif(n_people, 0) AS education_share,
        n_with_any / nullif(n_people, 0) AS any_share
    FROM {_FIRST_EDUCATION_RECORDS} LEFT JOIN degrees USING (id_peop)"""

USERNAME_KEY_OVERLAP = """
    SELECT count(company) AS n_company_names, count(person) AS n_people_names,
        count(*) FILTER (company = person) AS n_shared,
        n_shared / nullif(n_company_names, 0) AS share_of_companies,
        n_shared / nullif(n_people_names, 0) AS share_of_people
    FROM (SELECT DISTINCT network_username AS company FROM company_rounds)
    FULL JOIN (SELECT DISTINCT network_username AS person FROM people) ON company = person"""

STARTUP_FUNDING_STUDY = f"""
    SELECT (SELECT count(*) FROM ({STARTUP_COMPANIES_SPLIT})) AS n_companies,
        (SELECT count(*) FROM ({STARTUP_ROUNDS_SPLIT})) AS n_rounds,
        (SELECT funding_year FROM ({FUNDING_BY_YEAR}) ORDER BY median_amount DESC, 1 LIMIT 1)
            AS peak_year,
        (SELECT education_share FROM ({DEGREE_JOIN_COVERAGE})) AS education_share,
        (SELECT share_of_companies FROM ({USERNAME_KEY_OVERLAP})) AS username_share,
        (SELECT p50 FROM ({FUNDING_PROFILE})) AS median_funding,
        (SELECT n_deals FROM ({TOKEN_PRICE_DEALS})) AS n_token_deals,
        (SELECT upper_fence FROM ({TOKEN_PRICE_DEALS})) AS upper_fence,
        (SELECT category_code FROM ({CATEGORY_FUNDING_SPREAD}) WHERE is_large AND median_rank = 1)
            AS top_category"""

_USERNAMES = {
    name: f"SELECT DISTINCT network_username FROM {table} WHERE network_username NOTNULL"
    for name, table in {
        "companies": "company_rounds",
        "people": "people",
        "funds": "funds",
    }.items()
}

FUND_USERNAME_OVERLAP = " UNION ALL ".join(
    f"""SELECT '{"&".join(names)}' AS set_name, count(*) AS n_names,
            n_names / nullif((SELECT count(*) FROM ({_USERNAMES["companies"]})), 0)
                AS share_of_companies
        FROM ({" INTERSECT ".join(_USERNAMES[name] for name in names)})"""
    for size in (1, 2, 3)
    for names in combinations(_USERNAMES, size)
)

SHARED_USERNAMES = """
    SELECT network_username, c NOTNULL AS in_companies, p NOTNULL AS in_people,
        f NOTNULL AS in_funds, coalesce(c, 0) AS n_companies, coalesce(p, 0) AS n_people,
        coalesce(f, 0) AS n_funds, greatest(n_companies, n_people, n_funds) > 1 AS is_ambiguous
    FROM (SELECT network_username, count(DISTINCT company_id) AS c FROM company_rounds GROUP BY 1)
    FULL JOIN (SELECT network_username, count(*) AS p FROM people GROUP BY 1)
        USING (network_username)
    FULL JOIN (SELECT network_username, count(*) AS f FROM funds GROUP BY 1)
        USING (network_username)
    WHERE in_companies::INT + in_people::INT + in_funds::INT >= 2"""

FUNDING_RECONCILIATION = """
    WITH stated AS (
        SELECT company_id AS listed_id, max(funding_rounds) AS stated_rounds,
            max(funding_total) AS stated_total
        FROM company_rounds WHERE company_id NOTNULL GROUP BY 1),
    recorded AS (
        SELECT round_company_id, funding_round_id, max(raised_amount) AS amount
        FROM company_rounds WHERE round_company_id NOTNULL GROUP BY 1, 2)
    SELECT coalesce(listed_id, round_company_id) AS company_id, stated_rounds, stated_total,
        count(funding_round_id) AS n_rounds,
        coalesce(sum(amount) FILTER (funding_round_id NOTNULL), 0) AS raised_total,
        CASE WHEN count(listed_id) = 0 THEN 'no_company'
             WHEN stated_rounds != n_rounds THEN 'count_differs'
             WHEN stated_rounds + stated_total ISNULL
                 OR bool_or(funding_round_id NOTNULL AND amount ISNULL) THEN 'incomplete'
             WHEN abs(stated_total - raised_total) > 0.5 THEN 'total_differs'
             ELSE 'agrees' END AS finding
    FROM stated FULL JOIN recorded ON listed_id = round_company_id GROUP BY 1, 2, 3"""

ACQUISITION_PRICE_BY_PRIOR_ROUNDS = f"""
    SELECT category_code, prior_rounds, count(*) AS n_deals, count(price) AS n_priced,
        avg(price) AS mean_price, median(price) AS median_price, stddev_samp(price) AS std_price
    FROM (
        SELECT category_code, if(price_amount > 1, price_amount, NULL) AS price, (
            SELECT count(DISTINCT funding_round_id) FROM company_rounds
            WHERE round_company_id = acquired_company_id
                AND {strict_date("funded_at")} < {strict_date("acquired_at")}) AS prior_rounds
        FROM acquisitions JOIN (
            SELECT company_id AS sold_id, coalesce(min(category_code), 'unknown') AS category_code
            FROM company_rounds GROUP BY 1) ON sold_id = acquired_company_id
        WHERE {strict_date("acquired_at")} NOTNULL)
    GROUP BY category_code, prior_rounds"""
