"""DuckDB reference SQL for the experiment queries."""

from metricloom.functions.sql import f_tail, normal_tail, t_two_sided

HISTORICAL_SESSIONS = "(FROM app_sessions WHERE test_group IS NULL)"
ENROLLED_SESSIONS = "(FROM app_sessions WHERE test_group IN ('A', 'B'))"
GOOD_SESSION_FLAG = "coalesce(page_counter >= 4, false)::INT"

SCOPED_SESSIONS = f"""(
    SELECT 'whole_test' AS scope, * FROM {ENROLLED_SESSIONS}
    UNION ALL
    SELECT 'first_day', * FROM {ENROLLED_SESSIONS} QUALIFY session_date = min(session_date) OVER ())"""

RATE_COLUMNS = f"""
    count(*) FILTER (test_group = 'A') AS n_a,
    count(*) FILTER (test_group = 'A' AND page_counter >= 4) AS good_a,
    good_a / nullif(n_a, 0) AS rate_a,
    count(*) FILTER (test_group = 'B') AS n_b,
    count(*) FILTER (test_group = 'B' AND page_counter >= 4) AS good_b,
    good_b / nullif(n_b, 0) AS rate_b,
    rate_b - rate_a AS lift,
    CASE sign(lift) WHEN 1 THEN 'B' WHEN -1 THEN 'A' WHEN 0 THEN 'tie' END AS leader,
    -lift / nullif(sqrt(var_pop({GOOD_SESSION_FLAG}) * (1 / nullif(n_a, 0) + 1 / nullif(n_b, 0))), 0) AS z"""

_Z_SIGNIFICANCE_COLUMNS = (
    f"2 * {normal_tail('abs(z)')} AS p_value, p_value < 0.05 AS reject"
)
_T_SIGNIFICANCE_COLUMNS = (
    f"{t_two_sided('t', 'df')} AS p_value, p_value < 0.05 AS reject"
)

_MOMENTS = """
    count(x) FILTER (test_group = 'A') AS n_a, count(x) FILTER (test_group = 'B') AS n_b,
    avg(x) FILTER (test_group = 'A') AS mean_a, avg(x) FILTER (test_group = 'B') AS mean_b,
    var_samp(x) FILTER (test_group = 'A') AS v_a, var_samp(x) FILTER (test_group = 'B') AS v_b"""

_T_AND_DF = """
    CASE WHEN v_a + v_b > 0 THEN (mean_a - mean_b) / sqrt(CASE test_used
        WHEN 'welch' THEN v_a / n_a + v_b / n_b
        ELSE ((n_a - 1) * v_a + (n_b - 1) * v_b) / (n_a + n_b - 2) * (1 / n_a + 1 / n_b)
    END) END AS t,
    CASE WHEN v_a + v_b > 0 THEN CASE test_used
        WHEN 'welch' THEN pow(v_a / n_a + v_b / n_b, 2)
            / (pow(v_a / n_a, 2) / (n_a - 1) + pow(v_b / n_b, 2) / (n_b - 1))
        ELSE n_a + n_b - 2
    END END AS df"""

DAILY_ENGAGEMENT = f"""
    SELECT session_date, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
        count(DISTINCT user_id) FILTER (registration_flag = 1) AS n_registered,
        nullif(n_registered, 0) / n_users AS registered_share, avg({GOOD_SESSION_FLAG}) AS good_rate
    FROM {HISTORICAL_SESSIONS} GROUP BY session_date"""

PAGE_DEPTH_DISTRIBUTION = f"""
    SELECT page_counter, count(*) AS n_sessions, count(*) / sum(count(*)) OVER () AS share
    FROM {HISTORICAL_SESSIONS} WHERE page_counter IS NOT NULL GROUP BY page_counter"""

MOST_ACTIVE_USER_SESSIONS = f"""
    SELECT * EXCLUDE (test_group) FROM {HISTORICAL_SESSIONS} WHERE user_id = (
        SELECT user_id FROM {HISTORICAL_SESSIONS} GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)"""

SESSION_SEQUENCE_NUMBERS = """
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY session_start_ts, session_id) AS session_number
    FROM (SELECT user_id, session_id, min(session_start_ts) AS session_start_ts
          FROM app_sessions GROUP BY ALL)"""

EXPERIMENT_PLAN = f"""
    WITH segments AS (
        SELECT segment, avg({GOOD_SESSION_FLAG}) AS baseline,
            count(DISTINCT (session_date, user_id)) / count(DISTINCT session_date) AS daily_users
        FROM (SELECT *, unnest(['all', 'region=' || region]) AS segment FROM {HISTORICAL_SESSIONS})
        WHERE segment IS NOT NULL GROUP BY segment),
    kinds AS (SELECT *, unnest(['standardized', 'absolute', 'relative']) AS kind FROM segments),
    effects AS (
        SELECT *, effect_pct / 100 AS e,
            if(kind = 'absolute', baseline + e, baseline * (1 + e)) AS goal,
            CASE WHEN kind = 'standardized' THEN e
                 WHEN goal <= 1 THEN 2 * asin(sqrt(goal)) - 2 * asin(sqrt(baseline)) END AS h
        FROM (SELECT *, unnest([1, 3, 5]) AS effect_pct FROM kinds))
    SELECT segment, kind, effect_pct, baseline,
        2 * pow((1.959963984540054 + 0.8416212335729143) / nullif(h, 0), 2) AS n_raw,
        ceil(n_raw)::BIGINT AS users_per_arm, daily_users,
        ceil(users_per_arm / daily_users)::BIGINT AS days_one_arm,
        ceil(2 * users_per_arm / daily_users)::BIGINT AS days_both_arms
    FROM effects"""

EXPERIMENT_SPLIT_CHECK = f"""
    SELECT scope, (SELECT min(session_date) FROM {ENROLLED_SESSIONS}) AS first_date,
        count(DISTINCT user_id) FILTER (test_group = 'A') AS users_a,
        count(DISTINCT user_id) FILTER (test_group = 'B') AS users_b,
        users_a + users_b - count(DISTINCT user_id) AS users_in_both,
        100 * abs(users_a - users_b) / nullif(users_a, 0) AS imbalance_pct
    FROM (VALUES ('first_day'), ('whole_test')) scopes(scope) LEFT JOIN {SCOPED_SESSIONS} USING (scope)
    GROUP BY scope"""

EXPERIMENT_COVARIATE_BALANCE = f"""
    SELECT scope, test_group, covariate, level, count(*) AS n_rows,
        count(DISTINCT user_id) AS n_users,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY scope, test_group, covariate) AS pct
    FROM (UNPIVOT {SCOPED_SESSIONS} ON device, region INTO NAME covariate VALUE level)
    GROUP BY scope, test_group, covariate, level"""

EXPERIMENT_TRAFFIC_CHECK = f"""
    WITH daily AS (
        SELECT test_group, count(DISTINCT session_id) AS x
        FROM {ENROLLED_SESSIONS} GROUP BY test_group, session_date),
    distances AS (SELECT *, abs(x - median(x) OVER (PARTITION BY test_group)) AS d FROM daily),
    centred AS (
        SELECT *, avg(d) OVER (PARTITION BY test_group) AS arm_mean, avg(d) OVER () AS grand_mean
        FROM distances),
    sums AS (
        SELECT {_MOMENTS}, CASE WHEN least(n_a, n_b) > 1 THEN (n_a + n_b - 2)
            * sum(pow(arm_mean - grand_mean, 2)) / nullif(sum(pow(d - arm_mean, 2)), 0)
        END AS levene_w FROM centred),
    levene AS (SELECT *, {f_tail("levene_w", "1", "n_a + n_b - 2")} AS levene_p
               FROM sums WHERE least(n_a, n_b) > 1),
    chosen AS (SELECT *, if(levene_p > 0.05, 'student', 'welch') AS test_used FROM levene),
    tested AS (SELECT levene_p, test_used, {_T_AND_DF} FROM chosen)
    SELECT n_a AS days_a, n_b AS days_b, mean_a, mean_b, levene_w, tested.*, {_T_SIGNIFICANCE_COLUMNS}
    FROM sums POSITIONAL JOIN tested"""

EXPERIMENT_READOUT = f"SELECT *, {_Z_SIGNIFICANCE_COLUMNS} FROM (SELECT {RATE_COLUMNS} FROM {ENROLLED_SESSIONS})"

EXPERIMENT_SEGMENT_READOUT = f"""
    SELECT region, device, n_a, n_b, rate_a, rate_b, lift, z, {_Z_SIGNIFICANCE_COLUMNS} FROM (
        SELECT region, device, {RATE_COLUMNS} FROM {ENROLLED_SESSIONS}
        WHERE region IS NOT NULL AND device IS NOT NULL GROUP BY region, device)"""

EXPERIMENT_SEGMENT_DISCOVERIES = f"""
    SELECT * EXCLUDE (scaled),
        CASE WHEN p_value NOTNULL THEN min(scaled) OVER (ORDER BY p_value DESC) <= 0.05 END
            AS discovery
    FROM (
        SELECT *, p_value * count(p_value) OVER () / row_number() OVER (ORDER BY p_value) AS scaled
        FROM ({EXPERIMENT_SEGMENT_READOUT}))"""

EXPERIMENT_USER_LEVEL_READOUT = f"""
    WITH users AS (
        SELECT min(test_group) AS arm, count(DISTINCT session_id) AS n,
            count(DISTINCT session_id) FILTER (page_counter >= 4) AS good
        FROM {ENROLLED_SESSIONS} GROUP BY user_id HAVING count(DISTINCT test_group) = 1),
    residuals AS (
        SELECT arm, sum(good) OVER peers / sum(n) OVER peers AS rate,
            pow((good - rate * n) / sum(n) OVER peers, 2)
                * count(*) OVER peers / nullif(count(*) OVER peers - 1, 0) AS part
        FROM users WINDOW peers AS (PARTITION BY arm)),
    scores AS (
        SELECT count(*) FILTER (arm = 'A') AS users_a, count(*) FILTER (arm = 'B') AS users_b,
            min(rate) FILTER (arm = 'A') AS rate_a, min(rate) FILTER (arm = 'B') AS rate_b,
            rate_b - rate_a AS lift,
            sqrt(sum(part) FILTER (arm = 'A') + sum(part) FILTER (arm = 'B')) AS std_error,
            -lift / nullif(std_error, 0) AS z
        FROM residuals)
    SELECT *, {_Z_SIGNIFICANCE_COLUMNS} FROM scores"""

PAGE_DEPTH_T_TESTS = f"""
    WITH regions AS (
        SELECT region, {_MOMENTS} FROM (SELECT *, page_counter AS x FROM {ENROLLED_SESSIONS})
        WHERE region IS NOT NULL AND x IS NOT NULL GROUP BY region),
    tests AS (
        SELECT region, test_used, n_a, n_b, mean_a, mean_b, {_T_AND_DF}
        FROM (SELECT *, unnest(['student', 'welch']) AS test_used FROM regions))
    SELECT *, {_T_SIGNIFICANCE_COLUMNS} FROM tests"""

EXPERIMENT_STUDY = f"""
    WITH planned AS (
        FROM ({EXPERIMENT_PLAN})
        WHERE segment = 'all' AND kind = 'standardized' AND effect_pct = 3),
    split AS ({EXPERIMENT_SPLIT_CHECK})
    SELECT (SELECT users_per_arm FROM planned) AS users_per_arm,
        (SELECT days_both_arms FROM planned) AS days_both_arms,
        (SELECT imbalance_pct FROM split WHERE scope = 'first_day') AS imbalance_pct,
        (SELECT users_in_both FROM split WHERE scope = 'whole_test') AS users_in_both,
        (SELECT p_value FROM ({EXPERIMENT_TRAFFIC_CHECK})) AS traffic_p,
        rate_a, rate_b, lift, p_value, if(p_value < 0.05, leader, 'none') AS verdict
    FROM ({EXPERIMENT_READOUT})"""

ROLLING_ACTIVE_USERS = """
    SELECT activity_date,
        count(DISTINCT user_id) FILTER (session_date = activity_date) AS users_1d,
        count(DISTINCT user_id) FILTER (activity_date - session_date < 7) AS users_7d,
        count(DISTINCT user_id) AS users_28d, users_1d / nullif(users_28d, 0) AS stickiness
    FROM (SELECT unnest(generate_series(min(session_date), max(session_date), INTERVAL 1 DAY))::DATE
              AS activity_date
          FROM app_sessions)
    LEFT JOIN app_sessions ON session_date BETWEEN activity_date - 27 AND activity_date
    GROUP BY activity_date"""
