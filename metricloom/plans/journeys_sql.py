"""DuckDB reference SQL for the event log queries."""

_EVENTS = "(FROM events WHERE user_id NOTNULL AND ts NOTNULL)"
_PURCHASES = (
    f"(SELECT event_id, user_id, ts FROM {_EVENTS} WHERE event_type = 'purchase')"
)


def _seconds_between_sql(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


def _sessionize_sql(relation: str, partition: str, gap: str) -> str:
    return f"""(
        SELECT *, sum(opens) OVER ({partition} ORDER BY ts)::BIGINT AS run FROM (
            SELECT *, coalesce(ts > lag(ts) OVER ({partition} ORDER BY ts) + INTERVAL {gap}, true)
                AS opens
            FROM {relation}))"""


EVENT_SESSIONS = f"""
    SELECT user_id, run AS session_number, min(ts) AS session_start, max(ts) AS session_end,
        {_seconds_between_sql("min(ts)", "max(ts)")} AS duration_seconds, count(*) AS n_events,
        count(*) FILTER (event_type = 'view') AS n_views,
        count(*) FILTER (event_type = 'purchase') AS n_purchases
    FROM {_sessionize_sql(_EVENTS, "PARTITION BY user_id", "30 MINUTES")} GROUP BY user_id, run"""

SIGNUP_CONVERSION_FUNNEL = f"""
    WITH RECURSIVE stages(stage_no, event_type) AS (
        VALUES (1, 'signup'), (2, 'view'), (3, 'click'), (4, 'purchase')),
    reached AS (
        SELECT user_id, 1 AS stage_no, min(ts) AS entry, min(ts) AS ts
        FROM {_EVENTS} WHERE event_type = 'signup' GROUP BY user_id
        UNION ALL
        SELECT r.user_id, s.stage_no, entry, min(e.ts)
        FROM reached r JOIN stages s ON s.stage_no = r.stage_no + 1
        JOIN events e ON e.user_id = r.user_id AND e.event_type = s.event_type AND e.ts > r.ts
            AND e.ts <= entry + INTERVAL 168 HOURS
        GROUP BY r.user_id, s.stage_no, entry),
    dated AS (SELECT *, entry::DATE AS cohort_date FROM reached)
    SELECT cohort_date, stage_no, event_type, count(user_id) AS n_users,
        n_users / max(n_users) OVER (PARTITION BY cohort_date) AS overall_rate,
        n_users / nullif(lag(n_users) OVER (PARTITION BY cohort_date ORDER BY stage_no), 0)
            AS stage_rate,
        median({_seconds_between_sql("entry", "ts")} / 3600) AS median_hours
    FROM (FROM (SELECT DISTINCT cohort_date FROM dated), stages)
    LEFT JOIN dated USING (cohort_date, stage_no) GROUP BY cohort_date, stage_no, event_type"""

PURCHASE_ATTRIBUTION = f"""
    SELECT p.*, t.event_id AS touch_id, t.event_type AS touch_type,
        {_seconds_between_sql("t.ts", "p.ts")} AS seconds_since_touch
    FROM {_PURCHASES} p LEFT JOIN LATERAL (
        FROM events e WHERE e.user_id = p.user_id AND e.event_type IN ('view', 'click')
            AND e.ts < p.ts AND e.ts >= p.ts - INTERVAL 24 HOURS
        ORDER BY e.ts DESC, e.event_id DESC, e.event_type DESC LIMIT 1) t ON true"""

PURCHASE_SESSION_TIMING = f"""
    SELECT event_id, user_id, ts, session_number, {_seconds_between_sql("session_start", "ts")} AS seconds_in
    FROM {_PURCHASES} JOIN ({EVENT_SESSIONS}) USING (user_id)
    WHERE ts BETWEEN session_start AND session_end"""

_ERRORS = f"(FROM {_EVENTS} WHERE event_type = 'error')"

ERROR_BURST_IMPACT = f"""
    SELECT incident_no, started, ended, n_errors, count(*) AS n_sessions,
        count(DISTINCT user_id) AS n_users, count(*) FILTER (n_purchases > 0) AS n_buying_sessions
    FROM (SELECT run AS incident_no, min(ts) AS started, max(ts) AS ended, count(*) AS n_errors
          FROM {_sessionize_sql(_ERRORS, "", "30 SECONDS")} GROUP BY run)
    JOIN ({EVENT_SESSIONS}) ON session_start <= ended AND session_end >= started GROUP BY ALL"""

HOURLY_SESSION_LOAD = f"""
    WITH visits AS ({EVENT_SESSIONS}),
    moments AS (
        SELECT unnest(generate_series(
            date_trunc('hour', min(session_start)), max(session_end), INTERVAL 1 HOUR)) AS moment
        FROM visits UNION SELECT session_start FROM visits),
    levels AS (
        SELECT moment::TIMESTAMP AS moment, count(session_start) AS n_open,
            count(*) FILTER (session_start = moment) AS n_new
        FROM moments LEFT JOIN visits ON moment BETWEEN session_start AND session_end GROUP BY 1),
    peaks AS (
        SELECT date_trunc('hour', moment) AS hour_start, sum(n_new)::BIGINT AS n_started,
            max(n_open) AS peak, first(moment ORDER BY n_open DESC, moment) AS peak_at
        FROM levels GROUP BY 1)
    SELECT peaks.*, coalesce(sum(
            least(epoch_us(session_end) + 1, epoch_us(hour_start + INTERVAL 1 HOUR))
            - epoch_us(greatest(session_start, hour_start))) FILTER (user_id NOTNULL), 0) / 3600e6
        AS mean_open
    FROM peaks LEFT JOIN visits
        ON session_end >= hour_start AND session_start < hour_start + INTERVAL 1 HOUR
    GROUP BY ALL"""
