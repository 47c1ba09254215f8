"""DuckDB reference SQL for the conference queries."""

_HAS_COMPLETE_METRICS = (
    "applause_count >= 0 AND laughter_count >= 0 AND duration_seconds > 0"
)

_REACTION_AGGREGATES = f"""
    avg(applause_count) FILTER (applause_count >= 0) AS applause_per_talk,
    avg(laughter_count) FILTER (laughter_count >= 0) AS laughter_per_talk,
    60 * sum(applause_count + laughter_count) FILTER ({_HAS_COMPLETE_METRICS})
        / sum(duration_seconds) FILTER ({_HAS_COMPLETE_METRICS}) AS reactions_per_minute"""

TALK_AUDIENCE_REACTIONS = f"""
    SELECT dimension, member, count(*) AS n_talks,
        coalesce(sum(views) FILTER (views >= 0), 0)::BIGINT AS total_views,
        median(views) FILTER (views >= 0)::DOUBLE AS median_views, {_REACTION_AGGREGATES},
        rank() OVER (PARTITION BY dimension ORDER BY total_views DESC) AS views_rank
    FROM (SELECT *, 'topic' AS dimension, topic AS member FROM talks
          UNION ALL SELECT *, 'speaker', speaker_id::VARCHAR FROM talks)
    WHERE member NOTNULL GROUP BY dimension, member"""

TALK_LENGTH_DISTRIBUTION = f"""
    SELECT (duration_seconds // 300 * 5)::BIGINT AS from_minutes, count(*) AS n_talks,
        avg(views) FILTER (views >= 0) AS mean_views, {_REACTION_AGGREGATES}
    FROM talks WHERE duration_seconds > 0 GROUP BY from_minutes"""


def _top_topic_sql(metric: str) -> str:
    return f"""(
        SELECT member FROM reactions WHERE dimension = 'topic' AND {metric} NOTNULL
        ORDER BY {metric} DESC, member LIMIT 1)"""


CONFERENCE_PROGRAMME_STUDY = f"""
    WITH reactions AS ({TALK_AUDIENCE_REACTIONS}),
    timed AS (SELECT *, if(duration_seconds > 0, duration_seconds / 60, NULL) AS length FROM talks),
    programmes AS (
        SELECT count(DISTINCT speaker_id) AS speakers, sum(length) AS length
        FROM timed WHERE conference_id NOTNULL GROUP BY conference_id)
    SELECT count(*) AS n_talks, count(DISTINCT conference_id) AS n_conferences,
        avg(length) AS mean_minutes, median(length) AS median_minutes,
        (SELECT avg(speakers) FROM programmes) AS speakers_per_conference,
        (SELECT avg(length) FROM programmes) AS programme_minutes,
        {_top_topic_sql("n_talks")} AS most_given_topic,
        {_top_topic_sql("total_views")} AS most_viewed_topic,
        {_top_topic_sql("applause_per_talk")} AS most_applauded_topic,
        {_top_topic_sql("laughter_per_talk")} AS funniest_topic,
        (SELECT min(try_cast(member AS BIGINT)) FROM reactions
         WHERE dimension = 'speaker' AND views_rank = 1) AS top_speaker_id
    FROM timed"""
