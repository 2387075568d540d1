"""Independent DuckDB SQL versions of the `messages` queries, used as the reference in tests."""


def _valid_messages_cte(topics: str) -> str:
    return rf"""
WITH valid AS (
    SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at),
           try_cast(trim(msg_value, ' ') AS DOUBLE) AS value
    FROM kv_messages
    WHERE topic IN ({topics}) AND msg_key IS NOT NULL
      AND regexp_full_match(trim(msg_value, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')
)
"""


VALID_MESSAGES_CTE = _valid_messages_cte("'avg'")

KV_DECODE = f"{VALID_MESSAGES_CTE} SELECT seq, msg_key, value FROM valid"

MESSAGE_PUBLISH_JOB = """
SELECT 'avg' AS topic, dst_id::VARCHAR AS msg_key, likes::VARCHAR AS msg_value
FROM like_edges WHERE likes IS NOT NULL
"""

KV_STREAM_SINK = """
SELECT dst_id::VARCHAR AS msg_key, avg(likes) AS avg_value
FROM like_edges WHERE likes IS NOT NULL GROUP BY ALL
"""

KV_STREAM_SOURCE = f"""{_valid_messages_cte("'avg', 'avg_trial'")}
SELECT msg_key, avg(value) AS avg_value FROM valid GROUP BY ALL
"""

KEYED_UPSERT_SINK = f"""{VALID_MESSAGES_CTE}
SELECT msg_key AS word, avg(value)::FLOAT AS count FROM valid GROUP BY ALL
"""

MESSAGE_LOG_AUDIT = """
SELECT topic, shard_no, count(*) AS deliveries,
       count(*) - count(DISTINCT log_offset) AS redeliveries,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       max(log_offset) - min(log_offset) + 1 - count(DISTINCT log_offset) AS missing_offsets,
       count(*) FILTER (epoch_us(newest_before) - epoch_us(sent_at) >= 3600000000) AS late_rows
FROM (
    SELECT *, max(sent_at) OVER (
        PARTITION BY topic, shard_no ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_before
    FROM kv_messages
)
GROUP BY ALL
"""

RUNNING_AVERAGE_JOB = f"""{VALID_MESSAGES_CTE}
SELECT msg_key, avg(value) AS avg_value FROM valid GROUP BY ALL
"""

RUNNING_AVERAGE_PER_EVENT = f"""{VALID_MESSAGES_CTE}
SELECT seq, msg_key, avg(value) OVER (PARTITION BY msg_key ORDER BY seq) AS avg_value FROM valid
"""

SMOOTHED_AVERAGE_PER_EVENT = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY seq) AS position
    FROM ({KV_DECODE}) WHERE NOT isnan(value)
), levels AS (
    SELECT seq, msg_key, position, value AS smoothed, value AS high, true AS record_high
    FROM numbered WHERE position = 1
    UNION ALL
    SELECT n.seq, n.msg_key, n.position, 0.9::DOUBLE * smoothed + 0.1::DOUBLE * n.value,
           greatest(high, n.value), n.value > high
    FROM levels l JOIN numbered n ON n.msg_key = l.msg_key AND n.position = l.position + 1
)
SELECT seq, msg_key, smoothed, record_high FROM levels
"""

RUNNING_AVERAGE_DEDUPLICATED = f"""{VALID_MESSAGES_CTE}
SELECT msg_key, count(*) AS msg_count, avg(value) AS avg_value
FROM (SELECT * FROM valid QUALIFY seq = min(seq) OVER (PARTITION BY topic, shard_no, log_offset))
GROUP BY ALL
"""

RUNNING_AVERAGE_WARM_START = f"""{VALID_MESSAGES_CTE}
SELECT msg_key, count(*) FILTER (sent_at < TIMESTAMP '2021-04-08') AS archive_count,
       count(*) - archive_count AS live_count, avg(value) AS avg_value
FROM valid GROUP BY msg_key
"""

KEY_SESSION_AVERAGES = f"""{VALID_MESSAGES_CTE}, marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY msg_key ORDER BY sent_at)
                        + INTERVAL 30 MINUTE AS opens
    FROM valid WHERE sent_at IS NOT NULL
), numbered AS (
    SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY msg_key ORDER BY sent_at) AS session
    FROM marked
)
SELECT msg_key, min(sent_at) AS first_at, max(sent_at) AS last_at,
       count(*) AS msg_count, avg(value) AS avg_value
FROM numbered GROUP BY msg_key, session
"""

AVERAGE_DAILY_HISTORY = f"""{VALID_MESSAGES_CTE}
SELECT DISTINCT ON (msg_key, sent_day) msg_key, sent_day,
       count(*) OVER one_day AS day_count, avg(value) OVER one_day AS day_avg,
       count(*) OVER so_far AS lifetime_count, avg(value) OVER so_far AS lifetime_avg
FROM (SELECT *, sent_at::DATE AS sent_day FROM valid WHERE sent_at IS NOT NULL)
WINDOW one_day AS (PARTITION BY msg_key, sent_day),
       so_far AS (PARTITION BY msg_key ORDER BY sent_day)
"""
