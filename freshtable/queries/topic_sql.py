"""DuckDB reference SQL for the queries in ``freshtable.queries.topic``."""

from freshtable.queries.common_sql import (
    DECODED,
    IN_OFFSET_RANGE,
    IS_PENDING,
    PAYLOAD_FIELDS,
    POSITION,
    latest_per_key_sql,
    utc_day,
    utc_hour,
)

OFFSET_AUDIT = f"""
SELECT msg_partition, count(*) AS message_count, sum(copies - 1)::BIGINT AS redelivered,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (stride > 1) AS gap_count,
       coalesce(sum(stride - 1), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (is_reversal) AS clock_reversals
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER in_order AS stride,
           msg_ts < lag(msg_ts) OVER in_order AS is_reversal
    FROM (SELECT {POSITION}, msg_ts, count(*) AS copies FROM user_messages GROUP BY ALL)
    WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
GROUP BY ALL
"""

ARRIVAL_ORDER = f"""
SELECT {utc_day("msg_ts")} AS msg_day,
       CASE WHEN signup_ts IS NULL THEN 'undated' WHEN mark IS NULL THEN 'first'
            WHEN signup_ts > mark THEN 'newer' WHEN signup_ts = mark THEN 'equal'
            ELSE 'stale' END AS kind,
       count(*) AS message_count,
       max(epoch_ms(mark) - epoch_ms(signup_ts)) FILTER (signup_ts < mark) AS max_behind_ms
FROM (
    SELECT *, max(signup_ts) OVER (
        PARTITION BY id ORDER BY msg_ts, {POSITION}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS mark
    FROM (SELECT DISTINCT {POSITION}, msg_ts, id, signup_ts FROM ({DECODED}) WHERE id IS NOT NULL)
)
GROUP BY ALL
"""

SCHEMA_DRIFT = rf"""
SELECT field_name,
       CASE json[1] WHEN '"' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null'
            ELSE if(regexp_full_match(json, '-?\d+'), 'integer', 'decimal') END AS json_type,
       count(*) AS message_count, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen,
       field_name IN ('id', 'name', 'email', 'signup_ts', 'age') AS declared
FROM ({PAYLOAD_FIELDS}) GROUP BY ALL
"""

BATCH_SIZES = f"""
SELECT batch_id, count(msg_offset) AS message_count,
       count(DISTINCT [id]) FILTER (msg_offset IS NOT NULL) AS staged_count,
       message_count = 0 AS is_empty
FROM batch_offsets b LEFT JOIN (SELECT DISTINCT {POSITION}, id FROM ({DECODED})) m ON {IN_OFFSET_RANGE}
GROUP BY batch_id
"""

BACKLOG = f"""
SELECT msg_partition, resume_offset, count(msg_offset) AS pending_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS pending_bytes,
       count(*) FILTER (is_in_flight) AS in_flight_count, min(msg_ts) AS oldest_pending_ts
FROM (SELECT msg_partition FROM user_messages UNION SELECT msg_partition FROM batch_offsets)
LEFT JOIN (
    SELECT msg_partition, max(end_offset) AS resume_offset
    FROM batch_offsets WHERE committed_at IS NOT NULL GROUP BY ALL
) USING (msg_partition)
LEFT JOIN (
    SELECT DISTINCT *, EXISTS (
        SELECT 1 FROM batch_offsets b WHERE b.committed_at IS NULL AND {IN_OFFSET_RANGE}
    ) AS is_in_flight
    FROM user_messages m WHERE {IS_PENDING}
) USING (msg_partition)
GROUP BY ALL
"""

_COMMITS_PER_MESSAGE = f"""
SELECT m.*, count(batch_id) AS times_read, min(committed_at) AS committed_at
FROM (SELECT DISTINCT {POSITION}, msg_ts FROM user_messages) m
LEFT JOIN (FROM batch_offsets WHERE committed_at IS NOT NULL) b ON {IN_OFFSET_RANGE}
GROUP BY ALL
"""

READ_COUNTS = f"""
SELECT msg_partition, count(*) FILTER (times_read = 1) AS read_once,
       count(*) FILTER (times_read > 1) AS read_again,
       count(*) FILTER (times_read = 0 AND NOT is_pending) AS skipped,
       count(*) FILTER (is_pending) AS pending
FROM (SELECT *, {IS_PENDING} AS is_pending FROM ({_COMMITS_PER_MESSAGE}) m)
GROUP BY ALL
"""

HOURLY_COMMIT_LATENCY = f"""
SELECT {utc_hour("msg_ts")} AS hour_start, count(*) AS message_count,
       avg(wait_ms) AS mean_wait_ms, max(wait_ms) AS max_wait_ms
FROM (
    SELECT msg_ts, floor((epoch_us(committed_at) - epoch_us(msg_ts)) / 1000)::BIGINT AS wait_ms
    FROM ({_COMMITS_PER_MESSAGE}) WHERE times_read > 0
)
GROUP BY ALL
"""

_KEYED_RECORDS = f"({DECODED}) WHERE id IS NOT NULL"

RECONCILIATION = f"""
SELECT id, m.signup_ts AS topic_ts, t.signup_ts AS stored_ts,
       CASE WHEN copies > 1 THEN 'repeated'
            WHEN t.id IS NULL THEN 'only_topic'
            WHEN m.id IS NULL THEN 'only_table'
            WHEN coalesce(stored_ts, '-infinity') < topic_ts THEN 'behind'
            WHEN stored_ts > coalesce(topic_ts, '-infinity') THEN 'ahead'
            WHEN t.name IS NOT DISTINCT FROM m.name AND t.email IS NOT DISTINCT FROM m.email
             AND t.age IS NOT DISTINCT FROM m.age THEN 'same'
            ELSE 'conflict' END AS status
FROM ({latest_per_key_sql(_KEYED_RECORDS, POSITION)}) m
FULL JOIN (
    SELECT *, count(*) OVER (PARTITION BY id) AS copies FROM user_profiles WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY signup_ts DESC NULLS LAST) = 1
) t USING (id)
"""

VERSION_HISTORY = f"""
SELECT id, signup_ts AS valid_from,
       lead(signup_ts) OVER (PARTITION BY id ORDER BY signup_ts) AS valid_to,
       valid_to IS NULL AS is_current, name, email, age
FROM ({latest_per_key_sql(f"{_KEYED_RECORDS} AND signup_ts IS NOT NULL", POSITION, key="id, signup_ts")})
"""

LAST_VALID_RECORDS = f"""
SELECT id, n.signup_ts AS invalid_ts, n.age AS invalid_age, v.id IS NOT NULL AS restorable,
       v.name, v.email, v.signup_ts, v.age
FROM ({latest_per_key_sql(_KEYED_RECORDS, POSITION)}) n
LEFT JOIN ({latest_per_key_sql(f"{_KEYED_RECORDS} AND (age < 0) IS NOT TRUE", POSITION)}) v USING (id)
WHERE n.age < 0
"""
