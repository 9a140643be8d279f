"""DuckDB SQL equivalents of the queries in ``freshtable.queries.streams``."""

from freshtable.queries.common_sql import (
    DECODED,
    REJECTION_REASON,
    FIELDS,
    IN_OFFSET_RANGE,
    IS_PENDING,
    EMPTY_PROFILES,
    POSITION,
    upsert_sql,
    latest_per_key_sql,
    batch_states_sql,
    utc_day,
    utc_hour,
)
from freshtable.queries.messages_sql import RECOVERED_TIMESTAMPS


def _latest_profiles_sql(records: str) -> str:
    return f"SELECT {FIELDS} FROM ({latest_per_key_sql(f'({records})', POSITION)}) WHERE id IS NOT NULL"


_LATEST_RECORDS_PER_DAY = latest_per_key_sql(
    f"(SELECT *, {utc_day('msg_ts')} AS msg_day FROM ({DECODED}))",
    POSITION,
    key="msg_day, id",
)

TABLE_AFTER_DAILY_BATCHES = f"""
SELECT {FIELDS} FROM ({batch_states_sql(EMPTY_PROFILES, _LATEST_RECORDS_PER_DAY, "msg_day")})
WHERE steps_left = 0
"""

LATEST_PROFILES = _latest_profiles_sql(DECODED)

LATEST_VALID_PROFILES = _latest_profiles_sql(
    f"FROM ({DECODED}) WHERE {REJECTION_REASON} IS NULL"
)

LATEST_VALID_OR_RECOVERED_PROFILES = _latest_profiles_sql(f"""
    FROM (
        SELECT m.* REPLACE (coalesce(signup_ts, recovered_ts) AS signup_ts)
        FROM ({DECODED}) m LEFT JOIN ({RECOVERED_TIMESTAMPS}) USING ({POSITION})
    ) WHERE {REJECTION_REASON} IS NULL
""")

TABLE_AFTER_LATE_RECORDS = upsert_sql(
    "user_profiles",
    latest_per_key_sql(
        f"({DECODED}) WHERE id IS NOT NULL AND signup_ts IS NOT NULL", POSITION
    ),
)

_STOP_TIMESTAMP = "TIMESTAMPTZ '2025-03-12 00:00:00Z'"

TABLE_AFTER_RESTART = _latest_profiles_sql(f"""
    FROM ({latest_per_key_sql(f"({DECODED}) WHERE msg_ts < {_STOP_TIMESTAMP}", POSITION)}) WHERE (age < 0) IS NOT TRUE
    UNION ALL
    FROM ({DECODED}) WHERE msg_ts >= {_STOP_TIMESTAMP}
""")

_IS_AFTER_SCHEMA_CHANGE = "msg_ts >= TIMESTAMPTZ '2025-03-10 00:00:00Z'"

TABLE_AFTER_SCHEMA_EVOLUTION = _latest_profiles_sql(f"""
    SELECT * REPLACE (
        if({_IS_AFTER_SCHEMA_CHANGE}, signup_ts, NULL) AS signup_ts, if({_IS_AFTER_SCHEMA_CHANGE}, age, NULL) AS age
    )
    FROM ({DECODED})
""")

ROWS_PER_BATCH_AND_PARTITION = f"""
SELECT ({_IS_AFTER_SCHEMA_CHANGE})::BIGINT + (msg_ts >= {_STOP_TIMESTAMP})::BIGINT AS batch_id, msg_partition,
       count(*) AS row_count
FROM user_messages GROUP BY ALL
"""

ARCHIVED_MESSAGES = f"""
SELECT {POSITION}, msg_ts, {utc_day("msg_ts")} AS msg_day, hex(msg_key) AS key_hex,
       hex(msg_value) AS value_hex
FROM user_messages
"""

HOURLY_HEALTH = f"""
SELECT {utc_hour("msg_ts")} AS hour_start,
       count(*) AS row_count, sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes,
       count(*) - count(id) AS no_id_count, count(*) - count(signup_ts) AS undated_count,
       count(*) FILTER (age < 0) AS invalid_count
FROM ({DECODED}) GROUP BY ALL
"""

_LATEST_PENDING_RECORDS = latest_per_key_sql(
    f"({DECODED}) m WHERE {IS_PENDING}", POSITION
)

TABLE_AFTER_CATCH_UP = upsert_sql("user_profiles", _LATEST_PENDING_RECORDS)

FULL_AND_EMPTY_BATCH_METRICS = f"""
SELECT *, received > 0 AS committed, (SELECT count(DISTINCT id) FROM ({DECODED})) AS table_rows
FROM (SELECT 0::BIGINT AS batch_id, count(*) AS received FROM user_messages UNION ALL SELECT 1, 0)
"""

_LATEST_PER_RECORDED_BATCH = latest_per_key_sql(
    f"""(SELECT b.batch_id, m.* FROM ({DECODED}) m JOIN batch_offsets b ON {IN_OFFSET_RANGE}
         WHERE b.committed_at IS NOT NULL)""",
    POSITION,
    key="batch_id, id",
)

TABLE_AFTER_RECORDED_BATCHES = f"""
SELECT {FIELDS} FROM ({batch_states_sql(EMPTY_PROFILES, _LATEST_PER_RECORDED_BATCH, "batch_id")})
WHERE steps_left = 0
"""
