"""DuckDB SQL equivalents of the queries in ``freshtable.queries.merges``."""

from freshtable.queries.common_sql import (
    LATEST_RECORDS_PER_BATCH,
    FIELDS,
    insert_unmatched_sql,
    upsert_sql,
    latest_per_key_sql,
    record_batch_states_sql,
    update_matched_sql,
    updated_fields_sql,
    utc_day,
)

_LATEST_RECORDS = latest_per_key_sql("user_records")

VERSION_RANKS = """
SELECT record_id, id, signup_ts,
       row_number() OVER (PARTITION BY id ORDER BY signup_ts DESC NULLS LAST, record_id)
           AS version_rank
FROM user_records
"""

STAGED_RECORDS = (
    f"SELECT batch_no, record_id, {FIELDS} FROM ({LATEST_RECORDS_PER_BATCH})"
)

MERGE_ACTIONS = f"""
SELECT w.id, w.record_id, count(t.id) AS stored_rows,
       count(*) FILTER (t.signup_ts < w.signup_ts) AS older_rows,
       CASE WHEN stored_rows = 0 THEN 'insert' WHEN older_rows > 0 THEN 'update'
            ELSE 'ignore' END AS action
FROM ({_LATEST_RECORDS}) w LEFT JOIN user_profiles t ON t.id = w.id
GROUP BY w.id, w.record_id
"""

PARTITION_MOVES = f"""
SELECT {utc_day("t.signup_ts")} AS from_day, {utc_day("w.signup_ts")} AS to_day,
       count(*) AS row_count, count(DISTINCT t.id) AS user_count
FROM user_profiles t JOIN ({_LATEST_RECORDS}) w ON t.id = w.id AND t.signup_ts < w.signup_ts
GROUP BY ALL
"""

TABLE_AFTER_UPSERT = upsert_sql("user_profiles", _LATEST_RECORDS)

TABLE_AFTER_UPDATES = update_matched_sql("user_profiles", _LATEST_RECORDS)

TABLE_AFTER_INSERTS = f"""
SELECT {FIELDS} FROM user_profiles UNION ALL {insert_unmatched_sql("user_profiles", _LATEST_RECORDS)}
"""

TABLE_AFTER_BACKFILL = f"""
SELECT {updated_fields_sql("w.signup_ts IS NOT NULL")}
FROM (SELECT *, NULL::TIMESTAMPTZ AS signup_ts, NULL::INT AS age FROM legacy_profiles) t
LEFT JOIN ({_LATEST_RECORDS}) w ON w.id = t.id
"""

TABLE_AFTER_PER_BATCH_CLEANUP = f"""
SELECT {FIELDS} FROM ({record_batch_states_sql("user_profiles", "(age < 0) IS NOT TRUE")})
WHERE steps_left = 0
"""

# Each batch's latest record per id, joined to the target rows as they were before that batch.
_MERGE_MATCHES = f"""
SELECT w.*, t.id IS NOT NULL AS is_stored, t.name AS old_name, t.email AS old_email,
       t.signup_ts AS old_signup_ts, t.age AS old_age
FROM (SELECT *, dense_rank() OVER (ORDER BY batch_no) AS step FROM ({LATEST_RECORDS_PER_BATCH})) w
LEFT JOIN ({record_batch_states_sql("user_profiles")}) t ON t.step = w.step - 1 AND t.id = w.id
"""

BATCH_METRICS = f"""
SELECT *, winners - inserted - updated AS ignored,
       (SELECT count(*) FROM user_profiles) + sum(inserted) OVER (ORDER BY batch_no)::BIGINT
           AS table_rows
FROM (SELECT batch_no, count(*) AS received FROM user_records GROUP BY ALL)
JOIN (
    SELECT batch_no, count(DISTINCT record_id) AS winners,
           count(*) FILTER (NOT is_stored) AS inserted,
           count(DISTINCT record_id) FILTER (signup_ts > old_signup_ts) AS updated
    FROM ({_MERGE_MATCHES}) GROUP BY ALL
) USING (batch_no)
"""

CHANGE_FEED = f"""
SELECT batch_no, if(is_stored, 'update', 'insert') AS change_type, {FIELDS},
       old_name, old_email, old_signup_ts, old_age
FROM ({_MERGE_MATCHES})
WHERE NOT is_stored OR signup_ts > old_signup_ts
"""
