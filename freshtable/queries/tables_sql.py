"""DuckDB reference SQL for the queries in ``freshtable.queries.tables``."""

from freshtable.queries.common_sql import (
    FIELDS,
    upsert_sql,
    latest_per_key_sql,
    record_batch_states_sql,
    utc_day,
)

CREATION_STAGES = """
SELECT *, 'id,name,email,signup_ts,age' AS column_names
FROM (
    SELECT 'loaded' AS stage, count(*) AS row_count FROM user_profiles
    UNION ALL SELECT 'reloaded', count(*) FROM user_records
    UNION ALL VALUES ('created', 0), ('recreated', 0)
)
"""

RECORD_FIELDS = f"SELECT {FIELDS} FROM user_records"

ROWS_PER_DAY = f"""
SELECT {utc_day("signup_ts")} AS ts_day, count(*) AS row_count FROM user_profiles GROUP BY ALL
"""

PROFILES_AFTER_ADD_COLUMNS = f"""
SELECT {FIELDS} FROM user_profiles UNION ALL SELECT id, name, email, NULL, NULL FROM legacy_profiles
"""

PROFILES_IN_SIGNUP_RANGE = f"""
SELECT {FIELDS} FROM user_profiles
WHERE signup_ts >= TIMESTAMPTZ '2025-03-04 18:00:00Z'
  AND signup_ts < TIMESTAMPTZ '2025-03-07 00:00:00Z'
"""

LOOKED_UP_PROFILES = f"""
SELECT {FIELDS} FROM user_profiles WHERE id IN ('700001', '700003', '1000021', '1000103', 'nobody')
"""

PROFILES_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY {FIELDS})::INT AS row_no, {FIELDS} FROM user_profiles
QUALIFY row_no <= 20
"""

_SIGNUP_COLUMNS = f"""
{utc_day("signup_ts")} AS signup_day, count(*) AS row_count, count(DISTINCT id) AS user_count,
count(*) FILTER (age < 0) AS invalid_count, avg(age) FILTER (age >= 0) AS mean_age
"""

SIGNUPS_PER_DAY = f"SELECT {_SIGNUP_COLUMNS} FROM user_profiles GROUP BY ALL"

SIGNUPS_PER_STEP_AND_DAY = f"""
WITH merged AS MATERIALIZED ({record_batch_states_sql("user_profiles")})
SELECT step::INT AS step_no, {_SIGNUP_COLUMNS}
FROM (
    FROM merged
    UNION ALL
    SELECT * REPLACE (step + 1 AS step) FROM merged WHERE steps_left = 0 AND (age < 0) IS NOT TRUE
)
GROUP BY ALL
"""

HAS_SELECTED_ID = """
id IN ('700001', '700002', '700003', '700004', '700005', '1000021', '1000103', 'nobody')
"""

_IN_SELECTED_RANGE = """
(signup_ts >= TIMESTAMPTZ '2025-03-03 06:00:00Z' AND signup_ts < TIMESTAMPTZ '2025-03-08 00:00:00Z')
"""

PROFILES_BY_SELECTION = f"""
SELECT 'range' AS selection, {FIELDS} FROM user_profiles WHERE {_IN_SELECTED_RANGE}
UNION ALL
SELECT 'ids', {FIELDS} FROM user_profiles WHERE {HAS_SELECTED_ID}
UNION ALL
SELECT 'both', {FIELDS} FROM user_profiles WHERE {_IN_SELECTED_RANGE} AND {HAS_SELECTED_ID}
UNION ALL
SELECT 'either', {FIELDS} FROM user_profiles WHERE {_IN_SELECTED_RANGE} OR {HAS_SELECTED_ID}
"""

TABLE_AFTER_FIRST_BATCH = upsert_sql(
    "user_profiles",
    latest_per_key_sql(
        "user_records WHERE batch_no = (SELECT min(batch_no) FROM user_records)"
    ),
)

TABLE_AFTER_LAST_BATCH_ONLY = upsert_sql(
    "user_profiles",
    latest_per_key_sql(
        "user_records WHERE batch_no = (SELECT max(batch_no) FROM user_records)"
    ),
)

SNAPSHOT_DIFF = f"""
SELECT {FIELDS}, count(*) FILTER (NOT is_new) AS old_copies, count(*) FILTER (is_new) AS new_copies
FROM (
    SELECT {FIELDS}, false AS is_new FROM user_profiles
    UNION ALL
    SELECT {FIELDS}, true FROM ({upsert_sql("user_profiles", latest_per_key_sql("user_records"))})
    WHERE (age < 0) IS NOT TRUE
)
GROUP BY ALL HAVING old_copies <> new_copies
"""

# A delete that matches no rows does not create a snapshot.
HISTORY_AFTER_ROLLBACK = """
SELECT row_number() OVER (ORDER BY step) - 1 AS snapshot_id, * EXCLUDE (step)
FROM (
    SELECT 0 AS step, NULL::BIGINT AS parent_id, 'create' AS operation, 0 AS row_count
    UNION ALL SELECT 1, 0, 'append', count(*) FROM user_profiles
    UNION ALL SELECT 2, 1, 'delete', count(*) FILTER ((age < 0) IS NOT TRUE) FROM user_profiles
              HAVING min(age) < 0
    UNION ALL SELECT 3, 1, 'rollback', count(*) FROM user_profiles
)
"""
