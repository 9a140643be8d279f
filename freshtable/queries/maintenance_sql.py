"""DuckDB SQL equivalents of the queries in ``freshtable.queries.maintenance``."""

from freshtable.queries.common_sql import (
    FIELDS,
    EMPTY_PROFILES,
    latest_per_key_sql,
    batch_states_sql,
    record_batch_states_sql,
)

LAST_TWO_SNAPSHOTS = f"""
SELECT step * 20 AS commit_second, {FIELDS} FROM ({record_batch_states_sql(EMPTY_PROFILES)})
WHERE steps_left < 2
"""

_LATEST_PUBLISHED_RECORDS = latest_per_key_sql(
    "(SELECT * REPLACE (date_trunc('millisecond', signup_ts) AS signup_ts) FROM user_records)",
    key="batch_no, id",
)

TABLE_AFTER_LIFECYCLE = f"""
SELECT {FIELDS} FROM ({batch_states_sql(EMPTY_PROFILES, _LATEST_PUBLISHED_RECORDS, "batch_no")})
WHERE steps_left = 0 AND (age < 0) IS NOT TRUE
"""
