"""DuckDB SQL reference queries for ``freshtable.queries.cleaning``."""

from string import ascii_lowercase, ascii_uppercase

from freshtable.queries.common_sql import FIELDS
from freshtable.queries.tables_sql import HAS_SELECTED_ID

INVALID_PROFILES = f"SELECT {FIELDS} FROM user_profiles WHERE age < 0"

INVALID_COUNT = """
SELECT count(*) AS row_count, count(*) FILTER (age < 0) AS invalid_count FROM user_profiles
"""

INVALID_PROFILES_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY id, signup_ts, age, name, email)::INT AS row_no, {FIELDS},
       count(*) OVER () AS invalid_count
FROM user_profiles WHERE age < 0
QUALIFY row_no <= 20
"""

VALID_PROFILES = f"SELECT {FIELDS} FROM user_profiles WHERE age IS NULL OR age >= 0"

RETAINED_PROFILES = f"""
SELECT {FIELDS} FROM user_profiles
WHERE (signup_ts < TIMESTAMPTZ '2025-03-03 12:00:00Z' OR age > 120) IS NOT TRUE
"""

PROFILES_AFTER_PRUNED_DELETES = f"""
SELECT {FIELDS} FROM user_profiles
WHERE (signup_ts < TIMESTAMPTZ '2025-03-04 06:00:00Z' OR {HAS_SELECTED_ID}) IS NOT TRUE
"""

PROFILES_AFTER_ERASURE = (
    f"SELECT {FIELDS} FROM user_profiles ANTI JOIN legacy_profiles USING (id)"
)

DEDUPLICATED_PROFILES = f"""
SELECT {FIELDS}, count(*) OVER (PARTITION BY id) - 1 AS removed_rows
FROM user_profiles WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY signup_ts DESC NULLS LAST, name, email, age
) = 1
"""


def _column_statistics_sql(column: str, is_string: bool) -> str:
    blank_count = (
        f"count(*) FILTER (regexp_full_match({column}, ' *'))" if is_string else "NULL"
    )
    max_length = f"max(length({column}))::INT" if is_string else "NULL"
    return f"""
    SELECT '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           coalesce(max(copies), 0) AS top_count, {blank_count} AS blank_count,
           {max_length} AS max_length
    FROM (SELECT {column}, count({column}) OVER (PARTITION BY {column}) AS copies
          FROM user_profiles)
    """


COLUMN_STATISTICS = " UNION ALL ".join(
    _column_statistics_sql(column, column in ("id", "name", "email"))
    for column in FIELDS.split(", ")
)

ACCOUNT_GROUPS = f"""
WITH RECURSIVE accounts AS (
    SELECT id, translate(trim(email, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS email
    FROM (SELECT id, email FROM user_profiles UNION SELECT id, email FROM user_records)
    WHERE id IS NOT NULL
), links AS (
    SELECT DISTINCT id AS a, min(id) OVER (PARTITION BY email) AS b
    FROM accounts WHERE contains(email, '@')
), neighbours AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reached AS (
    SELECT DISTINCT id, id AS origin FROM accounts
    UNION
    SELECT b, origin FROM reached JOIN neighbours ON a = id WHERE origin < b
)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY id
"""
