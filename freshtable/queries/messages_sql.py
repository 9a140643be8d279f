"""DuckDB SQL equivalents of the queries in ``freshtable.queries.messages``."""

from freshtable.queries.common_sql import (
    DATE_PATTERN,
    DECODED,
    REJECTION_REASON,
    FIELDS,
    MESSAGE_TEXTS,
    POSITION,
    TIME_PATTERN,
)

RECORD_KEYS = (
    "SELECT record_id, hex(encode(nullif(id, ''))) AS key_hex FROM user_records"
)

VALUE_TEXTS = f"""
SELECT {POSITION}, text AS value_text, encode(text) = msg_value AS is_utf8 FROM ({MESSAGE_TEXTS})
"""

PRESENT_FIELDS = f"""
SELECT {POSITION}, is_object, concat_ws(
    ',',
    CASE WHEN id IS NOT NULL THEN 'id' END,
    CASE WHEN name IS NOT NULL THEN 'name' END,
    CASE WHEN email IS NOT NULL THEN 'email' END,
    CASE WHEN signup_text IS NOT NULL THEN 'signup_ts' END,
    CASE WHEN age_json <> 'null' THEN 'age' END
) AS given_fields
FROM ({DECODED})
"""

RAW_FIELDS = (
    f"SELECT {POSITION}, id, name, email, signup_text, age_text FROM ({DECODED})"
)

PARSED_TIMESTAMPS = f"SELECT {POSITION}, signup_text, signup_ts FROM ({DECODED})"

DECODED_RECORDS = f"SELECT {POSITION}, {FIELDS} FROM ({DECODED})"

QUARANTINED_MESSAGES = f"""
SELECT DISTINCT {POSITION}, id, {REJECTION_REASON} AS reason FROM ({DECODED}) WHERE reason IS NOT NULL
"""

_LOCAL_DATETIME_PATTERN = rf"{DATE_PATTERN}[T ]{TIME_PATTERN}(\.\d{{1,6}})?"
_ZONE_OFFSET_PATTERN = r"Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00)"

RECOVERED_TIMESTAMPS = rf"""
SELECT DISTINCT {POSITION}, id, signup_text,
    CASE WHEN regexp_full_match(signup_text, '\d{{13}}')
         THEN make_timestamptz(signup_text::BIGINT * 1000)
         WHEN signup_text LIKE '0000%' THEN NULL
         WHEN regexp_full_match(signup_text, '{_LOCAL_DATETIME_PATTERN}')
         THEN try_cast(signup_text || 'Z' AS TIMESTAMPTZ)
         WHEN regexp_full_match(signup_text, '{_LOCAL_DATETIME_PATTERN}({_ZONE_OFFSET_PATTERN})')
         THEN try_cast(signup_text AS TIMESTAMPTZ) END AS recovered_ts
FROM ({DECODED})
WHERE signup_text IS NOT NULL AND signup_ts IS NULL
"""

MISMATCHED_KEYS = f"""
SELECT DISTINCT {POSITION}, id, hex(msg_key) AS key_hex,
    CASE WHEN msg_key IS NULL THEN 'key_missing'
         WHEN nullif(id, '') IS NULL THEN 'id_missing'
         ELSE 'different' END AS problem
FROM ({DECODED})
WHERE msg_key IS DISTINCT FROM encode(nullif(id, ''))
"""
