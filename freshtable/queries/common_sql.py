"""DuckDB SQL fragments shared by the ``_sql`` modules. Each dataset is a view of the same name."""

FIELDS = "id, name, email, signup_ts, age"
POSITION = "msg_partition, msg_offset"

# Regexes over hex-encoded bytes: a valid UTF-8 character, and the longest prefix of an invalid one.
_UTF8_CONTINUATION = "[89AB]."
_UTF8_THREE_BYTE_PREFIX = f"(?:E0[AB].|E[1-9ABCEF]{_UTF8_CONTINUATION}|ED[89].)"
_UTF8_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F[123]{_UTF8_CONTINUATION}|F48.)"
_UTF8_VALID_SEQUENCE = f"[0-7].|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION}|{_UTF8_THREE_BYTE_PREFIX}{_UTF8_CONTINUATION}|{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION}{_UTF8_CONTINUATION}"
_UTF8_INVALID_SEQUENCE = (
    f"{_UTF8_FOUR_BYTE_PREFIX}(?:{_UTF8_CONTINUATION})?|{_UTF8_THREE_BYTE_PREFIX}|.."
)

# Every message with its value decoded as text, and whether that is a JSON object. DuckDB accepts
# trailing commas and literals such as NaN, so those are explicitly rejected outside of strings.
MESSAGE_TEXTS = rf"""
SELECT *, coalesce(
    json_valid(text) AND regexp_matches(text, '^\s*\{{') AND NOT regexp_matches(
        regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}}]|nan|inf'
    ), false) AS is_object
FROM (
    SELECT *, coalesce(try(decode(msg_value)), array_to_string(list_transform(
        regexp_extract_all(hex(msg_value), '{_UTF8_VALID_SEQUENCE}|{_UTF8_INVALID_SEQUENCE}'),
        lambda bytes: coalesce(try(decode(unhex(bytes))), chr(65533))
    ), '')) AS text
    FROM user_messages
)
"""

# The top-level JSON fields of each distinct message. Duplicate keys keep the last value.
PAYLOAD_FIELDS = f"""
SELECT {POSITION}, msg_ts, field.key AS field_name, field.value::VARCHAR AS json,
       field.value ->> '$' AS content
FROM (SELECT DISTINCT {POSITION}, msg_ts, text FROM ({MESSAGE_TEXTS}) WHERE is_object),
     json_each(text) AS field
QUALIFY row_number() OVER (PARTITION BY {POSITION}, field.key ORDER BY field.id DESC) = 1
"""

DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

DECODED = rf"""
SELECT *,
       CASE WHEN regexp_full_match(signup_text, '{DATE_PATTERN}T{TIME_PATTERN}\.\d{{1,3}}Z')
             AND signup_text NOT LIKE '0000%'
            THEN try_cast(signup_text AS TIMESTAMPTZ) END AS signup_ts,
       CASE WHEN regexp_full_match(age_json, '-?\d+') THEN try_cast(age_json AS INT) END AS age
FROM ({MESSAGE_TEXTS}) LEFT JOIN (
    SELECT {POSITION},
           max(content) FILTER (field_name = 'id') AS id,
           max(content) FILTER (field_name = 'name') AS name,
           max(content) FILTER (field_name = 'email') AS email,
           max(content) FILTER (field_name = 'signup_ts') AS signup_text,
           max(content) FILTER (field_name = 'age') AS age_text,
           max(json) FILTER (field_name = 'age') AS age_json
    FROM ({PAYLOAD_FIELDS}) GROUP BY ALL
) USING ({POSITION})
"""

REJECTION_REASON = """
CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
     WHEN NOT is_object THEN 'not_object'
     WHEN id IS NULL THEN 'no_id'
     WHEN signup_text IS NULL THEN 'no_timestamp'
     WHEN signup_ts IS NULL THEN 'bad_timestamp'
     WHEN age_json <> 'null' AND age IS NULL THEN 'bad_age'
     WHEN age < 0 THEN 'negative_age' END
"""

IN_OFFSET_RANGE = """
m.msg_partition = b.msg_partition AND m.msg_offset >= b.start_offset AND m.msg_offset < b.end_offset
"""

IS_PENDING = """
NOT EXISTS (
    SELECT 1 FROM batch_offsets b
    WHERE b.committed_at IS NOT NULL AND b.msg_partition = m.msg_partition
      AND b.end_offset > m.msg_offset
)
"""


def utc_day(ts_expr: str) -> str:
    return f"make_timestamp(epoch_us({ts_expr}))::DATE"


def utc_hour(ts_expr: str) -> str:
    return f"make_timestamptz(epoch_us(date_trunc('hour', make_timestamp(epoch_us({ts_expr})))))"


def latest_per_key_sql(
    records: str, tiebreaker: str = "record_id", key: str = "id"
) -> str:
    """Build a query that selects the latest record for each key."""
    return f"""
    SELECT * FROM (FROM {records})
    QUALIFY row_number() OVER (
        PARTITION BY {key} ORDER BY signup_ts DESC NULLS LAST, {tiebreaker}
    ) = 1
    """


def updated_fields_sql(is_newer: str = "w.signup_ts > t.signup_ts") -> str:
    """Build a select list that takes values from source row ``w`` if newer, else target ``t``."""
    value_cols = FIELDS.split(", ")[1:]
    return ", ".join(
        ["t.id", *(f"if({is_newer}, w.{c}, t.{c}) AS {c}" for c in value_cols)]
    )


def update_matched_sql(target: str, source: str) -> str:
    return f"SELECT {updated_fields_sql()} FROM {target} t LEFT JOIN ({source}) w ON w.id = t.id"


def insert_unmatched_sql(target: str, source: str) -> str:
    return f"SELECT {FIELDS} FROM ({source}) w ANTI JOIN {target} t ON w.id = t.id"


def upsert_sql(target: str, source: str) -> str:
    return f"{update_matched_sql(target, source)} UNION ALL {insert_unmatched_sql(target, source)}"


def batch_states_sql(
    initial_table: str, source: str, batch_col: str, row_filter: str = "true"
) -> str:
    """Build a query for the table state after each ``step``, merging one source batch per step.

    Each step keeps only rows matching ``row_filter``. A sentinel row tracks the step number so
    that the recursion continues even when the table is empty.
    """
    return f"""
    WITH RECURSIVE winners AS MATERIALIZED (
        SELECT dense_rank() OVER (ORDER BY {batch_col}) AS step, {FIELDS} FROM ({source})
    ), last AS (
        SELECT coalesce(max(step), 0) FROM winners
    ), states AS (
        (SELECT 0::BIGINT AS step, true AS is_row, {FIELDS} FROM {initial_table}
         UNION ALL
         SELECT 0, false, NULL, NULL, NULL, NULL, NULL)
        UNION ALL
        SELECT * FROM (
            SELECT t.step + 1 AS step, t.is_row, {updated_fields_sql()}
            FROM states t LEFT JOIN winners w ON w.step = t.step + 1 AND w.id = t.id
            UNION ALL
            SELECT step, true, {FIELDS} FROM winners w ANTI JOIN states t ON w.id = t.id
            WHERE step IN (SELECT step + 1 FROM states WHERE NOT is_row)
        ) WHERE step <= (FROM last) AND {row_filter}
    )
    SELECT step, (FROM last) - step AS steps_left, {FIELDS} FROM states WHERE is_row
    """


LATEST_RECORDS_PER_BATCH = latest_per_key_sql("user_records", key="batch_no, id")
EMPTY_PROFILES = "(FROM user_profiles LIMIT 0)"


def record_batch_states_sql(initial_table: str, row_filter: str = "true") -> str:
    return batch_states_sql(
        initial_table, LATEST_RECORDS_PER_BATCH, "batch_no", row_filter
    )
