"""DuckDB reference SQL for the queries in ``freshtable.queries.warehouse``."""

_TARGET_FILE_BYTES = 134_217_728

_SNAPSHOTS = """(
SELECT *,
       row_number() OVER (
           PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC
       ) = 1 AS is_current,
       NOT is_current AND committed_at < TIMESTAMPTZ '2025-03-14 23:59:30Z' AS expires
FROM table_snapshots
)"""

_FILES = f"(FROM snapshot_files JOIN {_SNAPSHOTS} USING (snapshot_id))"

FRAGMENTED_PARTITIONS = f"""
SELECT *, greatest(1, (small_bytes + {_TARGET_FILE_BYTES - 1}) // {_TARGET_FILE_BYTES}) AS target_files
FROM (
    SELECT table_name, ts_day, key_bucket, count(*) AS file_count,
           count(*) FILTER (file_size < {_TARGET_FILE_BYTES}) AS small_files,
           (sum(file_size) FILTER (file_size < {_TARGET_FILE_BYTES}))::BIGINT AS small_bytes,
           (sum(record_count) FILTER (file_size < {_TARGET_FILE_BYTES}))::BIGINT AS small_records
    FROM {_FILES} WHERE is_current GROUP BY ALL
)
WHERE small_files >= 2
"""

FILES_TO_COMPACT = f"""
SELECT table_name, ts_day, key_bucket, file_path, file_size
FROM {_FILES} WHERE is_current AND file_size < {_TARGET_FILE_BYTES}
QUALIFY count(*) OVER (PARTITION BY table_name, ts_day, key_bucket) >= 2
"""

EXPIRY_DECISIONS = f"""
SELECT snapshot_id, table_name, committed_at,
       CASE WHEN is_current THEN 'current' WHEN expires THEN 'expire' ELSE 'keep' END AS decision,
       count(file_path) AS file_count, coalesce(sum(file_size), 0)::BIGINT AS total_bytes
FROM {_SNAPSHOTS} LEFT JOIN snapshot_files USING (snapshot_id)
GROUP BY ALL
"""

EXPIRED_FILES = f"""
SELECT file_path,
       if(file_path IN (SELECT list_path FROM table_snapshots), 'list', 'data') AS kind,
       last_used_at, file_size AS stored_bytes
FROM (
    SELECT file_path, max(committed_at) AS last_used_at
    FROM (
        SELECT file_path, committed_at, expires FROM {_FILES}
        UNION ALL
        SELECT list_path, committed_at, expires FROM {_SNAPSHOTS}
    )
    GROUP BY ALL HAVING bool_and(expires)
) LEFT JOIN storage_objects USING (file_path)
"""

ORPHAN_FILES = """
SELECT file_path, split_part(file_path, '/', 2) AS table_name, file_size, modified_at
FROM storage_objects
WHERE regexp_matches(file_path, '^db/[^/]*/data/')
  AND split_part(file_path, '/', 2) IN (SELECT table_name FROM table_snapshots)
  AND file_path NOT IN (SELECT file_path FROM snapshot_files)
  AND file_path NOT IN (SELECT list_path FROM table_snapshots)
  AND modified_at < TIMESTAMPTZ '2025-03-12 00:00:00Z'
"""

MISSING_OR_MISMATCHED_FILES = f"""
SELECT table_name, file_path, if(o.file_size IS NULL, 'missing', 'size_differs') AS problem,
       o.file_size AS stored_bytes, count(*) AS snapshot_count,
       bool_or(is_current) AS breaks_current
FROM {_FILES} f LEFT JOIN storage_objects o USING (file_path)
WHERE o.file_size IS DISTINCT FROM f.file_size
GROUP BY ALL
"""

STORAGE_USAGE = f"""
SELECT folder, category, count(*) AS file_count, sum(file_size)::BIGINT AS total_bytes,
       min(modified_at) AS oldest_at
FROM (
    SELECT *, CASE WHEN file_path LIKE 'db/%/%' THEN split_part(file_path, '/', 2) END AS folder,
        CASE WHEN file_path IN (SELECT file_path FROM {_FILES} WHERE is_current) THEN 'live'
             WHEN file_path IN (SELECT file_path FROM snapshot_files) THEN 'history'
             WHEN file_path IN (SELECT list_path FROM table_snapshots) THEN 'metadata'
             WHEN starts_with(file_path, 'checkpoints/') THEN 'checkpoint'
             ELSE 'unreferenced' END AS category
    FROM storage_objects
)
GROUP BY ALL
"""

FILE_CHURN = """
WITH inherited AS (
    SELECT s.snapshot_id, file_path, file_size AS old_size
    FROM table_snapshots s JOIN snapshot_files f ON f.snapshot_id = s.parent_id
), churn AS (
    SELECT snapshot_id,
           count(file_size) FILTER (old_size IS NULL) AS files_added,
           coalesce(sum(file_size) FILTER (old_size IS NULL), 0)::BIGINT AS bytes_added,
           count(old_size) FILTER (file_size IS NULL) AS files_removed,
           coalesce(sum(old_size) FILTER (file_size IS NULL), 0)::BIGINT AS bytes_removed,
           count(file_size) FILTER (old_size IS NOT NULL) AS files_kept
    FROM table_snapshots
    LEFT JOIN (FROM snapshot_files FULL JOIN inherited USING (snapshot_id, file_path))
        USING (snapshot_id)
    WHERE parent_id IS NULL OR parent_id IN (SELECT snapshot_id FROM table_snapshots)
    GROUP BY ALL
)
SELECT snapshot_id, table_name, operation, churn.* EXCLUDE (snapshot_id)
FROM table_snapshots LEFT JOIN churn USING (snapshot_id)
"""

ANCESTRY = f"""
WITH RECURSIVE chain AS (
    SELECT snapshot_id, table_name, parent_id, [snapshot_id] AS visited
    FROM {_SNAPSHOTS} WHERE is_current
    UNION ALL
    SELECT s.snapshot_id, s.table_name, s.parent_id, list_append(visited, s.snapshot_id)
    FROM chain c JOIN table_snapshots s
        ON s.snapshot_id = c.parent_id AND s.table_name = c.table_name
    WHERE NOT list_contains(visited, s.snapshot_id)
)
SELECT snapshot_id, s.table_name, len(visited) - 1 AS steps_back,
       visited IS NOT NULL AS is_ancestor
FROM table_snapshots s LEFT JOIN chain USING (snapshot_id)
"""

BUCKET_SKEW = f"""
SELECT table_name, count(*) AS buckets_used, sum(records)::BIGINT AS total_records,
       first(key_bucket ORDER BY records DESC, key_bucket) AS top_bucket,
       max(records)::BIGINT AS top_records, 16 * top_records / nullif(total_records, 0) AS skew
FROM (
    SELECT table_name, key_bucket, sum(record_count) AS records
    FROM {_FILES} WHERE is_current AND key_bucket IS NOT NULL GROUP BY ALL
)
GROUP BY table_name
"""

FILE_SIZE_MODEL = f"""
SELECT *, CASE WHEN bytes_per_record > 0 THEN ({_TARGET_FILE_BYTES} - base_bytes) / bytes_per_record END
              AS target_records
FROM (
    SELECT table_name, count(*) AS file_count,
           if(count(DISTINCT records) > 1, regr_intercept(bytes, records), NULL) AS base_bytes,
           if(count(DISTINCT records) > 1, regr_slope(bytes, records), NULL) AS bytes_per_record
    FROM (
        SELECT table_name, file_path, max(file_size) AS bytes, max(record_count) AS records
        FROM {_FILES} GROUP BY ALL
    )
    GROUP BY ALL
)
"""
