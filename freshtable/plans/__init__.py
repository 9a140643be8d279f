"""Read-only maintenance plans and audits for a single table or an entire warehouse.

Each takes up to three DataFrames:

* ``snapshots``: snapshot_id, table_name, parent_id, committed_at, operation, list_path
* ``files``: snapshot_id, file_path, file_size, record_count, ts_day, key_bucket
* ``objects`` (a storage listing): file_path, file_size, modified_at

``freshtable.tables.inventory`` provides these for a stored table. Paths are compared as exact
strings.
"""
