"""Small synthetic datasets that cover edge cases while respecting their declared keys.

They include corrupted payloads, overlapping and reversed offset ranges, cyclic or cross-table
snapshot parents, files shared between tables, similarly named folders, and boundary values.
"""

from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from freshtable.plans.compaction import TARGET_FILE_BYTES
from freshtable.sources.datasets import SCHEMAS
from tests.builders import (
    Profile,
    make_arrow_table,
    march_day,
    make_payload,
    make_random_users,
)

TABLES = ["users", "users_eu", "users eu", "users%20eu", "data", ""]
PATHS = [
    *(
        f"db/{name}/data/part-{number}"
        for name in [*TABLES, "dropped"]
        for number in range(9)
    ),
    *("db/users/data_old/a", "db/users/data", "db/users/data/", "db/users", "db/", ""),
    *(
        "checkpoints/users/data/a",
        "checkpoints",
        "x/db/users/data/a",
        "DB/users/data/a",
    ),
]
FILE_SIZES = [
    0,
    1,
    5000,
    *(TARGET_FILE_BYTES // n + delta for n in (1, 2, 4) for delta in (-1, 0, 1)),
]
ONE_MICROSECOND = timedelta(microseconds=1)


def write_datasets(output_dir: Path, seed: int | None) -> str:
    """Write each dataset to `output_dir` as Parquet. If `seed` is None, the datasets are empty."""
    datasets = _make_datasets(Random(seed))
    for name, schema in SCHEMAS.items():
        rows = [] if seed is None else datasets[name]
        pq.write_table(make_arrow_table(schema, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_datasets(rng: Random) -> dict[str, list[tuple]]:
    record_ids = rng.sample(range(-500, 500), 120)
    return {
        "user_messages": _make_messages(rng),
        "batch_offsets": _make_offset_ranges(rng),
        "user_records": [
            (record_id, rng.choice([-3, 0, 8]), *record)
            for record_id, record in zip(record_ids, _make_users(rng, len(record_ids)))
        ],
        "user_profiles": _make_users(rng, 40),
        "legacy_profiles": [record[:3] for record in _make_users(rng, 12)],
        "table_snapshots": _make_snapshots(rng),
        "snapshot_files": _make_snapshot_files(rng),
        "storage_objects": [
            (
                path,
                rng.choice(FILE_SIZES),
                rng.choice(
                    [march_day(1), march_day(12) - ONE_MICROSECOND, march_day(12)]
                ),
            )
            for path in PATHS
            if rng.random() < 0.9
        ],
    }


def _make_users(rng: Random, count: int) -> list[Profile]:
    emails = [
        None,
        "",
        "  ",
        "none",
        "a@example.com",
        " A@example.com",
        "b@example.com",
    ]
    return [
        record._replace(email=rng.choice(emails)) if rng.random() < 0.2 else record
        for record in make_random_users(rng, count, keys=30)
    ]


def _make_messages(rng: Random) -> list[tuple]:
    overrides = [
        {"id": 7},
        {"age": "3"},
        {"age": 2.5},
        {"ID": [1]},
        {"signup_ts": "2025-03-04"},
    ]
    overrides += [
        {"signup_ts": "2025-03-04 10:00:00+01:00"},
        {"signup_ts": 1741000000000},
    ]
    timestamps = [
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
        march_day(2),
        march_day(12) - ONE_MICROSECOND,
        march_day(12),
        march_day(15),
    ]
    offsets = [*range(-3, 60), 2**18 - 1, 2**18, 2**40]
    rows = []
    for record in _make_users(rng, 150):
        value = make_payload(
            record, **(rng.choice(overrides) if rng.random() < 0.2 else {})
        )
        if rng.random() < 0.1:
            value = rng.choice([None, b"", b"[]", b"\xff", value[:-1]])
        key = rng.choice([None, b"", *[str(record.id).encode()] * 6])
        msg_ts = rng.choice(
            [*timestamps, *(march_day(8 + half_days / 2) for half_days in range(14))]
        )
        rows.append((rng.choice(offsets), rng.choice([0, 0, 1, 5]), msg_ts, key, value))
    messages = list({row[:2]: row for row in rows}.values())
    return messages + rng.choices(messages, k=10) + messages[:1] * 40


def _make_offset_ranges(rng: Random) -> list[tuple]:
    return [
        (
            batch_id,
            partition,
            start,
            start + length,
            march_day(9),
            rng.choice([None, march_day(9), march_day(13)]),
        )
        for batch_id in range(-2, 10)
        for partition in rng.sample([0, 1, 2], 2)
        for start, length in [(rng.randint(-5, 30), rng.choice([-2, 0, 1, 8, 20]))]
    ]


def _make_snapshots(rng: Random) -> list[tuple]:
    cutoff = march_day(15) - timedelta(seconds=30)
    table_by_snapshot = {
        snapshot_id: rng.choice(TABLES) for snapshot_id in range(-5, 45)
    }
    rows = []
    for snapshot_id, table_name in table_by_snapshot.items():
        same_table_ids = [
            other_id
            for other_id in table_by_snapshot
            if table_by_snapshot[other_id] == table_name
        ]
        parent_id = rng.choice(
            [None, 99, rng.choice(list(table_by_snapshot)), *same_table_ids * 2]
        )
        committed_at = rng.choice(
            [
                march_day(1),
                march_day(1),
                cutoff - ONE_MICROSECOND,
                cutoff,
                march_day(16),
            ]
        )
        list_path = rng.choice(
            [rng.choice(PATHS), f"db/{table_name}/lists/{snapshot_id // 2}"]
        )
        rows.append(
            (snapshot_id, table_name, parent_id, committed_at, "append", list_path)
        )
    return rows


def _make_snapshot_files(rng: Random) -> list[tuple]:
    candidate_paths = rng.sample(PATHS, len(PATHS) // 2)
    partitions = [
        (None, None),
        (None, 3),
        (march_day(1).date(), None),
        (march_day(1).date(), 0),
    ]
    return [
        (
            snapshot_id,
            path,
            rng.choice(FILE_SIZES),
            record_count,
            *rng.choice(partitions),
        )
        for snapshot_id in range(-5, 48)
        for path in rng.sample(candidate_paths, rng.choice([0, 1, 2, 12]))
        for record_count in [rng.choice([0, 0, 10, 7000])]
    ]
