"""Builders for small test inputs. All names and addresses are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from freshtable.sources.datasets import SCHEMAS
from freshtable.tables.table import Table


class Profile(NamedTuple):
    id: str | None
    name: str | None
    email: str | None
    signup_ts: datetime | None
    age: int | None


def march_day(day: float) -> datetime:
    """Return the UTC timestamp for a day of March 2025; 1.5 is noon on March 1."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(days=day - 1)


def make_user(
    key: str | None, version_day: float | None, age: int | None = 30
) -> Profile:
    version = None if version_day is None else march_day(version_day)
    return Profile(key, f"User {key}", f"{key}@example.com", version, age)


def make_random_users(rng: Random, count: int, keys: int = 12) -> list[Profile]:
    """Generate profiles with a hot key, near-identical keys, nulls, version ties and duplicates."""
    key_pool = [None, "", " 1", "01", *map(str, range(keys))]
    return [
        make_user(
            "hot" if rng.random() < 1 / 3 else rng.choice(key_pool),
            rng.choice([None, 1, 1.5, 2, 2.5, 3]),
            rng.choice([None, -1, 0, 20, 21, 22]),
        )
        for _ in range(count)
    ]


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_profiles_df(spark: SparkSession, users: Iterable[Profile]) -> DataFrame:
    return make_df(spark, SCHEMAS["user_profiles"], users)


def make_records_df(spark: SparkSession, *batches: Iterable[Profile]) -> DataFrame:
    """Build a DataFrame of record batches, numbered in input order but stored in reverse."""
    batch_rows = [
        (batch_id, *record)
        for batch_id, batch in enumerate(batches)
        for record in batch
    ]
    rows = [(record_id, *row) for record_id, row in enumerate(batch_rows)]
    return make_df(spark, SCHEMAS["user_records"], reversed(rows))


def make_payload(profile: Profile, **overrides) -> bytes:
    version = (
        profile.signup_ts and f"{profile.signup_ts:%Y-%m-%dT%H:%M:%S.%f}"[:-3] + "Z"
    )
    return json.dumps(profile._asdict() | {"signup_ts": version} | overrides).encode()


def make_messages_df(
    spark: SparkSession, values: Iterable[Profile | bytes | None], first_offset: int = 0
) -> DataFrame:
    """Build a DataFrame of messages with null keys at consecutive offsets in partition 0."""
    rows = [
        (
            offset,
            0,
            march_day(10),
            None,
            make_payload(value) if isinstance(value, Profile) else value,
        )
        for offset, value in enumerate(values, first_offset)
    ]
    return make_df(spark, SCHEMAS["user_messages"], rows)
