"""Schema, partition layout and merge rules for the user profile table."""

from dataclasses import replace

from pyspark.sql.types import IntegerType, StringType, StructType, TimestampType

from freshtable.operators.merge import MergeRule
from freshtable.sources.topics import POSITION
from freshtable.tables.layout import Layout

TABLE_NAME = "db.users"
KEY = "id"
VERSION = "signup_ts"
INVALID_CONDITION = "age < 0"

# The original schema had three columns; the other two were added through schema evolution.
LEGACY_SCHEMA = (
    StructType()
    .add("id", StringType())
    .add("name", StringType())
    .add("email", StringType())
)
ADDED_SCHEMA = StructType().add("signup_ts", TimestampType()).add("age", IntegerType())
SCHEMA = StructType([*LEGACY_SCHEMA, *ADDED_SCHEMA])
FIELDS = tuple(SCHEMA.names)

LAYOUT = Layout(time_column=VERSION, key=KEY, buckets=16)
LEGACY_LAYOUT = replace(LAYOUT, time_column=None)

# Upsert: update if strictly newer, insert if absent. Ties within a batch go to the first one sent.
RECORD_RULE = MergeRule(KEY, VERSION, arrival=("record_id",))
MESSAGE_RULE = MergeRule(KEY, VERSION, arrival=POSITION)

# With this rule, the result depends only on the set of merged messages, not on ordering, batch
# boundaries or redeliveries, so a topic can always be replayed from the beginning.
ORDER_INDEPENDENT_RULE = replace(
    MESSAGE_RULE, undated_is_oldest=True, remember_arrival=True, insert_null_key=False
)


def select_schema(*names: str) -> StructType:
    """Return a subset of the profile schema, for jobs that only need to decode those fields."""
    return StructType([SCHEMA[name] for name in names])
