"""Topics of keyed messages, backed by Kafka or by a directory of Parquet files.

Both backends return rows in ``MESSAGE_SCHEMA`` and publish rows of ``msg_key``, ``msg_value`` and
``send_order``, so every job works with either.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from freshtable.operators.running import SUM, with_running_aggregate
from freshtable.session import scoped_settings
from freshtable.sources.parquet import fill_folder, estimate_input_bytes, read_files
from freshtable.sources.storage import Storage, escape_glob

MESSAGE_SCHEMA = "msg_offset BIGINT, msg_partition BIGINT, msg_ts TIMESTAMP, msg_key BINARY, msg_value BINARY"
POSITION = ("msg_partition", "msg_offset")

# Default micro-batch limits, so a failure retries one batch rather than the whole backlog.
MAX_BATCH_BYTES = 8 * 1024**3
MAX_BATCH_MESSAGES = 100_000_000

# A published batch's directory is named after its exclusive end offset.
_PUBLISHED_PREFIX = "published-before-"
_MAX_SPAN = 2**40

# A row group is always read by a single task, however finely Spark splits the Parquet file.
_DEFAULT_ROW_GROUP_BYTES = 128 * 1024**2
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(2 * 1024**2)}
_WRITE_TASKS_PER_CORE = 4


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. ``options`` are passed to Spark's file stream source.

    Unless they set a per-trigger limit, ``batch_bytes`` caps each micro-batch; None is unlimited.
    """

    spark: SparkSession
    location: str
    schema: StructType | str = MESSAGE_SCHEMA
    partitions: int = 12
    options: Mapping[str, str] = field(default_factory=dict)
    batch_bytes: int | None = MAX_BATCH_BYTES

    def __post_init__(self):
        if not self.location:
            raise ValueError("A topic location is required")

    def create(self) -> "FolderTopic":
        """Create the topic directory so a consumer can start before the first message arrives."""
        Storage(self.spark, self.location).make_root()
        return self

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return read_files(self.spark, [escape_glob(self.location)], self.schema)

    def stream(self) -> DataFrame:
        """Stream the topic from its earliest message, unless resuming from a checkpoint."""
        if not Storage(self.spark, self.location).exists():
            raise FileNotFoundError(f"There is no topic at {self.location}")
        reader = self.spark.readStream.schema(self.schema).options(
            **self.consumer_options()
        )
        return reader.parquet(escape_glob(self.location), recursiveFileLookup=True)

    def consumer_options(self) -> dict[str, str]:
        has_trigger_limit = any(
            name.lower().endswith("pertrigger") for name in self.options
        )
        if has_trigger_limit or self.batch_bytes is None:
            return dict(self.options)
        return {"maxBytesPerTrigger": str(self.batch_bytes), **self.options}

    def deliver(self, df: DataFrame, name: str | None = None) -> None:
        """Atomically append rows that already match the topic's schema, without modifying them."""
        storage = Storage(self.spark, self.location)
        staging_dir = storage.new_folder("_delivery-")
        # A time range covers a small part of its source, but should still span several tasks.
        min_partitions = (
            _WRITE_TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        with scoped_settings(
            df.sparkSession, {"spark.sql.files.minPartitionNum": str(min_partitions)}
        ):
            fill_folder(df, storage.url(staging_dir), **_SMALL_ROW_GROUP_OPTIONS)
        if not storage.publish(staging_dir, name or staging_dir.removeprefix("_")):
            raise FileExistsError(
                f"Another sender has delivered {name} to {self.location}"
            )

    def publish(self, messages: DataFrame) -> None:
        """Append messages with offsets after all existing ones. Supports one producer at a time.

        A key always maps to the same partition, where offsets follow ``send_order``. Gaps in
        ``send_order`` are preserved to avoid a sort, unless they could exhaust the offset range.
        """
        start_offset = self.create()._next_offset()
        send_order = col("send_order")
        min_order, max_order, count = messages.agg(
            F.min(send_order), F.max(send_order), F.count("*")
        ).first()
        if not count:
            return
        if max_order - min_order < _MAX_SPAN:
            indexed_df = messages.withColumn("place", send_order - min_order)
            end_offset = start_offset + max_order - min_order + 1
        else:
            indexed_df = with_running_aggregate(
                messages, "place", SUM, lit(1), key=lit(0), order=send_order
            )
            end_offset = start_offset + count
        output_df = indexed_df.select(
            (col("place") + start_offset).alias("msg_offset"),
            pmod(xxhash64("msg_key"), lit(self.partitions)).alias("msg_partition"),
            current_timestamp().alias("msg_ts"),
            "msg_key",
            "msg_value",
        )
        self.deliver(output_df, f"{_PUBLISHED_PREFIX}{end_offset}")

    def _next_offset(self) -> int:
        """Return the next offset, scanning only entries whose name doesn't encode an end offset."""
        storage = Storage(self.spark, self.location)
        names = storage.children()
        end_offsets = [
            int(name.removeprefix(_PUBLISHED_PREFIX))
            for name in names
            if name.startswith(_PUBLISHED_PREFIX)
        ]
        if paths_to_scan := [
            escape_glob(name)
            for name in names
            if not name.startswith(_PUBLISHED_PREFIX)
        ]:
            delivered_df = read_files(
                self.spark, map(storage.pattern, paths_to_scan), self.schema
            )
            end_offsets += delivered_df.agg(zeroifnull(F.max("msg_offset") + 1)).first()
        return max(end_offsets, default=0)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` connector, which receives ``options``."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if not (self.servers and self.name):
            raise ValueError("Bootstrap servers and a topic name are required")

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return from_kafka(
            self.spark.read.load(format="kafka", **self.consumer_options())
        )

    def stream(self) -> DataFrame:
        """Stream the topic from its earliest message, unless resuming from a checkpoint."""
        return from_kafka(
            self.spark.readStream.load(format="kafka", **self.consumer_options())
        )

    def publish(self, messages: DataFrame) -> None:
        """Send messages in ``send_order`` per key, and wait until all are acknowledged."""
        to_kafka(messages).write.save(format="kafka", **self.producer_options())

    def consumer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Otherwise a single task reads and decodes each Kafka partition, regardless of skew.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            "maxOffsetsPerTrigger": str(MAX_BATCH_MESSAGES),
            **self.options,
        }

    def producer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.enable.idempotence": "true",
            **self.options,
        }


Topic = FolderTopic | KafkaTopic


def repartition_if_needed(messages: DataFrame) -> DataFrame:
    """Repartition messages across all cores if most cores would otherwise be idle.

    Decoding costs several times as much as a shuffle, so this pays off for a few large files.
    Most splits of such files are empty, so only one active task is counted per file or
    default-sized row group. A micro-batch doesn't expose its input files, so only its size is used.
    """
    num_cores = messages.sparkSession.sparkContext.defaultParallelism
    active_tasks = messages.rdd.getNumPartitions()
    input_bytes = estimate_input_bytes(messages)
    if (
        input_bytes is not None
        and (row_groups := input_bytes // _DEFAULT_ROW_GROUP_BYTES) < num_cores
    ):
        active_tasks = min(active_tasks, max(1, row_groups, len(messages.inputFiles())))
    return messages.repartition(num_cores) if 2 * active_tasks < num_cores else messages


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("msg_partition"),
        col("timestamp").alias("msg_ts"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to rows for Spark's Kafka sink.

    A broker only preserves ordering per producer, so each key is sent by a single task.
    Messages with a null key need no ordering and are salted across all tasks.
    """
    null_key_salt = when(col("msg_key").isNull(), col("send_order"))
    return (
        messages.repartition("msg_key", null_key_salt)
        .sortWithinPartitions("send_order")
        .select(col("msg_key").alias("key"), col("msg_value").alias("value"))
    )
