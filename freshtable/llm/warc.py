"""Read and write WARC archives as DataFrames of payload chunks.

Payloads are split into rows of ``record_id``, ``chunk_no`` and ``data``. Readers and writers buffer
only a few chunks and update digests incrementally, so memory use stays low for any record size.

Executors access the archives through PyArrow filesystems: a shared directory, HDFS, S3 or GCS.
"""

import gzip
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from io import BufferedReader
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    isnull,
    least,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from freshtable.llm.batches import split_large_batches
from freshtable.llm.rows import get_shuffle_partitions, text_or_empty
from freshtable.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    Chunk,
    read_chunks,
    write_record,
)
from freshtable.operators.joins import lookup_join
from freshtable.sources.scratch import materialize
from freshtable.sources.storage import Storage
from freshtable.workers import ship_library

CHUNK_BYTES = 64 * 1024
# Approximate maximum uncompressed size of an archive. Each archive is read by a single task.
ARCHIVE_BYTES = 4 * 1024**3

_MOST_CROWDED_PAYLOADS = 100_000
_REPEATS_PER_BLOCK = 10_000
_BUFFER_BYTES = 1024 * 1024
_ROW_OVERHEAD_BYTES = 512
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "is_last": pa.bool_(),
        "fields": pa.map_(pa.string(), pa.string()),
    }
)


def archive_pages(
    pages: DataFrame,
    location: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> int:
    """Write each page's ``html`` as a WARC record in a new directory and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    highest ``page_id`` becomes the response record and the rest become revisit records. Null IDs
    rank lowest. The ID is stored in the ``WARC-Page-ID`` field.

    A null ``html`` is written as an empty payload, and a null or empty ``url`` as ``about:blank``.
    Rows with the same ID, URL and HTML each get a record under the same rule, with a record ID
    derived from their occurrence number. Other columns are ignored. Empty input produces an empty
    directory.
    """
    payload = text_or_empty("html").cast("binary")
    records = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        # Compare payloads by SHA-256, since SHA-1 is vulnerable to collision attacks.
        sha2(payload, 256).alias("content"),
    ).withColumn(
        "record_id", _deterministic_uuid(to_json(struct("page_id", "url", "content")))
    )
    metadata_cols = {"size": length("payload").cast("bigint"), "sha1": sha1("payload")}
    metadata = records.withColumns(metadata_cols).drop("payload")
    capture_counts = metadata.groupBy(*metadata.columns).agg(count("*").alias("copies"))
    captures = materialize(capture_counts, "captures")
    originals = materialize(
        _find_original_records(captures, min_revisit_bytes), "originals"
    )

    payloads = _drop_skewed_revisits(records, originals).select("record_id", "payload")
    if min_revisit_bytes:
        payloads = payloads.union(
            _non_revisit_duplicates(records, captures, min_revisit_bytes)
        )

    last_chunk = greatest(ceil(length("payload") / chunk_bytes) - 1, lit(0)).cast("int")
    data = substring("payload", col("chunk_no") * chunk_bytes + 1, lit(chunk_bytes))
    exploded = payloads.withColumn(
        "chunk_no", explode_outer(sequence(lit(0), last_chunk))
    )
    chunks = exploded.select("record_id", "chunk_no", data.alias("data"))
    headers = _build_headers(
        captures.drop("copies").unionByName(_expand_duplicate_captures(captures)),
        originals,
    )
    return write_archives(headers, chunks, location, captured_at, archive_bytes)


def write_archives(
    headers: DataFrame,
    chunks: DataFrame,
    location: str,
    captured_at: datetime,
    archive_bytes: int = ARCHIVE_BYTES,
) -> int:
    """Stream records to a new directory, one archive per task, and return the record count.

    ``headers`` has one row per record: ``record_id``, ``page_id``, ``url``, the payload's ``size``
    and hex ``sha1``, and, for revisits, the ``record_id`` and ``url`` of the ``original``.
    Revisits need no chunks. Records are partitioned so that each task writes at most roughly
    ``archive_bytes``. Each archive is written to a temporary file and renamed on completion; a
    retried task overwrites it.
    """
    spark = headers.sparkSession
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    storage = Storage(spark, location)
    if storage.exists():
        raise FileExistsError(f"{location} exists already")
    storage.make_root()
    ship_library(spark)
    root = quote(storage.root, safe="/:@")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in split_large_batches(batches) for row in batch.to_pylist()
        )
        if first_row := next(rows, None):
            name = f"part-{TaskContext.get().partitionId():05}.warc.gz"
            record_count = _write_file(root, name, chain([first_row], rows), date)
            yield pa.record_batch({"records": [record_count]})

    record_bytes = (
        when(isnull("original"), col("size")).otherwise(0) + _ROW_OVERHEAD_BYTES
    )
    (total_bytes,) = headers.agg(zeroifnull(F.sum(record_bytes))).first()
    record_counts = (
        headers.unionByName(chunks, allowMissingColumns=True)
        .repartition(_archive_count(spark, total_bytes, archive_bytes), "record_id")
        .sortWithinPartitions(
            xxhash64("record_id"), "record_id", asc_nulls_first("chunk_no")
        )
        .mapInArrow(write_partition, "records BIGINT")
    )
    return record_counts.agg(zeroifnull(F.sum("records"))).first()[0]


def read_archives(
    spark: SparkSession, location: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Recursively read a directory's ``.warc`` and ``.warc.gz`` files into one row per chunk.

    Each row has ``archive``, ``record_id``, ``chunk_no`` and ``data``, plus the payload's
    cumulative length (``bytes_so_far``) and Base32 SHA-1 (``digest_so_far``) through that chunk.
    The ``is_last`` row therefore describes the whole payload, and also holds the record's header
    ``fields``. HTTP headers are excluded from the payload. A corrupt archive fails the job.
    """
    ship_library(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for url in (url for batch in batches for url in batch["url"].to_pylist()):
            file_system, path = _resolve_filesystem(url)
            with file_system.open_input_stream(path, compression=None) as source:
                stream = (
                    gzip.GzipFile(fileobj=source) if path.endswith(".gz") else source
                )
                reader = BufferedReader(stream, _BUFFER_BYTES)
                yield from _to_batches(url, read_chunks(reader, chunk_bytes))

    file_reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = file_reader.load(Storage(spark, location).pattern(""), "binaryFile")
    urls = files.select(col("_metadata.file_path").alias("url"))
    return urls.mapInArrow(read_partition, from_arrow_schema(_CHUNK_SCHEMA))


def list_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record, with the size and digest computed on read.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (the response's page ID), ``url`` and ``intact`` (whether the computed digest
    matches the declared one). A revisit whose response is missing has null payload columns and
    is not intact.
    """
    fields = col("fields")
    last_chunks = chunks.where(
        col("is_last") & fields["warc-type"].isin("response", "revisit")
    )
    metadata = last_chunks.select(
        fields["warc-page-id"].try_cast("bigint").alias("page_id"),
        fields["warc-type"].alias("record_type"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-payload-digest"].alias("declared"),
        coalesce(fields["warc-refers-to"], "record_id").alias("response"),
        "bytes_so_far",
        "digest_so_far",
    )
    records = materialize(metadata, "records")
    responses = records.where("record_type = 'response'").select(
        "response",
        col("page_id").alias("response_page"),
        col("bytes_so_far").alias("payload_bytes"),
        col("digest_so_far").alias("payload_digest"),
    )
    return lookup_join(records, responses, "response", "left").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        expr("if(record_type = 'revisit', response_page, NULL)").alias("refers_to"),
        "url",
        expr("(declared = concat('sha1:', payload_digest)) IS TRUE").alias("intact"),
    )


def _find_original_records(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the original record and total size of all copies for each payload with revisits."""
    original = F.max(struct("page_id", "record_id", "url"))
    total_bytes = F.sum(col("size") * col("copies"))
    return (
        captures.where(col("size") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            original.alias("original"),
            F.sum("copies").alias("n"),
            total_bytes.alias("bytes"),
        )
        .where("n > 1")
    )


def _expand_duplicate_captures(captures: DataFrame) -> DataFrame:
    """Return a row with a unique ``record_id`` for each occurrence of a capture after the first.

    Occurrences are generated in blocks, so a heavily duplicated row does not produce an oversized
    array or a skewed task.
    """
    block_starts = sequence(lit(2), col("copies"), lit(_REPEATS_PER_BLOCK))
    block_end = least(col("first") + _REPEATS_PER_BLOCK - 1, col("copies"))
    return (
        captures.where("copies > 1")
        .withColumn("first", explode(block_starts))
        .repartition(
            get_shuffle_partitions(captures.sparkSession), "record_id", "first"
        )
        .withColumn("occurrence", explode(sequence(col("first"), block_end)))
        .withColumn(
            "record_id", _deterministic_uuid(to_json(struct("record_id", "occurrence")))
        )
        .drop("copies", "first", "occurrence")
    )


def _non_revisit_duplicates(
    pages: DataFrame, captures: DataFrame, min_revisit_bytes: int
) -> DataFrame:
    """Return the ``record_id`` and ``payload`` of each duplicate too small to be a revisit."""
    small = captures.where((col("size") < min_revisit_bytes) & (col("copies") > 1))
    duplicate_pages = pages.join(small.select("record_id"), "record_id", "left_semi")
    payloads = duplicate_pages.select("content", "payload").distinct()
    return lookup_join(_expand_duplicate_captures(small), payloads, "content").select(
        "record_id", "payload"
    )


def _build_headers(captures: DataFrame, originals: DataFrame) -> DataFrame:
    is_revisit = col("original.record_id") != col("record_id")
    joined = lookup_join(
        captures, originals.select("content", "original"), "content", "left"
    )
    return joined.withColumn("original", when(is_revisit, col("original"))).drop(
        "content"
    )


def _drop_skewed_revisits(records: DataFrame, originals: DataFrame) -> DataFrame:
    """Drop revisits of the payloads with the largest total size before the shuffle.

    The writer skips any remaining revisit payloads. The broadcast is capped at a fixed number of
    digests and record IDs.
    """
    largest = originals.orderBy(desc("bytes"), "content").limit(_MOST_CROWDED_PAYLOADS)
    lookup = broadcast(
        largest.select("content", col("original.record_id").alias("holder"))
    )
    return records.join(lookup, "content", "left").where(
        "holder IS NULL OR holder = record_id"
    )


def _archive_count(spark: SparkSession, total_bytes: int, archive_bytes: int) -> int:
    """Choose a file count that meets the size limit and keeps parallelism without small files."""
    parallelism = min(get_shuffle_partitions(spark), total_bytes // _BUFFER_BYTES)
    return max(total_bytes // archive_bytes + 1, parallelism)


def _deterministic_uuid(name: Column) -> Column:
    """Derive a version 8 UUID from ``name``, so that IDs are stable across task retries."""
    pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(sha2(name, 256), pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _resolve_filesystem(url: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path, converting Hadoop's ``file:/`` to Arrow's ``file:///``."""
    return FileSystem.from_uri(urlsplit(url).geturl())


def _write_file(root: str, name: str, rows: Iterable[dict], date: str) -> int:
    """Write one archive and return its record count.

    ``rows`` must contain each record's header followed by its chunks in order.
    """
    file_system, directory = _resolve_filesystem(root)
    temp_path = f"{directory}/_{uuid4().hex}.open"
    record_count = 0
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        for _, record_rows in groupby(rows, itemgetter("record_id")):
            header = next(record_rows)
            payload = (
                next(g)["data"] for _, g in groupby(record_rows, itemgetter("chunk_no"))
            )
            block = ((), 0) if header["original"] else (payload, header["size"])
            write_record(
                stream,
                _build_warc_fields(header, date),
                _HTTP_HEAD % header["size"],
                *block,
            )
            record_count += 1
    file_system.move(temp_path, f"{directory}/{name}")
    return record_count


def _build_warc_fields(header: dict, date: str) -> dict[str, str]:
    fields = {
        "WARC-Type": "revisit" if header["original"] else "response",
        "WARC-Record-ID": header["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(header["url"]),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(header['sha1'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if header["page_id"] is not None:
        fields["WARC-Page-ID"] = str(header["page_id"])
    if original := header["original"]:
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = original["record_id"]
        fields["WARC-Refers-To-Target-URI"] = _escape_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    return fields


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode a URL so that a line break cannot inject a header field."""
    return quote(url or "about:blank", safe=_URL_SAFE_CHARS)


def _to_batches(url: str, chunks: Iterable[Chunk]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for fields, chunk_no, data, size, digest, is_last in chunks:
        record_id = fields.get("warc-record-id")
        header = fields if is_last else None
        rows.append((url, record_id, chunk_no, data, size, digest, is_last, header))
        buffered_bytes += len(data) + _ROW_OVERHEAD_BYTES
        if buffered_bytes >= _BUFFER_BYTES:
            yield pa.record_batch(list(zip(*rows)), schema=_CHUNK_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_CHUNK_SCHEMA)
