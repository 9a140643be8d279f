"""Queries that run each operator on a full table and reduce its output to counts and checksums.

Each query takes a session and a directory containing ``documents.parquet`` or ``pages.parquet``.
Queries that tokenise load their vocabulary from ``tokenizer_dir``, which defaults to the
``TOKENIZER_DIR`` environment variable.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from freshtable.llm import (
    bpe,
    exact_dedup,
    html_text,
    jaccard,
    line_dedup,
    packing,
    pii,
    quality,
    sharding,
    warc,
)
from freshtable.llm.rows import repartition_if_few_files, text_or_empty
from freshtable.sources.datasets import dataset_location
from freshtable.sources.scratch import scratch_location
from freshtable.sources.storage import escape_glob

SHARDS = 16
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# PII kinds that are detected by pattern alone, without surrounding context.
_CONTEXT_FREE_PII_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(dataset_location(data_dir, name)))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    docs = repartition_if_few_files(read_table(spark, data_dir, "documents"))
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_and_split(docs, tokenizer_path, END_OF_DOCUMENT_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard >= 0.75 on five-word shingles."""
    components = jaccard.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size.

    ``law`` identifies the balancing guarantee. It does not cover reassignment when a shard is
    added, so ``grown_shard`` is null.
    """
    return sharding.assign_shards(
        read_table(spark, data_dir, "documents"), SHARDS
    ).select(
        "doc_id",
        "size",
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate and markup."""
    extracted = html_text.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its document-level and host-level results."""
    docs = repartition_if_few_files(read_table(spark, data_dir, "documents"))
    return quality.evaluate_quality(docs).drop("row_key")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates (lowest id wins) and hash the rest."""
    deduplicated = line_dedup.drop_common_lines(
        read_table(spark, data_dir, "documents")
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).drop("row_key")


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the context-free kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    return pii.find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _CONTEXT_FREE_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*_CONTEXT_FREE_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.from_file(
        tokenizer_file(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    docs = repartition_if_few_files(read_table(spark, data_dir, "documents"))
    return bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads and read them back."""
    location = scratch_location(spark, "archives")
    warc.archive_pages(
        read_table(spark, data_dir, "pages"), location, datetime.now(UTC)
    )
    return warc.list_pages(warc.read_archives(spark, location))
