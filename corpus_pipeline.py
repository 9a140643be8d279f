"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve the input schema, including any extra columns. Empty input
produces empty output.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32

from freshtable.llm import exact_dedup, jaccard, packing, pii, quality
from freshtable.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    read_table,
    tokenizer_file,
)
from freshtable.llm.rows import repartition_if_few_files
from freshtable.session import build_session
from freshtable.sources.parquet import fill_folder
from freshtable.sources.scratch import scratch_location
from freshtable.sources.storage import Storage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents with null, short or repetitive text, or from low-quality sources.

    Rows without a source are evaluated on text only. Duplicate rows are all kept or all dropped.
    """
    return quality.drop_rejected(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, then the smallest ID.

    Null text is treated as empty, null IDs sort last, and duplicate rows are kept at most once.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (0.75 Jaccard threshold, 5-word shingles).

    Texts without words are kept, null IDs sort last, and duplicate rows are kept at most once.
    """
    return jaccard.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and update ``n_chars``.

    No rows are dropped. Rows with no PII or with null text are unchanged.
    """
    return pii.mask_pii(docs, length="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a packed sequence.

    All rows are packed, including duplicates. Null text yields only the end-of-document token.
    """
    chunks = packing.tokenize_and_split(
        docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(chunks).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to ``documents.parquet``, and return the last one's result.

    Each result is written to a folder of the stage's name in ``output``, by default a new place in
    the shared scratch space. A folder gets its name only when it is complete. A run that finds it
    there reuses it, so give each input its own ``output``, and the same one again after a failure.
    """
    storage = Storage(spark, output or scratch_location(spark, "corpus"))
    docs = repartition_if_few_files(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        if not storage.exists(name):
            staging_dir = storage.new_folder(f"_{name}-")
            fill_folder(stage(spark, docs, sf_dir), storage.url(staging_dir))
            storage.publish(staging_dir, name)
        docs = spark.read.parquet(storage.pattern(name))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a folder for the stages' results; finished ones are reused"
    )
    args = parser.parse_args()
    packed_df = run(build_session("corpus pipeline"), args.input, args.output)
    token_count, max_sequence_id = packed_df.agg(
        F.sum("length"), F.max("sequence_id")
    ).first()
    print(
        f"Packed {token_count} tokens into {max_sequence_id + 1} sequences"
        if token_count
        else "No document is left"
    )


if __name__ == "__main__":
    main()
