"""Builders for small test corpora. All texts are synthetic."""

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"

# Names of the operators' output and intermediate columns, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_key key kept size shard slot range position ids spans lines surplus masked count n"
    " offset sequence_id length start content digest host words n_lines record_id a.b `c`"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def make_prose(seed: int, word_count: int, per_line: int = 12) -> str:
    """Generate random text from a vocabulary large enough to avoid repeated word trigrams."""
    rng = Random(seed)
    separators = (
        "\n" if i % per_line == per_line - 1 else " " for i in range(word_count)
    )
    return "".join(
        f"w{rng.randrange(16**4):x}{separator}" for separator in separators
    ).rstrip()


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Null, empty, blank and very long texts; null, repeated and extreme ids; repeated rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, "Zoë's 😀 café ÉTÉ 日本語 \x00 \x1c end\n\n"),
        (6, make_prose(6, 40_000)),
        (7, "x" * 100_000),
        (8, make_prose(8, 60)),
        (8, make_prose(8, 60)),
        (8, make_prose(9, 60)),
        (None, make_prose(10, 60)),
        (None, make_prose(8, 60)),
        (None, None),
        (-(2**63), make_prose(11, 60)),
        (2**63 - 2, make_prose(11, 60)),
    ]


def make_tokenizer_edge_cases() -> list[str]:
    """Generate random strings that exercise a byte-level tokenizer's split rules."""
    rng = Random(1)
    whitespace = [*" \n\t\r\x1c\x85\u00a0\u2003\u2028\u3000", "  "]
    fragments = [*"aZ7.,'-éßà日٣😀\u0301", "'s", "'ll", " the", "<|endoftext|>"]
    return [
        "".join(rng.choices(whitespace + fragments, k=rng.randrange(40)))
        for _ in range(2000)
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a DataFrame with extra columns whose names collide with those the operators use."""
    df = make_df(spark, schema, rows)
    extra_columns = (
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_columns)


def id_order(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0
