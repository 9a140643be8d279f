from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import length, xxhash64

from freshtable.llm import exact_dedup, queries
from freshtable.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    id_order,
    make_edge_case_documents,
    split_words,
)


def make_skewed_corpus() -> list[tuple]:
    """Build rows where a third are whitespace variants of one text, with ties for the longest."""
    rng = Random(1)
    hot_rows = [(n, f"the{' ' * rng.randint(0, 3)}same\ntext") for n in range(100, 300)]
    cold_rows = [(n, f"text {rng.randrange(300)}") for n in range(300, 700)]
    return [
        *hot_rows,
        *cold_rows,
        *hot_rows[:9],
        (700, "The same text"),
        (701, "the sametext"),
    ]


def group_by_content(rows: list[tuple]) -> dict[str, list[tuple]]:
    """Group rows by text, ignoring ASCII whitespace, with the row to keep first in each group."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-len(row[1] or ""), id_order(row[0]))):
        groups["".join(split_words(row[1]))].append(row)
    return groups


@pytest.mark.parametrize(
    "digest",
    [xxhash64, lambda content: length(content) % 3],
    ids=["sound", "colliding"],
)
def test_groups_by_content_despite_hash_collisions(spark, digest):
    rows = make_skewed_corpus() + make_edge_case_documents()
    expected = [
        (
            doc_id,
            group[0][0],
            len(group),
            rank == 0,
            sha256(content.encode()).hexdigest(),
        )
        for content, group in group_by_content(rows).items()
        for rank, (doc_id, _) in enumerate(group)
    ]
    actual_df = find_exact_duplicates(
        make_documents_df(spark, rows).repartition(8), digest
    )
    assert_rows_equal(actual_df.drop("row_key"), expected)


@pytest.mark.parametrize("rows_per_salt", [1, 100_000])
def test_dedup_keeps_one_complete_row_per_group(spark, monkeypatch, rows_per_salt):
    monkeypatch.setattr(exact_dedup, "_MOST_ROWS_PER_SALT", rows_per_salt)
    rows = make_skewed_corpus() + make_edge_case_documents()
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(*group[0], "extra") for group in group_by_content(rows).values()]
    assert_rows_equal(deduped_df.select("doc_id", "text", "kept"), expected)


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
