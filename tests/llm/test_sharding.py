import re
from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import pytest
from pyspark.sql.functions import spark_partition_id

from freshtable.llm import queries
from freshtable.llm.sharding import assign_shards, write_shards
from tests.builders import make_df
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    make_edge_case_documents,
)


def get_size_bytes(text: str | None) -> int:
    return len((text or "").encode()) + 1


def assert_balanced(assignments: list[tuple], num_shards: int) -> None:
    """Assert that (size, shard, slot) rows form size-balanced shards with contiguous slots."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for size, shard, slot in assignments:
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += size
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    target_size = shard_sizes.total() / num_shards
    max_row_size = max(size for size, _, _ in assignments)
    assert all(
        abs(shard_sizes[shard] - target_size) <= max_row_size + 0.005 * target_size
        for shard in range(num_shards)
    )


def test_shards_are_balanced_despite_skew(spark):
    rng = Random(1)
    texts = ["hot " * 30] * 3000 + [
        f"{n % 5000} " * rng.choice([1, 5, 60]) for n in range(6000)
    ]
    docs_df = make_df(spark, DOCUMENT_SCHEMA, enumerate(texts)).repartition(8)
    sharded_table = assign_shards(docs_df, 7).toArrow()
    assert_rows_equal(sharded_table.select(["doc_id", "text"]), enumerate(texts))
    assert_balanced(collect_rows(sharded_table.select(["size", "shard", "slot"])), 7)

    shards_per_text = Counter(
        text for text, _ in set(collect_rows(sharded_table.select(["text", "shard"])))
    )
    assert (
        shards_per_text[texts[0]] > 1
        and shards_per_text.total() - len(shards_per_text) < 7
    )
    assert_rows_equal(
        assign_shards(docs_df.repartition(3), 7), collect_rows(sharded_table)
    )


@pytest.mark.parametrize("shards", [1, 40])
def test_assigns_shards_to_edge_case_rows(spark, shards):
    rows = make_edge_case_documents()
    sharded_table = assign_shards(make_documents_df(spark, rows), shards).toArrow()
    expected = [(doc_id, text, get_size_bytes(text), "extra") for doc_id, text in rows]
    assert_rows_equal(
        sharded_table.select(["doc_id", "text", "size", "range"]), expected
    )
    assert_balanced(
        collect_rows(sharded_table.select(["size", "shard", "slot"])), shards
    )


def test_shuffles_once_with_contiguous_slots_per_partition(spark, capsys):
    docs_df = spark.range(4000).selectExpr("id AS doc_id", "md5(string(id)) AS text")
    sharded_df = assign_shards(docs_df, 2).select("shard", "slot", spark_partition_id())
    sharded_df.explain()
    assert len(re.findall(r"\bExchange ", capsys.readouterr().out)) == 1
    partition_ids = [
        partition_id for _, _, partition_id in sorted(collect_rows(sharded_df))
    ]
    assert (
        partition_ids == sorted(partition_ids)
        and max(Counter(partition_ids).values()) < 1.5 * 4000 / 8
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_documents_df(spark, []), 4).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), 0)


def test_output_is_partitioned_by_shard(spark, tmp_path):
    rows = [(n, f"text {n}") for n in range(100)]
    output_path = tmp_path / "shards"
    write_shards(make_df(spark, DOCUMENT_SCHEMA, rows), str(output_path), 3)
    assert len(list(output_path.glob("shard=*"))) == 3
    assert_rows_equal(
        spark.read.parquet(str(output_path)).select("doc_id", "text"), rows
    )
