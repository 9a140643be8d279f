from collections import defaultdict
from random import Random

import numpy as np
import pytest

from freshtable.llm import line_dedup, queries
from freshtable.llm.line_dedup import BROADCAST_INDEX_BYTES, drop_common_lines
from freshtable.llm.line_index import build_line_index
from freshtable.llm.perfect_hash import PerfectHash
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    id_order,
    make_edge_case_documents,
)

PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "broadcast_bytes", [BROADCAST_INDEX_BYTES, -1]
)


def key_of(line: str) -> str:
    return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))


def reference_line_dedup(rows: list[tuple], min_documents: int = 2) -> list[tuple]:
    doc_ids_by_key = defaultdict(list)
    for doc_id, text in rows:
        for key in set(map(key_of, (text or "").split("\n"))):
            doc_ids_by_key[key].append(doc_id)

    def should_keep(doc_id: int | None, key: str) -> bool:
        is_common = len(key) >= 10 and len(doc_ids_by_key[key]) >= min_documents
        return not is_common or doc_id == min(doc_ids_by_key[key], key=id_order)

    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, key_of(line))]
        results.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return results


def make_repeated_lines_corpus() -> list[tuple]:
    rng = Random(1)
    frequent_lines = [
        "All rights reserved",
        " ALL RIGHTS RESERVED\r",
        " all rights reserved",
    ]
    boundary_lines = ["", "é" * 9, "é" * 10, "É" * 10, "123456789", "1234567890"]

    def make_line() -> str:
        numbered_line = f"line number {rng.randrange(600)}"
        return rng.choice(
            [rng.choice(frequent_lines), rng.choice(boundary_lines), numbered_line]
        )

    return [
        (n, "\n".join(make_line() for _ in range(rng.randint(1, 9))))
        for n in range(100, 400)
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(1).integers(0, 2**64, (count, 2), dtype=np.uint64)
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * perfect_hash.words.nbytes <= 4 * count + 256
    assert all(-1 <= slot < count for slot in perfect_hash.slots(keys + 1))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        PerfectHash.build(np.ones((2, 2), np.uint64))


@PARAMETRIZE_JOIN_STRATEGIES
def test_keeps_common_line_only_in_first_document(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(line_dedup, "_PROBES_PER_REPLICA", 50)
    rows = make_repeated_lines_corpus() + make_edge_case_documents()
    deduped_df = drop_common_lines(
        make_documents_df(spark, rows), broadcast_bytes=broadcast_bytes
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped", "lines"),
        [(*row, "extra") for row in reference_line_dedup(rows)],
    )


def test_index_is_reusable_with_other_thresholds_and_new_documents(spark):
    rows = make_repeated_lines_corpus()
    index = build_line_index(make_documents_df(spark, rows))
    new_row = (999, "a line never seen\nall rights reserved")
    deduped_df = drop_common_lines(
        make_documents_df(spark, [*rows, new_row]), index, min_documents=4
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped"),
        [*reference_line_dedup(rows, 4), (999, "a line never seen", 2, 1)],
    )


@PARAMETRIZE_JOIN_STRATEGIES
@pytest.mark.parametrize("rows", [[], [(1, "a line of its own")]])
def test_empty_index_drops_no_lines(spark, rows, broadcast_bytes):
    deduped_df = drop_common_lines(
        make_documents_df(spark, rows), broadcast_bytes=broadcast_bytes
    )
    assert_rows_equal(deduped_df.select("doc_id", "text"), rows)
