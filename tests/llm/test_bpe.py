import heapq
from itertools import product
from random import Random

import pytest
import tiktoken

from freshtable.llm import bpe, queries
from freshtable.llm.rank_queue import RankQueue, merge_pairs
from tests.builders import make_df
from tests.comparison import collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    make_tokenizer_edge_cases,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(queries.tokenizer_file(queries.MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": vocabulary.ranks()}
    return tiktoken.Encoding("test", special_tokens={}, **options).encode_ordinary


def reference_bpe_merge(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([byte]) for byte in data]
    while True:
        pairs = (parts[i] + parts[i + 1] for i in range(len(parts) - 1))
        candidates = [
            (ranks[pair], i, pair) for i, pair in enumerate(pairs) if pair in ranks
        ]
        if not candidates:
            return [ranks[part] for part in parts]
        _, i, pair = min(candidates)
        parts[i : i + 2] = [pair]


def test_rank_queue_pop_order_matches_heapq():
    rng = Random(1)
    queue = RankQueue(300_000)
    heap = []
    for _ in range(20_000):
        if heap and rng.random() < 0.5:
            assert queue.pop() == heapq.heappop(heap)
        else:
            rank = rng.choice([0, 63, 64, 4095, 4096, 299_999, rng.randrange(300_000)])
            heapq.heappush(heap, entry := (rank, rng.randrange(50)))
            queue.push(*entry)
        assert bool(queue) == bool(heap)


def test_merge_pairs_matches_reference_with_non_monotonic_ranks():
    rng = Random(1)
    tokens = [
        bytes(token) for size in range(2, 6) for token in product(b"ab", repeat=size)
    ]
    for _ in range(300):
        ranks = {
            token: rank
            for rank, token in enumerate([*rng.sample(tokens, 25), b"a", b"b"])
        }
        data = bytes(rng.choices(b"ab", k=rng.randrange(60)))
        assert merge_pairs(data, ranks, RankQueue(27)) == reference_bpe_merge(
            data, ranks
        )


def test_encode_matches_tiktoken_and_round_trips(spark, vocabulary, ids_of):
    long_word = "".join(Random(1).choices("etaoin", k=100_000))
    rows = make_edge_case_documents() + list(
        enumerate([long_word, *make_tokenizer_edge_cases()], 100)
    )
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), vocabulary), vocabulary
    )
    assert collect_rows(decoded_df.select("doc_id", "ids", "decoded", "words")) == [
        (doc_id, ids_of(text or ""), (text or "").encode(), "extra")
        for doc_id, text in rows
    ]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    a_id = vocabulary.ranks()[b"a"]
    cases = [
        ([a_id, a_id], b"aa"),
        ([], b""),
        (None, None),
        ([a_id, -1], None),
        ([10**6], None),
    ]
    df = make_df(spark, "ids ARRAY<INT>", [(ids,) for ids, _ in cases] + [([None],)])
    assert collect_rows(bpe.decode(df.coalesce(1), vocabulary)) == [
        *cases,
        ([None], None),
    ]


def test_empty_input_returns_no_ids(spark, vocabulary):
    assert bpe.round_trip(make_documents_df(spark, []), vocabulary).isEmpty()
