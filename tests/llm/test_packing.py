from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from freshtable.llm import queries, word_cache
from freshtable.llm.cutting_stock import choose_patterns, solve_relaxation
from freshtable.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from freshtable.llm.word_cache import WordCache, pack_ids
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    make_tokenizer_edge_cases,
)


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    """Tokenize each full text and return (doc_id, start, length, doc_tokens, ids) per piece."""
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.PACKING_TOKENIZER))
    tokenizer.encode_special_tokens = True
    pieces = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(token_ids), capacity):
            piece = token_ids[start : start + capacity]
            pieces.append((doc_id, start, len(piece), len(token_ids), pack_ids(piece)))
    return pieces


def assert_well_packed(packed_table: pa.Table, capacity: int) -> None:
    seq_lengths = defaultdict(int)
    placements = collect_rows(packed_table.select(["sequence_id", "offset", "length"]))
    for seq_id, offset, length in sorted(placements):
        assert offset == seq_lengths[seq_id]
        seq_lengths[seq_id] += length
    assert (
        list(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= capacity
    )
    assert len(seq_lengths) <= 1.01 * sum(seq_lengths.values()) / capacity + 1


@pytest.mark.parametrize("seed", range(20))
def test_patterns_allocate_exactly_one_slot_per_piece(seed):
    rng = Random(seed)
    capacity = rng.randint(1, 120)
    widths = rng.sample(range(1, capacity + 1), rng.randint(1, min(capacity, 40)))
    histogram = {width: rng.choice([1, 7, 1000, 10**10]) for width in widths}
    slot_counts = Counter()
    for pieces, bins in choose_patterns(histogram, capacity):
        assert sum(width * count for width, count in pieces.items()) <= capacity
        slot_counts.update({width: count * bins for width, count in pieces.items()})
    assert slot_counts == histogram


def test_column_generation_finds_optimum_missed_by_first_fit():
    # First-fit decreasing needs 11,000 bins for this input.
    patterns = choose_patterns({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100)
    assert sum(pattern.bins for pattern in patterns) == 9000

    _, bin_counts = solve_relaxation(
        np.array([14, 31, 36, 45]), np.array([211, 395, 610, 97]), 100
    )
    assert bin_counts.sum() == pytest.approx(452.25)


def test_word_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(word_cache, "_CACHE_BYTES", 1000)
    cache = WordCache(lambda words: words)
    texts = make_tokenizer_edge_cases()
    for start in range(0, len(texts), 100):
        batch = texts[start : start + 100]
        assert cache.encode(pa.array(batch)).to_pylist() == [
            text.encode() for text in batch
        ]
        assert cache._known.nbytes <= 1000


def test_packs_each_token_exactly_once_into_padded_sequences(spark):
    skewed_rows = [(n, "a third of all rows") for n in range(5000, 6000)]
    rows = (
        make_edge_case_documents()
        + skewed_rows
        + list(enumerate(make_tokenizer_edge_cases(), 100))
    )
    tokenizer_path = queries.tokenizer_file(queries.PACKING_TOKENIZER)
    pieces_df = tokenize_and_split(
        make_documents_df(spark, rows), tokenizer_path, end_id=1, capacity=100
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"offset": pieces_df.start, "n": pieces_df.start}), 100
    )
    table = packed_df.toArrow()
    assert_rows_equal(table.select(pieces_df.columns), expected_pieces(rows, 100))
    assert_well_packed(table, 100)

    sequences = defaultdict(bytes)
    for seq_id, _, ids in sorted(
        collect_rows(table.select(["sequence_id", "offset", "ids"]))
    ):
        sequences[seq_id] += ids
    expected = [
        (seq_id, (ids + pack_ids([7] * 100))[:400]) for seq_id, ids in sequences.items()
    ]
    assert_rows_equal(
        assemble_sequences(packed_df, pad_id=7, capacity=100).drop("pieces"), expected
    )


def test_empty_input_produces_no_sequences(spark):
    tokenizer_path = queries.tokenizer_file(queries.PACKING_TOKENIZER)
    assert pack_pieces(
        tokenize_and_split(make_documents_df(spark, []), tokenizer_path, end_id=1)
    ).isEmpty()


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_and_split(
            make_documents_df(spark, []),
            queries.tokenizer_file("word_bpe_49k.json"),
            end_id=1,
        )
