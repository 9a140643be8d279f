from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from freshtable.llm import prefix_tree, queries
from freshtable.llm.jaccard import (
    JoinSettings,
    find_near_duplicates,
    group_by_prefixes,
    find_similar_texts,
)
from freshtable.llm.prefix_tree import OrderedSet, find_similar_sets
from freshtable.llm.shingles import build_ordered_sets
from freshtable.workers import ship_library
from tests.builders import make_df
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    id_order,
    make_edge_case_documents,
    make_prose,
    split_words,
)


def get_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words(ascii_lower(text or ""))
    return set(zip(*(words[shift:] for shift in range(width)))) or {tuple(words)} - {()}


def jaccard_similarity(left: set, right: set) -> Fraction:
    return Fraction(len(left & right), len(left) + len(right) - len(left & right) or 1)


def brute_force_components(rows: list[tuple], settings: JoinSettings) -> list[tuple]:
    sets = [get_shingles(text, settings.words_per_shingle) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (
            labels[a] != labels[b]
            and jaccard_similarity(sets[a], sets[b]) >= settings.threshold
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    component_ids = {}
    for label, (doc_id, _) in sorted(
        zip(labels, rows), key=lambda pair: id_order(pair[1][0])
    ):
        component_ids.setdefault(label, doc_id)
    return [
        (row[0], len(shingles), component_ids[label])
        for row, shingles, label in zip(rows, sets, labels)
    ]


def make_near_duplicate_clusters(size: int) -> list[tuple]:
    """Build tight and loose near-duplicate clusters, a long chain, and texts sharing a passage."""
    rng = Random(1)

    def make_variant(seed: int, num_edits: int) -> str:
        words = make_prose(seed, 100).split()
        for position in rng.sample(range(100), num_edits):
            words[position] = f"new{rng.randrange(3)}"
        return " ".join(words)

    chain_words = make_prose(20, 400).split()
    texts = [make_variant(21, 1) for _ in range(2 * size)]
    texts += [make_variant(22, rng.randint(1, 4)) for _ in range(size)]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 340, 7)]
    texts += [
        f"{make_prose(23, 60)} {make_prose(100 + n, rng.randint(5, 30))}"
        for n in range(size)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 4), Fraction(1)])
def test_prefix_tree_matches_brute_force(monkeypatch, threshold):
    monkeypatch.setattr(prefix_tree, "_LONGEST_EDGE", 3)
    monkeypatch.setattr(prefix_tree, "_MEMBERSHIP_BYTES", 600)
    rng = Random(1)
    samples = [sorted(rng.sample(range(12), rng.randint(1, 12))) for _ in range(300)]
    sets = [
        OrderedSet(len(sample) + rng.choice([0, 0, 2]), np.array(sample))
        for sample in samples
    ]
    indexed, probes = sets[:150], sets[100:]

    actual = [
        (match.stored, *pair)
        for match in find_similar_sets(indexed, probes, threshold)
        for pair in zip(match.probes, match.overlaps)
    ]
    assert sorted(actual) == [
        (a, b, overlap)
        for a, left in enumerate(indexed)
        for b, right in enumerate(probes)
        for overlap in [len(set(left.shared) & set(right.shared))]
        if overlap >= threshold * (left.size + right.size - overlap)
    ]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = make_prose(30, 104).split()
    borderline = [" ".join(part) for part in (words, words[:79], words[26:])]
    short_texts = [
        "A b",
        "a\tB",
        "a b c",
        "É",
        "é",
        "a b a b a b a b",
        "b a b a b a",
        "",
        "one",
    ]
    rows = make_edge_case_documents() + list(
        enumerate([*borderline, *short_texts, make_prose(6, 31_000)], 100)
    )
    result_df = find_near_duplicates(make_documents_df(spark, rows)).select(
        "doc_id", "n_shingles", "component_id"
    )
    expected = brute_force_components(rows, JoinSettings())
    assert {(101, 75, 100), (102, 74, 102)} < set(expected)
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize(
    "settings",
    [JoinSettings(tree_shingles=4000), JoinSettings(2, Fraction(9, 10), 4000)],
)
def test_splitting_groups_across_trees_preserves_components(spark, settings):
    rows = make_near_duplicate_clusters(60) + [
        (n, make_prose(21, 100)) for n in range(1000, 1150)
    ]
    result_df = find_near_duplicates(make_documents_df(spark, rows), settings)
    assert_rows_equal(
        result_df.drop("is_first", "row_key"), brute_force_components(rows, settings)
    )


def test_prefix_groups_separate_clusters_and_exclude_concatenated_document(spark):
    parts = [make_prose(seed, 40) for seed in range(200)]
    texts = [(f"part {n}", text) for n, text in enumerate([*parts, " ".join(parts)])]
    texts += [
        (f"{seed} {n}", f"{make_prose(seed, 80)} {n}")
        for seed in (301, 302)
        for n in range(500)
    ]
    keyed_df = make_df(
        spark, "key BINARY, text STRING", [(key.encode(), text) for key, text in texts]
    )
    ship_library(spark)
    sets_df = build_ordered_sets(
        keyed_df, total_bytes=0, width=5, threshold=Fraction(3, 4)
    )
    entries = collect_rows(group_by_prefixes(sets_df, Fraction(3, 4)))
    assert sorted(Counter(group for _, _, group in entries).values()) == [500, 500]


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = make_near_duplicate_clusters(15)
    edges_df, members_df = find_similar_texts(
        make_documents_df(spark, rows), JoinSettings(tree_shingles=4000)
    )
    text_by_key = {key: dict(rows)[doc_id] for doc_id, key in collect_rows(members_df)}
    actual = [
        (*sorted([text_by_key[a], text_by_key[b]]), score)
        for a, b, score in collect_rows(edges_df)
    ]
    sets = {text: get_shingles(text) for _, text in rows}
    pairs = (
        (a, b, jaccard_similarity(sets[a], sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    assert sorted(actual) == [
        (a, b, float(score)) for a, b, score in pairs if score >= 0.75
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, None)]])
def test_corpus_without_words_has_no_near_duplicates(spark, rows):
    result_df = find_near_duplicates(make_documents_df(spark, rows)).drop("row_key")
    assert_rows_equal(result_df, [(doc_id, 0, doc_id, True) for doc_id, _ in rows])
