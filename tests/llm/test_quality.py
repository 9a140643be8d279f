from collections import Counter
from random import Random

import pytest

from freshtable.llm import quality, queries
from freshtable.llm.quality import (
    METRIC_COLUMNS,
    drop_rejected,
    fit_prior,
    evaluate_quality,
)
from tests.builders import make_df
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    make_prose,
    split_words,
)

DOCUMENT_WITH_SOURCE_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


@pytest.mark.parametrize("hash_bits", [33, 2])
def test_metrics_match_reference_despite_hash_collisions(spark, monkeypatch, hash_bits):
    monkeypatch.setattr(quality, "_POSITION_BITS", 64 - hash_bits)
    rng = Random(1)
    random_texts = [
        "".join(rng.choices("ab#é \n\r", k=rng.randrange(400))) for _ in range(200)
    ]
    half_repeated = f"{make_prose(1, 25)} {make_prose(2, 50)} {make_prose(1, 25)}"
    boundary_texts = [
        make_prose(1, 49),
        make_prose(1, 50),
        half_repeated,
        f"a a a a {half_repeated}",
        "a b",
        "a a a",
    ]
    rows = make_edge_case_documents() + list(
        enumerate(random_texts + boundary_texts, 100)
    )
    evaluated_df = evaluate_quality(
        make_documents_df(
            spark, [(*row, None) for row in rows], DOCUMENT_WITH_SOURCE_SCHEMA
        )
    )
    assert_rows_equal(
        evaluated_df.select("doc_id", *METRIC_COLUMNS, "base_failed", "kept"),
        [
            (doc_id, *expected_metrics(text), not expected_metrics(text)[-1])
            for doc_id, text in rows
        ],
    )


def test_rejects_host_only_with_sufficient_evidence(spark):
    good_text, bad_text = make_prose(1, 60), "buy now"
    good_host_rows = [
        (text, f"site{n}.example")
        for n in range(30)
        for text in [good_text] * 19 + [bad_text]
    ]
    spam_host_rows = [(bad_text, "spam.example")] * 39 + [
        (good_text, "https://WWW.Spam.example/offer?id=1")
    ]
    small_host_rows = [
        (bad_text, "tiny.example"),
        (bad_text, "tiny.example"),
        (good_text, "tiny.example"),
    ]
    missing_host_rows = [(bad_text, None)] * 50 + [
        (good_text, None),
        (good_text, ""),
        (None, None),
    ]
    rows = good_host_rows + spam_host_rows + small_host_rows + missing_host_rows
    docs_df = make_documents_df(
        spark, [(None, *row) for row in rows], DOCUMENT_WITH_SOURCE_SCHEMA
    )

    filtered_df = drop_rejected(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    expected = [
        row for row in rows if row[0] == good_text and row not in spam_host_rows
    ]
    assert_rows_equal(filtered_df.select("text", "source"), expected)


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = Random(1)
    sizes = [rng.randint(1, 200) for _ in range(4000)]
    host_stats = [
        (size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in sizes
    ]
    prior = fit_prior(make_df(spark, "documents BIGINT, failures BIGINT", host_stats))
    assert prior == pytest.approx((0.2, 10), rel=0.1)


def test_does_not_reject_the_only_host(spark):
    rows = [(n, "short", "only") for n in range(30)] + [(30, make_prose(1, 60), "only")]
    assert_rows_equal(
        drop_rejected(
            make_documents_df(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA)
        ).select("doc_id"),
        [(30,)],
    )


def test_empty_input_produces_empty_result(spark):
    assert evaluate_quality(
        make_documents_df(spark, [], DOCUMENT_WITH_SOURCE_SCHEMA)
    ).isEmpty()
