"""The email address in this module is synthetic test data."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, isnull

import corpus_pipeline
from freshtable.sources.scratch import materialize
from tests.builders import make_df
from tests.comparison import assert_rows_equal
from tests.llm.corpus import make_documents_df, make_prose
from tests.llm.test_packing import assert_well_packed, expected_pieces

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def make_row(
    doc_id: int | None, text: str | None, source: str | None = "site"
) -> tuple:
    return doc_id, text, None, source, None if text is None else len(text)


def test_each_stage_applies_and_preserves_clean_documents(spark):
    repeated_row = make_row(3, make_prose(3, 80))
    pii_row = make_row(4, f"{make_prose(4, 80)} ann@example.com")
    long_row = make_row(2, make_prose(2, 30_000), source=None)
    null_id_row = make_row(None, make_prose(5, 80))
    clean_rows = [make_row(1, make_prose(1, 80)), long_row, null_id_row, repeated_row]
    low_quality_rows = [
        make_row(10, None),
        make_row(11, ""),
        make_row(1, "too short"),
        make_row(13, "buy it now " * 30),
    ]
    duplicates = [
        repeated_row,
        make_row(20, make_prose(1, 80).replace("\n", " ")),
        make_row(None, make_prose(3, 80)),
    ]
    near_duplicates = [
        make_row(30, f"{make_prose(1, 80)} more"),
        make_row(31, make_prose(2, 29_000).upper()),
    ]
    masked_rows = [*clean_rows, make_row(4, f"{make_prose(4, 80)} [EMAIL]")]
    expected_by_stage = [
        [*clean_rows, pii_row, *near_duplicates, *duplicates],
        [*clean_rows, pii_row, *near_duplicates],
        [*clean_rows, pii_row],
        masked_rows,
    ]

    docs_df = input_df = make_documents_df(
        spark, low_quality_rows + expected_by_stage[0], SCHEMA
    )
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, "unused"), name)
        assert docs_df.dtypes == input_df.dtypes
        assert_rows_equal(
            docs_df, [row + ("extra",) * (len(docs_df.columns) - 5) for row in expected]
        )

    packed_table = corpus_pipeline.STAGES[-1][1](spark, docs_df, "unused").toArrow()
    pieces = packed_table.select(["doc_id", "start", "length", "doc_tokens", "ids"])
    assert_rows_equal(pieces, expected_pieces([row[:2] for row in masked_rows], 2048))
    assert_well_packed(packed_table, 2048)


def test_empty_table_passes_through_all_stages(spark, tmp_path):
    make_df(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns


def test_rerun_resumes_from_failed_stage(spark, tmp_path, warehouse, monkeypatch):
    rows = [make_row(n, make_prose(n, 60)) for n in range(20)]
    make_df(spark, SCHEMA, rows * 2).write.parquet(str(tmp_path / "documents.parquet"))

    def failing_stage(spark, docs_df, directory):
        return docs_df.filter(isnull(assert_true(col("doc_id") != 19)))

    (first_name, first_stage), (second_name, second_stage) = corpus_pipeline.STAGES[:2]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(first_name, first_stage), (second_name, failing_stage)],
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        corpus_pipeline.run(spark, str(tmp_path), warehouse)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(first_name, failing_stage), (second_name, second_stage)],
    )
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path), warehouse), rows)
