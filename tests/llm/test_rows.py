from pyspark.sql.functions import spark_partition_id

from freshtable.llm.rows import repartition_if_few_files
from freshtable.sources.scratch import materialize
from tests.builders import make_df
from tests.comparison import assert_rows_equal
from tests.llm.corpus import DOCUMENT_SCHEMA, make_edge_case_documents


def test_repartitions_single_file_to_default_parallelism(spark):
    materialized_df = materialize(
        make_df(spark, DOCUMENT_SCHEMA, make_edge_case_documents()).coalesce(1), "one"
    )
    repartitioned_df = repartition_if_few_files(materialized_df)
    assert_rows_equal(repartitioned_df, make_edge_case_documents())
    num_partitions = repartitioned_df.select(spark_partition_id()).distinct().count()
    assert num_partitions == spark.sparkContext.defaultParallelism


def test_skips_repartition_with_enough_files(spark):
    materialized_df = materialize(
        make_df(spark, DOCUMENT_SCHEMA, make_edge_case_documents()).repartition(4),
        "many",
    )
    assert repartition_if_few_files(materialized_df) is materialized_df
