"""Predefined queries that run each job on a dataset directory. All take ``(spark, data_dir)``.

The datasets are described in ``freshtable.sources.datasets``. Queries create any tables, topics
or checkpoints they need in scratch space. Each module has a companion ``_sql`` module with
independent DuckDB SQL implementations that the tests use as a reference.
"""
