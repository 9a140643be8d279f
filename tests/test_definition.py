from dataclasses import replace

import pytest
from freshtable.profiles import LAYOUT, RECORD_RULE, SCHEMA, TABLE_NAME
from freshtable.tables.deletes import delete_where
from freshtable.tables.reads import read_by_keys, read_between, read_with_partitions
from freshtable.tables.table import Table
from freshtable.tables.writes import append, merge


def test_reading_missing_table_raises(spark, warehouse):
    with pytest.raises(FileNotFoundError, match="no table"):
        Table(spark, warehouse).read()
