import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from freshtable.sources.storage import Storage
from freshtable.tables import retention
from freshtable.tables.compaction import compact
from freshtable.tables.deletes import delete_where
from freshtable.tables.retention import Cleanup
from freshtable.tables.table import Table
from freshtable.tables.writes import append, merge


def test_storage_refuses_to_remove_paths_it_did_not_create(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    storage = Storage(spark, str(tmp_path))
    for path in ("precious", "", f"{storage.new_folder('own-')}/../precious"):
        with pytest.raises(PermissionError):
            storage.remove(path)
    assert (tmp_path / "precious").exists()
