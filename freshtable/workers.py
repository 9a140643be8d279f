"""Make this package importable in the executors' Python workers."""

from io import BytesIO
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from freshtable.sources.scratch import scratch_location
from freshtable.sources.storage import Storage

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the package source to all current and future executors, once per application.

    Does nothing if the package was imported from an archive, as ``--py-files`` already shipped it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _lock:
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        storage = Storage(spark, scratch_location(spark, "code"))
        name = f"{uuid4().hex}.zip"
        storage.write_bytes(name, buffer.getvalue())
        sc.addPyFile(storage.url(name))
        _shipped_contexts.add(sc)
