"""File system operations that Spark's readers and writers don't provide.

They use Hadoop's ``FileSystem`` API, so they work wherever Spark can write, with the same
credentials.

Deletion is deliberately restricted. A process can only delete paths within a uniquely named
directory that it created with ``Storage.new_folder``. No argument, setting or corrupt file list
can therefore make the library delete anything else.
"""

import re
from pathlib import PurePosixPath
from uuid import uuid4

from pyspark.sql import SparkSession

_owned_directories: set[str] = set()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Storage:
    """File system access using paths relative to a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        sc = spark.sparkContext
        self._hadoop_path = sc._jvm.org.apache.hadoop.fs.Path
        path = self._hadoop_path(root)
        self._fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
        self.root: str = self._fs.makeQualified(path).toString().rstrip("/")

    def url(self, path: str) -> str:
        """Return the fully qualified path, for Spark's writers."""
        return f"{self.root}/{path}"

    def pattern(self, glob: str) -> str:
        """Return the fully qualified path or glob with the root escaped, for Spark's readers."""
        return f"{escape_glob(self.root)}/{glob}"

    def exists(self, path: str = "") -> bool:
        return self._fs.exists(self._path(path))

    def holds_files(self, directory: str) -> bool:
        """Return whether a directory contains a file at any depth."""
        return self._fs.listFiles(self._path(directory), True).hasNext()

    def children(self, directory: str = "", only_folders: bool = False) -> list[str]:
        """List the names of a directory's direct children, except those Spark treats as hidden."""
        entries = self._fs.listStatus(self._path(directory))
        names = (
            e.getPath().getName()
            for e in entries
            if not only_folders or e.isDirectory()
        )
        return [name for name in names if not name.startswith(("_", "."))]

    def has_match(self, glob: str) -> bool:
        return bool(self._fs.globStatus(self._hadoop_path(self.pattern(glob))))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_root(self) -> None:
        self._fs.mkdirs(self._path(""))

    def new_folder(self, prefix: str) -> str:
        """Create a directory named ``prefix`` plus a unique suffix. This process may delete it."""
        directory = f"{prefix}{uuid4().hex}"
        self._fs.mkdirs(self._path(directory))
        _owned_directories.add(self.url(directory))
        return directory

    def publish(self, staging_dir: str, target_dir: str) -> bool:
        """Rename a completed directory from ``new_folder``. Return False if the target exists.

        Renaming onto a non-empty directory never overwrites it: the rename fails or nests the
        source inside it. Exactly one concurrent writer therefore succeeds on any file system
        with atomic directory renames. The other writers' staging directories are deleted.
        """
        self._require_own(staging_dir)
        if self.exists(target_dir) or not self._fs.rename(
            self._path(staging_dir), self._path(target_dir)
        ):
            self.remove(staging_dir)
            if not self.exists(target_dir):
                raise OSError(
                    f"Could not rename {self.url(staging_dir)} to {self.url(target_dir)}"
                )
            return False
        _owned_directories.discard(self.url(staging_dir))
        nested_dir = f"{target_dir}/{PurePosixPath(staging_dir).name}"
        if not self.exists(nested_dir):
            return True
        _owned_directories.add(self.url(nested_dir))
        self.remove(nested_dir)
        return False

    def is_own(self, path: str) -> bool:
        """Return whether this process created the path or an ancestor with ``new_folder``."""
        parts = path.split("/")
        prefixes = ("/".join(parts[:depth]) for depth in range(1, len(parts) + 1))
        return ".." not in parts and any(
            self.url(prefix) in _owned_directories for prefix in prefixes
        )

    def remove(self, path: str) -> None:
        """Delete a file or directory owned by this process, rejecting any other path."""
        self._require_own(path)
        if not self._fs.delete(self._path(path), True) and self.exists(path):
            raise OSError(f"Could not remove {self.url(path)}")
        _owned_directories.discard(self.url(path))

    def _require_own(self, path: str) -> None:
        if not self.is_own(path):
            raise PermissionError(f"{self.url(path)} was not made by this process")

    def _path(self, path: str):
        return self._hadoop_path(self.url(path))
