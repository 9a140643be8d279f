"""A table's commit log, with one small, sequentially numbered JSON entry per commit."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime

from pyspark.sql.types import StructType

from freshtable.sources.storage import Storage
from freshtable.tables.layout import Layout

_LOG_DIR = "log"
_ENTRY_FILE = "entry.json"


@dataclass(frozen=True)
class Snapshot:
    """A committed state of a table.

    Attributes:
        entry: The number of the log entry this was read from.
        snapshot_id: The entry that created this snapshot. Expiry adds an entry but no snapshot.
        stored_schema: The schema of the data files; columns starting with ``_`` are hidden.
        list_path: The Parquet dataset that lists the data files; None if there are none.
        progress: The high-water mark merged from each stream or topic partition. Every commit
            carries it forward, so it survives snapshot expiry.
        oldest_retained: Snapshots with a lower ID have expired.
    """

    entry: int
    snapshot_id: int
    parent_id: int | None
    committed_at: datetime
    operation: str
    stored_schema: StructType
    layout: Layout
    list_path: str | None = None
    progress: Mapping[str, int] = field(default_factory=dict)
    oldest_retained: int = 0

    @property
    def schema(self) -> StructType:
        """The schema exposed to readers, excluding hidden columns."""
        return StructType(
            [column for column in self.stored_schema if column.name[0] != "_"]
        )

    def has_applied(self, progress: Mapping[str, int] | None) -> bool:
        """Return whether a change with these progress markers has already been committed."""
        return bool(progress) and all(
            name in self.progress and self.progress[name] >= marker
            for name, marker in progress.items()
        )

    def followed_by(self, operation: str, now: datetime, **changes) -> "Snapshot":
        """Build the next snapshot. Commit times never decrease, even with writer clock skew."""
        return replace(
            self,
            entry=self.entry + 1,
            snapshot_id=self.entry + 1,
            parent_id=changes.pop("parent_id", self.snapshot_id),
            committed_at=max(now, self.committed_at),
            operation=operation,
            **changes,
        )


class CommitLog:
    """Reads and appends commit log entries.

    Entries are numbered from 0 without gaps and are never removed. Each number can therefore be
    claimed only once, which serializes commits across writers.
    """

    def __init__(self, storage: Storage):
        self._storage = storage
        self._last_seen = -1

    def latest(self) -> Snapshot | None:
        """Return the latest entry, using exponential search to avoid listing the whole log."""
        entry, step = self._last_seen, 1
        while step:
            if self._storage.exists(entry_path(entry + step)):
                entry, step = entry + step, step * 2
            else:
                step //= 2
        self._last_seen = entry
        return self.read(entry) if entry >= 0 else None

    def read(self, entry: int) -> Snapshot:
        fields = json.loads(self._storage.read_text(entry_path(entry)))
        return Snapshot(
            committed_at=datetime.fromisoformat(fields.pop("committed_at")),
            stored_schema=StructType.fromJson(fields.pop("stored_schema")),
            layout=Layout(**fields.pop("layout")),
            **fields,
        )

    def append(self, snapshot: Snapshot) -> bool:
        """Append an entry; return False if another writer already claimed its number."""
        fields = asdict(snapshot) | {
            "committed_at": snapshot.committed_at.isoformat(),
            "stored_schema": snapshot.stored_schema.jsonValue(),
        }
        staging_dir = self._storage.new_folder(f"{_LOG_DIR}/_draft-")
        self._storage.write_text(f"{staging_dir}/{_ENTRY_FILE}", json.dumps(fields))
        return self._storage.publish(staging_dir, _get_entry_dir(snapshot.entry))


def entry_path(entry: int) -> str:
    return f"{_get_entry_dir(entry)}/{_ENTRY_FILE}"


def _get_entry_dir(entry: int) -> str:
    return f"{_LOG_DIR}/{entry:012d}"
