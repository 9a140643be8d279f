"""Time and key filters that select rows and prune data files.

Callers pass timestamps and keys, never partition values, and combine filters with ``&`` and ``|``.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime, timedelta
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array, col, exists, lit

from freshtable.tables.log import Snapshot


class Conditions(NamedTuple):
    """A row predicate and the corresponding predicate for pruning the file list."""

    rows: Column
    files: Column


@dataclass(frozen=True)
class Selection:
    conditions: Callable[[Snapshot], Conditions]

    def __and__(self, other: "Selection") -> "Selection":
        return self._combined(and_, other)

    def __or__(self, other: "Selection") -> "Selection":
        return self._combined(or_, other)

    def _combined(self, operator: Callable, other: "Selection") -> "Selection":
        def build_conditions(snapshot: Snapshot) -> Conditions:
            return Conditions(
                *map(operator, self.conditions(snapshot), other.conditions(snapshot))
            )

        return Selection(build_conditions)


SELECT_ALL = Selection(lambda _: Conditions(lit(True), lit(True)))


def since(start: datetime) -> Selection:
    """Select rows whose time column is at or after ``start``."""
    return _select_by_time(lambda value, bound: value >= bound, start)


def before(end: datetime) -> Selection:
    """Select rows whose time column is strictly before ``end``."""
    return _select_by_time(
        lambda value, bound: value <= bound, end - timedelta(microseconds=1)
    )


def with_keys(keys: Collection) -> Selection:
    """Select rows matching a small set of keys, across all time partitions."""

    def build_conditions(snapshot: Snapshot) -> Conditions:
        layout = snapshot.layout
        if not layout.key:
            raise ValueError("The table is not partitioned by key")
        key_literals = [
            lit(key).cast(snapshot.schema[layout.key].dataType) for key in keys
        ]
        file_filter = exists(array(*key_literals), layout.may_hold_key)
        return Conditions(col(layout.key).isin(key_literals), file_filter)

    return Selection(build_conditions)


def _select_by_time(
    compare: Callable[[Column, Column], Column], bound: datetime
) -> Selection:
    def build_conditions(snapshot: Snapshot) -> Conditions:
        layout = snapshot.layout
        if not layout.time_column:
            raise ValueError("The table is not partitioned by time")
        file_filter = compare(col("ts_day"), layout.period_of(lit(bound)))
        return Conditions(compare(col(layout.time_column), lit(bound)), file_filter)

    return Selection(build_conditions)
