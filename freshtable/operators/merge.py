"""Merge (upsert) steps, implemented as DataFrame transformations with no table I/O.

A batch is first deduplicated to the latest record per key, giving the merge *source*. The merged
table consists of the target rows that are not superseded, a copy of the source record for each
row that is, and the source records whose key is not in the target.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from freshtable.functions.timestamps import utc_day
from freshtable.operators.joins import lookup_join
from freshtable.operators.versions import VersionSpec, latest_per_key

ARRIVAL = "_arrival"
RECEIVED = "_received"
REPLACEMENT = "_replacement"

_WINNER = "_winner"
_SUPERSEDED = "_superseded"


@dataclass(frozen=True)
class MergeRule(VersionSpec):
    """Options that control how deduplicated source records are merged into a target table.

    By default, a source record replaces every strictly older target row with the same key,
    including overwriting values with nulls, and is inserted if its key is not in the target. A
    null version on either side prevents the update. Null keys never match, so all null-key
    records in a batch produce one inserted row.

    Attributes:
        update: Replace superseded target rows.
        insert: Insert source records whose key is not in the target.
        insert_null_key: Also insert the latest record with a null key.
        undated_is_oldest: Let any record with a version replace a target row with a null version.
        remember_arrival: Store each row's arrival order in a hidden column and use it to break
            ties across batches too. Target rows stored without it win ties.
    """

    update: bool = True
    insert: bool = True
    insert_null_key: bool = True
    undated_is_oldest: bool = False
    remember_arrival: bool = False

    @property
    def deciding_columns(self) -> list[str]:
        """The columns that determine whether a source record replaces a target row."""
        columns = [self.key, self.version, ARRIVAL if self.remember_arrival else None]
        return [name for name in columns if name]

    def supersedes(self, source: Column) -> Column:
        """Return a predicate for whether the ``source`` struct replaces the joined target row."""
        if not self.update:
            return lit(False)
        is_newer, is_tied = lit(False), lit(True)
        if self.version:
            new_version = source[self.version]
            old_version = col(self.version)
            is_newer = new_version > old_version
            is_tied = new_version.eqNullSafe(old_version)
            if self.undated_is_oldest:
                is_newer |= new_version.isNotNull() & old_version.isNull()
        if self.remember_arrival:
            is_newer |= is_tied & (source[ARRIVAL] < col(ARRIVAL))
        return coalesce(is_newer, lit(False))


def stage_batch(batch: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the latest record per key, with the key's input record count in ``RECEIVED``."""
    latest = latest_per_key(batch, rule, count_as=RECEIVED)
    if rule.remember_arrival:
        return latest.withColumn(ARRIVAL, array(*rule.arrival).cast("array<bigint>"))
    return latest


def find_matches(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    """Return matched target rows, with the source record in ``REPLACEMENT`` where superseded."""
    matched = _join_winners(target, source, rule, "inner")
    replacement = when(col(_SUPERSEDED), col(_WINNER))
    return matched.select(*target.columns, replacement.alias(REPLACEMENT))


def unchanged_rows(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the target rows that no source record supersedes."""
    joined = _join_winners(target, source.select(*rule.deciding_columns), rule, "left")
    return joined.filter(~col(_SUPERSEDED)).select(*target.columns)


def rows_to_write(
    matches: DataFrame, source: DataFrame, rule: MergeRule, broadcast_keys: bool = False
) -> DataFrame:
    """Return the replacement rows from ``find_matches`` plus the source records to insert.

    Set ``broadcast_keys`` only if the matched keys were measured as small enough to broadcast.
    """
    replacements = matches.dropna(subset=REPLACEMENT).select(
        rule.key, f"{REPLACEMENT}.*"
    )
    keys = matches.select(rule.key)
    matched_keys = broadcast(keys) if broadcast_keys else keys.distinct()
    inserts = source.filter(_may_insert(rule)).join(matched_keys, rule.key, "left_anti")
    return replacements.unionByName(inserts)


def preview_actions(target: DataFrame, batch: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the action a merge would take for each key: ``insert``, ``update`` or ``ignore``.

    The arrival columns identify the key's latest record in the batch. ``stored_rows`` counts the
    target rows with that key, and ``older_rows`` counts those that would be replaced.
    """
    source = _stage_without_payload(batch, rule)
    counts = (
        _join_winners(target, source, rule, "inner")
        .groupBy(rule.key)
        .agg(count("*").alias("stored_rows"), count_if(_SUPERSEDED).alias("older_rows"))
    )
    action = (
        when((col("stored_rows") == 0) & _may_insert(rule), "insert")
        .when(col("older_rows") > 0, "update")
        .otherwise("ignore")
    )
    return (
        source.join(counts, rule.key, "left")
        .fillna(0, ["stored_rows", "older_rows"])
        .select(
            rule.key, *rule.arrival, "stored_rows", "older_rows", action.alias("action")
        )
    )


def preview_day_changes(
    target: DataFrame, batch: DataFrame, rule: MergeRule
) -> DataFrame:
    """Count the target rows and keys that a merge would move between each pair of UTC days."""
    return (
        _join_winners(target, _stage_without_payload(batch, rule), rule, "inner")
        .filter(_SUPERSEDED)
        .groupBy(
            utc_day(rule.version).alias("from_day"),
            utc_day(col(_WINNER)[rule.version]).alias("to_day"),
        )
        .agg(count("*").alias("row_count"), count_distinct(rule.key).alias("key_count"))
    )


def _join_winners(
    target: DataFrame, source: DataFrame, rule: MergeRule, how: str
) -> DataFrame:
    values = struct(*(name for name in source.columns if name != rule.key))
    joined = lookup_join(
        target, source.select(rule.key, values.alias(_WINNER)), rule.key, how
    )
    return joined.withColumn(_SUPERSEDED, rule.supersedes(col(_WINNER)))


def _stage_without_payload(batch: DataFrame, rule: MergeRule) -> DataFrame:
    return stage_batch(batch.select(*rule.columns), rule).drop(RECEIVED)


def _may_insert(rule: MergeRule) -> Column:
    return lit(rule.insert) & (col(rule.key).isNotNull() | rule.insert_null_key)
