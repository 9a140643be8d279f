from dataclasses import replace

import pytest
from freshtable.operators.merge import preview_actions, preview_day_changes
from freshtable.profiles import RECORD_RULE
from freshtable.tables.reads import read_by_keys, read_with_partitions
from freshtable.tables.writes import MergeResult, append, merge
from tests.builders import (
    march_day,
    make_profiles_df,
    make_records_df,
    make_user,
)
from tests.comparison import assert_rows_equal, collect_rows

# Maps each key to (stored rows, incoming records, expected merged rows). Each row is (day, age).
CASES = {
    "newer wins": ([(1, 1)], [(2, 2)], [(2, 2)]),
    "older is ignored": ([(2, 1)], [(1, 2)], [(2, 1)]),
    "tie in the batch": ([], [(1, 1), (1, 2)], [(1, 1)]),
    "tie with the table": ([(1, 1)], [(1, 2)], [(1, 1)]),
    "undated record": ([(1, 1)], [(None, 2)], [(1, 1)]),
    "undated and new": ([], [(None, 3)], [(None, 3)]),
    "undated row": ([(None, 1)], [(2, 2)], [(None, 1)]),
    "null overwrites": ([(1, 1)], [(2, None)], [(2, None)]),
    "invalid wins too": ([(1, 1)], [(2, -1)], [(2, -1)]),
    "repeated rows": ([(1, 1), (1, 1), (3, 3)], [(2, 2)], [(2, 2), (2, 2), (3, 3)]),
    "not in the batch": ([(1, 1)], [], [(1, 1)]),
    None: ([(1, 1)], [(1, 2), (2, 3)], [(1, 1), (2, 3)]),
}
STORED, INCOMING, MERGED = (
    [make_user(key, *row) for key, case in CASES.items() for row in case[part]]
    for part in range(3)
)


def test_merge_preview_reports_actions_and_day_changes(spark):
    merge_args = (
        make_profiles_df(spark, STORED),
        make_records_df(spark, INCOMING),
        RECORD_RULE,
    )
    actions = {
        key: tuple(rest) for key, _, *rest in collect_rows(preview_actions(*merge_args))
    }
    assert actions["repeated rows"] == (3, 2, "update")
    assert actions["undated row"] == actions["tie with the table"] == (1, 0, "ignore")
    assert actions[None] == actions["undated and new"] == (0, 0, "insert")
    assert_rows_equal(
        preview_day_changes(*merge_args),
        [(march_day(1).date(), march_day(2).date(), 5, 4)],
    )
