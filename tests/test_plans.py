from collections import defaultdict
from random import Random

from freshtable.plans.compaction import plan_rewrite_groups
from freshtable.plans.snapshots import compute_ancestry
from freshtable.sources.datasets import SCHEMAS
from tests import models
from tests.builders import march_day, make_df
from tests.comparison import assert_rows_equal, collect_rows


def test_no_two_rewrite_groups_can_be_merged_within_size_limit(spark):
    rng, size_limit, files = Random(1), 100, []
    for table_index in range(400):
        sizes = rng.choice(
            [range(100), range(5), range(24, 28), range(49, 53), [0, 1, 99]]
        )
        for file_index in range(2000 if table_index == 0 else rng.randint(2, 9)):
            files.append(
                (
                    0,
                    f"file {file_index}",
                    rng.choice(sizes),
                    1,
                    None,
                    None,
                    f"t{table_index}",
                )
            )
    live_files_df = make_df(
        spark, f"{SCHEMAS['snapshot_files']}, table_name STRING", files
    )

    files_by_table = defaultdict(list)
    for table_name, *_, size, group_no in collect_rows(
        plan_rewrite_groups(live_files_df, size_limit)
    ):
        files_by_table[table_name].append((size, group_no))
    assert sum(map(len, files_by_table.values())) == len(files)
    assert all(
        models.is_tightly_packed(table_files, size_limit)
        for table_files in files_by_table.values()
    )


def test_ancestry_follows_long_chains_and_stops_at_cycles_and_table_boundaries(spark):
    chain = Random(2).sample(range(1000, 2000), 70)
    parents_by_table = {"long": dict(zip(chain, [*chain[1:], 5])) | {999: chain[3]}}
    parents_by_table |= {
        "cycle": {1: 2, 2: 3, 3: 4, 4: 2, 5: 1},
        "own parent": {6: 6},
        "expired": {7: -1},
    }
    depths = {snapshot_id: index for index, snapshot_id in enumerate(chain)}
    depths |= {1: 0, 2: 1, 3: 2, 4: 3, 6: 0, 7: 0}
    rows = [
        (
            snapshot_id,
            table_name,
            parent_id,
            march_day(2 if depths.get(snapshot_id) == 0 else 1),
            "append",
            "",
        )
        for table_name, parent_ids in parents_by_table.items()
        for snapshot_id, parent_id in parent_ids.items()
    ]
    assert_rows_equal(
        compute_ancestry(make_df(spark, SCHEMAS["table_snapshots"], rows)),
        [
            (snapshot_id, table_name, depths.get(snapshot_id), snapshot_id in depths)
            for snapshot_id, table_name, *_ in rows
        ],
    )
