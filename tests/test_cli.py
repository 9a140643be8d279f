import shutil
import subprocess
import sys
from itertools import count
from pathlib import Path

import pytest

import freshtable
from freshtable.cli.main import main
from freshtable.sources.datasets import SCHEMAS
from tests.builders import (
    march_day,
    make_df,
    make_messages_df,
    make_records_df,
    make_user,
)
from tests.comparison import assert_rows_equal

USERS = [make_user("a", 1), make_user("a", 2), make_user("b", 1, -7), make_user("c", 3)]


@pytest.fixture
def new_path(tmp_path):
    counter = count()
    return lambda: str(tmp_path / f"path-{next(counter)}")


@pytest.fixture
def run(spark, warehouse, capsys):
    """Provide a function that runs a CLI command against the warehouse and returns its stdout."""

    def run_command(*args: str) -> str:
        assert main([*args, "--warehouse", warehouse]) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def result_of(spark, run, new_path):
    def run_and_read_output(*args: str):
        run(*args, "--output", output_path := new_path())
        return spark.read.parquet(output_path)

    return run_and_read_output


@pytest.fixture
def saved(new_path):
    def write_parquet(df) -> str:
        df.write.parquet(path := new_path())
        return path

    return write_parquet


def test_table_lifecycle_from_creation_to_snapshot_expiry(
    spark, run, result_of, saved, topic
):
    run("create")
    source_path = saved(make_records_df(spark, USERS))
    assert main(["publish", "--source", source_path, "--topic", topic.location]) == 0
    assert "Batch 0: 4 messages" in run("ingest", "--topic", topic.location)

    before, after = run("refine").split("Deleted 1 invalid rows")
    assert before.count("b@example.com") == after.count("b@example.com") == 1
    assert "Replaced 0 small files" in run("compact")
    assert "Removed 2 unused paths" in run("expire", "--retention", "0")
    assert "Removed 0 unused paths" in run("purge")

    assert_rows_equal(result_of("read"), [make_user("a", 2), make_user("c", 3)])
    assert_rows_equal(result_of("read", "--keys", "c", "d"), [make_user("c", 3)])
    assert_rows_equal(
        result_of("read", "--between", "2025-03-02", "2025-03-03"), [make_user("a", 2)]
    )
    assert_rows_equal(result_of("sql", "SELECT max(id) FROM users"), [("c",)])
    assert_rows_equal(
        result_of("sql", "SELECT max(id) FROM users", "--before", "2025-03-03"),
        [("a",)],
    )
    assert "Deleted 1 rows" in run(
        "delete", "--since", "2025-03-03", "--keys", "a", "c"
    )
    assert_rows_equal(result_of("signups"), [(march_day(2).date(), 1, 1, 0, 30.0)])


def test_cleanup_fails_until_files_from_another_process_are_removed(
    spark, run, saved, warehouse, capsys
):
    run("create")
    append_args = [
        "append",
        "--warehouse",
        warehouse,
        "--source",
        saved(make_records_df(spark, USERS)),
    ]
    command = [sys.executable, "-m", "freshtable", *append_args, "--master", "local[2]"]
    subprocess.run(
        command, cwd=Path(freshtable.__file__).parents[1], check=True, timeout=300
    )

    erase_args = ["erase", "--source", saved(make_df(spark, "id STRING", [("a",)]))]
    for job_args in (erase_args, ["expire"], ["housekeep"]):
        assert main([*job_args, "--warehouse", warehouse]) == 1
        reported_urls = [
            line
            for line in capsys.readouterr().err.splitlines()
            if line.startswith("file:")
        ]
        assert len(reported_urls) == 3
    for path in (Path(url.removeprefix("file:")) for url in reported_urls):
        (shutil.rmtree if path.is_dir() else Path.unlink)(path)
    assert "Removed 0 unused paths" in run(*erase_args)


def test_batch_commands_update_table_and_history(spark, run, result_of, saved):
    source_path = saved(make_records_df(spark, USERS))
    run("create", "--buckets", "1", "--period", "year")
    run("append", "--source", source_path)
    assert "replacing 1 rows" in run(
        "merge", "--source", source_path, "--only", "update"
    )
    assert_rows_equal(
        result_of("diff", "1", "2"),
        [(*make_user("a", 1), 1, 0), (*make_user("a", 2), 1, 2)],
    )
    assert "Deleted 2 rows" in run("delete", "--where", "id = 'a'")
    run("rollback", "--snapshot", "2")
    assert_rows_equal(result_of("repair"), [("a", 1)])
    run("relayout", "--buckets", "2")
    run("add-columns", "plan STRING")
    assert result_of("inspect", "history").count() == 8
    run("erase", "--source", saved(make_df(spark, "id STRING", [("a",), ("b",)])))
    assert_rows_equal(
        result_of("read", "--as-of", "2999-01-01"), [(*make_user("c", 3), None)]
    )


def test_streams_can_be_chained(spark, run, result_of, topic, new_path):
    topic.deliver(make_messages_df(spark, USERS * 2))
    archive_path = new_path()
    deduplicated_path = new_path()
    steps = [
        ("archive", topic.location, archive_path),
        ("drop-resends", archive_path, deduplicated_path),
    ]
    for job, source_path, output_path in steps:
        assert (
            main(
                [
                    job,
                    "--topic",
                    source_path,
                    "--output",
                    output_path,
                    "--checkpoint",
                    new_path(),
                ]
            )
            == 0
        )

    run("create")
    run(
        "ingest",
        "--topic",
        deduplicated_path,
        "--quarantine",
        "db.rejects",
        "--maintain-every",
        "1",
    )
    run("monitor", "--topic", deduplicated_path)
    assert_rows_equal(result_of("read"), [make_user("a", 2), make_user("c", 3)])
    assert_rows_equal(
        result_of("read", "--table", "db.rejects").select("reason"), [("negative_age",)]
    )
    assert_rows_equal(
        result_of("read", "--table", "db.health").select("row_count"), [(4,)]
    )


def test_rebuild_and_catch_up_restore_table(spark, run, result_of, saved, topic):
    topic.deliver(make_messages_df(spark, USERS))
    offsets_path = saved(
        make_df(
            spark, SCHEMAS["batch_offsets"], [(0, 0, 0, 1, march_day(1), march_day(1))]
        )
    )
    run("create")
    run("rebuild", "--topic", topic.location, "--offsets", offsets_path)
    assert "resumes at offset 4" in run(
        "catch-up", "--topic", topic.location, "--offsets", offsets_path
    )
    assert_rows_equal(result_of("read"), USERS[1:])


def test_builtin_query_runs_by_name(spark, data_dir, capsys):
    assert main(["query", "count_where", "--data", data_dir]) == 0
    assert "invalid_count" in capsys.readouterr().out


def test_failures_print_error_and_set_exit_code(spark, warehouse, capsys):
    assert main(["compact", "--warehouse", warehouse]) == 1
    assert "There is no table at" in capsys.readouterr().err
    assert main(["delete", "--warehouse", warehouse]) == 1
    assert "Say what to delete" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["create"])
    assert "--warehouse" in capsys.readouterr().err
