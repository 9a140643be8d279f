"""The subcommands and their options. Defaults describe the user profile table."""

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from freshtable import profiles
from freshtable.cli import jobs
from freshtable.operators.rows import PREVIEW_ROWS
from freshtable.plans.compaction import TARGET_FILE_BYTES
from freshtable.queries.catalog import QUERIES
from freshtable.tables.layout import PERIODS
from freshtable.tables.retention import DEFAULT_GRACE, DEFAULT_RETENTION

OptionGroup = Callable[[ArgumentParser], None]


def build_parser() -> ArgumentParser:
    """A parser whose result has the function to run in ``job``."""
    parser = ArgumentParser(
        "freshtable", description="Keep tables of current records up to date."
    )
    commands = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def command(job: Callable, *shared: OptionGroup) -> Callable:
        name = job.__name__.replace("_", "-")
        subparser = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        subparser.set_defaults(job=job)
        for add_options in (*shared, _spark):
            add_options(subparser)
        return subparser.add_argument

    _add_definition_commands(command)
    _add_topic_commands(command)
    _add_write_commands(command)
    _add_read_commands(command)
    _add_maintenance_commands(command)
    return parser


def _add_definition_commands(command: Callable) -> None:
    option = command(jobs.create, _table, _columns, _layout)
    option(
        "--schema",
        default=profiles.SCHEMA,
        help="columns, such as 'id STRING, age INT'",
    )
    option(
        "--recreate",
        action="store_true",
        help="empty the table if there is one already",
    )

    option = command(jobs.add_columns, _table)
    option("columns", help="the new columns, such as 'age INT'")
    option("--time-column", help="a new timestamp column to partition by from now on")

    command(jobs.relayout, _table, _layout)

    option = command(jobs.rollback, _table)
    option(
        "--snapshot", type=int, required=True, help="an id that 'inspect history' shows"
    )


def _add_topic_commands(command: Callable) -> None:
    option = command(jobs.publish, _source, _topic, _key)
    option(
        "--fields",
        nargs="+",
        default=profiles.FIELDS,
        help="the columns of the payload",
    )
    option(
        "--order",
        default="record_id",
        help="a unique integer column with the send order",
    )

    option = command(jobs.ingest, _table, _topic, _columns, _stream)
    option("--checkpoint", help="default: WAREHOUSE/checkpoints/TABLE")
    option(
        "--strictly-newer",
        action="store_true",
        help="keep stored ties and undated rows",
    )
    option(
        "--quarantine", metavar="TABLE", help="validate, and put faulty messages here"
    )
    option(
        "--maintain-every",
        type=int,
        metavar="BATCHES",
        help="compact and expire this often",
    )

    for job in (jobs.archive, jobs.drop_resends):
        option = command(job, _topic, _stream)
        option("--output", required=True, help="the folder to write the messages to")
        option(
            "--checkpoint", required=True, help="the folder that records the progress"
        )

    option = command(jobs.monitor, _warehouse, _topic, _stream)
    option(
        "--table", default="db.health", help="created if absent (default: %(default)s)"
    )
    option("--checkpoint", help="default: WAREHOUSE/checkpoints/TABLE")


def _add_write_commands(command: Callable) -> None:
    command(jobs.append, _table, _source)

    option = command(jobs.merge, _table, _source, _columns)
    option(
        "--order",
        nargs="*",
        default=["record_id"],
        help="integer columns that break ties",
    )
    option(
        "--only",
        choices=["update", "insert"],
        help="leave out the other half of the merge",
    )
    option(
        "--backfill", action="store_true", help="let dated records replace undated rows"
    )

    for job in (jobs.catch_up, jobs.rebuild):
        option = command(job, _table, _topic, _columns)
        option(
            "--offsets",
            required=True,
            help="the consumer's recorded offset ranges (Parquet)",
        )

    option = command(jobs.refine, _table)
    option(
        "--invalid",
        default=profiles.INVALID_CONDITION,
        help="SQL condition (default: %(default)s)",
    )

    option = command(jobs.delete, _table, _part)
    option("--where", help="SQL condition")

    command(jobs.erase, _table, _source, _key, _grace)
    command(jobs.repair, _table, _columns, _result)


def _add_read_commands(command: Callable) -> None:
    command(jobs.read, _table, _selection, _result)

    option = command(jobs.sql, _table, _part, _result)
    option("text", help="the query; the table db.users goes by the name users")

    option = command(jobs.signups, _table, _result)
    option(
        "--report",
        default="db.signups",
        help="created if absent (default: %(default)s)",
    )

    option = command(jobs.diff, _table, _result)
    option("old", type=int, help="a snapshot id")
    option("new", type=int, help="a snapshot id")

    option = command(jobs.inspect, _table, _result)
    option("aspect", choices=jobs.INSPECT_VIEWS)

    option = command(jobs.query, _result)
    option("name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s")
    option("--data", required=True, help="the folder that holds the input datasets")


def _add_maintenance_commands(command: Callable) -> None:
    option = command(jobs.compact, _table, _part)
    option(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="default: %(default)s",
    )

    command(jobs.expire, _table, _retention)
    command(jobs.purge, _table, _grace)
    command(jobs.housekeep, _warehouse, _retention, _grace)


def _spark(parser: ArgumentParser) -> None:
    option = parser.add_argument_group("Spark").add_argument
    option("--master", help="not needed under spark-submit")
    option("--conf", type=_setting, action="append", default=[], metavar="NAME=VALUE")


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds all tables"
    )


def _table(parser: ArgumentParser) -> None:
    _warehouse(parser)
    parser.add_argument(
        "--table", default=profiles.TABLE_NAME, help="default: %(default)s"
    )


def _key(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--key", default=profiles.KEY, help="key column (default: %(default)s)"
    )


def _columns(parser: ArgumentParser) -> None:
    _key(parser)
    parser.add_argument(
        "--version",
        type=lambda name: name or None,
        default=profiles.VERSION,
        help="version column, or '' for none (default: %(default)s)",
    )


def _layout(parser: ArgumentParser) -> None:
    option = parser.add_argument
    layout = profiles.LAYOUT
    option(
        "--period", choices=PERIODS, default=layout.period, help="default: %(default)s"
    )
    option("--buckets", type=int, default=layout.buckets, help="default: %(default)s")


def _source(parser: ArgumentParser) -> None:
    parser.add_argument("--source", required=True, help="a Parquet file or folder")


def _topic(parser: ArgumentParser) -> None:
    option = parser.add_argument_group("topic").add_argument
    option(
        "--topic",
        required=True,
        help="a folder, or with --servers a Kafka topic's name",
    )
    option("--servers", help="Kafka bootstrap servers")
    option(
        "--topic-option",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )


def _stream(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--interval", help="run without end at this pace, such as '10 seconds'"
    )


def _selection(parser: ArgumentParser) -> None:
    option = parser.add_mutually_exclusive_group().add_argument
    option("--snapshot", type=int, help="as of this snapshot")
    option("--as-of", type=_instant, metavar="TIME", help="as of this instant")
    option("--keys", nargs="+", metavar="KEY", help="only the rows with these keys")
    option(
        "--between",
        type=_instant,
        nargs=2,
        metavar="TIME",
        help="only this span of versions",
    )


def _part(parser: ArgumentParser) -> None:
    option = parser.add_argument_group(
        "only the rows, and files, of a part"
    ).add_argument
    option(
        "--since",
        type=_instant,
        metavar="TIME",
        help="versions at or after this instant",
    )
    option(
        "--before", type=_instant, metavar="TIME", help="versions before this instant"
    )
    option("--keys", nargs="+", metavar="KEY", help="these keys")


def _retention(parser: ArgumentParser) -> None:
    option = parser.add_argument
    option(
        "--retention",
        type=_seconds,
        default=DEFAULT_RETENTION,
        help="seconds (default: 30)",
    )


def _grace(parser: ArgumentParser) -> None:
    option = parser.add_argument
    option(
        "--grace",
        type=_seconds,
        default=DEFAULT_GRACE,
        help="seconds (default: three days)",
    )


def _result(parser: ArgumentParser) -> None:
    option = parser.add_mutually_exclusive_group().add_argument
    option(
        "--rows",
        type=int,
        default=PREVIEW_ROWS,
        help="rows to print (default: %(default)s)",
    )
    option("--output", help="write the whole result to this new Parquet folder instead")


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _instant(text: str) -> datetime:
    """An ISO date or time, which is UTC unless it names a zone."""
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)
