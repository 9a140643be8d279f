"""Parse the command line, start Spark and run the selected job."""

import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from freshtable.cli.arguments import build_parser
from freshtable.session import build_session
from freshtable.tables.commits import CommitConflict

# These errors are reported by message only. Unexpected errors propagate with a traceback.
_EXPECTED_ERRORS = (AnalysisException, CommitConflict, LookupError, OSError, ValueError)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the process exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("freshtable").setLevel(logging.INFO)
    spark = build_session(f"freshtable {args.command}", args.master, dict(args.conf))
    try:
        args.job(spark, args)
    except _EXPECTED_ERRORS as error:
        print(f"freshtable {args.command} failed: {error}", file=sys.stderr)
        return 1
    return 0
