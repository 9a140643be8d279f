"""Run a job with ``python -m freshtable``, or pass this file to ``spark-submit``."""

import sys

from freshtable.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
