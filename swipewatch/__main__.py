"""CLI entry point for ``python -m swipewatch`` and ``spark-submit``."""

import sys

from swipewatch.cli import main

sys.exit(main())
