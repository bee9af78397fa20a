"""CLI entry point for ``python -m ridegauge`` and ``spark-submit``."""

import sys

from ridegauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
