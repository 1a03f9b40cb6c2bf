"""CLI entry point for ``python -m wattscreen`` and ``spark-submit``."""

import sys

from wattscreen.cli import main

if __name__ == "__main__":
    sys.exit(main())
