"""CLI entry point for ``python -m spokeflow`` and ``spark-submit``."""

import sys

from spokeflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
