"""CLI entry point for ``python -m riskframe`` and ``spark-submit``."""

import sys

from riskframe.cli import main

if __name__ == "__main__":
    sys.exit(main())
