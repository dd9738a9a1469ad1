"""Entry point for ``python -m ledgerwatch`` and for ``spark-submit``."""

import sys

from ledgerwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
