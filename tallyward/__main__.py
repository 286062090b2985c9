"""Entry point for ``python -m tallyward`` and ``spark-submit``."""

import sys

from tallyward.cli import main

if __name__ == "__main__":
    sys.exit(main())
