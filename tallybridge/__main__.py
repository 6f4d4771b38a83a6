"""Entry point for ``python -m tallybridge`` and ``spark-submit``."""

import sys

from tallybridge.cli import main

if __name__ == "__main__":
    sys.exit(main())
