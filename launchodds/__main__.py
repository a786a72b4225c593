"""Entry point for ``python -m launchodds`` and ``spark-submit``."""

import sys

from launchodds.cli import main

if __name__ == "__main__":
    sys.exit(main())
